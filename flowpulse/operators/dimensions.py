"""Current state of the versioned dimensions (inventory and external lookups).

Both tables are append-only: every sync or lookup appends rows, and the current
value of a key is its newest row.  The newest row is chosen with one ``max`` over
a struct whose first field is the version, so the aggregation is partial
(map-side) and a hot key never gathers its rows in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

INVENTORY_ATTRIBUTES = ["mac", "name", "hostname", "vendor", "device_type", "network", "site_id", "site_name", "source"]
EXTERNAL_ATTRIBUTES = ["asn", "as_name", "bgp_prefix", "country_code", "registry", "allocated", "reverse_dns", "source"]


def latest_version(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Newest row per key: the row greatest in ``order`` (version first, then tie-breaks)."""
    rest = [c for c in df.columns if c not in keys]
    pick = F.max(F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], F.struct(*rest).alias("_row")))
    return df.groupBy(*keys).agg(pick.alias("_m")).select(*keys, "_m._row.*")


def inventory_current(device_inventory: DataFrame) -> DataFrame:
    """One row per non-empty ip: attributes of its newest row (ties: greatest mac,
    then source, then the remaining attributes), greatest last_seen over all its rows
    and latest_updated_at."""
    inv = device_inventory.where(F.col("ip") != "")
    order = ["updated_at", "mac", "source", "name", "hostname", "vendor", "device_type", "network",
             "site_id", "site_name"]
    newest = F.max(F.struct(*[F.col(c).alias(c) for c in order]))
    return (
        inv.groupBy("ip")
        .agg(newest.alias("_n"), F.max("last_seen").alias("last_seen"), F.max("updated_at").alias("latest_updated_at"))
        .select("ip", *[F.col(f"_n.{c}").alias(c) for c in INVENTORY_ATTRIBUTES], "last_seen", "latest_updated_at")
    )


def external_current(ip_enrichment: DataFrame) -> DataFrame:
    """One row per ip from its newest lookup (ties: greatest source, asn, as_name,
    bgp_prefix, country_code, registry, allocated, reverse_dns).  A newer failed
    lookup (asn 0, blanks) replaces an older good one."""
    order = ["updated_at", "source", "asn", "as_name", "bgp_prefix", "country_code", "registry", "allocated", "reverse_dns"]
    newest = F.max(F.struct(*[F.col(c).alias(c) for c in order]))
    return (
        ip_enrichment.groupBy("ip")
        .agg(newest.alias("_n"))
        .select("ip", *[F.col(f"_n.{c}").alias(c) for c in EXTERNAL_ATTRIBUTES], F.col("_n.updated_at").alias("latest_updated_at"))
    )


def list_known_devices(inv_current: DataFrame) -> DataFrame:
    return inv_current.select("ip", "name", "device_type", "vendor", "network", "source", "last_seen").orderBy("ip")


def address_holders(device_inventory: DataFrame) -> DataFrame:
    """Which device (mac) held an address from when to when, by the repeated inventory syncs.

    A period is an unbroken run of syncs that name one mac for the address; where a sync names several, the greatest counts.
    ``name`` is the newest one that the device bore in the period.
    """
    known = device_inventory.where("ip <> '' and mac <> ''")
    named = known.groupBy("ip", "updated_at", "mac").agg(F.collect_set(F.when(F.col("name") != "", F.col("name"))).alias("names"))
    syncs = named.groupBy("ip", "updated_at").agg(F.max(F.struct("mac", "names")).alias("held")).select("ip", "updated_at", "held.*")
    in_time = Window.partitionBy("ip").orderBy("updated_at")
    turns = syncs.withColumn("turn", ~F.col("mac").eqNullSafe(F.lag("mac").over(in_time)))
    runs = turns.withColumn("run", F.count_if("turn").over(in_time)).groupBy("ip", "run", "mac").agg(
        F.min("updated_at").alias("valid_from"), F.max(F.when(F.size("names") > 0, F.struct("updated_at", F.array_max("names").alias("name")))).alias("newest"),
        F.size(F.array_distinct(F.flatten(F.collect_set("names")))).cast("long").alias("names"), F.count("*").alias("syncs"))
    valid_to = F.lead("valid_from").over(Window.partitionBy("ip").orderBy("valid_from"))
    return runs.select("ip", "valid_from", valid_to.alias("valid_to"), "mac", F.coalesce("newest.name", F.lit("")).alias("name"), "names", "syncs")
