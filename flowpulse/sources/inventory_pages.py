"""Landed inventory API pages to versioned device-inventory rows.

A page is one fetched JSON body; items use alternative field names depending on
the API version, so each attribute is the first *usable* alias (present and not
null, '', [] or {}).  Items are read with a string schema: nested values keep
their JSON text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowpulse.functions.json_text import STRICT, floats_as_text, floats_restored, is_one_object

PAGE_SCHEMA = T.StructType([
    T.StructField("data", T.ArrayType(T.StringType())),
    T.StructField("_corrupt", T.StringType()),
])
SITE_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in ["id", "internalReference", "name"]])

# Alias chains, in priority order, for items of the clients endpoint.
CLIENT_ALIASES = {
    "ip": ["ipAddress", "ip", "lastIp", "fixedIp", "networkAddress"],
    "mac": ["macAddress", "mac", "id"],
    "name": ["name", "displayName", "hostname", "hostName", "clientName", "userName"],
    "hostname": ["hostname", "hostName"],
    "vendor": ["vendor", "manufacturer", "oui"],
    "device_type": ["type", "deviceType", "osName"],
    "network": ["network", "networkName", "vlan", "ssid"],
    "last_seen": ["lastSeen", "last_seen", "lastConnectionTime", "lastActivity"],
}
# Alias chains for items of the devices endpoint (network gear).
DEVICE_ALIASES = {
    "ip": ["ipAddress", "ip", "lastIp"],
    "mac": ["macAddress", "mac", "id"],
    "name": ["name", "displayName", "model"],
    "hostname": ["hostname", "hostName"],
    "device_type": ["type", "model"],
    "network": ["network", "networkName"],
    "last_seen": ["lastSeen", "last_seen", "lastConnectionTime"],
}
DEVICE_VENDOR = "Ubiquiti"
CLIENT_DEFAULT_TYPE = "client"
DEVICE_DEFAULT_TYPE = "unifi-device"

# Items are parsed as a map so that aliases differing only in case (hostname,
# hostName) stay distinct; nested values keep their JSON text.
ITEM_SCHEMA = T.MapType(T.StringType(), T.StringType())


def usable(col: F.Column) -> F.Column:
    """NULL unless the value is present and not '', [] or {}."""
    return F.when(col.isNotNull() & ~col.isin("", "[]", "{}"), col)


def first_usable(*cols: F.Column) -> F.Column:
    return F.coalesce(*[usable(c) for c in cols], F.lit(""))


#: First second after the year 9999, the last that timestamps are written with.
END_OF_TIME = 253_402_300_800


def parse_pages(pages: DataFrame) -> DataFrame:
    """Adds ``_page`` (parsed body) and ``page_ok`` (a complete object with an array ``data``)."""
    is_object = is_one_object(F.col("body"))
    parsed = pages.withColumn(
        "_page", F.from_json(floats_as_text(F.col("body")), PAGE_SCHEMA, STRICT)
    )
    ok = is_object & F.col("_page").isNotNull() & F.col("_page._corrupt").isNull() & F.col("_page.data").isNotNull()
    return parsed.withColumn("page_ok", F.coalesce(ok, F.lit(False)))


def unparsable_pages(pages: DataFrame) -> DataFrame:
    """Pages that yield no items because their body is not a usable JSON page."""
    return parse_pages(pages).where(~F.col("page_ok")).select("site", "endpoint", "page_offset", "fetched_at")


def flatten_inventory_pages(pages: DataFrame) -> DataFrame:
    """One row per item of every parsable page (landed copies included) with its
    site id and name, endpoint, page offset, fetch time, position and JSON text."""
    parsed = parse_pages(pages).where(F.col("page_ok"))
    site = F.from_json(F.col("site"), SITE_SCHEMA)
    site_id = first_usable(site["id"], site["internalReference"], site["name"])
    with_site = parsed.withColumn("site_id", site_id).withColumn(
        "site_name", first_usable(site["name"], site["internalReference"], F.col("site_id"))
    )
    return with_site.select(
        "site_id", "site_name", "endpoint", "page_offset", "fetched_at",
        F.posexplode(F.col("_page.data")).alias("item_index", "item"),
    ).select("site_id", "site_name", "endpoint", "page_offset", "fetched_at", F.col("item_index").cast("int"), floats_restored(F.col("item")).alias("item"))


def parse_last_seen(text: F.Column) -> F.Column:
    """Epoch seconds or milliseconds (above 10^10), or ISO-8601 text, UTC if without offset;
    else the epoch, also for numbers beyond the year 9999.  Whole seconds."""
    number = F.when(text.rlike(r"^[0-9]+(\.[0-9]+)?([eE]\+?[0-9]+)?\z"), text.cast("double"))
    any_secs = F.when(number > 1e10, number / 1000).otherwise(number)
    secs = F.when(any_secs < END_OF_TIME, any_secs)
    # Times need seconds to be read.
    timed = F.regexp_replace(F.when(F.length(text) == 10, F.concat(text, F.lit(" 00:00"))).otherwise(text), r"^(.{10}[T ][0-9]{2}:[0-9]{2})(?!:)", "$1:00")
    zoned = text.rlike(r"(Z|[T ].*[+-][0-9]{2}:?[0-9]{2})\z")
    iso = F.when(
        text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?(Z|[+-][0-9]{2}:?[0-9]{2})?\z"),
        F.when(zoned, timed).otherwise(F.concat(timed, F.lit("+00:00"))).try_cast("timestamp"),
    )
    from_number = F.timestamp_seconds(F.floor(secs))
    from_iso = F.timestamp_seconds(F.unix_seconds(iso))
    return F.coalesce(from_number, from_iso, F.timestamp_seconds(F.lit(0)))


def _normalize(items: DataFrame, aliases: dict, source: str) -> DataFrame:
    f = F.col("_i")
    pick = {k: first_usable(*[f.getItem(a) for a in chain]) for k, chain in aliases.items()}
    out = items.withColumn("_i", F.from_json(F.col("item"), ITEM_SCHEMA))
    out = out.withColumn("ip", pick["ip"]).withColumn("mac", pick["mac"])
    name = F.coalesce(*[usable(f.getItem(a)) for a in aliases["name"]], usable(F.col("mac")), usable(F.col("ip")), F.lit(""))
    if source == "unifi-client":
        vendor = pick["vendor"]
        device_type = F.coalesce(*[usable(f.getItem(a)) for a in aliases["device_type"]], F.lit(CLIENT_DEFAULT_TYPE))
    else:
        vendor = F.lit(DEVICE_VENDOR)
        device_type = F.coalesce(*[usable(f.getItem(a)) for a in aliases["device_type"]], F.lit(DEVICE_DEFAULT_TYPE))
    out = out.withColumn("last_seen_text", pick["last_seen"])
    return out.select(
        "ip", "mac", name.alias("name"), pick["hostname"].alias("hostname"), vendor.alias("vendor"),
        device_type.alias("device_type"), pick["network"].alias("network"), "site_id", "site_name",
        F.lit(source).alias("source"), parse_last_seen(F.col("last_seen_text")).alias("last_seen"),
        F.col("fetched_at").alias("updated_at"), F.col("item").alias("raw_json"),
    ).where((F.col("ip") != "") | (F.col("mac") != ""))


def normalize_clients(items: DataFrame) -> DataFrame:
    return _normalize(items.where(F.col("endpoint") == "clients"), CLIENT_ALIASES, "unifi-client")


def normalize_devices(items: DataFrame) -> DataFrame:
    return _normalize(items.where(F.col("endpoint") == "devices"), DEVICE_ALIASES, "unifi-device")


def inventory_rows(pages: DataFrame) -> DataFrame:
    """Device-inventory rows of every item of every parsable page, clients and devices."""
    items = flatten_inventory_pages(pages)
    return normalize_clients(items).unionByName(normalize_devices(items))
