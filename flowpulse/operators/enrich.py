"""Labelling flows with device and external (AS, country, PTR) attributes.

Labels are functions of an address.  Reports therefore aggregate raw flows first
and attach labels to the (much smaller) aggregated rows; only queries that
return every flow row join the dimensions onto the fact table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEVICE_FIELDS = ["name", "mac", "vendor", "device_type", "network"]
EXTERNAL_FIELDS = ["asn", "as_name", "bgp_prefix", "country_code", "reverse_dns"]


def device_labels(inv_current: DataFrame) -> DataFrame:
    return inv_current.select(F.col("ip").alias("_ip"), *DEVICE_FIELDS)


def external_labels(ext_current: DataFrame) -> DataFrame:
    return ext_current.select(F.col("ip").alias("_ip"), *EXTERNAL_FIELDS)


def attach_device(df: DataFrame, addr: str, labels: DataFrame, prefix: str) -> DataFrame:
    """Left-join device attributes of column ``addr`` as ``{prefix}_name`` etc.

    The name falls back to the address when unknown or blank; the other
    attributes are '' when unknown.
    """
    dim = labels.select("_ip", *[F.col(c).alias(f"_{prefix}_{c}") for c in DEVICE_FIELDS]).withColumnRenamed("_ip", f"_{prefix}_ip")
    joined = df.join(dim, df[addr] == dim[f"_{prefix}_ip"], "left")
    name = F.col(f"_{prefix}_name")
    cols = [F.when(F.coalesce(name, F.lit("")) != "", name).otherwise(F.col(addr)).alias(f"{prefix}_name")]
    cols += [F.coalesce(F.col(f"_{prefix}_{c}"), F.lit("")).alias(f"{prefix}_{c}") for c in DEVICE_FIELDS[1:]]
    return joined.select(*df.columns, *cols)


def attach_external(df: DataFrame, addr: str, labels: DataFrame, prefix: str) -> DataFrame:
    """Left-join current AS data of column ``addr``: asn 0 and '' when unknown."""
    dim = labels.select("_ip", *[F.col(c).alias(f"_{prefix}_{c}") for c in EXTERNAL_FIELDS]).withColumnRenamed("_ip", f"_{prefix}_xip")
    joined = df.join(dim, df[addr] == dim[f"_{prefix}_xip"], "left")
    cols = [F.coalesce(F.col(f"_{prefix}_asn"), F.lit(0).cast("long")).alias(f"{prefix}_asn")]
    cols += [F.coalesce(F.col(f"_{prefix}_{c}"), F.lit("")).alias(f"{prefix}_{c}") for c in EXTERNAL_FIELDS[1:]]
    return joined.select(*df.columns, *cols)


def org_or_name(prefix: str) -> F.Column:
    """The AS name when known, else the device name (which falls back to the address)."""
    as_name = F.col(f"{prefix}_as_name")
    return F.when(as_name != "", as_name).otherwise(F.col(f"{prefix}_name"))


def flows_enriched(flows: DataFrame, inv_current: DataFrame) -> DataFrame:
    """Every flow row with name, mac, vendor, device type and network of both ends.

    The planner broadcasts the inventory below ``spark.sql.autoBroadcastJoinThreshold``;
    above it both joins are shuffled joins.
    """
    labels = device_labels(inv_current)
    out = attach_device(flows, "src_addr", labels, "src")
    return attach_device(out, "dst_addr", labels, "dst")


def flows_enriched_external(fe: DataFrame, ext_current: DataFrame) -> DataFrame:
    """Enriched flows plus AS number, AS name, prefix, country and PTR of both ends."""
    labels = external_labels(ext_current)
    out = attach_external(fe, "src_addr", labels, "src")
    out = attach_external(out, "dst_addr", labels, "dst")
    return out.withColumn("src_org_or_name", org_or_name("src")).withColumn("dst_org_or_name", org_or_name("dst"))


def label_addresses(df: DataFrame, addr: str, prefix: str, inv_current: DataFrame, ext_current: DataFrame | None = None) -> DataFrame:
    """Attach device (and, when given, external) labels of ``addr`` to aggregated rows."""
    out = attach_device(df, addr, device_labels(inv_current), prefix)
    if ext_current is not None:
        out = attach_external(out, addr, external_labels(ext_current), prefix)
        out = out.withColumn(f"{prefix}_org_or_name", org_or_name(prefix))
    return out
