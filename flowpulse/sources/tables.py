"""Table names, schemas and readers.

A *table root* is a folder holding one Parquet dataset per table
(``<root>/<name>.parquet`` or ``<root>/<name>``).  The flow fact table may be
partitioned by ``received_date``; readers then add the partition predicate so
that a time-range scan prunes whole days.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowpulse.functions.timeparts import parse_instant, ts_lit

FLOW_COLUMNS = [
    "received_at", "flow_start", "flow_end", "sampler_address", "src_addr", "dst_addr", "proto",
    "src_port", "dst_port", "bytes", "packets", "in_if", "out_if", "tcp_flags", "next_hop",
]

FLOW_SCHEMA = T.StructType([
    T.StructField("received_at", T.TimestampType()),
    T.StructField("flow_start", T.TimestampType()),
    T.StructField("flow_end", T.TimestampType()),
    T.StructField("sampler_address", T.StringType()),
    T.StructField("src_addr", T.StringType()),
    T.StructField("dst_addr", T.StringType()),
    T.StructField("proto", T.StringType()),
    T.StructField("src_port", T.IntegerType()),
    T.StructField("dst_port", T.IntegerType()),
    T.StructField("bytes", T.LongType()),
    T.StructField("packets", T.LongType()),
    T.StructField("in_if", T.LongType()),
    T.StructField("out_if", T.LongType()),
    T.StructField("tcp_flags", T.LongType()),
    T.StructField("next_hop", T.StringType()),
])

MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])

INVENTORY_COLUMNS = [
    "ip", "mac", "name", "hostname", "vendor", "device_type", "network", "site_id", "site_name",
    "source", "last_seen", "updated_at", "raw_json",
]

ENRICHMENT_COLUMNS = [
    "ip", "asn", "as_name", "bgp_prefix", "country_code", "registry", "allocated", "reverse_dns",
    "source", "updated_at",
]


# Files that one batch of a stream reads, by their size.
BATCH_BYTES = 8 * 2**30


def table_path(root: str, name: str) -> str:
    """The dataset path of table ``name`` under ``root`` (``name.parquet`` preferred)."""
    candidate = root.rstrip("/") + "/" + name + ".parquet"
    if "://" in root or os.path.exists(candidate):
        return candidate
    return root.rstrip("/") + "/" + name


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def read_flows(spark: SparkSession, root: str, until=None, since=None) -> DataFrame:
    """The flow fact table, restricted to ``since <= received_at <= until`` when given.

    ``until`` is inclusive (an ``as_of`` clock: later rows are not yet admitted);
    ``since`` is inclusive.  When the table is partitioned by ``received_date`` the
    same bounds are applied to the partition column.
    """
    df = read_table(spark, root, "flows")
    return restrict_arrivals(df, since=since, until=until)


def restrict_arrivals(df: DataFrame, since=None, until=None, until_exclusive: bool = False) -> DataFrame:
    cond = F.lit(True)
    if since is not None:
        cond = cond & (F.col("received_at") >= ts_lit(since))
    if until is not None:
        cond = cond & ((F.col("received_at") < ts_lit(until)) if until_exclusive else (F.col("received_at") <= ts_lit(until)))
    if "received_date" in df.columns:
        if since is not None:
            cond = cond & (F.col("received_date") >= F.lit(parse_instant(since).date()))
        if until is not None:
            cond = cond & (F.col("received_date") <= F.lit(parse_instant(until).date()))
    out = df.where(cond)
    return out.select(*[c for c in df.columns if c != "received_date"]) if "received_date" in df.columns else out


def stream_source(path: str) -> tuple[str, dict]:
    """(folder, reader options) to stream a dataset: a single landed file is read
    through its folder with a file-name filter."""
    if "://" not in path and os.path.isfile(path):
        folder, name = os.path.split(path)
        return folder, {"pathGlobFilter": name}
    return path, {}


def stream_table(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """A landed dataset as a stream whose batches hold about ``batch_bytes`` of files, or so many files."""
    folder, options = stream_source(path)
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", batch_bytes)
    return spark.readStream.schema(schema).options(**options).option(*limit).parquet(folder)


def scan_flows(spark: SparkSession, root: str, since, until, device: str | None = None) -> DataFrame:
    """Flow records with ``since <= received_at < until`` (partition-pruned when the
    table is day-partitioned), optionally only those with ``device`` at either end."""
    df = restrict_arrivals(read_table(spark, root, "flows"), since=since, until=until, until_exclusive=True)
    if device is not None:
        df = df.where((F.col("src_addr") == device) | (F.col("dst_addr") == device))
    return df
