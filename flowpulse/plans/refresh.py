"""Idempotent refresh of the rollup tables.

A refresh recomputes a set of buckets from the stored flows and replaces exactly
those buckets in each rollup table; every other bucket is kept as stored, so
history older than the raw flows survives.  Totals are never added onto stored
ones, so running a refresh again, or replaying a stream batch, changes nothing.

Replacement works on date partitions: the rows of the affected dates that lie
outside the recomputed buckets are read back, unioned with the recomputed rows,
staged under a new folder and then written over the affected dates with dynamic
partition overwrite, which leaves every other date untouched.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowpulse.functions.timeparts import epoch_micros, ts_lit
from flowpulse.operators import health, rollups
from flowpulse.operators.rollups import BucketWindow
from flowpulse.plans.settings import (
    ROLLUP_LOOKBACK_1D_DAYS, ROLLUP_LOOKBACK_1H_DAYS, ROLLUP_LOOKBACK_5M_HOURS, ReportPeriod, period_for,
)
from flowpulse.plans.storage import delete_path, new_run_folder, new_staging_folder
from flowpulse.plans.tables import ROLLUP_FILES, bucket_date, write_rollup

TABLES = ["flow_rollup_5m", "flow_conversation_5m", "flow_rollup_1h", "flow_rollup_1d"]
BUCKET_SIZE = {"flow_rollup_5m": 300, "flow_conversation_5m": 300, "flow_rollup_1h": 3600, "flow_rollup_1d": 86400}
COLUMNS = {
    "flow_rollup_5m": rollups.ROLLUP_COLUMNS, "flow_conversation_5m": rollups.CONVERSATION_COLUMNS,
    "flow_rollup_1h": rollups.ROLLUP_COLUMNS, "flow_rollup_1d": rollups.ROLLUP_COLUMNS,
}


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def read_rollup(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The stored table, or None before its first refresh; with its schema given, it may be empty."""
    if not _exists(spark, path):
        return None
    return spark.read.schema(T.StructType([*schema.fields, T.StructField("bucket_date", T.DateType())])).parquet(path)


def scope_frame(spark: SparkSession, name: str, start_us: int, end_us: int) -> DataFrame:
    """Bucket starts of table ``name`` in [start, end] (inclusive), as a DataFrame."""
    size_us = BUCKET_SIZE[name] * 1_000_000
    first = -(-start_us // size_us)
    last = end_us // size_us
    ids = spark.range(first, last + 1)
    if name == "flow_rollup_1d":
        return ids.select(F.date_from_unix_date(F.col("id").cast("int")).alias("bucket_start"))
    return ids.select(F.timestamp_micros(F.col("id") * size_us).alias("bucket_start"))


def replace_buckets(spark: SparkSession, path: str, name: str, fresh: DataFrame, scope: DataFrame) -> None:
    """Replace the buckets listed in ``scope`` of the table at ``path`` by ``fresh``."""
    columns = COLUMNS[name]
    fresh = fresh.select(*columns)
    existing = read_rollup(spark, path, fresh.schema)
    if existing is None:
        write_rollup(fresh, path)
        return
    # Dates touched by the scope are few (a look-back window or one batch), so
    # they are broadcast; the semi join prunes the other date partitions.
    dates = scope.select(bucket_date(scope).alias("bucket_date")).distinct()
    kept = (
        existing.join(F.broadcast(dates), "bucket_date", "left_semi")
        .join(scope, "bucket_start", "left_anti")
        .select(*columns)
    )
    merged = kept.unionByName(fresh)
    staging = new_staging_folder(spark, name)
    write_rollup(merged, staging)
    staged = spark.read.parquet(staging).select(*columns)
    out = staged.withColumn("bucket_date", bucket_date(staged))
    (out.sortWithinPartitions("bucket_date", "bucket_start")
        .write.mode("overwrite").options(partitionOverwriteMode="dynamic", **ROLLUP_FILES).partitionBy("bucket_date").parquet(path))
    delete_path(spark, staging)


def _oldest_us(flows: DataFrame) -> tuple[int | None, int | None]:
    """Epoch microseconds of the oldest stored arrival and of the oldest start of a stored flow's interval."""
    row = rollups.flow_interval(flows).agg(F.min(F.unix_micros("received_at")), F.min(F.unix_micros("interval_start"))).first()
    return row[0], row[1]


def refresh_rollups(spark: SparkSession, flows: DataFrame, inv_current: DataFrame, table_root: str, as_of,
                    hours_5m: int = ROLLUP_LOOKBACK_5M_HOURS, days_1h: int = ROLLUP_LOOKBACK_1H_DAYS,
                    days_1d: int = ROLLUP_LOOKBACK_1D_DAYS, skip_daily: bool = False, bucket_end=None) -> DataFrame:
    """Recompute each table's buckets from its look-back window start through
    ``as_of`` and replace them; return each table's state.

    The window start is ``as_of`` minus the look-back, floored to the bucket size,
    but never before the oldest bucket that the stored flows reach (by arrival for
    hours and days, by their interval for five minutes), so buckets whose raw flows
    have expired are kept.  Five-minute inputs are the flows whose
    interval overlaps the window.  ``bucket_end`` (exclusive) optionally caps the
    five-minute buckets, e.g. at the end of the period the tables describe.
    """
    now_us = epoch_micros(as_of)
    flows = flows.where(F.col("received_at") <= ts_lit(as_of))
    oldest_arrival, oldest_start = _oldest_us(flows)
    lookback = {
        "flow_rollup_5m": timedelta(hours=hours_5m), "flow_conversation_5m": timedelta(hours=hours_5m),
        "flow_rollup_1h": timedelta(days=days_1h), "flow_rollup_1d": timedelta(days=days_1d),
    }
    names = [n for n in TABLES if not (skip_daily and n == "flow_rollup_1d")]
    for name in names:
        size_us = BUCKET_SIZE[name] * 1_000_000
        start_us = now_us - int(lookback[name].total_seconds()) * 1_000_000
        start_us -= start_us % size_us
        oldest = oldest_start if name in ("flow_rollup_5m", "flow_conversation_5m") else oldest_arrival
        if oldest is not None:
            start_us = max(start_us, oldest - oldest % size_us)
        start = ts_lit_us(start_us)
        if name in ("flow_rollup_5m", "flow_conversation_5m"):
            end_us = now_us + 1 if bucket_end is None else min(now_us + 1, epoch_micros(bucket_end))
            window = BucketWindow(_iso(start_us), _iso(end_us))
            # Exact overlap pre-filter: an interval ends at flow_end, or at
            # received_at + 1 s when it has no duration.
            source = flows.where((F.col("flow_end") > start) | (F.col("received_at") > start - F.expr("INTERVAL 1 SECOND")))
            tasks = rollups.tasks_for(rollups.count_slices(source, window))
            fresh = (rollups.rollup_5m if name == "flow_rollup_5m" else rollups.conversation_5m)(source, inv_current, window, tasks=tasks)
        else:
            source = flows.where(F.col("received_at") >= start)
            tasks = rollups.tasks_for(source.count())
            fresh = (rollups.rollup_1h if name == "flow_rollup_1h" else rollups.rollup_1d)(source, inv_current, tasks)
        if oldest is None:
            fresh = fresh.limit(0)
        replace_buckets(spark, f"{table_root}/{name}", name, fresh, scope_frame(spark, name, start_us, now_us))
    return table_states(spark, table_root, names)


def table_states(spark: SparkSession, table_root: str, names: list[str] = TABLES) -> DataFrame:
    """rows, first and last bucket and bytes of each stored rollup table."""
    frames = {}
    for name in names:
        bucket = T.DateType() if name == "flow_rollup_1d" else T.TimestampType()
        schema = T.StructType([T.StructField("bucket_start", bucket), T.StructField("bytes", T.LongType())])
        existing = read_rollup(spark, f"{table_root}/{name}", schema)
        if existing is None:
            existing = spark.createDataFrame([], schema)
        frames[name] = existing.select("bucket_start", "bytes")
    return health.rollup_health(frames)


def ts_lit_us(us: int):
    return F.timestamp_micros(F.lit(us))


def _iso(us: int) -> str:
    from datetime import datetime, timezone

    return (datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=us)).isoformat()


def refresh_rollups_job(spark: SparkSession, root: str, period: ReportPeriod | None = None) -> DataFrame:
    """Refresh four new (empty) rollup tables from the flow table at ``root`` and
    return their state."""
    from flowpulse.operators.dimensions import inventory_current
    from flowpulse.sources import tables

    p = period or period_for(spark)
    table_root = new_run_folder(spark, "rollups")
    flows = tables.read_flows(spark, root, until=p.as_of)
    inv = inventory_current(tables.read_table(spark, root, "device_inventory"))
    return refresh_rollups(spark, flows, inv, table_root, p.as_of, bucket_end=p.until)
