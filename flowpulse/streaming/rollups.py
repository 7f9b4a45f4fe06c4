"""Rollup upkeep driven by the flow table read as a stream.

Each micro-batch works out which buckets its flows touch (every five-minute
bucket their interval overlaps, and their arrival hour and date), recomputes
those buckets from all stored flows and replaces them in the four rollup tables
(:func:`flowpulse.plans.refresh.replace_buckets`).  Nothing is added onto stored
totals, so a replayed batch (``foreachBatch`` is at-least-once) rewrites the same
values and late flows are absorbed by the recomputation.  No watermark or state
store is needed.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowpulse.functions.timeparts import date_as_timestamp, floor_to, ts_lit, utc_date
from flowpulse.operators import rollups
from flowpulse.operators.dimensions import inventory_current
from flowpulse.operators.rollups import BucketWindow
from flowpulse.plans.refresh import TABLES, replace_buckets, table_states
from flowpulse.plans.storage import checkpoint_dir, new_run_folder
from flowpulse.plans.settings import ReportPeriod, period_for
from flowpulse.sources import tables
from flowpulse.sources.tables import FLOW_SCHEMA


def touched_buckets(batch: DataFrame, window: BucketWindow) -> dict[str, DataFrame]:
    """Distinct bucket starts per grain (5m, 1h, 1d) that the batch's flows touch."""
    slices = rollups.spread_flows(batch.select("received_at", "flow_start", "flow_end", "bytes", "packets"), window)
    return {
        "5m": slices.select("bucket_start").distinct(),
        "1h": batch.select(floor_to(F.col("received_at"), 3600).alias("bucket_start")).distinct(),
        "1d": batch.select(utc_date(F.col("received_at")).alias("bucket_start")).distinct(),
    }


GRAIN_TABLES = {"5m": ["flow_rollup_5m", "flow_conversation_5m"], "1h": ["flow_rollup_1h"], "1d": ["flow_rollup_1d"]}
MOST_RANGES = 20
GRAIN_SECONDS = {"5m": rollups.BUCKET_SECONDS, "1h": 3600, "1d": 86_400}


Range = tuple[datetime, datetime]


def touched_ranges(scope: DataFrame, grain: str) -> list[Range]:
    """The touched buckets as ranges of time without gaps; beyond MOST_RANGES, those with the smallest gaps between them are joined.

    Only distinct bucket starts pass through the driver, and those of a batch are few.
    """
    start = date_as_timestamp(F.col("bucket_start")) if grain == "1d" else F.col("bucket_start")
    starts = sorted(row[0] for row in scope.select(F.unix_seconds(start)).collect())
    size = GRAIN_SECONDS[grain]
    gaps = sorted((later - earlier for earlier, later in zip(starts, starts[1:]) if later - earlier > size), reverse=True)
    bridged = max([size, *gaps[MOST_RANGES - 1 : MOST_RANGES]])
    ranges: list[list[int]] = []
    for second in starts:
        if ranges and second - ranges[-1][1] + size <= bridged:
            ranges[-1][1] = second + size
        else:
            ranges.append([second, second + size])
    return [(datetime.fromtimestamp(first, timezone.utc), datetime.fromtimestamp(end, timezone.utc)) for first, end in ranges]


def reaching(flows: DataFrame, ranges: list[Range], grain: str) -> DataFrame:
    """The stored flows that can reach a bucket in one of the ranges; the scan skips what lies between them."""
    conditions = []
    for first, end in ranges:
        arrived = (F.col("received_at") >= ts_lit(first - timedelta(seconds=1))) & (F.col("received_at") < ts_lit(end))
        ran = (F.col("flow_end") > ts_lit(first)) & (F.col("flow_start") < ts_lit(end))
        conditions.append(arrived | ran if grain == "5m" else arrived)
    return flows.where(reduce(or_, conditions))


def recompute(stored: DataFrame, inv: DataFrame, name: str, grain: str, scope: DataFrame, ranges: list[Range], window: BucketWindow) -> DataFrame:
    """The rows of table ``name`` for the buckets in ``scope``, from the stored flows that reach them."""
    flows = reaching(stored, ranges, grain)
    if grain == "5m":
        touched = window.narrowed(ranges[0][0], ranges[-1][1])
        tasks = rollups.tasks_for(rollups.count_slices(flows, touched))
        rows = (rollups.rollup_5m if name == "flow_rollup_5m" else rollups.conversation_5m)(flows, inv, touched, scope, tasks)
    else:
        rows = (rollups.rollup_1h if grain == "1h" else rollups.rollup_1d)(flows, inv, rollups.tasks_for(flows.count()))
    return rows.join(scope, "bucket_start", "left_semi")


def make_batch_handler(spark: SparkSession, stored_flows, inv, table_root: str, window: BucketWindow, as_of):
    """``foreachBatch`` function: replace, in each rollup table, the buckets the batch touches."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.where(F.col("received_at") <= ts_lit(as_of))
        for grain, scope in touched_buckets(batch, window).items():
            scope = scope.persist()  # several jobs use it; a lost part is computed again from the batch
            ranges = touched_ranges(scope, grain)
            for name in GRAIN_TABLES[grain] if ranges else []:
                fresh = recompute(stored_flows(), inv, name, grain, scope, ranges, window)
                replace_buckets(spark, f"{table_root}/{name}", name, fresh, scope)
            scope.unpersist()

    return handle


def run_stream_rollups(spark: SparkSession, flows_path: str, inv: DataFrame, table_root: str, checkpoint: str,
                       window: BucketWindow, as_of, files_per_batch: int | None = None, available_now: bool = True):
    """Start the stream over the flow table at ``flows_path`` that keeps the rollup
    tables under ``table_root`` current; returns the query."""
    def stored():
        return tables.restrict_arrivals(spark.read.schema(FLOW_SCHEMA).parquet(flows_path), until=as_of)

    handler = make_batch_handler(spark, stored, inv, table_root, window, as_of)
    stream = tables.stream_table(spark, flows_path, FLOW_SCHEMA, files_per_batch)
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 minutes")
    return writer.start()


def stream_rollups(spark: SparkSession, root: str, period: ReportPeriod | None = None) -> DataFrame:
    """Maintain four new rollup tables from the flow table read as a stream and
    return their state once the stream has caught up."""
    p = period or period_for(spark)
    run = new_run_folder(spark, "stream_rollups")
    checkpoint = f"{checkpoint_dir(spark).rstrip('/')}/flowpulse-streams/{run.rsplit('/', 1)[-1]}"
    inv = inventory_current(tables.read_table(spark, root, "device_inventory"))
    run_stream_rollups(spark, tables.table_path(root, "flows"), inv, run, checkpoint, p.bucket_window, p.as_of).awaitTermination()
    return table_states(spark, run, TABLES)
