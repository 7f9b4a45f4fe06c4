"""Time-bucketed rollups of the flow table.

* five-minute tables spread each flow over the buckets its own interval overlaps,
  sharing bytes and packets pro rata to the overlapping seconds;
* hourly and daily tables count whole records by arrival time.

Names are functions of an address, so rollups group raw flows first and attach
names to the grouped rows.  Hours, days and devices are grouped by a hash aggregation
with map-side partial aggregation, so a hot source (a backup server sending a tenth
of all records) is combined before the shuffle instead of landing on one task.
Five-minute totals have several times more rows than there are flows, so there the
flows themselves are shuffled, cut at full hours, and spread where they are added up.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowpulse.functions.numbers import half_even_share
from flowpulse.functions.timeparts import epoch_micros, floor_to, utc_date
from flowpulse.operators.enrich import attach_device, device_labels

BUCKET_SECONDS = 300
HOUR_SECONDS = 3600
ROWS_PER_TASK = 250_000  # adding up and sorting so many takes a task some hundred MB of memory
DIRECTED_KEY = ["bucket_start", "src_addr", "dst_addr", "proto", "dst_port"]
CONVERSATION_KEY = ["bucket_start", "endpoint_a_addr", "endpoint_b_addr", "proto", "service_port"]
ROLLUP_COLUMNS = [
    "bucket_start", "src_addr", "src_name", "src_device_type", "dst_addr", "dst_name", "dst_device_type",
    "proto", "dst_port", "bytes", "packets", "flows", "first_seen", "last_seen",
]
CONVERSATION_COLUMNS = [
    "bucket_start", "endpoint_a_addr", "endpoint_a_name", "endpoint_a_device_type", "endpoint_b_addr",
    "endpoint_b_name", "endpoint_b_device_type", "proto", "service_port", "bytes", "packets", "flows",
    "first_seen", "last_seen",
]


@dataclass(frozen=True)
class BucketWindow:
    """Half-open range of bucket starts ``[start, end)``; either end may be open (None)."""

    start: object = None
    end: object = None

    def narrowed(self, start=None, end=None) -> "BucketWindow":
        """The intersection with [start, end)."""
        from flowpulse.functions.timeparts import epoch_micros as us

        new_start = self.start if start is None or (self.start is not None and us(self.start) >= us(start)) else start
        new_end = self.end if end is None or (self.end is not None and us(self.end) <= us(end)) else end
        return BucketWindow(new_start, new_end)

    def bounds_seconds(self, size: int) -> tuple[int | None, int | None]:
        lo = None if self.start is None else -(-epoch_micros(self.start) // (size * 1_000_000)) * size
        hi = None if self.end is None else (-(-epoch_micros(self.end) // (size * 1_000_000)) - 1) * size
        return lo, hi


def flow_interval(flows: DataFrame) -> DataFrame:
    """Adds the flow's interval: [flow_start, flow_end] when it has a duration,
    else [received_at, received_at + 1 s]; plus both ends in whole epoch seconds."""
    spans = F.col("flow_end") > F.col("flow_start")
    start = F.when(spans, F.col("flow_start")).otherwise(F.col("received_at"))
    end = F.when(spans, F.col("flow_end")).otherwise(F.col("received_at") + F.expr("INTERVAL 1 SECOND"))
    return (
        flows.withColumn("interval_start", start)
        .withColumn("interval_end", end)
        .withColumn("_s", F.unix_seconds(F.col("interval_start")))
        .withColumn("_e", F.unix_seconds(F.col("interval_end")))
    )


def _reached_buckets(df: DataFrame, size: int, lo_bounds: list[F.Column], hi_bounds: list[F.Column]) -> DataFrame:
    """Adds the first and last bucket that the interval [_s, _e] reaches within the bounds, and drops flows that reach none."""
    first_bucket = F.col("_s") - F.pmod(F.col("_s"), F.lit(size))
    last_bucket = F.col("_e") - F.pmod(F.col("_e"), F.lit(size))
    lo = F.greatest(first_bucket, *lo_bounds) if lo_bounds else first_bucket
    hi = F.least(last_bucket, *hi_bounds) if hi_bounds else last_bucket
    return df.withColumn("_lo", lo).withColumn("_hi", hi).where(F.col("_lo") <= F.col("_hi"))


def tasks_for(rows: int) -> int:
    """Tasks among which so many rows are to be dealt, so that the memory of one does not grow with the table."""
    return max(1, -(-rows // ROWS_PER_TASK))


def _gather_hours(df: DataFrame, key: list[str], tasks: int | None) -> DataFrame:
    """One row per flow and hour with buckets it reaches (``bucket_hour``, epoch seconds), all rows of an hour and key in one partition.

    There are ``tasks`` partitions, by default twice the session's shuffle partitions.  The planner doesn't merge them: it would go
    by the size of the flows, and these spread to several times as many slices.
    """
    hours = F.sequence(F.col("_lo") - F.pmod(F.col("_lo"), F.lit(HOUR_SECONDS)), F.col("_hi"), F.lit(HOUR_SECONDS).cast("long"))
    rows = df.withColumn("bucket_hour", F.explode(hours)).drop("_s", "_e", "_lo", "_hi")
    dealt = rows.repartitionByRange(tasks or 2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), "bucket_hour", *key)
    return dealt.withColumn("_s", F.unix_seconds("interval_start")).withColumn("_e", F.unix_seconds("interval_end"))


def _clip_to_window(flows: DataFrame, window: BucketWindow, size: int, keep_subsecond: bool) -> tuple[DataFrame, list[F.Column], list[F.Column]]:
    """The flows that reach a bucket in the window, with the first and last one (``_lo``, ``_hi``), and the window's bounds."""
    lo_bound, hi_bound = window.bounds_seconds(size)
    df = flows
    # Exact pre-filters on stored columns (pushed down to the scan): a flow reaches
    # a bucket b only if its interval ends after b, and starts before b + size.
    if lo_bound is not None:
        lo_ts = F.timestamp_seconds(F.lit(lo_bound))
        df = df.where((F.col("flow_end") > lo_ts) | (F.col("received_at") > lo_ts - F.expr("INTERVAL 1 SECOND")))
    if hi_bound is not None:
        hi_ts = F.timestamp_seconds(F.lit(hi_bound + size))
        df = df.where((F.col("flow_start") < hi_ts) | (F.col("received_at") < hi_ts))
    df = flow_interval(df)
    if keep_subsecond:
        df = df.withColumn("_e", F.greatest(F.col("_e"), F.col("_s") + 1))
    lo_bounds = [] if lo_bound is None else [F.lit(lo_bound)]
    hi_bounds = [] if hi_bound is None else [F.lit(hi_bound)]
    return _reached_buckets(df, size, lo_bounds, hi_bounds), lo_bounds, hi_bounds


def count_slices(flows: DataFrame, window: BucketWindow = BucketWindow()) -> int:
    """How many five-minute slices the flows spread to at most, from their times alone."""
    reached, _, _ = _clip_to_window(flows, window, BUCKET_SECONDS, False)
    return reached.agg(F.sum(F.expr(f"(_hi - _lo) div {BUCKET_SECONDS} + 1"))).first()[0] or 0


def spread_flows(flows: DataFrame, window: BucketWindow = BucketWindow(), size: int = BUCKET_SECONDS,
                 keep_subsecond: bool = False, gather: list[str] | None = None, tasks: int | None = None) -> DataFrame:
    """One row per (flow, bucket) with a positive overlap, bucket starts inside ``window``.

    The bucket range is clipped to the window before ``sequence`` so a flow that
    claims to start at the epoch generates only the buckets that are kept.
    Slice bytes and packets are round_half_even(x * overlap / duration), exact.
    Interval ends are floored to whole seconds, so by default a flow that starts
    and ends inside one second has no overlap and yields no slice;
    ``keep_subsecond=True`` counts such a flow as lasting one second instead.
    Adds ``bucket_start``, ``slice_bytes``, ``slice_packets``, ``interval_start``
    and ``interval_end`` to the flow's columns.

    ``gather`` names the key that five-minute slices will be grouped by, with
    ``bucket_hour`` (added too) and ``bucket_start``: the flows are then shuffled
    before they are spread, and the grouping needs no shuffle of the slices.
    ``tasks`` sets among how many tasks.
    """
    df, lo_bounds, hi_bounds = _clip_to_window(flows, window, size, keep_subsecond)
    if gather:
        hour = F.col("bucket_hour")
        df = _reached_buckets(_gather_hours(df, gather, tasks), size, [hour, *lo_bounds], [hour + (HOUR_SECONDS - size), *hi_bounds])
    df = df.withColumn("_b", F.explode(F.sequence(F.col("_lo"), F.col("_hi"), F.lit(size).cast("long"))))
    df = (
        df.withColumn("_dur", F.greatest(F.lit(1).cast("long"), F.col("_e") - F.col("_s")))
        .withColumn("_ov", F.least(F.col("_e"), F.col("_b") + size) - F.greatest(F.col("_s"), F.col("_b")))
        .where(F.col("_ov") > 0)
    )
    return (
        df.withColumn("bucket_start", F.timestamp_seconds(F.col("_b")))
        .withColumn("slice_bytes", half_even_share("bytes", "_ov", "_dur"))
        .withColumn("slice_packets", half_even_share("packets", "_ov", "_dur"))
        .drop("_s", "_e", "_lo", "_hi", "_b", "_dur", "_ov")
    )


def spread_flows_5m(flows: DataFrame, window: BucketWindow = BucketWindow()) -> DataFrame:
    """The slice table: the flow's key columns, its bucket and its share of bytes and packets."""
    return spread_flows(flows, window).select(
        "received_at", "flow_start", "flow_end", "src_addr", "dst_addr", "proto", "dst_port", "bucket_start",
        F.col("slice_bytes").alias("bytes"), F.col("slice_packets").alias("packets"),
    )


def _name_ends(grouped: DataFrame, inv_current: DataFrame, ends: list[tuple[str, str]]) -> DataFrame:
    labels = device_labels(inv_current)
    out = grouped
    for addr, prefix in ends:
        out = attach_device(out, addr, labels, prefix)
    return out


def _sums(size: str, start: str, end: str) -> list[F.Column]:
    """Sums, count and outermost times of the rows of a group."""
    return [F.sum(f"{size}bytes").alias("bytes"), F.sum(f"{size}packets").alias("packets"), F.count(F.lit(1)).alias("flows"),
            F.min(start).alias("first_seen"), F.max(end).alias("last_seen")]


def merge_totals(rows: DataFrame, key: list[str]) -> DataFrame:
    """Totals of one key that were added up in several parts, as one row: sums of sums are sums."""
    return rows.groupBy(*key).agg(*[F.sum(c).alias(c) for c in ("bytes", "packets", "flows")],
                                  F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))


def name_directed(totals: DataFrame, inv_current: DataFrame) -> DataFrame:
    """Directed totals with the names and device types of both ends."""
    return _name_ends(totals, inv_current, [("src_addr", "src"), ("dst_addr", "dst")]).select(*ROLLUP_COLUMNS)


def name_conversations(totals: DataFrame, inv_current: DataFrame, *more: str) -> DataFrame:
    """Conversation totals with the names and device types of both endpoints, and ``more`` of their own columns."""
    named = _name_ends(totals, inv_current, [("endpoint_a_addr", "endpoint_a"), ("endpoint_b_addr", "endpoint_b")])
    return named.select(*CONVERSATION_COLUMNS, *more)


def _totals_5m(flows: DataFrame, key: list[str], window: BucketWindow, buckets: DataFrame | None, tasks: int | None) -> DataFrame:
    """Slices summed per key, which begins with the bucket, and ``bucket_hour``; with ``buckets``, only for these bucket starts."""
    columns = ["received_at", "flow_start", "flow_end", *key[1:], "bytes", "packets"]
    slices = spread_flows(flows.select(*columns), window, gather=key[1:], tasks=tasks)
    if buckets is not None:
        slices = slices.join(F.broadcast(buckets), "bucket_start", "left_semi")
    return slices.groupBy("bucket_hour", *key).agg(*_sums("slice_", "interval_start", "interval_end"))


def directed_totals_5m(flows: DataFrame, window: BucketWindow = BucketWindow(), buckets: DataFrame | None = None, tasks: int | None = None) -> DataFrame:
    """Slices summed per (five-minute bucket, src, dst, proto, dst_port); with ``buckets``, only for these bucket starts."""
    return _totals_5m(flows, DIRECTED_KEY, window, buckets, tasks).drop("bucket_hour")


def rollup_5m(flows: DataFrame, inv_current: DataFrame, window: BucketWindow = BucketWindow(), buckets: DataFrame | None = None,
              tasks: int | None = None) -> DataFrame:
    """Directed five-minute rollup: slices summed per (bucket, src, dst, proto, dst_port);
    ``flows`` counts slices; first/last seen are the unfloored interval bounds."""
    return name_directed(directed_totals_5m(flows, window, buckets, tasks), inv_current)


def canonicalize_conversations(flows: DataFrame) -> DataFrame:
    """Adds the undirected key: endpoint a is the smaller address compared as text
    (so 10.0.0.10 precedes 10.0.0.9), b the other; ``service_port`` is the smaller
    port (a port above 32767 facing one at or below it always loses, and
    otherwise the smaller one is taken)."""
    return (
        flows.withColumn("endpoint_a_addr", F.least("src_addr", "dst_addr"))
        .withColumn("endpoint_b_addr", F.greatest("src_addr", "dst_addr"))
        .withColumn("service_port", F.least("src_port", "dst_port"))
    )


def conversation_totals_5m(flows: DataFrame, window: BucketWindow = BucketWindow(), buckets: DataFrame | None = None, tasks: int | None = None) -> DataFrame:
    """Slices summed per five-minute bucket and undirected conversation; with ``buckets``, only for these bucket starts."""
    return _totals_5m(canonicalize_conversations(flows), CONVERSATION_KEY, window, buckets, tasks).drop("bucket_hour")


def conversation_5m(flows: DataFrame, inv_current: DataFrame, window: BucketWindow = BucketWindow(), buckets: DataFrame | None = None,
                    tasks: int | None = None) -> DataFrame:
    """Undirected five-minute rollup: endpoint a is the smaller address as text,
    the service port is the smaller of the two ports, so both directions merge."""
    return name_conversations(conversation_totals_5m(flows, window, buckets, tasks), inv_current)


def gathered_conversation_5m(flows: DataFrame, inv_current: DataFrame, window: BucketWindow = BucketWindow()) -> DataFrame:
    """:func:`conversation_5m` with ``bucket_hour``: all rows of an hour and conversation lie in one partition, so grouping by them needs no shuffle."""
    tasks = tasks_for(count_slices(flows, window))
    return name_conversations(_totals_5m(canonicalize_conversations(flows), CONVERSATION_KEY, window, None, tasks), inv_current, "bucket_hour")


def arrival_totals(flows: DataFrame, grain: str, ranged: bool = False, tasks: int | None = None) -> DataFrame:
    """Whole records summed per arrival hour ('1h') or date ('1d') and directed key.

    With ``ranged``, each partition of the totals holds a range of buckets, so that they can be stored by date as they are;
    so too with ``tasks``, which sets the number of partitions.
    """
    bucket = floor_to(F.col("received_at"), 3600) if grain == "1h" else utc_date(F.col("received_at"))
    dated = flows.select(bucket.alias("bucket_start"), *DIRECTED_KEY[1:], "received_at", "bytes", "packets")
    if ranged or tasks:
        dated = dated.repartitionByRange(*([tasks] if tasks else []), *DIRECTED_KEY)
    return dated.groupBy(*DIRECTED_KEY).agg(*_sums("", "received_at", "received_at"))


def device_hour_totals(flows: DataFrame) -> DataFrame:
    """Whole records summed per arrival hour and source: what the baselines are learned from."""
    hour = floor_to(F.col("received_at"), 3600)
    return flows.groupBy(hour.alias("bucket_start"), "src_addr").agg(*_sums("", "received_at", "received_at"))


def rollup_1h(flows: DataFrame, inv_current: DataFrame, tasks: int | None = None) -> DataFrame:
    """Whole records grouped by arrival hour and the directed key."""
    return name_directed(arrival_totals(flows, "1h", tasks=tasks), inv_current)


def rollup_1d(flows: DataFrame, inv_current: DataFrame, tasks: int | None = None) -> DataFrame:
    """Whole records grouped by arrival date (UTC) and the directed key."""
    return name_directed(arrival_totals(flows, "1d", tasks=tasks), inv_current)


def device_rollup(rollup: DataFrame) -> DataFrame:
    """Traffic sent per (bucket, source) from a directed rollup of any grain."""
    return rollup.groupBy("bucket_start", "src_addr").agg(
        F.max("src_name").alias("src_name"),
        F.max("src_device_type").alias("src_device_type"),
        F.sum("bytes").alias("bytes"),
        F.sum("packets").alias("packets"),
        F.sum("flows").alias("flows"),
    ).select("bucket_start", "src_addr", "src_name", "src_device_type", "bytes", "packets", "flows")


def conversations_bidirectional(c5: DataFrame) -> DataFrame:
    """Merge a conversation table that may hold rows stored more than once.

    Rows are de-duplicated and then grouped per conversation key.  Repartitioning
    by the key first lets both aggregations share one shuffle.  Rows with a
    ``bucket_hour`` (:func:`gathered_conversation_5m`) lie together by it and the
    key already and are not shuffled again.
    """
    if "bucket_hour" in c5.columns:
        key, rows = ["bucket_hour", *CONVERSATION_KEY], c5.select("bucket_hour", *CONVERSATION_COLUMNS)
    else:
        key, rows = CONVERSATION_KEY, c5.select(*CONVERSATION_COLUMNS).repartition(*CONVERSATION_KEY)
    return rows.dropDuplicates().groupBy(*key).agg(
        F.max("endpoint_a_name").alias("endpoint_a_name"),
        F.max("endpoint_a_device_type").alias("endpoint_a_device_type"),
        F.max("endpoint_b_name").alias("endpoint_b_name"),
        F.max("endpoint_b_device_type").alias("endpoint_b_device_type"),
        F.sum("bytes").alias("bytes"),
        F.sum("packets").alias("packets"),
        F.sum("flows").alias("flows"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ).select(*CONVERSATION_COLUMNS)


def device_totals(totals: DataFrame, inv_current: DataFrame) -> DataFrame:
    """Traffic sent per (bucket, source) from directed totals, which may hold a key in several parts."""
    grouped = totals.groupBy("bucket_start", "src_addr").agg(*[F.sum(c).alias(c) for c in ("bytes", "packets", "flows")])
    return attach_device(grouped, "src_addr", device_labels(inv_current), "src").select(*DEVICE_COLUMNS)


DEVICE_COLUMNS = ["bucket_start", "src_addr", "src_name", "src_device_type", "bytes", "packets", "flows"]


def device_rollup_from_flows(flows: DataFrame, inv_current: DataFrame, grain: str,
                             window: BucketWindow = BucketWindow()) -> DataFrame:
    """Per-source traffic of one grain ('5m', '1h' or '1d') straight from flows.

    Equal to :func:`device_rollup` over the directed rollup of that grain (sums of
    sums are sums, and names follow the address), but with one aggregation and
    one shuffle instead of two.  For '5m' the flows are spread over buckets and
    ``flows`` counts slices.
    """
    if grain == "5m":
        slices = spread_flows(flows.select("received_at", "flow_start", "flow_end", "src_addr", "bytes", "packets"), window)
        grouped = slices.groupBy("bucket_start", "src_addr").agg(
            F.sum("slice_bytes").alias("bytes"), F.sum("slice_packets").alias("packets"), F.count(F.lit(1)).alias("flows"))
    else:
        bucket = floor_to(F.col("received_at"), 3600) if grain == "1h" else utc_date(F.col("received_at"))
        grouped = flows.groupBy(bucket.alias("bucket_start"), "src_addr").agg(
            F.sum("bytes").alias("bytes"), F.sum("packets").alias("packets"), F.count(F.lit(1)).alias("flows"))
    named = attach_device(grouped, "src_addr", device_labels(inv_current), "src")
    return named.select(*DEVICE_COLUMNS)
