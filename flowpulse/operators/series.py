"""Time series and mixes for dashboards, computed from the rollups.

Series are one ``groupBy`` per bucket; empty buckets are not filled.  Mixes
group first and then take the window total with ``sum() OVER ()`` over the
already grouped rows (a handful), so the global window never sees raw data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowpulse.functions.addresses import direction
from flowpulse.functions.timeparts import epoch_micros, ts_lit

BUCKET_SECONDS = 300


def bucket_range(df: DataFrame, since, until, col: str = "bucket_start") -> DataFrame:
    return df.where((F.col(col) >= ts_lit(since)) & (F.col(col) < ts_lit(until)))


def throughput_series(r5: DataFrame, since, until, device: str | None = None) -> DataFrame:
    rows = bucket_range(r5, since, until)
    if device is not None:
        rows = rows.where((F.col("src_addr") == device) | (F.col("dst_addr") == device))
    return rows.groupBy("bucket_start").agg(F.sum("bytes").alias("bytes")).select(
        "bucket_start", "bytes", (F.col("bytes") * 8 / BUCKET_SECONDS).alias("bps")).orderBy("bucket_start")


def source_throughput_series(device_5m: DataFrame, since, until, device: str) -> DataFrame:
    rows = bucket_range(device_5m, since, until).where(F.col("src_addr") == device)
    return rows.groupBy("bucket_start").agg(F.sum("bytes").alias("bytes")).select(
        "bucket_start", "bytes", (F.col("bytes") * 8 / BUCKET_SECONDS).alias("bps")).orderBy("bucket_start")


def packet_rate_series(r5: DataFrame, since, until) -> DataFrame:
    return bucket_range(r5, since, until).groupBy("bucket_start").agg(F.sum("packets").alias("packets")).select(
        "bucket_start", "packets", (F.col("packets") / BUCKET_SECONDS).alias("pps")).orderBy("bucket_start")


def quic_series(c5: DataFrame, since, until, device: str | None = None) -> DataFrame:
    rows = bucket_range(c5, since, until).where((F.col("proto") == "UDP") & (F.col("service_port") == 443))
    if device is not None:
        rows = rows.where((F.col("endpoint_a_addr") == device) | (F.col("endpoint_b_addr") == device))
    return rows.groupBy("bucket_start").agg(F.sum("bytes").alias("bytes")).select(
        "bucket_start", "bytes", (F.col("bytes") * 8 / BUCKET_SECONDS).alias("bps")).orderBy("bucket_start")


def _arrival_window(flows: DataFrame, since, until, seconds: int) -> DataFrame:
    rows = flows.where((F.col("received_at") >= ts_lit(since)) & (F.col("received_at") < ts_lit(until)))
    s = F.unix_seconds("received_at")
    return rows.withColumn("window_start", F.timestamp_seconds(s - F.pmod(s, F.lit(seconds))))


def flow_rate_series(flows: DataFrame, since, until, device: str | None = None, seconds: int = 30) -> DataFrame:
    rows = _arrival_window(flows, since, until, seconds)
    if device is not None:
        rows = rows.where((F.col("src_addr") == device) | (F.col("dst_addr") == device))
    return rows.groupBy("window_start").agg(F.count(F.lit(1)).alias("records")).select(
        "window_start", "records", (F.col("records") / seconds).alias("rate")).orderBy("window_start")


def exporter_series(flows: DataFrame, since, until, seconds: int = 30) -> DataFrame:
    rows = _arrival_window(flows, since, until, seconds)
    return rows.groupBy("window_start").agg(F.count_distinct("sampler_address").alias("exporters")).orderBy("window_start")


def _newest_bucket(rollup: DataFrame, *columns: str) -> DataFrame:
    """The newest bucket and its sums, as one row (nulls for an empty rollup).

    Every bucket is added up and the newest of these few sums taken, so that the rollup is computed once and not a second
    time to look for the bucket.
    """
    buckets = rollup.groupBy("bucket_start").agg(*[F.sum(c).alias(c) for c in columns])
    return buckets.agg(F.max(F.struct("bucket_start", *columns)).alias("newest")).select("newest.*")


def latest_bucket_stats(r5: DataFrame, c5: DataFrame) -> DataFrame:
    """Bit rate and packet rate of the rollup's newest bucket and the summed
    conversation slices of the conversation table's newest bucket; 0 when empty."""
    stats = _newest_bucket(r5, "bytes", "packets").select(
        "bucket_start",
        (F.coalesce("bytes", F.lit(0)) * 8 / BUCKET_SECONDS).alias("bps"),
        (F.coalesce("packets", F.lit(0)) / BUCKET_SECONDS).alias("pps"),
    )
    conv = _newest_bucket(c5, "flows").select(F.coalesce("flows", F.lit(0)).cast("long").alias("conversation_flows"))
    return stats.crossJoin(conv)


def _percent(bytes_col: str = "bytes") -> F.Column:
    total = F.sum(bytes_col).over(Window.partitionBy())
    return F.when(total > 0, F.bround(F.col(bytes_col) * 100.0 / total, 1))


def direction_mix(r5: DataFrame, since, until) -> DataFrame:
    grouped = bucket_range(r5, since, until).groupBy(direction(F.col("src_addr"), F.col("dst_addr")).alias("direction")).agg(
        F.sum("bytes").alias("bytes"))
    return grouped.select("direction", "bytes", _percent().alias("percent"))


def protocol_mix(r5: DataFrame, since, until, n: int = 6) -> DataFrame:
    grouped = bucket_range(r5, since, until).groupBy("proto").agg(F.sum("bytes").alias("bytes"))
    return grouped.select("proto", "bytes", _percent().alias("percent")).orderBy(F.col("bytes").desc(), "proto").limit(n)


def service_mix(c5: DataFrame, since, until, n: int = 6) -> DataFrame:
    rows = bucket_range(c5, since, until).where(F.col("service_port") != 0)
    grouped = rows.groupBy(F.concat_ws("/", "proto", F.col("service_port").cast("string")).alias("service")).agg(
        F.sum("bytes").alias("bytes"))
    return grouped.select("service", "bytes", _percent().alias("percent")).orderBy(F.col("bytes").desc(), "service").limit(n)


def _rates(grouped: DataFrame, label: str, window_seconds: int, n: int) -> DataFrame:
    return grouped.select(
        label, "bytes", (F.col("bytes") * 8 / BUCKET_SECONDS).alias("nominal_bps"),
        (F.col("bytes") * 8 / window_seconds).alias("avg_bps"),
    ).orderBy(F.col("bytes").desc(), label).limit(n)


def top_talker_rates(r5: DataFrame, since, until, n: int = 8) -> DataFrame:
    """Sources by bytes over the window, as the nominal rate (window sum over one
    bucket's length) and the true average rate over the window."""
    window_seconds = (epoch_micros(until) - epoch_micros(since)) // 1_000_000
    label = F.when(F.col("src_name") != "", F.col("src_name")).otherwise(F.col("src_addr"))
    grouped = bucket_range(r5, since, until).groupBy(label.alias("label")).agg(F.sum("bytes").alias("bytes"))
    return _rates(grouped, "label", window_seconds, n)


def top_service_rates(r5: DataFrame, since, until, n: int = 8) -> DataFrame:
    window_seconds = (epoch_micros(until) - epoch_micros(since)) // 1_000_000
    service = F.concat_ws("/", "proto", F.col("dst_port").cast("string"))
    grouped = bucket_range(r5, since, until).groupBy(service.alias("service")).agg(F.sum("bytes").alias("bytes"))
    return _rates(grouped, "service", window_seconds, n)
