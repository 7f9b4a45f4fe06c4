"""Per-device traffic baselines, current-hour comparison and novelty detection.

Baselines are learned from the per-device rollups, which hold one row per
device and bucket, so a group holds at most a few hundred values: exact
percentiles (``percentile``, linear interpolation) are affordable and used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowpulse.functions.addresses import is_internal
from flowpulse.functions.numbers import readable_bytes, safe_ratio
from flowpulse.functions.timeparts import epoch_micros, parse_instant, ts_lit

# A baseline is mature with at least this many buckets behind it.
MIN_BUCKETS = 3
# A new port or destination carries real traffic above 1 MiB or from 10 flows on.
SIGNIFICANT_BYTES = 1_048_576
SIGNIFICANT_FLOWS = 10
# Volume anomaly: bytes above the greatest of 2 x p95, 3 x mean and this floor.
ANOMALY_FLOOR_BYTES = 100_000_000


def _hour_start(as_of) -> int:
    m = epoch_micros(as_of)
    return m - m % (3600 * 1_000_000)



def hourly_baseline(device_1h: DataFrame, as_of) -> DataFrame:
    """Per internal (src, UTC hour of day) over finished hours: bucket count, mean,
    population stddev, exact p50/p95 and max of bytes; mean and p95 of flows."""
    finished = device_1h.where(
        (F.col("bucket_start") < F.timestamp_micros(F.lit(_hour_start(as_of)))) & is_internal(F.col("src_addr"))
    ).withColumn("hour_of_day", F.pmod(F.floor(F.unix_seconds("bucket_start") / 3600), 24).cast("int"))
    return finished.groupBy("src_addr", "hour_of_day").agg(
        F.max("src_name").alias("src_name"),
        F.max("src_device_type").alias("src_device_type"),
        F.count(F.lit(1)).alias("buckets"),
        F.avg("bytes").alias("avg_bytes"),
        F.stddev_pop("bytes").alias("stddev_bytes"),
        F.percentile("bytes", 0.5).alias("p50_bytes"),
        F.percentile("bytes", 0.95).alias("p95_bytes"),
        F.max("bytes").alias("max_bytes"),
        F.avg("flows").alias("avg_flows"),
        F.percentile("flows", 0.95).alias("p95_flows"),
    )


def daily_baseline(device_1d: DataFrame, as_of) -> DataFrame:
    """Per internal src over finished UTC days: the same statistics, with ``days``."""
    today = parse_instant(as_of).date()
    finished = device_1d.where((F.col("bucket_start") < F.lit(today)) & is_internal(F.col("src_addr")))
    return finished.groupBy("src_addr").agg(
        F.max("src_name").alias("src_name"),
        F.max("src_device_type").alias("src_device_type"),
        F.count(F.lit(1)).alias("days"),
        F.avg("bytes").alias("avg_bytes"),
        F.stddev_pop("bytes").alias("stddev_bytes"),
        F.percentile("bytes", 0.5).alias("p50_bytes"),
        F.percentile("bytes", 0.95).alias("p95_bytes"),
        F.max("bytes").alias("max_bytes"),
        F.avg("flows").alias("avg_flows"),
        F.percentile("flows", 0.95).alias("p95_flows"),
    )


def baseline_coverage(baseline: DataFrame, min_buckets: int = MIN_BUCKETS) -> DataFrame:
    return baseline.agg(
        F.count(F.lit(1)).alias("baseline_rows"),
        F.count_if(F.col("buckets") >= min_buckets).alias("mature_rows"),
        F.min("buckets").alias("min_buckets"),
        F.max("buckets").alias("max_buckets"),
        F.avg("buckets").alias("avg_buckets"),
    )


def current_hour_vs_baseline(device_1h: DataFrame, baseline: DataFrame, as_of, device: str | None = None) -> DataFrame:
    """Each internal source's traffic in the hour containing ``as_of`` against its
    baseline for that hour of day; ratios are NULL unless the divisor is positive."""
    hour = _hour_start(as_of)
    hour_of_day = (hour // (3600 * 1_000_000)) % 24
    current = device_1h.where((F.col("bucket_start") == F.timestamp_micros(F.lit(hour))) & is_internal(F.col("src_addr")))
    if device is not None:
        current = current.where(F.col("src_addr") == device)
    base = baseline.where(F.col("hour_of_day") == hour_of_day).select(
        F.col("src_addr").alias("_b_src"), F.col("buckets").alias("_buckets"),
        F.col("avg_bytes").alias("_avg"), F.col("stddev_bytes").alias("_std"), F.col("p95_bytes").alias("_p95"),
    )
    joined = current.join(base, current["src_addr"] == base["_b_src"], "left")
    avg = F.coalesce(F.col("_avg"), F.lit(0.0))
    std = F.coalesce(F.col("_std"), F.lit(0.0))
    p95 = F.coalesce(F.col("_p95"), F.lit(0.0))
    return joined.select(
        "src_addr", "src_name", "bytes", "flows",
        F.coalesce(F.col("_buckets"), F.lit(0).cast("long")).alias("baseline_buckets"),
        avg.alias("avg_bytes"), std.alias("stddev_bytes"), p95.alias("p95_bytes"),
        safe_ratio(F.col("bytes") - avg, std).alias("z_bytes"),
        safe_ratio(F.col("bytes"), avg).alias("ratio_to_avg"),
        safe_ratio(F.col("bytes"), p95).alias("ratio_to_p95"),
    )


def _ranked(df: DataFrame, order: list, n: int) -> DataFrame:
    """Top ``n`` rows in ``order`` with a 1-based ``rank``; the top-k runs in parallel
    and only the ``n`` survivors are numbered."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def rank_vs_baseline(current: DataFrame, n: int = 10) -> DataFrame:
    order = [F.coalesce(F.col("ratio_to_p95"), F.lit(0.0)).desc(), F.col("bytes").desc(), F.col("src_addr").asc()]
    return _ranked(current, order, n).select(
        "rank", "src_addr", "src_name", "bytes", "baseline_buckets", "p95_bytes", "ratio_to_p95", "z_bytes"
    )


def _anomalous(current: DataFrame, min_buckets: int = MIN_BUCKETS) -> DataFrame:
    """Mature baselines whose current bytes exceed greatest(2 x p95, 3 x avg, 100 MB)."""
    limit = F.greatest(F.col("p95_bytes") * 2, F.col("avg_bytes") * 3, F.lit(float(ANOMALY_FLOOR_BYTES)))
    return current.where((F.col("baseline_buckets") >= min_buckets) & (F.col("bytes") > limit))


def volume_anomalies(current: DataFrame, min_buckets: int = MIN_BUCKETS, n: int = 10) -> DataFrame:
    """The largest anomalies of the current hour."""
    return (
        _anomalous(current, min_buckets)
        .orderBy(F.col("bytes").desc(), F.col("src_addr").asc())
        .limit(n)
        .select("src_addr", "src_name", "bytes", "baseline_buckets", "avg_bytes", "p95_bytes", "ratio_to_p95", "z_bytes")
    )


def _recent_and_prior(r5: DataFrame, r1h: DataFrame, as_of, history_days: int):
    now = ts_lit(as_of)
    hour_ago = now - F.expr("INTERVAL 1 HOUR")
    recent = r5.where((F.col("bucket_start") >= hour_ago) & (F.col("bucket_start") <= now) & is_internal(F.col("src_addr")))
    prior = r1h.where((F.col("bucket_start") >= now - F.expr(f"INTERVAL {int(history_days)} DAYS")) & (F.col("bucket_start") < hour_ago))
    return recent, prior


def new_dst_ports(r5: DataFrame, r1h: DataFrame, as_of, history_days: int = 14) -> DataFrame:
    """(src, proto, dst_port) of internal sources in the last hour that hourly history
    of the prior ``history_days`` lacks (anti join)."""
    key = ["src_addr", "proto", "dst_port"]
    recent, prior = _recent_and_prior(r5, r1h, as_of, history_days)
    tuples = recent.groupBy(*key).agg(F.sum("bytes").alias("recent_bytes"), F.sum("flows").alias("recent_flows"))
    return tuples.join(prior.select(*key).distinct(), key, "left_anti").select(*key, "recent_bytes", "recent_flows")


def new_external_destinations(r5: DataFrame, r1h: DataFrame, ext_current: DataFrame, as_of, history_days: int = 14,
                              device: str | None = None) -> DataFrame:
    """(src, dst, proto, dst_port) from an internal to a non-internal address in the
    last hour that hourly history lacks; the destination is labelled by its AS name."""
    key = ["src_addr", "dst_addr", "proto", "dst_port"]
    recent, prior = _recent_and_prior(r5, r1h, as_of, history_days)
    recent = recent.where(~is_internal(F.col("dst_addr")))
    if device is not None:
        recent = recent.where(F.col("src_addr") == device)
    tuples = recent.groupBy(*key).agg(
        F.max("src_name").alias("src_name"), F.max("dst_name").alias("_dst_name"),
        F.sum("bytes").alias("recent_bytes"), F.sum("flows").alias("recent_flows"),
    )
    new = tuples.join(prior.select(*key).distinct(), key, "left_anti")
    names = ext_current.select(F.col("ip").alias("_xip"), F.col("as_name").alias("_as_name"))
    labelled = new.join(names, new["dst_addr"] == names["_xip"], "left")
    as_name = F.coalesce(F.col("_as_name"), F.lit(""))
    return labelled.select(
        "src_addr", "src_name", "dst_addr",
        F.when(as_name != "", as_name).otherwise(F.col("_dst_name")).alias("dst_org_or_name"),
        "proto", "dst_port", "recent_bytes", "recent_flows",
    )


def _significant(df: DataFrame) -> DataFrame:
    return df.where((F.col("recent_bytes") > SIGNIFICANT_BYTES) | (F.col("recent_flows") >= SIGNIFICANT_FLOWS))


def significant_new_ports(new_ports: DataFrame, n: int = 10) -> DataFrame:
    return _significant(new_ports).orderBy(
        F.col("recent_bytes").desc(), "src_addr", "proto", "dst_port"
    ).limit(n)


def significant_new_destinations(new_dsts: DataFrame, n: int = 10) -> DataFrame:
    return _significant(new_dsts).orderBy(
        F.col("recent_bytes").desc(), "src_addr", "dst_addr", "proto", "dst_port"
    ).limit(n)


def baseline_risk(anomalies: DataFrame, new_dsts: DataFrame, new_ports: DataFrame, coverage: DataFrame) -> DataFrame:
    """20 for any volume anomaly + min(20, 3 x new destinations) + min(15, 2 x new
    ports), counted after each top-n cut; flags an immature baseline."""
    a = anomalies.agg(F.count(F.lit(1)).alias("volume_anomalies"))
    d = new_dsts.agg(F.count(F.lit(1)).alias("new_destinations"))
    p = new_ports.agg(F.count(F.lit(1)).alias("new_ports"))
    c = coverage.select((F.col("mature_rows") == 0).alias("baseline_immature"))
    row = a.crossJoin(d).crossJoin(p).crossJoin(c)
    score = (
        F.when(F.col("volume_anomalies") > 0, 20).otherwise(0)
        + F.least(F.lit(20), F.col("new_destinations") * 3)
        + F.least(F.lit(15), F.col("new_ports") * 2)
    )
    return row.select(score.cast("int").alias("risk_score"), "volume_anomalies", "new_destinations", "new_ports", "baseline_immature")


def recent_top_devices(device_5m: DataFrame, as_of, n: int = 10) -> DataFrame:
    """Internal sources with the most bytes in buckets of the last hour."""
    now = ts_lit(as_of)
    recent = device_5m.where(
        (F.col("bucket_start") >= now - F.expr("INTERVAL 1 HOUR")) & (F.col("bucket_start") <= now) & is_internal(F.col("src_addr"))
    )
    return (
        recent.groupBy("src_addr")
        .agg(F.max("src_name").alias("src_name"), F.max("src_device_type").alias("src_device_type"),
             F.sum("bytes").alias("bytes"), F.sum("packets").alias("packets"), F.sum("flows").alias("flows"))
        .orderBy(F.col("bytes").desc(), F.col("src_addr").asc())
        .limit(n)
    )


def findings(current: DataFrame, new_ports: DataFrame, new_dsts: DataFrame) -> DataFrame:
    """Every volume anomaly, significant new port and significant new destination as one alert list with readable sizes."""
    blank = F.lit("")

    def alerts(rows: DataFrame, kind: str, size: str, dst_addr=blank, proto=F.col("proto"), dst_port=F.col("dst_port"),
               avg_size=blank, p95_size=blank) -> DataFrame:
        return rows.select(
            F.lit(kind).alias("type"), "src_addr", dst_addr.alias("dst_addr"), proto.alias("proto"), dst_port.cast("int").alias("dst_port"),
            F.col(size).alias("bytes"), readable_bytes(F.col(size)).alias("size"), avg_size.alias("avg_size"), p95_size.alias("p95_size"))

    volume = alerts(_anomalous(current), "volume", "bytes", proto=blank, dst_port=F.lit(0),
                    avg_size=readable_bytes(F.col("avg_bytes")), p95_size=readable_bytes(F.col("p95_bytes")))
    ports = alerts(_significant(new_ports), "new_port", "recent_bytes")
    return volume.unionByName(ports).unionByName(
        alerts(_significant(new_dsts), "new_destination", "recent_bytes", dst_addr=F.col("dst_addr")))
