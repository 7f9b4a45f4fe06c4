"""Top-k traffic reports and the flow report's overview, signals and risk score.

Each report groups raw flow rows (column-pruned, time-filtered scan), keeps the
top ``n`` with a total order (Spark plans ``TakeOrderedAndProject``: per-task
top-k, then a merge of n rows per task) and only then attaches labels, so the
label joins touch n rows instead of the fact table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowpulse.functions.addresses import is_internal
from flowpulse.functions.timeparts import epoch_micros, ts_lit
from flowpulse.operators.enrich import label_addresses

# Destination ports of standard services (HTTP, HTTPS, DNS, NTP, SSH); others are "non-standard".
STANDARD_PORTS = [80, 443, 53, 123, 22]
# 500 MiB: a top outbound conversation above this is signalled as a large transfer.
LARGE_TRANSFER_BYTES = 524_288_000

def totals() -> list:
    """sum(bytes), sum(packets) and count(*) AS flows."""
    return [F.sum("bytes").alias("bytes"), F.sum("packets").alias("packets"), F.count(F.lit(1)).alias("flows")]


def in_range(flows: DataFrame, since, until) -> DataFrame:
    """Rows with ``since <= received_at < until``; no filter when both are None
    (input already restricted, e.g. :func:`conversation_totals`)."""
    if since is None and until is None:
        return flows
    return flows.where((F.col("received_at") >= ts_lit(since)) & (F.col("received_at") < ts_lit(until)))


CONVERSATION_KEY = ["src_addr", "dst_addr", "proto", "dst_port"]


def conversation_totals(flows: DataFrame, since, until) -> DataFrame:
    """Bytes, packets and record count per directed (src, dst, proto, dst_port) in a
    range: a shared, much smaller input from which the report's top lists are
    derived (pass it with ``since=until=None``)."""
    return in_range(flows, since, until).groupBy(*CONVERSATION_KEY).agg(*totals())


def _is_totals(df: DataFrame) -> bool:
    return "flows" in df.columns and "received_at" not in df.columns


def _sums(df: DataFrame) -> list:
    """Totals of raw flow rows, or re-aggregated totals of pre-aggregated rows."""
    if _is_totals(df):
        return [F.sum("bytes").alias("bytes"), F.sum("packets").alias("packets"), F.sum("flows").alias("flows")]
    return totals()


def _top(df: DataFrame, keys: list[str], order: list, n: int, aggs=None) -> DataFrame:
    return df.groupBy(*keys).agg(*(aggs or _sums(df))).orderBy(*order).limit(n)


def top_talkers(flows: DataFrame, inv_current: DataFrame, since, until, n: int = 10) -> DataFrame:
    top = _top(in_range(flows, since, until), ["src_addr"], [F.col("bytes").desc(), "src_addr"], n)
    out = label_addresses(top, "src_addr", "src", inv_current)
    return out.select("src_name", "src_addr", "src_device_type", "bytes", "packets", "flows").orderBy(F.col("bytes").desc(), "src_addr")


def top_destinations(flows: DataFrame, inv_current: DataFrame, ext_current: DataFrame, since, until, n: int = 10) -> DataFrame:
    top = _top(in_range(flows, since, until), ["dst_addr"], [F.col("bytes").desc(), "dst_addr"], n)
    out = label_addresses(top, "dst_addr", "dst", inv_current, ext_current)
    return out.select(
        "dst_org_or_name", "dst_addr", "dst_device_type", "dst_asn", "dst_as_name", "dst_country_code",
        "dst_reverse_dns", "bytes", "packets", "flows",
    ).orderBy(F.col("bytes").desc(), "dst_addr")


def conversation_order() -> list:
    return [F.col("bytes").desc(), "src_addr", "dst_addr", "proto", "dst_port"]


def _conversations(rows: DataFrame, inv_current, ext_current, n: int, with_packets: bool = True) -> DataFrame:
    key = ["src_addr", "dst_addr", "proto", "dst_port"]
    top = _top(rows, key, conversation_order(), n)
    out = label_addresses(top, "src_addr", "src", inv_current)
    out = label_addresses(out, "dst_addr", "dst", inv_current, ext_current)
    cols = ["src_name", "src_addr", "dst_org_or_name", "dst_addr", "proto", "dst_port"]
    if with_packets:
        cols += ["dst_asn", "dst_country_code", "bytes", "packets", "flows"]
    else:
        cols += ["bytes", "flows"]
    return out.select(*cols).orderBy(*conversation_order())


def top_conversations(flows, inv_current, ext_current, since, until, n: int = 10, device: str | None = None) -> DataFrame:
    rows = in_range(flows, since, until)
    if device is not None:
        rows = rows.where((F.col("src_addr") == device) | (F.col("dst_addr") == device))
    return _conversations(rows, inv_current, ext_current, n)


def outbound(flows: DataFrame) -> DataFrame:
    return flows.where(is_internal(F.col("src_addr")) & ~is_internal(F.col("dst_addr")))


def large_outbound(flows, inv_current, ext_current, since, until, n: int = 10) -> DataFrame:
    return _conversations(outbound(in_range(flows, since, until)), inv_current, ext_current, n)


def nonstandard_external_ports(flows, inv_current, ext_current, since, until, n: int = 10) -> DataFrame:
    rows = outbound(in_range(flows, since, until)).where(~F.col("dst_port").isin(*STANDARD_PORTS))
    return _conversations(rows, inv_current, ext_current, n, with_packets=False)


def ssh_activity(flows, inv_current, ext_current, since, until, n: int = 10, device: str | None = None) -> DataFrame:
    rows = in_range(flows, since, until).where((F.col("src_port") == 22) | (F.col("dst_port") == 22))
    if device is not None:
        rows = rows.where((F.col("src_addr") == device) | (F.col("dst_addr") == device))
    key = ["src_addr", "dst_addr", "proto", "src_port", "dst_port"]
    order = [F.col("bytes").desc(), *key]
    top = _top(rows, key, order, n)
    out = label_addresses(top, "src_addr", "src", inv_current)
    out = label_addresses(out, "dst_addr", "dst", inv_current, ext_current)
    return out.select(
        "src_name", "src_addr", "dst_org_or_name", "dst_addr", "proto", "src_port", "dst_port", "bytes", "packets", "flows"
    ).orderBy(*order)


def top_ports(flows: DataFrame, since, until, n: int = 10, device: str | None = None) -> DataFrame:
    rows = in_range(flows, since, until)
    if device is not None:
        rows = rows.where(F.col("src_addr") == device)
    aggs = _sums(rows) + [F.count_distinct("src_addr").alias("unique_sources"), F.count_distinct("dst_addr").alias("unique_destinations")]
    return _top(rows, ["proto", "dst_port"], [F.col("bytes").desc(), "proto", "dst_port"], n, aggs).select(
        "proto", "dst_port", "bytes", "packets", "flows", "unique_sources", "unique_destinations"
    )


def top_internal_sources(flows, inv_current, since, until, n: int = 20) -> DataFrame:
    rows = in_range(flows, since, until).where(is_internal(F.col("src_addr")))
    top = _top(rows, ["src_addr"], [F.col("bytes").desc(), "src_addr"], n)
    out = label_addresses(top, "src_addr", "src", inv_current)
    return out.select("src_name", "src_addr", "src_device_type", "src_vendor", "bytes", "packets", "flows").orderBy(F.col("bytes").desc(), "src_addr")


def high_flow_count_sources(flows, inv_current, since, until, n: int = 25) -> DataFrame:
    rows = in_range(flows, since, until).where(is_internal(F.col("src_addr")))
    order = [F.col("flows").desc(), F.col("bytes").desc(), "src_addr"]
    top = _top(rows, ["src_addr"], order, n, [F.count(F.lit(1)).alias("flows"), F.sum("bytes").alias("bytes")])
    return label_addresses(top, "src_addr", "src", inv_current).select("src_name", "src_addr", "flows", "bytes").orderBy(*order)


def quic_by_device(flows, inv_current, since, until, n: int = 25) -> DataFrame:
    rows = in_range(flows, since, until).where(
        is_internal(F.col("src_addr")) & (F.col("proto") == "UDP") & ((F.col("src_port") == 443) | (F.col("dst_port") == 443))
    )
    top = _top(rows, ["src_addr"], [F.col("bytes").desc(), "src_addr"], n)
    return label_addresses(top, "src_addr", "src", inv_current).select("src_name", "src_addr", "bytes", "packets", "flows").orderBy(F.col("bytes").desc(), "src_addr")


def device_external_destinations(flows, inv_current, ext_current, since, until, device: str, n: int = 25) -> DataFrame:
    rows = in_range(flows, since, until).where((F.col("src_addr") == device) & ~is_internal(F.col("dst_addr")))
    key = ["dst_addr", "proto", "dst_port"]
    order = [F.col("bytes").desc(), *key]
    top = _top(rows, key, order, n)
    out = label_addresses(top, "dst_addr", "dst", inv_current, ext_current)
    return out.select("dst_org_or_name", "dst_addr", "proto", "dst_port", "bytes", "packets", "flows").orderBy(*order)


def active_devices(flows: DataFrame, as_of, hours: int = 24) -> DataFrame:
    now = ts_lit(as_of)
    rows = flows.where(
        (F.col("received_at") > now - F.expr(f"INTERVAL {int(hours)} HOURS")) & (F.col("received_at") <= now) & is_internal(F.col("src_addr"))
    )
    return rows.groupBy("src_addr").agg(F.sum("bytes").alias("bytes")).orderBy(F.col("bytes").desc(), "src_addr")


def _last_minutes(flows: DataFrame, as_of, minutes: int) -> DataFrame:
    now = ts_lit(as_of)
    return flows.where((F.col("received_at") > now - F.expr(f"INTERVAL {int(minutes)} MINUTES")) & (F.col("received_at") <= now))


def top_talkers_15m(flows, inv_current, as_of) -> DataFrame:
    grouped = _last_minutes(flows, as_of, 15).groupBy("src_addr").agg(*totals())
    return label_addresses(grouped, "src_addr", "src", inv_current).select(
        "src_name", "src_addr", "bytes", "packets", "flows").orderBy(F.col("bytes").desc(), "src_addr")


def top_destinations_15m(flows, inv_current, as_of) -> DataFrame:
    grouped = _last_minutes(flows, as_of, 15).groupBy("dst_addr").agg(*totals())
    return label_addresses(grouped, "dst_addr", "dst", inv_current).select(
        "dst_name", "dst_addr", "bytes", "packets", "flows").orderBy(F.col("bytes").desc(), "dst_addr")


def recent_flows(flows, inv_current, ext_current, since, until, n: int = 50) -> DataFrame:
    order = [F.col("received_at").desc(), "src_addr", "dst_addr", "proto", "src_port", "dst_port", "bytes", "packets"]
    top = in_range(flows, since, until).select(
        "received_at", "src_addr", "src_port", "dst_addr", "dst_port", "proto", "bytes", "packets"
    ).orderBy(*order).limit(n)
    out = label_addresses(top, "src_addr", "src", inv_current)
    out = label_addresses(out, "dst_addr", "dst", inv_current, ext_current)
    return out.select(
        "received_at", "src_name", "src_addr", "src_port", "dst_org_or_name", "dst_addr", "dst_port", "proto", "bytes", "packets"
    ).orderBy(*order)


def tag_direction(flows: DataFrame) -> DataFrame:
    """Adds ``direction``: OUTBOUND, INBOUND, INTERNAL or OTHER."""
    from flowpulse.functions.addresses import direction

    return flows.withColumn("direction", direction(F.col("src_addr"), F.col("dst_addr")))


def direction_totals(flows: DataFrame) -> DataFrame:
    return tag_direction(flows).groupBy("direction").agg(
        F.count(F.lit(1)).alias("flows"), F.sum("bytes").alias("bytes"), F.sum("packets").alias("packets")
    )


def flow_overview(flows: DataFrame, since, until) -> DataFrame:
    """One row: totals, exact distinct endpoints and exporters, QUIC and SSH volume
    and average rates over the range length (at least one second)."""
    rows = in_range(flows, since, until)
    duration = max(1, (epoch_micros(until) - epoch_micros(since)) // 1_000_000)
    udp443 = (F.col("proto") == "UDP") & (F.col("dst_port") == 443)
    ssh = (F.col("src_port") == 22) | (F.col("dst_port") == 22)
    agg = rows.agg(
        F.count(F.lit(1)).alias("flows"),
        F.coalesce(F.sum("bytes"), F.lit(0).cast("long")).alias("total_bytes"),
        F.coalesce(F.sum("packets"), F.lit(0).cast("long")).alias("total_packets"),
        F.count_distinct("src_addr").alias("unique_sources"),
        F.count_distinct("dst_addr").alias("unique_destinations"),
        F.count_distinct("sampler_address").alias("exporters"),
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"),
        F.count_if(udp443).alias("udp443_flows"),
        F.coalesce(F.sum(F.when(udp443, F.col("bytes"))), F.lit(0).cast("long")).alias("udp443_bytes"),
        F.count_if(ssh).alias("ssh_flows"),
        F.coalesce(F.sum(F.when(ssh, F.col("bytes"))), F.lit(0).cast("long")).alias("ssh_bytes"),
    )
    return agg.select(
        "*",
        F.lit(duration).cast("long").alias("duration_seconds"),
        F.bround(F.col("total_bytes").cast("double") * 8 / duration, 2).alias("avg_bits_per_sec"),
        F.bround(F.col("total_packets").cast("double") / duration, 2).alias("avg_packets_per_sec"),
    )


def _signals(rows: DataFrame, *checks: tuple) -> DataFrame:
    """One row per (condition, severity, type, item, message) that holds, from a single pass over ``rows``."""
    found = [
        F.struct(F.coalesce(holds, F.lit(False)).alias("holds"), F.lit(severity).alias("severity"), F.lit(kind).alias("type"),
                 item.cast("int").alias("item"), message.alias("message"))
        for holds, severity, kind, item, message in checks
    ]
    raised = F.explode(F.filter(F.array(*found), lambda s: s["holds"])).alias("signal")
    return rows.select(raised).select("signal.severity", "signal.type", "signal.item", "signal.message")


def flow_signals(overview: DataFrame, health: DataFrame, large: DataFrame, nonstandard: DataFrame, ssh: DataFrame) -> DataFrame:
    """Health and security signals as rows of (severity, type, item, message).

    ``health`` is :func:`flowpulse.operators.health.ingest_health` output.
    """
    whole = F.lit(0)
    quic_share = F.when(F.col("total_bytes") > 0, F.col("udp443_bytes").cast("double") / F.col("total_bytes"))
    lag = F.when(F.col("ingest_lag_seconds").isNull(), F.lit("no flow records arrived in the last 15 minutes")).otherwise(
        F.format_string("newest flow record is %d s old", F.col("ingest_lag_seconds")))
    top5 = large.orderBy(*conversation_order()).limit(5)
    positioned = top5.withColumn("_position", F.row_number().over(Window.orderBy(*conversation_order())))
    transfer = F.format_string("%s -> %s %s/%d sent %d bytes", "src_addr", "dst_addr", "proto", "dst_port", "bytes")
    n = F.col("n")
    parts = [
        _signals(overview,
                 (F.col("flows") == 0, "warning", "no_flows", whole, F.lit("no flow records in the report window")),
                 (quic_share > 0.5, "observation", "udp443_share", whole,
                  F.format_string("UDP/443 (QUIC) carries %.1f%% of bytes", quic_share * 100))),
        _signals(health,
                 (F.col("stale"), "warning", "ingestion_stale", whole, lag),
                 (F.col("exporters_15m") == 0, "critical", "no_exporter", whole, F.lit("no exporter seen in the last 15 minutes"))),
        _signals(positioned, (F.col("bytes") > LARGE_TRANSFER_BYTES, "info", "large_outbound_transfer", F.col("_position"), transfer)),
        _signals(nonstandard.agg(F.count(F.lit(1)).alias("n")),
                 (n > 0, "observation", "nonstandard_ports", whole, F.format_string("%d outbound conversations on non-standard ports", n))),
        _signals(ssh.agg(F.count(F.lit(1)).alias("n")),
                 (n > 0, "observation", "ssh_activity", whole, F.format_string("%d SSH exchanges seen", n))),
    ]
    return reduce(DataFrame.unionByName, parts)


# Risk points per signal; observations weigh nothing and the sum is capped at 100.
SIGNAL_WEIGHTS = {"no_flows": 20, "ingestion_stale": 25, "no_exporter": 40, "large_outbound_transfer": 5}


def flow_risk(signals: DataFrame) -> DataFrame:
    """min(100, weighted count of warning/critical/info signals); observations weigh 0."""
    weight = F.lit(0)
    for kind, points in SIGNAL_WEIGHTS.items():
        weight = F.when(F.col("type") == kind, F.lit(points)).otherwise(weight)
    return signals.agg(
        F.least(F.lit(100), F.coalesce(F.sum(weight), F.lit(0))).cast("int").alias("risk_score"),
        F.count_if(F.col("severity") != "observation").alias("anomalies"),
        F.count_if(F.col("severity") == "observation").alias("observations"),
    )
