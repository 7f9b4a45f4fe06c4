"""The two report jobs, exported as JSON lines: one line per section row.

Each section is a small DataFrame (one-row summaries and top-n lists); they are
unioned as (section, row) pairs with the row as JSON text and written with
``DataFrameWriter.json``.  Nothing passes through the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowpulse.functions.numbers import readable_bits, readable_bytes
from flowpulse.operators import baselines, health, reports, rollups
from flowpulse.plans import jobs
from flowpulse.plans.context import FlowTables
from flowpulse.plans.settings import ReportPeriod, period_for
from flowpulse.plans.storage import new_run_folder


def sections_as_json(sections: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in sections.items():
        rows = df.select(F.lit(name).alias("section"), F.to_json(F.struct(*df.columns)).alias("row"))
        out = rows if out is None else out.unionByName(rows)
    return out


def export_json(df: DataFrame, path: str) -> None:
    """Write report rows as one JSON-lines file.  Report sections are one-row
    summaries and top-n lists, so their total size is bounded by the section limits."""
    df.coalesce(1).write.mode("errorifexists").json(path)


def _with_readable(df: DataFrame) -> DataFrame:
    """Adds a readable size for every column of bytes."""
    sizes = [c for c in ("bytes", "recent_bytes", "avg_bytes", "p95_bytes") if c in df.columns]
    return df.withColumns({f"{c}_readable": readable_bytes(F.col(c)) for c in sizes})


def _export_report(spark: SparkSession, name: str, sections: dict[str, DataFrame], kept: list[DataFrame]) -> DataFrame:
    """Write the sections, release the inputs they shared and return the stored report."""
    path = new_run_folder(spark, name)
    try:
        export_json(sections_as_json(sections), path)
    finally:
        for df in kept:
            df.unpersist()
    return spark.read.schema("section string, row string").json(path)


def flow_report(spark: SparkSession, root: str, period: ReportPeriod | None = None) -> DataFrame:
    """Overview, ingest health, top lists, signals and risk of the report range.

    The fact table is scanned for the overview, the ingest check and the SSH list
    (which needs source ports); every other list is derived from one
    per-conversation totals table.  It, the summaries and the signals are kept while the report is written.
    """
    p = period or period_for(spark)
    t = FlowTables(spark, root, p.as_of, p.bucket_window)
    conv = reports.conversation_totals(t.flows, p.since, p.until).persist()
    inv, ext = t.inv_current, t.ext_current
    overview = reports.flow_overview(t.flows, p.since, p.until).persist()
    ingest = health.ingest_health(t.flows, p.as_of).persist()
    large = reports.large_outbound(conv, inv, ext, None, None)
    odd_ports = reports.nonstandard_external_ports(conv, inv, ext, None, None)
    ssh = reports.ssh_activity(t.flows, inv, ext, p.since, p.until).persist()
    signals = reports.flow_signals(overview, ingest, large, odd_ports, ssh).persist()
    sections = {
        "overview": overview.withColumn("avg_rate_readable", readable_bits(F.col("avg_bits_per_sec"))),
        "ingest_health": ingest,
        "top_talkers": _with_readable(reports.top_talkers(conv, inv, None, None)),
        "top_destinations": _with_readable(reports.top_destinations(conv, inv, ext, None, None)),
        "top_conversations": _with_readable(reports.top_conversations(conv, inv, ext, None, None)),
        "top_ports": _with_readable(reports.top_ports(conv, None, None)),
        "large_outbound": _with_readable(large),
        "nonstandard_external_ports": _with_readable(odd_ports),
        "ssh_activity": _with_readable(ssh),
        "signals": signals,
        "risk": reports.flow_risk(signals),
    }
    return _export_report(spark, "flow_report", sections, [conv, overview, ingest, ssh, signals])


def baseline_report(spark: SparkSession, root: str, period: ReportPeriod | None = None) -> DataFrame:
    """Coverage, rollup health, current-hour comparison, anomalies, novelty, recent
    top devices and the risk score.

    Every section about devices is derived from the same device hours, last hour and history, kept while the report is written.
    """
    p = period or period_for(spark)
    now = p.baseline_as_of
    t = FlowTables(spark, root, now, p.bucket_window)
    device_hours, recent, history = t.device_1h.persist(), jobs.last_hour_r5(t, now).persist(), t.r1h.persist()
    baseline = baselines.hourly_baseline(device_hours, now).persist()
    current = baselines.current_hour_vs_baseline(device_hours, baseline, now).persist()
    coverage = baselines.baseline_coverage(baseline)
    anomalies = baselines.volume_anomalies(current)
    ports = baselines.significant_new_ports(baselines.new_dst_ports(recent, history, now)).persist()
    destinations = baselines.significant_new_destinations(
        baselines.new_external_destinations(recent, history, t.ext_current, now)).persist()
    sections = {
        "coverage": coverage,
        "rollup_health": jobs.rollup_health(spark, root, p),
        "current_vs_baseline": baselines.rank_vs_baseline(current),
        "volume_anomalies": _with_readable(anomalies),
        "new_ports": _with_readable(ports),
        "new_destinations": _with_readable(destinations),
        "recent_top_devices": _with_readable(baselines.recent_top_devices(rollups.device_rollup(recent), now)),
        "risk": baselines.baseline_risk(anomalies, destinations, ports, coverage),
    }
    return _export_report(spark, "baseline_report", sections, [device_hours, recent, history, baseline, current, ports, destinations])
