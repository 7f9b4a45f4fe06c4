"""One runnable job per report, table or check: ``job(spark, root) -> DataFrame``.

``root`` is the folder holding the input tables (see
:mod:`flowpulse.sources.tables`).  Parameters default to
:data:`flowpulse.plans.settings.DEFAULT_PERIOD` and can be passed explicitly.
Jobs that maintain a table write it under a new run folder of the warehouse
(:mod:`flowpulse.plans.storage`) and return the table as read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowpulse.operators import addresses, baselines, dimensions, dns_attribution, health, investigation, prefixes, reports, rollups, series
from flowpulse.plans.context import FlowTables
from flowpulse.plans.settings import ReportPeriod, period_for
from flowpulse.plans.storage import checkpoint_dir, new_run_folder
from flowpulse.sources import tables
from flowpulse.sources.tables import FLOW_COLUMNS


def _period(spark: SparkSession, period: ReportPeriod | None) -> ReportPeriod:
    return period or period_for(spark)


def _report_tables(spark, root, p: ReportPeriod) -> FlowTables:
    return FlowTables(spark, root, p.as_of, p.bucket_window)


def _baseline_tables(spark, root, p: ReportPeriod) -> FlowTables:
    return FlowTables(spark, root, p.baseline_as_of, p.bucket_window)


# --- dimensions -----------------------------------------------------------

def inventory_current(spark: SparkSession, root: str) -> DataFrame:
    """Current attributes of every device address from its newest inventory row."""
    return dimensions.inventory_current(tables.read_table(spark, root, "device_inventory"))


def external_current(spark: SparkSession, root: str) -> DataFrame:
    """Current AS/PTR data of every looked-up address from its newest lookup."""
    return dimensions.external_current(tables.read_table(spark, root, "ip_enrichment"))


def address_holder_history(spark: SparkSession, root: str) -> DataFrame:
    """Which device held an address from when to when, for audits."""
    return dimensions.address_holders(tables.read_table(spark, root, "device_inventory"))


def list_known_devices(spark: SparkSession, root: str) -> DataFrame:
    """Known devices ordered by address, without traffic figures."""
    return dimensions.list_known_devices(inventory_current(spark, root))


# --- flow views -----------------------------------------------------------

def classify_addresses(spark: SparkSession, root: str, period: ReportPeriod | None = None) -> DataFrame:
    """Every address seen in flows with its internal and public flags."""
    p = _period(spark, period)
    return addresses.classify_addresses(tables.read_flows(spark, root, until=p.as_of))


def flows_enriched(spark: SparkSession, root: str, period: ReportPeriod | None = None) -> DataFrame:
    """Every flow row with device attributes of both ends."""
    return _report_tables(spark, root, _period(spark, period)).fe


def flows_enriched_external(spark: SparkSession, root: str, period: ReportPeriod | None = None) -> DataFrame:
    """Every flow row with device and external AS/country/PTR data of both ends."""
    fx = _report_tables(spark, root, _period(spark, period)).fx
    return fx.select(
        "received_at", "src_addr", "dst_addr", "proto", "dst_port", "bytes", "src_name", "dst_name",
        "src_asn", "src_as_name", "src_country_code", "src_reverse_dns",
        "dst_asn", "dst_as_name", "dst_country_code", "dst_reverse_dns", "src_org_or_name", "dst_org_or_name",
    )


def flows_with_dns(spark: SparkSession, root: str, period: ReportPeriod | None = None) -> DataFrame:
    """Every flow with the DNS name its source looked up for the destination."""
    t = _report_tables(spark, root, _period(spark, period))
    return dns_attribution.flows_with_dns(t.fx, t.dns_events)


def dns_match_summary(spark: SparkSession, root: str, period: ReportPeriod | None = None) -> DataFrame:
    """Flows explained by a fresh DNS lookup, an older one only, or none."""
    t = _report_tables(spark, root, _period(spark, period))
    return dns_attribution.dns_match_summary(t.flows, t.dns_events)


def direction_totals(spark: SparkSession, root: str, period: ReportPeriod | None = None) -> DataFrame:
    """Flows, bytes and packets per traffic direction."""
    p = _period(spark, period)
    return reports.direction_totals(tables.read_flows(spark, root, until=p.as_of))


def scan_flows_range(spark: SparkSession, root: str, period: ReportPeriod | None = None) -> DataFrame:
    """Raw flows of the last day touching the drill-down device at either end."""
    p = _period(spark, period)
    return tables.scan_flows(spark, root, p.day_since, p.until, p.device).select(*FLOW_COLUMNS)


def spread_flows_5m(spark: SparkSession, root: str, period: ReportPeriod | None = None) -> DataFrame:
    """Five-minute slices of every flow with their pro-rata bytes and packets."""
    p = _period(spark, period)
    return rollups.spread_flows_5m(tables.read_flows(spark, root, until=p.as_of), p.bucket_window)


def enrichment_candidates(spark: SparkSession, root: str, period: ReportPeriod | None = None, hours: int = 24,
                          limit: int = 500) -> DataFrame:
    """The busiest public addresses of the last day, to be looked up."""
    p = _period(spark, period)
    from flowpulse.functions.timeparts import epoch_micros
    from datetime import datetime, timezone, timedelta

    since = datetime.fromtimestamp(epoch_micros(p.as_of) / 1e6, tz=timezone.utc) - timedelta(hours=hours)
    flows = tables.read_flows(spark, root, since=since, until=p.as_of)
    return addresses.enrichment_candidates(flows, limit)


def as_traffic_by_prefix(spark: SparkSession, root: str, period: ReportPeriod | None = None) -> DataFrame:
    """External traffic per network operator, naming also addresses that were never looked up themselves."""
    _, t = _rt(spark, root, period)
    return prefixes.traffic_by_operator(t.flows, t.table("ip_enrichment"), t.table("lookup_answers"))


# --- rollups --------------------------------------------------------------

def _store_rollup(spark: SparkSession, df: DataFrame, name: str, columns: list[str]) -> DataFrame:
    from flowpulse.plans.tables import write_rollup

    path = new_run_folder(spark, name)
    write_rollup(df, path)
    return spark.read.parquet(path).select(*columns)


def rollup_5m(spark: SparkSession, root: str, period: ReportPeriod | None = None) -> DataFrame:
    """Five-minute directed rollup, written partitioned by bucket date."""
    return _store_rollup(spark, _report_tables(spark, root, _period(spark, period)).r5, "flow_rollup_5m", rollups.ROLLUP_COLUMNS)


def conversation_5m(spark: SparkSession, root: str, period: ReportPeriod | None = None) -> DataFrame:
    """Five-minute undirected conversation rollup, written partitioned by bucket date."""
    return _store_rollup(spark, _report_tables(spark, root, _period(spark, period)).c5, "flow_conversation_5m",
                         rollups.CONVERSATION_COLUMNS)


def rollup_1h(spark: SparkSession, root: str, period: ReportPeriod | None = None) -> DataFrame:
    """Hourly directed rollup of whole records, written partitioned by bucket date."""
    return _store_rollup(spark, _report_tables(spark, root, _period(spark, period)).r1h, "flow_rollup_1h", rollups.ROLLUP_COLUMNS)


def rollup_1d(spark: SparkSession, root: str, period: ReportPeriod | None = None) -> DataFrame:
    """Daily directed rollup of whole records, written partitioned by bucket date."""
    return _store_rollup(spark, _report_tables(spark, root, _period(spark, period)).r1d, "flow_rollup_1d", rollups.ROLLUP_COLUMNS)


def device_rollup_5m(spark: SparkSession, root: str, period: ReportPeriod | None = None) -> DataFrame:
    """Traffic sent per source and five-minute bucket."""
    return _report_tables(spark, root, _period(spark, period)).device_5m


def device_rollup_1h(spark: SparkSession, root: str, period: ReportPeriod | None = None) -> DataFrame:
    """Traffic sent per source and arrival hour."""
    return _report_tables(spark, root, _period(spark, period)).device_1h


def device_rollup_1d(spark: SparkSession, root: str, period: ReportPeriod | None = None) -> DataFrame:
    """Traffic sent per source and arrival date."""
    return _report_tables(spark, root, _period(spark, period)).device_1d


def conversations_bidirectional(spark: SparkSession, root: str, period: ReportPeriod | None = None) -> DataFrame:
    """De-duplicated conversation rows, one per bucket, endpoint pair, protocol and port."""
    t = _report_tables(spark, root, _period(spark, period))
    return rollups.conversations_bidirectional(t.c5 if t.history else rollups.gathered_conversation_5m(t.flows, t.inv_current, t.window))


# --- baselines ------------------------------------------------------------

def _last_hour_device_5m(t: FlowTables, as_of) -> DataFrame:
    """Per-source five-minute rows of buckets in [as_of - 1 h, as_of] only."""
    from datetime import timedelta

    from flowpulse.functions.timeparts import parse_instant

    now = parse_instant(as_of)
    return t.device_5m_between(now - timedelta(hours=1), now + timedelta(microseconds=1))


def last_hour_r5(t: FlowTables, as_of) -> DataFrame:
    """Five-minute rollup rows of buckets in [as_of - 1 h, as_of] only."""
    from datetime import timedelta

    from flowpulse.functions.timeparts import parse_instant

    now = parse_instant(as_of)
    return t.r5_between(now - timedelta(hours=1), now + timedelta(microseconds=1))


def hourly_baseline(spark: SparkSession, root: str, period: ReportPeriod | None = None) -> DataFrame:
    """Per internal device and hour of day: statistics of sent bytes and flows."""
    p = _period(spark, period)
    return baselines.hourly_baseline(_baseline_tables(spark, root, p).device_1h, p.baseline_as_of)


def daily_baseline(spark: SparkSession, root: str, period: ReportPeriod | None = None) -> DataFrame:
    """Per internal device: statistics of daily sent bytes and flows."""
    p = _period(spark, period)
    return baselines.daily_baseline(_baseline_tables(spark, root, p).device_1d, p.baseline_as_of)


def baseline_coverage(spark: SparkSession, root: str, period: ReportPeriod | None = None) -> DataFrame:
    """How many hourly baselines exist and how mature they are."""
    return baselines.baseline_coverage(hourly_baseline(spark, root, period))


def current_hour_vs_baseline(spark: SparkSession, root: str, period: ReportPeriod | None = None) -> DataFrame:
    """Each internal device's current-hour traffic against its baseline."""
    p = _period(spark, period)
    t = _baseline_tables(spark, root, p)
    base = baselines.hourly_baseline(t.device_1h, p.baseline_as_of)
    return baselines.current_hour_vs_baseline(t.device_1h, base, p.baseline_as_of)


def rank_vs_baseline(spark: SparkSession, root: str, period: ReportPeriod | None = None) -> DataFrame:
    """Top ten devices of the current hour by traffic over their usual p95."""
    return baselines.rank_vs_baseline(current_hour_vs_baseline(spark, root, period))


def volume_anomalies(spark: SparkSession, root: str, period: ReportPeriod | None = None) -> DataFrame:
    """Devices whose current-hour traffic far exceeds a mature baseline."""
    return baselines.volume_anomalies(current_hour_vs_baseline(spark, root, period))


def new_dst_ports(spark: SparkSession, root: str, period: ReportPeriod | None = None) -> DataFrame:
    """Protocol/port pairs internal sources used in the last hour but not in 14 days."""
    p = _period(spark, period)
    t = _baseline_tables(spark, root, p)
    return baselines.new_dst_ports(last_hour_r5(t, p.baseline_as_of), t.r1h, p.baseline_as_of)


def new_external_destinations(spark: SparkSession, root: str, period: ReportPeriod | None = None) -> DataFrame:
    """External destinations internal sources reached in the last hour but not in 14 days."""
    p = _period(spark, period)
    t = _baseline_tables(spark, root, p)
    return baselines.new_external_destinations(last_hour_r5(t, p.baseline_as_of), t.r1h, t.ext_current, p.baseline_as_of)


def significant_new_ports(spark: SparkSession, root: str, period: ReportPeriod | None = None) -> DataFrame:
    """The ten largest new destination ports carrying real traffic."""
    return baselines.significant_new_ports(new_dst_ports(spark, root, period))


def significant_new_destinations(spark: SparkSession, root: str, period: ReportPeriod | None = None) -> DataFrame:
    """The ten largest new external destinations carrying real traffic."""
    return baselines.significant_new_destinations(new_external_destinations(spark, root, period))


def baseline_risk(spark: SparkSession, root: str, period: ReportPeriod | None = None) -> DataFrame:
    """Risk score of the baseline findings, with a maturity flag."""
    return baselines.baseline_risk(
        volume_anomalies(spark, root, period), significant_new_destinations(spark, root, period),
        significant_new_ports(spark, root, period), baseline_coverage(spark, root, period),
    )


def recent_top_devices(spark: SparkSession, root: str, period: ReportPeriod | None = None) -> DataFrame:
    """The ten internal devices that sent the most in the last hour."""
    p = _period(spark, period)
    t = _baseline_tables(spark, root, p)
    return baselines.recent_top_devices(_last_hour_device_5m(t, p.baseline_as_of), p.baseline_as_of)


# --- reports --------------------------------------------------------------

def _rt(spark, root, period):
    p = _period(spark, period)
    return p, _report_tables(spark, root, p)


def top_talkers(spark: SparkSession, root: str, period: ReportPeriod | None = None) -> DataFrame:
    """The ten sources that sent the most bytes in the report range."""
    p, t = _rt(spark, root, period)
    return reports.top_talkers(t.flows, t.inv_current, p.since, p.until)


def top_destinations(spark: SparkSession, root: str, period: ReportPeriod | None = None) -> DataFrame:
    """The ten destinations that received the most bytes, with AS details."""
    p, t = _rt(spark, root, period)
    return reports.top_destinations(t.flows, t.inv_current, t.ext_current, p.since, p.until)


def top_conversations(spark: SparkSession, root: str, period: ReportPeriod | None = None) -> DataFrame:
    """The ten largest directed conversations."""
    p, t = _rt(spark, root, period)
    return reports.top_conversations(t.flows, t.inv_current, t.ext_current, p.since, p.until)


def top_ports(spark: SparkSession, root: str, period: ReportPeriod | None = None) -> DataFrame:
    """The ten largest protocol/destination-port pairs."""
    p, t = _rt(spark, root, period)
    return reports.top_ports(t.flows, p.since, p.until)


def large_outbound(spark: SparkSession, root: str, period: ReportPeriod | None = None) -> DataFrame:
    """The ten largest internal-to-external conversations."""
    p, t = _rt(spark, root, period)
    return reports.large_outbound(t.flows, t.inv_current, t.ext_current, p.since, p.until)


def nonstandard_external_ports(spark: SparkSession, root: str, period: ReportPeriod | None = None) -> DataFrame:
    """The ten largest outbound conversations on non-standard ports."""
    p, t = _rt(spark, root, period)
    return reports.nonstandard_external_ports(t.flows, t.inv_current, t.ext_current, p.since, p.until)


def ssh_activity(spark: SparkSession, root: str, period: ReportPeriod | None = None) -> DataFrame:
    """The ten largest exchanges with port 22 at either end."""
    p, t = _rt(spark, root, period)
    return reports.ssh_activity(t.flows, t.inv_current, t.ext_current, p.since, p.until)


def top_internal_sources(spark: SparkSession, root: str, period: ReportPeriod | None = None) -> DataFrame:
    """The twenty internal sources that sent the most bytes."""
    p, t = _rt(spark, root, period)
    return reports.top_internal_sources(t.flows, t.inv_current, p.since, p.until)


def high_flow_count_sources(spark: SparkSession, root: str, period: ReportPeriod | None = None) -> DataFrame:
    """The twenty-five internal sources with the most flow records."""
    p, t = _rt(spark, root, period)
    return reports.high_flow_count_sources(t.flows, t.inv_current, p.since, p.until)


def quic_by_device(spark: SparkSession, root: str, period: ReportPeriod | None = None) -> DataFrame:
    """The twenty-five internal sources with the most UDP/443 traffic."""
    p, t = _rt(spark, root, period)
    return reports.quic_by_device(t.flows, t.inv_current, p.since, p.until)


def device_external_destinations(spark: SparkSession, root: str, period: ReportPeriod | None = None) -> DataFrame:
    """The drill-down device's twenty-five largest external destinations."""
    p, t = _rt(spark, root, period)
    return reports.device_external_destinations(t.flows, t.inv_current, t.ext_current, p.since, p.until, p.device)


def active_devices(spark: SparkSession, root: str, period: ReportPeriod | None = None) -> DataFrame:
    """Internal sources active in the last 24 hours, by bytes."""
    p, t = _rt(spark, root, period)
    return reports.active_devices(t.flows, p.as_of)


def recent_flows(spark: SparkSession, root: str, period: ReportPeriod | None = None) -> DataFrame:
    """The fifty newest labelled flow records."""
    p, t = _rt(spark, root, period)
    return reports.recent_flows(t.flows, t.inv_current, t.ext_current, p.since, p.until)


def top_talkers_15m(spark: SparkSession, root: str, period: ReportPeriod | None = None) -> DataFrame:
    """Every source of the last fifteen minutes, by bytes."""
    p, t = _rt(spark, root, period)
    return reports.top_talkers_15m(t.flows, t.inv_current, p.as_of)


def top_destinations_15m(spark: SparkSession, root: str, period: ReportPeriod | None = None) -> DataFrame:
    """Every destination of the last fifteen minutes, by bytes."""
    p, t = _rt(spark, root, period)
    return reports.top_destinations_15m(t.flows, t.inv_current, p.as_of)


def flow_overview(spark: SparkSession, root: str, period: ReportPeriod | None = None) -> DataFrame:
    """One-row summary of the report range."""
    p, t = _rt(spark, root, period)
    return reports.flow_overview(t.flows, p.since, p.until)


def ingest_health(spark: SparkSession, root: str, period: ReportPeriod | None = None) -> DataFrame:
    """Newest arrival, lag, and exporters and rows of the last fifteen minutes."""
    p, t = _rt(spark, root, period)
    return health.ingest_health(t.flows, p.as_of)


def flow_signals(spark: SparkSession, root: str, period: ReportPeriod | None = None) -> DataFrame:
    """Health and security signals of the flow report."""
    p, t = _rt(spark, root, period)
    return reports.flow_signals(
        reports.flow_overview(t.flows, p.since, p.until),
        health.ingest_health(t.flows, p.as_of),
        reports.large_outbound(t.flows, t.inv_current, t.ext_current, p.since, p.until),
        reports.nonstandard_external_ports(t.flows, t.inv_current, t.ext_current, p.since, p.until),
        reports.ssh_activity(t.flows, t.inv_current, t.ext_current, p.since, p.until),
    )


def flow_risk(spark: SparkSession, root: str, period: ReportPeriod | None = None) -> DataFrame:
    """The flow report's risk score."""
    return reports.flow_risk(flow_signals(spark, root, period))


# --- series and mixes -----------------------------------------------------

def throughput_series(spark: SparkSession, root: str, period: ReportPeriod | None = None) -> DataFrame:
    """Bit rate per five-minute bucket of the last day for the drill-down device."""
    p, t = _rt(spark, root, period)
    return series.throughput_series(t.r5_between(p.day_since, p.until), p.day_since, p.until, p.device)


def source_throughput_series(spark: SparkSession, root: str, period: ReportPeriod | None = None) -> DataFrame:
    """Sent bit rate per five-minute bucket of the last day for the drill-down device."""
    p, t = _rt(spark, root, period)
    return series.source_throughput_series(t.device_5m_between(p.day_since, p.until), p.day_since, p.until, p.device)


def packet_rate_series(spark: SparkSession, root: str, period: ReportPeriod | None = None) -> DataFrame:
    """Packet rate per five-minute bucket over the report range."""
    p, t = _rt(spark, root, period)
    return series.packet_rate_series(t.r5, p.since, p.until)


def quic_series(spark: SparkSession, root: str, period: ReportPeriod | None = None) -> DataFrame:
    """QUIC bit rate per five-minute bucket over the report range."""
    p, t = _rt(spark, root, period)
    return series.quic_series(t.c5, p.since, p.until)


def flow_rate_series(spark: SparkSession, root: str, period: ReportPeriod | None = None) -> DataFrame:
    """Records per second in thirty-second arrival windows of the last day."""
    p, t = _rt(spark, root, period)
    return series.flow_rate_series(t.flows, p.day_since, p.until)


def exporter_series(spark: SparkSession, root: str, period: ReportPeriod | None = None) -> DataFrame:
    """Distinct exporters in thirty-second arrival windows of the last day."""
    p, t = _rt(spark, root, period)
    return series.exporter_series(t.flows, p.day_since, p.until)


def latest_bucket_stats(spark: SparkSession, root: str, period: ReportPeriod | None = None) -> DataFrame:
    """Wallboard figures of the newest five-minute bucket."""
    p, t = _rt(spark, root, period)
    return series.latest_bucket_stats(t.r5, t.c5)


def direction_mix(spark: SparkSession, root: str, period: ReportPeriod | None = None) -> DataFrame:
    """Share of bytes per direction over the last day."""
    p, t = _rt(spark, root, period)
    return series.direction_mix(t.r5_between(p.day_since, p.until), p.day_since, p.until)


def protocol_mix(spark: SparkSession, root: str, period: ReportPeriod | None = None) -> DataFrame:
    """Share of bytes of the six largest protocols over the last day."""
    p, t = _rt(spark, root, period)
    return series.protocol_mix(t.r5_between(p.day_since, p.until), p.day_since, p.until)


def service_mix(spark: SparkSession, root: str, period: ReportPeriod | None = None) -> DataFrame:
    """Share of bytes of the six largest services over the last day."""
    p, t = _rt(spark, root, period)
    return series.service_mix(t.c5_between(p.day_since, p.until), p.day_since, p.until)


def top_talker_rates(spark: SparkSession, root: str, period: ReportPeriod | None = None) -> DataFrame:
    """Wallboard: the eight busiest sources of the last six hours as bit rates."""
    p, t = _rt(spark, root, period)
    return series.top_talker_rates(t.r5_between(p.wallboard_since, p.until), p.wallboard_since, p.until)


def top_service_rates(spark: SparkSession, root: str, period: ReportPeriod | None = None) -> DataFrame:
    """Wallboard: the eight busiest services of the last six hours as bit rates."""
    p, t = _rt(spark, root, period)
    return series.top_service_rates(t.r5_between(p.wallboard_since, p.until), p.wallboard_since, p.until)


# --- health ---------------------------------------------------------------

def _rollup_tables(t: FlowTables, conversation: bool = True) -> dict[str, DataFrame]:
    out = {"flow_rollup_5m": t.r5}
    if conversation:
        out["flow_conversation_5m"] = t.c5
    out["flow_rollup_1h"] = t.r1h
    out["flow_rollup_1d"] = t.r1d
    return out


def rollup_health(spark: SparkSession, root: str, period: ReportPeriod | None = None) -> DataFrame:
    """Rows, first and last bucket and bytes of each rollup."""
    p, t = _rt(spark, root, period)
    return health.rollup_health(_rollup_tables(t))


def rollup_freshness(spark: SparkSession, root: str, period: ReportPeriod | None = None) -> DataFrame:
    """Age of the newest bucket of each directed rollup."""
    p, t = _rt(spark, root, period)
    return health.rollup_freshness(_rollup_tables(t, conversation=False), p.as_of)


def table_counts(spark: SparkSession, root: str, period: ReportPeriod | None = None) -> DataFrame:
    """Rows and bytes of the flow table and the directed rollups."""
    p, t = _rt(spark, root, period)
    return health.table_counts({"flows": t.flows, **_rollup_tables(t, conversation=False)})


def inventory_health(spark: SparkSession, root: str, period: ReportPeriod | None = None) -> DataFrame:
    """Device count and age of the newest inventory update."""
    p, t = _rt(spark, root, period)
    return health.inventory_health(t.inv_current, p.as_of)


def enrichment_coverage(spark: SparkSession, root: str, period: ReportPeriod | None = None) -> DataFrame:
    """Coverage of AS/PTR enrichment and DNS data."""
    p, t = _rt(spark, root, period)
    return health.enrichment_coverage(t.ext_current, t.dns_events)


# --- device drill-down ----------------------------------------------------

def device_top_conversations(spark: SparkSession, root: str, period: ReportPeriod | None = None) -> DataFrame:
    """The drill-down device's 25 largest conversations over the report range."""
    p, t = _rt(spark, root, period)
    return reports.top_conversations(t.flows, t.inv_current, t.ext_current, p.since, p.until, n=25, device=p.device)


def device_top_ports(spark: SparkSession, root: str, period: ReportPeriod | None = None) -> DataFrame:
    """The drill-down device's 20 largest destination ports over the report range."""
    p, t = _rt(spark, root, period)
    return reports.top_ports(t.flows, p.since, p.until, n=20, device=p.device)


def device_ssh_activity(spark: SparkSession, root: str, period: ReportPeriod | None = None) -> DataFrame:
    """The drill-down device's 25 largest SSH exchanges over the report range."""
    p, t = _rt(spark, root, period)
    return reports.ssh_activity(t.flows, t.inv_current, t.ext_current, p.since, p.until, n=25, device=p.device)


def device_flow_rate_series(spark: SparkSession, root: str, period: ReportPeriod | None = None) -> DataFrame:
    """Records per second touching the drill-down device, in 30-second windows of the last day."""
    p, t = _rt(spark, root, period)
    return series.flow_rate_series(t.flows, p.day_since, p.until, device=p.device)


def device_quic_series(spark: SparkSession, root: str, period: ReportPeriod | None = None) -> DataFrame:
    """QUIC bit rate of the drill-down device's conversations per bucket of the last day."""
    p, t = _rt(spark, root, period)
    return series.quic_series(t.c5_between(p.day_since, p.until), p.day_since, p.until, device=p.device)


def device_current_hour_vs_baseline(spark: SparkSession, root: str, period: ReportPeriod | None = None) -> DataFrame:
    """The drill-down device's current-hour traffic against its baseline."""
    p = _period(spark, period)
    t = _baseline_tables(spark, root, p)
    base = baselines.hourly_baseline(t.device_1h, p.baseline_as_of)
    return baselines.current_hour_vs_baseline(t.device_1h, base, p.baseline_as_of, device=p.device)


def device_new_external_destinations(spark: SparkSession, root: str, period: ReportPeriod | None = None) -> DataFrame:
    """The drill-down device's 25 largest new external destinations of the last hour."""
    p = _period(spark, period)
    t = _baseline_tables(spark, root, p)
    new = baselines.new_external_destinations(last_hour_r5(t, p.baseline_as_of), t.r1h, t.ext_current, p.baseline_as_of,
                                              device=p.device)
    return new.orderBy(F.col("recent_bytes").desc(), "dst_addr", "proto", "dst_port").limit(25)


# --- investigation --------------------------------------------------------

def conversation_sessions(spark: SparkSession, root: str, period: ReportPeriod | None = None) -> DataFrame:
    """Whole sessions stitched from the partial records of long-lived connections."""
    return investigation.conversation_sessions(_rt(spark, root, period)[1].flows)


def contact_regularity(spark: SparkSession, root: str, period: ReportPeriod | None = None) -> DataFrame:
    """How evenly spaced each internal device's contacts with an external service are."""
    return investigation.contact_regularity(_rt(spark, root, period)[1].flows)


def ssh_exposure_spread(spark: SparkSession, root: str, period: ReportPeriod | None = None) -> DataFrame:
    """Internal hosts within reach of an outside intruder over chains of SSH connections."""
    p, t = _rt(spark, root, period)
    checkpoint_dir(spark)
    return investigation.ssh_exposure(t.flows, p.since, p.until)


def device_traffic_over_moves(spark: SparkSession, root: str, period: ReportPeriod | None = None) -> DataFrame:
    """Traffic sent per physical device, whatever addresses it held."""
    _, t = _rt(spark, root, period)
    return investigation.device_traffic(t.flows, t.table("device_inventory"))


def device_fanout_24h(spark: SparkSession, root: str, period: ReportPeriod | None = None) -> DataFrame:
    """How many destinations, services and ports each internal device contacted in the trailing 24 hours, hour by hour."""
    return investigation.device_fanout(_rt(spark, root, period)[1].flows)


def baseline_findings(spark: SparkSession, root: str, period: ReportPeriod | None = None) -> DataFrame:
    """All findings of the baseline checks as one alert list."""
    p = _period(spark, period)
    t = _baseline_tables(spark, root, p)
    recent = last_hour_r5(t, p.baseline_as_of)
    return baselines.findings(
        current_hour_vs_baseline(spark, root, p), baselines.new_dst_ports(recent, t.r1h, p.baseline_as_of),
        baselines.new_external_destinations(recent, t.r1h, t.ext_current, p.baseline_as_of))


def dns_labelled_destinations(spark: SparkSession, root: str, period: ReportPeriod | None = None) -> DataFrame:
    """Destinations by traffic under the name a reader knows them by."""
    p, t = _rt(spark, root, period)
    return dns_attribution.labelled_destinations(t.flows, t.dns_events, t.inv_current, t.ext_current, p.since, p.until)


def site_throughput_series(spark: SparkSession, root: str, period: ReportPeriod | None = None) -> DataFrame:
    """Bit rate of the whole site per five-minute bucket of the last day."""
    p, t = _rt(spark, root, period)
    return series.throughput_series(t.r5_between(p.day_since, p.until), p.day_since, p.until)
