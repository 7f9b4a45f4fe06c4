"""Retention of the stored tables: each drops its rows after its own period."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowpulse.functions.timeparts import date_as_timestamp, parse_instant, ts_lit, utc_date
from flowpulse.plans.settings import ReportPeriod, period_for
from flowpulse.plans.storage import new_run_folder
from flowpulse.plans.versions import VersionedTable
from flowpulse.sources import dns, tables

# Days that each table keeps, and the time that a row's age counts from.
RETENTION = {
    "flows": (7, "received_at"),
    "flow_rollup_5m": (30, "bucket_start"),
    "flow_conversation_5m": (30, "bucket_start"),
    "flow_rollup_1h": (180, "bucket_start"),
    "flow_device_1h": (180, "bucket_start"),
    "flow_rollup_1d": (365, "bucket_start"),
    "dns_events": (30, "event_time"),
    "external_ip_enrichment": (30, "updated_at"),
}


def _time(rows: DataFrame, column: str) -> F.Column:
    """A row's time; a date counts as its midnight."""
    return date_as_timestamp(F.col(column)) if isinstance(rows.schema[column].dataType, T.DateType) else F.col(column)


def expire_rows(table: VersionedTable, time_column: str, cutoff: datetime, sort: list[str] = ()) -> None:
    """Drop the rows of a stored table with times up to ``cutoff``; the table is partitioned by the date of that time.

    Days before the cut-off's are dropped as a whole, unread.  Only the cut-off's own day is written anew, with the rows
    that are still valid, and only if it holds expired ones.  Earlier versions and their files stay for their readers.
    """
    day = cutoff.date().isoformat()
    gone = [date for date in table.dates() if date < day]
    rows = table.read(dates=[day])
    late = _time(rows, time_column) > ts_lit(cutoff)
    if day in table.dates() and not rows.where(~late).isEmpty():
        table.replace([*gone, day], rows.where(late).drop(table.partition), sort or [time_column])
    elif gone:
        table.replace(gone, None)


def retention_state(table: VersionedTable, name: str, time_column: str, cutoff: datetime) -> DataFrame:
    """One row on what a table holds and what of it is past the cut-off, from the time column alone."""
    rows = table.read()
    time = _time(rows, time_column)
    expired = time <= ts_lit(cutoff)
    return rows.agg(
        F.count("*").alias("rows_before"), F.count_if(expired).alias("rows_expired"), F.min(F.when(~expired, time)).alias("oldest_kept"),
    ).select(F.lit(name).alias("table_name"), "rows_before", "rows_expired", (F.col("rows_before") - F.col("rows_expired")).alias("rows_kept"), "oldest_kept")


def enforce_retention(stored: dict[str, VersionedTable], as_of) -> DataFrame:
    """Expire the rows of every stored table by its own period; returns one row a table on what went and what stays.

    ``stored`` maps names in :data:`RETENTION` to tables, whichever process wrote them.
    """
    report = None
    for name, table in stored.items():
        days, time_column = RETENTION[name]
        cutoff = parse_instant(as_of) - timedelta(days=days)
        state = retention_state(table, name, time_column, cutoff)  # of the version read here, also after the next one
        report = state if report is None else report.unionByName(state)
        expire_rows(table, time_column, cutoff)
    return report


def stored_tables(spark: SparkSession, folder: str) -> dict[str, VersionedTable]:
    """The tables with a retention period under ``folder``."""
    from flowpulse.plans.history import FlowHistory

    history = FlowHistory(spark, folder)
    return {
        "flows": history.flows, **history.rollups,
        "dns_events": VersionedTable(spark, f"{folder}/dns_events", "event_date", lambda rows: utc_date(F.col("event_time"))),
        "external_ip_enrichment": VersionedTable(spark, f"{folder}/external_ip_enrichment", "updated_date", lambda rows: utc_date(F.col("updated_at"))),
    }


def enforce_table_retention(spark: SparkSession, root: str, as_of: str = "2026-04-05T00:00:00Z", period: ReportPeriod | None = None) -> DataFrame:
    """Store flows, rollups, DNS events and external lookups, expire what is past its period, and report each table."""
    from flowpulse.plans.history import FlowHistory

    p = period or period_for(spark)
    folder = new_run_folder(spark, "retention")
    history = FlowHistory(spark, folder, p.bucket_window)
    history.append_flows(tables.read_table(spark, root, "flows"), p.as_of)
    history.extend_rollups(["flow_rollup_5m", "flow_conversation_5m", "flow_rollup_1h", "flow_rollup_1d"])
    stored = stored_tables(spark, folder)
    stored["dns_events"].append(dns.normalize_dns_queries(tables.read_table(spark, root, "dns_queries")), ["client_ip", "answer_ip", "event_time"])
    stored["external_ip_enrichment"].append(tables.read_table(spark, root, "ip_enrichment"), ["ip"])
    return enforce_retention({name: table for name, table in stored.items() if table.exists}, as_of)
