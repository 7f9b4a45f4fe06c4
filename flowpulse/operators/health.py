"""Freshness and volume checks over the flow table, rollups and lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowpulse.functions.timeparts import date_as_timestamp, seconds_between, ts_lit

# Ingest is stale when the newest arrival is more than 5 minutes old.
STALE_LAG_SECONDS = 300
# The 5-minute rollup is healthy while its newest bucket is at most 15 minutes old.
ROLLUP_STALE_SECONDS = 900


def ingest_health(flows: DataFrame, as_of) -> DataFrame:
    """Newest arrival within a day of ``as_of``, its lag, and exporters and rows of
    the last fifteen minutes.  Stale when the lag is unknown or above 300 s."""
    now = ts_lit(as_of)
    rows = flows.where((F.col("received_at") > now - F.expr("INTERVAL 1 DAY")) & (F.col("received_at") <= now))
    recent = F.col("received_at") > now - F.expr("INTERVAL 15 MINUTES")
    agg = rows.agg(
        F.max("received_at").alias("latest_received_at"),
        F.count_distinct(F.when(recent, F.col("sampler_address"))).alias("exporters_15m"),
        F.count_if(recent).alias("rows_15m"),
    )
    lag = seconds_between(now, F.col("latest_received_at"))
    return agg.select(
        "latest_received_at", lag.alias("ingest_lag_seconds"), "exporters_15m", "rows_15m",
        (lag.isNull() | (lag > STALE_LAG_SECONDS)).alias("stale"),
    )


def _as_timestamp(col: str, df: DataFrame) -> F.Column:
    dtype = df.schema[col].dataType
    return date_as_timestamp(F.col(col)) if isinstance(dtype, T.DateType) else F.col(col)


def _table_state(name: str, df: DataFrame) -> DataFrame:
    b = _as_timestamp("bucket_start", df)
    return df.agg(
        F.count(F.lit(1)).alias("rows"), F.min(b).alias("first_bucket"), F.max(b).alias("last_bucket"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("long").alias("bytes"),
    ).select(F.lit(name).alias("table_name"), "rows", "first_bucket", "last_bucket", "bytes")


def rollup_health(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows, first and last bucket (dates at midnight UTC) and bytes."""
    out = None
    for name, df in tables.items():
        state = _table_state(name, df)
        out = state if out is None else out.unionByName(state)
    return out


def rollup_freshness(tables: dict[str, DataFrame], as_of, healthy_table: str = "flow_rollup_5m") -> DataFrame:
    now = ts_lit(as_of)
    out = None
    for name, df in tables.items():
        b = _as_timestamp("bucket_start", df)
        state = df.agg(F.max(b).alias("last_bucket"), F.count(F.lit(1)).alias("rows"))
        age = seconds_between(now, F.col("last_bucket"))
        healthy = F.coalesce(age <= ROLLUP_STALE_SECONDS, F.lit(False)) if name == healthy_table else F.lit(None).cast("boolean")
        state = state.select(F.lit(name).alias("table_name"), "last_bucket", age.alias("age_seconds"), "rows", healthy.alias("healthy"))
        out = state if out is None else out.unionByName(state)
    return out


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in tables.items():
        state = df.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("bytes"), F.lit(0)).cast("long").alias("bytes")).select(
            F.lit(name).alias("table_name"), "rows", "bytes")
        out = state if out is None else out.unionByName(state)
    return out


def inventory_health(inv_current: DataFrame, as_of) -> DataFrame:
    now = ts_lit(as_of)
    agg = inv_current.agg(
        F.count(F.lit(1)).alias("devices"),
        F.max(F.when(F.col("latest_updated_at") <= now, F.col("latest_updated_at"))).alias("latest_update"),
    )
    return agg.select("devices", "latest_update", seconds_between(now, F.col("latest_update")).alias("update_age_seconds"))


def enrichment_coverage(ext_current: DataFrame, dns_events: DataFrame) -> DataFrame:
    ext = ext_current.agg(
        F.count(F.lit(1)).alias("enriched_ips"),
        F.count_distinct("asn").alias("distinct_asns"),
        F.count_if(F.col("reverse_dns") != "").alias("with_ptr"),
    )
    dns = dns_events.agg(F.count(F.lit(1)).alias("dns_rows"), F.max("event_time").alias("latest_dns_event"))
    return ext.crossJoin(dns)
