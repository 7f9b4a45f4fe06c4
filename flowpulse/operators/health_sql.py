"""Reference SQL of the freshness and volume checks."""

from flowpulse.operators.rollups_sql import DAY_BUCKET, HOUR_BUCKET, slices
from flowpulse.operators.sql_fragments import AS_OF, EXT_CURRENT, INV_CURRENT, epoch_s, flows_until

INGEST_HEALTH = f"""SELECT max(received_at) AS latest_received_at,
       {epoch_s(AS_OF)} - {epoch_s('max(received_at)')} AS ingest_lag_seconds,
       count(DISTINCT sampler_address) FILTER (WHERE received_at > {AS_OF} - INTERVAL 15 MINUTE) AS exporters_15m,
       count(*) FILTER (WHERE received_at > {AS_OF} - INTERVAL 15 MINUTE) AS rows_15m,
       coalesce({epoch_s(AS_OF)} - {epoch_s('max(received_at)')} > 300, TRUE) AS stale
FROM flows WHERE received_at > {AS_OF} - INTERVAL 1 DAY AND received_at <= {AS_OF}"""

# Row counts and bytes only need the grouping keys, not the names.
_TABLES = f"""{flows_until()}, {slices()},
r5 AS (SELECT bucket_start, sum(sb) AS bytes FROM sl GROUP BY bucket_start, src_addr, dst_addr, proto, dst_port),
c5 AS (SELECT bucket_start, sum(sb) AS bytes FROM sl
       GROUP BY bucket_start, least(src_addr, dst_addr), greatest(src_addr, dst_addr), proto, least(src_port, dst_port)),
r1h AS (SELECT {HOUR_BUCKET} AS bucket_start, sum(bytes) AS bytes FROM fl GROUP BY 1, src_addr, dst_addr, proto, dst_port),
r1d AS (SELECT {DAY_BUCKET} AS bucket_start, sum(bytes) AS bytes FROM fl GROUP BY 1, src_addr, dst_addr, proto, dst_port)"""


def _state(name: str, table: str, as_ts: bool = False) -> str:
    b = "bucket_start::TIMESTAMP AT TIME ZONE 'UTC'" if as_ts else "bucket_start"
    return (f"SELECT '{name}' AS table_name, count(*) AS rows, min({b}) AS first_bucket, max({b}) AS last_bucket, "
            f"coalesce(sum(bytes), 0)::BIGINT AS bytes FROM {table}")


ROLLUP_HEALTH = f"""WITH {_TABLES}
{_state('flow_rollup_5m', 'r5')} UNION ALL {_state('flow_conversation_5m', 'c5')} UNION ALL
{_state('flow_rollup_1h', 'r1h')} UNION ALL {_state('flow_rollup_1d', 'r1d', True)}"""


def _fresh(name: str, table: str, healthy: bool, as_ts: bool = False) -> str:
    b = "bucket_start::TIMESTAMP AT TIME ZONE 'UTC'" if as_ts else "bucket_start"
    age = f"({epoch_s(AS_OF)} - {epoch_s(f'max({b})')})"
    flag = f"coalesce({age} <= 900, FALSE)" if healthy else "NULL::BOOLEAN"
    return f"SELECT '{name}' AS table_name, max({b}) AS last_bucket, {age} AS age_seconds, count(*) AS rows, {flag} AS healthy FROM {table}"


ROLLUP_FRESHNESS = f"""WITH {_TABLES}
{_fresh('flow_rollup_5m', 'r5', True)} UNION ALL {_fresh('flow_rollup_1h', 'r1h', False)} UNION ALL
{_fresh('flow_rollup_1d', 'r1d', False, True)}"""

TABLE_COUNTS = f"""WITH {_TABLES}
SELECT 'flows' AS table_name, count(*) AS rows, coalesce(sum(bytes), 0)::BIGINT AS bytes FROM fl UNION ALL
SELECT 'flow_rollup_5m', count(*), coalesce(sum(bytes), 0)::BIGINT FROM r5 UNION ALL
SELECT 'flow_rollup_1h', count(*), coalesce(sum(bytes), 0)::BIGINT FROM r1h UNION ALL
SELECT 'flow_rollup_1d', count(*), coalesce(sum(bytes), 0)::BIGINT FROM r1d"""

INVENTORY_HEALTH = f"""WITH {INV_CURRENT}
SELECT count(*) AS devices, max(latest_updated_at) FILTER (WHERE latest_updated_at <= {AS_OF}) AS latest_update,
       {epoch_s(AS_OF)} - {epoch_s(f'max(latest_updated_at) FILTER (WHERE latest_updated_at <= {AS_OF})')} AS update_age_seconds
FROM inv_current"""

ENRICHMENT_COVERAGE = f"""WITH {EXT_CURRENT},
dns AS (SELECT event_time FROM dns_queries, LATERAL (SELECT unnest(CASE WHEN len(coalesce(answers, [])) > 0
        THEN answers ELSE [''] END)))
SELECT (SELECT count(*) FROM ext_current) AS enriched_ips, (SELECT count(DISTINCT asn) FROM ext_current) AS distinct_asns,
       (SELECT count(*) FROM ext_current WHERE reverse_dns <> '') AS with_ptr, (SELECT count(*) FROM dns) AS dns_rows,
       (SELECT max(event_time) FROM dns) AS latest_dns_event"""


# Refresh of empty tables at the report clock: 5m and conversation buckets from
# as_of - 36 h (2026-03-09 12:00); hourly and daily windows start at the oldest
# stored arrival, since their look-backs (14 and 60 days) reach before it.
REFRESH_ROLLUPS = f"""WITH {_TABLES},
r5w AS (SELECT * FROM r5 WHERE bucket_start >= TIMESTAMPTZ '2026-03-09 12:00:00+00'),
c5w AS (SELECT * FROM c5 WHERE bucket_start >= TIMESTAMPTZ '2026-03-09 12:00:00+00')
{_state('flow_rollup_5m', 'r5w')} UNION ALL {_state('flow_conversation_5m', 'c5w')} UNION ALL
{_state('flow_rollup_1h', 'r1h')} UNION ALL {_state('flow_rollup_1d', 'r1d', True)}"""

STREAM_ROLLUPS = ROLLUP_HEALTH
