"""Reference SQL of the jobs on stored tables: computed from all flows at once, as if none had ever expired."""

from flowpulse.operators.dns_attribution_sql import NORMALIZE_DNS_QUERIES
from flowpulse.operators.rollups_sql import CONVERSATION_5M, DAY_BUCKET, HOUR_BUCKET, ROLLUP_1D, ROLLUP_1H, ROLLUP_5M, slices
from flowpulse.operators.sql_fragments import AS_OF, internal

BUSY_HOURS = f"""WITH hours AS (
    SELECT src_addr, {DAY_BUCKET} AS day, hour({HOUR_BUCKET})::INTEGER AS h, sum(bytes)::BIGINT AS bytes, count(*) AS flows
    FROM flows WHERE received_at <= {AS_OF} AND {internal('src_addr')} GROUP BY 1, 2, 3
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY src_addr, day ORDER BY bytes DESC, h) AS place FROM hours)
SELECT src_addr, day, sum(bytes)::BIGINT AS bytes, sum(flows)::BIGINT AS flows,
    max(h) FILTER (place = 1) AS busiest_hour, max(bytes) FILTER (place = 1) AS busiest_hour_bytes
FROM ranked GROUP BY 1, 2"""

CAPACITY_UNTIL = "TIMESTAMPTZ '2026-03-10 18:00:00+00'"
SITE_CAPACITY = f"""WITH fl AS (SELECT * FROM flows WHERE received_at <= {CAPACITY_UNTIL}), {slices()},
totals AS (
    SELECT bucket_start, sum(sb)::BIGINT AS bytes,
        CASE WHEN {internal('src_addr')} AND {internal('dst_addr')} THEN 'INTERNAL' WHEN {internal('src_addr')} THEN 'OUTBOUND'
             WHEN {internal('dst_addr')} THEN 'INBOUND' ELSE 'OTHER' END AS direction
    FROM sl WHERE bucket_start < {CAPACITY_UNTIL} GROUP BY ALL
),
buckets AS (SELECT unnest(generate_series(TIMESTAMPTZ '2026-03-01 00:00:00+00', {CAPACITY_UNTIL} - INTERVAL 5 MINUTE, INTERVAL 5 MINUTE)) AS bucket_start),
present AS (SELECT DISTINCT bucket_start::DATE AS day, direction FROM totals),
rates AS (
    SELECT p.day, p.direction, b.bucket_start, coalesce(t.bytes, 0) AS bytes, coalesce(t.bytes, 0) * 8 / 300 AS bps
    FROM present p JOIN buckets b ON b.bucket_start::DATE = p.day LEFT JOIN totals t ON t.bucket_start = b.bucket_start AND t.direction = p.direction
)
SELECT day, direction, sum(bytes)::BIGINT AS bytes, avg(bps) AS avg_bps, quantile_cont(bps, 0.95) AS p95_bps, max(bps) AS peak_bps,
    arg_max(bucket_start, (bps, -epoch_us(bucket_start))) AS peak_at
FROM rates GROUP BY 1, 2"""


def _state(name: str, rows: str, time: str, days: int) -> str:
    cutoff = f"(TIMESTAMPTZ '2026-04-05 00:00:00+00' - INTERVAL {days} DAY)"
    return f"""SELECT '{name}' AS table_name, count(*) AS rows_before, count(*) FILTER ({time} <= {cutoff}) AS rows_expired,
    count(*) FILTER ({time} > {cutoff}) AS rows_kept, min({time}) FILTER ({time} > {cutoff}) AS oldest_kept FROM ({rows})"""


TABLE_RETENTION = "\nUNION ALL ".join([
    _state("flows", f"SELECT * FROM flows WHERE received_at <= {AS_OF}", "received_at", 7),
    _state("flow_rollup_5m", ROLLUP_5M, "bucket_start", 30),
    _state("flow_conversation_5m", CONVERSATION_5M, "bucket_start", 30),
    _state("flow_rollup_1h", ROLLUP_1H, "bucket_start", 180),
    _state("flow_rollup_1d", ROLLUP_1D, "bucket_start::TIMESTAMPTZ", 365),
    _state("dns_events", NORMALIZE_DNS_QUERIES, "event_time", 30),
    _state("external_ip_enrichment", "SELECT * FROM ip_enrichment", "updated_at", 30),
])

DAILY_NEW_CONTACTS = f"""WITH used AS (
    SELECT DISTINCT {DAY_BUCKET} AS day, src_addr, dst_addr, proto, dst_port FROM flows WHERE received_at <= {AS_OF} AND {internal('src_addr')}
),
uses AS (
    SELECT 'destination' AS kind, * FROM used WHERE NOT {internal('dst_addr')}
    UNION ALL SELECT DISTINCT 'port', day, src_addr, '', proto, dst_port FROM used
),
marked AS (
    SELECT *, NOT EXISTS (
        SELECT 1 FROM uses b WHERE b.kind = a.kind AND b.src_addr = a.src_addr AND b.dst_addr = a.dst_addr AND b.proto = a.proto
            AND b.dst_port = a.dst_port AND b.day < a.day AND b.day >= a.day - 14) AS is_new
    FROM uses a
)
SELECT day, src_addr, count(*) FILTER (kind = 'destination') AS destinations, count(*) FILTER (kind = 'destination' AND is_new) AS new_destinations,
    count(*) FILTER (kind = 'port') AS ports, count(*) FILTER (kind = 'port' AND is_new) AS new_ports
FROM marked GROUP BY 1, 2"""
