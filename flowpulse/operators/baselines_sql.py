"""Reference SQL of the baselines, current-hour comparison and novelty queries."""

from flowpulse.operators.rollups_sql import HOUR_BUCKET, DAY_BUCKET, arrival_rollup_cte, rollup_5m_cte
from flowpulse.operators.sql_fragments import BASELINE_AS_OF, EXT_CURRENT, epoch_s, internal

NOW = BASELINE_AS_OF
HOUR_START = "TIMESTAMPTZ '2026-03-10 23:00:00+00'"
TODAY = "DATE '2026-03-10'"

D1H = f"""{arrival_rollup_cte('r1h', HOUR_BUCKET, NOW)},
d1h AS (
    SELECT bucket_start, src_addr, max(src_name) AS src_name, max(src_device_type) AS src_device_type,
        sum(bytes)::BIGINT AS bytes, sum(packets)::BIGINT AS packets, sum(flows)::BIGINT AS flows
    FROM r1h GROUP BY bucket_start, src_addr
),
hb AS (
    SELECT src_addr, (({epoch_s('bucket_start')} // 3600) % 24)::INTEGER AS hour_of_day,
        max(src_name) AS src_name, max(src_device_type) AS src_device_type, count(*) AS buckets,
        avg(bytes) AS avg_bytes, stddev_pop(bytes) AS stddev_bytes,
        quantile_cont(bytes, 0.5) AS p50_bytes, quantile_cont(bytes, 0.95) AS p95_bytes, max(bytes) AS max_bytes,
        avg(flows) AS avg_flows, quantile_cont(flows, 0.95) AS p95_flows
    FROM d1h WHERE bucket_start < {HOUR_START} AND {internal('src_addr')}
    GROUP BY 1, 2
),
cur AS (
    SELECT d.src_addr, d.src_name, d.bytes, d.flows, coalesce(h.buckets, 0) AS baseline_buckets,
        coalesce(h.avg_bytes, 0) AS avg_bytes, coalesce(h.stddev_bytes, 0) AS stddev_bytes,
        coalesce(h.p95_bytes, 0) AS p95_bytes
    FROM d1h d LEFT JOIN hb h ON h.src_addr = d.src_addr AND h.hour_of_day = 23
    WHERE d.bucket_start = {HOUR_START} AND {internal('d.src_addr')}
),
chb AS (
    SELECT *, CASE WHEN stddev_bytes > 0 THEN (bytes - avg_bytes) / stddev_bytes END AS z_bytes,
        CASE WHEN avg_bytes > 0 THEN bytes / avg_bytes END AS ratio_to_avg,
        CASE WHEN p95_bytes > 0 THEN bytes / p95_bytes END AS ratio_to_p95
    FROM cur
)"""

HOURLY_BASELINE = f"WITH {D1H} SELECT * FROM hb"
BASELINE_COVERAGE = f"""WITH {D1H}
SELECT count(*) AS baseline_rows, count(*) FILTER (WHERE buckets >= 3) AS mature_rows, min(buckets) AS min_buckets,
       max(buckets) AS max_buckets, avg(buckets) AS avg_buckets FROM hb"""
CURRENT_HOUR_VS_BASELINE = f"WITH {D1H} SELECT * FROM chb"
RANK_VS_BASELINE = f"""WITH {D1H}
SELECT row_number() OVER (ORDER BY coalesce(ratio_to_p95, 0) DESC, bytes DESC, src_addr)::INTEGER AS rank,
       src_addr, src_name, bytes, baseline_buckets, p95_bytes, ratio_to_p95, z_bytes
FROM chb ORDER BY rank LIMIT 10"""
VOLUME_ANOMALIES = f"""WITH {D1H}
SELECT src_addr, src_name, bytes, baseline_buckets, avg_bytes, p95_bytes, ratio_to_p95, z_bytes FROM chb
WHERE baseline_buckets >= 3 AND bytes > greatest(2 * p95_bytes, 3 * avg_bytes, 100000000)
ORDER BY bytes DESC, src_addr LIMIT 10"""

DAILY_BASELINE = f"""WITH {arrival_rollup_cte('r1d', DAY_BUCKET, NOW)},
d1d AS (
    SELECT bucket_start, src_addr, max(src_name) AS src_name, max(src_device_type) AS src_device_type,
        sum(bytes)::BIGINT AS bytes, sum(flows)::BIGINT AS flows
    FROM r1d GROUP BY bucket_start, src_addr
)
SELECT src_addr, max(src_name) AS src_name, max(src_device_type) AS src_device_type, count(*) AS days,
       avg(bytes) AS avg_bytes, stddev_pop(bytes) AS stddev_bytes, quantile_cont(bytes, 0.5) AS p50_bytes,
       quantile_cont(bytes, 0.95) AS p95_bytes, max(bytes) AS max_bytes, avg(flows) AS avg_flows,
       quantile_cont(flows, 0.95) AS p95_flows
FROM d1d WHERE bucket_start < {TODAY} AND {internal('src_addr')} GROUP BY src_addr"""

NOVELTY = f"""{rollup_5m_cte(NOW)},
r1h AS (
    SELECT {HOUR_BUCKET.replace('received_at', 'f.received_at')} AS bucket_start, f.src_addr, f.dst_addr, f.proto, f.dst_port
    FROM fl f
),
recent AS (
    SELECT * FROM r5 WHERE bucket_start >= {NOW} - INTERVAL 1 HOUR AND bucket_start <= {NOW} AND {internal('src_addr')}
),
prior AS (
    SELECT * FROM r1h WHERE bucket_start >= {NOW} - INTERVAL 14 DAY AND bucket_start < {NOW} - INTERVAL 1 HOUR
)"""

NEW_DST_PORTS = f"""WITH {NOVELTY},
nports AS (
    SELECT src_addr, proto, dst_port, sum(bytes)::BIGINT AS recent_bytes, sum(flows)::BIGINT AS recent_flows
    FROM recent r WHERE NOT EXISTS (
        SELECT 1 FROM prior p WHERE p.src_addr = r.src_addr AND p.proto = r.proto AND p.dst_port = r.dst_port)
    GROUP BY src_addr, proto, dst_port
)
SELECT * FROM nports"""

NEW_EXTERNAL_DESTINATIONS = f"""WITH {NOVELTY}, {EXT_CURRENT},
ndst AS (
    SELECT src_addr, max(src_name) AS src_name, dst_addr, max(dst_name) AS dst_name, proto, dst_port,
        sum(bytes)::BIGINT AS recent_bytes, sum(flows)::BIGINT AS recent_flows
    FROM recent r WHERE NOT {internal('dst_addr')} AND NOT EXISTS (
        SELECT 1 FROM prior p WHERE p.src_addr = r.src_addr AND p.dst_addr = r.dst_addr AND p.proto = r.proto
            AND p.dst_port = r.dst_port)
    GROUP BY src_addr, dst_addr, proto, dst_port
)
SELECT n.src_addr, n.src_name, n.dst_addr,
       CASE WHEN coalesce(x.as_name, '') <> '' THEN x.as_name ELSE n.dst_name END AS dst_org_or_name,
       n.proto, n.dst_port, n.recent_bytes, n.recent_flows
FROM ndst n LEFT JOIN ext_current x ON x.ip = n.dst_addr"""

SIGNIFICANT = "WHERE recent_bytes > 1048576 OR recent_flows >= 10"
SIGNIFICANT_NEW_PORTS = f"SELECT * FROM ({NEW_DST_PORTS}) {SIGNIFICANT} ORDER BY recent_bytes DESC, src_addr, proto, dst_port LIMIT 10"
SIGNIFICANT_NEW_DESTINATIONS = (
    f"SELECT * FROM ({NEW_EXTERNAL_DESTINATIONS}) {SIGNIFICANT} "
    "ORDER BY recent_bytes DESC, src_addr, dst_addr, proto, dst_port LIMIT 10"
)

BASELINE_RISK = f"""SELECT ((CASE WHEN a.n > 0 THEN 20 ELSE 0 END) + least(20, 3 * d.n) + least(15, 2 * p.n))::INTEGER AS risk_score,
       a.n AS volume_anomalies, d.n AS new_destinations, p.n AS new_ports, c.mature_rows = 0 AS baseline_immature
FROM (SELECT count(*) AS n FROM ({VOLUME_ANOMALIES})) a, (SELECT count(*) AS n FROM ({SIGNIFICANT_NEW_DESTINATIONS})) d,
     (SELECT count(*) AS n FROM ({SIGNIFICANT_NEW_PORTS})) p, ({BASELINE_COVERAGE}) c"""

RECENT_TOP_DEVICES = f"""WITH {rollup_5m_cte(NOW)}
SELECT src_addr, max(src_name) AS src_name, max(src_device_type) AS src_device_type, sum(bytes)::BIGINT AS bytes,
       sum(packets)::BIGINT AS packets, sum(flows)::BIGINT AS flows
FROM r5 WHERE bucket_start >= {NOW} - INTERVAL 1 HOUR AND bucket_start <= {NOW} AND {internal('src_addr')}
GROUP BY src_addr ORDER BY bytes DESC, src_addr LIMIT 10"""


def readable(x: str) -> str:
    units = [("TiB", 4), ("GiB", 3), ("MiB", 2), ("KiB", 1)]
    larger = " ".join(f"WHEN {x} >= {1024**n} THEN printf('%.2f {unit}', round_even(({x})::DOUBLE / {1024**n}, 2))" for unit, n in units)
    return f"CASE {larger} ELSE printf('%.2f B', round_even(({x})::DOUBLE, 2)) END"


BASELINE_FINDINGS = f"""SELECT 'volume' AS type, src_addr, '' AS dst_addr, '' AS proto, 0 AS dst_port, bytes, {readable('bytes')} AS size,
    {readable('avg_bytes')} AS avg_size, {readable('p95_bytes')} AS p95_size
FROM ({CURRENT_HOUR_VS_BASELINE}) WHERE baseline_buckets >= 3 AND bytes > greatest(2 * p95_bytes, 3 * avg_bytes, 100000000)
UNION ALL SELECT 'new_port', src_addr, '', proto, dst_port, recent_bytes, {readable('recent_bytes')}, '', '' FROM ({NEW_DST_PORTS}) {SIGNIFICANT}
UNION ALL SELECT 'new_destination', src_addr, dst_addr, proto, dst_port, recent_bytes, {readable('recent_bytes')}, '', ''
FROM ({NEW_EXTERNAL_DESTINATIONS}) {SIGNIFICANT}"""
