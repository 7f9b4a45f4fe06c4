"""Reference SQL of the dashboard series, mixes and wallboard rates."""

from flowpulse.operators.reports_sql import DIRECTION
from flowpulse.operators.rollups_sql import conversation_5m_cte, rollup_5m_cte
from flowpulse.operators.sql_fragments import DAY_SINCE, DEVICE, SINCE, UNTIL, WALL_SINCE, epoch_s, ts_from_s

DAY = f"bucket_start >= {DAY_SINCE} AND bucket_start < {UNTIL}"
FULL = f"bucket_start >= {SINCE} AND bucket_start < {UNTIL}"
WALL = f"bucket_start >= {WALL_SINCE} AND bucket_start < {UNTIL}"

THROUGHPUT_SERIES = f"""WITH {rollup_5m_cte()}
SELECT bucket_start, sum(bytes)::BIGINT AS bytes, sum(bytes) * 8 / 300.0 AS bps FROM r5
WHERE {DAY} AND (src_addr = {DEVICE} OR dst_addr = {DEVICE}) GROUP BY bucket_start"""

SOURCE_THROUGHPUT_SERIES = f"""WITH {rollup_5m_cte()}
SELECT bucket_start, sum(bytes)::BIGINT AS bytes, sum(bytes) * 8 / 300.0 AS bps FROM r5
WHERE {DAY} AND src_addr = {DEVICE} GROUP BY bucket_start"""

PACKET_RATE_SERIES = f"""WITH {rollup_5m_cte()}
SELECT bucket_start, sum(packets)::BIGINT AS packets, sum(packets) / 300.0 AS pps FROM r5 WHERE {FULL} GROUP BY bucket_start"""

QUIC_SERIES = f"""WITH {conversation_5m_cte()}
SELECT bucket_start, sum(bytes)::BIGINT AS bytes, sum(bytes) * 8 / 300.0 AS bps FROM c5
WHERE {FULL} AND proto = 'UDP' AND service_port = 443 GROUP BY bucket_start"""

WINDOW_30S = ts_from_s(f"{epoch_s('received_at')} - ({epoch_s('received_at')} % 30)")
ARRIVAL_DAY = f"received_at >= {DAY_SINCE} AND received_at < {UNTIL}"

FLOW_RATE_SERIES = f"""SELECT {WINDOW_30S} AS window_start, count(*) AS records, count(*) / 30.0 AS rate
FROM flows WHERE {ARRIVAL_DAY} GROUP BY 1"""

EXPORTER_SERIES = f"""SELECT {WINDOW_30S} AS window_start, count(DISTINCT sampler_address) AS exporters
FROM flows WHERE {ARRIVAL_DAY} GROUP BY 1"""

LATEST_BUCKET_STATS = f"""WITH {conversation_5m_cte()},
r5 AS (SELECT bucket_start, src_addr, dst_addr, proto, dst_port, sum(sb) AS bytes, sum(sp) AS packets FROM sl
       GROUP BY bucket_start, src_addr, dst_addr, proto, dst_port)
SELECT (SELECT max(bucket_start) FROM r5) AS bucket_start,
       coalesce((SELECT sum(bytes) FROM r5 WHERE bucket_start = (SELECT max(bucket_start) FROM r5)), 0) * 8 / 300.0 AS bps,
       coalesce((SELECT sum(packets) FROM r5 WHERE bucket_start = (SELECT max(bucket_start) FROM r5)), 0) / 300.0 AS pps,
       coalesce((SELECT sum(flows) FROM c5 WHERE bucket_start = (SELECT max(bucket_start) FROM c5)), 0)::BIGINT
           AS conversation_flows"""


def _percent(group: str, source: str, where: str, limit: str = "") -> str:
    return f"""SELECT {group}, bytes, CASE WHEN total > 0 THEN round_even(100.0 * bytes / total, 1) END AS percent
FROM (SELECT {group}, bytes, sum(bytes) OVER () AS total FROM
      (SELECT {group}, sum(bytes)::BIGINT AS bytes FROM {source} WHERE {where} GROUP BY 1))
{limit}"""


DIRECTION_MIX = f"WITH {rollup_5m_cte()}, rd AS (SELECT *, {DIRECTION} AS direction FROM r5) " + _percent("direction", "rd", DAY)
PROTOCOL_MIX = f"WITH {rollup_5m_cte()} " + _percent("proto", "r5", DAY, "ORDER BY bytes DESC, proto LIMIT 6")
SERVICE_MIX = (
    f"WITH {conversation_5m_cte()}, cs AS (SELECT *, proto || '/' || service_port::VARCHAR AS service FROM c5) "
    + _percent("service", "cs", f"{DAY} AND service_port <> 0", "ORDER BY bytes DESC, service LIMIT 6")
)

TOP_TALKER_RATES = f"""WITH {rollup_5m_cte()}
SELECT CASE WHEN src_name <> '' THEN src_name ELSE src_addr END AS label, sum(bytes)::BIGINT AS bytes,
       sum(bytes) * 8 / 300.0 AS nominal_bps, sum(bytes) * 8 / 21600.0 AS avg_bps
FROM r5 WHERE {WALL} GROUP BY 1 ORDER BY bytes DESC, label LIMIT 8"""

TOP_SERVICE_RATES = f"""WITH {rollup_5m_cte()}
SELECT proto || '/' || dst_port::VARCHAR AS service, sum(bytes)::BIGINT AS bytes,
       sum(bytes) * 8 / 300.0 AS nominal_bps, sum(bytes) * 8 / 21600.0 AS avg_bps
FROM r5 WHERE {WALL} GROUP BY 1 ORDER BY bytes DESC, service LIMIT 8"""

SITE_THROUGHPUT_SERIES = f"""WITH {rollup_5m_cte()}
SELECT bucket_start, sum(bytes)::BIGINT AS bytes, sum(bytes) * 8 / 300.0 AS bps FROM r5 WHERE {DAY} GROUP BY bucket_start ORDER BY bucket_start"""
