"""Reference SQL (DuckDB) of the device drill-down queries."""

from flowpulse.operators.baselines_sql import CURRENT_HOUR_VS_BASELINE, NEW_EXTERNAL_DESTINATIONS
from flowpulse.operators.reports_sql import conversations, ssh_activity, top_ports
from flowpulse.operators.rollups_sql import conversation_5m_cte
from flowpulse.operators.series_sql import ARRIVAL_DAY, DAY, WINDOW_30S
from flowpulse.operators.sql_fragments import DEVICE

EITHER = f"(src_addr = {DEVICE} OR dst_addr = {DEVICE})"

DEVICE_TOP_CONVERSATIONS = conversations(EITHER, limit=25)
DEVICE_TOP_PORTS = top_ports(f"src_addr = {DEVICE}", limit=20)
DEVICE_SSH_ACTIVITY = ssh_activity(EITHER, limit=25)

DEVICE_FLOW_RATE_SERIES = f"""SELECT {WINDOW_30S} AS window_start, count(*) AS records, count(*) / 30.0 AS rate
FROM flows WHERE {ARRIVAL_DAY} AND {EITHER} GROUP BY 1"""

DEVICE_QUIC_SERIES = f"""WITH {conversation_5m_cte()}
SELECT bucket_start, sum(bytes)::BIGINT AS bytes, sum(bytes) * 8 / 300.0 AS bps FROM c5
WHERE {DAY} AND proto = 'UDP' AND service_port = 443 AND (endpoint_a_addr = {DEVICE} OR endpoint_b_addr = {DEVICE})
GROUP BY bucket_start"""

DEVICE_CURRENT_HOUR_VS_BASELINE = f"SELECT * FROM ({CURRENT_HOUR_VS_BASELINE}) WHERE src_addr = {DEVICE}"

DEVICE_NEW_EXTERNAL_DESTINATIONS = f"""SELECT * FROM ({NEW_EXTERNAL_DESTINATIONS}) WHERE src_addr = {DEVICE}
ORDER BY recent_bytes DESC, dst_addr, proto, dst_port LIMIT 25"""
