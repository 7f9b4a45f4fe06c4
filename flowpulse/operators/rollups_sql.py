"""Reference SQL of the spreading and the rollups.

Slices are computed with 128-bit products and an explicit half-to-even rule.
"""

from flowpulse.operators.sql_fragments import AS_OF, epoch_s, fe, ts_from_s

W0 = 1772323200  # 2026-03-01 00:00:00 UTC, first bucket start of the rollup window
W1 = 1773187200  # 2026-03-11 00:00:00 UTC, end of the rollup window


def slices(source: str = "fl") -> str:
    """CTE ``sl``: one row per (flow, five-minute bucket) with positive overlap."""
    return f"""iv AS (
    SELECT *,
        CASE WHEN flow_end > flow_start THEN flow_start ELSE received_at END AS i_start,
        CASE WHEN flow_end > flow_start THEN flow_end ELSE received_at + INTERVAL 1 SECOND END AS i_end
    FROM {source}
),
ivs AS (SELECT *, {epoch_s('i_start')} AS s, {epoch_s('i_end')} AS e FROM iv),
bk AS (
    SELECT *, unnest(generate_series(greatest(s - (s % 300), {W0}), least(e - (e % 300), {W1} - 300), 300)) AS b
    FROM ivs WHERE greatest(s - (s % 300), {W0}) <= least(e - (e % 300), {W1} - 300)
),
ov AS (SELECT *, least(e, b + 300) - greatest(s, b) AS o, greatest(1, e - s) AS dur FROM bk),
sl AS (
    SELECT *, {ts_from_s('b')} AS bucket_start,
        (bytes::HUGEINT * o) // dur + CASE WHEN 2 * ((bytes::HUGEINT * o) % dur) > dur
            OR (2 * ((bytes::HUGEINT * o) % dur) = dur AND ((bytes::HUGEINT * o) // dur) % 2 = 1) THEN 1 ELSE 0 END AS sb,
        (packets::HUGEINT * o) // dur + CASE WHEN 2 * ((packets::HUGEINT * o) % dur) > dur
            OR (2 * ((packets::HUGEINT * o) % dur) = dur AND ((packets::HUGEINT * o) // dur) % 2 = 1) THEN 1 ELSE 0 END AS sp
    FROM ov WHERE o > 0
)"""


SPREAD_FLOWS_5M = f"""WITH fl AS (SELECT * FROM flows WHERE received_at <= {AS_OF}), {slices()}
SELECT received_at, flow_start, flow_end, src_addr, dst_addr, proto, dst_port, bucket_start,
       sb::BIGINT AS bytes, sp::BIGINT AS packets FROM sl"""


def rollup_5m_cte(as_of: str = AS_OF) -> str:
    return f"""{fe(as_of)}, {slices('fe')},
r5 AS (
    SELECT bucket_start, src_addr, max(src_name) AS src_name, max(src_device_type) AS src_device_type,
        dst_addr, max(dst_name) AS dst_name, max(dst_device_type) AS dst_device_type, proto, dst_port,
        sum(sb)::BIGINT AS bytes, sum(sp)::BIGINT AS packets, count(*) AS flows,
        min(i_start) AS first_seen, max(i_end) AS last_seen
    FROM sl GROUP BY bucket_start, src_addr, dst_addr, proto, dst_port
)"""


def conversation_5m_cte(as_of: str = AS_OF) -> str:
    return f"""{fe(as_of)}, {slices('fe')},
cv AS (
    SELECT *, CASE WHEN src_addr <= dst_addr THEN src_addr ELSE dst_addr END AS a_addr,
        CASE WHEN src_addr <= dst_addr THEN src_name ELSE dst_name END AS a_name,
        CASE WHEN src_addr <= dst_addr THEN src_device_type ELSE dst_device_type END AS a_type,
        CASE WHEN src_addr <= dst_addr THEN dst_addr ELSE src_addr END AS b_addr,
        CASE WHEN src_addr <= dst_addr THEN dst_name ELSE src_name END AS b_name,
        CASE WHEN src_addr <= dst_addr THEN dst_device_type ELSE src_device_type END AS b_type,
        CASE WHEN src_port > 32767 AND dst_port <= 32767 THEN dst_port
             WHEN dst_port > 32767 AND src_port <= 32767 THEN src_port
             ELSE least(src_port, dst_port) END AS service_port
    FROM sl
),
c5 AS (
    SELECT bucket_start, a_addr AS endpoint_a_addr, max(a_name) AS endpoint_a_name, max(a_type) AS endpoint_a_device_type,
        b_addr AS endpoint_b_addr, max(b_name) AS endpoint_b_name, max(b_type) AS endpoint_b_device_type,
        proto, service_port, sum(sb)::BIGINT AS bytes, sum(sp)::BIGINT AS packets, count(*) AS flows,
        min(i_start) AS first_seen, max(i_end) AS last_seen
    FROM cv GROUP BY bucket_start, a_addr, b_addr, proto, service_port
)"""


def arrival_rollup_cte(name: str, bucket: str, as_of: str = AS_OF) -> str:
    return f"""{fe(as_of)},
{name} AS (
    SELECT {bucket} AS bucket_start, src_addr, max(src_name) AS src_name, max(src_device_type) AS src_device_type,
        dst_addr, max(dst_name) AS dst_name, max(dst_device_type) AS dst_device_type, proto, dst_port,
        sum(bytes)::BIGINT AS bytes, sum(packets)::BIGINT AS packets, count(*) AS flows,
        min(received_at) AS first_seen, max(received_at) AS last_seen
    FROM fe GROUP BY 1, src_addr, dst_addr, proto, dst_port
)"""


HOUR_BUCKET = ts_from_s(f"{epoch_s('received_at')} - ({epoch_s('received_at')} % 3600)")
DAY_BUCKET = f"(DATE '1970-01-01' + ({epoch_s('received_at')} // 86400)::INTEGER)"

ROLLUP_5M = f"WITH {rollup_5m_cte()} SELECT * FROM r5"
CONVERSATION_5M = f"WITH {conversation_5m_cte()} SELECT * FROM c5"
ROLLUP_1H = f"WITH {arrival_rollup_cte('r1h', HOUR_BUCKET)} SELECT * FROM r1h"
ROLLUP_1D = f"WITH {arrival_rollup_cte('r1d', DAY_BUCKET)} SELECT * FROM r1d"


def device_rollup(cte: str, table: str) -> str:
    return f"""WITH {cte}
SELECT bucket_start, src_addr, max(src_name) AS src_name, max(src_device_type) AS src_device_type,
       sum(bytes)::BIGINT AS bytes, sum(packets)::BIGINT AS packets, sum(flows)::BIGINT AS flows
FROM {table} GROUP BY bucket_start, src_addr"""


DEVICE_ROLLUP_5M = device_rollup(rollup_5m_cte(), "r5")
DEVICE_ROLLUP_1H = device_rollup(arrival_rollup_cte("r1h", HOUR_BUCKET), "r1h")
DEVICE_ROLLUP_1D = device_rollup(arrival_rollup_cte("r1d", DAY_BUCKET), "r1d")

CONVERSATIONS_BIDIRECTIONAL = CONVERSATION_5M
