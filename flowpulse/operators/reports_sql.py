"""Reference SQL of the top-k reports and the flow overview."""

from flowpulse.operators.sql_fragments import AS_OF, DEVICE, SINCE, UNTIL, fe, fx, internal

RANGE = f"received_at >= {SINCE} AND received_at < {UNTIL}"
OUTBOUND = f"{internal('src_addr')} AND NOT {internal('dst_addr')}"

TOP_TALKERS = f"""WITH {fx()}
SELECT src_name, src_addr, src_device_type, sum(bytes)::BIGINT AS bytes, sum(packets)::BIGINT AS packets,
       count(*) AS flows
FROM fx WHERE {RANGE} GROUP BY src_addr, src_name, src_device_type
ORDER BY bytes DESC, src_addr LIMIT 10"""

TOP_DESTINATIONS = f"""WITH {fx()}
SELECT dst_org_or_name, dst_addr, dst_device_type, dst_asn, dst_as_name, dst_country_code, dst_reverse_dns,
       sum(bytes)::BIGINT AS bytes, sum(packets)::BIGINT AS packets, count(*) AS flows
FROM fx WHERE {RANGE}
GROUP BY dst_addr, dst_org_or_name, dst_device_type, dst_asn, dst_as_name, dst_country_code, dst_reverse_dns
ORDER BY bytes DESC, dst_addr LIMIT 10"""


def conversations(where: str, packets: bool = True, limit: int = 10) -> str:
    extra = "dst_asn, dst_country_code, " if packets else ""
    pk = "sum(packets)::BIGINT AS packets, " if packets else ""
    return f"""WITH {fx()}
SELECT src_name, src_addr, dst_org_or_name, dst_addr, proto, dst_port, {extra}sum(bytes)::BIGINT AS bytes, {pk}
       count(*) AS flows
FROM fx WHERE {RANGE} AND {where}
GROUP BY src_addr, src_name, dst_addr, dst_org_or_name, proto, dst_port, dst_asn, dst_country_code
ORDER BY bytes DESC, src_addr, dst_addr, proto, dst_port LIMIT {limit}"""


TOP_CONVERSATIONS = conversations("TRUE")
LARGE_OUTBOUND = conversations(OUTBOUND)
NONSTANDARD_EXTERNAL_PORTS = conversations(f"{OUTBOUND} AND dst_port NOT IN (80, 443, 53, 123, 22)", packets=False)


def ssh_activity(where: str = "TRUE", limit: int = 10) -> str:
    return f"""WITH {fx()}
SELECT src_name, src_addr, dst_org_or_name, dst_addr, proto, src_port, dst_port, sum(bytes)::BIGINT AS bytes,
       sum(packets)::BIGINT AS packets, count(*) AS flows
FROM fx WHERE {RANGE} AND (src_port = 22 OR dst_port = 22) AND {where}
GROUP BY src_addr, src_name, dst_addr, dst_org_or_name, proto, src_port, dst_port
ORDER BY bytes DESC, src_addr, dst_addr, proto, src_port, dst_port LIMIT {limit}"""


def top_ports(where: str = "TRUE", limit: int = 10) -> str:
    return f"""SELECT proto, dst_port, sum(bytes)::BIGINT AS bytes, sum(packets)::BIGINT AS packets, count(*) AS flows,
       count(DISTINCT src_addr) AS unique_sources, count(DISTINCT dst_addr) AS unique_destinations
FROM flows WHERE {RANGE} AND {where} GROUP BY proto, dst_port ORDER BY bytes DESC, proto, dst_port LIMIT {limit}"""


SSH_ACTIVITY = ssh_activity()
TOP_PORTS = top_ports()

TOP_INTERNAL_SOURCES = f"""WITH {fe()}
SELECT src_name, src_addr, src_device_type, src_vendor, sum(bytes)::BIGINT AS bytes, sum(packets)::BIGINT AS packets,
       count(*) AS flows
FROM fe WHERE {RANGE} AND {internal('src_addr')}
GROUP BY src_addr, src_name, src_device_type, src_vendor ORDER BY bytes DESC, src_addr LIMIT 20"""

HIGH_FLOW_COUNT_SOURCES = f"""WITH {fe()}
SELECT src_name, src_addr, count(*) AS flows, sum(bytes)::BIGINT AS bytes
FROM fe WHERE {RANGE} AND {internal('src_addr')}
GROUP BY src_addr, src_name ORDER BY flows DESC, bytes DESC, src_addr LIMIT 25"""

QUIC_BY_DEVICE = f"""WITH {fe()}
SELECT src_name, src_addr, sum(bytes)::BIGINT AS bytes, sum(packets)::BIGINT AS packets, count(*) AS flows
FROM fe WHERE {RANGE} AND {internal('src_addr')} AND proto = 'UDP' AND (src_port = 443 OR dst_port = 443)
GROUP BY src_addr, src_name ORDER BY bytes DESC, src_addr LIMIT 25"""

DEVICE_EXTERNAL_DESTINATIONS = f"""WITH {fx()}
SELECT dst_org_or_name, dst_addr, proto, dst_port, sum(bytes)::BIGINT AS bytes, sum(packets)::BIGINT AS packets,
       count(*) AS flows
FROM fx WHERE {RANGE} AND src_addr = {DEVICE} AND NOT {internal('dst_addr')}
GROUP BY dst_addr, dst_org_or_name, proto, dst_port ORDER BY bytes DESC, dst_addr, proto, dst_port LIMIT 25"""

ACTIVE_DEVICES = f"""SELECT src_addr, sum(bytes)::BIGINT AS bytes FROM flows
WHERE received_at > {AS_OF} - INTERVAL 24 HOUR AND received_at <= {AS_OF} AND {internal('src_addr')}
GROUP BY src_addr ORDER BY bytes DESC, src_addr"""

RECENT_FLOWS = f"""WITH {fx()}
SELECT received_at, src_name, src_addr, src_port, dst_org_or_name, dst_addr, dst_port, proto, bytes, packets
FROM fx WHERE {RANGE}
ORDER BY received_at DESC, src_addr, dst_addr, proto, src_port, dst_port, bytes, packets LIMIT 50"""

LAST_15M = f"received_at > {AS_OF} - INTERVAL 15 MINUTE AND received_at <= {AS_OF}"

TOP_TALKERS_15M = f"""WITH {fe()}
SELECT src_name, src_addr, sum(bytes)::BIGINT AS bytes, sum(packets)::BIGINT AS packets, count(*) AS flows
FROM fe WHERE {LAST_15M} GROUP BY src_name, src_addr ORDER BY bytes DESC, src_addr"""

TOP_DESTINATIONS_15M = f"""WITH {fe()}
SELECT dst_name, dst_addr, sum(bytes)::BIGINT AS bytes, sum(packets)::BIGINT AS packets, count(*) AS flows
FROM fe WHERE {LAST_15M} GROUP BY dst_name, dst_addr ORDER BY bytes DESC, dst_addr"""

DIRECTION = f"""CASE WHEN {internal('src_addr')} AND NOT {internal('dst_addr')} THEN 'OUTBOUND'
     WHEN {internal('dst_addr')} AND NOT {internal('src_addr')} THEN 'INBOUND'
     WHEN {internal('src_addr')} AND {internal('dst_addr')} THEN 'INTERNAL' ELSE 'OTHER' END"""

DIRECTION_TOTALS = f"""SELECT {DIRECTION} AS direction, count(*) AS flows, sum(bytes)::BIGINT AS bytes,
       sum(packets)::BIGINT AS packets
FROM flows WHERE received_at <= {AS_OF} GROUP BY 1"""

FLOW_OVERVIEW = f"""SELECT count(*) AS flows, coalesce(sum(bytes), 0)::BIGINT AS total_bytes,
       coalesce(sum(packets), 0)::BIGINT AS total_packets, count(DISTINCT src_addr) AS unique_sources,
       count(DISTINCT dst_addr) AS unique_destinations, count(DISTINCT sampler_address) AS exporters,
       min(received_at) AS first_seen, max(received_at) AS last_seen,
       count(*) FILTER (WHERE proto = 'UDP' AND dst_port = 443) AS udp443_flows,
       coalesce(sum(bytes) FILTER (WHERE proto = 'UDP' AND dst_port = 443), 0)::BIGINT AS udp443_bytes,
       count(*) FILTER (WHERE src_port = 22 OR dst_port = 22) AS ssh_flows,
       coalesce(sum(bytes) FILTER (WHERE src_port = 22 OR dst_port = 22), 0)::BIGINT AS ssh_bytes,
       864000::BIGINT AS duration_seconds,
       round_even(coalesce(sum(bytes), 0) * 8 / 864000.0, 2) AS avg_bits_per_sec,
       round_even(coalesce(sum(packets), 0) / 864000.0, 2) AS avg_packets_per_sec
FROM flows WHERE {RANGE}"""

SCAN_FLOWS_RANGE = """SELECT received_at, flow_start, flow_end, sampler_address, src_addr, dst_addr, proto, src_port, dst_port,
       bytes, packets, in_if, out_if, tcp_flags, next_hop
FROM flows WHERE received_at >= TIMESTAMPTZ '2026-03-10 00:00:00+00' AND received_at < TIMESTAMPTZ '2026-03-11 00:00:00+00'
  AND (src_addr = '10.250.0.15' OR dst_addr = '10.250.0.15')"""

APPLY_FLOW_RETENTION = f"""SELECT * FROM flows WHERE received_at > {AS_OF} - INTERVAL 7 DAY AND received_at <= {AS_OF}"""


def _count(sql: str) -> str:
    return f"(SELECT count(*) FROM ({sql}))"


def _flow_risk() -> str:
    from flowpulse.operators.health_sql import INGEST_HEALTH

    large = f"(SELECT count(*) FROM (SELECT * FROM ({LARGE_OUTBOUND}) ORDER BY bytes DESC, src_addr, dst_addr, proto, dst_port LIMIT 5) WHERE bytes > 524288000)"
    return f"""WITH ov AS ({FLOW_OVERVIEW}), ih AS ({INGEST_HEALTH}),
s AS (
    SELECT (SELECT flows = 0 FROM ov)::INTEGER AS no_flows, (SELECT stale FROM ih)::INTEGER AS stale,
        (SELECT exporters_15m = 0 FROM ih)::INTEGER AS no_exporter, {large} AS large,
        (SELECT coalesce(total_bytes > 0 AND udp443_bytes / total_bytes > 0.5, FALSE) FROM ov)::INTEGER
            + ({_count(NONSTANDARD_EXTERNAL_PORTS)} > 0)::INTEGER + ({_count(SSH_ACTIVITY)} > 0)::INTEGER AS observations
)
SELECT least(100, 20 * no_flows + 25 * stale + 40 * no_exporter + 5 * large)::INTEGER AS risk_score,
       (no_flows + stale + no_exporter + large)::BIGINT AS anomalies, observations::BIGINT AS observations
FROM s"""


FLOW_RISK = _flow_risk()
