"""Reference SQL of DNS attribution, using DuckDB's native ASOF JOIN."""

from flowpulse.operators.sql_fragments import AS_OF, SINCE, UNTIL, fx, internal

NORMALIZED = """dns_events AS (
    SELECT event_time, client_ip, query_name,
        regexp_replace(lower(query_name), '^\\.+|\\.+$', '', 'g') AS normalized_query_name,
        query_type, response_code, coalesce(a.answer_ip, '') AS answer_ip, coalesce(answer_type, query_type) AS answer_type,
        coalesce(ttl, 0)::BIGINT AS ttl, resolver, source, ingest_batch_id, raw_event, ingested_at
    FROM dns_queries, LATERAL (SELECT unnest(CASE WHEN len(coalesce(answers, [])) > 0 THEN answers ELSE [''] END) AS answer_ip) a
)"""

NORMALIZE_DNS_QUERIES = f"WITH {NORMALIZED} SELECT * FROM dns_events"

# Newest answer per (client, answer, time); equal times keep the greatest (query_name, source, resolver).
_ANSWERS = """ans AS (
    SELECT client_ip, answer_ip, event_time, arg_max(query_name, (query_name, source, resolver)) AS query_name,
        arg_max(source, (query_name, source, resolver)) AS source
    FROM dns_events WHERE answer_ip <> '' GROUP BY client_ip, answer_ip, event_time
)"""

FLOWS_WITH_DNS = f"""WITH {fx()}, {NORMALIZED}, {_ANSWERS},
m AS (
    SELECT f.*, a.event_time AS a_time, a.query_name AS a_name, a.source AS a_source
    FROM fx f ASOF LEFT JOIN ans a ON f.src_addr = a.client_ip AND f.dst_addr = a.answer_ip AND f.flow_start >= a.event_time
),
k AS (SELECT *, a_time IS NOT NULL AND a_time >= flow_start - INTERVAL 1 HOUR AS fresh FROM m)
SELECT received_at, flow_start, src_addr, dst_addr, dst_port, bytes,
    CASE WHEN fresh THEN a_name ELSE '' END AS dns_query_name,
    CASE WHEN fresh THEN a_time END AS dns_event_time,
    CASE WHEN fresh THEN epoch_us(flow_start) // 1000000 - epoch_us(a_time) // 1000000 END AS dns_age_seconds,
    CASE WHEN fresh THEN a_source ELSE '' END AS dns_source,
    CASE WHEN fresh AND a_name <> '' THEN 'dns-query' WHEN dst_reverse_dns <> '' THEN 'ptr'
         WHEN dst_as_name <> '' THEN 'asn-org' ELSE 'raw-ip' END AS dst_label_source,
    CASE WHEN fresh AND a_name <> '' THEN a_name WHEN dst_reverse_dns <> '' THEN dst_reverse_dns
         WHEN dst_org_or_name <> '' THEN dst_org_or_name ELSE dst_addr END AS dst_label
FROM k"""

DNS_MATCH_SUMMARY = f"""WITH fl AS (SELECT * FROM flows WHERE received_at <= {AS_OF}), {NORMALIZED}, {_ANSWERS},
m AS (
    SELECT f.bytes, f.flow_start, a.event_time AS a_time
    FROM fl f ASOF LEFT JOIN ans a ON f.src_addr = a.client_ip AND f.dst_addr = a.answer_ip AND f.flow_start >= a.event_time
)
SELECT CASE WHEN a_time IS NULL THEN 'none' WHEN a_time >= flow_start - INTERVAL 1 HOUR THEN 'fresh' ELSE 'stale' END AS status,
       count(*) AS flows, sum(bytes)::BIGINT AS bytes
FROM m GROUP BY 1"""

DNS_LABELLED_DESTINATIONS = f"""WITH labelled AS ({FLOWS_WITH_DNS.replace("FROM k", ", packets FROM k")})
SELECT CASE WHEN dst_label_source = 'dns-query' THEN regexp_replace(lower(dst_label), '^\\.+|\\.+$', '', 'g') ELSE dst_label END AS dst_label,
    dst_label_source, dst_addr, sum(bytes)::BIGINT AS bytes, sum(packets)::BIGINT AS packets, count(*) AS flows
FROM labelled WHERE received_at >= {SINCE} AND received_at < {UNTIL} GROUP BY 1, 2, 3
ORDER BY bytes DESC, dst_addr, 1, dst_label_source"""

UNRESOLVED_CONTACTS = f"""WITH {NORMALIZED},
f AS (
    SELECT src_addr, dst_addr, bytes, received_at, EXISTS (
        SELECT 1 FROM dns_events d WHERE d.answer_ip <> '' AND d.client_ip = flows.src_addr AND d.answer_ip = flows.dst_addr
            AND d.event_time <= flows.flow_start AND d.event_time >= flows.flow_start - INTERVAL 1 HOUR) AS resolved
    FROM flows WHERE received_at <= {AS_OF} AND {internal('src_addr')} AND NOT {internal('dst_addr')}
)
SELECT src_addr, dst_addr, count(*) FILTER (NOT resolved) AS unresolved_flows, sum(bytes) FILTER (NOT resolved)::BIGINT AS unresolved_bytes,
    min(received_at) FILTER (NOT resolved) AS first_received, count(*) FILTER (resolved) AS resolved_flows
FROM f GROUP BY 1, 2 HAVING unresolved_flows > 0"""
