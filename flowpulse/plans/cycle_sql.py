"""Reference SQL of the operating cycle: the landed tables parsed under the names of the stored ones, then labelled."""

from flowpulse.operators.dns_attribution_sql import FLOWS_WITH_DNS
from flowpulse.operators.sql_fragments import AS_OF
from flowpulse.sources.flow_messages_sql import INGEST_FLOW_MESSAGES
from flowpulse.sources.inventory_pages_sql import SYNC_INVENTORY_FROM_PAGES
from flowpulse.sources.lookups_sql import PARSE_ASN_TXT, PARSE_WHOIS_LINES

_FIELDS = ["asn", "as_name", "bgp_prefix", "country_code", "registry", "allocated"]
_MERGED = ", ".join(f"CASE WHEN coalesce(w.asn, 0) <> 0 THEN w.{f} ELSE coalesce(t.{f}, {0 if f == 'asn' else repr('')}) END AS {f}" for f in _FIELDS)
_LABELLED = FLOWS_WITH_DNS.replace(AS_OF, "TIMESTAMPTZ '9999-01-01 00:00:00+00'").replace("FROM k", ", packets, src_name FROM k")

LANDED_DATA_TO_REPORT = f"""WITH flows AS ({INGEST_FLOW_MESSAGES}),
device_inventory AS ({SYNC_INVENTORY_FROM_PAGES}),
w AS ({PARSE_WHOIS_LINES}),
t AS ({PARSE_ASN_TXT}),
p AS (SELECT lookup_key AS ip, regexp_replace(arg_max(answer, (fetched_at, answer)), '\\.+$', '') AS reverse_dns FROM lookup_answers WHERE kind = 'ptr' GROUP BY 1),
ips AS (SELECT ip FROM w UNION SELECT ip FROM t UNION SELECT ip FROM p),
ip_enrichment AS (
    SELECT ips.ip, {_MERGED}, coalesce(p.reverse_dns, '') AS reverse_dns, '' AS source, now() AS updated_at
    FROM ips LEFT JOIN w ON w.ip = ips.ip LEFT JOIN t ON t.ip = ips.ip LEFT JOIN p ON p.ip = ips.ip
),
labelled AS ({_LABELLED})
SELECT src_addr, src_name, dst_addr,
    CASE WHEN dst_label_source = 'dns-query' THEN regexp_replace(lower(dst_label), '^\\.+|\\.+$', '', 'g') ELSE dst_label END AS dst_label,
    dst_label_source, sum(bytes)::BIGINT AS bytes, sum(packets)::BIGINT AS packets, count(*) AS flows
FROM labelled GROUP BY 1, 2, 3, 4, 5"""
