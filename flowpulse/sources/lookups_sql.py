"""Reference SQL (DuckDB) of the landed lookup parsers."""

PARSE_WHOIS_LINES = r"""WITH kept AS (
    SELECT *, string_split(line, '|') AS f FROM whois_lines
    WHERE trim(line) <> '' AND NOT starts_with(lower(ltrim(line)), 'as') AND len(string_split(line, '|')) >= 7
),
rows AS (
    SELECT fetched_at, batch_id, line_no, trim(f[2]) AS ip,
        coalesce(CASE WHEN regexp_full_match(trim(f[1]), '[+-]?[0-9]{1,18}') THEN trim(f[1])::BIGINT END, 0) AS asn,
        trim(f[3]) AS bgp_prefix, trim(f[4]) AS country_code, trim(f[5]) AS registry, trim(f[6]) AS allocated,
        trim(f[7]) AS as_name,
        row_number() OVER (PARTITION BY trim(f[2]) ORDER BY fetched_at DESC, batch_id DESC, line_no DESC) AS rn
    FROM kept
)
SELECT ip, asn, bgp_prefix, country_code, registry, allocated, as_name FROM rows WHERE rn = 1"""

_NEWEST = """newest AS (
    SELECT kind, lookup_key, answer FROM (
        SELECT *, row_number() OVER (PARTITION BY kind, lookup_key ORDER BY fetched_at DESC, answer DESC) AS rn
        FROM lookup_answers) WHERE rn = 1
)"""

_FIELDS = """list_transform(string_split(regexp_replace(string_split(answer, chr(10))[1], '^"(.*)"$', '\\1'), '|'), lambda x: trim(x))"""

PARSE_ASN_TXT = f"""WITH {_NEWEST},
origin AS (
    SELECT lookup_key AS ip, answer, {_FIELDS} AS f FROM newest
    WHERE kind = 'origin' AND regexp_full_match(lookup_key,
        '(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(\\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])){{3}}')
),
parsed AS (
    SELECT ip,
        CASE WHEN answer = '' THEN 0 ELSE coalesce(CASE WHEN regexp_full_match(string_split(regexp_replace(coalesce(f[1], ''), '\\s+', ' ', 'g'), ' ')[1], '[+-]?[0-9]{{1,18}}')
            THEN string_split(regexp_replace(coalesce(f[1], ''), '\\s+', ' ', 'g'), ' ')[1]::BIGINT END, 0) END AS asn,
        CASE WHEN answer = '' THEN '' ELSE coalesce(f[2], '') END AS bgp_prefix,
        CASE WHEN answer = '' THEN '' ELSE coalesce(f[3], '') END AS country_code,
        CASE WHEN answer = '' THEN '' ELSE coalesce(f[4], '') END AS registry,
        CASE WHEN answer = '' THEN '' ELSE coalesce(f[5], '') END AS allocated
    FROM origin
),
names AS (
    SELECT lookup_key, CASE WHEN len({_FIELDS}) >= 5 THEN ({_FIELDS})[5] ELSE ({_FIELDS})[-1] END AS as_name
    FROM newest WHERE kind = 'asn'
)
SELECT p.ip, p.asn, CASE WHEN p.asn = 0 THEN '' ELSE coalesce(n.as_name, '') END AS as_name,
       p.bgp_prefix, p.country_code, p.registry, p.allocated
FROM parsed p LEFT JOIN names n ON n.lookup_key = 'AS' || p.asn::VARCHAR"""


def _enrich() -> str:
    from flowpulse.operators.addresses_sql import _CANDIDATES

    return f"""WITH {_CANDIDATES},
w AS ({PARSE_WHOIS_LINES}),
t AS ({PARSE_ASN_TXT}),
{_NEWEST},
p AS (SELECT lookup_key AS ip, regexp_replace(answer, '\\.+$', '') AS reverse_dns FROM newest WHERE kind = 'ptr')
SELECT c.ip,
    CASE WHEN coalesce(w.asn, 0) <> 0 THEN w.asn ELSE coalesce(t.asn, 0) END AS asn,
    CASE WHEN coalesce(w.asn, 0) <> 0 THEN w.as_name ELSE coalesce(t.as_name, '') END AS as_name,
    CASE WHEN coalesce(w.asn, 0) <> 0 THEN w.bgp_prefix ELSE coalesce(t.bgp_prefix, '') END AS bgp_prefix,
    CASE WHEN coalesce(w.asn, 0) <> 0 THEN w.country_code ELSE coalesce(t.country_code, '') END AS country_code,
    CASE WHEN coalesce(w.asn, 0) <> 0 THEN w.registry ELSE coalesce(t.registry, '') END AS registry,
    CASE WHEN coalesce(w.asn, 0) <> 0 THEN w.allocated ELSE coalesce(t.allocated, '') END AS allocated,
    coalesce(p.reverse_dns, '') AS reverse_dns,
    CASE WHEN coalesce(w.asn, 0) <> 0 THEN 'whois+ptr' WHEN coalesce(t.asn, 0) <> 0 THEN 'txt+ptr' ELSE 'ptr-only' END AS source,
    TIMESTAMPTZ '2026-03-11 00:00:00+00' AS updated_at
FROM cand c LEFT JOIN w ON w.ip = c.ip LEFT JOIN t ON t.ip = c.ip LEFT JOIN p ON p.ip = c.ip"""


ENRICH_EXTERNAL_IPS = _enrich()
