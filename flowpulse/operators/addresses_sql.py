"""Reference SQL (DuckDB) of the address views, with the public-address test in SQL."""

from flowpulse.operators.sql_fragments import AS_OF, internal

_OCTET = "(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_IPV4 = f"{_OCTET}(\\.{_OCTET}){{3}}"
_HEX = "[0-9A-Fa-f]{1,4}"
_V6_FULL = f"({_HEX}:){{7}}{_HEX}"
_V6_COMPRESSED = f"(({_HEX}:)*{_HEX})?::(({_HEX}:)*{_HEX})?"

# Non-public IPv4 blocks as (first, last) numbers: this network, private, loopback, link-local,
# IETF protocol assignments, TEST-NET-1, private, benchmarking, TEST-NET-2, TEST-NET-3,
# multicast, reserved, broadcast.
_V4_BLOCKS = [
    ("0.0.0.0", 8), ("10.0.0.0", 8), ("127.0.0.0", 8), ("169.254.0.0", 16), ("172.16.0.0", 12), ("192.0.0.0", 24),
    ("192.0.2.0", 24), ("192.168.0.0", 16), ("198.18.0.0", 15), ("198.51.100.0", 24), ("203.0.113.0", 24),
    ("224.0.0.0", 4), ("240.0.0.0", 4), ("255.255.255.255", 32),
]


def _num(ip: str) -> int:
    a, b, c, d = map(int, ip.split("."))
    return a * 16777216 + b * 65536 + c * 256 + d


def public(a: str) -> str:
    v = (f"(split_part({a}, '.', 1)::BIGINT * 16777216 + split_part({a}, '.', 2)::BIGINT * 65536 + "
         f"split_part({a}, '.', 3)::BIGINT * 256 + split_part({a}, '.', 4)::BIGINT)")
    blocked = " OR ".join(f"{v} BETWEEN {_num(f)} AND {_num(f) + 2 ** (32 - bits) - 1}" for f, bits in _V4_BLOCKS)
    v4 = f"(NOT ({blocked}) OR {v} IN ({_num('192.0.0.9')}, {_num('192.0.0.10')}))"
    left = f"string_split(split_part({a}, '::', 1), ':')"
    right = f"(CASE WHEN contains({a}, '::') AND split_part({a}, '::', 2) <> '' THEN string_split(split_part({a}, '::', 2), ':') ELSE [] END)"
    nleft = f"(CASE WHEN split_part({a}, '::', 1) = '' THEN 0 ELSE len({left}) END)"

    def group(k: int) -> str:
        if_full = f"lpad(lower(string_split({a}, ':')[{k}]), 4, '0')"
        comp = (f"lpad(lower(CASE WHEN {k} <= {nleft} THEN {left}[{k}] "
                f"WHEN {k} > 8 - len({right}) THEN {right}[{k} - (8 - len({right}))] ELSE '0' END), 4, '0')")
        return f"(CASE WHEN contains({a}, '::') THEN {comp} ELSE {if_full} END)"

    g = {k: group(k) for k in range(1, 9)}
    ietf = f"({g[1]} = '2001' AND {g[2]} < '0200')"
    ietf_public = (f"(({g[2]} = '0001' AND {g[3]} = '0000' AND {g[4]} = '0000' AND {g[5]} = '0000' AND {g[6]} = '0000' "
                   f"AND {g[7]} = '0000' AND {g[8]} IN ('0001', '0002')) OR {g[2]} = '0003' OR ({g[2]} = '0004' AND {g[3]} = '0112') "
                   f"OR {g[2]} BETWEEN '0020' AND '003f')")
    v6 = (f"({g[1]} BETWEEN '2000' AND '3fff' AND NOT ({ietf} AND NOT {ietf_public}) "
          f"AND NOT ({g[1]} = '2001' AND {g[2]} = '0db8') AND {g[1]} <> '2002')")
    v6_valid = f"(regexp_full_match({a}, '{_V6_FULL}') OR (regexp_full_match({a}, '{_V6_COMPRESSED}') AND NOT contains({a}, ':::')))"
    return (f"(CASE WHEN regexp_full_match({a}, '{_IPV4}') THEN {v4} "
            f"WHEN {v6_valid} THEN {v6} ELSE FALSE END)")


CLASSIFY_ADDRESSES = f"""WITH fl AS (SELECT * FROM flows WHERE received_at <= {AS_OF}),
ends AS (SELECT src_addr AS address FROM fl UNION ALL SELECT dst_addr FROM fl WHERE dst_addr <> src_addr)
SELECT address, coalesce({internal('address')}, FALSE) AS is_internal, {public('address')} AS is_public, count(*) AS flows
FROM ends GROUP BY address"""

_CANDIDATES = f"""fl AS (SELECT * FROM flows WHERE received_at >= {AS_OF} - INTERVAL 24 HOUR AND received_at <= {AS_OF}),
ends AS (SELECT src_addr AS ip, bytes FROM fl UNION ALL SELECT dst_addr, bytes FROM fl),
totals AS (SELECT ip, sum(bytes)::BIGINT AS bytes FROM ends GROUP BY ip),
cand AS (
    SELECT row_number() OVER (ORDER BY bytes DESC, ip)::INTEGER AS rank, ip, bytes FROM totals WHERE {public('ip')}
    ORDER BY rank LIMIT 500
)"""

ENRICHMENT_CANDIDATES = f"WITH {_CANDIDATES} SELECT rank, ip, bytes FROM cand"
