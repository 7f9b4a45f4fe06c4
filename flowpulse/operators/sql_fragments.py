"""Shared pieces of the reference SQL (DuckDB dialect): clocks, address tests, current-dimension CTEs.

The reference SQL of each operator module lives beside it in ``<module>_sql.py``; it is
written independently of the Spark code (window ranking instead of struct maxima,
native ``ASOF JOIN``, 128-bit integer rounding) so that the two check each other.
"""

AS_OF = "TIMESTAMPTZ '2026-03-11 00:00:00+00'"
BASELINE_AS_OF = "TIMESTAMPTZ '2026-03-10 23:59:59+00'"
SINCE = "TIMESTAMPTZ '2026-03-01 00:00:00+00'"
UNTIL = "TIMESTAMPTZ '2026-03-11 00:00:00+00'"
DAY_SINCE = "TIMESTAMPTZ '2026-03-10 00:00:00+00'"
WALL_SINCE = "TIMESTAMPTZ '2026-03-10 18:00:00+00'"
DEVICE = "'10.250.0.15'"


def internal(x: str) -> str:
    return f"regexp_matches({x}, '^(10\\.|192\\.168\\.|172\\.(1[6-9]|2[0-9]|3[01])\\.)')"


def epoch_s(x: str) -> str:
    """Whole epoch seconds of a timestamp, floored."""
    return f"(epoch_us({x}) // 1000000)"


def ts_from_s(x: str) -> str:
    return f"to_timestamp(({x})::BIGINT)"


INV_CURRENT = """
inv_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY ip ORDER BY updated_at DESC, mac DESC, source DESC, name DESC,
               hostname DESC, vendor DESC, device_type DESC, network DESC, site_id DESC, site_name DESC,
               last_seen DESC, raw_json DESC) AS rn,
           max(last_seen) OVER (PARTITION BY ip) AS max_last_seen,
           max(updated_at) OVER (PARTITION BY ip) AS max_updated_at
    FROM device_inventory WHERE ip <> ''
),
inv_current AS (
    SELECT ip, mac, name, hostname, vendor, device_type, network, site_id, site_name, source,
           max_last_seen AS last_seen, max_updated_at AS latest_updated_at
    FROM inv_ranked WHERE rn = 1
)"""

EXT_CURRENT = """
ext_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY ip ORDER BY updated_at DESC, source DESC, asn DESC, as_name DESC,
               bgp_prefix DESC, country_code DESC, registry DESC, allocated DESC, reverse_dns DESC) AS rn
    FROM ip_enrichment
),
ext_current AS (
    SELECT ip, asn, as_name, bgp_prefix, country_code, registry, allocated, reverse_dns, source,
           updated_at AS latest_updated_at
    FROM ext_ranked WHERE rn = 1
)"""


def flows_until(as_of: str = AS_OF) -> str:
    return f"fl AS (SELECT * FROM flows WHERE received_at <= {as_of})"


def fe(as_of: str = AS_OF) -> str:
    """CTEs inv_current, fl and fe (enriched flows)."""
    return f"""{INV_CURRENT},
{flows_until(as_of)},
fe AS (
    SELECT f.*,
        CASE WHEN coalesce(s.name, '') <> '' THEN s.name ELSE f.src_addr END AS src_name,
        coalesce(s.mac, '') AS src_mac, coalesce(s.vendor, '') AS src_vendor,
        coalesce(s.device_type, '') AS src_device_type, coalesce(s.network, '') AS src_network,
        CASE WHEN coalesce(d.name, '') <> '' THEN d.name ELSE f.dst_addr END AS dst_name,
        coalesce(d.mac, '') AS dst_mac, coalesce(d.vendor, '') AS dst_vendor,
        coalesce(d.device_type, '') AS dst_device_type, coalesce(d.network, '') AS dst_network
    FROM fl f LEFT JOIN inv_current s ON f.src_addr = s.ip LEFT JOIN inv_current d ON f.dst_addr = d.ip
)"""


def fx(as_of: str = AS_OF) -> str:
    """CTEs of :func:`fe` plus ext_current and fx (externally enriched flows)."""
    return f"""{fe(as_of)},
{EXT_CURRENT},
fx AS (
    SELECT e.*,
        coalesce(s.asn, 0) AS src_asn, coalesce(s.as_name, '') AS src_as_name,
        coalesce(s.country_code, '') AS src_country_code, coalesce(s.reverse_dns, '') AS src_reverse_dns,
        coalesce(d.asn, 0) AS dst_asn, coalesce(d.as_name, '') AS dst_as_name,
        coalesce(d.country_code, '') AS dst_country_code, coalesce(d.reverse_dns, '') AS dst_reverse_dns,
        CASE WHEN coalesce(s.as_name, '') <> '' THEN s.as_name ELSE e.src_name END AS src_org_or_name,
        CASE WHEN coalesce(d.as_name, '') <> '' THEN d.as_name ELSE e.dst_name END AS dst_org_or_name
    FROM fe e LEFT JOIN ext_current s ON e.src_addr = s.ip LEFT JOIN ext_current d ON e.dst_addr = d.ip
)"""
