"""Address classification as native Spark expressions.

Two notions are used on purpose:

* ``is_internal``: the site's own networks, decided on the text of the address
  (10/8, 172.16/12 and 192.168/16).  Anything else, IPv6 included, is external.
* ``is_public``: the address is a valid IPv4 or IPv6 literal that is globally
  routable, i.e. not private, documentation, loopback, link-local, multicast,
  reserved or unspecified.  Shared address space (100.64/10) counts as public.
  The ranges follow the tables of Python's ``ipaddress`` module.

Both are built from ``rlike``/``split``/integer comparisons, without Python
workers.  A parsed address is bound once, so that an expression stays short
wherever the planner copies it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
IPV4_PATTERN = rf"^{_OCTET}(\.{_OCTET}){{3}}\z"

# IPv4 ranges that are not globally routable: (first address, prefix length).
# Private-use, "this network", loopback, link-local, IETF protocol assignments,
# documentation (TEST-NET-1/2/3), benchmarking, reserved and limited broadcast.
IPV4_NON_PUBLIC = [
    ("0.0.0.0", 8),
    ("10.0.0.0", 8),
    ("127.0.0.0", 8),
    ("169.254.0.0", 16),
    ("172.16.0.0", 12),
    ("192.0.0.0", 24),
    ("192.0.2.0", 24),
    ("192.168.0.0", 16),
    ("198.18.0.0", 15),
    ("198.51.100.0", 24),
    ("203.0.113.0", 24),
    ("224.0.0.0", 4),
    ("240.0.0.0", 4),
    ("255.255.255.255", 32),
]
# Globally reachable exceptions inside the IETF protocol block 192.0.0.0/24.
IPV4_PUBLIC_EXCEPTIONS = ["192.0.0.9", "192.0.0.10"]

INTERNAL_PATTERN = r"^(10\.|192\.168\.|172\.(1[6-9]|2[0-9]|3[01])\.)"


def _ipv4_to_long(text: str) -> int:
    a, b, c, d = (int(x) for x in text.split("."))
    return (a << 24) | (b << 16) | (c << 8) | d


def is_internal(addr: Column) -> Column:
    """True when the address text lies in 10/8, 172.16/12 or 192.168/16."""
    return F.coalesce(addr.rlike(INTERNAL_PATTERN), F.lit(False))


def direction(src: Column, dst: Column) -> Column:
    """OUTBOUND, INBOUND, INTERNAL or OTHER from the two ends' internal flags."""
    s, d = is_internal(src), is_internal(dst)
    return (
        F.when(s & ~d, "OUTBOUND")
        .when(d & ~s, "INBOUND")
        .when(s & d, "INTERNAL")
        .otherwise("OTHER")
    )


def ipv4_value(addr: Column) -> Column:
    """The address as an unsigned 32-bit number, NULL unless it is valid IPv4."""
    parts = F.split(addr, r"\.")
    value = F.lit(0).cast("long")
    for i in range(4):
        value = value * 256 + F.get(parts, i).cast("long")
    return F.when(addr.rlike(IPV4_PATTERN), value)


def _ipv4_public(value: Column) -> Column:
    blocked = F.lit(False)
    for first, bits in IPV4_NON_PUBLIC:
        lo = _ipv4_to_long(first)
        hi = lo + (1 << (32 - bits)) - 1
        blocked = blocked | value.between(lo, hi)
    allowed = F.lit(False)
    for ip in IPV4_PUBLIC_EXCEPTIONS:
        allowed = allowed | (value == _ipv4_to_long(ip))
    return allowed | ~blocked


_HEX = "[0-9A-Fa-f]{1,4}"
# Full form, or a compressed form with a single '::'; each side holds hex groups.
IPV6_FULL = rf"^({_HEX}:){{7}}{_HEX}\z"
IPV6_COMPRESSED = rf"^(({_HEX}:)*{_HEX})?::(({_HEX}:)*{_HEX})?\z"
_DOTTED_TAIL = rf"^([0-9A-Fa-f:]*:)({_OCTET}(?:\.{_OCTET}){{3}})\z"


def without_dotted_tail(addr: Column) -> Column:
    """An IPv6 text whose last two groups are written as IPv4 with these as groups; any other text unchanged."""
    value = ipv4_value(F.regexp_extract(addr, _DOTTED_TAIL, 2))
    groups = F.concat_ws(":", F.hex(F.shiftright(value, 16)), F.hex(value.bitwiseAND(0xFFFF)))
    return F.when(value.isNotNull(), F.concat(F.regexp_extract(addr, _DOTTED_TAIL, 1), groups)).otherwise(addr)


def hextets(addr: Column) -> Column:
    """The eight 16-bit groups of an IPv6 literal as an array of longs (garbage
    unless :func:`is_valid_ipv6` holds)."""
    halves = F.split(addr, "::")
    left_text = F.get(halves, 0)
    right_text = F.coalesce(F.get(halves, 1), F.lit(""))
    empty = F.array().cast("array<string>")
    left = F.when(left_text == "", empty).otherwise(F.split(left_text, ":"))
    right = F.when(right_text == "", empty).otherwise(F.split(right_text, ":"))
    zeros = F.array_repeat(F.lit("0"), F.greatest(F.lit(8) - F.size(left) - F.size(right), F.lit(0)))
    full = F.when(F.size(halves) == 2, F.concat(left, zeros, right)).otherwise(F.split(addr, ":"))
    return F.transform(full, lambda x: F.conv(x, 16, 10).cast("long"))


def _ipv6_public(hx: Column) -> Column:
    h = [F.get(hx, i) for i in range(8)]
    # Globally routable unicast space is 2000::/3; the rest is reserved,
    # unique-local, link-local, multicast, loopback, unspecified or mapped.
    in_global = h[0].between(0x2000, 0x3FFF)
    ietf = (h[0] == 0x2001) & (h[1] < 0x0200)  # 2001::/23
    ietf_public = (
        ((h[1] == 0x0001) & (h[2] == 0) & (h[3] == 0) & (h[4] == 0) & (h[5] == 0) & (h[6] == 0) & h[7].isin(1, 2))
        | (h[1] == 0x0003)
        | ((h[1] == 0x0004) & (h[2] == 0x0112))
        | h[1].between(0x0020, 0x003F)
    )
    documentation = (h[0] == 0x2001) & (h[1] == 0x0DB8)
    six_to_four = h[0] == 0x2002
    return in_global & ~(ietf & ~ietf_public) & ~documentation & ~six_to_four


def is_valid_ipv6(addr: Column) -> Column:
    """Eight groups, or at most seven around one "::"."""
    groups = F.size(F.filter(F.split(addr, ":"), lambda group: group != ""))
    return addr.rlike(IPV6_FULL) | (addr.rlike(IPV6_COMPRESSED) & ~addr.contains(":::") & (groups <= 7))


def bits(addr: Column) -> Column:
    """The address as text of 32 (IPv4) or 128 (IPv6) binary digits, so that a prefix of it is a prefix of the text; NULL unless valid."""

    def binary(number: Column, digits: int) -> Column:
        return F.lpad(F.bin(number), digits, "0")

    def ipv6(text: Column) -> Column:
        return F.when(is_valid_ipv6(text), F.array_join(F.transform(hextets(text), lambda group: binary(group, 16)), ""))

    return _bound(ipv4_value(addr), lambda v4: F.when(v4.isNotNull(), binary(v4, 32)).otherwise(_bound(without_dotted_tail(addr), ipv6)))


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used, and wherever the planner moves the expression."""
    return F.get(F.transform(F.array(value), use), 0)


def is_public(addr: Column) -> Column:
    """Whether the text is a valid, globally routable IPv4 or IPv6 address; false for null."""

    def public_ipv6(text: Column) -> Column:
        groups = F.when(is_valid_ipv6(text), hextets(text))
        return _bound(groups, lambda hx: F.when(hx.isNotNull(), _ipv6_public(hx)))

    flag = _bound(ipv4_value(addr), lambda v4: F.when(v4.isNotNull(), _ipv4_public(v4)).otherwise(_bound(without_dotted_tail(addr), public_ipv6)))
    return F.coalesce(flag, F.lit(False))


def with_public_flag(df: DataFrame, addr: str, out: str = "is_public") -> DataFrame:
    """Adds boolean ``out``: ``addr`` is a valid, globally routable IPv4 or IPv6 address."""
    return df.withColumn(out, is_public(F.col(addr)))
