"""Longest-prefix matching against Python's ``ipaddress`` module."""

import ipaddress
import random

import pytest

from flowpulse.operators.prefixes import known_prefixes, longest_prefix

ENRICHMENT = "bgp_prefix string, asn long"
ANSWERS = "kind string, answer string"


def network(text):
    """The announced network, or None where the text is no address with a length."""
    address, slash, length = text.partition("/")
    try:
        return ipaddress.ip_network((address, int(length)), strict=False) if slash else None
    except ValueError:
        return None


def operator_of(address, announced):
    """The greatest asn of the longest of ``announced`` (network, asn) that holds the address, else 0."""
    try:
        ip = ipaddress.ip_address(address)
    except ValueError:
        return 0
    return max(((net.prefixlen, asn) for net, asn in announced if net.version == ip.version and ip in net), default=(0, 0))[1]


def test_overlapping_prefixes(spark):
    chance = random.Random(3)
    v4 = [f"{chance.choice([8, 9])}.{chance.randrange(4)}.{chance.randrange(256)}.{chance.randrange(256)}" for _ in range(400)]
    v6 = [f"2606:{chance.randrange(4):x}::{chance.randrange(99999):x}"[:18] for _ in range(200)]
    named = [(f"{a}/{chance.choice([0, 7, 8, 14, 15, 16, 24, 31, 32])}", chance.randrange(5)) for a in v4[:150]]
    named += [(f"{a}/{chance.choice([3, 32, 33, 127, 128])}", chance.randrange(5)) for a in v6[:80]]
    named += [("", 7), ("8.0.0.0", 7), ("8.0.0.0/33", 7), ("8.0.0/8", 7), ("x/8", 7), ("::/129", 7)]
    announced = [(network(p), asn) for p, asn in named if asn and network(p)]
    prefixes = known_prefixes(spark.createDataFrame(named, ENRICHMENT), spark.createDataFrame([], ANSWERS))
    addresses = sorted({*v4, *v6, "", "nowhere", "8.8.8", "::ffff:8.1.2.3", "2606::1.2.3.4"})
    found = {r.addr: r.asn for r in longest_prefix(spark.createDataFrame([(a,) for a in addresses], "addr string"), prefixes).collect()}
    assert {a: found.get(a, 0) for a in addresses} == {a: operator_of(a, announced) for a in addresses}
