"""Network operators by address prefix: an address belongs to the longest known prefix that covers it.

Addresses and prefixes are written as binary digits, so "covers" is "begins with".  An address is cut at every length that
a prefix has, and the pieces are looked up in one equality join; there are at most 162 lengths, so this needs neither a
cross join nor a range join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowpulse.functions.addresses import bits, is_internal
from flowpulse.sources.lookups import origin_lines


def known_prefixes(ip_enrichment: DataFrame, lookup_answers: DataFrame) -> DataFrame:
    """family (4 or 6), prefix (binary digits) and asn of every announced prefix, the greatest asn where several are named.

    They come from every lookup ever stored and from every line of the landed origin answers.  Entries without an asn or a
    valid prefix are left out; address bits beyond the prefix length don't matter.
    """
    named = ip_enrichment.select("bgp_prefix", "asn").unionByName(origin_lines(lookup_answers).select("bgp_prefix", "asn"))
    length = F.when(F.col("bgp_prefix").rlike(r"^[^/]+/[0-9]{1,3}$"), F.substring_index("bgp_prefix", "/", -1).cast("int"))
    cut = named.where("asn <> 0").distinct().select("asn", length.alias("length"), bits(F.substring_index("bgp_prefix", "/", 1)).alias("digits"))
    valid = cut.where(F.col("length") <= F.length("digits"))
    family = F.when(F.length("digits") == 32, 4).otherwise(6)
    return valid.groupBy(family.alias("family"), F.expr("left(digits, length)").alias("prefix")).agg(F.max("asn").alias("asn"))


def longest_prefix(addresses: DataFrame, prefixes: DataFrame, addr: str = "addr") -> DataFrame:
    """``addr`` and ``asn`` of the longest of ``prefixes`` that covers it, for every distinct address that has one."""
    # The lengths in use travel as one row for each family.
    lengths = prefixes.groupBy("family").agg(F.collect_set(F.length("prefix")).alias("lengths"))
    digits = addresses.select(addr).distinct().withColumn("digits", bits(F.col(addr))).where("digits is not null")
    cut = digits.withColumn("family", F.when(F.length("digits") == 32, 4).otherwise(6)).join(F.broadcast(lengths), "family")
    pieces = cut.select(addr, "family", "digits", F.explode("lengths").alias("length")).select(addr, "family", F.expr("left(digits, length)").alias("prefix"))
    longest = F.max(F.struct(F.length("prefix").alias("length"), "asn"))
    return pieces.join(prefixes, ["family", "prefix"]).groupBy(addr).agg(longest.alias("found")).select(addr, "found.asn")


def traffic_by_operator(flows: DataFrame, ip_enrichment: DataFrame, lookup_answers: DataFrame) -> DataFrame:
    """External traffic per network operator: bytes each way and distinct addresses; asn 0 collects addresses without a known prefix.

    Flows are added up per address first, so only distinct addresses are looked up.
    """
    src, dst = is_internal(F.col("src_addr")), is_internal(F.col("dst_addr"))
    ends = flows.where(src != dst).select(F.when(src, F.col("dst_addr")).otherwise(F.col("src_addr")).alias("addr"), src.alias("outbound"), "bytes")
    totals = ends.groupBy("addr").agg(*[F.sum(F.when(F.col("outbound") == way, F.col("bytes")).otherwise(0)).alias(name) for name, way in (("bytes_out", True), ("bytes_in", False))])
    owned = totals.join(longest_prefix(totals, known_prefixes(ip_enrichment, lookup_answers)), "addr", "left")
    operators = owned.groupBy(F.coalesce("asn", F.lit(0)).cast("long").alias("asn")).agg(
        F.sum("bytes_out").alias("bytes_out"), F.sum("bytes_in").alias("bytes_in"), F.count("*").alias("addresses"))
    names = ip_enrichment.where("asn <> 0").groupBy("asn").agg(F.max("as_name").alias("as_name"))
    return operators.join(names, "asn", "left").select("asn", F.coalesce("as_name", F.lit("")).alias("as_name"), "bytes_out", "bytes_in", "addresses")
