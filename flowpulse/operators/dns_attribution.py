"""Attributing flow destinations to DNS lookups (an as-of join).

For each flow, the newest DNS answer with client = src, answer = dst and
event time <= flow_start is taken, and kept only when it is at most
``max_age`` old.

Answers are grouped by (client, answer, period of ``max_age / splits``): each row
holds the answers of its own period and the newest one of the ``splits`` periods
before.  Flows are left-joined to these rows and never sorted or grouped, so a hot
pair (one backup server talking to one host) is an ordinary skewed join side that
adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowpulse.functions.timeparts import seconds_between
from flowpulse.operators.enrich import label_addresses
from flowpulse.operators.reports import in_range, totals
from flowpulse.sources.dns import normalized_name

DEFAULT_MAX_AGE_SECONDS = 3600
DEFAULT_SPLITS = 2


def dns_answers(dns_events: DataFrame) -> DataFrame:
    """Usable answers: rows of the normalised DNS table with a non-empty answer."""
    return dns_events.where(F.col("answer_ip") != "")


def latest_answer(flows: DataFrame, answers: DataFrame, max_age_seconds: int = DEFAULT_MAX_AGE_SECONDS, splits: int = DEFAULT_SPLITS) -> DataFrame:
    """Flow columns plus ``_dns`` (struct of time, query_name, source, resolver of
    the newest answer within ``max_age_seconds``, or NULL)."""
    period_us = -(-max_age_seconds * 1_000_000 // splits)
    own_period = F.floor(F.unix_micros("event_time") / period_us).cast("long")
    copies = answers.select(
        F.col("client_ip").alias("_client"), F.col("answer_ip").alias("_answer"), own_period.alias("_own"),
        F.struct(F.col("event_time").alias("time"), "query_name", "source", "resolver").alias("_row"),
        F.explode(F.sequence(own_period, own_period + splits)).alias("_period"),
    )
    is_own = F.col("_own") == F.col("_period")
    known = copies.groupBy("_client", "_answer", "_period").agg(
        F.collect_set(F.when(is_own, F.col("_row"))).alias("_recent"), F.max(F.when(~is_own, F.col("_row"))).alias("_earlier"))
    same = (
        (F.col("src_addr") == F.col("_client")) & (F.col("dst_addr") == F.col("_answer"))
        & (F.floor(F.unix_micros("flow_start") / period_us).cast("long") == F.col("_period"))
    )
    before = F.filter("_recent", lambda row: row["time"] <= F.col("flow_start"))
    matched = flows.join(known, same, "left").withColumn("_dns", F.coalesce(F.array_max(before), F.col("_earlier")))
    fresh = F.col("_dns.time") >= F.col("flow_start") - F.expr(f"INTERVAL {int(max_age_seconds)} SECONDS")
    return matched.select(*flows.columns, F.when(fresh, F.col("_dns")).alias("_dns"))


def flows_with_dns(fx: DataFrame, dns_events: DataFrame, max_age_seconds: int = DEFAULT_MAX_AGE_SECONDS,
                   splits: int = DEFAULT_SPLITS) -> DataFrame:
    """Every enriched flow with the DNS name its source looked up for its
    destination within ``max_age_seconds`` before it started, and a destination
    label: DNS name, else PTR, else AS organisation or device name, else address."""
    cols = ["received_at", "flow_start", "src_addr", "dst_addr", "dst_port", "bytes", "dst_reverse_dns", "dst_as_name", "dst_org_or_name"]
    matched = latest_answer(fx.select(*cols), dns_answers(dns_events), max_age_seconds, splits)
    has = F.col("_dns").isNotNull()
    out = matched.select(
        "received_at", "flow_start", "src_addr", "dst_addr", "dst_port", "bytes", "dst_reverse_dns", "dst_as_name", "dst_org_or_name",
        F.coalesce(F.col("_dns.query_name"), F.lit("")).alias("dns_query_name"),
        F.col("_dns.time").alias("dns_event_time"),
        F.when(has, seconds_between(F.col("flow_start"), F.col("_dns.time"))).alias("dns_age_seconds"),
        F.coalesce(F.col("_dns.source"), F.lit("")).alias("dns_source"),
    )
    return label_destinations(out).select(
        "received_at", "flow_start", "src_addr", "dst_addr", "dst_port", "bytes", "dns_query_name", "dns_event_time",
        "dns_age_seconds", "dns_source", "dst_label_source", "dst_label",
    )


def label_destinations(flows_with_names: DataFrame) -> DataFrame:
    """Adds ``dst_label`` (DNS name, else PTR, else AS organisation or device name,
    else the address) and ``dst_label_source`` (dns-query, ptr, asn-org, raw-ip)."""
    name = F.col("dns_query_name")
    label_source = (
        F.when(name != "", "dns-query")
        .when(F.col("dst_reverse_dns") != "", "ptr")
        .when(F.col("dst_as_name") != "", "asn-org")
        .otherwise("raw-ip")
    )
    label = (
        F.when(name != "", name)
        .when(F.col("dst_reverse_dns") != "", F.col("dst_reverse_dns"))
        .when(F.col("dst_org_or_name") != "", F.col("dst_org_or_name"))
        .otherwise(F.col("dst_addr"))
    )
    return flows_with_names.withColumn("dst_label_source", label_source).withColumn("dst_label", label)


def dns_match_summary(flows: DataFrame, dns_events: DataFrame, max_age_seconds: int = DEFAULT_MAX_AGE_SECONDS,
                      splits: int = DEFAULT_SPLITS) -> DataFrame:
    """Flows and bytes whose destination is explained by a fresh lookup, by an
    older one only ('stale'), or by none."""
    answers = dns_answers(dns_events)
    matched = latest_answer(flows.select("flow_start", "src_addr", "dst_addr", "bytes"), answers, max_age_seconds, splits)
    # Existence of any earlier answer only needs the first answer time per pair.
    first = answers.groupBy(F.col("client_ip").alias("_c"), F.col("answer_ip").alias("_a")).agg(F.min("event_time").alias("_first"))
    joined = matched.join(first, (matched["src_addr"] == first["_c"]) & (matched["dst_addr"] == first["_a"]), "left")
    status = (
        F.when(F.col("_dns").isNotNull(), "fresh")
        .when(F.col("_first") <= F.col("flow_start"), "stale")
        .otherwise("none")
    )
    return joined.groupBy(status.alias("status")).agg(F.count(F.lit(1)).alias("flows"), F.sum("bytes").alias("bytes"))


def labelled_destinations(flows: DataFrame, dns_events: DataFrame, inv_current: DataFrame, ext_current: DataFrame, since, until) -> DataFrame:
    """Traffic per destination and display label over a range, largest first.

    The label is the one of :func:`label_destinations`, with looked-up names normalised.  Traffic is added up per
    destination and name before other labels are attached.
    """
    labelled = labelled_traffic(in_range(flows, since, until), dns_events, inv_current, ext_current)
    return labelled.orderBy(F.col("bytes").desc(), "dst_addr", "dst_label", "dst_label_source")


def labelled_traffic(flows: DataFrame, dns_events: DataFrame, inv_current: DataFrame, ext_current: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Traffic per destination and display label, and per ``by`` columns of the flows."""
    rows = flows.select("flow_start", "src_addr", "dst_addr", "bytes", "packets")
    named = latest_answer(rows, dns_answers(dns_events), DEFAULT_MAX_AGE_SECONDS)
    grouped = named.groupBy(*by, "dst_addr", F.coalesce("_dns.query_name", F.lit("")).alias("dns_query_name")).agg(*totals())
    labelled = label_destinations(label_addresses(grouped, "dst_addr", "dst", inv_current, ext_current))
    looked_up = F.col("dst_label_source") == "dns-query"
    label = F.when(looked_up, normalized_name(F.col("dns_query_name"))).otherwise(F.col("dst_label"))
    key = [*by, "dst_label", "dst_label_source", "dst_addr"]
    sums = [F.sum(c).alias(c) for c in ("bytes", "packets", "flows")]
    return labelled.withColumn("dst_label", label).groupBy(*key).agg(*sums)
