"""Hand-worked cases on small rows built here (all addresses and names are made up)."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from flowpulse.operators import baselines, dns_attribution, reports, rollups
from flowpulse.operators.rollups import BucketWindow
from flowpulse.sources.tables import FLOW_SCHEMA

UTC = timezone.utc


def t(h, m, s=0.0, day=1):
    whole = int(s)
    return datetime(2024, 1, day, h, m, whole, int(round((s - whole) * 1e6)), tzinfo=UTC)


def flow(received, start, end, src="10.0.0.1", dst="93.184.216.1", proto="TCP", sport=40000, dport=443, b=100, p=1):
    return (received, start, end, "10.255.0.1", src, dst, proto, sport, dport, b, p, 1, 2, 0, "")


def flows_df(spark, rows):
    return spark.createDataFrame(rows, FLOW_SCHEMA)


def empty_inventory(spark):
    return spark.createDataFrame([], "ip string, mac string, name string, vendor string, device_type string, network string")


def spread(spark, rows):
    out = rollups.spread_flows_5m(flows_df(spark, rows), BucketWindow())
    return sorted((r["bucket_start"].astimezone(UTC).strftime("%H:%M"), r["bytes"]) for r in out.collect())


@pytest.mark.parametrize("start,end,received,b,expected", [
    (t(0, 2), t(0, 12), t(0, 12), 6000, [("00:00", 1800), ("00:05", 3000), ("00:10", 1200)]),
    (t(0, 0), t(0, 5), t(0, 5), 100, [("00:00", 100)]),
    (t(0, 4, 59), t(0, 5, 1), t(0, 5, 1), 5, [("00:00", 2), ("00:05", 2)]),
    (t(0, 1), t(0, 1), t(0, 7, 30), 100, [("00:05", 100)]),
    (t(0, 0, 0.1), t(0, 0, 0.9), t(0, 0, 0.9), 100, []),
    (t(0, 4, 59.9), t(0, 5, 0.1), t(0, 5, 0.1), 100, [("00:00", 100)]),
])
def test_spreading_cases(spark, start, end, received, b, expected):
    assert spread(spark, [flow(received, start, end, b=b)]) == expected


def test_spreading_conserves_bytes_within_half_a_byte_per_slice(spark):
    rows = [flow(t(1, 0), t(0, 0, 13.0), t(0, 47, 41.0), b=987654321),
            flow(t(2, 0), t(0, 3, 7.0), t(1, 59, 2.0), b=7),
            flow(t(3, 0), t(2, 0, 1.0), t(2, 44, 44.0), b=2**40 + 3)]
    df = rollups.spread_flows_5m(flows_df(spark, rows), BucketWindow())
    got = {r["flow_start"]: (r["s"], r["n"]) for r in df.groupBy("flow_start").agg(F.sum("bytes").alias("s"), F.count("*").alias("n")).collect()}
    for r in rows:
        total, n = got[r[1].replace(tzinfo=None)]
        assert abs(total - r[9]) <= n / 2


def shuffled_rows(plan):
    """Rows that an executed plan wrote to shuffles."""
    written = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    return (written.get().value() if written.isDefined() else 0) + sum(shuffled_rows(children.apply(i)) for i in range(children.size()))


@pytest.mark.parametrize("totals", [rollups.directed_totals_5m, rollups.conversation_totals_5m])
def test_long_flows_are_shuffled_by_the_hour_not_by_the_bucket(spark, totals):
    rows = [flow(t(0, 0, day=2), t(0, 0), t(0, 0, day=2), dst=f"93.184.216.{i}", b=288 * 7) for i in range(3)]
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df = totals(flows_df(spark, rows), BucketWindow(t(0, 0), t(0, 0, day=2)))
        assert [(r["bytes"], r["flows"]) for r in df.collect()] == [(7, 1)] * 3 * 288
        assert shuffled_rows(df._jdf.queryExecution().executedPlan()) == 3 * 24
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)


def test_window_clips_an_epoch_start(spark):
    epoch = datetime(1970, 1, 1, tzinfo=UTC)
    rows = [flow(t(0, 10), epoch, t(0, 10), b=10**12)]
    out = rollups.spread_flows_5m(flows_df(spark, rows), BucketWindow(t(0, 0), t(0, 15))).collect()
    assert sorted(r["bucket_start"].astimezone(UTC).strftime("%H:%M") for r in out) == ["00:00", "00:05"]


def test_conversation_merges_both_directions(spark):
    rows = [flow(t(0, 1), t(0, 0, 10), t(0, 0, 40), src="10.0.0.9", dst="10.0.0.10", sport=51000, dport=443, b=300),
            flow(t(0, 1), t(0, 0, 10), t(0, 0, 40), src="10.0.0.10", dst="10.0.0.9", sport=443, dport=51000, b=900)]
    out = rollups.conversation_5m(flows_df(spark, rows), empty_inventory(spark)).collect()
    assert len(out) == 1
    r = out[0]
    assert (r["endpoint_a_addr"], r["endpoint_b_addr"], r["service_port"], r["bytes"], r["flows"]) == ("10.0.0.10", "10.0.0.9", 443, 1200, 2)


def test_conversations_unchanged_when_directions_swap(spark):
    base = [flow(t(0, 9), t(0, 1, 3), t(0, 8, 59), src=f"10.0.0.{i}", dst=f"52.1.0.{i % 3}", sport=40000 + i, dport=443 if i % 2 else 53, b=1000 + i)
            for i in range(12)]
    swapped = [(r[0], r[1], r[2], r[3], r[5], r[4], r[6], r[8], r[7], *r[9:]) for r in base]
    inv = empty_inventory(spark)
    a = sorted(tuple(r) for r in rollups.conversation_5m(flows_df(spark, base), inv).collect())
    b = sorted(tuple(r) for r in rollups.conversation_5m(flows_df(spark, swapped), inv).collect())
    assert a == b


def test_hourly_baseline_statistics(spark):
    rows = [(datetime(2024, 1, d, 9, 0, tzinfo=UTC), "10.0.0.5", "n", "t", b, 1, 1) for d, b in [(1, 1), (2, 2), (3, 10)]]
    d1h = spark.createDataFrame(rows, "bucket_start timestamp, src_addr string, src_name string, src_device_type string, bytes long, packets long, flows long")
    r = baselines.hourly_baseline(d1h, datetime(2024, 1, 4, tzinfo=UTC)).collect()[0]
    assert (r["buckets"], r["p50_bytes"]) == (3, 2.0)
    assert r["p95_bytes"] == pytest.approx(9.2)
    assert r["stddev_bytes"] == pytest.approx(4.0277, abs=1e-4)


def test_device_without_history_has_null_ratios(spark):
    now = datetime(2024, 1, 4, 12, 30, tzinfo=UTC)
    d1h = spark.createDataFrame([(datetime(2024, 1, 4, 12, tzinfo=UTC), "10.0.0.7", "n", "t", 500, 5, 5)],
                                "bucket_start timestamp, src_addr string, src_name string, src_device_type string, bytes long, packets long, flows long")
    base = baselines.hourly_baseline(d1h, now)
    r = baselines.current_hour_vs_baseline(d1h, base, now).collect()[0]
    assert r["baseline_buckets"] == 0 and r["z_bytes"] is None and r["ratio_to_avg"] is None and r["ratio_to_p95"] is None


def test_straddling_hour_counts_as_history(spark):
    now = datetime(2024, 1, 4, 12, 40, tzinfo=UTC)
    cols = "bucket_start timestamp, src_addr string, proto string, dst_port int, bytes long, flows long"
    r5 = spark.createDataFrame([(datetime(2024, 1, 4, 11, 50, tzinfo=UTC), "10.0.0.8", "TCP", 8443, 10, 1),
                                (datetime(2024, 1, 4, 12, 10, tzinfo=UTC), "10.0.0.8", "UDP", 9999, 10, 1)], cols)
    r1h = spark.createDataFrame([(datetime(2024, 1, 4, 11, 0, tzinfo=UTC), "10.0.0.8", "TCP", 8443, 10, 1)], cols)
    out = baselines.new_dst_ports(r5, r1h, now).collect()
    assert [(r["proto"], r["dst_port"]) for r in out] == [("UDP", 9999)]


def test_baseline_risk_is_capped(spark):
    one = spark.range(1)
    ten = spark.range(10)
    cov = spark.createDataFrame([(5,)], "mature_rows long")
    r = baselines.baseline_risk(one, ten, ten, cov).collect()[0]
    assert (r["risk_score"], r["baseline_immature"]) == (55, False)
    r0 = baselines.baseline_risk(spark.range(0), spark.range(0), spark.range(0), spark.createDataFrame([(0,)], "mature_rows long")).collect()[0]
    assert (r0["risk_score"], r0["baseline_immature"]) == (0, True)


def test_no_flows_scores_85(spark):
    from flowpulse.operators import health

    empty = flows_df(spark, [])
    inv = spark.createDataFrame([], "ip string, mac string, name string, vendor string, device_type string, network string")
    ext = spark.createDataFrame([], "ip string, asn long, as_name string, bgp_prefix string, country_code string, reverse_dns string")
    since, until = t(0, 0), t(0, 0, day=2)
    sig = reports.flow_signals(
        reports.flow_overview(empty, since, until), health.ingest_health(empty, until),
        reports.large_outbound(empty, inv, ext, since, until), reports.nonstandard_external_ports(empty, inv, ext, since, until),
        reports.ssh_activity(empty, inv, ext, since, until))
    assert reports.flow_risk(sig).collect()[0]["risk_score"] == 85


def _dns_case(spark, events, flow_start=t(12, 0), splits=2):
    fx = spark.createDataFrame(
        [(flow_start, flow_start, "10.0.0.2", "52.10.0.1", 443, 100, "", "", "52.10.0.1")],
        "received_at timestamp, flow_start timestamp, src_addr string, dst_addr string, dst_port int, bytes long, "
        "dst_reverse_dns string, dst_as_name string, dst_org_or_name string")
    dns = spark.createDataFrame(events, "event_time timestamp, client_ip string, answer_ip string, query_name string, source string, resolver string")
    return dns_attribution.flows_with_dns(fx, dns, splits=splits).collect()


@pytest.mark.parametrize("events,name,age", [
    ([(t(11, 59, 30), "10.0.0.2", "52.10.0.1", "a.example", "s", "r")], "a.example", 30),
    ([(t(12, 0, 1), "10.0.0.2", "52.10.0.1", "a.example", "s", "r")], "", None),
    ([(t(10, 59, 59), "10.0.0.2", "52.10.0.1", "a.example", "s", "r")], "", None),
    ([(t(11, 59), "10.0.0.3", "52.10.0.1", "a.example", "s", "r")], "", None),
    ([(t(11, 59), "10.0.0.2", "52.10.0.9", "a.example", "s", "r")], "", None),
    ([(t(11, 30), "10.0.0.2", "52.10.0.1", "old.example", "s", "r"),
      (t(11, 50), "10.0.0.2", "52.10.0.1", "new.example", "s", "r")], "new.example", 600),
    ([(t(11, 0), "10.0.0.2", "52.10.0.1", "edge.example", "s", "r")], "edge.example", 3600),
    ([(t(12, 0), "10.0.0.2", "52.10.0.1", "now.example", "s", "r")], "now.example", 0),
    ([(t(11, 59), "10.0.0.2", "", "blank.example", "s", "r")], "", None),
])
@pytest.mark.parametrize("splits", [1, 2, 5])
def test_dns_attribution_cases(spark, events, name, age, splits):
    out = _dns_case(spark, events, splits=splits)
    assert len(out) == 1
    r = out[0]
    assert (r["dns_query_name"], r["dns_age_seconds"]) == (name, age)
    assert r["dst_label_source"] == ("dns-query" if name else "raw-ip")
    assert r["dst_label"] == (name or "52.10.0.1")


def test_dns_window_boundary_across_hour_periods(spark):
    """An answer in the previous hour period is still found (period copy)."""
    out = _dns_case(spark, [(t(11, 40), "10.0.0.2", "52.10.0.1", "prev.example", "s", "r")], flow_start=t(12, 20))
    assert out[0]["dns_query_name"] == "prev.example" and out[0]["dns_age_seconds"] == 2400


def test_keep_subsecond_keeps_flows_inside_one_second(spark):
    rows = [flow(t(0, 0, 0.9), t(0, 0, 0.1), t(0, 0, 0.9), b=100)]
    out = rollups.spread_flows(flows_df(spark, rows), BucketWindow(), keep_subsecond=True).collect()
    assert [(r["bucket_start"].strftime("%H:%M"), r["slice_bytes"]) for r in out] == [("00:00", 100)]


def test_latest_version_picks_newest_row_per_key(spark):
    from flowpulse.operators.dimensions import latest_version

    df = spark.createDataFrame([("a", 1, "old"), ("a", 3, "new"), ("b", 2, "only"), ("a", 3, "new")], "k string, v int, x string")
    out = {r["k"]: (r["v"], r["x"]) for r in latest_version(df, ["k"], ["v", "x"]).collect()}
    assert out == {"a": (3, "new"), "b": (2, "only")}


def test_readable_sizes_and_rates(spark):
    from flowpulse.functions.numbers import readable_bits, readable_bytes

    df = spark.createDataFrame([(0,), (512,), (1152,), (1536 * 1024,), (3 * 1024**4,)], "v long")
    got = [r[0] for r in df.select(readable_bytes(F.col("v"))).collect()]
    assert got == ["0.00 B", "512.00 B", "1.12 KiB", "1.50 MiB", "3.00 TiB"]
    rates = [r[0] for r in df.select(readable_bits(F.col("v") * 8)).collect()]
    assert rates == ["0.00 bps", "4.10 Kbps", "9.22 Kbps", "12.58 Mbps", "26.39 Tbps"]
