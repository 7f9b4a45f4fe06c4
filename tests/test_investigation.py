"""Hand-worked cases of sessions, regular contacts, SSH exposure and moved devices (all addresses are made up)."""

from datetime import datetime, timedelta, timezone

import pytest

from flowpulse.operators import dns_attribution, investigation
from flowpulse.plans.settings import DEFAULT_PERIOD, period_ending
from tests.test_cases import flow, flows_df, t


def test_records_five_minutes_apart_share_a_session(spark):
    rows = [flow(t(1, 0), t(0, 0), t(0, 20), b=1), flow(t(1, 0), t(0, 4), t(0, 6), b=2), flow(t(1, 0), t(0, 25), t(0, 26), b=4),
            flow(t(1, 0), t(0, 31, 1), t(0, 32), b=8),
            flow(t(1, 0), t(0, 26), t(0, 27), src="93.184.216.1", dst="10.0.0.1", sport=443, dport=40000, b=16)]
    out = investigation.conversation_sessions(flows_df(spark, rows)).orderBy("session_start").collect()
    assert [(r["records"], r["bytes"], r["bytes_from_a"]) for r in out] == [(5, 31, 15)]
    later = flow(t(1, 0), t(0, 37, 0.000001), t(0, 38), b=32)
    out = investigation.conversation_sessions(flows_df(spark, [*rows, later])).orderBy("session_start").collect()
    assert [(r["records"], r["bytes"]) for r in out] == [(5, 31), (1, 32)]


def test_contact_gaps_across_hours(spark):
    starts = [t(0, 59, 50), t(1, 0, 0), t(1, 0, 10), t(1, 0, 30), t(1, 0, 30)]
    regular = [flow(t(9, 0), t(h, 0), t(h, 1), src="10.0.0.2") for h in range(5)]
    r = {x["src_addr"]: x for x in investigation.contact_regularity(
        flows_df(spark, [flow(t(2, 0), s, t(1, 30)) for s in starts] + regular)).collect()}
    assert r["10.0.0.1"]["contacts"] == 4
    assert (r["10.0.0.1"]["avg_gap_s"], r["10.0.0.1"]["stddev_gap_s"]) == pytest.approx((13.3333, 4.7140), abs=1e-4)
    assert (r["10.0.0.2"]["avg_gap_s"], r["10.0.0.2"]["variation"]) == (3600.0, 0.0)


def test_exposure_follows_time_and_ends_in_a_cycle(spark):
    def ssh(minute, src, dst):
        return flow(t(5, 0), t(1, minute), t(1, minute), src=src, dst=dst, dport=22)

    rows = [ssh(10, "203.0.113.9", "10.0.0.1"), ssh(20, "10.0.0.1", "10.0.0.2"), ssh(30, "10.0.0.2", "10.0.0.1"),
            ssh(15, "10.0.0.2", "10.0.0.3"), ssh(20, "10.0.0.2", "10.0.0.4"), ssh(40, "10.0.0.8", "10.0.0.9")]
    out = investigation.ssh_exposure(flows_df(spark, rows), t(0, 0), t(6, 0)).collect()
    got = {r["address"]: (r["exposed_at"].minute, r["exposed_by"], r["direct"]) for r in out}
    assert got == {"10.0.0.1": (10, "203.0.113.9", True), "10.0.0.2": (20, "10.0.0.1", False), "10.0.0.4": (20, "10.0.0.2", False)}


def test_traffic_stays_with_the_device_that_held_the_address(spark):
    inventory = spark.createDataFrame(
        [("10.0.0.1", t(1, 0), "aa", "s", "laptop"), ("10.0.0.1", t(2, 0), "aa", "s", "laptop"), ("10.0.0.1", t(3, 0), "bb", "s", "printer"),
         ("10.0.0.7", t(3, 0), "aa", "s", "laptop-2")], "ip string, updated_at timestamp, mac string, source string, name string")
    rows = [flow(t(9, 0), t(h, 30), t(h, 40), src=src, b=b)
            for h, src, b in [(0, "10.0.0.1", 1), (1, "10.0.0.1", 2), (2, "10.0.0.1", 4), (3, "10.0.0.1", 8), (4, "10.0.0.7", 16)]]
    out = investigation.device_traffic(flows_df(spark, rows), inventory).collect()
    assert {r["mac"]: (r["name"], r["bytes"], r["addresses"]) for r in out} == {
        "": ("", 1, 1), "aa": ("laptop-2", 22, 2), "bb": ("printer", 8, 1)}


def test_dns_join_over_a_hot_pair_needs_no_sorting(spark):
    """Most flows belong to one pair; each takes the newest of many lookups before it."""
    flows = spark.range(20_000).selectExpr(
        "timestamp_seconds(1704100000 + id % 7200) AS flow_start", "'10.0.0.2' AS src_addr",
        "if(id % 10 = 0, '52.10.0.9', '52.10.0.1') AS dst_addr", "id AS bytes")
    lookups = spark.range(0, 7200, 60).selectExpr(
        "timestamp_seconds(1704100000 + id) AS event_time", "'10.0.0.2' AS client_ip", "'52.10.0.1' AS answer_ip",
        "concat('n', id, '.example') AS query_name", "'s' AS source", "'r' AS resolver")
    summary = dns_attribution.dns_match_summary(flows, lookups)
    assert {r["status"]: r["flows"] for r in summary.collect()} == {"fresh": 18_000, "none": 2_000}
    assert "Window" not in summary._jdf.queryExecution().optimizedPlan().toString()


def test_every_bound_follows_the_report_clock():
    assert {k: datetime.fromisoformat(v) for k, v in vars(period_ending(DEFAULT_PERIOD.as_of)).items() if k != "device"} == {
        k: datetime.fromisoformat(v.replace("Z", "+00:00")) for k, v in vars(DEFAULT_PERIOD).items() if k != "device"}
    moved = period_ending("2026-04-15T00:00:00Z")
    assert datetime.fromisoformat(moved.day_since) == datetime(2026, 4, 14, tzinfo=timezone.utc)


def test_a_late_flow_recomputes_only_its_own_buckets(spark):
    from flowpulse.operators.rollups import BucketWindow
    from flowpulse.streaming.rollups import touched_buckets, touched_ranges

    late = flows_df(spark, [flow(t(2, 7), t(2, 1), t(2, 6))])
    ranges = {grain: touched_ranges(scope, grain) for grain, scope in touched_buckets(late, BucketWindow()).items()}
    assert ranges == {"5m": [(t(2, 0), t(2, 10))], "1h": [(t(2, 0), t(3, 0))], "1d": [(t(0, 0), t(0, 0) + timedelta(days=1))]}
