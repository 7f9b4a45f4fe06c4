"""Input that looks almost right, made up for these tests."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from flowpulse.functions.addresses import with_public_flag
from flowpulse.plans.refresh import refresh_rollups
from flowpulse.sources.flow_messages import parse_messages
from flowpulse.sources.inventory_pages import parse_last_seen

FLOW = "received_at timestamp, flow_start timestamp, flow_end timestamp, sampler_address string, src_addr string, dst_addr string, proto string, src_port int, dst_port int, bytes long, packets long"
DEVICES = "ip string, mac string, name string, hostname string, vendor string, device_type string, network string, site_id string, site_name string, source string, last_seen timestamp, updated_at timestamp, raw_json string"


def test_messages_are_one_json_object(spark):
    good = ['{"bytes": 5}', '\n{"bytes": 5} ', "{}"]
    bad = ['{"bytes": 5} trailing', '{"bytes": 5} {"bytes": 6}', '{"bytes": 5}, {"bytes": 6}', "{'bytes': 5}", '{"bytes": NaN}', '{"bytes": "5\\n"}', '[{"bytes": 5}]', '{"bytes": 5', "", None]
    rows = spark.createDataFrame([(v,) for v in good + bad], "value string")
    assert [r.reason is None for r in parse_messages(rows).collect()] == [True] * len(good) + [False] * len(bad)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_last_seen(spark, zone):
    texts = {"1741392000": 1741392000, "1.7413920005E9": 1741392000, "1741392000500": 1741392000, "99999999999999999999": 0, "junk": 0, "5\n": 0,
             "2025-03-08T00:00:00Z": 1741392000, "2025-03-08 00:00": 1741392000, "2025-03-08": 1741392000, "2025-03-08T02:00:00+02:00": 1741392000}
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = spark.createDataFrame([(t,) for t in texts], "last_seen_text string")
        found = {r[0]: r[1] for r in rows.select("last_seen_text", F.unix_seconds(parse_last_seen(F.col("last_seen_text")))).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert found == texts


def test_public_addresses(spark):
    texts = {"2606:1:2:3:4:5:6:7:8::9": False, "8.8.8.8\n": False, "2606:4700::1.2.3.4": True, "2606:4700::1": True, "::ffff:8.8.8.8": False, "2606:1:2:3:4:5:6::": True, "1.2.3.4.5": False}
    rows = with_public_flag(spark.createDataFrame([(t,) for t in texts], "a string"), "a").collect()
    assert {r.a: r.is_public for r in rows} == texts


def test_refresh_keeps_slices_from_before_the_first_arrival(spark, tmp_path):
    noon = datetime(2026, 3, 5, 12, 0)
    flow = (noon + timedelta(minutes=7), noon - timedelta(minutes=8), noon + timedelta(minutes=7), "e", "10.0.0.1", "8.8.8.8", "TCP", 1, 443, 900, 9)
    devices = spark.createDataFrame([], DEVICES)
    states = refresh_rollups(spark, spark.createDataFrame([flow], FLOW), devices, str(tmp_path / "one"), "2026-03-05T13:00:00+00:00").collect()
    assert [r["bytes"] for r in states] == [900] * 4
    states = refresh_rollups(spark, spark.createDataFrame([], FLOW), devices, str(tmp_path / "none"), "2026-03-05T13:00:00+00:00").collect()
    assert len(states) == 4 and {r["rows"] for r in states} == {0}
