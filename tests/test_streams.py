"""Streams that stop and start again, and read their files in any order (made-up flows)."""

from datetime import datetime, timedelta, timezone

import pytest

from flowpulse.sources.tables import FLOW_SCHEMA
from flowpulse.streaming import alarms, contacts, rollups, unresolved
from tests.compare import spark_rows

UTC = timezone.utc
START = datetime(2026, 3, 1, tzinfo=UTC)
END = "2026-03-11T00:00:00Z"


def flow(received, size, src="10.0.0.1", dst="93.184.216.1", port=443):
    return (received, received, received, "10.255.0.1", src, dst, "TCP", 40000, port, size, 1, 1, 2, 0, "")


def land(spark, folder, rows, files=1):
    spark.createDataFrame(rows, FLOW_SCHEMA).repartition(files).write.mode("append").parquet(str(folder))


@pytest.fixture
def days():
    """Ten o'clock on six days: three quiet ones, one too loud, one loud beside it, and one too loud in its last second."""
    hours = [START + timedelta(days=d, hours=10) for d in range(6)]
    sizes = [[9_000_000], [9_000_000], [50_000_000], [60_000_000, 80_000_000, 90_000_000], [100_000_000], [400_000_000, 0, 500_000_000]]
    return [[flow(hour + timedelta(minutes=20 * k), size) for k, size in enumerate(part)] for hour, part in zip(hours, sizes)]


def test_alarms_after_a_stop_in_the_middle_of_a_batch(spark, tmp_path, days, monkeypatch):
    landed, state = tmp_path / "flows", alarms.VolumeAlarms(spark, str(tmp_path / "state"))

    def run():
        alarms.watch_volumes(spark, str(landed), state, str(tmp_path / "checkpoint"), END, files_per_batch=1).awaitTermination()

    land(spark, landed, sum(days[:3], []))
    run()
    assert state.alarms.read().count() == 0
    land(spark, landed, days[3])
    with monkeypatch.context() as broken:
        broken.setattr(alarms, "crossing", lambda *_: 1 / 0)  # arrivals and hours are stored, the alarms are not
        with pytest.raises(Exception, match="division by zero"):
            run()
    for _ in range(2):
        run()
        (alarm,) = state.alarms.read().collect()
        assert (alarm.alarm_at.astimezone(UTC) if alarm.alarm_at.tzinfo else alarm.alarm_at.replace(tzinfo=UTC)) == days[3][1][0]
        assert (alarm.bytes, alarm.baseline_hours) == (140_000_000, 3)
    assert state.hours.read().count() == 4


def test_alarms_in_any_order_of_files(spark, tmp_path, days):
    found = []
    for k, order in enumerate([[0, 1, 2, 3, 4, 5], [5, 3, 4, 0, 2, 1]]):
        state = alarms.VolumeAlarms(spark, str(tmp_path / str(k)))
        for batch, day in enumerate(order):
            state.take_batch(spark.createDataFrame(days[day], FLOW_SCHEMA), batch)
        found.append(spark_rows(state.alarms.read().select(*alarms.ALARM_COLUMNS)))
    assert found[0] == found[1] and [row[3] for row in found[0]] == [140_000_000, 900_000_000]


def test_first_contacts_after_a_stop(spark, tmp_path, monkeypatch):
    landed, table = tmp_path / "flows", str(tmp_path / "contacts")

    def run():
        contacts.watch_first_contacts(spark, str(landed), table, str(tmp_path / "checkpoint"), END, files_per_batch=1).awaitTermination()
        return {r.dst_addr: (r.first_seen.day, r.dst_port) for r in contacts.first_contacts(spark.read.schema(contacts.CONTACT_SCHEMA).parquet(table)).collect()}

    land(spark, landed, [flow(START + timedelta(days=d), 1, dst=f"93.184.216.{d % 3}", port=d + 1) for d in range(2, 9)], files=3)
    before = run()
    assert before == {"93.184.216.2": (3, 3), "93.184.216.0": (4, 4), "93.184.216.1": (5, 5)}
    land(spark, landed, [flow(START, 1, dst="93.184.216.1", port=9), flow(START + timedelta(days=9), 1, dst="93.184.216.9", port=7)])
    for _ in range(2):
        assert run() == before | {"93.184.216.1": (1, 9), "93.184.216.9": (10, 7)}


LOOKUP = ("event_time timestamp, client_ip string, query_name string, query_type string, response_code string, answers array<string>, answer_type string, "
          "ttl long, resolver string, source string, ingest_batch_id string, raw_event string, ingested_at timestamp")


def lookup(at):
    return (at, "10.0.0.1", "a.example", "A", "NOERROR", ["93.184.216.1"], None, 60, "r", "s", "b", "{}", at)


@pytest.mark.parametrize("order", ["ffddd", "dddff", "dfdfd"])
def test_contacts_are_matched_in_any_order_and_once(spark, tmp_path, monkeypatch, order):
    midnight, hour, second = START + timedelta(days=3), timedelta(hours=1), timedelta(seconds=1)
    # Looked up exactly an hour before, on the day before; at the same time; an hour and a second before; and an internal address.
    flows = [[flow(midnight + hour / 3, 5), flow(midnight - 3 * hour, 7)], [flow(midnight - 2 * hour + second, 11)] * 2 + [flow(midnight, 1, dst="10.9.9.9")]]
    lookups = [[lookup(midnight - hour * 2 / 3)], [lookup(midnight - 3 * hour)], [lookup(midnight - 2 * hour + 2 * second)]]
    state = unresolved.UnresolvedContacts(spark, str(tmp_path))
    batches = {"f": (state.take_flows, FLOW_SCHEMA, iter(enumerate(flows))), "d": (state.take_lookups, LOOKUP, iter(enumerate(lookups)))}
    for kind in order:
        take, schema, rest = batches[kind]
        number, rows = next(rest)
        with monkeypatch.context() as broken:  # the batch is stored, stops before it is judged, and comes again
            broken.setattr(state, "_judge", lambda days: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                take(spark.createDataFrame(rows, schema), number)
        take(spark.createDataFrame(rows, schema), number)
    assert [tuple(r) for r in state.report().drop("first_received").collect()] == [("10.0.0.1", "93.184.216.1", 2, 22, 2)]


def test_a_late_flow_leaves_the_days_between_unread(spark):
    stored = spark.createDataFrame([flow(START + timedelta(hours=h), 1) for h in range(240)], FLOW_SCHEMA)
    late, now = START + timedelta(hours=3), START + timedelta(days=9, hours=5)
    batch = spark.createDataFrame([flow(late, 1), *[flow(now + timedelta(minutes=5 * k), 1) for k in range(30)]], FLOW_SCHEMA)
    for grain, scope in rollups.touched_buckets(batch, rollups.BucketWindow()).items():
        ranges = rollups.touched_ranges(scope, grain)
        days = {r.received_at.day for r in rollups.reaching(stored, ranges, grain).collect()}
        assert len(ranges) == 2 and days == {1, 10}


def test_many_touched_ranges_are_joined_over_the_smallest_gaps(spark, monkeypatch):
    monkeypatch.setattr(rollups, "MOST_RANGES", 2)
    hours = [0, 1, 4, 9, 11, 40]
    scope = spark.createDataFrame([(START + timedelta(hours=h),) for h in hours], "bucket_start timestamp")
    assert [((a - START).total_seconds() / 3600, (b - START).total_seconds() / 3600) for a, b in rollups.touched_ranges(scope, "1h")] == [(0, 12), (40, 41)]
