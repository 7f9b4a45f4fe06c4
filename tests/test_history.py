"""Stored tables over time: versions, upkeep, expiry, compaction and reports that outlive the raw flows (made-up flows)."""

import re
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from flowpulse.operators.baselines import hourly_baseline
from flowpulse.operators.rollups import BucketWindow
from flowpulse.plans import jobs
from flowpulse.plans.compaction import ADDRESS_FILTERS, compact, compact_flows
from flowpulse.plans.context import FlowTables
from flowpulse.plans.history import FlowHistory, run_upkeep
from flowpulse.plans.novelty import ContactIndex
from flowpulse.plans.retention import enforce_retention, expire_rows, stored_tables
from flowpulse.plans.tables import FLOW_SORT
from flowpulse.plans.versions import VersionedTable
from flowpulse.sources.tables import FLOW_SCHEMA
from tests.compare import assert_rows, spark_rows
from tests.conftest import data_root

UTC = timezone.utc


def flow(received, src="10.0.0.1", dst="93.184.216.1", port=443, size=100, start=None):
    return (received, start or received, received, "10.255.0.1", src, dst, "TCP", 40000, port, size, 1, 1, 2, 0, "")


def flows_df(spark, rows):
    return spark.createDataFrame(rows, FLOW_SCHEMA)


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "numbers"), "day", lambda rows: F.to_date("time"))


def numbers(spark, *rows):
    return spark.createDataFrame([(datetime(2026, 3, day, hour), n) for day, hour, n in rows], "time timestamp, n int")


def test_versions(spark, table, monkeypatch):
    assert not table.exists
    table.append(numbers(spark, (1, 1, 1), (2, 1, 2)), ["time"], through="b")
    first = table.read()
    table.append(numbers(spark, (2, 2, 3)), ["time"])
    assert {(r.n, r.day.day) for r in table.read().collect()} == {(1, 1), (2, 2), (3, 2)}
    assert [r.n for r in table.read(since="2026-03-02", until="2026-03-02").orderBy("n").collect()] == [2, 3]
    table.replace(["2026-03-02"], numbers(spark, (2, 5, 9)), ["time"], through="c")
    assert {r.n for r in table.read().collect()} == {1, 9} and table.properties == {"through": "c"}
    assert {r.n for r in first.collect()} == {1, 2}  # a reader keeps the version it began with

    monkeypatch.setattr(table, "_commit", lambda *_: (_ for _ in ()).throw(OSError("stopped")))  # the writer stops before its version
    with pytest.raises(OSError):
        table.append(numbers(spark, (3, 1, 7)), ["time"], through="d")
    assert {r.n for r in table.read().collect()} == {1, 9} and table.properties == {"through": "c"}
    assert len(table.unlisted_folders()) == 3
    monkeypatch.undo()
    table.replace(table.dates(), None)
    assert table.read().count() == 0 and table.read().columns == ["time", "n", "day"]


def test_two_writers_of_one_version(spark, table):
    table.append(numbers(spark, (1, 1, 1)), ["time"])
    number, state = table._newest()
    table.append(numbers(spark, (1, 1, 2)), ["time"])
    with pytest.raises(RuntimeError):
        table._commit(number + 1, state)


def test_part_of_a_day_expires(spark, table):
    table.append(numbers(spark, (1, 1, 1), (2, 5, 2), (2, 6, 3), (2, 6, 3), (2, 7, 4), (3, 0, 5)), ["time"])
    other_process = VersionedTable(spark, table.path, table.partition, table.date_of)
    for _ in range(2):
        expire_rows(other_process, "time", datetime(2026, 3, 2, 5, tzinfo=UTC))
        assert sorted(r.n for r in table.read().collect()) == [3, 3, 4, 5]
        assert table._newest()[0] == 2  # the second time nothing is left to expire


def test_retention_a_second_time(spark, tmp_path):
    history = FlowHistory(spark, str(tmp_path))
    history.append_flows(flows_df(spark, [flow(datetime(2026, 3, day, 12)) for day in range(1, 11)]), "2026-03-10T12:00:00Z")
    history.extend_rollups()
    stored = {name: table for name, table in stored_tables(spark, str(tmp_path)).items() if table.exists}
    reports = [{r.table_name: (r.rows_before, r.rows_expired, r.rows_kept) for r in enforce_retention(stored, "2026-04-03T12:00:00Z").collect()} for _ in range(2)]
    assert reports[0] == {"flows": (10, 10, 0), "flow_rollup_5m": (10, 4, 6), "flow_conversation_5m": (10, 4, 6), "flow_rollup_1h": (10, 0, 10), "flow_device_1h": (10, 0, 10), "flow_rollup_1d": (10, 0, 10)}
    assert {name: (before, expired) for name, (before, expired, _) in reports[1].items()} == {name: (kept, 0) for name, (_, _, kept) in reports[0].items()}


def test_late_flows_reach_hours_and_buckets_whose_flows_expired(spark, tmp_path):
    noon = datetime(2026, 3, 1, 12, tzinfo=UTC)
    first, late = flow(noon, size=600), flow(noon + timedelta(days=9), size=3000, start=noon)
    history = FlowHistory(spark, str(tmp_path))
    run_upkeep(history, flows_df(spark, [first]), "2026-03-02T00:00:00Z")
    run_upkeep(history, flows_df(spark, [first, late]), "2026-03-10T18:00:00Z")
    run_upkeep(history, flows_df(spark, [first, late]), "2026-03-10T18:00:00Z")  # once more changes nothing
    assert [r.bytes for r in history.flows_until("2026-03-11T00:00:00Z").collect()] == [3000]
    buckets = history.totals("flow_rollup_5m", BucketWindow(noon, noon + timedelta(minutes=10)), "2026-03-11T00:00:00Z").orderBy("bucket_start").collect()
    assert [(r.bytes, r.flows) for r in buckets] == [(601, 2), (1, 1)]
    assert {r.bytes for r in history.totals("flow_rollup_1h", BucketWindow(), "2026-03-11T00:00:00Z").collect()} == {600, 3000}


STORED_ROLLUP_JOBS = [
    jobs.hourly_baseline, jobs.daily_baseline, jobs.current_hour_vs_baseline, jobs.new_dst_ports, jobs.rollup_health, jobs.table_counts,
    jobs.throughput_series, jobs.source_throughput_series, jobs.quic_series, jobs.latest_bucket_stats, jobs.direction_mix, jobs.service_mix, jobs.device_rollup_5m,
]


@pytest.fixture(scope="module")
def stored_history(spark, tmp_path_factory):
    """A store filled in two steps, whose last hours are not in the rollups yet."""
    folder = str(tmp_path_factory.mktemp("history"))
    history = FlowHistory(spark, folder)
    flows = spark.read.parquet(f"{data_root('sf0.001')}/flows.parquet")
    for as_of in ("2026-03-06T07:30:00Z", "2026-03-10T20:10:00Z"):
        history.append_flows(flows, as_of)
        history.extend_rollups()
    history.append_flows(flows, "2026-03-11T00:00:00Z")
    return history, folder


@pytest.mark.parametrize("job", STORED_ROLLUP_JOBS, ids=lambda job: job.__name__)
def test_jobs_give_the_same_from_stored_rollups(spark, stored_history, job):
    root = data_root("sf0.001")
    wanted = spark_rows(job(spark, root))
    spark.conf.set("flowpulse.history", stored_history[1])
    try:
        found = job(spark, root)
    finally:
        spark.conf.unset("flowpulse.history")
    assert_rows(spark_rows(found), wanted)


def test_baselines_grow_by_the_hour(spark, tmp_path):
    flows = spark.read.parquet(f"{data_root('sf0.001')}/flows.parquet")
    history = FlowHistory(spark, str(tmp_path))
    for hour in (4, 20, 21, 22):
        now = datetime(2026, 3, 9, hour, 59, 59, tzinfo=UTC)
        history.append_flows(flows, now)
        history.extend_rollups(["flow_device_1h"])
        t = FlowTables(spark, data_root("sf0.001"), now, history=str(tmp_path))
        plain = FlowTables(spark, data_root("sf0.001"), now)
        assert_rows(spark_rows(hourly_baseline(t.device_1h, now)), spark_rows(hourly_baseline(plain.device_1h, now)))
        assert not [f for f in t.device_1h.inputFiles() if "/flows/" in f]


def test_finished_hours_read_no_flows(spark, stored_history):
    history, _ = stored_history
    until = "2026-03-10T20:10:00Z"
    assert not [f for f in history.partial_totals("flow_rollup_1h", BucketWindow(), until).inputFiles() if "/flows/" in f]
    since = [f for f in history.partial_totals("flow_rollup_1h", BucketWindow(), "2026-03-11T00:00:00Z").inputFiles() if "/flows/" in f]
    assert since and all("received_date=2026-03-1" in f for f in since)


def test_totals_are_shuffled_once_on_their_way_to_storage(spark, tmp_path, monkeypatch):
    history = FlowHistory(spark, str(tmp_path))
    start = datetime(2026, 3, 1, tzinfo=UTC)
    history.append_flows(flows_df(spark, [flow(start + timedelta(hours=h)) for h in range(50)]), start + timedelta(days=3))
    plans = []

    def replace(table, dates, rows, sort=(), spread=None, **_):
        dealt = spread(rows) if spread else rows.hint("rebalance", "bucket_start")
        plans.append(dealt._jdf.queryExecution().executedPlan().toString())

    monkeypatch.setattr(VersionedTable, "replace", replace)
    history.extend_rollups(["flow_rollup_5m", "flow_conversation_5m", "flow_rollup_1h", "flow_rollup_1d"])
    assert [len(re.findall(r"\bExchange ", plan)) for plan in plans] == [1] * 4


def test_compaction(spark, tmp_path):
    history = FlowHistory(spark, str(tmp_path))
    start = datetime(2026, 3, 1, tzinfo=UTC)
    rows = [flow(start + timedelta(hours=h % 48), src=f"10.0.{h % 7}.{h % 250}", size=h) for h in range(400)]
    flows = flows_df(spark, rows + rows[:9])
    for hours in (10, 20, 30, 60):
        history.append_flows(flows, start + timedelta(hours=hours))
    before = spark_rows(history.flows.read())
    report = {r.day: (r.rows, r.files_before, r.files_after) for r in compact_flows(history.flows).collect()}
    assert report == {date(2026, 3, 1): (217, 3, 1), date(2026, 3, 2): (192, 2, 1)}
    assert spark_rows(history.flows.read()) == before
    version = history.flows._newest()[0]
    assert compact(history.flows, "received_at", FLOW_SORT) == [] and history.flows._newest()[0] == version


def test_compaction_writes_each_file_in_a_task_of_its_own(spark, tmp_path):
    table = FlowHistory(spark, str(tmp_path)).flows
    start = datetime(2026, 3, 1, tzinfo=UTC)
    for half in (0, 12):
        table.append(flows_df(spark, [flow(start + timedelta(days=d, hours=half)) for d in range(12)]), FLOW_SORT)
    merging = "spark.sql.adaptive.coalescePartitions.enabled"  # of partitions as small as these
    before = spark.conf.get(merging)
    spark.conf.set(merging, "false")
    try:
        assert len(compact(table, "received_at", FLOW_SORT)) == 12
    finally:
        spark.conf.set(merging, before)
    tasks = [re.search(r"part-(\d+)", path).group(1) for path in table.read().inputFiles()]
    assert len(tasks) == len(set(tasks)) == 12


def rows_scanned(df) -> int:
    """Rows that the Parquet scan of ``df`` hands on, after it skipped row groups."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().collectLeaves().head().metrics().get("numOutputRows").get().value()


def test_look_up_of_one_device_skips_files_without_it(spark, tmp_path):
    start = datetime(2026, 3, 1, tzinfo=UTC)
    history = FlowHistory(spark, str(tmp_path))
    # Even addresses on all days, one odd one on the last: ranges overlap.  Large files hold addresses without a dictionary, as here.
    rows = [flow(start + timedelta(days=d, minutes=k), src=f"10.0.0.{2 * (k % 100) + 10}", dst=f"93.0.0.{2 * (k % 100) + 10}") for d in range(5) for k in range(300)]
    history.append_flows(flows_df(spark, [*rows, flow(start + timedelta(days=4), src="10.0.0.101")]), start + timedelta(days=9))
    history.flows.replace(history.flows.dates(), history.flows.read().drop("received_date"), FLOW_SORT, options=ADDRESS_FILTERS | {"parquet.enable.dictionary": "false"})
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = history.flows.read().where((F.col("src_addr") == "10.0.0.101") | (F.col("dst_addr") == "10.0.0.101"))
        assert found.count() == 1 and rows_scanned(found) == 301
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_a_port_unused_for_fourteen_days_is_new_again(spark, tmp_path):
    days = {1: [80], 2: [80, 443], 16: [443], 17: [80, 443], 31: [80], 32: [443]}
    start = datetime(2026, 3, 1, 12, tzinfo=UTC)
    flows = flows_df(spark, [flow(start + timedelta(days=d - 1), dst="10.0.0.9", port=port) for d, ports in days.items() for port in ports])
    wanted = [(1, 0, 1, 1), (2, 0, 2, 1), (16, 0, 1, 0), (17, 0, 2, 1), (31, 0, 1, 0), (32, 0, 1, 1)]
    for k, ends in enumerate([[32], [1, 2, 16, 17, 31, 32], [5, 20, 32, 32]]):
        index = ContactIndex(spark, str(tmp_path / str(k)))
        for end in ends:
            index.add_days(flows, start.date() + timedelta(days=end - 1))
        found = [((r.day - start.date()).days + 1, r.destinations, r.ports, r.new_ports) for r in index.counts.read().orderBy("day").collect()]
        assert found == wanted, ends
        assert index.last_uses.read().count() == 2
