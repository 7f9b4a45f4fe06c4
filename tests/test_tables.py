"""Table upkeep: refresh idempotence, history kept, streaming resume, plan shape (rows made up here)."""

import os
import tempfile
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from flowpulse.operators import dimensions, rollups
from flowpulse.plans import jobs, refresh
from flowpulse.plans.tables import write_rollup
from flowpulse.sources import flow_messages, tables
from flowpulse.sources.tables import FLOW_SCHEMA, MESSAGE_SCHEMA
from flowpulse.streaming import ingest as stream_ingest
from tests.conftest import data_root

UTC = timezone.utc
AS_OF = datetime(2024, 1, 5, 0, 0, tzinfo=UTC)


def made_up_flows(spark):
    rows = []
    for i in range(200):
        recv = datetime(2024, 1, 3, tzinfo=UTC) + timedelta(minutes=13 * i)
        start = recv - timedelta(seconds=(i * 37) % 900 + 1)
        rows.append((recv, start, recv - timedelta(seconds=i % 5), "10.255.0.1", f"10.0.0.{i % 7}", f"52.0.0.{i % 11}",
                     "TCP" if i % 3 else "UDP", 40000 + i, 443 if i % 2 else 53, 1000 + 17 * i, 1 + i % 4, 1, 2, 0, ""))
    return spark.createDataFrame(rows, FLOW_SCHEMA)


def inventory(spark):
    rows = [(f"10.0.0.{i}", f"m{i}", f"dev{i}", "", "", "laptop", "", "", "", "unifi-client",
             datetime(2024, 1, 1, tzinfo=UTC), datetime(2024, 1, 1, tzinfo=UTC), "{}") for i in range(5)]
    return dimensions.inventory_current(spark.createDataFrame(rows, ", ".join(f"{c} {'timestamp' if c in ('last_seen', 'updated_at') else 'string'}" for c in tables.INVENTORY_COLUMNS)))


def snapshot(spark, root, name):
    return sorted(tuple(r) for r in spark.read.parquet(f"{root}/{name}").select(*refresh.COLUMNS[name]).collect())


def test_refresh_is_idempotent_and_keeps_old_history(spark):
    root = tempfile.mkdtemp(prefix="refresh-", dir=spark.conf.get("flowpulse.warehouse") if os.path.isdir(spark.conf.get("flowpulse.warehouse", "")) else None)
    flows, inv = made_up_flows(spark), inventory(spark)
    old = rollups.rollup_1h(flows, inv).orderBy("bucket_start", "src_addr", "dst_addr", "proto", "dst_port").limit(3).withColumn("bucket_start", F.col("bucket_start") - F.expr("INTERVAL 30 DAYS"))
    write_rollup(old, f"{root}/flow_rollup_1h")
    history = sorted(tuple(r) for r in old.collect())
    refresh.refresh_rollups(spark, flows, inv, root, AS_OF)
    first = {n: snapshot(spark, root, n) for n in refresh.TABLES}
    refresh.refresh_rollups(spark, flows, inv, root, AS_OF)
    second = {n: snapshot(spark, root, n) for n in refresh.TABLES}
    assert first == second
    assert set(history) <= set(first["flow_rollup_1h"])
    fresh_1h = sorted(tuple(r) for r in rollups.rollup_1h(flows, inv).collect())
    assert sorted(set(first["flow_rollup_1h"]) - set(history)) == fresh_1h


def test_refresh_picks_up_renamed_devices(spark):
    root = tempfile.mkdtemp(prefix="rename-")
    flows, inv = made_up_flows(spark), inventory(spark)
    refresh.refresh_rollups(spark, flows, inv, root, AS_OF)
    renamed = inv.withColumn("name", F.when(F.col("ip") == "10.0.0.1", "renamed").otherwise(F.col("name")))
    refresh.refresh_rollups(spark, flows, renamed, root, AS_OF)
    names = {r["src_name"] for r in spark.read.parquet(f"{root}/flow_rollup_1h").where("src_addr = '10.0.0.1'").collect()}
    assert names == {"renamed"}


def _write_messages(spark, folder, values, start_offset):
    ts = datetime(2024, 1, 3, tzinfo=UTC)
    rows = [("flows.raw", 0, start_offset + i, ts, None, v) for i, v in enumerate(values)]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_stream_ingest_resumes_without_loss_or_duplicates(spark):
    import json

    base = {"time_received_ns": 1704240000000000000, "time_flow_start_ns": 1704239990000000000,
            "time_flow_end_ns": 1704239995000000000, "src_addr": "10.0.0.1", "dst_addr": "52.0.0.1", "proto": "TCP",
            "src_port": 40000, "dst_port": 443, "packets": 1}
    batch1 = [json.dumps({**base, "bytes": i}) for i in range(10)] + ['{"bytes": ']
    batch2 = [json.dumps({**base, "bytes": 100 + i}) for i in range(5)] + [json.dumps({**base, "bytes": -1})]
    work = tempfile.mkdtemp(prefix="stream-")
    source, out, bad, ckpt = f"{work}/topic", f"{work}/flows", f"{work}/quarantine", f"{work}/ckpt"
    _write_messages(spark, source, batch1, 0)
    for q in stream_ingest.start_ingest(stream_ingest.landed_messages(spark, source), out, bad, ckpt):
        q.awaitTermination()
    _write_messages(spark, source, batch2, len(batch1))
    for q in stream_ingest.start_ingest(stream_ingest.landed_messages(spark, source), out, bad, ckpt):
        q.awaitTermination()
    got = sorted(r["bytes"] for r in spark.read.parquet(out).collect())
    assert got == list(range(10)) + list(range(100, 105))
    assert spark.read.parquet(bad).count() == 2
    every = spark.read.schema(MESSAGE_SCHEMA).parquet(source)
    batch = sorted(r["bytes"] for r in flow_messages.decode_messages(every)[0].collect())
    assert got == batch


def test_stream_rollups_equal_batch_rollups(spark):
    from flowpulse.streaming import rollups as stream_rollups

    root = data_root("sf0.001")
    streamed = sorted(tuple(r) for r in stream_rollups.stream_rollups(spark, root).collect())
    batch = sorted(tuple(r) for r in jobs.rollup_health(spark, root).collect())
    assert streamed == batch


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_push_filters_and_avoid_python_and_cartesian(spark):
    root = data_root("sf0.001")
    for job in (jobs.top_talkers, jobs.flows_with_dns, jobs.new_external_destinations, jobs.hourly_baseline, jobs.enrichment_candidates):
        df = job(spark, root)
        text = df._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
        assert "PushedFilters: [IsNotNull(received_at)" in text or "received_at" not in text


def _instants(df):
    from pyspark.sql import types as T

    cols = [F.unix_micros(F.col(c)).alias(c) if isinstance(f.dataType, T.TimestampType) else F.col(c)
            for c, f in zip(df.columns, df.schema.fields)]
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_results_do_not_depend_on_the_session_time_zone(spark):
    root = data_root("sf0.001")
    names = ["rollup_1d", "hourly_baseline", "daily_baseline", "exporter_series", "rollup_freshness"]
    utc = {n: _instants(getattr(jobs, n)(spark, root)) for n in names}
    utc["refresh"] = _instants(refresh.refresh_rollups_job(spark, root))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = {n: _instants(getattr(jobs, n)(spark, root)) for n in names}
        other["refresh"] = _instants(refresh.refresh_rollups_job(spark, root))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == other


def test_flow_report_sections_equal_the_individual_reports(spark):
    import json

    from flowpulse.plans import report_jobs

    root = data_root("sf0.01")
    report = report_jobs.flow_report(spark, root).collect()
    by_section = {}
    for r in report:
        by_section.setdefault(r["section"], []).append(json.loads(r["row"]))
    for section, job in [("top_talkers", jobs.top_talkers), ("top_destinations", jobs.top_destinations),
                         ("top_conversations", jobs.top_conversations), ("top_ports", jobs.top_ports),
                         ("large_outbound", jobs.large_outbound), ("nonstandard_external_ports", jobs.nonstandard_external_ports),
                         ("ssh_activity", jobs.ssh_activity), ("risk", jobs.flow_risk)]:
        want = sorted(json.dumps(r.asDict(), sort_keys=True, default=str) for r in job(spark, root).collect())
        got = sorted(json.dumps({k: v for k, v in row.items() if k != "bytes_readable"}, sort_keys=True) for row in by_section[section])
        assert got == want, section


def test_stream_rollups_over_batches_with_late_flows_and_a_restart(spark):
    from flowpulse.operators.rollups import BucketWindow
    from flowpulse.streaming import rollups as stream_rollups

    work = tempfile.mkdtemp(prefix="stream-rollups-")
    src, root, ckpt = f"{work}/flows", f"{work}/tables", f"{work}/ckpt"
    flows, inv = made_up_flows(spark), inventory(spark)
    rows = flows.collect()
    late = [r.asDict() for r in rows[:15]]
    for r in late:  # made-up late arrivals of flows that ended a day earlier
        r["received_at"] = r["received_at"] + timedelta(hours=30)
    parts = [rows[:90], rows[90:], [tuple(r.values()) for r in late]]
    window = BucketWindow(datetime(2024, 1, 1, tzinfo=UTC), datetime(2024, 1, 6, tzinfo=UTC))

    def add(part):
        spark.createDataFrame(part, FLOW_SCHEMA).coalesce(1).write.mode("append").parquet(src)

    add(parts[0])
    add(parts[1])
    stream_rollups.run_stream_rollups(spark, src, inv, root, ckpt, window, AS_OF).awaitTermination()
    add(parts[2])
    stream_rollups.run_stream_rollups(spark, src, inv, root, ckpt, window, AS_OF).awaitTermination()
    every = spark.read.schema(FLOW_SCHEMA).parquet(src).where(F.col("received_at") <= F.lit(AS_OF))
    expected = {
        "flow_rollup_5m": rollups.rollup_5m(every, inv, window), "flow_conversation_5m": rollups.conversation_5m(every, inv, window),
        "flow_rollup_1h": rollups.rollup_1h(every, inv), "flow_rollup_1d": rollups.rollup_1d(every, inv),
    }
    for name, df in expected.items():
        assert snapshot(spark, root, name) == sorted(tuple(r) for r in df.select(*refresh.COLUMNS[name]).collect()), name


def test_heavy_plans_shuffle_the_fact_table_once(spark):
    root = data_root("sf0.001")

    def plan(df):
        df.write.format("noop").mode("overwrite").save()
        return df._jdf.queryExecution().executedPlan().toString()

    # rollups: one exchange of flows by hour and rollup key, none of their slices (dimensions are broadcast)
    r5 = plan(report_tables(spark, root).r5)
    assert r5.count("rangepartitioning(bucket_hour") == 1 and r5.count("hashpartitioning(bucket_start") == 0
    # the as-of join: flows meet the grouped answers without being shuffled or sorted
    dns = plan(jobs.flows_with_dns(spark, root))
    assert "hashpartitioning(src_addr" not in dns and "Window" not in dns


def test_the_newest_bucket_is_found_without_computing_the_rollups_twice(spark):
    df = jobs.latest_bucket_stats(spark, data_root("sf0.001"))
    df.write.format("noop").mode("overwrite").save()
    assert df._jdf.queryExecution().executedPlan().toString().count("rangepartitioning(bucket_hour") == 2


def test_finished_conversations_are_not_shuffled_to_drop_copies(spark, monkeypatch):
    monkeypatch.setattr(rollups, "ROWS_PER_TASK", 1000)
    t = report_tables(spark, data_root("sf0.001"))
    df = jobs.conversations_bidirectional(spark, data_root("sf0.001"))
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("rangepartitioning(bucket_hour") == 1 and "hashpartitioning(bucket_start" not in plan
    # rows stored twice count once, whether they lie together already or not
    gathered = rollups.gathered_conversation_5m(t.flows, t.inv_current, t.window)
    expected = sorted(map(tuple, t.c5.collect()))
    for stored in (gathered, t.c5):
        assert sorted(map(tuple, rollups.conversations_bidirectional(stored.unionByName(stored)).collect())) == expected


def stored_parts(spark, path):
    """Numbers of the tasks that wrote a stored table."""
    files = spark.read.parquet(path).select(F.input_file_name().alias("file")).distinct()
    return files.select(F.regexp_extract("file", r"part-(\d+)", 1)).distinct().count()


def test_refreshed_rollups_are_added_up_by_tasks_of_bounded_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(rollups, "ROWS_PER_TASK", 20)
    t = report_tables(spark, data_root("sf0.001"))
    refresh.refresh_rollups(spark, t.flows, t.inv_current, str(tmp_path), t.as_of)
    most = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))  # what the session's setting alone would give
    assert all(stored_parts(spark, f"{tmp_path}/{name}") > most for name in refresh.TABLES)


def test_streamed_rollups_are_added_up_by_tasks_of_bounded_size(spark, monkeypatch):
    from flowpulse.streaming import rollups as streamed

    monkeypatch.setattr(rollups, "ROWS_PER_TASK", 50)
    t = report_tables(spark, data_root("sf0.001"))
    most = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    for grain, scope in streamed.touched_buckets(t.flows, t.window).items():
        ranges = streamed.touched_ranges(scope, grain)
        for name in streamed.GRAIN_TABLES[grain]:
            fresh = streamed.recompute(t.flows, t.inv_current, name, grain, scope, ranges, t.window)
            assert fresh.select(F.spark_partition_id()).distinct().count() > most, name


def test_rollup_files_are_well_compressed(spark, tmp_path):
    import pyarrow.dataset

    write_rollup(report_tables(spark, data_root("sf0.001")).r1h, str(tmp_path / "rollup"))
    for part in pyarrow.dataset.dataset(str(tmp_path / "rollup"), format="parquet").get_fragments():
        assert part.metadata.row_group(0).column(0).compression == "ZSTD"


def test_slices_are_counted_from_the_times_of_flows(spark):
    for scale in ("odd", "sf0.001"):
        t = report_tables(spark, data_root(scale))
        made = rollups.spread_flows(t.flows, t.window).count()
        assert made <= rollups.count_slices(t.flows, t.window) <= made + t.flows.count()


def test_dimension_joins_are_shuffled_above_the_broadcast_threshold(spark):
    from flowpulse.operators import enrich

    root = data_root("sf0.001")
    t = report_tables(spark, root)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = enrich.flows_enriched(t.flows, t.inv_current)
        df.write.format("noop").mode("overwrite").save()
        text = df._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in text and df.count() == t.flows.count()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def report_tables(spark, root):
    from flowpulse.plans.context import FlowTables
    from flowpulse.plans.settings import DEFAULT_PERIOD

    return FlowTables(spark, root, DEFAULT_PERIOD.as_of, DEFAULT_PERIOD.bucket_window)


def test_enrichment_and_dns_attribution_keep_every_flow_row(spark):
    from flowpulse.operators import dns_attribution

    for scale in ("odd", "sf0.001"):
        t = report_tables(spark, data_root(scale))
        n = t.flows.count()
        assert t.fe.count() == n
        assert t.fx.count() == n
        assert dns_attribution.flows_with_dns(t.fx, t.dns_events).count() == n
        summary = {r["status"]: r["flows"] for r in dns_attribution.dns_match_summary(t.flows, t.dns_events).collect()}
        assert sum(summary.values()) == n


def test_rollup_laws(spark):
    t = report_tables(spark, data_root("sf0.001"))
    total = t.flows.agg(F.sum("bytes")).first()[0]
    assert t.r1h.agg(F.sum("bytes")).first()[0] == total
    assert t.r1d.agg(F.sum("bytes")).first()[0] == total
    assert t.r5.agg(F.sum("bytes")).first()[0] == t.c5.agg(F.sum("bytes")).first()[0]


def test_deletion_is_refused_outside_folders_this_run_created(spark):
    import pytest

    from flowpulse.plans.storage import delete_path

    outside = tempfile.mkdtemp(prefix="not-ours-")
    with pytest.raises(PermissionError):
        delete_path(spark, outside + "/received_date=2024-01-01")
    assert os.path.isdir(outside)


def test_device_rollups_from_flows_equal_the_two_step_form(spark):
    t = report_tables(spark, data_root("odd"))
    pairs = [("5m", t.r5), ("1h", t.r1h), ("1d", t.r1d)]
    for grain, rollup in pairs:
        direct = rollups.device_rollup_from_flows(t.flows, t.inv_current, grain, t.window)
        two_step = rollups.device_rollup(rollup)
        assert sorted(tuple(r) for r in direct.collect()) == sorted(tuple(r) for r in two_step.collect()), grain


def test_baseline_report_sections(spark):
    import json

    from flowpulse.plans import report_jobs

    root = data_root("sf0.01")
    rows = report_jobs.baseline_report(spark, root).collect()
    sections = {}
    for r in rows:
        sections.setdefault(r["section"], []).append(json.loads(r["row"]))
    assert {"coverage", "rollup_health", "risk"} <= set(sections)
    risk = sections["risk"][0]
    want = jobs.baseline_risk(spark, root).collect()[0].asDict()
    assert risk == want
    assert len(sections["rollup_health"]) == 4
