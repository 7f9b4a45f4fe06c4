"""External contacts that no DNS lookup explains, kept from two streams: flows and the DNS log.

Malware with built-in addresses connects without asking for a name.  Both streams store what they read by date.  A batch of
either one then judges the dates it may have changed anew: a flow's own date, and for a lookup its date and that of an hour
later.  So a lookup that is read after its flow still resolves it, in whatever order files arrive, while all other dates stay
untouched.  Each table notes the last batch it took in: a batch that is repeated after a stop counts once.
"""

from __future__ import annotations

from datetime import date, timedelta
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowpulse.functions.addresses import is_internal
from flowpulse.functions.timeparts import ts_lit, utc_date
from flowpulse.operators.dns_attribution import DEFAULT_MAX_AGE_SECONDS, dns_answers, latest_answer
from flowpulse.plans.settings import ReportPeriod, period_for
from flowpulse.plans.storage import checkpoint_dir, new_run_folder
from flowpulse.plans.versions import VersionedTable
from flowpulse.sources import dns, tables
from flowpulse.sources.tables import FLOW_SCHEMA

PAIR = ["src_addr", "dst_addr"]


class UnresolvedContacts:
    """Stored flows, lookups and daily findings under one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.lookups = VersionedTable(spark, f"{folder}/lookups", "event_date", lambda rows: utc_date(F.col("event_time")))
        self.flows = VersionedTable(spark, f"{folder}/outbound_flows", "start_date", lambda rows: utc_date(F.col("flow_start")))
        self.findings = VersionedTable(spark, f"{folder}/contacts_by_day", "day", lambda rows: utc_date(F.col("first_start")))
        self.writing = Lock()  # the two streams of this process take turns

    def take_flows(self, batch: DataFrame, number: int) -> None:
        outbound = batch.where(is_internal(F.col("src_addr")) & ~is_internal(F.col("dst_addr")))
        sums = outbound.groupBy(*PAIR, "flow_start").agg(F.count("*").alias("flows"), F.sum("bytes").alias("bytes"), F.min("received_at").alias("first_received"))
        self._take(self.flows, sums, number, PAIR, utc_date(F.col("flow_start")))

    def take_lookups(self, batch: DataFrame, number: int) -> None:
        answers = dns_answers(dns.normalize_dns_queries(batch)).select("client_ip", "answer_ip", "event_time", "query_name", "source", "resolver").distinct()
        last = F.col("event_time") + F.expr(f"INTERVAL {DEFAULT_MAX_AGE_SECONDS} SECONDS")
        self._take(self.lookups, answers, number, ["client_ip", "answer_ip"], utc_date(F.col("event_time")), utc_date(last))

    def _take(self, table: VersionedTable, rows: DataFrame, number: int, sort: list[str], *dates: F.Column) -> None:
        with self.writing:
            rows = rows.persist()
            if table.properties.get("batch", -1) < number:
                table.append(rows, sort, batch=number)
            touched = rows.select(F.explode(F.array(*dates)).alias("day")).distinct().collect()
            self._judge({row.day.isoformat() for row in touched})
            rows.unpersist()

    def _judge(self, days: set[str]) -> None:
        """Replace the findings of some dates (of flow_start) by new ones."""
        if not self.flows.exists or not days & set(self.flows.dates()):
            return
        flows = self.flows.read(dates=days)
        if self.lookups.exists:
            before = {(date.fromisoformat(day) - timedelta(days=1)).isoformat() for day in days}
            judged = latest_answer(flows, self.lookups.read(dates=days | before)).withColumn("open", F.col("_dns").isNull())
        else:
            judged = flows.withColumn("open", F.lit(True))
        found = judged.groupBy("start_date", *PAIR).agg(
            F.min("flow_start").alias("first_start"), *[F.sum(F.when(F.col("open"), F.col(c)).otherwise(0)).alias(f"unresolved_{c}") for c in ("flows", "bytes")],
            F.min(F.when(F.col("open"), F.col("first_received"))).alias("first_received"), F.sum(F.when(F.col("open"), 0).otherwise(F.col("flows"))).alias("resolved_flows"))
        self.findings.replace(days, found.drop("start_date"), PAIR)

    def report(self) -> DataFrame:
        """Every pair with flows that no lookup explains."""
        sums = [F.sum(c).alias(c) for c in ("unresolved_flows", "unresolved_bytes")]
        pairs = self.findings.read().groupBy(*PAIR).agg(*sums, F.min("first_received").alias("first_received"), F.sum("resolved_flows").alias("resolved_flows"))
        return pairs.where("unresolved_flows > 0")


def watch_contacts(spark: SparkSession, flows_path: str, dns_path: str, contacts: UnresolvedContacts, checkpoint: str, as_of,
                   files_per_batch: int | None = None, available_now: bool = True) -> list:
    """Start both streams; returns their queries."""
    flows = tables.stream_table(spark, flows_path, FLOW_SCHEMA, files_per_batch).where(F.col("received_at") <= ts_lit(as_of))
    lookups = tables.stream_table(spark, dns_path, spark.read.parquet(dns_path).schema, files_per_batch)
    started = []
    for name, stream, take in (("lookups", lookups, contacts.take_lookups), ("flows", flows, contacts.take_flows)):
        writer = stream.writeStream.foreachBatch(take).option("checkpointLocation", f"{checkpoint}/{name}")
        started.append((writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start())
    return started


def stream_unresolved_contacts(spark: SparkSession, root: str, period: ReportPeriod | None = None) -> DataFrame:
    """Devices and the external addresses they reached without a lookup, once both streams have read everything."""
    run = new_run_folder(spark, "unresolved_contacts")
    contacts = UnresolvedContacts(spark, run)
    checkpoint = f"{checkpoint_dir(spark).rstrip('/')}/flowpulse-streams/{run.rsplit('/', 1)[-1]}"
    for query in watch_contacts(spark, tables.table_path(root, "flows"), tables.table_path(root, "dns_queries"), contacts, checkpoint, (period or period_for(spark)).as_of):
        query.awaitTermination()
    return contacts.report()
