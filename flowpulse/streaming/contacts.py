"""First contacts of internal devices with external addresses, kept from the flow table read as a stream.

The stream's state holds the earliest record of each pair. Each micro-batch appends the pairs whose earliest record changed,
and readers take the earliest row of a pair, so a batch that is repeated after a stop changes nothing, and a record that
arrives late corrects its pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowpulse.functions.addresses import is_internal
from flowpulse.functions.timeparts import ts_lit
from flowpulse.plans.settings import ReportPeriod, period_for
from flowpulse.plans.storage import checkpoint_dir, new_run_folder
from flowpulse.sources import tables
from flowpulse.sources.tables import FLOW_SCHEMA

CONTACT_SCHEMA = "src_addr string, dst_addr string, first_seen timestamp, proto string, dst_port int"


def first_contacts(rows: DataFrame) -> DataFrame:
    """The earliest (first_seen, proto, dst_port) of each (src_addr, dst_addr)."""
    earliest = rows.groupBy("src_addr", "dst_addr").agg(F.min(F.struct("first_seen", "proto", "dst_port")).alias("_first"))
    return earliest.select("src_addr", "dst_addr", "_first.first_seen", "_first.proto", "_first.dst_port")


def watch_first_contacts(spark: SparkSession, flows_path: str, contact_table: str, checkpoint: str, as_of,
                         files_per_batch: int | None = None, available_now: bool = True):
    """Start the stream that appends new and corrected first contacts to ``contact_table``; returns the query."""
    flows = tables.stream_table(spark, flows_path, FLOW_SCHEMA, files_per_batch)
    outbound = flows.where((F.col("received_at") <= ts_lit(as_of)) & is_internal(F.col("src_addr")) & ~is_internal(F.col("dst_addr")))
    found = first_contacts(outbound.withColumnRenamed("received_at", "first_seen"))

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(contact_table)

    writer = found.writeStream.outputMode("update").foreachBatch(append).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def stream_first_contacts(spark: SparkSession, root: str, period: ReportPeriod | None = None) -> DataFrame:
    """Every pair's first contact once the stream has read the whole flow table."""
    p = period or period_for(spark)
    run = new_run_folder(spark, "first_contacts")
    checkpoint = f"{checkpoint_dir(spark).rstrip('/')}/flowpulse-streams/{run.rsplit('/', 1)[-1]}"
    watch_first_contacts(spark, tables.table_path(root, "flows"), run, checkpoint, p.as_of).awaitTermination()
    return first_contacts(spark.read.schema(CONTACT_SCHEMA).parquet(run))
