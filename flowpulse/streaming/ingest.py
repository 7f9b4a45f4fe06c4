"""Continuous ingest of the flow topic.

The stream is stateless: each micro-batch is decoded with the batch decoder and
written by Spark's file sink, whose commit log in the checkpoint makes the
output exactly-once: a batch that was written is never written again after a
restart, and a batch that was not committed is redone.  Valid records and
rejects are two queries over the same source, each with its own checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowpulse.functions.timeparts import utc_date
from flowpulse.plans.storage import checkpoint_dir, new_run_folder
from flowpulse.sources import flow_messages, tables
from flowpulse.sources.tables import FLOW_COLUMNS, MESSAGE_SCHEMA


def kafka_messages(spark: SparkSession, bootstrap_servers: str, topic: str = "flows.raw", **options) -> DataFrame:
    """The flow topic read from Kafka, in the landed-message shape (needs the Kafka connector)."""
    reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).option("subscribe", topic)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load().select(
        "topic", "partition", "offset", "timestamp", F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value")
    )


def landed_messages(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Landed topic files (Parquet, one row per message) read as a stream."""
    return tables.stream_table(spark, path, MESSAGE_SCHEMA, files_per_batch)


def start_ingest(messages: DataFrame, flow_table: str, quarantine_table: str, checkpoint: str, available_now: bool = True):
    """Start the two sink queries; returns them (call ``awaitTermination``)."""
    parsed = flow_messages.parse_messages(messages)
    flows = flow_messages.valid_records(parsed).withColumn("received_date", utc_date(F.col("received_at")))
    rejects = flow_messages.rejected_messages(parsed)

    def sink(df: DataFrame, path: str, name: str, partition: str | None):
        w = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", f"{checkpoint}/{name}")
        if partition:
            w = w.partitionBy(partition)
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
        return w.outputMode("append").start()

    return [sink(flows, flow_table, "flows", "received_date"), sink(rejects, quarantine_table, "quarantine", None)]


def stream_ingest_flows(spark: SparkSession, root: str) -> DataFrame:
    """Consume the landed topic ``flow_messages`` as a stream into a new
    day-partitioned flow table and return the stored records."""
    run = new_run_folder(spark, "stream_ingest")
    source = tables.table_path(root, "flow_messages")
    checkpoint = f"{checkpoint_dir(spark).rstrip('/')}/flowpulse-streams/{run.rsplit('/', 1)[-1]}"
    for q in start_ingest(landed_messages(spark, source), f"{run}/flows", f"{run}/flow_quarantine", checkpoint):
        q.awaitTermination()
    return spark.read.parquet(f"{run}/flows").select(*FLOW_COLUMNS)
