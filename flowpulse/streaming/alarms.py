"""Volume alarms while the hour still runs, kept from the flow table read as a stream.

Each micro-batch adds what devices sent to two stored tables: their totals by hour, from which the baseline of an hour of the
day is learned, and the running hours' bytes by arrival time.  Then the hours that the batch may have changed are judged
again: those it touched, and later ones whose baseline it extended.  Each table notes the last batch it took in, so a batch
that is repeated after a stop counts once, and records that arrive late or out of order correct the alarms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowpulse.functions.addresses import is_internal
from flowpulse.functions.timeparts import floor_to, ts_lit, utc_date
from flowpulse.operators.baselines import ANOMALY_FLOOR_BYTES, MIN_BUCKETS
from flowpulse.plans.settings import ReportPeriod, period_for
from flowpulse.plans.storage import checkpoint_dir, new_run_folder
from flowpulse.plans.versions import VersionedTable
from flowpulse.sources import tables
from flowpulse.sources.tables import FLOW_SCHEMA

ALARM_COLUMNS = ["src_addr", "hour_start", "alarm_at", "bytes", "baseline_hours", "threshold"]
# The hours of one device at one time of day share a baseline.
DAILY = ["src_addr", "hour_of_day"]


def hour_of_day(hour: str) -> F.Column:
    return F.pmod(F.floor(F.unix_seconds(hour) / 3600), F.lit(24)).cast("int")


def excessive_hours(hours: DataFrame) -> DataFrame:
    """Hours (src_addr, hour_start, bytes) above their threshold, which the device's earlier hours at that time of day set."""
    totals = hours.groupBy("src_addr", "hour_start").agg(F.sum("bytes").alias("bytes")).withColumn("hour_of_day", hour_of_day("hour_start"))
    earlier = Window.partitionBy(*DAILY).orderBy("hour_start").rowsBetween(Window.unboundedPreceding, -1)
    threshold = F.greatest(F.percentile("bytes", 0.95).over(earlier) * 2, F.avg("bytes").over(earlier) * 3, F.lit(float(ANOMALY_FLOOR_BYTES)))
    judged = totals.withColumn("baseline_hours", F.count("*").over(earlier)).withColumn("threshold", threshold)
    return judged.where((F.col("baseline_hours") >= MIN_BUCKETS) & (F.col("bytes") > F.col("threshold"))).drop("bytes")


def crossing(arrivals: DataFrame, excessive: DataFrame) -> DataFrame:
    """When the bytes of each excessive hour passed its threshold, and how many they were then.

    The second is found first, from sums by second, and then the arrival within it: no hour is put in order record by record.
    """
    second = floor_to(F.col("received_at"), 1)
    inside = arrivals.withColumn("hour_start", floor_to(F.col("received_at"), 3600)).join(excessive, ["src_addr", "hour_start"])
    seconds = inside.groupBy("src_addr", "hour_start", "threshold", second.alias("second")).agg(F.sum("bytes").alias("sent"))
    hour = Window.partitionBy("src_addr", "hour_start").orderBy("second")
    passed = seconds.withColumn("before", F.sum("sent").over(hour) - F.col("sent")).where("before <= threshold and before + sent > threshold")
    instants = inside.withColumn("second", second).groupBy("src_addr", "hour_start", "second", "received_at", *[c for c in excessive.columns if c not in ("src_addr", "hour_start")]).agg(F.sum("bytes").alias("sent"))
    exact = instants.join(passed.select("src_addr", "hour_start", "second", "before"), ["src_addr", "hour_start", "second"])
    running = exact.withColumn("bytes", F.col("before") + F.sum("sent").over(Window.partitionBy("src_addr", "hour_start").orderBy("received_at")))
    return running.where("bytes > threshold and bytes - sent <= threshold").withColumnRenamed("received_at", "alarm_at").select(*ALARM_COLUMNS)


class VolumeAlarms:
    """Stored state of the alarms under one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.hours = VersionedTable(spark, f"{folder}/device_hours", "hour_date", lambda rows: utc_date(F.col("hour_start")))
        self.arrivals = VersionedTable(spark, f"{folder}/device_arrivals", "arrival_date", lambda rows: utc_date(F.col("received_at")))
        self.alarms = VersionedTable(spark, f"{folder}/volume_alarms", "alarm_date", lambda rows: utc_date(F.col("hour_start")))

    def take_batch(self, flows: DataFrame, batch: int) -> None:
        """Add a batch of flows and bring the alarms up to date: at most one for each device and hour."""
        sent = flows.where(is_internal(F.col("src_addr"))).groupBy("src_addr", "received_at").agg(F.sum("bytes").alias("bytes")).persist()
        hours = sent.groupBy("src_addr", floor_to(F.col("received_at"), 3600).alias("hour_start")).agg(F.sum("bytes").alias("bytes"))
        for table, rows in ((self.arrivals, sent), (self.hours, hours)):
            if table.properties.get("batch", -1) < batch:
                table.append(rows, ["src_addr"], batch=batch)
        touched = hours.select("src_addr", hour_of_day("hour_start").alias("hour_of_day")).distinct()

        def of_touched(rows: DataFrame, keep: str = "left_semi") -> DataFrame:
            return rows.withColumn("hour_of_day", hour_of_day("hour_start")).join(touched, DAILY, keep).drop("hour_of_day")

        found = crossing(self.arrivals.read(), excessive_hours(of_touched(self.hours.read())).drop("hour_of_day"))
        if self.alarms.exists:
            found = found.unionByName(of_touched(self.alarms.read().select(*ALARM_COLUMNS), "left_anti"))
        self.alarms.replace(self.alarms.dates(), found, ["src_addr"])
        sent.unpersist()


def watch_volumes(spark: SparkSession, flows_path: str, alarms: VolumeAlarms, checkpoint: str, as_of, files_per_batch: int | None = None,
                  available_now: bool = True):
    """Start the stream that keeps ``alarms`` current; returns the query."""
    flows = tables.stream_table(spark, flows_path, FLOW_SCHEMA, files_per_batch).where(F.col("received_at") <= ts_lit(as_of))
    writer = flows.writeStream.foreachBatch(alarms.take_batch).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def stream_volume_alarms(spark: SparkSession, root: str, period: ReportPeriod | None = None) -> DataFrame:
    """Every alarm once the stream has read the whole flow table."""
    run = new_run_folder(spark, "volume_alarms")
    alarms = VolumeAlarms(spark, run)
    checkpoint = f"{checkpoint_dir(spark).rstrip('/')}/flowpulse-streams/{run.rsplit('/', 1)[-1]}"
    watch_volumes(spark, tables.table_path(root, "flows"), alarms, checkpoint, (period or period_for(spark)).as_of).awaitTermination()
    return alarms.alarms.read().select(*ALARM_COLUMNS)
