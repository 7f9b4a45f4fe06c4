"""What a device does for the first time in a while: destinations and ports not used in the fourteen days before.

A stored index holds one row for every destination and port that a device used, with the date of its last use.  A further
day is compared with the index alone, so it needs no flows of earlier days, and the index then takes in that day.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowpulse.functions.addresses import is_internal
from flowpulse.functions.timeparts import utc_date
from flowpulse.plans.settings import ReportPeriod, period_for
from flowpulse.plans.storage import new_run_folder
from flowpulse.plans.versions import VersionedTable
from flowpulse.sources import tables

HISTORY_DAYS = 14
# A used port has no destination.
USE = ["src_addr", "dst_addr", "proto", "dst_port"]


def daily_uses(flows: DataFrame) -> DataFrame:
    """Distinct (day, src, dst, proto, port) of internal sources: external destinations, and ports with a null destination."""
    used = flows.where(is_internal(F.col("src_addr"))).select(utc_date(F.col("received_at")).alias("day"), *USE).distinct()
    external = F.when(~is_internal(F.col("dst_addr")), F.col("dst_addr"))
    return used.withColumn("dst_addr", F.explode(F.array_distinct(F.array(external, F.lit(None).cast("string"))))).distinct()


def mark_new(uses: DataFrame, last_uses: DataFrame, history_days: int = HISTORY_DAYS) -> DataFrame:
    """``uses`` with ``is_new``: no earlier use in the ``history_days`` dates before, among ``uses`` or in ``last_uses``."""
    both = uses.withColumn("known", F.lit(False)).unionByName(last_uses.select("day", *USE, F.lit(True).alias("known")))
    before = F.lag("day").over(Window.partitionBy(*USE).orderBy("day"))
    marked = both.withColumn("is_new", F.coalesce(F.date_diff("day", before) > history_days, F.lit(True)))
    return marked.where(~F.col("known")).drop("known")


def count_contacts(marked: DataFrame) -> DataFrame:
    """Per day and source: how many destinations and ports were used, and how many of them are new."""
    port = F.col("dst_addr").isNull()
    return marked.groupBy("day", "src_addr").agg(
        F.count_if(~port).alias("destinations"), F.count_if(~port & F.col("is_new")).alias("new_destinations"),
        F.count_if(port).alias("ports"), F.count_if(port & F.col("is_new")).alias("new_ports"))


class ContactIndex:
    """Stored last uses, and the daily counts made with them, under one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.last_uses = VersionedTable(spark, f"{folder}/last_uses", "last_date", lambda rows: F.col("day"))
        self.counts = VersionedTable(spark, f"{folder}/daily_contacts", "count_date", lambda rows: F.col("day"))

    def add_days(self, flows: DataFrame, last: date) -> None:
        """Count the flows of the dates up to ``last`` that were not added before, and remember their uses.

        The index moves on after the counts are in: a run that stopped between is repeated and replaces its counts.
        """
        through = self.last_uses.properties.get("through", "")
        if last.isoformat() <= through:
            return
        day = utc_date(F.col("received_at"))
        uses = daily_uses(flows.where((day <= F.lit(last)) & (day > F.lit(date.fromisoformat(through)) if through else F.lit(True)))).persist()
        known = self.last_uses.read() if through else uses.limit(0)
        self.counts.replace([d for d in self.counts.dates() if d > through], count_contacts(mark_new(uses, known)), ["src_addr"])
        newest = known.select("day", *USE).unionByName(uses).groupBy(*USE).agg(F.max("day").alias("day"))
        recent = newest.where(F.col("day") > F.lit(last - timedelta(days=HISTORY_DAYS)))
        self.last_uses.replace(self.last_uses.dates(), recent, USE, through=last.isoformat())
        uses.unpersist()


def daily_new_contacts(spark: SparkSession, root: str, period: ReportPeriod | None = None) -> DataFrame:
    """Day by day, how many of each device's destinations and ports are new: a new index takes in the past, then the last days."""
    p = period or period_for(spark)
    index = ContactIndex(spark, new_run_folder(spark, "contacts"))
    flows = tables.read_flows(spark, root, until=p.as_of)
    end = date.fromisoformat(p.as_of[:10])
    for last in (end - timedelta(days=2), end):
        index.add_days(flows, last)
    return index.counts.read().select("day", "src_addr", "destinations", "new_destinations", "ports", "new_ports")
