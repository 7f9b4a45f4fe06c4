"""The flow store over time: raw flows for a few days, their rollups for months.

:class:`FlowHistory` keeps the flow table and its rollups as versioned tables under one folder.  Each table records up to
which arrival time it is complete, and rows and record change in one step.  A rollup is extended by adding up only the
flows that arrived since; these partial totals are appended beside the older ones, also to buckets whose raw flows have
expired (a late flow), and readers add them up.  So every flow is rolled up once, a repeated run changes nothing, and an
interrupted one is simply started again.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowpulse.functions.addresses import direction, is_internal
from flowpulse.functions.timeparts import date_as_timestamp, epoch_micros, parse_instant, ts_lit, utc_date
from flowpulse.operators import rollups
from flowpulse.operators.rollups import BucketWindow
from flowpulse.plans.retention import RETENTION, expire_rows
from flowpulse.plans.storage import new_run_folder
from flowpulse.plans.tables import FLOW_SORT, bucket_date
from flowpulse.plans.versions import VersionedTable
from flowpulse.sources import tables
from flowpulse.sources.tables import FLOW_COLUMNS


@dataclass(frozen=True)
class Rollup:
    """How flows become the totals of one rollup table."""

    key: list[str]
    totals: Callable[[DataFrame, BucketWindow], DataFrame]
    arrival_seconds: int | None = None  # bucket size, where records are counted by arrival time


ROLLUPS = {
    "flow_rollup_5m": Rollup(rollups.DIRECTED_KEY, rollups.directed_totals_5m),
    "flow_conversation_5m": Rollup(rollups.CONVERSATION_KEY, rollups.conversation_totals_5m),
    "flow_rollup_1h": Rollup(rollups.DIRECTED_KEY, lambda flows, _: rollups.arrival_totals(flows, "1h", ranged=True), 3600),
    "flow_device_1h": Rollup(["bucket_start", "src_addr"], lambda flows, _: rollups.device_hour_totals(flows), 3600),
    "flow_rollup_1d": Rollup(rollups.DIRECTED_KEY, lambda flows, _: rollups.arrival_totals(flows, "1d", ranged=True), 86_400),
}


def _at(micros: int) -> datetime:
    return datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=micros)


class FlowHistory:
    """Flow table and rollups under ``folder``.

    Five-minute buckets are kept inside ``window`` and, as flows may claim any start, no longer than their retention period
    before the last arrival.
    """

    def __init__(self, spark: SparkSession, folder: str, window: BucketWindow = BucketWindow()):
        self.spark, self.window = spark, window
        self.flows = VersionedTable(spark, f"{folder}/flows", "received_date", lambda rows: utc_date(F.col("received_at")))
        self.rollups = {name: VersionedTable(spark, f"{folder}/{name}", "bucket_date", bucket_date) for name in ROLLUPS}

    def _kept(self, window: BucketWindow, end: int) -> BucketWindow:
        return window.narrowed(_at(end) - timedelta(days=RETENTION["flow_rollup_5m"][0]))

    # --- upkeep -------------------------------------------------------------

    def append_flows(self, flows: DataFrame, as_of) -> None:
        """Take in the flows that arrived after the last call's ``as_of``, up to and including this one's."""
        end = epoch_micros(as_of)
        through = self.flows.properties.get("through")
        if through is not None and through >= end:
            return
        new = flows.where(F.col("received_at") <= ts_lit(as_of))
        if through is not None:
            new = new.where(F.col("received_at") > ts_lit(_at(through)))
        self.flows.append(new.select(*FLOW_COLUMNS), FLOW_SORT, through=end)

    def extend_rollups(self, names=tuple(ROLLUPS)) -> None:
        """Add the totals of stored flows that a rollup has not taken in yet."""
        end = self.flows.properties["through"]
        for name in names:
            table = self.rollups[name]
            through = table.properties.get("through")
            if through is None or through < end:
                totals = ROLLUPS[name].totals(self._arrived(through, _at(end)), self._kept(self.window, end))
                # Directed and conversation totals come out in ranges of time, so each date is in few tasks already.
                spread = None if name == "flow_device_1h" else lambda rows: rows
                table.append(totals, ROLLUPS[name].key[:3], spread, through=end)

    def expire_flows(self, as_of, days: int = RETENTION["flows"][0]) -> None:
        """Drop raw flows received by ``as_of`` minus ``days``, but none that a rollup of this store still has to take in."""
        marks = [table.properties["through"] for table in self.rollups.values() if table.exists]
        cutoff = min([epoch_micros(as_of) - days * 86_400_000_000, *marks])
        expire_rows(self.flows, "received_at", _at(cutoff), FLOW_SORT)

    # --- reading ------------------------------------------------------------

    def _arrived(self, after: int | None, until) -> DataFrame:
        """Stored flows with after < received_at <= until; other days are not opened."""
        rows = self.flows.read(since=None if after is None else _at(after).date().isoformat(), until=parse_instant(until).date().isoformat())
        rows = rows.where(F.col("received_at") <= ts_lit(until))
        return (rows if after is None else rows.where(F.col("received_at") > ts_lit(_at(after)))).select(*FLOW_COLUMNS)

    def flows_until(self, as_of) -> DataFrame:
        """The raw flows still stored, as seen at ``as_of``."""
        return self._arrived(None, as_of)

    def partial_totals(self, name: str, window: BucketWindow, as_of) -> DataFrame:
        """Totals of every flow received by ``as_of``, expired ones included, in one or more rows for each key.

        Stored totals are joined by those of flows that arrived since.  Seen from before the last extension, hours and
        days that were over by then come from storage and the running one from flows; five-minute buckets, which late
        flows may have changed, come from the flows still stored.
        """
        rollup, table = ROLLUPS[name], self.rollups[name]
        now, through = epoch_micros(as_of), table.properties.get("through")
        window = self._kept(window, now)
        if through is None or now < through and rollup.arrival_seconds is None:
            return rollup.totals(self.flows_until(as_of), window)
        lo, hi = (None if end is None else parse_instant(end) for end in (window.start, window.end))
        stored = table.read(lo and lo.date().isoformat(), hi and hi.date().isoformat())
        if rollup.arrival_seconds is None:
            stored = stored.where(F.lit(True) if lo is None else F.col("bucket_start") >= ts_lit(lo)).where(F.lit(True) if hi is None else F.col("bucket_start") < ts_lit(hi))
        if now < through:
            running = now - now % (rollup.arrival_seconds * 1_000_000)
            start = date_as_timestamp(F.col("bucket_start")) if rollup.arrival_seconds == 86_400 else F.col("bucket_start")
            stored, through = stored.where(start < ts_lit(_at(running))), running - 1
        elif now == through:
            return stored.drop("bucket_date")
        return stored.drop("bucket_date").unionByName(rollup.totals(self._arrived(through, as_of), window))

    def totals(self, name: str, window: BucketWindow, as_of) -> DataFrame:
        """Totals of every flow received by ``as_of``, one row for each key."""
        return rollups.merge_totals(self.partial_totals(name, window, as_of), ROLLUPS[name].key)


# --- reports from the stored rollups ----------------------------------------

def busy_hours(hourly: DataFrame) -> DataFrame:
    """Per internal source and day: traffic, and the hour with the most bytes (the earliest on ties).

    ``hourly`` may hold several partial totals of one hour.
    """
    hours = hourly.where(is_internal(F.col("src_addr"))).groupBy("src_addr", "bucket_start").agg(F.sum("bytes").alias("bytes"), F.sum("flows").alias("flows"))
    hour = F.pmod(F.floor(F.unix_seconds("bucket_start") / 3600), F.lit(24)).cast("int")
    ranked = hours.select("src_addr", utc_date(F.col("bucket_start")).alias("day"), "bytes", "flows", F.struct("bytes", (-hour).alias("earliness")).alias("rank"))
    days = ranked.groupBy("src_addr", "day").agg(F.sum("bytes").alias("bytes"), F.sum("flows").alias("flows"), F.max("rank").alias("top"))
    return days.select("src_addr", "day", "bytes", "flows", (-F.col("top.earliness")).alias("busiest_hour"), F.col("top.bytes").alias("busiest_hour_bytes"))


def site_capacity(directed_5m: DataFrame, until) -> DataFrame:
    """Per UTC day and direction: average, 95th percentile and peak bit rate over all five-minute buckets before ``until``.

    A bucket without rows counts as 0.  ``directed_5m`` may hold several partial totals of one key.
    """
    size = rollups.BUCKET_SECONDS
    flow_direction = direction(F.col("src_addr"), F.col("dst_addr"))
    buckets = directed_5m.where(F.col("bucket_start") < ts_lit(until)).groupBy("bucket_start", flow_direction.alias("direction")).agg(F.sum("bytes").alias("bytes"))
    rated = buckets.withColumn("day", utc_date(F.col("bucket_start"))).withColumn("rate", F.col("bytes") * 8 / size)
    days = rated.groupBy("day", "direction").agg(
        F.sum("bytes").alias("bytes"), F.sum("rate").alias("total"), F.collect_list("rate").alias("rates"),
        F.max(F.struct("rate", (-F.unix_seconds("bucket_start")).alias("earliness"))).alias("peak"))
    midnight = F.unix_seconds(date_as_timestamp(F.col("day")))
    in_day = F.least(F.lit(86_400 // size), F.ceil((F.lit(epoch_micros(until)) / 1e6 - midnight) / size)).cast("int")
    # At most 288 rates a day and direction; buckets without rows lead the sorted ones.
    ranked = days.withColumn("n", in_day).withColumn("rates", F.concat(F.array_repeat(F.lit(0.0), F.col("n") - F.size("rates")), F.array_sort("rates")))
    place = (F.col("n") - 1) * 0.95
    below, above = F.get("rates", F.floor(place).cast("int")), F.get("rates", F.ceil(place).cast("int"))
    # Where no bucket has traffic, all share the peak of 0, the day's first one included.
    peak_at = F.when(F.col("peak.rate") > 0, -F.col("peak.earliness")).otherwise(midnight)
    return ranked.select(
        "day", "direction", "bytes", (F.col("total") / F.col("n")).alias("avg_bps"), (below + (place - F.floor(place)) * (above - below)).alias("p95_bps"),
        F.col("peak.rate").alias("peak_bps"), F.timestamp_seconds(peak_at).alias("peak_at"))


# --- jobs -------------------------------------------------------------------

NIGHTS = ("2026-03-05T00:00:00Z", "2026-03-09T00:00:00Z", "2026-03-11T00:00:00Z")
CAPACITY_RUNS = ("2026-03-06T00:00:00Z", "2026-03-10T18:00:00Z")


def run_upkeep(history: FlowHistory, flows: DataFrame, as_of, names=tuple(ROLLUPS)) -> None:
    """One run of the store's upkeep: new flows in, rollups extended, expired flows out."""
    history.append_flows(flows, as_of)
    history.extend_rollups(names)
    history.expire_flows(as_of)


def nightly_history_cycle(spark: SparkSession, root: str, nights: tuple[str, ...] = NIGHTS) -> DataFrame:
    """Keep a new flow store over several nights and report each device's busy hours, also of days whose flows have expired."""
    history = FlowHistory(spark, new_run_folder(spark, "history"))
    for as_of in nights:
        run_upkeep(history, tables.read_table(spark, root, "flows"), as_of, ["flow_rollup_1h"])
    return busy_hours(history.partial_totals("flow_rollup_1h", history.window, nights[-1]))


def site_capacity_report(spark: SparkSession, root: str, runs: tuple[str, ...] = CAPACITY_RUNS, since: str = "2026-03-01T00:00:00Z") -> DataFrame:
    """Rates per day and direction for capacity planning, from a stored five-minute rollup that outlives its flows."""
    history = FlowHistory(spark, new_run_folder(spark, "capacity"), BucketWindow(since))
    for as_of in runs:
        run_upkeep(history, tables.read_table(spark, root, "flows"), as_of, ["flow_rollup_5m"])
    return site_capacity(history.partial_totals("flow_rollup_5m", history.window, runs[-1]), runs[-1])
