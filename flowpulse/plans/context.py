"""Lazily built inputs shared by the jobs of one table root and clock."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from flowpulse.operators import dimensions, enrich, rollups
from flowpulse.operators.rollups import BucketWindow
from flowpulse.plans.history import FlowHistory
from flowpulse.sources import dns, tables


class FlowTables:
    """Tables under ``root`` as seen at ``as_of``: flows stamped later are ignored.

    Every attribute is a lazy DataFrame; nothing is computed until an action.

    With ``history``, the folder of a :class:`flowpulse.plans.history.FlowHistory` (by default the ``flowpulse.history``
    setting), flows and rollups come from that store: finished buckets are read, and only flows that arrived since the last
    refresh are added up.  Without one, rollups are computed from the flows under ``root``.
    """

    def __init__(self, spark: SparkSession, root: str, as_of, window: BucketWindow | None = None, history: str | None = None):
        self.spark = spark
        self.root = root
        self.as_of = as_of
        self.window = window or BucketWindow()
        folder = history or spark.conf.get("flowpulse.history", None)
        self.history = FlowHistory(spark, folder) if folder else None

    def table(self, name: str) -> DataFrame:
        return tables.read_table(self.spark, self.root, name)

    @cached_property
    def flows(self) -> DataFrame:
        return self.history.flows_until(self.as_of) if self.history else tables.read_flows(self.spark, self.root, until=self.as_of)

    @cached_property
    def inv_current(self) -> DataFrame:
        return dimensions.inventory_current(self.table("device_inventory"))

    @cached_property
    def ext_current(self) -> DataFrame:
        return dimensions.external_current(self.table("ip_enrichment"))

    @cached_property
    def dns_events(self) -> DataFrame:
        return dns.normalize_dns_queries(self.table("dns_queries"))

    @cached_property
    def fe(self) -> DataFrame:
        return enrich.flows_enriched(self.flows, self.inv_current)

    @cached_property
    def fx(self) -> DataFrame:
        return enrich.flows_enriched_external(self.fe, self.ext_current)

    def _directed(self, name: str, window: BucketWindow) -> DataFrame:
        return rollups.name_directed(self.history.totals(name, window, self.as_of), self.inv_current)

    def r5_between(self, start=None, end=None) -> DataFrame:
        """The five-minute rollup restricted to buckets in [start, end): only flows
        that can reach those buckets are read and spread."""
        window = self.window.narrowed(start, end)
        return self._directed("flow_rollup_5m", window) if self.history else rollups.rollup_5m(self.flows, self.inv_current, window)

    def c5_between(self, start=None, end=None) -> DataFrame:
        window = self.window.narrowed(start, end)
        if self.history:
            return rollups.name_conversations(self.history.totals("flow_conversation_5m", window, self.as_of), self.inv_current)
        return rollups.conversation_5m(self.flows, self.inv_current, window)

    def device_5m_between(self, start=None, end=None) -> DataFrame:
        return self._per_device("5m", self.window.narrowed(start, end))

    def _per_device(self, grain: str, window: BucketWindow = BucketWindow()) -> DataFrame:
        if self.history:
            name = "flow_device_1h" if grain == "1h" else f"flow_rollup_{grain}"
            return rollups.device_totals(self.history.partial_totals(name, window, self.as_of), self.inv_current)
        return rollups.device_rollup_from_flows(self.flows, self.inv_current, grain, window)

    @cached_property
    def r5(self) -> DataFrame:
        return self.r5_between()

    @cached_property
    def c5(self) -> DataFrame:
        return self.c5_between()

    @cached_property
    def r1h(self) -> DataFrame:
        return self._directed("flow_rollup_1h", BucketWindow()) if self.history else rollups.rollup_1h(self.flows, self.inv_current)

    @cached_property
    def r1d(self) -> DataFrame:
        return self._directed("flow_rollup_1d", BucketWindow()) if self.history else rollups.rollup_1d(self.flows, self.inv_current)

    @cached_property
    def device_5m(self) -> DataFrame:
        return self.device_5m_between()

    @cached_property
    def device_1h(self) -> DataFrame:
        return self._per_device("1h")

    @cached_property
    def device_1d(self) -> DataFrame:
        return self._per_device("1d")
