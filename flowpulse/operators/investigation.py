"""Whole-history questions of an investigation: sessions, regular contacts, exposure over SSH, traffic of moved devices.

All of them order events in time within a key. A key may hold a large share of all flows, so records are first grouped by
key and a short period, and only the grouped rows of a key are put in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowpulse.functions.addresses import is_internal
from flowpulse.functions.timeparts import ts_lit
from flowpulse.operators.rollups import canonicalize_conversations

SESSION_KEY = ["endpoint_a_addr", "endpoint_b_addr", "proto", "service_port"]
SESSION_GAP_SECONDS = 300
SERVICE_KEY = ["src_addr", "dst_addr", "proto", "dst_port"]
MIN_CONTACTS = 3
SSH_PORT = 22


def _session_sums() -> list:
    sums = [F.sum(c).alias(c) for c in ("records", "bytes", "packets", "bytes_from_a")]
    return [F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), *sums]


def conversation_sessions(flows: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Records of one conversation that overlap or lie at most ``gap_seconds`` apart, as one session.

    Records that start within the same ``gap_seconds`` always share a session, so they are added up first; what remains to
    be put in order is at most one row per conversation and period.
    """
    lasts = (F.col("flow_end") > F.col("flow_start")) & (F.unix_micros("flow_start") != 0)
    records = canonicalize_conversations(flows).select(
        *SESSION_KEY,
        F.when(lasts, F.col("flow_start")).otherwise(F.col("received_at")).alias("session_start"),
        F.when(lasts, F.col("flow_end")).otherwise(F.col("received_at") + F.expr("INTERVAL 1 SECOND")).alias("session_end"),
        F.lit(1).cast("long").alias("records"), "bytes", "packets",
        F.when(F.col("src_addr") == F.col("endpoint_a_addr"), F.col("bytes")).otherwise(0).alias("bytes_from_a"),
    )
    period = F.floor(F.unix_micros("session_start") / (gap_seconds * 1_000_000)).alias("_period")
    pieces = records.groupBy(*SESSION_KEY, period).agg(*_session_sums())
    in_time = Window.partitionBy(*SESSION_KEY).orderBy("_period")
    latest_end = F.max("session_end").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.unix_micros("session_start") - F.unix_micros(latest_end) > gap_seconds * 1_000_000
    numbered = pieces.withColumn("_opens", F.coalesce(opens, F.lit(True)).cast("long")).withColumn("_session", F.sum("_opens").over(in_time))
    return numbered.groupBy(*SESSION_KEY, "_session").agg(*_session_sums()).select(
        *SESSION_KEY, "session_start", "session_end", "records", "bytes", "packets", "bytes_from_a")


def contact_regularity(flows: DataFrame, min_contacts: int = MIN_CONTACTS) -> DataFrame:
    """Mean and spread of the gaps between an internal source's contacts with an external service.

    Gaps are summed and squared as whole microseconds, within each hour and then between hours, so the spread is exact and
    perfectly regular contacts give 0.
    """
    outbound = flows.where((F.unix_micros("flow_start") > 0) & is_internal(F.col("src_addr")) & ~is_internal(F.col("dst_addr")))
    contacts = outbound.select(*SERVICE_KEY, F.unix_micros("flow_start").alias("_at")).distinct()
    contacts = contacts.withColumn("_hour", F.floor(F.col("_at") / 3_600_000_000))

    def squared(gap: F.Column) -> F.Column:
        return gap.cast("decimal(18,0)") * gap.cast("decimal(18,0)")

    gap = F.col("_at") - F.lag("_at").over(Window.partitionBy(*SERVICE_KEY, "_hour").orderBy("_at"))
    hours = contacts.withColumn("_squared", squared(gap)).groupBy(*SERVICE_KEY, "_hour").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_at").alias("_first"), F.max("_at").alias("_last"), F.sum("_squared").alias("_squares"))
    pause = F.col("_first") - F.lag("_last").over(Window.partitionBy(*SERVICE_KEY).orderBy("_hour"))
    none = F.lit(0).cast("decimal(38,0)")
    services = hours.withColumn("_pause", squared(pause)).groupBy(*SERVICE_KEY).agg(
        F.sum("_n").alias("contacts"), (F.max("_last") - F.min("_first")).alias("_length"),
        (F.coalesce(F.sum("_squares"), none) + F.coalesce(F.sum("_pause"), none)).alias("_squares"),
    ).where(F.col("contacts") >= min_contacts)
    gaps = F.col("contacts") - 1
    spread = F.sqrt((F.col("_squares") * gaps.cast("decimal(12,0)") - squared(F.col("_length"))).cast("double")) / gaps / 1e6
    return services.withColumn("avg_gap_s", F.col("_length") / gaps / 1e6).withColumn("stddev_gap_s", spread).select(
        *SERVICE_KEY, "contacts", "avg_gap_s", "stddev_gap_s", (F.col("stddev_gap_s") / F.col("avg_gap_s")).alias("variation"))


def ssh_exposure(flows: DataFrame, since, until) -> DataFrame:
    """Internal addresses that an outside intruder could have reached over chains of SSH connections, and since when.

    Each pass follows the connections of the addresses whose time became known or earlier in the last one; it ends when no
    time changes, after as many passes as the longest chain has links. The session needs a checkpoint folder.
    """
    start = F.col("flow_start")
    contacts = flows.where(
        (F.col("dst_port") == SSH_PORT) & (F.col("src_addr") != F.col("dst_addr")) & is_internal(F.col("dst_addr"))
        & (start >= ts_lit(since)) & (start < ts_lit(until))
    ).select("src_addr", F.col("dst_addr").alias("address"), start.alias("at")).distinct().checkpoint()
    from_outside = ~is_internal(F.col("src_addr"))
    earliest = F.min("at").alias("exposed_at")
    inner = contacts.where(~from_outside)
    exposed = changed = contacts.where(from_outside).groupBy("address").agg(earliest).checkpoint()
    while not changed.isEmpty():
        sources = changed.select(F.col("address").alias("src_addr"), F.col("exposed_at").alias("_since"))
        reached = inner.join(sources, "src_addr").where(F.col("at") >= F.col("_since")).groupBy("address").agg(earliest)
        known = exposed.select("address", F.col("exposed_at").alias("_known"))
        changed = reached.join(known, "address", "left").where(
            F.col("_known").isNull() | (F.col("exposed_at") < F.col("_known"))).select("address", "exposed_at").checkpoint()
        exposed = exposed.unionByName(changed).groupBy("address").agg(F.min("exposed_at").alias("exposed_at")).checkpoint()
    sources = exposed.select(F.col("address").alias("src_addr"), F.col("exposed_at").alias("_since"))
    first = contacts.join(exposed, "address").where(F.col("at") == F.col("exposed_at")).join(sources, "src_addr", "left")
    by = first.where(from_outside | (F.col("_since") <= F.col("at"))).groupBy("address", "exposed_at").agg(F.min("src_addr").alias("exposed_by"))
    return by.withColumn("direct", ~is_internal(F.col("exposed_by")))


def device_traffic(flows: DataFrame, inventory: DataFrame) -> DataFrame:
    """Traffic sent per physical device: a flow belongs to the device that held its source address when it started.

    The inventory's versions of an address are reduced to the periods in which one device held it.
    """
    versions = inventory.groupBy("ip", "updated_at").agg(F.max(F.struct("mac", "source"))["mac"].alias("mac"))
    in_time = Window.partitionBy("ip").orderBy("updated_at")
    moved = ~F.col("mac").eqNullSafe(F.lag("mac").over(in_time))
    held = versions.withColumn("_moved", moved).where("_moved").select(
        F.col("ip").alias("_ip"), "mac", F.col("updated_at").alias("_from"), F.lead("updated_at").over(in_time).alias("_to"))
    sent = flows.where(is_internal(F.col("src_addr"))).select("src_addr", "flow_start", "bytes", "packets")
    at_start = (F.col("src_addr") == F.col("_ip")) & (F.col("flow_start") >= F.col("_from")) & (
        F.col("_to").isNull() | (F.col("flow_start") < F.col("_to")))
    by_address = sent.join(held, at_start, "left").groupBy(F.coalesce("mac", F.lit("")).alias("mac"), "src_addr").agg(
        F.sum("bytes").alias("bytes"), F.sum("packets").alias("packets"), F.count(F.lit(1)).alias("flows"))
    devices = by_address.groupBy("mac").agg(
        F.sum("bytes").alias("bytes"), F.sum("packets").alias("packets"), F.sum("flows").alias("flows"),
        F.count(F.lit(1)).alias("addresses"))
    names = inventory.where(F.col("mac") != "").groupBy("mac").agg(F.max(F.struct("updated_at", "name"))["name"].alias("name"))
    return devices.join(names, "mac", "left").select(
        "mac", F.coalesce("name", F.lit("")).alias("name"), "bytes", "packets", "flows", "addresses")


def device_fanout(flows: DataFrame, hours: int = 24) -> DataFrame:
    """How many distinct destinations, services and ports each internal device contacted in the trailing ``hours``, for every hour with flows.

    The counts are exact.  Something contacted in an hour counts until ``hours`` have passed without it, so each such spell adds
    1 where it begins and takes 1 where it ends, and running sums per device give all counts: no hour is compared with others,
    and what moves is one row for each thing and hour, as in the hourly rollup.
    """
    hour = F.floor(F.unix_seconds("received_at") / 3600).cast("long")
    used = flows.where(is_internal(F.col("src_addr"))).groupBy("src_addr", hour.alias("hour"), "dst_addr", "proto", "dst_port").agg(F.count("*").alias("flows"))
    none = F.lit(None)
    kinds = {"destinations": ("dst_addr", none, none), "services": ("dst_addr", "proto", "dst_port"), "ports": (none, "proto", "dst_port")}
    things = [
        F.struct(F.lit(kind).alias("kind"), *[(c if c is none else F.col(c)).cast(t).alias(n) for c, t, n in zip(parts, ("string", "string", "int"), ("address", "protocol", "port"), strict=True)])
        for kind, parts in kinds.items()]
    seen = used.select("src_addr", "hour", F.explode(F.array(*things)).alias("thing")).distinct()
    in_time = Window.partitionBy("src_addr", "thing").orderBy("hour")
    begins = F.coalesce(F.col("hour") - F.lag("hour").over(in_time) >= hours, F.lit(True))
    ends = F.coalesce(F.lead("hour").over(in_time) - F.col("hour") >= hours, F.lit(True))
    steps = F.array(F.when(begins, F.struct("hour", F.lit(1).alias("step"))), F.when(ends, F.struct((F.col("hour") + hours).alias("hour"), F.lit(-1).alias("step"))))
    spells = seen.select("src_addr", "thing.kind", F.array_compact(steps).alias("steps"))
    changes = spells.select("src_addr", "kind", F.explode("steps").alias("change")).select("src_addr", "kind", "change.*")
    moves = changes.groupBy("src_addr", "hour").agg(*[F.sum(F.when(F.col("kind") == kind, F.col("step")).otherwise(0)).alias(kind) for kind in kinds], F.lit(0).cast("long").alias("flows"))
    totals = used.groupBy("src_addr", "hour").agg(*[F.lit(0).cast("long").alias(kind) for kind in kinds], F.sum("flows").alias("flows"))
    by_hour = moves.unionByName(totals).groupBy("src_addr", "hour").agg(*[F.sum(c).alias(c) for c in (*kinds, "flows")])
    device = Window.partitionBy("src_addr").orderBy("hour")
    running = by_hour.select(
        "src_addr", F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"), *[F.sum(kind).over(device).alias(kind) for kind in kinds],
        F.sum("flows").over(device.rangeBetween(1 - hours, 0)).alias("trailing"), "flows")
    return running.where("flows > 0").select("src_addr", "hour_start", *kinds, F.col("trailing").alias("flows"))
