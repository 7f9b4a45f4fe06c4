"""Address-level views of the flow table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowpulse.functions.addresses import is_internal, with_public_flag


def classify_addresses(flows: DataFrame) -> DataFrame:
    """Every address seen at either end with its internal and public flags and the
    number of rows it appears in (a row with it at both ends counts once)."""
    ends = flows.select(
        F.explode(F.array_distinct(F.array(F.col("src_addr"), F.col("dst_addr")))).alias("address")
    )
    counted = ends.groupBy("address").agg(F.count(F.lit(1)).alias("flows"))
    # Flags are computed once per distinct address, after the aggregation.
    flagged = with_public_flag(counted.withColumn("is_internal", is_internal(F.col("address"))), "address")
    return flagged.select("address", "is_internal", "is_public", "flows")


def enrichment_candidates(flows: DataFrame, limit: int = 500) -> DataFrame:
    """Public addresses by bytes over both flow ends, busiest first, ``limit`` of them.

    Both ends are exploded into one column and summed in a single aggregation
    (map-side partial sums, one shuffle); a flow whose ends are equal credits the
    address twice.  The public filter runs on the distinct addresses before the
    limit, so the list is never under-filled.
    """
    ends = flows.select(F.explode(F.array(F.col("src_addr"), F.col("dst_addr"))).alias("ip"), "bytes")
    totals = ends.groupBy("ip").agg(F.sum("bytes").alias("bytes"))
    # The flag is tied to the aggregated column so that the optimizer cannot push
    # it below the aggregation: it is evaluated once per distinct address, not
    # once per flow end.
    flagged = with_public_flag(totals, "ip", "_public")
    tied = F.when(F.col("_public"), F.coalesce(F.col("bytes"), F.lit(0))) >= F.lit(-(2**63)).cast("long")
    public = flagged.where(tied).drop("_public")
    from pyspark.sql import Window

    order = [F.col("bytes").desc(), F.col("ip").asc()]
    top = public.orderBy(*order).limit(limit)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "ip", "bytes")
