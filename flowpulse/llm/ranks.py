"""Places of rows in sorted groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowpulse.llm.tables import stored


def ranked(rows: DataFrame, group: str, order: list[str], weight: str | None = None) -> DataFrame:
    """``rows`` with their ``place`` (from 0) in their group, the group's ``total`` of rows, the weight ``before`` them and the group's ``weight_total``.

    Without ``weight``, a row weighs 1.  ``group`` is never null.  Rows are dealt by ranges of group and order, so a group may
    fill many tasks; each numbers its own rows, and the counts of the tasks before are added.  The result is a stored table:
    rows that ``order`` leaves tied keep their places.
    """
    amount = F.col(weight) if weight else F.lit(1).cast("long")
    inside = Window.partitionBy("part", group).orderBy(*order)
    earlier = inside.rowsBetween(Window.unboundedPreceding, -1)
    dealt = rows.repartitionByRange(group, *order).withColumn("part", F.spark_partition_id()).withColumn("amount", amount)
    local = stored(dealt.select("*", (F.row_number().over(inside) - 1).cast("long").alias("at"), F.coalesce(F.sum("amount").over(earlier), F.lit(0)).alias("run")), "ranks")

    parts = local.groupBy("part", group).agg(F.count("*").alias("n"), F.sum("amount").alias("amount"))
    whole = Window.partitionBy(group)
    lower = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(
        "part", group, F.coalesce(F.sum("n").over(lower), F.lit(0)).alias("skipped"), F.coalesce(F.sum("amount").over(lower), F.lit(0)).alias("skipped_amount"),
        F.sum("n").over(whole).alias("total"), F.sum("amount").over(whole).alias("weight_total"))
    return local.join(offsets, ["part", group]).select(
        *rows.columns, (F.col("at") + F.col("skipped")).alias("place"), "total", (F.col("run") + F.col("skipped_amount")).alias("before"), "weight_total")
