"""Bounded samples of labelled documents to fit models on."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sample_by_hash(rows: DataFrame, size: int, doc_id: str = "doc_id") -> DataFrame:
    """At most ``size`` rows, those with the smallest hash of their id: the same at every run, and spread over all ids."""
    return rows.orderBy(F.xxhash64(doc_id), doc_id).limit(size)


def sample_of_each(rows: DataFrame, label: str, size: int, least: int, doc_id: str = "doc_id") -> DataFrame:
    """Rows of every label, those with the smallest hash of their id: an equal part of ``size`` each, but at least ``least``.

    Labels with fewer rows keep all. Few rows beyond the sample are moved, however common a label is.
    """
    counts = rows.groupBy(label).agg(F.count("*").alias("n")).collect()
    each = max(least, size // max(1, len(counts)))
    known = rows.sparkSession.createDataFrame([(row[label], row.n) for row in counts], f"{label} {rows.schema[label].dataType.simpleString()}, n long")
    chance = (F.xxhash64(doc_id) / F.lit(2.0**64) + 0.5) * F.col("n")
    near = rows.join(F.broadcast(known), label).where(chance <= 2 * each + 100).drop("n")
    order = Window.partitionBy(label).orderBy(F.xxhash64(doc_id), doc_id)
    return near.withColumn("place", F.row_number().over(order)).where(F.col("place") <= each).drop("place").orderBy(F.xxhash64(doc_id), doc_id)


def pick(rows: DataFrame, ids: Collection) -> DataFrame:
    """The rows with one of a bounded number of ids in doc_id; they are found without moving the other rows."""
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.join(F.broadcast(rows.sparkSession.createDataFrame([(x,) for x in ids], f"doc_id {kind}")), "doc_id", "left_semi")


def fold_of(doc_id: str, folds: int) -> F.Column:
    """A document's fold, from the CRC-32 of its id as text."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds
