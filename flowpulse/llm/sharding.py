"""Dividing a corpus into shards of near equal bytes whose documents resemble each other in their metadata.

The documents are points in a space of metadata, and the shards are the leaves of a k-d tree: the part that is to become
several shards is cut at its weighted median along its widest dimension, and so on.  Medians are exact and found by
sorting, so neither a common value nor a large part has to fit in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowpulse.llm.ranks import ranked
from flowpulse.llm.tables import stored


def dimensions(text_bytes: F.Column) -> dict[str, F.Column]:
    """Metadata between 0 and 1: the length on a log scale; source and language by hash, so that equal ones are together."""

    def position(name: str) -> F.Column:
        return F.coalesce(F.crc32(F.col(name).cast("string").cast("binary")) / 2**32, F.lit(0.0))

    return {"length": F.log2(text_bytes + 1) / 40, "source": position("source"), "lang": position("lang")}


def shards_for(docs: DataFrame, target_bytes: int, text: str = "text") -> int:
    """How many shards bring a corpus to about ``target_bytes`` each."""
    total = docs.agg(F.sum(F.coalesce(F.octet_length(F.col(text)), F.lit(0)).cast("long") + 1)).head()[0] or 0
    return max(1, -(-total // target_bytes))


def shard_documents(docs: DataFrame, shards: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, size (bytes of the text plus 1), text_crc32, shard (from 0) and slot (from 0 in its shard) for every row.

    Shards differ in bytes by about one document for each level of the tree.  Rows of equal position, such as copies, are cut
    in the order of their texts' hashes and their ids, so copies mostly stay together.  A null text counts as empty; rows
    without source or language have a place of their own; repeated rows are rows like any other.
    """
    plain = F.coalesce(F.col(text).cast("string"), F.lit(""))
    size = F.octet_length(plain).cast("long")
    axes = dimensions(size)
    rows = stored(docs.select(
        F.col(doc_id).alias("doc_id"), (size + 1).alias("size"), F.crc32(plain.cast("binary")).alias("text_crc32"),
        F.array(*axes.values()).alias("point"), F.lit(0).alias("shard"), F.lit(shards).alias("parts")), "points")

    for _ in range((shards - 1).bit_length()):
        widths = [F.max(F.col("point")[k]) - F.min(F.col("point")[k]) for k in range(len(axes))]
        boxes = rows.groupBy("shard").agg(F.array(*widths).alias("widths"))
        widest = boxes.select("shard", (F.array_position("widths", F.array_max("widths")) - 1).cast("int").alias("axis"))
        valued = rows.join(widest, "shard").withColumn("value", F.get("point", F.col("axis"))).drop("axis")
        left = F.floor(F.col("parts") / 2).cast("int")
        # A document goes to the side that holds its middle byte.
        below = (F.col("before") + F.col("size") / 2) * F.col("parts") < F.col("weight_total") * left
        first = (F.col("parts") == 1) | below
        cut = ranked(valued, "shard", ["value", "text_crc32", "doc_id"], "size")
        rows = stored(cut.select(
            "doc_id", "size", "text_crc32", "point", F.when(first, F.col("shard")).otherwise(F.col("shard") + left).alias("shard"),
            F.when(F.col("parts") == 1, 1).when(first, left).otherwise(F.col("parts") - left).alias("parts")), "points")
    return ranked(rows, "shard", ["doc_id", "text_crc32"]).select("doc_id", "size", "text_crc32", "shard", F.col("place").alias("slot"))
