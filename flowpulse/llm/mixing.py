"""Mix sources to target weights, in blocks of words.

The words of each source are packed end to end into blocks of fixed length. The mix is a sequence of slots, dealt over
output shards: for each shard the number of slots per source is drawn, and a source's n-th slot takes the block to which
a pseudorandom permutation maps n. After each full pass over a source's blocks a new permutation begins, so no block is
repeated before all others were used as often.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowpulse.llm.tables import stored

WEIGHTS = (5.0, 2.0, 1.0)
#: A source is repeated so often at most.
MOST_REPEATS = 3
BLOCK_WORDS, SHARD_SLOTS = 64, 16_384
#: Output shards that one task fills, and the most tasks, beyond which each fills more.
SHARDS_A_TASK, MOST_TASKS = 8, 10_000
#: Runs of documents, or lengths of runs of shards, whose sizes are added up side by side.
RUNS = 1024
_BLANKS = r"\x20\x09-\x0D"


def word_count(text: str) -> F.Column:
    """Number of runs without blanks; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text).cast("string"), F.lit(f"[^{_BLANKS}]+")).cast("long"), F.lit(0).cast("long"))


def set_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """``sizes`` (source, source_size) with weight, number and target of each source.

    Sources by code point, null last, take the weights in turn and share the total size by them. A target stops at
    ``most_repeats`` times its source's size, and the rest is shared by weight among the others until none is above.

    A source reaches its limit before another if its limit per weight is smaller. In that order, the common share per
    weight is settled at the first source that can take its part of what the earlier ones leave.
    """
    alone = Window.orderBy(F.col("source").isNull(), F.col("source"))
    listed = sizes.withColumn("number", F.row_number().over(alone).cast("long") - 1)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("number") % len(weights) + 1).cast("int"))
    limited = listed.withColumn("weight", weight).withColumn("limit", F.col("source_size") * F.lit(float(most_repeats)))
    order = Window.orderBy(F.col("limit") / F.col("weight"), "number")
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    share = (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    shared = limited.withColumn("share", share)
    settled = F.min(F.when(F.col("share") * F.col("weight") <= F.col("limit"), F.struct(F.col("limit") / F.col("weight"), F.col("number"), F.col("share")))).over(everything)["share"]
    target = F.least(F.col("limit"), F.coalesce(settled * F.col("weight"), F.col("limit")))
    return shared.select("source", "source_size", "number", "weight", target.alias("target"))


def starts(rows: DataFrame, group: str, run: str, order: list[str], size: str, name: str) -> DataFrame:
    """``rows`` with the total ``size`` of a group's earlier rows in ``name``.

    Totals are formed within each run of rows and then over the runs, so no group is handled as a whole.
    """
    earlier = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    runs = rows.groupBy(group, run).agg(F.sum(size).alias("run_size"))
    before = F.coalesce(F.sum("run_size").over(earlier(Window.partitionBy(group).orderBy(run))), F.lit(0))
    inside = F.coalesce(F.sum(size).over(earlier(Window.partitionBy(group, run).orderBy(*order))), F.lit(0))
    return rows.withColumn("inside", inside).join(runs.select(group, run, before.alias("before")), [group, run]).withColumn(name, F.col("before") + F.col("inside")).drop("before", "inside")


def shuffled(positions: np.ndarray, size: int, seed: int) -> np.ndarray:
    """A pseudorandom permutation of 0..size-1, evaluated at some positions without holding it as a whole.

    Four Feistel rounds permute the next power of four; results outside the range are permuted again until inside.
    """
    half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
    low = (np.uint64(1) << half) - np.uint64(1)
    out, open_ = positions.astype(np.uint64), np.arange(len(positions))
    while len(open_):
        left, right = out[open_] >> half, out[open_] & low
        for turn in range(4):
            mixed = (right + np.uint64((seed * 4 + turn + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)) * np.uint64(0xC2B2AE3D27D4EB4F)
            mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0x165667B19E3779F9)
            left, right = right, left ^ (mixed >> np.uint64(32) & low)
        out[open_] = left << half | right
        open_ = open_[out[open_] >= size]
    return out.astype(np.int64)


def draw_shards(spark: SparkSession, shares: pd.DataFrame, seed: int) -> DataFrame:
    """shard, number, count and place: how many slots of each source a shard has, and where they begin in it.

    shares: number and slots of each source. A shard's expected count is its part of the source's slots. The whole part
    is certain; the slots left are drawn from a multinomial distribution over the fractions, so every source stays near
    its total, however many shards there are.
    """
    numbers, wanted = shares["number"].to_numpy(), shares["slots"].to_numpy(dtype=float)
    total = round(wanted.sum())

    def draw(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for shard in part["id"]:
                size = min(SHARD_SLOTS, total - shard * SHARD_SLOTS)
                expected = wanted / wanted.sum() * size
                counts = np.floor(expected + 1e-9).astype(np.int64)
                fractions = np.maximum(expected - counts, 0)
                if (left := size - counts.sum()) > 0:
                    counts += np.random.default_rng([seed, int(shard)]).multinomial(left, fractions / fractions.sum())
                yield pd.DataFrame({"shard": shard, "number": numbers, "count": counts, "place": counts.cumsum() - counts})

    return spark.range(ceil(total / SHARD_SLOTS)).mapInPandas(draw, "shard long, number long, count long, place long")


def fill_slots(shards: DataFrame, tasks: int, blocks: pd.Series, most_repeats: int, seed: int) -> DataFrame:
    """shard, slot, number and block for every slot; blocks: how many a source has, by its number.

    A slot for which a source has no use left, as its blocks were all taken ``most_repeats`` times, stays out.
    """

    def fill(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for shard, number, count, place, first in part[["shard", "number", "count", "place", "first"]].itertuples(index=False):
                size = int(blocks[number])
                n = np.arange(first, min(first + count, most_repeats * size))
                turn = n // max(size, 1)
                block = np.concatenate([shuffled(n[turn == t] % size, size, seed + 31 * int(number) + int(t)) for t in np.unique(turn)] or [n])
                slot = shuffled(place + np.arange(len(n)), SHARD_SLOTS, seed + int(shard))
                yield pd.DataFrame({"shard": shard, "slot": slot, "number": number, "block": block})

    # A shard's few rows become thousands of slots, so tasks are dealt by the number of shards, not by bytes.
    return shards.repartition(min(MOST_TASKS, tasks), "shard").mapInPandas(fill, "shard long, slot long, number long, block long")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_repeats: int = MOST_REPEATS, doc_id: str = "doc_id", source: str = "source", text: str = "text", block_words: int = BLOCK_WORDS, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """The documents with their sizes and targets, and the mix.

    documents: doc_id, size (words), number (of the source), source_size, target and begin (the place of its first word
    in the source). mix: one row for each part of a document in a slot, with shard, slot, number, begin, doc_id, first
    (its first word in the document, from 0) and words.

    Null texts have no words; documents without words are in no slot; an empty table gives an empty mix. Sources are few:
    their totals, not their documents, pass through the driver. The same rows and seed give the same mix.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(source).cast("string").alias("source"), word_count(text).alias("size"))
    sized = stored(rows, "document-sizes")
    targets = set_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most_repeats).toPandas()
    spark = docs.sparkSession
    listed = spark.createDataFrame(list(targets.itertuples(index=False, name=None)), "name string, source_size long, number long, weight double, target double")
    known = sized.join(F.broadcast(listed.drop("weight")), F.col("source").eqNullSafe(F.col("name"))).drop("source", "name")
    placed = stored(starts(known.withColumn("run", F.pmod(F.xxhash64("doc_id"), F.lit(RUNS))), "number", "run", ["doc_id", "size"], "size", "begin").drop("run"), "document-places")

    blocks = np.ceil(targets["source_size"] / block_words)
    slots = (targets["target"] * blocks / targets["source_size"].clip(lower=1)).to_numpy()
    shards = draw_shards(spark, pd.DataFrame({"number": targets["number"], "slots": slots}), seed)
    counted = starts(shards.withColumn("run", F.floor(F.col("shard") / RUNS)), "number", "run", ["shard"], "count", "first")
    filled = fill_slots(counted, ceil(slots.sum() / SHARD_SLOTS / SHARDS_A_TASK) or 1, pd.Series(blocks.to_numpy(), index=targets["number"]), most_repeats, seed)

    reach = F.sequence(F.floor(F.col("begin") / block_words), F.floor((F.col("begin") + F.col("size") - 1) / block_words))
    parts = placed.where("size > 0").select("number", "begin", "doc_id", "size", F.explode(reach).alias("block"))
    start = F.greatest(F.col("block") * block_words - F.col("begin"), F.lit(0))
    end = F.least((F.col("block") + 1) * block_words - F.col("begin"), F.col("size"))
    parts = parts.select("number", "block", "begin", "doc_id", start.alias("first"), (end - start).alias("words"))
    return placed, filled.join(parts.hint("merge"), ["number", "block"]).select("shard", "slot", "number", "begin", "doc_id", "first", "words")


def taken_words(documents: DataFrame, mix: DataFrame) -> DataFrame:
    """``documents`` with ``taken``: the words that the mix takes of each, repeats counted."""
    taken = mix.groupBy("number", "begin").agg(F.sum("words").alias("taken")).select(F.col("number").alias("of"), F.col("begin").alias("at"), "taken")
    same = (F.col("number") == F.col("of")) & (F.col("begin") == F.col("at")) & (F.col("size") > 0)
    return documents.join(taken, same, "left").drop("of", "at").withColumn("taken", F.coalesce("taken", F.lit(0).cast("long")))


def mixed_texts(docs: DataFrame, mix: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The mix as text: shard, slot, doc_id, first and text, with the blanks that follow each word.

    A document's parts are gathered, cut from its text in one go, and dealt out. Of rows that share an id, which should be
    copies, the text of one serves for all.
    """
    if not docs.groupBy(doc_id).count().where("count > 1").isEmpty():
        docs = docs.dropDuplicates([doc_id])
    parts = mix.groupBy("doc_id").agg(F.collect_list(F.struct("shard", "slot", "first", "words")).alias("parts"))
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).join(parts.hint("shuffle_hash"), "doc_id")
    pieces = rows.withColumn("pieces", F.regexp_extract_all("text", F.lit(f"[^{_BLANKS}]+[{_BLANKS}]*"), F.lit(0)))

    def cut(part: F.Column) -> F.Column:
        own = F.slice("pieces", (part["first"] + 1).cast("int"), part["words"].cast("int"))
        return F.struct(part["shard"].alias("shard"), part["slot"].alias("slot"), part["first"].alias("first"), F.array_join(own, "").alias("text"))

    return pieces.select("doc_id", F.inline(F.transform("parts", cut)))
