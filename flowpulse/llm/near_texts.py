"""Near-duplicate texts by order min-hashing.

A text is seen as its runs of five words, each labelled with its occurrence number. For several hash functions, the runs
with the smallest hashes are taken and kept in text order: two texts agree on such a sketch with a probability that grows
with their edit similarity, as moved passages change the order. Texts that share a sketch are candidates; a banded
alignment of their runs decides.
"""

from __future__ import annotations

import hashlib
import zlib
from bisect import bisect_left
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowpulse.llm.batches import BYTES, map_texts
from flowpulse.llm.components import linked_groups
from flowpulse.llm.tables import stored
from flowpulse.llm.words import words

RUN, SIMILARITY = 5, 0.8
#: Sketches of a text, and the runs in each.
SKETCHES, PICKS = 16, 3
#: Texts of a bucket that are all compared with each other; texts that travel to a common partner at a time.
LEAF, PORTION = 16, 256
#: Texts on either side of a comparison within a large bucket.
BLOCK = 1024
#: Further sketches that divide a larger bucket.
DIVISIONS = 3
_ODD = np.uint64(0x9E3779B97F4A7C15)
_SEEDS = np.random.default_rng(11).integers(1, 2**63, SKETCHES).astype(np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ x >> np.uint64(29)


def labelled_runs(tokens: list[bytes]) -> np.ndarray:
    """A hash of every run of words with its occurrence number; fewer than five words are one run."""
    ids = np.fromiter(map(zlib.crc32, tokens), dtype=np.uint64, count=len(tokens))
    size = min(RUN, len(ids))
    runs = np.zeros(len(ids) - size + 1 if size else 0, dtype=np.uint64)
    for k in range(size):
        runs = mix(runs * _ODD + ids[k : k + len(runs)])
    order = np.argsort(runs, kind="stable")
    first = np.append(True, runs[order][1:] != runs[order][:-1])[: len(runs)]
    place = np.arange(len(runs))
    occurrence = np.empty(len(runs), dtype=np.uint64)
    occurrence[order] = place - np.maximum.accumulate(np.where(first, place, 0))
    return mix(runs + occurrence * _ODD)


def sketch(runs: np.ndarray) -> np.ndarray:
    """One number for each hash function, from the runs with the smallest hashes in text order; none without runs."""
    if not len(runs):
        return np.zeros(0, dtype=np.int64)
    picks = min(PICKS, len(runs))
    keys = _SEEDS
    places = np.sort(np.array([np.argpartition(mix(runs ^ seed), picks - 1)[:picks] for seed in _SEEDS]), axis=1)
    for column in places.T:
        keys = mix(keys * _ODD + runs[column])
    return keys.astype(np.int64)


def aligned_share(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Runs that two texts share in the same order, of all their runs; 0 where it can't reach ``least``.

    An alignment that good leaves few runs unmatched, so it stays within a band around the diagonal: only matches there
    count. As labelled runs are unique in a text, the longest alignment is the longest increasing sequence of positions.
    """
    total = len(a) + len(b)
    needed = least * total / (1 + least)
    band = total - 2 * needed
    if min(len(a), len(b)) < needed or not total:
        return 0.0
    order = np.argsort(b)
    at = order[np.minimum(np.searchsorted(b, a, sorter=order), len(b) - 1)]
    places = at[(b[at] == a) & (np.abs(at - np.arange(len(a))) <= band)]
    if len(places) < needed:
        return 0.0
    if (np.diff(places) > 0).all():
        length = len(places)
    else:
        ends: list[int] = []
        for place in places.tolist():
            k = bisect_left(ends, place)
            ends[k : k + 1] = [place]
        length = len(ends)
    return length / (total - length)


def text_class(text: str | None) -> tuple[bytes | None, list[int]]:
    """Digest of the words in order, and the sketches. Texts without words are equal if they are apart from outer blanks."""
    if text is None:
        return None, []
    tokens = words(text)
    plain = b" ".join(tokens) if tokens else b"\0" + text.strip().encode()
    return hashlib.blake2b(plain, digest_size=16).digest(), sketch(labelled_runs(tokens)).tolist()


def aligned_pairs(candidates: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) of ``candidates`` whose ``texts`` (rep, text) reach the similarity.

    Texts travel to their common partner a, in portions of bounded size, and are read there one after another.
    """
    sizes = candidates.groupBy("a").agg(F.ceil(F.count("*") / PORTION).alias("portions"))
    dealt = candidates.join(sizes, "a").select("a", F.pmod(F.xxhash64("b"), F.col("portions")).alias("portion"), F.col("b").alias("rep"))
    heads = dealt.select("a", "portion").distinct().select("a", "portion", F.col("a").alias("rep"))
    wanted = heads.union(dealt).hint("shuffle_hash")
    rows = texts.join(wanted, "rep").select("a", "portion", (F.col("a") != F.col("rep")).alias("member"), "rep", "text")
    kind = candidates.schema["a"].dataType.simpleString()

    def align(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head, runs = None, np.zeros(0, dtype=np.uint64)
        for batch in parts:
            found = []
            for a, portion, member, rep, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                own = labelled_runs(words(text))
                if not member:
                    head, runs = (a, portion), own
                elif head == (a, portion) and aligned_share(runs, own, similarity) >= similarity:
                    found.append((a, rep))
            yield pa.RecordBatch.from_arrays([pa.array([pair[k] for pair in found], type=batch.schema.field("a").type) for k in (0, 1)], names=["a", "b"])

    return rows.repartition("a", "portion").sortWithinPartitions("a", "portion", "member").mapInArrow(align, f"a {kind}, b {kind}")


def pairs_between_groups(level: DataFrame, groups: DataFrame) -> DataFrame:
    """Candidates (a, b) of different ``groups`` in the buckets of ``level`` (bucket, rep, place, keys)."""

    def mixed(rows: DataFrame) -> DataFrame:
        """Rows of buckets with several groups, with the bucket's size and one member by chance."""
        chance = F.min_by(F.struct("rep", "group"), F.xxhash64("rep", "bucket")).alias("head")
        sizes = rows.groupBy("bucket").agg(F.count("*").alias("n"), F.min("group").alias("least"), F.max("group").alias("most"), chance)
        return rows.join(sizes.where("least <> most").select("bucket", "n", "head"), "bucket")

    grouped = level.join(groups.select(F.col("node").alias("rep"), "component"), "rep", "left").withColumn("group", F.coalesce("component", "rep"))
    parts = [stored(mixed(grouped.drop("component")), "open-buckets")]
    for division in range(1, DIVISIONS + 1):
        further = F.element_at("keys", (F.col("place") + division) % SKETCHES + 1)
        smaller = parts[-1].where(F.col("n") > LEAF).select(F.xxhash64("bucket", further).alias("bucket"), "rep", "place", "keys", "group")
        parts.append(stored(mixed(smaller), "open-buckets"))
    buckets = reduce(DataFrame.union, (part.select("bucket", "n", "head", "rep", "group") for part in parts))

    small = buckets.where(F.col("n") <= LEAF).select("bucket", F.col("rep").alias("a"), "group")
    other = small.select("bucket", F.col("a").alias("b"), F.col("group").alias("other"))
    within = small.join(other, "bucket").where("group <> other and a < b").select("a", "b")
    large = buckets.where((F.col("n") > LEAF) & (F.col("group") != F.col("head.group"))).select(F.col("head.rep").alias("a"), F.col("rep").alias("b"))
    return within.union(large).distinct()


def links_of_block(similarity: float) -> Callable[[pa.Table], pa.Table]:
    """For a block of texts (rep, group, left, text): links from each left one to every other group that it is near to."""

    def find(block: pa.Table) -> pa.Table:
        reps, groups, left = (block[name].to_pylist() for name in ("rep", "group", "left"))
        runs = [labelled_runs(words(text)) for text in block["text"].to_pylist()]
        others = [k for k in range(len(reps)) if not left[k]]
        lengths = np.array([len(runs[k]) for k in others])
        everything = np.concatenate([runs[k] for k in others]) if others else np.zeros(0, dtype=np.uint64)
        order = np.argsort(everything, kind="stable")
        everything, owner = everything[order], np.repeat(np.arange(len(others)), lengths)[order]
        found = []
        for x in range(len(reps)) if others else []:
            if not left[x]:
                continue
            first, last = (np.searchsorted(everything, runs[x], side) for side in ("left", "right"))
            hits = last - first
            places = np.repeat(first - np.cumsum(hits) + hits, hits) + np.arange(hits.sum())
            shared = np.bincount(owner[places], minlength=len(others))
            possible = np.flatnonzero(shared >= similarity * (len(runs[x]) + lengths) / (1 + similarity))
            joined = {groups[x]}
            for k in possible[np.argsort(-shared[possible], kind="stable")].tolist():
                y = others[k]
                if groups[y] not in joined and aligned_share(runs[x], runs[y], similarity) >= similarity:
                    joined.add(groups[y])
                    found.append((reps[x], reps[y]))
        kind = block.schema.field("rep").type
        return pa.table([pa.array([pair[k] for pair in found], type=kind) for k in (0, 1)], names=["a", "b"])

    return find


def links_in_large_buckets(level: DataFrame, groups: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The links between different ``groups`` that large buckets still hold, all of them found.

    Two texts of different groups are not both in the bucket's largest one.  So the texts outside it are compared with all of
    the bucket, in blocks: the runs that two texts share are counted, and only where they suffice for the similarity are the
    texts aligned, the closest first, until one links the groups.
    """
    member = level.select("bucket", "rep").join(groups.select(F.col("node").alias("rep"), "component"), "rep", "left")
    member = stored(member.select("bucket", "rep", F.coalesce("component", "rep").alias("group")), "large-buckets")
    parts = member.groupBy("bucket", "group").agg(F.count("*").alias("n"))
    sizes = parts.groupBy("bucket").agg(F.sum("n").alias("n"), F.max(F.struct("n", "group")).alias("most"), F.count("*").alias("groups")).where((F.col("n") > LEAF) & (F.col("groups") > 1))
    blocks = lambda count: F.ceil(count / BLOCK)
    open_members = member.join(sizes.select("bucket", "n", "most"), "bucket").withColumn("left", F.col("group") != F.col("most.group"))
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), blocks(count) - 1))
    own = lambda count: F.pmod(F.xxhash64("rep"), blocks(count))
    outside = F.col("n") - F.col("most.n")
    columns = ["bucket", "rep", "group"]
    rows = open_members.where("left").select(*columns, F.lit(True).alias("left"), own(outside).alias("row"), every(F.col("n")).alias("column"))
    rows = stored(rows.union(open_members.select(*columns, F.lit(False).alias("left"), every(outside).alias("row"), own(F.col("n")).alias("column"))), "large-buckets")
    kind = level.schema["rep"].dataType.simpleString()
    return texts.join(rows.hint("shuffle_hash"), "rep").groupBy("bucket", "row", "column").applyInArrow(links_of_block(similarity), f"a {kind}, b {kind}")


def group_near_texts(docs: DataFrame, similarity: float = SIMILARITY, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, group_id (the smallest doc_id of its group) and kept (whether that is the row itself) for every row.

    Documents whose runs of five words align to at least ``similarity`` are in one group, and so are copies, which may
    differ in letter case and punctuation; copies are compared once. A null text is alone. Rows that share an id share its group.

    Texts that share a sketch form a bucket. First, all of them are compared with its first member. Then buckets that still
    hold several groups are searched for links between these: small ones in full, larger ones after dividing them by further
    sketches, so that the closest texts meet, and each part against one more member. What large buckets then still hold in
    different groups is compared in full, in blocks. So every link between texts that share a sketch is found, and no group is
    gathered in one task.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))

    def prepare() -> Callable[[list], dict]:
        def classify(texts: list) -> dict[str, list]:
            made = [text_class(t) for t in texts]
            return {"content": [digest for digest, _ in made], "keys": [keys for _, keys in made]}

        return classify

    classed = stored(map_texts(rows, {"content": BYTES, "keys": ("array<bigint>", pa.list_(pa.int64()))}, prepare), "text-classes")
    classes = classed.where("content is not null and doc_id is not null").groupBy("content").agg(F.min("doc_id").alias("rep"), F.first("keys").alias("keys"))
    sketched = classes.select("rep", "keys", F.posexplode("keys").alias("place", "key")).select("rep", "keys", "place", F.xxhash64("place", "key").alias("bucket"))
    met = sketched.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    level = stored(sketched.join(met, "bucket"), "text-buckets")
    texts = stored(rows.join(level.select(F.col("rep").alias("doc_id")).distinct().hint("shuffle_hash"), "doc_id", "left_semi").select(F.col("doc_id").alias("rep"), "text").dropDuplicates(["rep"]), "bucket-texts")

    heads = level.groupBy("bucket").agg(F.min("rep").alias("a"))
    first = level.join(heads, "bucket").where("a <> rep").select("a", F.col("rep").alias("b")).distinct()
    links = stored(aligned_pairs(stored(first, "text-pairs"), texts, similarity), "text-links")
    second = stored(pairs_between_groups(level, linked_groups(links)), "text-pairs")
    links = links.union(stored(aligned_pairs(second, texts, similarity), "text-links"))
    groups = linked_groups(links)
    rest = stored(links_in_large_buckets(level, groups, texts, similarity), "text-links")
    if not rest.isEmpty():
        groups = linked_groups(links.union(rest))

    reps = classes.select("content", "rep").join(groups, F.col("rep") == F.col("node"), "left").select("content", F.coalesce("component", "rep").alias("group_id"))
    grouped = classed.select("doc_id", "content").join(reps, "content", "left")
    group = F.coalesce("group_id", "doc_id")
    return grouped.select("doc_id", group.alias("group_id"), group.eqNullSafe(F.col("doc_id")).alias("kept"))


def keep_one_of_each(docs: DataFrame, similarity: float = SIMILARITY, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, without those that have a near-duplicate with a smaller id; one of the rows that share an id."""
    grouped = group_near_texts(docs, similarity, doc_id, text)
    spare = stored(grouped.where("not kept").select(F.col("doc_id").alias("spare_id")), "spare-texts").hint("shuffle_hash")
    kept = docs.join(spare, docs[doc_id] == spare["spare_id"], "left_anti")
    repeated = docs.where(F.col(doc_id).isNotNull()).groupBy(doc_id).count().where("count > 1")
    return kept if repeated.isEmpty() else kept.where(F.col(doc_id).isNull()).unionByName(kept.where(F.col(doc_id).isNotNull()).dropDuplicates([doc_id]))
