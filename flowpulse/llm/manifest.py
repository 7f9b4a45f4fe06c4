"""Merkle manifest of a dataset: one digest for everything, and a short proof for every document.

Documents of a language, in the order of their ids, are the leaves of a binary hash tree, and the languages' roots are the
leaves of another one.  Trees are worked through by time-forward processing: a node's digest travels to its parent in a
priority queue ordered by node label (level, then place), so that every node finds its children's digests on top when its
turn comes.  A sweep in the reverse order then sends proofs from the roots to the leaves.  The queue is external: one task
takes a block of consecutive leaves, whose labels fit in memory, and what leaves the block is a stored table, sorted into
the blocks of the next storey.  No tree passes through one task, however large.
"""

from __future__ import annotations

from hashlib import sha256
from heapq import heapify, heappop, heappush

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowpulse.llm.ranks import ranked
from flowpulse.llm.tables import stored

#: Levels that one task climbs: blocks of 4,096 leaves.
STOREY = 12
#: What a leaf commits to, in this order.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Steps of a proof: a sibling to the left or right, or a node without one.
LEFT, RIGHT, ALONE = "<", ">", "."


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_digest(fields: tuple[str, ...] = FIELDS) -> F.Column:
    """SHA-256 of the fields, each as its length in bytes, a colon and its text, or "-" if it is null."""
    texts = [F.col(name).cast("string") for name in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def nodes_of(leaves: list[str], first: int, total: int, levels: int = STOREY) -> list[dict[int, str]]:
    """Digests by place for each level, from a block of leaves up to its top node.

    ``first`` is the place of the block's first leaf in a tree of ``total`` leaves.  Climbing ends at the tree's root.
    """
    known = [dict(enumerate(leaves, first))]
    queue = [(1, place // 2, place, leaf) for place, leaf in known[0].items()] if total > 1 else []
    heapify(queue)
    while queue:
        level, place = queue[0][:2]
        children = []
        while queue and queue[0][:2] == (level, place):
            children.append(heappop(queue)[3])
        if level == len(known):
            known.append({})
        known[level][place] = node = digest(*children)
        if level < levels and (total - 1) >> level:
            heappush(queue, (level + 1, place // 2, place, node))
    return known


def proofs_of(known: list[dict[int, str]], above: str) -> list[str]:
    """The proofs of a block's leaves in order, where ``above`` is the proof of the block's top node."""
    top = len(known) - 1
    queue = [(-top, -place, above) for place in known[top]]
    proofs = []
    while queue:
        level, place, proof = heappop(queue)
        level, place = -level, -place
        if not level:
            proofs.append(proof)
            continue
        below = known[level - 1]
        left, right = below[2 * place], below.get(2 * place + 1)
        heappush(queue, (1 - level, -2 * place, (RIGHT + right if right else ALONE) + proof))
        if right:
            heappush(queue, (1 - level, -2 * place - 1, LEFT + left + proof))
    return proofs[::-1]


def fold(leaf: str, proof: str) -> str:
    """The root that a leaf and its proof lead to."""
    at = 0
    while at < len(proof):
        step, sibling = proof[at], proof[at + 1 : at + 65]
        if step == ALONE:
            leaf, at = digest(leaf), at + 1
        else:
            leaf, at = digest(sibling, leaf) if step == LEFT else digest(leaf, sibling), at + 65
    return leaf


def climb(nodes: DataFrame) -> list[DataFrame]:
    """The storeys of all trees: ``nodes`` (tree, place, total, digest), then the top nodes of its blocks, up to the roots."""

    def top(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        first, total = block["place"][0].as_py(), block["total"][0].as_py()
        known = nodes_of(block["digest"].to_pylist(), first, total)
        levels = len(known) - 1
        return pa.table({"tree": block["tree"][:1], "place": [first >> levels], "total": [(total - 1 >> levels) + 1], "digest": [known[-1][first >> levels]]})

    storeys = [nodes]
    most = nodes.agg(F.max("total")).head()[0] or 0
    while most > 1:
        blocks = storeys[-1].select("tree", "place", "total", "digest").groupBy("tree", F.shiftright("place", STOREY).alias("block"))
        storeys.append(stored(blocks.applyInArrow(top, "tree string, place long, total long, digest string"), "tree-nodes"))
        most = (most - 1 >> STOREY) + 1
    return storeys


def descend(storeys: list[DataFrame], proofs: DataFrame) -> DataFrame:
    """The first storey with the ``proof`` of every row, from the proofs (tree, place, proof) of the last storey."""

    def extend(block: pa.Table, above: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        known = nodes_of(block["digest"].to_pylist(), block["place"][0].as_py(), block["total"][0].as_py())
        return block.append_column("proof", pa.array(proofs_of(known, above["proof"][0].as_py()), pa.string()))

    for storey in storeys[-2::-1]:
        blocks = storey.groupBy("tree", F.shiftright("place", STOREY).alias("block"))
        above = proofs.select("tree", F.col("place").alias("block"), "proof").groupBy("tree", "block")
        proofs = blocks.cogroup(above).applyInArrow(extend, T.StructType([*storey.schema.fields, T.StructField("proof", T.StringType())]))
    return proofs


def merkle_manifest(docs: DataFrame, fields: tuple[str, ...] = FIELDS, doc_id: str = "doc_id", lang: str = "lang") -> DataFrame:
    """doc_id, leaf, subroot (of its language), root and proof for every row.

    In a tree, every two consecutive nodes become one on the level above, and a last single one is hashed alone, while more
    than one is left.  Leaves are ordered by id (nulls first; repeated rows have equal leaves, each with a place of its own),
    languages by their bytes, null first.  An empty table has no manifest.  :func:`fold` leads from a leaf to the root.
    """
    tree = F.coalesce(F.concat(F.lit("1"), F.col(lang).cast("string")), F.lit(""))
    leaves = stored(docs.select(F.col(doc_id).alias("doc_id"), tree.alias("tree"), leaf_digest(fields).alias("digest")), "leaves")
    storeys = climb(stored(ranked(leaves, "tree", ["doc_id", "digest"]).select("doc_id", "tree", "place", "total", "digest"), "leaves"))

    subroots = storeys[-1].select(F.lit("languages").alias("tree"), F.col("tree").alias("name"), "digest")
    upper = climb(stored(ranked(subroots, "tree", ["name"]).select("name", "tree", "place", "total", "digest"), "subroots"))
    root = upper[-1].head()
    tops = descend(upper, upper[-1].withColumn("proof", F.lit(""))).select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("place"), "proof", F.col("digest").alias("subroot"))
    tops = stored(tops, "subroots")
    proven = descend(storeys, tops.drop("subroot") if len(storeys) > 1 else storeys[0].join(tops, ["tree", "place"]).drop("subroot"))
    return proven.join(tops.select("tree", "subroot"), "tree").select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", F.lit(root.digest if root else None).cast("string").alias("root"), "proof")


def verify_documents(manifest: DataFrame, docs: DataFrame, fields: tuple[str, ...] = FIELDS, doc_id: str = "doc_id") -> DataFrame:
    """``manifest`` with ``folded_root``, which the documents as they are now lead to, and ``verified``: whether it is the root.

    A document that is gone doesn't verify.  Of rows that share an id, the one with the smallest digest is looked at.
    """
    now = docs.groupBy(F.col(doc_id).alias("now_id")).agg(F.min(leaf_digest(fields)).alias("now_leaf"))

    @F.pandas_udf("string")
    def folded(leaf: pd.Series, proof: pd.Series) -> pd.Series:
        return leaf.combine(proof, lambda a, b: None if a is None else fold(a, b))

    found = manifest.join(now, F.col("doc_id").eqNullSafe(F.col("now_id")), "left")
    checked = found.withColumn("folded_root", folded("now_leaf", "proof"))
    return checked.select(*manifest.columns, "folded_root", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified"))
