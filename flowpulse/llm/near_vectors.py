"""Near-duplicate embeddings: vectors of one label whose cosine reaches a threshold.

Spherical k-means divides the space into cells. A vector is compared within its own cell, and as a guest in every other
cell that could hold a partner: if x and y have cosine t, they lie sqrt(2 - 2t) apart, so y can be in another cell only if
x is no farther than that from the plane between the two cells. No link is lost at a border. Cells are compared in blocks
of bounded size; a block yields counts and one link per vector, never all pairs.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from math import ceil, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowpulse.llm.components import linked_groups
from flowpulse.llm.samples import sample_by_hash
from flowpulse.llm.tables import stored

#: Vectors that the cells are learned from; vectors that a cell of one label should have, and the most cells.
SAMPLE, CELL_SIZE, MOST_CELLS, PASSES = 20_000, 4000, 1024, 8
#: Vectors on either side of a comparison.
BLOCK = 4096


def learn_cells(vectors: np.ndarray, cells: int) -> np.ndarray:
    """Unit centres by spherical k-means from a fixed start; fewer if there are fewer vectors, one zero centre if none."""
    if not len(vectors):
        return np.zeros((1, 1))
    centres = vectors[np.random.default_rng(0).permutation(len(vectors))[:cells]]
    for _ in range(PASSES):
        home = (vectors @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, home, vectors)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 0, sums / np.maximum(length, 1e-300), centres)
    return centres


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows of length one, in double precision. Scaling by the largest component first keeps huge and tiny ones in range."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def assign_cells(centres: np.ndarray, threshold: float) -> Callable:
    """For mapInPandas: each vector in its home cell and as a guest where a partner may live."""
    apart = np.linalg.norm(centres[:, None] - centres[None], axis=2) * (sqrt(max(0.0, 2 - 2 * threshold)) + 1e-9)

    def assign(parts):
        for part in parts:
            x = unit(np.stack(part["vector"].to_numpy()).astype(float))
            near = x @ centres.T
            home = near.argmax(axis=1)
            row, cell = np.nonzero(near[np.arange(len(x)), home][:, None] - near <= apart[home])
            out = part.iloc[row].assign(cell=cell, home=cell == home[row])
            yield out[["label", "rep", "copies", "vector", "cell", "home"]]

    return assign


def compare_block(threshold: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """For a group of home vectors and the vectors to compare them with: links of each home vector, and a link to a head.

    Within the block, linked vectors get the smallest of their numbers as common head.
    """

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        x = unit(np.stack(part["vector"].to_numpy()).astype(float))
        left, right = np.flatnonzero(part["left"]), np.flatnonzero(~part["left"])
        ids, copies = part["rep"].to_numpy(), part["copies"].to_numpy()
        linked = (x[left] @ x[right].T >= threshold) & (ids[left][:, None] != ids[right][None])
        a, b = np.nonzero(linked)
        head = ids.copy()
        while len(a):
            least = np.minimum(head[left[a]], head[right[b]])
            before = head.copy()
            np.minimum.at(head, left[a], least)
            np.minimum.at(head, right[b], least)
            if (head == before).all():
                break
        found = linked @ copies[right]
        own = pd.DataFrame({"rep": ids[left], "head": head[left], "links": found})
        return pd.concat([own[own["links"] > 0], pd.DataFrame({"rep": ids[right], "head": head[right], "links": 0})[head[right] != ids[right]]])

    return compare


def place_in_cells(classes: DataFrame, width: int, threshold: float) -> DataFrame:
    """Distinct vectors of one length with their cells, which are learned from a sample of them."""
    sample = [row.vector for row in sample_by_hash(classes, SAMPLE, "rep").select("vector").collect()]
    largest = classes.groupBy("label").count().agg(F.max("count")).head()[0] or 0
    centres = learn_cells(unit(np.array(sample, dtype=float)) if sample else np.zeros((0, 1)), min(MOST_CELLS, ceil(largest / CELL_SIZE) + 1))
    types = {f.name: f.dataType.simpleString() for f in classes.schema}
    placed = classes.mapInPandas(assign_cells(centres, threshold), f"label {types['label']}, rep {types['rep']}, copies long, vector {types['vector']}, cell long, home boolean")
    return placed.withColumn("cell", F.col("cell") + F.lit(width * 2**32))


def near_vectors(rows: DataFrame, threshold: float = 0.98, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """vec_id, n_links, component_id and kept for every row.

    n_links: other vectors of the same label with a cosine of at least ``threshold``; component_id: the smallest vec_id
    reachable by links; kept: whether that is the row itself. Rows with a null label, and vectors that are null, empty,
    zero or hold null or non-finite components, link with nothing. Vectors of different lengths don't link.
    Equal vectors are compared once and count as often as they occur. Ids should be distinct; rows that share one share
    its links.
    """
    plain = rows.select(F.col(vec_id).alias("vec_id"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists("vector", lambda v: v != 0)
    sound = plain.where(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & finite)
    everything = stored(sound.groupBy("label", "vector").agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies")), "vector-classes")
    widths = [row.width for row in everything.select(F.size("vector").alias("width")).distinct().orderBy("width").collect()]
    types = {f.name: f.dataType.simpleString() for f in everything.schema}
    # Each length of vectors is a space with cells of its own.
    placed = stored(reduce(DataFrame.union, [place_in_cells(everything.where(F.size("vector") == width), width, threshold) for width in widths or [0]]), "vector-cells")

    sizes = placed.groupBy("label", "cell").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    cells = placed.join(sizes, ["label", "cell"]).withColumn("own", F.pmod(F.xxhash64("rep"), F.col("blocks")))
    others = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    common = ["label", "cell", "rep", "copies", "vector"]
    left = cells.where("home").select(*common, F.col("own").alias("row"), others.alias("column"), F.lit(True).alias("left"))
    right = cells.select(*common, others.alias("row"), F.col("own").alias("column"), F.lit(False).alias("left"))
    compared = left.union(right).groupBy("label", "cell", "row", "column").applyInPandas(compare_block(threshold), f"rep {types['rep']}, head {types['rep']}, links long")
    found = stored(compared, "vector-links")

    counts = found.groupBy("rep").agg(F.sum("links").alias("links"))
    groups = linked_groups(found.select(F.col("rep").alias("a"), F.col("head").alias("b")))
    known = everything.join(counts, "rep", "left").join(groups.withColumnRenamed("node", "rep"), "rep", "left")
    known = known.select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "rep").alias("component_id"))
    out = plain.join(known, ["label", "vector"], "left")
    component = F.coalesce("component_id", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept"))
