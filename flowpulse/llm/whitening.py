"""Whitening embeddings: rotated and scaled so that their components are uncorrelated and have variance 1.

Entries are rounded to whole steps first, which makes sums exact and lets equal vectors be recognised.  Each distinct vector
is then multiplied once: into the covariance with its number of copies as weight, and with the eigenvectors for its
whitened form, which its copies share.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowpulse.llm.tables import stored

#: Steps for each unit of an entry, and the whole number that stands for 0.
STEPS, ZERO = 64, 1_000_000
COMPONENTS = 32
#: Tasks that add up covariances; each hands on one matrix.
MATRIX_TASKS = 256
#: Vectors with more than this part of all rows as copies are joined by broadcast; there are at most 1,000 of them.
COMMON = 1 / 1000
_FAR = 2.0**50


@dataclass(frozen=True)
class Space:
    """What whitens vectors of one length: number of vectors, sums, eigenvectors (columns) and eigenvalues by falling size, and their whole variance."""

    n: int
    sums: np.ndarray
    vectors: np.ndarray
    values: np.ndarray
    variance: float


def whole_steps(vector: str) -> F.Column:
    """Entries as whole steps; null for vectors that are null, empty or hold null or non-finite entries."""
    sound = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))) & (F.size(vector) > 0)
    steps = F.transform(vector, lambda c: F.floor(F.least(F.greatest(c.cast("double") * STEPS, F.lit(-_FAR)), F.lit(_FAR))).cast("long") + ZERO)
    return F.when(sound, steps)


def matrices(batch: pa.RecordBatch, column: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The vectors of a batch as one matrix for each length, with the rows' numbers."""
    lists = batch.column(column)
    starts, values = np.asarray(lists.offsets), np.asarray(lists.values)
    widths = np.diff(starts)
    for width in np.unique(widths):
        rows = np.flatnonzero(widths == width)
        yield rows, values[starts[rows][:, None] + np.arange(width)]


def deviations(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """n * x - sums, exact."""
    return x * n - sums


def weighted_products(classes: DataFrame, column: str, spaces: dict[int, Space] | None = None) -> dict[int, np.ndarray]:
    """For each length, the sum over all vectors of copies * v v', where v is a vector's centred entries and a last 1.

    ``spaces`` give the centres of whole steps; without them, ``column`` is taken as it is.  Every task adds up its own
    matrix; their rows are added by number.
    """

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, np.ndarray] = {}
        for batch in batches:
            copies = np.asarray(batch.column("copies"), dtype=float)
            for rows, x in matrices(batch, column):
                width = x.shape[1]
                centred = deviations(x, spaces[width].n, spaces[width].sums) / spaces[width].n if spaces else x
                v = np.hstack([centred, np.ones((len(x), 1))])
                found[width] = found.get(width, 0.0) + (v * copies[rows, None]).T @ v
        for width, matrix in found.items():
            yield pa.RecordBatch.from_arrays([pa.array([width] * len(matrix)), pa.array(range(len(matrix))), pa.array(list(matrix))], names=["width", "line", "entries"])

    def added(lines: pa.Table) -> pa.Table:
        total = np.sum(np.stack(lines["entries"].to_numpy()), axis=0)
        return pa.table({"width": lines["width"][:1], "line": lines["line"][:1], "entries": [total]})

    kind = "width long, line long, entries array<double>"
    parts = classes.select("copies", column).coalesce(MATRIX_TASKS).mapInArrow(products, kind)
    lines = parts.groupBy("width", "line").applyInArrow(added, kind).collect()
    return {width: np.array([line.entries for line in sorted(lines, key=lambda line: line.line) if line.width == width]) for width in {line.width for line in lines}}


def fit_spaces(classes: DataFrame, components: int = COMPONENTS) -> dict[int, Space]:
    """The space of each vector length in ``classes`` (x, copies)."""
    sums = classes.select(F.size("x").alias("width"), "copies", F.posexplode("x").alias("at", "entry")).groupBy("width", "at").agg(
        F.sum("copies").alias("n"), F.sum(F.col("copies") * F.col("entry")).alias("sum")).orderBy("width", "at").collect()
    centres = {width: Space(next(s.n for s in sums if s.width == width), np.array([s.sum for s in sums if s.width == width]), np.zeros(0), np.zeros(0), 0.0) for width in {s.width for s in sums}}
    spaces = {}
    for width, products in weighted_products(classes, "x", centres).items():
        n = centres[width].n
        values, vectors = np.linalg.eigh(products[:-1, :-1] / n)
        values, vectors = values[::-1], vectors[:, ::-1]
        # A direction without variance can't be scaled to 1.
        kept = int((values[:components] > max(values[0], 0) * width * np.finfo(float).eps).sum())
        spaces[width] = Space(n, centres[width].sums, vectors[:, :kept], values[:kept], float(products[:-1, :-1].trace() / n))
    return spaces


def whiten_classes(classes: DataFrame, spaces: dict[int, Space]) -> DataFrame:
    """x, copies, whitened components and the exact sum of squares of n * x - sums (null beyond a long) of each distinct vector."""

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whitened, squares = [None] * batch.num_rows, [None] * batch.num_rows
            for rows, x in matrices(batch, "x"):
                space = spaces[x.shape[1]]
                d = deviations(x, space.n, space.sums)
                z = d / space.n @ space.vectors / np.sqrt(space.values)
                large = float(np.abs(d).max()) ** 2 * x.shape[1] >= 2**62
                exact = (d.astype(object) if large else d) ** 2
                for row, components, total in zip(rows, z, exact.sum(axis=1), strict=True):
                    whitened[row], squares[row] = components, int(total) if total < 2**63 else None
            columns = [batch.column("x"), batch.column("copies"), pa.array(whitened, pa.list_(pa.float64())), pa.array(squares, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["x", "copies", "whitened", "deviation"])

    return classes.select("x", "copies").mapInArrow(whiten, "x array<bigint>, copies bigint, whitened array<double>, deviation bigint")


def identity_errors(classes: DataFrame, widths: dict[int, int]) -> dict[int, float]:
    """For each vector length, how far the covariance of all whitened vectors is from the identity, at most in any entry."""
    errors = {}
    for width, components in widths.items():
        products = weighted_products(classes.where(F.size("x") == width), "whitened").get(components) if components else None
        if products is None:
            errors[width] = 0.0
            continue
        mean = products[-1, :-1] / products[-1, -1]
        covariance = products[:-1, :-1] / products[-1, -1] - np.outer(mean, mean)
        errors[width] = float(np.abs(covariance - np.eye(components)).max())
    return errors


def whiten_vectors(rows: DataFrame, components: int = COMPONENTS, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """vec_id, n, deviation, whitened, explained (both arrays by component) and identity_error for every sound row.

    Rows whose vector is null, empty or holds null or non-finite entries are left out; repeated rows count as often as they
    occur.  Vectors of different lengths live in different spaces, each with its own n.  Components without variance are
    left out, so equal vectors alone have none.  Entries beyond 2^50 steps count as 2^50.
    """
    steps = rows.select(F.col(vec_id).alias("vec_id"), whole_steps(vector).alias("x")).where("x is not null")
    classes = stored(steps.groupBy("x").agg(F.count("*").alias("copies")), "vector-classes")
    spaces = fit_spaces(classes, components)
    whitened = stored(whiten_classes(classes, spaces), "whitened-classes")
    errors = identity_errors(whitened, {width: len(space.values) for width, space in spaces.items()})

    known = [(width, s.n, [float(v / s.variance) for v in s.values], errors[width]) for width, s in spaces.items()]
    widths = rows.sparkSession.createDataFrame(known, "width int, n long, explained array<double>, identity_error double")
    total = sum(space.n for space in spaces.values())
    common = F.broadcast(whitened.where(F.col("copies") > total * COMMON).select("x", F.struct("whitened", "deviation").alias("common")))
    rest = whitened.where(F.col("copies") <= total * COMMON).select("x", F.struct("whitened", "deviation").alias("rare"))
    marked = steps.join(common, "x", "left")
    found = marked.where("common is null").drop("common").join(rest, "x").select("vec_id", "x", F.col("rare").alias("found"))
    found = found.unionByName(marked.where("common is not null").select("vec_id", "x", F.col("common").alias("found")))
    return found.join(F.broadcast(widths), F.size("x") == F.col("width")).select("vec_id", "n", "found.deviation", "found.whitened", "explained", "identity_error")
