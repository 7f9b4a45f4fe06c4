"""Quality scores by nearest-neighbour voting among labelled documents in a latent-semantic space.

Terms are words and short patterns of letter case, digits, blanks and punctuation. A truncated singular value
decomposition of the TF-IDF matrix of a bounded labelled sample gives the space. Every document is projected into it and
compared with all labelled vectors by exact cosine, a block of documents at a time; its nearest ones vote with their
similarity as weight.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowpulse.llm.batches import DOUBLE, map_texts, rewrite_texts
from flowpulse.llm.samples import pick, sample_by_hash
from flowpulse.llm.words import words

#: Labelled documents that are fitted on and vote: their vectors take 1 MB. Terms of fewer of them are left out.
SAMPLE, LEAST_DOCUMENTS = 4000, 3
DIMENSIONS, NEIGHBOURS, BLOCK = 64, 25, 256
WORD_TERMS = 4096

#: Classes of characters in patterns: lower case 0, upper case 1, digit 2, blank 3, line end 4, the rest by itself.
_CLASS = np.zeros(256, dtype=np.int64)
for _c in range(128):
    _CLASS[_c] = 1 if 65 <= _c <= 90 else 2 if 48 <= _c <= 57 else 4 if _c == 10 else 3 if _c <= 32 else 0 if 97 <= _c <= 122 else 5 + _c % 27
PATTERN_TERMS = 32**3
#: One term for each tenth of words that repeat the word before them or the one before that.
REPEAT_TERMS, REPEAT_WEIGHT = 11, 10.0
TERMS = PATTERN_TERMS + WORD_TERMS + REPEAT_TERMS


def term_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Terms of a whole text and their dampened counts; none for null and empty."""
    kinds = _CLASS[np.frombuffer((text or "").encode(), dtype=np.uint8)]
    counts = np.bincount(kinds[:-2] * 1024 + kinds[1:-1] * 32 + kinds[2:], minlength=PATTERN_TERMS) if len(kinds) > 2 else np.zeros(PATTERN_TERMS, dtype=np.int64)
    slots = np.fromiter((zlib.crc32(w) for w in words(text)), dtype=np.int64)
    repeats = np.zeros(REPEAT_TERMS)
    if len(slots) > 2:
        again = (slots[2:] == slots[1:-1]) | (slots[2:] == slots[:-2])
        repeats[int(10 * again.mean())] = np.expm1(REPEAT_WEIGHT) * (again.mean() >= 0.1)
    counts = np.concatenate([counts, np.bincount(slots % WORD_TERMS, minlength=WORD_TERMS), repeats])
    terms = np.flatnonzero(counts)
    return terms, np.log1p(counts[terms])


class QualityVotes:
    """The latent space, and the labelled vectors in it that vote."""

    def __init__(self, documents: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> None:
        """documents: terms and counts; labels: 1 for good, 0 for bad."""
        self.labels = labels
        self.share = float(labels.mean()) if len(labels) else 0.5
        seen = np.bincount(np.concatenate([terms for terms, _ in documents]), minlength=TERMS) if documents else np.zeros(TERMS)
        kept = np.flatnonzero(seen >= LEAST_DOCUMENTS)
        column = np.full(TERMS, -1)
        column[kept] = np.arange(len(kept))
        weights = np.log((1 + len(documents)) / (1 + seen[kept]))
        matrix = np.zeros((len(documents), len(kept)), dtype=np.float32)
        for row, (terms, counts) in zip(matrix, documents, strict=True):
            used = column[terms] >= 0
            row[column[terms[used]]] = counts[used]
        matrix *= weights
        matrix /= np.linalg.norm(matrix, axis=1, keepdims=True) + 1e-9
        self.projection = np.zeros((TERMS, DIMENSIONS), dtype=np.float32)
        self.projection[kept] = weights[:, None] * main_directions(matrix, DIMENSIONS)
        self.vectors = self.project(documents)

    def project(self, documents: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Unit vectors of documents; zero for one without known terms."""
        made = np.array([counts.astype(np.float32) @ self.projection[terms] for terms, counts in documents]).reshape(-1, DIMENSIONS)
        length = np.linalg.norm(made, axis=1, keepdims=True)
        return np.divide(made, length, out=np.zeros_like(made), where=length > 0)

    def score(self, texts: list[str | None]) -> list[float]:
        """Similarity-weighted share of good labels among the nearest ones; the overall share where nothing is similar."""
        out: list[float] = []
        near = min(NEIGHBOURS, len(self.labels))
        for start in range(0, len(texts) if near else 0, BLOCK):
            cosines = self.project([term_counts(t) for t in texts[start : start + BLOCK]]) @ self.vectors.T
            nearest = np.argpartition(-cosines, near - 1, axis=1)[:, :near]
            votes = np.take_along_axis(cosines, nearest, 1).clip(0).astype(float) ** 4
            total = votes.sum(axis=1)
            out += np.where(total > 0, (votes * self.labels[nearest]).sum(axis=1) / np.maximum(total, 1e-300), self.share).clip(0, 1).tolist()
        return out or [self.share] * len(texts)


def main_directions(matrix: np.ndarray, size: int) -> np.ndarray:
    """The first right singular vectors, as columns, by subspace iteration from a fixed start; zero columns if there are fewer."""
    if not min(matrix.shape):
        return np.zeros((matrix.shape[1], size), dtype=np.float32)
    basis = np.random.default_rng(0).standard_normal((matrix.shape[1], min(size + 10, *matrix.shape))).astype(np.float32)
    for _ in range(3):
        basis = np.linalg.qr(matrix.T @ (matrix @ basis))[0]
    right = (basis @ np.linalg.svd(matrix @ basis, full_matrices=False)[2].T)[:, :size]
    return np.pad(right, ((0, 0), (0, size - right.shape[1])))


def fit_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality") -> QualityVotes:
    """Fit on at most SAMPLE rows of ``labels`` (doc_id and a label of 0 or 1; null ones are left out) and their whole texts."""
    told = labels.select(F.col(doc_id).alias("doc_id"), F.col(label).cast("int").alias("label")).where("label in (0, 1)")
    chosen = {row.doc_id: row.label for row in sample_by_hash(told.dropDuplicates(["doc_id"]), SAMPLE).collect()}
    texts = pick(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), chosen)
    numbers = ("array<int>", pa.list_(pa.int32())), ("array<float>", pa.list_(pa.float32()))

    def prepare() -> Callable[[list], dict]:
        def count(texts: list) -> dict[str, list]:
            made = [term_counts(t) for t in texts]
            return {"terms": [terms for terms, _ in made], "counts": [counts for _, counts in made]}

        return count

    rows = sorted(map_texts(texts, dict(zip(("terms", "counts"), numbers, strict=True)), prepare).collect(), key=lambda r: r.doc_id)
    return QualityVotes([(np.array(r.terms, dtype=np.int64), np.array(r.counts, dtype=np.float32)) for r in rows], np.array([chosen[r.doc_id] for r in rows], dtype=float))


def score_quality(docs: DataFrame, model: QualityVotes, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id and score, from 0 (bad) to 1 (good), for every row; null and empty texts get the labels' overall share."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(docs, {"score": DOUBLE}, lambda: lambda texts: {"score": shared.value.score(texts)}, doc_id, text)


def keep_good(docs: DataFrame, model: QualityVotes, least: float = 0.3, text: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, whose text scores at least ``least``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return rewrite_texts(docs, lambda: lambda texts: (texts, [s >= least for s in shared.value.score(texts)]), text)
