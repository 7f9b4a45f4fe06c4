"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

The weights are learned with follow-the-regularised-leader steps under an elastic-net penalty, which leaves most of them
at zero; a temperature fitted on held-out documents makes the probabilities honest.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowpulse.llm.batches import DOUBLE, TEXT, map_texts
from flowpulse.llm.samples import pick, sample_of_each

#: Labelled documents to learn from, shared equally by the languages; the bound for each if they are many; passes.
SAMPLE, EACH, PASSES = 4000, 50, 2
ORDERS, SLOTS = (1, 2, 3), 1 << 14
#: Step size, its smoothing, and the penalties on the sum and on the squares of the weights.
RATE, SMOOTH, L1, L2 = 1.0, 1.0, 0.02, 0.02
UNKNOWN = "und"
_SPREAD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of the whole lower-cased text and their dampened counts."""
    points = np.frombuffer(text.lower().encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    points[(points >= 48) & (points <= 57)] = 48
    counts = np.zeros(SLOTS, dtype=np.int64)
    for order in ORDERS:
        if len(points) >= order:
            mixed = sum(points[k : len(points) - order + 1 + k] * _SPREAD[k] for k in range(order)) + np.uint64(order)
            counts += np.bincount((mixed * _SPREAD[0] >> np.uint64(50)).astype(np.int64), minlength=SLOTS)
    slots = np.flatnonzero(counts)
    return slots, np.log1p(counts[slots])


def softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


class LanguageModel:
    def __init__(self, documents: list[tuple[np.ndarray, np.ndarray]], languages: list[str]) -> None:
        """documents: slots and counts in a mixed order, every fifth of a language held out for the temperature."""
        self.names = sorted(set(languages))
        seen = np.bincount(np.concatenate([slots for slots, _ in documents]), minlength=SLOTS) if documents else np.zeros(SLOTS)
        self.rarity = np.log((1 + len(documents)) / (1 + seen)) + 1
        self.weights, self.temperature = np.zeros((SLOTS, len(self.names))), 1.0
        if len(self.names) > 1:
            target = np.eye(len(self.names))[[self.names.index(x) for x in languages]]
            rows = [(slots, self._scaled(slots, counts)) for slots, counts in documents]
            held = np.cumsum(target, axis=0)[target > 0] % 5 == 0
            self._learn([r for r, h in zip(rows, held, strict=True) if not h], target[~held])
            if held.any():
                self._calibrate(np.array([x @ self.weights[slots] for (slots, x), h in zip(rows, held, strict=True) if h]), target[held])

    def _scaled(self, slots: np.ndarray, counts: np.ndarray) -> np.ndarray:
        x = counts * self.rarity[slots]
        return x / (np.linalg.norm(x) or 1.0)

    def _learn(self, rows: list[tuple[np.ndarray, np.ndarray]], target: np.ndarray) -> None:
        pull, squares = np.zeros_like(self.weights), np.zeros_like(self.weights)
        for (slots, x), y in [*zip(rows, target, strict=True)] * PASSES:
            z, n = pull[slots], squares[slots]
            w = np.where(np.abs(z) > L1, (np.sign(z) * L1 - z) / ((SMOOTH + np.sqrt(n)) / RATE + L2), 0.0)
            slope = x[:, None] * (softmax(x @ w) - y)
            more = n + slope**2
            pull[slots] = z + slope - (np.sqrt(more) - np.sqrt(n)) / RATE * w
            squares[slots] = more
        self.weights = np.where(np.abs(pull) > L1, (np.sign(pull) * L1 - pull) / ((SMOOTH + np.sqrt(squares)) / RATE + L2), 0.0)

    def _calibrate(self, scores: np.ndarray, target: np.ndarray) -> None:
        """The temperature under which the held-out languages are likeliest."""
        grid = np.geomspace(0.02, 5, 60)
        loss = [-np.log((softmax(scores / t) * target).sum(axis=1) + 1e-12).mean() for t in grid]
        self.temperature = float(grid[int(np.argmin(loss))])

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and probability; "und" and 0 for a text without letters, or if no language was learned."""
        if not text or not self.names or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        slots, counts = ngram_counts(text)
        chances = softmax(self._scaled(slots, counts) @ self.weights[slots] / self.temperature)
        return self.names[int(chances.argmax())], float(chances.max())


def fit_languages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learn every language of ``docs`` from a bounded sample of whole texts; rows with a null language or text are left out."""
    told = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.col(lang).alias("lang")).where("lang is not null and text is not null")
    ids = sample_of_each(told.groupBy("doc_id").agg(F.min("lang").alias("lang")), "lang", SAMPLE, EACH).collect()
    languages = {row.doc_id: row.lang for row in ids}
    texts = pick(told.select("doc_id", "text"), languages)

    def prepare() -> Callable[[list], dict]:
        def count(texts: list) -> dict[str, list]:
            made = [ngram_counts(t) for t in texts]
            return {"slots": [slots for slots, _ in made], "counts": [counts for _, counts in made]}

        return count

    fields = {"slots": ("array<int>", pa.list_(pa.int32())), "counts": ("array<float>", pa.list_(pa.float32()))}
    place = {x: k for k, x in enumerate(languages)}
    rows = sorted(map_texts(texts, fields, prepare).collect(), key=lambda r: place[r.doc_id])
    return LanguageModel([(np.array(r.slots, dtype=np.int64), np.array(r.counts, dtype=float)) for r in rows], [languages[r.doc_id] for r in rows])


def identify_languages(docs: DataFrame, model: LanguageModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, lang_pred and score (its probability) for every row; "und" with 0 for null texts and those without letters."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: list) -> dict[str, list]:
        found = [shared.value.predict(t) for t in texts]
        return {"lang_pred": [lang for lang, _ in found], "score": [score for _, score in found]}

    return map_texts(docs, {"lang_pred": TEXT, "score": DOUBLE}, lambda: predict, doc_id, text)
