"""Benchmark decontamination: find and remove passages of evaluation items in training texts.

The items' word windows form a hash set that every task receives; each document is scanned once, with no shuffle.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowpulse.llm import spans
from flowpulse.llm.batches import LONG, map_texts, rewrite_texts
from flowpulse.llm.words import word_positions, words

WINDOW = 10
#: Windows in one broadcast; further items go into further ones, which a task loads one after another.
MAX_WINDOWS = 1_000_000

NUMBERS = ("array<int>", pa.list_(pa.int32()))
ITEMS = ("array<string>", pa.list_(pa.string()))
RANGES = ("array<struct<start:int,end:int>>", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))
_MIX = np.uint64(0x9E3779B97F4A7C15)


class WindowIndex:
    """Word windows of benchmark items, as places in one array of numbered words.

    Equal numbers are equal words, and a hash only tells where to compare, so every hit is exact. A window costs some 20
    bytes, and each distinct word its entry in the vocabulary.
    """

    def __init__(self, window: int) -> None:
        self.window = window
        self.vocabulary: dict[bytes, int] = {}
        self.names: list[str | None] = []
        self.lengths = array("q")
        self.words: array | np.ndarray = array("I")
        self.places: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}

    def add(self, item: str | None, text: str | None) -> None:
        before = len(self.words)
        self.words.extend(self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words(text))
        self.names.append(item)
        self.lengths.append(len(self.words) - before)

    def seal(self) -> WindowIndex:
        """For each window length the sorted hashes, where their windows start, and the items these belong to."""
        self.words = np.array(self.words, dtype=np.uint32)
        lengths = np.array(self.lengths, dtype=np.int64)
        sizes = np.minimum(self.window, lengths)
        item = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
        left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(self.words))
        for size in np.unique(sizes[sizes > 0]).tolist():
            start = np.flatnonzero((sizes[item] == size) & (left >= size))
            hashes = self._hash(self.words, size)[start]
            order = np.lexsort((start, item[start], hashes))
            start, hashes = start[order], hashes[order]
            again = np.append(False, (hashes[1:] == hashes[:-1]) & (item[start][1:] == item[start][:-1]))
            for k in range(size):  # a window that its item repeats is kept once
                again[1:] &= self.words[start[1:] + k] == self.words[start[:-1] + k]
            self.places[size] = (hashes[~again], start[~again].astype(np.int32 if len(self.words) < 2**31 else np.int64), item[start[~again]])
        return self

    @staticmethod
    def _hash(ids: np.ndarray, size: int) -> np.ndarray:
        """A hash of each run of ``size`` ids."""
        n = len(ids) - size + 1
        total = np.zeros(n, dtype=np.uint64)
        for k in range(size):
            total = total * _MIX + ids[k : k + n]
        return total

    def find(self, tokens: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Word ranges where windows occur, and the items that they belong to."""
        ids = np.fromiter(map(self.vocabulary.get, tokens, repeat(0)), dtype=np.uint32, count=len(tokens))
        unknown = np.concatenate([[0], np.cumsum(ids == 0)])
        ranges, found, seen = [], set(), {}
        for size, (hashes, start, item) in self.places.items():
            if len(ids) < size or not (unknown[size:] == unknown[:-size]).any():
                continue
            got = self._hash(ids, size)
            first = np.searchsorted(hashes, got)
            near = (hashes[np.minimum(first, len(hashes) - 1)] == got) & (unknown[size:] == unknown[:-size])
            for i in np.flatnonzero(near).tolist():
                passage = ids[i : i + size]
                if (key := passage.tobytes()) not in seen:
                    alike = slice(first[i], np.searchsorted(hashes, got[i], side="right"))
                    same = np.ones(alike.stop - alike.start, dtype=bool)
                    for k in range(size):
                        same &= self.words[start[alike] + k] == passage[k]
                    seen[key] = same.any()
                    found.update(self.names[x] for x in item[alike][same].tolist())
                if seen[key]:
                    ranges.append((i, i + size))
        return ranges, found - {None}


def share_indexes(benchmark: DataFrame, item_id: str, text: str, window: int, max_windows: int) -> Iterator[Broadcast]:
    """Indexes of the whole benchmark, each broadcast and dropped before the next is begun.

    Items are read one by one and no index exceeds ``max_windows`` by more than one item, so neither the driver nor a
    task holds more at a time.
    """
    context = benchmark.sparkSession.sparkContext
    index = WindowIndex(window)
    for item, content in benchmark.select(F.col(item_id).cast("string"), F.col(text).cast("string")).toLocalIterator():
        index.add(item, content)
        if len(index.words) >= max_windows:
            yield context.broadcast(index.seal())
            index = WindowIndex(window)
    yield context.broadcast(index.seal())


def scan(docs: DataFrame, shared: Broadcast, doc_id: str, text: str) -> DataFrame:
    """For each document its words, the numbers of hit words, the items and the passages found through one index."""

    def prepare() -> Callable[[list], dict]:
        def find(texts: list) -> dict[str, list]:
            tokens = [words(t) for t in texts]
            found = [shared.value.find(x) for x in tokens]
            merged = [spans.merge(ranges) for ranges, _ in found]
            at = [word_positions(t) if r else [] for t, r in zip(texts, merged, strict=True)]
            return {
                "n_words": [len(x) for x in tokens],
                "hit": [[i for start, end in r for i in range(start, end)] for r in merged],
                "items": [sorted(items) for _, items in found],
                "ranges": [[{"start": p[start][0], "end": p[end - 1][1]} for start, end in r] for p, r in zip(at, merged, strict=True)],
            }

        return find

    return map_texts(docs, {"n_words": LONG, "hit": NUMBERS, "items": ITEMS, "ranges": RANGES}, prepare, doc_id, text)


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text", window: int = WINDOW, max_windows: int = MAX_WINDOWS) -> DataFrame:
    """Passages of ``docs`` that repeat ``window`` consecutive words of a benchmark item.

    Returns doc_id, n_words, n_hit (words inside any occurrence), items (sorted ids, as text, of items that occur) and
    ranges (passages in code points, end exclusive). An item of fewer words is one shorter window. Null and empty texts
    have no words; an item without words never occurs; an empty benchmark gives documents without hits. A benchmark of
    more than ``max_windows`` windows is searched in several scans.
    """
    indexes = list(share_indexes(benchmark, item_id, item_text, window, max_windows))
    if len(indexes) == 1:
        found = scan(docs, indexes[0], doc_id, text)
    else:
        keyed = docs.select(F.struct(F.col(doc_id).alias("id"), F.sha2(F.col(text), 256).alias("content")).alias("doc_id"), F.col(text).alias("text"))
        whole = reduce(DataFrame.union, (scan(keyed.dropDuplicates(["doc_id"]), x, "doc_id", "text") for x in indexes))
        lists = [F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c) for c in ("hit", "items", "ranges")]
        merged = whole.groupBy(F.to_json("doc_id").alias("key")).agg(F.max("n_words").alias("n_words"), *lists)
        found = keyed.select(F.col("doc_id.id").alias("doc_id"), F.to_json("doc_id").alias("key")).join(merged, "key")
    return found.select("doc_id", "n_words", F.size("hit").cast("long").alias("n_hit"), "items", "ranges")


def remove_benchmark_text(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text", window: int = WINDOW, max_windows: int = MAX_WINDOWS) -> DataFrame:
    """``docs``, all columns kept, with every passage of a benchmark item cut out of ``text``.

    A line break takes the place of a passage. If cutting joins words to a new window, that is cut too. Documents that
    have words, but none left after cutting, are dropped; null and wordless texts stay as they are.
    """
    for shared in share_indexes(benchmark, item_id, item_text, window, max_windows):

        def prepare(shared=shared) -> Callable[[list], tuple[list, list[bool]]]:
            def clean(content: str | None) -> str | None:
                while hits := shared.value.find(words(content))[0]:
                    at = word_positions(content)
                    content = spans.replace(content, [(at[start][0], at[end - 1][1]) for start, end in spans.merge(hits)], "\n")
                return content

            def cut(texts: list) -> tuple[list, list[bool]]:
                left = [clean(t) for t in texts]
                return left, [new == old or bool(words(new)) for new, old in zip(left, texts, strict=True)]

            return cut

        docs = rewrite_texts(docs, prepare, text)
    return docs
