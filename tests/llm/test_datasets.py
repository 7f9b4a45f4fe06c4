"""Manifest, shards and whitening against plain versions of the same, on rows made up here."""

from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowpulse.llm.manifest import fold, merkle_manifest, verify_documents
from flowpulse.llm.sharding import shard_documents, shards_for
from flowpulse.llm.whitening import whiten_vectors

# Columns named like those that the operators add.
def with_extra_columns(rows):
    return rows.withColumns({name: F.lit("x") for name in ("tree", "place", "digest", "total", "part", "shard", "x", "copies", "width")})


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def parents(nodes):
    return [h(*nodes[k : k + 2]) for k in range(0, len(nodes), 2)]


def plain_manifest(rows):
    """Leaf, subroot, root and siblings from leaf to root of every row, level by level."""
    def leaf(row):
        return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row["doc_id"], row["source"], row["lang"], row["n_chars"], row["text"])])

    trees = defaultdict(list)
    for row in rows:
        trees[row["lang"]].append((row["doc_id"], leaf(row)))
    found, tops = [], []
    langs = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))

    def climb(nodes):
        paths = [[] for _ in nodes]
        members = [[k] for k in range(len(nodes))]
        while len(nodes) > 1:
            for k, own in enumerate(members):
                if k ^ 1 < len(nodes):
                    for m in own:
                        paths[m].append(nodes[k ^ 1])
            members = [sum(members[k : k + 2], []) for k in range(0, len(members), 2)]
            nodes = parents(nodes)
        return nodes[0], paths

    for lang in langs:
        leaves = sorted(trees[lang])
        top, paths = climb([digest for _, digest in leaves])
        tops.append(top)
        found.append([(doc_id, digest, top, path) for (doc_id, digest), path in zip(leaves, paths)])
    root, upper = climb(tops)
    return sorted((doc_id, digest, top, root, "".join(path + above)) for group, above in zip(found, upper) for doc_id, digest, top, path in group)


def found_manifest(manifest):
    return sorted((r.doc_id, r.leaf, r.subroot, r.root, r.proof.translate(str.maketrans("", "", "<>."))) for r in manifest.collect())


@pytest.mark.parametrize("langs", [["de"], ["de", "en", None], ["", None, "ä", "z", "é"]])
def test_manifest(spark, documents, langs):
    texts = ["a", "", None, "a", "größer", "x" * 100_000, *map(str, range(13))]
    docs = documents(texts, lang=[langs[k % len(langs)] for k in range(len(texts))], source=["s" if k % 3 else None for k in range(len(texts))])
    docs = with_extra_columns(docs.union(docs.limit(2)))
    manifest = merkle_manifest(docs)
    assert found_manifest(manifest) == plain_manifest([r.asDict() for r in docs.collect()])
    assert all(fold(r.leaf, r.proof) == r.root for r in manifest.collect())


def test_manifest_of_many_blocks(spark):
    docs = spark.range(9001).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"), F.when(F.col("id") > 0, "en").alias("lang"), F.lit(1).alias("n_chars"), F.col("id").cast("string").alias("text"))
    assert found_manifest(merkle_manifest(docs)) == plain_manifest([r.asDict() for r in docs.collect()])


def test_altered_and_missing_documents_do_not_verify(documents):
    docs = documents(["a", "b", "c", "d", "e"], lang=["en", "en", "en", None, "de"])
    manifest = merkle_manifest(docs)
    now = docs.where("doc_id <> 2").withColumn("text", F.when(F.col("doc_id") == 1, "B").otherwise(F.col("text")))
    checked = {r.doc_id: (r.verified, r.folded_root is None) for r in verify_documents(manifest, now).collect()}
    assert checked == {0: (True, False), 1: (False, False), 2: (False, True), 3: (True, False), 4: (True, False)}


def test_manifest_of_nothing(documents):
    docs = documents(["a"]).limit(0)
    assert verify_documents(merkle_manifest(docs), docs).collect() == []


@pytest.mark.parametrize("shards", [1, 5, 8])
def test_shards(spark, documents, shards):
    copies = ["the same words again " * 3] * 400
    texts = copies + ["w" * (7 * k % 90) for k in range(800)] + [None, "", "ü" * 500]
    docs = documents(texts, lang=["en" if k % 4 else None for k in range(len(texts))], source=["hot" if k % 3 else f"s{k % 9}" for k in range(len(texts))])
    docs = with_extra_columns(docs.union(docs.limit(3)))
    rows = shard_documents(docs, shards).collect()
    assert Counter((r.doc_id, r["size"]) for r in rows) == Counter((r.doc_id, len((r.text or "").encode()) + 1) for r in docs.collect())
    sizes, slots = Counter(), defaultdict(list)
    for r in rows:
        sizes[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    assert sorted(sizes) == list(range(shards)) and max(sizes.values()) - min(sizes.values()) <= 3 * 1001
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    assert shards_for(docs, -(-sum(sizes.values()) // shards)) == shards


def test_shards_resemble_each_other_in_source(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.concat(F.lit("s"), F.col("id") % 4).alias("source"), F.lit("en").alias("lang"), F.lit("x" * 50).alias("text"))
    rows = shard_documents(docs, 4).join(docs.select("doc_id", "source"), "doc_id")
    assert rows.select("shard", "source").distinct().count() == 4


def test_shards_of_nothing(documents):
    docs = documents(["a"]).limit(0)
    assert shard_documents(docs, 8).collect() == [] and shards_for(docs, 100) == 1


def plain_whitening(vectors, components):
    x = np.floor(64 * np.array(vectors, dtype=float)).astype(int) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True).reshape(x.shape[1], -1))
    order = np.argsort(-values)[:components]
    return ((n * x - sums) ** 2).sum(axis=1), (x - sums / n) @ axes[:, order] / np.sqrt(values[order]), values[order] / values.sum()


def test_whitening(spark):
    random = np.random.default_rng(5)
    vectors = (random.normal(size=(90, 6)) * [5, 4, 3, 2, 1, 0.5]).astype(np.float32)
    vectors[30:60] = vectors[0]  # a third are copies
    short = random.normal(size=(40, 2)).astype(np.float32)
    good = [(k, [float(c) for c in v]) for k, v in enumerate([*vectors, *short])]
    bad = [(900, None), (901, []), (902, [1.0, None]), (903, [float("nan")] * 6), (904, [float("inf")] * 6), (905, [None] * 6)]
    rows = with_extra_columns(spark.createDataFrame(good + bad, "vec_id long, embedding array<float>"))
    found = {r.vec_id: r for r in whiten_vectors(rows, 4).collect()}
    assert sorted(found) == [k for k, _ in good]
    for first, group in ((0, vectors), (90, short)):
        squares, whitened, explained = plain_whitening(group, 4)
        part = [found[first + k] for k in range(len(group))]
        assert [r.deviation for r in part] == squares.tolist() and {r.n for r in part} == {len(group)}
        got = np.array([r.whitened for r in part])
        assert np.allclose(got * np.sign(got[-1]), whitened * np.sign(whitened[-1]), atol=1e-9)
        assert np.allclose(part[0].explained, explained) and part[0].identity_error < 1e-9


def test_whitening_without_variance(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, [1e30, 0.0, 5.0]), (4, [0.0, 0.0, 5.0])], "vec_id long, embedding array<double>")
    found = {r.vec_id: r for r in whiten_vectors(same).collect()}
    assert found[1].whitened == found[2].whitened == [] and found[1].deviation == 0
    assert len(found[3].whitened) == 1 and found[3].deviation is None
    assert whiten_vectors(same.limit(0)).collect() == []
