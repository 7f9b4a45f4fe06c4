"""Near-duplicates, mixing and quotations against brute-force versions on small tables."""

import os
import random

import numpy as np
import pytest

from flowpulse.llm import mixing, near_texts, near_vectors, queries, quotes


def components(nodes, links):
    group = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def test_near_texts(documents):
    rng = random.Random(3)
    base = [f"w{rng.randrange(10**6)}" for _ in range(300)]
    swap = lambda words, n: [f"x{rng.randrange(10**6)}" if k in set(rng.sample(range(len(words)), n)) else w for k, w in enumerate(words)]
    near = [" ".join(swap(base, 1)) for _ in range(40)]
    texts = [" ".join(base), " ".join(base).upper() + ".", *near, " ".join(f"y{k}" for k in range(300)), " ".join(base[:100]), "", "", None, None, "two words", "Two words!", "%%%", "word " * 20_000]
    rows = {r.doc_id: r for r in near_texts.group_near_texts(documents(texts)).collect()}
    assert all(rows[k].group_id == 0 for k in range(42)) and rows[0].kept and not rows[41].kept
    assert [rows[k].group_id for k in range(42, 52)] == [42, 43, 44, 44, 46, 47, 48, 48, 50, 51]
    assert near_texts.group_near_texts(documents([])).count() == 0
    assert near_texts.keep_one_of_each(documents(texts)).count() == 9


def test_near_texts_find_the_links_of_a_full_comparison(spark):
    rows = queries.table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), "documents").select("doc_id", "text").collect()
    runs = {r.doc_id: near_texts.labelled_runs(near_texts.words(r.text)) for r in rows}
    by_run = {}
    for i, own in runs.items():
        for run in own.tolist():
            by_run.setdefault(run, []).append(i)
    pairs = {(ids[0], j) for ids in by_run.values() for j in ids[1:]} | {(a, b) for ids in by_run.values() if len(ids) < 20 for a in ids for b in ids if a < b}
    truth = components(runs, [p for p in pairs if near_texts.aligned_share(runs[p[0]], runs[p[1]]) >= near_texts.SIMILARITY])
    found = {r.doc_id: r.group_id for r in queries.group_near_documents(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")).collect()}
    assert sum(found[i] != truth[i] for i in truth) <= 0.001 * len(truth)


def test_every_link_of_a_large_family_is_found(spark):
    """A made-up family: copies of one text with up to a fifth of it changed, so that many are near to few others."""
    rng = random.Random(8)
    texts = []
    for k in range(2500):
        own = [f"w{n}" for n in range(200)]
        for n in rng.sample(range(200), min(9, int(rng.expovariate(0.2)) + 2)):
            own[n] = f"x{rng.randrange(40)}"
        texts.append(" ".join(own))
    runs = [near_texts.labelled_runs(near_texts.words(text)) for text in texts]
    ids = {run: k for k, run in enumerate(sorted({run for own in runs for run in own.tolist()}))}
    holds = np.zeros((len(texts), len(ids)), dtype=np.float32)
    for k, own in enumerate(runs):
        holds[k, [ids[run] for run in own.tolist()]] = 1
    shared = holds @ holds.T
    near = np.argwhere(np.triu(shared >= 0.8 * (2 * 196 - shared), 1)).tolist()
    truth = linked([p for p in near if near_texts.aligned_share(runs[p[0]], runs[p[1]]) >= 0.8], len(texts))
    found = near_texts.group_near_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(set(truth)) > 20 and [r.group_id for r in sorted(found)] == truth


def linked(links, size):
    """The smallest number that each of ``size`` nodes is linked with, by path halving."""
    head = list(range(size))

    def top(n):
        while head[n] != n:
            head[n] = n = head[head[n]]
        return n

    for a, b in links:
        low, high = sorted((top(a), top(b)))
        head[high] = low
    return [top(n) for n in range(size)]


def test_one_of_repeated_rows_is_kept(documents):
    docs = documents(["some words here", "other words there", "Some words, here!", None])
    docs = docs.union(docs).withColumnRenamed("score", "spare_id")
    assert sorted(r.doc_id for r in near_texts.keep_one_of_each(docs).collect()) == [0, 1, 3]


@pytest.mark.parametrize("cell_size", [4000, 20])
def test_near_vectors(spark, monkeypatch, cell_size):
    monkeypatch.setattr(near_vectors, "CELL_SIZE", cell_size)
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((25, 8))
    vectors = (centres[rng.integers(0, 25, 300)] + 0.15 * rng.standard_normal((300, 8))).tolist()
    rows = [(k, v, k % 2) for k, v in enumerate(vectors)] + [(300, vectors[0], 0), (301, vectors[0], 0), (302, vectors[0], None), (303, None, 0), (304, [0.0] * 8, 0), (305, [float("nan")] * 8, 0), (306, [], 0), (307, [None] + [1.0] * 7, 0)]
    sound = [(i, np.array(v), label) for i, v, label in rows if label is not None and i < 302]
    close = lambda a, b: a[2] == b[2] and a[1] @ b[1] / np.linalg.norm(a[1]) / np.linalg.norm(b[1]) >= 0.98 - 1e-12
    links = [(a[0], b[0]) for a in sound for b in sound if a[0] < b[0] and close(a, b)]
    group = components([r[0] for r in rows], links)
    found = {r.vec_id: r for r in near_vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    for i, *_ in rows:
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (sum(i in x for x in links), group[i], group[i] == i)
    short = [(400 + k, [1.0, 0.1 * (k // 2), 2.0], 0) for k in range(4)]
    mixed = {r.vec_id: r for r in near_vectors.near_vectors(spark.createDataFrame(rows + short, "vec_id long, embedding array<double>, label int")).collect()}
    assert all(mixed[i] == found[i] for i in found) and [mixed[400 + k].n_links for k in range(4)] == [3] * 4
    assert near_vectors.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>, label int")).count() == 0


def test_mix(documents):
    rng = random.Random(1)
    sizes = [rng.randrange(0, 400) for _ in range(300)] + [0, 30_000]
    source = [rng.choice("aaaab") for _ in range(300)] + [None, "c"]
    docs = documents([" ".join(f"w{k}" for k in range(n)) or None for n in sizes], source=source)
    placed, mix = mixing.mix_sources(docs)
    rows = mixing.taken_words(placed, mix).collect()
    totals = {}
    for r in rows:
        assert r.size == sizes[r.doc_id] and r.taken <= 3 * r.size
        entry = totals.setdefault(source[r.doc_id], [r.target, 0, r.source_size])
        entry[1] += r.taken
    assert sum(t for t, _, _ in totals.values()) == pytest.approx(sum(sizes))
    assert all(abs(taken - target) <= 0.02 * target + 2 * mixing.BLOCK_WORDS for target, taken, _ in totals.values())
    texts = mixing.mixed_texts(docs, mix).collect()
    assert sum(len(r.text.split()) for r in texts) == sum(r.taken for r in rows)
    assert all(r.text.split()[0] == f"w{r['first']}" for r in texts)
    twice = docs.union(docs.limit(9))
    placed, mix = mixing.mix_sources(twice)
    assert sum(len(r.text.split()) for r in mixing.mixed_texts(twice, mix).collect()) == sum(r.taken for r in mixing.taken_words(placed, mix).collect())
    assert mixing.mix_sources(docs.limit(0))[1].count() == 0


def test_targets_stop_at_the_limit(spark):
    rows = spark.createDataFrame([("a", 10), ("b", 100), ("c", 1000), (None, 5)], "source string, source_size long")
    found = {r.source: r.target for r in mixing.set_targets(rows).collect()}
    assert found == pytest.approx({"a": 30.0, "b": 300.0, "c": 770.0, None: 15.0})


def test_permutation():
    for size in (1, 2, 5, 64, 1000):
        assert sorted(mixing.shuffled(np.arange(size), size, 9).tolist()) == list(range(size))


def test_quotes(spark):
    """A made-up mail thread."""
    rows = [
        ("t", 0, "a", "Shall we meet?\nOn Monday?"),
        ("t", 1, "b", "Yes.\n\n> shall we meet?\n> On  Monday?"),
        ("t", 2, "c", "No.\n> Shall we meet?"),
        ("t", 3, "a", "Fine!\n> Yes.\n>> Shall we meet?\n>> On Monday?"),
        ("u", 0, "b", "Yes."), ("u", 1, "a", None), (None, 1, "a", "x"),
    ]
    found = quotes.link_replies(spark.createDataFrame(rows, "conv_id string, turn long, role string, text string"))
    assert sorted((r.thread, r.first_turn, r.depth, r.turn, r.reply_to, r.text) for r in found.collect()) == [
        ("t", 0, 0, 0, None, "Shall we meet?\nOn Monday?"), ("t", 0, 1, 1, 0, "Yes."), ("t", 0, 1, 2, 0, "No."), ("t", 0, 2, 3, 1, "Fine!"),
        ("u", 0, 0, 0, None, "Yes."), ("u", 1, 0, 1, None, ""),
    ]


def test_nested_quotes_and_repeated_lines(spark):
    """A made-up mail thread: one reply keeps only a nested quote, another quotes the later of two equal lines."""
    rows = [(0, "Shall we meet?"), (1, "Yes.\n> Shall we meet?"), (2, "Where?\n> Yes."), (3, "Yes.\n> Where?"), (4, "Good.\n> Yes."), (5, "Late.\n>> Where?"), (6, "Yes.\n> Yes.\n>> Where?")]
    found = quotes.link_replies(spark.createDataFrame([("t", turn, "a", text) for turn, text in rows], "conv_id string, turn long, role string, text string"))
    assert {r.turn: r.reply_to for r in found.collect()} == {0: None, 1: 0, 2: 1, 3: 2, 4: 3, 5: 2, 6: 3}
