"""Token counts against the library, classifiers by held-out accuracy, and their results for odd rows."""

import os
import random

import pytest

from flowpulse.llm import language, quality, queries, token_counts
from flowpulse.llm.samples import fold_of


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_counts_are_the_librarys(spark, documents, tmp_path, name):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    library = Tokenizer.from_file(path)
    texts = ["It's  A\tb\n\n12 é", "it's a b 12 é", "a<|endoftext|>b <|ENDOFTEXT|>", "ΟΔΟΣ οδος é  x y\x1cz\x85w", "", None, "Word " * 3000, "Word " * 3000]
    for _ in range(2):  # the second time, from the cache
        rows = {r.doc_id: r for r in token_counts.count_tokens(documents(texts), path, str(tmp_path / "cache")).collect()}
        assert [rows[k].n_tokens for k in range(len(texts))] == [len(library.encode(t or "", add_special_tokens=False).ids) for t in texts]
        assert [rows[k].n_bytes for k in range(len(texts))] == [len((t or "").encode()) for t in texts]
        assert spark.read.parquet(str(tmp_path / "cache")).count() <= len(texts) - 1


def test_quality_of_unseen_documents(spark, folder, documents):
    scored = queries.score_document_quality(spark, folder).where("held_out").join(queries.table(spark, folder, "labels"), "doc_id").where("quality is not null").collect()
    assert sum(r.predicted == r.quality for r in scored) >= 0.95 * len(scored) > 0
    model = quality.fit_quality(documents([None, "", "x"]), spark.createDataFrame([], "doc_id long, quality int"))
    assert {r.score for r in quality.score_quality(documents([None, "", "some text"]), model).collect()} == {0.5}


def test_languages_of_unseen_documents(spark, folder, documents):
    found = queries.identify_document_languages(spark, folder).where("held_out").join(queries.table(spark, folder, "documents"), "doc_id").collect()
    assert sum(r.lang_pred == r.lang for r in found) >= 0.97 * len(found) > 0
    model = language.fit_languages(queries.table(spark, folder, "documents").where(fold_of("doc_id", 4) != 2))
    assert {(r.lang_pred, r.score) for r in language.identify_languages(documents([None, "", "12 !!", "½ ² ①"]), model).collect()} == {("und", 0.0)}


def test_rare_languages_are_learned(documents):
    rng = random.Random(5)
    write = lambda letters: " ".join("".join(rng.choices(letters, k=5)) for _ in range(30))
    common, rare = [write("abcdefgh") for _ in range(12_000)], [write("αβγδεζηθ") for _ in range(3)]
    model = language.fit_languages(documents(common + rare, lang=["en"] * len(common) + ["el"] * len(rare)))
    assert model.names == ["el", "en"]
    assert [model.predict(write(letters))[0] for letters in ("αβγδεζηθ", "abcdefgh")] == ["el", "en"]
