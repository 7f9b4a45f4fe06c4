"""Corpus jobs over a folder of tables: ``documents`` with their ``labels``, ``benchmark``, ``embeddings``.

Each job is ``job(spark, folder) -> DataFrame`` and covers the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowpulse.llm import credentials, decontaminate, language, mixing, near_texts, near_vectors, personal_data, quality, sharding, token_counts, whitening
from flowpulse.llm.samples import fold_of
from flowpulse.plans import storage


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def spelled(spans: F.Column | str) -> F.Column:
    """Spans as "kind:start:end", joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_of(kind: str, spans: str) -> F.Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def in_order(spans: F.Column, kinds: tuple[str, ...], start_first: bool) -> F.Column:
    """Spans by start and then kind as listed, or the other way round."""

    def ranked(s: F.Column) -> F.Column:
        rank = F.array_position(F.array(*map(F.lit, kinds)), s["kind"]).alias("rank")
        return F.struct(*([s["start"], rank] if start_first else [rank, s["start"]]), s["end"], s["kind"])

    return F.array_sort(F.transform(spans, ranked))


def count_document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2,048 tokens."""
    counts = token_counts.count_tokens(table(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), storage.new_run_folder(spark, "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 2048)


def find_document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document: counts and digest of the fixed formats, and all spans."""
    found = credentials.find_secrets(table(spark, root, "documents"))
    everything = in_order(F.concat("fixed", "guessed"), credentials.KINDS, start_first=True)
    return found.select("doc_id", *(count_of(k, "fixed") for k in ("assign", "access", "hex")), F.sha2(spelled("fixed"), 256).alias("base_sha256"), spelled(everything).alias("spans"))


def find_document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts and digest of the strict formats, and all spans."""
    found = personal_data.find_personal_data(table(spark, root, "documents"))
    everything = in_order(F.concat("strict", "added"), personal_data.KINDS, start_first=False)
    return found.select("doc_id", *(count_of(k, "strict") for k in personal_data.KINDS), F.sha2(spelled("strict"), 256).alias("base_sha256"), spelled(everything).alias("spans"))


def find_contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which items."""
    found = decontaminate.find_benchmark_text(table(spark, root, "documents"), table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def score_document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document; the labels of one document in five stay unseen, to measure the scores on."""
    docs, labels = table(spark, root, "documents"), table(spark, root, "labels")
    model = quality.fit_quality(docs, labels.where(fold_of("doc_id", 5) != 0))
    scored = quality.score_quality(docs, model)
    return scored.select("doc_id", (fold_of("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def identify_document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document; one in four is not learned from, to measure the predictions on."""
    docs = table(spark, root, "documents")
    model = language.fit_languages(docs.where(fold_of("doc_id", 4) != 2))
    return language.identify_languages(docs, model).select("doc_id", (fold_of("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")


def mix_document_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document the mix of all sources takes, beside its source's size and target."""
    documents, mix = mixing.mix_sources(table(spark, root, "documents"))
    return mixing.taken_words(documents, mix).select("doc_id", "size", "source_size", "target", "taken")


def group_near_documents(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-duplicates of every document, and whether it is the one to keep."""
    return near_texts.group_near_texts(table(spark, root, "documents"))


def group_near_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Links and group of every embedding among those of its label with a cosine of at least 0.98."""
    return near_vectors.near_vectors(table(spark, root, "embeddings"))


def whiten_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every sound embedding by whitened component, with how much variance a component explains."""
    found = whitening.whiten_vectors(table(spark, root, "embeddings"))
    each = found.select("vec_id", "n", "deviation", "identity_error", F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "entry"))
    return each.select("vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "entry.whitened", "entry.explained", "identity_error")


def shard_all_documents(spark: SparkSession, root: str) -> DataFrame:
    """Eight shards of near equal bytes, with every document's slot in its shard."""
    sharded = sharding.shard_documents(table(spark, root, "documents"), 8)
    return sharded.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
