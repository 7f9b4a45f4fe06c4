"""Prepare a training corpus: drop poor texts and near-duplicates, cut benchmark passages, redact secrets, mix sources.

``run(spark, folder)`` applies STAGES to the folder's ``documents``. Each stage is written as Parquet and read back before
the next one begins, so an interrupted stage repeats by itself only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowpulse.llm import credentials, decontaminate, mixing, near_texts, quality
from flowpulse.llm.queries import table
from flowpulse.llm.tables import stored


def drop_poor_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality votes reject go. The votes learn from the folder's labels and its original texts."""
    return quality.keep_good(docs, quality.fit_quality(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicates, the document with the smallest id stays."""
    return near_texts.keep_one_of_each(docs)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Passages of benchmark items are cut out; documents that consist of them go."""
    return decontaminate.remove_benchmark_text(docs, table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every credential gives way to a placeholder."""
    return credentials.redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training text: parts of documents by output shard and slot, sources at their target weights."""
    return mixing.mixed_texts(docs, mixing.mix_sources(docs)[1])


STAGES = [
    ("quality", drop_poor_texts),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", cut_benchmark_passages),
    ("secrets", redact_secrets),
    ("mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The result of the last stage."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
