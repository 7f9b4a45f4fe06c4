"""Token counts with a stored cache: each distinct text is encoded once per tokenizer, however often it is met.

The cache is a Parquet table of content digest, tokenizer digest and count. A run joins the digests of its documents to
it, encodes one document of each digest that is missing, appends those counts and reads all results from the cache.
"""

from __future__ import annotations

import hashlib
import json
import os
import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowpulse.llm.batches import LONG, map_texts
from flowpulse.llm.tables import stored

CACHE_SCHEMA = "tokenizer string, content binary, n_tokens bigint"
#: Pieces between white space whose counts a task remembers; beyond that it starts afresh.
MEMO_PIECES = 400_000


def tokenizer_digest(path: str) -> str:
    """Digest of the tokenizer file, so that a changed file never meets old counts."""
    with open(path, "rb") as file:
        return hashlib.sha256(file.read()).hexdigest()


def tokenizer_settings(path: str) -> dict:
    """The settings of a .json tokenizer; none for other files."""
    if not path.endswith(".json"):
        return {}
    with open(path, encoding="utf-8") as file:
        return json.load(file)


class PieceCounts(dict):
    """Number of tokens by piece of text without white space, encoded when first asked for."""

    def __init__(self, encode: Callable[[str], int]) -> None:
        self.encode = encode

    def __missing__(self, piece: str) -> int:
        if len(self) >= MEMO_PIECES:
            self.clear()
        self[piece] = n = self.encode(piece)
        return n


def load_counter(path: str) -> Callable[[str], int]:
    """The function that counts a text's tokens as the file's library does, without added begin or end tokens.

    A .json file is for tokenizers, a .model file for sentencepiece.
    """
    if path.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda text: len(model.encode(text))
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(text: str) -> int:
        return len(tokenizer.encode(text, add_special_tokens=False).ids)

    if not drops_white_space(tokenizer_settings(path)):
        return encode
    known = PieceCounts(encode)
    return lambda text: sum(map(known.__getitem__, text.replace("\n", " ").split(" ")))


def drops_white_space(settings: dict) -> bool:
    """Whether the tokens of a text are those of its pieces between white space.

    So it is if the first splitting step keeps only matches without white space, and no special token has any or reaches
    for it.
    """
    steps = settings.get("pre_tokenizer") or {}
    first = (steps.get("pretokenizers") or [steps])[0]
    pattern = str((first.get("pattern") or {}).get("Regex", ""))
    alone = all(not (t["lstrip"] or t["rstrip"] or t["single_word"]) and not any(map(str.isspace, t["content"])) for t in settings.get("added_tokens", []))
    return first.get("type") == "Split" and first.get("behavior") == "Removed" and first.get("invert") is True and pattern.endswith(r"|[^\s\p{L}\p{N}]+") and r"\s" not in pattern.removesuffix(r"[^\s\p{L}\p{N}]+") and alone


def content_digest(text: Column, settings: dict) -> Column:
    """SHA-256 of a text in a form that leaves its token count unchanged.

    Where the tokenizer itself lower-cases and drops white space, letter case of A-Z and the width of blanks don't count.
    Texts with "<" keep their exact form, as the strings of special tokens are taken literally.
    """
    if not (drops_white_space(settings) and "'Lowercase'" in str(settings.get("normalizer"))):
        return F.unhex(F.sha2(text, 256))
    plain = F.trim(F.regexp_replace(F.translate(text, string.ascii_uppercase, string.ascii_lowercase), "[ \\n]+", " "))
    return F.unhex(F.sha2(F.when(text.contains("<"), text).otherwise(plain), 256))


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_path: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, n_bytes (UTF-8) and n_tokens for every row of ``docs``; null counts as empty text.

    Counts that the table at ``cache_path`` lacks are appended to it; texts that differ only in ways the tokenizer
    ignores share an entry. Runs at the same time may add an entry twice; both say the same.
    """
    spark, version, settings = docs.sparkSession, tokenizer_digest(tokenizer_path), tokenizer_settings(tokenizer_path)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    digest = content_digest(F.col("text"), settings)
    keys = stored(rows.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), digest.alias("content")), "text-digests")

    spark.createDataFrame([], CACHE_SCHEMA).write.mode("ignore").partitionBy("tokenizer").parquet(cache_path)
    missing = keys.join(cached_counts(spark, cache_path, version), "content", "left_anti")
    first = missing.groupBy("content").agg(F.min("doc_id").alias("first")).select("first").distinct()
    texts = rows.join(first.hint("shuffle_hash"), F.col("doc_id").eqNullSafe(F.col("first")), "left_semi")
    counted = map_texts(texts.select(digest.alias("doc_id"), "text"), {"n_tokens": LONG}, lambda: encode_all(tokenizer_path))
    counted.select(F.lit(version).alias("tokenizer"), F.col("doc_id").alias("content"), "n_tokens").write.mode("append").partitionBy("tokenizer").parquet(cache_path)

    return keys.join(cached_counts(spark, cache_path, version), "content").select("doc_id", "n_bytes", "n_tokens")


def encode_all(tokenizer_path: str) -> Callable[[list], dict[str, list]]:
    count = load_counter(tokenizer_path)
    return lambda texts: {"n_tokens": [count(t) for t in texts]}


def cached_counts(spark: SparkSession, path: str, version: str) -> DataFrame:
    """One count for each digest of this tokenizer."""
    return spark.read.schema(CACHE_SCHEMA).parquet(path).where(F.col("tokenizer") == version).groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))
