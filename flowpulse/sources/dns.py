"""DNS log normalisation: one row per client, query and answer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DNS_EVENT_COLUMNS = [
    "event_time", "client_ip", "query_name", "normalized_query_name", "query_type", "response_code",
    "answer_ip", "answer_type", "ttl", "resolver", "source", "ingest_batch_id", "raw_event", "ingested_at",
]


def normalized_name(name: F.Column) -> F.Column:
    """A DNS name in lower case, without outer dots."""
    return F.regexp_replace(F.lower(name), r"^\.+|\.+$", "")


def normalize_dns_queries(dns_queries: DataFrame) -> DataFrame:
    """Explode answers (a failed lookup keeps one row with answer ''), lower-case
    the name and strip its outer dots, default answer_type and ttl.

    Rows loaded twice stay twice: de-duplication would need a key the log lacks.
    """
    answers = F.col("answers")
    has_answers = F.coalesce(F.size(answers), F.lit(0)) > 0
    exploded = dns_queries.withColumn(
        "answer_ip",
        F.explode(F.when(has_answers, answers).otherwise(F.array(F.lit("")))),
    )
    return exploded.select(
        "event_time",
        "client_ip",
        "query_name",
        normalized_name(F.col("query_name")).alias("normalized_query_name"),
        "query_type",
        "response_code",
        F.coalesce(F.col("answer_ip"), F.lit("")).alias("answer_ip"),
        F.coalesce(F.col("answer_type"), F.col("query_type")).alias("answer_type"),
        F.coalesce(F.col("ttl"), F.lit(0).cast("long")).alias("ttl"),
        "resolver",
        "source",
        "ingest_batch_id",
        "raw_event",
        "ingested_at",
    )
