"""Decoding raw flow-topic messages into typed flow records.

Every field is first read as text (``from_json`` with a string schema keeps the
literal text of numbers; a JSON number is re-serialised, so -0 reads as 0), so that a number sent as a JSON string of digits is
accepted and non-integers, negatives and out-of-range values can be told apart
from absent ones.  Invalid messages are kept, with a reason, instead of
failing the job or silently becoming rows of defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowpulse.functions.json_text import STRICT, is_one_object

from flowpulse.sources.tables import FLOW_COLUMNS

TIME_FIELDS = ["time_received_ns", "time_flow_start_ns", "time_flow_end_ns"]
TEXT_FIELDS = ["sampler_address", "src_addr", "dst_addr", "proto", "next_hop"]
PORT_FIELDS = ["src_port", "dst_port"]
LONG_FIELDS = ["bytes", "packets", "in_if", "out_if", "tcp_flags"]
NUMERIC_FIELDS = TIME_FIELDS + PORT_FIELDS + LONG_FIELDS
MESSAGE_FIELDS = TIME_FIELDS + ["sampler_address", "src_addr", "dst_addr", "proto"] + PORT_FIELDS + LONG_FIELDS + ["next_hop"]

MAX_LONG = "9223372036854775807"
MAX_PORT = 65535

RAW_SCHEMA = T.StructType(
    [T.StructField(f, T.StringType()) for f in MESSAGE_FIELDS] + [T.StructField("_corrupt", T.StringType())]
)


def _digits_within(text: F.Column, limit: str) -> F.Column:
    """True when ``text`` (only digits) is at most the decimal ``limit``."""
    trimmed = F.regexp_replace(text, "^0+(?=.)", "")
    n = F.length(trimmed)
    return (n < len(limit)) | ((n == len(limit)) & (trimmed <= F.lit(limit)))


def _field_problem(name: str) -> F.Column:
    v = F.col(f"_m.{name}")
    limit = str(MAX_PORT) if name in PORT_FIELDS else MAX_LONG
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(v.startswith("-"), F.lit(f"{name}: negative"))
        .when(~v.rlike(r"^[0-9]+\z"), F.lit(f"{name}: not an integer"))
        .when(~_digits_within(v, limit), F.lit(f"{name}: out of range"))
    )


def parse_messages(messages: DataFrame) -> DataFrame:
    """Adds ``_m`` (the message fields as text) and ``reason`` (NULL when valid)."""
    parsed = messages.withColumn(
        "_m", F.from_json(F.col("value"), RAW_SCHEMA, STRICT)
    )
    is_object = is_one_object(F.col("value"))
    reason = F.when(F.col("value").isNull() | ~is_object | F.col("_m").isNull() | F.col("_m._corrupt").isNotNull(),
                    F.lit("not a complete JSON object"))
    for name in NUMERIC_FIELDS:
        reason = reason.when(_field_problem(name).isNotNull(), _field_problem(name))
    return parsed.withColumn("reason", reason)


def _ns_to_timestamp(name: str) -> F.Column:
    """Epoch nanoseconds (validated digits) to a timestamp truncated to microseconds."""
    return F.timestamp_micros(F.expr(f"coalesce(CAST(_m.{name} AS BIGINT), 0) DIV 1000"))


def valid_records(parsed: DataFrame) -> DataFrame:
    """Typed flow records of the valid messages in ``parse_messages`` output."""
    valid = parsed.where(F.col("reason").isNull())
    cols = {
        "received_at": _ns_to_timestamp("time_received_ns"),
        "flow_start": _ns_to_timestamp("time_flow_start_ns"),
        "flow_end": _ns_to_timestamp("time_flow_end_ns"),
    }
    for name in TEXT_FIELDS:
        cols[name] = F.coalesce(F.col(f"_m.{name}"), F.lit(""))
    for name in PORT_FIELDS:
        cols[name] = F.coalesce(F.col(f"_m.{name}").cast("int"), F.lit(0))
    for name in LONG_FIELDS:
        cols[name] = F.coalesce(F.col(f"_m.{name}").cast("long"), F.lit(0).cast("long"))
    return valid.select(*[cols[c].alias(c) for c in FLOW_COLUMNS])


def rejected_messages(parsed: DataFrame) -> DataFrame:
    """Invalid messages of ``parse_messages`` output with position, text and reason."""
    return parsed.where(F.col("reason").isNotNull()).select("partition", "offset", "value", "reason")


def decode_flows(messages: DataFrame) -> DataFrame:
    """Typed flow records of the valid messages of a topic DataFrame (column ``value``)."""
    return valid_records(parse_messages(messages))


def quarantine_flows(messages: DataFrame) -> DataFrame:
    """The invalid messages of a topic DataFrame, each with the reason it was rejected."""
    return rejected_messages(parse_messages(messages))


def decode_messages(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid flow records, quarantined messages) of a topic DataFrame, from one parse."""
    parsed = parse_messages(messages)
    return valid_records(parsed), rejected_messages(parsed)
