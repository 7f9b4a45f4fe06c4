"""Run a Python function over the texts of a table, one output row per document."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Spark type and Arrow type of the columns that the functions return.
LONG = ("bigint", pa.int64())
DOUBLE = ("double", pa.float64())
TEXT = ("string", pa.string())
FLAG = ("boolean", pa.bool_())
BYTES = ("binary", pa.binary())
SPANS = (
    "array<struct<kind:string,start:int,end:int>>",
    pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])),
)

#: Texts are handed over in slices of about so many bytes, so that Python objects of one slice exist at a time.
SLICE_BYTES = 4_000_000

Columns = dict[str, list]


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about SLICE_BYTES each; a longer single row is a part of its own."""
    size = max(1, batch.nbytes // SLICE_BYTES)
    step = max(1, batch.num_rows // size)
    for start in range(0, batch.num_rows, step):
        yield batch.slice(start, step)


def map_texts(docs: DataFrame, fields: dict[str, tuple[str, pa.DataType]], prepare: Callable[[], Callable[[list], Columns]], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id and ``fields`` for every row of ``docs``, in one pass without a shuffle.

    ``prepare`` runs once per task and returns the function from a list of texts (None for null) to the columns.
    Only the two named columns are read, so further columns of any name do no harm; repeated rows stay repeated.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = prepare()
        for batch in parts:
            for part in slices(batch):
                made = work(part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays([part.column(0), *(pa.array(made[name], type=t) for name, (_, t) in fields.items())], names=["doc_id", *fields])

    return rows.mapInArrow(run, f"doc_id {kind}, " + ", ".join(f"{name} {t}" for name, (t, _) in fields.items()))


def rewrite_texts(docs: DataFrame, prepare: Callable[[], Callable[[list], tuple[list, list[bool]]]], text: str = "text") -> DataFrame:
    """``docs`` with new texts and all other columns as they were.

    ``prepare`` runs once per task and returns the function from a list of texts to the new texts and which rows stay.
    """

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = prepare()
        for batch in parts:
            at = batch.schema.get_field_index(text)
            for part in slices(batch):
                texts, keep = work(part.column(at).to_pylist())
                columns = list(part.columns)
                columns[at] = pa.array(texts, type=part.schema.field(at).type)
                yield pa.RecordBatch.from_arrays(columns, schema=part.schema).filter(pa.array(keep, type=pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
