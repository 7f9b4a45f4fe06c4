"""Merging the small files that continuous ingest leaves in a stored table."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowpulse.plans.tables import FLOW_SORT
from flowpulse.plans.versions import VersionedTable

FILE_BYTES = 128 * 1024 * 1024
# Look-ups of one device skip the row groups whose Bloom filters lack its address.
ADDRESS_FILTERS = {f"parquet.bloom.filter.{name}#{column}": "true" for column in ("src_addr", "dst_addr") for name in ("enabled", "adaptive.enabled")}


def compact(table: VersionedTable, time_column: str, sort: list[str], options: dict[str, str] | None = None, file_bytes: int = FILE_BYTES) -> list[str]:
    """Rewrite each date that has more files than its size needs; returns these dates.

    A large date is cut into equal parts of the day, one file and one task each, so that files keep to a time range.  All dates
    change in one version, so readers meet either the small files or the merged ones; a second call finds nothing to do.
    """
    sizes = table.file_sizes()
    wanted = {date: max(1, -(-sum(found) // file_bytes)) for date, found in sizes.items()}
    crowded = sorted(date for date, found in sizes.items() if len(found) > wanted[date])
    if not crowded:
        return []

    first = dict(zip(crowded, accumulate((wanted[date] for date in crowded), initial=0)))

    def spread(rows: DataFrame) -> DataFrame:
        def of_date(numbers: dict[str, int]) -> F.Column:
            return F.element_at(F.create_map(*[F.lit(x) for date in crowded for x in (date, numbers[date])]), F.col(table.partition).cast("string"))

        second = F.pmod(F.unix_seconds(time_column), F.lit(86_400))
        part = of_date(first) + F.floor(second * of_date(wanted) / 86_400)
        return rows.repartitionById(sum(wanted[date] for date in crowded), part.cast("int"))

    table.replace(crowded, table.read(dates=crowded).drop(table.partition), sort, spread, options)
    return crowded


def compact_flows(table: VersionedTable) -> DataFrame:
    """Compact a stored flow table; returns rows, bytes and the number of files before and after for every date."""
    before = {date: len(found) for date, found in table.file_sizes().items()}
    compact(table, "received_at", FLOW_SORT, ADDRESS_FILTERS)
    after = {date: len(found) for date, found in table.file_sizes().items()}
    files = table.spark.createDataFrame([(d, before[d], after[d]) for d in sorted(before)], "date string, files_before long, files_after long")
    totals = table.read().groupBy(F.col(table.partition).alias("day")).agg(F.count("*").alias("rows"), F.sum("bytes").alias("bytes"))
    return totals.join(F.broadcast(files), F.col("day").cast("string") == F.col("date")).select("day", "rows", "bytes", "files_before", "files_after")
