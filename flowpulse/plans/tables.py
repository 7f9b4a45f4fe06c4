"""Writing the managed tables: flows by day, DNS events by day, rollups by bucket date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowpulse.functions.timeparts import utc_date

FLOW_SORT = ["received_at", "src_addr", "dst_addr", "dst_port"]
ROLLUP_FILES = {"compression": "zstd"}  # rollups have several times more rows than there are flows


def bucket_date(df: DataFrame) -> F.Column:
    col = F.col("bucket_start")
    return col if isinstance(df.schema["bucket_start"].dataType, T.DateType) else utc_date(col)


def write_rollup(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a rollup partitioned by ``bucket_date``.

    No shuffle is added: the aggregation's hash partitioning is kept and each task
    writes one file per date it holds, sorted by bucket for data skipping.  (A
    repartition by date would send a whole day to a single task.)
    """
    out = df.withColumn("bucket_date", bucket_date(df)).sortWithinPartitions("bucket_date", "bucket_start")
    out.write.mode(mode).options(**ROLLUP_FILES).partitionBy("bucket_date").parquet(path)


def write_flow_table(flows: DataFrame, path: str, mode: str = "append") -> None:
    """Append flow records partitioned by ``received_date`` (UTC), sorted within
    files by (received_at, src, dst, dst_port) so time and address filters skip row groups."""
    out = flows.withColumn("received_date", utc_date(F.col("received_at")))
    # The partition column leads the local sort; otherwise the writer re-sorts by it alone.
    out.sortWithinPartitions("received_date", *FLOW_SORT).write.mode(mode).partitionBy("received_date").parquet(path)


def write_dns_table(dns_events: DataFrame, path: str, mode: str = "append") -> None:
    """Append normalised DNS events partitioned by ``event_date``, sorted by client,
    answer and time (the as-of join's access order)."""
    out = dns_events.withColumn("event_date", utc_date(F.col("event_time")))
    out.sortWithinPartitions("event_date", "client_ip", "answer_ip", "event_time").write.mode(mode).partitionBy("event_date").parquet(path)
