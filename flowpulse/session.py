"""Spark settings for running flowpulse jobs at scale.

Sizes follow the usual rules: input splits of ``split_bytes`` per task, shuffle
partitions so that each holds about ``partition_bytes`` after map-side
aggregation, and AQE to coalesce small partitions and split skewed ones at run
time.  Nothing here is required for correctness.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

MIB = 1024 * 1024


def scale_conf(input_bytes: int, total_cores: int, split_bytes: int = 256 * MIB, partition_bytes: int = 256 * MIB) -> dict[str, str]:
    """Settings for jobs reading about ``input_bytes`` on ``total_cores`` cores."""
    shuffle_partitions = max(total_cores * 2, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        "spark.sql.parquet.filterPushdown": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        # Devices and looked-up hosts up to this size are broadcast to join every flow row.
        "spark.sql.autoBroadcastJoinThreshold": str(64 * MIB),
        "spark.sql.session.timeZone": "UTC",
    }


def build_session(app_name: str, input_bytes: int, total_cores: int, **extra: str) -> SparkSession:
    """A session with :func:`scale_conf` settings plus ``extra`` ones
    (e.g. ``spark.checkpoint.dir`` on shared storage)."""
    builder = SparkSession.builder.appName(app_name)
    for k, v in {**scale_conf(input_bytes, total_cores), **extra}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
