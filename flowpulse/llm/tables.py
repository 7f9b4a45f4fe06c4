"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

import atexit

from pyspark.sql import DataFrame, SparkSession

from flowpulse.plans import storage


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written once and read back, so that later steps neither repeat the work nor lose it with an executor.

    The folder goes when the program ends.
    """
    folder = storage.new_staging_folder(rows.sparkSession, name)
    atexit.register(drop_folder, rows.sparkSession, folder)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def drop_folder(spark: SparkSession, folder: str) -> None:
    if spark.sparkContext._jsc is not None and not spark.sparkContext._jsc.sc().isStopped():
        storage.delete_path(spark, folder)
