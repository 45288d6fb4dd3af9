"""Warehouse tables as Parquet folders partitioned by load batch.

``commit_batches`` writes rows under ``batch_start=<date>`` folders with
dynamic partition overwrite: Spark writes into a staging folder and moves
each batch's folder into place at job commit, so readers see a (table, batch)
whole or not at all, and a rerun of a batch replaces it instead of adding to
it.  Decimal columns keep their declared type; nothing passes through floats.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def commit_batches(df: DataFrame, path: str) -> None:
    """Write ``df`` (with a ``batch_start`` column) one partition per batch."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_start")
        .parquet(path)
    )


def committed_counts(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Rows committed per batch of a written table."""
    return (
        spark.read.parquet(path)
        .groupBy("batch_start")
        .agg(F.count(F.lit(1)).alias("rows_committed"))
        .select(F.lit(table_name).alias("table_name"), "batch_start", "rows_committed")
    )


def table_scan(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read only ``columns`` of a Parquet table (pruned at the scan)."""
    return spark.read.parquet(path).select(*columns)
