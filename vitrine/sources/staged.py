"""Staged CSV files, one folder of header CSV files per batch.

Files are written with ``partitionBy('batch_start', 'batch_end')`` under
dynamic partition overwrite, so writing a batch again replaces only that
batch's files, and Spark's commit protocol moves each batch's folder into
place whole.  Values with a comma, quote or line break are quoted with inner
quotes doubled; null is an empty field and the empty text is ``""``, so a
round trip keeps both apart.  Timestamps carry microseconds and their offset.

Scans bind columns by header name (every field is read as text first), keep
leading zeros, and report each row whose non-empty field does not convert.
Rows are numbered in file order (``_file``, ``_pos``): a multi-line CSV file
is never split, so one task reads each file front to back.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine import schemas
from vitrine.functions import parse_int

BATCH = ["batch_start", "batch_end"]
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "timestampFormat": TIMESTAMP_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Marker the reader gives a quoted empty field, mapped back to '' after the
# scan; an unquoted empty field stays null.
EMPTY_MARK = "\u0001"
READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": "",
    "emptyValue": EMPTY_MARK,
    "inferSchema": "false",
    # A file whose header has other names or another order fails the scan
    # instead of being read by position.
    "enforceSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


def write_batches(df: DataFrame, path: str, columns: Sequence[str]) -> DataFrame:
    """Write ``columns`` of ``df`` per batch; return per-batch row counts.

    The rows keep the frame's order within each file, so callers sort them
    (a distributed sort) before writing when file order matters.
    """
    out = df.select(*BATCH, *columns)
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**CSV_OPTIONS)
        .partitionBy(*BATCH)
        .csv(path)
    )
    return df.groupBy(*BATCH).agg(F.count(F.lit(1)).alias("row_count"))


def _read_text(spark: SparkSession, path: str) -> DataFrame:
    raw = spark.read.options(**READ_OPTIONS).option("basePath", path).csv(path)
    fields = [
        F.when(F.col(c) == EMPTY_MARK, F.lit("")).otherwise(F.col(c)).alias(c)
        for c in raw.columns
        if c not in BATCH
    ]
    return raw.select(
        F.col("batch_start").cast("date").alias("batch_start"),
        F.col("batch_end").cast("date").alias("batch_end"),
        *fields,
        F.col("_metadata.file_path").alias("_file"),
        F.monotonically_increasing_id().alias("_pos"),
    )


def _convert(name: str, dtype: T.DataType) -> Column:
    c = F.col(name)
    if isinstance(dtype, T.DecimalType):
        return F.when(
            c.rlike(r"\A-?[0-9]+(\.[0-9]+)?\z"), c.try_cast(dtype)
        )
    if isinstance(dtype, T.IntegerType):
        return parse_int(c)
    if isinstance(dtype, T.LongType):
        return F.when(c.rlike(r"\A-?[0-9]+\z"), c.try_cast("long"))
    if isinstance(dtype, T.TimestampType):
        return F.try_to_timestamp(c, F.lit(TIMESTAMP_FORMAT))
    return c


@dataclass
class Scanned:
    """Rows read (in file order) and rows with fields that did not convert."""

    rows: DataFrame
    rejects: DataFrame


def scan_batches(
    spark: SparkSession, path: str, columns: Sequence[str], types: dict[str, T.DataType]
) -> Scanned:
    """Read staged files by header name, converting ``types``; others stay text."""
    raw = _read_text(spark, path)
    missing = [c for c in columns if c not in raw.columns]
    for c in missing:
        raw = raw.withColumn(c, F.lit(None).cast("string"))
    converted = [
        _convert(c, types[c]).alias(c) if c in types else F.col(c) for c in columns
    ]
    failures = F.array_compact(
        F.array(
            *[
                F.when(F.col("_raw_" + c).isNotNull() & F.col(c).isNull(), F.lit(c))
                for c in columns
                if c in types
            ]
        )
    )
    typed = raw.select(
        *BATCH, "_file", "_pos", *[F.col(c).alias("_raw_" + c) for c in columns if c in types], *converted
    ).withColumn("errors", failures)
    rows = typed.select(*BATCH, *columns, "_file", "_pos", "errors")
    rejects = rows.filter(F.size("errors") > 0)
    return Scanned(rows=rows, rejects=rejects)


def order_csv_scan(spark: SparkSession, path: str) -> Scanned:
    return scan_batches(spark, path, schemas.STAGED_LINE_COLUMNS, schemas.STAGED_LINE_TYPES)


def customer_csv_scan(spark: SparkSession, path: str) -> Scanned:
    return scan_batches(spark, path, schemas.STAGED_CUSTOMER_COLUMNS, {})


def resolved_csv_scan(spark: SparkSession, path: str) -> Scanned:
    """Resolved lines; a row without an integer customer_id is a reject."""
    scanned = scan_batches(
        spark, path, schemas.RESOLVED_LINE_COLUMNS, schemas.STAGED_LINE_TYPES
    )
    no_id = F.col("customer_id").isNull()
    rows = scanned.rows.filter(~no_id)
    rejects = scanned.rows.filter(no_id).select(
        *BATCH, "order_id", F.lit("customer_id_not_integer").alias("reason"), "_file", "_pos"
    )
    return Scanned(rows=rows, rejects=rejects)
