"""Dense, reproducible surrogate keys without a single-task global sort.

``row_number()`` over an unpartitioned window runs on one task, and
``monotonically_increasing_id`` depends on the partitioning.  Instead the rows
are range-partitioned and sorted by the arrival key (a distributed sort that
also splits any hot key, since the key is unique per row), written to the
shared folder so a lost executor cannot re-partition them differently, and
numbered as ``start + rows in earlier partitions + position in partition``.
Only one count per partition reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.session import pinned


def number_rows(
    df: DataFrame,
    order_by: Sequence[str | Column],
    start_after: int,
    id_col: str = "id",
) -> DataFrame:
    """Add ``id_col`` = start_after + 1, + 2, ... in ``order_by`` order.

    ``order_by`` must be a total order of the rows for the ids to be the same
    on every run; then they are also independent of the partition count.
    """
    spark = df.sparkSession
    pid = F.spark_partition_id()
    tagged = df.orderBy(*order_by).select(
        "*",
        pid.alias("_rownum_pid"),
        (F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)).alias("_rownum_pos"),
    )
    tagged = pinned(tagged, "numbered")
    counts = sorted(
        (r["_rownum_pid"], r["count"]) for r in tagged.groupBy("_rownum_pid").count().collect()
    )
    offsets, running = [], int(start_after)
    for p, n in counts:
        offsets.append((p, running))
        running += n
    if not offsets:
        return df.withColumn(id_col, F.lit(None).cast("long")).limit(0)
    offset_df = spark.createDataFrame(offsets, "_rownum_pid int, _rownum_offset long")
    # One row per partition: a size-bounded broadcast.
    return (
        tagged.join(F.broadcast(offset_df), "_rownum_pid")
        .withColumn(id_col, F.col("_rownum_offset") + F.col("_rownum_pos") + F.lit(1))
        .drop("_rownum_pid", "_rownum_pos", "_rownum_offset")
    )


def max_value(df: DataFrame, column: str, default: int = 0) -> int:
    """Largest value of a numeric column (``default`` for an empty table)."""
    value = df.agg(F.max(column)).first()[0]
    return default if value is None else int(value)
