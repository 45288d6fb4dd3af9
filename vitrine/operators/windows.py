"""Date windows of the order feed: 7-day backfill windows and the daily one."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def backfill_windows(spark: SparkSession, first: str, last: str, days: int = 7) -> DataFrame:
    """Consecutive inclusive windows from ``first`` to ``last``, the last clipped.

    None when ``first > last`` (``sequence`` would fail on that).
    """
    f, l = dt.date.fromisoformat(first), dt.date.fromisoformat(last)
    if f > l:
        return spark.createDataFrame([], "batch_start date, batch_end date")
    starts = spark.range(1).select(
        F.explode(
            F.sequence(F.lit(f), F.lit(l), F.expr(f"interval {days} days"))
        ).alias("batch_start")
    )
    return starts.select(
        "batch_start", F.least(F.date_add("batch_start", days - 1), F.lit(l)).alias("batch_end")
    )


def window_of(day: Column, first: str, days: int = 7) -> Column:
    """Start of the backfill window holding ``day`` (arithmetic, no range join)."""
    start = F.lit(dt.date.fromisoformat(first))
    offset = F.date_diff(day, start)
    return F.date_sub(day, F.pmod(offset, F.lit(days)))


def previous_day_window(spark: SparkSession, run_date: str) -> DataFrame:
    """The one-day window before ``run_date`` (never the clock)."""
    day = dt.date.fromisoformat(run_date) - dt.timedelta(days=1)
    return spark.createDataFrame([(day, day)], "batch_start date, batch_end date")
