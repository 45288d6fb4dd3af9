"""Joins that stay even where a few keys have a large part of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FREQUENT_SHARE = 1024  # keys with more than this part of all rows are at most as many


def join_counted(
    rows: DataFrame, counted: DataFrame, on: list[str], count: str, total: int, how: str = "inner"
) -> list[DataFrame]:
    """The join of ``rows`` with ``counted``, as two parts with different keys.

    ``counted`` says how many of the ``total`` rows have each key.  The keys
    of more than one in 1,024 rows can't be over 1,024, so these are broadcast
    and their rows stay where they are.
    """
    frequent = F.broadcast(counted.where(F.col(count) * FREQUENT_SHARE > total))
    others = counted.where(F.col(count) * FREQUENT_SHARE <= total)
    return [rows.join(frequent, on), rows.join(frequent.select(*on), on, "left_anti").join(others, on, how)]


def unused(name: str, *frames: DataFrame) -> str:
    """``name``, made longer until none of the frames has such a column."""
    taken = {c.lower() for frame in frames for c in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name
