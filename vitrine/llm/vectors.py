"""Reading embedding columns into matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """Whether a vector has components and all of them are finite numbers."""

    def number(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))

    return F.coalesce((F.size(vector) > 0) & F.forall(vector, number), F.lit(False))


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as the rows of a matrix."""
    lists = column.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)
