"""Exact top-k search by inner product.

Queries and vectors are cut into blocks of bounded size and every block of
queries meets every block of vectors in one task.  There the vectors are taken
by descending length and both sides are rotated by the singular vectors of the
block, so that a few leading components carry most of each product.  By the
Cauchy-Schwarz inequality the rest of a product is at most the product of the
two remaining lengths; a vector whose partial sum plus that bound stays below
a query's k-th best score is skipped, and a query is done once the product of
full lengths does.  What is left is computed in full.

Defined results for odd rows: a vector that is null, empty or holds null or
non-finite components takes no part, and vectors of another length than the
query's are no candidates.  Scores are exact while they stay below 2^53.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.vectors import matrix

QUERIES_PER_BLOCK = 2048
VECTORS_PER_BLOCK = 8192
STEP = 512


def best_in_block(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    """The ``k`` best (query_id, vec_id, score) of each query in one block."""
    query_id, q = queries["id"].to_numpy(), matrix(queries["vector"])
    vec_id, v = vectors["id"].to_numpy(), matrix(vectors["vector"])
    length = np.linalg.norm(v, axis=1)
    order = np.argsort(-length)
    vec_id, v, length = vec_id[order], v[order], length[order]
    rotation = np.linalg.eigh(v.T @ v)[1][:, ::-1]  # right singular vectors, the largest first
    head = max(1, v.shape[1] // 2)
    rq, rv = q @ rotation, v @ rotation
    q_rest, v_rest = np.linalg.norm(rq[:, head:], axis=1), np.linalg.norm(rv[:, head:], axis=1)
    q_length = np.linalg.norm(q, axis=1)
    slack = 1e-9 * q_length * length[0]  # rounding in the bounds
    kth = np.full(len(q), -np.inf)
    rows, ids, scores = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    for start in range(0, len(v), STEP):
        open_ = np.flatnonzero(q_length * length[start] + slack >= kth)
        if not len(open_):
            break
        part = slice(start, start + STEP)
        bound = rq[open_, :head] @ rv[part, :head].T + q_rest[open_, None] * v_rest[part]
        near = (bound + slack[open_, None] >= kth[open_, None]).any(axis=0)
        exact = q[open_] @ v[part][near].T
        found_ids = vec_id[part][near]
        at, of = np.nonzero((exact >= kth[open_, None]) & (query_id[open_, None] != found_ids))
        rows = np.concatenate([rows, open_[at]])
        ids = np.concatenate([ids, found_ids[of]])
        scores = np.concatenate([scores, exact[at, of]])
        order = np.lexsort((ids, -scores, rows))
        rows, ids, scores = rows[order], ids[order], scores[order]
        rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
        kth[rows[rank == k - 1]] = scores[rank == k - 1]
        rows, ids, scores = rows[rank < k], ids[rank < k], scores[rank < k]
    return pa.table({"query_id": query_id[rows], "vec_id": ids, "score": scores.astype(np.int64)})


def top_products(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score) of each query's ``k`` best vectors.

    Both inputs have ``id`` and ``vector``, an array of whole numbers as
    doubles.  A query is no candidate of its own; ties go to the smaller id.
    """

    def blocks(df: DataFrame, rows: int) -> tuple[DataFrame, int]:
        n = max(1, math.ceil(df.count() / rows))
        return df.select("id", "vector", F.pmod(F.xxhash64("id"), F.lit(n)).cast("int").alias("own")), n

    (queries, n_q), (vectors, n_v) = blocks(queries, QUERIES_PER_BLOCK), blocks(vectors, VECTORS_PER_BLOCK)

    def meet(df: DataFrame, is_query: bool, others: int) -> DataFrame:
        other = F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        return df.select(
            "id", "vector", F.lit(is_query).alias("is_query"), F.size("vector").alias("size"), "own", other.alias("other")
        ).select(
            "id", "vector", "is_query", "size",
            (F.col("own") if is_query else F.col("other")).alias("query_block"),
            (F.col("other") if is_query else F.col("own")).alias("vector_block"),
        )

    def search(table: pa.Table) -> pa.Table:
        is_query = table["is_query"].to_numpy(zero_copy_only=False)
        if is_query.all() or not is_query.any():
            table = table.slice(0, 0)
            none = pa.array([], pa.int64())
            return pa.table({"query_id": none, "vec_id": none, "score": none})
        return best_in_block(table.filter(is_query), table.filter(~is_query), k)

    found = (
        meet(queries, True, n_v)
        .union(meet(vectors, False, n_q))
        .groupBy("size", "query_block", "vector_block")
        .applyInArrow(search, "query_id long, vec_id long, score long")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
