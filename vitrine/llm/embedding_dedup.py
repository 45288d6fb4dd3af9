"""Near-duplicate embeddings by cosine, from quantised tile products.

Equal vectors are taken together first.  The distinct ones are cut into tiles
of bounded size, and each pair of tiles is one task.  A tile's unit vectors
are rounded to 8-bit integers with one scale each, and the length of what
rounding took away bounds the error of every quantised cosine.  Pairs that the
bound puts surely above or below the threshold are settled; only those in
between are computed again in double precision.  Tasks return counts and a
spanning forest instead of pairs, so a dense group costs one row per member.

The number of tile pairs grows with the square of the distinct vectors.

Defined results for odd rows: a vector that is null, empty, zero or holds null
or non-finite components links with nothing and is kept; vectors of different
lengths do not link; repeated rows are copies of one vector.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.components import connected_components, join_sets
from vitrine.llm.store import stored
from vitrine.llm.vectors import is_finite, matrix

TILE = 8192
STEP = 512
PAIRS_AT_ONCE = 200_000


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit values (held as floats for the product), scales and error lengths."""
    scale = np.abs(unit).max(axis=1) / 127
    values = np.rint(unit / scale[:, None])
    return values.astype(np.float32), scale, np.linalg.norm(unit - values * scale[:, None], axis=1)


def tile_links(a: np.ndarray, b: np.ndarray, threshold: float):
    """Yield (rows of ``a``, rows of ``b``) of unit vectors with a cosine of ``threshold`` or more."""
    (qa, sa, ea), (qb, sb, eb) = quantise(a), quantise(b)
    for start in range(0, len(a), STEP):
        part = slice(start, start + STEP)
        estimate = (qa[part] @ qb.T) * sa[part, None].astype(np.float32) * sb.astype(np.float32)
        widest = ea[part].max() + (1 + ea[part].max()) * eb.max() + 1e-5  # 1e-5: single precision
        rows, cols = np.nonzero(estimate >= threshold - widest)
        for i in range(0, len(rows), PAIRS_AT_ONCE):
            r, c = rows[i : i + PAIRS_AT_ONCE], cols[i : i + PAIRS_AT_ONCE]
            about, r = estimate[r, c], r + start
            error = ea[r] + (1 + ea[r]) * eb[c] + 1e-5
            linked = about - error >= threshold
            unsure = np.flatnonzero(~linked & (about + error >= threshold))
            linked[unsure] = np.einsum("ij,ij->i", a[r[unsure]], b[c[unsure]]) >= threshold
            yield r[linked], c[linked]


def compare_tiles(key: tuple[pa.Scalar, ...], table: pa.Table, threshold: float) -> pa.Table:
    """Links counted, and the smallest linked vector found, in one pair of tiles."""
    table = table.sort_by("node")
    node, copies = table["node"].to_numpy(), table["copies"].to_numpy()
    vectors = matrix(table["vector"])
    vectors = vectors / np.abs(vectors).max(axis=1)[:, None]  # no overflow in the lengths
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    tile = table["tile"].to_numpy()
    left, right = np.flatnonzero(tile == key[1].as_py()), np.flatnonzero(tile == key[2].as_py())
    links, labels = np.zeros(len(node), np.int64), np.arange(len(node))
    if len(left) and len(right):
        for a, b in tile_links(unit[left], unit[right], threshold):
            a, b = left[a], right[b]
            if key[1] == key[2]:
                a, b = a[a < b], b[a < b]
            links += np.bincount(a, copies[b], len(node)).astype(np.int64)
            links += np.bincount(b, copies[a], len(node)).astype(np.int64)
            labels = join_sets(labels, a, b)
    found = np.flatnonzero(links)
    return pa.table({"node": node[found], "links": links[found], "other": node[labels[found]]})


def similar_vectors(vectors: DataFrame, threshold: float = 0.9) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every row of ``vectors``.

    ``vectors`` has ``vec_id`` and ``embedding``.  ``n_links`` counts the other
    vectors at a cosine of ``threshold`` or more, ``component_id`` is the
    smallest id that links lead to, and only that vector is kept.
    """
    vector = F.col("embedding").cast("array<double>")
    rows = vectors.select(F.col("vec_id").cast("long"), vector.alias("vector"))
    links = is_finite(F.col("vector")) & F.exists("vector", lambda x: x != 0) & F.col("vec_id").isNotNull()
    rows = rows.withColumn("vector", F.when(links, F.col("vector")))
    distinct = stored(
        rows.where(F.col("vector").isNotNull())
        .groupBy("vector")
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")),
        "distinct-vectors",
    )
    tiles = max(1, math.ceil(distinct.count() / TILE))

    def compare(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        return compare_tiles(key, table, threshold)

    own, other = F.col("tile"), F.col("other_tile")
    found = stored(
        distinct.withColumn("tile", F.pmod(F.xxhash64("node"), F.lit(tiles)).cast("int"))
        .withColumn("other_tile", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))))
        .withColumns({"size": F.size("vector"), "low": F.least(own, other), "high": F.greatest(own, other)})
        .groupBy("size", "low", "high")
        .applyInArrow(compare, "node long, links long, other long"),
        "vector-links",
    )
    labels = (
        distinct.join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .join(connected_components(found.select("node", "other")), "node", "left")
        .select(
            "vector",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "node").alias("component_id"),
        )
    )
    component = F.coalesce("component_id", "vec_id")
    return rows.join(labels, "vector", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )
