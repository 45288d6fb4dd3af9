"""Vector search and near-duplicate vectors against all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.test_documents import components
from vitrine.llm import embedding_dedup, inner_product
from vitrine.llm.embedding_dedup import similar_vectors
from vitrine.llm.inner_product import top_products

SCHEMA = "vec_id long, embedding array<float>, label int, node long"


def vectors(n: int) -> list[list[float]]:
    """Random vectors, some of them near or exact copies of others, of very different lengths."""
    rng = np.random.default_rng(3)
    base = rng.normal(size=(n, 16))
    for i in range(0, n - 2, 5):
        base[i + 1] = base[i] * 3 + rng.normal(size=16) * rng.choice([0.1, 1, 1.5])
        base[i + 2] = base[0] if i % 3 else base[i]
    return (base * rng.lognormal(size=(n, 1)) * 10).astype(np.float32).tolist()


ODD = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] * 16, [None, *[1.0] * 15], [1.0, 2.0]]


@pytest.mark.parametrize("tile", [8192, 60])
def test_similar_vectors_equal_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(embedding_dedup, "TILE", tile)
    rows = vectors(240) + ODD
    found = similar_vectors(spark.createDataFrame([(i, v, 0, 5) for i, v in enumerate(rows)], SCHEMA)).collect()
    unit = np.array(rows[:240], float)
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    label = components(list(range(240)), lambda a, b: near[a, b])
    expected = {i: (int(near[i].sum()) - 1, label[i], label[i] == i) for i in range(240)}
    expected |= {240 + i: (0, 240 + i, True) for i in range(len(ODD))}
    assert {r["vec_id"]: tuple(r)[1:] for r in found} == expected
    assert similar_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("size", [8192, 50])
def test_top_products_equal_a_full_sort(spark, monkeypatch, size):
    monkeypatch.setattr(inner_product, "VECTORS_PER_BLOCK", size)
    monkeypatch.setattr(inner_product, "QUERIES_PER_BLOCK", 9)
    monkeypatch.setattr(inner_product, "STEP", 16)
    v = np.floor(np.array(vectors(240)))
    df = spark.createDataFrame([(i, x) for i, x in enumerate(v.tolist())], "id long, vector array<double>")
    found = top_products(df.where(F.col("id") % 10 == 0), df, 5).collect()
    scores = v @ v.T
    expected = set()
    for q in range(0, 240, 10):
        order = sorted((-scores[q, i], i) for i in range(240) if i != q)[:5]
        expected |= {(q, rank + 1, i, int(-s)) for rank, (s, i) in enumerate(order)}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    assert top_products(df.limit(0), df, 5).count() == 0
