"""Exact duplicates and the filters that find them, on rows made up here."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np

from tests.llm.rows import ODD_TEXTS, documents, prose
from vitrine.llm import quotient_filter
from vitrine.llm.exact_dedup import exact_duplicates
from vitrine.llm.quotient_filter import build, contents, count_fingerprints, merge, repeated_fingerprints


def test_filters_give_back_what_they_took_in():
    rng = np.random.default_rng(1)
    for size, bits in [(1, 61), (2, 3), (500, 12), (5_000, 40), (70_000, 61)]:
        values, counts = np.unique(rng.integers(0, 1 << bits, size, dtype=np.uint64), return_counts=True)
        counts[::3] += 1 << 40
        for given, found in zip((values, counts), contents(build(values, counts, bits), bits)):
            assert np.array_equal(given, found)


def test_merged_filters_equal_one_filter():
    rng = np.random.default_rng(2)
    parts = [rng.integers(0, 900, n, dtype=np.uint64) for n in (10, 700, 3_000)]
    filters = [build(*np.unique(p, return_counts=True), 10) for p in parts]
    merged = build(*merge([contents(f, 10) for f in filters]), 10)
    assert merged == build(*np.unique(np.concatenate(parts), return_counts=True), 10)


def test_repeated_fingerprints_are_counted_over_partitions(spark, monkeypatch):
    monkeypatch.setattr(quotient_filter, "SLICE_SIZE_BITS", 8)
    rng = random.Random(4)
    numbers = [rng.choice([-5, 0, 7, rng.getrandbits(63) - (1 << 62)]) for _ in range(3_000)]
    counts = {n: numbers.count(n) for n in (-5, 0, 7)}
    rows = spark.createDataFrame([(n,) for n in numbers], "fingerprint long").repartition(5)
    assert dict(map(tuple, repeated_fingerprints(count_fingerprints(rows)).collect())) == counts


def expected(pairs):
    texts = [(i, re.sub("[ \t-\r]+", " ", t or "")) for i, t in pairs]
    groups = {}
    for i, t in texts:
        groups.setdefault(t, []).append(i)
    return sorted((i, min(groups[t]), len(groups[t]), i == min(groups[t]), hashlib.sha256(t.encode()).hexdigest()) for i, t in texts)


def test_equal_texts_share_their_first_document(spark):
    texts = [*ODD_TEXTS, *[prose(i % 40, 60) for i in range(120)], *["hot \n text"] * 300, *["hot\ttext"] * 300]
    ids = random.Random(6).sample(range(10_000), len(texts))
    found = exact_duplicates(documents(spark, texts, ids).repartition(7))
    assert sorted(map(tuple, found.collect())) == expected(zip(ids, texts))


def test_repeated_and_missing_ids(spark):
    found = exact_duplicates(documents(spark, ["a", "a", "b", "a", "c", "c"], [1, 1, 1, None, None, None]))
    rows = sorted((tuple(r)[:4] for r in found.collect()), key=str)
    assert rows == sorted(
        [(1, 1, 3, True), (1, 1, 3, True), (1, 1, 1, True), (None, 1, 3, False), (None, None, 2, True), (None, None, 2, True)], key=str
    )


def test_no_documents(spark):
    assert exact_duplicates(documents(spark, [])).count() == 0
