"""Near-duplicate documents by SimHash, linked by meeting in the middle.

A document's 64-bit fingerprint is the bitwise majority of its shingles'
hashes.  Two fingerprints within ``max_distance`` bits have a common variant
that differs from each in at most half as many bits.  Every fingerprint
therefore emits all variants within half the distance, and fingerprints that
share a variant are linked.

Variants are shuffled by eight or more parity bits.  A fingerprint's variants
reach few of these buckets, so only the fingerprint travels to each and its
variants are made there: 37 rows instead of 2,081 for 4 bits and 256 buckets.
The parity bits spread the variants of one dense group of near copies over
all buckets.  Members of a variant are all within ``max_distance`` of each
other, so a chain through its smallest member keeps every link without
listing the pairs.

Defined results for odd rows: a null, empty or blank text has fingerprint 0
and is linked like any other; each repeated row gets its own result; rows with
a null ``doc_id`` have no component.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.components import connected_components, join_sets
from vitrine.llm.store import stored

SEED = 42
VARIANTS_PER_BUCKET = 4_000_000


def fingerprint(text: bytes | None, shingle: int) -> int:
    """Majority bits of the hashes of all ``shingle``-word sequences."""
    words = (text or b"").lower().split()  # bytes: only A-Z and ASCII blanks count
    if not words:
        return 0
    joined, ends = b" ".join(words), list(itertools.accumulate(len(w) + 1 for w in words))
    starts = [0, *ends]
    ones, total = np.zeros(64, np.int64), max(1, len(words) - shingle + 1)
    for first in range(0, total, 65_536):  # bounded memory for the longest texts
        part = zip(starts[first : min(first + 65_536, total)], ends[min(shingle, len(words)) - 1 + first :])
        hashes = np.array([xxhash.xxh64_intdigest(joined[a : b - 1], SEED) for a, b in part], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """(doc_id, fingerprint as a signed long) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py(), shingle) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, pa.int64())], ["doc_id", "fingerprint"]
            )

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id long, fingerprint long")


def flips(bits: int, most: int) -> list[int]:
    """All numbers of ``bits`` bits with at most ``most`` of them set."""
    return [sum(1 << i for i in c) for n in range(most + 1) for c in itertools.combinations(range(bits), n)]


def parities(values: np.ndarray, masks: list[int]) -> np.ndarray:
    """Bit j is the parity of each value's bits under ``masks[j]``."""
    out = np.zeros(len(values), np.int64)
    for j, mask in enumerate(masks):
        out |= (np.bitwise_count(values & np.uint64(mask)) & 1).astype(np.int64) << j
    return out


def near_links(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links (node, other) that join all ``prints`` within ``max_distance``.

    ``prints`` has one row per distinct ``fingerprint`` with its ``node``.
    """
    if max_distance % 2:
        raise ValueError("max_distance must be even")
    half = max_distance // 2
    masks = np.array(flips(64, half), np.uint64)
    # Enough buckets that one's variants fit in a task at any corpus size.
    bits = max(8, math.ceil(math.log2(max(1, prints.count() * len(masks) / VARIANTS_PER_BUCKET))))
    groups = [sum(1 << i for i in range(j, 64, bits)) for j in range(bits)]
    of_mask = parities(masks, groups)
    by_parity = {int(p): masks[of_mask == p] for p in np.unique(of_mask)}

    def link(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        table = table.sort_by("node")
        node = table["node"].to_numpy()
        values = table["fingerprint"].to_numpy().view(np.uint64)
        needed = parities(values, groups) ^ key[0].as_py()
        variants, owners = [], []
        for parity, near in by_parity.items():
            rows = np.flatnonzero(needed == parity)
            variants.append((values[rows, None] ^ near).ravel())
            owners.append(np.repeat(rows, len(near)))
        variants, owners = np.concatenate(variants), np.concatenate(owners)
        order = np.argsort(variants)
        variants, owners = variants[order], owners[order]
        same = np.flatnonzero(variants[1:] == variants[:-1])
        a, b = owners[same], owners[same + 1]
        near = np.bitwise_count(values[a] ^ values[b]) <= max_distance
        labels = join_sets(np.arange(len(node)), a[near], b[near])
        linked = np.flatnonzero(labels != np.arange(len(node)))
        return pa.table({"node": node[linked], "other": node[labels[linked]]})

    parity = sum(
        (F.bit_count(F.col("fingerprint").bitwiseAND(F.lit(g - (1 << 64) if g >> 63 else g))) % 2) * (1 << j)
        for j, g in enumerate(groups)
    )
    reached = F.transform(F.array(*[F.lit(int(p)) for p in by_parity]), lambda p: p.bitwiseXOR(parity.cast("int")))
    return (
        prints.select("node", "fingerprint", F.explode(reached).alias("bucket"))
        .groupBy("bucket")
        .applyInArrow(link, "node long, other long")
    )


def simhash_groups(docs: DataFrame, shingle: int = 4, max_distance: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links
    of at most ``max_distance`` (an even number) differing bits.
    """
    found = stored(fingerprints(docs, shingle), "fingerprints")
    prints = stored(
        found.where(F.col("doc_id").isNotNull()).groupBy("fingerprint").agg(F.min("doc_id").alias("node")),
        "distinct-fingerprints",
    )
    labels = prints.join(connected_components(near_links(prints, max_distance)), "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return found.join(labels, "fingerprint", "left").select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"),
    )
