"""Counting quotient filters: compact counts of fingerprints that merge without loss.

A fingerprint is cut into a quotient (its upper bits) and a remainder.  The
filter keeps one bit per quotient that says whether it occurs, the remainders
sorted within their quotient's run, one bit per remainder that ends a run, and
counts for those fingerprints that occur more than once.  All bits of the
fingerprints can be read back, so filters of any size merge exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.store import stored

FILTER = "slice int, entries long, occupied binary, run_ends binary, remainders binary, repeated binary, counts binary"
FINGERPRINTS_AT_ONCE = 1 << 20
SLICE_SIZE_BITS = 18


class QuotientFilter(NamedTuple):
    entries: int
    occupied: bytes
    run_ends: bytes
    remainders: bytes
    repeated: bytes
    counts: bytes


def _bits(flags: np.ndarray) -> bytes:
    return np.packbits(flags).tobytes()


def _flags(bits: bytes, size: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(bits, np.uint8), count=size).astype(bool)


def _quotient_bits(entries: int, bits: int) -> int:
    """About one fingerprint per quotient."""
    return min(entries.bit_length(), bits)


def build(values: np.ndarray, counts: np.ndarray, bits: int) -> QuotientFilter:
    """A filter of sorted distinct unsigned ``values`` of ``bits`` bits each."""
    remainder_bits = bits - _quotient_bits(len(values), bits)
    quotients = values >> np.uint64(remainder_bits)
    occupied = np.zeros(1 << (bits - remainder_bits), bool)
    occupied[quotients.astype(np.int64)] = True
    remainders = (values & np.uint64((1 << remainder_bits) - 1)).astype("<u8")
    width = -(-remainder_bits // 8)
    return QuotientFilter(
        len(values),
        _bits(occupied),
        _bits(np.append(quotients[1:] != quotients[:-1], True)),
        remainders.view(np.uint8).reshape(-1, 8)[:, :width].tobytes(),
        _bits(counts > 1),
        counts[counts > 1].astype("<i8").tobytes(),
    )


def contents(one: QuotientFilter, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct fingerprints of a filter, sorted, and their counts."""
    quotient_bits = _quotient_bits(one.entries, bits)
    ends = _flags(one.run_ends, one.entries)
    quotients = np.flatnonzero(_flags(one.occupied, 1 << quotient_bits)).astype(np.uint64)
    width = -(-(bits - quotient_bits) // 8)
    remainders = np.zeros((one.entries, 8), np.uint8)
    remainders[:, :width] = np.frombuffer(one.remainders, np.uint8).reshape(one.entries, width)
    values = remainders.view("<u8").ravel() | quotients[np.cumsum(ends) - ends] << np.uint64(bits - quotient_bits)
    counts = np.ones(one.entries, np.int64)
    counts[_flags(one.repeated, one.entries)] = np.frombuffer(one.counts, "<i8")
    return values, counts


def merge(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values of all parts, the counts of equal ones added."""
    values, counts = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(values, kind="stable")  # merges the runs that are sorted already
    values, counts = values[order], counts[order]
    first = np.flatnonzero(np.append(True, values[1:] != values[:-1]))
    return values[first], np.add.reduceat(counts, first)


def count_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Counting quotient filters of a column of 64-bit fingerprints, by slice.

    A slice holds the fingerprints that share their upper bits.  Every task
    counts its own rows, so a fingerprint found in a third of all rows reaches
    the merge as one entry per task.
    """
    rows = fingerprints.count()
    slice_bits = max(3, (rows >> SLICE_SIZE_BITS).bit_length())
    rest = 64 - slice_bits

    def count_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            waiting.append(batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64))
            size += batch.num_rows
            if size >= FINGERPRINTS_AT_ONCE:
                yield from filters(*np.unique(np.concatenate(waiting), return_counts=True))
                waiting, size = [], 0
        if size:
            yield from filters(*np.unique(np.concatenate(waiting), return_counts=True))

    def filters(values: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        slices = (values >> np.uint64(rest)).astype(np.int64)
        cuts = np.flatnonzero(np.append(True, slices[1:] != slices[:-1])).tolist()
        own = values & np.uint64((1 << rest) - 1)
        found = [(int(slices[a]), *build(own[a:b], counts[a:b], rest)) for a, b in zip(cuts, [*cuts[1:], len(own)])]
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, f)) for f in found], schema)

    def merge_slice(table: pa.Table) -> pa.Table:
        parts = [QuotientFilter(*list(r.values())[1:]) for r in table.to_pylist()]
        merged = build(*merge([contents(p, rest) for p in parts]), rest)
        return pa.Table.from_pylist([dict(zip(schema.names, (table["slice"][0].as_py(), *merged)))], schema)

    binary = ["occupied", "run_ends", "remainders", "repeated", "counts"]
    schema = pa.schema([("slice", pa.int32()), ("entries", pa.int64()), *[(n, pa.binary()) for n in binary]])
    local = fingerprints.mapInArrow(count_locally, FILTER)
    return local.groupBy("slice").applyInArrow(merge_slice, FILTER).withColumn("slice_bits", F.lit(slice_bits))


def repeated_fingerprints(filters: DataFrame) -> DataFrame:
    """(fingerprint, copies) of the fingerprints counted more than once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                at, slice_bits = row.pop("slice"), row.pop("slice_bits")
                values, counts = contents(QuotientFilter(**row), 64 - slice_bits)
                again = counts > 1
                values = values[again] | np.uint64(at << (64 - slice_bits))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values.view(np.int64)), pa.array(counts[again])], ["fingerprint", "copies"]
                )

    return stored(filters.mapInArrow(run, "fingerprint long, copies long"), "repeated-fingerprints")
