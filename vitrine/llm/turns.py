"""Turns of conversations in order, however long one conversation is."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.store import stored
from vitrine.operators.keys import number_rows

ORDER = ["conv_id", "turn", "role", "text"]


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """``conversations`` (conv_id, turn, role, text) with each turn's place.

    Turns are ordered by ``turn``, a null one first, and turns with the same
    number by role and text.  Adds ``turn_id``, a number of its own for every
    row, and ``position``, counted from 1 within the conversation.  Other
    columns are left out.  The sort splits a long conversation among tasks.
    """
    rows = number_rows(conversations.select(*ORDER), ORDER, 0, "turn_id")
    rows = stored(rows, "turns")
    first = stored(rows.groupBy("conv_id").agg(F.min("turn_id").alias("first_id")), "first-turns")
    placed = rows.join(first, "conv_id").withColumn("position", F.col("turn_id") - F.col("first_id") + 1)
    return placed.drop("first_id")


def joined_sha256(rows: DataFrame, keys: Sequence[str], order: str, piece: str, separator: str) -> DataFrame:
    """Per key, the SHA-256 of its ``piece`` texts in ``order``, joined by ``separator``."""
    together = rows.select(*keys, order, piece).repartition(*keys).sortWithinPartitions(*keys, order)
    return run_sha256(together.select(*keys, piece), separator)


def run_sha256(rows: DataFrame, separator: str) -> DataFrame:
    """The SHA-256 of the texts in the last column, joined, for each run of equal keys.

    A key's rows must follow each other within one partition.  Such a digest
    can only be computed from front to back, so one task reads all of them; it
    holds one batch at a time.
    """
    *names, _ = rows.columns
    schema = pa.schema([*[(n, pa.int64()) for n in names], ("sha256", pa.string())])

    def table(done: list[list]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(schema.names, d)) for d in done], schema)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            *keys, texts = [column.to_pylist() for column in batch.columns]
            for *here, text in zip(*keys, texts):
                if here == key:
                    state.update((separator + text).encode())
                    continue
                if key is not None:
                    done.append([*key, state.hexdigest()])
                key, state = here, hashlib.sha256(text.encode())
            yield table(done)
        if key is not None:
            yield table([[*key, state.hexdigest()]])

    whole = rows.select(*[F.col(n).cast("long") for n in names], rows.columns[-1])
    return whole.mapInArrow(digest, ", ".join(f"{n} long" for n in names) + ", sha256 string")
