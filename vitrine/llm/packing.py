"""Pack tokenised documents into sequences of a fixed length.

Each task tokenises its documents, cuts those longer than a sequence, and puts
the pieces into the fullest open sequence that still has room (best fit).  Its
sequences are final but for the emptiest few, which meet those of 63 other
tasks as items of another best-fit round, and so on up a tree.

Best fit leaves at most one sequence per task that is half full or less, so no
more than that can move in the later rounds, and 64 candidates per task are
enough to take them in.  All later work is bounded by the number of tasks.

Defined results for odd rows: a null text counts as empty and still has its
end token; repeated rows are packed once each; a null ``doc_id`` stays null.
"""

from __future__ import annotations

import functools
import os
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.store import stored
from vitrine.llm.tokens import CHUNK

DOCS_AT_ONCE = 512
CACHED_CHUNKS = 1_200_000
FAN_IN = 64
TASK_BITS = 40  # a sequence's number is its task's, then its own within the task
PIECE = "doc_id long, piece int, start long, token_ids array<int>, length int, ids_crc32 long, bin long, offset int"


class BestFit:
    """Puts items into the fullest bin that has room for them."""

    def __init__(self, capacity: int, first: int = 0) -> None:
        self.capacity, self.next = capacity, first
        self.by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.rooms = 0  # bit r is set if a bin with room r is open

    def place(self, length: int) -> tuple[int, int]:
        """The bin that takes an item, and the item's offset there."""
        fitting = self.rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = self.by_room[room].pop()
            if not self.by_room[room]:
                self.rooms ^= 1 << room
        else:
            room, chosen, self.next = self.capacity, self.next, self.next + 1
        if room > length:
            self.by_room[room - length].append(chosen)
            self.rooms |= 1 << (room - length)
        return chosen, self.capacity - room


@functools.cache
def worker_tokenizer(path: str):
    """A worker's tokenizer and the chunks it has encoded, kept from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path), {}


def tokenise(texts: list[str], tokenizer, cache: dict[str, bytes]) -> list[np.ndarray]:
    """Token ids of each text, encoding each distinct chunk of text once."""
    chunks = [CHUNK.findall(t) for t in texts]
    new = list(set(chain.from_iterable(chunks)).difference(cache))
    if len(cache) + len(new) > CACHED_CHUNKS:
        cache.clear()
        new = list(set(chain.from_iterable(chunks)))
    encoded = tokenizer.encode_batch_fast(new, add_special_tokens=False)
    cache.update((c, np.array(e.ids, "<i4").tobytes()) for c, e in zip(new, encoded))
    return [np.frombuffer(b"".join(map(cache.__getitem__, c)), "<i4") for c in chunks]


def pack_locally(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int) -> DataFrame:
    """Pieces of all documents, best-fitted within each task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, cache = worker_tokenizer(tokenizer_path)
        fit = BestFit(capacity, TaskContext.get().partitionId() << TASK_BITS)
        for batch in batches:
            for first in range(0, batch.num_rows, DOCS_AT_ONCE):
                part = batch.slice(first, DOCS_AT_ONCE)
                found = tokenise([t or "" for t in part.column(1).to_pylist()], tokenizer, cache)
                ids = [np.append(x, np.int32(end_id)) for x in found]
                pieces = []
                for row, x in enumerate(ids):
                    cuts = [0, *range(len(x) % capacity or capacity, len(x) + 1, capacity)]
                    pieces += [(row, n, a, b - a) for n, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                row, number, start, length = np.array(pieces).T
                bins = np.empty((len(pieces), 2), np.int64)
                for i in np.argsort(-length, kind="stable"):
                    bins[i] = fit.place(int(length[i]))
                ends = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
                tokens = np.concatenate(ids)
                raw = memoryview(tokens.astype("<u4", copy=False)).cast("B")
                sums = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(ends.tolist(), ends[1:].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0).take(pa.array(row)),
                        pa.array(number.astype(np.int32)),
                        pa.array(start),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(tokens)),
                        pa.array(length.astype(np.int32)),
                        pa.array(sums, pa.int64()),
                        pa.array(bins[:, 0]),
                        pa.array(bins[:, 1].astype(np.int32)),
                    ],
                    ["doc_id", "piece", "start", "token_ids", "length", "ids_crc32", "bin", "offset"],
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, PIECE)


def merge_bins(pieces: DataFrame, capacity: int) -> list[tuple[int, int, int]]:
    """(bin, new bin, shift of its offsets) of the bins that move.

    At most one bin per task moves, so the list is bounded by the tasks.
    """
    emptiest = Window.partitionBy("group").orderBy("used", "bin")
    open_ = (
        pieces.groupBy("bin")
        .agg(F.sum("length").cast("int").alias("used"))
        .where(F.col("used") < capacity)
        .withColumn("group", F.shiftright("bin", TASK_BITS))
        .withColumn("rank", F.row_number().over(emptiest))
        .where(F.col("rank") <= FAN_IN)
        .select("group", "bin", "used")
    )

    def refit(table: pa.Table) -> pa.Table:
        rows = sorted(zip(table["used"].to_pylist(), table["bin"].to_pylist()), reverse=True)
        fit, kept, used, moves = BestFit(capacity), [], [], []
        for size, bin_ in rows:
            at, offset = fit.place(size)
            if offset:
                moves.append((bin_, kept[at], offset))
                used[at] += size
            else:
                kept.append(bin_)
                used.append(size)
        left = sorted(zip(used, kept))[:FAN_IN]
        out = [(table["group"][0].as_py(), b, u, None, None) for u, b in left]
        out += [(None, b, None, to, shift) for b, to, shift in moves]
        return pa.Table.from_pylist([dict(zip(schema.names, x)) for x in out], schema)

    schema = pa.schema(
        [("group", pa.int64()), ("bin", pa.int64()), ("used", pa.int32()), ("to", pa.int64()), ("shift", pa.int32())]
    )
    moved: dict[int, tuple[int, int]] = {}
    groups = 2
    while groups > 1:
        open_ = open_.withColumn("group", F.floor(F.col("group") / FAN_IN))
        packed = stored(
            open_.groupBy("group").applyInArrow(refit, "group long, bin long, used int, to long, shift int"), "open-bins"
        )
        for r in packed.where(F.col("to").isNotNull()).collect():
            moved[r["bin"]] = (r["to"], r["shift"])
        open_ = packed.where(F.col("to").isNull()).select("group", "bin", "used")
        groups = open_.select("group").distinct().count()

    def settle(bin_: int, shift: int = 0) -> tuple[int, int]:
        while bin_ in moved:
            bin_, more = moved[bin_]
            shift += more
        return bin_, shift

    return [(b, *settle(b)) for b in moved]


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """One row per piece of a document, with its tokens and its place.

    A document is its token ids and ``end_id``.  Only those longer than
    ``capacity`` are cut, the first piece being the shorter one.  Columns:
    doc_id, piece, start, token_ids, length, ids_crc32 (of the ids as
    little-endian 32-bit numbers), sequence_id, offset.
    """
    pieces = stored(pack_locally(docs, tokenizer_path, capacity, end_id), "pieces")
    moved = merge_bins(pieces, capacity)
    moves = docs.sparkSession.createDataFrame(moved, "bin long, to long, shift int")
    return pieces.join(F.broadcast(moves), "bin", "left").select(
        "doc_id", "piece", "start", "token_ids", "length", "ids_crc32",
        F.coalesce("to", "bin").alias("sequence_id"),
        (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"),
    )
