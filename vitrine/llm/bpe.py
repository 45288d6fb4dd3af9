"""Byte-level BPE encoding and decoding.

Texts are cut into words by the vocabulary's split pattern.  Words repeat, so a
task encodes each word it meets once and looks it up from then on.  New words
are encoded together: each starts as its single bytes, and in every round the
neighbouring pieces with the lowest rank are merged, the first ones if several
have it, until no neighbours of a word have one.  Decoding concatenates the
bytes of each id.

That work grows with the square of a word's length.  Words of more than
``LONG_WORD`` bytes, such as unbroken runs of symbols, are encoded by the
tiktoken library instead.

Defined results for odd rows: a null text counts as empty and has no tokens;
repeated rows and null ids are encoded like any others.
"""

from __future__ import annotations

import base64
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.tokens import encode_parts

# The vocabulary's split pattern.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_WORD = 64
CACHED_WORDS = 400_000
CHARS_AT_ONCE = 2_000_000
NO_RANK = np.iinfo(np.int32).max


def read_ranks(path: str) -> dict[bytes, int]:
    """Rank of each piece, from a file of base64 pieces and their ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


class Merges:
    """The rank of every two neighbouring pieces whose bytes together are a piece."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        found = sorted(
            (ranks[piece[:cut]] << 32 | ranks[piece[cut:]], rank)
            for piece, rank in ranks.items()
            for cut in range(1, len(piece))
            if piece[:cut] in ranks and piece[cut:] in ranks
        )
        self.pairs, merged = np.array(found, np.int64).reshape(-1, 2).T.copy()
        self.merged = merged.astype(np.int32)
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pairs, self.merged[at], NO_RANK)

    def encode(self, words: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """Each of ``words``, which all have the same length, with its ids as 32-bit numbers."""
        left = np.arange(len(words))
        pieces = self.single[np.frombuffer(b"".join(words), np.uint8).reshape(len(words), -1)]
        ranks = self.ranks_of(pieces[:, :-1], pieces[:, 1:])
        while len(left):
            # Every word left has had one merge a round, so all have as many pieces.
            done = (ranks == NO_RANK).all(axis=1)
            ids = pieces[done].astype("<i4").tobytes()
            size = 4 * pieces.shape[1]
            yield from ((words[w], ids[i * size : (i + 1) * size]) for i, w in enumerate(left[done].tolist()))
            left, pieces, ranks = left[~done], pieces[~done], ranks[~done]
            if len(left):
                pieces, ranks = self.merge_lowest(pieces, ranks)

    def merge_lowest(self, pieces: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of each word, and the ranks of neighbours, after its lowest merge."""
        row, at = np.arange(len(pieces)), ranks.argmin(axis=1)
        pieces[row, at] = ranks[row, at]
        kept = np.arange(pieces.shape[1] - 1)
        pieces = np.take_along_axis(pieces, kept + (kept > at[:, None]), 1)
        ranks = np.take_along_axis(ranks, kept[:-1] + (kept[:-1] >= at[:, None]), 1)
        for first in (at - 1, at):
            has = np.flatnonzero((first >= 0) & (first < ranks.shape[1]))
            i = first[has]
            ranks[has, i] = self.ranks_of(pieces[has, i], pieces[has, i + 1])
        return pieces, ranks


def encode_words(words: Iterable[str], ranks: dict[bytes, int], merges: Merges, long_word) -> dict[str, bytes]:
    """Ids of each word as 32-bit numbers; ``long_word`` encodes those over ``LONG_WORD`` bytes."""
    found, by_length = {}, defaultdict(list)
    for word in words:
        raw = word.encode()
        if raw in ranks:
            found[word] = ranks[raw].to_bytes(4, "little")
        elif len(raw) > LONG_WORD:
            found[word] = np.array(long_word(word), "<i4").tobytes()
        else:
            by_length[len(raw)].append(raw)
    for same_length in by_length.values():
        found.update((raw.decode(), ids) for raw, ids in merges.encode(same_length))
    return found


def text_groups(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, list[str]]]:
    """(ids, texts) of neighbouring rows with ``CHARS_AT_ONCE`` characters, or of one longer text."""
    first, size, texts = 0, 0, []
    for text in batch.column(1):
        texts.append(text.as_py() or "")
        size += len(texts[-1])
        if size >= CHARS_AT_ONCE:
            yield batch.column(0).slice(first, len(texts)), texts
            first, size, texts = first + len(texts), 0, []
    if texts:
        yield batch.column(0).slice(first), texts


def encode_texts(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """(doc_id, token_ids) of every row of ``docs``."""
    merges = Merges(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        split = regex.compile(SPLIT)
        own = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        known: dict[str, bytes] = {}

        def encode(words: list[str]) -> dict[str, bytes]:
            return encode_words(words, ranks, merges, own.encode_ordinary)

        for doc_ids, texts in chain.from_iterable(map(text_groups, batches)):
            tokens, ends = encode_parts([split.findall(t) for t in texts], known, CACHED_WORDS, encode)
            yield pa.RecordBatch.from_arrays(
                [doc_ids, pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(tokens))], ["doc_id", "token_ids"]
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, token_ids array<int>"
    )


def decode_ids(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` with the bytes of its ``token_ids`` as ``decoded``."""
    by_id: list[bytes | None] = [None] * (max(ranks.values()) + 1)
    for piece, rank in ranks.items():
        by_id[rank] = piece
    pieces = pa.array(by_id, pa.binary())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                found = pieces.take(part.column(1).flatten())
                if found.null_count:
                    raise ValueError("a token id has no piece")
                # The pieces lie one after the other, so only the texts' ends are looked up.
                _, starts, data = found.buffers()
                ends = np.cumsum([0, *part.column(1).value_lengths().to_pylist()])
                at = np.frombuffer(starts, np.int32)[ends] if len(found) else ends.astype(np.int32)
                decoded = pa.Array.from_buffers(pa.binary(), part.num_rows, [None, pa.py_buffer(at), data or pa.py_buffer(b"")])
                yield pa.RecordBatch.from_arrays([*part.columns, decoded], [*part.schema.names, "decoded"])

    return encoded.select("doc_id", "token_ids").mapInArrow(run, "doc_id long, token_ids array<int>, decoded binary")
