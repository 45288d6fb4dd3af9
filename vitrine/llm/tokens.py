"""Token ids of texts by their parts, each distinct part being encoded once."""

from __future__ import annotations

import re
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa

# Cuts texts where no token of a byte-level vocabulary can cross.  Blanks as
# the tokenizers' split patterns have them: Unicode white space, without the
# four separators U+001C to U+001F that Python adds to it.
CHUNK = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")


def in_order(part_ids: list[bytes], parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of ``parts``, given as numbers into ``part_ids``, and where each part starts and the last ends."""
    ids, sizes = np.frombuffer(b"".join(part_ids), "<i4"), np.fromiter(map(len, part_ids), np.int64, len(part_ids)) // 4
    starts, lengths = np.cumsum(sizes) - sizes, sizes[parts]
    ends = np.concatenate([[0], np.cumsum(lengths)])
    return ids[np.repeat(starts[parts] - ends[:-1], lengths) + np.arange(ends[-1])], ends


def encode_parts(
    texts: list[list[str]], known: dict[str, bytes], most_known: int, encode: Callable[[list[str]], dict[str, bytes]]
) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts, given as their parts, and where each text starts and the last ends.

    ``known`` keeps the ids of parts, as 32-bit numbers, for later calls.  It
    is emptied when it holds more than ``most_known``.
    """
    coded = pa.array(list(chain.from_iterable(texts)), pa.string()).dictionary_encode()
    distinct = coded.dictionary.to_pylist()
    if len(known) > most_known:
        known.clear()
    found = list(map(known.get, distinct))
    new = encode([part for part, ids in zip(distinct, found) if ids is None])
    known.update(new)
    found = [new[part] if ids is None else ids for part, ids in zip(distinct, found)]
    tokens, ends = in_order(found, coded.indices.to_numpy())
    return tokens, ends[np.cumsum([0, *map(len, texts)])]
