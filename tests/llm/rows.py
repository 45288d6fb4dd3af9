"""Small tables of made-up texts for the tests."""

from __future__ import annotations

import random

# Names that the operators give to columns of their own.
CLASHING = ["dropped_positions", "Split_Lines", "dropped_from", "found_spans", "found_in", "graded_text", "copied_version"]
SCHEMA = "doc_id long, text string, pos int, key string, value string, n_chars long, " + ", ".join(f"{c} int" for c in CLASHING)


def documents(spark, texts, ids=None):
    """A documents table that also has columns named like the operators' own."""
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, 7, "k", "v", len(t or ""), *range(len(CLASHING))) for i, t in zip(ids, texts)], SCHEMA)


def prose(seed: int, words: int, vocabulary: int = 300) -> str:
    """Random words with line ends, marks and letters beyond ASCII."""
    rng = random.Random(seed)
    known = ["".join(random.Random(i).choices("abcdeéhilnorstüß", k=2 + i % 7)) for i in range(vocabulary)]
    return "".join(rng.choice(known) + rng.choice([" ", " ", " ", "  ", ", ", ".\n"]) for _ in range(words))


ODD_TEXTS = [None, "", " \t\n", "\n\n", "A", "word " * 20_000, "x" * 30_000, "ÀÉ   ß\x1c!\x1d  q", "same", "same"]
