"""Drop lines that many documents share, keeping each in one place.

Menus, licence notes and other boilerplate repeat line by line across a crawl.
Every text is exploded into lines, each line's normalised key is hashed, the
distinct documents per hash are counted, and lines over the threshold are
dropped everywhere but in the document with the smallest id.  Texts are then
put together again by line position.

All of it is DataFrame functions.  Only hashes and positions are shuffled on
the line keys, so a line found in a third of all documents costs one partial
count per task, and its rows are matched where they are.

Defined results for odd rows: a null text counts as empty (one empty line); an
empty table gives an empty table; rows that repeat a ``doc_id`` count as one
document and each is cleaned by its own text; rows with a null ``doc_id`` are
returned unchanged and take no part in the comparison.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.joins import join_counted, unused
from vitrine.llm.store import stored

BLANKS = " \t\n\x0b\f\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def text_lines(text: Column) -> Column:
    """The lines of a text; a null or empty text has one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_key(line: Column) -> Column:
    """A line without blanks at its ends, its letters A-Z in lower case."""
    only_ascii = F.octet_length(line) == F.char_length(line)
    lowered = F.when(only_ascii, F.lower(line)).otherwise(F.translate(line, UPPER, UPPER.lower()))
    return F.btrim(lowered, F.lit(BLANKS))


def dedup_lines(docs: DataFrame, min_length: int = 10, min_documents: int = 2) -> DataFrame:
    """``docs`` with shared lines removed from ``text``.

    A line is shared when its key has at least ``min_length`` characters and
    occurs in at least ``min_documents`` documents.  Adds ``n_lines`` (before
    dropping) and ``n_dropped``, replacing columns of those names.
    """
    docs = docs.drop("n_lines", "n_dropped")
    lines = (
        docs.where(F.col("doc_id").isNotNull())
        .select(
            "doc_id",
            F.xxhash64("text").alias("version"),
            F.posexplode(text_lines(F.col("text"))).alias("pos", "line"),
        )
        .select("doc_id", "version", "pos", line_key(F.col("line")).alias("key"))
        .where(F.char_length("key") >= min_length)
        # Two seeds: 128 bits keep unlike lines apart at any corpus size.
        .select("doc_id", "version", "pos", F.xxhash64("key").alias("a"), F.xxhash64(F.lit(1), "key").alias("b"))
    )
    lines = stored(lines, "line-hashes")
    shared = (
        lines.select("a", "b", "doc_id")
        .distinct()
        .groupBy("a", "b")
        .agg(F.count("*").alias("documents"), F.min("doc_id").alias("keeper"))
        .where(F.col("documents") >= max(min_documents, 2))
        .select("a", "b", "documents", "keeper")
    )
    found = join_counted(lines, stored(shared, "shared-lines"), ["a", "b"], "documents", lines.count())
    source, positions, split_lines = (unused(n, docs) for n in ("dropped_from", "dropped_positions", "split_lines"))
    dropped = (
        found[0].unionByName(found[1])
        .where(F.col("doc_id") != F.col("keeper"))
        .groupBy("doc_id", "version")
        .agg(F.collect_set("pos").alias(positions))
        .select(F.struct("doc_id", "version").alias(source), positions)
    )
    key = F.struct(docs["doc_id"], F.xxhash64(docs["text"]).alias("version"))
    split = docs.join(dropped, key == F.col(source), "left").withColumn(split_lines, text_lines(docs["text"]))
    kept = F.array_except(F.sequence(F.lit(0), F.size(split_lines) - 1), positions)
    text = F.when(
        F.col(positions).isNotNull(),
        F.array_join(F.transform(kept, lambda i: F.get(split_lines, i)), "\n"),
    ).otherwise(docs["text"])
    return split.select(
        *[text.alias("text") if c == "text" else docs[c] for c in docs.columns],
        F.size(split_lines).cast("long").alias("n_lines"),
        F.coalesce(F.when(F.col(positions).isNotNull(), F.size(positions)), F.lit(0)).cast("long").alias("n_dropped"),
    )
