"""Find documents whose texts are equal but for their white space.

Counting quotient filters tell which text fingerprints occur more than once.
Only documents with such a fingerprint are compared, byte by byte; all others
are known to be unique.  A text that makes up a large part of the corpus is
counted before any shuffle, both in the filters and in the comparison.

Defined results for odd rows: a null text counts as empty; an empty table gives
an empty table; rows that repeat a ``doc_id`` are judged by their own text, and
those that repeat id and text too are all marked as kept; a row without an id
stays only where no equal text has one.  Other columns are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.joins import join_counted
from vitrine.llm.quotient_filter import count_fingerprints, repeated_fingerprints
from vitrine.llm.store import stored


def normalised(text: Column) -> Column:
    """A text with every run of white space as one blank."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[ \t-\r]+", " ")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Every document with the one that stays in its place.

    Returns doc_id, keep_id (the smallest doc_id with an equal text),
    group_size (rows with that text), kept and text_sha256 (of the normalised
    text in UTF-8).
    """
    text = normalised(F.col("text"))
    texts = docs.select("doc_id", text.alias("text")).withColumn("fingerprint", F.xxhash64("text"))
    marks = texts.select("doc_id", "fingerprint", F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256"))
    marks = stored(marks, "text-fingerprints")
    total = marks.count()
    repeated = repeated_fingerprints(count_fingerprints(marks.select("fingerprint")))
    # Grouping by the text itself compares all of its bytes.
    compared = [
        part.groupBy("fingerprint", "text").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        for part in join_counted(texts, repeated, ["fingerprint"], "copies", total)
    ]
    groups = compared[0].unionByName(compared[1]).where(F.col("group_size") > 1).select(
        "fingerprint", F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256"), "keep_id", "group_size"
    )
    groups = stored(groups, "equal-texts")
    frequent, others = join_counted(marks, groups, ["fingerprint", "text_sha256"], "group_size", total, "left")
    copied = F.col("group_size").isNotNull()
    keep = F.when(copied, F.col("keep_id")).otherwise(F.col("doc_id"))
    return frequent.unionByName(others).select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"),
        "text_sha256",
    )
