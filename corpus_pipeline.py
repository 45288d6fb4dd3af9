"""Clean a corpus and pack it for training, stage by stage.

Each stage works on all documents the one before it kept.  Its result is
written as Parquet and read back, so a lost executor or a stopped run costs
one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import queries
from vitrine.llm.joins import unused
from vitrine.llm.line_dedup import dedup_lines
from vitrine.llm.personal_data import redact
from vitrine.llm.quality import select_documents
from vitrine.llm.simhash import simhash_groups
from vitrine.llm.store import stored


def with_length(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of ``docs``, with ``n_chars`` counted again where it is one of them."""
    return docs.select(*[F.char_length("text").cast("long").alias(c) if c == "n_chars" else c for c in columns])


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents graded toxic or poor."""
    return select_documents(docs, queries.read(spark, sf_dir, "labels")).select(*docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines found in other documents with a smaller id."""
    return with_length(dedup_lines(docs), docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    Rows that share a ``doc_id`` are told apart by their text.
    """
    version = F.xxhash64("doc_id", "text")
    known = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text", version.alias("version"))
    groups = simhash_groups(known.select(F.col("version").alias("doc_id"), "text"), shingle=4, max_distance=4)
    members = known.select("doc_id", "version").distinct().join(
        groups.select(F.col("doc_id").alias("version"), "component_id").distinct(), "version"
    )
    members = stored(members, "near-copies")
    first = stored(members.groupBy("component_id").agg(F.min("doc_id").alias("first")), "first-copies")
    copied = unused("copied_version", docs)
    copies = members.join(first, "component_id").where(F.col("doc_id") != F.col("first")).select(F.col("version").alias(copied))
    return docs.join(copies, version == F.col(copied), "left_anti")


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return with_length(redact(docs), docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return queries.pack(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_shared_lines),
    ("near-duplicate documents", drop_near_copies),
    ("personal data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; returns the packed pieces."""
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
