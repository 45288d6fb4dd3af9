"""The operators applied to a folder of tables, one function per job.

``documents`` (doc_id, text, ...), ``labels`` (doc_id, quality, toxic),
``embeddings`` (vec_id, embedding), ``pages`` (page_id, url, html) and
``conversations`` (conv_id, turn, role, text) are read whole.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import bpe, personal_data
from vitrine.llm.embedding_dedup import similar_vectors
from vitrine.llm.exact_dedup import exact_duplicates
from vitrine.llm.inner_product import top_products
from vitrine.llm.language_model import score_texts
from vitrine.llm.line_dedup import dedup_lines
from vitrine.llm.packing import pack_documents
from vitrine.llm.prefix_trie import prefix_trie
from vitrine.llm.quality import select_documents
from vitrine.llm.simhash import simhash_groups
from vitrine.llm.vectors import is_finite
from vitrine.llm.warc import archive_and_read
from vitrine.sources.tables import table_path


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def sha256(value: Column) -> Column:
    return F.sha2(value, 256)


def shared_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines dropped from each document because another one has them."""
    cleaned = dedup_lines(read(spark, root, "documents").select("doc_id", "text"))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha256(F.coalesce("text", F.lit("")).cast("binary")).alias("kept_sha256")
    )


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Each page as read back from the web archives written of all pages."""
    return archive_and_read(read(spark, root, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches by inner product of every fiftieth vector."""
    component = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * 256).cast("double"))
    vectors = read(spark, root, "embeddings").where(is_finite(F.col("embedding").cast("array<double>")))
    vectors = vectors.select(F.col("vec_id").cast("long").alias("id"), component.alias("vector"))
    return top_products(vectors.where(F.col("id") % 50 == 0), vectors, 5)


def selected_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents graded good, with their expected grade and the probability of it."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    return select_documents(docs, read(spark, root, "labels")).drop("text")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash_groups(read(spark, root, "documents"), shingle=4, max_distance=4)


def text_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Probability of every document under a model of six sevenths of them."""
    return score_texts(read(spark, root, "documents"))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and group of every embedding at a cosine of 0.9 or more."""
    return similar_vectors(read(spark, root, "embeddings"), 0.9)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1024 tokens."""
    return pack(read(spark, root, "documents")).drop("token_ids")


def pack(docs: DataFrame) -> DataFrame:
    """Pieces of ``docs`` with their token ids, a checksum of these, and their places."""
    packed = pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), capacity=1024, end_id=2)
    return packed.withColumns({c: F.col(c).cast("long") for c in ("length", "offset")})


def personal_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data found in every document, by kind and place."""
    found = personal_data.find_personal_data(read(spark, root, "documents"))
    certain = F.filter("spans", lambda s: s["kind"] != personal_data.LEARNED)

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(count, personal_data.KINDS),
        sha256(personal_data.span_text(certain).cast("binary")).alias("base_sha256"),
        personal_data.span_text(F.col("spans")).alias("spans"),
    )


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document, with checksums of its ids and of their decoding."""
    ranks = bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    decoded = bpe.decode_ids(bpe.encode_texts(read(spark, root, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        sha256(F.array_join(F.col("token_ids").cast("array<string>"), " ").cast("binary")).alias("ids_sha256"),
        sha256(F.col("decoded")).alias("decoded_sha256"),
    )


def equal_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the first one whose text is equal but for white space."""
    return exact_duplicates(read(spark, root, "documents"))


def shared_prefixes(spark: SparkSession, root: str) -> DataFrame:
    """Trie of the conversations after each took over the head of the first of five.

    Up to eight turns are taken over; how many depends on the conversation's id.
    """
    conv_id = F.col("conv_id")
    head = F.crc32(conv_id.cast("string").cast("binary")) % 9
    return prefix_trie(read(spark, root, "conversations"), base=conv_id - conv_id % 5, head=head, max_head=8)
