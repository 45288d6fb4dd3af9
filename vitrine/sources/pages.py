"""Landed pages of the paginated order API.

A fetch is one request run for one window (``batch_start``..``batch_end``);
its pages 1..total_pages share a ``fetch_id``.  Landed rows repeated for the
same (fetch_id, page_no) are byte-for-byte copies.  Bodies are parsed where they
are read and copies are dropped afterwards, from the narrow rows a job keeps,
so no body is ever shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine import schemas
from vitrine.functions import parse_int


def read_order_pages(spark: SparkSession, path: str) -> DataFrame:
    """Scan a landed-pages table (Parquet), keeping only the page columns.

    Bodies are parsed by the tasks that read them.  A table so small that it has
    fewer splits than the cluster has cores is dealt out over the cores first;
    a larger one is never moved.
    """
    pages = spark.read.parquet(path).select(*schemas.PAGE_COLUMNS)
    cores = spark.sparkContext.defaultParallelism
    if pages.rdd.getNumPartitions() < cores:
        pages = pages.repartition(cores, "fetch_id", "page_no")
    return pages


def distinct_pages(pages: DataFrame) -> DataFrame:
    """One row per (fetch_id, page_no)."""
    return pages.select(*schemas.PAGE_COLUMNS).distinct()


def _parse(body: Column) -> Column:
    return F.from_json(
        body,
        schemas.PAGE_BODY,
        {
            "mode": "PERMISSIVE",
            "columnNameOfCorruptRecord": "_corrupt_record",
            "allowSingleQuotes": "false",
        },
    )


def page_keys(pages: DataFrame) -> DataFrame:
    """One row per landed (fetch_id, page_no) with its window and receipt time.

    Body-free, so counting pages never shuffles page bodies.
    """
    return pages.select("fetch_id", "page_no", "batch_start", "batch_end", "fetched_at").distinct()


def with_envelope(pages: DataFrame) -> DataFrame:
    """Parse each body once; add ``valid``, ``meta`` and ``data`` (the orders).

    ``valid`` is true when the whole body is one JSON value.  The reader flags a record when it
    is malformed or when some value has an unexpected shape; only for those
    few flagged rows is the body parsed a second time to tell the two apart.
    ``data`` of an invalid body is dropped, even where the reader recovered
    part of it.
    """
    flagged = F.col("_env._corrupt_record").isNotNull()
    # Put before a number in an array, a whole body is followed by that number; one that is
    # blank, is cut off or has text after its end is not.  The body's length can't be in it by chance.
    length = F.char_length("body").cast("string")
    listed = F.concat(F.lit("["), F.col("body"), F.lit(","), length, F.lit("]"))
    one_value = F.get_json_object(listed, "$[1]") == length
    valid = F.coalesce(one_value, F.lit(False)) & F.when(
        flagged, F.try_parse_json(F.col("body")).isNotNull()
    ).otherwise(True)
    return pages.withColumn("_env", _parse(F.col("body"))).select(
        *[F.col(c) for c in pages.columns],
        valid.alias("valid"),
        F.col("_env.meta").alias("meta"),
        F.when(valid, F.col("_env.data")).alias("data"),
    )


def total_pages(meta: Column) -> Column:
    """``meta.pagination.total_pages`` as INT (null when absent)."""
    return parse_int(F.get_json_object(meta, "$.pagination.total_pages"))


@dataclass
class DecodedPages:
    """Orders carried by valid pages, copies included, and the pages set aside.

    ``rows`` has both: the orders, and a row without an order per page set aside.
    """

    orders: DataFrame
    quarantine: DataFrame
    rows: DataFrame


def set_aside(pages: DataFrame) -> DataFrame:
    """Each of ``pages``, whose bodies can't be read, once and with the reason."""
    return pages.select(
        "fetch_id", "page_no", "batch_start", "batch_end", F.lit("invalid_json").alias("reason")
    ).distinct()


def decode_pages(pages: DataFrame) -> DecodedPages:
    """Split landed pages into one row per order, plus a quarantine.

    ``orders`` has the page columns, ``order_pos`` (position in ``data`` from
    0) and ``o``, the order parsed against ``schemas.ORDER``.  It still has the
    orders of repeated pages: the operators of :mod:`vitrine.operators.orders`
    drop them once they have chosen their columns.  Pages whose body is not
    JSON land in ``quarantine``, each once, with reason ``invalid_json``.  Who
    needs both reads ``rows``, as each frame parses the bodies anew.
    """
    parsed = with_envelope(pages.select(*schemas.PAGE_COLUMNS))
    # ``data`` is already null for invalid bodies, so no filter on ``valid`` is
    # needed.  The outer form matters: for a plain explode Spark infers a
    # ``size(data) > 0`` filter and pushes it below the parse, which would
    # parse every body twice.
    exploded = parsed.select(
        "fetch_id",
        "batch_start",
        "batch_end",
        "page_no",
        "fetched_at",
        "valid",
        F.posexplode_outer("data").alias("order_pos", "o"),
    )
    has_order = F.col("order_pos").isNotNull()
    return DecodedPages(
        orders=exploded.filter(has_order).drop("valid"),
        quarantine=set_aside(parsed.filter(~F.col("valid"))),
        rows=exploded.filter(has_order | ~F.col("valid")).drop("valid"),
    )
