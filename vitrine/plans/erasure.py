"""Erase the personal data of customers who ask for it; their sales stay."""

from __future__ import annotations

import json
import re
import uuid

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from vitrine.functions import digits_only
from vitrine.operators import orders as ops
from vitrine.schemas import CUSTOMER_COLUMNS, PAGE_COLUMNS
from vitrine.session import pages_at_once, shared_dir
from vitrine.sources.pages import decode_pages, with_envelope

PAGE = ["fetch_id", "page_no"]


def erase_in_body(body: str, aliases: dict[int, str]) -> str:
    """``body`` with the customers of the orders at the given positions made anonymous.

    Each gets its alias as tax id.  All other values stay equal, numbers digit
    by digit.
    """
    # Numbers pass through as marked texts, as a float would round long ones.
    mark = uuid.uuid4().hex
    page = json.loads(body, parse_int=mark.__add__, parse_float=mark.__add__)
    for position, alias in aliases.items():
        customer = page["data"][position]["customer"]["data"]
        customer.update(generic_name="", email="", cpf=alias)
        if isinstance(customer.get("phone"), dict):
            customer["phone"]["full_number"] = None
    return re.sub(f'"{mark}([^"]*)"', r"\1", json.dumps(page))


@F.pandas_udf(StringType())
def _erased_bodies(bodies: pd.Series, positions: pd.Series, aliases: pd.Series) -> pd.Series:
    return pd.Series(
        [b if p is None else erase_in_body(b, dict(zip(p, a))) for b, p, a in zip(bodies, positions, aliases)], dtype=object
    )


def erased_tax_ids(customers: DataFrame, asked: Column) -> DataFrame:
    """(digits, alias) of the tax ids of customers who ``asked``; the alias names the smallest id with these digits."""
    digits = digits_only(F.col("cpf")).alias("digits")
    known = customers.select(digits, "id", asked.alias("asked")).where("digits != ''")
    groups = known.groupBy("digits").agg(F.min("id").alias("id"), F.max("asked").alias("asked")).where("asked")
    return groups.select("digits", F.concat(F.lit("E"), F.col("id").cast("string")).alias("alias"))


def erase_customers(pages: DataFrame, customers: DataFrame, asked: Column, out: str) -> DataFrame:
    """Write pages and customers without the personal data of those who ``asked``; return the pages' orders.

    A tax id counts however it is written.  Under ``out`` are then
    ``order_pages``, with every stored copy; ``customers``, where the erased
    rows keep only their id; and ``emptied_pages``, whose bodies were not valid
    JSON, so that nobody could tell whose data they held.  The returned orders
    are marked ``erased`` where they belonged to such a customer.
    """
    spark = pages.sparkSession
    shared_dir(spark)
    erased = erased_tax_ids(customers, asked).checkpoint()
    cpf = F.col("o.customer.data.cpf")
    theirs = decode_pages(pages).orders.select(*PAGE, "order_pos", digits_only(cpf).alias("digits")).where("digits != ''")
    theirs = theirs.distinct().join(erased, "digits").select(*PAGE, "order_pos", "alias").checkpoint()
    # One row per page, with as many entries as the page has such orders.
    entries = F.sort_array(F.collect_list(F.struct("order_pos", "alias")))
    edits = theirs.groupBy(*PAGE).agg(entries.alias("edits")).select(
        *PAGE, F.col("edits.order_pos").alias("positions"), F.col("edits.alias").alias("aliases")
    )
    checked = with_envelope(pages.select(*PAGE_COLUMNS)).select(*PAGE_COLUMNS, "valid")
    body = F.when(F.col("valid"), F.col("body")).otherwise("")
    edited = checked.withColumn("body", body).join(edits, PAGE, "left")
    edited = edited.withColumn("body", _erased_bodies("body", "positions", "aliases")).select(*PAGE_COLUMNS)
    with pages_at_once(spark):
        edited.write.parquet(f"{out}/order_pages")

    rows = customers.withColumn("digits", digits_only(F.col("cpf"))).join(erased, "digits", "left")
    kept = [c if c == "id" else F.when(F.col("alias").isNull(), F.col(c)).alias(c) for c in CUSTOMER_COLUMNS]
    rows.select(*kept).write.parquet(f"{out}/customers")

    written = spark.read.parquet(f"{out}/order_pages")
    written.where("body = ''").select(*PAGE, "batch_start", "batch_end").distinct().write.parquet(f"{out}/emptied_pages")
    headers = ops.flatten_order_header(decode_pages(written).orders)
    return headers.join(theirs, [*PAGE, "order_pos"], "left").select(
        *PAGE, "order_pos", "order_id", "name", "email", "phone", "cpf", "total_value", F.col("alias").isNotNull().alias("erased")
    )
