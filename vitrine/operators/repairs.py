"""Repairs of stored tables that earlier loads damaged."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions import digits_only
from vitrine.operators.keys import number_rows
from vitrine.schemas import CUSTOMER_COLUMNS, ORDER_COLUMNS
from vitrine.session import pinned

OPTIONAL_TEXTS = [
    "payment_method", "kit_sku", "coupom_code", "delivery_state", "utm_source", "utm_medium", "utm_campaign",
]


def text_nan_to_null(orders: DataFrame) -> DataFrame:
    """The text ``NaN`` in optional text columns becomes null."""
    return orders.withColumns({c: F.when(F.col(c) != "NaN", F.col(c)) for c in OPTIONAL_TEXTS})


def split_retried_orders(orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows that stay, rows of retried copies) of an orders table.

    In id order, a run is an unbroken stretch of rows with one order number.  A
    run is a retried copy if an earlier run of its order holds the same rows,
    each as often, whatever their ids and order.  Rows without an order number
    all stay.

    One distributed sort numbers all rows; runs are then found within each
    order, where they are the stretches of successive numbers.
    """
    numbered = number_rows(orders.where("order_id is not null").select("order_id", "id"), ["id"], 0, "place")
    run = F.col("place") - F.row_number().over(Window.partitionBy("order_id").orderBy("place"))
    runs = numbered.select("order_id", "id", run.alias("run"))
    # Only an order with several runs can have a copy.
    several = runs.groupBy("order_id").agg(F.min("run").alias("first"), F.max("run").alias("last")).where("first < last")
    runs = runs.join(several, "order_id", "left_semi").drop("order_id")
    values = F.struct(*[c for c in ORDER_COLUMNS if c != "id"])
    bags = orders.join(runs, "id").groupBy("order_id", "run").agg(
        F.array_sort(F.collect_list(values)).alias("rows"), F.collect_list("id").alias("ids")
    )
    earlier = F.row_number().over(Window.partitionBy("order_id", "rows").orderBy("run")) - 1
    copies = bags.withColumn("earlier", earlier).where("earlier > 0").select(F.explode("ids").alias("id"))
    copies = copies.checkpoint(eager=True)
    return orders.join(copies, "id", "left_anti").select(*ORDER_COLUMNS), orders.join(copies, "id", "left_semi").select(*ORDER_COLUMNS)


def merge_split_customers(customers: DataFrame, orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(customers, orders) after merging customers whose tax ids have the same digits.

    The smallest id stays, with its contact data and the bare digits as tax id;
    ``merged_ids`` lists the others and ``line_count`` counts the order lines
    that now point to it.  Tax ids without any digit never merge.
    """
    digits = digits_only(F.col("cpf"))
    known = customers.withColumn("digits", F.when(digits != "", digits))
    groups = known.where("digits is not null").groupBy("digits").agg(F.array_sort(F.collect_list("id")).alias("ids"))
    groups = groups.select(F.col("ids")[0].alias("id"), F.slice("ids", 2, F.size("ids")).alias("merged_ids"))
    # Few customers merge.  Written first, the moves have a known size, so that a
    # small table of them goes to the order lines instead of these being shuffled.
    moves = pinned(groups.select(F.col("id").alias("stays"), F.explode("merged_ids").alias("customer_id")), "moves")
    stays = F.coalesce("stays", "customer_id")
    moved = orders.join(moves, "customer_id", "left").withColumn("customer_id", stays).select(*ORDER_COLUMNS)
    # Lines are counted per customer before their ids change, so counts move and not lines.
    counts = orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("line_count"))
    lines = counts.join(moves, "customer_id", "left").groupBy(stays.alias("id")).agg(F.sum("line_count").alias("line_count"))
    merged = (
        known.join(moves.select(F.col("customer_id").alias("id")), "id", "left_anti")
        .withColumn("cpf", F.coalesce("digits", "cpf"))
        .join(groups, "id", "left")
        .join(lines, "id", "left")
        .select(
            *CUSTOMER_COLUMNS,
            F.coalesce("merged_ids", F.array().cast("array<bigint>")).alias("merged_ids"),
            F.coalesce("line_count", F.lit(0)).alias("line_count"),
        )
    )
    return merged, moved
