"""Bring stored orders up to what the shop says now."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators import orders as ops
from vitrine.operators.constraints import check_row_constraints
from vitrine.operators.keys import max_value, number_rows
from vitrine.operators.loads import add_placeholder_kits, overlong_kits, resolve_customer_id
from vitrine.plans.lasting import LINE_KEYS
from vitrine.plans.orders import upsert_feed_customers
from vitrine.schemas import ORDER_COLUMNS
from vitrine.session import pinned, shared_dir
from vitrine.sources.store import WarehouseStore

OCCURRENCE = ["fetched_at", "fetch_id", "page_no", "order_pos"]
LINE_VALUES = [c for c in ORDER_COLUMNS if c != "id"]


def changed_orders(stored: DataFrame, delivered: DataFrame, numbers: DataFrame) -> DataFrame:
    """Those of the order ``numbers`` whose rows differ between two tables, ids aside.

    Equal rows are counted on both sides, so repeats matter and order doesn't,
    and no order's rows have to meet in one place.
    """
    both = stored.select(*LINE_VALUES, F.lit(1).alias("n")).unionByName(delivered.select(*LINE_VALUES, F.lit(-1).alias("n")))
    return both.groupBy(*LINE_VALUES).agg(F.sum("n").alias("n")).where("n != 0").select("order_id").distinct().join(
        numbers, "order_id", "left_semi"
    )


def sync_orders(store: WarehouseStore, delivered: DataFrame, label: str, source_tz: str = "UTC") -> None:
    """Replace, add and remove stored orders to match ``delivered``, as one commit.

    ``delivered`` holds decoded orders (see ``decode_pages``); the occurrence
    of an order number received last counts, for contacts too, and orders
    without a number are ignored.  Stored lines of a delivered order stay if
    they equal its valid lines; otherwise they go and the valid lines are
    appended with new ids, so an order no longer paid vanishes.  Syncing the
    same orders again changes nothing.
    """
    shared_dir(store.spark)
    orders, kits = store.table("orders"), store.table("kits")
    numbered = ops.order_summary(delivered).where("number is not null")
    latest = numbered.groupBy("number").agg(F.max(F.struct(*OCCURRENCE)).alias("at")).select("number", "at.*").checkpoint()
    lines = ops.order_lines(delivered, ops.PAID, source_tz)
    lines = pinned(lines.join(latest.drop("number"), OCCURRENCE, "left_semi"), "lines")

    upsert = upsert_feed_customers(lines, store.table("customers"))
    customers = pinned(upsert.table, "customers")
    checked = pinned(check_row_constraints(resolve_customer_id(lines, customers)), "checked")
    valid = checked.where(F.size("violations") == 0)
    changed = changed_orders(orders, valid, latest.select(F.col("number").alias("order_id"))).checkpoint()
    added = valid.join(changed, "order_id", "left_semi").select(*LINE_VALUES, "line_pos")
    added = number_rows(added, ["order_id", "line_pos"], max_value(orders, "id"))
    kept = orders.join(changed, "order_id", "left_anti")
    rejected = checked.where(F.size("violations") > 0).withColumnRenamed("violations", "reasons")
    store.commit(
        label,
        whole={
            "customers": customers,
            "kits": add_placeholder_kits(kits, lines),
            "orders": kept.select(*ORDER_COLUMNS).unionByName(added.select(*ORDER_COLUMNS)),
        },
        rejected={
            "rejected_lines": rejected.select(*LINE_KEYS, "reasons"),
            "rejected_customers": upsert.rejects.select("batch_start", "cpf", "name", "email", "phone", "reasons"),
            "rejected_kits": overlong_kits(lines),
        },
    )
