"""Order loads: landed pages -> customers, placeholder kits and order lines.

One plan covers every window at once: the batch is a column, not a loop.
The prepared lines are written once to the shared folder, because they
feed the customer upsert, the key resolution, the placeholder kits and the
append, and parsing the JSON bodies is the costliest step.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators import orders as ops
from vitrine.operators.constraints import check_row_constraints
from vitrine.operators.keys import max_value
from vitrine.operators.loads import (
    add_placeholder_kits,
    append_order_lines,
    loaded_order_ids,
    overlong_kits,
    resolve_customer_id,
    upsert_customers,
)
from vitrine.schemas import CUSTOMER_COLUMNS, LINE_ARRIVAL, ORDER_COLUMNS, ORDERS
from vitrine.session import pinned
from vitrine.sources.pages import decode_pages, set_aside
from vitrine.sources.warehouse import commit_batches


@dataclass
class OrderLoad:
    """Next tables, the lines by outcome, and everything set aside."""

    customers: DataFrame
    kits: DataFrame
    orders: DataFrame
    lines: DataFrame  # every prepared paid line, with customer_id and violations
    appended: DataFrame  # lines appended, with their new ids
    rejected_lines: DataFrame  # lines quarantined, with reasons
    rejected_customers: DataFrame  # contact rows quarantined, with reasons
    rejected_pages: DataFrame  # pages whose body is not JSON
    touched_customers: DataFrame  # customers inserted or updated, with their batch
    rejected_kits: DataFrame  # ordered SKUs too long for the kits table


def prepare_lines(pages: DataFrame, source_tz: str = "UTC", checkpoint: bool = True):
    """Decode pages into prepared paid lines (written once) and page rejects.

    Both come from one parse.  Values as sent are left out where there is a
    converted one.
    """
    rows = ops.order_lines(decode_pages(pages).rows, ops.PAID, source_tz)
    rows = rows.select(*[c for c in rows.columns if not c.startswith("raw_") and c != "transaction_count"])
    if checkpoint:
        rows = pinned(rows, "lines")
    return rows.filter("order_pos is not null"), set_aside(rows.filter("order_pos is null"))


def without_contacts(lines: DataFrame) -> DataFrame:
    """Prepared lines without what is stored in the customers and kits tables."""
    return ops.split_contact_columns(lines)[0].drop("kit_name")


def upsert_feed_customers(lines: DataFrame, customers: DataFrame, start_after: int | None = None):
    """Upsert the contacts of prepared lines (first row per batch and cpf)."""
    _, contacts = ops.split_contact_columns(lines)
    firsts = pinned(ops.first_customer_per_batch(contacts), "contacts")
    return upsert_customers(customers, firsts, start_after=start_after)


@dataclass
class LineLoad:
    kits: DataFrame
    orders: DataFrame
    lines: DataFrame
    appended: DataFrame
    rejected_lines: DataFrame


def load_lines(
    lines: DataFrame, customers: DataFrame, orders: DataFrame, kits: DataFrame
) -> LineLoad:
    """Resolve, check and append prepared lines against a customers table."""
    # The lines by outcome feed the append, the quarantine and the reports.
    resolved = pinned(check_row_constraints(resolve_customer_id(lines, customers)), "resolved")
    passing = resolved.filter(F.size("violations") == 0)
    rejected = resolved.filter(F.size("violations") > 0).withColumn("reasons", F.col("violations"))
    kits_next = add_placeholder_kits(kits, lines)
    orders_next, appended = append_order_lines(
        orders, passing, skip_loaded=True, loaded=loaded_order_ids(orders, lines)
    )
    return LineLoad(
        kits=kits_next, orders=orders_next, lines=resolved, appended=appended, rejected_lines=rejected
    )


def load_orders(
    pages: DataFrame,
    customers: DataFrame,
    orders: DataFrame,
    kits: DataFrame,
    source_tz: str = "UTC",
    waiting: DataFrame | None = None,
) -> OrderLoad:
    """Load every page given: upsert contacts, add placeholder kits, append lines.

    Contacts of all the pages are upserted first and every line is resolved
    against the resulting table.  Lines failing a column rule (a missing
    customer id included) are quarantined; of the rest, an order already
    stored or met earlier in arrival order is skipped whole.  Appended ids
    continue the table's, dense in arrival order.  ``waiting`` are prepared
    lines of earlier loads that lacked only their customer (see
    ``without_contacts``); they are tried again.
    """
    lines, rejected_pages = prepare_lines(pages, source_tz)
    fresh, lines = lines, without_contacts(lines)
    if waiting is not None:
        lines = lines.unionByName(waiting)
    # Only customers that the lines name are compared, so a small load into a large table stays small.
    named = lines.select("cpf").distinct()
    upsert = upsert_feed_customers(fresh, customers.join(named, "cpf", "left_semi"), max_value(customers, "id"))
    # They feed the key lookup and the write: pin them once.
    found = pinned(upsert.table, "customers")
    customers_next = found.unionByName(customers.join(named, "cpf", "left_anti").select(*CUSTOMER_COLUMNS))
    loaded = load_lines(lines, found, orders, kits)
    return OrderLoad(
        customers=customers_next,
        kits=loaded.kits,
        orders=loaded.orders,
        lines=loaded.lines,
        appended=loaded.appended,
        rejected_lines=loaded.rejected_lines,
        rejected_customers=upsert.rejects,
        rejected_pages=rejected_pages,
        touched_customers=upsert.touched,
        rejected_kits=overlong_kits(lines),
    )


def pages_of_day(pages: DataFrame, run_date: str) -> DataFrame:
    """Pages of the one-day window before ``run_date``.

    A literal filter, so the Parquet scan skips other days' row groups.
    """
    day = dt.date.fromisoformat(run_date) - dt.timedelta(days=1)
    return pages.filter((F.col("batch_start") == F.lit(day)) & (F.col("batch_end") == F.lit(day)))


def load_daily_orders(
    pages: DataFrame,
    run_date: str,
    customers: DataFrame,
    orders: DataFrame,
    kits: DataFrame,
    source_tz: str = "UTC",
) -> OrderLoad:
    """Load the day before ``run_date``; rerunning a date adds nothing."""
    return load_orders(pages_of_day(pages, run_date), customers, orders, kits, source_tz)


def reconciliation(load: OrderLoad) -> DataFrame:
    """Per batch: lines in = loaded + rejected + skipped."""
    lines = load.lines
    per_batch = lines.groupBy("batch_start", "batch_end").agg(
        F.count(F.lit(1)).alias("lines_in"),
        F.count_if(F.size("violations") > 0).alias("rejected"),
    )
    loaded = load.appended.groupBy("batch_start", "batch_end").agg(
        F.count(F.lit(1)).alias("loaded")
    )
    out = per_batch.join(loaded, ["batch_start", "batch_end"], "left").select(
        "batch_start",
        "batch_end",
        "lines_in",
        F.coalesce("loaded", F.lit(0)).cast("long").alias("loaded"),
        F.col("rejected").cast("long").alias("rejected"),
    )
    return out.select(
        "batch_start", "batch_end", F.col("lines_in").cast("long").alias("lines_in"), "loaded", "rejected",
        (F.col("lines_in") - F.col("loaded") - F.col("rejected")).cast("long").alias("skipped"),
    )


__all__ = ["LINE_ARRIVAL", "OrderLoad", "load_daily_orders", "load_orders", "prepare_lines", "reconciliation"]


def write_order_load(load: OrderLoad, base_orders: DataFrame, out: str) -> DataFrame:
    """Store a load under ``out`` and return the next orders table, read back.

    Customers and kits are written first (a new version of each), so every
    line written afterwards finds its parents; then the appended lines, one
    partition per batch, and the quarantines.  The stored orders table
    is the untouched base plus the appended partitions.
    """
    spark = base_orders.sparkSession
    load.customers.write.mode("overwrite").parquet(f"{out}/customers")
    load.kits.write.mode("overwrite").parquet(f"{out}/kits")
    commit_batches(load.appended.select(*ORDER_COLUMNS, "batch_start"), f"{out}/orders")
    load.rejected_lines.select(
        "fetch_id", "page_no", "order_pos", "line_pos", "batch_start", "order_id", "reasons"
    ).write.mode("overwrite").parquet(f"{out}/quarantine/lines")
    load.rejected_customers.select(
        "batch_start", "batch_end", "cpf", "name", "email", "phone", "reasons"
    ).write.mode("overwrite").parquet(f"{out}/quarantine/customers")
    load.rejected_pages.write.mode("overwrite").parquet(f"{out}/quarantine/pages")
    load.rejected_kits.write.mode("overwrite").parquet(f"{out}/quarantine/kits")
    appended = spark.read.schema(
        ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ORDERS.fields) + ", batch_start date"
    ).parquet(f"{out}/orders")
    return base_orders.select(*ORDER_COLUMNS).unionByName(appended.select(*ORDER_COLUMNS))
