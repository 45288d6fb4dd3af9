"""The staged flow: per-batch CSV files between the load's steps.

1. ``stage_order_batches`` turns each window's pages into an order-line file
   (19 columns) and a customer file (4 columns).
2. ``load_staged_customers`` upserts the customer files, batches in date order.
3. ``resolve_staged_orders`` swaps each line's tax id for the customer id and
   writes 18-column resolved files.
4. ``load_staged_lines`` appends the resolved lines, adding placeholder kits.

Files are written sorted by batch and arrival (a distributed range sort), so a
batch's rows can be re-read in arrival order as (batch_start, file, position).
The sort starts with the folder columns: otherwise the writer would sort the
rows by folder again, and a sort that spills to disk mixes up equal keys.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine import schemas
from vitrine.operators import orders as ops
from vitrine.operators.constraints import check_row_constraints
from vitrine.operators.keys import max_value, number_rows
from vitrine.operators.loads import (
    add_placeholder_kits,
    loaded_order_ids,
    resolve_customer_id,
    upsert_customers,
)
from vitrine.plans.orders import prepare_lines
from vitrine.session import pinned
from vitrine.sources import staged

BATCH = ["batch_start", "batch_end"]
FILE_ORDER = ["batch_start", "_file", "_pos"]
WRITE_ORDER = [*BATCH, *[c for c in schemas.LINE_ARRIVAL if c not in BATCH]]


@dataclass(frozen=True)
class StagingArea:
    """Folder layout of one staging area."""

    root: str

    @property
    def orders(self) -> str:
        return f"{self.root}/orders"

    @property
    def customers(self) -> str:
        return f"{self.root}/customers"

    @property
    def resolved(self) -> str:
        return f"{self.root}/resolved"


def staged_lines(lines: DataFrame) -> DataFrame:
    """Paid lines for staging: an order met in several fetches of a batch once."""
    return ops.first_order_occurrence(lines, within=BATCH)


def write_order_files(lines: DataFrame, path: str) -> DataFrame:
    """Order-line files per batch (19 columns, cpf first, quantity last)."""
    return staged.write_batches(
        lines.orderBy(*WRITE_ORDER), path, schemas.STAGED_LINE_COLUMNS
    )


def write_customer_files(firsts: DataFrame, path: str) -> DataFrame:
    """Customer files per batch (name, phone, email, cpf)."""
    return staged.write_batches(
        firsts.orderBy(*WRITE_ORDER), path, schemas.STAGED_CUSTOMER_COLUMNS
    )


def stage_order_batches(pages: DataFrame, area: StagingArea, source_tz: str = "UTC"):
    """Write both files of every batch with paid lines.

    Returns (one row per written file: batch_start, batch_end, kind,
    row_count; quarantined pages).
    """
    lines, rejected_pages = prepare_lines(pages, source_tz)
    order_counts = write_order_files(staged_lines(lines), area.orders)
    _, contacts = ops.split_contact_columns(lines)
    customer_counts = write_customer_files(ops.first_customer_per_batch(contacts), area.customers)
    counts = order_counts.select(*BATCH, F.lit("orders").alias("kind"), "row_count").unionByName(
        customer_counts.select(*BATCH, F.lit("customers").alias("kind"), "row_count")
    )
    return counts, rejected_pages


def load_staged_customers(current: DataFrame, area: StagingArea):
    """Upsert every staged customer file; returns (customers, rejects)."""
    rows = staged.customer_csv_scan(current.sparkSession, area.customers).rows
    return upsert_customers(current, rows, arrival=FILE_ORDER)


def _with_line_pos(rows: DataFrame) -> DataFrame:
    w = Window.partitionBy(*BATCH, "order_id").orderBy("_file", "_pos")
    return rows.withColumn("line_pos", (F.row_number().over(w) - 1).cast("int"))


@dataclass
class Resolved:
    rows: DataFrame  # one row per staged line: batch_start, order_id, line_pos, kit_sku, customer_id
    unknown: DataFrame  # lines whose cpf matched no customer
    counts: DataFrame  # rows written per batch


def resolve_staged_orders(area: StagingArea, customers: DataFrame) -> Resolved:
    """Add customer ids to the staged lines and write the resolved files."""
    spark = customers.sparkSession
    lines = _with_line_pos(staged.order_csv_scan(spark, area.orders).rows)
    resolved = resolve_customer_id(lines, customers)
    counts = staged.write_batches(
        resolved.orderBy(*BATCH, "_file", "_pos"), area.resolved, schemas.RESOLVED_LINE_COLUMNS
    )
    out = resolved.select("batch_start", "order_id", "line_pos", "kit_sku", "customer_id")
    unknown = resolved.filter(F.col("customer_id").isNull()).select(
        *BATCH, "order_id", "line_pos", "cpf"
    )
    return Resolved(rows=out, unknown=unknown, counts=counts)


@dataclass
class StagedLoad:
    orders: DataFrame
    kits: DataFrame
    appended: DataFrame
    rejected: DataFrame


def load_staged_lines(area: StagingArea, orders: DataFrame, kits: DataFrame) -> StagedLoad:
    """Append the resolved lines: placeholders first, rejects aside, loaded orders skipped."""
    spark = orders.sparkSession
    scanned = staged.resolved_csv_scan(spark, area.resolved)
    # The files are read once for the placeholders, the append and the rejects.
    checked = pinned(check_row_constraints(scanned.rows), "checked")
    passing = checked.filter(F.size("violations") == 0)
    rejected = checked.filter(F.size("violations") > 0).select(
        *BATCH, "order_id", F.col("violations").alias("reasons")
    ).unionByName(
        scanned.rejects.select(*BATCH, "order_id", F.array("reason").alias("reasons"))
    )
    kits_next = add_placeholder_kits(kits, checked)
    fresh = ops.first_order_occurrence(passing, occurrence=BATCH).join(
        loaded_order_ids(orders), "order_id", "left_anti"
    )
    fresh = fresh.select(*[c for c in schemas.ORDER_COLUMNS if c != "id"], *FILE_ORDER)
    appended = number_rows(fresh, FILE_ORDER, max_value(orders, "id"))
    table = orders.select(*schemas.ORDER_COLUMNS).unionByName(
        appended.select(*schemas.ORDER_COLUMNS)
    )
    return StagedLoad(orders=table, kits=kits_next, appended=appended, rejected=rejected)
