"""Runnable jobs and reports, each ``(spark, root) -> DataFrame``.

``root`` is a folder of input tables (see :mod:`vitrine.sources.tables`).
Jobs that write tables put them in a fresh folder under the session's shared
folder and return what they wrote.  Parameters that a scheduler would pass
(run date, statuses, date range, error policy) are keyword arguments with the
store's usual defaults.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine import schemas
from vitrine.operators import catalog as cat
from vitrine.operators import linked
from vitrine.operators import orders as ops
from vitrine.operators.baskets import frequent_sets
from vitrine.operators.constraints import check_row_constraints, orphans, route_rejects
from vitrine.operators.keys import max_value, number_rows
from vitrine.operators.loads import (
    add_placeholder_kits,
    append_order_lines,
    insert_kit_contents,
    insert_kits,
    insert_products,
    loaded_order_ids,
    overlong_kits,
    resolve_customer_id,
    unknown_kits,
    upsert_customers,
)
from vitrine.operators.repairs import merge_split_customers, split_retried_orders, text_nan_to_null
from vitrine.operators.windows import backfill_windows as window_plan
from vitrine.operators.windows import previous_day_window, window_of
from vitrine.plans import history, reports
from vitrine.plans.catalog import (
    catalog_steps,
    init_warehouse,
    load_catalog,
    write_catalog_load,
)
from vitrine.plans.demand import forecast_demand
from vitrine.plans.erasure import erase_customers
from vitrine.plans.lasting import catch_up, load_day
from vitrine.plans.orders import load_daily_orders, load_orders, reconciliation, write_order_load
from vitrine.schemas import LINE_ARRIVAL, ORDER_COLUMNS
from vitrine.plans import staging
from vitrine.plans.profile import field_profile
from vitrine.plans.staging import StagingArea
from vitrine.session import new_run_dir, shared_dir
from vitrine.sources import staged, tables, warehouse
from vitrine.sources.store import WarehouseStore, create_store
from vitrine.sources.pages import decode_pages, distinct_pages, page_keys

ORDERS_WITH_BATCH = [*ORDER_COLUMNS, "batch_start"]


def _reported(result: DataFrame, folder: str | None, **reports: DataFrame) -> DataFrame:
    """``result``, after writing each report to ``folder``, by default a fresh one."""
    folder = folder or new_run_dir(result.sparkSession, "reports")
    for name, rows in reports.items():
        rows.write.parquet(f"{folder}/{name}")
    return result


def _orders(spark: SparkSession, root: str) -> DataFrame:
    return decode_pages(tables.pages(spark, root)).orders


def _summary(spark: SparkSession, root: str) -> DataFrame:
    return ops.order_summary(_orders(spark, root))


def _paid_lines(spark: SparkSession, root: str) -> DataFrame:
    return ops.order_lines(_orders(spark, root))


def _catalog(spark: SparkSession, root: str):
    return load_catalog(tables.sheet_rows(spark, root))


def _upserted(spark: SparkSession, root: str, lines: DataFrame):
    _, contacts = ops.split_contact_columns(lines)
    return upsert_customers(tables.customers(spark, root), ops.first_customer_per_batch(contacts))


def _order_load(spark: SparkSession, root: str):
    return load_orders(
        tables.pages(spark, root),
        tables.customers(spark, root),
        tables.orders(spark, root),
        _catalog(spark, root).kits,
    )


# ---- landed pages ----------------------------------------------------------

def decode_order_pages(spark: SparkSession, root: str) -> DataFrame:
    """One row per order of each distinct landed page; unreadable pages are
    written to a quarantine table."""
    decoded = decode_pages(tables.pages(spark, root))
    decoded.quarantine.write.parquet(new_run_dir(spark, "page-quarantine"))
    return ops.order_summary(decoded.orders)


def paged_order_scan(
    spark: SparkSession,
    root: str,
    windows: Sequence[tuple[str, str]] | None = None,
    report_dir: str | None = None,
) -> DataFrame:
    """Pages of the chosen windows' complete fetches.

    Reports the incomplete fetches with their missing or unreadable pages, and
    the chosen windows with no complete fetch.
    """
    pages = tables.pages(spark, root)
    if windows is None:
        chosen = pages.select("batch_start", "batch_end").distinct()
    else:
        chosen = _windows(spark, windows)
        pages = pages.join(chosen, ["batch_start", "batch_end"], "left_semi")
    fetches = reports.fetch_completeness(pages).checkpoint(eager=True)
    complete = fetches.filter("complete")
    _reported(
        pages, report_dir,
        incomplete_fetches=reports.incomplete_fetches(pages),
        failed_windows=reports.window_fetches(pages, chosen).where("status != 'complete'").select("window_start", "window_end"),
    )
    complete = complete.select("fetch_id")
    return distinct_pages(pages).join(complete, "fetch_id", "left_semi").select(
        "fetch_id", "batch_start", "batch_end", "page_no", "fetched_at", "body"
    )


def _windows(spark: SparkSession, windows: Sequence[tuple[str, str]]) -> DataFrame:
    dates = spark.createDataFrame([tuple(map(str, w)) for w in windows], "batch_start string, batch_end string")
    return dates.select(*[F.to_date(c).alias(c) for c in dates.columns]).distinct()


def window_fetch_report(
    spark: SparkSession, root: str, windows: Sequence[tuple[str, str]] | None = None, run_date: str = "2024-12-27"
) -> DataFrame:
    """Fetch status and days without data of each window, by default the backfill's."""
    last = (dt.date.fromisoformat(run_date) - dt.timedelta(days=1)).isoformat()
    chosen = window_plan(spark, "2021-02-01", last) if windows is None else _windows(spark, windows)
    return reports.window_fetches(tables.pages(spark, root), chosen)


def incomplete_fetches(spark: SparkSession, root: str) -> DataFrame:
    """Fetches with missing or unreadable pages, and which ones."""
    return reports.incomplete_fetches(tables.pages(spark, root))


def failed_windows(spark: SparkSession, root: str) -> DataFrame:
    """Windows of the landed pages with no complete fetch."""
    report = reports.fetch_completeness(tables.pages(spark, root))
    return (
        report.groupBy("batch_start", "batch_end")
        .agg(F.max(F.col("complete").cast("int")).alias("_any"))
        .filter(F.col("_any") == 0)
        .select("batch_start", "batch_end")
    )


def fetch_completeness_report(spark: SparkSession, root: str) -> DataFrame:
    """For every fetch: are all its pages present and readable JSON?"""
    return reports.fetch_completeness(tables.pages(spark, root)).drop("all_landed")


def quarantined_pages(spark: SparkSession, root: str) -> DataFrame:
    """Pages whose body is not valid JSON."""
    return decode_pages(tables.pages(spark, root)).quarantine


def union_batches(spark: SparkSession, root: str) -> DataFrame:
    """All landed pages as one input, summarised per batch."""
    pages = tables.pages(spark, root)
    return reports.union_batches(pages, ops.order_summary(decode_pages(pages).orders))


def previous_day_window_pages(spark: SparkSession, root: str, run_date: str = "2024-12-27") -> DataFrame:
    """The day before ``run_date`` as a window, with its landed page count."""
    day = previous_day_window(spark, run_date).first()["batch_start"]
    pages = page_keys(
        tables.pages(spark, root).filter(
            (F.col("batch_start") == F.lit(day)) & (F.col("batch_end") == F.lit(day))
        )
    )
    # A global aggregate always yields one row, 0 when no page matches.
    return pages.agg(F.count(F.lit(1)).alias("page_count")).select(
        F.lit(day).alias("batch_start"), F.lit(day).alias("batch_end"), F.col("page_count").cast("long")
    )


def order_field_profile(spark: SparkSession, root: str) -> DataFrame:
    """Every field of the landed orders by path and JSON type, to show changes of the API."""
    return field_profile(tables.pages(spark, root))


def late_paid_orders(spark: SparkSession, root: str) -> DataFrame:
    """Paid orders that a window's first fetch missed and a refetch brought."""
    pages = tables.pages(spark, root)
    return reports.late_paid_orders(pages, ops.order_summary(decode_pages(pages).orders))


def orders_outside_window(spark: SparkSession, root: str) -> DataFrame:
    """Orders created outside the window their page was fetched for."""
    return reports.orders_outside_window(_summary(spark, root))


# ---- order decoding --------------------------------------------------------

def filter_paid(spark: SparkSession, root: str, statuses: Sequence[str] = ops.PAID) -> DataFrame:
    """Decoded orders whose status is one of ``statuses`` exactly."""
    return ops.filter_paid(_summary(spark, root), statuses)


def filter_created_range(
    spark: SparkSession, root: str, start: str = "2023-11-20", end: str = "2023-11-26"
) -> DataFrame:
    """Decoded orders created on a date in [start, end]."""
    return ops.filter_created_range(_summary(spark, root), start, end)


def flatten_order_header(spark: SparkSession, root: str) -> DataFrame:
    """Flat customer, payment, amount and marketing columns of every order."""
    return ops.flatten_order_header(_orders(spark, root))


def first_transaction(spark: SparkSession, root: str) -> DataFrame:
    """Date, installments, amount and payment method of every order."""
    return ops.first_transaction(_orders(spark, root))


def optional_coupon(spark: SparkSession, root: str) -> DataFrame:
    """Coupon code (or null) and discount of every order."""
    return ops.optional_coupon(_orders(spark, root))


def explode_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """One row per purchased kit of every order, all statuses."""
    return ops.explode_order_lines(_orders(spark, root))


def flatten_paid_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """One staged row per line of every paid order, order values repeated."""
    return ops.flatten_paid_order_lines(_paid_lines(spark, root))


def split_contact_columns(spark: SparkSession, root: str) -> DataFrame:
    """The contact side of the paid lines: name, phone, e-mail and tax id."""
    _, contacts = ops.split_contact_columns(_paid_lines(spark, root))
    return contacts.select(*ops.CONTACT_COLUMNS)


def first_customer_per_batch(spark: SparkSession, root: str) -> DataFrame:
    """First contact row of each tax id in each batch."""
    _, contacts = ops.split_contact_columns(_paid_lines(spark, root))
    return ops.first_customer_per_batch(contacts).select(
        "batch_start", "batch_end", "cpf", "name", "phone", "email"
    )


def coerce_order_types(spark: SparkSession, root: str, source_tz: str = "UTC") -> DataFrame:
    """Typed values of every paid line, naming the values that did not convert."""
    lines = ops.order_lines(_orders(spark, root), ops.PAID, source_tz)
    sources = {
        "order_date": "raw_order_date",
        "quantity": "raw_quantity",
        "transaction_installments": "raw_transaction_installments",
        "total_value": "raw_total_value",
        "total_product": "raw_total_product",
        "total_shipment": "raw_total_shipment",
        "transaction_value": "raw_transaction_value",
        "coupom_value": "raw_coupom_value",
    }
    errors = F.array_sort(
        F.array_compact(
            F.array(
                *[
                    F.when(F.col(raw).isNotNull() & F.col(out).isNull(), F.lit(out))
                    for out, raw in sources.items()
                ]
            )
        )
    )
    return lines.select(
        *ops.LINE_KEYS,
        "order_date",
        "quantity",
        "transaction_installments",
        "total_value",
        "total_product",
        "total_shipment",
        "transaction_value",
        "coupom_value",
        errors.alias("errors"),
    )


# ---- customers and keys ----------------------------------------------------

def upsert_customers_job(spark: SparkSession, root: str) -> DataFrame:
    """Merge this feed's contacts and return the stored customers table."""
    out = new_run_dir(spark, "customers")
    upsert = _upserted(spark, root, _paid_lines(spark, root))
    upsert.rejects.select(
        "batch_start", "batch_end", "cpf", "name", "email", "phone", "reasons"
    ).write.mode("overwrite").parquet(f"{out}/quarantine")
    upsert.table.write.mode("overwrite").parquet(f"{out}/customers")
    return spark.read.parquet(f"{out}/customers")


def rejected_contacts(spark: SparkSession, root: str) -> DataFrame:
    """Contact rows the upsert set aside, with reasons."""
    return _upserted(spark, root, _paid_lines(spark, root)).rejects.select(
        "batch_start", "batch_end", "cpf", "name", "email", "phone", "reasons"
    )


def customer_contact_changes(spark: SparkSession, root: str) -> DataFrame:
    """Stored customers the upsert changes, with old and new contact values."""
    after = upsert_customers_job(spark, root)
    return reports.contact_changes(tables.customers(spark, root), after)


def linked_customers(spark: SparkSession, root: str) -> DataFrame:
    """Accounts that share an e-mail or phone, over all contact data ever seen of them."""
    shared_dir(spark)
    lines = _paid_lines(spark, root).select(*ops.CONTACT_COLUMNS, "batch_end", "fetched_at").checkpoint()
    contacts = tables.customers(spark, root).select("cpf", "email", "phone").unionByName(lines.select("cpf", "email", "phone"))
    return linked.linked_customers(_upserted(spark, root, lines).table.checkpoint(), contacts)


def erase_customers_job(
    spark: SparkSession, root: str, asked: str = "id % 20 = 0", report_dir: str | None = None
) -> DataFrame:
    """The orders of the landed pages after erasing the customers for whom the condition ``asked`` holds."""
    shared_dir(spark)
    customers = _upserted(spark, root, _paid_lines(spark, root)).table.checkpoint()
    out = report_dir or new_run_dir(spark, "erased")
    return erase_customers(tables.pages(spark, root), customers, F.expr(asked), out)


def tax_id_variants(spark: SparkSession, root: str) -> DataFrame:
    """Tax ids that arrive in more than one written form."""
    return reports.tax_id_variants(_paid_lines(spark, root).select("cpf"), tables.customers(spark, root))


def order_lines_with_customer_id(spark: SparkSession, root: str) -> DataFrame:
    """Each paid order line (first fetch of its order) with its customer's id
    after this feed's contacts are upserted."""
    lines = _paid_lines(spark, root)
    customers = _upserted(spark, root, lines).table
    firsts = ops.first_order_occurrence(lines)
    return resolve_customer_id(firsts, customers).select(
        "order_id", "line_pos", "kit_sku", "quantity", "cpf", "customer_id"
    )


def resolve_customer_id_job(spark: SparkSession, root: str) -> DataFrame:
    """Customer id of every paid line by exact tax id, from the stored customers."""
    lines = resolve_customer_id(_paid_lines(spark, root), tables.customers(spark, root))
    return lines.select(*ops.LINE_KEYS, "cpf", "customer_id")


def unmatched_customers(spark: SparkSession, root: str) -> DataFrame:
    """Tax ids of paid lines that match no stored customer, with line counts."""
    lines = resolve_customer_id(_paid_lines(spark, root), tables.customers(spark, root))
    return (
        lines.filter(F.col("customer_id").isNull())
        .groupBy("cpf")
        .agg(F.count(F.lit(1)).alias("line_count"))
    )


def assign_surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Ids for the paid lines of orders not yet stored, continuing the table's."""
    stored = tables.orders(spark, root)
    lines = ops.first_order_occurrence(_paid_lines(spark, root)).join(
        loaded_order_ids(stored), "order_id", "left_anti"
    )
    return number_rows(lines, LINE_ARRIVAL, max_value(stored, "id")).select("order_id", "line_pos", "id")


def customer_first_seen_order(spark: SparkSession, root: str) -> DataFrame:
    """New customers in the order of their ids, and who first came with invalid data."""
    _, contacts = ops.split_contact_columns(_paid_lines(spark, root))
    return reports.first_seen_customers(ops.first_customer_per_batch(contacts), tables.customers(spark, root))


# ---- checks and rejects ----------------------------------------------------

def _checked_lines(spark: SparkSession, root: str) -> DataFrame:
    lines = resolve_customer_id(_paid_lines(spark, root), tables.customers(spark, root))
    return check_row_constraints(lines)


def check_row_constraints_job(spark: SparkSession, root: str) -> DataFrame:
    """Every order-line rule each paid line breaks."""
    return _checked_lines(spark, root).select(*ops.LINE_KEYS, "order_id", "violations")


def route_rejects_job(spark: SparkSession, root: str, on_error: str = "quarantine") -> DataFrame:
    """Paid lines set aside, per line or whole batch, written to a quarantine table."""
    _, rejected = route_rejects(_checked_lines(spark, root), on_error)
    out = new_run_dir(spark, "rejects")
    rejected.select(*ops.LINE_KEYS, "batch_start", "order_id", "reasons").write.parquet(out)
    return spark.read.parquet(out)


def reject_failed_batches(spark: SparkSession, root: str) -> DataFrame:
    """Every line of the batches that hold a failed line, written to a quarantine table."""
    return route_rejects_job(spark, root, on_error="reject_batch")


def null_key_counts(spark: SparkSession, root: str) -> DataFrame:
    """Lines without a customer id and edges without a component SKU."""
    lines = resolve_customer_id(_paid_lines(spark, root), tables.customers(spark, root))
    edges = catalog_steps(tables.sheet_rows(spark, root)).edges.rows
    a = lines.agg(F.count_if(F.col("customer_id").isNull()).alias("n")).select(
        F.lit("lines_without_customer_id").alias("metric"), F.col("n").cast("long")
    )
    b = edges.agg(
        F.count_if(F.col("product_sku").isNull() | (F.col("product_sku") == "")).alias("n")
    ).select(F.lit("edges_without_product_sku").alias("metric"), F.col("n").cast("long"))
    return a.unionByName(b)


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Orphan references of the warehouse's four foreign keys."""
    stored = tables.orders(spark, root)
    load = _catalog(spark, root)
    relations = [
        ("orders.customer_id", stored, "customer_id", tables.customers(spark, root), "id"),
        ("orders.kit_sku", stored, "kit_sku", load.kits, "sku"),
        ("kits_content.kit_sku", load.steps.kept_edges, "kit_sku", load.kits, "sku"),
        ("kits_content.product_sku", load.steps.kept_edges, "product_sku", load.products, "sku"),
    ]
    out = None
    for name, child, column, parent, parent_column in relations:
        found = (
            orphans(child.select(column), column, parent, parent_column)
            .groupBy(column)
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(
                F.lit(name).alias("relation"),
                F.col(column).cast("string").alias("child_key"),
                F.col("row_count").cast("long"),
            )
        )
        out = found if out is None else out.unionByName(found)
    return out


def warehouse_integrity_check(spark: SparkSession, root: str) -> DataFrame:
    """Offending row counts for every declared rule of customers and order lines."""
    return reports.warehouse_integrity(
        tables.customers(spark, root), tables.orders(spark, root), _catalog(spark, root).kits
    )


def duplicate_loaded_orders(spark: SparkSession, root: str) -> DataFrame:
    """Stored lines that repeat an earlier line in every column but the id."""
    return reports.duplicate_loaded_orders(tables.orders(spark, root))


# ---- catalog ---------------------------------------------------------------

def catalog_sheet_scan(spark: SparkSession, root: str, store: str = tables.DEFAULT_STORE) -> DataFrame:
    """Both catalog tabs of a store through its header map."""
    return tables.sheet_rows(spark, root, store)


def _steps(spark: SparkSession, root: str):
    return catalog_steps(tables.sheet_rows(spark, root))


def drop_incomplete_products(spark: SparkSession, root: str) -> DataFrame:
    """Product-tab rows with both a SKU and a name."""
    return _steps(spark, root).complete_products


def products_as_unit_kits(spark: SparkSession, root: str) -> DataFrame:
    """Every complete product as a one-unit kit of itself."""
    return cat.products_as_unit_kits(_steps(spark, root).complete_products)


def union_kit_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Kit-tab rows then unit kits, in sheet order."""
    return _steps(spark, root).catalog


def explode_composition(spark: SparkSession, root: str, report_dir: str | None = None) -> DataFrame:
    """Non-empty composition tokens of every catalog row; reports empty ones and null cells."""
    tokens = _steps(spark, root).tokens
    return _reported(tokens.rows, report_dir, skipped_tokens=tokens.rejects)


def parse_kit_components(spark: SparkSession, root: str, report_dir: str | None = None) -> DataFrame:
    """(product_sku, quantity) edges of the readable tokens; the others go to a quarantine."""
    edges = _steps(spark, root).edges
    return _reported(edges.rows, report_dir, unreadable_tokens=edges.rejects)


def component_skus(spark: SparkSession, root: str, report_dir: str | None = None) -> DataFrame:
    """Distinct SKU halves of the composition tokens; reports tokens that are only digits."""
    components = _steps(spark, root).components
    return _reported(components.rows, report_dir, digit_tokens=components.rejects)


def candidate_skus(spark: SparkSession, root: str) -> DataFrame:
    """Distinct SKUs by the simple cell rule."""
    return _steps(spark, root).candidates


def attach_product_names(spark: SparkSession, root: str) -> DataFrame:
    """Candidate SKUs with the names of matching complete products."""
    return _steps(spark, root).named


def reconcile_product_skus(spark: SparkSession, root: str) -> DataFrame:
    """Named candidates completed with the component SKUs they missed."""
    return _steps(spark, root).reconciled


def distinct_skus(spark: SparkSession, root: str) -> DataFrame:
    """Each SKU found by either rule, flagged by rule."""
    steps = _steps(spark, root)
    return cat.distinct_skus(steps.candidates, steps.components.rows)


def drop_null_components(spark: SparkSession, root: str, report_dir: str | None = None) -> DataFrame:
    """Edges that name a component SKU; reports how many don't."""
    steps = _steps(spark, root)
    count = steps.dropped_edges.agg(F.count(F.lit(1)).alias("dropped_edges"))
    return _reported(steps.kept_edges, report_dir, dropped_edges=count)


def check_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    """Catalog rows repeating an earlier row's SKU or a stored kit's."""
    return cat.check_unique_keys(_steps(spark, root).catalog, init_warehouse(spark).kits)


def insert_products_job(spark: SparkSession, root: str, report_dir: str | None = None) -> DataFrame:
    """The products table after inserting the reconciled SKU list; rejects go to a quarantine."""
    load = insert_products(init_warehouse(spark).products, _steps(spark, root).reconciled)
    return _reported(load.table, report_dir, rejected_products=load.rejects)


def insert_kits_job(spark: SparkSession, root: str, report_dir: str | None = None) -> DataFrame:
    """The kits table after inserting every catalog row; rejects go to a quarantine."""
    load = insert_kits(init_warehouse(spark).kits, _steps(spark, root).catalog)
    return _reported(load.table, report_dir, rejected_kits=load.rejects)


def insert_kit_contents_job(spark: SparkSession, root: str, report_dir: str | None = None) -> DataFrame:
    """The kits_content table after inserting the parsed edges; rejects go to a quarantine."""
    load = _catalog(spark, root)
    rejects = load.quarantine.where("target = 'kits_content'")
    return _reported(load.kits_content, report_dir, rejected_edges=rejects)


def load_catalog_job(spark: SparkSession, root: str) -> DataFrame:
    """Load and store products, kits and kits_content from the two tabs."""
    return write_catalog_load(_catalog(spark, root), new_run_dir(spark, "catalog"))


def catalog_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Everything the catalog load sets aside, with reasons."""
    return _catalog(spark, root).quarantine


def kits_without_contents(spark: SparkSession, root: str) -> DataFrame:
    """Stored kits with no bill-of-materials edge."""
    load = _catalog(spark, root)
    return load.kits.join(
        load.kits_content.select(F.col("kit_sku").alias("sku")).distinct(), "sku", "left_anti"
    )


# ---- order loads -----------------------------------------------------------

def unknown_kits_job(spark: SparkSession, root: str) -> DataFrame:
    """Ordered SKUs of paid lines missing from the loaded kits."""
    return unknown_kits(_paid_lines(spark, root), _catalog(spark, root).kits)


def add_placeholder_kits_job(spark: SparkSession, root: str, report_dir: str | None = None) -> DataFrame:
    """The stored kits table with a placeholder for every unknown ordered SKU.

    Reports ordered SKUs too long for the table.
    """
    lines, out = _paid_lines(spark, root), new_run_dir(spark, "kits")
    add_placeholder_kits(_catalog(spark, root).kits, lines).write.parquet(out)
    return _reported(spark.read.parquet(out), report_dir, rejected_kits=overlong_kits(lines))


def append_order_lines_job(spark: SparkSession, root: str, skip_loaded: bool = False) -> DataFrame:
    """The stored orders table after appending every checked line (optionally once per order)."""
    load = _order_load(spark, root)
    passing = load.lines.filter(F.size("violations") == 0)
    _, appended = append_order_lines(tables.orders(spark, root), passing, skip_loaded=skip_loaded)
    store = create_store(spark, new_run_dir(spark, "append"), {"orders": tables.table_path(root, "warehouse_lines")}, {})
    store.commit("append", added={"orders": appended})
    return store.table("orders")


def backfill_orders(spark: SparkSession, root: str) -> DataFrame:
    """Load every landed window and return the stored orders table."""
    return write_order_load(
        _order_load(spark, root), tables.orders(spark, root), new_run_dir(spark, "backfill")
    )


def backfill_orders_store(spark: SparkSession, root: str) -> WarehouseStore:
    """A lasting warehouse with the customers, kits and orders that a backfill leaves."""
    load = _order_load(spark, root)
    store = create_store(spark, new_run_dir(spark, "warehouse"), {"orders": tables.table_path(root, "warehouse_lines")}, {})
    # The stored orders stay where they are; only new lines are written.
    store.commit(
        "backfill",
        whole={"customers": load.customers, "kits": load.kits},
        added={"orders": load.appended},
        rejected={
            "rejected_lines": load.rejected_lines.select(*ops.LINE_KEYS, "batch_start", "order_id", "reasons"),
            "rejected_customers": load.rejected_customers,
            "rejected_pages": load.rejected_pages,
            "rejected_kits": load.rejected_kits,
        },
    )
    return store


def load_daily_orders_job(spark: SparkSession, root: str, run_date: str = "2024-12-27") -> DataFrame:
    """The orders table after loading the day before ``run_date``."""
    base = tables.orders(spark, root)
    load = load_daily_orders(
        tables.pages(spark, root),
        run_date,
        tables.customers(spark, root),
        base,
        _catalog(spark, root).kits,
    )
    return write_order_load(load, base, new_run_dir(spark, "daily"))


def _store(spark: SparkSession, root: str) -> WarehouseStore:
    """A fresh lasting warehouse with the tables as they stood before the feed, and the catalog's kits."""
    existing = {"customers": "warehouse_customers", "orders": "warehouse_lines"}
    return create_store(
        spark, new_run_dir(spark, "warehouse"),
        {name: tables.table_path(root, table) for name, table in existing.items()},
        {"kits": _catalog(spark, root).kits},
    )


def catch_up_daily_loads(
    spark: SparkSession, root: str, first_run_date: str = "2024-12-02", last_run_date: str = "2024-12-27"
) -> DataFrame:
    """The orders table after loading each missed day into one lasting warehouse."""
    store = _store(spark, root)
    catch_up(store, tables.pages(spark, root), first_run_date, last_run_date)
    return store.table("orders")


def daily_load_rerun(spark: SparkSession, root: str, run_date: str = "2024-12-27") -> DataFrame:
    """The orders table after loading the same day twice; the second load adds nothing."""
    store = _store(spark, root)
    for _ in range(2):
        load_day(store, tables.pages(spark, root), run_date)
    return store.table("orders")


def repair_stored_orders(spark: SparkSession, root: str, report_dir: str | None = None) -> DataFrame:
    """The stored orders table without retried copies and text NaN; reports the removed rows."""
    kept, removed = split_retried_orders(text_nan_to_null(tables.orders(spark, root)))
    out = new_run_dir(spark, "repaired-orders")
    kept.write.parquet(out)
    return _reported(spark.read.parquet(out), report_dir, removed_lines=removed)


def merge_split_customers_job(spark: SparkSession, root: str, report_dir: str | None = None) -> DataFrame:
    """The backfilled customers, one per tax id however written; their lines are written too."""
    out = new_run_dir(spark, "backfill")
    orders = write_order_load(_order_load(spark, root), tables.orders(spark, root), out)
    customers, moved = merge_split_customers(spark.read.parquet(f"{out}/customers"), orders)
    merged = report_dir or new_run_dir(spark, "merged")
    _reported(customers, merged, customers=customers, orders=moved)
    return spark.read.parquet(f"{merged}/customers")


def monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Orders, buyers and revenue per month and traffic source after a backfill."""
    return reports.monthly_sales(backfill_orders(spark, root))


def customer_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """How many customers order again, by month of first purchase, after a backfill."""
    return reports.customer_cohorts(backfill_orders(spark, root))


def customer_history(spark: SparkSession, root: str) -> DataFrame:
    """Every customer's contact versions after this feed's batches, with their periods."""
    store = create_store(
        spark, new_run_dir(spark, "history"), {"customers": tables.table_path(root, "warehouse_customers")}, {},
        {"customer_versions": history.VERSIONS},
    )
    history.start_history(store)
    _, contacts = ops.split_contact_columns(_paid_lines(spark, root))
    contacts = ops.first_customer_per_batch(contacts).checkpoint(eager=True)
    history.record_contacts(store, contacts, "feed")
    return history.contact_history(store)


def new_kit_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Sets of SKUs often ordered together, after a backfill."""
    return frequent_sets(backfill_orders(spark, root))


def forecast_product_demand(spark: SparkSession, root: str, first_week: str = "2024-10-28") -> DataFrame:
    """Forecast and actual units of each product in the eight weeks from ``first_week`` on."""
    return forecast_demand(backfill_orders(spark, root), _catalog(spark, root).kits_content, first_week)


def load_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per batch of a backfill: lines in = loaded + rejected + skipped."""
    return reconciliation(_order_load(spark, root))


def product_units_ordered(spark: SparkSession, root: str) -> DataFrame:
    """Units of each product ordered, through the bill of materials.

    Lines are first summed per kit (map-side combined, so a best-selling kit
    adds no skew), then joined to the kit's few edges.
    """
    orders = _order_load(spark, root).orders
    edges = _catalog(spark, root).kits_content
    per_kit = (
        orders.filter(F.col("kit_sku").isNotNull())
        .groupBy("kit_sku")
        .agg(
            F.sum(F.col("quantity").cast("long")).alias("_units"),
            F.count(F.lit(1)).alias("_lines"),
        )
    )
    return (
        per_kit.join(edges, "kit_sku")
        .groupBy("product_sku")
        .agg(
            F.sum(F.col("_units") * F.col("quantity").cast("long")).alias("units"),
            F.sum("_lines").cast("long").alias("line_count"),
        )
    )


# ---- staged files ----------------------------------------------------------

def _area(spark: SparkSession, name: str) -> StagingArea:
    return StagingArea(new_run_dir(spark, name))


def _staged(spark: SparkSession, root: str, name: str) -> StagingArea:
    area = _area(spark, name)
    staging.stage_order_batches(tables.pages(spark, root), area)
    return area


def stage_order_batches(spark: SparkSession, root: str, report_dir: str | None = None) -> DataFrame:
    """Write each batch's staged order-line and customer files; count their rows.

    Unreadable pages go to a quarantine.
    """
    counts, unreadable = staging.stage_order_batches(tables.pages(spark, root), _area(spark, "stage"))
    counts = counts.select("batch_start", "batch_end", "kind", F.col("row_count").cast("long"))
    return _reported(counts, report_dir, unreadable_pages=unreadable)


def order_csv_sink(spark: SparkSession, root: str) -> DataFrame:
    """Write every paid line to its batch's order-line CSV files; count rows per batch."""
    counts = staging.write_order_files(_paid_lines(spark, root), _area(spark, "order-sink").orders)
    return counts.select("batch_start", "batch_end", F.col("row_count").cast("long"))


def customer_csv_sink(spark: SparkSession, root: str) -> DataFrame:
    """Write each batch's first contact rows to its customer CSV files."""
    _, contacts = ops.split_contact_columns(_paid_lines(spark, root))
    counts = staging.write_customer_files(
        ops.first_customer_per_batch(contacts), _area(spark, "customer-sink").customers
    )
    return counts.select("batch_start", "batch_end", F.col("row_count").cast("long"))


def _resolved(spark: SparkSession, root: str) -> tuple[StagingArea, staging.Resolved]:
    area = _staged(spark, root, "resolve")
    customers = staging.load_staged_customers(tables.customers(spark, root), area).table
    return area, staging.resolve_staged_orders(area, customers)


def resolved_csv_sink(spark: SparkSession, root: str) -> DataFrame:
    """Write each batch's key-resolved lines (18 columns); count rows per batch."""
    _, resolved = _resolved(spark, root)
    return resolved.counts.select("batch_start", "batch_end", F.col("row_count").cast("long"))


def order_csv_scan(spark: SparkSession, root: str, report_dir: str | None = None) -> DataFrame:
    """Staged order-line files read back with their declared types; reports fields that don't convert."""
    scanned = staged.order_csv_scan(spark, _staged(spark, root, "order-scan").orders)
    rows = scanned.rows.select("batch_start", "batch_end", *schemas.STAGED_LINE_COLUMNS)
    return _reported(rows, report_dir, unreadable_fields=scanned.rejects)


def customer_csv_scan(spark: SparkSession, root: str) -> DataFrame:
    """Staged customer files read back as text."""
    area = _staged(spark, root, "customer-scan")
    return staged.customer_csv_scan(spark, area.customers).rows.select(
        "batch_start", "batch_end", "name", "phone", "email", "cpf"
    )


RESOLVED_SCAN_COLUMNS = [
    "batch_start", "batch_end", "order_id", "order_date", "customer_id", "status",
    "payment_method", "kit_sku", "quantity", "total_value", "total_product",
    "total_shipment", "coupom_code", "coupom_value", "delivery_state", "utm_source",
    "utm_medium", "utm_campaign", "transaction_installments", "transaction_value",
]


def resolved_csv_scan(spark: SparkSession, root: str, report_dir: str | None = None) -> DataFrame:
    """Key-resolved files read back; rows without an integer customer id are reported."""
    area, _ = _resolved(spark, root)
    scanned = staged.resolved_csv_scan(spark, area.resolved)
    return _reported(scanned.rows.select(*RESOLVED_SCAN_COLUMNS), report_dir, lines_without_customer=scanned.rejects)


def resolve_staged_orders(spark: SparkSession, root: str, report_dir: str | None = None) -> DataFrame:
    """Staged lines with their customer id; writes the resolved files and reports unknown tax ids."""
    _, resolved = _resolved(spark, root)
    return _reported(resolved.rows, report_dir, unknown_customers=resolved.unknown)


def load_staged_customers(spark: SparkSession, root: str, report_dir: str | None = None) -> DataFrame:
    """The stored customers table after upserting every staged customer file; rejects go to a quarantine."""
    load = staging.load_staged_customers(tables.customers(spark, root), _staged(spark, root, "staged-customers"))
    out = new_run_dir(spark, "customers")
    load.table.write.parquet(out)
    return _reported(spark.read.parquet(out), report_dir, rejected_customers=load.rejects)


def load_staged_lines(spark: SparkSession, root: str, report_dir: str | None = None) -> DataFrame:
    """The stored orders table after appending every resolved staged line; rejects go to a quarantine."""
    area, _ = _resolved(spark, root)
    load = staging.load_staged_lines(area, tables.orders(spark, root), _catalog(spark, root).kits)
    store = create_store(spark, new_run_dir(spark, "append"), {"orders": tables.table_path(root, "warehouse_lines")}, {})
    store.commit("staged lines", whole={"kits": load.kits}, added={"orders": load.appended})
    return _reported(store.table("orders"), report_dir, rejected_lines=load.rejected)


# ---- warehouse tables ------------------------------------------------------

def table_sink(spark: SparkSession, root: str) -> DataFrame:
    """Commit a backfill's customer, kit and order rows per (table, batch)."""
    out = new_run_dir(spark, "warehouse")
    load = _order_load(spark, root)
    lines = load.lines
    first_batch = lines.groupBy(F.col("kit_sku").alias("sku")).agg(
        F.min("batch_start").alias("batch_start")
    )
    placeholders = load.kits.filter("placeholder").join(first_batch, "sku").select(
        "sku", "name", "batch_start"
    )
    written = {
        # Customers that were stored before are updated, not added.
        "customers": load.touched_customers.join(tables.customers(spark, root).select("cpf"), "cpf", "left_anti"),
        "kits": placeholders,
        "orders": load.appended.select(*ORDERS_WITH_BATCH),
    }
    result = None
    for name, df in written.items():
        warehouse.commit_batches(df, f"{out}/{name}")
        counts = warehouse.committed_counts(spark, f"{out}/{name}", name)
        result = counts if result is None else result.unionByName(counts)
    return result.select("table_name", "batch_start", F.col("rows_committed").cast("long"))


def table_scan(spark: SparkSession, root: str) -> DataFrame:
    """The customer-key lookup: cpf and id of every stored customer."""
    return warehouse.table_scan(spark, tables.table_path(root, "warehouse_customers"), ["cpf", "id"])


def backfill_windows(
    spark: SparkSession, root: str, first: str = "2021-02-01", run_date: str = "2024-12-27", days: int = 7
) -> DataFrame:
    """The backfill's windows up to the day before ``run_date``, with landed pages.

    Windows are ``days`` long from ``first``, the last one clipped; each is
    matched to the landed pages whose window starts on it (an equi-join on
    the computed start, not a range join) and counts its distinct pages and
    fetches.  A window with no page is one the feed has not landed yet.
    """
    last = (dt.date.fromisoformat(run_date) - dt.timedelta(days=1)).isoformat()
    windows = window_plan(spark, first, last, days)
    pages = page_keys(tables.pages(spark, root)).select("batch_start", "batch_end", "fetch_id")
    pages = pages.where(F.col("batch_end") <= F.lit(last).cast("date"))
    assigned = pages.withColumn("window_start", window_of(F.col("batch_start"), first, days))
    counts = assigned.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("page_count"), F.count_distinct("fetch_id").alias("fetch_count")
    )
    return windows.join(counts, windows.batch_start == counts.window_start, "left").select(
        "batch_start",
        "batch_end",
        F.coalesce("page_count", F.lit(0)).cast("long").alias("page_count"),
        F.coalesce("fetch_count", F.lit(0)).cast("long").alias("fetch_count"),
    )
