"""Table loads as pure functions: (current table, incoming rows) -> next table.

Each returns the next table and the incoming rows it set aside, with reasons.
Writing the result is the job of :mod:`vitrine.sources.warehouse`.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions import char_length
from vitrine.operators.constraints import customer_rules, rule_list
from vitrine.operators.keys import max_value, number_rows
from vitrine.operators.orders import first_order_occurrence
from vitrine.schemas import CUSTOMER_COLUMNS, LINE_ARRIVAL, ORDER_COLUMNS
from vitrine.session import pinned


@dataclass
class Loaded:
    """Next table, and the incoming rows rejected with ``reasons``."""

    table: DataFrame
    rejects: DataFrame
    touched: DataFrame | None = None  # rows inserted or updated, with their batch
    added: DataFrame | None = None  # rows inserted


def upsert_customers(
    current: DataFrame, incoming: DataFrame, arrival: Sequence[str] = LINE_ARRIVAL, start_after: int | None = None
) -> Loaded:
    """Merge contact rows into the customers table by tax id.

    ``incoming`` holds one contact row per (batch, cpf) with its ``arrival``
    columns (see ``first_customer_per_batch``).  Invalid rows are rejected.
    Per cpf the row of the latest batch wins, nulls included; known tax ids
    keep their id, new ones get dense ids after the largest existing id in the
    order of their first valid row.  The per-cpf reduction is an aggregate, so
    a customer present in every batch is combined map-side before the shuffle.
    ``current`` may be only the customers that ``incoming`` names, if
    ``start_after`` is the largest id of the whole table.
    """
    if start_after is None:
        start_after = max_value(current, "id")
    checked = incoming.withColumn("reasons", rule_list(customer_rules()))
    rejects = checked.filter(F.size("reasons") > 0)
    valid = checked.filter(F.size("reasons") == 0)
    latest = valid.groupBy("cpf").agg(
        F.max_by(
            F.struct("name", "email", "phone", "batch_start"), F.struct("batch_start", "batch_end")
        ).alias("_new"),
        F.min(F.struct(*arrival)).alias("_first"),
    )
    # Known and new customers are told apart, numbered and written from it.
    merged = pinned(current.select(*CUSTOMER_COLUMNS).join(latest, "cpf", "full_outer"), "merged-customers")
    touched = F.col("_new").isNotNull()
    attrs = [
        F.when(touched, F.col("_new." + c)).otherwise(F.col(c)).alias(c)
        for c in ("name", "email", "phone")
    ]
    batch = F.col("_new.batch_start").alias("batch_start")
    kept = merged.filter(F.col("id").isNotNull()).select(
        "id", *attrs, "cpf", "_first", batch, touched.alias("_touched")
    )
    fresh = merged.filter(F.col("id").isNull()).select(*attrs, "cpf", "_first", batch)
    numbered = number_rows(fresh, ["_first", "cpf"], start_after)
    table = kept.select(*CUSTOMER_COLUMNS).unionByName(numbered.select(*CUSTOMER_COLUMNS))
    touched_rows = (
        kept.filter("_touched")
        .select(*CUSTOMER_COLUMNS, "batch_start")
        .unionByName(numbered.select(*CUSTOMER_COLUMNS, "batch_start"))
    )
    return Loaded(table=table, rejects=rejects, touched=touched_rows)


def resolve_customer_id(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Add ``customer_id`` by exact tax-id match; misses keep a null.

    The customers table has one row per cpf, so no line is repeated.  A hot
    tax id only skews the line side, which AQE's skew-join handling splits.
    """
    keys = customers.select("cpf", F.col("id").alias("customer_id"))
    return lines.join(keys, "cpf", "left")


def unknown_kits(lines: DataFrame, kits: DataFrame) -> DataFrame:
    """Distinct non-null ordered SKUs absent from ``kits``, with line counts."""
    counts = (
        lines.filter(F.col("kit_sku").isNotNull())
        .groupBy(F.col("kit_sku").alias("sku"))
        .agg(F.count(F.lit(1)).alias("line_count"))
    )
    return counts.join(kits.select("sku").distinct(), "sku", "left_anti")


MAX_SKU_LENGTH = 100


def add_placeholder_kits(kits: DataFrame, lines: DataFrame) -> DataFrame:
    """Kits table with one ``''``-named row per unknown ordered SKU.

    Adds a ``placeholder`` flag.  Existing kits never change, and adding the
    same lines again adds nothing.  SKUs that the table can't hold are left
    out; ``overlong_kits`` reports them.
    """
    unknown = unknown_kits(lines, kits).filter(char_length(F.col("sku")) <= MAX_SKU_LENGTH)
    existing = kits.select("sku", "name", F.lit(False).alias("placeholder"))
    added = unknown.select("sku", F.lit("").alias("name"), F.lit(True).alias("placeholder"))
    return existing.unionByName(added)


def overlong_kits(lines: DataFrame) -> DataFrame:
    """(sku, line_count, reasons) of ordered SKUs too long for the kits table."""
    long = lines.filter(char_length(F.col("kit_sku")) > MAX_SKU_LENGTH)
    return long.groupBy(F.col("kit_sku").alias("sku")).agg(
        F.count(F.lit(1)).alias("line_count"), F.any_value(F.array(F.lit("sku_length"))).alias("reasons")
    )


def loaded_order_ids(orders: DataFrame, among: DataFrame | None = None) -> DataFrame:
    """Order numbers in ``orders``, on request only those that ``among`` has too."""
    ids = orders.select("order_id").filter(F.col("order_id").isNotNull())
    if among is not None:
        ids = ids.join(among.select("order_id").distinct(), "order_id", "left_semi")
    return ids.distinct()


def skip_loaded_orders(incoming: DataFrame, loaded: DataFrame) -> DataFrame:
    """Drop orders whose number is in ``loaded`` or was met earlier in arrival order.

    Stored orders go first: the rest is then already grouped by order number.
    """
    numbered = incoming.filter(F.col("order_id").isNotNull()).join(loaded, "order_id", "left_anti")
    return first_order_occurrence(numbered).unionByName(incoming.filter(F.col("order_id").isNull()))


def append_order_lines(
    current: DataFrame, incoming: DataFrame, skip_loaded: bool = False, loaded: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """(next orders table, appended rows).

    New ids continue after the largest existing id, dense in line arrival
    order.  With ``skip_loaded`` an order already stored, or met earlier among
    the incoming lines, is skipped whole, which makes a rerun add nothing.
    ``loaded`` are the stored order numbers where the caller knows them.
    """
    # Only these columns are shuffled and sorted.
    incoming = incoming.select(*[c for c in ORDER_COLUMNS if c != "id"], *LINE_ARRIVAL, "batch_end")
    if skip_loaded:
        incoming = skip_loaded_orders(incoming, loaded_order_ids(current) if loaded is None else loaded)
    appended = number_rows(incoming, LINE_ARRIVAL, max_value(current, "id")).select(
        *ORDER_COLUMNS, *LINE_ARRIVAL, "batch_end"
    )
    table = current.select(*ORDER_COLUMNS).unionByName(appended.select(*ORDER_COLUMNS))
    return table, appended


def _sku_rules(max_name: int) -> list:
    return [
        ("sku_null", F.col("sku").isNull()),
        ("sku_length", char_length(F.col("sku")) > 100),
        ("name_length", char_length(F.col("name")) > max_name),
    ]


def insert_products(current: DataFrame, incoming: DataFrame) -> Loaded:
    """Insert (sku, name) rows; a stored or repeated SKU is rejected, never updated.

    A null name becomes ``''``.  Among incoming rows that share a SKU and break
    no length rule, the kept one has a non-empty name if any, then the smallest
    name by code point; all others of that SKU are duplicates.
    """
    rows = incoming.select("sku", F.coalesce(F.col("name"), F.lit("")).alias("name"))
    stored = current.select(F.col("sku").alias("_stored")).distinct()
    rows = rows.join(stored, F.col("sku") == F.col("_stored"), "left").withColumn(
        "_broken", rule_list([*_sku_rules(100), ("exists", F.col("_stored").isNotNull())])
    )
    same = Window.partitionBy("sku")
    rank = F.row_number().over(
        same.orderBy(F.size("_broken") > 0, F.col("name") == "", F.col("name").cast("binary"))
    )
    repeats = (rank > 1) & (F.min(F.size("_broken")).over(same) == 0)
    checked = rows.withColumn("_repeats", repeats).withColumn(
        "reasons", F.when(F.col("_repeats"), F.array_sort(F.array_append("_broken", F.lit("duplicate_sku")))).otherwise(F.col("_broken"))
    )
    accepted = checked.filter(F.size("reasons") == 0).select("sku", "name")
    rejects = checked.filter(F.size("reasons") > 0).select("sku", "name", "reasons")
    return Loaded(table=current.select("sku", "name").unionByName(accepted), rejects=rejects, added=accepted)


def insert_kits(current: DataFrame, incoming: DataFrame) -> Loaded:
    """Insert catalog rows in (sheet_rank, row_no) order; the first SKU wins.

    A null name becomes ``''``.  A later row repeating a SKU, a SKU already
    stored, a null SKU or an over-long SKU or name is rejected.
    """
    rows = incoming.select(
        "sheet_rank", "row_no", "sku", F.coalesce(F.col("name"), F.lit("")).alias("name")
    )
    rank = Window.partitionBy("sku").orderBy("sheet_rank", "row_no")
    stored = current.select(F.col("sku").alias("_stored")).distinct()
    checked = (
        rows.withColumn("_rank", F.when(F.col("sku").isNotNull(), F.row_number().over(rank)))
        .join(stored, F.col("sku") == F.col("_stored"), "left")
        .withColumn(
            "reasons",
            rule_list(
                _sku_rules(300)
                + [
                    ("duplicate_sku", F.col("_rank") > 1),
                    ("exists", F.col("_stored").isNotNull()),
                ]
            ),
        )
    )
    accepted = checked.filter(F.size("reasons") == 0).select("sku", "name")
    rejects = checked.filter(F.size("reasons") > 0).select(
        "sheet_rank", "row_no", "sku", "name", "reasons"
    )
    return Loaded(table=current.select("sku", "name").unionByName(accepted), rejects=rejects, added=accepted)


def insert_kit_contents(
    current: DataFrame, incoming: DataFrame, kits: DataFrame, products: DataFrame
) -> Loaded:
    """Insert bill-of-materials edges; repeats of a pair are ignored.

    Rejected: a quantity not above 0, an over-long SKU, or a kit or product
    missing from its table.  Of the remaining rows, per (kit_sku,
    product_sku) the first in (sheet_rank, row_no, token_pos) order is stored
    unless the pair is already stored.
    """
    kit_keys = kits.select(F.col("sku").alias("_kit")).distinct()
    product_keys = products.select(F.col("sku").alias("_product")).distinct()
    checked = (
        incoming.join(kit_keys, F.col("kit_sku") == F.col("_kit"), "left")
        .join(product_keys, F.col("product_sku") == F.col("_product"), "left")
        .withColumn(
            "reasons",
            rule_list(
                [
                    ("quantity_not_positive", ~(F.col("quantity") > 0) | F.col("quantity").isNull()),
                    (
                        "sku_length",
                        (char_length(F.col("kit_sku")) > 100)
                        | (char_length(F.col("product_sku")) > 100),
                    ),
                    ("orphan_kit", F.col("_kit").isNull()),
                    ("orphan_product", F.col("_product").isNull()),
                ]
            ),
        )
        .drop("_kit", "_product")
    )
    good = checked.filter(F.size("reasons") == 0)
    first = Window.partitionBy("kit_sku", "product_sku").orderBy(
        "sheet_rank", "row_no", "token_pos"
    )
    new_edges = (
        good.withColumn("_rn", F.row_number().over(first))
        .filter("_rn = 1")
        .select("kit_sku", "product_sku", "quantity")
        .join(current.select("kit_sku", "product_sku"), ["kit_sku", "product_sku"], "left_anti")
    )
    table = current.select("kit_sku", "product_sku", "quantity").unionByName(new_edges)
    return Loaded(table=table, rejects=checked.filter(F.size("reasons") > 0), added=new_edges)
