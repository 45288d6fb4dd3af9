"""Loads into a warehouse that lasts from run to run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.plans.catalog import Warehouse, load_catalog
from vitrine.plans.orders import load_daily_orders
from vitrine.schemas import PAGE_COLUMNS
from vitrine.session import new_run_dir
from vitrine.sources.store import WarehouseStore

LINE_KEYS = ["fetch_id", "page_no", "order_pos", "line_pos", "batch_start", "order_id"]


def load_day(store: WarehouseStore, pages: DataFrame, run_date: str) -> None:
    """Load the day before ``run_date`` into the stored tables, as one commit.

    Only rows that the day adds or changes are written.
    """
    load = load_daily_orders(pages, run_date, store.table("customers"), store.table("orders"), store.table("kits"))
    store.commit(
        run_date,
        changed={"customers": load.touched_customers},
        added={"kits": load.kits.where("placeholder"), "orders": load.appended},
        rejected={
            "rejected_lines": load.rejected_lines.select(*LINE_KEYS, "reasons"),
            "rejected_customers": load.rejected_customers.select("batch_start", "cpf", "name", "email", "phone", "reasons"),
            "rejected_pages": load.rejected_pages,
            "rejected_kits": load.rejected_kits,
        },
    )


def catch_up(store: WarehouseStore, pages: DataFrame, first_run_date: str, last_run_date: str) -> None:
    """Load the day before each run date from the first to the last, one after the other.

    Each load works on the tables that the one before it stored, so a range can
    be split over several runs.  Days without pages are passed over.
    """
    first, last = (dt.date.fromisoformat(d) - dt.timedelta(days=1) for d in (first_run_date, last_run_date))
    landed = pages.where(F.col("batch_start").between(first, last) & (F.col("batch_start") == F.col("batch_end")))
    # The landed pages are read once and dealt out by day, so each load reads only its own.
    path = new_run_dir(store.spark, "days")
    landed.select(*PAGE_COLUMNS).withColumn("day", F.col("batch_start")).write.partitionBy("day").parquet(path)
    by_day = store.spark.read.schema(landed.select(*PAGE_COLUMNS, F.col("batch_start").alias("day")).schema).parquet(path)
    for (day,) in by_day.select("day").distinct().orderBy("day").collect():
        own = by_day.where(F.col("day") == F.lit(day)).drop("day")
        load_day(store, own, (day + dt.timedelta(days=1)).isoformat())


def reload_catalog(store: WarehouseStore, sheet_rows: DataFrame, label: str) -> None:
    """Add what is new in the catalog tabs to the stored catalog, as one commit.

    Stored rows stay as they are, also those that the tabs no longer have.
    """
    stored = Warehouse(**{name: store.table(name) for name in ("customers", "products", "kits", "kits_content", "orders")})
    load = load_catalog(sheet_rows, stored)
    store.commit(label, added=load.added, rejected={"rejected_catalog": load.quarantine})


def stored_catalog(store: WarehouseStore, since: int) -> DataFrame:
    """Products, kits and kit contents as one frame; ``added`` marks rows of commit ``since`` or later."""
    text, number = F.lit(None).cast("string"), F.lit(None).cast("int")
    added = (F.col("commit") >= since).alias("added")
    contents = store.table("kits_content", with_commit=True).select(
        F.lit("kits_content").alias("target"), F.col("kit_sku").alias("sku"), text.alias("name"), "product_sku", "quantity", added
    )
    for name in ("products", "kits"):
        rows = store.table(name, with_commit=True)
        contents = contents.unionByName(
            rows.select(F.lit(name).alias("target"), "sku", "name", text.alias("product_sku"), number.alias("quantity"), added)
        )
    return contents
