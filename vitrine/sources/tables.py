"""A folder of input tables, one Parquet table per name.

The feed lands ``order_pages``; the store exports ``kit_sheet`` and
``product_sheet``; the warehouse as it stood before the feed began is
``warehouse_customers`` and ``warehouse_lines``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine import schemas
from vitrine.sources.catalog import CatalogTabs, catalog_sheet_scan
from vitrine.sources.pages import read_order_pages

DEFAULT_STORE = "default"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def pages(spark: SparkSession, root: str) -> DataFrame:
    return read_order_pages(spark, table_path(root, "order_pages"))


def stores(root: str) -> dict[str, CatalogTabs]:
    """The store map for a folder holding one store's exported tabs."""
    return {
        DEFAULT_STORE: CatalogTabs(
            kit_path=table_path(root, "kit_sheet"),
            product_path=table_path(root, "product_sheet"),
        )
    }


def sheet_rows(spark: SparkSession, root: str, store: str = DEFAULT_STORE) -> DataFrame:
    return catalog_sheet_scan(spark, store, stores(root))


def customers(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "warehouse_customers")).select(
        *schemas.CUSTOMER_COLUMNS
    )


def orders(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "warehouse_lines")).select(*schemas.ORDER_COLUMNS)
