"""The store's catalog spreadsheet: a kit tab and a product tab.

Each store names its tabs and headers differently, so both are parameters:
a ``CatalogTabs`` per store says where each tab lives and how its headers map
to ``sku``, ``name`` and (kit tab only) ``kit_composition``.  Tabs may be
exported as Parquet or as header CSV; CSV tabs are read as text only, with
doubled quotes inside quoted fields, and numbered in file order.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Default header maps: exported column -> catalog column.
KIT_HEADERS = {"sku_dos_componentes": "kit_composition", "sku": "sku", "descricao": "name"}
PRODUCT_HEADERS = {"sku": "sku", "descricao": "name"}


@dataclass(frozen=True)
class CatalogTabs:
    kit_path: str
    product_path: str
    kit_headers: Mapping[str, str] = field(default_factory=lambda: dict(KIT_HEADERS))
    product_headers: Mapping[str, str] = field(default_factory=lambda: dict(PRODUCT_HEADERS))
    fmt: str = "parquet"


def _read_tab(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt == "csv":
        # One unsplit file per tab keeps the row order; number rows from 1.
        raw = spark.read.csv(
            path, header=True, inferSchema=False, escape='"', multiLine=True,
            mode="PERMISSIVE",
        )
        return raw.withColumn("row_no", (F.monotonically_increasing_id() + 1).cast("int"))
    raise ValueError(f"unsupported tab format {fmt!r}")


def map_sheet_headers(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select ``row_no`` and the mapped headers under their catalog names."""
    return df.select("row_no", *[F.col(src).alias(dst) for src, dst in mapping.items()])


def catalog_sheet_scan(
    spark: SparkSession, store: str, stores: Mapping[str, CatalogTabs]
) -> DataFrame:
    """Both tabs of ``store`` as one frame: sheet, row_no, sku, name, kit_composition."""
    if store not in stores:
        known = ", ".join(sorted(stores))
        raise ValueError(f"unknown store {store!r}; known stores: {known}")
    tabs = stores[store]
    kits = map_sheet_headers(_read_tab(spark, tabs.kit_path, tabs.fmt), tabs.kit_headers)
    products = map_sheet_headers(
        _read_tab(spark, tabs.product_path, tabs.fmt), tabs.product_headers
    )
    kits = kits.select(
        F.lit("kits").alias("sheet"), "row_no", "sku", "name", "kit_composition"
    )
    products = products.select(
        F.lit("products").alias("sheet"),
        "row_no",
        "sku",
        "name",
        F.lit(None).cast("string").alias("kit_composition"),
    )
    return kits.unionByName(products)
