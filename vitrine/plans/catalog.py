"""Catalog load: kit and product tabs -> products, kits and kits_content.

Starts from the empty warehouse (plus the seeded ``UNKNOWN`` product) and
quarantines every row a table rule rejects, so the sheet owner can fix the
tabs.  An existing key is rejected, never updated, so a reload changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine import schemas
from vitrine.operators import catalog as cat
from vitrine.operators.loads import insert_kit_contents, insert_kits, insert_products

UNKNOWN_PRODUCT = ("UNKNOWN", "UNKNOWN")


@dataclass
class Warehouse:
    """The five warehouse tables."""

    customers: DataFrame
    products: DataFrame
    kits: DataFrame
    kits_content: DataFrame
    orders: DataFrame


def init_warehouse(spark: SparkSession) -> Warehouse:
    """Five empty tables, plus the seeded ``UNKNOWN`` product."""
    return Warehouse(
        customers=spark.createDataFrame([], schemas.CUSTOMERS),
        products=spark.createDataFrame([UNKNOWN_PRODUCT], schemas.PRODUCTS),
        kits=spark.createDataFrame([], schemas.KITS),
        kits_content=spark.createDataFrame([], schemas.KITS_CONTENT),
        orders=spark.createDataFrame([], schemas.ORDERS),
    )


@dataclass
class CatalogSteps:
    """Every intermediate of the catalog load, for reports and checks."""

    complete_products: DataFrame
    catalog: DataFrame
    tokens: cat.Parsed
    edges: cat.Parsed
    components: cat.Parsed
    candidates: DataFrame
    named: DataFrame
    reconciled: DataFrame
    kept_edges: DataFrame
    dropped_edges: DataFrame


def catalog_steps(sheet_rows: DataFrame) -> CatalogSteps:
    """From ``catalog_sheet_scan`` rows to the three tables' incoming rows."""
    kit_rows = sheet_rows.filter(F.col("sheet") == "kits")
    product_rows = sheet_rows.filter(F.col("sheet") == "products")
    complete = cat.drop_incomplete_products(product_rows)
    catalog = cat.union_kit_catalog(kit_rows, cat.products_as_unit_kits(complete))
    tokens = cat.explode_composition(catalog)
    edges = cat.parse_kit_components(tokens.rows)
    components = cat.component_skus(tokens.rows)
    candidates = cat.candidate_skus(catalog)
    named = cat.attach_product_names(candidates, complete)
    reconciled = cat.reconcile_product_skus(named, components.rows)
    kept, dropped = cat.drop_null_components(edges.rows)
    return CatalogSteps(
        complete_products=complete,
        catalog=catalog,
        tokens=tokens,
        edges=edges,
        components=components,
        candidates=candidates,
        named=named,
        reconciled=reconciled,
        kept_edges=kept,
        dropped_edges=dropped,
    )


@dataclass
class CatalogLoad:
    products: DataFrame
    kits: DataFrame
    kits_content: DataFrame
    quarantine: DataFrame
    steps: CatalogSteps
    added: dict[str, DataFrame]  # rows inserted, by table, parents first


def load_catalog(sheet_rows: DataFrame, current: Warehouse | None = None) -> CatalogLoad:
    """Load the catalog tabs into ``current`` (default: an empty warehouse).

    ``quarantine`` has one row per rejected occurrence: ``target`` ('tokens',
    'products', 'kits' or 'kits_content'), ``item`` and ``reasons``.
    """
    spark = sheet_rows.sparkSession
    current = current or init_warehouse(spark)
    steps = catalog_steps(sheet_rows)
    products = insert_products(current.products, steps.reconciled)
    kits = insert_kits(current.kits, steps.catalog)
    contents = insert_kit_contents(
        current.kits_content, steps.kept_edges, kits.table, products.table
    )
    token_rejects = steps.tokens.rejects.unionByName(
        steps.edges.rejects.select("reason", "item")
    ).select(F.lit("tokens").alias("target"), "item", F.array("reason").alias("reasons"))
    quarantine = (
        token_rejects.unionByName(
            products.rejects.select(F.lit("products").alias("target"), F.col("sku").alias("item"), "reasons")
        )
        .unionByName(
            kits.rejects.select(F.lit("kits").alias("target"), F.col("sku").alias("item"), "reasons")
        )
        .unionByName(_content_rejects(contents.rejects))
    )
    return CatalogLoad(
        products=products.table,
        kits=kits.table,
        kits_content=contents.table,
        quarantine=quarantine,
        steps=steps,
        added={"products": products.added, "kits": kits.added, "kits_content": contents.added},
    )


def _content_rejects(rejects: DataFrame) -> DataFrame:
    return rejects.select(
        F.lit("kits_content").alias("target"),
        F.concat(
            F.coalesce("kit_sku", F.lit("")), F.lit("|"), F.coalesce("product_sku", F.lit(""))
        ).alias("item"),
        "reasons",
    )


def catalog_tables(load: CatalogLoad) -> DataFrame:
    """The three loaded tables as one frame with a ``target`` column."""
    s = F.lit(None).cast("string")
    i = F.lit(None).cast("int")
    return (
        load.products.select(F.lit("products").alias("target"), "sku", "name", s.alias("product_sku"), i.alias("quantity"))
        .unionByName(
            load.kits.select(F.lit("kits").alias("target"), "sku", "name", s.alias("product_sku"), i.alias("quantity"))
        )
        .unionByName(
            load.kits_content.select(
                F.lit("kits_content").alias("target"),
                F.col("kit_sku").alias("sku"),
                s.alias("name"),
                "product_sku",
                "quantity",
            )
        )
    )


def write_catalog_load(load: CatalogLoad, out: str) -> DataFrame:
    """Store the three tables and the quarantine; kits_content goes last.

    The edges are checked against the stored products and kits, read back,
    so the parents are computed once and every stored edge has them.
    Returns the stored tables as one frame with a ``target`` column.
    """
    spark = load.products.sparkSession
    load.products.write.mode("overwrite").parquet(f"{out}/products")
    load.kits.write.mode("overwrite").parquet(f"{out}/kits")
    products = spark.read.parquet(f"{out}/products")
    kits = spark.read.parquet(f"{out}/kits")
    contents = insert_kit_contents(
        spark.createDataFrame([], schemas.KITS_CONTENT), load.steps.kept_edges, kits, products
    )
    contents.table.write.mode("overwrite").parquet(f"{out}/kits_content")
    other = load.quarantine.filter(F.col("target") != "kits_content")
    other.unionByName(_content_rejects(contents.rejects)).write.mode("overwrite").parquet(
        f"{out}/quarantine"
    )
    stored = CatalogLoad(
        products=products,
        kits=kits,
        kits_content=spark.read.parquet(f"{out}/kits_content"),
        quarantine=spark.read.parquet(f"{out}/quarantine"),
        steps=load.steps,
        added=load.added,
    )
    return catalog_tables(stored)
