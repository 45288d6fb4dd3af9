"""Catalog parsing rules, token by token, and the catalog load."""

from __future__ import annotations

from vitrine.operators import catalog as cat
from vitrine.plans.catalog import catalog_tables, load_catalog

TOKENS = ["2 AB1", "AB1", "2 AB 1", "10 AB1", "2AB1", "1 3PK", "1 A", "0 AB1", "-1 AB1", "2x AB1", "AB CD", "123"]


def _tokens(spark):
    rows = [(1, 1, i, "K1", t) for i, t in enumerate(TOKENS)]
    return spark.createDataFrame(rows, "sheet_rank int, row_no int, token_pos int, kit_sku string, token string")


def test_parse_kit_components(spark):
    parsed = cat.parse_kit_components(_tokens(spark))
    got = {r.token_pos: (r.product_sku, r.quantity) for r in parsed.rows.collect()}
    assert [got.get(i) for i in range(len(TOKENS))] == [
        ("AB1", 2), ("AB1", 1), ("AB1", 2), ("AB1", 10), ("2AB1", 1), ("3PK", 1), ("A", 1),
        ("AB1", 0), ("AB1", -1), None, None, None,
    ]
    assert sorted(r.token for r in parsed.rejects.collect()) == ["123", "2x AB1", "AB CD"]


def test_component_skus(spark):
    parsed = cat.component_skus(_tokens(spark))
    assert sorted(r.sku for r in parsed.rows.collect()) == ["2AB1", "3PK", "A", "AB1", "CD"]
    assert [r.token for r in parsed.rejects.collect()] == ["123"]


def test_candidate_skus(spark):
    catalog = spark.createDataFrame(
        [(1, 1, "K1", "n", ", ".join(TOKENS) + ","), (1, 2, "K2", "n", None), (1, 3, "K3", "n", " 2\tAB9 ")],
        "sheet_rank int, row_no int, sku string, name string, kit_composition string",
    )
    got = sorted(r.sku for r in cat.candidate_skus(catalog).collect())
    assert got == sorted({"AB1", "0AB1", "AB1", "3PK", "-1AB1", "xAB1", "ABCD", "23", "\tAB9"})


def test_explode_composition_reports_empty_and_null(spark):
    catalog = spark.createDataFrame(
        [(1, 1, "K1", "n", " 2 AB1,, CR2 ,"), (1, 2, "K2", "n", None), (2, 3, "P1", "n", "")],
        "sheet_rank int, row_no int, sku string, name string, kit_composition string",
    )
    parsed = cat.explode_composition(catalog)
    assert sorted((r.row_no, r.token_pos, r.token) for r in parsed.rows.collect()) == [(1, 0, "2 AB1"), (1, 2, "CR2")]
    assert sorted((r.reason, r.item) for r in parsed.rejects.collect()) == [
        ("empty_token", "1:1:1"), ("empty_token", "1:1:3"), ("empty_token", "2:3:0"), ("null_cell", "1:2"),
    ]


def _sheets(spark):
    rows = [
        ("kits", 1, "K1", "Kit one", "2 AB1, 3 AB1, CR2"),
        ("kits", 2, "K2", None, "AB1, ZZ9"),
        ("kits", 3, "K1", "Kit one again", "AB1"),
        ("kits", 4, "K3", "Kit three", None),
        ("kits", 5, "AB1", "Kit named like a product", "1 AB1"),
        ("products", 1, "AB1", "Soap", None),
        ("products", 2, "CR2", "Cream", None),
        ("products", 3, None, "No sku", None),
        ("products", 4, "CR3", "", None),
    ]
    return spark.createDataFrame(rows, "sheet string, row_no int, sku string, name string, kit_composition string")


def test_load_catalog(spark):
    load = load_catalog(_sheets(spark))
    products = sorted((r.sku, r.name) for r in load.products.collect())
    assert ("UNKNOWN", "UNKNOWN") in products
    assert ("AB1", "Soap") in products and ("CR2", "Cream") in products
    assert ("ZZ9", "") in products
    kits = sorted((r.sku, r.name) for r in load.kits.collect())
    # The kit-tab row wins over the product tab's unit kit of the same SKU; a null name becomes ''.
    assert kits == [("AB1", "Kit named like a product"), ("CR2", "Cream"), ("K1", "Kit one"), ("K2", ""), ("K3", "Kit three")]
    edges = sorted((r.kit_sku, r.product_sku, r.quantity) for r in load.kits_content.collect())
    # '2 AB1, 3 AB1': the first quantity wins.
    assert ("K1", "AB1", 2) in edges and ("K1", "AB1", 3) not in edges
    assert ("K2", "ZZ9", 1) in edges
    q = {(r.target, r.item, tuple(r.reasons)) for r in load.quarantine.collect()}
    assert ("kits", "K1", ("duplicate_sku",)) in q
    assert ("kits", "AB1", ("duplicate_sku",)) in q
    assert ("tokens", "1:4", ("null_cell",)) in q
    assert catalog_tables(load).count() == load.products.count() + load.kits.count() + load.kits_content.count()


def test_reload_changes_nothing(spark):
    first = load_catalog(_sheets(spark))
    from vitrine.plans.catalog import Warehouse, init_warehouse

    empty = init_warehouse(spark)
    current = Warehouse(empty.customers, first.products, first.kits, first.kits_content, empty.orders)
    again = load_catalog(_sheets(spark), current)
    assert sorted(again.products.collect()) == sorted(first.products.collect())
    assert sorted(again.kits.collect()) == sorted(first.kits.collect())
    assert sorted(again.kits_content.collect()) == sorted(first.kits_content.collect())


def test_backfill_windows_and_window_of(spark):
    from pyspark.sql import functions as F

    from vitrine.operators.windows import backfill_windows, window_of

    w = backfill_windows(spark, "2021-02-01", "2024-12-26")
    rows = w.orderBy("batch_start").collect()
    assert len(rows) == 204
    assert str(rows[-1].batch_start) == "2024-12-23" and str(rows[-1].batch_end) == "2024-12-26"
    assert backfill_windows(spark, "2024-01-02", "2024-01-01").count() == 0
    days = spark.createDataFrame([("2021-02-01",), ("2021-02-07",), ("2021-02-08",), ("2024-12-25",)], "d string")
    got = [str(r[0]) for r in days.select(window_of(F.to_date("d"), "2021-02-01")).collect()]
    assert got == ["2021-02-01", "2021-02-01", "2021-02-08", "2024-12-23"]
