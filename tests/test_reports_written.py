"""What jobs set aside is written where it can be read back."""

from __future__ import annotations

import pytest

from tests.pages_fixture import body, order, page, pages_df
from vitrine.operators.loads import insert_products
from vitrine import schemas
from vitrine.operators.orders import order_lines
from vitrine.plans import jobs, staging
from vitrine.plans.staging import StagingArea
from vitrine.sources import staged
from vitrine.sources.pages import decode_pages


@pytest.mark.parametrize("job, report, column", [
    (jobs.explode_composition, "skipped_tokens", "reason"),
    (jobs.parse_kit_components, "unreadable_tokens", "token"),
    (jobs.component_skus, "digit_tokens", "token"),
    (jobs.drop_null_components, "dropped_edges", "dropped_edges"),
    (jobs.insert_products_job, "rejected_products", "reasons"),
    (jobs.insert_kits_job, "rejected_kits", "reasons"),
    (jobs.insert_kit_contents_job, "rejected_edges", "reasons"),
    (jobs.add_placeholder_kits_job, "rejected_kits", "reasons"),
    (jobs.paged_order_scan, "incomplete_fetches", "missing_pages"),
    (jobs.repair_stored_orders, "removed_lines", "order_id"),
    (jobs.stage_order_batches, "unreadable_pages", "reason"),
    (jobs.order_csv_scan, "unreadable_fields", "errors"),
    (jobs.resolved_csv_scan, "lines_without_customer", "reason"),
    (jobs.resolve_staged_orders, "unknown_customers", "cpf"),
    (jobs.load_staged_customers, "rejected_customers", "reasons"),
    (jobs.load_staged_lines, "rejected_lines", "reasons"),
])
def test_report_can_be_read(spark, sf0001, tmp_path, job, report, column):
    job(spark, sf0001, report_dir=str(tmp_path))
    rows = spark.read.parquet(f"{tmp_path}/{report}")
    assert column in rows.columns
    if report not in ("unreadable_tokens", "digit_tokens", "rejected_kits", "incomplete_fetches", "rejected_products", "rejected_edges",
                      "unreadable_fields", "lines_without_customer", "unknown_customers"):
        assert rows.count() > 0


def test_a_broken_row_keeps_no_valid_product_out(spark):
    stored = spark.createDataFrame([("OLD", "old")], "sku string, name string")
    rows = [("A", "a" * 101), ("A", "b"), ("A", ""), ("B", "x" * 101), ("OLD", "new"), (None, "n"), ("C", None), ("C", "")]
    load = insert_products(stored, spark.createDataFrame(rows, "sku string, name string"))
    assert sorted(map(tuple, load.table.collect())) == [("A", "b"), ("C", ""), ("OLD", "old")]
    rejects = sorted((str(r["sku"]), r["name"][:1], r["reasons"]) for r in load.rejects.collect())
    assert rejects == [
        ("A", "", ["duplicate_sku"]), ("A", "a", ["duplicate_sku", "name_length"]), ("B", "x", ["name_length"]),
        ("C", "", ["duplicate_sku"]), ("None", "n", ["sku_null"]), ("OLD", "n", ["exists"])]


def test_only_whole_json_bodies_are_decoded(spark):
    good = body([order(1)])
    bodies = [good, f" {good}\n", good + "]", good + "] junk", good + "}", good + ",0]", good + good, good[:-1], "", "  "]
    day = ("2024-03-04", "2024-03-04")
    decoded = decode_pages(pages_df(spark, [page(n, *day, 1, "2024-03-05 00:00:00", b) for n, b in enumerate(bodies)]))
    assert sorted(r["fetch_id"] for r in decoded.orders.collect()) == [0, 1]
    assert sorted(r["fetch_id"] for r in decoded.quarantine.collect()) == list(range(2, len(bodies)))


def test_staged_lines_of_unknown_customers_are_reported(spark, tmp_path):
    pages = pages_df(spark, [page(1, "2024-03-04", "2024-03-10", 1, "2024-03-11 08:00:00", body([order(1, cpf="1"), order(2, cpf="2")]))])
    area = StagingArea(str(tmp_path))
    staging.write_order_files(order_lines(decode_pages(pages).orders), area.orders)
    customers = spark.createDataFrame([(5, "Um", "u", "1", None)], schemas.CUSTOMERS)
    resolved = staging.resolve_staged_orders(area, customers)
    assert [(r["order_id"], r["cpf"]) for r in resolved.unknown.collect()] == [(2, "2")]
    scanned = staged.resolved_csv_scan(spark, area.resolved)
    assert [(r["order_id"], r["customer_id"]) for r in scanned.rows.collect()] == [(1, 5)]
    assert [(r["order_id"], r["reason"]) for r in scanned.rejects.collect()] == [(2, "customer_id_not_integer")]
