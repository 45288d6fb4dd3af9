"""Steps that keep large tables within bounds: what is handed on, read again or written."""

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tests.conftest import rows_of
from tests.pages_fixture import body, order, page, pages_df
from vitrine.operators import keys
from vitrine.operators.loads import append_order_lines, upsert_customers
from vitrine.operators.repairs import merge_split_customers
from vitrine.plans import erasure, jobs, profile
from vitrine.plans.catalog import load_catalog
from vitrine.plans.orders import load_orders, prepare_lines
from vitrine.plans.resume import BackfillRun, final_orders, run_backfill
from vitrine.session import PAGES_AT_ONCE
from vitrine.sources import tables


def many_pages(spark, n=300):
    """Made-up fetches of one page each."""
    text = body([order(1)])
    return pages_df(spark, [page(i, "2024-03-04", "2024-03-04", 1, "2024-03-05T01:00:00", text) for i in range(n)])


def test_field_profile_hands_python_few_pages_at_once(spark, monkeypatch):
    def sizes(batches):
        for b in batches:
            yield pd.DataFrame([(1, 1, None, "size", str(len(b)), 1, 1)], columns=[c.split()[0] for c in profile.PAGE_PROFILE.split(", ")])

    monkeypatch.setattr(profile, "_profile_pages", sizes)
    found = [int(r["json_type"]) for r in profile.field_profile(many_pages(spark).coalesce(1)).collect()]
    assert max(found) <= PAGES_AT_ONCE


def test_erasure_hands_python_few_pages_at_once(spark, monkeypatch, tmp_path):
    @F.pandas_udf(StringType())
    def sizes(bodies: pd.Series, positions: pd.Series, aliases: pd.Series) -> pd.Series:
        return pd.Series([str(len(bodies))] * len(bodies))

    monkeypatch.setattr(erasure, "_erased_bodies", sizes)
    customers = spark.createDataFrame([(1, "A", "a@example.com", "1", None)], "id long, name string, email string, cpf string, phone string")
    erasure.erase_customers(many_pages(spark).coalesce(1), customers, F.lit(True), str(tmp_path / "out"))
    written = spark.read.parquet(str(tmp_path / "out/order_pages"))
    assert max(int(r["body"]) for r in written.collect()) <= PAGES_AT_ONCE


def test_restarted_backfill_parses_no_page_again(spark, sf0001, tmp_path):
    run, pages = BackfillRun(str(tmp_path)), tables.pages(spark, sf0001)
    rest = tables.customers(spark, sf0001), tables.orders(spark, sf0001), load_catalog(tables.sheet_rows(spark, sf0001)).kits, run
    assert not run_backfill(pages, *rest, windows_per_commit=64, max_commits=1)
    assert run_backfill(pages.limit(0), *rest, windows_per_commit=64)
    assert rows_of(final_orders(spark, run, rest[1])) == rows_of(jobs.backfill_orders(spark, sf0001))


def test_backfilled_store_leaves_stored_orders_where_they_are(spark, sf0001):
    store = jobs.backfill_orders_store(spark, sf0001)
    assert tables.table_path(sf0001, "warehouse_lines") in [r["path"] for r in store.records()]
    assert rows_of(store.table("orders")) == rows_of(jobs.backfill_orders(spark, sf0001))


def test_appended_lines_are_sorted_without_unused_columns(spark, monkeypatch):
    seen, pinned = [], keys.pinned
    monkeypatch.setattr(keys, "pinned", lambda df, name: seen.append(df.columns) or pinned(df, name))
    lines = prepare_lines(many_pages(spark, 3))[0].withColumn("customer_id", F.lit(1).cast("long"))
    orders = spark.createDataFrame([], jobs.schemas.ORDERS)
    _, appended = append_order_lines(orders, lines, skip_loaded=True)
    assert [r["id"] for r in appended.collect()] == [1]
    assert not {"name", "email", "cpf", "kit_name", "raw_total_value"} & set(seen[0])


def test_customers_are_compared_with_part_of_the_table(spark):
    contacts = spark.createDataFrame(
        [("2024-03-04", "2024-03-04", "9", "N", None, "n@example.com", 1)],
        "batch_start string, batch_end string, cpf string, name string, phone string, email string, at int")
    part = spark.createDataFrame([(1, "A", "a@example.com", "1", None)], "id long, name string, email string, cpf string, phone string")
    table = upsert_customers(part, contacts, ["at"], start_after=70).table
    assert sorted((r["id"], r["cpf"]) for r in table.collect()) == [(1, "1"), (71, "9")]


def plan_text(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_unreadable_pages_are_found_without_another_parse(spark):
    day = "2024-03-04", "2024-03-04"
    # Made up: one page is cut off, one has no orders.
    texts = [body([order(1), order(2, status="open"), order(3, lines=[])]), body([order(4)])[:-9], body([])]
    pages = pages_df(spark, [page(n, *day, 1, "2024-03-05T01:00:00", t) for n, t in enumerate(texts)] * 2)
    lines, rejected = prepare_lines(pages)
    assert "from_json" not in plan_text(rejected)
    assert [(r["fetch_id"], r["reason"]) for r in rejected.collect()] == [(1, "invalid_json")]
    assert [int(r["order_id"]) for r in lines.collect()] == [1]


def test_checked_lines_carry_no_contacts_or_values_as_sent(spark):
    stored = [spark.createDataFrame([], s) for s in (jobs.schemas.CUSTOMERS, jobs.schemas.ORDERS, jobs.schemas.KITS)]
    load = load_orders(many_pages(spark, 2), *stored)
    assert not {"name", "email", "phone", "kit_name", "raw_total_value", "raw_order_date"} & set(load.lines.columns)
    assert [r["customer_id"] for r in load.appended.collect()] == [1]


def test_known_and_new_customers_are_told_apart_by_one_comparison(spark):
    columns = "id long, name string, email string, cpf string, phone string"
    known = spark.createDataFrame([(1, "A", "a@example.com", "1", None)], columns)
    contacts = spark.createDataFrame(
        [("2024-03-04", "2024-03-04", cpf, "N", None, "n@example.com", 1) for cpf in "12"],
        "batch_start string, batch_end string, cpf string, name string, phone string, email string, at int")
    table = upsert_customers(known, contacts, ["at"]).table
    assert "FullOuter" not in plan_text(table)
    assert sorted((r["id"], r["name"], r["cpf"]) for r in table.collect()) == [(1, "N", "1"), (2, "N", "2")]


def test_merged_customers_are_grouped_once_for_all_order_lines(spark):
    columns = "id long, name string, email string, cpf string, phone string"
    customers = spark.createDataFrame([(1, "A", "a@example.com", "1-2", None), (2, "A", "a@example.com", "12", None)], columns)
    orders = spark.createDataFrame([(n, 7, 2) for n in range(3)], "id long, order_id long, customer_id long")
    missing = {f.name: F.lit(None).cast(f.dataType) for f in jobs.schemas.ORDERS if f.name not in orders.columns}
    merged, moved = merge_split_customers(customers, orders.withColumns(missing))
    assert "collect_list" not in plan_text(moved)
    assert [(r["id"], r["line_count"]) for r in merged.collect()] == [(1, 3)]
