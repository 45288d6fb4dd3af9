"""End-to-end invariants on the smallest table folder."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import rows_of
from tests.pages_fixture import body
from vitrine import schemas
from vitrine.plans import jobs, staging
from vitrine.plans.catalog import load_catalog
from vitrine.plans.resume import BackfillRun, final_orders, run_backfill, write_windows
from vitrine.schemas import STAGED_LINE_COLUMNS
from vitrine.sources import staged, tables


def test_reconciliation_law(spark, sf0001):
    rec = jobs.load_reconciliation(spark, sf0001)
    bad = rec.filter(F.col("lines_in") != F.col("loaded") + F.col("rejected") + F.col("skipped"))
    assert bad.count() == 0
    total_loaded = rec.agg(F.sum("loaded")).first()[0]
    base = tables.orders(spark, sf0001).count()
    assert jobs.backfill_orders(spark, sf0001).count() == base + total_loaded


def test_backfill_keeps_existing_rows_and_continues_ids(spark, sf0001):
    base = tables.orders(spark, sf0001)
    after = jobs.backfill_orders(spark, sf0001)
    assert base.exceptAll(after).count() == 0
    new = after.join(base.select("id"), "id", "left_anti")
    lo, hi, n = new.agg(F.min("id"), F.max("id"), F.count("id")).first()
    top = base.agg(F.max("id")).first()[0]
    assert lo == top + 1 and hi == top + n
    assert new.groupBy("order_id", "kit_sku", "quantity").count().count() <= n


def test_daily_load_twice_equals_once(spark, sf0001):
    kits = load_catalog(tables.sheet_rows(spark, sf0001)).kits
    from vitrine.plans.orders import load_daily_orders

    pages = tables.pages(spark, sf0001)
    once = load_daily_orders(pages, "2024-12-27", tables.customers(spark, sf0001), tables.orders(spark, sf0001), kits)
    twice = load_daily_orders(pages, "2024-12-27", once.customers, once.orders, once.kits.select("sku", "name"))
    assert rows_of(twice.orders) == rows_of(once.orders)


def test_staged_flow_equals_backfill(spark, sf0001):
    area = staging.StagingArea(tempfile.mkdtemp(prefix="vitrine-stage-"))
    counts, _ = staging.stage_order_batches(tables.pages(spark, sf0001), area)
    counts.count()
    customers = staging.load_staged_customers(tables.customers(spark, sf0001), area).table
    resolved = staging.resolve_staged_orders(area, customers)
    resolved.counts.count()
    kits = load_catalog(tables.sheet_rows(spark, sf0001)).kits
    loaded = staging.load_staged_lines(area, tables.orders(spark, sf0001), kits)
    assert rows_of(loaded.orders) == rows_of(jobs.backfill_orders(spark, sf0001))
    assert rows_of(customers) == rows_of(jobs.upsert_customers_job(spark, sf0001))


def test_order_csv_round_trip(spark, sf0001):
    path = tempfile.mkdtemp(prefix="vitrine-csv-") + "/orders"
    lines = jobs.flatten_paid_order_lines(spark, sf0001)
    staging.write_order_files(lines, path).count()
    back = staged.order_csv_scan(spark, path)
    assert back.rejects.count() == 0
    cols = ["batch_start", "batch_end", *STAGED_LINE_COLUMNS]
    assert rows_of(back.rows.select(*cols)) == rows_of(lines.select(*cols))


def test_csv_keeps_quotes_commas_newlines_and_empty_text(spark):
    path = tempfile.mkdtemp(prefix="vitrine-csv-") + "/customers"
    d = dt.date(2024, 1, 1)
    # Made-up contact values with separators, quotes, line breaks and empty text.
    rows = [(d, d, 'A "quoted", name', "", "a@example.com\n", "007"), (d, d, None, None, "NA", "0010")]
    df = spark.createDataFrame(rows, "batch_start date, batch_end date, name string, phone string, email string, cpf string")
    staging.write_customer_files(df.withColumn("fetched_at", F.lit(None).cast("timestamp"))
                                 .withColumn("fetch_id", F.lit(1)).withColumn("page_no", F.lit(1))
                                 .withColumn("order_pos", F.lit(0)).withColumn("line_pos", F.lit(0)), path).count()
    back = staged.customer_csv_scan(spark, path).rows.select("batch_start", "batch_end", "name", "phone", "email", "cpf")
    assert rows_of(back) == rows_of(df)


def test_resume_equals_uninterrupted(spark, sf0001):
    run = BackfillRun(tempfile.mkdtemp(prefix="vitrine-resume-"))
    pages = tables.pages(spark, sf0001)
    customers = tables.customers(spark, sf0001)
    orders = tables.orders(spark, sf0001)
    kits = load_catalog(tables.sheet_rows(spark, sf0001)).kits
    assert not run_backfill(pages, customers, orders, kits, run, windows_per_commit=64, max_commits=1)
    # Rows of a window the stopped attempt never recorded.
    write_windows(orders.limit(3).withColumn("batch_start", F.to_date(F.lit("2024-12-01"))), run.path("appended"), "stopped")
    assert run_backfill(pages, customers, orders, kits, run, windows_per_commit=64)
    assert rows_of(final_orders(spark, run, orders)) == rows_of(jobs.backfill_orders(spark, sf0001))


def test_csv_scan_refuses_another_column_order(spark, tmp_path):
    for name, text in (("a", "name,email,cpf,phone\nUm,um@example.com,1,2\n"), ("b", "cpf,name,email,phone\n1,Um,um@example.com,2\n")):
        folder = tmp_path / f"batch_start=2024-03-0{1 + (name == 'b')}" / "batch_end=2024-03-10"
        folder.mkdir(parents=True)
        (folder / f"{name}.csv").write_text(text)
    with pytest.raises(Exception, match="(?i)header"):
        staged.customer_csv_scan(spark, str(tmp_path)).rows.collect()


def test_staged_rows_keep_their_order_when_the_sort_spills(spark, tmp_path):
    day = dt.date(2024, 3, 4)
    rows = [(day, day + dt.timedelta(days=n % 2), dt.datetime(2024, 3, 12), 1, 1, n, 0, "Um", None, None, str(n)) for n in range(3000)]
    columns = "batch_start date, batch_end date, fetched_at timestamp, fetch_id long, page_no int, order_pos int, line_pos int"
    contacts = spark.createDataFrame(rows, columns + ", name string, phone string, email string, cpf string")
    conf, name = spark._jvm.org.apache.spark.SparkEnv.get().conf(), "spark.shuffle.spill.numElementsForceSpillThreshold"
    conf.set(name, "50")
    try:
        staging.write_customer_files(contacts, str(tmp_path / "c"))
    finally:
        conf.remove(name)
    back = staged.customer_csv_scan(spark, str(tmp_path / "c")).rows.orderBy("batch_end", "_file", "_pos")
    assert [int(r["cpf"]) for r in back.collect()] == [*range(0, 3000, 2), *range(1, 3000, 2)]
