"""Repairs and reports on stored tables, against plain restatements on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

from tests.conftest import rows_of
from tests.pages_fixture import body, order, page, pages_df
from vitrine import schemas
from vitrine.operators.orders import first_customer_per_batch, order_lines, split_contact_columns
from vitrine.operators.loads import upsert_customers
from vitrine.operators.repairs import merge_split_customers, split_retried_orders, text_nan_to_null
from vitrine.plans import reports
from vitrine.sources.pages import decode_pages

TIME = dt.datetime(2020, 5, 31, 23, 30, tzinfo=dt.timezone.utc)


def line(id_, order_id, kit="K1", customer=1, source="ads", time=TIME, total="10.00", **other):
    row = dict.fromkeys(schemas.ORDER_COLUMNS) | dict(
        id=id_, order_id=order_id, order_date=time, customer_id=customer, status="paid", kit_sku=kit, quantity=1,
        total_value=Decimal(total), utm_source=source) | other
    return tuple(row[c] for c in schemas.ORDER_COLUMNS)


def orders_df(spark, lines):
    return spark.createDataFrame(lines, schemas.ORDERS)


def without_copies(lines):
    runs = []
    for row in sorted(r for r in lines if r[1] is not None):
        if not runs or runs[-1][0][1] != row[1]:
            runs.append([])
        runs[-1].append(row)
    kept, seen = [r[0] for r in lines if r[1] is None], set()
    for run in runs:
        bag = (run[0][1], frozenset(Counter(r[1:] for r in run).items()))
        kept += [] if bag in seen else [r[0] for r in run]
        seen.add(bag)
    return sorted(kept)


def test_retried_copies_go_and_real_repeats_stay(spark):
    rng = random.Random(8)
    lines, id_ = [], 0
    for _ in range(300):
        number = rng.choice([None, *range(1, 12)])
        for kit in rng.choices(["K1", "K2", None], k=rng.randint(1, 3)):
            id_ += rng.randint(1, 3)
            lines.append(line(id_, number, kit))
    kept, removed = split_retried_orders(orders_df(spark, lines).repartition(5))
    expected = without_copies(lines)
    assert sorted(r["id"] for r in kept.collect()) == expected
    assert sorted(r["id"] for r in removed.collect()) == sorted({r[0] for r in lines} - set(expected))


def test_text_nan_becomes_null_in_optional_columns(spark):
    rows = text_nan_to_null(orders_df(spark, [line(1, 1, "NaN", source="nan", status="NaN", utm_medium="NaN")])).collect()
    assert (rows[0].kit_sku, rows[0].utm_medium, rows[0].utm_source, rows[0].status) == (None, None, "nan", "NaN")


def test_merged_customers_keep_all_lines(spark):
    customers = spark.createDataFrame(
        [(4, "B", "b", "1.2-3", None), (2, "A", "a", "123", "9"), (9, "C", "c", "12 3", None), (5, "D", "d", "45-6", None),
         (6, "E", "e", "-", None), (7, "F", "f", "-", None)], schemas.CUSTOMERS)
    orders = orders_df(spark, [line(i, i, customer=c) for i, c in enumerate([4, 2, 9, 9, 5, 6, None])])
    merged, moved = merge_split_customers(customers, orders)
    assert {r["id"]: (r["name"], r["cpf"], r["merged_ids"], r["line_count"]) for r in merged.collect()} == {
        2: ("A", "123", [4, 9], 4), 5: ("D", "456", [], 1), 6: ("E", "-", [], 1), 7: ("F", "-", [], 0)}
    assert [r["customer_id"] for r in moved.orderBy("id").collect()] == [2, 2, 2, 2, 5, 6, None]
    again, _ = merge_split_customers(merged.select(*schemas.CUSTOMER_COLUMNS), moved)
    assert again.count() == 4 and again.where("size(merged_ids) > 0").count() == 0


def test_each_order_counts_once_in_its_month(spark):
    june = TIME + dt.timedelta(hours=1)
    lines = [line(3, 1, total="99.00", time=june), line(1, 1), line(2, 1), line(4, 2, customer=2), line(5, None), line(6, None, source="NaN"),
             line(7, 3, source=None), line(8, 4, time=june)]
    found = rows_of(reports.monthly_sales(orders_df(spark, lines)))
    may, june = dt.date(2020, 5, 1), dt.date(2020, 6, 1)
    assert found == rows_of(spark.createDataFrame(
        [(may, "ads", 3, 2, Decimal("30.00")), (may, None, 2, 1, Decimal("20.00")), (june, "ads", 1, 1, Decimal("10.00"))],
        "month date, utm_source string, orders long, customers long, revenue decimal(20,2)"))


def test_cohorts_follow_customers_from_their_first_month(spark):
    july = TIME + dt.timedelta(days=40)
    lines = [line(1, 1), line(2, 1), line(3, 2, time=july), line(4, 3, time=july, total="5.00"), line(5, 4, customer=2), line(6, None, customer=3, time=july)]
    found = rows_of(reports.customer_cohorts(orders_df(spark, lines)))
    may, july = dt.date(2020, 5, 1), dt.date(2020, 7, 1)
    assert found == rows_of(spark.createDataFrame(
        [(may, 0, 2, 2, 2, Decimal("20.00"), 1.0), (may, 2, 2, 1, 2, Decimal("15.00"), 0.5), (july, 0, 1, 1, 1, Decimal("10.00"), 1.0)],
        "cohort_month date, months_since int, cohort_size long, customers long, orders long, revenue decimal(20,2), retention double"))


def test_a_week_fetched_day_by_day_lacks_no_day(spark):
    days = [page(n, f"2024-03-{n:02d}", f"2024-03-{n:02d}", 1, "2024-04-01 00:00:00", body([])) for n in range(4, 11)]
    rows = [*days, page(20, "2024-03-11", "2024-03-17", 1, "2024-04-01 00:00:00", body([], total_pages=2)),
            page(21, "2024-03-16", "2024-03-20", 1, "2024-04-01 00:00:00", body([]))]
    windows = [("2024-03-04", "2024-03-10"), ("2024-03-11", "2024-03-17"), ("2024-03-05", "2024-03-05"), ("2024-03-05", "2024-03-05")]
    windows = spark.createDataFrame([tuple(map(dt.date.fromisoformat, w)) for w in windows], "batch_start date, batch_end date")
    found = {(r[0].day, r[1].day): tuple(r)[2:] for r in reports.window_fetches(pages_df(spark, rows), windows).collect()}
    assert found == {(4, 10): (0, 0, "missing", 0), (11, 17): (1, 0, "failed", 5), (5, 5): (1, 1, "complete", 0)}


def test_new_customers_are_numbered_as_the_upsert_does(spark):
    pages = pages_df(spark, [
        page(1, "2024-03-04", "2024-03-04", 1, "2024-03-05 00:00:00", body([
            order(1, cpf="1", email=None), order(2, cpf="1"), order(3, cpf="2"), order(4, cpf="7"), order(5, cpf=None)])),
        page(2, "2024-03-05", "2024-03-05", 1, "2024-03-06 00:00:00", body([order(6, cpf="3"), order(7, cpf="1"), order(8, cpf="4", name=None)])),
    ])
    customers = spark.createDataFrame([(40, "Old", "o", "7", None)], schemas.CUSTOMERS)
    contacts = first_customer_per_batch(split_contact_columns(order_lines(decode_pages(pages).orders))[1])
    found = {r["cpf"]: (r["id"], r["first_batch_start"].day, r["valid_batch_start"].day, r["invalid_first"])
             for r in reports.first_seen_customers(contacts, customers).collect()}
    assert found == {"2": (41, 4, 4, False), "3": (42, 5, 5, False), "1": (43, 4, 5, True)}
    upserted = {r["cpf"]: r["id"] for r in upsert_customers(customers, contacts).table.collect()}
    assert {c: v[0] for c, v in found.items()} == {c: i for c, i in upserted.items() if i > 40}
