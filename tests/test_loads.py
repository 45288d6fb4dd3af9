"""Table loads: upsert, surrogate keys, kit contents, placeholders, rejects."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.pages_fixture import body, order, page, pages_df
from vitrine import schemas
from vitrine.operators.constraints import check_row_constraints, route_rejects
from vitrine.operators.keys import number_rows
from vitrine.operators.loads import add_placeholder_kits, insert_kit_contents, upsert_customers
from vitrine.plans.orders import load_orders

CONTACT = "batch_start date, batch_end date, cpf string, name string, phone string, email string, fetched_at timestamp, fetch_id long, page_no int, order_pos int, line_pos int"


def _contact(week, cpf, email, phone="1", name="N", pos=0):
    start = dt.date(2024, 1, 1) + dt.timedelta(days=7 * week)
    return (start, start + dt.timedelta(days=6), cpf, name, phone, email,
            dt.datetime(2024, 1, 8) + dt.timedelta(days=7 * week), week, 1, pos, 0)


def test_upsert_last_batch_wins_and_ids_are_dense(spark):
    current = spark.createDataFrame([(10, "Old", "old@example.com", "00000000001", "9")], schemas.CUSTOMERS)
    incoming = spark.createDataFrame(
        [
            _contact(0, "00000000001", "c@example.com"),
            _contact(1, "00000000001", "d@example.com", phone=None),
            _contact(0, "00000000002", "x@example.com", pos=1),
            _contact(0, "00000000003", "y" * 51 + "@example.com", pos=2),  # e-mail too long
            _contact(1, "00000000003", "z@example.com", pos=0),
            _contact(0, None, "n@example.com", pos=3),
        ],
        CONTACT,
    )
    up = upsert_customers(current, incoming)
    got = sorted((r.cpf, r.id, r.email, r.phone) for r in up.table.collect())
    assert got == [
        ("00000000001", 10, "d@example.com", None),
        ("00000000002", 11, "x@example.com", "1"),
        ("00000000003", 12, "z@example.com", "1"),
    ]
    reasons = sorted(tuple(r.reasons) for r in up.rejects.collect())
    assert reasons == [("cpf_null",), ("email_length",)]


def test_number_rows_is_dense_and_independent_of_partitioning(spark):
    df = spark.range(0, 500).select((F.col("id") * 7919 % 500).alias("k"))
    a = {r.k: r.id for r in number_rows(df.repartition(7), ["k"], 100).collect()}
    b = {r.k: r.id for r in number_rows(df.repartition(3), ["k"], 100).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(101, 601))
    assert a[0] == 101 and a[499] == 600


def test_kit_contents_first_quantity_wins_and_orphans_rejected(spark):
    edges = spark.createDataFrame(
        [(1, 1, 0, "K1", "AB1", 2), (1, 1, 1, "K1", "AB1", 3), (1, 2, 0, "K2", "AB1", 1),
         (1, 1, 2, "K1", "ZZ", 1), (1, 1, 3, "K1", "CR2", 0)],
        "sheet_rank int, row_no int, token_pos int, kit_sku string, product_sku string, quantity int",
    )
    kits = spark.createDataFrame([("K1", "")], schemas.KITS)
    products = spark.createDataFrame([("AB1", "Soap"), ("CR2", "Cream")], schemas.PRODUCTS)
    out = insert_kit_contents(spark.createDataFrame([], schemas.KITS_CONTENT), edges, kits, products)
    assert sorted(out.table.collect()) == [("K1", "AB1", 2)]
    assert sorted(tuple(r.reasons) for r in out.rejects.collect()) == [
        ("orphan_kit",), ("orphan_product",), ("quantity_not_positive",)
    ]


def test_placeholders_added_once(spark):
    kits = spark.createDataFrame([("K1", "Kit one")], schemas.KITS)
    lines = spark.createDataFrame([("K9",), ("K9",), ("K9",), ("K1",), (None,)], "kit_sku string")
    out = add_placeholder_kits(kits, lines)
    assert sorted(out.collect()) == [("K1", "Kit one", False), ("K9", "", True)]
    again = add_placeholder_kits(out.select("sku", "name"), lines)
    assert again.count() == 2


def test_reject_batch(spark):
    rows = spark.createDataFrame(
        [(dt.date(2024, 1, 1), dt.date(2024, 1, 7), 1, 1), (dt.date(2024, 1, 1), dt.date(2024, 1, 7), 2, 0),
         (dt.date(2024, 1, 8), dt.date(2024, 1, 14), 3, 1)],
        "batch_start date, batch_end date, order_id long, quantity int",
    ).withColumn("violations", F.when(F.col("quantity") <= 0, F.array(F.lit("quantity:positive"))).otherwise(F.array().cast("array<string>")))
    committed, rejected = route_rejects(rows, "reject_batch")
    assert sorted(r.order_id for r in committed.collect()) == [3]
    assert sorted((r.order_id, tuple(r.reasons)) for r in rejected.collect()) == [
        (1, ("batch_rejected",)), (2, ("quantity:positive",))
    ]


def test_row_constraints(spark):
    df = spark.createDataFrame(
        [(None, "x" * 51, -1, None)], "order_date timestamp, status string, quantity int, total_value decimal(10,2)"
    )
    for c in ("customer_id", "total_product", "total_shipment", "transaction_value", "payment_method",
              "coupom_code", "delivery_state", "kit_sku", "utm_source", "utm_medium", "utm_campaign"):
        df = df.withColumn(c, F.lit(None).cast("string" if c not in ("customer_id",) else "long"))
    v = check_row_constraints(df).first().violations
    assert "status:length" in v and "quantity:positive" in v and "order_date:null" in v
    assert "total_value:non_negative" not in v and v == sorted(v)


def _small_feed(spark):
    w1 = ("2024-03-04", "2024-03-10")
    w2 = ("2024-03-11", "2024-03-17")
    rows = [
        page(1, *w1, 1, "2024-03-11 04:00:00", body([order(1, email="a@example.com"),
                                                     order(2, cpf="00000000002", lines=[{"sku": "NEW", "product": "x", "quantity": 1}])])),
        page(2, *w2, 1, "2024-03-18 04:00:00", body([order(3, email="b@example.com"),
                                                     order(4, lines=[{"sku": "K1", "product": "Kit", "quantity": 0}])])),
        page(3, *w1, 1, "2024-04-01 04:00:00", body([order(1, email="a@example.com"), order(5)])),  # refetch
    ]
    return pages_df(spark, rows)


def test_backfill_rerun_adds_nothing(spark):
    pages = _small_feed(spark)
    customers = spark.createDataFrame([(5, "Um", "x@example.com", "00000000001", None)], schemas.CUSTOMERS)
    orders = spark.createDataFrame([], schemas.ORDERS)
    kits = spark.createDataFrame([("K1", "Kit one")], schemas.KITS)
    first = load_orders(pages, customers, orders, kits)
    rows = sorted((r.id, r.order_id, r.customer_id, r.kit_sku) for r in first.orders.collect())
    # order 1 once (refetch skipped), order 4 rejected (quantity 0), new customer id 6
    assert rows == [(1, 1, 5, "K1"), (2, 2, 6, "NEW"), (3, 5, 5, "K1"), (4, 3, 5, "K1")]
    assert sorted(r.sku for r in first.kits.filter("placeholder").collect()) == ["NEW"]
    second = load_orders(pages, first.customers, first.orders, first.kits.select("sku", "name"))
    assert sorted(second.orders.collect()) == sorted(first.orders.collect())
    assert second.appended.count() == 0
