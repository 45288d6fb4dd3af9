"""Syncing changed orders and erasing customers, on made-up pages."""

from __future__ import annotations

import json
from decimal import Decimal

from pyspark.sql import functions as F

from tests.conftest import rows_of
from tests.pages_fixture import body, order, page, pages_df
from vitrine import schemas
from vitrine.plans.changes import sync_orders
from vitrine.plans.erasure import erase_customers, erase_in_body
from vitrine.sources.pages import decode_pages

TWO = [{"sku": "K1", "product": "Kit", "quantity": 1}, {"sku": "K2", "product": "Kit", "quantity": 2}]


def one_page(spark, orders, fetch=1):
    return pages_df(spark, [page(fetch, "2024-03-04", "2024-03-10", 1, "2024-03-11", body(orders))])


def sync(spark, store, orders, label):
    sync_orders(store, decode_pages(one_page(spark, orders, 9)).orders, label)
    return {(r.id, r.order_id, r.kit_sku, r.quantity, r.total_value) for r in store.table("orders").collect()}


def test_erased_body_keeps_all_other_values():
    text = '{"data": [{"customer": {"data": {"cpf": "1", "phone": null, "x": "é\\ud800"}}, "v": 1.50, "n": 123456789012345678901234.5e400},' \
           ' {"customer": {"data": {"cpf": "2"}}, "text": "1.5 \\"2\\""}], "more": [1, -0.0, true]}'
    erased = erase_in_body(text, {0: "E5"})
    assert '"v": 1.50,' in erased and "123456789012345678901234.5e400" in erased
    expected = json.loads(text)
    expected["data"][0]["customer"]["data"] = {"cpf": "E5", "phone": None, "x": "é\ud800", "generic_name": "", "email": ""}
    assert json.loads(erased) == expected


def test_erased_customers_leave_no_personal_data(spark, tmp_path):
    customers = spark.createDataFrame(
        [(20, "Ana", "ana@x.example", "1.1", "9"), (3, "Ana S", "as@x.example", "11", None), (40, "Bia", "b@x.example", "-", "8"),
         (5, "Caio", "c@x.example", "55", "7")], schemas.CUSTOMERS)
    orders = [order(1, cpf="1-1", name="Ana"), order(2, cpf="55", name="Caio"), order(3, cpf=None, name="Nil"),
              order(4, cpf="11", name="Ana", status="cancelled", lines=[])]
    good = page(1, "2024-03-04", "2024-03-10", 1, "2024-03-11", body(orders))
    bad = page(2, "2024-03-04", "2024-03-10", 1, "2024-03-11", body(orders) + "]")
    out = str(tmp_path / "erased")
    found = erase_customers(pages_df(spark, [good, good, bad]), customers, F.expr("id % 20 = 0"), out)
    assert {(r.order_id, r.name, r.email, r.phone, r.cpf, r.erased) for r in found.collect()} == {
        (1, "", "", None, "E3", True), (2, "Caio", "um@example.com", "11000000001", "55", False),
        (3, "Nil", "um@example.com", "11000000001", None, False), (4, "", "", None, "E3", True),
    }
    assert found.count() == 4
    written = spark.read.parquet(f"{out}/order_pages").collect()
    assert sorted(r.body == "" for r in written) == [False, False, True]
    assert not any("Ana" in r.body for r in written)
    assert [r.fetch_id for r in spark.read.parquet(f"{out}/emptied_pages").collect()] == [2]
    assert rows_of(spark.read.parquet(f"{out}/customers")) == sorted(
        [(20, None, None, None, None), (3, None, None, None, None), (40, "Bia", "b@x.example", "-", "8"), (5, "Caio", "c@x.example", "55", "7")], key=repr)
