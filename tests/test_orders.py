"""Decoding pages and preparing order lines, on made-up pages."""

from __future__ import annotations

from decimal import Decimal

from tests.pages_fixture import body, order, page, pages_df
from vitrine.operators import orders as ops
from vitrine.plans.reports import fetch_completeness
from vitrine.sources.pages import decode_pages

W = ("2024-03-04", "2024-03-10")


def _pages(spark):
    o1 = order(1001, lines=[{"sku": "K1", "product": "Kit one", "quantity": 1},
                            {"sku": "AB1", "product": "Soap", "quantity": "2"},
                            {"sku": "AB1", "product": "Soap", "quantity": 0}],
               promocode={"code": "TEN"})
    o2 = order(1002, cpf="000.000.000-02", status="pending", lines=[])
    o3 = order("1003", value_total="12,50", value_products="99999999999.99", shipment_cost="7.5",
               transactions=[], payments=[])
    o4 = order(1004, transactions=[
        {"created_at": {"date": "2024-03-06 10:00:00"}, "installments": "2", "amount": "20.005"},
        {"created_at": {"date": "2024-03-07 10:00:00"}, "installments": 9, "amount": 1}])
    good = body([o1, o2, o3, o4])
    rows = [
        page(1, *W, 1, "2024-03-11 04:00:00", good),
        page(1, *W, 1, "2024-03-11 04:00:00", good),  # the same page stored twice
        page(1, *W, 2, "2024-03-11 04:00:01", good[:40]),  # cut off mid-text
        page(2, "2024-03-11", "2024-03-17", 1, "2024-03-18 04:00:00", body([])),
    ]
    return pages_df(spark, rows)


def test_decode_quarantines_invalid_and_drops_copies(spark):
    decoded = decode_pages(_pages(spark))
    summary = ops.order_summary(decoded.orders).collect()
    assert sorted((r.fetch_id, r.page_no, r.order_pos) for r in summary) == [(1, 1, i) for i in range(4)]
    by_pos = {r.order_pos: r for r in summary}
    assert by_pos[2].number is None  # "1003" is text, not a JSON integer
    assert [by_pos[i].line_count for i in range(4)] == [3, 0, 1, 1]
    assert [(r.fetch_id, r.page_no, r.reason) for r in decoded.quarantine.collect()] == [(1, 2, "invalid_json")]


def test_header_conversions(spark):
    decoded = decode_pages(_pages(spark))
    rows = {r.order_pos: r for r in ops.flatten_order_header(decoded.orders).collect()}
    assert rows[0].coupom_code == "TEN" and rows[0].coupom_value == Decimal("10.00")
    assert rows[1].coupom_code is None and rows[1].cpf == "000.000.000-02"
    assert rows[2].total_value is None  # decimal comma
    assert rows[2].total_product is None  # beyond DECIMAL(10,2)
    assert rows[2].total_shipment == Decimal("7.50")
    assert rows[2].order_date is None and rows[2].payment_method is None
    assert rows[3].transaction_installments == 2 and rows[3].transaction_value == Decimal("20.01")
    tx = {r.order_pos: r.transaction_count for r in ops.first_transaction(decoded.orders).collect()}
    assert tx == {0: 1, 1: 1, 2: 0, 3: 2}


def test_paid_lines_and_quantities(spark):
    lines = ops.order_lines(decode_pages(_pages(spark)).orders)
    got = sorted((r.order_pos, r.line_pos, r.kit_sku, r.quantity) for r in lines.collect())
    assert got == [(0, 0, "K1", 1), (0, 1, "AB1", 2), (0, 2, "AB1", 0), (2, 0, "K1", 1), (3, 0, "K1", 1)]


def test_first_customer_per_batch_keeps_arrival_order(spark):
    rows = [
        page(1, *W, 1, "2024-03-11 04:00:00", body([order(1, email="a@example.com"), order(2, email="b@example.com")])),
        page(1, *W, 2, "2024-03-11 04:00:01", body([order(3, email="c@example.com")])),
        page(2, "2024-03-11", "2024-03-17", 1, "2024-03-18 04:00:00", body([order(4, email="d@example.com")])),
    ]
    lines = ops.order_lines(decode_pages(pages_df(spark, rows)).orders)
    _, contacts = ops.split_contact_columns(lines)
    firsts = sorted((str(r.batch_start), r.email) for r in ops.first_customer_per_batch(contacts).collect())
    assert firsts == [("2024-03-04", "a@example.com"), ("2024-03-11", "d@example.com")]


def test_first_order_occurrence(spark):
    rows = [
        page(1, *W, 1, "2024-03-11 04:00:00", body([order(1), order(2)])),
        page(7, *W, 1, "2024-04-01 04:00:00", body([order(1), order(2), order(3)])),  # a later refetch
    ]
    lines = ops.order_lines(decode_pages(pages_df(spark, rows)).orders)
    got = sorted((r.order_id, r.fetch_id) for r in ops.first_order_occurrence(lines).collect())
    assert got == [(1, 1), (2, 1), (3, 7)]


def test_only_whole_json_bodies_are_valid(spark):
    good = body([order(1)])
    texts = [good, f" {good}\n", "", "  ", f"{good} x", good + good, good.replace('"', "'"), good[:-9], "[]"]
    rows = [page(i, "2024-03-04", "2024-03-10", 1, "2024-03-11 08:00:00", t) for i, t in enumerate(texts)]
    decoded = decode_pages(pages_df(spark, rows))
    assert sorted(r["fetch_id"] for r in decoded.quarantine.collect()) == [2, 3, 4, 5, 6, 7]
    assert sorted(r["fetch_id"] for r in decoded.orders.collect()) == [0, 1]


def test_total_pages_from_any_readable_page(spark):
    pages = [(1, "{cut", 1), (1, body([order(2)], 2), 2), (2, body([order(3)], 2), 1)]
    rows = [page(f, "2024-03-04", "2024-03-10", n, "2024-03-11 08:00:00", t) for f, t, n in pages]
    found = {r["fetch_id"]: (r["complete"], r["all_landed"]) for r in fetch_completeness(pages_df(spark, rows)).collect()}
    assert found == {1: (False, True), 2: (False, False)}
