"""Builders for small landed-page tables.

Every name, tax id, e-mail and amount here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

PAGE_SCHEMA = (
    "fetch_id long, batch_start date, batch_end date, page_no int, fetched_at timestamp, body string"
)


def order(number, cpf="00000000001", name="Cliente Um", email="um@example.com", phone="11000000001",
          status="paid", created="2024-03-04 23:58:00.000000", lines=None, transactions=None,
          payments=None, promocode=None, value_total=105.5, value_products=100, shipment_cost=15.5,
          value_discount=10, state="SP", utm=("search", None, None)):
    if lines is None:
        lines = [{"sku": "K1", "product": "Kit one", "quantity": 1}]
    if transactions is None:
        transactions = [{"created_at": {"date": "2024-03-05 00:01:00.000000"}, "installments": 3,
                         "amount": value_total}]
    return {
        "number": number,
        "created_at": {"date": created},
        "status": {"data": {"name": status}},
        "customer": {"data": {"generic_name": name, "email": email, "cpf": cpf,
                              "phone": {"full_number": phone}}},
        "transactions": {"data": transactions},
        "payments": [{"name": "card"}] if payments is None else payments,
        "value_total": value_total,
        "value_products": value_products,
        "shipment_cost": shipment_cost,
        "value_discount": value_discount,
        "shipping_address": {"data": {"state": state}},
        "utm_source": utm[0],
        "utm_medium": utm[1],
        "utm_campaign": utm[2],
        "promocode": {"data": [] if promocode is None else promocode},
        "spreadsheet": {"data": lines},
    }


def body(orders, total_pages=1):
    return json.dumps({"meta": {"pagination": {"total_pages": total_pages}}, "data": orders})


def page(fetch_id, start, end, page_no, fetched, text):
    return (
        fetch_id,
        dt.date.fromisoformat(start),
        dt.date.fromisoformat(end),
        page_no,
        dt.datetime.fromisoformat(fetched),
        text,
    )


def pages_df(spark, rows):
    return spark.createDataFrame(rows, PAGE_SCHEMA)
