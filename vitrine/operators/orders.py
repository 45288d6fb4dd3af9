"""Operators over decoded orders: flattening, line explosion and contacts.

Input is the ``orders`` frame of :func:`vitrine.sources.pages.decode_pages`:
one row per order occurrence (a page may be fetched again, so one order number
can occur several times), with ``o`` the parsed order.  Text values are kept
exactly as sent; numbers and times go through :mod:`vitrine.functions`.
A page may also be stored twice; each operator that reads ``orders`` projects its
columns inside the scan's stage and then drops the copies, so the only shuffle
carries narrow rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions import parse_amount, parse_int, parse_wall_time, wall_time_date
from vitrine.schemas import LINE_ARRIVAL, ORDER_ARRIVAL

PAGE_ORDER_KEYS = ["fetch_id", "page_no", "order_pos"]
LINE_KEYS = PAGE_ORDER_KEYS + ["line_pos"]
PAID = ("paid",)

SUMMARY_COLUMNS = [
    "fetch_id", "page_no", "order_pos", "batch_start", "batch_end", "fetched_at",
    "number", "created_at", "status", "line_count",
]


def _o(path: str) -> Column:
    return F.col("o." + path)


def _first_transaction() -> Column:
    return F.get(_o("transactions.data"), 0)


def order_summary(orders: DataFrame) -> DataFrame:
    """One row per order occurrence: keys, page window, number, creation text,
    status text and number of lines."""
    return orders.select(
        "fetch_id",
        "page_no",
        "order_pos",
        "batch_start",
        "batch_end",
        "fetched_at",
        _o("number").alias("number"),
        _o("created_at.date").alias("created_at"),
        _o("status.data.name").alias("status"),
        F.coalesce(F.size(_o("spreadsheet.data")), F.lit(0)).alias("line_count"),
    ).distinct()


def filter_paid(summary: DataFrame, statuses: Sequence[str] = PAID) -> DataFrame:
    """Keep rows whose status equals one of ``statuses`` exactly."""
    return summary.filter(F.col("status").isin(list(statuses)))


def filter_created_range(summary: DataFrame, start: str, end: str) -> DataFrame:
    """Keep rows created on a date in [start, end] (creation text read as UTC)."""
    d = wall_time_date(F.col("created_at"))
    return summary.filter(
        d.between(F.to_date(F.lit(start)), F.to_date(F.lit(end)))
    )


def raw_header(source_tz: str = "UTC") -> dict[str, Column]:
    """The order-level values, as sent, before type conversion."""
    t0 = _first_transaction()
    return {
        "order_id": _o("number"),
        "name": _o("customer.data.generic_name"),
        "email": _o("customer.data.email"),
        "cpf": _o("customer.data.cpf"),
        "phone": _o("customer.data.phone.full_number"),
        "status": _o("status.data.name"),
        "payment_method": F.get(_o("payments"), 0).getField("name"),
        "delivery_state": _o("shipping_address.data.state"),
        "utm_source": _o("utm_source"),
        "utm_medium": _o("utm_medium"),
        "utm_campaign": _o("utm_campaign"),
        "coupom_code": coupon_code(_o("promocode.data")),
        "raw_order_date": t0.getField("created_at").getField("date"),
        "raw_total_value": _o("value_total"),
        "raw_total_product": _o("value_products"),
        "raw_total_shipment": _o("shipment_cost"),
        "raw_transaction_installments": t0.getField("installments"),
        "raw_transaction_value": t0.getField("amount"),
        "raw_coupom_value": _o("value_discount"),
        "transaction_count": F.coalesce(F.size(_o("transactions.data")), F.lit(0)),
    }


def coupon_code(promocode_data: Column) -> Column:
    """``code`` of a non-empty coupon object; null for ``[]``, ``{}`` or null."""
    return F.when(
        F.ltrim(promocode_data).startswith("{"),
        F.get_json_object(promocode_data, "$.code"),
    )


def typed_values(source_tz: str = "UTC") -> dict[str, Column]:
    """Conversions of the raw columns of :func:`raw_header` (and ``raw_quantity``)."""
    return {
        "order_date": parse_wall_time(F.col("raw_order_date"), source_tz),
        "total_value": parse_amount(F.col("raw_total_value")),
        "total_product": parse_amount(F.col("raw_total_product")),
        "total_shipment": parse_amount(F.col("raw_total_shipment")),
        "transaction_installments": parse_int(F.col("raw_transaction_installments")),
        "transaction_value": parse_amount(F.col("raw_transaction_value")),
        "coupom_value": parse_amount(F.col("raw_coupom_value")),
        "quantity": parse_int(F.col("raw_quantity")),
    }


HEADER_COLUMNS = [
    "fetch_id", "page_no", "order_pos", "order_id", "order_date", "name", "email",
    "phone", "cpf", "status", "payment_method", "total_value", "total_product",
    "total_shipment", "delivery_state", "utm_source", "utm_medium", "utm_campaign",
    "transaction_installments", "transaction_value", "coupom_code", "coupom_value",
]


def order_headers(orders: DataFrame, source_tz: str = "UTC") -> DataFrame:
    """Order-level raw and typed values, one row per order occurrence."""
    raw = orders.select(
        "fetch_id", "page_no", "order_pos", "batch_start", "batch_end", "fetched_at",
        *[c.alias(n) for n, c in raw_header(source_tz).items()],
    ).distinct()
    typed = typed_values(source_tz)
    typed.pop("quantity")
    return raw.select("*", *[c.alias(n) for n, c in typed.items()])


def flatten_order_header(orders: DataFrame, source_tz: str = "UTC") -> DataFrame:
    """Flat customer, payment, amount and marketing columns per order."""
    return order_headers(orders, source_tz).select(*HEADER_COLUMNS)


def first_transaction(orders: DataFrame, source_tz: str = "UTC") -> DataFrame:
    """Date, installments and amount of transaction 0; method of payment 0."""
    return order_headers(orders, source_tz).select(
        "fetch_id", "page_no", "order_pos", "order_date", "transaction_installments",
        "transaction_value", "payment_method", "transaction_count",
    )


def optional_coupon(orders: DataFrame) -> DataFrame:
    """Coupon code when the order used one; the discount always."""
    return orders.select(
        "fetch_id",
        "page_no",
        "order_pos",
        coupon_code(_o("promocode.data")).alias("coupom_code"),
        parse_amount(_o("value_discount")).alias("coupom_value"),
    ).distinct()


def explode_order_lines(orders: DataFrame) -> DataFrame:
    """One row per purchased kit of every order; orders without lines vanish."""
    return orders.select(
        "fetch_id",
        "page_no",
        "order_pos",
        _o("number").alias("order_id"),
        F.posexplode(_o("spreadsheet.data")).alias("line_pos", "line"),
    ).select(
        "fetch_id",
        "page_no",
        "order_pos",
        "line_pos",
        "order_id",
        F.col("line.sku").alias("kit_sku"),
        F.col("line.product").alias("kit_name"),
        parse_int(F.col("line.quantity")).alias("quantity"),
    ).distinct()


def order_lines(
    orders: DataFrame, statuses: Sequence[str] | None = PAID, source_tz: str = "UTC"
) -> DataFrame:
    """Prepared lines: one row per line of every order with an accepted status.

    The wide frame the loads work from: line keys, the page's window and
    receipt time, the contact fields, every order-level value both as sent
    (``raw_*``) and converted, and the line's kit, name and quantity.
    ``statuses=None`` keeps every status.  Rows without an order, which stand
    for pages set aside, stay as they are.
    """
    status, no_order = _o("status.data.name"), F.col("order_pos").isNull()
    src = orders if statuses is None else orders.filter(status.isin(list(statuses)) | no_order)
    # Copies go before the lines are spread out, while order values are there once.
    headers = src.select(
        "fetch_id", "page_no", "order_pos", "batch_start", "batch_end", "fetched_at",
        *[c.alias(n) for n, c in raw_header(source_tz).items()],
        _o("spreadsheet.data").alias("lines"),
    ).distinct()
    # So are their conversions.
    typed = typed_values(source_tz)
    quantity = typed.pop("quantity")
    headers = headers.select("*", *[c.alias(n) for n, c in typed.items()])
    exploded = headers.select(
        *[c for c in headers.columns if c != "lines"], F.posexplode_outer("lines").alias("line_pos", "line")
    ).filter(F.col("line_pos").isNotNull() | no_order)
    return exploded.select(
        *[c for c in exploded.columns if c != "line"],
        F.col("line.sku").alias("kit_sku"),
        F.col("line.product").alias("kit_name"),
        F.col("line.quantity").alias("raw_quantity"),
    ).select("*", quantity.alias("quantity"))


FLAT_LINE_COLUMNS = [
    "fetch_id", "page_no", "order_pos", "line_pos", "batch_start", "batch_end", "cpf",
    "order_id", "order_date", "status", "payment_method", "total_value",
    "total_product", "total_shipment", "delivery_state", "utm_source", "utm_medium",
    "utm_campaign", "transaction_installments", "transaction_value", "coupom_code",
    "coupom_value", "kit_sku", "kit_name", "quantity",
]


def flatten_paid_order_lines(lines: DataFrame) -> DataFrame:
    """The staged view of :func:`order_lines`: keys, window and 19 columns."""
    return lines.select(*FLAT_LINE_COLUMNS)


CONTACT_COLUMNS = [
    "fetch_id", "page_no", "order_pos", "line_pos", "batch_start", "name", "phone",
    "email", "cpf",
]


def split_contact_columns(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(line side without name/phone/email, contact side) of prepared lines.

    Both keep ``cpf``; the contact side keeps one row per line, values as sent.
    """
    line_side = lines.drop("name", "phone", "email")
    contact_side = lines.select(*CONTACT_COLUMNS, "batch_end", "fetched_at")
    return line_side, contact_side


def first_customer_per_batch(contacts: DataFrame) -> DataFrame:
    """First contact row of each (batch, cpf) in arrival order.

    Null tax ids form one group per batch.  ``row_number() == 1`` lets Spark
    plan a partial WindowGroupLimit before the shuffle, so a customer with a
    huge share of a batch's orders sends one row per map task, not all of them.
    Keeps the winning row's arrival columns for the upsert's id order.
    """
    w = Window.partitionBy("batch_start", "batch_end", "cpf").orderBy(*LINE_ARRIVAL)
    return (
        contacts.withColumn("_rn", F.row_number().over(w))
        .filter("_rn = 1")
        .select(
            "batch_start", "batch_end", "cpf", "name", "phone", "email",
            *[c for c in LINE_ARRIVAL if c != "batch_start"],
        )
    )


def first_order_occurrence(
    lines: DataFrame,
    within: Sequence[str] = (),
    occurrence: Sequence[str] = ORDER_ARRIVAL,
) -> DataFrame:
    """Keep each order number's lines from its first occurrence only.

    The first occurrence is the smallest ``occurrence`` key (by default
    batch_start, fetched_at, fetch_id, page_no, order_pos) among the given
    lines' orders, per order number and ``within`` group (e.g. per batch).
    Lines without an order number are all kept: there is nothing to repeat.
    """
    occ = F.struct(*occurrence)
    # Lines without a number are spread out instead of meeting in one task.
    spread = F.when(F.col("order_id").isNull(), F.xxhash64(*occurrence))
    first = F.min(occ).over(Window.partitionBy(*within, "order_id", spread))
    return (
        lines.withColumn("_first", first)
        .filter(F.col("order_id").isNull() | (F.col("_first") == occ))
        .drop("_first")
    )
