"""Declared schemas: the order API payload and the warehouse tables."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()


def _struct(**fields: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, dtype) for name, dtype in fields.items()])


# Landed page rows, as the order feed stores them.
PAGE_COLUMNS = ["fetch_id", "batch_start", "batch_end", "page_no", "fetched_at", "body"]

# One order of a page.  Every leaf is text (amounts and counts arrive as JSON
# numbers or quoted text); ``number`` must be a JSON integer.
# ``promocode.data`` is an object when a coupon was used and ``[]`` otherwise,
# so it is kept as JSON text.
ORDER = _struct(
    number=T.LongType(),
    created_at=_struct(date=S),
    status=_struct(data=_struct(name=S)),
    customer=_struct(
        data=_struct(generic_name=S, email=S, cpf=S, phone=_struct(full_number=S))
    ),
    transactions=_struct(
        data=T.ArrayType(_struct(created_at=_struct(date=S), installments=S, amount=S))
    ),
    payments=T.ArrayType(_struct(name=S)),
    value_total=S,
    value_products=S,
    shipment_cost=S,
    value_discount=S,
    shipping_address=_struct(data=_struct(state=S)),
    utm_source=S,
    utm_medium=S,
    utm_campaign=S,
    promocode=_struct(data=S),
    spreadsheet=_struct(data=T.ArrayType(_struct(sku=S, product=S, quantity=S))),
)

# A page body.  The reader keeps partial results: a value of the wrong shape
# becomes null and flags ``_corrupt_record``, while the rest of the page,
# siblings included, is kept.
PAGE_BODY = _struct(meta=S, data=T.ArrayType(ORDER), _corrupt_record=S)

DEC = T.DecimalType(10, 2)

CUSTOMERS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", S),
        T.StructField("email", S),
        T.StructField("cpf", S),
        T.StructField("phone", S),
    ]
)
PRODUCTS = _struct(sku=S, name=S)
KITS = _struct(sku=S, name=S)
KITS_CONTENT = _struct(kit_sku=S, product_sku=S, quantity=T.IntegerType())
ORDERS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("order_date", T.TimestampType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("status", S),
        T.StructField("payment_method", S),
        T.StructField("kit_sku", S),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("total_value", DEC),
        T.StructField("total_product", DEC),
        T.StructField("total_shipment", DEC),
        T.StructField("coupom_code", S),
        T.StructField("coupom_value", DEC),
        T.StructField("delivery_state", S),
        T.StructField("utm_source", S),
        T.StructField("utm_medium", S),
        T.StructField("utm_campaign", S),
        T.StructField("transaction_installments", T.IntegerType()),
        T.StructField("transaction_value", DEC),
    ]
)
ORDER_COLUMNS = [f.name for f in ORDERS.fields]
CUSTOMER_COLUMNS = [f.name for f in CUSTOMERS.fields]

# The 19 columns of a staged order-line file, in file order.
STAGED_LINE_COLUMNS = [
    "cpf", "order_id", "order_date", "status", "payment_method", "total_value",
    "total_product", "total_shipment", "delivery_state", "utm_source", "utm_medium",
    "utm_campaign", "transaction_installments", "transaction_value", "coupom_code",
    "coupom_value", "kit_sku", "kit_name", "quantity",
]
# The 4 columns of a staged customer file, in file order.
STAGED_CUSTOMER_COLUMNS = ["name", "phone", "email", "cpf"]
# The 18 columns of a key-resolved order-line file, customer_id last.
RESOLVED_LINE_COLUMNS = [
    "order_id", "order_date", "status", "payment_method", "kit_sku", "quantity",
    "total_value", "total_product", "total_shipment", "coupom_code", "coupom_value",
    "delivery_state", "utm_source", "utm_medium", "utm_campaign",
    "transaction_installments", "transaction_value", "customer_id",
]

STAGED_LINE_TYPES = {
    "order_id": T.LongType(),
    "order_date": T.TimestampType(),
    "transaction_installments": T.IntegerType(),
    "quantity": T.IntegerType(),
    "total_value": DEC,
    "total_product": DEC,
    "total_shipment": DEC,
    "transaction_value": DEC,
    "coupom_value": DEC,
    "customer_id": T.LongType(),
}

# Arrival order of order lines: window, page receipt, page, order, line.
ORDER_ARRIVAL = ["batch_start", "fetched_at", "fetch_id", "page_no", "order_pos"]
LINE_ARRIVAL = ORDER_ARRIVAL + ["line_pos"]
