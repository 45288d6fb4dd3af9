"""The warehouse's column rules, keys and references, as DataFrame checks.

Parquet enforces none of the database constraints the warehouse declares, so
each becomes a column of rule names (empty when the row is fine) or an anti
join.  Rule names read ``<column>:<rule>``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions import char_length

# Order-line rules: required columns, text limits in characters, and signs.
LINE_REQUIRED = [
    "order_date", "customer_id", "status", "quantity", "total_value", "total_product",
    "total_shipment", "transaction_value",
]
LINE_MAX_LENGTH = {
    "status": 50,
    "payment_method": 50,
    "coupom_code": 50,
    "delivery_state": 50,
    "kit_sku": 100,
    "utm_source": 300,
    "utm_medium": 300,
    "utm_campaign": 300,
}
LINE_NON_NEGATIVE = ["total_value", "total_product", "total_shipment"]

# Customer rules.
CUSTOMER_REQUIRED = ["cpf", "name", "email"]
CUSTOMER_MAX_LENGTH = {"cpf": 14, "name": 100, "email": 50, "phone": 20}


def rule_list(rules: Sequence[tuple[str, Column]]) -> Column:
    """Names of the rules whose condition holds, ascending."""
    broken = F.array_sort(
        F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))
    )
    # Nearly every row is fine; only for the others are names gathered and sorted.
    return F.when(reduce(Column.__or__, [cond for _, cond in rules]), broken).otherwise(F.array().cast("array<string>"))


def line_rules() -> list[tuple[str, Column]]:
    rules = [(f"{c}:null", F.col(c).isNull()) for c in LINE_REQUIRED]
    rules += [(f"{c}:length", char_length(F.col(c)) > n) for c, n in LINE_MAX_LENGTH.items()]
    rules.append(("quantity:positive", F.col("quantity") <= 0))
    rules += [(f"{c}:non_negative", F.col(c) < 0) for c in LINE_NON_NEGATIVE]
    return rules


def check_row_constraints(lines: DataFrame) -> DataFrame:
    """Add ``violations``: every order-line rule the row breaks."""
    return lines.withColumn("violations", rule_list(line_rules()))


def customer_rules() -> list[tuple[str, Column]]:
    rules = [(f"{c}_null", F.col(c).isNull()) for c in CUSTOMER_REQUIRED]
    rules += [
        (f"{c}_length", char_length(F.col(c)) > n) for c, n in CUSTOMER_MAX_LENGTH.items()
    ]
    return rules


def route_rejects(checked: DataFrame, on_error: str = "quarantine") -> tuple[DataFrame, DataFrame]:
    """Split checked lines into (committed, rejected with ``reasons``).

    ``quarantine`` rejects exactly the lines with violations.  ``reject_batch``
    rejects every line of a batch that holds a violation; lines rejected only
    for their batch carry ``['batch_rejected']``.  The set of failed batches is
    one row per window, so the semi join on it is cheap.
    """
    bad = F.size("violations") > 0
    if on_error == "quarantine":
        rejected = checked.filter(bad).withColumn("reasons", F.col("violations"))
        return checked.filter(~bad), rejected
    if on_error != "reject_batch":
        raise ValueError(f"on_error must be 'quarantine' or 'reject_batch', not {on_error!r}")
    failed = checked.filter(bad).select("batch_start", "batch_end").distinct()
    in_failed = checked.join(failed, ["batch_start", "batch_end"], "left_semi")
    committed = checked.join(failed, ["batch_start", "batch_end"], "left_anti")
    rejected = in_failed.withColumn(
        "reasons",
        F.when(bad, F.col("violations")).otherwise(F.array(F.lit("batch_rejected"))),
    )
    return committed, rejected


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose non-null ``column`` names no parent row."""
    keys = parent.select(F.col(parent_column).alias(column)).distinct()
    return child.filter(F.col(column).isNotNull()).join(keys, column, "left_anti")
