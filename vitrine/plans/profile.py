"""Which fields the landed orders carry, and of which types."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.session import pages_at_once, pinned

JSON_TYPES = {
    dict: "object", list: "array", str: "string", float: "number", bool: "boolean", type(None): "null",
}
PAGE_PROFILE = "fetch_id long, page_no int, batch_start date, path string, json_type string, orders long, value_count long"


def _number(text: str) -> float:
    return 0.0  # only the type counts


def _no_json(text: str) -> None:
    raise ValueError(f"{text} is not JSON")


def order_fields(order: object) -> Counter:
    """How often each (path, JSON type) occurs inside one parsed order."""
    found: Counter = Counter()
    waiting = [("", order)]
    while waiting:
        path, value = waiting.pop()
        if isinstance(value, dict):
            inside = [(f"{path}.{name}" if path else name, v) for name, v in value.items()]
        elif isinstance(value, list):
            inside = [(path + "[]", v) for v in value]
        else:
            continue
        found.update((p, JSON_TYPES[type(v)]) for p, v in inside)
        waiting += inside
    return found


def page_fields(body: str | None) -> list[tuple[str, str, int, int]]:
    """(path, JSON type, orders, values) of a page body; nothing if it isn't valid JSON."""
    try:
        page = json.loads(body or "", parse_int=_number, parse_float=_number, parse_constant=_no_json)
    except (ValueError, RecursionError):
        return []
    orders = page.get("data") if isinstance(page, dict) else None
    with_field, values = Counter(), Counter()
    for order in orders if isinstance(orders, list) else []:
        fields = order_fields(order)
        with_field.update(fields.keys())
        values.update(fields)
    return [(*field, with_field[field], n) for field, n in values.items()]


def _profile_pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [column.split()[0] for column in PAGE_PROFILE.split(", ")]
    for pages in batches:
        rows = [
            (p.fetch_id, p.page_no, p.batch_start, *field) for p in pages.itertuples() for field in page_fields(p.body)
        ]
        yield pd.DataFrame(rows, columns=names)


def field_profile(pages: DataFrame) -> DataFrame:
    """Every path and JSON type met in the landed orders, with counts and the first and last batch.

    Field names needn't be known, which is why the bodies are walked in Python.
    Each page becomes one row per field where it is read; only these rows are
    shuffled, to drop those of pages stored twice and to sum the rest.
    """
    landed = pages.select("fetch_id", "page_no", "batch_start", "body")
    fields = landed.mapInPandas(_profile_pages, PAGE_PROFILE).distinct()
    profile = fields.groupBy("path", "json_type").agg(
        F.sum("orders").alias("orders"),
        F.sum("value_count").alias("value_count"),
        F.min("batch_start").alias("first_batch"),
        F.max("batch_start").alias("last_batch"),
    )
    with pages_at_once(pages.sparkSession):
        return pinned(profile, "profile")
