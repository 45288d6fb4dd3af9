"""Jobs against independent DuckDB SQL over the same tables (sf0.01)."""

from __future__ import annotations

import os

import duckdb
import pytest

from tests.conftest import norm, rows_of
from vitrine.plans import jobs, sql

TABLES = ["order_pages", "kit_sheet", "product_sheet", "warehouse_customers", "warehouse_lines"]

JOBS = {
    "decode_order_pages": jobs.decode_order_pages,
    "explode_order_lines": jobs.explode_order_lines,
    "orders_outside_window": jobs.orders_outside_window,
    "late_paid_orders": jobs.late_paid_orders,
    "drop_incomplete_products": jobs.drop_incomplete_products,
    "union_kit_catalog": jobs.union_kit_catalog,
    "candidate_skus": jobs.candidate_skus,
    "duplicate_loaded_orders": jobs.duplicate_loaded_orders,
    "unmatched_customers": jobs.unmatched_customers,
    "tax_id_variants": jobs.tax_id_variants,
}


def duck_rows(root: str, query: str, columns: list[str]) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t)}.parquet')")
    rel = con.sql(query)
    idx = [rel.columns.index(c) for c in columns]
    rows = rel.fetchall()
    return sorted((tuple(norm(r[i]) for i in idx) for r in rows), key=repr)


def test_every_sql_file_has_a_job():
    assert set(sql.names()) == set(JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, sf001, name):
    df = JOBS[name](spark, sf001)
    got = rows_of(df)
    want = duck_rows(sf001, sql.load(name), df.columns)
    assert len(got) == len(want)
    assert got == want
