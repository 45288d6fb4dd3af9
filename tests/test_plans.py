"""Physical-plan checks: the jobs stay JVM-side and never funnel fact rows
through one task."""

from __future__ import annotations

import pytest

from vitrine.operators import orders as ops
from vitrine.plans import jobs, reports
from vitrine.plans.catalog import load_catalog
from vitrine.plans.orders import load_orders
from vitrine.sources import tables
from vitrine.sources.pages import decode_pages

FORBIDDEN = [
    "BatchEvalPython",
    "ArrowEvalPython",
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
]


def single_task_steps(text: str) -> list[str]:
    """Exchanges into one partition that carry more than partial aggregates.

    A global count or sum sends one pre-aggregated row per map task into a
    single partition, which is fine; anything else there would move fact rows
    through one task.
    """
    lines = text.splitlines()
    bad = []
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            below = lines[i + 1] if i + 1 < len(lines) else ""
            if not ("HashAggregate(keys=[]" in below and "partial_" in below):
                bad.append(line.strip())
    return bad


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _frames(spark, root):
    pages = tables.pages(spark, root)
    orders = decode_pages(pages).orders
    lines = ops.order_lines(orders)
    kits = load_catalog(tables.sheet_rows(spark, root)).kits
    load = load_orders(pages, tables.customers(spark, root), tables.orders(spark, root), kits)
    return {
        "flatten": ops.flatten_paid_order_lines(lines),
        "first_customers": ops.first_customer_per_batch(ops.split_contact_columns(lines)[1]),
        "backfill": load.orders,
        "resolved": load.lines,
        "units": jobs.product_units_ordered(spark, root),
        "integrity": jobs.warehouse_integrity_check(spark, root),
        "duplicates": reports.duplicate_loaded_orders(tables.orders(spark, root)),
        "tax_ids": jobs.tax_id_variants(spark, root),
    }


@pytest.fixture(scope="module")
def frames(spark, sf0001):
    return _frames(spark, sf0001)


@pytest.mark.parametrize(
    "name", ["flatten", "first_customers", "backfill", "resolved", "units", "integrity", "duplicates", "tax_ids"]
)
def test_plan_has_no_slow_or_single_task_operator(frames, name):
    text = plan_text(frames[name])
    for op in FORBIDDEN:
        assert op not in text, f"{name} plan contains {op}"
    assert single_task_steps(text) == []


def test_daily_window_filter_reaches_the_scan(spark, sf0001):
    from vitrine.plans.orders import pages_of_day

    text = plan_text(pages_of_day(tables.pages(spark, sf0001), "2024-12-27"))
    assert "PushedFilters: [IsNotNull(batch_start), IsNotNull(batch_end), EqualTo(batch_start,2024-12-26)" in text
