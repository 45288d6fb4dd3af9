"""Linked accounts, articles ordered together, demand and field profiles, against plain restatements.

All contact data, orders and pages here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict
from itertools import combinations

import pytest

from tests.conftest import rows_of
from tests.pages_fixture import body, page, pages_df
from tests.test_repairs import line, orders_df
from vitrine import schemas
from vitrine.operators.baskets import frequent_sets
from vitrine.operators.linked import connected_groups, linked_customers
from vitrine.plans import jobs
from vitrine.plans.demand import FACTORS, best_factor, forecast_demand, weekly_units
from vitrine.plans.profile import field_profile


def groups_of(pairs):
    """Smallest reachable id of every id, by walking the links."""
    near = defaultdict(set)
    for a, b in pairs:
        near[a].add(b)
        near[b].add(a)
    found = {}
    for start in sorted(near):
        waiting = [start] if start not in found else []
        while waiting:
            node = waiting.pop()
            if node not in found:
                found[node] = start
                waiting += near[node]
    return found


def test_groups_follow_chains_of_any_length(spark):
    rng = random.Random(3)
    chain = rng.sample(range(1000, 1300), 150)
    pairs = list(zip(chain, chain[1:])) + [(7, n) for n in range(8, 90)]
    pairs += [(rng.randrange(200, 500), rng.randrange(200, 500)) for _ in range(120)]
    pairs = [(a, b) for a, b in pairs if a != b]
    found = connected_groups(spark.createDataFrame(pairs, "high long, low long"))
    assert sorted(map(tuple, found.collect())) == sorted(groups_of(pairs).items())
    assert connected_groups(spark.createDataFrame([(5, 5)], "high long, low long")).count() == 0


def test_accounts_link_by_any_contact_value(spark):
    customers = spark.createDataFrame(
        [
            (1, "A", " Ana@x.example ", "11", None),
            (2, "B", "ana@X.example", "22", "(11) 9-1"),
            (3, "C", "c@x.example", "33", "1191"),
            (4, "D", "NaN", "44", "NaN"),
            (5, "E", "NaN", "55", "-"),
            (6, "F", "", None, None),
            (7, "G", "g@x.example", "77", None),
            (8, "H", "h@x.example", "88", None),
            (9, "I", "É@x.example", "99", None),
            (10, "J", "é@x.example", "10", None),
        ],
        schemas.CUSTOMERS,
    )
    seen = [("77", "old@x.example", None), ("88", "OLD@x.example", None), (None, "c@x.example", None), ("8 8", "é@x.example", None)]
    contacts = spark.createDataFrame(seen * 3, "cpf string, email string, phone string")
    assert rows_of(linked_customers(customers, contacts)) == sorted(
        [(1, "11", 1, 3), (2, "22", 1, 3), (3, "33", 1, 3), (7, "77", 7, 2), (8, "88", 7, 2)], key=repr
    )


def frequent(baskets, least):
    counts = defaultdict(int)
    for basket in baskets:
        for size in range(1, len(basket) + 1):
            for skus in combinations(sorted(basket), size):
                counts[skus] += 1
    n = len(baskets)
    return {
        skus: (c, c / n / math.prod(counts[(s,)] / n for s in skus))
        for skus, c in counts.items() if len(skus) > 1 and c >= least
    }


@pytest.mark.parametrize("one_in, least", [(10_000, 2), (20, 5)])
def test_frequent_sets(spark, one_in, least):
    rng = random.Random(11)
    lines = [
        line(n, rng.choice([None, *range(100)]), rng.choice(["a", "B", "é", "C", "D", "E", "NaN", None])) for n in range(420)
    ]
    baskets = defaultdict(set)
    for row in lines:
        order_id, kit = row[1], row[schemas.ORDER_COLUMNS.index("kit_sku")]
        if order_id is not None and kit not in (None, "NaN"):
            baskets[order_id].add(kit)
    assert 80 < len(baskets) <= 100
    found = {tuple(r.skus): (r.orders, r.lift) for r in frequent_sets(orders_df(spark, lines), one_in=one_in).collect()}
    expected = frequent(list(baskets.values()), least)
    assert {k: v[0] for k, v in found.items()} == {k: v[0] for k, v in expected.items()}
    assert all(found[k][1] == pytest.approx(expected[k][1]) for k in expected)


def test_frequent_sets_of_few_orders(spark):
    assert frequent_sets(orders_df(spark, [])).count() == 0
    assert frequent_sets(orders_df(spark, [line(1, 1, "a"), line(2, 1, "b")])).count() == 0


def test_field_profile_counts_orders_and_values(spark):
    one = {"number": 1, "tags": [], "lines": [{"sku": "a"}, {"sku": None, "a.b": 1.5}], "ok": True}
    two = {"number": "2", "lines": [{"sku": "b"}, {"sku": "c"}]}
    first = page(1, "2024-01-01", "2024-01-07", 1, "2024-01-08", body([one, two]))
    rows = [
        first, first,
        page(2, "2024-01-08", "2024-01-14", 1, "2024-01-15", body([one, None, 5])),
        page(3, "2024-01-08", "2024-01-14", 1, "2024-01-15", body([one])[:-1]),
        page(4, "2024-01-08", "2024-01-14", 1, "2024-01-15", '{"data": [{"number": NaN}]}'),
        page(5, "2024-01-08", "2024-01-14", 1, "2024-01-15", '{"data": {"number": 1}}'),
        page(6, "2024-01-08", "2024-01-14", 1, "2024-01-15", None),
    ]
    found = {(r.path, r.json_type): (r.orders, r.value_count, r.first_batch.day, r.last_batch.day) for r in field_profile(pages_df(spark, rows)).collect()}
    assert found == {
        ("number", "number"): (2, 2, 1, 8),
        ("number", "string"): (1, 1, 1, 1),
        ("tags", "array"): (2, 2, 1, 8),
        ("lines", "array"): (3, 3, 1, 8),
        ("lines[]", "object"): (3, 6, 1, 8),
        ("lines[].sku", "string"): (3, 4, 1, 8),
        ("lines[].sku", "null"): (2, 2, 1, 8),
        ("lines[].a.b", "number"): (2, 2, 1, 8),
        ("ok", "boolean"): (2, 2, 1, 8),
    }


def test_forecast_uses_only_earlier_lines(spark):
    contents = spark.createDataFrame([("K1", "P1", 2), ("K2", "P1", 1), ("K2", "P2", 3), ("K3", "P3", 1)], schemas.KITS_CONTENT)
    start = dt.datetime(2024, 10, 28, tzinfo=dt.timezone.utc)
    rng = random.Random(5)
    before = [line(n, n, rng.choice(["K1", "K2", None]), time=start - dt.timedelta(seconds=1 + rng.randrange(90 * 86400))) for n in range(200)]
    later = [line(900, 900, "K1", time=start), line(901, 901, "K3", time=start + dt.timedelta(days=8))]
    rows = forecast_demand(orders_df(spark, before + later), contents, "2024-10-28").collect()
    alone = forecast_demand(orders_df(spark, before), contents, "2024-10-28").collect()
    assert {(r.product_sku, r.week_start): r.forecast for r in rows} == {(r.product_sku, r.week_start): r.forecast for r in alone}
    assert {r.product_sku for r in rows} == {"P1", "P2"} and len(rows) == 16
    assert {(r.product_sku, str(r.week_start)): r.units for r in rows if r.units} == {("P1", "2024-10-28"): 2}

    # The mean week, restated for one product.
    units = weekly_units(orders_df(spark, before), contents)
    week = (start.date() - dt.date(1970, 1, 5)).days // 7
    factor = best_factor(units, week)
    assert factor in FACTORS
    past = {r.week: r.units for r in units.where("product_sku = 'P1'").collect()}
    weights = {w: factor ** (week - 1 - w) for w in range(min(past), week)}
    level = sum(weights[w] * past.get(w, 0) for w in weights) / sum(weights.values())
    assert all(r.forecast == pytest.approx(level, abs=0.001) for r in rows if r.product_sku == "P1")
    with pytest.raises(ValueError):
        forecast_demand(orders_df(spark, before), contents, "2024-10-29")


def test_forecast_beats_repeating_the_last_week(spark, sf001):
    orders = jobs.backfill_orders(spark, sf001).checkpoint()
    contents = jobs.load_catalog(jobs.tables.sheet_rows(spark, sf001)).kits_content.checkpoint()
    week = (dt.date(2024, 10, 28) - dt.date(1970, 1, 5)).days // 7
    last = {r.product_sku: r.units for r in weekly_units(orders, contents).where(f"week = {week - 1}").collect()}
    rows = forecast_demand(orders, contents, "2024-10-28").collect()
    error = sum((r.forecast - r.units) ** 2 for r in rows)
    assert 0 < error < 0.8 * sum((last.get(r.product_sku, 0) - r.units) ** 2 for r in rows)
