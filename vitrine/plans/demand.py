"""Weekly demand for products, and a forecast of it.

A product's forecast is its weighted mean week: the newest week counts most and
each older one less by a constant factor.  The factor is the one that would
have forecast earlier periods best.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.session import shared_dir

HORIZON = 8  # weeks
FACTORS = (0.5, 0.7, 0.8, 0.9, 0.95, 0.98)
TRIALS = 4  # earlier periods on which the factors are tried
MONDAY = dt.date(1970, 1, 5)


def weekly_units(orders: DataFrame, contents: DataFrame) -> DataFrame:
    """(product_sku, week, units) ordered through the kits' ``contents``; ``week`` counts from Monday 1970-01-05 (UTC)."""
    days = F.floor(F.unix_seconds("order_date") / 86400)
    week = F.floor((days - (MONDAY - dt.date(1970, 1, 1)).days) / 7)
    per_kit = orders.where("kit_sku is not null and order_date is not null").groupBy("kit_sku", week.alias("week")).agg(
        F.sum(F.col("quantity").cast("long")).alias("kits")
    )
    return per_kit.join(contents.select("kit_sku", "product_sku", "quantity"), "kit_sku").groupBy("product_sku", "week").agg(
        F.sum(F.col("kits") * F.col("quantity")).alias("units")
    ).where("units > 0")


def mean_weeks(units: DataFrame, starts: list[int], factors: list[float]) -> DataFrame:
    """(product_sku, start, factor, level): the weighted mean week before each start.

    Weeks without orders count as zero from the product's first week on.
    """
    cases = units.withColumn("start", F.explode(F.array(*map(F.lit, starts)))).where("week < start")
    cases = cases.withColumn("factor", F.explode(F.array(*map(F.lit, factors))))
    weighted = F.sum(F.col("units") * F.pow("factor", F.col("start") - 1 - F.col("week")))
    sums = cases.groupBy("product_sku", "start", "factor").agg(weighted.alias("weighted"), F.min("week").alias("first"))
    weights = (1 - F.pow("factor", F.col("start") - F.col("first"))) / (1 - F.col("factor"))
    return sums.select("product_sku", "start", "factor", (F.col("weighted") / weights).alias("level"))


def best_factor(units: DataFrame, start: int) -> float:
    """The factor with the smallest squared error over the periods that end by ``start``."""
    starts = [start - HORIZON * n for n in range(1, TRIALS + 1)]
    past = units.where(F.col("week") < start)
    period = F.explode(F.array(*map(F.lit, starts)))
    actual = past.withColumn("start", period).where(f"week >= start and week < start + {HORIZON}")
    actual = actual.groupBy("product_sku", "start").agg(F.sum("units").alias("actual"))
    levels = mean_weeks(past, starts, list(FACTORS)).join(actual, ["product_sku", "start"], "left")
    # The squared error of a level over the weeks, less the actual units' squares, which all factors share.
    error = HORIZON * F.col("level") ** 2 - 2 * F.col("level") * F.coalesce("actual", F.lit(0))
    errors = levels.groupBy("factor").agg(F.round(F.sum(error), 3).alias("error"))
    best = errors.orderBy("error", "factor").first()
    return best["factor"] if best else FACTORS[-1]


def forecast_demand(orders: DataFrame, contents: DataFrame, first_week: str) -> DataFrame:
    """Forecast and actual units of each product in the eight weeks from Monday ``first_week`` on.

    Only lines ordered before ``first_week`` enter the forecast.  Products
    without any have no row.
    """
    shared_dir(orders.sparkSession)
    monday = dt.date.fromisoformat(first_week)
    if monday.weekday():
        raise ValueError(f"{first_week} is not a Monday")
    start = (monday - MONDAY).days // 7
    units = weekly_units(orders, contents).checkpoint()
    levels = mean_weeks(units, [start], [best_factor(units, start)])
    weeks = F.explode(F.sequence(F.lit(start), F.lit(start + HORIZON - 1)).cast("array<bigint>"))
    rows = levels.select("product_sku", F.round("level", 3).alias("forecast"), weeks.alias("week"))
    return rows.join(units, ["product_sku", "week"], "left").select(
        "product_sku",
        F.date_add(F.lit(MONDAY), (F.col("week") * 7).cast("int")).alias("week_start"),
        F.coalesce("units", F.lit(0)).alias("units"),
        "forecast",
    )
