"""Articles that are often ordered together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.session import shared_dir


def order_baskets(orders: DataFrame) -> DataFrame:
    """The distinct SKUs of each order number; missing ones, the text NaN included, don't count."""
    named = orders.where("order_id is not null and kit_sku != 'NaN'")
    return named.groupBy("order_id").agg(F.collect_set("kit_sku").alias("items"))


def frequent_sets(orders: DataFrame, min_orders: int = 2, one_in: int = 10_000) -> DataFrame:
    """Sets of two or more SKUs that at least ``min_orders`` orders, and one in ``one_in``, contain.

    ``orders`` counts the orders with the whole set.  ``lift`` compares its
    share of all orders with what it would be if its SKUs were ordered
    independently of each other: above 1 they go together.
    """
    shared_dir(orders.sparkSession)
    baskets = order_baskets(orders).select("items").checkpoint()
    total = baskets.count()
    least = max(min_orders, -(-total // one_in))
    # Half an order below the limit, so that rounding can't move the limit itself.
    support = min(1.0, (least - 0.5) / max(total, 1))
    found = FPGrowth(itemsCol="items", minSupport=support).fit(baskets).freqItemsets.where(F.col("freq") >= least)
    found = found.select(F.array_sort("items").alias("skus"), F.col("freq").alias("orders")).checkpoint()
    single = found.where("size(skus) = 1").select(F.col("skus")[0].alias("sku"), F.col("orders").alias("alone"))
    members = found.where("size(skus) > 1").withColumn("sku", F.explode("skus")).join(single, "sku")
    expected = F.aggregate(F.array_sort(F.collect_list("alone")), F.lit(1.0), lambda share, n: share * n / total)
    return members.groupBy("skus", "orders").agg(expected.alias("expected")).select(
        "skus", "orders", (F.col("orders") / total / F.col("expected")).alias("lift")
    )
