"""Connected components of graphs that only fit on the whole cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.store import stored


def join_sets(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the sets of each linked pair ``a[i]``, ``b[i]``.

    ``labels[x]`` is the smallest member of x's set; start with ``arange``.
    """
    while True:
        low, high = np.minimum(labels[a], labels[b]), np.maximum(labels[a], labels[b])
        differ = low != high
        if not differ.any():
            return labels
        a, b = a[differ], b[differ]
        labels = labels.copy()
        np.minimum.at(labels, high[differ], low[differ])
        while (labels[labels] != labels).any():
            labels = labels[labels]


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node with a link to a smaller one.

    ``links`` has long columns ``node`` and ``other``.  ``component`` is the
    smallest node that can be reached; nodes left out are their own component.
    Each round points every node's neighbours at the smallest neighbour, first
    the larger and then the smaller ones, until only stars remain; the number
    of rounds grows with the logarithm of the longest chain.  Rounds are
    aggregates and joins on the node, so a node with very many neighbours is
    summed before the shuffle and its join can be split.
    """
    node, other = F.col("node"), F.col("other")
    links = links.where(node != other).select(
        F.greatest(node, other).alias("node"), F.least(node, other).alias("other")
    )
    links, before = stored(links.distinct(), "links"), None
    while True:
        state = links.agg(
            F.count("*"), F.countDistinct("node"), F.sum(F.xxhash64("node", "other").cast("decimal(20,0)"))
        ).first()
        if state == before or not state[0]:
            return links.select("node", other.alias("component"))
        before = state
        smallest = links.groupBy("node").agg(F.min("other").alias("least"))
        # The larger neighbours of a node get its smallest neighbour.
        up = links.join(smallest.withColumnRenamed("node", "other"), "other", "left").select(
            "node", F.coalesce("least", "other").alias("other")
        )
        up = stored(up.distinct(), "links")
        smallest = up.groupBy("node").agg(F.min("other").alias("least"))
        # So do its smaller neighbours and itself.
        down = up.join(smallest, "node").where(other != F.col("least")).select(other.alias("node"), F.col("least").alias("other"))
        links = stored(smallest.select("node", F.col("least").alias("other")).union(down).distinct(), "links")
