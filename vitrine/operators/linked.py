"""Customer accounts that belong together because they share contact data."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions import digits_only
from vitrine.session import shared_dir


def connected_groups(links: DataFrame) -> DataFrame:
    """(id, group_id) of every id with a link to another, ``group_id`` the smallest id it reaches.

    ``links`` has long columns ``high`` and ``low``.  Links are rewired in
    alternating rounds, first those to larger ids and then those to smaller
    ones, until every id points straight at the smallest of its group; rounds
    grow with the logarithm of the longest chain.  Each round is an aggregate
    and a join, so an id with very many links is never one task's work.
    """
    shared_dir(links.sparkSession)
    high, low = F.col("high"), F.col("low")
    links = links.where(high != low).select(F.greatest(high, low).alias("high"), F.least(high, low).alias("low"))
    links = links.distinct().checkpoint()
    while not _all_point_at_roots(links):
        lowest = links.groupBy("high").agg(F.min("low").alias("lowest"))
        # An id hands its larger neighbours on to its own smallest neighbour.
        handed = links.join(lowest.withColumnRenamed("high", "low"), "low", "left")
        links = handed.select("high", F.coalesce("lowest", "low").alias("low")).distinct().checkpoint()
        lowest = links.groupBy("high").agg(F.min("low").alias("lowest"))
        # Its smaller neighbours, and itself, then point at the smallest of them.
        others = links.join(lowest, "high").where("low != lowest").select(low.alias("high"), F.col("lowest").alias("low"))
        links = lowest.select("high", F.col("lowest").alias("low")).union(others).distinct().checkpoint()
    roots = links.select(low.alias("id"), low.alias("group_id")).distinct()
    return links.select(high.alias("id"), low.alias("group_id")).union(roots)


def _all_point_at_roots(links: DataFrame) -> bool:
    """Whether every id has one link to a smaller one, which itself has none."""
    ends = links.select(F.col("high").alias("id"), F.lit(1).alias("down"), F.lit(0).alias("up")).union(
        links.select("low", F.lit(0), F.lit(1))
    )
    counts = ends.groupBy("id").agg(F.sum("down").alias("down"), F.max("up").alias("up"))
    return counts.where("down > 1 or (down = 1 and up = 1)").isEmpty()


def _email(email: Column) -> Column:
    return F.translate(F.trim(F.when(email != "NaN", email)), string.ascii_uppercase, string.ascii_lowercase)


def contact_values(rows: DataFrame, key: str) -> DataFrame:
    """(key, kind, value) of the e-mails and phones by which ``rows`` can be recognised.

    E-mails compare without outer blanks and regardless of A-Z or a-z, phones
    by their digits; missing and empty ones are left out.
    """
    values = F.array(
        F.struct(F.lit("email").alias("kind"), _email(F.col("email")).alias("value")),
        F.struct(F.lit("phone").alias("kind"), digits_only(F.col("phone")).alias("value")),
    )
    return rows.select(key, F.explode(values).alias("contact")).select(key, "contact.*").where("value != ''").distinct()


def linked_customers(customers: DataFrame, contacts: DataFrame) -> DataFrame:
    """Accounts that share an e-mail or phone with another, directly or through others.

    ``customers`` is the customers table; ``contacts`` holds further ``cpf``,
    ``email`` and ``phone`` values, which belong to the accounts with exactly
    that tax id.  Accounts that share nothing are left out.
    """
    shared_dir(customers.sparkSession)
    known = contact_values(contacts.where("cpf is not null"), "cpf").join(customers.select("cpf", "id"), "cpf")
    values = contact_values(customers, "id").unionByName(known.drop("cpf")).distinct().checkpoint()
    # A value shared by very many accounts gives each of them one link, not one per pair.
    first = values.groupBy("kind", "value").agg(F.min("id").alias("low"), F.count(F.lit(1)).alias("n")).where("n > 1")
    links = values.join(first, ["kind", "value"]).select(F.col("id").alias("high"), "low")
    groups = connected_groups(links)
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return customers.select("id", "cpf").join(groups.join(sizes, "group_id"), "id").select("id", "cpf", "group_id", "group_size")
