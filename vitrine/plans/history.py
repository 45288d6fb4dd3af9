"""Contact history of customers: which name, e-mail and phone held in which period.

A stored version is never changed.  It holds the batch that brought it; the end
of its period is the start of the next one, found when the history is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.operators.constraints import customer_rules, rule_list
from vitrine.operators.loads import upsert_customers
from vitrine.sources.store import WarehouseStore

VERSIONS = (
    T.StructType().add("id", "long").add("cpf", "string").add("version", "integer")
    .add("name", "string").add("email", "string").add("phone", "string").add("valid_from", "date")
)
CONTACT = ["name", "email", "phone"]


def start_history(store: WarehouseStore) -> None:
    """Make each stored customer the first version of itself."""
    first = store.table("customers").withColumns({"version": F.lit(1), "valid_from": F.lit(None).cast("date")})
    store.commit("history start", added={"customer_versions": first})


def new_versions(newest: DataFrame, contacts: DataFrame) -> DataFrame:
    """Versions (cpf, version, contact columns, valid_from) that valid ``contacts`` add.

    ``newest`` has the newest version of each known tax id.  A contact that
    equals the one before it, nulls included, adds nothing.  A tax id has one
    row per batch at most, however many orders it places.
    """
    value = F.struct(*CONTACT)
    rows = newest.select("cpf", value.alias("contact"), "version", F.lit(None).cast("date").alias("batch_start"), F.lit(None).cast("date").alias("batch_end"))
    rows = rows.unionByName(
        contacts.select("cpf", value.alias("contact"), F.lit(None).cast("int").alias("version"), "batch_start", "batch_end")
    )
    # The stored version has no batch, so it comes first.
    order = Window.partitionBy("cpf").orderBy("batch_start", "batch_end")
    change = F.col("batch_start").isNotNull() & ~F.col("contact").eqNullSafe(F.lag("contact").over(order))
    rows = rows.withColumn("change", change)
    number = F.coalesce(F.max("version").over(order), F.lit(0)) + F.count_if("change").over(order)
    return (
        rows.withColumn("version", number.cast("int"))
        .where("change")
        .select("cpf", "version", "contact.*", F.col("batch_start").alias("valid_from"))
    )


def record_contacts(store: WarehouseStore, contacts: DataFrame, label: str) -> None:
    """Upsert the first contact row per batch and tax id, and keep every change, as one commit.

    Batches have to come in date order; they may be split over any number of calls.
    """
    upsert = upsert_customers(store.table("customers"), contacts)
    valid = contacts.where(F.size(rule_list(customer_rules())) == 0)
    newest = store.table("customer_versions").groupBy("cpf").agg(F.max_by(F.struct("version", *CONTACT), "version").alias("v"))
    versions = new_versions(newest.select("cpf", "v.*"), valid).join(upsert.table.select("id", "cpf"), "cpf")
    store.commit(
        label,
        changed={"customers": upsert.touched},
        added={"customer_versions": versions},
        rejected={"rejected_customers": upsert.rejects},
    )


def contact_history(store: WarehouseStore) -> DataFrame:
    """Every version with its period; ``valid_to`` of the newest is null."""
    following = F.lead("valid_from").over(Window.partitionBy("id").orderBy("version"))
    return store.table("customer_versions").withColumn("valid_to", following)
