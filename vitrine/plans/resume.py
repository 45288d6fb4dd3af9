"""A backfill that records its progress and resumes after a stop.

The run has two phases, each committed before the next starts:

1. Customers: the pages' lines are prepared and written, the contacts of every
   window are upserted in one job and the resulting table is written; a marker
   then records the phase and where the lines are, so a restart parses no page again.
2. Lines: windows are taken in ``batch_start`` order, a group of windows per
   commit.  Each group's lines are resolved against the phase-1 customers,
   checked, skipped if their order is already stored, numbered after the
   largest stored id and written under a fresh attempt id, one partition per
   window.  Only then are the group's windows recorded as done, with that
   attempt id.

Readers take only the (window, attempt) pairs recorded as done, so whatever
a stopped run wrote for a window it never recorded is discarded, however much
of it reached the disk.  A restarted run skips phase 1 if it is recorded and
continues from the first unrecorded window.  Because ids are dense in arrival order and
arrival order starts with ``batch_start``, the final tables equal a run that
never stopped.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine import schemas
from vitrine.plans.orders import load_lines, prepare_lines, upsert_feed_customers

WINDOW = ["batch_start", "batch_end"]


@dataclass(frozen=True)
class BackfillRun:
    """Folder layout of one resumable backfill."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).limit(0).collect()
        return True
    except AnalysisException:
        return False


def done_windows(spark: SparkSession, run: BackfillRun) -> DataFrame:
    """Windows whose lines are committed, with the attempt that wrote them."""
    if not _exists(spark, run.path("progress")):
        return spark.createDataFrame([], "batch_start date, batch_end date, attempt string")
    return spark.read.parquet(run.path("progress")).select(*WINDOW, "attempt").distinct()


def committed(spark: SparkSession, run: BackfillRun, name: str) -> DataFrame | None:
    """Rows of ``name`` written by recorded (window, attempt) pairs."""
    if not _exists(spark, run.path(name)):
        return None
    done = done_windows(spark, run).select("batch_start", "attempt")
    return spark.read.parquet(run.path(name)).join(done, ["batch_start", "attempt"], "left_semi")


def committed_orders(spark: SparkSession, run: BackfillRun, base: DataFrame) -> DataFrame:
    """Base orders plus the appended lines of recorded windows only."""
    appended = committed(spark, run, "appended")
    table = base.select(*schemas.ORDER_COLUMNS)
    return table if appended is None else table.unionByName(appended.select(*schemas.ORDER_COLUMNS))


def committed_kits(spark: SparkSession, run: BackfillRun, base: DataFrame) -> DataFrame:
    added = committed(spark, run, "placeholders")
    table = base.select("sku", "name")
    return table if added is None else table.unionByName(added.select("sku", "name"))


def run_backfill(
    pages: DataFrame,
    customers: DataFrame,
    orders: DataFrame,
    kits: DataFrame,
    run: BackfillRun,
    windows_per_commit: int = 32,
    max_commits: int | None = None,
    source_tz: str = "UTC",
) -> bool:
    """Run or resume the backfill in ``run``; True when every window is done.

    ``max_commits`` bounds the number of window groups committed by this call
    (for runs cut into time slots).
    """
    spark = pages.sparkSession
    if not _exists(spark, run.path("customers_done")):
        lines, _ = prepare_lines(pages, source_tz, checkpoint=False)
        path = run.path(f"lines-{uuid.uuid4().hex}")
        lines.write.parquet(path)
        lines = spark.read.schema(lines.schema).parquet(path)
        upsert = upsert_feed_customers(lines, customers)
        upsert.table.write.mode("overwrite").parquet(run.path("customers"))
        upsert.rejects.write.mode("overwrite").parquet(run.path("rejected_customers"))
        spark.createDataFrame([(path,)], "lines string").write.mode("overwrite").parquet(run.path("customers_done"))
    lines = spark.read.parquet(spark.read.parquet(run.path("customers_done")).first()["lines"])
    customers_next = spark.read.parquet(run.path("customers"))

    done = done_windows(spark, run)
    todo = sorted(
        (r["batch_start"], r["batch_end"])
        for r in lines.select(*WINDOW).distinct().join(done, WINDOW, "left_anti").collect()
    )
    commits = 0
    for i in range(0, len(todo), windows_per_commit):
        if max_commits is not None and commits >= max_commits:
            return False
        group = todo[i : i + windows_per_commit]
        attempt = uuid.uuid4().hex
        group_df = spark.createDataFrame(group, "batch_start date, batch_end date")
        group_lines = lines.join(group_df, WINDOW, "left_semi")
        loaded = load_lines(
            group_lines,
            customers_next,
            committed_orders(spark, run, orders),
            committed_kits(spark, run, kits),
        )
        write_windows(
            loaded.appended.select(*schemas.ORDER_COLUMNS, "batch_start"), run.path("appended"), attempt
        )
        first_batch = group_lines.groupBy(F.col("kit_sku").alias("sku")).agg(
            F.min("batch_start").alias("batch_start")
        )
        write_windows(
            loaded.kits.filter("placeholder").join(first_batch, "sku").select("sku", "name", "batch_start"),
            run.path("placeholders"),
            attempt,
        )
        write_windows(
            loaded.rejected_lines.select(
                "fetch_id", "page_no", "order_pos", "line_pos", "batch_start", "order_id", "reasons"
            ),
            run.path("rejected_lines"),
            attempt,
        )
        group_df.withColumn("attempt", F.lit(attempt)).write.mode("append").parquet(run.path("progress"))
        commits += 1
    return True


def write_windows(df: DataFrame, path: str, attempt: str) -> None:
    """Add rows under (attempt, window start) partitions of their own."""
    df.withColumn("attempt", F.lit(attempt)).write.mode("append").partitionBy(
        "attempt", "batch_start"
    ).parquet(path)


def final_orders(spark: SparkSession, run: BackfillRun, base: DataFrame) -> DataFrame:
    return committed_orders(spark, run, base)
