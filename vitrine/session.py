"""Session helpers: the shared work folder and recommended settings."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings the library relies on.  AQE re-plans joins at run time (broadcast
# only when the measured side is small, split skewed partitions), and the
# session time zone only affects display: every timestamp the library parses
# carries an explicit zone.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    It is ``spark.checkpoint.dir`` when the session names one.  When the
    setting is absent, a local run gets a private temporary folder, which is
    registered as the checkpoint folder; on a cluster that is an error.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.conf.get("vitrine.local.dir", None)
    if current:
        return current
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="vitrine-")
    spark.conf.set("vitrine.local.dir", local)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(local + "/checkpoints")
    return local


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def pinned(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh Parquet table in the shared folder and read it back.

    Like a checkpoint it is computed once and outlives its executors, but it is
    compressed, and each reader gets only the columns it needs.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


PAGES_AT_ONCE = 64


@contextmanager
def pages_at_once(spark: SparkSession, rows: int = PAGES_AT_ONCE) -> Iterator[None]:
    """Hand Python at most ``rows`` rows at a time in the jobs run inside.

    Spark's usual 10,000 page bodies would fill a Python worker's memory.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def apply_recommended_conf(spark: SparkSession) -> None:
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
