"""Intermediate tables that outlive the executors that made them."""

from __future__ import annotations

from types import TracebackType

from pyspark.sql import DataFrame, SparkSession

from vitrine.session import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh table in the shared folder and read it back.

    Used where several branches read one result, or where a result must not
    change when a lost executor's tasks run again.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class ScratchTables:
    """Tables of one run that are removed once replaced, and all at its end.

    Shuffle files go as soon as a table is written, so that a run of many steps
    needs no more disk than its largest one.
    """

    CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._paths: dict[str, str] = {}

    def put(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df``, which may read the table it replaces, and read it back."""
        path = new_run_dir(self.spark, name)
        df.write.parquet(path, compression="zstd")
        self._remove(name)
        self._paths[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def _remove(self, name: str) -> None:
        if name in self._paths:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self._paths.pop(name))
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)

    def __enter__(self) -> ScratchTables:
        self._cleanup = self.spark.conf.get(self.CLEANUP)
        self.spark.conf.set(self.CLEANUP, "true")
        return self

    def __exit__(self, kind: type | None, error: BaseException | None, trace: TracebackType | None) -> None:
        self.spark.conf.set(self.CLEANUP, self._cleanup)
        for name in list(self._paths):
            self._remove(name)
