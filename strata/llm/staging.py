"""Intermediate tables of a multi-step operator, kept in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from strata.workspace import new_run_folder

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Inside, a finished action's shuffle files are deleted at once, not when the JVM collects garbage."""
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


class Staging:
    """Tables that one run writes and reads back, which cuts their lineage.

    A lost executor then costs its running tasks only. ``drop`` removes a table
    that this run wrote and no longer needs.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.folder = new_run_folder(spark, name)
        self.written: set[str] = set()

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.folder}/{name}"
        with shuffles_freed(self.spark):
            df.write.parquet(path)
        self.written.add(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for name in names:
            path = f"{self.folder}/{name}"
            if path in self.written:
                self.written.discard(path)
                target = jvm.org.apache.hadoop.fs.Path(path)
                target.getFileSystem(conf).delete(target, True)

    def drop_all_but(self, *names: str) -> None:
        """Remove the tables that this run wrote, except for those named."""
        self.drop(*sorted({path.removeprefix(f"{self.folder}/") for path in self.written} - set(names)))


def shuffle_partitions(spark: SparkSession) -> int:
    """How many partitions the session deals shuffled rows to."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
