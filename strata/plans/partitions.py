"""Selecting and replacing individual date/hour partitions of a layer table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans import layers

NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def _name(cols: Sequence[str]) -> Column:
    return F.concat_ws("/", *[F.coalesce(F.col(c).cast("string"), F.lit(NO_VALUE)) for c in cols])


def rows_in_partitions(df: DataFrame, touched: DataFrame, cols: Sequence[str] = ("date", "hour")) -> DataFrame:
    """Rows of ``df`` whose partition also holds a row of ``touched``.

    The names of the touched partitions come to the driver, which holds those of
    every stored partition anyway, and become a filter on the partition columns
    alone. So a scan of a stored table reads no other directory.
    """
    names = [r[0] for r in touched.select(_name(cols)).distinct().collect()]
    return df.where(_name(cols).isin(names))


class PartitionSwap:
    """Replaces some partitions of a table at ``path`` as one step that can be taken up again.

    The new rows are stored in full before the first old file goes. A swap that
    was stopped is ``pending``: applying it once more gives the same table. Steps
    that must follow a swap belong between ``apply`` and ``finish``.

    ``moved=False`` says that staged rows come from the partitions they go to. Their
    files then hold few partitions each, and are put in place without a shuffle.
    """

    def __init__(self, spark: SparkSession, path: str, progress: str, moved: bool = True):
        self.spark, self.path, self.progress, self.moved = spark, path, progress, moved
        self.run, self.pending = self._last()

    def _last(self) -> tuple[int, bool]:
        """The number of the last swap, and whether it was staged but not finished."""
        try:
            steps = self.spark.read.schema("run int, finished boolean").parquet(f"{self.progress}/steps")
            last = steps.groupBy("run").agg(F.max("finished").alias("finished")).orderBy(F.desc("run")).first()
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            last = None
        return (last.run, not last.finished) if last else (0, False)

    def _record(self, finished: bool) -> None:
        step = self.spark.createDataFrame([(self.run, finished)], "run int, finished boolean")
        step.coalesce(1).write.mode("append").parquet(f"{self.progress}/steps")

    def _staged(self, what: str) -> str:
        return f"{self.progress}/run_{self.run}/{what}"

    def stage(self, rows: DataFrame, touched: DataFrame) -> None:
        """Store the whole new content of the partitions that ``touched`` names."""
        self.run += 1
        rows.write.mode("overwrite").parquet(self._staged("rows"))
        touched.select(*layers.PARTITIONS).distinct().write.mode("overwrite").parquet(self._staged("partitions"))
        self._record(finished=False)
        self.pending = True

    def apply(self) -> None:
        """Put the staged rows in place; a partition that lost all its rows keeps one empty file."""
        rows = self.spark.read.parquet(self._staged("rows"))
        layers.write_partitioned(rows, self.path, dynamic=True, read_back=False, rebalance=self.moved)
        touched = self.spark.read.parquet(self._staged("partitions"))
        left = rows.select(*layers.PARTITIONS).distinct().withColumn("name", _name(layers.PARTITIONS))
        emptied = touched.withColumn("name", _name(layers.PARTITIONS)).join(left.select("name"), "name", "left_anti")
        none = rows.drop(*layers.PARTITIONS).limit(0)
        for date, hour in layers.with_hive_hour(emptied).select(*layers.PARTITIONS).collect():
            none.write.mode("overwrite").parquet(f"{self.path}/date={date or NO_VALUE}/hour={hour or NO_VALUE}")

    def finish(self) -> None:
        """Record the swap as done and empty its staged copy."""
        self._record(finished=True)
        self.pending = False
        self.spark.createDataFrame([], "done boolean").write.mode("overwrite").parquet(self._staged("rows"))
