"""Moving finished folders of a table into place, by name only: no row is read or written again."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import SparkSession

MOVES_AT_ONCE = 16


def _hadoop(spark: SparkSession, path: str):
    """A path and its file system, as the session reaches them."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target, target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    target, fs = _hadoop(spark, path)
    return fs.exists(target)


def _move(spark: SparkSession, fs, source, target) -> None:
    """Move ``source`` to ``target``; a folder that is there already takes in what ``source`` holds."""
    if not fs.exists(target):
        if not fs.rename(source, target):
            raise OSError(f"could not move {source} to {target}")
        return
    for child in fs.listStatus(source):
        _move(spark, fs, child.getPath(), spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target, child.getPath().getName()))


def _staged_folders(spark: SparkSession, staged: str, column: str) -> dict:
    """The folder of each staged table, by the table's name; Spark writes special characters as ``%XX``."""
    source, fs = _hadoop(spark, staged)
    found = [s.getPath() for s in fs.listStatus(source)]
    return {unquote(f.getName().split("=", 1)[1]): f for f in found if f.getName().startswith(f"{column}=")}


def staged_tables(spark: SparkSession, staged: str, column: str) -> list[str]:
    """Names of the tables that a write partitioned by ``column`` staged."""
    return list(_staged_folders(spark, staged, column))


def publish_tables(spark: SparkSession, staged: str, column: str, root: str) -> list[str]:
    """Move every ``<column>=<table>`` folder of ``staged`` to ``<root>/<table>``; the tables' names.

    A table that exists already keeps its files and gets the staged ones beside them.
    """
    tables = _staged_folders(spark, staged, column)
    parent, fs = _hadoop(spark, root)
    fs.mkdirs(parent)
    with ThreadPoolExecutor(MOVES_AT_ONCE) as pool:
        list(pool.map(lambda name: _move(spark, fs, tables[name], _hadoop(spark, f"{root}/{name}")[0]), tables))
    return list(tables)
