"""Parquet writes that count their rows while writing.

Partitioned writes ask Spark to rebalance rows on the partition columns first:
adaptive execution then packs small partitions together and splits a hot one
into several files, so a run produces neither one file per task per partition
nor a single straggler task for a skewed hour.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

SAVE_MODES = ("overwrite", "append", "ignore", "error", "errorifexists")


def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    mode: str = "overwrite",
    dynamic: bool = False,
    rebalance: bool = True,
    sort_within: Sequence[str] = (),
) -> int | None:
    """Write ``df`` as Parquet at ``path`` and return the number of rows written.

    ``mode`` is one of overwrite, append, ignore and error. ``dynamic`` replaces
    only the partitions present in ``df`` instead of the whole table. The count
    comes from an observation on the write itself, so the data is not computed a
    second time; it is None when ``ignore`` skipped the write.
    """
    if mode not in SAVE_MODES:
        raise ValueError(f"unknown save mode {mode!r}")
    out = df
    if partition_by and rebalance:
        out = out.hint("rebalance", *partition_by)
    if sort_within:
        out = out.sortWithinPartitions(*sort_within)
    # An ignore-mode write to an existing path runs no job, so nothing would be
    # observed; it is left uncounted.
    obs = None if mode == "ignore" else Observation()
    if obs is not None:
        out = out.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = out.write.mode(mode).format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.save(path)
    if obs is None:
        return None
    return int(obs.get["rows"])


def directory_layout(df_read_back: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Row count per leaf directory of a partitioned table, as directory text.

    Reads the directory names from each row's file path, so the result shows
    what is on storage (``hour=07``, ``__HIVE_DEFAULT_PARTITION__``) rather than
    the typed values Spark recovers from them.
    """
    path = F.col("_metadata.file_path")
    cols = {}
    for c in partition_cols:
        cols[f"{c}_dir"] = F.regexp_extract(path, f"/{c}=([^/]*)/", 1)
    return (
        df_read_back.select(*[v.alias(k) for k, v in cols.items()])
        .groupBy(*cols.keys())
        .agg(F.count(F.lit(1)).alias("rows"))
    )
