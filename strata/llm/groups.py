"""Groups of rows inside mapInArrow, read as a stream of sorted rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pair_blocks(rows: DataFrame, group: list[str], member: str) -> DataFrame:
    """Split groups into ``blocks`` blocks; each pair of blocks becomes a ``group`` of its own.

    A row goes to every pair that its ``block`` is in, so all pairs of members
    meet, and no task holds more than two blocks of a group.
    """
    others = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
        lambda o: F.struct(F.least("block", o).alias("low"), F.greatest("block", o).alias("high")),
    )
    return (
        rows.withColumn("block", F.pmod(F.xxhash64(member, *group), F.col("blocks")))
        .withColumn("pair", F.explode(others))
        .withColumn("group", F.xxhash64(*group, "pair"))
        .withColumns({"low": F.col("pair.low"), "high": F.col("pair.high")})
        .drop("pair", "blocks")
    )


def sorted_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables of the rows that share ``key``, for rows sorted by it; holds one group and one batch at a time."""
    parts: list[pa.Table] = []
    current = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        keys = table[key].to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
        for a, b in zip(cuts, cuts[1:]):
            if parts and keys[a] != current:
                yield pa.concat_tables(parts)
                parts = []
            current = keys[a]
            parts.append(table.slice(a, b - a))
    if parts:
        yield pa.concat_tables(parts)
