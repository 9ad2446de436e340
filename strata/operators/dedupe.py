"""Removal of at-least-once redeliveries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def earliest_per_message(
    df: DataFrame, message_cols: Sequence[str], arrival_order: Sequence[str]
) -> DataFrame:
    """Keep one row per distinct message: the one that arrived first.

    Two rows are the same message when all ``message_cols`` are equal, nulls
    equal to nulls. The first arrival is the smallest ``arrival_order`` tuple.
    This is one aggregation keyed by the message: Spark combines copies
    map-side before the shuffle, so a message repeated many times costs one row
    per map task, not one row per copy.
    """
    first = F.min(F.struct(*[F.col(c) for c in arrival_order])).alias("_first")
    kept = df.groupBy(*message_cols).agg(first)
    others = [c for c in df.columns if c not in message_cols and c not in arrival_order]
    if others:
        raise ValueError(f"columns neither message nor arrival fields: {others}")
    out = kept.select(*message_cols, *[F.col(f"_first.{c}").alias(c) for c in arrival_order])
    return out.select(*df.columns)
