"""Settling what a key's rows disagree about."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def most_frequent(df: DataFrame, key: str, columns: Sequence[str], count_name: str = "rows") -> DataFrame:
    """One row per key with its most frequent non-null value of each column, and its number of rows.

    Columns are settled independently; ties go to the smallest value, and a column
    without a value is null. Values are counted before a key's rows come together,
    so a key with a large share of all rows costs one row per distinct value.
    """
    counted = df.groupingSets([[F.col(key), F.col(c)] for c in columns], F.col(key), *[F.col(c) for c in columns]).agg(
        F.count(F.lit(1)).alias("_n"), *[F.grouping(c).alias(f"_without_{c}") for c in columns]
    )

    def best(column: str):
        counts = (F.col(f"_without_{column}") == 0) & F.col(column).isNotNull()
        return F.min(F.when(counts, F.struct(-F.col("_n"), column)))[column].alias(column)

    rows = F.sum(F.when(F.col(f"_without_{columns[0]}") == 0, F.col("_n"))).alias(count_name)
    return counted.groupBy(key).agg(*[best(c) for c in columns], rows)
