"""Column expressions over whole texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words of a text; none for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def word_list(text: Column) -> Column:
    """The words themselves; an empty list for null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE), lambda w: w != "")


def carried(df: DataFrame, columns: list[str]) -> Column:
    """Columns of the input in one struct, so that no computed name can clash with them."""
    return F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row") if columns else F.lit(None).cast("struct<_:int>").alias("row")
