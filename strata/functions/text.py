"""String expressions: exact trimming and first-match extraction."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOWER, UPPER = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def trim_spaces(c: Column | str) -> Column:
    """Remove U+0020 spaces from both ends; tabs, no-break and inner spaces stay."""
    c = F.col(c) if isinstance(c, str) else c
    return F.trim(c)


def folded_id(c: Column | str) -> Column:
    """An id without spaces at its ends and in ASCII upper case, as ids are compared."""
    return F.translate(trim_spaces(c), LOWER, UPPER)


def first_match(c: Column | str, pattern: str) -> Column:
    """Text of the first (leftmost, backtracking) match of a Java regex, '' if none."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_extract(c, pattern, 0)
