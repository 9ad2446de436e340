"""Mapping of raw gear labels to integer gear codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Gear labels and the code each maps to; labels are matched exactly
# (case-sensitive, untrimmed) and the first matching rule wins.
GEAR_LABELS: dict[str, int] = {
    "P": 0,
    "PARK": 0,
    "R": -1,
    "REVERSE": -1,
    "N": 0,
    "NEUTRAL": 0,
    "D": 1,
    "DRIVE": 1,
}

# A label made of ASCII digits only is its own number ("007" is 7).
DIGITS_ONLY = r"\A[0-9]+\z"


def gear_code(
    c: Column | str,
    labels: dict[str, int] | None = None,
    default: int = 0,
) -> Column:
    """Integer code of a gear label.

    Known labels map through ``labels``; a digits-only label becomes its number,
    or null when it does not fit in 32 bits; anything else, null included, is
    ``default``.
    """
    c = (F.col(c) if isinstance(c, str) else c).cast("string")
    labels = GEAR_LABELS if labels is None else labels
    by_code: dict[int, list[str]] = {}
    for label, code in labels.items():
        by_code.setdefault(code, []).append(label)
    expr = None
    for code, names in by_code.items():
        cond = c.isin(names)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    digits = c.rlike(DIGITS_ONLY)
    number = c.try_cast("int")
    expr = F.when(digits, number) if expr is None else expr.when(digits, number)
    return expr.otherwise(F.lit(default)).cast("int")
