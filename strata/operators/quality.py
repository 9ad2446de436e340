"""Data-quality profiles that size the cleaning rules before and beside silver.

Each profile is one pass over its input: per-row labels are computed as Spark
expressions, then counted with a partial aggregation, so a key that sends a
third of all rows costs one row per map task in the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.codes import DIGITS_ONLY, GEAR_LABELS
from strata.functions.time import instant_date
from strata.operators.integrity import INJECTION_PATTERNS

# A clean vin has exactly this many characters.
VIN_LENGTH = 17
# Leading or trailing space, tab, line break or no-break space.
PADDED = r"\A[ \t\r\n\x{00A0}]|[ \t\r\n\x{00A0}]\z"
LOWER_CASE = r"[a-z]"

# Vin defect classes in report order; a value can fall into several.
DEFECTS = ["null", "empty", "padded", "lower_case", "wrong_length", "sql_like", "clean"]


def key_defects(c: Column, length: int = VIN_LENGTH, patterns: Sequence[str] = INJECTION_PATTERNS) -> Column:
    """The defect classes of an id value, as an array of labels.

    ``null`` and ``empty`` stand alone; any other value gets every class it
    falls into (padded, lower_case, wrong_length, sql_like), or ``clean``.
    """
    sql_like = None
    for p in patterns:
        hit = F.length(F.regexp_extract(c, p, 0)) > 0
        sql_like = hit if sql_like is None else sql_like | hit
    # One combined pass rules out values that match no pattern at all.
    sql_like = c.rlike("|".join(f"(?:{p})" for p in patterns)) & sql_like
    flags = [
        ("padded", c.rlike(PADDED)),
        ("lower_case", c.rlike(LOWER_CASE)),
        ("wrong_length", F.length(c) != length),
        ("sql_like", sql_like),
    ]
    found = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in flags]), lambda x: x.isNotNull()
    )
    return (
        F.when(c.isNull(), F.array(F.lit("null")))
        .when(c == "", F.array(F.lit("empty")))
        .when(F.size(found) == 0, F.array(F.lit("clean")))
        .otherwise(found)
    )


def key_defect_profile(sources: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Per (source, defect class): rows and distinct key values in that class."""
    labelled = None
    for name, df in sources.items():
        part = df.select(
            F.lit(name).alias("source"), F.col(key).alias("_key"),
            F.explode(key_defects(F.col(key))).alias("defect"),
        )
        labelled = part if labelled is None else labelled.unionByName(part)
    return labelled.groupBy("source", "defect").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("_key").alias("distinct_vins"),
    )


def gear_rule(c: Column, labels: Mapping[str, int] = GEAR_LABELS) -> Column:
    """Which gear rule maps a label: named, digits, or default (null included)."""
    return (
        F.when(c.isin(list(labels)), "named")
        .when(c.rlike(DIGITS_ONLY), "digits")
        .otherwise("default")
    )


def label_drift(df: DataFrame, label_col: str, arrival_col: str, code: Column) -> DataFrame:
    """Per raw label: its code and rule, messages, and first and last arrival day."""
    day = instant_date(arrival_col)
    return (
        df.select(F.col(label_col).alias("label"), day.alias("_day"))
        .groupBy("label")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.min("_day").alias("first_arrival_day"),
            F.max("_day").alias("last_arrival_day"),
            F.count_distinct("_day").alias("arrival_days"),
        )
        .select(
            "label",
            code.alias("code"),
            gear_rule(F.col("label")).alias("rule"),
            "messages", "first_arrival_day", "last_arrival_day", "arrival_days",
        )
    )


def rule_hits(df: DataFrame, rules: Sequence[tuple[str, Column, Column]], keep: Sequence[str]) -> DataFrame:
    """One row per (row, rule that fires): the kept columns, the rule and the raw value.

    ``rules`` are (name, condition, raw value as text); all are evaluated in a
    single pass over ``df``.
    """
    entries = [
        F.when(cond, F.struct(F.lit(name).alias("rule"), value.cast("string").alias("raw_value")))
        for name, cond, value in rules
    ]
    hits = F.filter(F.array(*entries), lambda e: e.isNotNull())
    return df.select(*keep, F.explode(hits).alias("_hit")).select(
        *keep, "_hit.rule", "_hit.raw_value"
    )
