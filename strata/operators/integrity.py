"""Integrity scans: regex findings over text columns, summaries and unions.

The scan is a heuristic report: findings block nothing, and the default
patterns both miss lower-case SQL and flag words such as ``EXECUTIVE``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampType

from strata.functions.text import first_match
from strata.operators.cleaning import run_time_literal

# SQL-injection patterns, Java regexes, case-sensitive and unanchored, in order:
# keywords, three single quotes, line comment, block comment, semicolon and
# the rest of the line, union attack.
INJECTION_PATTERNS = [
    "SELECT|INSERT|UPDATE|DELETE|DROP|ALTER|CREATE|EXEC",
    "'.*?'.*?'",
    "--.*",
    "/\\*.*?\\*/",
    ";.*",
    "UNION.*SELECT",
]

FINDING_SCHEMA = StructType(
    [
        StructField("violating_column", StringType(), False),
        StructField("original_value", StringType(), True),
        StructField("matched_pattern", StringType(), True),
    ]
)
REPORT_SCHEMA = StructType(
    FINDING_SCHEMA.fields + [StructField("detection_time", TimestampType(), False)]
)


def regex_violations(
    df: DataFrame,
    columns: Sequence[str],
    patterns: Sequence[str] = INJECTION_PATTERNS,
    with_pattern_no: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """One finding per (row, column, pattern) whose first match is non-empty.

    All columns and patterns are evaluated in a single pass over ``df``: each
    row yields an array of its non-empty matches, which is then flattened. One
    combined pattern rules out a value that matches none of them, so the
    per-pattern first matches run only for values that match at least one. A
    column missing from ``df`` raises ``ValueError``; non-string columns are
    skipped. Null values give no finding. ``keep`` names columns of the row that
    come before those of its findings.
    """
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"Column(s) not found in the DataFrame: {missing}")
    text = [c for c in columns if isinstance(df.schema[c].dataType, StringType)]
    fields = ["violating_column", "original_value", "matched_pattern"]
    if with_pattern_no:
        fields.insert(2, "pattern_no")
    if not text or not patterns:
        schema = FINDING_SCHEMA
        if with_pattern_no:
            schema = StructType(
                FINDING_SCHEMA.fields[:2]
                + [StructField("pattern_no", IntegerType(), False)]
                + FINDING_SCHEMA.fields[2:]
            )
        return df.sparkSession.createDataFrame([], schema)
    flags = {c: f"_any_{i}" for i, c in enumerate(text)}
    flagged = df.select(*dict.fromkeys([*keep, *text]), *[any_match(c, patterns).alias(f) for c, f in flags.items()])
    entries = []
    for c in text:
        hit = F.col(flags[c])
        for no, pattern in enumerate(patterns, start=1):
            parts = [
                F.lit(c).alias("violating_column"),
                F.col(c).alias("original_value"),
            ]
            if with_pattern_no:
                parts.append(F.lit(no).alias("pattern_no"))
            parts.append(F.when(hit, first_match(c, pattern)).alias("matched_pattern"))
            entries.append(F.struct(*parts))
    any_column = None
    for f in flags.values():
        any_column = F.col(f) if any_column is None else any_column | F.col(f)
    # Rows where no column matched (nearly all) build no findings at all.
    hits = F.when(
        any_column, F.filter(F.array(*entries), lambda e: F.length(e["matched_pattern"]) > 0)
    )
    return flagged.select(*keep, F.inline(hits)).select(*keep, *fields)


def any_match(c: str, patterns: Sequence[str]):
    """Whether a value matches at least one of ``patterns`` (each kept in its own group)."""
    return F.col(c).rlike("|".join(f"(?:{p})" for p in patterns))


def with_detection_time(findings: DataFrame, run_time: datetime | None) -> DataFrame:
    """Add the run's detection time to a finding set."""
    return findings.select(
        "violating_column",
        "original_value",
        "matched_pattern",
        run_time_literal(run_time).alias("detection_time"),
    )


def empty_report(spark: SparkSession, source_col: str | None = None) -> DataFrame:
    """A report with its four columns and no rows."""
    schema = REPORT_SCHEMA
    if source_col:
        schema = StructType([StructField(source_col, StringType(), False)] + schema.fields)
    return spark.createDataFrame([], schema)


def union_findings(
    spark: SparkSession, reports: Mapping[str, DataFrame], source_col: str = "source"
) -> DataFrame:
    """UNION ALL of finding sets by column name, tagged with their source.

    Seeded with an empty typed report, so the result keeps its columns and
    types even when there are no finding sets or all are empty.
    """
    out = empty_report(spark, source_col)
    for name, rep in reports.items():
        tagged = rep.select(F.lit(name).alias(source_col), *REPORT_SCHEMA.fieldNames())
        out = out.unionByName(tagged)
    return out


def findings_summary(findings: DataFrame) -> DataFrame:
    """Per (column, pattern number): findings, distinct values, smallest value."""
    return findings.groupBy("violating_column", "pattern_no").agg(
        F.count(F.lit(1)).alias("findings"),
        F.count_distinct("original_value").alias("distinct_values"),
        F.min("original_value").alias("example_value"),
    )
