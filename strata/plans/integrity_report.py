"""The stored SQL-injection report of a landing."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.integrity import INJECTION_PATTERNS, regex_violations, with_detection_time
from strata.plans.layers import Stored, layer_path
from strata.sinks.parquet import write_parquet

REPORT_NAME = "sql_injection_report"


def injection_report(
    df: DataFrame,
    columns: Sequence[str],
    run_time: datetime | None,
    patterns: Sequence[str] = INJECTION_PATTERNS,
) -> DataFrame:
    """Findings of one scan with the run's detection time, in stored order.

    The last sort key differs per row, so the copies of a value that recurs all
    over the data can be split between tasks.
    """
    findings = with_detection_time(regex_violations(df, columns, patterns), run_time)
    return findings.orderBy(F.col("violating_column"), F.col("original_value"), F.monotonically_increasing_id())


def write_injection_report(
    df: DataFrame,
    lake_root: str,
    columns: Sequence[str],
    run_time: datetime | None,
    output_path: str | None = None,
    patterns: Sequence[str] = INJECTION_PATTERNS,
) -> Stored:
    """Scan ``df``, write ``integrity/sql_injection_report`` and count the findings.

    The scan reads ``df`` once; the count is observed during the write, so the
    findings are neither recomputed nor read again to be counted. Findings
    remove nothing from the data.
    """
    path = output_path or layer_path(lake_root, "integrity", REPORT_NAME)
    rows = write_parquet(injection_report(df, columns, run_time, patterns), path)
    return Stored(path, rows, df.sparkSession.read.parquet(path))
