"""Jobs that size the cleaning rules: vin defects, gear-label drift, silver's quarantine.

Silver drops rows without a vin and maps unknown gear labels to 0 without a
trace. These jobs make those rules visible: how many ids of each source are
malformed, when each raw gear label first and last arrived (a new label would
otherwise silently become 0), and which rows silver drops or defaults, stored
beside silver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import vehicles as V
from strata.functions.codes import DIGITS_ONLY, GEAR_LABELS, gear_code
from strata.jobs.common import now
from strata.jobs.common import messages
from strata.jobs.csv import csv_records
from strata.jobs.feed import responses
from strata.operators import quality
from strata.plans import layers
from strata.sinks.parquet import write_parquet
from strata.sources import feed as S
from strata.workspace import new_run_folder

# Speeds the feed sends as "no reading"; silver keeps them as sent.
SPEED_SENTINELS = [-1, 65535]


def vin_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages and distinct vins per defect class, for each source of messages.

    Sources are the landed message table, the feed's records typed by the
    declared schema, and the CSV drop files' records.
    """
    feed_rows = S.typed_messages(responses(spark, data_dir), V.MESSAGE_SCHEMA)
    return quality.key_defect_profile(
        {
            "messages": messages(spark, data_dir).select(V.KEY),
            "feed": feed_rows.select(V.KEY),
            "csv": csv_records(spark, data_dir).select(V.KEY),
        },
        V.KEY,
    )


def gear_label_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw gear label with its code, the rule that maps it and when it arrived."""
    return quality.label_drift(
        messages(spark, data_dir), V.GEAR, V.ARRIVAL_TIME, gear_code(F.col("label"))
    ).withColumnRenamed("label", "gear_label").withColumnRenamed("code", "gear_code")


def silver_rule_hits(df: DataFrame) -> DataFrame:
    """Rows that silver drops or defaults, one row per rule that fires.

    null_vin: the row is dropped. For kept rows: gear_default (a label that is
    neither named nor digits, null included, becomes 0), gear_overflow (digits
    beyond 32 bits become null) and speed_sentinel (a no-reading speed kept as
    sent).
    """
    gear = F.col(V.GEAR)
    kept = F.col(V.KEY).isNotNull()
    digits = gear.rlike(DIGITS_ONLY)
    rules = [
        ("null_vin", ~kept, F.col(V.KEY)),
        ("gear_default", kept & ~F.coalesce(gear.isin(list(GEAR_LABELS)) | digits, F.lit(False)), gear),
        ("gear_overflow", kept & digits & gear.try_cast("int").isNull(), gear),
        ("speed_sentinel", kept & F.col(V.SPEED).isin(SPEED_SENTINELS), F.col(V.SPEED)),
    ]
    return quality.rule_hits(df, rules, ["batch_id", "batch_pos", V.ARRIVAL_TIME, V.KEY])


def silver_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver's rule hits beside silver as ``silver/car_silver_quarantine``.

    The stored table carries the run's quarantine time and is partitioned by
    rule; the returned rows are the stored hits without the time.
    """
    lake = f"{new_run_folder(spark, 'silver_quarantine')}/lake"
    hits = silver_rule_hits(messages(spark, data_dir)).withColumn(
        "quarantine_time", F.lit(now())
    )
    path = layers.layer_path(lake, "silver", f"{V.ENTITY}_silver_quarantine")
    write_parquet(hits, path, ["rule"])
    return spark.read.parquet(path).select(
        "batch_id", "batch_pos", V.ARRIVAL_TIME, V.KEY, "rule", "raw_value"
    )


GEAR_LABEL_DRIFT_SQL = """
SELECT gearPosition AS gear_label,
  CAST(CASE WHEN gearPosition IN ('P', 'PARK', 'N', 'NEUTRAL') THEN 0
       WHEN gearPosition IN ('R', 'REVERSE') THEN -1
       WHEN gearPosition IN ('D', 'DRIVE') THEN 1
       WHEN regexp_full_match(gearPosition, '[0-9]+') THEN TRY_CAST(gearPosition AS INTEGER)
       ELSE 0 END AS INTEGER) AS gear_code,
  CASE WHEN gearPosition IN ('P', 'PARK', 'R', 'REVERSE', 'N', 'NEUTRAL', 'D', 'DRIVE') THEN 'named'
       WHEN regexp_full_match(gearPosition, '[0-9]+') THEN 'digits'
       ELSE 'default' END AS rule,
  count(*) AS messages,
  min(CAST(received_at AS DATE)) AS first_arrival_day,
  max(CAST(received_at AS DATE)) AS last_arrival_day,
  count(DISTINCT CAST(received_at AS DATE)) AS arrival_days
FROM vehicle_messages GROUP BY gearPosition
"""

# The rule hits that silver_quarantine returns.
SILVER_QUARANTINE_SQL = """
SELECT batch_id, batch_pos, received_at, vin, 'null_vin' AS rule, NULL AS raw_value
FROM vehicle_messages WHERE vin IS NULL
UNION ALL
SELECT batch_id, batch_pos, received_at, vin, 'gear_default', gearPosition
FROM vehicle_messages
WHERE vin IS NOT NULL AND (gearPosition IS NULL OR (
  gearPosition NOT IN ('P', 'PARK', 'R', 'REVERSE', 'N', 'NEUTRAL', 'D', 'DRIVE')
  AND NOT regexp_full_match(gearPosition, '[0-9]+')))
UNION ALL
SELECT batch_id, batch_pos, received_at, vin, 'gear_overflow', gearPosition
FROM vehicle_messages
WHERE vin IS NOT NULL AND regexp_full_match(gearPosition, '[0-9]+')
  AND TRY_CAST(gearPosition AS INTEGER) IS NULL
UNION ALL
SELECT batch_id, batch_pos, received_at, vin, 'speed_sentinel', CAST(velocity AS VARCHAR)
FROM vehicle_messages WHERE vin IS NOT NULL AND velocity IN (-1, 65535)
"""
