"""Jobs over the landed message table that return a result without writing.

The ``*_SQL`` constants state the same results in DuckDB SQL over views named
after the tables; the tests compare each job with its statement.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import vehicles as V
from strata.functions.codes import gear_code
from strata.functions.text import trim_spaces
from strata.functions.time import utc_date, utc_hour
from strata.jobs.common import messages, silver_rows, utc
from strata.operators import integrity, profiling, reports, sketches
from strata.operators import cleaning
from strata.operators.cleaning import add_audit_time, add_event_partitions, add_ingest_partitions
from strata.operators.dedupe import earliest_per_message
from strata.plans import vehicle

# Silver rows in DuckDB: null vins dropped, manufacturer trimmed of spaces,
# gear labels mapped to codes.
SILVER_CTE = """
WITH silver AS (
  SELECT * REPLACE (
    trim(manufacturer, ' ') AS manufacturer,
    CASE WHEN gearPosition IN ('P', 'PARK', 'N', 'NEUTRAL') THEN 0
         WHEN gearPosition IN ('R', 'REVERSE') THEN -1
         WHEN gearPosition IN ('D', 'DRIVE') THEN 1
         WHEN regexp_full_match(gearPosition, '[0-9]+') THEN TRY_CAST(gearPosition AS INTEGER)
         ELSE 0 END AS gearPosition)
  FROM vehicle_messages WHERE vin IS NOT NULL
)
"""


def event_time_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC date and hour of each message's epoch-millisecond event time."""
    df = messages(spark, data_dir).select("batch_id", "batch_pos", V.EVENT_TIME)
    return add_event_partitions(df, V.EVENT_TIME)


EVENT_TIME_PARTITIONS_SQL = """
SELECT batch_id, batch_pos, timestamp,
       CAST(epoch_ms(timestamp) AS DATE) AS date,
       CAST(hour(epoch_ms(timestamp)) AS INTEGER) AS hour
FROM vehicle_messages
"""


def ingest_time_partitions(
    spark: SparkSession, data_dir: str, ingestion_time: datetime = utc(2024, 4, 1, 13, 45, 10)
) -> DataFrame:
    """Date and hour from the run's ingestion time, the same on every row."""
    df = messages(spark, data_dir).select("batch_id", "batch_pos")
    df = add_audit_time(df, "ingestion_time", ingestion_time)
    return add_ingest_partitions(df, "ingestion_time")


def audit_timestamp(
    spark: SparkSession, data_dir: str, run_time: datetime = utc(2024, 4, 1)
) -> DataFrame:
    """Every row stamped with the caller's run time, stable across recomputation."""
    df = messages(spark, data_dir).select("batch_id", "batch_pos")
    return add_audit_time(df, "processing_time", run_time)



INGEST_TIME_PARTITIONS_SQL = """
SELECT batch_id, batch_pos, TIMESTAMPTZ '2024-04-01 13:45:10+00' AS ingestion_time,
       DATE '2024-04-01' AS date, 13 AS hour
FROM vehicle_messages
"""

AUDIT_TIMESTAMP_SQL = """
SELECT batch_id, batch_pos, TIMESTAMPTZ '2024-04-01 00:00:00+00' AS processing_time
FROM vehicle_messages
"""

def trim_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manufacturer without leading and trailing U+0020 spaces."""
    return messages(spark, data_dir).select(
        "batch_id", "batch_pos", trim_spaces(V.MAKER).alias(V.MAKER)
    )


TRIM_COLUMNS_SQL = """
SELECT batch_id, batch_pos, trim(manufacturer, ' ') AS manufacturer FROM vehicle_messages
"""


def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages whose vin is not null, all columns unchanged."""
    return cleaning.drop_null_keys(messages(spark, data_dir), [V.KEY])


DROP_NULL_KEYS_SQL = "SELECT * FROM vehicle_messages WHERE vin IS NOT NULL"


def standardize_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct gear label, null included, with its integer gear code."""
    labels = messages(spark, data_dir).select(F.col(V.GEAR).alias("gear_label")).distinct()
    return labels.withColumn("gear_code", gear_code("gear_label"))


STANDARDIZE_CODES_SQL = """
SELECT gear_label,
  CASE WHEN gear_label IN ('P', 'PARK', 'N', 'NEUTRAL') THEN 0
       WHEN gear_label IN ('R', 'REVERSE') THEN -1
       WHEN gear_label IN ('D', 'DRIVE') THEN 1
       WHEN regexp_full_match(gear_label, '[0-9]+') THEN TRY_CAST(gear_label AS INTEGER)
       ELSE 0 END AS gear_code
FROM (SELECT DISTINCT gearPosition AS gear_label FROM vehicle_messages)
"""


def silver_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages after the silver cleaning, stamped with the run time, unwritten."""
    return silver_rows(spark, data_dir)


SILVER_CLEAN_SQL = SILVER_CTE + "SELECT * FROM silver"


def dedupe_redelivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct message: its earliest arrival."""
    return earliest_per_message(messages(spark, data_dir), V.MESSAGE_FIELDS, V.ARRIVAL_ORDER)


DEDUPE_REDELIVERED_SQL = """
SELECT * FROM vehicle_messages
QUALIFY row_number() OVER (
  PARTITION BY vin, manufacturer, year, model, latitude, longitude, timestamp, velocity,
               frontLeftDoorState, wipersState, gearPosition, driverSeatbeltState
  ORDER BY received_at, batch_id, batch_pos) = 1
"""


def partitions_touched_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery batch, the event-time partitions it touches, with row counts."""
    return profiling.partitions_touched(messages(spark, data_dir), "batch_id", V.EVENT_TIME)


PARTITIONS_TOUCHED_BY_BATCH_SQL = """
SELECT batch_id, CAST(epoch_ms(timestamp) AS DATE) AS date,
       CAST(hour(epoch_ms(timestamp)) AS INTEGER) AS hour, count(*) AS rows
FROM vehicle_messages GROUP BY ALL
"""


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event-time partition: messages, late messages (over an hour) and worst delay."""
    return profiling.late_arrival_profile(
        messages(spark, data_dir), V.EVENT_TIME, V.ARRIVAL_TIME, late_ms=3_600_000
    )


LATE_ARRIVAL_PROFILE_SQL = """
SELECT CAST(epoch_ms(timestamp) AS DATE) AS date,
       CAST(hour(epoch_ms(timestamp)) AS INTEGER) AS hour,
       count(*) AS messages,
       count(*) FILTER (WHERE delay_ms > 3600000) AS late_messages,
       max(delay_ms) AS max_delay_ms
FROM (SELECT *, CAST(floor((epoch_us(received_at) - timestamp * 1000) / 1000) AS BIGINT) AS delay_ms
      FROM vehicle_messages WHERE timestamp IS NOT NULL)
GROUP BY date, hour
"""


def last_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vin's last reported time and newest known door and wiper states."""
    return vehicle.last_state(silver_rows(spark, data_dir))


LAST_STATE_SQL = SILVER_CTE + """
SELECT vin, max(timestamp) AS last_reported_timestamp,
  first(frontLeftDoorState ORDER BY timestamp DESC NULLS LAST, received_at DESC,
        batch_id DESC, batch_pos DESC) FILTER (WHERE frontLeftDoorState IS NOT NULL)
    AS front_left_door_state,
  first(wipersState ORDER BY timestamp DESC NULLS LAST, received_at DESC,
        batch_id DESC, batch_pos DESC) FILTER (WHERE wipersState IS NOT NULL)
    AS wipers_state
FROM silver GROUP BY vin
"""


def last_state_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = utc(2024, 3, 18)
) -> DataFrame:
    """Last state as known at ``as_of``: only messages that had arrived by then."""
    silver = silver_rows(spark, data_dir).where(F.col(V.ARRIVAL_TIME) <= F.lit(as_of))
    return vehicle.last_state(silver)


LAST_STATE_AS_OF_SQL = LAST_STATE_SQL.replace(
    "FROM silver GROUP BY vin",
    "FROM silver WHERE received_at <= TIMESTAMPTZ '2024-03-18 00:00:00+00' GROUP BY vin",
)


def peak_per_key_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vehicle's peak speed per hour of day, all dates pooled."""
    silver = silver_rows(spark, data_dir).withColumn("hour", utc_hour(V.EVENT_TIME))
    return reports.peak_per_key_bucket(silver, V.KEY, ["hour"], V.SPEED)


PEAK_PER_KEY_BUCKET_SQL = SILVER_CTE + """
SELECT vin, CAST(hour(epoch_ms(timestamp)) AS INTEGER) AS hour, max(velocity) AS max_velocity
FROM silver GROUP BY ALL
"""


def top_n_per_group(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` fastest vehicles per manufacturer by peak speed, with their rank."""
    peaks = silver_rows(spark, data_dir).groupBy(V.MAKER, V.KEY).agg(
        F.max(V.SPEED).alias("peak")
    )
    order = [F.col("peak").desc_nulls_last(), F.col(V.KEY).asc()]
    out = reports.top_n_per_group(peaks, [V.MAKER], order, n, keep_rank=True)
    return out.select(V.MAKER, V.KEY, "peak", F.col("rank").cast("int"))


TOP_N_PER_GROUP_SQL = SILVER_CTE + """
SELECT manufacturer, vin, peak, CAST(rank AS INTEGER) AS rank FROM (
  SELECT manufacturer, vin, max(velocity) AS peak,
         row_number() OVER (PARTITION BY manufacturer
                            ORDER BY max(velocity) DESC NULLS LAST, vin) AS rank
  FROM silver GROUP BY manufacturer, vin)
WHERE rank <= 3
"""


def fastest_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten fastest vehicles in each hour of day, all dates pooled, by peak speed."""
    return vehicle.fastest_vehicles(silver_rows(spark, data_dir)).select(
        V.KEY, "hour", "max_velocity"
    )


FASTEST_VEHICLES_SQL = SILVER_CTE + """
SELECT vin, hour, max_velocity FROM (
  SELECT vin, CAST(hour(epoch_ms(timestamp)) AS INTEGER) AS hour, max(velocity) AS max_velocity
  FROM silver GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY hour ORDER BY max_velocity DESC NULLS LAST, vin) <= 10
"""


def fastest_vehicles_by_date_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten fastest vehicles in each calendar hour (date and hour together)."""
    silver = add_event_partitions(silver_rows(spark, data_dir), V.EVENT_TIME)
    peaks = reports.peak_per_key_bucket(silver, V.KEY, ["date", "hour"], V.SPEED)
    top = reports.top_n_per_group(peaks, ["date", "hour"], vehicle.fastest_order(), vehicle.FASTEST_N)
    return top.select(V.KEY, "date", "hour", "max_velocity")


FASTEST_VEHICLES_BY_DATE_HOUR_SQL = SILVER_CTE + """
SELECT vin, date, hour, max_velocity FROM (
  SELECT vin, CAST(epoch_ms(timestamp) AS DATE) AS date,
         CAST(hour(epoch_ms(timestamp)) AS INTEGER) AS hour, max(velocity) AS max_velocity
  FROM silver GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY date, hour
                           ORDER BY max_velocity DESC NULLS LAST, vin) <= 10
"""


def sorted_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fastest-vehicles report in stored order, each row with its position."""
    top = vehicle.fastest_vehicles(silver_rows(spark, data_dir), keep_rank=True)
    out = reports.number_groups_in_order(top, "hour", "rank")
    return out.select("position", V.KEY, "hour", "max_velocity")


SORTED_REPORT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY hour NULLS LAST, max_velocity DESC NULLS LAST, vin)
            AS INTEGER) AS position, vin, hour, max_velocity
FROM (""" + FASTEST_VEHICLES_SQL + """)
"""


def regex_violations(
    spark: SparkSession,
    data_dir: str,
    columns=("vin", "manufacturer", "model", "year"),
) -> DataFrame:
    """Injection-pattern findings over chosen columns; non-text columns are skipped."""
    return integrity.regex_violations(messages(spark, data_dir), list(columns))


def _injection_sql(columns) -> str:
    scans = "\n      UNION ALL ".join(
        f"SELECT '{c}' AS violating_column, {c} AS original_value, {i} AS k FROM vehicle_messages"
        for i, c in enumerate(columns)
    )
    rules = ", ".join(
        f"({no}, '{p.replace(chr(39), chr(39) * 2)}')"
        for no, p in enumerate(integrity.INJECTION_PATTERNS, start=1)
    )
    return f"""
SELECT violating_column, original_value, pattern_no,
       regexp_extract(original_value, p, 0) AS matched_pattern
FROM (SELECT * FROM ({scans})) s, (VALUES {rules}) rules(pattern_no, p)
WHERE length(regexp_extract(original_value, p, 0)) > 0
"""


REGEX_VIOLATIONS_SQL = (
    "SELECT violating_column, original_value, matched_pattern FROM ("
    + _injection_sql(["vin", "manufacturer", "model"])
    + ")"
)

INJECTION_FINDINGS_SQL = _injection_sql(V.SCANNED_COLUMNS)


def injection_findings_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Findings, distinct values and smallest value per scanned column and pattern."""
    findings = integrity.regex_violations(
        messages(spark, data_dir), V.SCANNED_COLUMNS, with_pattern_no=True
    )
    return integrity.findings_summary(findings)


INJECTION_FINDINGS_SUMMARY_SQL = (
    "SELECT violating_column, CAST(pattern_no AS INTEGER) AS pattern_no, count(*) AS findings, "
    "count(DISTINCT original_value) AS distinct_values, min(original_value) AS example_value "
    "FROM (" + INJECTION_FINDINGS_SQL + ") GROUP BY ALL"
)


def approx_distinct_vehicles_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct vins per calendar hour, within a few percent."""
    silver = add_event_partitions(silver_rows(spark, data_dir), V.EVENT_TIME)
    return sketches.approx_distinct(silver, ["date", "hour"], V.KEY, rsd=0.01, out="approx_vins")


def approx_velocity_quantiles_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile speed per hour of day."""
    silver = silver_rows(spark, data_dir).withColumn("hour", utc_hour(V.EVENT_TIME))
    return sketches.approx_quantiles(
        silver, ["hour"], V.SPEED, [0.5, 0.9, 0.99], ["p50", "p90", "p99"]
    )


def approx_heavy_vins(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Vehicles sending at least 1% of all messages: the hot keys of joins and aggregations."""
    return sketches.heavy_hitters(silver_rows(spark, data_dir), V.KEY, min_share)


APPROX_HEAVY_VINS_SQL = """
SELECT vin, count(*) AS approx_messages FROM vehicle_messages WHERE vin IS NOT NULL
GROUP BY vin HAVING count(*) >= 0.01 * (SELECT count(*) FROM vehicle_messages WHERE vin IS NOT NULL)
"""
