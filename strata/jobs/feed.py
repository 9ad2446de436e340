"""Jobs over the feed's HTTP responses: validation, records, schemas and landings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import vehicles as V
from strata.jobs.common import FEED, now
from strata.plans import corrections, flow, layers
from strata.sinks.parquet import write_parquet
from strata.sources import feed as S
from strata.sources.json_types import implied_schema
from strata.sources.tables import read_table
from strata.workspace import new_run_folder

DECLARED_TYPES = {f.name: f.dataType.simpleString() for f in V.MESSAGE_SCHEMA.fields}


def responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FEED)


def feed_response_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every response classified as usable or not, with the reason and record count."""
    return S.response_verdicts(responses(spark, data_dir))


FEED_RESPONSE_VALIDATION_SQL = """
SELECT response_id, status_code, verdict,
       CAST(CASE WHEN verdict = 'ok' THEN json_array_length(body) ELSE 0 END AS INTEGER) AS records
FROM (
  SELECT *, CASE WHEN status_code NOT BETWEEN 200 AND 299 THEN 'http_error'
                 WHEN body IS NULL THEN 'no_body'
                 WHEN NOT json_valid(body) THEN 'unparseable'
                 WHEN json_type(body) <> 'ARRAY' THEN 'not_array'
                 WHEN json_array_length(body) = 0 THEN 'empty'
                 ELSE 'ok' END AS verdict
  FROM feed_responses)
"""


def feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per JSON record of each usable response, staged once for the run."""
    staged = S.stage_records(
        spark, responses(spark, data_dir), f"{new_run_folder(spark, 'feed_records')}/staging"
    )
    return staged.select("response_id", "position", "record")


def json_with_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records parsed against the declared message schema; ill-typed fields are null."""
    return S.typed_messages(responses(spark, data_dir), V.MESSAGE_SCHEMA)



# The records of usable responses in DuckDB, with their position in the array.
FEED_RECORDS_CTE = """
WITH arrays AS (
  SELECT response_id, CAST(json_extract(body, '$[*]') AS JSON[]) AS arr
  FROM feed_responses
  WHERE status_code BETWEEN 200 AND 299 AND body IS NOT NULL AND json_valid(body)
    AND json_type(CAST(body AS JSON)) = 'ARRAY'
), recs AS (
  SELECT response_id, CAST(generate_subscripts(arr, 1) - 1 AS INTEGER) AS position,
         unnest(arr) AS rec
  FROM arrays
)
"""


def _typed_field_sql(name: str, kind: str) -> str:
    """One declared field in DuckDB: the value only when its JSON type fits."""
    v = f"rec->'$.\"{name}\"'"
    t = f"json_type({v})"
    if kind == "string":
        return f"CASE WHEN {t} = 'VARCHAR' THEN {v}->>'$' WHEN {t} <> 'NULL' THEN CAST({v} AS VARCHAR) END AS {name}"
    if kind in ("int", "bigint"):
        sql = "INTEGER" if kind == "int" else "BIGINT"
        return f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({v} AS {sql}) END AS {name}"
    if kind == "double":
        return f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST({v} AS DOUBLE) END AS {name}"
    return f"CASE WHEN {t} = 'BOOLEAN' THEN CAST({v} AS BOOLEAN) END AS {name}"


JSON_WITH_SCHEMA_SQL = (
    FEED_RECORDS_CTE
    + "SELECT response_id, position,\n  "
    + ",\n  ".join(_typed_field_sql(n, k) for n, k in DECLARED_TYPES.items())
    + "\nFROM recs\n"
)

def json_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """The schema the records imply, one row per top-level field with its type."""
    records = S.records(responses(spark, data_dir))
    return S.type_names(spark, implied_schema(records))


def json_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each top-level key appears in the records, is null, and if it is declared."""
    return S.field_census(S.record_values(responses(spark, data_dir)), V.MESSAGE_FIELDS)



JSON_FIELD_CENSUS_SQL = FEED_RECORDS_CTE + """, kv AS (
  SELECT unnest(map_entries(CAST(rec AS MAP(VARCHAR, JSON)))) AS e
  FROM recs WHERE json_type(rec) = 'OBJECT'
)
SELECT e.key AS field_name, count(*) AS records,
       count(*) FILTER (WHERE e.value IS NULL) AS nulls,
       e.key IN ('vin', 'manufacturer', 'year', 'model', 'latitude', 'longitude', 'timestamp',
                 'velocity', 'frontLeftDoorState', 'wipersState', 'gearPosition',
                 'driverSeatbeltState') AS declared
FROM kv GROUP BY e.key
"""

def schema_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each declared field with the type the records imply and whether it conforms."""
    inferred = json_schema_inference(spark, data_dir)
    declared = spark.createDataFrame(
        list(DECLARED_TYPES.items()), "field_name string, declared_type string"
    )
    out = declared.join(inferred, "field_name", "left")
    conforms = (F.col("inferred_type") == F.col("declared_type")) | (
        (F.col("declared_type") == "int") & (F.col("inferred_type") == "bigint")
    )
    return out.select(
        "field_name", "declared_type", "inferred_type",
        F.coalesce(conforms, F.lit(False)).alias("conforms"),
    )


def _quarantine_path(lake: str) -> str:
    return layers.layer_path(lake, "quarantine", f"{V.ENTITY}_feed_responses")


def _typed_landing(spark, data_dir, lake, rt):
    src = responses(spark, data_dir)
    write_parquet(S.quarantine(src), _quarantine_path(lake))
    typed = S.typed_messages(src, V.MESSAGE_SCHEMA, keep=())
    return layers.land_bronze(typed, lake, V.ENTITY, V.EVENT_TIME, rt)


def feed_to_bronze_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land records with the declared schema in bronze; quarantine unusable responses."""
    lake = new_run_folder(spark, "feed_to_bronze_typed")
    return _typed_landing(spark, data_dir, lake, now()).table


def feed_salvage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add to bronze the records that the landing lost in cut-off or wrapped responses; one row per record."""
    lake = new_run_folder(spark, "feed_salvage")
    _typed_landing(spark, data_dir, lake, now())
    return corrections.salvage_feed(spark, responses(spark, data_dir), lake, _quarantine_path(lake), now())


def _inferred_landing(spark, data_dir, name):
    run = new_run_folder(spark, name)
    staging = f"{run}/staging"
    S.stage_records(spark, responses(spark, data_dir), staging)
    rows = S.inferred_records(spark, staging)
    return run, rows


def feed_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land records with types inferred from the records, partitioned by event date and hour.

    Partitions come from ``event_ms``, the record's timestamp when it is a JSON
    number, so a timestamp sent as text lands in the null partition whatever
    type inference gives the column.
    """
    run, rows = _inferred_landing(spark, data_dir, "feed_to_bronze")
    rows = rows.drop("response_id", "position")
    return layers.land_bronze(rows, f"{run}/lake", V.ENTITY, "event_ms", now()).table


def full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed records through bronze, integrity, silver and both gold tables; row counts.

    Equal event times go by response and position, so reruns agree.
    """
    return flow.table_counts(spark, feed_layers(spark, data_dir))


def feed_layers(spark: SparkSession, data_dir: str) -> dict[str, layers.Stored]:
    """The tables of ``full_run``, by name."""
    run, rows = _inferred_landing(spark, data_dir, "full_run")
    return flow.run_layers(
        spark, rows, f"{run}/lake", now(), tiebreak=("response_id", "position"), time_col="event_ms"
    )


def union_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Injection findings of the landed messages and of the feed records, in one report."""
    from strata.jobs.common import messages
    from strata.operators.integrity import regex_violations, union_findings as union, with_detection_time

    rt = now()
    feed_rows = S.typed_messages(responses(spark, data_dir), V.MESSAGE_SCHEMA)
    return union(
        spark,
        {
            "messages": with_detection_time(regex_violations(messages(spark, data_dir), V.SCANNED_COLUMNS), rt),
            "feed": with_detection_time(regex_violations(feed_rows, V.SCANNED_COLUMNS), rt),
        },
    )
