"""Jobs over CSV drop files delivered as lines: scans, quarantine and landings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata import vehicles as V
from strata.jobs.common import CSV_LINES, now
from strata.plans import flow, layers
from strata.sinks import folders
from strata.sinks.parquet import write_parquet
from strata.sources import csv_lines as C
from strata.sources.tables import read_table
from strata.workspace import new_run_folder

CSV_COLUMNS = ["entity", "file_name", "line_no", *V.MESSAGE_FIELDS]
TABLE = "bronze_table"


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CSV_LINES)


def csv_entity_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each drop file with its bronze entity name and record count."""
    return C.entity_names(lines(spark, data_dir))


CSV_ENTITY_NAMES_SQL = """
SELECT file_name, split_part(file_name, '.', 1) AS entity_name,
       count(*) FILTER (WHERE line_no > 1 AND line <> '') AS records
FROM csv_drop_lines GROUP BY file_name
"""


def csv_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data lines whose field count differs from their file's header."""
    return C.malformed(lines(spark, data_dir))



# Field counts in DuckDB: each line gets a leading comma, so every field is one
# non-empty match of a comma followed by a quoted or an unquoted field.
CSV_MALFORMED_LINES_SQL = r"""
WITH split AS (
  SELECT file_name, line_no,
         len(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)) AS n
  FROM csv_drop_lines
  WHERE line_no = 1 OR line <> ''
)
SELECT d.file_name, CAST(d.line_no AS INTEGER) AS line_no, CAST(d.n AS INTEGER) AS fields,
       CAST(h.n AS INTEGER) AS expected
FROM split d JOIN split h ON h.file_name = d.file_name AND h.line_no = 1
WHERE d.line_no > 1 AND d.n <> h.n
"""

def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """One inferred type per header name over all files' values."""
    return C.inferred_types(lines(spark, data_dir))



# Type inference in DuckDB: fields split as for the malformed lines, unquoted,
# paired with their file's header by position, then flagged per header name.
CSV_SCAN_SQL = r"""
WITH split AS (
  SELECT file_name, line_no,
         list_transform(
           regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
           lambda x: CASE WHEN regexp_full_match(x, '"(?s:.)*"') THEN replace(x[2:-2], '""', '"') ELSE x END
         ) AS f
  FROM csv_drop_lines
  WHERE line_no = 1 OR line <> ''
), hdr AS (
  SELECT file_name, f AS header FROM split WHERE line_no = 1
), pairs AS (
  SELECT h.header[i] AS column_name, nullif(d.f[i], '') AS v
  FROM split d JOIN hdr h USING (file_name),
       LATERAL (SELECT unnest(range(1, len(h.header) + 1)) AS i)
  WHERE d.line_no > 1
), flags AS (
  SELECT column_name,
    bool_and(regexp_full_match(v, '-?[0-9]+') AND TRY_CAST(v AS INTEGER) IS NOT NULL) AS is_int,
    bool_and(regexp_full_match(v, '-?[0-9]+') AND TRY_CAST(v AS BIGINT) IS NOT NULL) AS is_long,
    bool_and(regexp_full_match(v, '-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][-+]?[0-9]+)?')) AS is_double,
    bool_and(regexp_full_match(v, '(?i)true|false')) AS is_bool
  FROM pairs WHERE v IS NOT NULL GROUP BY column_name
)
SELECT n.column_name,
       CASE WHEN is_int THEN 'int' WHEN is_long THEN 'bigint' WHEN is_double THEN 'double'
            WHEN is_bool THEN 'boolean' ELSE 'string' END AS inferred_type
FROM (SELECT DISTINCT unnest(header) AS column_name FROM hdr) n
LEFT JOIN flags USING (column_name)
"""

def csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of every file typed by the declared message schema.

    The lines are dealt out first: splitting them takes far longer than reading them,
    and a table of short lines has few scan tasks.
    """
    return C.typed_rows(lines(spark, data_dir).repartition("file_name", "line_no"), V.MESSAGE_SCHEMA)


def land_entities(
    spark: SparkSession,
    records: DataFrame,
    run: str,
    run_time,
    lake: str | None = None,
    mode: str = "overwrite",
    replayed: bool = False,
) -> DataFrame:
    """Land each entity's records in its own ``<entity>_bronze`` table; the rows of these tables."""
    return entity_tables(spark, store_entities(spark, records, run, run_time, lake, mode, replayed), records, run_time)


def store_entities(
    spark: SparkSession,
    records: DataFrame,
    run: str,
    run_time,
    lake: str | None = None,
    mode: str = "overwrite",
    replayed: bool = False,
) -> list[str]:
    """Land each entity's records in its own ``<entity>_bronze`` table; the tables' paths.

    However many entities there are, one write stages all their tables under ``run``,
    each partitioned by date and hour, and whole folders then move into the lake.
    ``replayed`` marks an append that an earlier, unrecorded attempt may have
    partly done; see :func:`not_landed`.
    """
    bronze = layers.layer_path(lake or f"{run}/lake", "bronze", "").rstrip("/")
    if replayed and mode == "append":
        records = not_landed(spark, records, bronze, run_time)
    rows = layers.stamp_bronze(records.select(*CSV_COLUMNS), V.EVENT_TIME, run_time)
    staging = f"{run}/staging/csv_tables"
    tables = layers.with_hive_hour(rows).withColumn(TABLE, _table_of(F.col("entity")))
    write_parquet(tables, staging, [TABLE, *layers.PARTITIONS])
    if mode == "overwrite":
        for name in folders.staged_tables(spark, staging, TABLE):
            if folders.exists(spark, f"{bronze}/{name}"):
                rows.drop(*layers.PARTITIONS).limit(0).write.mode("overwrite").parquet(f"{bronze}/{name}")
    return [f"{bronze}/{name}" for name in folders.publish_tables(spark, staging, TABLE, bronze)]


def _table_of(entity: Column) -> Column:
    return F.concat(entity, F.lit("_bronze"))


def not_landed(spark: SparkSession, records: DataFrame, bronze: str, run_time) -> DataFrame:
    """Records of a delivery that their entities' tables lack.

    An attempt that was cut short may have stored any part of a delivery. Its files
    belong to no other delivery, so file name and line number tell which records are
    stored. This costs a scan of the entities' tables and runs only after such an attempt.
    """
    names = [r[0] for r in records.select(_table_of(F.col("entity"))).distinct().collect()]
    paths = [p for p in (f"{bronze}/{n}" for n in names) if folders.exists(spark, p)]
    return records.join(entity_tables(spark, paths, records, run_time), ["file_name", "line_no"], "left_anti")


def entity_tables(spark: SparkSession, paths, records: DataFrame, run_time) -> DataFrame:
    """The stored entity tables read back as one DataFrame.

    One scan reads all of them. Spark finds partition columns for one table at a time
    only, so date and hour come from the path of each row's file.
    """
    schema = layers.stored_schema(
        layers.stamp_bronze(records.select(*CSV_COLUMNS), V.EVENT_TIME, run_time)
    )
    if not paths:
        return spark.createDataFrame([], schema)
    stored = StructType([f for f in schema if f.name not in layers.PARTITIONS])
    rows = spark.read.schema(stored).option("recursiveFileLookup", True).parquet(*paths)

    def partition(name: str) -> Column:
        text = F.regexp_extract(F.col("_metadata.file_path"), f"/{name}=([^/]*)/(?:hour=[^/]*/)?[^/]*$", 1)
        return text.try_cast(schema[name].dataType).alias(name)

    return rows.select(*stored.names, *map(partition, layers.PARTITIONS))


def csv_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every drop file in bronze, one entity per file-name prefix, by its own header."""
    run = new_run_folder(spark, "csv_to_bronze")
    return land_entities(spark, csv_records(spark, data_dir), run, now())


def csv_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All drop files as entity car through every layer; each table's row count.

    Ties between messages of equal event time go to the later file, then the
    later line.
    """
    run = new_run_folder(spark, "csv_full_run")
    recs = csv_records(spark, data_dir).drop("entity")
    stored = flow.run_layers(spark, recs, f"{run}/lake", now(), tiebreak=("file_name", "line_no"))
    return flow.table_counts(spark, stored)
