"""Incremental bronze and silver maintenance: appends, partition rewrites, compaction."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime, timedelta, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.time import instant_date
from strata.plans import layers
from strata.plans.layers import Stored
from strata.plans.partitions import rows_in_partitions
from strata.sinks.parquet import write_parquet

TARGET_FILE_BYTES = 128 * 1024 * 1024
DAYS = "day date, finished boolean"


def append_by_arrival_day(
    spark: SparkSession,
    df: DataFrame,
    lake_root: str,
    entity: str,
    arrival_col: str,
    time_col: str,
    progress_path: str,
    clock: Callable[[], datetime] = lambda: datetime.now(timezone.utc),
) -> Stored:
    """Land ``df`` one arrival day at a time, appending, each day exactly once.

    Days run in date order; each run appends only its own rows with its own
    ingestion time and never touches files of earlier runs. ``progress_path``
    records a day before its append and again after it. Running the job again
    skips finished days; of a day cut short it appends only the rows that the
    table lacks, so a stop at any point neither loses nor doubles a row.
    """
    day = instant_date(arrival_col)
    days = sorted(r[0] for r in df.select(day.alias("d")).distinct().collect())
    progress = {d: finished for d, finished in _recorded_days(spark, progress_path)}
    path = layers.layer_path(lake_root, "bronze", f"{entity}_bronze")
    rows = 0
    for d in days:
        if progress.get(d):
            continue
        part = df.where(_day_range(arrival_col, d))
        if d in progress:
            part = _not_stored(part, path, _day_range(arrival_col, d))
        else:
            _record_day(spark, progress_path, d, finished=False)
        written = layers.land_bronze(
            part, lake_root, entity, time_col, clock(), mode="append", read_back=False
        )
        rows += written.rows or 0
        _record_day(spark, progress_path, d, finished=True)
    return Stored(path, rows, spark.read.parquet(path))


def _day_range(arrival_col: str, d: date):
    """Rows that arrived on UTC day ``d``, as a range Parquet statistics can skip on."""
    start = datetime(d.year, d.month, d.day, tzinfo=timezone.utc)
    end = start + timedelta(days=1)
    c = F.col(arrival_col)
    return (c >= F.lit(start)) & (c < F.lit(end))


def _not_stored(part: DataFrame, path: str, day: Column) -> DataFrame:
    """Rows of ``part``, each as often as the table at ``path`` lacks it."""
    try:
        stored = part.sparkSession.read.schema(part.schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return part
        raise
    # Frozen first, as the rows are appended to the table that they are compared with.
    return part.exceptAll(stored.where(day).select(part.columns)).checkpoint()


def _record_day(spark: SparkSession, progress_path: str, day: date, finished: bool) -> None:
    spark.createDataFrame([(day, finished)], DAYS).coalesce(1).write.mode("append").parquet(progress_path)


def _recorded_days(spark: SparkSession, progress_path: str) -> list[tuple[date, bool]]:
    """Every day that was begun, and whether it was finished."""
    try:
        days = spark.read.schema(DAYS).parquet(progress_path)
        return [tuple(r) for r in days.groupBy("day").agg(F.max("finished")).collect()]
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return []
        raise


def overwrite_touched_partitions(
    spark: SparkSession,
    source: DataFrame,
    changed: DataFrame,
    lake_root: str,
    entity: str,
    time_col: str,
    run_time: datetime,
) -> Stored:
    """Re-land in bronze every partition that ``changed`` rows fall into.

    Each touched partition is rebuilt in full from all ``source`` rows that fall
    into it and replaces the stored partition (dynamic overwrite); partitions
    not touched keep their files and ingestion times.
    """
    stamped = layers.stamp_bronze(source, time_col, run_time)
    touched = layers.stamp_bronze(changed, time_col, run_time)
    rows = rows_in_partitions(stamped, touched)
    path = layers.layer_path(lake_root, "bronze", f"{entity}_bronze")
    return layers.write_partitioned(rows, path, mode="overwrite", dynamic=True)


def refresh_silver_partitions(
    spark: SparkSession,
    lake_root: str,
    entity: str,
    new_rows: DataFrame,
    time_col: str,
    run_time: datetime,
    transform: Callable[[DataFrame], DataFrame],
) -> Stored:
    """Recompute only the silver partitions that ``new_rows`` touch, from stored bronze.

    The touched partitions become a partition filter on the bronze scan, so only
    their directories are read; the result replaces just those silver partitions.
    """
    bronze = spark.read.parquet(layers.layer_path(lake_root, "bronze", f"{entity}_bronze"))
    touched = new_rows.select(
        F.col("date").alias("date"), F.col("hour").alias("hour")
    ) if "date" in new_rows.columns else layers.stamp_bronze(new_rows, time_col, run_time)
    bronze_part = rows_in_partitions(bronze, touched)
    silver = layers.refine_to_silver(bronze_part, time_col, run_time, transform)
    path = layers.layer_path(lake_root, "silver", f"{entity}_silver")
    # Event-time partitions carry over from bronze's layout: a map-only write.
    return layers.write_partitioned(
        silver, path, mode="overwrite", dynamic=True, rebalance=time_col is None
    )


def compact_partitions(
    spark: SparkSession,
    path: str,
    partition_cols=("date", "hour"),
    target_bytes: int = TARGET_FILE_BYTES,
) -> Stored:
    """Rewrite each partition of a table into ceil(size / target) files, rows unchanged.

    The number of files per partition comes from the sizes of its current files,
    taken from a listing of the files rather than from the rows.
    Rows are spread over that many file slots per partition and written with a
    dynamic overwrite, which stages the new files and swaps each partition
    directory as a whole. The input is checkpointed to the shared checkpoint
    directory first, so the table can be rewritten in place.
    """
    table = spark.read.parquet(path)
    schema = table.schema
    keys = [f"_p{i}" for i in range(len(partition_cols))]
    # Sizes come from a distributed file listing (one row per file, contents
    # not read), with partition values discovered from the paths as for the table.
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(path)
        .select(*[F.col(c).alias(k) for c, k in zip(partition_cols, keys)], F.col("length"))
    )
    sizes = (
        files.groupBy(*keys)
        .agg(F.sum("length").alias("bytes"))
        .select(*keys,
                F.greatest(F.lit(1), F.ceil(F.col("bytes") / F.lit(target_bytes))).cast("int").alias("_files"))
    )
    cond = None
    for c, k in zip(partition_cols, keys):
        t = F.col(c).eqNullSafe(F.col(k))
        cond = t if cond is None else cond & t
    slotted = table.join(sizes, cond, "inner").select(
        *[F.col(c) for c in table.columns],
        F.pmod(F.xxhash64(*[F.col(c) for c in table.columns]), F.col("_files")).alias("_slot"),
    )
    frozen = slotted.checkpoint()
    out = frozen.repartition(*partition_cols, "_slot").drop("_slot")
    out = layers.with_hive_hour(out) if "hour" in partition_cols else out
    rows = write_parquet(out, path, list(partition_cols), mode="overwrite", dynamic=True, rebalance=False)
    return Stored(path, rows, spark.read.schema(schema).parquet(path))
