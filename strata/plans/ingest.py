"""Landing sources in bronze: CSV files and the live feed."""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from strata.plans import layers
from strata.plans.layers import Stored
from strata.sources import feed
from strata.sources.csv_files import entity_from_path, read_csv
from strata.sources.http import FeedSource, page_id


def csv_file_to_bronze(
    spark: SparkSession,
    path: str,
    lake_root: str,
    entity: str | None = None,
    time_col: str | None = None,
    run_time: datetime | None = None,
    mode: str = "overwrite",
) -> Stored:
    """Land a CSV file (header, inferred types) as ``<entity>_bronze``.

    The entity defaults to the file's name up to its first dot.
    """
    df = read_csv(spark, path)
    return layers.land_bronze(df, lake_root, entity or entity_from_path(path), time_col, run_time, mode)


def fetch_feed(
    spark: SparkSession, requests: list[dict], source: type = FeedSource, **options: str
) -> DataFrame:
    """Fetch feed pages over HTTP on the executors, one request per partition."""
    spark.dataSource.register(source)
    reader = spark.read.format(source.name()).option("requests", json.dumps(requests))
    for k, v in options.items():
        reader = reader.option(k, str(v))
    return reader.load()


def fetched_page_report(
    spark: SparkSession,
    requests: list[dict],
    staging: str,
    source: type = FeedSource,
    **options: str,
) -> DataFrame:
    """Fetch every request once and classify each page it returned.

    Pages are fetched on the executors (one request per partition, with
    timeouts, retries and cursor paging) and written to ``staging`` before they
    are parsed, so the report and any later landing read the same pages. One
    row per page: request, page number, URL, HTTP status (null when no response
    came back), attempts, the parse verdict and the number of records.
    """
    fetched = fetch_feed(spark, requests, source, **options)
    fetched.write.mode("overwrite").parquet(f"{staging}/pages")
    pages = spark.read.parquet(f"{staging}/pages")
    verdicts = feed.response_verdicts(feed.responses_of_pages(pages))
    return (
        pages.withColumn("response_id", page_id())
        .join(verdicts.select("response_id", "verdict", "records"), "response_id")
        .select("request_id", "page", "url", pages["status_code"], "attempts", "error",
                "verdict", "records")
    )


def api_to_bronze(
    spark: SparkSession,
    requests: list[dict],
    lake_root: str,
    entity: str,
    staging: str,
    time_col: str | None = None,
    run_time: datetime | None = None,
    mode: str = "overwrite",
    source: type = FeedSource,
    **options: str,
) -> Stored:
    """Fetch the feed once, stage its records, and land them with inferred types.

    Pages are fetched by the executors and written to ``staging`` before
    anything else reads them, so later steps see the same records and no page
    is fetched twice by a second action.
    """
    fetched = fetch_feed(spark, requests, source, **options)
    fetched.write.mode("overwrite").parquet(f"{staging}/pages")
    pages = feed.responses_of_pages(spark.read.parquet(f"{staging}/pages"))
    feed.stage_records(spark, pages, staging)
    rows = feed.inferred_records(spark, staging)
    return layers.land_bronze(rows.drop("response_id", "position", "event_ms"), lake_root, entity, time_col, run_time, mode)
