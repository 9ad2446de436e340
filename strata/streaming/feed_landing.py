"""Following the feed page by page into bronze.

Fetched pages are first stored by a sink that commits each micro-batch as a
whole. Bronze and the quarantine are streams over what is stored, so no page is
fetched for them again, and a stop at any point neither loses nor doubles one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import vehicles as V
from strata.plans import layers
from strata.sources.feed import typed_records
from strata.sources.feed_pages import PAGE_SCHEMA, USABLE, FeedPages
from strata.streaming.runner import run_available
from strata.streaming.streams import bronze_stream, file_sink


def fetched_pages(lake: str) -> str:
    return f"{lake}/landing/{V.ENTITY}_feed_pages"


def page_quarantine(lake: str) -> str:
    return f"{lake}/quarantine/{V.ENTITY}_feed_pages"


def page_messages(pages: DataFrame) -> DataFrame:
    """The records of fetched pages with the declared message schema."""
    records = pages.select(F.explode("records").alias("record"))
    return typed_records(records.withColumn("value", F.try_parse_json("record")), V.MESSAGE_SCHEMA, keep=())


def follow_feed(spark: SparkSession, lake: str, source: type[FeedPages] = FeedPages, **options: str) -> None:
    """Fetch the pages that the feed has listed since the last call and append their records to bronze.

    Pages without a usable response go to the quarantine with the last response and
    its verdict. Progress lies in the lake's ``progress`` folder.
    """
    spark.dataSource.register(source)
    progress, stored = f"{lake}/progress/follow_feed", fetched_pages(lake)
    new = spark.readStream.format(source.name()).options(**options).load()
    run_available(file_sink(new, stored, f"{progress}/fetch").start)
    pages = spark.readStream.schema(PAGE_SCHEMA).parquet(stored)
    bronze = layers.layer_path(lake, "bronze", f"{V.ENTITY}_bronze")
    run_available(file_sink(bronze_stream(page_messages(pages)), bronze, f"{progress}/bronze", layers.PARTITIONS).start)
    unusable = pages.where(~F.col("verdict").isin(*USABLE)).drop("records")
    run_available(file_sink(unusable, page_quarantine(lake), f"{progress}/quarantine").start)


def page_report(spark: SparkSession, lake: str) -> DataFrame:
    """One row per fetched page: its usable response, null if none, the responses received and the rows landed."""
    return spark.read.schema(PAGE_SCHEMA).parquet(fetched_pages(lake)).select(
        "endpoint",
        "cursor",
        F.when(F.col("verdict").isin(*USABLE), F.col("response_id")).alias("response_id"),
        "tries",
        F.size("records").alias("records"),
    )
