"""From raw documents to padded training batches, in five stages.

``run(spark, data_dir)`` applies them to the ``documents`` table. Each stage's
result is written as Parquet and read back as the next one's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.minhash_dedup import drop_near_copies
from strata.llm.mixing import mix_sources
from strata.llm.packing import pack_batches
from strata.llm.quality_rules import judge_quality
from strata.llm.staging import Staging
from strata.llm.suffix_dedup import drop_repeated_bytes
from strata.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return judge_quality(docs).where("kept").select("row.*")


def near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose 5-word shingles agree to 80 % or more."""
    return drop_near_copies(docs, percent=80, width=5)


def repeated_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the text that an earlier one has; what is left of a text stays valid UTF-8."""
    kept = drop_repeated_bytes(docs, characters=True)
    text = F.col("kept").cast("string")
    columns = {c: F.col(f"row.`{c}`") for c in docs.columns if c != "text"} | {"text": text, "n_chars": F.length(text).cast("long")}
    return kept.select(*[columns[c].alias(c) for c in docs.columns])


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    mixed = mix_sources(docs).where("copies > 0")
    return mixed.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document, text and all, with its batch and slot in padded training batches."""
    return pack_batches(docs).select("row.*", "length", "bucket", "padded_length", "batch", "slot")


STAGES = [
    ("quality rules", quality),
    ("near copies", near_copies),
    ("repeated text", repeated_text),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs, staging = read_table(spark, data_dir, "documents"), Staging(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        docs = staging.keep(stage(spark, docs, data_dir), f"stage_{number}")
        staging.drop(f"stage_{number - 1}")
    return docs
