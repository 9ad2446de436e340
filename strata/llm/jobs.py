"""One function per corpus job over a data folder: ``job(spark, data_dir)`` returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.embedding_dedup import link_vectors
from strata.llm.html_extract import extract_text
from strata.llm.language_id import predict_language
from strata.llm.minhash_dedup import near_copies
from strata.llm.mixing import mix_sources
from strata.llm.packing import pack_batches
from strata.llm.quality_rules import COUNTS, judge_quality
from strata.llm.source_divergence import audit_sources
from strata.llm.substring_dedup import drop_repeated_spans
from strata.llm.suffix_dedup import drop_repeated_bytes
from strata.llm.target_resampling import resample
from strata.llm.token_files import read_token_files, write_token_files
from strata.llm.url_filter import filter_urls
from strata.sources.tables import read_table
from strata.workspace import new_run_folder


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of all documents that repeat an earlier 20-word sequence: counts and a digest of the rest."""
    kept = drop_repeated_spans(read_table(spark, data_dir, "documents"), width=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of all documents that repeat 50 bytes of an earlier document: counts and a digest of the rest."""
    kept = drop_repeated_bytes(read_table(spark, data_dir, "documents"), width=50, carry=["doc_id"])
    return kept.select("row.*", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every document: base rules, then the weighed votes of quality rules."""
    judged = judge_quality(read_table(spark, data_dir, "documents"), carry=["doc_id"])
    return judged.select("row.*", *COUNTS, "base_failed", "p_clean", "kept")


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from each document."""
    mixed = mix_sources(read_table(spark, data_dir, "documents"), carry=["doc_id"])
    return mixed.select("row.*", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def length_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch and slot of every document, in buckets of like length."""
    packed = pack_batches(read_table(spark, data_dir, "documents"), carry=["doc_id"])
    return packed.select("row.*", "length", "bucket", "padded_length", "batch", "slot")


# Whole countries or sites by language: the longest rule that fits a page decides.
URL_RULES = [
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
]


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the URL of every page, by rule or by trees trained on the URLs that rules decide."""
    judged = filter_urls(read_table(spark, data_dir, "pages"), URL_RULES, carry=["page_id"])
    return judged.select("row.*", "host", "path", "rule", "verdict", "p_block")


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links of cosine 0.95 or more between all embeddings, and the groups they form."""
    return link_vectors(read_table(spark, data_dir, "embeddings"), cosine=0.95)


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose 5-word shingles agree to 85 % or more."""
    return near_copies(read_table(spark, data_dir, "documents"), percent=85, width=5)


def token_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode all documents into token files and list what the files hold of each.

    The tokenizer is ``byte_bpe_50k.json`` in ``tokenizer_dir``, by default the
    folder that the environment variable TOKENIZER_DIR names.
    """
    path = f"{new_run_folder(spark, 'token_files')}/ids"
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_files(read_table(spark, data_dir, "documents"), path, tokenizer)
    return read_token_files(spark, path).withColumnRenamed("doc", "doc_id")


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(read_table(spark, data_dir, "pages"), carry=["page_id", "url"]).select("row.*", "text", "n_chars")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of them; ``held_out`` marks the others."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    found = predict_language(docs.withColumn("held_out", held_out), ~F.col("held_out"), carry=["doc_id", "held_out"])
    return found.select("row.*", "lang_pred", "score", "sure")


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sources of each language by how much their word use differs, and the words that mark each source."""
    return audit_sources(read_table(spark, data_dir, "documents"))


def target_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarter of all documents that most resembles the benchmark texts, drawn by importance weights."""
    docs, target = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    found = resample(docs, target, percent=25, carry=["doc_id"])
    return found.select("row.*", "n_features", "weight", "score", "rank")
