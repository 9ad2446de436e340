"""The corpus pipeline on documents with nulls and repeated rows."""

from __future__ import annotations

import corpus_pipeline
from pyspark.sql import functions as F


def test_pipeline_keeps_text_and_columns(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    packed = corpus_pipeline.run(spark, odd_dir)
    assert packed.columns == [*docs.columns, "length", "bucket", "padded_length", "batch", "slot"]
    rows = packed.collect()
    assert rows and len({(r.batch, r.slot) for r in rows}) == len(rows)
    assert all(r.n_chars == len(r.text) and r.length <= r.padded_length for r in rows)
    left = packed.select("doc_id", "text").distinct()
    # Removal only shortens a text, and a document taken several times has one text.
    longer = left.join(docs.select("doc_id", F.col("text").alias("whole")), "doc_id").where(F.length("text") > F.length("whole"))
    assert longer.isEmpty() and left.count() == left.select("doc_id").distinct().count() > 100
