"""Write the token ids of a corpus in id order as compressed segments, and read them back."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.id_coder import BLOCK, LANES, read_segment, write_segment
from strata.llm.places import LAST_ID, named
from strata.llm.staging import shuffle_partitions
from strata.llm.text import slices
from strata.llm.word_encoder import word_encoder

ENCODED_BYTES = 32 << 20  # of text, encoded at a time
SEGMENT_IDS = BLOCK * LANES  # about as many ids in a segment
SEGMENTS = "shard int, segment int, n_ids long, docs binary, data binary"
DOCUMENTS = "shard int, segment int, doc long, before long, n_tokens long, ids_crc32 long"


def write_token_files(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 2, id_column: str = "doc_id", text_column: str = "text"
) -> None:
    """Encode every whole text, add ``end_id``, and store the ids at ``path`` in ascending id order.

    Shards and their segments follow the order of the documents; null ids come
    last. A null text has the end id only. ``data`` of a segment is in the format
    of ``id_coder``; ``docs`` holds the document ids as 64-bit numbers.
    ``tokenizer_file`` must be readable on every executor.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, segment = word_encoder(tokenizer_file), 0
        for batch in batches:
            for part in slices(batch, most=ENCODED_BYTES):
                ids, lengths = encoder.encode(part.column("text"))
                ends = np.cumsum(lengths)
                ids, lengths = np.insert(ids, ends, end_id), lengths + 1
                # Segments of whole documents, each as long as its documents' ids allow.
                group = (np.cumsum(lengths) - 1) // SEGMENT_IDS
                cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(group)]
                first = np.r_[0, np.cumsum(lengths)]
                docs = part.column("doc").to_numpy().astype("<i8")
                for a, b in zip(cuts[:-1], cuts[1:]):
                    data = write_segment(ids[first[a] : first[b]], lengths[a:b])
                    columns = [[segment], [int(first[b] - first[a])], [docs[a:b].tobytes()], [data]]
                    types = [pa.int32(), pa.int64(), pa.binary(), pa.binary()]
                    yield pa.RecordBatch.from_arrays(
                        [part.column("shard")[:1], *map(pa.array, columns, types)],
                        ["shard", "segment", "n_ids", "docs", "data"],
                    )
                    segment += 1

    texts = named(docs, id_column, text_column)
    ordered = texts.repartitionByRange(shuffle_partitions(docs.sparkSession), "doc", "tag").sortWithinPartitions("doc", "tag")
    ordered.withColumn("shard", F.spark_partition_id()).mapInArrow(encode, SEGMENTS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Of each document in the files: doc, start (ids before it), n_tokens and the CRC-32 of its ids."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, lengths = read_segment(row["data"])
                ends, raw = np.cumsum(lengths), ids.astype("<u4")
                checks = [zlib.crc32(raw[b - n : b].tobytes()) for b, n in zip(ends.tolist(), lengths.tolist())]
                doc = np.frombuffer(row["docs"], "<i8")
                same = [np.full(len(doc), row[c], np.int32) for c in ("shard", "segment")]
                yield pa.RecordBatch.from_arrays(
                    [*map(pa.array, (*same, doc, ends - lengths, lengths)), pa.array(checks, pa.int64())],
                    ["shard", "segment", "doc", "before", "n_tokens", "ids_crc32"],
                )

    files = spark.read.schema(SEGMENTS).parquet(path)
    earlier = Window.orderBy("shard", "segment").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("shard", "segment", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("offset"))
    return (
        files.select("shard", "segment", "docs", "data")
        .mapInArrow(decode, DOCUMENTS)
        .join(offsets, ["shard", "segment"])
        .select(
            F.when(F.col("doc") != F.lit(LAST_ID), F.col("doc")).alias("doc"),
            (F.col("before") + F.col("offset")).alias("start"),
            "n_tokens",
            "ids_crc32",
        )
    )
