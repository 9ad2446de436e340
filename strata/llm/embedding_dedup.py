"""Links between vectors of high cosine, with one-bit codes deciding what to recompute.

Vectors are turned by a random rotation. Of each, one bit per dimension is kept
with a correction factor (how much of the vector the bits capture), which gives
an unbiased estimate of any inner product and a bound on its error. Only pairs
whose bound reaches the threshold are recomputed from the vectors. Pairs are
looked for inside buckets of vectors that agree on some bits of further
rotations, in as many independent tables as the wanted recall needs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.components import connected_components, spanning_forest
from strata.llm.groups import pair_blocks, sorted_groups
from strata.llm.staging import Staging, shuffle_partitions

ROTATIONS = 4  # those after the first give the bucket bits
CONFIDENCE = 6.0  # standard errors by which an estimate may miss the threshold
BLOCK = 1024  # vectors of a bucket that one step compares with as many others
CODED = "id long, n long, vector binary, code binary, factor double, buckets array<long>"
LINKED = "a long, b long, n long"


@lru_cache(maxsize=4)
def rotations(size: int) -> list[np.ndarray]:
    """Random rotations of ``size`` dimensions, the same in every task."""
    random = np.random.default_rng(size)
    return [np.linalg.qr(random.standard_normal((size, size)))[0] for _ in range(ROTATIONS)]


def table_plan(rows: int, cosine: float, recall: float) -> tuple[int, int]:
    """Bits per table so that buckets of unrelated vectors stay small, and tables for the recall."""
    bits = max(6, min(40, round(math.log2(max(2, rows))) - 6))
    agree = (1 - math.acos(cosine) / math.pi) ** bits
    return bits, math.ceil(math.log(1 - recall) / math.log(1 - agree))


def encode(vectors: np.ndarray, bits: int, tables: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes, correction factors and bucket numbers of unit vectors."""
    size = vectors.shape[1]
    first, *others = rotations(size)
    turned = vectors @ first
    factor = np.abs(turned).sum(axis=1) / math.sqrt(size)
    signs = np.concatenate([vectors @ r > 0 for r in others], axis=1)
    pick = np.random.default_rng(bits)
    weights = np.int64(1) << np.arange(bits, dtype=np.int64)
    columns = [pick.choice(signs.shape[1], bits, replace=signs.shape[1] < bits) for _ in range(tables)]
    buckets = np.stack([signs[:, c] @ weights for c in columns], axis=1)
    return np.packbits(turned > 0, axis=1), factor, buckets


def similar_pairs(a: dict, b: dict, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of two blocks with at least the cosine, exact in double precision."""
    size = a["vector"].shape[1]
    signs = (np.unpackbits(a["code"], axis=1, count=size) * 2.0 - 1) / math.sqrt(size)
    estimate = (signs @ (b["vector"] @ rotations(size)[0]).T) / a["factor"][:, None]
    error = CONFIDENCE * np.sqrt(np.maximum(0, 1 - a["factor"] ** 2) / max(1, size - 1)) / a["factor"]
    i, j = np.nonzero(estimate >= cosine - 1e-9 - error[:, None])
    exact = np.einsum("ij,ij->i", a["vector"][i], b["vector"][j]) >= cosine
    return i[exact], j[exact]


def link_vectors(
    vectors: DataFrame,
    cosine: float = 0.95,
    recall: float = 0.9999,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Each row's id, n_links, component_id (smallest id reachable) and kept (whether it is that one).

    No pair below ``cosine`` counts. ``recall`` sets the number of tables as if their
    bits were independent; as tables share bits, fewer pairs are found. Measured on
    20,000 pairs at cosine 0.95, buckets sized for 50,000 and for 100 million rows hold
    99.9 % and 99.3 % of them at 64 dimensions, 98.8 % and 86.9 % at 16; closer pairs
    are found more often. Equal vectors are compared once. A vector that is null, zero or holds a null or non-finite
    number links with nothing, nor do vectors of different lengths. Rows with a
    null id count as links of others but have no component of their own name;
    rows that repeat an id with another vector share their links. Other columns are ignored.
    """
    spark = vectors.sparkSession
    staging, parts = Staging(spark, "embedding_dedup"), shuffle_partitions(spark)
    raw = F.col(vector_column).cast("array<double>")
    sound = (F.size(raw) > 0) & F.forall(raw, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(raw, lambda x: x != 0)
    rows = vectors.select(
        F.coalesce(F.col(id_column).cast("long"), F.lit(2**63 - 1)).alias("id"), F.when(sound, raw).alias("vector")
    )
    classes = rows.where("vector is not null").groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("n"))
    classes = staging.keep(classes, "classes")
    bits, tables = table_plan(classes.count(), cosine, recall)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("vector")
            sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
            for size in np.unique(sizes):
                chosen = batch.filter(pa.array(sizes == size))
                matrix = chosen.column("vector").flatten().to_numpy().reshape(-1, size)
                matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)  # no square overflows
                matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
                codes, factor, buckets = encode(matrix, bits, tables)
                # The size tells buckets of different lengths apart.
                buckets = (buckets << 20) | size
                yield pa.RecordBatch.from_arrays(
                    [
                        chosen.column("id"), chosen.column("n"), pa.array([v.tobytes() for v in matrix], pa.binary()),
                        pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(factor), pa.array(list(buckets)),
                    ],
                    ["id", "n", "vector", "code", "factor", "buckets"],
                )

    coded = staging.keep(classes.mapInArrow(code, CODED), "coded")
    spread = coded.select("*", F.posexplode("buckets").alias("table", "bucket"))
    full = spread.groupBy("table", "bucket").agg(F.count("*").alias("size")).where("size > 1")
    full = staging.keep(full.withColumn("blocks", F.ceil(F.col("size") / BLOCK)), "buckets")
    placed = pair_blocks(
        spread.join(full.select("table", "bucket", "blocks"), ["table", "bucket"]), ["table", "bucket"], "id"
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, "group"):
            out = _compare(group, cosine)
            if out.num_rows:
                yield out

    linked = placed.repartition(parts, "group").sortWithinPartitions("group").mapInArrow(compare, LINKED)
    linked = staging.keep(linked, "linked")
    counts = linked.where("n is not null").groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("others"))
    components = connected_components(linked.where("n is null").select("a", "b"), staging)
    named = (
        classes.join(counts, "id", "left")
        .join(components, "id", "left")
        .select("vector", (F.col("n") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("first"))
    )
    known = F.col("id") != F.lit(2**63 - 1)
    return (
        rows.join(staging.keep(named, "named"), "vector", "left")
        .withColumn("component_id", F.coalesce("first", "id"))
        .select(
            F.when(known, F.col("id")).alias(id_column),
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            F.when(F.col("component_id") != F.lit(2**63 - 1), F.col("component_id")).alias("component_id"),
            (F.col("id") == F.col("component_id")).alias("kept"),
        )
    )


def _compare(group: pa.Table, cosine: float) -> pa.RecordBatch:
    """Links between the two blocks of a group (or inside its one block).

    Rows with n add to a's number of links; rows without are links that keep the
    group connected. A pair counts in the first table in which both share a bucket.
    """
    table, low, high = (group[c][0].as_py() for c in ("table", "low", "high"))
    ids, n, block = (group[c].to_numpy() for c in ("id", "n", "block"))
    size = group["buckets"][0].as_py()[0] & 0xFFFFF
    every = {
        "vector": np.frombuffer(b"".join(group["vector"].to_pylist()), np.float64).reshape(-1, size),
        "code": np.frombuffer(b"".join(group["code"].to_pylist()), np.uint8).reshape(len(ids), -1),
        "factor": group["factor"].to_numpy(),
    }
    left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
    i, j = similar_pairs({k: v[left] for k, v in every.items()}, {k: v[right] for k, v in every.items()}, cosine)
    i, j = left[i], right[j]
    once = i < j if low == high else np.ones(len(i), bool)
    i, j = i[once], j[once]
    if len(i):
        buckets = group["buckets"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        first = np.concatenate([
            (buckets[i[k : k + 65536]] == buckets[j[k : k + 65536]]).argmax(axis=1) for k in range(0, len(i), 65536)
        ]) == table
        i, j = i[first], j[first]
    partners = np.bincount(i, n[j], len(ids)) + np.bincount(j, n[i], len(ids))
    counted = np.flatnonzero(partners)
    joined = spanning_forest(len(ids), i, j, np.arange(len(i)))
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.r_[ids[counted], ids[i[joined]]]),
            pa.array(np.r_[ids[counted], ids[j[joined]]]),
            pa.array(np.r_[partners[counted].astype(np.int64), np.zeros(len(joined), np.int64)], mask=np.arange(len(counted) + len(joined)) >= len(counted)),
        ],
        ["a", "b", "n"],
    )
