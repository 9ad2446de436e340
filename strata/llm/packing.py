"""Batches of documents of like length, with the least padding.

Documents are padded to the upper length of their bucket. Dynamic programming
over the histogram of all lengths finds the bucket limits that pad least in
total; inside a bucket, batches fill a budget of tokens.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.columns import carried, word_count
from strata.llm.staging import Staging, shuffle_partitions


def bucket_limits(lengths: list[int], counts: list[int], buckets: int) -> list[int]:
    """Upper lengths of at most ``buckets`` buckets that minimise padding, for ascending lengths.

    A bucket over lengths i..j pads to length j. For a fixed number of buckets,
    the best start for each end is the minimum of lines in the end's length, so
    one sweep per bucket over their lower envelope finds all of them.
    """
    n = len(lengths)
    rows = [0, *np.cumsum(counts).tolist()]
    cost = [0] + [lengths[j] * rows[j + 1] for j in range(n)]  # padded tokens of one bucket
    starts = [[0] * (n + 1)]
    for _ in range(min(buckets, n) - 1):
        best, start, hull, at = [0] * (n + 1), [0] * (n + 1), [], 0
        for j in range(1, n + 1):
            i = j - 1  # a bucket may begin after i lengths: value cost[i] + length * (rows[j] - rows[i])
            while len(hull) > 1 and _useless(hull[-2], hull[-1], i, rows, cost):
                hull.pop()
            hull.append(i)
            at, length = min(at, len(hull) - 1), lengths[j - 1]
            while at + 1 < len(hull) and cost[hull[at + 1]] - length * rows[hull[at + 1]] <= cost[hull[at]] - length * rows[hull[at]]:
                at += 1
            start[j] = hull[at]
            best[j] = cost[hull[at]] + length * (rows[j] - rows[hull[at]])
        cost = best
        starts.append(start)
    limits, end = [], n
    for start in reversed(starts):
        if end:
            limits.append(lengths[end - 1])
            end = start[end]
    return limits[::-1]


def _useless(a: int, b: int, c: int, rows: list[int], cost: list[int]) -> bool:
    """Whether line b lies nowhere below both a and c (slopes fall from a to c)."""
    return (cost[c] - cost[a]) * (rows[b] - rows[a]) <= (cost[b] - cost[a]) * (rows[c] - rows[a])


def pack_batches(
    docs: DataFrame,
    length: Column | None = None,
    text_column: str = "text",
    id_column: str = "doc_id",
    buckets: int = 32,
    budget: int = 65_536,
    carry: list[str] | None = None,
) -> DataFrame:
    """Every row with its length, bucket, the length it is padded to, batch and slot.

    ``length`` defaults to the words of the text and one end mark, so a null or
    empty text has length 1. A batch holds as many rows of one bucket as fit
    ``budget`` padded tokens; a longer document is a batch of its own. Batches
    are numbered through all buckets; which rows share one is random but fixed.
    Repeated rows get slots of their own. Returns the ``carry`` columns (all by
    default) as struct ``row``. An empty table gives an empty result.

    The histogram that comes to the driver has one row per distinct length.
    """
    spark = docs.sparkSession
    staging = Staging(spark, "packing")
    text = F.col(text_column)
    length = length if length is not None else word_count(text) + 1
    rows = staging.keep(
        docs.select(
            carried(docs, docs.columns if carry is None else carry),
            length.cast("long").alias("length"),
            F.xxhash64(F.col(id_column), text).alias("draw"),
        ),
        "rows",
    )
    histogram = sorted((r.length, r["count"]) for r in rows.groupBy("length").count().collect())
    limits = bucket_limits([k for k, _ in histogram], [c for _, c in histogram], buckets) or [1]
    filled = np.bincount(
        np.searchsorted(limits, [k for k, _ in histogram]), weights=[c for _, c in histogram], minlength=len(limits)
    )
    room = [max(1, budget // max(1, k)) for k in limits]
    first = [0, *np.cumsum([-(-int(c) // r) for c, r in zip(filled, room)]).tolist()]

    def by_bucket(values: list[int]) -> Column:
        return F.element_at(F.array(*[F.lit(int(v)).cast("long") for v in values]), F.col("bucket") + 1)

    # Rows of a bucket are numbered shard by shard, so a large bucket spreads over many tasks.
    shards = 4 * shuffle_partitions(spark)
    bucket = F.size(F.filter(F.array(*[F.lit(k) for k in limits]), lambda k: k < F.col("length")))
    dealt = rows.withColumn("bucket", bucket).withColumn("shard", F.pmod("draw", F.lit(shards)))
    counts = dealt.groupBy("bucket", "shard").count()
    shard_order = Window.partitionBy("bucket").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = staging.keep(
        counts.select("bucket", "shard", F.coalesce(F.sum("count").over(shard_order), F.lit(0)).alias("offset")), "offsets"
    )
    number = F.row_number().over(Window.partitionBy("bucket", "shard").orderBy("draw")) - 1
    return (
        dealt.withColumn("number", number)
        .join(offsets, ["bucket", "shard"])
        .withColumn("number", F.col("number") + F.col("offset"))
        .select(
            "row",
            "length",
            "bucket",
            by_bucket(limits).alias("padded_length"),
            (by_bucket(first[:-1]) + F.floor(F.col("number") / by_bucket(room))).alias("batch"),
            (F.col("number") % by_bucket(room)).alias("slot"),
        )
    )
