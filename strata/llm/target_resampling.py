"""Draw the documents of a corpus that most resemble a target collection.

Every run of consecutive words is a feature and falls into one of a fixed number
of buckets by its checksum. A bucket that is more frequent in the target than in
the corpus speaks for a document, one that is less frequent against it. The mean
over a document's features is its importance weight; with random noise of the
right kind added, the highest scores are a sample drawn in proportion to the
weights, without replacement.

Runs are found by one regular expression that scans for overlapping matches: the
text keeps a single space around every word, each match begins at one of them and
its groups are the words of the run, so the checksums of all its beginnings follow
from each other.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.columns import carried
from strata.llm.staging import Staging

BUCKETS = 10_000
# Letters and digits, and all characters beyond ASCII, in lower case; everything else is a space.
PLAIN = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else 0x20 for b in range(256)
)


def run_pattern(longest: int) -> regex.Pattern:
    """Runs of up to ``longest`` words that begin at a space and end before one; a group for each word."""
    word, more = rb"[^ ]++", b""
    for _ in range(longest - 1):
        more = b"(?:( " + word + b")" + more + b")?+"
    return regex.compile(rb" (" + word + b")" + more + rb"(?= )")


def run_checksums(text: str, runs: regex.Pattern) -> tuple[int, array]:
    """The number of words of a text, and the checksum of every run of them."""
    spaced = b" " + b" ".join(text.encode().translate(PLAIN).split()) + b" "
    words, found = 0, array("I")
    add = found.append
    for match in runs.finditer(spaced, overlapped=True):
        words += 1
        checksum = 0
        for part in match.groups():
            if part is None:
                break
            checksum = crc32(part, checksum)
            add(checksum)
    return words, found


def word_runs(text: Column, longest: int, buckets: int) -> Column:
    """(n_words, hits) of each text: its words, and the bucket of every run as four bytes."""

    @F.arrow_udf("n_words long, hits binary")
    def scan(texts: pa.Array) -> pa.Array:
        runs, counts, hits = run_pattern(longest), [], []
        for one in texts:
            words, found = run_checksums(one.as_py() or "", runs)
            counts.append(words)
            hits.append((np.frombuffer(found, np.uint32) % np.uint32(buckets)).tobytes() if words else b"")
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(hits, pa.binary())], ["n_words", "hits"])

    return scan(text)


def bucket_counts(runs: DataFrame, buckets: int) -> list[int]:
    """How many runs fall into each bucket; the driver gets one number per bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for hits in batch.column("hits"):
                total += np.bincount(np.frombuffer(hits.as_buffer(), np.uint32), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts = [0] * buckets
    for row in runs.select("hits").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[row[0]] = row[1]
    return counts


def bucket_gains(corpus: list[int], target: list[int]) -> list[int]:
    """Thousandths of the log ratio of each bucket's share in the target to that in the corpus, every bucket counted once more."""
    n, s, t = len(corpus), sum(corpus), sum(target)
    return [math.floor(1000 * math.log((b + 1) * (s + n) / ((a + 1) * (t + n)))) for a, b in zip(corpus, target)]


def mean_gain(hits: Column, gains: list[int]) -> Column:
    """The mean gain over a text's runs, rounded down; 0 without runs."""
    table = np.array(gains, np.int64)

    @F.arrow_udf("long")
    def weigh(column: pa.Array) -> pa.Array:
        found = (table[np.frombuffer(one.as_buffer(), np.uint32)] for one in column)
        return pa.array([int(gain.sum()) // len(gain) if len(gain) else 0 for gain in found], pa.int64())

    return weigh(hits)


def noise(seed: int, key: Column) -> Column:
    """Thousandths of a Gumbel variable that depends on the seed and the key alone."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("long") + F.lit(0.5)) / F.lit(4294967296.0)
    return F.floor(-1000 * F.log(-F.log(uniform)))


def number_highest(rows: DataFrame, percent: int) -> DataFrame:
    """Adds ``rank`` to rows with ``id``, ``score`` and ``eligible``: 1, 2, 3... for the drawn share, else null.

    Scores are whole thousandths of a logarithm, so there are a bounded number of
    different ones however many rows. Counts by score tell where each begins in the
    order; only rows of one score are sorted together.
    """
    order = Window.orderBy(F.desc("score"))
    by_score = rows.where("eligible").groupBy("score").agg(F.count("*").alias("n"))
    placed = by_score.select("score", (F.sum("n").over(order) - F.col("n")).alias("before"), F.sum("n").over(Window.partitionBy()).alias("all"))
    wanted = F.floor(F.col("all") * percent / 100)
    reached = placed.where(F.col("before") < wanted).select(F.col("score").alias("level"), "before", wanted.alias("wanted"))
    least = reached.agg(F.min("level")).first()[0]
    if least is None:
        return rows.withColumn("rank", F.lit(None).cast("long"))
    near = F.col("eligible") & (F.col("score") >= least)
    place = F.row_number().over(Window.partitionBy("score").orderBy(F.col("id").asc_nulls_last())) + F.col("before")
    drawn = rows.where(near).join(reached, F.col("score") == F.col("level")).withColumn("place", place)
    drawn = drawn.select(*rows.columns, F.when(F.col("place") <= F.col("wanted"), F.col("place")).cast("long").alias("rank"))
    return drawn.unionByName(rows.where(~near).withColumn("rank", F.lit(None).cast("long")))


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 25,
    least_words: int = 20,
    longest: int = 2,
    buckets: int = BUCKETS,
    seed: int = 7,
    id_column: str = "doc_id",
    text_column: str = "text",
    target_column: str = "text",
    carry: list[str] | None = None,
) -> DataFrame:
    """Each row with n_words, n_features, weight, score and rank; the drawn documents have a rank.

    Of the documents with at least ``least_words`` words, ``percent`` % are drawn.
    All texts count whole, in the corpus and in the target. Returns the ``carry``
    columns (all by default) as struct ``row``, so other columns of any name pass
    through. Null and empty texts have no features and weight 0. Ties in the score
    go to the smaller id, null last; rows that repeat an id and text tie in any
    order. With an empty target all weights follow from the corpus alone; an empty
    corpus gives an empty result.
    """
    staging = Staging(docs.sparkSession, "target_resampling")
    row = carried(docs, docs.columns if carry is None else carry)
    found = staging.keep(docs.select(row, F.col(id_column).alias("id"), word_runs(F.col(text_column), longest, buckets).alias("runs")), "runs")
    runs = found.select("row", "id", "runs.n_words", "runs.hits")
    wanted = target.select(word_runs(F.col(target_column), longest, buckets).alias("runs")).select("runs.hits")
    gains = bucket_gains(bucket_counts(runs, buckets), bucket_counts(wanted, buckets))
    weighed = runs.select(
        "row",
        "id",
        "n_words",
        F.floor(F.octet_length("hits") / 4).alias("n_features"),
        mean_gain(F.col("hits"), gains).alias("weight"),
    )
    scored = weighed.withColumn("score", F.col("weight") + noise(seed, F.col("id")))
    scored = staging.keep(scored.withColumn("eligible", F.col("n_words") >= least_words), "scored")
    staging.drop("runs")
    return number_highest(scored, percent).select("row", "n_words", "n_features", "weight", "score", "rank")
