"""Mix sources to target shares by Pareto order sampling.

Each source's target sets how often its documents are wanted on average: whole
copies go to all of them, and the remaining fraction is an inclusion probability
p. Documents are ranked by random odds u/(1-u) over inclusion odds p/(1-p) and
taken in that order until the target is filled, which gives a sample of fixed
size with unequal probabilities.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.columns import carried, word_count
from strata.llm.staging import Staging

WEIGHTS = (5, 2, 1)
DIGIT = 4096  # intervals that one pass over the ranks tells apart


def source_targets(sizes: DataFrame, weights: tuple[int, ...], most: float) -> DataFrame:
    """Target of each source from (source, source_size): the total size shared by weight.

    Weights repeat over the sources in code point order, null last. No target
    exceeds ``most`` times the source's size; the excess goes to the others by
    weight. That is one level per unit of weight, found where the sources, in
    the order in which they reach their limits, can take the rest.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    limited = sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * F.lit(float(most)))
    full = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = full.rowsBetween(Window.unboundedPreceding, -1)
    whole = full.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (
        F.sum("source_size").over(whole) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    ) / (F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
    fits = F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))
    return (
        limited.withColumn("level", level)
        .withColumn("level", F.first(fits, ignorenulls=True).over(whole))
        .select("source", "source_size", F.least("limit", F.coalesce(F.col("level") * F.col("weight"), "limit")).alias("target"))
    )


def mix_sources(
    docs: DataFrame,
    source_column: str = "source",
    text_column: str = "text",
    id_column: str = "doc_id",
    preference: Column | None = None,
    weights: tuple[int, ...] = WEIGHTS,
    most: float = 3.0,
    carry: list[str] | None = None,
    seed: int = 7,
) -> DataFrame:
    """How many copies of each row the mix takes, with size, source_size and target.

    A row's size is its number of words (null: none). ``preference`` multiplies a
    document's inclusion odds; by default it is the square root of the size, so of
    a source that is taken in part, longer documents are likelier to be in the mix. The random number of a row comes
    from its id and text, so reruns agree; the last document is taken if that
    brings the source nearer its target. Null sources are one source. Repeated
    rows tie and are told apart in any order. Returns the ``carry`` columns
    (all by default) as struct ``row``. An empty table gives an empty result.
    """
    staging = Staging(docs.sparkSession, "mixing")
    text = F.col(text_column)
    # 48 random bits, so that u is never 0 or 1.
    draw = F.xxhash64(F.lit(seed), F.col(id_column), text).bitwiseAND(F.lit((1 << 48) - 1))
    rows = staging.keep(
        docs.select(
            carried(docs, docs.columns if carry is None else carry),
            F.col(source_column).alias("source"),
            word_count(text).alias("size"),
            ((draw + 0.5) / F.lit(float(1 << 48))).alias("u"),
            (preference if preference is not None else F.lit(None)).cast("double").alias("preference"),
        ),
        "rows",
    )
    if preference is None:
        rows = rows.withColumn("preference", F.sqrt("size"))
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = staging.keep(source_targets(sizes, weights, most), "targets")
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    share = F.greatest(F.col("p"), F.lit(1e-12))
    odds = share / (1 - share) * F.greatest(F.col("preference"), F.lit(1e-12))
    rank = F.col("u") / (1 - F.col("u")) / odds
    ranked = (
        rows.join(targets, rows.source.eqNullSafe(targets.source))
        .drop(targets.source)
        .withColumn("copies", F.floor(ratio + 1e-9))
        .withColumn("p", F.greatest(ratio - F.col("copies"), F.lit(0.0)))
        .withColumn("wanted", F.greatest(F.col("target") - F.col("copies") * F.col("source_size"), F.lit(0.0)))
        # Between 0 and 1, in the order of the ranks.
        .withColumn("rank", rank / (1 + rank))
        .withColumn("digit1", F.floor(F.col("rank") * DIGIT))
        .withColumn("digit2", F.floor((F.col("rank") * DIGIT - F.col("digit1")) * DIGIT))
    )
    # The rank at which a source is full lies in one interval; only there the next digit matters.
    first = _filled(ranked, ["source"], "digit1", "edge1", "before1", F.col("wanted"))
    first = staging.keep(first, "first_digit")
    near = ranked.join(first, ranked.source.eqNullSafe(first.source)).drop(first.source)
    second = _filled(near.where("digit1 = edge1"), ["source"], "digit2", "edge2", "before2", F.col("wanted") - F.col("before1"))
    second = staging.keep(second, "second_digit")
    placed = near.join(second, near.source.eqNullSafe(second.source), "left").drop(second.source)
    edge = (F.col("digit1") == F.col("edge1")) & (F.col("digit2") == F.col("edge2"))
    placed = placed.withColumn("edge", F.coalesce(edge, F.lit(False)))
    # The few rows of the last interval are taken one by one; all others are decided.
    order = Window.partitionBy("source").orderBy("rank", "size")
    last = placed.where("edge").withColumn("filled", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    left = F.col("wanted") - F.col("before1") - F.col("before2")
    last = last.withColumn("more", F.col("filled") - F.col("size") / 2.0 <= left).drop("filled")
    sure = (F.col("digit1") < F.col("edge1")) | ((F.col("digit1") == F.col("edge1")) & (F.col("digit2") < F.col("edge2")))
    rest = placed.where(~F.col("edge")).withColumn("more", F.coalesce(sure, F.lit(False)))
    return rest.unionByName(last).select(
        "row", "size", "source_size", "target", (F.col("copies") + ((F.col("more")) & (F.col("wanted") > 0)).cast("long")).alias("copies")
    )


def _filled(rows: DataFrame, keys: list[str], digit: str, edge: str, before: str, wanted: Column) -> DataFrame:
    """For each source, the interval in which its running size passes what is wanted, and the size before it."""
    sums = rows.groupBy(*keys, digit).agg(F.sum("size").alias("size"), F.max(wanted).alias("goal"))
    running = F.sum("size").over(Window.partitionBy(*keys).orderBy(digit))
    passing = sums.withColumn("running", running).where(F.col("running") >= F.col("goal"))
    return passing.groupBy(*keys).agg(
        F.min(digit).alias(edge), F.min_by(F.col("running") - F.col("size"), digit).alias(before)
    )
