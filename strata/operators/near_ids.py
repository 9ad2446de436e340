"""Finding the known id that a mistyped one must mean.

Two texts are at most one edit apart only if they agree once up to one character
is taken out of each. So every text is indexed under itself and under each text
that lacks one of its characters; texts meet in an equality join on those, and
only texts that meet are compared. No id is compared with all known ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.text import folded_id


def without_one_character(text: str) -> Column:
    """The text itself and every text that results from taking out one of its characters."""
    rest = F.transform(
        F.sequence(F.lit(1), F.char_length(text)),
        lambda i: F.concat(F.substring(F.col(text), F.lit(1), i - 1), F.substring(F.col(text), i + 1, F.char_length(text))),
    )
    return F.array_distinct(F.concat(F.array(text), F.when(F.char_length(text) > 0, rest).otherwise(F.array().cast("array<string>"))))


def nearest_known(sent: DataFrame, known: DataFrame, key: str, length: int) -> DataFrame:
    """For each id of ``sent`` the one known id that is fewest edits away, at most one: (key, known).

    An edit replaces, inserts or removes one character; spaces at the ends and ASCII
    case don't count. Known ids are those of exactly ``length`` characters. An id that
    is known itself, is null, has no known id that near or has several equally near
    is left out. Repeated rows on either side change nothing.
    """
    known = known.where(F.char_length(key) == length).select(F.col(key).alias("known")).distinct()
    others = sent.select(key).where(F.col(key).isNotNull()).distinct().join(known, F.col(key) == F.col("known"), "left_anti")
    others = others.withColumn("text", folded_id(key))
    # Ids that differ only in case and spaces share a text, so each text is looked up once.
    texts = others.where(F.char_length("text") <= length + 1).select("text").distinct()
    entries = known.groupBy(folded_id("known").alias("entry")).agg(F.min("known").alias("low"), F.max("known").alias("high"))
    met = texts.withColumn("part", F.explode(without_one_character("text"))).join(
        entries.withColumn("part", F.explode(without_one_character("entry"))), "part"
    )
    edits = F.levenshtein("text", "entry", 1)

    def only(distance: int) -> list[Column]:
        return [F.min(F.when(edits == distance, F.col("low"))).alias(f"low_{distance}"),
                F.max(F.when(edits == distance, F.col("high"))).alias(f"high_{distance}")]

    found = met.groupBy("text").agg(*only(0), *only(1))
    same = F.col("low_0").isNotNull()
    low, high = (F.when(same, F.col(f"{end}_0")).otherwise(F.col(f"{end}_1")) for end in ("low", "high"))
    return others.join(found.where(low == high).select("text", low.alias("known")), "text").select(key, "known")
