"""Allow or block URLs by host and path rules, and by boosted trees where no rule fits.

The URLs that a rule decides are the labelled ones: gradient-boosted trees learn
from their lexical features and judge all others.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.columns import carried
from strata.llm.staging import Staging

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
FEATURES = [
    "length", "host_length", "depth", "labels", "digits", "hyphens", "entropy", "parameters", "fragment", "suffix_share", "suffix_blocked",
]


def host_of(url: Column) -> Column:
    """From after the first :// up to / ? # or the end, A-Z in lower case; empty without ://."""
    return F.translate(F.coalesce(F.regexp_extract(url, PARTS, 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """From after the host up to ? # or the end; empty without ://."""
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest (rule, verdict) for a host and path; rules of one length go in code point order."""
    rule = verdict = F.lit(None).cast("string")
    for text, decision in sorted(rules, key=lambda r: (len(r[0]), [-ord(c) for c in r[0]])):
        name, _, rest = text.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{rest}")
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    return rule, verdict


def lexical_features(rows: DataFrame) -> DataFrame:
    """Adds all features but the suffix statistics to rows with url, host and path."""
    url = F.coalesce(F.col("url"), F.lit(""))
    size = F.greatest(F.length(url), F.lit(1))

    def count(pattern: str) -> Column:
        return F.regexp_count(url, F.lit(pattern))

    kinds = F.array_distinct("characters")
    share = F.transform(kinds, lambda c: F.size(F.filter("characters", lambda x: x == c)) / F.size("characters"))
    return (
        rows.withColumn("characters", F.split(url, ""))
        .withColumn("shares", share)
        .withColumns(
            {
                "length": F.length(url).cast("double"),
                "host_length": F.length("host").cast("double"),
                "depth": F.regexp_count("path", F.lit("/[^/]+")).cast("double"),
                "labels": F.regexp_count("host", F.lit(r"[^.]+")).cast("double"),
                "digits": count("[0-9]") / size,
                "hyphens": count("[-_]").cast("double"),
                "entropy": -F.aggregate("shares", F.lit(0.0), lambda a, p: a + p * F.log2(p)),
                "parameters": count("[?&][^=&#]+=").cast("double"),
                "fragment": count("#").cast("double"),
                "suffix": F.regexp_extract("host", r"([^.]*)$", 1),
            }
        )
        .drop("characters", "shares")
    )


def filter_urls(
    pages: DataFrame,
    rules: list[tuple[str, str]],
    url_column: str = "url",
    carry: list[str] | None = None,
    sample: int = 20_000,
    trees: int = 10,
) -> DataFrame:
    """Host, path, fitting rule and verdict (allow or block) of every row, with ``p_block`` from the trees.

    ``rules`` are (``host/path``, verdict) pairs; a rule fits its host and all
    subdomains if the path starts with the rule's, and the longest wins. The
    trees are fitted on about ``sample`` rows that a rule decides, picked by a
    hash of the URL; suffix statistics cover all rows. Null URLs and those
    without :// have an empty host and path, which no rule fits. Without rows of both
    verdicts to learn from, the rest gets the only verdict there is, or allow.
    Returns the ``carry`` columns (all by default) as struct ``row``.
    """
    staging = Staging(pages.sparkSession, "url_filter")
    rows = pages.select(carried(pages, pages.columns if carry is None else carry), F.col(url_column).alias("url"))
    rows = rows.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    rule, decided = fitting_rule(F.col("host"), F.col("path"), rules)
    rows = staging.keep(lexical_features(rows.withColumns({"rule": rule, "decided": decided})), "urls")
    block = (F.col("decided") == "block").cast("double")
    by_suffix = rows.groupBy("suffix").agg(F.count("*").alias("n"), F.count(block).alias("known"), F.sum(block).alias("blocked"))
    by_suffix = staging.keep(by_suffix, "suffixes")
    total, known, blocked = by_suffix.agg(F.sum("n"), F.sum("known"), F.coalesce(F.sum("blocked"), F.lit(0.0))).first()
    output = ["row", "host", "path", "rule"]
    if not known or blocked in (0, known):
        only = "block" if known and blocked else "allow"
        return rows.select(*output, F.coalesce("decided", F.lit(only)).alias("verdict"), F.lit(None).cast("double").alias("p_block"))
    # Ten rows at the overall rate steady the rate of a rare suffix.
    by_suffix = by_suffix.select(
        "suffix",
        (F.col("n") / total).alias("suffix_share"),
        ((F.coalesce("blocked", F.lit(0.0)) + 10 * blocked / known) / (F.col("known") + 10)).alias("suffix_blocked"),
    )
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows.join(by_suffix, "suffix"))
    picked = F.pmod(F.xxhash64("url"), F.lit(1 << 30)) < int((1 << 30) * min(1.0, sample / known))
    labelled = vectors.where(F.col("decided").isNotNull() & picked).select("features", block.alias("label"))
    training = staging.keep(labelled.repartition(4), "training")
    if training.agg(F.count_distinct("label")).first()[0] < 2:  # by chance, among very few rows
        training = vectors.where(F.col("decided").isNotNull()).select("features", block.alias("label"))
    model = GBTClassifier(maxIter=trees, maxDepth=4, maxBins=32, seed=11).fit(training)
    judged = model.transform(vectors).withColumn("p_block", vector_to_array("probability")[1])
    by_trees = F.when(F.col("p_block") > 0.5, "block").otherwise("allow")
    return judged.select(*output, F.coalesce("decided", by_trees).alias("verdict"), "p_block")
