"""Judge texts by rules that vote or abstain, weighed by how far they can be trusted.

Rules that all must pass reject a text for its weakest signal. Here each rule
votes clean or junk where it is sure and abstains elsewhere. Expectation
maximisation over how often each pattern of votes occurs estimates the rules'
accuracies and the share of clean texts, without labels; a text is kept if its
posterior probability of being clean is high enough. Junk comes in kinds that
other rules don't see, so each rule has a kind of its own, which it reliably
calls junk. Everything per row is a
column expression.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.columns import carried, word_list
from strata.llm.staging import Staging

SYMBOLS = r"[#*$%&|<>]"
# Letters and digits, with the marks that prose puts around them.
PLAIN = r"""^["'“‘(]?[\p{L}\p{M}\p{N}'’-]+[)"'”’]?[.,;:?!…]?[)"'”’]?$"""
WINDOW = 8
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _repeated_words(words: Column, hashes: Column) -> Column:
    """Words inside windows whose content occurs twice or more in the text."""
    placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    # Sorted by content, a repeated window has an equal neighbour.
    again = F.filter(
        F.transform(
            placed,
            lambda x, k: F.when(
                (x.h == F.get(F.col("placed"), k - 1).h) | (x.h == F.get(F.col("placed"), k + 1).h), x.i
            ),
        ),
        lambda i: i.isNotNull(),
    )
    return placed, again


def text_signals(rows: DataFrame) -> DataFrame:
    """Adds the counts of ``COUNTS``, n_lines, n_plain, n_lower and n_ended to rows with ``row`` and ``text``."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    placed, again = _repeated_words(F.col("words"), F.col("hashes"))
    starts = F.sort_array("again")
    return (
        rows.select(
            "row",
            word_list(F.col("text")).alias("words"),
            (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            (F.length(text) - F.length(F.regexp_replace(text, r"\p{Ll}+", ""))).cast("long").alias("n_lower"),
            lines.alias("lines"),
        )
        .select(
            "row",
            "n_symbols",
            F.size("words").cast("long").alias("n_words"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            F.size("lines").cast("long").alias("n_lines"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            F.size(F.filter("words", lambda w: w.rlike(PLAIN))).cast("long").alias("n_plain"),
            "n_lower",
            F.size(F.filter("words", lambda w: w.endswith("."))).cast("long").alias("n_ended"),
            F.when(
                F.size("words") >= WINDOW,
                F.transform(
                    F.sequence(F.lit(1), F.size("words") - (WINDOW - 1)),
                    lambda i: F.xxhash64(F.slice("words", i, WINDOW)),
                ),
            ).alias("hashes"),
        )
        # Most texts repeat no window; only the others need sorting.
        .withColumn("placed", F.when(F.size(F.array_distinct("hashes")) < F.size("hashes"), placed))
        .withColumn("again", again)
        .withColumn("starts", starts)
        .withColumn(
            "n_repeat_words",
            F.coalesce(
                F.aggregate(
                    F.transform(
                        "starts",
                        lambda s, k: F.least(F.lit(WINDOW), F.coalesce(F.get(F.col("starts"), k + 1) - s, F.lit(WINDOW))),
                    ),
                    F.lit(0),
                    lambda a, b: a + b,
                ),
                F.lit(0),
            ).cast("long"),
        )
        .drop("hashes", "placed", "again", "starts")
    )


def votes() -> dict[str, Column]:
    """Each rule's vote: 1 clean, 0 junk, -1 abstains."""

    def rule(junk: Column, clean: Column) -> Column:
        return F.when(junk, 0).when(clean, 1).otherwise(-1)

    n, chars = F.col("n_words"), F.col("word_chars")
    return {
        "symbols": rule(F.col("n_symbols") * 20 > chars, F.col("n_symbols") * 100 <= chars),
        "plain_words": rule(F.col("n_plain") * 10 < n * 7, F.col("n_plain") * 20 >= n * 17),
        "lower_case": rule(F.col("n_lower") * 10 < chars * 3, F.col("n_lower") * 10 >= chars * 5),
        "sentences": rule((n >= 40) & (F.col("n_ended") * 100 < n), F.col("n_ended").between(n / 50, n / 3)),
        "repeats": rule(F.col("n_repeat_words") * 10 > n * 3, F.col("n_repeat_words") * 8 <= n),
        "lines": rule(F.col("n_dup_lines") * 2 > F.col("n_lines"), F.lit(False)),
        "word_length": rule((chars > 15 * n) | (chars < 2 * n), chars.between(3 * n, 12 * n)),
    }


def estimate(
    patterns: list[tuple[tuple[int, ...], int]], width: int, rounds: int = 50
) -> tuple[list[float], list[list[list[float]]]]:
    """Share of each class, and the chance of each vote by class and rule.

    Class 0 is clean, class r + 1 the junk that rule r knows. ``patterns`` holds
    each pattern of votes with its count, at most 3 to the power of ``width``, the number of rules.
    Votes count as independent given the class. Chances are listed for votes
    0, 1 and -1.
    """
    share = [0.8] + [0.2 / width] * width
    prior = [[[0.05, 0.6, 0.35]] * width] + [
        [[0.98, 0.01, 0.01] if rule == known else [0.3, 0.4, 0.3] for rule in range(width)] for known in range(width)
    ]
    chance = prior
    for _ in range(rounds if patterns else 0):
        seen = [[list(votes) for votes in rules] for rules in prior]
        mass = [1.0] * len(share)
        for pattern, count in patterns:
            for k, p in enumerate(posterior(pattern, share, chance)):
                mass[k] += p * count
                for rule, vote in enumerate(pattern):
                    seen[k][rule][vote] += p * count
        share = [m / sum(mass) for m in mass]
        chance = [
            [prior[k][rule] if rule == k - 1 else [v / sum(votes) for v in votes] for rule, votes in enumerate(rules)]
            for k, rules in enumerate(seen)
        ]
    return share, chance


def posterior(pattern: tuple[int, ...], share: list[float], chance: list[list[list[float]]]) -> list[float]:
    """Probability of each class given one pattern of votes."""
    like = [s * math.prod(rules[r][vote] for r, vote in enumerate(pattern)) for s, rules in zip(share, chance)]
    return [x / sum(like) for x in like]


def judge_quality(
    docs: DataFrame, text_column: str = "text", carry: list[str] | None = None, least: float = 0.5
) -> DataFrame:
    """Each row with its counts, base_failed, the posterior ``p_clean`` and ``kept``.

    Returns the ``carry`` columns (all by default) as struct ``row``, so other
    columns of any name pass through. A text fails the base rules with fewer
    than 20 words, or with over 30 % of its words in repeated 8-word windows;
    then it isn't kept whatever its posterior. Null is an empty text. Each row
    is judged by itself; repeated rows get the same verdict.
    """
    staging = Staging(docs.sparkSession, "quality_rules")
    rows = docs.select(carried(docs, docs.columns if carry is None else carry), F.col(text_column).alias("text"))
    signals = staging.keep(text_signals(rows), "signals")
    rules = votes()
    voted = signals.select("*", *[v.alias(f"vote_{k}") for k, v in rules.items()])
    names = [f"vote_{k}" for k in rules]
    patterns = [(tuple(r[:-1]), r[-1]) for r in voted.groupBy(*names).count().collect()]
    share, chance = estimate(patterns, len(names))
    like = [F.lit(s) for s in share]
    for r, name in enumerate(names):
        for k, rules in enumerate(chance):
            junk, clean, abstains = rules[r]
            like[k] = like[k] * F.when(F.col(name) == 0, junk).when(F.col(name) == 1, clean).otherwise(abstains)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (
        voted.withColumn("base_failed", failed)
        .withColumn("p_clean", like[0] / sum(like[1:], like[0]))
        .withColumn("kept", ~F.col("base_failed") & (F.col("p_clean") >= least))
        .select("row", *COUNTS, "base_failed", "p_clean", "kept")
    )
