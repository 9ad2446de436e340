"""How far the word use of sources differs, source by source within each language.

Every source of a language, and the language as a whole, gives each frequent term
a smoothed whole-number share. Sources are compared by the sum of the differences
between their shares. The work is cut like a cube: one task owns a block of
sources, another block of sources and a block of terms, computes all partial sums
of that cell from the two slices of counts it was sent, and the partial sums are
added up along the terms. So no task holds the counts of a whole source, and a
slice travels once for each block of sources, not for each source.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.staging import Staging
from strata.llm.text import owner, slices, text_bytes, word_ranges

SCALE = 1_000_000_000  # a share of one
EXTRA = 5  # occurrences added to every term
SOURCES, TERMS = 64, 4096  # sources and terms in a block
HELD_ROWS = 1 << 20  # counts that a task adds up before it hands them on
# A-Z in lower case; everything in ASCII that is no letter is a space.
LETTERS = np.array([b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256)], np.uint8)
GROUP = ["lang", "source"]
COUNTED = "lang string, source string, term string, n long, docs long"
CELL = "lang string, a string, b string, gap long, seen long, rest long, kept long"


def count_terms(texts: pa.RecordBatch) -> pa.Table:
    """Occurrences and documents of each (lang, source, term) in a batch of texts."""
    data, offsets = text_bytes(texts["text"])
    data = LETTERS[data]
    starts, ends, first = word_ranges(data, offsets)
    letters, cuts = data[data != 0x20], np.r_[0, np.cumsum(ends - starts)]
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(cuts), pa.py_buffer(letters)]).dictionary_encode()
    lang, source = (texts[c].dictionary_encode() for c in GROUP)
    width = max(len(source.dictionary), 1)
    group = lang.indices.to_numpy().astype(np.int64) * width + source.indices.to_numpy()
    text, term, size = owner(first), words.indices.to_numpy().astype(np.int64), max(len(words.dictionary), 1)
    # One entry for each term of each text, then one for each term of each group.
    in_text, n = np.unique(text * size + term, return_counts=True)
    key = group[in_text // size] * size + in_text % size
    order = np.argsort(key, kind="stable")
    heads = np.flatnonzero(np.r_[True, np.diff(key[order]) > 0][: len(key)])
    found = key[order][heads]
    totals = np.add.reduceat(n[order], heads) if len(heads) else np.zeros(0, np.int64)
    return pa.table(
        {
            "lang": lang.dictionary.take(pa.array(found // size // width)),
            "source": source.dictionary.take(pa.array(found // size % width)),
            "term": words.dictionary.take(pa.array(found % size)).cast(pa.large_string()).cast(pa.string()),
            "n": totals,
            "docs": np.diff(np.r_[heads, len(key)]),
        }
    )


def add_up(counts: list[pa.Table]) -> pa.Table:
    """One row for each (lang, source, term) of several tables of counts."""
    total = pa.concat_tables(counts).group_by([*GROUP, "term"], use_threads=False).aggregate([("n", "sum"), ("docs", "sum")])
    return total.select([*GROUP, "term", "n_sum", "docs_sum"]).rename_columns([*GROUP, "term", "n", "docs"])


def term_counts(texts: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs) from ``lang``, ``source`` and ``text``, combined within each task only."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for batch in batches:
            for piece in slices(batch):
                held.append(count_terms(piece))
                if sum(map(len, held)) > HELD_ROWS:
                    held = [add_up(held)]
                    if len(held[0]) > HELD_ROWS / 2:
                        yield from held.pop().to_batches(max_chunksize=50_000)
        if held:
            yield from add_up(held).to_batches(max_chunksize=50_000)

    return texts.mapInArrow(count, COUNTED)


def frequent_terms(counts: DataFrame, least_docs: int) -> DataFrame:
    """(lang, source, term, n, total, head) of the terms that enough documents of their language have.

    ``total`` is the term's count in the language; ``head`` marks one row of each
    term. Counts are dealt out by term, which serves every step.
    """
    of_term = Window.partitionBy("lang", "term")
    return (
        counts.repartition("lang", "term")
        .groupBy(*GROUP, "term")
        .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
        .withColumns(
            {
                "all_docs": F.sum("docs").over(of_term),
                "total": F.sum("n").over(of_term),
                "head": F.col("source") == F.min("source").over(of_term),
            }
        )
        .where(F.col("all_docs") >= least_docs)
        .drop("docs", "all_docs")
    )


def share(n: Column, total: Column, kept: Column) -> Column:
    """The smoothed share of a term in exact whole numbers; null where no term is kept."""
    wide = "decimal(38,0)"
    parts = F.lit(SCALE).cast("decimal(10,0)") * (n + EXTRA).cast("decimal(20,0)")
    whole = F.call_function("div", parts.cast(wide), (total + EXTRA * kept).cast(wide))
    return F.when(kept > 0, whole.cast("long") + 1)


def describe_groups(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """Every (lang, source) with its word count, its language's, the number of kept terms and the blocks it takes part in."""
    languages = terms.groupBy("lang").agg(F.sum("n").alias("lang_words"), F.count_if("head").alias("kept"))
    words = terms.groupBy(*GROUP).agg(F.sum("n").alias("words"))
    occurring = texts.select(*GROUP).distinct()
    members = occurring.groupBy("lang").agg(F.ceil(F.count("*") / SOURCES).alias("blocks"))
    found = occurring.join(members, "lang").join(languages, "lang", "left").join(words, GROUP, "left")
    filled = found.fillna(0, ["lang_words", "kept", "words"])
    return filled.withColumns(
        {
            "block": F.pmod(F.xxhash64("source"), F.col("blocks")),
            "parts": F.greatest(F.ceil(F.col("kept") / TERMS), F.lit(1)),
            "rest": F.coalesce(share(F.lit(0), F.col("words"), F.col("kept")), F.lit(0)),
        }
    )


def compare_cell(cell: pa.Table) -> pa.Table:
    """Partial sums of differences between all pairs of a cell's two blocks of sources.

    Rows without a term name the sources and the share ``rest`` that each gives to
    terms it lacks. ``seen`` is the number of terms that the partial sum covers.
    """
    named = pc.is_null(cell["term"])
    groups, counted = (cell.filter(which).combine_chunks() for which in (named, pc.invert(named)))
    low, high = groups["low"][0].as_py(), groups["high"][0].as_py()
    rest, block = groups["p"].to_numpy(), groups["block"].to_numpy()
    terms = counted["term"].unique()
    shares = np.repeat(rest[:, None], len(terms), axis=1)
    row = pc.index_in(counted["source"], value_set=groups["source"]).to_numpy()
    shares[row, pc.index_in(counted["term"], value_set=terms).to_numpy()] = counted["p"].to_numpy()
    second, pairs = np.flatnonzero(block == high), [np.zeros((3, 0), np.int64)]
    for a in np.flatnonzero(block == low):
        others = second[second > a] if low == high else second
        pairs.append(np.stack([np.full(len(others), a), others, np.abs(shares[others] - shares[a]).sum(axis=1)]))
    a, b, gap = np.concatenate(pairs, axis=1)
    return pa.table(
        {
            "lang": groups["lang"].take(pa.array(a)),
            "a": groups["source"].take(pa.array(a)),
            "b": groups["source"].take(pa.array(b)),
            "gap": gap,
            "seen": np.full(len(a), len(terms)),
            "rest": np.abs(rest[a] - rest[b]),
            "kept": groups["kept"].take(pa.array(a)),
        }
    )


def pair_divergence(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value) for each two sources of a language, both ways round."""
    shape = ["block", "blocks", "kept"]
    counted = terms.select(*GROUP, "term", "p", *shape, F.pmod(F.xxhash64("term"), F.col("parts")).alias("part"))
    named = groups.select(
        *GROUP, F.lit(None).cast("string").alias("term"), F.col("rest").alias("p"), *shape, F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    )
    slices = counted.unionByName(named).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cells = slices.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("other", "blocks")
    partial = cells.groupBy("lang", "low", "high", "part").applyInArrow(compare_cell, CELL)
    # Terms that neither of the two has were in no slice; all of them differ by the same.
    unseen = (F.max("kept") - F.sum("seen")) * F.max("rest")
    sums = partial.groupBy("lang", "a", "b").agg((F.sum("gap") + unseen).alias("value"))
    ways = F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")), F.struct(F.col("b").alias("source"), F.col("a").alias("item")))
    return sums.select("lang", F.explode(ways).alias("way"), "value").select("lang", "way.source", "way.item", "value")


def audit_sources(
    docs: DataFrame,
    least_docs: int = 30,
    top_terms: int = 50,
    text_column: str = "text",
    lang_column: str = "lang",
    source_column: str = "source",
) -> DataFrame:
    """(lang, source, part, item, value, rank): what sets each source of a language apart.

    Part ``pair`` ranks the language's other sources by how much they differ; part
    ``term`` the terms that the source uses more than its language does, the first
    ``top_terms`` of them. A term is a run of letters and characters beyond ASCII,
    A-Z in lower case, and counts if at least ``least_docs`` documents of the
    language have it. Null text, language and source are empty ones. Sources
    without terms are compared too. Ties go to the smaller item. Repeated rows
    count each time; an empty table gives an empty result.
    """
    staging = Staging(docs.sparkSession, "source_divergence")
    names = {"lang": lang_column, "source": source_column, "text": text_column}
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for name, c in names.items()])
    terms = staging.keep(frequent_terms(term_counts(texts), least_docs), "terms")
    groups = staging.keep(describe_groups(texts, terms), "groups")
    known = terms.join(groups, GROUP).withColumns(
        {"p": share(F.col("n"), F.col("words"), F.col("kept")), "q": share(F.col("total"), F.col("lang_words"), F.col("kept"))}
    )
    own = known.where("p > q").select(*GROUP, F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"))
    pairs = pair_divergence(known, groups).select(*GROUP, F.lit("pair").alias("part"), "item", "value")
    rank = F.row_number().over(Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).unionByName(own.withColumn("rank", rank).where(F.col("rank") <= top_terms))
