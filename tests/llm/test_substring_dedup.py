"""Repeated word sequences against a direct search over all windows."""

from __future__ import annotations

import pytest

from strata.llm.substring_dedup import drop_repeated_spans
from tests.llm.corpus import SCHEMA, WORD, documents


def brute(rows, width):
    seen, out = {}, {}
    split = {r[0]: WORD.findall(r[1] or "") for r in rows}
    for doc in sorted(split):
        for i in range(len(split[doc]) - width + 1):
            seen.setdefault(tuple(split[doc][i : i + width]), (doc, i))
    for doc, found in split.items():
        gone = set()
        for i in range(len(found) - width + 1):
            if seen[tuple(found[i : i + width])] != (doc, i):
                gone.update(range(i, i + width))
        out[doc] = (len(found), len(gone), " ".join(w for k, w in enumerate(found) if k not in gone))
    return out


@pytest.mark.parametrize(("width", "seed"), [(20, 1), (5, 2)])
def test_matches_direct_search(spark, width, seed):
    rows = documents(seed)
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in drop_repeated_spans(df, width).collect()}
    assert got == brute(rows, width)
    assert any(v[1] for v in got.values())


def test_odd_rows_and_columns(spark):
    """Repeated rows are one document; null ids come last; other columns play no part."""
    text = " ".join(f"t{i}" for i in range(30))
    rows = [(5, text, 1), (5, text, 2), (None, text, 3), (7, None, 4), (7, "other words", 5)]
    df = spark.createDataFrame(rows, "doc_id long, text string, at int")
    got = sorted((r.doc_id or -1, r.n_words, r.n_removed) for r in drop_repeated_spans(df).collect())
    assert got == [(-1, 30, 30), (5, 30, 0), (5, 30, 0), (7, 0, 0), (7, 2, 0)]
    assert drop_repeated_spans(df.limit(0)).count() == 0
