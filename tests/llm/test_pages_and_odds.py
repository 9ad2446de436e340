"""Pages without a marked article, and inclusion odds within a source, on rows made up for the tests."""

from __future__ import annotations

import random

from strata.llm.html_extract import extract_text
from strata.llm.mixing import mix_sources

PROSE = "The river rose by two metres overnight, and the bridge was closed to all traffic."
MORE = "Engineers expect it to open again once the water has fallen below the second mark."
PAGES = {
    f"<body><form action='/page'><p>{PROSE}</p><p>{MORE}</p><input name=q></form></body>": f"{PROSE}\n{MORE}",
    f"<body><div class='post with-sidebar'><p>{PROSE}</p><p>{MORE}</p></div></body>": f"{PROSE}\n{MORE}",
    f"<body><p>{PROSE} <picture><source srcset=a><img src=b></picture> {MORE}</p></body>": f"{PROSE} {MORE}",
    f"<body><ul><li><a href=/>Home page</a></li><li><a href=/n>All the news of today</a></li></ul><p>{PROSE}</p><p>{MORE}</p></body>": f"{PROSE}\n{MORE}",
    f"<body><p>{PROSE}</p><p>{MORE}</p><form class=search><label>Search the whole site.</label></form></body>": f"{PROSE}\n{MORE}",
}


def test_pages_without_a_marked_article(spark):
    df = spark.createDataFrame([(k, page) for k, page in enumerate(PAGES)], "page_id long, html string")
    got = {r.row.page_id: r.text for r in extract_text(df).collect()}
    assert got == dict(enumerate(PAGES.values()))
    assert extract_text(df.limit(0)).count() == 0


def test_longer_documents_are_taken_more_often(spark):
    """One source is taken in part; its documents have odds of their own."""
    rng = random.Random(14)
    rows = [(i, " ".join([f"w{i}"] * (400 if i % 2 else 25)), "big") for i in range(600)]
    rows += [(1000 + i, "w " * rng.randrange(100, 300), "small") for i in range(300)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = {0: 0, 1: 0}
    for seed in range(3):
        got = mix_sources(df, weights=(1, 2), seed=seed).where("row.source = 'big'").select("row.doc_id", "copies").collect()
        assert {r.copies for r in got} == {0, 1}
        for r in got:
            taken[r.doc_id % 2] += r.copies
    assert taken[1] > 1.15 * taken[0] > 0
