"""Groups of near copies against all pairs of full sets."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm.minhash_dedup import deal_blocks, near_copies
from strata.llm.staging import Staging
from tests.llm.corpus import SCHEMA, WORD, documents


def brute(rows, percent):
    sets = {}
    for r in rows:
        w = [x.translate({c: c + 32 for c in range(65, 91)}) for x in WORD.findall(r[1] or "")]
        sets[r[0]] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    linked = [
        (a, b)
        for a, b in itertools.combinations(sorted(d for d in sets if sets[d]), 2)
        if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    name, changed = {d: d for d in sets}, True
    while changed:
        changed = False
        for a, b in linked:
            if name[a] != name[b]:
                name[a] = name[b] = min(name[a], name[b])
                changed = True
    return {d: (len(sets[d]), name[d], name[d] == d) for d in sets}


@pytest.mark.parametrize("seed", [5, 6])
def test_matches_all_pairs(spark, seed):
    rows = documents(seed, 90)
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_copies(df).collect()}
    assert got == brute(rows, 85)
    assert sum(not v[2] for v in got.values()) > 5


def test_odd_rows(spark):
    text = " ".join(f"t{i}" for i in range(30))
    rows = [(5, text), (5, text), (None, text.upper()), (7, None), (8, "ab"), (9, "AB"), (None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r.doc_id or -1, r.n_shingles, r.component_id, r.kept) for r in near_copies(df).collect()), key=str)
    assert got == sorted(
        [(5, 26, 5, True), (5, 26, 5, True), (-1, 26, 5, False), (7, 0, 7, True), (8, 1, 8, True), (9, 1, 8, False), (-1, 0, None, True)],
        key=str,
    )
    assert near_copies(df.limit(0)).count() == 0


def test_keeps_only_its_result_stored(spark, monkeypatch):
    """Tables of the steps in between are gone once the links are known."""
    runs, start = [], Staging.__init__

    def noted(self, *args):
        start(self, *args)
        runs.append(self)

    monkeypatch.setattr(Staging, "__init__", noted)
    found = near_copies(spark.createDataFrame(documents(7, 60), SCHEMA))
    assert [[path.rsplit("/", 1)[1] for path in run.written] for run in runs] == [["linked"]]
    assert found.count() > 0


def test_pairs_in_a_family_with_one_template(spark):
    """Texts that share most words, in pairs that are just similar enough."""
    percent, template, shared = 80, 510, 24
    form, rows = [f"form{i}" for i in range(template)], []
    for pair in range(300):
        both = [f"pair{pair}_{i}" for i in range(shared)]
        rows += [(2 * pair + k, " ".join(form + both + [f"own{pair}_{k}_{i}" for i in range(600 - template - shared)])) for k in (0, 1)]
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in (text.split() for _, text in rows)]
    number = {s: i for i, s in enumerate(sorted(set().union(*sets)))}
    has = np.zeros((len(rows), len(number)), np.float32)
    for i, s in enumerate(sets):
        has[i, [number[x] for x in s]] = 1
    common, size = has @ has.T, has.sum(axis=1)
    alike = 100 * common >= percent * (size[:, None] + size - common)
    assert (alike.sum(axis=1) == 2).all()
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = {r.doc_id: r.component_id for r in near_copies(df, percent).collect()}
    assert got == {i: int(alike[i].argmax()) for i in range(len(rows))}


def test_one_large_family_of_near_copies(spark):
    """Copies of one text with a few words changed, some so much that only few others are near enough."""
    rng = random.Random(12)
    base = [f"w{i}" for i in range(120)]
    rows = []
    for i in range(700):
        text = base[:]
        for _ in range(rng.choice([0, 1, 1, 2, 3])):
            text[rng.randrange(len(text))] = f"own{rng.randrange(40)}"
        rows.append((i, " ".join(text), "en", "s", None))
    rows += documents(13, 60)[7:]
    rows = [(k, *r[1:]) for k, r in enumerate(rows)]
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_copies(spark.createDataFrame(rows, SCHEMA).repartition(4), 90).collect()}
    assert got == brute(rows, 90)
    assert len({v[1] for v in got.values()}) > 60


def node(spark, size, apart, longest=100):
    """One node whose first ``apart`` members lie apart from its core."""
    key, number = F.col("id").alias("key"), F.lit(1).cast("long").alias("node")
    shape = [F.lit(n).cast("long").alias(name) for name, n in [("size", size), ("apart", apart), ("longest", longest)]]
    return spark.range(size).select(key, number, (F.col("id") >= apart).alias("core"), *shape)


def test_rows_dealt_grow_with_a_node_and_not_with_its_square(spark):
    for size, apart in [(1000, 300), (2000, 600), (4000, 900), (20000, 200), (150, 110)]:
        assert deal_blocks(node(spark, size, apart)).count() <= 2.5 * size


@pytest.mark.parametrize("size, apart, longest", [(90, 40, 100), (700, 250, 100), (900, 400, 20000)])
def test_members_apart_meet_every_other_one(spark, size, apart, longest):
    met, groups = set(), {}
    for r in deal_blocks(node(spark, size, apart, longest)).collect():
        groups.setdefault((r.group, r.low, r.high), []).append((r.block, r.key))
    for (_, low, high), members in groups.items():
        left, right = ([k for block, k in members if block == b] for b in (low, high))
        met |= {(min(a, b), max(a, b)) for a in left for b in right if a != b}
    assert met >= {(a, b) for a in range(apart) for b in range(a + 1, size)}
