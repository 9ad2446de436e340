"""Quality rules, source mixing, packing and URL rules on small rows made up for the tests."""

from __future__ import annotations

import itertools
import random
from collections import Counter

from strata.llm.mixing import mix_sources
from strata.llm.packing import bucket_limits, pack_batches
from strata.llm.quality_rules import judge_quality
from strata.llm.url_filter import filter_urls
from tests.llm.corpus import SCHEMA, WORD, documents


def test_quality_counts_and_verdicts(spark):
    rng = random.Random(3)

    def prose(n):
        return " ".join(("Word" if i % 12 == 0 else "".join(rng.choices("abcdefgh", k=5))) + "." * (i % 12 == 11) for i in range(n))

    rows = [(i, prose(120)) for i in range(60)]
    rows += [(100 + i, " ".join(w + "###" for w in prose(120).split())) for i in range(12)]
    rows += [(200, "one two " * 40), (201, None), (202, "too short.")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.row.doc_id: r for r in judge_quality(df).collect()}
    assert all(got[i].kept for i in range(60)) and not any(got[100 + i].kept for i in range(12))
    assert [got[i].base_failed for i in (200, 201, 202)] == [True] * 3
    for doc, text in rows:
        words = WORD.findall(text or "")
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        again = {i + k for i, w in enumerate(windows) if Counter(windows)[w] > 1 for k in range(8)} if doc >= 200 else set()
        assert (got[doc].n_words, got[doc].n_repeat_words) == (len(words), len(again))
    assert judge_quality(df.limit(0)).count() == 0


def test_mix_meets_targets(spark):
    rng = random.Random(4)
    rows = [(i, "w " * rng.randrange(1, 30), s) for i, s in enumerate(["a"] * 900 + ["b"] * 200 + ["c"] * 100 + [None] * 100)]
    rows += [(None, None, "a"), (5, "w w", "a"), (5, "w w", "a")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mix_sources(df).collect()
    assert len(got) == len(rows) and max(r.copies for r in got) <= 3
    taken, sizes, targets = Counter(), Counter(), {}
    for r in got:
        taken[r.row.source] += r.size * r.copies
        sizes[r.row.source] += r.size
        targets[r.row.source] = r.target
    assert abs(sum(targets.values()) - sum(sizes.values())) < 1e-6 * sum(sizes.values())
    for s, target in targets.items():
        assert target <= 3 * sizes[s] + 1e-6 and abs(taken[s] - target) <= 30
    again = {(r.row.doc_id, r.copies) for r in mix_sources(df.repartition(3)).collect() if r.row.doc_id not in (5, None)}
    assert again == {(r.row.doc_id, r.copies) for r in got if r.row.doc_id not in (5, None)}
    assert mix_sources(df.limit(0)).count() == 0


def test_bucket_limits_pad_least():
    rng = random.Random(5)
    for _ in range(60):
        lengths = sorted(rng.sample(range(1, 60), rng.randrange(1, 9)))
        counts = [rng.randrange(1, 20) for _ in lengths]
        for buckets in (1, 2, 3, 9):

            def padded(limits):
                return sum(c * min(x for x in limits if x >= k) for k, c in zip(lengths, counts))

            every = itertools.combinations(lengths[:-1], min(buckets, len(lengths)) - 1)
            limits = bucket_limits(lengths, counts, buckets)
            assert len(limits) <= buckets and padded(limits) == min(padded((*c, lengths[-1])) for c in every)


def test_batches_hold_their_budget(spark):
    rows = documents(7, 90)
    df = spark.createDataFrame([*rows, rows[20], (None, None, None, None, None)], SCHEMA)
    got = pack_batches(df, buckets=4, budget=600).collect()
    assert len(got) == len(rows) + 2 and len({(r.batch, r.slot) for r in got}) == len(got)
    for _, batch in itertools.groupby(sorted(got, key=lambda r: r.batch), lambda r: r.batch):
        batch = list(batch)
        assert len({r.padded_length for r in batch}) == 1 and all(r.length <= r.padded_length for r in batch)
        assert len(batch) == 1 or len(batch) * batch[0].padded_length <= 600
    assert pack_batches(df.limit(0)).count() == 0


def test_url_rules_and_trees(spark):
    """Made-up hosts: long digit-laden paths are blocked by rule, so the trees learn to block them."""
    rng = random.Random(6)
    rows = []
    for i in range(400):
        bad, known = i % 2 == 0, i < 300
        path = "".join(rng.choices("0123456789", k=25)) if bad else "page"
        host = ("bad" if bad else "good") if known else "new"
        rows.append((i, f"https://{host}.org/{path}"))
    rows += [(900, None), (901, "no scheme"), (902, "http://WWW.Good.org/x?y#z"), (903, "ftp://good.org")]
    df = spark.createDataFrame(rows, "page_id long, url string")
    got = {r.row.page_id: r for r in filter_urls(df, [("bad.org/", "block"), ("good.org/", "allow"), ("www.good.org/x", "block")]).collect()}
    assert sum(got[i].verdict == ("block" if i % 2 == 0 else "allow") for i in range(300, 400)) >= 95
    assert (got[902].host, got[902].path, got[902].rule, got[902].verdict) == ("www.good.org", "/x", "www.good.org/x", "block")
    assert (got[900].host, got[901].path, got[903].rule) == ("", "", None)
    assert filter_urls(df.limit(0), []).count() == 0
