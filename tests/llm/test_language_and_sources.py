"""Language prediction, source audit and target resampling on texts made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import pairwise

from pyspark.sql import functions as F

from strata.llm import source_divergence
from strata.llm.language_id import predict_language
from strata.llm.source_divergence import audit_sources
from strata.llm.target_resampling import resample
from tests.llm.corpus import SCHEMA, documents

SYLLABLES = {"aa": ["ka", "ro", "ti", "mu"], "bb": ["sch", "ung", "er", "ü"], "cc": ["eau", "ille", "on", "é"]}


def invented(rng: random.Random, language: str, n: int) -> str:
    """Words of an invented language."""
    return " ".join("".join(rng.choices(SYLLABLES[language], k=rng.randrange(1, 4))) for _ in range(n))


def test_language_of_held_out_texts(spark):
    rng = random.Random(8)
    rows = [(i, invented(rng, lang, rng.randrange(3, 80)), lang) for i, lang in enumerate(rng.choices(list(SYLLABLES), [8, 3, 1], k=900))]
    odd = [(1000, None, "aa"), (1001, "", None), (1002, "12 --- 34", "bb"), (1003, "schung erung " * 30000, None), (1004, "ü", "bb")]
    df = spark.createDataFrame(rows + odd + rows[:1], "doc_id long, text string, lang string").withColumn("row", F.lit(1))
    got = {r.row.doc_id: r for r in predict_language(df, F.col("doc_id") % 3 > 0, carry=["doc_id"]).collect()}
    held_out = [(i, lang) for i, _, lang in rows if i % 3 == 0]
    assert sum(got[i].lang_pred == lang for i, lang in held_out) >= 0.98 * len(held_out)
    assert [got[i].lang_pred for i in (1000, 1001, 1002)] == ["und"] * 3 and got[1003].lang_pred == "bb"
    assert all(0 <= r.score <= 1 for r in got.values())
    assert sum(got[i].sure and got[i].lang_pred != lang for i, lang in held_out) <= 0.02 * len(held_out)


def test_language_without_labels(spark):
    df = spark.createDataFrame([(1, "words", None), (2, None, None)], "doc_id long, text string, lang string")
    assert [(r.lang_pred, r.score) for r in predict_language(df, F.lit(True)).collect()] == [("und", 0.0)] * 2
    assert predict_language(df.limit(0), F.lit(True)).count() == 0


def audited(rows, least_docs, top):
    """The source audit in plain Python."""
    counts, docs, groups = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source, _ in rows:
        lang, source = lang or "", source or ""
        groups.add((lang, source))
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang, source].update(terms)
        docs[lang].update(set(terms))
    out = []
    for lang in {g[0] for g in groups}:
        kept = [t for t, n in docs[lang].items() if n >= least_docs]
        sources = sorted(s for one, s in groups if one == lang)

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept}

        p = {s: shares(counts[lang, s]) for s in sources}
        q = shares(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(o, sum(abs(p[s][t] - p[o][t]) for t in kept)) for o in sources if o != s]
            terms = [(t, p[s][t] - q[t]) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, items, most in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(items, key=lambda x: (-x[1], x[0].encode()))[:most]
                out += [(lang, s, part, item, value, k) for k, (item, value) in enumerate(ranked, 1)]
    return out


def test_source_audit_matches_brute_force(spark, monkeypatch):
    rng = random.Random(9)
    # Small blocks, so that sources and terms spread over many cells.
    monkeypatch.setattr(source_divergence, "SOURCES", 3)
    monkeypatch.setattr(source_divergence, "TERMS", 8)
    words = [f"{a}{b}" for a in ("Ab", "cd", "É", "x") for b in "efghijklm"]
    rows = []
    for i in range(400):
        source = rng.choice(["hot", "hot", *"abcdefgh"])
        skew = hash_of(source) % 20
        text = rng.choice([" ", "-", "1"]).join(rng.choices(words[skew : skew + 12] + words[:6], k=rng.randrange(1, 40)))
        rows.append((i, text, rng.choice(["en", "en", "fr", None]), source, None))
    rows += [(900, None, "en", "silent", None), (901, "only here", "de", None, None), (902, "12", "de", "x", None), rows[5]]
    df = spark.createDataFrame(rows, SCHEMA)
    got = [tuple(r) for r in audit_sources(df.repartition(5), least_docs=10, top_terms=5).collect()]
    assert sorted(got) == sorted(audited(rows, 10, 5)) and len(got) > 300
    assert audit_sources(df.limit(0)).count() == 0


def hash_of(text: str) -> int:
    return zlib.crc32(text.encode())


def resampled(rows, targets, percent, least_words):
    """Importance resampling in plain Python: (id, n_features, weight, score, rank)."""

    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return len(words), [hash_of(f) % 10000 for f in words + [" ".join(p) for p in pairwise(words)]]

    corpus, target = Counter(), Counter()
    for text in targets:
        target.update(features(text)[1])
    for _, text in rows:
        corpus.update(features(text)[1])
    s, t = corpus.total(), target.total()
    out = []
    for doc, text in rows:
        n, found = features(text)
        gains = [math.floor(1000 * math.log((target[b] + 1) * (s + 10000) / ((corpus[b] + 1) * (t + 10000)))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{doc}".encode()).hexdigest()[:8], 16)
        out.append((n, doc, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    able = sorted((x for x in out if x[0] >= least_words), key=lambda x: (-x[4], x[1]))
    rank = {x[1]: k for k, x in enumerate(able[: percent * len(able) // 100], 1)}
    return sorted((*x[1:], rank.get(x[1])) for x in out)


def test_resampling_matches_brute_force(spark):
    rows = [(r[0], r[1]) for r in documents(11, 300)]
    rows += [(2000, "ONE two-THREE 4four\x00Éa É" * 9), (2001, "a" * 70000), (2002, "x y " * 20000)]
    targets = [text for _, text in rows[20:30]] + [None, "new words"]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("rank", F.lit("clash"))
    target = spark.createDataFrame([(x,) for x in targets], "text string")
    got = resample(df.repartition(5), target, percent=30).select("row.doc_id", "n_features", "weight", "score", "rank").collect()
    assert sorted(map(tuple, got)) == resampled(rows, targets, 30, 20)
    assert resample(df.limit(0), target).count() == 0
    short = resample(df.limit(3).withColumn("text", F.lit("few")), target.limit(0)).collect()
    assert [r.rank for r in short] == [None] * 3
