"""Repeated byte strings against a direct search over all windows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from strata.llm import suffix_dedup
from strata.llm.run_index import RunIndex
from strata.llm.suffix_dedup import drop_repeated_bytes
from tests.llm.corpus import SCHEMA, documents


def brute(rows, width):
    data = {r[0]: (r[1] or "").encode() for r in rows}
    first: dict[bytes, int] = {}
    for doc in sorted(data):
        for i in range(len(data[doc]) - width + 1):
            first.setdefault(data[doc][i : i + width], doc)
    out = {}
    for doc, text in data.items():
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - width + 1):
            if first[text[i : i + width]] < doc:
                gone[i : i + width] = True
        spans = int((gone & ~np.r_[False, gone[:-1]][: len(gone)]).sum())
        out[doc] = (len(text), int(gone.sum()), spans, bytes(b for b, g in zip(text, gone) if not g))
    return out


@pytest.mark.parametrize(("width", "seed"), [(50, 3), (64, 4)])
def test_matches_direct_search(spark, width, seed):
    rows = documents(seed)
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = {r.row.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in drop_repeated_bytes(df, width).collect()}
    assert got == brute(rows, width)


def test_crowded_anchors_match_direct_search(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "CROWD", 4)
    rows = documents(8)
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = {r.row.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in drop_repeated_bytes(df).collect()}
    assert got == brute(rows, 50)


def test_frequent_passage_is_spread_over_partitions(spark, monkeypatch):
    """Before the passage every text differs, so its first anchor has as many stretches as there are texts."""
    monkeypatch.setattr(suffix_dedup, "CROWD", 100)
    random, passage = np.random.default_rng(3), "the same forty letters stand in each text"
    texts = ["".join(map(chr, random.integers(97, 123, 40))) + passage for _ in range(400)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc long, text string").selectExpr("doc", "hash(text) tag", "text")
    crowded = suffix_dedup.crowded_anchors(df, 50)
    piece = df.toArrow().combine_chunks().to_batches()[0]
    data, offsets = suffix_dedup.text_bytes(piece.column("text"))
    _, at, hashes = suffix_dedup._window_anchors(data, offsets, 50)
    keys, n = np.unique(hashes[np.unique(at)], return_counts=True)
    row = np.searchsorted(offsets, np.unique(at), "right") - 1
    common = np.isin(hashes[np.unique(at)], keys[n > 1])
    places = [(np.unique(at) - offsets[row])[common & (row == r)].astype("<u4").tobytes() for r in range(len(texts))]
    piece = pa.RecordBatch.from_arrays([*piece.columns, pa.array(places, pa.binary())], ["doc", "tag", "text", "at"])
    load = np.zeros(16)
    for batch in suffix_dedup._stretches(piece, 50, 16, crowded):
        for part, text in zip(batch["part"].to_pylist(), batch["data"].to_pylist()):
            load[part] += len(text)
    assert load.sum() > 50 * len(texts) and load.max() < 2 * load.mean()


def test_index_gives_earliest_document():
    texts = [b"abracadabra" * 3, b"cadabraabra" * 2, b"zzzzzzzzzz", b"zzzzzabrac", b"ab"]
    docs = np.array([7, 3, 9, 4, 1])
    offsets = np.r_[0, np.cumsum([len(t) for t in texts])]
    found = RunIndex(np.frombuffer(b"".join(texts), np.uint8), offsets, docs, 5).stream()
    for t, o in zip(texts, offsets):
        for i in range(len(t) - 4):
            assert found[o + i] == min(d for d, u in zip(docs, texts) if t[i : i + 5] in u)


def test_odd_rows(spark):
    """Null and repeated ids, and removal of whole characters only."""
    text = "é" * 40 + " tail " * 12
    rows = [(2, text), (2, text), (None, text), (3, None), (4, "x" + text)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.row.doc_id or -1, r.n_bytes, r.n_removed) for r in drop_repeated_bytes(df).collect())
    assert got == [(-1, 152, 152), (2, 152, 0), (2, 152, 0), (3, 0, 0), (4, 153, 152)]
    for r in drop_repeated_bytes(df, 51, characters=True).collect():
        bytes(r.kept).decode()
    assert drop_repeated_bytes(df.limit(0)).count() == 0
