"""Remove byte strings that already stood in an earlier document, with a run-length suffix index.

Every 50-byte window contains a 20-byte anchor chosen by its content (the one
with the smallest hash), so equal windows anywhere agree on it. Anchors that
stand twice in the corpus bound what needs indexing. Around them, texts are cut
into stretches whose windows share an anchor; each partition indexes the
distinct stretches of its anchors and streams them through the index. Plain
copies have one stretch for each anchor; only where copies differ or passages
begin and end are there several to tell apart. Where an anchor is so frequent
that these could fill a task, its windows are dealt out and compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.llm.anchors import repeated_anchors
from strata.llm.columns import carried
from strata.llm.places import FOUND, LAST_ID, by_document, equal_groups, found, named, places_of
from strata.llm.run_index import RunIndex
from strata.llm.staging import Staging, shuffle_partitions
from strata.llm.text import BASES, BYTE_VALUES, U64, _powers, _Powers, hash_ranges, mix, owner, ranges, slices, text_bytes

ANCHOR = 20
INDEX_BYTES = 1 << 20  # stretches indexed together, more if one anchor has more
CROWD = 8192  # places of one anchor from which on its windows are dealt out singly
SAMPLED = 128  # of these, places that a sample of the documents should hold
BUCKETS = 1 << 20  # by which crowded anchors are told, so that their list stays small
STRETCH = np.dtype([("doc", "<i8"), ("tag", "<i4"), ("at", "<u4"), ("n", "<u2"), ("anchor", "<u4")])
STRETCHES = "part int, finished boolean, stretches binary, data binary"
KEPT = "n_bytes long, n_removed long, n_spans long, kept binary"


def _slide(values: np.ndarray, span: int, pick) -> np.ndarray:
    """pick over values[i : i + span] for each i at which that many are left."""
    have = 1
    while have * 2 <= span:
        values, have = pick(values[:-have], values[have:]), have * 2
    return pick(values[: len(values) - (span - have)], values[span - have :]) if span > have else values


def _anchor_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the anchor-sized string at each byte that has one."""
    up, down = _powers.setdefault("byte", _Powers(BASES["byte"])).get(len(data) + 1)
    sums = np.zeros(len(data) + 1, U64)
    np.cumsum(BYTE_VALUES[data] * up[:-1], out=sums[1:])
    return mix((sums[ANCHOR:] - sums[:-ANCHOR]) * down[: len(data) - ANCHOR + 1])


def _window_anchors(data: np.ndarray, offsets: np.ndarray, width: int):
    """Windows inside one text, the anchor place of each, and all anchor hashes."""
    if len(data) < width:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, U64)
    hashes = _anchor_hashes(data)
    ranked = (hashes & U64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=U64)
    at = (_slide(ranked, width - ANCHOR + 1, np.minimum) & U64(0xFFFFFFFF)).astype(np.int64)
    inside = np.zeros(len(at) + 1, np.int32)
    size = np.diff(offsets)
    whole = size >= width
    np.add.at(inside, offsets[:-1][whole], 1)
    np.add.at(inside, offsets[1:][whole] - width + 1, -1)
    windows = np.flatnonzero(np.cumsum(inside[:-1]) > 0)
    return windows, at[windows], hashes


def crowded_anchors(texts: DataFrame, width: int) -> np.ndarray:
    """Buckets of the anchors that have about ``CROWD`` places or more, counted in a sample of the documents.

    Other anchors of these buckets count as crowded too, which costs time but changes no result.
    """
    share = max(1, CROWD // SAMPLED)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch):
                _, at, hashes = _window_anchors(*text_bytes(piece.column("text")), width)
                keys, n = np.unique(hashes[np.unique(at)], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], ["key", "n"])

    some = texts.where(F.pmod(F.xxhash64("doc", "tag"), F.lit(share)) == 0).mapInArrow(count, "key long, n long")
    often = some.groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") * share >= CROWD)
    return often.select(F.pmod("key", F.lit(BUCKETS)).alias("bucket")).distinct().toArrow()["bucket"].to_numpy()


def find_repeated_bytes(texts: DataFrame, width: int, staging: Staging) -> DataFrame:
    """Windows of each document (doc, tag) that also start in one with a smaller id.

    ``at`` lists 64-bit numbers: first window in the low 32 bits, how many follow on in the high ones.
    """
    parts = shuffle_partitions(texts.sparkSession)

    def anchors(piece: pa.RecordBatch):
        data, offsets = text_bytes(piece.column("text"))
        _, at, hashes = _window_anchors(data, offsets, width)
        at = at[np.r_[True, at[1:] != at[:-1]]] if len(at) else at
        row = np.searchsorted(offsets, at, "right") - 1
        return row, at - offsets[row], hashes[at]

    hits = staging.keep(by_document(repeated_anchors(texts, anchors)), "hits")
    crowded = crowded_anchors(texts, width)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch):
                yield from _stretches(piece, width, parts, crowded)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if batches:
            yield _repeated(pa.Table.from_batches(batches), width, parts)

    stretches = texts.join(hits, ["doc", "tag"]).mapInArrow(cut, STRETCHES)
    repeated = by_document(stretches.repartitionById(parts, "part").mapInArrow(index, FOUND), "<i8")
    repeated = staging.keep(repeated, "repeated")
    staging.drop("hits")
    return repeated


def _has_earlier(doc: np.ndarray, content: np.ndarray) -> np.ndarray:
    """Which entries have the content of one with a smaller doc."""
    order, heads = equal_groups(content)
    later = np.zeros(len(doc), bool)
    if len(order):
        first = np.minimum.reduceat(doc[order], heads)
        later[order] = doc[order] > np.repeat(first, np.diff(np.r_[heads, len(order)]))
    return later


def _stretches(piece: pa.RecordBatch, width: int, parts: int, crowded: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Runs of windows with one repeated anchor, packed for the partition of that anchor.

    Windows of crowded anchors are runs of their own and go where their content's hash sends them.
    """
    data, offsets = text_bytes(piece.column("text"))
    windows, anchor, hashes = _window_anchors(data, offsets, width)
    row, hit = places_of(piece.column("at"))
    repeated = np.zeros(len(data) + 1, bool)
    repeated[offsets[row] + hit] = True
    wanted = repeated[anchor]
    windows, anchor = windows[wanted], anchor[wanted]
    if not len(windows):
        return
    head = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (windows[1:] != windows[:-1] + 1)])
    start, n, key = windows[head], np.diff(np.r_[head, len(windows)]), hashes[anchor[head]]
    row = np.searchsorted(offsets, start, "right") - 1
    out = np.empty(len(start), STRETCH)
    out["doc"], out["tag"] = (piece.column(c).to_numpy()[row] for c in ("doc", "tag"))
    out["at"], out["n"], out["anchor"] = start - offsets[row], n, key.astype(np.uint32)
    # Of equal stretches in this slice, those of later documents are repeats already.
    values = BYTE_VALUES[data]
    done = _has_earlier(out["doc"], hash_ranges(values, start, start + n + width - 1, "byte"))
    dense = np.zeros(BUCKETS, bool)
    dense[crowded] = True
    split = ~done & dense[(key % U64(BUCKETS)).astype(np.int64)]
    if split.any():
        whole, split = np.flatnonzero(~split), np.flatnonzero(split)
        step = np.r_[np.zeros(len(whole), np.int64), ranges(np.zeros(len(split), np.int64), n[split])]
        chosen = np.r_[whole, np.repeat(split, n[split])]
        out, start, key, done, n = out[chosen], start[chosen] + step, key[chosen], done[chosen], n[chosen]
        single = slice(len(whole), None)
        n[single], key[single] = 1, hash_ranges(values, start[single], start[single] + width, "byte")
        done[single] = _has_earlier(out["doc"][single], key[single])
        out["at"] += step.astype(np.uint32)
        out["n"], out["anchor"] = n, key.astype(np.uint32)
    part = np.where(done, (out["doc"] ^ out["tag"]).astype(U64), key >> U64(33)) % U64(parts)
    order = np.lexsort((part, done))
    part, done, start, size, out = part[order], done[order], start[order], (n + width - 1)[order], out[order]
    cuts = np.flatnonzero(np.r_[True, (part[1:] != part[:-1]) | (done[1:] != done[:-1])])
    rows = [
        (int(part[a]), bool(done[a]), out[a:b].tobytes(), b"" if done[a] else data[ranges(start[a:b], size[a:b])].tobytes())
        for a, b in zip(cuts, [*cuts[1:], len(out)])
    ]
    types = [pa.int32(), pa.bool_(), pa.binary(), pa.binary()]
    names = ["part", "finished", "stretches", "data"]
    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def _repeated(table: pa.Table, width: int, parts: int) -> pa.RecordBatch:
    """Index a partition's stretches a group of anchors at a time, and find their repeated windows."""
    done = table["finished"].to_numpy()
    sure = np.frombuffer(b"".join(table.filter(pa.array(done))["stretches"].to_pylist()), STRETCH)
    results = [(sure["doc"], sure["tag"], sure["at"].astype(np.int64) | (sure["n"].astype(np.int64) << 32))]
    table = table.filter(pa.array(~done))
    out = np.frombuffer(b"".join(table["stretches"].to_pylist()), STRETCH)
    data = np.frombuffer(b"".join(table["data"].to_pylist()), np.uint8)
    size = out["n"].astype(np.int64) + width - 1
    start = np.cumsum(size) - size
    order = np.argsort(out["anchor"], kind="stable")
    anchor, filled = out["anchor"][order], np.cumsum(size[order])
    # Cut between anchors, where another INDEX_BYTES are full.
    edge = np.flatnonzero(np.r_[anchor[1:] != anchor[:-1], True]) if len(order) else np.zeros(0, np.int64)
    last = edge[np.r_[np.diff(filled[edge] // INDEX_BYTES) > 0, True]] if len(edge) else edge
    for a, b in zip([0, *(last[:-1] + 1)], last + 1):
        chosen = order[a:b]
        results.append(_index_stretches(out[chosen], data, start[chosen], size[chosen], width))
    return found(*map(np.concatenate, zip(*results)), parts, "<i8")


def _index_stretches(out, data, start, size, width) -> tuple[np.ndarray, ...]:
    """doc, tag and packed windows of the stretches that an earlier document has."""
    local = data[ranges(start, size)]
    offsets = np.r_[0, np.cumsum(size)]
    content = hash_ranges(BYTE_VALUES[local], offsets[:-1], offsets[1:], "byte")
    _, first, kind = np.unique(content, return_index=True, return_inverse=True)
    earliest = np.full(len(first), LAST_ID)
    np.minimum.at(earliest, kind, out["doc"])
    n = out["n"].astype(np.int64)
    # An anchor that always stands in the same stretch has one text, which needs no index.
    _, anchor, contents = np.unique(out["anchor"][first], return_inverse=True, return_counts=True)
    varied = np.flatnonzero(contents[anchor] > 1)
    windows = np.r_[0, np.cumsum(n[first])]
    by_window = np.repeat(earliest, n[first])
    if len(varied):
        ends = np.r_[0, np.cumsum(size[first[varied]])]
        index = RunIndex(local[ranges(offsets[first[varied]], size[first[varied]])], ends, earliest[varied], width)
        by_window[ranges(windows[varied], n[first[varied]])] = index.stream()[ranges(ends[:-1], n[first[varied]])]
    by_window = by_window[ranges(windows[kind], n)]
    stretch = np.repeat(np.arange(len(n)), n)
    gone = by_window < out["doc"][stretch]
    at = (ranges(np.zeros(len(n), np.int64), n) + out["at"][stretch])[gone]
    stretch = stretch[gone]
    head = np.flatnonzero(np.r_[True, (stretch[1:] != stretch[:-1]) | (at[1:] != at[:-1] + 1)][: len(at)])
    count = np.diff(np.r_[head, len(at)])
    return out["doc"][stretch[head]], out["tag"][stretch[head]], at[head] | (count << 32)


def removed_bytes(piece: pa.RecordBatch, offsets: np.ndarray, width: int) -> np.ndarray:
    """Which bytes of the texts lie in a repeated window."""
    row, value = places_of(piece.column("at"), "<i8")
    first = offsets[row] + (value & 0xFFFFFFFF)
    after = first + (value >> 32) + width - 1
    change = np.bincount(first, minlength=offsets[-1] + 1) - np.bincount(after, minlength=offsets[-1] + 1)
    return np.cumsum(change[: offsets[-1]]) > 0


def whole_characters(data: np.ndarray, gone: np.ndarray) -> np.ndarray:
    """Removed bytes without those of characters that are removed in part."""
    head = np.flatnonzero((data & 0xC0) != 0x80)
    if not len(head):
        return gone
    every = np.logical_and.reduceat(gone, head)
    return np.repeat(every, np.diff(np.r_[head, len(data)]))


def drop_repeated_bytes(
    docs: DataFrame,
    width: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
    characters: bool = False,
    carry: list[str] | None = None,
) -> DataFrame:
    """Texts without the bytes of any ``width``-byte string that also starts in a document with a smaller id.

    Strings are judged on the UTF-8 bytes of the input and never cross
    documents. Returns one row per input row: the ``carry`` columns (all but the
    text by default) as struct ``row``, n_bytes, n_removed, n_spans (maximal
    removed runs) and the kept bytes. With ``characters``, a character
    stays whole unless all of it is removed, so the rest is valid text.

    A null text is empty. A null id comes after all others. Rows that repeat an
    id don't count as earlier than each other. An empty table gives an empty
    result.
    """
    texts = named(docs, id_column, text_column)
    row = carried(docs, [c for c in docs.columns if c != text_column] if carry is None else carry)
    repeated = find_repeated_bytes(texts, width, Staging(docs.sparkSession, "suffix_dedup"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch):
                data, offsets = text_bytes(piece.column("text"))
                gone = removed_bytes(piece, offsets, width)
                gone = whole_characters(data, gone) if characters else gone
                row = owner(offsets)
                removed = np.bincount(row[gone], minlength=piece.num_rows)
                begins = gone & np.r_[True, ~gone[:-1] | (row[1:] != row[:-1])][: len(gone)]
                spans = np.bincount(row[begins], minlength=piece.num_rows)
                n = np.diff(offsets)
                ends = np.r_[0, np.cumsum(n - removed)].astype(np.int32)
                kept = pa.Array.from_buffers(pa.binary(), piece.num_rows, [None, pa.py_buffer(ends), pa.py_buffer(data[~gone])])
                yield pa.RecordBatch.from_arrays(
                    [piece.column("row"), *map(pa.array, (n, removed, spans)), kept],
                    ["row", "n_bytes", "n_removed", "n_spans", "kept"],
                )

    rows = named(docs, id_column, text_column, row).join(repeated, ["doc", "tag"], "left").select("row", "text", "at")
    schema = StructType([rows.schema["row"], *StructType.fromDDL(KEPT)])
    return rows.mapInArrow(keep, schema)
