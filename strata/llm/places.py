"""Find equal keys among places of all documents, with a few bytes shuffled per place.

A place is a position inside one document. Each slice of texts packs its places
by the partition that their key's hash selects; every partition then sees all
places of its keys. Places that share a key within a slice send one
representative, so a key that fills a third of the corpus costs one entry per
slice, and results known inside the slice travel along as finished ones.

Documents are named by (doc, tag): the id (a null id is the largest) and a hash
of the text, so rows that repeat an id with another text stay apart and rows
that repeat it with the same text get the same result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.staging import shuffle_partitions
from strata.llm.text import U64

LAST_ID = 2**63 - 1
RUN = np.dtype([("doc", "<i8"), ("tag", "<i4"), ("high", "<u2"), ("count", "<u2")])
PACKED = "part int, finished boolean, runs binary, low binary, keys binary, extra binary"
OWNER = np.dtype([("doc", "<i8"), ("tag", "<i4"), ("count", "<u4")])
FOUND = "part int, owners binary, at binary"


def named(docs: DataFrame, id_column: str, text_column: str, *more: Column) -> DataFrame:
    """doc, tag and text of every row, and ``more``."""
    text = F.col(text_column)
    return docs.select(
        F.coalesce(F.col(id_column).cast("long"), F.lit(LAST_ID)).alias("doc"),
        F.hash(text).alias("tag"),
        text.alias("text"),
        *more,
    )


def pack(doc, tag, at, keys, extra, parts: int, finished: bool = False) -> pa.RecordBatch:
    """One row per partition with the places whose key it gets.

    Finished places need no comparison; they carry no keys and go where their
    document's hash sends them.
    """
    part = ((keys >> U64(33)) if not finished else (doc ^ tag).astype(U64)) % U64(parts)
    order = np.argsort(part.astype(np.uint16) if parts <= 65536 else part, kind="stable")
    part, doc, tag, at = part[order], doc[order], tag[order], at[order].astype(np.uint32)
    high = at >> np.uint32(16)
    same = (part[1:] == part[:-1]) & (doc[1:] == doc[:-1]) & (tag[1:] == tag[:-1]) & (high[1:] == high[:-1])
    same &= at[1:] > at[:-1]
    head = np.flatnonzero(np.r_[True, ~same]) if len(at) else np.zeros(0, np.int64)
    length = np.diff(np.r_[head, len(at)])
    # A count of 16 bits is enough: positions in a run rise and differ in their low 16 bits only.
    runs = np.empty(len(head), RUN)
    runs["doc"], runs["tag"], runs["high"], runs["count"] = doc[head], tag[head], high[head], length - 1
    low = (at & np.uint32(0xFFFF)).astype("<u2")
    keys = np.zeros(0, "<u4") if finished else keys[order].astype("<u4")
    extra = np.zeros(0, U64) if finished or extra is None else extra[order]
    cuts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]]) if len(at) else np.zeros(0, np.int64)
    ends = np.r_[cuts[1:], len(at)].astype(np.int64)
    run_cuts = np.searchsorted(head, np.r_[cuts, len(at)])
    rows = [
        (int(part[a]), finished, runs[r:s].tobytes(), low[a:b].tobytes(), keys[a:b].tobytes(), extra[a:b].tobytes())
        for a, b, r, s in zip(cuts, ends, run_cuts, run_cuts[1:])
    ]
    types = [pa.int32(), pa.bool_(), *[pa.binary()] * 4]
    names = ["part", "finished", "runs", "low", "keys", "extra"]
    columns = list(zip(*rows)) or [[]] * 6
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def unpack(table: pa.Table) -> tuple[np.ndarray, ...]:
    """doc, tag, at, keys and extra of all places in packed rows."""
    part = table["part"].to_numpy()
    runs, low, keys, extra = (
        np.frombuffer(b"".join(table[c].to_pylist()), t) for c, t in (("runs", RUN), ("low", "<u2"), ("keys", "<u4"), ("extra", U64))
    )
    count = runs["count"].astype(np.int64) + 1
    at = (np.repeat(runs["high"].astype(np.uint32), count) << np.uint32(16)) | low
    if len(keys):
        sizes = np.array([len(x) // 2 for x in table["low"].to_pylist()])
        keys = (np.repeat(part.astype(U64), sizes) << U64(32)) | keys
    return np.repeat(runs["doc"], count), np.repeat(runs["tag"], count), at, keys, extra


def found(doc: np.ndarray, tag: np.ndarray, at: np.ndarray, parts: int, kind: str = "<u4") -> pa.RecordBatch:
    """Places as numbers of ``kind``, packed for the partition that gathers their document's."""
    part = (doc ^ tag).astype(U64) % U64(parts)
    order = np.lexsort((at, tag, doc, part))
    part, doc, tag, at = part[order], doc[order], tag[order], at[order].astype(kind)
    head = np.flatnonzero(np.r_[True, (doc[1:] != doc[:-1]) | (tag[1:] != tag[:-1])][: len(doc)])
    owners = np.empty(len(head), OWNER)
    owners["doc"], owners["tag"], owners["count"] = doc[head], tag[head], np.diff(np.r_[head, len(doc)])
    cuts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]][: len(part)])
    rows = [
        (int(part[a]), owners[i:j].tobytes(), at[a:b].tobytes())
        for a, b, i, j in zip(cuts, [*cuts[1:], len(part)], np.searchsorted(head, cuts), np.searchsorted(head, [*cuts[1:], len(part)]))
    ]
    columns = list(zip(*rows)) or [[]] * 3
    types = [pa.int32(), pa.binary(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["part", "owners", "at"])


def compare(packed: DataFrame, judge: Callable[..., np.ndarray]) -> DataFrame:
    """Places that ``judge`` selects among all places of the same keys, with the finished ones.

    ``judge(doc, tag, at, keys, extra)`` gets whole keys and returns indexes.
    """
    parts = shuffle_partitions(packed.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        done = table["finished"].to_numpy()
        for flag in (True, False):
            if (done == flag).any():
                doc, tag, at, keys, extra = unpack(table.filter(pa.array(done == flag)))
                chosen = slice(None) if flag else judge(doc, tag, at, keys, extra)
                yield found(doc[chosen], tag[chosen], at[chosen], parts)

    return packed.repartitionById(parts, "part").mapInArrow(run, FOUND)


def by_document(places: DataFrame, kind: str = "<u4") -> DataFrame:
    """(doc, tag, at) with all found places of each document in one row, in ascending order."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        owners = np.frombuffer(b"".join(x for b in batches for x in b.column("owners").to_pylist()), OWNER)
        at = np.frombuffer(b"".join(x for b in batches for x in b.column("at").to_pylist()), kind)
        which = np.repeat(np.arange(len(owners)), owners["count"])
        order = np.lexsort((at, owners["tag"][which], owners["doc"][which]))
        doc, tag, at = owners["doc"][which[order]], owners["tag"][which[order]], at[order]
        head = np.flatnonzero(np.r_[True, (doc[1:] != doc[:-1]) | (tag[1:] != tag[:-1])])
        ends = np.r_[head, len(at)] * at.itemsize
        for a in range(0, len(head), 10_000):
            own, cut = head[a : a + 10_000], ends[a : a + 10_001]
            lists = pa.Array.from_buffers(
                pa.binary(),
                len(own),
                [None, pa.py_buffer((cut - cut[0]).astype(np.int32)), pa.py_buffer(at[own[0] : cut[-1] // at.itemsize])],
            )
            yield pa.RecordBatch.from_arrays([pa.array(doc[own]), pa.array(tag[own]), lists], ["doc", "tag", "at"])

    parts = shuffle_partitions(places.sparkSession)
    return places.repartitionById(parts, "part").mapInArrow(gather, "doc long, tag int, at binary")


def places_of(column: pa.Array, kind: str = "<u4") -> tuple[np.ndarray, np.ndarray]:
    """Row and value of every place in an Arrow column of packed places; null has none."""
    lists = [x or b"" for x in column.to_pylist()]
    at = np.frombuffer(b"".join(lists), kind)
    return np.repeat(np.arange(len(lists)), [len(x) // at.itemsize for x in lists]), at.astype(np.int64)


def equal_groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of all keys that occur twice or more, equal ones together in input order, and where each group begins."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    again = ordered[1:] == ordered[:-1]
    several = np.r_[again, False] | np.r_[False, again] if len(keys) else np.zeros(0, bool)
    order, ordered = order[several], ordered[several]
    heads = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]]) if len(order) else np.zeros(0, np.int64)
    return order, heads


def repeats_earlier(doc: np.ndarray, tag: np.ndarray, at: np.ndarray, heads: np.ndarray) -> np.ndarray:
    """Which places of groups, each ordered by (doc, tag, at), have an earlier one in their group.

    Earlier is a smaller doc, or a smaller position in the same document.
    """
    if not len(doc):
        return np.zeros(0, bool)
    group = np.repeat(np.arange(len(heads)), np.diff(np.r_[heads, len(doc)]))
    start = np.r_[True, (group[1:] != group[:-1]) | (doc[1:] != doc[:-1]) | (tag[1:] != tag[:-1])]
    first = np.flatnonzero(start)[np.cumsum(start) - 1]
    return (doc != doc[heads][group]) | (at != at[first])
