"""Remove word sequences that already stood earlier in the corpus.

Non-overlapping reference blocks of every text are indexed and every rolling
window of the same width probes them. A removable window of ``width`` words
always contains a whole block of its earlier copy if blocks are at most
(width + 1) / 2 words long, so the hits bound the stretches worth extending;
there, windows are compared at full width, and neighbours that repeat join to
maximal repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.anchors import repeated_anchors
from strata.llm.places import PACKED, by_document, compare, equal_groups, named, pack, places_of, repeats_earlier
from strata.llm.staging import Staging, shuffle_partitions
from strata.llm.text import U64, covered, hash_ranges, owner, slices, text_bytes, word_hashes, word_ranges

KEPT = "doc long, tag int, n_words long, n_removed long, kept string"


def _hashed_words(piece: pa.RecordBatch):
    data, offsets = text_bytes(piece.column("text"))
    starts, ends, first = word_ranges(data, offsets)
    return word_hashes(data, starts, ends), first


def _windows(first: np.ndarray, width: int) -> np.ndarray:
    """Which words begin a window that ends in the same text."""
    last = np.repeat(first[1:], np.diff(first))
    return np.arange(first[-1]) + width <= last


def drop_repeated_spans(
    docs: DataFrame, width: int = 20, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Texts without the words of any ``width``-word window that starts earlier elsewhere.

    Earlier means in a document with a smaller id, or in the same document
    before. Windows are judged on the input. Returns one row per input row: the
    id, n_words, n_removed and the kept words joined by one space.

    A null text has no words. A null id comes after all others. Rows that repeat
    an id and text are one document and get the same result; with another text
    they are documents of their own, neither earlier than the other. Other columns are ignored; an empty table
    gives an empty result.
    """
    spark, block = docs.sparkSession, (width + 1) // 2
    parts, staging = shuffle_partitions(spark), Staging(spark, "substring_dedup")
    texts = named(docs, id_column, text_column)

    def rolling(piece: pa.RecordBatch):
        words, first = _hashed_words(piece)
        at = np.flatnonzero(_windows(first, block))
        row = owner(first)[at]
        return row, at - first[row], hash_ranges(words, at, at + block, "word")

    hits = staging.keep(by_document(repeated_anchors(texts, rolling, block)), "hits")

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch):
                # In order of the documents, the first of equal windows is the earliest.
                piece = piece.take(pa.array(np.lexsort([piece.column(c).to_numpy() for c in ("tag", "doc")])))
                words, first = _hashed_words(piece)
                row, hit = places_of(piece.column("at"))
                near = covered(np.maximum(first[row] + hit - (width - block), 0), width - block + 1, len(words))
                start = np.flatnonzero(near & _windows(first, width))
                key = hash_ranges(words, start, start + width, "word")
                check = hash_ranges(words, start, start + width, "word2")
                row = owner(first)[start]
                doc, tag = (piece.column(c).to_numpy()[row] for c in ("doc", "tag"))
                at = start - first[row]
                order, heads = equal_groups(key)
                gone = np.sort(order[repeats_earlier(doc[order], tag[order], at[order], heads)])
                yield pack(doc[gone], tag[gone], at[gone], key[gone], None, parts, finished=True)
                left = np.ones(len(key), bool)
                left[gone] = False
                yield pack(doc[left], tag[left], at[left], key[left], check[left], parts)

    def all_but_earliest(doc, tag, at, keys, extra):
        order, _ = equal_groups(extra)
        order = order[np.lexsort((at[order], tag[order], doc[order], keys[order], extra[order]))]
        key, check = keys[order], extra[order]
        heads = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]) | (check[1:] != check[:-1])][: len(order)])
        return order[repeats_earlier(doc[order], tag[order], at[order], heads)]

    windows = texts.join(hits, ["doc", "tag"]).mapInArrow(extend, PACKED)
    removed = staging.keep(by_document(compare(windows, all_but_earliest)), "removed")
    staging.drop("hits")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch):
                data, offsets = text_bytes(piece.column("text"))
                starts, ends, first = word_ranges(data, offsets)
                row, at = places_of(piece.column("at"))
                keep = ~covered(first[row] + at, width, len(starts))
                yield _joined(piece, data, starts, ends, first, keep)

    kept = texts.join(removed, ["doc", "tag"], "left").mapInArrow(cut, KEPT)
    return kept.select(
        F.when(F.col("doc") != F.lit(2**63 - 1), F.col("doc")).alias(id_column), "n_words", "n_removed", "kept"
    )


def _joined(piece, data, starts, ends, first, keep) -> pa.RecordBatch:
    """Counts and the kept words of each text, joined by one space."""
    row = owner(first)
    starts, ends, kept_row = starts[keep], ends[keep], row[keep]
    n_kept = np.bincount(kept_row, minlength=piece.num_rows)
    n_words = np.diff(first)
    # A kept word that another of its text follows takes the one byte after it, made a space.
    more = np.r_[kept_row[1:] == kept_row[:-1], False] if len(kept_row) else np.zeros(0, bool)
    size = ends - starts + more
    change = np.bincount(starts, minlength=len(data) + 1) - np.bincount(starts + size, minlength=len(data) + 1)
    out = data.copy()
    out[ends[more]] = 0x20
    out = out[np.cumsum(change[: len(data)]) > 0]
    length = np.bincount(kept_row, weights=size, minlength=piece.num_rows).astype(np.int64)
    offsets = np.r_[0, np.cumsum(length)].astype(np.int32)
    text = pa.Array.from_buffers(pa.string(), piece.num_rows, [None, pa.py_buffer(offsets), pa.py_buffer(out)])
    return pa.RecordBatch.from_arrays(
        [piece.column("doc"), piece.column("tag"), pa.array(n_words), pa.array(n_words - n_kept), text],
        ["doc", "tag", "n_words", "n_removed", "kept"],
    )
