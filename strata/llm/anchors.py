"""Places whose anchor (a short window) also stands somewhere else in the corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from strata.llm.places import PACKED, compare, equal_groups, pack
from strata.llm.staging import shuffle_partitions
from strata.llm.text import slices


def repeated_anchors(
    docs: DataFrame, find: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray, np.ndarray]], block: int = 1
) -> DataFrame:
    """Anchors with the same content as another one, where at least one of them is a reference.

    ``find`` gives row, position and 64-bit hash of every anchor in some texts.
    References are those at multiples of ``block``. Contents are compared by 32
    bits beside the partition number, so a few chance matches come along; the
    caller compares what surrounds them.
    """
    parts = shuffle_partitions(docs.sparkSession)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch):
                row, at, key = find(piece)
                doc, tag = (piece.column(c).to_numpy()[row] for c in ("doc", "tag"))
                order, heads = equal_groups(key)
                spare = np.zeros(len(key), bool)
                if len(order):
                    reference = at[order] % block == 0
                    size = np.diff(np.r_[heads, len(order)])
                    # The first reference stands for its group, or its first place if there is none.
                    first = np.where(reference, np.arange(len(order)), len(order))
                    first = np.minimum.reduceat(first, heads)
                    known = first < len(order)
                    spare[order] = True
                    spare[order[np.where(known, first, heads)]] = False
                    done = np.sort(order[np.repeat(known, size)])
                    yield pack(doc[done], tag[done], at[done], key[done], None, parts, finished=True)
                    # Places of a group without a reference are compared one by one.
                    spare[order[np.repeat(~known, size)]] = False
                keep = ~spare
                yield pack(doc[keep], tag[keep], at[keep], key[keep], None, parts)

    def judge(doc, tag, at, keys, extra):
        order, heads = equal_groups(keys)
        if not len(order):
            return order
        reference = np.logical_or.reduceat(at[order] % block == 0, heads)
        return order[np.repeat(reference, np.diff(np.r_[heads, len(order)]))]

    return compare(docs.mapInArrow(probe, PACKED), judge)
