"""A run-length compressed Burrows-Wheeler index over many short texts.

Repetitive texts give few runs. Each run keeps its first row, its symbol and a
sampled value (here the smallest document among its suffixes); the rows between
are never stored. Texts stream through the index backwards, one step per byte,
which tells for every window the earliest document that contains it.
"""

from __future__ import annotations

import numpy as np

from strata.llm.text import owner

PACKED_SYMBOLS = 7  # nine bits each: a byte value plus one, or zero for the end of a text


def _dense_rank(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    ordered = values[order]
    rank = np.empty(len(values), np.int64)
    rank[order] = np.cumsum(np.r_[False, ordered[1:] != ordered[:-1]])
    return rank


class RunIndex:
    """Index of texts laid end to end; runs also end where the next ``width`` symbols change.

    So the suffixes that begin with one ``width``-byte string fill whole runs.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, documents: np.ndarray, width: int):
        count = len(documents)
        self.width, self.offsets = width, offsets
        size = np.diff(offsets) + 1  # with its end symbol
        begin = np.r_[0, np.cumsum(size)]
        text = owner(begin)
        symbols = np.zeros(begin[-1], np.int64)
        symbols[np.arange(len(data)) + owner(offsets)] = data.astype(np.int64) + 1
        left = begin[1:][text] - 1 - np.arange(begin[-1])  # symbols before the end
        rank, near = self._suffix_ranks(symbols, left, width)
        rows = np.argsort(rank * count + text)

        group = np.cumsum(np.r_[False, np.any([x[rows][1:] != x[rows][:-1] for x in near], axis=0)])
        before = np.where(rows == begin[text[rows]], 0, symbols[rows - 1])
        self.start = np.flatnonzero(np.r_[True, (before[1:] != before[:-1]) | (group[1:] != group[:-1])])
        length = np.diff(np.r_[self.start, len(rows)])
        by_symbol = np.argsort(before[self.start], kind="stable")
        self.target = np.empty(len(self.start), np.int64)
        self.target[by_symbol] = np.cumsum(length[by_symbol]) - length[by_symbol]
        sample = np.minimum.reduceat(documents[text[rows]], self.start)
        run_group = group[self.start]
        heads = np.flatnonzero(np.r_[True, run_group[1:] != run_group[:-1]])
        self.earliest = np.minimum.reduceat(sample, heads)[run_group]

    @staticmethod
    def _suffix_ranks(symbols, left, width):
        """Rank of every suffix, and two arrays that agree where the next ``width`` symbols do."""
        packed = min(PACKED_SYMBOLS, width)
        values = np.zeros(len(symbols), np.int64)
        padded = np.r_[symbols, np.zeros(packed, np.int64)]
        for k in range(packed):
            values = (values << 9) | np.where(left > k, padded[k : k + len(symbols)], 0)
        rank, known, near = _dense_rank(values), packed, None

        def ahead(step):
            place = np.minimum(np.arange(len(symbols)) + step, len(symbols) - 1)
            return np.where(left >= step, rank[place] + 1, 0)

        while known <= left.max(initial=0) or near is None:
            if near is None and known * 2 >= width:
                near = (rank, ahead(width - known))
            rank, known = _dense_rank((rank << 32) | ahead(known)), known * 2
        return rank, near

    def stream(self) -> np.ndarray:
        """For each byte of the indexed texts, the earliest document with the window that starts there.

        The walk begins at the end symbols, which are the first rows in text
        order. Places with fewer than ``width`` bytes left get the largest number.
        """
        found = np.full(self.offsets[-1], np.iinfo(np.int64).max)
        row, place, first = np.arange(len(self.offsets) - 1), self.offsets[1:].copy(), self.offsets[:-1]
        step = 0
        while len(row):
            run = np.searchsorted(self.start, row, "right") - 1
            if step >= self.width:
                found[place] = self.earliest[run]
            going = place > first
            row, place, first, run = row[going], place[going], first[going], run[going]
            row = self.target[run] + row - self.start[run]
            place, step = place - 1, step + 1
        return found

