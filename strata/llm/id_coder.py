"""A compact, lossless file format for token ids: context mixing and range coding.

Three models predict the next id. Order 0 is the share of each id in the segment.
Orders 1 and 2 remember, for the last one and two ids, which id followed them and
how often in a row. Each block learns how far to trust such a memory and mixes the
three into one distribution, by which a range coder writes the id. Blocks start
with empty memories and carry a checksum, so any block can be read, or found
damaged, by itself. All blocks of a segment advance together, one numpy step per
id; arithmetic is in integers, so every machine decodes alike.

Segment: "IDS2", number of documents, of ids, of blocks, and size of the packed
shares (u32 each), the documents' lengths (u32 each), the packed shares (distinct
ids, then their shares, u32 each, deflated), then the CRC-32 of each block's ids
and its number of coded words (u32 each), then the coded words (u32). All blocks
have the same number of ids; the last is filled up with the smallest id.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

MAGIC = b"IDS2"
BLOCK = 2048  # ids in a block, at most
LANES = 2048  # blocks that advance together
SLOTS = 1 << 10  # memories per block and order
SHARE_BITS = 20  # shares of order 0 add up to 1 << SHARE_BITS
MIX_BITS = 10  # and the weights of the orders to 1 << MIX_BITS
RATE = 5  # trust moves by 1/32 of its error
# A miss halves a long run and otherwise puts the new id in; a hit lengthens the run.
NEXT_RUN = np.array([run >> 1 if run > 3 else 1 for run in range(16)] + [min(run + 1, 15) for run in range(16)], np.uint32)
U64 = np.uint64
WORD = 0xFFFFFFFF


class Shares:
    """Order 0: what part of the code space each id of a segment has."""

    def __init__(self, ids: np.ndarray, share: np.ndarray):
        if len(ids) and int(share.sum()) != 1 << SHARE_BITS:
            raise ValueError("the shares of the token ids are damaged")
        self.ids, self.share = ids, share.astype(U64)
        self.start = np.cumsum(self.share) - self.share

    @classmethod
    def of(cls, counts: np.ndarray) -> Shares:
        """From how often each id occurs; every id that occurs has a share."""
        ids = np.flatnonzero(counts)
        if len(ids) > 1 << SHARE_BITS - 1:
            raise ValueError(f"a segment holds more than {1 << SHARE_BITS - 1} different ids")
        counts, free = counts[ids], (1 << SHARE_BITS) - len(ids)
        share = 1 + counts * free // max(1, counts.sum())
        if len(ids):
            share[counts.argmax()] += (1 << SHARE_BITS) - share.sum()
        return cls(ids, share)

    def packed(self) -> bytes:
        return zlib.compress(self.ids.astype("<u4").tobytes() + self.share.astype("<u4").tobytes())

    @classmethod
    def unpacked(cls, data: bytes) -> Shares:
        ids, share = np.frombuffer(zlib.decompress(data), "<u4").astype(np.int64).reshape(2, -1)
        return cls(ids, share)


class Mixer:
    """Predicts the next id of every block from its last two. Ids are places in the table of shares."""

    def __init__(self, lanes: int):
        self.memory = np.zeros(2 * lanes * SLOTS, np.uint32)  # id and, in the low 4 bits, its run
        self.slots = np.arange(2 * lanes).reshape(2, lanes) * SLOTS
        runs = np.arange(16)
        self.trust = np.tile((64000 * runs // (runs + 4) + 64).astype(np.int32), 2 * lanes)  # in 1/65536
        self.trusts = np.arange(2 * lanes).reshape(2, lanes) * 16
        self.context = np.zeros((2, lanes), np.int64)
        self.last = np.zeros(lanes, np.int64)

    def predict(self) -> None:
        """Sets the ids guessed by order 2 and 1, their weights, and what is left for order 0."""
        self.at = self.slots + ((self.context >> 15) & (SLOTS - 1))
        known = self.memory[self.at]
        self.guess, self.run = known >> 4, known & 15
        self.trust_at = self.trusts + self.run
        self.trusted = self.trust[self.trust_at]
        two, one = self.trusted >> 16 - MIX_BITS
        one = (1 + (one * ((1 << MIX_BITS) - 2 - two) >> MIX_BITS)) * (self.guess[0] != self.guess[1])
        self.two, self.one = two.astype(U64), one.astype(U64)
        self.rest = (1 << MIX_BITS) - self.two - self.one

    def place(self, ids: np.ndarray, two: np.ndarray, one: np.ndarray, shares: Shares) -> tuple[np.ndarray, np.ndarray]:
        """Start and size of the ids' parts of the code space; ``two`` and ``one`` tell which order guessed right."""
        start, share = shares.start[ids] * self.rest, shares.share[ids] * self.rest
        hits = np.flatnonzero(two | one)
        by_two, after = two[hits], self.rest[hits]
        start[hits] = (after + by_two * self.one[hits]) << SHARE_BITS
        share[hits] = np.where(by_two, self.two[hits], self.one[hits]) << SHARE_BITS
        return start, share

    def learn(self, ids: np.ndarray) -> None:
        hit = self.guess == ids
        self.trust[self.trust_at] = self.trusted + ((hit * np.int32(64064) + np.int32(64) - self.trusted) >> RATE)
        stay = hit | (self.run > 3)
        self.memory[self.at] = (np.where(stay, self.guess, ids.astype(np.uint32)) << 4) | NEXT_RUN[self.run + hit * np.uint32(16)]
        self.context[1] = (ids + 1) * 0x9E3779B1
        self.context[0] = self.context[1] + self.last * 0x85EBCA6B
        self.last = ids + 1


def encode_blocks(ids: np.ndarray, shares: Shares) -> list[bytes]:
    """Codes of blocks of ids, one block per row."""
    lanes, width = ids.shape
    mixer, out = Mixer(lanes), np.zeros((lanes, width + 1), np.uint32)
    low, size, end = np.zeros(lanes, U64), np.full(lanes, 2**64 - 1, U64), np.zeros(lanes, np.int64)
    for column in np.ascontiguousarray(ids.T):
        mixer.predict()
        two, one = mixer.guess == column
        start, share = mixer.place(column, two, one, shares)
        unit = size >> SHARE_BITS + MIX_BITS
        low += unit * start
        size = unit * share
        full = np.flatnonzero(size <= WORD)
        word, low[full], size[full] = _next_word(low[full], size[full])
        out[full, end[full]] = word
        end[full] += 1
        mixer.learn(column)
    out[np.arange(lanes), end] = (low + WORD) >> 32
    return [row[: n + 1].astype("<u4").tobytes() for row, n in zip(out, end.tolist())]


def _next_word(low: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Take the upper word off ranges smaller than a word; one that spans two upper words is cut to the first."""
    word = low >> 32
    size = np.where(word != (low + (size - 1)) >> 32, (WORD + 1) - (low & WORD), size)
    return word, low << 32, size << 32


def decode_blocks(coded: list[np.ndarray], width: int, shares: Shares) -> np.ndarray:
    """The ids of coded blocks of ``width`` ids, one block per row."""
    lanes = len(coded)
    data = np.zeros((lanes, width + 3), U64)
    for row, words in zip(data, coded):
        row[: len(words)] = words
    place = np.repeat(np.arange(len(shares.ids), dtype=np.uint32), shares.share.astype(np.int64))
    mixer, ids = Mixer(lanes), np.zeros((width, lanes), np.int64)
    # ``ahead`` is the code less the low end of the range.
    low, size, end = np.zeros(lanes, U64), np.full(lanes, 2**64 - 1, U64), np.full(lanes, 2)
    ahead = (data[:, 0] << 32) | data[:, 1]
    for k in range(width):
        mixer.predict()
        unit = size >> SHARE_BITS + MIX_BITS
        at = np.minimum(ahead // unit, (1 << SHARE_BITS + MIX_BITS) - 1)
        upper = at >> SHARE_BITS
        two, one = upper >= mixer.rest + mixer.one, upper >= mixer.rest
        column = place[np.where(one, 0, at // mixer.rest).view(np.int64)]
        column = np.where(two, mixer.guess[0], np.where(one, mixer.guess[1], column)).astype(np.int64)
        start, share = mixer.place(column, two, one, shares)
        low += unit * start
        ahead -= unit * start
        size = unit * share
        full = np.flatnonzero(size <= WORD)
        _, low[full], size[full] = _next_word(low[full], size[full])
        ahead[full] = (ahead[full] << 32) | data[full, end[full]]
        end[full] += 1
        mixer.learn(column)
        ids[k] = column
    return ids.T


def write_segment(ids: np.ndarray, lengths: np.ndarray) -> bytes:
    """Ids of whole documents, end to end, in the segment format."""
    counts = np.bincount(ids)
    shares = Shares.of(counts)
    blocks = -(-len(ids) // BLOCK)
    rows = np.zeros(blocks * -(-len(ids) // max(1, blocks)), np.int64)
    rows[: len(ids)] = (np.cumsum(counts > 0) - 1)[ids]
    rows = rows.reshape(blocks, -1) if blocks else rows.reshape(0, 0)
    coded = [code for a in range(0, blocks, LANES) for code in encode_blocks(rows[a : a + LANES], shares)]
    checks = [(zlib.crc32(shares.ids[row].astype("<u4").tobytes()), len(code) // 4) for row, code in zip(rows, coded)]
    packed = shares.packed()
    head = MAGIC + struct.pack("<4I", len(lengths), len(ids), blocks, len(packed))
    return b"".join([head, lengths.astype("<u4").tobytes(), packed, np.array(checks, "<u4").tobytes(), *coded])


def read_segment(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The ids and document lengths of a segment; raises ValueError if a block is damaged."""
    if data[:4] != MAGIC:
        raise ValueError("not a segment of token ids")
    documents, total, blocks, packed = struct.unpack_from("<4I", data, 4)
    lengths = np.frombuffer(data, "<u4", documents, 20).astype(np.int64)
    at = 20 + 4 * documents
    if not blocks:
        return np.zeros(0, np.int64), lengths
    shares = Shares.unpacked(data[at : at + packed])
    checks, sizes = np.frombuffer(data, "<u4", 2 * blocks, at + packed).reshape(blocks, 2).T.astype(np.int64)
    words = np.split(np.frombuffer(data[at + packed + 8 * blocks :], "<u4"), np.cumsum(sizes)[:-1])
    out = []
    for a in range(0, blocks, LANES):
        rows = shares.ids[decode_blocks(words[a : a + LANES], -(-total // blocks), shares)]
        for row, check in zip(rows, checks[a : a + LANES].tolist()):
            if zlib.crc32(row.astype("<u4").tobytes()) != check:
                raise ValueError("a block of token ids is damaged")
        out.append(rows.ravel())
    return np.concatenate(out)[:total], lengths
