"""Token ids of whole texts at the cost of their different words.

A byte-level tokenizer of the usual kind never joins a visible character with a
space after it, nor a letter with a mark after it. So texts are cut there, each
different piece is encoded once, and the ids are dealt back to all its places.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from strata.llm.text import ranges, text_bytes

# ASCII characters that are visible, which a following space never joins.
VISIBLE = np.zeros(256, bool)
VISIBLE[0x21:0x7F] = True
LETTER = np.zeros(256, bool)
LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
SPACE = 0x20
MARKS = ".,:;!?\n"
MARK = np.zeros(256, bool)
MARK[list(MARKS.encode())] = True
JOINED_BYTES = 1 << 16  # pieces are handed to the tokenizer in texts of about this size
KNOWN_PIECES = 1 << 20  # remembered from one column of texts to the next
KNOWN_BYTES = 1 << 25


def cuts_at_spaces(definition: dict) -> bool:
    """Whether a tokenizer's definition lets it encode the pieces of a text one by one."""
    split, added = definition.get("pre_tokenizer") or {}, definition.get("added_tokens") or []
    return (
        split.get("type") == "ByteLevel"
        and split.get("use_regex", True)
        and not split.get("add_prefix_space", True)
        and not any(definition.get(part) for part in ("normalizer", "truncation", "padding"))
        and not definition["model"].get("dropout")
        and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or set(t["content"]) & set(" " + MARKS) for t in added)
    )


class WordEncoder:
    """Encodes columns of texts exactly as the tokenizer in ``file`` encodes each whole text."""

    def __init__(self, file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark fills the cores
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(file)
        with open(file, encoding="utf-8") as definition:
            self.by_piece = cuts_at_spaces(json.load(definition))
        # The vocabulary writes each byte as one character.
        words = self.tokenizer.get_vocab(with_added_tokens=True)
        self.width = np.zeros(max(words.values(), default=0) + 1, np.int64)
        self.width[list(words.values())] = [len(word) for word in words]
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and how many each text has; null is empty."""
        if not self.by_piece:
            return self._encode_each([text or "" for text in texts.to_pylist()])
        data, offsets = text_bytes(texts)
        if not len(data):
            return np.zeros(0, np.int64), np.zeros(len(texts), np.int64)
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = ((data[1:] == SPACE) & VISIBLE[data[:-1]]) | (MARK[data[1:]] & LETTER[data[:-1]])
        cut[offsets] = True
        cuts = np.flatnonzero(cut)
        buffers = [None, pa.py_buffer(cuts), pa.py_buffer(data)]
        pieces = pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, buffers).dictionary_encode()
        which = self._look_up(pieces.dictionary)[pieces.indices.to_numpy()]
        n = self.lengths[which]
        total = np.r_[0, np.cumsum(n)]
        ends = total[np.searchsorted(cuts, offsets)]
        return self.ids[ranges((np.cumsum(self.lengths) - self.lengths)[which], n)], np.diff(ends)

    def _forget(self) -> None:
        self.known = pa.array([], pa.large_binary())
        self.ids, self.lengths = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _look_up(self, pieces: pa.Array) -> np.ndarray:
        """Where each of the different ``pieces`` stands among the known ones; new ones are encoded and added."""
        if len(self.known) > KNOWN_PIECES or self.known.nbytes > KNOWN_BYTES:
            self._forget()
        place = pc.fill_null(pc.index_in(pieces, value_set=self.known), -1).to_numpy(zero_copy_only=False).astype(np.int64)
        new = place < 0
        place[new] = len(self.known) + np.arange(new.sum())
        if new.any():
            added = pieces.filter(pa.array(new))
            ids, lengths = self._encode_pieces(added)
            self.known = pa.concat_arrays([self.known, added])
            self.ids, self.lengths = np.concatenate([self.ids, ids]), np.concatenate([self.lengths, lengths])
        return place

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [np.array(one.ids, np.int64) for one in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.concatenate([np.zeros(0, np.int64), *ids]), np.array([len(one) for one in ids], np.int64)

    def _encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of different pieces. They are joined where the tokenizer would cut again, to save calls."""
        data, offsets = text_bytes(pieces)
        starts, ends = offsets[:-1], offsets[1:]
        apart = np.ones(len(pieces), bool)
        apart[1:] = (data[starts[1:]] != SPACE) | ~VISIBLE[data[ends[:-1] - 1]]
        apart[1:] |= np.diff(starts // JOINED_BYTES) > 0
        joined = np.r_[starts[apart], len(data)]
        raw = data.tobytes()
        ids, _ = self._encode_each([raw[a:b].decode() for a, b in zip(joined[:-1].tolist(), joined[1:].tolist())])
        read = np.cumsum(self.width[ids])
        return ids, np.diff(np.r_[0, np.searchsorted(read, ends, side="right")])


@lru_cache(maxsize=1)
def word_encoder(file: str) -> WordEncoder:
    """The encoder of this Python process, which later tasks find with its known pieces."""
    return WordEncoder(file)
