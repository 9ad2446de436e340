"""Small corpora made up for the tests: random words with copies, shared passages and odd rows."""

from __future__ import annotations

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(rng: random.Random, n: int, vocabulary: int = 400) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}é"[: rng.choice([3, 9])] for _ in range(n)]


def documents(seed: int = 1, n: int = 60) -> list[tuple]:
    """Texts of 0 to 400 words; some are copies, near copies or share a passage; ids are shuffled."""
    rng = random.Random(seed)
    passage = words(rng, 45)
    texts: list[str | None] = [None, "", "   \n\t", "one", "x" * 5000, "a b " * 60, "\x0b".join(words(rng, 30))]
    while len(texts) < n:
        kind = rng.random()
        if kind < 0.25 and len(texts) > 12:
            base = (texts[rng.randrange(7, len(texts))] or "").split(" ")
            if kind < 0.15 and len(base) > 10:
                base[rng.randrange(len(base))] = "changed"
            texts.append(" ".join(base))
        else:
            own = words(rng, rng.randrange(5, 400))
            if kind > 0.6:
                cut = rng.randrange(len(own))
                own = own[:cut] + passage[rng.randrange(10) :] + own[cut:]
            texts.append(rng.choice([" ", "  ", "\n"]).join(own))
    ids = rng.sample(range(1000), len(texts))
    return [(i, t, "en", f"s{i % 3}", None if t is None else len(t)) for i, t in zip(ids, texts)]
