"""Embedding links, page text and token files against direct versions."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest

from strata.llm.embedding_dedup import link_vectors
from strata.llm.html_extract import BELIEFS, extract_text, main_text
from strata.llm.id_coder import read_segment, write_segment
from strata.llm.token_files import read_token_files, write_token_files
from strata.llm.word_encoder import WordEncoder


def test_links_match_all_pairs(spark):
    rng = np.random.default_rng(8)
    base = rng.standard_normal((60, 32))
    vectors = np.concatenate([base, base[:25] + 0.2 * rng.standard_normal((25, 32)), base[:5]])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(200, None), (201, [0.0] * 32), (202, [float("nan")] * 32), (203, [1.0, None]), (204, [])]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    near |= (vectors[:, None] == vectors).all(axis=2)
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in link_vectors(df).collect()}
    assert [got[i].n_links for i in range(len(rows))] == (near.sum(axis=1) - 1).tolist()
    reach = np.linalg.matrix_power(near.astype(float), 8) > 0
    assert [got[i].component_id for i in range(len(rows))] == reach.argmax(axis=1).tolist()
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i, _ in odd)
    assert link_vectors(df.limit(0)).count() == 0


# A page made up for the test, with everything that doesn't belong to an article.
PAGE = """<body><header><h1>Site</h1></header><nav><ul><li><a href=a>One</a><li><a href=b>Two</a></ul></nav>
<div class="cookie-notice">We use cookies. Accept them.</div><{0}><h1>Caf&eacute; &amp; more</h1><p>First <b>bold
text</b> of some length, as prose has.<br>And on.<p>Second paragraph, also with words.<script>x("</p>")</script>
<div class="comments"><p>Great article, thanks for it.</p></div></{0}><footer>&copy; by us.</footer></body>"""
TEXT = "Café & more\nFirst bold text of some length, as prose has. And on.\nSecond paragraph, also with words."


def test_page_text(spark):
    assert main_text(PAGE.format("article"), BELIEFS) == TEXT
    rows = [(i, PAGE.format("article")) for i in range(5)] + [(5, PAGE.format("div")), (6, None), (7, ""), (8, "<p")]
    got = {r.row.page_id: r for r in extract_text(spark.createDataFrame(rows, "page_id long, html string")).collect()}
    assert all(got[i].text == TEXT and got[i].n_chars == len(TEXT) for i in range(6))
    assert [got[i].text for i in (6, 7)] == ["", ""]


def test_segments_round_trip_and_damage():
    rng = np.random.default_rng(9)
    for n in (0, 1, 300, 4097):
        ids, lengths = np.minimum(rng.geometric(0.01, n), 65535), np.array([n // 3, n - n // 3])
        data = write_segment(ids, lengths)
        back, same = read_segment(data)
        assert (back == ids).all() and (same == lengths).all()
    for ids in (np.zeros(9000, np.int64), np.arange(9000) % 7, np.repeat(np.arange(120_000), 2)):
        data = write_segment(ids, np.array([len(ids)]))
        assert (read_segment(data)[0] == ids).all()
    assert len(write_segment(np.arange(9000) % 7, np.array([9000]))) < 900  # learned, not only counted
    data = write_segment(rng.geometric(0.01, 9000), np.array([9000]))
    with pytest.raises(ValueError):
        read_segment(data[:-2000] + bytes(2000))


def test_pieces_encode_like_whole_texts():
    """Random strings of everything at which a tokenizer may cut."""
    parts = [" ", "  ", "\n", "\t", "\u3000", "\x1c", "\x85", "\u200b", "\r\n", "a", "b", "word", " the", "7", "!", ".", ",", ":"]
    parts += ["'s", '"', "é", "漢", "😀", "<|endoftext|>"]
    rng = np.random.default_rng(4)
    texts = ["".join(rng.choice(parts, n)) for n in rng.integers(0, 40, 5000)] + [None, "", "x" * 9000]
    encoder = WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids, lengths = encoder.encode(pa.array(texts))
    whole = [encoder.tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]
    assert encoder.by_piece and lengths.tolist() == [len(one) for one in whole]
    assert ids.tolist() == [i for one in whole for i in one]
    again, _ = encoder.encode(pa.array(["new pieces, then known ones", *texts[::-1]]))
    first = encoder.tokenizer.encode("new pieces, then known ones", add_special_tokens=False).ids
    assert again.tolist() == first + [i for one in whole[::-1] for i in one]


def test_token_files(spark, tmp_path):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = [(9, "Some words # here."), (3, None), (4, "Zwölf Größen"), (None, "last"), (7, "")]
    write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path / "ids"), file)
    got = {r.doc: (r.start, r.n_tokens, r.ids_crc32) for r in read_token_files(spark, str(tmp_path / "ids")).collect()}
    tokenizer, start = Tokenizer.from_file(file), 0
    for doc, text in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert got[doc] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
