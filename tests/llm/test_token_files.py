"""Token files: ids survive the round trip through words, blocks and files."""

from __future__ import annotations

import os
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm.subwords import Subwords
from quayside.llm.token_files import SELECTORS, decode, encode, read_tokens, write_tokens

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@settings(max_examples=200, deadline=None)
@given(st.lists(st.one_of(st.just(0), st.integers(0, 1), st.integers(0, 300), st.integers(0, 2**64 - 1)), max_size=400))
def test_ids_survive(ids):
    ids = np.array(ids, np.uint64)
    assert np.array_equal(decode(encode(ids), len(ids)), ids)


def test_words_hold_as_many_ids_as_their_widths_allow():
    for count, bits in SELECTORS[1:]:
        ids = np.full(count * 50, (1 << bits) - 1, np.uint64)
        assert len(encode(ids)) == 50
        assert np.array_equal(decode(encode(ids), len(ids)), ids)
    assert len(encode(np.full(10, 2**63, np.uint64))) == 20


def test_documents_survive_in_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("quayside.llm.token_files.BLOCK_IDS", 50)
    # Made up for the test: nulls, an empty text, a repeated doc_id and a text that fills a block by itself.
    rows = [(7, "some words", "x"), (3, None, "x"), (5, "", "x"), (5, "again", "x"), (None, "no id", "x"),
            (1, "long text " * 200, "x"), *[(i, f"text {i}", "x") for i in range(10, 90)]]
    df = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string").repartition(5)
    write_tokens(df, WORDS, f"{tmp_path}/t")
    got = sorted(read_tokens(spark, f"{tmp_path}/t", with_ids=True).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted((r[0] for r in rows), key=lambda x: (x is not None, x))
    assert [r.start for r in got] == np.cumsum([0, *[r.n_tokens for r in got[:-1]]]).tolist()
    encoder = Subwords(WORDS)
    expected = sorted((r[0] or 0, [*encoder.encode(r[1]).tolist(), 1]) for r in rows)
    assert sorted((r.doc_id or 0, np.frombuffer(r.ids, "<u4").tolist()) for r in got) == expected
    assert all(r.ids_crc32 == zlib.crc32(r.ids) and 4 * r.n_tokens == len(r.ids) for r in got)


def test_empty_table(spark, tmp_path):
    write_tokens(spark.createDataFrame([], "doc_id long, text string"), WORDS, f"{tmp_path}/t")
    assert read_tokens(spark, f"{tmp_path}/t").count() == 0
