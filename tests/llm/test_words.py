"""Word hashes, shingles and remembered subwords agree with plain Python and the tokenizer itself."""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import pytest

from quayside.llm.subwords import Subwords
from quayside.llm.words import shingles, slices, words

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Made up for the test: odd spacing, no words, a null, non-Latin text and one text of many segments.
TEXTS = ["the cat sat on the mat", "The  CAT\tsat\n\non the mat ", "", None, "  \n", "a", "É é\x85x  y", "b a",
         "ab", " ".join(f"w{i % 977}" for i in range(200_000)), "x" * 600_000 + " tail", "the cat sat on the mat"]


def plain(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]


def test_words_are_equal_exactly_where_their_hashes_are():
    got, expected = words(pa.array(TEXTS)), [plain(t) for t in TEXTS]
    assert got.counts().tolist() == [len(x) for x in expected]
    flat = [w for x in expected for w in x]
    by_word = {}
    for word, h in zip(flat, got.hashes.tolist(), strict=True):
        assert by_word.setdefault(word, h) == h
    assert len(set(by_word.values())) == len(by_word)
    assert got.text(1) == "cat"


@pytest.mark.parametrize("size", [1, 4, 5])
def test_shingles_are_equal_exactly_where_their_words_are(size):
    got, first = shingles(words(pa.array(TEXTS)), size)
    by_run = {}
    for i, t in enumerate(TEXTS):
        w = plain(t)
        runs = [tuple(w[j:j + size]) for j in range(len(w) - size + 1)] or ([tuple(w)] if w else [])
        own = got[first[i]:first[i + 1]].tolist()
        assert len(own) == len(runs)
        for run, h in zip(runs, own, strict=True):
            assert by_run.setdefault(run, h) == h
    assert len(set(by_run.values())) == len(by_run)


def test_words_of_a_slice():
    batch = pa.RecordBatch.from_arrays([pa.array(TEXTS)], ["text"])
    parts = list(slices(batch, "text", 1000))
    assert sum(len(p) for p in parts) == len(TEXTS)
    whole = words(batch["text"]).hashes
    assert np.array_equal(np.concatenate([words(p["text"]).hashes for p in parts]), whole)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_remembered_words_give_the_tokenizers_own_ids(name, medium, spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    own = Subwords(path, remembered=2000)
    texts = [r.text for r in spark.read.parquet(f"{medium}/documents.parquet").select("text").limit(150).collect()]
    texts += [t for t in TEXTS if t is None or len(t) < 5000]
    # Made up for the test: contractions, digits, marks, runs of white space and special-token text.
    texts += ["I'll  go\n\n\nThe end \n it's 12345 ok's", " lead", "trail ", "a\n\nB \n\n  c", "é ́x Σας İ",
              "<|endoftext|> x", "日本語 text　wide", "don't\tstop\r\nnow²x½ naïve9", "x\n \n y", "\n \n"]
    for text in texts:
        assert own.encode(text).tolist() == own._tokenizer.encode(text or "", add_special_tokens=False).ids
    for text, ids in zip(texts, own.encode_all(pa.array(texts)), strict=True):
        assert ids.tolist() == own.encode(text).tolist()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_many_texts_are_encoded_by_their_distinct_parts(name):
    own = Subwords(os.path.join(os.environ["TOKENIZER_DIR"], name))
    # Made up for the test: words of letters with and without marks, beside digits, signs and all kinds of white space.
    texts = [f"{a}{b}{c} {a}\n{c}{b} x" for a in ("the", "É", "aİ", "don't", "7") for b in (",", "\n", "  ", "_", "\u0301", "\u3000")
             for c in ("Fox", "ж", "½", "'s", "\u2028", "日本")]
    looked_up = []
    encode_words = own.encode_words
    own.encode_words = lambda pieces: looked_up.extend(pieces) or encode_words(pieces)
    found = own.encode_all(pa.array([*texts, None, "", *texts]))
    assert len(looked_up) == len(set(looked_up))
    expected = [own._tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert [x.tolist() for x in found] == [*expected, [], [], *expected]


def test_new_words_are_encoded_together():
    class Counting:
        calls = 0

        def __init__(self, tokenizer):
            self.tokenizer = tokenizer

        def encode(self, *args, **options):
            self.calls += 1
            return self.tokenizer.encode(*args, **options)

    text = "new" + "".join(f" w{a}{b}é" for a in "abcdefghij" for b in "abcdefghij") + " end."
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        own = Subwords(os.path.join(os.environ["TOKENIZER_DIR"], name))
        expected = own._tokenizer.encode(text, add_special_tokens=False).ids
        own._tokenizer = Counting(own._tokenizer)
        assert own.encode(text).tolist() == expected
        assert own._tokenizer.calls < 10
