"""Token counts after edits are those of the edited text encoded as a whole."""

from __future__ import annotations

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm.subwords import Subwords
from quayside.llm.token_counts import Tree, recount

BYTES = Subwords(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
TEXT = st.text(st.sampled_from("ab c\n'. s1"), max_size=60)


@settings(max_examples=400, deadline=None)
@given(TEXT, st.lists(st.tuples(st.integers(-1, 70), st.integers(-1, 30), TEXT), max_size=6))
def test_edits_agree_with_encoding_the_whole_text(text, edits):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("quayside.llm.token_counts.LEAF", 5)
        tree = Tree(text, BYTES)
        for start, removed, added in edits:
            tree.edit(start, removed, added)
            start = min(max(start, 0), len(text))
            text = text[:start] + added + text[start + max(removed, 0):]
            assert "".join(tree.leaves) == text and tree.characters[1] == len(text)
            assert tree.tokens[1] == len(BYTES.encode(text))


def test_an_edit_encodes_its_surroundings_only():
    tree = Tree("some words in a long text " * 2000, BYTES)
    tree.edit(20_000, 10, "other words")
    assert 0 < tree.encoded < 1500


def test_odd_rows(spark):
    # Made up for the test: nulls, repeats, an edit of a missing document and a column that clashes with a result's.
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.createDataFrame([(1, "one two", 0), (1, "one two", 0), (2, None, 0), (None, "x", 0), (3, "", 0)],
                                 "doc_id long, text string, n_tokens int")
    edits = spark.createDataFrame([(1, 2, 0, 3, "three"), (1, 1, 3, 99, None), (2, None, 5, None, "new text"), (9, 1, 0, 0, "x"),
                                   (None, 1, 0, 0, "x")], "doc_id long, number int, start int, removed int, added string")
    got = sorted((r.doc_id or 0, r.n_tokens_before, r.n_tokens, r.n_chars) for r in recount(docs, edits, path).collect())
    three = len(BYTES.encode("three"))
    assert got == [(0, 1, 1, 1), (1, 2, three, 5), (1, 2, three, 5), (2, 0, 2, 8), (3, 0, 0, 0)]
    assert recount(docs.limit(0), edits, path).count() == 0
