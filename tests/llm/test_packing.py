"""Packing: the plan is valid and tight, and every piece has one place of its own."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm.packing import pack, plan, sequences
from quayside.llm.subwords import Subwords

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def fewest(lengths: list[int], capacity: int) -> int:
    """The least number of sequences, by trying everything."""
    best = [len(lengths)]

    def go(i, rooms):
        if len(rooms) >= best[0]:
            return
        if i == len(lengths):
            best[0] = len(rooms)
            return
        for r in {*rooms}:
            if r >= lengths[i]:
                j = rooms.index(r)
                go(i + 1, [*rooms[:j], r - lengths[i], *rooms[j + 1:]])
        go(i + 1, [*rooms, capacity - lengths[i]])

    lengths = sorted(lengths, reverse=True)
    go(0, [])
    return best[0]


def used(lengths, capacity):
    """Check that the plan places each piece once, without gaps; return its number of sequences."""
    runs = plan(np.bincount(lengths, minlength=capacity + 1), capacity)
    held, ranks = {}, set()
    for r in runs:
        for i in range(r.count):
            held.setdefault(r.sequence + i // r.copies, []).append((r.offset + i % r.copies * r.length, r.length))
            ranks.add((r.length, r.rank + i))
    assert ranks == {(n, i) for n in set(lengths) for i in range(lengths.count(n))}
    for parts in held.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
    assert sorted(held) == list(range(len(held)))
    return len(held)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 12), max_size=9))
def test_plan_is_near_the_fewest_sequences(lengths):
    n, least = used(lengths, 12), fewest(lengths, 12)
    assert least <= n <= least * 11 / 9 + 1


def test_plan_of_large_pieces_is_the_best():
    """With at most two pieces to a sequence, every choice is a dominating one."""
    rng = np.random.default_rng(1)
    for _ in range(30):
        lengths = rng.integers(34, 100, 9).tolist()
        assert used(lengths, 100) <= fewest(lengths, 100) + (min(lengths) <= 33)


def test_many_pieces_need_hardly_more_than_their_total():
    rng = np.random.default_rng(2)
    lengths = np.minimum(rng.lognormal(6, 1, 30_000).astype(int) + 1, 2048).tolist()
    assert used(lengths, 2048) <= np.ceil(sum(lengths) / 2048) * 1.001 + 1


def test_pieces_hold_the_documents_ids(spark):
    # Made up for the test: a null, an empty, a repeated and a long text, and a column that clashes with a result's.
    texts = [None, "", "two words", "two words", "long text " * 900]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, length string")
    packed = pack(df, BYTES, capacity=64, with_ids=True).cache()
    encoder = Subwords(BYTES)
    for i, text in enumerate(texts):
        own = sorted(packed.where(f"doc_id = {i}").collect(), key=lambda r: r.piece)
        expected = [*encoder.encode(text).tolist(), 0]
        assert [t for r in own for t in np.frombuffer(r.ids, "<u4").tolist()] == expected
        assert [r.start for r in own] == np.cumsum([0, *[r.length for r in own[:-1]]]).tolist()
        assert all(r.length == 64 for r in own[1:]) and all(r.ids_crc32 == zlib.crc32(r.ids) for r in own)
    whole = {r.sequence_id: r.ids for r in sequences(packed).collect()}
    for r in packed.collect():
        assert whole[r.sequence_id][4 * r.offset:4 * (r.offset + r.length)] == r.ids
    assert sum(map(len, whole.values())) == 4 * sum(r.length for r in packed.collect())


def test_empty_table(spark):
    assert pack(spark.createDataFrame([], "doc_id long, text string"), BYTES).count() == 0


@pytest.mark.parametrize("together", [3, 100_000])
def test_one_length_is_ranked_in_several_tasks(spark, monkeypatch, together):
    monkeypatch.setattr("quayside.llm.packing.RANKED_TOGETHER", together)
    df = spark.range(50).selectExpr("id as doc_id", "'same words' as text")
    places = pack(df, BYTES, capacity=10).select("sequence_id", "offset").collect()
    assert len(set(places)) == 50
