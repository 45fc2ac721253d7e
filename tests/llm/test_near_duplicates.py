"""Near duplicates: the same groups as by comparing all pairs, on given and on built documents."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from quayside.llm.near_duplicates import _sets, near_duplicates, sketch, worth_confirming

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(rows, size, percent=80):
    """Groups by comparing all pairs that share a shingle."""
    sets, holders = {}, {}
    for i, text in rows:
        w = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in WORD.findall(text or "")]
        sets[i] = {tuple(w[j:j + size]) for j in range(len(w) - size + 1)} or ({tuple(w)} if w else set())
        for s in sets[i]:
            holders.setdefault(s, []).append(i)
    group = {i: i for i in sets}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for a in sets:
        for b in {b for s in sets[a] for b in holders[s] if b < a}:
            both = len(sets[a] & sets[b])
            if 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                x, y = sorted((top(a), top(b)))
                group[y] = x
    return {i: (len(sets[i]), top(i)) for i in sets}


def got(df, size):
    rows = near_duplicates(df, size=size).collect()
    assert len(rows) == df.count()
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)
    return {r.doc_id: (r.n_shingles, r.component_id) for r in rows}


@pytest.mark.parametrize("size", [4, 5])
def test_given_documents(spark, medium, size):
    df = spark.read.parquet(f"{medium}/documents.parquet")
    rows = [(r.doc_id, r.text) for r in df.select("doc_id", "text").collect()]
    assert got(df, size) == expected(rows, size)


def test_large_groups_chains_and_odd_rows(spark):
    # Made up for the test: exact copies, a chain of edits whose ends differ, borderline pairs and texts without words.
    rng = random.Random(3)
    base = [f"w{rng.randrange(500)}" for _ in range(120)]
    texts = [" ".join(base)] * 40
    for _ in range(120):
        w = list(base)
        for _ in range(rng.randrange(1, 7)):
            w[rng.randrange(len(w))] = f"x{rng.randrange(10**6)}"
        texts.append(" ".join(w))
    for i in range(40):
        base = [*base[3:], f"c{i}a", f"c{i}b", f"c{i}c"]
        texts.append(" ".join(base))
    texts += [None, "", " \n", "one", "One", "one two", "a b c d", "A  b\nc d", None]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, kept string")
    assert got(df, 4) == expected(rows, 4)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_sketches_merge_and_tell_overlaps_apart():
    words = [f"w{i}" for i in range(3000)]
    parts = pa.array([" ".join(words[:1000]), " ".join(words[1000:2000]), " ".join(words[:2000]), " ".join(words[100:1100])])
    found, first = _sets(parts, 1)
    s = sketch(found, first)
    assert np.array_equal(np.maximum(s[0], s[1]), s[2])
    n = np.diff(first).astype(float)
    assert worth_confirming(s[[0]], s[[3]], n[[0]], n[[3]], 0.8).all()
    assert worth_confirming(s[[0]], s[[0]], n[[0]], n[[0]], 0.8).all()
    assert not worth_confirming(s[[0]], s[[1]], n[[0]], n[[1]], 0.8).any()
