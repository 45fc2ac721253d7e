"""Benchmark leaks: whole, edited and long passages are found, other documents are left alone."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm import jobs
from quayside.llm.decontamination import common_words, leaks


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 4), max_size=12), st.lists(st.integers(0, 4), max_size=12))
def test_common_words(a, b):
    table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
    assert common_words(a, b) == table[-1][-1]


def _shared_runs(docs, items, size=8):
    """Pairs of a document and a benchmark text that share nearly all runs of words."""
    runs = {}
    for item, text in items:
        w = text.lower().split()
        for i in range(len(w) - size + 1):
            runs.setdefault(tuple(w[i:i + size]), set()).add((item, i))
    out = set()
    for doc, text in docs:
        w, found = text.lower().split(), {}
        for i in range(len(w) - size + 1):
            for item, at in runs.get(tuple(w[i:i + size]), ()):
                found.setdefault(item, set()).add(at)
        out |= {(doc, i) for i, at in found.items() if len(at) >= 0.9 * (len(dict(items)[i].split()) - size + 1)}
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_given_documents(spark, data_dir, folder):
    docs, items = ([tuple(r) for r in spark.read.parquet(f"{data_dir}/{folder}/{t}.parquet").select(i, "text").collect()]
                   for t, i in (("documents", "doc_id"), ("benchmark", "item_id")))
    got = {(r.doc_id, r.item_id) for r in jobs.benchmark_leaks(spark, f"{data_dir}/{folder}").collect()}
    verbatim = _shared_runs(docs, items)
    assert len(verbatim - got) <= 0.01 * len(verbatim)
    assert len(got - verbatim) <= 0.01 * len(verbatim)


def test_edited_passages_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr("quayside.llm.decontamination.TOGETHER", 3)
    # Made up for the test: random words; leaks with every eighth word replaced, one of a long passage; nulls and repeats.
    rng = random.Random(5)

    def some(n):
        return [f"w{int(rng.paretovariate(0.5)) % 5000}" for _ in range(n)]

    items = [some(n) for n in (12, 30, 50, 150, 40)]
    docs = [(i, " ".join(some(400))) for i in range(300)]
    for i, item in enumerate(items):
        edited = [f"new{j}" if j % 8 == 3 else w for j, w in enumerate(item)]
        docs.append((1000 + i, " ".join([*some(101), *edited, *some(77)])))
    docs += [(2000, None), (2001, ""), (2002, " ".join(items[1]).upper()), (2002, " ".join(items[1])), (None, "w1 w2")]
    df = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, item_id string")
    texts = [(i, " ".join(x)) for i, x in enumerate(items)] + [(7, None), (8, ""), (9, "w1 w2"), (1, " ".join(items[1]))]
    bench = spark.createDataFrame(texts, "item_id long, text string")
    got = [(r.doc_id, r.item_id) for r in leaks(df, bench).collect()]
    assert sorted(set(got)) == [*((1000 + i, i) for i in range(5)), (2002, 1)]
    assert got.count((2002, 1)) == 2
    assert leaks(df, bench.limit(0)).count() == 0 and leaks(df.limit(0), bench).count() == 0


def _some(rng, n):
    """Made up for the tests: words of which a few are frequent and most are rare."""
    return [f"w{int(rng.paretovariate(0.5)) % 5000}" for _ in range(n)]


def test_a_passage_that_a_third_of_the_documents_share(spark):
    rng = random.Random(6)
    item = _some(rng, 36)
    copied = " ".join([*_some(rng, 120), *item, *_some(rng, 94)])
    docs = [(i, copied if i % 3 == 0 else " ".join(_some(rng, 250))) for i in range(300)]
    docs.append((300, " ".join([*_some(rng, 50), *item, *_some(rng, 50)])))
    bench = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(_some(rng, 36)))], "item_id long, text string")
    got = leaks(spark.createDataFrame(docs, "doc_id long, text string"), bench).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(i, 1) for i in range(0, 301, 3)]


@pytest.mark.parametrize("share", [0.25, 0.3])
def test_passages_whose_rarest_words_are_replaced(spark, share):
    rng = random.Random(7)
    # Made up for the test: every passage is a mix of a few frequent words and many of its own.
    docs = [[f"w{int(rng.paretovariate(0.9)) % 5000}" for _ in range(250)] for _ in range(300)]
    items = [[f"w{int(rng.paretovariate(0.3)) % 5000}" for _ in range(20 + i)] for i in range(40)]
    for i, item in enumerate(items):
        rare = sorted(range(len(item)), key=lambda j: -int(item[j][1:]))[:int(share * len(item) + 1e-9)]
        # The last words tell the answer, of which half must stay.
        rare = [j for j in rare if j < len(item) * 3 // 4 or j % 2]
        docs.append([*docs[i][:101], *(f"new{j}" if j in rare else w for j, w in enumerate(item)), *docs[i][101:]])
    df = spark.createDataFrame([(i, " ".join(d)) for i, d in enumerate(docs)], "doc_id long, text string")
    bench = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in leaks(df, bench).collect()} == {(300 + i, i) for i in range(40)}
