"""Periodic stretches: the same as by trying every start and period."""

from __future__ import annotations

import random

from quayside.llm.periodic import collapsed


def expected(text):
    """Every stretch and what stays of the text, by comparing words at every distance."""
    words, found = (text or "").encode().split(), set()
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(24, 3 * period) and not any(
                    all(words[i] == words[i + p] for i in range(start, start + length - p)) for p in range(1, period)):
                found.add((start, length, period))
            start = end + 1
    drop = {i for start, length, period in found for i in range(start + period, start + length)}
    return sorted(found, key=lambda r: (r[0], r[2])), b" ".join(w for i, w in enumerate(words) if i not in drop).decode()


def test_all_stretches_are_found(spark):
    # Made up for the test: repeated phrases of few and many different words, some broken by a change or nested.
    rng, texts = random.Random(3), []
    for i in range(250):
        letters, words = "ab" if i % 2 else "abcdefgh", []
        for _ in range(rng.randint(1, 4)):
            phrase = rng.choices(letters, k=rng.choice([1, 2, 3, 5, 8, 13, 16, 17, 30, 33, 40]))
            words += (phrase * 12)[:rng.randint(1, 5 * len(phrase) + 20)] + rng.choices(letters, k=rng.randint(0, 6))
        if i % 3 == 0:
            words = words[:60] * 4
        texts.append(rng.choice([" ", "\n\t", " \x0b"]).join(words))
    texts += [None, "", " \n", "word", "a " * 300, " a " * 30, "A a " * 20, texts[0], texts[0]]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "b " * 24, "y"), (None, None, "y"), (3, "b " * 23, "y")]
    df = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = sorted((r.doc_id is None, r.doc_id or 0, [tuple(x) for x in r.runs], r.text) for r in collapsed(df).collect())
    assert got == sorted((i is None, i or 0, *expected(t)) for i, t, _ in rows)
    assert collapsed(df.limit(0)).count() == 0


def test_one_word_a_million_times_is_fast(spark):
    row = collapsed(spark.createDataFrame([(1, "no " * 1_000_000 + "yes no " * 500_000)], "doc_id int, text string")).first()
    assert [tuple(r) for r in row.runs] == [(0, 1_000_000, 1), (999_999, 1_000_001, 2)] and row.text == "no yes"
