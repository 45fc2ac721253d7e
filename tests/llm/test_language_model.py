"""Language model: exact counts, proper chances that don't see ahead, and better held-out scores than counts."""

from __future__ import annotations

import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa

from quayside.llm import jobs
from quayside.llm.attention import PARTS, STEP, Attention
from quayside.llm.language_model import _packed, _unpacked, coded, fit, score
from quayside.llm.subwords import subwords

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_counts_and_held_out_scores(spark, medium, monkeypatch):
    monkeypatch.setattr("quayside.llm.language_model.BLOCK", 200_000)
    texts = {r.doc_id: [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", r.text)]
             for r in spark.read.parquet(f"{medium}/documents.parquet").collect()}
    training = {i for i in texts if zlib.crc32(str(i).encode()) % 5 != 1}
    counts = Counter(w for i in training for w in texts[i])
    total = sum(counts.values()) + len(training)
    rows = jobs.text_likelihood(spark, medium).collect()
    assert {r.doc_id for r in rows} == set(texts)
    for r in rows:
        c = [*(counts[w] for w in texts[r.doc_id]), len(training)]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(c), sum(x > 0 for x in c), total)
        assert r.held_out == (r.doc_id not in training)
        base = sum(math.log10((x + 0.5) / (total + 0.5 * (len(counts) + 2))) for x in c)
        assert math.isclose(r.base_score, base, rel_tol=1e-9)
    held_out = [r for r in rows if r.held_out]
    assert sum(r.score for r in held_out) > 0.98 * sum(r.base_score for r in held_out)


def test_word_numbers_take_little_space_and_come_back():
    numbers = np.random.default_rng(0).integers(0, 300_000, 50_000).astype(np.int32)
    packed = _packed(numbers, np.array([0, 20_000, 20_000, 50_000])).to_pylist()
    assert [len(x) for x in packed] == [80_000, 0, 120_000]
    assert np.array_equal(np.concatenate([_unpacked(x, np.int32) for x in packed]), numbers)
    assert len(pa.compress(b"".join(packed), "lz4_raw", asbytes=True)) < 0.8 * numbers.nbytes
    assert len(pa.compress(numbers.tobytes(), "lz4_raw", asbytes=True)) > 0.9 * numbers.nbytes


def test_attention_is_causal_normal_and_learns():
    rng = np.random.default_rng(0)
    # Made up for the test: two kinds of text, each with ids of its own.
    texts = [rng.integers(0, 20, 150) + 20 * (i % 2) for i in range(120)]
    model = Attention(np.bincount(np.concatenate(texts), minlength=40))
    before = model.log_chances(texts[:10]).mean()
    for _ in range(8):
        parts = np.zeros((40, PARTS), np.float32)
        model.learn(texts, parts)
        assert math.isclose(parts.sum(), sum(map(len, texts)), rel_tol=1e-3)
        model.set_parts(parts)
    after = model.log_chances([t[40:] for t in texts[:10]]).mean()
    assert after > before + 0.4
    text = texts[0]
    whole = model.log_chances([text])
    for cut in (1, 16, 17, 50):
        assert np.allclose(model.log_chances([text[:cut]]), whole[:cut], atol=1e-4)
        chances = model.log_chances([np.append(text[:cut], i) for i in range(40)]).reshape(40, -1)[:, -1]
        assert math.isclose(np.exp(chances).sum(), 1, rel_tol=1e-3)


def test_chances_are_finite_however_strong_the_weights():
    # Made up for the test: weights with which every id repels what it may see.
    text = np.random.default_rng(0).integers(0, 40, 200)
    model = Attention(np.bincount(text, minlength=40))
    model.weights["distance"] -= 200
    model.weights["query"] *= 500
    model.weights["key"] *= 500
    assert np.isfinite(model.log_chances([text])).all()
    model.learn([text], parts := np.zeros((40, PARTS), np.float32))
    assert math.isclose(parts.sum(), 200, rel_tol=1e-3)
    assert np.isfinite(model.learned).all()


def test_odd_rows(spark):
    # Made up for the test: nulls, an empty text, repeats, a word of a no-break space, and a column that clashes.
    rows = [(1, None, True, "x"), (2, "", True, "x"), (3, "some words some", True, "x"), (3, "some words", None, "x"),
            (None, "  other   ", False, "x"), (4, "word " * 30_000, True, "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, training boolean, score string")
    got = score(df, TOKENIZER).collect()
    assert sorted(r.n_tokens for r in got) == [1, 1, 3, 4, 4, 30_001]
    assert all(math.isfinite(r.score) and r.score < 0 for r in got)
    assert score(df.limit(0), TOKENIZER).count() == 0


def test_learns_from_whole_texts(spark):
    # Made up for the test: a long text without spaces between its words, and one word far from its start.
    text = "\t".join(["some", "words"] * 20_000 + ["harbour"] + ["other"] * 5000)
    encoder = subwords(TOKENIZER)
    docs = spark.createDataFrame([(1, text, True, 0)], "doc_id long, text string, training boolean, round int")
    _, starts, ends = fit(coded(docs, TOKENIZER, 3).where("bucket is null"), encoder.vocabulary, len(text))
    size, first = encoder.vocabulary, {w: np.frombuffer(encoder.encode_words([w])[0], encoder.type)[0]
                                       for w in ("some", "words", "harbour", "other")}
    assert len(set(first.values())) == 4
    for word, n in (("some", 20_000), ("words", 20_000), ("harbour", 1), ("other", 5000)):
        assert math.isclose(starts[first[word]], (n + 0.5) / (45_001 + 0.5 * size))
        assert math.isclose(ends[first[word]], (n + 0.5) / (n + 1))


def _plain_chance(model, ids, at):
    """The chance of ids[at], by loops over what the model may see."""
    n, w = len(model.chances), model.weights
    begin = at // STEP * STEP - STEP
    before = [model.vectors[ids[i] if i >= 0 else n] for i in range(begin, at)]
    query = before[-1] @ w["query"]
    force = [math.exp(query @ (v @ w["key"]) + w["distance"][len(before) - 1 - i]) for i, v in enumerate(before)]
    found = sum(f * v for f, v in zip(force, before, strict=True)) / sum(force)
    mix = np.exp(found @ w["value"] + before[-1] @ w["own"])
    return float(mix @ model.chances[ids[at]] / mix.sum())


def test_scores_equal_plain_loops(spark, monkeypatch):
    # Made up for the test; the last word but one of the second text has nothing that the tokenizer knows.
    texts = {1: "The ship left the harbour early, and " * 9, 2: "Containers unloaded \u00a0 quickly", 3: "the the", 4: ""}
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    fitted = []
    monkeypatch.setattr("quayside.llm.language_model.fit", lambda *a: fitted.append(fit(*a)) or fitted[0])
    state = {r.doc_id: r.score for r in score(df.selectExpr("*", "true as training"), TOKENIZER).collect()}
    model, starts, ends = fitted[0]
    encoder = subwords(TOKENIZER)
    own = {i: [w.lower() for w in re.findall(r"[^\x20\x09-\x0D]+", t)] for i, t in texts.items()}
    counts = Counter(w for t in own.values() for w in t)
    below = sum(counts.values()) + 4 + 0.5 * (len(counts) + 2)
    new = (sum(c == 1 for c in counts.values()) + 0.5) / (sum(counts.values()) + 5)
    for i, t in own.items():
        spelled = [np.frombuffer(x, encoder.type).tolist() or [encoder.vocabulary] for x in encoder.encode_words(t)]
        ids, at, total = sum(spelled, []), 0, math.log10(4.5 / below)
        for word, part in zip(t, spelled, strict=True):
            by_count = (counts[word] + 0.5) / below
            if part != [encoder.vocabulary]:
                chances = [_plain_chance(model, ids, at + k) for k in range(len(part))]
                whole = math.prod(chances) * ends[part[-1]] * math.prod(1 - ends[k] for k in part[:-1])
                total += math.log10((1 - new) * min(by_count / starts[part[0]], 1) * chances[0] + new * whole)
            else:
                total += math.log10(by_count)
            at += len(part)
        assert math.isclose(state[i], total, rel_tol=1e-4), i
