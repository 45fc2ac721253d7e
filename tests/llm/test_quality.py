"""Line quality: exact marginals, accuracy on held-out labels, and defined scores for odd texts."""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa

from quayside.llm import jobs
from quayside.llm.quality import FEATURES, Field, lines, score, train


def test_marginals_agree_with_all_labellings():
    rng = np.random.default_rng(0)
    x = lines(pa.array(["a b\nC D!\n\n1 2 3", "one", "", "x\ny\nz"]))
    assert np.diff(x.first).tolist() == [4, 1, 1, 3]
    field = Field(rng.normal(size=FEATURES), rng.normal(size=(2, 2)))
    good, pairs = field.marginals(x)
    expected_pairs = np.zeros((2, 2))
    for a, b in itertools.pairwise(x.first):
        unary, total, by_line, by_pair = x.features[a:b] @ field.weights, 0, np.zeros(b - a), np.zeros((2, 2))
        for states in itertools.product((0, 1), repeat=int(b - a)):
            p = np.exp(unary @ np.array(states) + sum(field.follow[s, t] for s, t in itertools.pairwise(states)))
            total += p
            by_line += p * np.array(states)
            for s, t in itertools.pairwise(states):
                by_pair[s, t] += p
        assert np.allclose(good[a:b], by_line / total)
        expected_pairs += by_pair / total
    assert np.allclose(pairs, expected_pairs)


def test_features_do_not_depend_on_the_batch():
    texts = ["Same line\nsame line\nOTHER | 12", None, "é é é\n", "", "tail"]
    whole = lines(pa.array(texts))
    for i, t in enumerate(texts):
        alone = lines(pa.array([t], pa.string()))
        assert np.allclose(alone.features, whole.features[whole.first[i]:whole.first[i + 1]])


def test_held_out_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    got = jobs.document_quality(spark, folder).where("held_out").join(labels, "doc_id").toPandas()
    assert (got.predicted == got.quality).mean() > 0.97
    assert got[got.quality == 1].predicted.mean() > 0.99


def test_odd_rows(spark):
    # Made up for the test: nulls, repeated rows, a text of many lines and a column that clashes with a result's.
    rows = [(1, None, "x"), (2, "", "x"), (3, "fine words here", "x"), (3, "fine words here", "x"), (None, "no id", "x"),
            (4, "line\n" * 20_000, "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(3, 1), (4, 0), (9, 1), (None, 1), (1, None)], "doc_id long, label int")
    got = score(df, train(df, labels)).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    assert score(df, train(df, labels.limit(0))).count() == len(rows)
    assert score(df.limit(0), Field(np.zeros(FEATURES), np.zeros((2, 2)))).count() == 0
