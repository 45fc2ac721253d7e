"""Near-equal embeddings: the same links as by comparing all vectors, and sound estimates."""

from __future__ import annotations

import numpy as np
import pytest

from quayside.llm.embeddings import code, estimate, near_equal, rotation


def expected(rows, cosine=0.93):
    """Links and groups by comparing all pairs of a label."""
    sound = [(i, np.array(v, float), x) for i, v, x in rows if v and x is not None and None not in v
             and np.isfinite(v).all() and np.any(v)]
    links = {i: set() for i, _, _ in rows}
    for label in {x for _, _, x in sound}:
        ids = [i for i, _, x in sound if x == label]
        units = np.array([v / np.linalg.norm(v) for _, v, x in sound if x == label])
        for a, b in zip(*np.nonzero(units @ units.T >= cosine), strict=True):
            if a != b:
                links[ids[a]].add(ids[b])
    out = {}
    for i in sorted(links):
        if i not in out:
            group, todo = {i}, [i]
            while todo:
                new = links[todo.pop()] - group
                group |= new
                todo += new
            out |= {j: (len(links[j]), min(group)) for j in group}
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_given_vectors(spark, data_dir, folder):
    df = spark.read.parquet(f"{data_dir}/{folder}/embeddings.parquet")
    rows = [(r.vec_id, r.embedding, r.label) for r in df.collect()]
    assert {r.vec_id: (r.n_links, r.component_id) for r in near_equal(df).collect()} == expected(rows)


def test_copies_borderline_pairs_and_odd_rows(spark):
    # Made up for the test: copies, scaled copies, pairs around the wanted cosine, and vectors that match nothing.
    rng = np.random.default_rng(4)
    rows = []
    for cosine in np.linspace(0.85, 0.99, 60):
        x, y = np.linalg.qr(rng.normal(size=(48, 2)))[0].T
        rows += [x, cosine * x + np.sqrt(1 - cosine**2) * y]
    rows = [(i, v.tolist(), i % 2 // 2) for i, v in enumerate(rows + [rows[0]] * 30 + [rows[1] * 3] * 5)]
    bad = [None, [], [0.0] * 48, [float("nan")] * 48, [None] * 48, [float("inf")] + [0.0] * 47]
    rows += [(1000 + i, v, 0) for i, v in enumerate(bad * 2)] + [(2000, rows[0][1], None), (2001, rows[0][1], 1)]
    df = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, kept string")
    got = near_equal(df).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == expected(rows)
    assert all(r.kept == (r.vec_id == r.component_id) for r in got) and len(got) == len(rows)
    assert near_equal(df.limit(0)).count() == 0


def test_estimates_are_unbiased_and_within_their_spread():
    rng = np.random.default_rng(7)
    a, b = (x / np.linalg.norm(x) for x in rng.normal(size=(2, 64)))
    b = 0.8 * a + 0.6 * (b - a @ b * a) / np.linalg.norm(b - a @ b * a)
    errors = []
    for seed in range(600):
        turn = rotation(64, seed)
        bits, factor = code(a[None] @ turn)
        got, spread = estimate(bits, factor, b[None] @ turn)
        errors.append((got[0] - 0.8, (got[0] - 0.8) / spread[0]))
    bias, scaled = np.array(errors).T
    assert abs(bias.mean()) < 0.015 and scaled.std() < 1.1
