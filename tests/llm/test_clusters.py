"""Clusters over blocks of vectors: the same as by comparing every vector with every centroid."""

from __future__ import annotations

import hashlib
import itertools

import numpy as np
import pytest

from quayside.llm.clusters import candidates, clustered, hilbert, nearest


def expected(rows, clusters, rounds, size, scale, seed):
    """(vec_id, cluster, distance, centroid) by plain whole-number k-means."""
    kept = [(i, [int(np.floor(np.float64(x) * scale)) for x in v]) for i, v in rows
            if v is not None and len(v) == size and None not in v and np.isfinite(v).all()]
    first = sorted(kept, key=lambda r: (r[0] is None, hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest()))
    centroids = [v for _, v in first[:clusters]]

    def near(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(near(v)[1], []).append(v)
        for n, g in groups.items():
            centroids[n] = [sum(x) // len(g) for x in zip(*g)]
    return sorted(((i, near(v)[1], near(v)[0], centroids[near(v)[1]]) for i, v in kept), key=str)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_given_vectors(spark, data_dir, folder):
    df = spark.read.parquet(f"{data_dir}/{folder}/embeddings.parquet")
    rows = [(r.vec_id, r.embedding) for r in df.collect()]
    got = sorted(map(lambda r: tuple(r), clustered(df, 10, 3, 64, seed=2).collect()), key=str)
    assert got == expected(rows, 10, 3, 64, 256, 2)


def test_ties_copies_large_numbers_and_odd_rows(spark):
    # Made up for the test: a grid with many equal distances, a heap of copies, and vectors that are left out.
    rng = np.random.default_rng(5)
    rows = [(i, v) for i, v in enumerate(rng.integers(-3, 4, (700, 3)).astype(float).tolist())]
    rows += [(1000 + i, [1.0, 1.0, 1.0]) for i in range(600)] + [(5, [9.5, -0.001, 3e5])] * 2 + [(None, [0.5, 0.5, 0.5])]
    bad = [None, [], [1.0, 2.0], [1.0, None, 2.0], [1.0, float("nan"), 0.0], [float("inf"), 0.0, 0.0]]
    rows += [(2000 + i, v) for i, v in enumerate(bad)]
    df = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, cluster int")
    got = sorted(map(lambda r: tuple(r), clustered(df, 7, 4, 3, scale=256, seed=1).collect()), key=str)
    assert got == expected(rows, 7, 4, 3, 256, 1)
    assert {r.cluster for r in clustered(df.limit(3), 7, 2, 3).collect()} <= {0, 1, 2}
    assert clustered(df.limit(0), 7, 2, 3).count() == 0


def test_curve_visits_neighbours():
    cube = np.array(list(itertools.product(range(8), repeat=3)))
    place = hilbert(cube, 3)
    assert sorted(place) == list(range(512))
    assert (np.abs(np.diff(cube[np.argsort(place)], axis=0)).sum(1) == 1).all()


def test_no_nearest_centroid_is_ruled_out():
    rng = np.random.default_rng(8)
    for _ in range(200):
        x, centroids = rng.integers(-9, 9, (20, 4)), rng.integers(-30, 30, (12, 4))
        assert set(nearest(x, centroids)[0]) <= set(candidates(x.min(0), x.max(0), centroids))
