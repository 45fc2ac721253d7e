"""Near-equal embedding vectors within a label, by randomly rotated binary codes.

A rotated vector is kept as the signs of its coordinates and one correction
factor, which make an unbiased estimate of its product with any other vector,
with a known spread. Vectors that agree on some run of sign bits meet in a
bucket; there the estimate and its confidence bound tell which pairs could
reach the wanted cosine, and only those are computed from the full vectors.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.components import components
from quayside.llm.tables import stored

#: Chance of missing a pair that has just the wanted cosine.
MISSED = 1e-4
#: A pair is dropped when its estimate lies this many standard deviations below the wanted cosine.
DEVIATIONS = 6.0
#: Vectors that share a bucket by chance, about, in the whole table.
BY_CHANCE = 50


def rotation(size: int, seed: int) -> np.ndarray:
    """A random rotation of vectors of a size."""
    q, r = np.linalg.qr(np.random.default_rng([size, seed]).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def bands(rows: int, cosine: float) -> tuple[int, int]:
    """Bits in a band, which grow with the table, and the number of bands that miss a pair rarely enough."""
    bits = max(4, min(60, round(math.log2(max(rows, 1) / BY_CHANCE + 1))))
    agree = (1 - math.acos(cosine) / math.pi) ** bits
    return bits, math.ceil(math.log(MISSED) / math.log1p(-agree))


def code(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Signs of rotated unit vectors as packed bits, and each vector's product with its own signs."""
    return np.packbits(unit > 0, axis=1), np.abs(unit).sum(1) / math.sqrt(unit.shape[1])


def estimate(bits: np.ndarray, factor: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Products of coded unit vectors with other rotated unit vectors, row by row, and their standard deviations."""
    size = other.shape[1]
    signs = np.unpackbits(bits, axis=1, count=size).astype(np.float32) * 2 - 1
    product = np.einsum("ij,ij->i", signs, other) / math.sqrt(size) / factor
    return product, np.sqrt(np.maximum(1 - factor**2, 0)) / factor / math.sqrt(max(size - 1, 1))


def _units(vectors: pa.Array) -> np.ndarray:
    """Vectors of one size as unit vectors in double precision."""
    x = vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(vectors), -1)
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _coded(distinct: DataFrame, bits: int, n: int) -> DataFrame:
    """A row for each vector and band: the bucket, the code, and the rotated vector in bytes."""
    def run(batches):
        for batch in (b.slice(i, 2000) for b in batches for i in range(0, len(b), 2000)):
            sizes = np.array([len(v) for v in batch["embedding"]])
            for size in np.unique(sizes):
                some = batch.filter(pa.array(sizes == size))
                unit = _units(some["embedding"])
                turned = unit @ rotation(size, 0)
                packed, factor = code(turned)
                scale = np.abs(turned).max(1) / 127
                rounded = np.rint(turned / scale[:, None]).astype(np.int8)
                signs = np.concatenate([unit @ rotation(size, i) > 0 for i in range(1, -(-bits * n // size) + 1)], 1)
                keys = signs[:, :bits * n].reshape(len(some), n, bits) @ (1 << np.arange(bits, dtype=np.int64))
                columns = {"vec_id": some["vec_id"], "label": some["label"],
                           "code": pa.array([p.tobytes() for p in packed], pa.binary()), "factor": pa.array(factor),
                           "rounded": pa.array([r.tobytes() for r in rounded], pa.binary()), "scale": pa.array(scale)}
                for band in range(n):
                    yield pa.RecordBatch.from_pydict(columns | {
                        "band": pa.array(np.full(len(some), band, np.int32)), "size": pa.array(np.full(len(some), size, np.int32)),
                        "bucket": pa.array(keys[:, band])})

    fields = {f.name: f.dataType.simpleString() for f in distinct.schema}
    return distinct.select("vec_id", "label", "embedding").mapInArrow(
        run, f"vec_id {fields['vec_id']}, label {fields['label']}, code binary, factor double, rounded binary, "
             "scale double, band int, size int, bucket long")


def _links(distinct: DataFrame, rows: int, cosine: float) -> DataFrame:
    """Pairs (a, b) of distinct vectors with the wanted cosine."""
    coded = _coded(distinct, *bands(rows, cosine))
    kind = distinct.schema["vec_id"].dataType.simpleString()
    keys = ["label", "size", "band", "bucket"]

    def possible(batches):
        for batch in (b for b in batches if len(b)):
            packed, other = (np.frombuffer(b"".join(batch[c].to_pylist()), t) for c, t in (("code", np.uint8), ("rounded", np.int8)))
            sizes = batch["size"].to_numpy()
            keep = np.zeros(len(batch), bool)
            ends, code_ends = np.cumsum(sizes), np.cumsum((sizes + 7) // 8)
            for size in np.unique(sizes):
                own = np.flatnonzero(sizes == size)
                x = other[(ends[own] - size)[:, None] + np.arange(size)] * batch["scale"].to_numpy()[own, None]
                width = (size + 7) // 8
                got, spread = estimate(packed[(code_ends[own] - width)[:, None] + np.arange(width)],
                                       batch["factor"].to_numpy()[own], x)
                keep[own] = got + DEVIATIONS * spread + 0.02 >= cosine
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    def exact(batches):
        for batch in (b for b in batches if len(b)):
            sizes, keep = np.array([len(v) for v in batch["of_a"]]), np.zeros(len(batch), bool)
            for size in np.unique(sizes):
                own = sizes == size
                x, y = (_units(batch[c].filter(pa.array(own))) for c in ("of_a", "of_b"))
                keep[own] = np.einsum("ij,ij->i", x, y) >= cosine
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    left = coded.select(*keys, F.col("vec_id").alias("a"), "code", "factor")
    right = coded.select(*keys, F.col("vec_id").alias("b"), "rounded", "scale")
    pairs = (left.join(right, keys).where("a < b").select("a", "b", "code", "factor", "rounded", "scale", "size")
             .mapInArrow(possible, f"a {kind}, b {kind}").distinct())
    full = distinct.select("vec_id", "embedding")
    return (pairs.join(full.toDF("a", "of_a"), "a").join(full.toDF("b", "of_b"), "b")
            .mapInArrow(exact, f"a {kind}, b {kind}"))


def near_equal(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """One row per vector (vec_id, embedding, label): vec_id, n_links, component_id, kept.

    Vectors with the same label are linked when their cosine is at least
    ``cosine``. A group is all that links connect; its smallest vec_id names it
    and is kept. Rows without a label and vectors that are null, empty or zero
    or hold a null or non-finite number are linked with nothing. Equal vectors
    are compared once. Expects distinct vec_ids; ignores other columns.
    """
    vectors = vectors.select("vec_id", "embedding", "label")
    sound = vectors.where("""vec_id is not null and label is not null and exists(embedding, x -> x != 0)
        and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))""")
    distinct = stored(sound.groupBy("label", "embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")),
                      "distinct_vectors")
    links = stored(_links(distinct, distinct.count(), cosine), "vector_links")
    both = links.union(links.select("b", "a"))
    near = (both.join(distinct.select(F.col("vec_id").alias("b"), "copies"), "b")
            .groupBy(F.col("a").alias("first")).agg(F.sum("copies").alias("near")))
    groups = components(links).withColumnRenamed("node", "first")
    named = (distinct.withColumnRenamed("vec_id", "first").join(near, "first", "left").join(groups, "first", "left")
             .select("label", "embedding", "first", (F.col("copies") - 1 + F.coalesce("near", F.lit(0))).alias("n_links"),
                     F.coalesce("component", "first").alias("component_id")))
    linked = sound.join(named, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    return (vectors.select("vec_id").join(linked, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
