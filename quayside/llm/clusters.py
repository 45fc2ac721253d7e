"""Exact k-means over integer vectors, with blocks of close vectors along a Hilbert curve.

Vectors are put in order along a Hilbert curve through their main directions,
so that neighbours in the order are close in space, and cut into blocks. Each
block keeps the smallest and largest value of every component, which bounds
its distance to any centroid. Only centroids that could be nearest to some vector of a
block are compared with its vectors; when there is one only, the block's stored
sum is enough. All sums and distances are whole numbers, so the result doesn't
depend on how the vectors are split over tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.tables import stored, summed

#: Components are numbers of at most this size after scaling, so that distances of long vectors fit 64 bits.
LARGEST = 1 << 27
#: Vectors in a block.
BLOCK = 256
#: The curve runs through this many main directions, each cut into 2**BITS steps.
DIRECTIONS, BITS = 6, 10


def hilbert(points: np.ndarray, bits: int) -> np.ndarray:
    """Place of each point (whole coordinates below 2**bits) along a Hilbert curve."""
    x = points.T.astype(np.int64).copy()
    dims, top = len(x), 1 << (bits - 1)
    q = top
    while q > 1:
        low = q - 1
        for i in range(dims):
            set_bit = (x[i] & q) > 0
            swap = np.where(set_bit, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(set_bit, low, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, dims):
        x[i] ^= x[i - 1]
    turn, q = np.zeros_like(x[0]), top
    while q > 1:
        turn ^= np.where((x[-1] & q) > 0, q - 1, 0)
        q >>= 1
    x ^= turn
    place = np.zeros_like(turn)
    for bit in range(bits - 1, -1, -1):
        for i in range(dims):
            place = place << 1 | (x[i] >> bit & 1)
    return place


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.int32).reshape(-1, size).astype(np.int64)


def _whole(vectors: DataFrame, size: int, scale: int) -> DataFrame:
    """(vec_id, vector) of usable vectors, scaled, rounded down, as bytes."""
    def run(batches):
        for batch in (b for b in batches if len(b)):
            x = np.floor(batch["embedding"].flatten().to_numpy(zero_copy_only=False).reshape(-1, size).astype(float) * scale)
            whole = pa.array([row.tobytes() for row in x.astype(np.int32)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["vec_id"], whole], ["vec_id", "vector"])

    usable = vectors.where(F.size("embedding") == size).where(
        f"forall(embedding, x -> x is not null and not isnan(x) and abs(x) < {LARGEST / scale}D)")
    kind = vectors.schema["vec_id"].dataType.simpleString()
    return usable.select("vec_id", "embedding").mapInArrow(run, f"vec_id {kind}, vector binary")


def _along_curve(whole: DataFrame, size: int) -> DataFrame:
    """Add each vector's place along the curve through the directions in which the vectors differ most."""
    def moments(batches):
        n, total, products = np.zeros(1), np.zeros(size), np.zeros(size * size)
        for batch in (b for b in batches if len(b)):
            x = _matrix(batch["vector"], size).astype(float)
            n, total, products = n + len(x), total + x.sum(0), products + (x.T @ x).ravel()
        return [n, total, products]

    n, total, products = summed(whole.select("vector"), moments)
    middle = total / max(n[0], 1)
    spread, axes = np.linalg.eigh(products.reshape(size, size) / max(n[0], 1) - np.outer(middle, middle))
    axes, spread = axes[:, ::-1][:, :DIRECTIONS], np.sqrt(np.maximum(spread[::-1][:DIRECTIONS], 1e-9))

    def run(batches):
        for batch in (b for b in batches if len(b)):
            # Three standard deviations on each side of the middle fill the curve's cube.
            steps = ((_matrix(batch["vector"], size) - middle) @ axes / spread / 6 + 0.5) * (1 << BITS)
            place = hilbert(np.clip(steps, 0, (1 << BITS) - 1).astype(np.int64), BITS)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(place)], [*batch.schema.names, "place"])

    kind = whole.schema["vec_id"].dataType.simpleString()
    return whole.mapInArrow(run, f"vec_id {kind}, vector binary, place long")


def _blocks(ordered: DataFrame, size: int) -> DataFrame:
    """Rows of BLOCK neighbours each: their ids, their vectors, and the bounds and sum of these."""
    kind = ordered.schema["vec_id"].dataType.simpleString()

    def run(batches):
        for batch in (b.slice(i, BLOCK) for b in batches for i in range(0, len(b), BLOCK)):
            x = _matrix(batch["vector"], size)
            row = [x.astype(np.int32), x.min(0), x.max(0), x.sum(0)]
            ids = pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), batch["vec_id"])
            yield pa.RecordBatch.from_arrays([ids, *(pa.array([a.tobytes()], pa.binary()) for a in row)],
                                             ["ids", "vectors", "low", "high", "sum"])

    # The row's hash spreads equal vectors, which share one place, over tasks.
    near = ordered.repartitionByRange("place", F.xxhash64("vec_id", "vector")).sortWithinPartitions("place")
    return near.select("vec_id", "vector").mapInArrow(
        run, f"ids array<{kind}>, vectors binary, low binary, high binary, sum binary")


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Centroids that can be nearest to some vector in a box: none is farther at best than another at worst."""
    least = (np.maximum(np.maximum(low - centroids, centroids - high), 0) ** 2).sum(1)
    most = (np.maximum(np.abs(low - centroids), np.abs(high - centroids)) ** 2).sum(1)
    return np.flatnonzero(least <= most.min())


def nearest(x: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, the first of equally near ones, and its squared distance."""
    if max(np.abs(x).max(), np.abs(centroids).max()) < 1 << 20:
        # Doubles hold these sums exactly, and multiply faster.
        f, c = x.astype(float), centroids.astype(float)
        distance = (f**2).sum(1)[:, None] - 2 * (f @ c.T) + (c**2).sum(1)
    else:
        distance = np.stack([((x - c) ** 2).sum(1) for c in centroids], 1)
    found = distance.argmin(1)
    return found, distance[np.arange(len(x)), found].astype(np.int64)


def _assigned(batch: pa.RecordBatch, centroids: np.ndarray):
    """For each block: its row, its candidate centroids, and its vectors when they have to be compared."""
    size = centroids.shape[1]
    for row in batch.to_pylist():
        some = candidates(*(np.frombuffer(row[c], np.int64) for c in ("low", "high")), centroids)
        yield row, some, np.frombuffer(row["vectors"], np.int32).reshape(-1, size).astype(np.int64)


def _moved(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid as the rounded-down mean of the vectors nearest to it; without vectors it stays."""
    def partial(batches):
        counts, sums = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for batch in batches:
            for row, some, x in _assigned(batch, centroids):
                if len(some) == 1:
                    counts[some[0]] += len(x)
                    sums[some[0]] += np.frombuffer(row["sum"], np.int64)
                else:
                    found = some[nearest(x, centroids[some])[0]]
                    counts += np.bincount(found, minlength=len(centroids))
                    np.add.at(sums, found, x)
        return [counts, sums.ravel()]

    counts, sums = summed(blocks.select("vectors", "low", "high", "sum"), partial)
    return np.where(counts[:, None] > 0, sums.reshape(centroids.shape) // np.maximum(counts, 1)[:, None], centroids)


def clustered(vectors: DataFrame, clusters: int, rounds: int, size: int, scale: int = 256, seed: int = 0) -> DataFrame:
    """Group vectors (vec_id, embedding) of a size around centroids.

    A component x counts as floor(scale * x). The first centroids are the vectors
    whose sha256 of ``seed:vec_id`` in hexadecimal is smallest, in that order.
    Each round gives every vector to its nearest centroid, the first of equally
    near ones, and moves each centroid to the rounded-down mean of its vectors.
    Returns vec_id, cluster, distance (squared) and centroid, an array, after
    one more assignment. Vectors of other sizes, or with components that are
    null, not finite or too large for whole 64-bit distances (2**27 / scale), are left
    out. Repeated rows count as often as they occur; rows without a vec_id take
    part, but come last as first centroids. Fewer vectors than clusters
    make fewer clusters, and none gives no rows. Other columns are ignored.
    """
    whole = stored(_whole(vectors, size, scale), "whole_vectors")
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = whole.orderBy(draw.asc_nulls_last(), "vector").select("vector").limit(clusters).collect()
    kind = vectors.schema["vec_id"].dataType.simpleString()
    if not first:
        return vectors.sparkSession.createDataFrame([], f"vec_id {kind}, cluster int, distance long, centroid array<long>")
    centroids = np.array([np.frombuffer(r.vector, np.int32) for r in first], np.int64)
    blocks = stored(_blocks(_along_curve(whole, size), size), "vector_blocks")
    for _ in range(rounds):
        centroids = _moved(blocks, centroids)

    def run(batches):
        for batch in batches:
            for row, some, x in _assigned(batch, centroids):
                found, distance = nearest(x, centroids[some])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["ids"], batch.schema.field("ids").type.value_type), pa.array(some[found].astype(np.int32)),
                     pa.array(distance)], ["vec_id", "cluster", "distance"])

    out = blocks.select("ids", "vectors", "low", "high").mapInArrow(run, f"vec_id {kind}, cluster int, distance long")
    places = F.array(*(F.array(*(F.lit(int(v)) for v in c)) for c in centroids)).cast("array<array<long>>")
    return out.withColumn("centroid", F.get(places, "cluster"))
