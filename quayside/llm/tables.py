"""Intermediate tables in the cluster's shared folder, and sums of arrays over tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quayside.session import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame once and read it back: later steps neither repeat its work nor keep its lineage."""
    path = new_run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def summed(df: DataFrame, partial: Callable[[Iterator[pa.RecordBatch]], list[np.ndarray]]) -> list[np.ndarray]:
    """Add up, over all tasks, arrays whose sizes don't depend on the data.

    Each task reduces its rows to the arrays; the tasks' arrays are then added in
    a tree on the executors, so that the driver gets a few of them only.
    """
    def run(batches):
        arrays = partial(batches)
        yield pa.RecordBatch.from_arrays(
            [pa.array([a.tobytes() for a in arrays], pa.binary()), pa.array([a.dtype.str for a in arrays])],
            ["data", "type"])

    def arrays(rows):
        found = [np.frombuffer(r.data, r.type) for r in rows]
        return [found] if found else []

    def add(a, b):
        return [x + y for x, y in zip(a, b, strict=True)]

    parts = df.mapInArrow(run, "data binary, type string").rdd.mapPartitions(arrays)
    return parts.treeReduce(add, depth=3) if parts.getNumPartitions() else partial(iter(()))
