"""Top-k per group without sorting a whole group in one task.

Candidates are first ranked inside (group, hash bucket of the row key)
partitions, keeping at most k per bucket; only those survivors (at most
k * buckets per group) are ranked per group. The result equals a direct
per-group ranking because every row of the true top k is also in the top k
of its own bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    split_on: str, buckets: int = 64, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k per ``group`` by ``order`` (which must be a total order)."""
    bucket = F.pmod(F.xxhash64(F.col(split_on)), F.lit(buckets))
    local = Window.partitionBy(*group, bucket).orderBy(*order)
    survivors = (df.withColumn("_local_rank", F.row_number().over(local))
                 .where(F.col("_local_rank") <= k).drop("_local_rank"))
    glob = Window.partitionBy(*group).orderBy(*order)
    return (survivors.withColumn(rank_col, F.row_number().over(glob).cast("int"))
            .where(F.col(rank_col) <= k))
