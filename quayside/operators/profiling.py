"""Profiling operators: duplicate keys, distinct counts, flag counts and file counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.keys import content_hash


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Keys (NULL as one key) occurring in more than one row, with occurrences and distinct images.

    Rows are first reduced to (key, row hash, count), which combines exact
    repeats map-side; the second aggregation then sees one row per image.
    """
    images = (df.withColumn("_image", content_hash(df.columns))
              .groupBy(F.col(key).alias("key_value"), "_image").agg(F.count(F.lit(1)).alias("n")))
    return (images.groupBy("key_value")
            .agg(F.sum("n").cast("long").alias("occurrences"),
                 F.count(F.lit(1)).alias("distinct_images"))
            .where(F.col("occurrences") > 1))


def distinct_count(df: DataFrame, cols: Sequence[str]) -> Column:
    """Aggregate: distinct values of ``cols`` with NULL counted as one value."""
    return F.count_distinct(F.struct(*[F.col(c) for c in cols]))


def flag_counts(df: DataFrame, total: str, flags: dict[str, Column]) -> DataFrame:
    """One row: total rows and rows where each predicate is true."""
    return df.agg(F.count(F.lit(1)).alias(total),
                  *[F.count_if(F.coalesce(p, F.lit(False))).alias(n) for n, p in flags.items()])
