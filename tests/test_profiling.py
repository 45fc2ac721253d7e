"""Profiling operators on hand-built rows: orphans, flags, duplicates and distinct counts."""

from __future__ import annotations

from pyspark.sql import functions as F

from quayside.operators.joins import orphan_keys
from quayside.operators.profiling import distinct_count, duplicate_keys, flag_counts


def test_orphan_keys_count_values_and_rows(spark):
    child = spark.createDataFrame([("a",), ("a",), ("x",), ("x",), ("y",), (None,)], "k string")
    parent = spark.createDataFrame([("a",), ("b",), (None,)], "id string")
    got = {r.k: r.rows for r in orphan_keys(child, "k", parent, "id").collect()}
    assert got == {"x": 2, "y": 1}


def test_flag_counts_treat_null_as_false(spark):
    df = spark.createDataFrame([(1,), (-1,), (None,)], "v int")
    r = flag_counts(df, "total", {"negative": F.col("v") < 0}).first()
    assert (r.total, r.negative) == (3, 1)


def test_duplicate_keys_and_distinct_count(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("a", 2), (None, 3), (None, 3), ("b", 4)],
                               "k string, v int")
    got = {r.key_value: (r.occurrences, r.distinct_images) for r in duplicate_keys(df, "k").collect()}
    assert got == {"a": (3, 2), None: (2, 1)}
    surplus = sum(o - 1 for o, _ in got.values())
    assert surplus == df.count() - df.agg(distinct_count(df, ["k"])).first()[0]
