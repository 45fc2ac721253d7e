"""Joins: point-in-time (as-of) lookups, star joins and orphan detection.

Dimension sides are broadcast only after their row count has been measured
against a limit; the measured side is checkpointed first, so the count is a
proven bound and the dimension is not recomputed for the join. Beyond the
limit the join shuffles on the natural key, and keys of the fact side that
are hot (more rows than ``hot_key_rows``) are salted: their fact rows are
spread over ``salt_buckets`` tasks and the few dimension versions of those
keys are replicated to each bucket, so one hot key never lands in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.cleaning import col
from quayside.session import shared_dir

# Row limit for broadcasting a measured dimension side (about 100 MB of keys).
BROADCAST_MAX_ROWS = 2_000_000
# Fact rows per key above which a key is salted on the shuffle path.
HOT_KEY_ROWS = 5_000_000
SALT_BUCKETS = 64

FAR_FUTURE = "9999-12-31"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    The plan is cached while the checkpoint is written, so it runs once; the
    result is then read from the checkpoint files, which survive the loss of
    any executor.
    """
    shared_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out


def within_rows(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` holds at most ``max_rows`` rows (counting stops just past the limit).

    Meant for cheap inputs such as a table scan, whose row count Parquet
    answers from file footers; a derived side is bounded by its source.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def measured(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> tuple[DataFrame, bool]:
    """Materialise a derived side and tell whether it is small enough to broadcast."""
    df = materialize(df)
    return df, within_rows(df, max_rows)


FAR_PAST = "0001-01-01"


def key_ranges(dim: DataFrame, key: str, sk: str, payload: Sequence[str] = (),
               prefix: str = "_d", open_start: bool = False) -> DataFrame:
    """Narrow a history to (key, valid_from, valid_to, sk, payload...) for lookups.

    Undated versions and empty intervals can never match and are dropped; an
    open end becomes 9999-12-31. With ``open_start`` each key's earliest
    version also covers every earlier date, so facts older than the first
    recorded change still find a version.
    """
    live = dim.where(F.col("valid_from").isNotNull()
                     & (F.col("valid_to").isNull() | (F.col("valid_to") >= F.col("valid_from"))))
    start = F.col("valid_from")
    if open_start:
        first = F.min("valid_from").over(Window.partitionBy(key))
        start = F.when(F.col("valid_from") == first, F.lit(FAR_PAST).cast("date")).otherwise(start)
    return (live
            .select(F.col(key).alias(f"{prefix}_key"),
                    start.alias(f"{prefix}_from"),
                    F.coalesce(F.col("valid_to"), F.lit(FAR_FUTURE).cast("date")).alias(f"{prefix}_to"),
                    F.col(sk).alias(f"{prefix}_sk"),
                    *[F.col(p).alias(f"{prefix}_{p}") for p in payload]))


def hot_keys(fact: DataFrame, columns: Sequence[str], hot_key_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """(key_column, key): values that more than ``hot_key_rows`` rows hold in a column, from one pass over the fact.

    There are at most rows / ``hot_key_rows`` of them per column. They are computed at once, so
    joins that use them don't read the fact again.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("key_column"), F.col(c).alias("key")) for c in columns])
    counted = (fact.select(F.inline(pairs)).where(F.col("key").isNotNull())
               .groupBy("key_column", "key").agg(F.count(F.lit(1)).alias("rows")))
    return materialize(counted.where(F.col("rows") > hot_key_rows).drop("rows"))


def point_in_time_join(fact: DataFrame, ranges: DataFrame, fact_key: str | Column,
                       at: str | Column, out: str, payload: Sequence[str] = (),
                       prefix: str = "_d", small: bool | None = None,
                       hot_key_rows: int = HOT_KEY_ROWS,
                       salt_buckets: int = SALT_BUCKETS,
                       hot: DataFrame | None = None) -> DataFrame:
    """Left as-of join: add ``out`` = the sk of the version valid at date ``at``.

    ``ranges`` comes from ``key_ranges``. The fact keeps its grain: NULL key,
    NULL date or no matching version give NULL. ``payload`` columns of the
    matching version are added under their own names. A chain of lookups should
    share one ``hot`` (see ``hot_keys``) of the fact before the first of them;
    without it each lookup counts its own keys, and repeats the joins before it.
    """
    if small is None:
        ranges, small = measured(ranges)
    k, f, t, s = (f"{prefix}_key", f"{prefix}_from", f"{prefix}_to", f"{prefix}_sk")
    fk, at_c = col(fact_key), col(at)
    renames = {s: out, **{f"{prefix}_{p}": p for p in payload}}
    keep = [F.col(c) for c in fact.columns] + [F.col(a).alias(b) for a, b in renames.items()]
    if small:
        cond = (fk == F.col(k)) & (at_c >= F.col(f)) & (at_c <= F.col(t))
        return fact.join(F.broadcast(ranges), cond, "left").select(*keep)
    # Shuffle path with salting of hot fact keys.
    salt = f"{prefix}_salt"
    column = fact_key if isinstance(fact_key, str) else "key"
    if hot is None:
        hot = hot_keys(fact.select(fk.alias(column)), [column], hot_key_rows)
    hot = hot.where(F.col("key_column") == column).select(F.col("key").alias(k), F.lit(True).alias(f"{prefix}_hot"))
    fact_s = (fact.join(F.broadcast(hot), fk == F.col(k), "left")
              .withColumn(salt, F.when(F.col(f"{prefix}_hot") | fk.isNull(), F.pmod(
                  F.xxhash64(*[F.col(c) for c in fact.columns]), F.lit(salt_buckets)).cast("int"))
                          .otherwise(F.lit(0)))
              .drop(k, f"{prefix}_hot"))
    ranges_s = (ranges.join(F.broadcast(hot), k, "left")
                .withColumn(salt, F.explode(F.when(F.col(f"{prefix}_hot"),
                                                   F.sequence(F.lit(0), F.lit(salt_buckets - 1)))
                                            .otherwise(F.array(F.lit(0)))))
                .drop(f"{prefix}_hot")
                .withColumnRenamed(salt, f"{salt}_r"))
    cond = ((fk == F.col(k)) & (F.col(salt) == F.col(f"{salt}_r"))
            & (at_c >= F.col(f)) & (at_c <= F.col(t)))
    return fact_s.join(ranges_s, cond, "left").select(*keep)


def star_join(fact: DataFrame, dim: DataFrame, on: str, columns: Sequence[str],
              max_rows: int = BROADCAST_MAX_ROWS, known_small: bool | None = None) -> DataFrame:
    """Left equi-join of selected dimension columns onto a fact; unmatched facts stay.

    The dimension side (``on`` plus ``columns``) is measured and broadcast when
    it is within ``max_rows``; otherwise Spark shuffles both sides.
    ``known_small`` skips the measurement when the caller has a bound: True
    for sides bounded by construction (a calendar of a fixed number of
    years) or by their source table's row count, False to force a shuffle.
    """
    side = dim.select(on, *columns).where(F.col(on).isNotNull())
    if known_small is not None:
        return fact.join(F.broadcast(side) if known_small else side, on, "left")
    side, small = measured(side, max_rows)
    return fact.join(F.broadcast(side) if small else side, on, "left")


def orphan_keys(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Distinct non-NULL child values with no parent row, with the rows holding each.

    The child is pre-aggregated per value (map-side combine) before the anti
    join, so a hot value costs one row in the shuffle.
    """
    per_value = (child.where(F.col(child_col).isNotNull()).groupBy(child_col)
                 .agg(F.count(F.lit(1)).alias("rows")))
    parents = parent.select(F.col(parent_col).alias("_parent")).where(F.col("_parent").isNotNull()).distinct()
    return per_value.join(parents, per_value[child_col] == parents["_parent"], "left_anti")
