"""Keyed merges: keep the latest image per key, and merge batches into stored tables.

``latest_per_key`` is an aggregation (``max_by`` over an ordering struct), not a
window, so Spark combines images map-side: a key holding a third of all rows
is reduced inside each task before the shuffle and never gathered in one task.

Stored keyed tables are partitioned by a hash bucket of the key. A merge
rewrites only the buckets a batch touches. The merged rows are written aside
first, and a merge begins by finishing one that was stopped half-way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.keys import content_hash
from quayside.operators.joins import materialize, measured
from quayside.sources.sinks import TableStore

BUCKET = "_key_bucket"
#: The folder that a key's row stays in, in tables that ``merge_latest_at_home`` maintains.
HOME = "_home"


def latest_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[str | Column],
                   tie_break_on_content: bool = True) -> DataFrame:
    """One row per key: the row with the greatest ``order`` values.

    Ties are broken by a hash of the whole row so the choice is the same on
    every run; identical rows collapse.
    """
    keys = [key] if isinstance(key, str) else list(key)
    values = [c for c in df.columns if c not in keys]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    if tie_break_on_content:
        order_cols.append(content_hash(df.columns))
    ordering = F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order_cols)])
    best = F.max_by(F.struct(*[F.col(c) for c in values]), ordering).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, "_best.*").select(*df.columns)


def latest_merged(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: its image with the greatest ``order`` values.

    Images that are still tied count as one, which holds each column's greatest
    non-NULL value, so repeats and row order change nothing.
    """
    values = [c for c in df.columns if c not in (*keys, *order)]
    images = df.groupBy(*keys, *order).agg(*[F.max(c).alias(c) for c in values])
    best = F.max_by(F.struct(*order, *values), F.struct(*order)).alias("_best")
    return images.groupBy(*keys).agg(best).select(*keys, "_best.*").select(*df.columns)


def earliest_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per key: the row with the smallest ``order`` values (ties by row hash)."""
    keys = [key] if isinstance(key, str) else list(key)
    values = [c for c in df.columns if c not in keys]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    order_cols.append(content_hash(df.columns))
    ordering = F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order_cols)])
    best = F.min_by(F.struct(*[F.col(c) for c in values]), ordering).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, "_best.*").select(*df.columns)


def merge_latest(store: TableStore, layer: str, name: str, batch: DataFrame, key: str,
                 order: Sequence[str | Column], buckets: int = 64, earliest: bool = False) -> int:
    """Merge ``batch`` into the stored table keyed by ``key``; the latest image wins.

    With ``earliest`` the image with the smallest ``order`` wins instead.
    Returns the number of rows written. Re-merging rows already merged
    changes nothing, and batch boundaries do not change the result, because
    the winner per key depends only on the set of images seen.
    """
    pick = earliest_per_key if earliest else latest_per_key
    keys = [key] if isinstance(key, str) else list(key)

    def reduce(df: DataFrame, by: list[str]) -> DataFrame:
        return pick(df, by, order)

    return merge_reduce(store, layer, name, batch, keys, reduce, buckets)


def merge_latest_at_home(store: TableStore, layer: str, name: str, batch: DataFrame, key: str,
                         order: Sequence[str], home: Column) -> int:
    """As ``merge_latest``, for tables whose keys get later images soon after the first, if at all.

    A new key's row goes to the folder that ``home`` names, say, a month, and
    stays there whatever images follow. So a merge rewrites only the folders
    that have keys of the batch, not the whole table. ``home`` is text with few
    values. The batch is read several times, so it must come from storage.
    """
    spark, columns = batch.sparkSession, batch.columns
    store.recover(spark, layer, name)
    home = F.coalesce(home, F.lit(""))
    by = [*order, content_hash(columns)]
    incoming = latest_per_key(batch, key, by, tie_break_on_content=False)
    if not store.exists(spark, layer, name):
        return store.swap(incoming.withColumn(HOME, home), layer, name, [HOME])
    stored = store.read(spark, layer, name)
    keys = batch.select(F.col(key).alias("_key"))
    known = stored.select(F.col(key).alias("_key"), F.col(HOME).alias("_kept"))
    known, small = measured(known.join(keys.withColumnRenamed("_key", "_new"), F.expr("_key <=> _new"), "left_semi"))
    homes = batch.select(home.alias(HOME)).union(known.select("_kept")).distinct()
    touched = [r[0] for r in homes.collect()]  # names of folders
    if not touched:
        return 0
    incoming = (incoming.join(F.broadcast(known) if small else known, F.col(key).eqNullSafe(F.col("_key")), "left")
                .withColumn(HOME, F.coalesce("_kept", home)))
    again = incoming.where(F.col("_kept").isNotNull()).select(*columns, HOME)
    merged = latest_per_key(stored.where(F.col(HOME).isin(touched)).select(*columns, HOME).unionByName(again),
                            [key, HOME], by, tie_break_on_content=False)
    new = incoming.where(F.col("_kept").isNull()).select(*columns, HOME)
    return store.swap(merged.select(*columns, HOME).unionByName(new), layer, name, [HOME])


def merge_reduce(store: TableStore, layer: str, name: str, batch: DataFrame, keys: Sequence[str],
                 reduce, buckets: int = 64) -> int:
    """Merge ``batch`` into a keyed stored table with an idempotent per-key reduction.

    ``reduce(df, keys)`` must return one row per key and satisfy
    reduce(reduce(a) + reduce(b)) = reduce(a + b) and reduce(x + x) = reduce(x)
    (latest image, minimum, maximum, logical or), which is what makes
    replays and any batching give the same table. Only the hash buckets the
    batch touches are read and rewritten.
    """
    spark = batch.sparkSession
    store.recover(spark, layer, name)
    keys = list(keys)
    incoming = reduce(batch, keys)
    incoming = incoming.withColumn(
        BUCKET, F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int"))
    if not store.exists(spark, layer, name):
        return store.swap(incoming, layer, name, [BUCKET])
    incoming = materialize(incoming)
    touched = [r[0] for r in incoming.select(BUCKET).distinct().collect()]  # at most `buckets` ints
    if not touched:
        return 0
    stored = store.read(spark, layer, name).where(F.col(BUCKET).isin(touched))
    merged = reduce(stored.select(*incoming.columns).unionByName(incoming), keys + [BUCKET])
    return store.swap(merged.select(*incoming.columns), layer, name, [BUCKET])


def replace_partitions_with(store: TableStore, layer: str, name: str, rows: DataFrame,
                            partition_by: Sequence[str], source: str) -> int:
    """Add ``rows`` to a partitioned table, rewriting only the partitions they touch.

    Stored rows of the touched partitions are kept unless ``rows`` has some of
    the same ``source`` (say, a file), which is what makes re-applying the same
    rows a no-op. The values of the partition columns are broadcast, so these
    must be of a kind that has few values in a batch, such as months.
    """
    spark = rows.sparkSession
    store.recover(spark, layer, name)
    rows = materialize(rows)
    if rows.isEmpty():
        return 0
    parts = rows.select(*[F.col(c).alias(f"_p_{c}") for c in partition_by]).distinct()
    # Partition values may be NULL (a NULL partition folder), so match NULL to NULL.
    cond = None
    for c in partition_by:
        e = F.col(c).eqNullSafe(F.col(f"_p_{c}"))
        cond = e if cond is None else cond & e
    if not store.exists(spark, layer, name):
        return store.swap(rows, layer, name, partition_by)
    stored = store.read(spark, layer, name, rows.schema).join(F.broadcast(parts), cond, "left_semi")
    sources = rows.select(F.col(source).alias("_replaced")).distinct()
    stored = stored.join(sources, F.col(source).eqNullSafe(F.col("_replaced")), "left_anti")
    return store.swap(stored.select(*rows.columns).unionByName(rows), layer, name, partition_by)
