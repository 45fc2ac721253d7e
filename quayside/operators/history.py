"""Type-2 slowly changing dimensions (SCD2) and queries over them.

``scd2`` turns every input row into a version of its natural key, ordered by
change date. The ordering runs per (natural key, month of change) with a
small per-month summary stitching months together, so even a key holding a
large share of all rows is spread over many tasks.

Ties among versions dated the same day are broken by a hash of the whole row,
so the order (and therefore each surrogate key) is the same on every run and
under any partitioning. Exact repeats of a row are told apart by their
position among identical rows, which is all that distinguishes them.

The surrogate key hashes the version's identity (natural key, change date,
row content, repeat ordinal), never its position in the history, so a merge
that inserts an earlier version leaves every existing key unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.keys import content_hash, row_hash, stable_key

IDENTITY = "_row_identity"
REPEAT = "_repeat_ordinal"


def with_identity(df: DataFrame, key: str, changed_at: str) -> DataFrame:
    """Add the row-content hash used for tie-breaks and version identity."""
    return df.withColumn(IDENTITY, content_hash([c for c in df.columns]))


def order_versions(df: DataFrame, key: str, changed_at: str, sk: str, tracked: Sequence[str],
                   keep_sk: bool = False, keep_lineage: bool = True) -> DataFrame:
    """Number, date and flag the versions of each key (input carries ``IDENTITY``).

    Versions are ordered by change date (undated first), then by row identity.
    The ordering is split so that a key with very many versions is not
    sorted in one task: one window over (key, month of change) numbers the
    versions inside each month and finds the next change inside it; a
    per-(key, month) summary, at most one row per month, supplies the
    versions of earlier months, the first change of the next month and
    whether a month is the key's last. Rows with an existing ``sk`` keep it
    when ``keep_sk`` is set; others get the identity-derived key.
    """
    bucket = "_change_month"
    d = F.col(changed_at)
    base = df.withColumn(bucket, F.date_trunc("month", d.cast("timestamp")))
    wb = Window.partitionBy(key, bucket).orderBy(d.asc_nulls_first(), F.col(IDENTITY))
    base = base.withColumns({
        "_rn": F.row_number().over(wb),
        "_rank": F.rank().over(wb),
        "_next": F.lead(d).over(wb),
        "_last_in_month": F.lead(F.lit(1)).over(wb).isNull(),
    })
    months = base.groupBy(key, bucket).agg(F.count(F.lit(1)).alias("_n"),
                                           F.min(d).alias("_first_change"))
    wm = Window.partitionBy(key).orderBy(F.col(bucket).asc_nulls_first())
    months = months.select(
        key, bucket,
        F.coalesce(F.sum("_n").over(wm.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_before"),
        F.lead("_first_change").over(wm).alias("_next_month_change"),
        F.lead(F.lit(1)).over(wm).isNull().alias("_last_month"))
    # Months are compared NULL-safely: undated versions form one month of their own.
    m = months.select(*[F.col(c).alias(f"_m{c}") for c in months.columns])
    joined = base.join(m, F.col(key).eqNullSafe(F.col(f"_m{key}"))
                       & F.col(bucket).eqNullSafe(F.col(f"_m{bucket}")), "left")
    repeat = (F.col("_rn") - F.col("_rank")).cast("int")
    new_sk = stable_key(F.col(key), d, F.col(IDENTITY), repeat)
    sk_col = F.coalesce(F.col(sk), new_sk) if keep_sk and sk in df.columns else new_sk
    nxt = F.when(F.col("_last_in_month"), F.col("_m_next_month_change")).otherwise(F.col("_next"))
    cols = [c for c in df.columns if c not in (sk, IDENTITY, REPEAT)]
    lineage = [F.col(IDENTITY), repeat.alias(REPEAT)] if keep_lineage else []
    return joined.select(
        *cols,
        (F.col("_m_before") + F.col("_rn")).cast("int").alias("version_number"),
        d.alias("valid_from"),
        F.date_sub(nxt, 1).alias("valid_to"),
        (F.col("_last_in_month") & F.col("_m_last_month")).alias("is_current"),
        row_hash(tracked).alias("row_hash"),
        sk_col.alias(sk),
        *lineage,
    )


def scd2(df: DataFrame, key: str, changed_at: str, tracked: Sequence[str], sk: str,
         keep_lineage: bool = False, collapse_unchanged: bool = False,
         type1: Sequence[str] = ()) -> DataFrame:
    """Build a type-2 history: one row per input row, each a version of ``key``.

    Adds ``sk``, ``valid_from`` (the change date), ``valid_to`` (the next
    version's change date minus one day, NULL for the last), ``is_current``
    (last version only), ``row_hash`` (MD5 of ``tracked``) and
    ``version_number``. With ``keep_lineage`` the identity columns used by
    ``merge_scd2`` are kept.

    By default every row is a version, even one that repeats its
    predecessor. ``collapse_unchanged`` drops rows whose tracked columns equal
    the previous version's (compared NULL-safely, not by hash), and ``type1``
    columns take the current version's value in every version.
    """
    base = with_identity(df, key, changed_at)
    if collapse_unchanged:
        w = Window.partitionBy(key).orderBy(F.col(changed_at).asc_nulls_first(), F.col(IDENTITY))
        same = None
        for c in tracked:
            eq = F.col(c).eqNullSafe(F.lag(F.col(c)).over(w))
            same = eq if same is None else same & eq
        first = F.lag(F.lit(1)).over(w).isNull()
        base = base.withColumn("_same", same & ~first).where(~F.col("_same")).drop("_same")
    out = order_versions(base, key, changed_at, sk, tracked, keep_lineage=keep_lineage)
    if type1:
        whole = Window.partitionBy(key).orderBy("version_number").rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing)
        out = out.withColumns({c: F.last(F.col(c)).over(whole) for c in type1})
    return out


def merge_scd2(history: DataFrame, batch: DataFrame, key: str, changed_at: str,
               tracked: Sequence[str], sk: str) -> tuple[DataFrame, DataFrame]:
    """Merge new rows into a stored history built with ``keep_lineage=True``.

    Returns ``(affected, touched_keys)``: the recomputed versions of every key
    the batch touches (existing versions keep their surrogate keys) and those
    keys. Rows already present (same identity and repeat ordinal) are skipped,
    so applying a batch twice changes nothing. Only touched keys are shuffled.
    """
    # Identity covers the whole incoming row, exactly as in a full build.
    batch = with_identity(batch, key, changed_at)
    batch = batch.select(*[c for c in history.columns if c in batch.columns])
    rep = Window.partitionBy(key, IDENTITY).orderBy(F.col(IDENTITY))
    batch = batch.withColumn(REPEAT, (F.row_number().over(rep) - 1).cast("int"))
    fresh = batch.join(history.select(key, IDENTITY, REPEAT), [key, IDENTITY, REPEAT], "left_anti")
    touched = fresh.select(key).distinct()
    existing = history.join(touched, key, "left_semi")
    base_cols = [c for c in history.columns
                 if c not in {sk, "version_number", "valid_from", "valid_to", "is_current",
                              "row_hash", REPEAT}]
    combined = (existing.select(*base_cols, sk)
                .unionByName(fresh.select(*base_cols).withColumn(sk, F.lit(None).cast("long"))))
    affected = order_versions(combined, key, changed_at, sk, tracked, keep_sk=True)
    return affected.select(*history.columns), touched


def snapshot_as_of(history: DataFrame, as_of) -> DataFrame:
    """Versions in force on ``as_of``: valid_from <= as_of <= valid_to (open end)."""
    d = F.lit(as_of).cast("date")
    return history.where((F.col("valid_from") <= d)
                         & (F.col("valid_to").isNull() | (F.col("valid_to") >= d)))


def key_history(history: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """All versions of the keys listed in ``keys`` (a one-column DataFrame), semi-joined."""
    return history.join(keys.withColumnRenamed(keys.columns[0], key), key, "left_semi")


def changed_keys(history: DataFrame, by: Sequence[str]) -> DataFrame:
    """Groups of ``by`` with more than one version, with their version counts."""
    return (history.groupBy(*by).agg(F.count(F.lit(1)).alias("versions"))
            .where(F.col("versions") > 1))


def history_summary(history: DataFrame, key: str, name: str) -> DataFrame:
    """Total, current and historical versions; distinct keys; keys with history."""
    per_key = history.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("is_current")).alias("cur"),
    )
    return per_key.agg(
        F.sum("n").cast("long").alias("total_rows"),
        F.sum("cur").cast("long").alias("current_rows"),
        (F.sum("n") - F.sum("cur")).cast("long").alias("historical_rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.count_if(F.col("n") > 1).alias("keys_with_history"),
    ).select(F.lit(name).alias("dimension"), "*")


def integrity(history: DataFrame, key: str, name: str) -> DataFrame:
    """Interval checks of one history: current-version counts, empty, undated, overlaps, gaps.

    Overlaps are counted without emitting pairs: after sorting a key's dated,
    non-empty versions by start, the number of earlier versions still open at
    a version's start is the running count of starts minus the running count
    of ends before it, both computed with windows and one union, never a
    self-join.
    """
    far = F.lit("9999-12-31").cast("date")
    per_key = history.groupBy(key).agg(F.count_if(F.col("is_current")).alias("cur"))
    key_counts = per_key.agg(
        F.count_if(F.col("cur") == 0).alias("keys_without_current"),
        F.count_if(F.col("cur") > 1).alias("keys_with_many_current"),
    )
    flags = history.agg(
        F.count_if(F.col("valid_to") < F.col("valid_from")).alias("empty_intervals"),
        F.count_if(F.col("valid_from").isNull()).alias("undated_versions"),
    )
    dated = (history.where(F.col("valid_from").isNotNull()
                           & (F.col("valid_to").isNull() | (F.col("valid_to") >= F.col("valid_from"))))
             .select(key, F.col("valid_from").alias("s"), F.coalesce("valid_to", far).alias("e")))
    # Events on the day line: a start at s (kind 1), an end after e (kind 0 at e+1).
    # Ends sort before starts on the same day, so a version ending the day
    # before another starts does not overlap it.
    events = (dated.select(key, F.col("s").alias("day"), F.lit(1).alias("kind"))
              .unionByName(dated.select(key, F.date_add("e", 1).alias("day"), F.lit(0).alias("kind"))))
    w = (Window.partitionBy(key).orderBy("day", "kind")
         .rowsBetween(Window.unboundedPreceding, -1))
    open_before = (events.withColumn("starts", F.coalesce(F.sum(F.col("kind")).over(w), F.lit(0)))
                   .withColumn("ends", F.coalesce(F.sum(1 - F.col("kind")).over(w), F.lit(0)))
                   .where(F.col("kind") == 1))
    overlaps = open_before.agg(F.coalesce(F.sum(F.col("starts") - F.col("ends")), F.lit(0))
                               .cast("long").alias("overlapping_pairs"))
    gw = Window.partitionBy(key).orderBy("s", "e")
    gaps = (dated.withColumn("prev_e", F.lag("e").over(gw))
            .agg(F.count_if(F.col("prev_e").isNotNull()
                            & (F.col("s") != F.date_add("prev_e", 1))).alias("gaps")))
    metrics = (key_counts.unionByName(flags, allowMissingColumns=True)
               .unionByName(overlaps, allowMissingColumns=True)
               .unionByName(gaps, allowMissingColumns=True))
    names = ["keys_without_current", "keys_with_many_current", "empty_intervals",
             "undated_versions", "overlapping_pairs", "gaps"]
    return metrics.agg(*[F.coalesce(F.sum(n), F.lit(0)).cast("long").alias(n) for n in names]) \
        .select(F.lit(name).alias("dimension"), *names)
