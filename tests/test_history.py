"""Type-2 history, point-in-time joins and history checks on hand-built rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from quayside.operators.history import integrity, merge_scd2, scd2, snapshot_as_of
from quayside.operators.joins import key_ranges, point_in_time_join
from quayside.plans.merges import merge_account_history, store_account_history
from quayside.plans.model import HISTORIES, VERSION_COLUMNS, Shipping
from quayside.session import new_run_dir
from quayside.sources.sinks import TableStore

D = dt.date


def ordered(rows):
    """Rows as tuples in a total order that tolerates NULLs."""
    return sorted((tuple(r) for r in rows), key=lambda t: tuple((x is None, str(x)) for x in t))


def hist(spark, rows):
    df = spark.createDataFrame(rows, "k string, changed date, tier string")
    return scd2(df, "k", "changed", ["tier"], "sk")


def test_intervals_close_the_day_before_the_next_change(spark):
    h = hist(spark, [("a", D(2022, 1, 1), "Gold"), ("a", D(2023, 11, 15), "Platinum")])
    rows = sorted(h.collect(), key=lambda r: r.version_number)
    assert [(r.valid_from, r.valid_to, r.is_current) for r in rows] == [
        (D(2022, 1, 1), D(2023, 11, 14), False), (D(2023, 11, 15), None, True)]


def test_same_day_versions_and_undated_versions(spark):
    h = hist(spark, [("a", D(2022, 1, 1), "Gold"), ("a", D(2022, 1, 1), "Silver"),
                     ("a", None, "Bronze"), ("b", None, "Bronze"), ("b", None, "Gold")])
    a = sorted([r for r in h.collect() if r.k == "a"], key=lambda r: r.version_number)
    assert a[0].valid_from is None and a[0].valid_to == D(2021, 12, 31)
    assert a[1].valid_to == D(2021, 12, 31)  # empty interval of the earlier same-day version
    assert [r.is_current for r in a] == [False, False, True]
    b = [r for r in h.collect() if r.k == "b"]
    assert sum(r.is_current for r in b) == 1
    checks = integrity(h, "k", "t").first()
    assert checks.keys_without_current == 0 and checks.keys_with_many_current == 0
    assert checks.empty_intervals == 1 and checks.undated_versions == 3


def test_history_is_stable_under_input_order(spark):
    rows = [("a", D(2022, 1, 1), "Gold"), ("a", D(2022, 1, 1), "Silver"), ("a", D(2022, 1, 1), "Gold"),
            ("a", D(2023, 1, 1), "Silver"), ("b", D(2021, 5, 5), "Bronze")]
    one = {tuple(r) for r in hist(spark, rows).collect()}
    other = {tuple(r) for r in hist(spark, list(reversed(rows))).repartition(3).collect()}
    assert one == other
    assert len({r.sk for r in hist(spark, rows).collect()}) == len(rows)


def test_point_in_time_join_boundaries(spark):
    h = hist(spark, [("a", D(2022, 1, 1), "Gold"), ("a", D(2023, 11, 15), "Platinum")])
    sks = {r.tier: r.sk for r in h.collect()}
    facts = spark.createDataFrame(
        [(1, "a", D(2021, 12, 31)), (2, "a", D(2023, 11, 14)), (3, "a", D(2023, 11, 15)),
         (4, "a", None), (5, None, D(2023, 1, 1)), (6, "zz", D(2023, 1, 1))],
        "id int, k string, d date")
    for small in (True, False):
        out = point_in_time_join(facts, key_ranges(h, "k", "sk"), "k", "d", "sk", small=small,
                                 hot_key_rows=1, salt_buckets=4)
        got = {r.id: r.sk for r in out.collect()}
        assert got == {1: None, 2: sks["Gold"], 3: sks["Platinum"], 4: None, 5: None, 6: None}


def test_overlaps_and_gaps_are_counted(spark):
    h = spark.createDataFrame(
        [("a", D(2022, 1, 1), D(2022, 12, 31), True), ("a", D(2022, 6, 1), None, True),
         ("b", D(2022, 1, 1), D(2022, 1, 31), False), ("b", D(2022, 3, 1), None, True)],
        "k string, valid_from date, valid_to date, is_current boolean")
    r = integrity(h, "k", "t").first()
    # The overlapping successor of "a" also fails the "day after" rule, as does the gap of "b".
    assert r.overlapping_pairs == 1 and r.gaps == 2 and r.keys_with_many_current == 1


def test_snapshot_law_after_every_change(spark, data_dir):
    h = Shipping(spark, f"{data_dir}/sf0.01").history("accounts")
    snap = {r.account_id for r in snapshot_as_of(h, D(2030, 1, 1)).collect()}
    current_dated = {r.account_id for r in h.where(F.col("is_current") & F.col("valid_from").isNotNull()).collect()}
    assert snap == current_dated


def test_incremental_merge_equals_full_rebuild_and_is_idempotent(spark, data_dir):
    m = Shipping(spark, f"{data_dir}/odd")
    clean = m.silver("accounts")
    spec = HISTORIES["accounts"]
    cols = [*spec["columns"], *VERSION_COLUMNS]
    store = TableStore(new_run_dir(spark, "test-merge"))
    store_account_history(store, clean.where(F.col("_source_file") == "accounts/accounts_full.csv"))
    before = {r.account_sk: r for r in store.read(spark, "silver", "dim_accounts").collect()}
    batch = clean.where(~F.col("_source_file").eqNullSafe("accounts/accounts_full.csv"))
    merge_account_history(store, batch)
    merged = store.read(spark, "silver", "dim_accounts").select(*cols)
    full = m.history("accounts").select(*cols)
    drop_sk = [c for c in cols if c != "account_sk"]
    assert ordered(merged.select(*drop_sk).collect()) == ordered(full.select(*drop_sk).collect())
    after = {r.account_sk for r in merged.collect()}
    assert set(before) <= after and len(after) == merged.count()
    merge_account_history(store, batch)
    again = store.read(spark, "silver", "dim_accounts").select(*cols)
    assert ordered(again.collect()) == ordered(merged.collect())


def test_merge_scd2_without_new_rows_touches_nothing(spark):
    base = spark.createDataFrame([("a", D(2022, 1, 1), "Gold")], "k string, changed date, tier string")
    h = scd2(base, "k", "changed", ["tier"], "sk", keep_lineage=True)
    affected, touched = merge_scd2(h, base, "k", "changed", ["tier"], "sk")
    assert affected.count() == 0 and touched.count() == 0


def test_history_options(spark):
    df = spark.createDataFrame(
        [("a", D(2022, 1, 1), "Gold", "n1"), ("a", D(2022, 6, 1), "Gold", "n2"),
         ("a", D(2023, 1, 1), "Platinum", "n3")], "k string, changed date, tier string, name string")
    collapsed = scd2(df, "k", "changed", ["tier"], "sk", collapse_unchanged=True)
    got = sorted((r.valid_from, r.valid_to, r.tier) for r in collapsed.collect())
    assert got == [(D(2022, 1, 1), D(2022, 12, 31), "Gold"), (D(2023, 1, 1), None, "Platinum")]
    typed = scd2(df, "k", "changed", ["tier"], "sk", type1=["name"])
    assert {r.name for r in typed.collect()} == {"n3"}
    h = scd2(df, "k", "changed", ["tier"], "sk")
    facts = spark.createDataFrame([(1, "a", D(2020, 5, 5))], "id int, k string, d date")
    closed = point_in_time_join(facts, key_ranges(h, "k", "sk"), "k", "d", "sk", small=True)
    opened = point_in_time_join(facts, key_ranges(h, "k", "sk", open_start=True), "k", "d", "sk",
                                small=True)
    first = [r.sk for r in h.collect() if r.version_number == 1][0]
    assert closed.first().sk is None and opened.first().sk == first


def test_hot_key_history_equals_single_window_order(spark):
    # One key holds most rows, spread over many months, with same-day ties and undated rows.
    rows = [("hot", D(2020, 1, 1) + dt.timedelta(days=i // 3), f"t{i % 4}") for i in range(900)]
    rows += [("hot", None, "t0"), ("hot", None, "t1"), ("cold", D(2021, 5, 5), "t2"),
             ("cold", D(2021, 5, 5), "t2"), (None, D(2022, 1, 1), "t3")]
    df = spark.createDataFrame(rows, "k string, changed date, tier string")
    got = scd2(df, "k", "changed", ["tier"], "sk", keep_lineage=True)
    w = Window.partitionBy("k").orderBy(F.col("changed").asc_nulls_first(), F.col("_row_identity"))
    plain = got.select(
        "k", "changed", "tier", "_row_identity",
        F.row_number().over(w).alias("version_number"),
        F.date_sub(F.lead("changed").over(w), 1).alias("valid_to"),
        F.lead(F.lit(1)).over(w).isNull().alias("is_current"))
    cols = ["k", "changed", "tier", "_row_identity", "version_number", "valid_to", "is_current"]
    assert ordered(got.select(*cols).collect()) == ordered(plain.collect())
    assert got.select("sk").distinct().count() == len(rows)


def test_salted_lookup_equals_broadcast_lookup_under_skew(spark):
    # A third of the fact rows share one key; the salted shuffle path must match the broadcast path.
    hist_rows = [("hot", D(2022, 1, 1), "Gold"), ("hot", D(2023, 1, 1), "Platinum")]
    hist_rows += [(f"k{i}", D(2022, 1, 1) + dt.timedelta(days=i), "Bronze") for i in range(50)]
    h = hist(spark, hist_rows)
    facts = spark.range(3000).select(
        F.col("id"),
        F.when(F.col("id") % 3 == 0, F.lit("hot"))
         .otherwise(F.concat(F.lit("k"), (F.col("id") % 60).cast("string"))).alias("k"),
        F.date_add(F.lit("2021-12-01").cast("date"), (F.col("id") % 500).cast("int")).alias("d"))
    ranges = key_ranges(h, "k", "sk")
    fast = point_in_time_join(facts, ranges, "k", "d", "sk", small=True)
    salted = point_in_time_join(facts, ranges, "k", "d", "sk", small=False, hot_key_rows=100,
                                salt_buckets=8)
    assert salted.count() == facts.count()
    assert ordered(salted.select("id", "sk").collect()) == ordered(fast.select("id", "sk").collect())


def test_overlap_count_equals_brute_force_pairs(spark):
    import random
    rnd = random.Random(7)
    rows = []
    for i in range(200):
        start = D(2022, 1, 1) + dt.timedelta(days=rnd.randint(0, 60))
        end = None if rnd.random() < 0.2 else start + dt.timedelta(days=rnd.randint(-3, 20))
        rows.append((f"k{rnd.randint(0, 5)}", start, end, end is None))
    h = spark.createDataFrame(rows, "k string, valid_from date, valid_to date, is_current boolean")
    far = D(9999, 12, 31)
    live = [(k, s, e or far) for k, s, e, _ in rows if e is None or e >= s]
    pairs = sum(1 for i in range(len(live)) for j in range(i + 1, len(live))
                if live[i][0] == live[j][0] and live[i][1] <= live[j][2] and live[j][1] <= live[i][2])
    got = integrity(h, "k", "t").first()
    assert got.overlapping_pairs == pairs
    assert got.empty_intervals == sum(1 for _, s, e, _ in rows if e is not None and e < s)
