"""Keyed merges: idempotence, order independence and partition-local rewrites."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from quayside.operators.merge import latest_per_key, merge_latest
from quayside.plans import merges
from quayside.plans.model import FACT_BOOKINGS_COLUMNS, FACT_EVENTS_COLUMNS, Shipping, fact_bookings
from quayside.session import new_run_dir
from quayside.sources.sinks import TableStore


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


def test_upsert_is_idempotent_and_order_free(spark, data_dir):
    m = Shipping(spark, f"{data_dir}/odd")
    raw = m.raw("bookings")
    files = [r[0] for r in raw.select("_source_file").distinct().orderBy("_source_file").collect()]
    extracts = [m.clean("bookings", raw.where(F.col("_source_file").eqNullSafe(f))) for f in files]
    forward, backward = (TableStore(new_run_dir(spark, "t-upsert")) for _ in range(2))
    for e in extracts:
        merges.upsert_bookings(forward, e)
    for e in reversed(extracts):
        merges.upsert_bookings(backward, e)
    merges.upsert_bookings(forward, extracts[0])
    cols = merges.BOOKINGS_CURRENT_COLUMNS
    a = forward.read(spark, "silver", "bookings_current").select(*cols)
    b = backward.read(spark, "silver", "bookings_current").select(*cols)
    assert rows(a) == rows(b)
    assert a.count() == a.select("booking_id").distinct().count()
    assert rows(a) == rows(merges.current_bookings(m))
    nulls = raw.where(F.col("booking_id").isNull()).count()
    assert forward.read(spark, "quarantine", "bookings").count() == nulls


def test_event_merge_does_not_depend_on_batches(spark, data_dir):
    m = Shipping(spark, f"{data_dir}/sf0.001")
    events = m.silver("cargo_events")
    one, many = (TableStore(new_run_dir(spark, "t-events")) for _ in range(2))
    merges.merge_cargo_events(one, events)
    halves = events.withColumn("_h", F.pmod(F.xxhash64("event_id", "_extracted_at"), F.lit(2)))
    for h in (1, 0, 1):
        merges.merge_cargo_events(many, halves.where(F.col("_h") == h).drop("_h"))
    cols = merges.EVENT_COLUMNS
    assert rows(one.read(spark, "silver", "cargo_events_current").select(*cols)) == \
        rows(many.read(spark, "silver", "cargo_events_current").select(*cols))
    expected = latest_per_key(events.select(*cols), "event_id", ["_extracted_at"])
    assert rows(one.read(spark, "silver", "cargo_events_current").select(*cols)) == rows(expected)


def test_event_merge_rewrites_only_months_with_its_events(spark):
    def events(*rows):
        # Made up for the test: (event_id, delay_hours, _extracted_at).
        found = spark.createDataFrame(rows, "event_id string, delay_hours int, _extracted_at string")
        return found.withColumns({c: F.lit(None).cast("string") for c in merges.EVENT_COLUMNS if c not in found.columns})

    store = TableStore(new_run_dir(spark, "t-months"))
    merges.merge_cargo_events(store, events(("a", 1, "2023-01-05"), ("b", 1, "2023-02-05"), (None, 1, "2023-02-06"), ("c", 1, None)))
    before = {p: t for p, t in _files(store.path("silver", "cargo_events_current")).items() if "2023-01" in p}
    later = events(("b", 2, "2023-03-01"), ("b", 0, "2023-01-01"), ("d", 2, "2023-03-02"), (None, 2, "2023-03-03"))
    for _ in range(2):
        merges.merge_cargo_events(store, later.where("_extracted_at > '2023-02'"))
    assert before and before.items() <= _files(store.path("silver", "cargo_events_current")).items()
    merges.merge_cargo_events(store, later)
    stored = store.read(spark, "silver", "cargo_events_current").select("event_id", "delay_hours")
    assert rows(stored) == [("a", 1), ("b", 2), ("c", 1), ("d", 2), (None, 2)]


def _files(folder):
    out = {}
    for dirpath, _, names in os.walk(folder):
        for n in names:
            p = os.path.join(dirpath, n)
            out[p] = os.path.getmtime(p)
    return out


def test_fact_refresh_rewrites_only_touched_months(spark, data_dir):
    m = Shipping(spark, f"{data_dir}/odd")
    clean = m.silver("bookings")
    hist = [m.history(e) for e in ("accounts", "vessels", "ports")]
    cols = [*FACT_BOOKINGS_COLUMNS, "_source_file"]
    full_rows = clean.where(F.col("_source_file") == merges.FULL_FILE["bookings"])
    later_rows = clean.where(~F.col("_source_file").eqNullSafe(merges.FULL_FILE["bookings"]))
    store = TableStore(new_run_dir(spark, "t-refresh"))
    merges.store_booking_fact(store, fact_bookings(full_rows, *hist).select(*cols))
    touched = {(r[0], r[1]) for r in later_rows.select("booking_year", "booking_month").distinct().collect()}
    folder = store.path("gold", "fact_bookings")
    before = _files(folder)
    merges.refresh_booking_fact(store, fact_bookings(later_rows, *hist).select(*cols))
    after = _files(folder)
    untouched = [p for p in before if not any(
        f"booking_year={y if y is not None else '__HIVE_DEFAULT_PARTITION__'}/booking_month={mo if mo is not None else '__HIVE_DEFAULT_PARTITION__'}/" in p
        for y, mo in touched)]
    assert untouched and all(after.get(p) == before[p] for p in untouched)
    stored = store.read(spark, "gold", "fact_bookings").select(*FACT_BOOKINGS_COLUMNS)
    expected = fact_bookings(clean, *hist).select(*FACT_BOOKINGS_COLUMNS)
    assert rows(stored) == rows(expected)
    merges.refresh_booking_fact(store, fact_bookings(later_rows, *hist).select(*cols))
    assert rows(store.read(spark, "gold", "fact_bookings").select(*FACT_BOOKINGS_COLUMNS)) == rows(expected)


def test_merge_that_is_stopped_while_it_replaces_rows_is_finished_by_the_next(spark):
    class Stopping(TableStore):
        def replace_partitions(self, df, layer, name, partition_by):
            # The old rows of the touched partitions are gone, the new ones not yet there.
            for (bucket,) in df.select(*partition_by).distinct().collect():
                shutil.rmtree(f"{self.path(layer, name)}/{partition_by[0]}={bucket}")
            raise RuntimeError("stopped")

    def images(n, value):
        return spark.range(n).selectExpr("cast(id as string) k", f"'{value}' v", f"{value} at")

    root = new_run_dir(spark, "t-stopped")
    store = TableStore(root)
    merge_latest(store, "silver", "t", images(200, 1), "k", ["at"], buckets=8)
    with pytest.raises(RuntimeError, match="stopped"):
        merge_latest(Stopping(root), "silver", "t", images(3, 2), "k", ["at"], buckets=8)
    assert store.read(spark, "silver", "t").count() < 200
    merge_latest(store, "silver", "t", images(2, 3), "k", ["at"], buckets=8)
    counts = dict(store.read(spark, "silver", "t").groupBy("v").count().collect())
    assert counts == {"1": 197, "2": 1, "3": 2}


def test_event_fact_refresh_equals_a_full_build(spark, data_dir):
    m = Shipping(spark, f"{data_dir}/odd")
    cutoff = "2024-01-01T00:00:00Z"
    expected = m.fact_cargo_events().select(*FACT_EVENTS_COLUMNS)
    assert rows(merges.fact_cargo_events_partition_refresh(spark, f"{data_dir}/odd", cutoff)) == rows(expected)
    # Applied twice, a batch leaves the table as it is, and dates without its rows keep their files.
    store = TableStore(new_run_dir(spark, "t-events"))
    fact = m.fact_cargo_events().select(*FACT_EVENTS_COLUMNS, "_extracted_at")
    batch = fact.where(F.col("_extracted_at") >= cutoff)
    store.overwrite(fact.where(F.col("_extracted_at") < cutoff), "gold", "fact_cargo_events", ["event_date"])
    before = _files(store.path("gold", "fact_cargo_events"))
    for _ in range(2):
        merges.refresh_event_fact(store, batch)
    touched = {str(r[0]) if r[0] else "__HIVE" for r in batch.select("event_date").distinct().collect()}
    kept = {p: t for p, t in before.items() if "event_date=" in p and not any(f"event_date={d}" in p for d in touched)}
    assert kept and kept.items() <= _files(store.path("gold", "fact_cargo_events")).items()
    assert rows(store.read(spark, "gold", "fact_cargo_events").select(*FACT_EVENTS_COLUMNS)) == rows(expected)
