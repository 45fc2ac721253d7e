"""Streaming jobs: exactly-once Bronze, restarts, and results equal to batch definitions."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from quayside.functions.cleaning import utc_text_to_timestamp
from quayside.operators.merge import earliest_per_key
from quayside.plans import cleaners
from quayside.plans.model import Shipping
from quayside.session import new_run_dir
from quayside.sources.landing import Landing
from quayside.sources.sinks import BATCH
from quayside.streaming import cargo


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


def test_bronze_stream_restart_keeps_rows_once(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    folders = cargo.StreamFolders(new_run_dir(spark, "t-stream"))
    first = cargo.ingest_bronze_stream(spark, Landing(root), folders)
    again = cargo.ingest_bronze_stream(spark, Landing(root), folders)  # restart: nothing new
    raw = Shipping(spark, root).raw("cargo_events")
    cols = raw.columns
    assert rows(again.select(*cols)) == rows(first.select(*cols)) == rows(raw)
    assert again.where(F.col("_source_object") != "cargo_events").count() == 0


def test_delay_alerts_once_per_event(spark, data_dir):
    root = f"{data_dir}/odd"
    folders = cargo.StreamFolders(new_run_dir(spark, "t-alerts"))
    alerts = cargo.delay_alerts(spark, Landing(root), folders)
    again = cargo.delay_alerts(spark, Landing(root), folders)
    assert alerts.count() == alerts.select("event_id").distinct().count() == again.count()
    clean = Shipping(spark, root).silver("cargo_events").where(F.col("delay_hours") >= 24)
    expected = earliest_per_key(clean.select("event_id", "booking_id", "port_id", "event_type",
                                             "event_timestamp", "delay_hours", "_extracted_at"),
                                "event_id", ["_extracted_at"])
    expected = expected.select(*cargo.ALERT_COLUMNS[:-1],
                               utc_text_to_timestamp("_extracted_at").alias("alerted_at"))
    assert rows(alerts) == rows(expected)


def test_latest_status_matches_batch_definition(spark, data_dir):
    root = f"{data_dir}/odd"
    got = cargo.shipment_latest_status(spark, Landing(root),
                                       cargo.StreamFolders(new_run_dir(spark, "t-status")))
    e = (Shipping(spark, root).silver("cargo_events")
         .where(F.col("booking_id").isNotNull() & F.col("event_timestamp").isNotNull()))
    order = F.struct("event_timestamp", "event_id", "_extracted_at")
    exp = e.groupBy("booking_id").agg(
        F.max_by(F.struct("event_id", "event_type", "event_timestamp", "port_id"), order).alias("l"),
        F.count_distinct("event_id").alias("events_seen"),
        F.count_distinct(F.when(F.col("delay_hours") > 0, F.col("event_id"))).alias("delayed_events"))
    exp = exp.select("booking_id", "l.event_id", "l.event_type", "l.event_timestamp", "l.port_id",
                     "events_seen", "delayed_events")
    assert rows(got) == rows(exp)


def test_results_do_not_depend_on_files_stops_or_replays(spark, data_dir):
    events = Landing(f"{data_dir}/odd").read(spark, "cargo_events")
    third = F.pmod(F.xxhash64("event_id", "_extracted_at"), F.lit(3))
    folder = new_run_dir(spark, "t-files")
    folders = cargo.StreamFolders(new_run_dir(spark, "t-parts"))
    jobs = [cargo.port_delay_windows, cargo.shipment_latest_status, cargo.delay_alerts]
    for i in range(3):  # each file arrives after the jobs have stopped
        events.where(third == i).coalesce(1).write.mode("append").parquet(f"{folder}/cargo_events.parquet")
        got = [job(spark, Landing(folder), folders) for job in jobs]
    whole = [job(spark, Landing(f"{data_dir}/odd"), cargo.StreamFolders(new_run_dir(spark, "t-whole"))) for job in jobs]
    assert [rows(g) for g in got[:2]] == [rows(w) for w in whole[:2]]
    ids = [r.event_id for r in got[2].collect()]
    assert sorted(ids, key=str) == sorted((r.event_id for r in whole[2].collect()), key=str)
    last = events.where(third == 2)
    before = [rows(g) for g in got]
    cargo._first_images(folders)(last, 2)
    cargo._event_images(folders)(last, 2)
    cargo._alerts(folders, cargo.ALERT_DELAY_HOURS)(last, 2)
    spark.catalog.clearCache()
    assert [rows(job(spark, Landing(folder), folders)) for job in jobs] == before


def test_small_files_share_a_micro_batch(spark, data_dir):
    events, root = Landing(f"{data_dir}/odd").read(spark, "cargo_events"), new_run_dir(spark, "t-small-files")
    events.repartition(6).write.parquet(f"{root}/cargo_events.parquet")
    folders = cargo.StreamFolders(f"{root}/out")
    got = cargo.maintain_port_delay_windows(spark, Landing(root), folders)
    images = spark.read.parquet(folders.store.path("state", "window_images"))
    assert images.select(BATCH).distinct().count() == 1
    expected = cargo.delay_windows_of(earliest_per_key(
        cleaners.clean_cargo_events(events).select(*cargo.FIRST_IMAGE_COLUMNS), "event_id", ["_extracted_at"]))
    assert rows(got) == rows(expected)


def test_delay_windows_count_first_images_only(spark, data_dir):
    root = f"{data_dir}/odd"
    got = cargo.port_delay_windows(spark, Landing(root),
                                   cargo.StreamFolders(new_run_dir(spark, "t-windows")))
    e = Shipping(spark, root).silver("cargo_events").select(*cargo.FIRST_IMAGE_COLUMNS)
    expected = cargo.delay_windows_of(earliest_per_key(e, "event_id", ["_extracted_at"]))
    assert rows(got) == rows(expected)
    assert got.agg(F.sum("events")).first()[0] <= e.select("event_id").distinct().count()


def test_live_windows_are_right_after_every_micro_batch(spark, data_dir):
    raw = Landing(f"{data_dir}/odd").read(spark, "cargo_events")
    # Later images first, so that events have to move to the windows of earlier ones.
    late = F.row_number().over(Window.partitionBy("event_id").orderBy(F.desc("_extracted_at")))
    parts = raw.withColumn("part", F.when(late > 1, 2).otherwise(F.pmod(F.hash("event_id"), F.lit(2))))
    root = new_run_dir(spark, "t-live")
    folders = cargo.StreamFolders(f"{root}/out")
    for part in range(3):
        parts.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(f"{root}/cargo_events.parquet")
        got = cargo.maintain_port_delay_windows(spark, Landing(root), folders)
        images = cleaners.clean_cargo_events(parts.where(F.col("part") <= part)).select(*cargo.FIRST_IMAGE_COLUMNS)
        expected = cargo.delay_windows_of(earliest_per_key(images, "event_id", ["_extracted_at"]))
        assert got.columns == expected.columns
        assert sorted(map(str, got.collect())) == sorted(map(str, expected.collect())), part
    # A replayed micro-batch changes nothing.
    again = parts.where(F.col("part") == 2).drop("part")
    cargo._live_windows(folders)(again, 2)
    assert sorted(map(str, cargo.live_port_delay_windows(spark, folders).collect())) == sorted(map(str, expected.collect()))


def test_micro_batches_are_stored_without_a_reduction_of_their_own(spark, data_dir):
    root, events = new_run_dir(spark, "t-images"), Landing(f"{data_dir}/sf0.001").read(spark, "cargo_events")
    events.union(events).write.parquet(f"{root}/cargo_events.parquet")  # every event is sent twice
    landing, folders = Landing(root), cargo.StreamFolders(f"{root}/out")
    clean = cleaners.clean_cargo_events(landing.read(spark, "cargo_events"))
    assert clean.count() > clean.select("event_id").distinct().count()
    cargo.port_delay_windows(spark, landing, folders)
    assert folders.store.count(spark, "state", "first_images") == clean.count()
    cargo.shipment_latest_status(spark, landing, folders)
    known = clean.where("booking_id is not null and event_timestamp is not null")
    assert folders.store.count(spark, "state", "event_images") == known.count()


def test_sent_alerts_are_never_broadcast(spark):
    found = cargo.unsent(*(spark.range(n).selectExpr("cast(id as string) event_id") for n in (9, 4)))
    assert found.count() == 5
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
