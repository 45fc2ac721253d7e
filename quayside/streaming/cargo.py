"""Structured Streaming jobs over cargo events.

Cargo events are read as a file stream from the landing folder (files of up to
one GB per micro-batch by default, so that many small files don't make many
micro-batches) and cleaned with the batch cleaner. Progress is kept
in a checkpoint folder under the shared folder, so a stopped job restarts
from its last committed micro-batch.

* ``ingest_bronze_stream``: append-only Bronze table through the exactly-once
  file sink.
* ``port_delay_windows``, ``shipment_latest_status`` and ``delay_alerts``
  write what they need of each micro-batch to a partition of its own in
  ``foreachBatch``, so its cost does not grow with what is stored. Readers
  reduce all partitions by key once (earliest image, latest image, logical or).
  A micro-batch that is replayed after a failure replaces its own partition,
  and the results do not depend on how rows were split into micro-batches.
* ``maintain_port_delay_windows`` keeps the windows themselves current after
  every micro-batch, by writing new versions of those that it changes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.functions.cleaning import utc_text_to_timestamp
from quayside.functions.keys import content_hash
from quayside.operators.merge import earliest_per_key
from quayside.plans import cleaners
from quayside.session import new_run_dir
from quayside.sources.landing import CSV_OPTIONS, Landing
from quayside.sources.schemas import SCHEMAS
from quayside.sources.sinks import BATCH, TableStore

BRONZE_COLUMNS = [*SCHEMAS["cargo_events"].fieldNames(), "_source_object", "_source_path",
                  "_bronze_ingested_at"]
LATE_AFTER_HOURS = 48
ALERT_DELAY_HOURS = 24


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def event_stream(spark: SparkSession, landing: Landing, bytes_per_trigger: int = 1 << 30) -> DataFrame:
    """Raw cargo events as a stream, with the declared schema; a micro-batch has one file at least."""
    path = landing.path("cargo_events")
    reader = (spark.readStream.schema(SCHEMAS["cargo_events"]).format(landing.fmt)
              .option("maxBytesPerTrigger", bytes_per_trigger))
    if landing.fmt == "csv":
        reader = reader.options(**CSV_OPTIONS)
    if _is_directory(spark, path):
        return reader.load(path)
    parent, name = path.rsplit("/", 1)
    return reader.option("pathGlobFilter", name).load(parent)


@dataclass(frozen=True)
class StreamFolders:
    """Where a streaming job keeps its output tables and its progress."""

    root: str

    @property
    def store(self) -> TableStore:
        return TableStore(self.root)

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"


def _run(stream_writer) -> None:
    query = stream_writer.trigger(availableNow=True).start()
    query.awaitTermination()


def _written(spark: SparkSession, folders: StreamFolders, layer: str, name: str, columns: str) -> DataFrame:
    """What all micro-batches wrote to a table; no rows before the first one."""
    schema = StructType.fromDDL(columns)
    if not folders.store.exists(spark, layer, name):
        return spark.createDataFrame([], schema)
    return folders.store.read(spark, layer, name, schema)


# --- Bronze ingest ----------------------------------------------------------------------

def ingest_bronze_stream(spark: SparkSession, landing: Landing, folders: StreamFolders) -> DataFrame:
    """Append every cargo event row once to Bronze with lineage; returns the Bronze table.

    The file sink commits each micro-batch atomically with the checkpoint, so
    a restart neither loses nor repeats rows.
    """
    table = folders.store.path("bronze", "cargo_events")
    stamped = event_stream(spark, landing).withColumns({
        "_source_object": F.lit("cargo_events"),
        "_source_path": F.coalesce(F.col("_source_file"), F.input_file_name()),
        "_bronze_ingested_at": F.current_timestamp(),
    })
    _run(stamped.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", folders.checkpoint("bronze"))
         .option("path", table))
    return spark.read.parquet(table).select(*BRONZE_COLUMNS)


def cargo_events_stream_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Stream the cargo events of a landing folder into a fresh Bronze table."""
    return ingest_bronze_stream(spark, Landing.of(root),
                                StreamFolders(new_run_dir(spark, "cargo-stream")))


# --- Hourly delay windows per port ----------------------------------------------------------

FIRST_IMAGE_COLUMNS = ["event_id", "port_id", "event_timestamp", "delay_hours", "_extracted_at"]
FIRST_IMAGES = "event_id string, port_id string, event_timestamp timestamp, delay_hours int, _extracted_at string"


def _first_images(folders: StreamFolders):
    def update(batch: DataFrame, batch_id: int) -> None:
        # Few events are sent again, so to reduce a micro-batch by itself would cost a shuffle and save no space.
        clean = cleaners.clean_cargo_events(batch).select(*FIRST_IMAGE_COLUMNS)
        folders.store.append(clean, "state", "first_images", batch_id)
    return update


def counted_images(first_images: DataFrame, late_after_hours: int = LATE_AFTER_HOURS) -> DataFrame:
    """First images that were not late, with their hour (window_start)."""
    ts = F.col("event_timestamp")
    on_time = (ts.isNotNull()
               & (utc_text_to_timestamp("_extracted_at")
                  <= ts + F.expr(f"INTERVAL {late_after_hours} HOURS")))
    return first_images.where(on_time).withColumn("window_start", F.window("event_timestamp", "1 hour")["start"])


def _delayed():
    return F.coalesce(F.col("delay_hours") > 0, F.lit(False))


def delay_windows_of(first_images: DataFrame, late_after_hours: int = LATE_AFTER_HOURS) -> DataFrame:
    """Hourly statistics per port over each event's first image, late images dropped."""
    return (counted_images(first_images, late_after_hours).groupBy("port_id", "window_start")
            .agg(F.count(F.lit(1)).alias("events"), F.count_if(_delayed()).alias("delay_events"),
                 F.sum("delay_hours").cast("long").alias("delay_hours"))
            .select("port_id", "window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                    "events", "delay_events", "delay_hours"))


def port_delay_windows(spark: SparkSession, landing: Landing, folders: StreamFolders) -> DataFrame:
    """Run the stream to the end of the available files; return the hourly port statistics."""
    _run(event_stream(spark, landing).writeStream.foreachBatch(_first_images(folders))
         .option("checkpointLocation", folders.checkpoint("first_images")))
    images = _written(spark, folders, "state", "first_images", FIRST_IMAGES)
    return delay_windows_of(earliest_per_key(images, "event_id", ["_extracted_at"]))


def port_delay_windows_stream(spark: SparkSession, root: str) -> DataFrame:
    return port_delay_windows(spark, Landing.of(root), StreamFolders(new_run_dir(spark, "delay-windows")))


# --- Hourly delay windows per port, current after every micro-batch -----------------------------

WINDOW_SUMS = ["events", "delay_events", "delay_hours", "delays_known"]
WINDOW_VERSIONS = f"port_id string, window_start timestamp, {', '.join(f'{c} long' for c in WINDOW_SUMS)}, {BATCH} long"


def _window_versions(spark: SparkSession, folders: StreamFolders, before: int | None = None) -> DataFrame:
    """The latest version of every window; with ``before`` as it was before that micro-batch."""
    rows = _written(spark, folders, "live", "port_delay_windows", WINDOW_VERSIONS)
    if before is not None:
        rows = rows.where(F.col(BATCH) < before)
    latest = F.max_by(F.struct(*WINDOW_SUMS), BATCH).alias("latest")
    return rows.groupBy("port_id", "window_start").agg(latest).select("port_id", "window_start", "latest.*")


def _signed_sums(images: DataFrame, sign: int) -> DataFrame:
    """What images add to their windows, or with a negative sign take back."""
    values = [F.lit(1), _delayed().cast("long"), F.coalesce("delay_hours", F.lit(0)), F.col("delay_hours").isNotNull().cast("long")]
    return counted_images(images).select("port_id", "window_start", *(
        (sign * v).cast("long").alias(c) for v, c in zip(values, WINDOW_SUMS, strict=True)))


def _live_windows(folders: StreamFolders):
    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = earliest_per_key(cleaners.clean_cargo_events(batch).select(*FIRST_IMAGE_COLUMNS), "event_id", ["_extracted_at"]).persist()
        # Only earlier micro-batches count, so that one that is replayed comes to the same result.
        stored = _written(spark, folders, "state", "window_images", f"{FIRST_IMAGES}, {BATCH} long").where(F.col(BATCH) < batch_id)
        known = earliest_per_key(stored.drop(BATCH).join(new.select("event_id"), "event_id", "left_semi"), "event_id", ["_extracted_at"])
        now = earliest_per_key(known.unionByName(new), "event_id", ["_extracted_at"])
        # An event whose first image stays the same takes back just what it adds.
        change = (_signed_sums(now, 1).union(_signed_sums(known, -1)).groupBy("port_id", "window_start")
                  .agg(*(F.sum(c).alias(c) for c in WINDOW_SUMS)).where(" or ".join(f"{c} != 0" for c in WINDOW_SUMS)))
        versions = change.withColumn("touched", F.lit(True)).union(
            _window_versions(spark, folders, batch_id).withColumn("touched", F.lit(False)))
        touched = (versions.groupBy("port_id", "window_start")
                   .agg(*(F.sum(c).alias(c) for c in WINDOW_SUMS), F.max("touched").alias("touched")).where("touched").drop("touched"))
        folders.store.append(touched, "live", "port_delay_windows", batch_id)
        folders.store.append(new, "state", "window_images", batch_id)
        new.unpersist()
    return update


def live_port_delay_windows(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """The hourly port statistics as of the last finished micro-batch."""
    hours = F.when(F.col("delays_known") > 0, F.col("delay_hours"))
    return _window_versions(spark, folders).where("events > 0").select(
        "port_id", "window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        "events", "delay_events", hours.alias("delay_hours"))


def maintain_port_delay_windows(spark: SparkSession, landing: Landing, folders: StreamFolders) -> DataFrame:
    """Update the stored windows with every micro-batch of the waiting files; return them.

    A micro-batch writes a new version of the windows that it changes, and of
    no others. When an image turns up that was extracted before the one an
    event was counted by, the event moves to the window of the earlier image.
    """
    _run(event_stream(spark, landing).writeStream.foreachBatch(_live_windows(folders))
         .option("checkpointLocation", folders.checkpoint("live_windows")))
    return live_port_delay_windows(spark, folders)


def port_delay_windows_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Keep hourly port delay statistics current through a stream of all cargo events."""
    return maintain_port_delay_windows(spark, Landing.of(root), StreamFolders(new_run_dir(spark, "live-windows")))


# --- Latest status per booking --------------------------------------------------------------

STATUS_VALUES = ["event_type", "event_timestamp", "port_id", "_extracted_at"]
EVENT_IMAGES = ("booking_id string, event_id string, event_type string, event_timestamp timestamp, port_id string, "
                "_extracted_at string, any_delay boolean")


def _reduce_event_images(df: DataFrame, keys: list[str]) -> DataFrame:
    """Per (booking, event): the latest image by time and extract, and whether any image was delayed."""
    order = F.struct(F.col("event_timestamp"), F.col("_extracted_at"),
                     content_hash(["event_type", "port_id"]))
    best = F.max_by(F.struct(*[F.col(c) for c in STATUS_VALUES]), order).alias("_best")
    return (df.groupBy(*keys).agg(best, F.max("any_delay").alias("any_delay"))
            .select(*keys, "_best.*", "any_delay"))


def _event_images(folders: StreamFolders):
    def update(batch: DataFrame, batch_id: int) -> None:
        clean = (cleaners.clean_cargo_events(batch)
                 .where(F.col("booking_id").isNotNull() & F.col("event_timestamp").isNotNull())
                 .select("booking_id", "event_id", *STATUS_VALUES,
                         F.coalesce(F.col("delay_hours") > 0, F.lit(False)).alias("any_delay")))
        folders.store.append(clean, "state", "event_images", batch_id)
    return update


def latest_status_of(images: DataFrame) -> DataFrame:
    order = F.struct(F.col("event_timestamp"), F.col("event_id"), F.col("_extracted_at"))
    best = F.max_by(F.struct(F.col("event_id"), F.col("event_type"), F.col("event_timestamp"),
                             F.col("port_id")), order).alias("_last")
    return (images.groupBy("booking_id")
            .agg(best, F.count(F.lit(1)).alias("events_seen"),
                 F.count_if(F.col("any_delay")).alias("delayed_events"))
            .select("booking_id", F.col("_last.event_id").alias("last_event_id"),
                    F.col("_last.event_type").alias("last_event_type"),
                    F.col("_last.event_timestamp").alias("last_event_timestamp"),
                    F.col("_last.port_id").alias("last_port_id"), "events_seen", "delayed_events"))


def shipment_latest_status(spark: SparkSession, landing: Landing, folders: StreamFolders) -> DataFrame:
    _run(event_stream(spark, landing).writeStream.foreachBatch(_event_images(folders))
         .option("checkpointLocation", folders.checkpoint("event_images")))
    images = _written(spark, folders, "state", "event_images", EVENT_IMAGES)
    return latest_status_of(_reduce_event_images(images, ["booking_id", "event_id"]))


def shipment_latest_status_stream(spark: SparkSession, root: str) -> DataFrame:
    return shipment_latest_status(spark, Landing.of(root), StreamFolders(new_run_dir(spark, "latest-status")))


# --- Delay alerts -----------------------------------------------------------------------------

ALERTS = ("event_id string, booking_id string, port_id string, event_type string, event_timestamp timestamp, "
          "delay_hours int, alerted_at timestamp")
ALERT_COLUMNS = [column.split()[0] for column in ALERTS.split(", ")]


def unsent(alerts: DataFrame, sent: DataFrame) -> DataFrame:
    """Alerts for events without an earlier one. Those sent grow with the table, so they are never broadcast."""
    return alerts.join(sent.hint("merge"), "event_id", "left_anti")


def _alerts(folders: StreamFolders, threshold: int):
    def update(batch: DataFrame, batch_id: int) -> None:
        clean = cleaners.clean_cargo_events(batch).where(F.col("delay_hours") >= threshold)
        first = earliest_per_key(clean.select(*ALERT_COLUMNS[:-1], "_extracted_at"), "event_id", ["_extracted_at"])
        alerts = first.select(*ALERT_COLUMNS[:-1], utc_text_to_timestamp("_extracted_at").alias("alerted_at"))
        # A replayed micro-batch must not take its own first alerts for earlier ones.
        sent = _written(batch.sparkSession, folders, "alerts", "delay_alerts", f"event_id string, {BATCH} long")
        alerts = unsent(alerts, sent.where(F.col(BATCH) < batch_id))
        folders.store.append(alerts.select(*ALERT_COLUMNS), "alerts", "delay_alerts", batch_id)
    return update


def delay_alerts(spark: SparkSession, landing: Landing, folders: StreamFolders,
                 threshold: int = ALERT_DELAY_HOURS) -> DataFrame:
    _run(event_stream(spark, landing).writeStream.foreachBatch(_alerts(folders, threshold))
         .option("checkpointLocation", folders.checkpoint("alerts")))
    return _written(spark, folders, "alerts", "delay_alerts", ALERTS)


def delay_alerts_stream(spark: SparkSession, root: str) -> DataFrame:
    return delay_alerts(spark, Landing.of(root), StreamFolders(new_run_dir(spark, "delay-alerts")))
