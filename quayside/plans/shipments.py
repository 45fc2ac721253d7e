"""Shipment questions over the images of bookings: what changed, what is aboard, and how far each one came."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions.cleaning import utc_date, utc_text_to_timestamp
from quayside.operators.joins import key_ranges, point_in_time_join
from quayside.operators.merge import latest_merged, latest_per_key
from quayside.plans.merges import BOOKING_IMAGE_ORDER, EVENT_COLUMNS
from quayside.plans.model import Shipping, not_cancelled
from quayside.sources.schemas import SCHEMAS

#: Columns of a booking that tell which image it is, not what it says.
IMAGE_COLUMNS = ["booking_id", "last_modified_date", "_extracted_at", "_source_file"]


def latest_bookings(m: Shipping, *columns: str) -> DataFrame:
    """The latest image of every booking, with the given columns."""
    images = m.silver("bookings").where(F.col("booking_id").isNotNull())
    return latest_merged(images.select("booking_id", *columns, *BOOKING_IMAGE_ORDER), ["booking_id"], BOOKING_IMAGE_ORDER)


def _text(m: Shipping, column: str):
    """A cleaned value as text; timestamps in UTC, whatever the session's zone."""
    if m.silver("bookings").schema[column].dataType.typeName() != "timestamp":
        return F.col(column).cast("string").alias(column)
    return F.date_format(F.to_utc_timestamp(column, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias(column)


def booking_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Every cleaned value that differs between one extracted image of a booking and the next."""
    m = Shipping(spark, root)
    columns = [c for c in SCHEMAS["bookings"].fieldNames() if c not in IMAGE_COLUMNS]
    rows = m.silver("bookings").where(F.col("booking_id").isNotNull())
    images = latest_merged(rows.select("booking_id", "_extracted_at", "last_modified_date", *columns),
                           ["booking_id", "_extracted_at"], ["last_modified_date"])
    now = F.struct(*(_text(m, c) for c in columns))
    before = F.lag("now").over(Window.partitionBy("booking_id").orderBy("_extracted_at"))
    pairs = (images.select("booking_id", "_extracted_at", now.alias("now")).withColumn("before", before)
             .where(F.col("before").isNotNull()))
    changes = F.inline(F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(f"before.{c}").alias("old_value"),
                                          F.col(f"now.{c}").alias("new_value")) for c in columns)))
    return (pairs.select("booking_id", utc_text_to_timestamp("_extracted_at").alias("changed_at"), changes)
            .where(~F.col("old_value").eqNullSafe(F.col("new_value"))))


def vessel_load_daily(spark: SparkSession, root: str) -> DataFrame:
    """TEU aboard each vessel on every day with a booking aboard, against its capacity on that day.

    A booking adds to the load on its departure day and takes it off on its
    arrival day. Sums of these changes hold until the next one, so a booking
    costs two rows however long it travels.
    """
    m = Shipping(spark, root)
    days = ["actual_departure", "etd", "actual_arrival", "eta"]
    aboard = (latest_bookings(m, "vessel_id", "booking_status", "teu_count", *days)
              .where(not_cancelled() & F.col("vessel_id").isNotNull())
              .withColumns({"departs": F.coalesce(*days[:2]), "arrives": F.coalesce(*days[2:])}).where("arrives > departs"))
    changes = aboard.select("vessel_id", "teu_count", F.inline(F.array(*(
        F.struct(F.col(day).alias("day"), F.lit(sign).alias("sign")) for day, sign in (("departs", 1), ("arrives", -1))))))
    daily = changes.groupBy("vessel_id", "day").agg(
        F.sum("sign").alias("bookings"), F.sum(F.col("sign") * F.col("teu_count")).alias("teu"),
        F.sum(F.when(F.col("teu_count").isNotNull(), F.col("sign"))).alias("known"))
    by_day = Window.partitionBy("vessel_id").orderBy("day")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, 0)
    load = daily.select("vessel_id", "day", F.lead("day").over(by_day).alias("until"),
                        *(F.sum(c).over(so_far).alias(c) for c in ("bookings", "teu", "known"))).where("bookings > 0")
    load = load.select("vessel_id", F.explode(F.sequence("day", F.date_sub("until", 1))).alias("load_date"), "bookings",
                       F.when(F.col("known") > 0, F.col("teu")).alias("teu_aboard"))
    ranges = key_ranges(m.history("vessels"), "vessel_id", "vessel_sk", ["capacity_teu"])
    out = point_in_time_join(load, ranges, "vessel_id", "load_date", "vessel_sk", ["capacity_teu"], small=m.small("vessels"))
    return out.select("vessel_id", "load_date", "bookings", "teu_aboard", "capacity_teu",
                      (F.col("teu_aboard") / F.col("capacity_teu")).alias("load_share"))


def fact_shipment_milestones(spark: SparkSession, root: str) -> DataFrame:
    """One row per booking known from bookings or cargo events, with its latest state and its milestones."""
    m = Shipping(spark, root)
    bookings = latest_bookings(m, "booking_status", "booking_date", "account_id").withColumn("day", utc_date("booking_date"))
    ranges = key_ranges(m.history("accounts"), "account_id", "account_sk")
    bookings = point_in_time_join(bookings, ranges, "account_id", "day", "account_sk", small=m.small("accounts"))
    events = latest_per_key(m.silver("cargo_events").select(*EVENT_COLUMNS), "event_id", ["_extracted_at"])

    def at(event_type: str, pick):
        return pick(F.when(F.col("event_type") == event_type, F.col("event_timestamp"))).alias(f"{event_type.lower()}_at")

    milestones = events.where("booking_id is not null and event_timestamp is not null").groupBy("booking_id").agg(
        at("Loaded", F.min), at("Departed", F.min), at("Arrived", F.max), at("Discharged", F.max), at("Delivered", F.max),
        F.count(F.lit(1)).alias("events"), F.sum("delay_hours").alias("delay_hours"))
    seconds = F.unix_micros("arrived_at") - F.unix_micros("departed_at")
    state = bookings.select("booking_id", F.lit(True).alias("has_booking"), "booking_status",
                            F.col("booking_date").alias("booked_at"), "account_sk")
    return state.join(milestones, "booking_id", "full").select(
        "booking_id", F.coalesce("has_booking", F.lit(False)).alias("has_booking"), "booking_status", "booked_at", "account_sk",
        "loaded_at", "departed_at", "arrived_at", "discharged_at", "delivered_at",
        F.coalesce("events", F.lit(0)).alias("events"), "delay_hours", (seconds / 3.6e9).alias("transit_hours"))
