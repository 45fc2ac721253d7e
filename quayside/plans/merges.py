"""Incremental maintenance of stored tables as new extracts land.

* ``upsert_bookings``: a current-state bookings table, one row per booking id,
  the latest image winning; rows without an id are quarantined.
* ``merge_cargo_events``: a deduplicated event table, later re-sends replacing
  earlier images.
* ``merge_account_history``: change images merged into the stored account
  history, closing and opening versions exactly as a full rebuild would.
* ``refresh_booking_fact``: a later bookings extract added to the stored fact
  by rewriting only the booking-month partitions it touches.

Every merge is idempotent: applying the same extract again leaves the table
unchanged, and the order and grouping of extracts do not change the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.history import merge_scd2
from quayside.operators.joins import materialize
from quayside.operators.merge import BUCKET, merge_latest, merge_latest_at_home, replace_partitions_with
from quayside.plans import cleaners
from quayside.plans.model import FACT_BOOKINGS_COLUMNS, FACT_EVENTS_COLUMNS, HISTORIES, Settings, Shipping, fact_bookings, history_of
from quayside.session import new_run_dir
from quayside.sources.sinks import TableStore

BOOKINGS_CURRENT_COLUMNS = [
    "booking_id", "booking_reference", "account_id", "contract_id", "vessel_id", "origin_port_id",
    "destination_port_id", "cargo_type", "teu_count", "booking_status", "total_revenue_usd",
    "booking_date", "etd", "eta", "actual_arrival", "last_modified_date", "_extracted_at"]
# Images of a booking are ordered by extract time, then by their own modification date.
BOOKING_IMAGE_ORDER = ["_extracted_at", "last_modified_date"]
EVENT_COLUMNS = ["event_id", "booking_id", "vessel_id", "port_id", "event_type", "event_timestamp",
                 "event_date", "location_lat", "location_lon", "delay_hours", "notes", "_extracted_at"]
REFRESH_COLUMNS = ["booking_fact_sk", "booking_id", "date_sk", "account_sk", "booking_status",
                   "teu_count", "total_revenue_usd", "actual_arrival", "arrival_delay_days",
                   "is_delayed", "booking_year", "booking_month"]
FULL_FILE = {"bookings": "bookings/bookings_full.csv", "accounts": "accounts/accounts_full.csv"}


# --- Bookings: current state ------------------------------------------------------------

def upsert_bookings(store: TableStore, extract: DataFrame) -> int:
    """Merge cleaned bookings, of one landing file or of many, into the current-state table.

    Rows without a booking id go to the quarantine table, replacing the earlier
    quarantine rows of their landing files so a replay does not duplicate them.
    """
    quarantine = (extract.where(F.col("booking_id").isNull())
                  .withColumn("reason", F.lit("missing booking_id")))
    store.replace_partitions(quarantine, "quarantine", "bookings", ["_source_file"])
    valid = extract.where(F.col("booking_id").isNotNull()).select(*BOOKINGS_CURRENT_COLUMNS)
    return merge_latest(store, "silver", "bookings_current", valid, "booking_id", BOOKING_IMAGE_ORDER)


def bookings_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge all bookings landing files into a current-state table; return the table.

    The latest image of a booking wins whatever file it came in, so the waiting
    files are merged together.
    """
    m = Shipping(spark, root)
    store = TableStore(new_run_dir(spark, "bookings-upsert"))
    upsert_bookings(store, m.silver("bookings"))
    return store.read(spark, "silver", "bookings_current").select(*BOOKINGS_CURRENT_COLUMNS)


def current_bookings(model: Shipping) -> DataFrame:
    """The table ``bookings_upsert`` maintains, computed in one aggregation over all extracts."""
    from quayside.operators.merge import latest_per_key
    valid = model.silver("bookings").where(F.col("booking_id").isNotNull())
    return latest_per_key(valid.select(*BOOKINGS_CURRENT_COLUMNS), "booking_id", BOOKING_IMAGE_ORDER)


# --- Cargo events: deduplicated table ----------------------------------------------------

def merge_cargo_events(store: TableStore, batch: DataFrame) -> int:
    """Merge a cleaned batch of cargo events; the image with the latest extract stamp wins."""
    return merge_latest_at_home(store, "silver", "cargo_events_current", batch.select(*EVENT_COLUMNS),
                                "event_id", ["_extracted_at"], F.substring("_extracted_at", 1, 7))


def cargo_events_dedup_merge(spark: SparkSession, root: str) -> DataFrame:
    """Merge the cargo events in batches of one extract year each; return the table."""
    m = Shipping(spark, root)
    store = TableStore(new_run_dir(spark, "cargo-events-merge"))
    events = m.silver("cargo_events").withColumn("_batch", F.substring("_extracted_at", 1, 4))
    batches = [r[0] for r in events.select("_batch").distinct()
               .orderBy(F.col("_batch").asc_nulls_first()).collect()]  # one name per year
    for b in batches:
        merge_cargo_events(store, events.where(F.col("_batch").eqNullSafe(b)))
    return store.read(spark, "silver", "cargo_events_current").select(*EVENT_COLUMNS)


# --- Account history: incremental SCD2 merge ---------------------------------------------

def store_account_history(store: TableStore, clean_accounts: DataFrame, buckets: int = 64) -> int:
    """Write a full account history with the identity columns merges need."""
    h = history_of(clean_accounts, "accounts", keep_lineage=True)
    h = h.withColumn(BUCKET, F.pmod(F.xxhash64("account_id"), F.lit(buckets)).cast("int"))
    return store.overwrite(h, "silver", "dim_accounts", [BUCKET])


def merge_account_history(store: TableStore, batch: DataFrame, buckets: int = 64) -> int:
    """Merge cleaned account rows into the stored history, rewriting only touched buckets.

    Existing versions keep their surrogate keys; neighbours of inserted
    versions get new ``valid_to``, ``is_current`` and ``version_number``.
    """
    spec = HISTORIES["accounts"]
    spark = batch.sparkSession
    store.recover(spark, "silver", "dim_accounts")
    history = store.read(spark, "silver", "dim_accounts")
    cols = [c for c in history.columns if c != BUCKET]
    affected, touched = merge_scd2(history.select(*cols), batch, spec["key"], spec["changed_at"],
                                   spec["tracked"], spec["sk"])
    affected = affected.withColumn(BUCKET, F.pmod(F.xxhash64("account_id"), F.lit(buckets)).cast("int"))
    affected = materialize(affected)
    buckets_hit = [r[0] for r in affected.select(BUCKET).distinct().collect()]  # at most `buckets`
    if not buckets_hit:
        return 0
    untouched = (history.where(F.col(BUCKET).isin(buckets_hit))
                 .join(materialize(touched), "account_id", "left_anti"))
    return store.swap(untouched.select(*affected.columns).unionByName(affected), "silver", "dim_accounts", [BUCKET])


def scd2_accounts_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Build the history from the full accounts file, merge the change files, return it."""
    m = Shipping(spark, root)
    store = TableStore(new_run_dir(spark, "accounts-history"))
    clean = m.silver("accounts")
    full = clean.where(F.col("_source_file") == FULL_FILE["accounts"])
    store_account_history(store, full)
    merge_account_history(store, clean.where(~F.col("_source_file").eqNullSafe(FULL_FILE["accounts"])))
    spec = HISTORIES["accounts"]
    from quayside.plans.model import VERSION_COLUMNS
    return store.read(spark, "silver", "dim_accounts").select(*spec["columns"], *VERSION_COLUMNS)


# --- Booking fact: partition refresh -----------------------------------------------------

def store_booking_fact(store: TableStore, fact: DataFrame) -> int:
    return store.overwrite(fact, "gold", "fact_bookings", ["booking_year", "booking_month"])


def refresh_booking_fact(store: TableStore, batch_fact: DataFrame) -> int:
    """Add a batch's fact rows, rewriting only the booking-month partitions it touches.

    Stored rows that came from the batch's own landing files are replaced, so
    re-running a batch leaves the table unchanged.
    """
    return replace_partitions_with(store, "gold", "fact_bookings", batch_fact,
                                   ["booking_year", "booking_month"], source="_source_file")


def fact_bookings_partition_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Store the fact of the full bookings file, refresh it with the later files, return it."""
    m = Shipping(spark, root)
    store = TableStore(new_run_dir(spark, "fact-refresh"))
    clean = m.silver("bookings")
    hist = [m.history(e) for e in ("accounts", "vessels", "ports")]
    cols = [*FACT_BOOKINGS_COLUMNS, "_source_file"]
    full = fact_bookings(clean.where(F.col("_source_file") == FULL_FILE["bookings"]), *hist,
                         m.bounds()).select(*cols)
    store_booking_fact(store, full)
    later = fact_bookings(clean.where(~F.col("_source_file").eqNullSafe(FULL_FILE["bookings"])),
                          *hist, m.bounds()).select(*cols)
    refresh_booking_fact(store, later)
    return store.read(spark, "gold", "fact_bookings").select(*REFRESH_COLUMNS)


# --- Event fact: partition refresh --------------------------------------------------------

def refresh_event_fact(store: TableStore, batch_fact: DataFrame) -> int:
    """Add a batch's event fact rows, rewriting only the event dates it touches.

    Rows of one extract run (``_extracted_at``) come in one batch; stored rows
    of the batch's runs are replaced, so that a batch can be applied again.
    """
    return replace_partitions_with(store, "gold", "fact_cargo_events", batch_fact, ["event_date"], source="_extracted_at")


def fact_cargo_events_partition_refresh(spark: SparkSession, root: str, cutoff: str = "2024-12-01T00:00:00Z") -> DataFrame:
    """Store the fact of the events extracted before ``cutoff``, refresh it with the later ones, return it."""
    m = Shipping(spark, root)
    store = TableStore(new_run_dir(spark, "event-refresh"))
    fact = m.fact_cargo_events().select(*FACT_EVENTS_COLUMNS, "_extracted_at")
    before = F.coalesce(F.col("_extracted_at") < cutoff, F.lit(True))
    store.overwrite(fact.where(before), "gold", "fact_cargo_events", ["event_date"])
    refresh_event_fact(store, fact.where(~before))
    return store.read(spark, "gold", "fact_cargo_events").select(*FACT_EVENTS_COLUMNS)


__all__ = ["bookings_upsert", "cargo_events_dedup_merge", "current_bookings",
           "merge_account_history", "merge_cargo_events", "refresh_booking_fact",
           "scd2_accounts_incremental", "store_account_history", "store_booking_fact",
           "upsert_bookings", "fact_bookings_partition_refresh", "fact_cargo_events_partition_refresh", "refresh_event_fact", "cleaners", "Settings"]
