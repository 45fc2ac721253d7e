"""The configured data-quality checks of the shipping warehouse (21 Bronze, 11 Silver, 10 Gold).

Checks read the layers through any object with the ``Shipping`` accessors
(``bronze``, ``silver``, ``history``, ``fact_*``, ``dim_date``), so they run
over stored tables after a build or over a lazily composed model.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.derive import pct
from quayside.operators.quality import (
    Check,
    above,
    at_least,
    at_most,
    count_rows,
    count_where,
    evaluate,
    surplus_rows,
    zero,
)
from quayside.sources.schemas import ENTITIES

# Minimum Bronze rows per entity.
MIN_ROWS = {"users": 50, "ports": 15, "vessels": 40, "accounts": 300, "contacts": 500,
            "contracts": 400, "bookings": 1500, "cargo_events": 3000, "cases": 600}
BRONZE_LINEAGE = ["_bronze_ingested_at", "_source_object", "_source_path"]


def bronze_checks(layers) -> list[tuple[DataFrame, list[Check]]]:
    out = []
    for entity in ENTITIES:
        df = layers.bronze(entity)
        n = MIN_ROWS[entity]
        checks = [
            Check("bronze", entity, "minimum_row_count", f"{entity} holds at least {n} rows",
                  "FATAL", f">= {n}", "rows", metric=count_rows(), passes=at_least(n)),
            Check("bronze", entity, "not_empty", f"{entity} is not empty", "FATAL", "> 0", "rows",
                  metric=count_rows(), passes=above(0)),
        ]
        if entity == "bookings":
            stored = layers.bronze_columns(entity)
            for col in BRONZE_LINEAGE:
                found = "present" if col in stored else "MISSING"
                checks.append(Check("bronze", entity, f"metadata_col_{col}",
                                    f"lineage column {col} exists", "FATAL", "present", "",
                                    metric=F.max(F.lit(found)),
                                    passes=lambda v, f=found: F.lit(f == "present"),
                                    render=lambda v, f=found: F.lit(f)))
        out.append((df, checks))
    return out


def _current_violations(history: DataFrame, key: str) -> DataFrame:
    per_key = history.groupBy(key).agg(F.count_if(F.col("is_current")).alias("cur"))
    return per_key.agg(F.count_if(F.col("cur") != 1).alias("value"))


def silver_checks(layers) -> list[tuple[DataFrame, list[Check]]]:
    b = layers.silver("bookings")
    bookings = [
        Check("silver", "bookings", "no_null_cargo_type", "cargo_type is filled after cleaning",
              "FATAL", "0", "null rows", metric=count_where(F.col("cargo_type").isNull()), passes=zero),
        Check("silver", "bookings", "no_negative_teu", "teu_count is not negative", "FATAL", "0",
              "negative rows", metric=count_where(F.col("teu_count") < 0), passes=zero),
        Check("silver", "bookings", "unknown_cargo_rate", "share of bookings with unknown cargo",
              "WARNING", "<= 10", "%",
              metric=pct(F.count_if(F.coalesce(F.col("cargo_type") == "Unknown", F.lit(False))),
                         F.count(F.lit(1))),
              passes=at_most(10)),
        Check("silver", "bookings", "booking_id_unique", "one row per booking_id", "FATAL", "0",
              "duplicate rows", metric=surplus_rows("booking_id"), passes=zero),
        Check("silver", "bookings", "no_null_booking_date", "booking_date parsed", "FATAL", "0",
              "null rows", metric=count_where(F.col("booking_date").isNull()), passes=zero),
    ]
    out = [(b, bookings)]
    units = {"accounts": "accounts with duplicate current rows",
             "vessels": "entities with duplicate current rows",
             "ports": "entities with duplicate current rows"}
    keys = {"accounts": "account_id", "vessels": "vessel_id", "ports": "port_id"}
    for entity in ("accounts", "vessels", "ports"):
        h = layers.history(entity)
        checks = [Check("silver", f"dim_{entity}", "scd2_single_current_row",
                        "every key has exactly one current version", "FATAL", "0", units[entity],
                        metric_df=_current_violations(h, keys[entity]), passes=zero)]
        if entity == "accounts":
            checks.append(Check("silver", "dim_accounts", "scd2_valid_date_range",
                                "no version ends before it starts", "FATAL", "0",
                                "rows with invalid date range",
                                metric=count_where(F.col("valid_to") < F.col("valid_from")),
                                passes=zero))
        out.append((h, checks))
    out.append((layers.silver("contracts"), [
        Check("silver", "contracts", "end_date_after_start_date", "contracts end after they start",
              "WARNING", "0", "rows with invalid date range",
              metric=count_where(F.col("end_date") <= F.col("start_date")), passes=zero)]))
    out.append((layers.silver("cases"), [
        Check("silver", "cases", "customer_rating_range", "ratings lie between 1 and 5", "FATAL",
              "0", "out-of-range rows",
              metric=count_where((F.col("customer_rating") < 1) | (F.col("customer_rating") > 5)),
              passes=zero)]))
    return out


def gold_checks(layers, calendar_start_year: int, calendar_end_year: int) -> list[tuple[DataFrame, list[Check]]]:
    fb = layers.fact_bookings()
    dates = layers.dim_date()
    orphan_dates = (fb.select("date_sk").distinct()
                    .join(dates.select("date_sk"), "date_sk", "left_anti")
                    .agg(F.count(F.lit(1)).alias("value")))
    days = (date(calendar_end_year, 12, 31) - date(calendar_start_year, 1, 1)).days + 1
    revenue = F.coalesce(F.sum("total_revenue_usd"), F.lit(0)).cast("decimal(22,2)")
    bookings = [
        Check("gold", "fact_bookings", "grain_integrity", "one row per booking_id", "FATAL", "0",
              "duplicate booking_ids", metric=surplus_rows("booking_id"), passes=zero),
        Check("gold", "fact_bookings", "account_sk_resolution",
              "bookings resolved to an account version", "WARNING", ">= 95", "%",
              metric=pct(F.count("account_sk"), F.count(F.lit(1))), passes=at_least(95)),
        Check("gold", "fact_bookings", "no_negative_revenue", "revenue is not negative", "FATAL",
              "0", "rows with negative revenue",
              metric=count_where(F.col("total_revenue_usd") < 0), passes=zero),
        Check("gold", "fact_bookings", "date_sk_in_dim_date", "every date key is in the calendar",
              "FATAL", "0", "unmatched date_sk values", metric_df=orphan_dates, passes=zero),
        Check("gold", "fact_bookings", "positive_teu_count", "TEU is positive", "FATAL", "0",
              "rows with zero or negative TEU", metric=count_where(F.col("teu_count") <= 0),
              passes=zero),
        Check("gold", "fact_bookings", "revenue_reasonableness", "total revenue is positive",
              "FATAL", "> 0", "USD", metric=revenue, passes=above(0)),
    ]
    return [
        (fb, bookings),
        (layers.fact_cargo_events(), [
            Check("gold", "fact_cargo_events", "grain_integrity", "one row per event_id", "FATAL",
                  "0", "duplicate event_ids", metric=surplus_rows("event_id"), passes=zero)]),
        (layers.fact_cases(), [
            Check("gold", "fact_cases", "grain_integrity", "one row per case_id", "FATAL", "0",
                  "duplicate case_ids", metric=surplus_rows("case_id"), passes=zero),
            Check("gold", "fact_cases", "non_negative_resolution_days",
                  "resolution days are not negative", "FATAL", "0",
                  "rows with negative resolution days",
                  metric=count_where(F.col("resolution_days") < 0), passes=zero)]),
        (dates, [
            Check("gold", "dim_date", "no_date_gaps", "one calendar row per day", "FATAL",
                  str(days), "rows", metric=count_rows(),
                  passes=lambda v, n=days: F.coalesce(v == n, F.lit(False)))]),
    ]


def run_checks(layers, layer: str, run_id: str, run_timestamp: str,
               calendar_start_year: int = 2020, calendar_end_year: int = 2030) -> DataFrame:
    """Results of one layer's checks ('bronze', 'silver', 'gold' or 'all')."""
    tables = []
    if layer in ("bronze", "all"):
        tables += bronze_checks(layers)
    if layer in ("silver", "all"):
        tables += silver_checks(layers)
    if layer in ("gold", "all"):
        tables += gold_checks(layers, calendar_start_year, calendar_end_year)
    return evaluate(tables, run_id, run_timestamp)
