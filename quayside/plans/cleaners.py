"""Silver cleaners of the nine shipping entities, one projection each.

Each cleaner types dates and flags, normalises text and repairs numbers with
the rules of ``quayside.functions.cleaning``; it keeps every row (repeats and
all versions) and passes unlisted columns through. A cleaner is one
``select``, so it compiles to a single whole-stage-codegen stage with no
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions import cleaning as c

LINEAGE = ["_extracted_at", "_source_file"]


def _project(df: DataFrame, rules: dict, order: list[str]) -> DataFrame:
    extra = [x for x in df.columns if x not in order]
    return df.select(*[rules[n].alias(n) if n in rules else F.col(n) for n in order], *extra)


def clean_users(df: DataFrame) -> DataFrame:
    rules = {
        "first_name": c.title("first_name"), "last_name": c.title("last_name"),
        "email": c.lower("email"), "department": c.trim_spaces("department"),
        "role": c.trim_spaces("role"), "region": c.trim_spaces("region"),
        "is_active": c.parse_flag("is_active"), "created_date": c.parse_date("created_date"),
        "last_login_date": c.parse_date("last_login_date"),
    }
    order = ["user_id", "first_name", "last_name", "email", "department", "role", "region",
             "is_active", "created_date", "last_login_date", *LINEAGE]
    return _project(df, rules, order)


def clean_ports(df: DataFrame) -> DataFrame:
    rules = {
        "port_code": c.upper("port_code"), "country_code": c.upper("country_code"),
        "region": c.trim_spaces("region"), "port_type": c.title("port_type"),
        "annual_capacity_teu": c.null_non_positive("annual_capacity_teu"),
        "is_active": c.parse_flag("is_active"), "last_updated": c.parse_date("last_updated"),
    }
    order = ["port_id", "port_code", "port_name", "country_code", "region", "port_type",
             "annual_capacity_teu", "is_active", "last_updated", *LINEAGE]
    return _project(df, rules, order)


def clean_vessels(df: DataFrame, as_of_year: int) -> DataFrame:
    rules = {
        "vessel_name": c.trim_spaces("vessel_name"), "vessel_type": c.title("vessel_type"),
        "flag_country": c.upper("flag_country"), "operator": c.trim_spaces("operator"),
        "capacity_teu": c.null_non_positive("capacity_teu"),
        "year_built": c.null_outside("year_built", 1950, as_of_year),
        "is_active": c.parse_flag("is_active"), "last_updated": c.parse_date("last_updated"),
    }
    order = ["vessel_id", "imo_number", "vessel_name", "vessel_type", "flag_country", "operator",
             "capacity_teu", "year_built", "is_active", "home_port_code", "last_updated", *LINEAGE]
    return _project(df, rules, order)


def clean_accounts(df: DataFrame) -> DataFrame:
    rules = {
        "account_name": c.trim_spaces("account_name"), "industry": c.title("industry"),
        "account_tier": c.title("account_tier"), "region": c.trim_spaces("region"),
        "country_code": c.upper("country_code"),
        "annual_revenue_usd": c.null_non_positive("annual_revenue_usd"),
        "employee_count": c.null_non_positive("employee_count"),
        "is_active": c.parse_flag("is_active"), "created_date": c.parse_date("created_date"),
        "last_modified_date": c.parse_date("last_modified_date"),
    }
    order = ["account_id", "account_name", "industry", "account_tier", "region", "country_code",
             "annual_revenue_usd", "employee_count", "primary_trade_lane", "owner_user_id",
             "is_active", "created_date", "last_modified_date", *LINEAGE]
    return _project(df, rules, order)


def clean_contacts(df: DataFrame) -> DataFrame:
    rules = {
        "first_name": c.title("first_name"), "last_name": c.title("last_name"),
        "email": c.lower("email"), "job_title": c.title("job_title"),
        "contact_type": c.title("contact_type"), "is_active": c.parse_flag("is_active"),
        "created_date": c.parse_date("created_date"),
    }
    order = ["contact_id", "account_id", "first_name", "last_name", "email", "phone", "job_title",
             "contact_type", "is_active", "created_date", *LINEAGE]
    return _project(df, rules, order)


def clean_contracts(df: DataFrame) -> DataFrame:
    start = c.parse_date("start_date")
    end = c.parse_date("end_date")
    rules = {
        "contract_type": c.title("contract_type"), "rate_tier": c.title("rate_tier"),
        "cargo_type": c.title("cargo_type"),
        "volume_commitment_teu": c.null_non_positive("volume_commitment_teu"),
        "rate_per_teu_usd": c.null_non_positive("rate_per_teu_usd"),
        "contract_value_usd": c.null_non_positive("contract_value_usd"),
        "start_date": start, "end_date": c.null_unless_after(end, start),
        "status": c.title("status"), "created_date": c.parse_date("created_date"),
    }
    order = ["contract_id", "account_id", "contract_name", "contract_type", "rate_tier",
             "origin_region", "destination_region", "cargo_type", "volume_commitment_teu",
             "rate_per_teu_usd", "contract_value_usd", "start_date", "end_date", "status",
             "owner_user_id", "created_date", *LINEAGE]
    return _project(df, rules, order)


def clean_bookings(df: DataFrame) -> DataFrame:
    etd, eta = c.parse_date("etd"), c.parse_date("eta")
    booked = F.col("booking_date")
    valid_ts = c.parse_timestamp(booked).isNotNull()
    # Year and month are read from the UTC text, so they do not depend on the session zone.
    rules = {
        "cargo_type": c.fill_unknown("cargo_type"), "container_size": c.upper("container_size"),
        "teu_count": c.absolute("teu_count"),
        "teu_count_is_corrected": c.was_negative("teu_count"),
        "booking_status": c.title("booking_status"),
        "total_revenue_usd": c.null_negative("total_revenue_usd"),
        "booking_date": c.parse_timestamp(booked),
        "etd": etd, "eta": eta,
        "actual_departure": c.parse_date("actual_departure"),
        "actual_arrival": c.parse_date("actual_arrival"),
        "has_invalid_dates": c.flag_date_order(etd, eta),
        "created_date": c.parse_date("created_date"),
        "last_modified_date": c.parse_date("last_modified_date"),
        "booking_year": F.when(valid_ts, F.substring(booked, 1, 4).cast("int")),
        "booking_month": F.when(valid_ts, F.substring(booked, 6, 2).cast("int")),
    }
    order = ["booking_id", "booking_reference", "account_id", "contact_id", "contract_id",
             "vessel_id", "origin_port_id", "destination_port_id", "cargo_type", "container_size",
             "teu_count", "teu_count_is_corrected", "booking_status", "freight_rate_usd",
             "total_revenue_usd", "booking_date", "etd", "eta", "actual_departure",
             "actual_arrival", "has_invalid_dates", "owner_user_id", "created_date",
             "last_modified_date", "booking_year", "booking_month", *LINEAGE]
    return _project(df, rules, order)


def clean_cargo_events(df: DataFrame) -> DataFrame:
    ts_text = F.col("event_timestamp")
    # The event date is the date part of the UTC text, whatever the session zone.
    ts = c.parse_timestamp(ts_text)
    rules = {
        "event_type": c.title("event_type"), "event_timestamp": ts,
        "location_lat": c.null_outside("location_lat", -90, 90),
        "location_lon": c.null_outside("location_lon", -180, 180),
        "delay_hours": c.floor_at_zero("delay_hours"),
        "event_date": F.when(ts.isNotNull(), F.to_date(F.substring(ts_text, 1, 10))),
    }
    order = ["event_id", "booking_id", "vessel_id", "port_id", "event_type", "event_timestamp",
             "location_lat", "location_lon", "delay_hours", "notes", "event_date", *LINEAGE]
    return _project(df, rules, order)


def clean_cases(df: DataFrame) -> DataFrame:
    rules = {
        "category": c.title("category"), "priority": c.title("priority"),
        "status": c.title("status"), "created_date": c.parse_date("created_date"),
        "resolved_date": c.parse_date("resolved_date"),
        "resolution_days": c.null_negative("resolution_days"),
        "customer_rating": c.null_outside("customer_rating", 1, 5),
    }
    order = ["case_id", "case_number", "account_id", "contact_id", "booking_id", "subject",
             "category", "priority", "status", "owner_user_id", "created_date", "resolved_date",
             "resolution_days", "customer_rating", *LINEAGE]
    return _project(df, rules, order)


# Date and timestamp columns each cleaner parses, and how.
PARSED_DATES: dict[str, list[tuple[str, str]]] = {
    "users": [("created_date", "date"), ("last_login_date", "date")],
    "ports": [("last_updated", "date")],
    "vessels": [("last_updated", "date")],
    "accounts": [("created_date", "date"), ("last_modified_date", "date")],
    "contacts": [("created_date", "date")],
    "contracts": [("start_date", "date"), ("end_date", "date"), ("created_date", "date")],
    "bookings": [("booking_date", "timestamp"), ("etd", "date"), ("eta", "date"),
                 ("actual_departure", "date"), ("actual_arrival", "date"),
                 ("created_date", "date"), ("last_modified_date", "date")],
    "cargo_events": [("event_timestamp", "timestamp")],
    "cases": [("created_date", "date"), ("resolved_date", "date")],
}


def date_parse_failures(raw: dict[str, DataFrame]) -> DataFrame:
    """Per table and parsed column: values present but unparsable, with one example.

    Each table is scanned once: its date columns are unpivoted with ``stack``
    into (column, text) pairs and only failing texts survive to the
    aggregation.
    """
    parts = []
    for table, cols in PARSED_DATES.items():
        df = raw[table]
        pairs = F.inline(F.array(*[
            F.struct(F.lit(name).alias("column_name"), F.col(name).alias("text"),
                     (c.parse_date(name) if kind == "date" else c.parse_timestamp(name)).isNull()
                     .alias("bad"))
            for name, kind in cols]))
        failing = (df.select(pairs).where(F.col("text").isNotNull() & F.col("bad"))
                   .select(F.lit(table).alias("table_name"), "column_name", "text"))
        parts.append(failing)
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    return (u.groupBy("table_name", "column_name")
            .agg(F.count(F.lit(1)).alias("failed_rows"),
                 F.count_distinct("text").alias("distinct_values"),
                 F.min("text").alias("example"))
            .orderBy("table_name", "column_name"))
