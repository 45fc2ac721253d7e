"""Declared schemas of the nine landing entities.

Dates, timestamps and flags arrive as text and are typed by the Silver
cleaners; numbers are typed on read. ``_extracted_at`` is the extract run's
stamp and ``_source_file`` the landing file a row came in.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

S, I, L = StringType(), IntegerType(), LongType()

LINEAGE = [("_extracted_at", S), ("_source_file", S)]


def _schema(fields: list[tuple[str, DataType]]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields + LINEAGE])


SCHEMAS: dict[str, StructType] = {
    "users": _schema([
        ("user_id", S), ("first_name", S), ("last_name", S), ("email", S), ("department", S),
        ("role", S), ("region", S), ("is_active", S), ("created_date", S), ("last_login_date", S),
    ]),
    "ports": _schema([
        ("port_id", S), ("port_code", S), ("port_name", S), ("country_code", S), ("region", S),
        ("port_type", S), ("annual_capacity_teu", L), ("is_active", S), ("last_updated", S),
    ]),
    "vessels": _schema([
        ("vessel_id", S), ("imo_number", S), ("vessel_name", S), ("vessel_type", S),
        ("flag_country", S), ("operator", S), ("capacity_teu", I), ("year_built", I),
        ("is_active", S), ("home_port_code", S), ("last_updated", S),
    ]),
    "accounts": _schema([
        ("account_id", S), ("account_name", S), ("industry", S), ("account_tier", S), ("region", S),
        ("country_code", S), ("annual_revenue_usd", L), ("employee_count", I),
        ("primary_trade_lane", S), ("owner_user_id", S), ("is_active", S), ("created_date", S),
        ("last_modified_date", S),
    ]),
    "contacts": _schema([
        ("contact_id", S), ("account_id", S), ("first_name", S), ("last_name", S), ("email", S),
        ("phone", S), ("job_title", S), ("contact_type", S), ("is_active", S), ("created_date", S),
    ]),
    "contracts": _schema([
        ("contract_id", S), ("account_id", S), ("contract_name", S), ("contract_type", S),
        ("rate_tier", S), ("origin_region", S), ("destination_region", S), ("cargo_type", S),
        ("volume_commitment_teu", I), ("rate_per_teu_usd", I), ("contract_value_usd", L),
        ("start_date", S), ("end_date", S), ("status", S), ("owner_user_id", S), ("created_date", S),
    ]),
    "bookings": _schema([
        ("booking_id", S), ("booking_reference", S), ("account_id", S), ("contact_id", S),
        ("contract_id", S), ("vessel_id", S), ("origin_port_id", S), ("destination_port_id", S),
        ("cargo_type", S), ("container_size", S), ("teu_count", I), ("booking_status", S),
        ("freight_rate_usd", I), ("total_revenue_usd", DecimalType(12, 2)), ("booking_date", S),
        ("etd", S), ("eta", S), ("actual_departure", S), ("actual_arrival", S),
        ("owner_user_id", S), ("created_date", S), ("last_modified_date", S),
    ]),
    "cargo_events": _schema([
        ("event_id", S), ("booking_id", S), ("vessel_id", S), ("port_id", S), ("event_type", S),
        ("event_timestamp", S), ("location_lat", DecimalType(9, 6)),
        ("location_lon", DecimalType(9, 6)), ("delay_hours", I), ("notes", S),
    ]),
    "cases": _schema([
        ("case_id", S), ("case_number", S), ("account_id", S), ("contact_id", S), ("booking_id", S),
        ("subject", S), ("category", S), ("priority", S), ("status", S), ("owner_user_id", S),
        ("created_date", S), ("resolved_date", S), ("resolution_days", I), ("customer_rating", I),
    ]),
}

ENTITIES: list[str] = list(SCHEMAS)

# Entities whose landing folder also holds a file of change images.
CHANGING_ENTITIES = ("ports", "vessels", "accounts")

# Bronze partition column per entity (None: unpartitioned).
BRONZE_PARTITIONS: dict[str, list[str]] = {
    "users": ["department"],
    "accounts": ["region"],
    "contracts": ["status"],
    "bookings": ["booking_status"],
    "cases": ["status"],
}
