"""The shipping warehouse model: layers composed lazily from a landing source.

``Shipping`` wires the generic operators into the shipping star schema:

    raw extract -> Bronze (lineage) -> Silver (cleaned) -> SCD2 histories
    -> Gold dimensions and facts (point-in-time keys)

Every accessor returns a lazy DataFrame; Spark runs nothing until an action.
The same object serves ad-hoc queries (composed in one plan) and the stored
warehouse build in ``quayside.plans.warehouse``, which writes each layer and
reads it back before the next.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.cleaning import utc_date
from quayside.functions.derive import band, code_lookup, join_non_null
from quayside.functions.keys import date_key, stable_key
from quayside.operators.calendar import dim_date
from quayside.operators.history import scd2
from quayside.operators.joins import BROADCAST_MAX_ROWS, hot_keys, key_ranges, point_in_time_join
from quayside.plans import cleaners
from quayside.sources.landing import Landing


@dataclass
class Settings:
    """Run parameters. Dates that would read the clock are explicit here.

    The defaults describe a run at the close of the 2022-2024 business period.
    """

    as_of_year: int = 2025                     # plausibility limit of build years; vessel age
    contract_as_of: date = date(2025, 1, 1)   # 'currently active' date of contracts
    calendar_start_year: int = 2020
    calendar_end_year: int = 2030
    run_ts: datetime = field(default_factory=lambda: datetime.now(timezone.utc).replace(microsecond=0))
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)

    @property
    def run_timestamp_text(self) -> str:
        return self.run_ts.strftime("%Y-%m-%dT%H:%M:%SZ")


# Type-2 history definitions: natural key, change date, tracked columns, key name, output order.
HISTORIES: dict[str, dict] = {
    "accounts": dict(
        key="account_id", changed_at="last_modified_date", sk="account_sk",
        tracked=["account_tier", "region", "country_code", "is_active"],
        columns=["account_sk", "account_id", "account_tier", "region", "country_code", "is_active",
                 "account_name", "industry", "annual_revenue_usd", "employee_count",
                 "primary_trade_lane", "owner_user_id"]),
    "vessels": dict(
        key="vessel_id", changed_at="last_updated", sk="vessel_sk",
        tracked=["flag_country", "operator", "is_active"],
        columns=["vessel_sk", "vessel_id", "imo_number", "vessel_name", "vessel_type",
                 "flag_country", "operator", "capacity_teu", "year_built", "is_active",
                 "home_port_code"]),
    "ports": dict(
        key="port_id", changed_at="last_updated", sk="port_sk",
        tracked=["port_type", "annual_capacity_teu", "is_active"],
        columns=["port_sk", "port_id", "port_code", "port_name", "country_code", "region",
                 "port_type", "annual_capacity_teu", "is_active"]),
}
VERSION_COLUMNS = ["valid_from", "valid_to", "is_current", "row_hash", "version_number"]

# The four point-in-time lookups of the booking fact: key column and history.
BOOKING_KEYS = {"account": ("account_id", "accounts"), "vessel": ("vessel_id", "vessels"),
                "origin_port": ("origin_port_id", "ports"), "dest_port": ("destination_port_id", "ports")}
BOOKING_LOOKUPS = tuple(BOOKING_KEYS)

# Bands and codes of the Gold dimensions and facts.
REVENUE_BANDS = [(100_000_000, "Enterprise"), (10_000_000, "Large"), (1_000_000, "Mid-Market")]
VESSEL_SIZES = [(18000, "Ultra Large (ULCV)"), (10000, "Very Large"), (5000, "Large"), (2000, "Medium")]
VESSEL_AGE_BANDS = [(5, "0–5 years"), (10, "6–10 years"), (20, "11–20 years")]
PORT_CAPACITY_BANDS = [(20_000_000, "Mega Hub"), (5_000_000, "Major Hub"), (1_000_000, "Regional Hub")]
RATE_TIER_RANKS = {"Standard": 1, "Preferred": 2, "Premium": 3, "Key Account": 4}
SLA_DAYS = {"Critical": 1, "High": 3, "Medium": 7, "Low": 14}

FACT_BOOKINGS_COLUMNS = [
    "booking_fact_sk", "booking_id", "booking_reference", "date_sk", "account_sk", "vessel_sk",
    "origin_port_sk", "dest_port_sk", "contract_id", "owner_user_id", "booking_status",
    "cargo_type", "container_size", "booking_month_label", "teu_count", "freight_rate_usd",
    "total_revenue_usd", "scheduled_transit_days", "arrival_delay_days", "is_delayed",
    "teu_count_is_corrected", "booking_date", "etd", "eta", "actual_departure", "actual_arrival",
    "booking_year", "booking_month"]
FACT_EVENTS_COLUMNS = [
    "event_fact_sk", "event_id", "booking_id", "date_sk", "vessel_sk", "port_sk", "event_type",
    "event_timestamp", "event_date", "location_lat", "location_lon", "delay_hours",
    "is_delay_event", "notes"]
FACT_CASES_COLUMNS = [
    "case_fact_sk", "case_id", "case_number", "booking_id", "date_sk", "account_sk",
    "owner_user_id", "category", "priority", "status", "created_date", "resolved_date",
    "resolution_days", "customer_rating", "sla_days_target", "is_sla_breached"]

def not_cancelled():
    """Bookings that count as business: status known and not 'Cancelled'."""
    return F.col("booking_status").isNotNull() & (F.col("booking_status") != "Cancelled")


def transit_measures(bookings: DataFrame) -> DataFrame:
    """Scheduled transit, arrival delay and the three-valued delay flag of cleaned bookings."""
    delay = F.datediff("actual_arrival", "eta")
    return bookings.withColumns({
        "scheduled_transit_days": F.datediff("eta", "etd"),
        "arrival_delay_days": delay,
        "is_delayed": delay > 0,
    })


def history_of(clean: DataFrame, entity: str, keep_lineage: bool = False) -> DataFrame:
    """Type-2 history of a cleaned entity, with the declared output columns."""
    spec = HISTORIES[entity]
    h = scd2(clean, spec["key"], spec["changed_at"], spec["tracked"], spec["sk"],
             keep_lineage=keep_lineage)
    extra = ["_row_identity", "_repeat_ordinal", spec["changed_at"]] + cleaners.LINEAGE \
        if keep_lineage else []
    return h.select(*spec["columns"], *VERSION_COLUMNS, *extra)


class Shipping:
    """Lazy layers of the shipping warehouse over one landing source."""

    def __init__(self, spark: SparkSession, landing: Landing | str, settings: Settings | None = None):
        self.spark = spark
        self.landing = Landing.of(landing)
        self.settings = settings or Settings()
        self._memo: dict[str, DataFrame] = {}

    def _cached(self, name, build):
        if name not in self._memo:
            self._memo[name] = build()
        return self._memo[name]

    def small(self, entity: str) -> bool:
        """Whether the history of ``entity`` may be broadcast.

        A history has exactly one version per source row, so the source row
        count bounds it. The three history sources are counted in one job,
        which Parquet answers from file footers without reading columns.
        """
        return self.bounds()[entity]

    def bounds(self, max_rows: int = BROADCAST_MAX_ROWS) -> dict[str, bool]:
        if "bounds" not in self._memo:
            sources = ("accounts", "vessels", "ports")
            counted = None
            for e in sources:
                part = self.raw(e).select(F.lit(e).alias("entity"))
                counted = part if counted is None else counted.unionByName(part)
            rows = dict(counted.groupBy("entity").count().collect())  # three numbers
            self._memo["bounds"] = {e: rows.get(e, 0) <= max_rows for e in sources}
        return self._memo["bounds"]

    # Raw and Bronze -------------------------------------------------------
    def raw(self, entity: str) -> DataFrame:
        return self._cached(f"raw:{entity}", lambda: self.landing.read(self.spark, entity))

    def bronze(self, entity: str) -> DataFrame:
        """Raw rows untouched plus five lineage columns."""
        ts = self.settings.run_ts
        return self.raw(entity).withColumns({
            "_bronze_ingested_at": F.lit(ts).cast("timestamp"),
            "_source_object": F.lit(entity),
            "_source_path": F.coalesce(F.col("_source_file"), F.input_file_name()),
            "_bronze_year": F.lit(ts.year),
            "_bronze_month": F.lit(ts.month),
        })

    def bronze_columns(self, entity: str) -> list[str]:
        return self.bronze(entity).columns

    # Silver ---------------------------------------------------------------
    def clean(self, entity: str, source: DataFrame | None = None) -> DataFrame:
        df = source if source is not None else self.raw(entity)
        if entity == "vessels":
            return cleaners.clean_vessels(df, self.settings.as_of_year)
        return getattr(cleaners, f"clean_{entity}")(df)

    def silver(self, entity: str) -> DataFrame:
        return self._cached(f"silver:{entity}", lambda: self.clean(entity))

    # Histories ------------------------------------------------------------
    def history(self, entity: str) -> DataFrame:
        return self._cached(f"history:{entity}", lambda: history_of(self.silver(entity), entity))

    # Gold dimensions ------------------------------------------------------
    def dim_account(self) -> DataFrame:
        return dim_account(self.history("accounts"))

    def dim_vessel(self) -> DataFrame:
        return dim_vessel(self.history("vessels"), self.settings.as_of_year)

    def dim_port(self) -> DataFrame:
        return dim_port(self.history("ports"))

    def dim_contract(self) -> DataFrame:
        return dim_contract(self.silver("contracts"), self.settings.contract_as_of)

    def dim_user(self) -> DataFrame:
        return dim_user(self.silver("users"))

    def dim_date(self) -> DataFrame:
        s = self.settings
        return dim_date(self.spark, s.calendar_start_year, s.calendar_end_year)

    # Gold facts -----------------------------------------------------------
    def fact_bookings(self, bookings: DataFrame | None = None,
                      lookups: tuple[str, ...] = BOOKING_LOOKUPS) -> DataFrame:
        """The booking fact; ``lookups`` limits the keys resolved to those a report reads."""
        b = bookings if bookings is not None else self.silver("bookings")
        return self._cached(f"fact_bookings:{id(bookings)}:{lookups}", lambda: fact_bookings(
            b, self.history("accounts"), self.history("vessels"), self.history("ports"),
            self.bounds(), with_payload=True, lookups=lookups))

    def fact_cargo_events(self) -> DataFrame:
        return self._cached("fact_cargo_events", lambda: fact_cargo_events(
            self.silver("cargo_events"), self.history("vessels"), self.history("ports"),
            self.bounds()))

    def fact_cases(self) -> DataFrame:
        return self._cached("fact_cases", lambda: fact_cases(
            self.silver("cases"), self.history("accounts"), self.bounds()))


# Dimension builders --------------------------------------------------------

def dim_account(history: DataFrame) -> DataFrame:
    return history.withColumns({
        "revenue_band": band("annual_revenue_usd", REVENUE_BANDS, "SMB"),
        "account_display_label": join_non_null(" | ", "account_name", "account_tier", "country_code"),
        "is_historical": ~F.col("is_current"),
    })


def dim_vessel(history: DataFrame, as_of_year: int) -> DataFrame:
    age = (F.lit(as_of_year) - F.col("year_built")).cast("int")
    return history.withColumns({
        "vessel_size_category": band("capacity_teu", VESSEL_SIZES, "Small / Feeder"),
        "vessel_age_years": age,
        "vessel_age_band": band(age, VESSEL_AGE_BANDS, "20+ years", op="<="),
    })


def dim_port(history: DataFrame) -> DataFrame:
    code = F.concat(F.lit("("), F.col("port_code"), F.lit(")"))
    return history.withColumns({
        "capacity_band": band("annual_capacity_teu", PORT_CAPACITY_BANDS, "Feeder Port"),
        "port_display_label": F.concat_ws(" ", F.col("port_name"), code),
    })


def dim_contract(contracts: DataFrame, as_of: date) -> DataFrame:
    return contracts.drop(*cleaners.LINEAGE).withColumns({
        "contract_duration_days": F.datediff("end_date", "start_date"),
        "is_currently_active": F.coalesce((F.col("status") == "Active")
                                          & (F.col("end_date") >= F.lit(as_of)), F.lit(False)),
        "rate_tier_rank": code_lookup("rate_tier", RATE_TIER_RANKS, 0),
    })


def dim_user(users: DataFrame) -> DataFrame:
    return users.drop(*cleaners.LINEAGE).withColumn(
        "full_name", join_non_null(" ", "first_name", "last_name"))


# Fact builders -------------------------------------------------------------

def _hot(fact: DataFrame, keys: list[tuple[str, str]], bounds: dict[str, bool]) -> DataFrame | None:
    """Hot values of the key columns whose histories are not proven small; None when all are."""
    columns = [column for column, entity in keys if not bounds.get(entity)]
    return hot_keys(fact, columns) if columns else None


# Version attributes the in-memory model carries through its as-of lookups.
BOOKING_PAYLOAD = ["account_tier", "capacity_teu", "origin_region"]


def fact_bookings(bookings: DataFrame, accounts: DataFrame, vessels: DataFrame,
                  ports: DataFrame, bounds: dict[str, bool] | None = None,
                  with_payload: bool = False,
                  lookups: tuple[str, ...] = BOOKING_LOOKUPS) -> DataFrame:
    """One row per cleaned booking row with point-in-time keys and transit measures.

    ``bounds`` tells, per history, whether it is proven small enough to
    broadcast; unknown histories are measured. With ``with_payload`` the
    account tier, vessel capacity and origin region of the matched versions
    ride along (``BOOKING_PAYLOAD``), so reports by those attributes need no
    second join of the fact with a dimension.

    ``lookups`` names the keys to resolve; the others are left NULL. A
    history's intervals never overlap, so every lookup keeps the fact's rows
    as they are, and a report can resolve only the keys it reads.
    """
    b = bounds or {}
    d = "_booking_day"
    pay = (lambda cols: cols if with_payload else [])
    null_long = F.lit(None).cast("long")
    hot = _hot(bookings, [BOOKING_KEYS[x] for x in lookups], b)
    f = transit_measures(bookings).withColumn(d, utc_date("booking_date"))
    if "account" in lookups:
        f = point_in_time_join(f, key_ranges(accounts, "account_id", "account_sk",
                                             pay(["account_tier"])),
                               "account_id", d, "account_sk", small=b.get("accounts"), hot=hot,
                               payload=pay(["account_tier"]))
    else:
        f = f.withColumns({"account_sk": null_long, **{c: F.lit(None).cast("string")
                                                       for c in pay(["account_tier"])}})
    if "vessel" in lookups:
        f = point_in_time_join(f, key_ranges(vessels, "vessel_id", "vessel_sk",
                                             pay(["capacity_teu"])),
                               "vessel_id", d, "vessel_sk", small=b.get("vessels"), hot=hot,
                               payload=pay(["capacity_teu"]))
    else:
        f = f.withColumns({"vessel_sk": null_long, **{c: F.lit(None).cast("int")
                                                      for c in pay(["capacity_teu"])}})
    if "origin_port" in lookups:
        f = point_in_time_join(f, key_ranges(ports, "port_id", "port_sk", pay(["region"])),
                               "origin_port_id", d, "origin_port_sk", small=b.get("ports"), hot=hot,
                               payload=pay(["region"]))
    else:
        f = f.withColumns({"origin_port_sk": null_long, **{c: F.lit(None).cast("string")
                                                           for c in pay(["region"])}})
    if with_payload:
        f = f.withColumnRenamed("region", "origin_region")
    if "dest_port" in lookups:
        f = point_in_time_join(f, key_ranges(ports, "port_id", "port_sk"), "destination_port_id",
                               d, "dest_port_sk", small=b.get("ports"), hot=hot)
    else:
        f = f.withColumn("dest_port_sk", null_long)
    f = f.withColumns({
        "booking_fact_sk": stable_key("booking_id"),
        "date_sk": date_key(d),
        "booking_month_label": F.date_format(d, "MMM yyyy"),
    })
    # The natural account key rides along for reports on key resolution.
    return f.select(*FACT_BOOKINGS_COLUMNS, "account_id", *pay(BOOKING_PAYLOAD),
                    *[c for c in cleaners.LINEAGE if c in f.columns])


def fact_cargo_events(events: DataFrame, vessels: DataFrame, ports: DataFrame,
                      bounds: dict[str, bool] | None = None) -> DataFrame:
    """One row per cleaned event row with point-in-time vessel and port keys."""
    b = bounds or {}
    hot = _hot(events, [("vessel_id", "vessels"), ("port_id", "ports")], b)
    f = point_in_time_join(events, key_ranges(vessels, "vessel_id", "vessel_sk"), "vessel_id",
                           "event_date", "vessel_sk", small=b.get("vessels"), hot=hot)
    f = point_in_time_join(f, key_ranges(ports, "port_id", "port_sk"), "port_id", "event_date",
                           "port_sk", small=b.get("ports"), hot=hot)
    f = f.withColumns({
        "event_fact_sk": stable_key("event_id"),
        "date_sk": date_key("event_date"),
        "is_delay_event": F.coalesce(F.col("delay_hours") > 0, F.lit(False)),
    })
    return f.select(*FACT_EVENTS_COLUMNS, *[c for c in cleaners.LINEAGE if c in f.columns])


def fact_cases(cases: DataFrame, accounts: DataFrame,
               bounds: dict[str, bool] | None = None) -> DataFrame:
    """One row per cleaned case row with the account key at creation and SLA measures."""
    b = bounds or {}
    f = point_in_time_join(cases, key_ranges(accounts, "account_id", "account_sk"), "account_id",
                           "created_date", "account_sk", small=b.get("accounts"))
    target = code_lookup("priority", SLA_DAYS, 7)
    f = f.withColumns({
        "case_fact_sk": stable_key("case_id"),
        "date_sk": date_key("created_date"),
        "sla_days_target": target,
        "is_sla_breached": F.coalesce(F.col("resolution_days") > target, F.lit(False)),
    })
    return f.select(*FACT_CASES_COLUMNS, *[c for c in cleaners.LINEAGE if c in f.columns])
