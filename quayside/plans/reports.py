"""Reports over the shipping star schema and its Silver layer.

Each public function takes ``(spark, root)`` (``root`` is the landing folder)
plus optional parameters and returns a lazy DataFrame. The DataFrame-level
building blocks are the ``*_of`` functions, which take the model's layers.

Plans follow the same pattern throughout: filter early (Catalyst pushes the
status filters below the cleaning projection and the key lookups), aggregate
the large side before joining it to anything (map-side partial aggregation
absorbs hot keys such as the large forwarder account or the hub port), and
join aggregated results to dimension-sized tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions.cleaning import utc_date
from quayside.functions.derive import band, pct
from quayside.operators import history as hist
from quayside.operators.graph import shortest_hops
from quayside.operators.joins import star_join
from quayside.operators.merge import latest_per_key
from quayside.operators.profiling import duplicate_keys
from quayside.operators.ranking import top_k_per_group
from quayside.operators.sessions import sessionize
from quayside.plans import cleaners
from quayside.functions.derive import code_lookup
from quayside.plans.model import (
    FACT_BOOKINGS_COLUMNS,
    FACT_CASES_COLUMNS,
    FACT_EVENTS_COLUMNS,
    HISTORIES,
    not_cancelled,
    REVENUE_BANDS,
    SLA_DAYS,
    VESSEL_SIZES,
    VERSION_COLUMNS,
    Settings,
    Shipping,
    transit_measures,
)


def _model(spark: SparkSession, root: str, settings: Settings | None = None) -> Shipping:
    return Shipping(spark, root, settings)


# --- Silver, history, dimension and fact tables as queries --------------------------------

def _clean_query(entity: str):
    def run(spark: SparkSession, root: str, settings: Settings | None = None) -> DataFrame:
        return _model(spark, root, settings).silver(entity)
    run.__name__ = f"clean_{entity}"
    run.__doc__ = f"Cleaned {entity}: typed and normalised, one row out per row in."
    return run


clean_users = _clean_query("users")
clean_ports = _clean_query("ports")
clean_vessels = _clean_query("vessels")
clean_accounts = _clean_query("accounts")
clean_contacts = _clean_query("contacts")
clean_contracts = _clean_query("contracts")
clean_bookings = _clean_query("bookings")
clean_cargo_events = _clean_query("cargo_events")
clean_cases = _clean_query("cases")


def date_parse_failures(spark: SparkSession, root: str) -> DataFrame:
    """Unparsable date and timestamp texts per table and column, before cleaning nulls them."""
    m = _model(spark, root)
    return cleaners.date_parse_failures({t: m.raw(t) for t in cleaners.PARSED_DATES})


def scd2_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 history of accounts (one row per account row)."""
    return _model(spark, root).history("accounts")


def scd2_vessels(spark: SparkSession, root: str, settings: Settings | None = None) -> DataFrame:
    """Type-2 history of vessels (one row per vessel row)."""
    return _model(spark, root, settings).history("vessels")


def scd2_ports(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 history of ports (one row per port row)."""
    return _model(spark, root).history("ports")


def dim_account(spark: SparkSession, root: str) -> DataFrame:
    return _model(spark, root).dim_account()


def dim_vessel(spark: SparkSession, root: str, settings: Settings | None = None) -> DataFrame:
    return _model(spark, root, settings).dim_vessel()


def dim_port(spark: SparkSession, root: str) -> DataFrame:
    return _model(spark, root).dim_port()


def dim_contract(spark: SparkSession, root: str, settings: Settings | None = None) -> DataFrame:
    return _model(spark, root, settings).dim_contract()


def dim_user(spark: SparkSession, root: str) -> DataFrame:
    return _model(spark, root).dim_user()


def fact_bookings(spark: SparkSession, root: str) -> DataFrame:
    return _model(spark, root).fact_bookings().select(*FACT_BOOKINGS_COLUMNS)


def fact_cargo_events(spark: SparkSession, root: str) -> DataFrame:
    return _model(spark, root).fact_cargo_events().select(*FACT_EVENTS_COLUMNS)


def fact_cases(spark: SparkSession, root: str) -> DataFrame:
    return _model(spark, root).fact_cases().select(*FACT_CASES_COLUMNS)


# --- Star queries over the facts ---------------------------------------------------------

def revenue_by_tier_of(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Revenue, TEU, bookings and mean delay per tier held at booking time and month.

    ``fact`` carries ``account_tier`` of the account version valid at booking
    time (from the as-of lookup, or from ``tier_at_booking`` over a stored fact).
    """
    f = fact.where(not_cancelled()).select("account_tier", "date_sk", "booking_id",
                                         "total_revenue_usd", "teu_count", "arrival_delay_days")
    f = star_join(f, dim_date, "date_sk", ["year", "month", "month_year_label"], known_small=True)
    return (f.groupBy("account_tier", "month_year_label", "year", "month")
            .agg(F.sum("total_revenue_usd").alias("total_revenue"),
                 F.sum("teu_count").cast("long").alias("total_teu"),
                 F.count_distinct("booking_id").alias("booking_count"),
                 F.avg("arrival_delay_days").alias("avg_delay_days"))
            .orderBy(F.col("year").asc_nulls_first(), F.col("month").asc_nulls_first(),
                     F.col("account_tier").asc_nulls_first()))


def tier_at_booking(fact: DataFrame, dim_account: DataFrame, small: bool | None = None) -> DataFrame:
    """Star join of a stored booking fact with the account dimension on ``account_sk``."""
    return star_join(fact, dim_account, "account_sk", ["account_tier"], known_small=small)


def revenue_by_tier_month(spark: SparkSession, root: str) -> DataFrame:
    """Flagship: non-cancelled revenue per historical account tier and booking month."""
    m = _model(spark, root)
    return revenue_by_tier_of(m.fact_bookings(lookups=("account",)), m.dim_date())


def account_key_resolution_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Share of booking rows whose account resolved at booking time, per booking month."""
    m = _model(spark, root)
    f = m.fact_bookings(lookups=("account",))
    per = (f.groupBy("booking_year", "booking_month", "account_id")
           .agg(F.count(F.lit(1)).alias("rows"), F.count("account_sk").alias("resolved")))
    known = m.raw("accounts").select("account_id").where(F.col("account_id").isNotNull()) \
        .distinct().withColumn("_known", F.lit(True))
    per = per.join(known, "account_id", "left")
    out = per.groupBy("booking_year", "booking_month").agg(
        F.sum("rows").cast("long").alias("booking_rows"),
        F.sum("resolved").cast("long").alias("resolved_rows"),
        F.sum(F.when(F.col("_known"), F.col("rows") - F.col("resolved")).otherwise(0))
        .cast("long").alias("unresolved_known_account"))
    return (out.withColumn("resolved_pct", pct("resolved_rows", "booking_rows"))
            .orderBy(F.col("booking_year").asc_nulls_first(), F.col("booking_month").asc_nulls_first()))


def booking_fact_profile(spark: SparkSession, root: str) -> DataFrame:
    """One-row profile of the booking fact: key resolution, delays and unknown cargo."""
    f = _model(spark, root).fact_bookings(lookups=("account", "vessel"))
    agg = f.agg(F.count(F.lit(1)).alias("total_rows"),
                F.count("account_sk").alias("with_account_sk"),
                F.count("vessel_sk").alias("with_vessel_sk"),
                F.count_if(F.coalesce(F.col("is_delayed"), F.lit(False))).alias("delayed_rows"),
                F.count_if(F.coalesce(F.col("cargo_type") == "Unknown", F.lit(False)))
                .alias("unknown_cargo_rows"))
    return agg.select("total_rows", "with_account_sk",
                      pct("with_account_sk", "total_rows").alias("account_sk_pct"),
                      "with_vessel_sk", pct("with_vessel_sk", "total_rows").alias("vessel_sk_pct"),
                      "delayed_rows", "unknown_cargo_rows")


def delay_event_counts(spark: SparkSession, root: str) -> DataFrame:
    """Total cargo events and delay events.

    The delay flag depends only on the cleaned event, so the vessel and port
    lookups of the event fact are not needed to count it.
    """
    e = _model(spark, root).silver("cargo_events")
    return e.agg(F.count(F.lit(1)).alias("total_events"),
                 F.count_if(F.coalesce(F.col("delay_hours") > 0, F.lit(False))).alias("delay_events"))


def sla_measures(cases: DataFrame) -> DataFrame:
    target = code_lookup("priority", SLA_DAYS, 7)
    return cases.withColumns({
        "sla_days_target": target,
        "is_sla_breached": F.coalesce(F.col("resolution_days") > target, F.lit(False)),
    })


def sla_breach_counts(spark: SparkSession, root: str) -> DataFrame:
    """Total cases and SLA-breached cases (the breach flag needs no account lookup)."""
    c = sla_measures(_model(spark, root).silver("cases"))
    return c.agg(F.count(F.lit(1)).alias("total_cases"),
                 F.count_if(F.col("is_sla_breached")).alias("breached_cases"))


def revenue_by_vessel_size_month(spark: SparkSession, root: str) -> DataFrame:
    """Non-cancelled revenue, TEU and bookings per vessel size held at booking time and month.

    The size category is banded from the capacity of the vessel version the
    as-of lookup matched, exactly as the vessel dimension bands it.
    """
    m = _model(spark, root)
    f = m.fact_bookings(lookups=("vessel",)).where(not_cancelled())
    size = F.when(F.col("vessel_sk").isNotNull(), band("capacity_teu", VESSEL_SIZES, "Small / Feeder"))
    return f.groupBy(size.alias("vessel_size_category"), "booking_year", "booking_month").agg(
        F.sum("total_revenue_usd").alias("revenue"),
        F.sum("teu_count").cast("long").alias("teu"),
        F.count_distinct("booking_id").alias("bookings"))


def cargo_mix_by_region_quarter(spark: SparkSession, root: str) -> DataFrame:
    """TEU by cargo type per origin region and booking quarter, with each type's share."""
    m = _model(spark, root)
    f = (m.fact_bookings(lookups=("origin_port",)).where(not_cancelled())
         .withColumn("booking_quarter", ((F.col("booking_month") - 1) / 3 + 1).cast("int")))
    keys = ["origin_region", "cargo_type", "booking_year", "booking_quarter"]
    out = f.groupBy(*keys).agg(F.sum("teu_count").cast("long").alias("teu"),
                               F.count_distinct("booking_id").alias("bookings"))
    w = Window.partitionBy("origin_region", "booking_year", "booking_quarter")
    total = F.sum("teu").over(w)
    return out.withColumn("teu_share", F.when(total != 0, F.col("teu") / total).cast("double"))


def customer_rating_by_tier(spark: SparkSession, root: str) -> DataFrame:
    """Ratings and SLA breaches of cases per account tier held when the case was opened."""
    m = _model(spark, root)
    f = star_join(m.fact_cases(), m.dim_account(), "account_sk", ["account_tier"],
                  known_small=m.small("accounts"))
    agg = f.groupBy("account_tier").agg(
        F.count(F.lit(1)).alias("cases"), F.count("customer_rating").alias("rated"),
        F.avg("customer_rating").alias("avg_rating"), F.count("resolution_days").alias("resolved"),
        F.count_if(F.col("is_sla_breached")).alias("_breached"))
    return agg.withColumn("breach_pct", pct("_breached", "resolved")).drop("_breached")


def on_time_performance_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly arrival punctuality by month of actual arrival.

    The measures used depend only on the booking row, so they are computed
    from the cleaned bookings without the fact's key lookups (same rows).
    """
    b = transit_measures(_model(spark, root).silver("bookings")).where(
        F.col("arrival_delay_days").isNotNull())
    agg = (b.groupBy(F.year("actual_arrival").alias("arrival_year"),
                     F.month("actual_arrival").alias("arrival_month"))
           .agg(F.count_distinct("booking_id").alias("arrivals"),
                F.count(F.lit(1)).alias("arrival_rows"),
                F.count_if(F.col("is_delayed")).alias("delayed_rows"),
                F.avg("arrival_delay_days").alias("avg_delay_days"),
                F.max("arrival_delay_days").alias("max_delay_days")))
    return (agg.withColumn("on_time_pct", pct(F.col("arrival_rows") - F.col("delayed_rows"),
                                              "arrival_rows"))
            .select("arrival_year", "arrival_month", "arrivals", "arrival_rows", "delayed_rows",
                    "on_time_pct", "avg_delay_days", "max_delay_days")
            .orderBy("arrival_year", "arrival_month"))


def case_sla_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Volume, resolution, SLA breaches, resolution time and rating per category and priority."""
    c = sla_measures(_model(spark, root).silver("cases"))
    agg = c.groupBy("category", "priority").agg(
        F.count(F.lit(1)).alias("cases"), F.count_distinct("case_id").alias("distinct_cases"),
        F.count("resolution_days").alias("resolved"),
        F.count_if(F.col("is_sla_breached")).alias("breached"),
        F.avg("resolution_days").alias("avg_resolution_days"),
        F.avg("customer_rating").alias("avg_rating"))
    return agg.select("category", "priority", "cases", "distinct_cases", "resolved", "breached",
                      pct("breached", "resolved").alias("breach_pct"), "avg_resolution_days",
                      "avg_rating")


# --- Reports over cleaned bookings and events ---------------------------------------------

def lane_transit_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per origin/destination pair: bookings, TEU, transit, delay and on-time share."""
    b = transit_measures(_model(spark, root).silver("bookings")).where(not_cancelled())
    agg = b.groupBy("origin_port_id", "destination_port_id").agg(
        F.count_distinct("booking_id").alias("bookings"),
        F.sum("teu_count").cast("long").alias("teu"),
        F.avg("scheduled_transit_days").alias("avg_transit_days"),
        F.avg("arrival_delay_days").alias("avg_delay_days"),
        F.count_if(~F.col("is_delayed")).alias("_on_time"),
        F.count("is_delayed").alias("_known"))
    return agg.withColumn("on_time_pct", pct("_on_time", "_known")).drop("_on_time", "_known")


def vessel_monthly_teu(spark: SparkSession, root: str) -> DataFrame:
    """Booked TEU per vessel and month against the vessel's current capacity."""
    m = _model(spark, root)
    b = m.silver("bookings").where(not_cancelled())
    agg = b.groupBy("vessel_id", "booking_year", "booking_month").agg(
        F.count_distinct("booking_id").alias("bookings"),
        F.sum("teu_count").cast("long").alias("booked_teu"))
    current = (m.history("vessels").where(F.col("is_current"))
               .select("vessel_id", "capacity_teu"))
    out = star_join(agg, current, "vessel_id", ["capacity_teu"], known_small=m.small("vessels"))
    return out.withColumn("teu_to_capacity",
                          F.try_divide(F.col("booked_teu").cast("double"), F.col("capacity_teu")))


def port_event_activity_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily cargo event activity per port and event type."""
    e = _model(spark, root).silver("cargo_events")
    return e.groupBy("port_id", "event_date", "event_type").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("booking_id").alias("bookings"),
        F.count_if(F.coalesce(F.col("delay_hours") > 0, F.lit(False))).alias("delay_events"),
        F.sum("delay_hours").cast("long").alias("delay_hours"))


def contract_volume_attainment(spark: SparkSession, root: str) -> DataFrame:
    """Per contract, TEU booked under it within its validity window against its commitment."""
    m = _model(spark, root)
    contracts = m.silver("contracts")
    window = contracts.select(F.col("contract_id").alias("_cid"), "start_date", "end_date") \
        .where(F.col("_cid").isNotNull() & F.col("start_date").isNotNull())
    b = (m.silver("bookings").where(not_cancelled() & F.col("contract_id").isNotNull())
         .select("contract_id", "booking_id", "teu_count", utc_date("booking_date").alias("_d")))
    b = b.where(F.col("_d").isNotNull())
    q = b.join(window, (b["contract_id"] == window["_cid"]) & (b["_d"] >= window["start_date"])
               & (window["end_date"].isNull() | (b["_d"] <= window["end_date"])))
    # Several contract rows with one id would each match; the promise is one row per id.
    per = q.groupBy("contract_id").agg(F.count_distinct("booking_id").alias("bookings"),
                                       F.sum("teu_count").cast("long").alias("booked_teu"))
    out = contracts.select("contract_id", "account_id", "volume_commitment_teu") \
        .join(per, "contract_id", "left")
    return out.select("contract_id", "account_id", "volume_commitment_teu",
                      F.coalesce("bookings", F.lit(0)).cast("long").alias("bookings"),
                      F.coalesce("booked_teu", F.lit(0)).cast("long").alias("booked_teu"),
                      pct(F.coalesce("booked_teu", F.lit(0)), "volume_commitment_teu")
                      .alias("attainment_pct"))


def account_360(spark: SparkSession, root: str) -> DataFrame:
    """One row per current account with booking activity, revenue and service cases."""
    m = _model(spark, root)
    current = (m.history("accounts").where(F.col("is_current"))
               .select("account_id", "account_tier", "region",
                       band("annual_revenue_usd", REVENUE_BANDS, "SMB").alias("revenue_band")))
    b = m.silver("bookings").where(not_cancelled()).groupBy("account_id").agg(
        F.count_distinct("booking_id").alias("bookings"),
        F.sum("total_revenue_usd").alias("revenue"),
        F.sum("teu_count").cast("long").alias("teu"),
        F.min(utc_date("booking_date")).alias("first_booking"),
        F.max(utc_date("booking_date")).alias("last_booking"))
    closed = F.col("status").isin("Resolved", "Closed")
    c = m.silver("cases").groupBy("account_id").agg(
        F.count_distinct("case_id").alias("cases"),
        F.count_distinct(F.when(~F.coalesce(closed, F.lit(False)), F.col("case_id"))).alias("open_cases"),
        F.avg("customer_rating").alias("avg_rating"))
    out = current.join(b, "account_id", "left").join(c, "account_id", "left")
    return out.select("account_id", "account_tier", "region", "revenue_band",
                      F.coalesce("bookings", F.lit(0)).alias("bookings"),
                      F.col("revenue").cast("decimal(22,2)").alias("revenue"), "teu",
                      "first_booking", "last_booking",
                      F.coalesce("cases", F.lit(0)).alias("cases"),
                      F.coalesce("open_cases", F.lit(0)).alias("open_cases"), "avg_rating")


def top_accounts_by_revenue(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k accounts with the most non-cancelled revenue in each booking year."""
    m = _model(spark, root)
    per = (m.silver("bookings").where(not_cancelled() & F.col("booking_year").isNotNull())
           .groupBy("booking_year", "account_id")
           .agg(F.sum("total_revenue_usd").alias("revenue"))
           .where(F.col("revenue").isNotNull()))
    top = top_k_per_group(per, ["booking_year"],
                          [F.col("revenue").desc(), F.col("account_id").asc_nulls_first()], k,
                          split_on="account_id")
    names = (m.history("accounts").where(F.col("is_current"))
             .select("account_id", "account_name"))
    return (top.join(names, "account_id", "left")
            .select("booking_year", "rank", "account_id", "account_name",
                    F.col("revenue").cast("decimal(22,2)").alias("revenue"))
            .orderBy("booking_year", "rank"))


def raw_defect_profile(spark: SparkSession, root: str) -> DataFrame:
    """One-row profile of raw booking defects before cleaning."""
    b = _model(spark, root).raw("bookings")
    agg = b.agg(F.count(F.lit(1)).alias("total_rows"),
                F.count_if(F.col("cargo_type").isNull()).alias("null_cargo_type"),
                F.count_if(F.coalesce(F.col("teu_count") < 0, F.lit(False))).alias("negative_teu"),
                F.count_if(F.col("booking_id").isNull()).alias("null_booking_id"),
                F.count_if(F.col("actual_departure").isNull()).alias("null_actual_departure"))
    cols = ["null_cargo_type", "negative_teu", "null_booking_id", "null_actual_departure"]
    return agg.select("total_rows", *[x for c in cols
                                      for x in (F.col(c), pct(c, "total_rows").alias(f"{c}_pct"))])


def cleaning_profile(spark: SparkSession, root: str) -> DataFrame:
    """One-row profile of what booking cleaning did."""
    b = _model(spark, root).silver("bookings")
    return b.agg(F.count(F.lit(1)).alias("total_rows"),
                 F.count_if(F.coalesce(F.col("cargo_type") == "Unknown", F.lit(False))).alias("unknown_cargo"),
                 F.count_if(F.col("teu_count_is_corrected")).alias("corrected_teu"),
                 F.count_if(F.col("has_invalid_dates")).alias("invalid_dates"))


# --- Integrity and profiling -----------------------------------------------------------

def duplicate_keys_report(spark: SparkSession, root: str) -> DataFrame:
    """Natural keys of bookings, cargo events and cases that occur more than once."""
    m = _model(spark, root)
    parts = [duplicate_keys(m.raw(t), k).select(F.lit(t).alias("table_name"), "*")
             for t, k in (("bookings", "booking_id"), ("cargo_events", "event_id"),
                          ("cases", "case_id"))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# (child table, child column, parent table); the parent key is the parent's first column.
RELATIONSHIPS = [
    ("accounts", "owner_user_id", "users"), ("contracts", "owner_user_id", "users"),
    ("bookings", "owner_user_id", "users"), ("cases", "owner_user_id", "users"),
    ("contacts", "account_id", "accounts"), ("contracts", "account_id", "accounts"),
    ("bookings", "account_id", "accounts"), ("cases", "account_id", "accounts"),
    ("bookings", "contact_id", "contacts"), ("cases", "contact_id", "contacts"),
    ("bookings", "contract_id", "contracts"),
    ("bookings", "vessel_id", "vessels"), ("cargo_events", "vessel_id", "vessels"),
    ("bookings", "origin_port_id", "ports"), ("bookings", "destination_port_id", "ports"),
    ("cargo_events", "port_id", "ports"),
    ("cargo_events", "booking_id", "bookings"), ("cases", "booking_id", "bookings"),
]
PARENT_KEYS = {"users": "user_id", "accounts": "account_id", "contacts": "contact_id",
               "contracts": "contract_id", "vessels": "vessel_id", "ports": "port_id",
               "bookings": "booking_id"}


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    """Per foreign-key column: orphan values, rows holding them and NULL rows.

    Each child table is scanned once: its key columns are unpivoted and
    counted per value (map-side combined), then one join against the union of
    all parent keys marks orphans.
    """
    m = _model(spark, root)
    per_value = None
    for child in dict.fromkeys(c for c, _, _ in RELATIONSHIPS):
        rels = [(col, parent) for c, col, parent in RELATIONSHIPS if c == child]
        pairs = F.inline(F.array(*[F.struct(F.lit(col).alias("child_column"),
                                            F.lit(parent).alias("parent_table"),
                                            F.col(col).alias("value")) for col, parent in rels]))
        counted = (m.raw(child).select(pairs).groupBy("child_column", "parent_table", "value")
                   .agg(F.count(F.lit(1)).alias("rows"))
                   .withColumn("child_table", F.lit(child)))
        per_value = counted if per_value is None else per_value.unionByName(counted)
    parents = None
    for parent, key in PARENT_KEYS.items():
        p = m.raw(parent).select(F.lit(parent).alias("parent_table"), F.col(key).alias("value")) \
            .where(F.col("value").isNotNull())
        parents = p if parents is None else parents.unionByName(p)
    parents = parents.distinct().withColumn("_found", F.lit(True))
    marked = per_value.join(parents, ["parent_table", "value"], "left")
    orphan = F.col("value").isNotNull() & F.col("_found").isNull()
    agg = marked.groupBy("child_table", "child_column", "parent_table").agg(
        F.count_if(orphan).alias("orphan_keys"),
        F.coalesce(F.sum(F.when(orphan, F.col("rows"))), F.lit(0)).cast("long").alias("orphan_rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("rows"))), F.lit(0))
        .cast("long").alias("null_rows"))
    return agg.orderBy("child_table", "child_column")


# --- Approximate reports ---------------------------------------------------------------

def approx_distinct_accounts_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct booking accounts per booking month (HyperLogLog++, 1% rsd)."""
    b = _model(spark, root).silver("bookings")
    return b.groupBy("booking_year", "booking_month").agg(
        F.approx_count_distinct("account_id", 0.01).alias("active_accounts"),
        F.count(F.lit(1)).alias("booking_rows"))


def transit_delay_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, p90 and p99 of arrival delay days per origin port."""
    b = transit_measures(_model(spark, root).silver("bookings")) \
        .where(not_cancelled() & F.col("arrival_delay_days").isNotNull())
    q = F.percentile_approx("arrival_delay_days", [0.5, 0.9, 0.99], 10000)
    agg = b.groupBy("origin_port_id").agg(F.count(F.lit(1)).alias("n_values"), q.alias("_q"))
    return agg.select("origin_port_id", "n_values", F.col("_q")[0].cast("int").alias("p50"),
                      F.col("_q")[1].cast("int").alias("p90"), F.col("_q")[2].cast("int").alias("p99"))


def approx_top_ports_by_events(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ten busiest ports by cargo event rows (counts are exact, partially aggregated)."""
    e = _model(spark, root).raw("cargo_events").where(F.col("port_id").isNotNull())
    counts = e.groupBy("port_id").agg(F.count(F.lit(1)).alias("estimated_events"))
    w = Window.orderBy(F.col("estimated_events").desc(), F.col("port_id"))
    top = counts.orderBy(F.col("estimated_events").desc(), F.col("port_id")).limit(k)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "port_id",
                      "estimated_events")


# --- Sessions and graph -----------------------------------------------------------------

def vessel_voyage_sessions(spark: SparkSession, root: str, gap_hours: int = 168) -> DataFrame:
    """Voyages per vessel: events split by gaps of more than seven days."""
    e = (_model(spark, root).silver("cargo_events")
         .where(F.col("vessel_id").isNotNull() & F.col("event_timestamp").isNotNull())
         .select("event_id", "vessel_id", "event_timestamp", "booking_id", "port_id",
                 "delay_hours", "_extracted_at"))
    e = latest_per_key(e, "event_id", ["_extracted_at"])
    s = sessionize(e, "vessel_id", "event_timestamp", gap_hours * 3600, order_tiebreak="event_id")
    return (s.groupBy("vessel_id", F.col("session_number").alias("voyage_number"))
            .agg(F.min("event_timestamp").alias("voyage_start"),
                 F.max("event_timestamp").alias("voyage_end"),
                 F.count(F.lit(1)).alias("events"),
                 F.count_distinct("booking_id").alias("bookings"),
                 F.count_distinct("port_id").alias("ports"),
                 F.sum("delay_hours").cast("long").alias("delay_hours")))


def port_network_reachability(spark: SparkSession, root: str) -> DataFrame:
    """Least number of booked legs between every ordered pair of connected ports."""
    b = _model(spark, root).silver("bookings").where(not_cancelled())
    hops = shortest_hops(b, "origin_port_id", "destination_port_id")
    return hops.select(F.col("from_id").alias("from_port_id"), F.col("to_id").alias("to_port_id"),
                       F.col("hops").cast("int"))


# --- History queries --------------------------------------------------------------------

def accounts_as_of(spark: SparkSession, root: str, as_of: date = date(2023, 6, 30)) -> DataFrame:
    """Account attributes in force on ``as_of``."""
    h = _model(spark, root).history("accounts")
    return hist.snapshot_as_of(h, as_of).select(
        "account_id", "account_sk", "account_tier", "region", "country_code", "is_active",
        "version_number", "valid_from", "valid_to")


def account_version_history(spark: SparkSession, root: str,
                            account_ids: Sequence[str] | None = None) -> DataFrame:
    """All versions of the given accounts in version order.

    Without ``account_ids`` every account that has more than one version is audited.
    """
    h = _model(spark, root).history("accounts")
    if account_ids is None:
        keys = hist.changed_keys(h, ["account_id"]).select("account_id")
    else:
        keys = spark.createDataFrame([(a,) for a in account_ids], "account_id string")
    return (hist.key_history(h, "account_id", keys)
            .select("account_id", "version_number", "account_tier", "region", "country_code",
                    "is_active", "valid_from", "valid_to", "is_current", "row_hash")
            .orderBy("account_id", "version_number"))


def accounts_with_history(spark: SparkSession, root: str) -> DataFrame:
    """Accounts (by id and name) that have more than one version."""
    h = _model(spark, root).history("accounts")
    return hist.changed_keys(h, ["account_id", "account_name"]).orderBy("account_id", "account_name")


def scd2_integrity_check(spark: SparkSession, root: str) -> DataFrame:
    """Interval and current-version checks of the three histories."""
    m = _model(spark, root)
    parts = [hist.integrity(m.history(e), HISTORIES[e]["key"], f"dim_{e}")
             for e in ("accounts", "vessels", "ports")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def tier_migration_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Tier transitions between consecutive account versions, per year of change."""
    h = _model(spark, root).history("accounts")
    w = Window.partitionBy("account_id").orderBy("version_number")
    pairs = (h.select("account_id", F.col("account_tier").alias("from_tier"),
                      F.lead("account_tier").over(w).alias("to_tier"),
                      F.year(F.lead("valid_from").over(w)).alias("change_year"),
                      F.lead("version_number").over(w).alias("_next"))
             .where(F.col("_next").isNotNull()))
    return pairs.groupBy("from_tier", "to_tier", "change_year").agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("account_id").alias("accounts"))


__all__ = [n for n in dir() if not n.startswith("_")] + ["VERSION_COLUMNS"]
