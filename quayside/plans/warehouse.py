"""The stored warehouse: ingest, clean, historise, build dimensions and facts, check quality.

Each step reads the previous layer from storage, writes its own tables with
``overwrite`` (so a rerun or a restart never duplicates rows) and returns a
small report DataFrame. Reading each layer back from storage cuts the plan
lineage between steps, so a lost executor recomputes at most one step's work.

Layout under the warehouse root::

    bronze/<entity>                    raw rows + lineage, partitioned as configured
    silver/<table>                     cleaned rows (+ the three histories dim_*)
    gold/<dim_* | fact_*>              dimensions, calendar and facts
    quality/dq_results_log             appended check results of every run
    quality/refresh_log                appended steps of every refresh, with times and reasons
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.operators import quality as q
from quayside.operators.history import history_summary
from quayside.operators.joins import within_rows
from quayside.plans import cleaners
from quayside.plans.model import (
    FACT_BOOKINGS_COLUMNS,
    FACT_CASES_COLUMNS,
    FACT_EVENTS_COLUMNS,
    HISTORIES,
    Settings,
    Shipping,
    dim_account,
    dim_contract,
    dim_port,
    dim_user,
    dim_vessel,
    fact_bookings,
    fact_cargo_events,
    fact_cases,
    history_of,
)
from quayside.plans.quality_checks import run_checks
from quayside.session import new_run_dir
from quayside.sources.landing import Landing
from quayside.sources.schemas import BRONZE_PARTITIONS, ENTITIES, SCHEMAS
from quayside.sources.sinks import BATCH, TableStore

SILVER_TABLES = {"users": "users", "ports": "ports_all_versions",
                 "vessels": "vessels_all_versions", "accounts": "accounts_all_versions",
                 "contacts": "contacts", "contracts": "contracts", "bookings": "bookings",
                 "cargo_events": "cargo_events", "cases": "cases"}
SILVER_PARTITIONS = {"bookings": ["booking_year", "booking_month"], "cargo_events": ["event_date"],
                     "accounts": ["region"], "contracts": ["status"], "cases": ["status"]}
HISTORY_TABLES = {"accounts": "dim_accounts", "vessels": "dim_vessels", "ports": "dim_ports"}
GOLD_DIMENSIONS = ["dim_account", "dim_vessel", "dim_port", "dim_contract", "dim_user", "dim_date"]
FACT_PARTITIONS = {"fact_bookings": ["booking_year", "booking_month"],
                   "fact_cargo_events": ["event_date"], "fact_cases": ["status"]}
# Per fact: its Silver entity, its columns, how it is built, and the histories that it looks keys up in.
FACTS = {"fact_bookings": ("bookings", FACT_BOOKINGS_COLUMNS, fact_bookings, ("accounts", "vessels", "ports")),
         "fact_cargo_events": ("cargo_events", FACT_EVENTS_COLUMNS, fact_cargo_events, ("vessels", "ports")),
         "fact_cases": ("cases", FACT_CASES_COLUMNS, fact_cases, ("accounts",))}
QUALITY_LOG = ("quality", "dq_results_log")
RUN_LOG = ("quality", "refresh_log")
RUN_COLUMNS = "step string, step_order int, status string, started_at timestamp, ended_at timestamp, reason string"
STEPS = ["bronze_ingest", "silver_cleaning", "scd2_history_build", "gold_dimensions_build",
         "gold_facts_build", "quality_suite"]

LOG = logging.getLogger(__name__)


class IngestError(RuntimeError):
    """Raised after all entities were attempted when any of them did not load cleanly."""

    def __init__(self, report: DataFrame, reasons: dict[str, str]):
        super().__init__("; ".join(f"{entity}: {reason}" for entity, reason in reasons.items()))
        self.report = report


@dataclass
class Warehouse:
    """A stored warehouse over one landing source."""

    spark: SparkSession
    landing: Landing
    store: TableStore
    settings: Settings

    @classmethod
    def create(cls, spark: SparkSession, landing: Landing | str, root: str | None = None,
               settings: Settings | None = None, fmt: str = "parquet") -> "Warehouse":
        landing = Landing.of(landing)
        root = root or new_run_dir(spark, "warehouse")
        return cls(spark, landing, TableStore(root, fmt), settings or Settings())

    @property
    def model(self) -> Shipping:
        return Shipping(self.spark, self.landing, self.settings)

    def _empty(self, schema: StructType) -> DataFrame:
        return self.spark.createDataFrame([], schema)

    # Schemas of stored layers, derived from the code that writes them.
    def bronze_schema(self, entity: str) -> StructType:
        return self.model.bronze(entity).schema

    def silver_schema(self, entity: str) -> StructType:
        return self.model.clean(entity, self._empty(self.bronze_schema(entity))) \
            .drop("_bronze_ingested_at", "_source_path", "_bronze_year", "_bronze_month") \
            .withColumn("_silver_cleaned_at", F.lit(None).cast("timestamp")).schema

    # Layer accessors over storage (same names as Shipping) -----------------
    def bronze(self, entity: str) -> DataFrame:
        return self.store.read(self.spark, "bronze", entity, self.bronze_schema(entity))

    def bronze_columns(self, entity: str) -> list[str]:
        return self.store.columns(self.spark, "bronze", entity)

    def silver(self, entity: str) -> DataFrame:
        return self.store.read(self.spark, "silver", SILVER_TABLES[entity], self.silver_schema(entity))

    def history(self, entity: str) -> DataFrame:
        return self.store.read(self.spark, "silver", HISTORY_TABLES[entity])

    def gold(self, name: str) -> DataFrame:
        return self.store.read(self.spark, "gold", name)

    def fact_bookings(self) -> DataFrame:
        return self.gold("fact_bookings")

    def fact_cargo_events(self) -> DataFrame:
        return self.gold("fact_cargo_events")

    def fact_cases(self) -> DataFrame:
        return self.gold("fact_cases")

    def dim_date(self) -> DataFrame:
        return self.gold("dim_date")

    def small(self, entity: str) -> bool:
        """Whether a stored history may be broadcast (row count from Parquet footers)."""
        return within_rows(self.history(entity))

    def bounds(self) -> dict[str, bool]:
        return {e: self.small(e) for e in HISTORY_TABLES}

    def _report(self, rows: list[tuple], schema: str) -> DataFrame:
        # Reports hold one row per table or step: a handful of rows built on the driver.
        return self.spark.createDataFrame(rows, schema)

    # Steps -----------------------------------------------------------------
    def _load(self) -> tuple[list[tuple], dict[str, str]]:
        """Write every Bronze table; (entity, rows read, rows written, status) of all, and reasons of failures."""
        rows, reasons = [], {}
        for entity in ENTITIES:
            try:
                read = self.model.raw(entity).count()
                written = self.store.overwrite(self.model.bronze(entity), "bronze", entity,
                                               BRONZE_PARTITIONS.get(entity, ()))
                rows.append((entity, read, written, "SUCCESS" if read == written else "MISMATCH"))
                if read != written:
                    reasons[entity] = f"{read} rows read, {written} stored"
            except Exception as error:  # every entity is attempted before failing
                LOG.exception("Loading %s failed", entity)
                reasons[entity] = str(error)
                rows.append((entity, None, None, "ERROR"))
        return rows, reasons

    def bronze_ingest(self, fail_on_error: bool = True) -> DataFrame:
        """Load every raw extract untouched into Bronze with five lineage columns."""
        rows, reasons = self._load()
        report = self._report(rows, "entity string, rows_read bigint, rows_written bigint, status string")
        if fail_on_error and reasons:
            raise IngestError(report, reasons)
        return report

    def landing_ingest(self) -> DataFrame:
        """As ``bronze_ingest``, but never fails: the report has each entity's files and the reason of its failure."""
        rows, reasons = self._load()
        files = {r[0]: 0 if r[3] == "ERROR" else self.landing.files(self.spark, r[0]) for r in rows}
        return self._report([(entity, files[entity], read or 0, written, status, reasons.get(entity))
                             for entity, read, written, status in rows],
                            "entity string, file_count bigint, rows_read bigint, rows_written bigint, status string, reason string")

    def cleaned(self, entity: str, bronze: DataFrame) -> DataFrame:
        """Silver rows of Bronze rows."""
        return (self.model.clean(entity, bronze)
                .drop("_bronze_ingested_at", "_source_path", "_bronze_year", "_bronze_month")
                .withColumn("_silver_cleaned_at", F.lit(self.settings.run_ts).cast("timestamp")))

    def silver_cleaning(self) -> DataFrame:
        """Clean every Bronze table into Silver; row counts are kept."""
        rows = []
        for entity in ENTITIES:
            n = self.store.overwrite(self.cleaned(entity, self.bronze(entity)), "silver", SILVER_TABLES[entity],
                                     SILVER_PARTITIONS.get(entity, ()))
            rows.append((SILVER_TABLES[entity], n))
        return self._report(rows, "table_name string, row_count bigint")

    def scd2_history_build(self) -> DataFrame:
        """Build and store the three type-2 histories and summarise their versions."""
        summaries = []
        for entity, table in HISTORY_TABLES.items():
            clean = self.silver(entity).drop("_source_object", "_silver_cleaned_at")
            self.store.overwrite(history_of(clean, entity, keep_lineage=True), "silver", table)
            summaries.append(history_summary(self.history(entity), HISTORIES[entity]["key"], table))
        return summaries[0].unionByName(summaries[1]).unionByName(summaries[2])

    def gold_dimensions_build(self) -> DataFrame:
        """Build and store the Gold dimensions and the calendar."""
        s = self.settings
        ts = F.lit(s.run_ts).cast("timestamp")
        lineage = ["_row_identity", "_repeat_ordinal", "_source_object", "_silver_cleaned_at",
                   "last_modified_date", "last_updated", *cleaners.LINEAGE]
        dims = {
            "dim_account": dim_account(self.history("accounts")),
            "dim_vessel": dim_vessel(self.history("vessels"), s.as_of_year),
            "dim_port": dim_port(self.history("ports")),
            "dim_contract": dim_contract(self.silver("contracts"), s.contract_as_of),
            "dim_user": dim_user(self.silver("users")),
            "dim_date": self.model.dim_date(),
        }
        rows = []
        for name, df in dims.items():
            df = df.drop(*[c for c in lineage if c in df.columns]).withColumn("_gold_created_at", ts)
            rows.append((name, "DIMENSION", self.store.overwrite(df, "gold", name)))
        return self._report(rows, "table_name string, table_type string, row_count bigint")

    def fact(self, name: str, part: Column | None = None) -> DataFrame:
        """A fact from its Silver table and the histories; ``part`` selects Silver rows."""
        entity, columns, build, histories = FACTS[name]
        silver = self.silver(entity) if part is None else self.silver(entity).where(part)
        bounds = {e: self.small(e) for e in histories}
        fact = build(silver, *(self.history(e) for e in histories), bounds).select(*columns, "_source_file")
        return fact.withColumn("_gold_created_at", F.lit(self.settings.run_ts).cast("timestamp"))

    def gold_facts_build(self) -> DataFrame:
        """Build and store the three facts, partitioned for pruning by month, day and status."""
        facts = {name: self.fact(name) for name in FACT_PARTITIONS}
        rows = []
        for name, df in facts.items():
            entity, _, _, histories = FACTS[name]
            # Lookups in small histories leave the rows in the order of the Silver table's folders.
            clustered = FACT_PARTITIONS[name] == SILVER_PARTITIONS[entity] and all(map(self.small, histories))
            n = self.store.overwrite(df, "gold", name, FACT_PARTITIONS[name], clustered)
            rows.append((name, "FACT", n))
        return self._report(rows, "table_name string, table_type string, row_count bigint")

    def quality_suite(self, raise_on_fatal: bool = True) -> DataFrame:
        """Evaluate every check, append the results to the log, then gate on fatal failures."""
        s = self.settings
        results = run_checks(self, "all", s.run_id, s.run_timestamp_text,
                             s.calendar_start_year, s.calendar_end_year)
        # One evaluation feeds both the log and the gate: the log is written
        # first and the gate reads this execution's rows back. There is one row per check.
        execution = f"check-{uuid.uuid4().hex}"
        self.store.append(results.coalesce(1), *QUALITY_LOG, batch=execution)
        logged = self._logged().where(F.col(BATCH) == execution).select(*q.RESULT_COLUMNS)
        fatal = q.gate(logged).collect()  # at most one row per configured check
        if fatal and raise_on_fatal:
            details = "; ".join(f"{r.layer}.{r.table}.{r.check_name} expected {r.expected_value} "
                                f"actual {r.actual_value} (run {r.run_id})" for r in fatal)
            raise q.QualityGateError(details)
        return logged

    def _logged(self) -> DataFrame:
        return self.store.read(self.spark, *QUALITY_LOG, new_columns=True)

    def quality_log(self) -> DataFrame:
        """The results of every execution of the quality step so far."""
        return self._logged().select(*q.RESULT_COLUMNS)

    def refresh(self, start_at: int = 1) -> DataFrame:
        """Run the six steps in order from ``start_at``, stopping at the first failure, and log the run."""
        rows, failed = [], False
        for i, step in enumerate(STEPS, start=1):
            if i < start_at or failed:
                rows.append((step, i, "NOT_RUN", None, None, None))
                continue
            started, reason = datetime.now(timezone.utc), None
            try:
                getattr(self, step)()
            except Exception as error:  # a failed step is reported, later steps are skipped
                LOG.exception("Step %s failed", step)
                reason, failed = str(error) or type(error).__name__, True
            rows.append((step, i, "FAILED" if failed else "SUCCESS", started, datetime.now(timezone.utc), reason))
        report = self._report(rows, RUN_COLUMNS)
        number = (self.run_log().agg(F.max("run_number")).first()[0] or 0) + 1
        self.store.append(report.withColumn("run_number", F.lit(number)).coalesce(1), *RUN_LOG, batch=f"run-{number}")
        return report.select("step", "step_order", "status")

    def run_log(self) -> DataFrame:
        """Every step of every refresh so far: status, times and, where it failed, the reason."""
        schema = StructType.fromDDL(f"run_number int, {RUN_COLUMNS}")
        if not self.store.exists(self.spark, *RUN_LOG):
            return self._empty(schema)
        return self.store.read(self.spark, *RUN_LOG, schema)

    def restart(self) -> DataFrame:
        """Refresh from the step at which the last logged run failed; after a whole run, from the first one.

        Every step replaces its own tables, so what the failed step had written is not doubled.
        """
        log = self.run_log()
        last = log.groupBy("run_number").agg(F.min(F.when(F.col("status") == "FAILED", F.col("step_order"))).alias("step"))
        failed = last.orderBy(F.desc("run_number")).first()
        return self.refresh(failed.step if failed and failed.step else 1)

    def table_row_counts(self) -> DataFrame:
        """Rows per stored table across the layers; Gold tables tagged as dimension or fact."""
        tables = ([("bronze", e, None) for e in ENTITIES]
                  + [("silver", t, None) for t in SILVER_TABLES.values()]
                  + [("silver", t, None) for t in HISTORY_TABLES.values()]
                  + [("gold", d, "DIMENSION") for d in GOLD_DIMENSIONS]
                  + [("gold", f, "FACT") for f in FACT_PARTITIONS])
        parts = [self.store.read(self.spark, layer, name)
                 .agg(F.count(F.lit(1)).alias("row_count"))
                 .select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"),
                         F.lit(kind).cast("string").alias("table_type"), "row_count")
                 for layer, name, kind in tables]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


# Jobs taking (spark, landing root) -----------------------------------------------------

def _warehouse(spark: SparkSession, root: str, settings: Settings | None = None) -> Warehouse:
    return Warehouse.create(spark, root, settings=settings)


def bronze_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the nine extracts into a fresh warehouse and report rows read and written."""
    return _warehouse(spark, root).bronze_ingest()


def silver_cleaning(spark: SparkSession, root: str) -> DataFrame:
    """Ingest, then clean into Silver; report Silver row counts."""
    w = _warehouse(spark, root)
    w.bronze_ingest()
    return w.silver_cleaning()


def scd2_history_build(spark: SparkSession, root: str) -> DataFrame:
    """Ingest, clean, then build and store the three histories; summarise them."""
    w = _warehouse(spark, root)
    w.bronze_ingest()
    w.silver_cleaning()
    return w.scd2_history_build()


def gold_dimensions_build(spark: SparkSession, root: str) -> DataFrame:
    """Run the warehouse up to the Gold dimensions; report their row counts."""
    w = _warehouse(spark, root)
    w.bronze_ingest()
    w.silver_cleaning()
    w.scd2_history_build()
    return w.gold_dimensions_build()


def gold_facts_build(spark: SparkSession, root: str) -> DataFrame:
    """Run the warehouse up to the Gold facts; report their row counts."""
    w = _warehouse(spark, root)
    w.bronze_ingest()
    w.silver_cleaning()
    w.scd2_history_build()
    return w.gold_facts_build()


def _built(spark: SparkSession, root: str, settings: Settings | None = None) -> Warehouse:
    w = _warehouse(spark, root, settings)
    for step in STEPS[:-1]:
        getattr(w, step)()
    return w


def quality_suite(spark: SparkSession, root: str) -> DataFrame:
    """Build the warehouse, run every quality check once and return the logged results.

    The gate's verdict is reported by ``quality_gate``; here the results are
    returned even when a gating check failed.
    """
    return _built(spark, root).quality_suite(raise_on_fatal=False)


def quality_checks_bronze(spark: SparkSession, root: str) -> DataFrame:
    s = Settings()
    return run_checks(Shipping(spark, root, s), "bronze", s.run_id, s.run_timestamp_text)


def quality_checks_silver(spark: SparkSession, root: str) -> DataFrame:
    s = Settings()
    return run_checks(Shipping(spark, root, s), "silver", s.run_id, s.run_timestamp_text)


def quality_checks_gold(spark: SparkSession, root: str) -> DataFrame:
    s = Settings()
    return run_checks(Shipping(spark, root, s), "gold", s.run_id, s.run_timestamp_text,
                      s.calendar_start_year, s.calendar_end_year)


def quality_gate(spark: SparkSession, root: str) -> DataFrame:
    """Fatal failures of one quality run that must stop the run."""
    return q.gate(quality_suite(spark, root))


def quality_summary(spark: SparkSession, root: str) -> DataFrame:
    """One-row summary of one quality run with an overall verdict."""
    return q.summary(quality_suite(spark, root))


def quality_trend(spark: SparkSession, root: str, runs: int = 2) -> DataFrame:
    """Checks passed, warned and failed per logged run, after ``runs`` runs over the same data."""
    w = _built(spark, root)
    for _ in range(runs):
        w.settings = Settings(as_of_year=w.settings.as_of_year,
                              contract_as_of=w.settings.contract_as_of)
        w.quality_suite(raise_on_fatal=False)
    return q.trend(w.quality_log())


def quality_failures(spark: SparkSession, root: str) -> DataFrame:
    """The failed and warned checks of one run, FATAL first."""
    w = _built(spark, root)
    w.quality_suite(raise_on_fatal=False)
    return q.failures(w.quality_log(), w.settings.run_id)


def warehouse_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Run ingest, cleaning, history, dimensions, facts and quality; report each step."""
    return _warehouse(spark, root).refresh()


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per stored table after a full warehouse refresh."""
    w = _warehouse(spark, root)
    w.refresh()
    return w.table_row_counts()
