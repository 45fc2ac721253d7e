"""Apply later extracts to a stored warehouse, touching only what they change.

An extract is a landing folder with some rows of every entity. All rows of one
extract run, that is, with the same ``_extracted_at`` and ``_source_file``,
come in the same extract. So a row that equals a stored one was applied before,
and every step can be repeated: after a stop, or when an extract comes again.

* Bronze and Silver get the rows that they lack.
* Histories are merged: existing versions keep their surrogate keys.
* Dimensions are derived from the histories anew.
* Facts are rebuilt in the partitions that hold rows of the extract, or rows
  whose account, vessel or port has a new version valid on their date.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.cleaning import utc_date
from quayside.functions.keys import content_hash
from quayside.operators.history import merge_scd2
from quayside.operators.joins import materialize
from quayside.plans.model import BOOKING_KEYS, HISTORIES, Shipping
from quayside.plans.warehouse import (
    FACT_PARTITIONS,
    FACTS,
    HISTORY_TABLES,
    SILVER_PARTITIONS,
    SILVER_TABLES,
    STEPS,
    Warehouse,
)
from quayside.sources.landing import Landing
from quayside.sources.schemas import BRONZE_PARTITIONS, ENTITIES

#: Columns that tell when and from where a row was stored, not what it holds.
STAMPS = {"_bronze_ingested_at", "_bronze_year", "_bronze_month", "_source_path", "_silver_cleaned_at"}
#: Per fact: its key columns with their histories.
FACT_KEYS = {"fact_bookings": list(BOOKING_KEYS.values()),
             "fact_cargo_events": [("vessel_id", "vessels"), ("port_id", "ports")],
             "fact_cases": [("account_id", "accounts")]}
#: The key whose share of resolved rows the refresh reports.
REPORTED_KEYS = {"fact_bookings": "account_sk", "fact_cargo_events": "port_sk", "fact_cases": "account_sk"}


def _fact_date(fact: str) -> Column:
    """The date that decides which version of a key is valid."""
    return {"fact_bookings": utc_date("booking_date"), "fact_cargo_events": F.col("event_date"),
            "fact_cases": F.col("created_date")}[fact]


def rows_lacking(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Incoming rows, repeats included, that no stored row equals; of those only rows of the same extract times are read."""
    columns = [c for c in incoming.columns if c not in STAMPS]
    span = incoming.agg(F.min("_extracted_at").alias("first"), F.max("_extracted_at").alias("last")).first()
    same_time = F.col("_extracted_at").isNull() | F.col("_extracted_at").between(F.lit(span.first), F.lit(span.last))
    known = stored.where(same_time).select(content_hash(columns).alias("_row")).distinct()
    return incoming.withColumn("_row", content_hash(columns)).join(known, "_row", "left_anti").select(*incoming.columns)


def _merge_history(w: Warehouse, entity: str, incoming: DataFrame) -> None:
    """Add the versions that an extract brings to a stored history; other keys' versions stay as they are."""
    spec, table = HISTORIES[entity], HISTORY_TABLES[entity]
    w.store.recover(w.spark, "silver", table)
    history = w.history(entity)
    batch = incoming.drop("_source_object", "_silver_cleaned_at")
    affected, touched = merge_scd2(history, batch, spec["key"], spec["changed_at"], spec["tracked"], spec["sk"])
    touched = materialize(touched)
    if not touched.isEmpty():
        w.store.swap(history.join(touched, spec["key"], "left_anti").unionByName(affected), "silver", table)


def _part(columns: list[str]) -> Column:
    """A partition's values as one text, so that a list of partitions can be filtered by."""
    return F.concat_ws("|", *(F.coalesce(F.col(c).cast("string"), F.lit("none")) for c in columns))


def touched_partitions(w: Warehouse, fact: str, extract: dict[str, DataFrame]) -> list[str]:
    """Partitions of a fact that hold rows of an extract, or rows that its new versions can change.

    A version dated some day can only change the keys of facts from that day
    on. Months, days or statuses are few, so the list is small at any size.
    """
    columns, silver = FACT_PARTITIONS[fact], w.silver(FACTS[fact][0])
    entities = sorted({entity for _, entity in FACT_KEYS[fact]})
    changed = reduce(DataFrame.union, [
        extract[e].groupBy(F.lit(e).alias("entity"), F.col(HISTORIES[e]["key"]).alias("key"))
        .agg(F.min(HISTORIES[e]["changed_at"]).alias("since")) for e in entities])
    keys = F.inline(F.array(*(F.struct(F.lit(e).alias("entity"), F.col(c).alias("key")) for c, e in FACT_KEYS[fact])))
    last = (silver.select(_part(columns).alias("part"), _fact_date(fact).alias("day"), keys)
            .groupBy("part", "entity", "key").agg(F.max("day").alias("day")))
    moved = last.join(changed, ["entity", "key"]).where("day >= since").select("part")
    return [r.part for r in extract[FACTS[fact][0]].select(_part(columns).alias("part")).union(moved).distinct().collect()]


def apply_extract(w: Warehouse, landing: Landing) -> None:
    """Bring all stored tables to the state of a full refresh over the earlier extracts and this one.

    Applying an extract again, whether after a stop or not, changes no row.
    """
    model, extract = Shipping(w.spark, landing, w.settings), {}
    for entity in ENTITIES:
        bronze = model.bronze(entity)
        extract[entity] = w.cleaned(entity, bronze)
        w.store.add(rows_lacking(bronze, w.bronze(entity)), "bronze", entity, BRONZE_PARTITIONS.get(entity, ()))
        w.store.add(rows_lacking(extract[entity], w.silver(entity)), "silver", SILVER_TABLES[entity],
                    SILVER_PARTITIONS.get(entity, ()))
    for entity in HISTORY_TABLES:
        _merge_history(w, entity, extract[entity])
    w.gold_dimensions_build()
    for fact, columns in FACT_PARTITIONS.items():
        w.store.recover(w.spark, "gold", fact)
        w.store.swap(w.fact(fact, _part(columns).isin(touched_partitions(w, fact, extract))), "gold", fact, columns)


def incremental_refresh(spark: SparkSession, first: str, later: str, root: str | None = None) -> DataFrame:
    """Build a warehouse from one landing folder, apply a later one, check its quality, and report its tables.

    Returns layer, table_name, rows_before, row_count and, for facts,
    resolved_rows: rows whose account (events: port) version was found.
    """
    w = Warehouse.create(spark, first, root)
    for step in STEPS[:-1]:
        getattr(w, step)()
    before = materialize(w.table_row_counts().select("layer", "table_name", F.col("row_count").alias("rows_before")))
    apply_extract(w, Landing(later))
    w.quality_suite(raise_on_fatal=False)
    resolved = reduce(DataFrame.union, [
        w.gold(fact).agg(F.lit("gold").alias("layer"), F.lit(fact).alias("table_name"), F.count(key).alias("resolved_rows"))
        for fact, key in REPORTED_KEYS.items()])
    return (w.table_row_counts().join(before, ["layer", "table_name"]).join(resolved, ["layer", "table_name"], "left")
            .select("layer", "table_name", "rows_before", "row_count", "resolved_rows"))
