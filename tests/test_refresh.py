"""Later extracts: the stored warehouse ends like one built from all rows, and applying them again changes nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quayside.plans import warehouse as wh
from quayside.plans.refresh import apply_extract
from quayside.session import new_run_dir
from quayside.sources.landing import Landing
from quayside.sources.schemas import ENTITIES

STAMPS = {"_bronze_ingested_at", "_silver_cleaned_at", "_gold_created_at", "_source_path"}


def table(w, layer, name, keys=False):
    """A table's rows as text without stamps and, as two builds may differ in them, without surrogate keys."""
    df = w.store.read(w.spark, layer, name)
    own = sorted(c for c in df.columns if c not in STAMPS and (keys or not c.endswith("_sk") or c == "date_sk"))
    return sorted(map(str, df.select(*own).collect()))


def tables(w):
    return [(r.layer, r.table_name) for r in w.table_row_counts().collect()]


def versions(w, fact, key, history, id_column):
    """Every fact row with the version that its key names."""
    dim = w.history(history).select(F.col(key).alias("_sk"), id_column, "valid_from", "version_number")
    f = w.gold(fact)
    own = [F.col(c) for c in (f.columns[1], "date_sk", key)]
    return sorted(map(str, f.select(*own).join(dim, F.col(key) == F.col("_sk"), "left").drop("_sk", key).collect()))


@pytest.fixture(scope="module")
def folders(spark, data_dir):
    """One landing folder cut in two by extract file, with accounts, vessels and ports that change in between."""
    whole, first, later = (new_run_dir(spark, f"t-{n}") for n in ("whole", "first", "later"))
    for entity in ENTITIES:
        rows = Landing(f"{data_dir}/odd").read(spark, entity)
        early = F.coalesce(F.col("_source_file").endswith("_full.csv"), F.lit(False))
        if entity == "cargo_events":  # few event dates, since each is a folder of its own
            rows = rows.where(F.coalesce(F.substring("event_timestamp", 1, 7).isin("2024-02", "2023-07"), F.lit(True)))
        if entity in ("cargo_events", "cases"):
            early &= F.coalesce(F.col("_extracted_at") < "2024-02-15T00:00:00Z", F.lit(True))
        for path, some in ((whole, rows), (first, rows.where(early)), (later, rows.where(~early))):
            some.coalesce(1).write.parquet(f"{path}/{entity}.parquet")
    return whole, first, later


def built(spark, folder):
    w = wh.Warehouse.create(spark, folder)
    for step in wh.STEPS[:-1]:
        getattr(w, step)()
    return w


def test_later_extract_gives_the_tables_of_a_full_build(spark, folders):
    whole, first, later = folders
    full, w = built(spark, whole), built(spark, first)
    old_keys = {r[0] for r in w.history("accounts").select("account_sk").collect()}
    apply_extract(w, Landing(later))
    for layer, name in tables(full):
        assert table(w, layer, name) == table(full, layer, name), (layer, name)
    lookups = [("fact_bookings", "account_sk", "accounts", "account_id"), ("fact_bookings", "vessel_sk", "vessels", "vessel_id"),
               ("fact_cargo_events", "port_sk", "ports", "port_id"), ("fact_cases", "account_sk", "accounts", "account_id")]
    for lookup in lookups:
        assert versions(w, *lookup) == versions(full, *lookup), lookup
    assert old_keys <= {r[0] for r in w.history("accounts").select("account_sk").collect()}
    before = {t: table(w, *t, keys=True) for t in tables(w)}
    apply_extract(w, Landing(later))
    assert {t: table(w, *t, keys=True) for t in tables(w)} == before
