"""Quality rules: failing and passing inputs, the gate, the summary and the log."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quayside.functions.derive import pct
from quayside.operators import quality as q
from quayside.plans import warehouse as wh
from quayside.plans.model import Settings, Shipping
from quayside.plans.quality_checks import run_checks
from quayside.session import new_run_dir
from quayside.sources.landing import Landing
from quayside.sources.schemas import ENTITIES


def checks_over(spark, rows):
    df = spark.createDataFrame(rows, "k string, v int")
    return q.evaluate([(df, [
        q.Check("silver", "t", "unique_k", "", "FATAL", "0", "rows", metric=q.surplus_rows("k"),
                passes=q.zero),
        q.Check("silver", "t", "no_negative", "", "FATAL", "0", "rows",
                metric=q.count_where(F.col("v") < 0), passes=q.zero),
        q.Check("silver", "t", "rate", "", "WARNING", "<= 10", "%",
                metric=pct(F.count_if(F.col("v") < 0), F.count(F.lit(1))), passes=q.at_most(10)),
    ])], "run-1", "2025-01-01T00:00:00Z")


def test_surplus_rows_count_null_as_one_key(spark):
    res = {r.check_name: r for r in checks_over(spark, [("a", 1), ("a", 1), ("a", 2), (None, 3), (None, 4)]).collect()}
    assert res["unique_k"].actual_value == "3" and res["unique_k"].status == "FATAL"
    assert res["no_negative"].status == "PASS"


def test_empty_table_fails_rates_without_error(spark):
    res = {r.check_name: r for r in checks_over(spark, []).collect()}
    assert res["rate"].actual_value is None and res["rate"].status == "WARNING"
    assert res["unique_k"].status == "PASS"


def test_gate_summary_and_failures(spark):
    res = checks_over(spark, [("a", -1), ("a", 1)])
    gate = res.transform(q.gate).collect()
    assert {r.check_name for r in gate} == {"unique_k", "no_negative"}
    s = q.summary(res).first()
    assert (s.total_checks, s.passed, s.warnings, s.fatals, s.verdict) == (3, 0, 1, 2, "FATAL FAILURES")
    clean = q.summary(checks_over(spark, [("a", 1)])).first()
    assert clean.verdict == "CLEAN"
    assert [r.severity for r in q.failures(res, "run-1").collect()] == ["FATAL", "FATAL", "WARNING"]


def test_all_checks_are_configured(spark, data_dir):
    s = Settings()
    res = run_checks(Shipping(spark, f"{data_dir}/sf0.01", s), "all", s.run_id, s.run_timestamp_text)
    rows = res.collect()
    assert len(rows) == 42
    assert {r.layer for r in rows} == {"bronze", "silver", "gold"}
    assert sum(r.severity == "WARNING" for r in rows) == 3
    assert len({(r.layer, r.table, r.check_name) for r in rows}) == 42
    calendar = [r for r in rows if r.check_name == "no_date_gaps"][0]
    assert calendar.actual_value == "4018" and calendar.status == "PASS"


def test_suite_logs_before_gating_and_trend_counts_runs(spark, data_dir):
    w = wh.Warehouse.create(spark, f"{data_dir}/sf0.001")
    for step in wh.STEPS[:-1]:
        getattr(w, step)()
    with pytest.raises(q.QualityGateError):
        w.quality_suite()  # the test data plants duplicate booking rows
    assert w.quality_log().count() == 42
    again = w.quality_suite(raise_on_fatal=False)  # the same run, as after a restart
    assert again.count() == 42 and w.quality_log().count() == 84
    w.settings = Settings()
    w.quality_suite(raise_on_fatal=False)
    trend = w.quality_log().transform(q.trend).collect()
    assert [r.total_checks for r in trend] == [84, 42]


def test_missing_lineage_column_of_stored_table_is_reported(spark, data_dir):
    w = wh.Warehouse.create(spark, f"{data_dir}/odd")
    w.store.overwrite(w.model.bronze("bookings").drop("_source_path"), "bronze", "bookings")

    class Layers(Shipping):
        def bronze_columns(self, entity):
            return w.bronze_columns(entity)

    found = run_checks(Layers(spark, f"{data_dir}/odd"), "bronze", "run-1", "2025-01-01T00:00:00Z")
    lineage = {r.check_name: (r.status, r.actual_value) for r in found.where("check_name like 'metadata_col%'").collect()}
    assert lineage.pop("metadata_col__source_path") == ("FATAL", "MISSING")
    assert set(lineage.values()) == {("PASS", "present")} and len(lineage) == 2


def test_runs_are_logged_with_reasons_and_restart_where_they_failed(spark, data_dir, monkeypatch):
    w = wh.Warehouse.create(spark, Landing(f"{data_dir}/sf0.001"))
    calls, broken = [], {"silver_cleaning": RuntimeError("disk full")}

    def step(name):
        def run(self):
            calls.append(name)
            if name in broken:
                raise broken.pop(name)
        return run

    for name in wh.STEPS:
        monkeypatch.setattr(wh.Warehouse, name, step(name))
    assert [r.status for r in w.refresh().collect()] == ["SUCCESS", "FAILED"] + ["NOT_RUN"] * 4
    w.restart()
    assert calls == wh.STEPS[:2] + wh.STEPS[1:]
    log = {(r.run_number, r.step_order): r for r in w.run_log().collect()}
    assert len(log) == 12 and log[1, 2].reason == "disk full" and log[1, 1].reason is None
    assert log[1, 3].started_at is None and log[1, 2].started_at <= log[1, 2].ended_at <= log[2, 2].started_at
    assert [log[2, i].status for i in range(1, 7)] == ["NOT_RUN"] + ["SUCCESS"] * 5
    w.restart()  # after a whole run, all steps again
    assert calls[-6:] == wh.STEPS


def test_ingest_names_every_entity_that_is_missing(spark, data_dir):
    root = new_run_dir(spark, "t-missing")
    Landing(f"{data_dir}/sf0.001").read(spark, "ports").write.parquet(f"{root}/ports.parquet")
    with pytest.raises(wh.IngestError) as error:
        wh.Warehouse.create(spark, root).bronze_ingest()
    assert all(f"{e}: " in str(error.value) for e in ENTITIES if e != "ports") and "ports: " not in str(error.value)
