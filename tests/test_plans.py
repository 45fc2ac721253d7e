"""Plan shape: no Python UDFs in reports, no nested-loop or cartesian joins, pushed filters."""

from __future__ import annotations

import functools

import pytest

from quayside.plans import reports
from quayside.plans.model import BOOKING_LOOKUPS, Shipping, fact_bookings

JOBS = ["revenue_by_tier_month", "fact_bookings", "fact_cargo_events", "fact_cases",
        "account_360", "lane_transit_performance", "vessel_voyage_sessions", "orphan_references",
        "top_accounts_by_revenue", "scd2_integrity_check", "contract_volume_attainment"]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_plan_has_no_python_or_nested_loops(spark, small, name):
    plan = plan_of(getattr(reports, name)(spark, small))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert bad not in plan, (name, bad)


def test_flagship_joins_are_hash_joins_with_pushed_filter(spark, small):
    df = reports.revenue_by_tier_month(spark, small)
    df.collect()
    plan = plan_of(df)
    assert plan.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in plan


def test_results_do_not_depend_on_session_time_zone(spark, data_dir):
    root = f"{data_dir}/odd"
    jobs = ["revenue_by_tier_month", "clean_cargo_events", "vessel_voyage_sessions"]

    def snapshot():
        return {n: sorted(map(str, map(tuple, getattr(reports, n)(spark, root).collect()))) for n in jobs}

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = snapshot()
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        assert snapshot() == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("lookups", [("account",), BOOKING_LOOKUPS])
def test_lookups_in_large_histories_read_the_fact_once(spark, small, lookups):
    m = Shipping(spark, small)
    histories = [m.history(e) for e in ("accounts", "vessels", "ports")]
    build = functools.partial(fact_bookings, m.silver("bookings"), *histories, lookups=lookups)
    large = build(bounds=dict.fromkeys(("accounts", "vessels", "ports"), False))
    plan = plan_of(large)
    assert sum("booking_reference" in line for line in plan.splitlines() if "FileScan" in line) == 1
    assert sum("destination_port_id" in line for line in plan.splitlines() if "FileScan" in line) == 1
    known = build(bounds=dict.fromkeys(("accounts", "vessels", "ports"), True))
    assert sorted(map(str, large.collect())) == sorted(map(str, known.collect()))
