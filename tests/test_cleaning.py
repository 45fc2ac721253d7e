"""Cleaning rules on hand-built rows, including malformed and NULL values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quayside.functions import cleaning as c
from quayside.functions.derive import band, join_non_null, pct
from quayside.functions.keys import date_key, row_hash
from quayside.plans import cleaners
from quayside.plans.model import Shipping
from quayside.sources.schemas import ENTITIES


def one(spark, expr, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_flag_only_exact_true(spark):
    got = one(spark, c.parse_flag("v"), ["True", "true", "TRUE", " True", "1", "yes", "", None])
    assert got == [True, True, True, False, False, False, False, False]


def test_title_breaks_only_at_spaces(spark):
    got = one(spark, c.title("v"), ["ULCV", "Sub-Panamax", "  gold  ", "\tgold", "food & beverage", None])
    assert got == ["Ulcv", "Sub-panamax", "Gold", "\tgold", "Food & Beverage", None]


def test_dates_must_be_exact_real_days(spark):
    got = one(spark, c.parse_date("v"), ["2023-02-03", "2023-2-3", "2023-02-30", " 2023-02-03",
                                         "03/02/2023", "junk", "N/A", "", "2024-02-29", None])
    assert got == [dt.date(2023, 2, 3), None, None, None, None, None, None, None,
                   dt.date(2024, 2, 29), None]


def test_dates_hold_in_zones_that_left_them_out(spark):
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Apia")  # went from 29 to 31 December 2011
    try:
        got = one(spark, c.parse_date("v").cast("string"), ["2011-12-30", "2011-12-31", "2011-12-30\n"])
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == ["2011-12-30", "2011-12-31", None]


def test_timestamps_exact_text_read_as_utc(spark):
    got = one(spark, F.date_format(c.parse_timestamp("v"), "yyyy-MM-dd HH:mm:ss"),
              ["2023-02-03T10:11:12Z", "2023-02-03 10:11:12Z", "2023-02-03T10:11:12",
               "2023-02-30T10:11:12Z", None])
    assert got == ["2023-02-03 10:11:12", None, None, None, None]


def test_numeric_repairs(spark):
    assert one(spark, c.null_non_positive("v"), [0, -1, 5, None], "v int") == [None, None, 5, None]
    assert one(spark, c.null_negative("v"), [0, -1, 5, None], "v int") == [0, None, 5, None]
    assert one(spark, c.floor_at_zero("v"), [-1, 0, 7, None], "v int") == [0, 0, 7, None]
    assert one(spark, c.null_outside("v", 1, 5), [0, 1, 5, 6, None], "v int") == [None, 1, 5, None, None]
    assert one(spark, c.absolute("v"), [-5, 0, None, -2147483648], "v int") == [5, 0, None, None]
    assert one(spark, c.was_negative("v"), [-5, 0, None], "v int") == [True, False, False]


def test_latitude_bounds_inclusive(spark):
    vals = [Decimal("90.000000"), Decimal("90.000001"), Decimal("-90.000000"), None]
    got = one(spark, c.null_outside("v", -90, 90), vals, "v decimal(9,6)")
    assert got == [Decimal("90.000000"), None, Decimal("-90.000000"), None]


def test_fill_unknown_keeps_blank(spark):
    assert one(spark, c.fill_unknown("v"), [None, "  ", "dry goods"]) == ["Unknown", "", "Dry Goods"]


def test_date_order_rules(spark):
    df = spark.createDataFrame(
        [(dt.date(2023, 1, 1), dt.date(2023, 1, 1)), (None, dt.date(2023, 1, 1)),
         (dt.date(2023, 1, 1), dt.date(2023, 1, 2))], "s date, e date")
    rows = df.select(c.null_unless_after("e", "s"), c.flag_date_order("s", "e")).collect()
    assert [tuple(r) for r in rows] == [(None, True), (dt.date(2023, 1, 1), False),
                                        (dt.date(2023, 1, 2), False)]


def test_row_hash_matches_known_value(spark):
    df = spark.createDataFrame([("Gold", "Europe", "DE", True)], "t string, r string, c string, a boolean")
    assert df.select(row_hash(["t", "r", "c", "a"])).first()[0] == "7ce08aa8b6f3b6930ebffe5250df182c"


def test_bands_labels_and_percentages(spark):
    df = spark.createDataFrame([(100_000_000,), (None,), (5,)], "v long")
    got = [r[0] for r in df.select(band("v", [(100_000_000, "Enterprise"), (1_000_000, "Mid")], "SMB")).collect()]
    assert got == ["Enterprise", "SMB", "SMB"]
    df = spark.createDataFrame([("a", None), (None, None)], "x string, y string")
    assert [r[0] for r in df.select(join_non_null(" | ", "x", "y")).collect()] == ["a", ""]
    df = spark.createDataFrame([(1, 8), (1, 0)], "p long, w long")
    assert [r[0] for r in df.select(pct("p", "w")).collect()] == [12.5, None]
    df = spark.createDataFrame([(1, 3)], "p long, w long")
    assert df.select(pct("p", "w")).first()[0] == 33.33
    d = spark.createDataFrame([(dt.date(2024, 1, 5),), (None,)], "d date")
    assert [r[0] for r in d.select(date_key("d")).collect()] == [20240105, None]


@pytest.mark.parametrize("entity", ENTITIES)
def test_cleaners_keep_every_row(spark, data_dir, entity):
    m = Shipping(spark, f"{data_dir}/odd")
    raw, clean = m.raw(entity), m.silver(entity)
    assert raw.count() == clean.count()


def test_date_parse_failures_counts_what_cleaning_nulls(spark, data_dir):
    m = Shipping(spark, f"{data_dir}/odd")
    report = {(r.table_name, r.column_name): r for r in
              cleaners.date_parse_failures({t: m.raw(t) for t in cleaners.PARSED_DATES}).collect()}
    raw = m.raw("bookings")
    expected = raw.where(F.col("etd").isNotNull() & c.parse_date("etd").isNull()).count()
    got = report.get(("bookings", "etd"))
    assert (got.failed_rows if got else 0) == expected


def test_band_null_label_and_calendar(spark):
    from quayside.operators.calendar import dim_date
    df = spark.createDataFrame([(None,), (3,)], "v int")
    got = [r[0] for r in df.select(band("v", [(5, "small")], "big", op="<=", null_label="unknown")).collect()]
    assert got == ["unknown", "small"]
    cal = dim_date(spark, 2020, 2030)
    assert cal.count() == 4018
    assert cal.where("is_weekend").count() == 1148
    day = cal.where(F.col("full_date") == "2021-01-01").first()
    assert (day.week_of_year, day.day_of_week, day.week_label) == (53, 5, "2021-W53")
    assert day.date_sk == 20210101 and day.quarter_label == "Q1 2021" and day.month_year_label == "Jan 2021"
    iso = dim_date(spark, 2021, 2021, iso_year=True).where(F.col("full_date") == "2021-01-01").first()
    assert iso.week_label == "2020-W53"


def _python_date(text):
    import re
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d").date()
    except ValueError:
        return None


def test_parse_date_agrees_with_a_python_reference(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    texts = []

    @settings(max_examples=300, database=None, derandomize=True)
    @given(st.one_of(
        st.builds(lambda y, m, d: f"{y:04d}-{m:02d}-{d:02d}", st.integers(1000, 9999),
                  st.integers(0, 13), st.integers(0, 32)),
        st.text(alphabet="0123456789-/ T", max_size=12)))
    def collect(t):
        texts.append(t)

    collect()
    got = one(spark, c.parse_date("v"), texts)
    assert got == [_python_date(t) for t in texts]


def test_title_agrees_with_a_python_reference(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    texts = []

    @settings(max_examples=300, database=None, derandomize=True)
    @given(st.text(alphabet="abcXYZéÉüÜ &-'\t", max_size=16))
    def collect(t):
        texts.append(t)

    collect()

    def python_title(t):
        return " ".join(w[:1].upper() + w[1:].lower() for w in t.strip(" ").split(" "))

    assert one(spark, c.title("v"), texts) == [python_title(t) for t in texts]


def test_percentages_round_half_up_exactly(spark):
    from fractions import Fraction
    from math import floor

    from quayside.functions.derive import pct

    pairs = [(15, 23_077), (1, 8), (1, 800), (0, 5), (5, 0), (None, 3), (3, None), (-1, 800), (999_999_999, 10**9),
             *((i * 7919, 10**9 - i) for i in range(1, 60)), *((i, 20_000) for i in range(40))]
    got = spark.createDataFrame(pairs, "a long, b long").select("a", "b", pct("a", "b").alias("p")).collect()
    for r in got:
        if r.a is None or not r.b:
            assert r.p is None
        else:
            exact = floor(Fraction(abs(r.a) * 10_000, r.b) + Fraction(1, 2)) / 100
            assert r.p == (exact if r.a >= 0 else -exact)
