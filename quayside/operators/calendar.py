"""Calendar dimension generated by Spark, one row per day of the inclusive years."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.keys import date_key


def dim_date(spark: SparkSession, start_year: int = 2020, end_year: int = 2030,
             iso_year: bool = False) -> DataFrame:
    """Every day from 1 January ``start_year`` to 31 December ``end_year``.

    ``week_label`` pairs the calendar year with the ISO week number, so
    2021-01-01 is labelled '2021-W53'; with ``iso_year`` it uses the ISO
    week-numbering year instead ('2020-W53'). ``day_of_week`` runs Monday 1 to
    Sunday 7.
    """
    start = F.make_date(F.lit(start_year), F.lit(1), F.lit(1))
    end = F.make_date(F.lit(end_year), F.lit(12), F.lit(31))
    days = spark.range(1).select(F.explode(F.sequence(start, end)).alias("full_date"))
    d = F.col("full_date")
    dow = F.weekday(d) + 1
    # The ISO week-numbering year is the calendar year of the week's Thursday.
    label_year = F.year(F.date_add(d, 3 - F.weekday(d))) if iso_year else F.year(d)
    return days.select(
        date_key(d).alias("date_sk"),
        d,
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "MMM").alias("month_name_short"),
        F.quarter(d).alias("fiscal_quarter"),
        F.weekofyear(d).alias("week_of_year"),
        dow.alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.date_format(d, "EEE").alias("day_name_short"),
        F.dayofmonth(d).alias("day_of_month"),
        (dow >= 6).alias("is_weekend"),
        F.lit(False).alias("is_holiday"),
        F.concat(F.lit("Q"), F.quarter(d), F.lit(" "), F.year(d)).alias("quarter_label"),
        F.date_format(d, "MMM yyyy").alias("month_year_label"),
        F.concat(label_year, F.lit("-W"), F.lpad(F.weekofyear(d).cast("string"), 2, "0")).alias("week_label"),
    )
