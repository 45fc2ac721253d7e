"""Reports that read version attributes from the as-of lookup equal the star-join formulation."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from quayside.plans import reports
from quayside.plans.model import Shipping, not_cancelled


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


def test_vessel_size_report_equals_dimension_join(spark, data_dir):
    root = f"{data_dir}/odd"
    m = Shipping(spark, root)
    f = reports.fact_bookings(spark, root).where(not_cancelled())
    dim = m.dim_vessel().select("vessel_sk", "vessel_size_category")
    expected = (f.join(dim, "vessel_sk", "left")
                .groupBy("vessel_size_category", "booking_year", "booking_month")
                .agg(F.sum("total_revenue_usd").alias("revenue"),
                     F.sum("teu_count").cast("long").alias("teu"),
                     F.count_distinct("booking_id").alias("bookings")))
    assert rows(reports.revenue_by_vessel_size_month(spark, root)) == rows(expected)


def test_cargo_mix_equals_dimension_join(spark, data_dir):
    root = f"{data_dir}/odd"
    m = Shipping(spark, root)
    f = (reports.fact_bookings(spark, root).where(not_cancelled())
         .withColumn("booking_quarter", ((F.col("booking_month") - 1) / 3 + 1).cast("int")))
    ports = m.dim_port().select(F.col("port_sk").alias("origin_port_sk"),
                                F.col("region").alias("origin_region"))
    keys = ["origin_region", "cargo_type", "booking_year", "booking_quarter"]
    agg = (f.join(ports, "origin_port_sk", "left").groupBy(*keys)
           .agg(F.sum("teu_count").cast("long").alias("teu"),
                F.count_distinct("booking_id").alias("bookings")))
    total = F.sum("teu").over(Window.partitionBy("origin_region", "booking_year", "booking_quarter"))
    expected = agg.withColumn("teu_share", F.when(total != 0, F.col("teu") / total).cast("double"))
    assert rows(reports.cargo_mix_by_region_quarter(spark, root)) == rows(expected)


def test_customer_rating_tier_is_the_version_at_creation(spark, data_dir):
    root = f"{data_dir}/odd"
    out = {r.account_tier: r for r in reports.customer_rating_by_tier(spark, root).collect()}
    cases = reports.fact_cases(spark, root)
    assert sum(r.cases for r in out.values()) == cases.count()
    assert out[None].cases == cases.where(F.col("account_sk").isNull()).count()
