"""Customer questions: accounts that are probably one company, and how many come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions.cleaning import trim_spaces
from quayside.operators.graph import components
from quayside.operators.joins import materialize
from quayside.plans.model import Shipping, not_cancelled

#: Parts over which the holders of one shared value are dealt.
PARTS = 16


def linked_by_value(held: DataFrame) -> DataFrame:
    """Links (src, dst) that connect all holders of each value of (holder, value), one per holder.

    A common value may have very many holders. They are dealt over parts, tied
    to the smallest holder of their part, and these to the smallest of all.
    """
    part = F.pmod(F.xxhash64("holder"), F.lit(PARTS))
    held = materialize(held.where("holder is not null and value is not null").distinct().withColumn("part", part))
    firsts = held.groupBy("value", "part").agg(F.min("holder").alias("dst"))
    first = firsts.groupBy("value").agg(F.min("dst").alias("first"))
    within = held.join(firsts, ["value", "part"]).select(F.col("holder").alias("src"), "dst")
    across = firsts.join(first, "value").select(F.col("dst").alias("src"), F.col("first").alias("dst"))
    return within.union(across).where("src != dst")


def account_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of accounts that share, over any chain, a name or a contact's e-mail address.

    Names are compared without outer spaces, case and repeated spaces. One row
    per account in a group of two or more; the smallest account_id names it.
    """
    m = Shipping(spark, root)
    accounts = m.raw("accounts")
    name = F.lower(F.regexp_replace(trim_spaces("account_name"), " +", " "))
    names = accounts.select(F.col("account_id").alias("holder"), F.concat(F.lit("name "), name).alias("value")).where(name != "")
    known = accounts.select("account_id").distinct()
    mails = (m.silver("contacts").where(F.contains("email", F.lit("@"))).join(known, "account_id", "left_semi")
             .select(F.col("account_id").alias("holder"), F.concat(F.lit("mail "), F.col("email")).alias("value")))
    groups = components(linked_by_value(names.union(mails)))
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "component").select(F.col("node").alias("account_id"), F.col("component").alias("group_id"), "group_size")


def account_retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Per quarter of first booking, the share of accounts that book in each later quarter, gaps included."""
    booked = Shipping(spark, root).silver("bookings").where(F.col("booking_date").isNotNull() & not_cancelled())
    quarter = F.expr("booking_year * 4 + (booking_month - 1) div 3").cast("int")
    # An account's rows shrink to its few quarters before they are brought together.
    accounts = booked.groupBy("account_id").agg(F.collect_set(quarter).alias("quarters"))
    active = (accounts.select(F.array_min("quarters").alias("cohort"), F.explode("quarters").alias("quarter"))
              .groupBy("cohort", "quarter").agg(F.count(F.lit(1)).alias("active")))
    # From here on there is a row for each two quarters at most.
    latest = F.max("quarter").over(Window.partitionBy(F.lit(0)))
    cohorts = (active.withColumn("latest", latest).where("quarter = cohort")
               .select("cohort", F.col("active").alias("accounts"), F.explode(F.sequence("cohort", "latest")).alias("quarter")))
    counted = F.coalesce("active", F.lit(0))
    return cohorts.join(active, ["cohort", "quarter"], "left").select(
        F.expr("cohort div 4").cast("int").alias("cohort_year"), (F.col("cohort") % 4 + 1).cast("int").alias("cohort_quarter"),
        (F.col("quarter") - F.col("cohort")).cast("int").alias("quarters_since"), "accounts",
        counted.alias("active_accounts"), (counted / F.col("accounts")).alias("retention"))
