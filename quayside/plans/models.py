"""Learned models over the warehouse, trained and scored with Spark ML.

* ``delay_risk_model``: probability that a booking arrives late, learned from
  bookings with a known arrival and applied to bookings still under way.
* ``sla_breach_risk_model``: probability that an open service case breaches
  its SLA, with risk bands for triage.
* ``revenue_forecast_monthly``: linear-trend forecast of monthly revenue per
  account tier, fitted by least squares as Spark aggregates.
* ``case_category_classifier``: case category from the subject text, to route
  new cases and flag cases that look miscategorised.

Features are assembled with built-in transformers (string indexing, one-hot
encoding, hashing TF-IDF), so training and scoring stay distributed; the
logistic regressions regularise coefficients but not the intercept, which
keeps the mean fitted probability equal to the observed rate.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    HashingTF,
    IDF,
    IndexToString,
    OneHotEncoder,
    RegexTokenizer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.operators.joins import star_join
from quayside.operators.merge import latest_per_key
from quayside.plans.merges import BOOKING_IMAGE_ORDER
from quayside.plans.model import Shipping, not_cancelled, transit_measures
from quayside.plans.reports import revenue_by_tier_of

DELAY_CATEGORICAL = ["cargo_type", "container_size", "origin_port_id", "destination_port_id",
                     "vessel_id", "booking_month_text"]
DELAY_NUMERIC = ["teu_count", "scheduled_transit_days"]


def _categorical_pipeline(categorical: list[str], numeric: list[str], label: str,
                          reg: float) -> Pipeline:
    idx = [f"{c}_idx" for c in categorical]
    vec = [f"{c}_vec" for c in categorical]
    stages = [
        StringIndexer(inputCols=categorical, outputCols=idx, handleInvalid="keep",
                      stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=idx, outputCols=vec, handleInvalid="keep"),
        VectorAssembler(inputCols=vec + numeric, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol=label, regParam=reg,
                           elasticNetParam=0.0, maxIter=200, tol=1e-9, standardization=True),
    ]
    return Pipeline(stages=stages)


def _with_numeric(df: DataFrame, numeric: list[str]) -> tuple[DataFrame, list[str]]:
    """Fill missing numbers with 0 and add a missing-value indicator per column."""
    cols = []
    for c in numeric:
        df = df.withColumn(f"{c}_missing", F.col(c).isNull().cast("double")) \
               .withColumn(f"{c}_value", F.coalesce(F.col(c).cast("double"), F.lit(0.0)))
        cols += [f"{c}_value", f"{c}_missing"]
    return df, cols


def _probability(col: str = "probability") -> F.Column:
    return vector_to_array(F.col(col))[1]


# --- Delay risk ---------------------------------------------------------------------------

def delay_rows(model: Shipping) -> DataFrame:
    """Current image per booking (latest extract wins) with transit measures and features."""
    b = model.silver("bookings").where(F.col("booking_id").isNotNull())
    b = latest_per_key(b, "booking_id", BOOKING_IMAGE_ORDER)
    b = transit_measures(b).withColumn("booking_month_text",
                                       F.coalesce(F.col("booking_month").cast("string"), F.lit("?")))
    for c in DELAY_CATEGORICAL:
        b = b.withColumn(c, F.coalesce(F.col(c), F.lit("?")))
    return b


# Candidate L2 strengths.
DELAY_REGULARISATION = [0.01, 0.1, 1.0]


def fit_delay_model(train: DataFrame, seed: int = 7) -> tuple[PipelineModel, list[str]]:
    """Fit the delay model, choosing the regularisation by validation log loss.

    A fifth of the bookings, by a hash of their id, validates each candidate
    strength; the chosen one is refitted on all training rows. A candidate
    counts only if it beats the delayed share by two standard errors. If none
    does, the features carry no signal and the model predicts that share.
    """
    train, numeric = _with_numeric(train, DELAY_NUMERIC)
    train = train.withColumn("label", F.col("is_delayed").cast("double"))
    *encoders, regression = _categorical_pipeline(DELAY_CATEGORICAL, numeric, "label", 0.0).getStages()
    encoding = Pipeline(stages=encoders).fit(train)
    validates = F.pmod(F.xxhash64("booking_id", F.lit(seed)), F.lit(5)) == 0
    rows = encoding.transform(train).select("label", "features", validates.alias("validates")).persist()
    learning, held_out = rows.where("not validates"), rows.where("validates")
    share = learning.agg(F.avg("label")).first()[0]
    gain = row_loss(F.lit(share), F.col("label")) - row_loss(_probability(), F.col("label"))
    chosen, best = {regression.regParam: 1000.0, regression.elasticNetParam: 1.0}, 0.0  # all weights zero
    for strength in DELAY_REGULARISATION:
        candidate = {regression.regParam: strength}
        scored = regression.copy(candidate).fit(learning).transform(held_out)
        mean, spread, n = scored.agg(F.avg(gain), F.stddev(gain), F.count(gain)).first()
        if n > 1 and mean > max(best, 2 * spread / math.sqrt(n)):
            chosen, best = candidate, mean
    fitted = PipelineModel([*encoding.stages, regression.copy(chosen).fit(rows)])
    rows.unpersist()
    return fitted, numeric


def score_delay(model: PipelineModel, rows: DataFrame) -> DataFrame:
    rows, _ = _with_numeric(rows, DELAY_NUMERIC)
    return model.transform(rows).withColumn("delay_probability", _probability())


def delay_risk_model(spark: SparkSession, root: str) -> DataFrame:
    """Delay probability of every booking still awaiting arrival."""
    rows = delay_rows(Shipping(spark, root))
    train = rows.where(F.col("arrival_delay_days").isNotNull())
    fitted, _ = fit_delay_model(train)
    scored = rows.where(F.col("actual_arrival").isNull() & not_cancelled())
    return score_delay(fitted, scored).select("booking_id", "delay_probability")


def row_loss(probability: F.Column, label: F.Column) -> F.Column:
    """Log loss of one prediction."""
    p = F.least(F.greatest(probability, F.lit(1e-15)), F.lit(1 - 1e-15))
    y = label.cast("double")
    return -(y * F.log(p) + (1 - y) * F.log(1 - p))


def delay_model_holdout(spark: SparkSession, root: str, seed_bucket: int = 0) -> DataFrame:
    """Held-out log loss of the delay model against predicting the training delayed share.

    Training rows are split by a hash of the booking id: one fifth is held out.
    """
    rows = delay_rows(Shipping(spark, root)).where(F.col("arrival_delay_days").isNotNull())
    fold = F.pmod(F.xxhash64("booking_id"), F.lit(5))
    train, test = rows.where(fold != seed_bucket), rows.where(fold == seed_bucket)
    fitted, _ = fit_delay_model(train)
    share = train.agg(F.avg(F.col("is_delayed").cast("double"))).first()[0]
    scored = score_delay(fitted, test).withColumn("base", F.lit(share))
    fitted_train = score_delay(fitted, train)
    fit_mean = fitted_train.agg(F.avg("delay_probability")).first()[0]
    return scored.agg(
        F.avg(row_loss(F.col("delay_probability"), F.col("is_delayed"))).alias("model_log_loss"),
        F.avg(row_loss(F.col("base"), F.col("is_delayed"))).alias("base_log_loss"),
        F.count(F.lit(1)).alias("held_out_rows"),
    ).withColumns({"train_delayed_share": F.lit(share), "train_mean_probability": F.lit(fit_mean)})


# --- SLA breach risk ----------------------------------------------------------------------

SLA_CATEGORICAL = ["category", "priority", "account_tier", "created_month", "created_weekday",
                   "has_booking"]


def sla_rows(model: Shipping) -> DataFrame:
    f = star_join(model.fact_cases(), model.dim_account(), "account_sk", ["account_tier"],
                  known_small=model.small("accounts"))
    # Repeated case rows are copies; one of each counts.
    return f.dropDuplicates(["case_id"]).select(
        "case_id", "status", "sla_days_target", "is_sla_breached", "resolution_days",
        *[F.coalesce(F.col(c), F.lit("?")).alias(c) for c in ("category", "priority", "account_tier")],
        F.coalesce(F.month("created_date").cast("string"), F.lit("?")).alias("created_month"),
        F.coalesce(F.dayofweek("created_date").cast("string"), F.lit("?")).alias("created_weekday"),
        F.col("booking_id").isNotNull().cast("string").alias("has_booking"),
    )


def sla_breach_risk_model(spark: SparkSession, root: str, bands: int = 10) -> DataFrame:
    """Open cases with their breach probability and risk band (1 = riskiest tenth)."""
    rows = sla_rows(Shipping(spark, root))
    train = rows.where(F.col("resolution_days").isNotNull()) \
        .withColumn("label", F.col("is_sla_breached").cast("double"))
    fitted = _categorical_pipeline(SLA_CATEGORICAL, [], "label", 0.01).fit(train)
    open_cases = rows.where(~F.col("status").isin("Resolved", "Closed")
                            & F.col("resolution_days").isNull())
    scored = fitted.transform(open_cases).withColumn("breach_probability", _probability())
    # Band edges from approximate quantiles: one small aggregate (bands - 1 numbers), no global sort.
    qs = [i / bands for i in range(1, bands)]
    edges = scored.agg(F.percentile_approx("breach_probability", qs, 10000)).first()[0] or []
    above = sum((F.when(F.col("breach_probability") > e, 1).otherwise(0) for e in edges), F.lit(0))
    band = F.lit(bands) - above
    banded = scored
    return (banded.select("case_id", "category", "priority", "account_tier", "sla_days_target",
                          "breach_probability", band.cast("int").alias("risk_band"))
            .orderBy(F.col("breach_probability").desc(), "case_id"))


# --- Revenue forecast ---------------------------------------------------------------------

def revenue_forecast_monthly(spark: SparkSession, root: str, horizon: int = 3) -> DataFrame:
    """Next ``horizon`` months of non-cancelled revenue per account tier (linear trend).

    The trend is ordinary least squares of monthly revenue on the month index,
    computed from five sums per tier; forecasts are floored at zero.
    """
    m = Shipping(spark, root)
    monthly = (revenue_by_tier_of(m.fact_bookings(lookups=("account",)), m.dim_date())
               .where(F.col("year").isNotNull())
               .select("account_tier", (F.col("year") * 12 + F.col("month") - 1).alias("t"),
                       F.coalesce(F.col("total_revenue"), F.lit(0)).cast("double").alias("y")))
    fit = monthly.groupBy("account_tier").agg(
        F.count(F.lit(1)).alias("n"), F.sum("t").alias("st"), F.sum("y").alias("sy"),
        F.sum(F.col("t") * F.col("t")).alias("stt"), F.sum(F.col("t") * F.col("y")).alias("sty"),
        F.max("t").alias("last_t"))
    denom = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when(denom != 0, (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / denom) \
        .otherwise(F.lit(0.0))
    fit = fit.withColumn("slope", slope).withColumn(
        "intercept", (F.col("sy") - F.col("slope") * F.col("st")) / F.col("n"))
    # Forecasts start after the last month of the whole history (one row per tier here).
    end = F.max("last_t").over(Window.partitionBy())
    ahead = fit.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon)))) \
        .withColumn("ft", end + F.col("step"))
    value = F.greatest(F.col("intercept") + F.col("slope") * F.col("ft"), F.lit(0.0))
    return (ahead.select(
        "account_tier",
        (F.floor(F.col("ft") / 12)).cast("int").alias("forecast_year"),
        (F.pmod(F.col("ft"), F.lit(12)) + 1).cast("int").alias("forecast_month"),
        F.col("step").alias("months_ahead"),
        value.cast("decimal(22,2)").alias("forecast_revenue"),
        F.col("slope").alias("monthly_trend"),
        F.col("n").alias("history_months"))
        .orderBy(F.col("account_tier").asc_nulls_first(), "months_ahead"))


# --- Case category from subject -----------------------------------------------------------

def _text_pipeline() -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="category", outputCol="label", handleInvalid="skip",
                      stringOrderType="alphabetAsc"),
        RegexTokenizer(inputCol="subject", outputCol="tokens", pattern=r"[^\p{L}\p{N}]+",
                       toLowercase=True),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=1 << 16),
        IDF(inputCol="tf", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", family="multinomial",
                           regParam=0.01, maxIter=100),
    ])


def case_category_classifier(spark: SparkSession, root: str, flag_confidence: float = 0.9) -> DataFrame:
    """Predicted category of every case from its subject, with miscategorisation flags.

    Trained on four fifths of the labelled cases (split by a hash of case_id);
    ``holdout_accuracy`` reports accuracy on the remaining fifth.
    """
    cases = Shipping(spark, root).silver("cases").select(
        "case_id", F.coalesce(F.col("subject"), F.lit("")).alias("subject"), "category").dropDuplicates(["case_id"])
    fold = F.pmod(F.xxhash64("case_id"), F.lit(5))
    labelled = cases.where(F.col("category").isNotNull())
    fitted = _text_pipeline().fit(labelled.where(fold != 0))
    labels = fitted.stages[0].labels
    to_name = IndexToString(inputCol="prediction", outputCol="predicted_category", labels=labels)
    scored = to_name.transform(fitted.transform(cases.withColumn("_fold", fold)))
    confidence = F.array_max(vector_to_array(F.col("probability")))
    scored = scored.withColumn("confidence", confidence)
    accuracy = (scored.where((F.col("_fold") == 0) & F.col("category").isNotNull())
                .agg(F.avg((F.col("predicted_category") == F.col("category")).cast("double")))
                .first()[0])
    return (scored.withColumn("holdout_accuracy", F.lit(accuracy).cast("double"))
            .select("case_id", "category", "predicted_category", "confidence",
                    (F.coalesce(F.col("predicted_category") != F.col("category"), F.lit(False))
                     & (F.col("confidence") >= flag_confidence)).alias("is_miscategorised"),
                    "holdout_accuracy"))
