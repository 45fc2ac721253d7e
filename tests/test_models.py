"""Learned models: calibration, held-out quality and repeatability."""

from __future__ import annotations

from quayside.plans import models


def test_delay_model_is_calibrated_and_no_worse_than_base_rate(spark, data_dir):
    r = models.delay_model_holdout(spark, f"{data_dir}/sf0.01").first()
    assert abs(r.train_mean_probability - r.train_delayed_share) <= 0.01
    assert r.model_log_loss <= r.base_log_loss + 1e-9  # rounding only


def test_delay_scores_are_probabilities_and_repeatable(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    a = {r.booking_id: r.delay_probability for r in models.delay_risk_model(spark, root).collect()}
    b = {r.booking_id: r.delay_probability for r in models.delay_risk_model(spark, root).collect()}
    assert a and all(0.0 <= p <= 1.0 for p in a.values())
    assert a.keys() == b.keys() and all(abs(a[k] - b[k]) < 1e-9 for k in a)


def test_case_classifier_beats_majority_class(spark, data_dir):
    df = models.case_category_classifier(spark, f"{data_dir}/sf0.01")
    acc = df.first().holdout_accuracy
    counts = [r[1] for r in df.groupBy("category").count().collect()]
    assert acc > max(counts) / sum(counts)


def test_revenue_forecast_has_three_months_per_tier(spark, data_dir):
    df = models.revenue_forecast_monthly(spark, f"{data_dir}/sf0.001")
    per_tier = {}
    for r in df.collect():
        per_tier.setdefault(r.account_tier, []).append(r.months_ahead)
        assert r.forecast_revenue >= 0
    assert all(sorted(v) == [1, 2, 3] for v in per_tier.values())
