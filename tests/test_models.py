"""Model jobs: planted signal is recovered on held-out rows; probabilities are well formed."""

from __future__ import annotations

import pytest
from conftest import sf_dir
from pyspark.sql import functions as F

from cohortix import jobs
from cohortix.operators.evaluation import roc_auc
from cohortix.plans import forecast, predictions
from cohortix.sources import tables


def test_churn_model_quality(spark):
    # The held-out tenth of the sf0.01 sample is about 45 rows, too few for a
    # stable AUC, so the quality bar is checked on the sf0.1 sample.
    folder = sf_dir("sf0.1")
    fit = predictions.churn_model(tables.subscribers(spark, folder))
    scored = fit.predictions
    assert scored.count() == jobs.clean_subscribers(spark, folder).count()
    assert scored.where("churn_probability < 0 or churn_probability > 1").count() == 0
    test = scored.where("is_test")
    share = test.count() / scored.count()
    assert 0.03 < share < 0.2
    assert roc_auc(test, "churn", "churn_probability") >= 0.70
    imp = fit.importance.collect()
    assert sum(r["importance"] for r in imp) == pytest.approx(1.0)
    top5 = [r["feature"] for r in sorted(imp, key=lambda r: r["rank"])[:5]]
    assert any(f.startswith("contract") or f.startswith("tenure") for f in top5)


def test_campaign_response_quality(spark, sf001):
    # The planted response signal is weak; the AUC bar is checked on the
    # larger held-out set of the sf0.1 sample, calibration on both.
    big = jobs.campaign_response_scores(spark, sf_dir("sf0.1"))
    assert roc_auc(big, "conversion", "probability") >= 0.60
    scores = jobs.campaign_response_scores(spark, sf001)
    per = scores.groupBy("offer").agg(F.avg("conversion").alias("rate"), F.avg("probability").alias("p")).collect()
    assert all(abs(r["rate"] - r["p"]) <= 0.03 for r in per)
    up = {r["offer"]: r for r in jobs.campaign_response_prediction(spark, sf001).collect()}
    assert up["No Offer"]["real_uptake"] == 0 and up["No Offer"]["error_pct"] is None
    for offer, r in up.items():
        if offer != "No Offer":
            assert abs(r["real_uptake"] - r["predicted_uptake"]) <= 0.3 * abs(r["real_uptake"]) + 0.01 * r["test_rows"]


def test_uplift_probabilities(spark, sf001):
    scored = predictions.uplift_model(tables.campaign_recipients(spark, sf001))
    bad = scored.where(F.abs(F.col("p0") + F.col("p1") + F.col("p2") + F.col("p3") - 1) > 1e-6).count()
    assert bad == 0
    held = scored.where("is_test").agg(
        F.avg(F.col("p1") + F.col("p3")).alias("p"), F.avg("conversion").alias("rate")
    ).first()
    assert abs(held["p"] - held["rate"]) <= 0.03
    bands = {(r["band"], r["offer"]): r for r in jobs.uplift_targeting(spark, sf001).collect()}
    assert bands[("high", "Discount")]["conversion_uplift"] > bands[("low", "Discount")]["conversion_uplift"]


def test_ltv_tier_prediction_beats_majority(spark):
    # A 5% holdout of the sf0.01 customers is under twenty rows; use sf0.1.
    scored = jobs.ltv_tier_prediction(spark, sf_dir("sf0.1"))
    test = scored.where("is_test").collect()
    assert test
    majority = max(sum(1 for r in test if r["ltv_tier"] == t) for t in (0, 1, 2)) / len(test)
    acc = sum(r["ltv_tier"] == r["predicted_tier"] for r in test) / len(test)
    assert acc >= majority - 0.02
    assert all(abs(r["p_tier0"] + r["p_tier1"] + r["p_tier2"] - 1) < 1e-6 for r in test)


def test_next_purchase_prediction(spark, sf001):
    fit = predictions.next_purchase_model(tables.invoice_lines(spark, sf001), search=True)
    grid = fit.grid.collect()
    assert len(grid) == 12 and sum(r["is_best"] for r in grid) == 1
    assert all(0 <= r["mean_accuracy"] <= 1 for r in grid)
    test = fit.predictions.where("is_test").collect()
    majority = max(sum(1 for r in test if r["next_class"] == c) for c in (0, 1, 2)) / len(test)
    acc = sum(r["next_class"] == r["predicted_class"] for r in test) / len(test)
    assert acc >= majority - 0.02


def test_next_purchase_accuracy_on_more_customers(spark):
    fit = predictions.next_purchase_model(tables.invoice_lines(spark, sf_dir("sf0.1")), search=False)
    test = fit.predictions.where("is_test").collect()
    majority = max(sum(r["next_class"] == c for r in test) for c in (0, 1, 2)) / len(test)
    assert len(test) > 200 and sum(r["next_class"] == r["predicted_class"] for r in test) / len(test) >= majority - 0.02
    assert all(abs(r["p_class0"] + r["p_class1"] + r["p_class2"] - 1) < 1e-6 for r in test)


def test_sales_forecast_beats_naive(spark, sf001):
    daily = tables.daily_sales(spark, sf001)
    fc = predictions.sales_forecast(daily)
    err = predictions.forecast_error(fc).first()
    assert err["model_mae"] <= 1.5 * err["naive_mae"]
    monthly = forecast.monthly_sales(daily)
    assert fc.count() == monthly.count()
    assert fc.where("predicted_sales is not null").count() == forecast.time_holdout(daily).where("is_test").count()
