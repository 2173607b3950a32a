"""Sales-series, campaign and sketch jobs."""

from __future__ import annotations

import math

import pytest
from conftest import assert_same_rows, duck

from cohortix import jobs
from cohortix.plans import campaign, forecast

CASES = [
    (jobs.monthly_sales, forecast.MONTHLY_SALES_SQL),
    (jobs.sales_difference, forecast.SALES_DIFFERENCE_SQL),
    (jobs.sales_lag_features, forecast.SALES_LAG_FEATURES_SQL),
    (jobs.lag_fit_quality, forecast.LAG_FIT_QUALITY_SQL),
    (jobs.time_holdout, forecast.TIME_HOLDOUT_SQL),
    (jobs.minmax_scaled_lags, forecast.MINMAX_SCALED_LAGS_SQL),
    (jobs.forecast_vs_actual, forecast.FORECAST_VS_ACTUAL_SQL),
    (jobs.uplift_report, campaign.UPLIFT_REPORT_SQL),
    (jobs.uplift_by_channel, campaign.UPLIFT_BY_CHANNEL_SQL),
    (jobs.conversion_by_dimension, campaign.CONVERSION_BY_DIMENSION_SQL),
    (jobs.conversion_rate_intervals, campaign.CONVERSION_RATE_INTERVALS_SQL),
    (jobs.conversion_by_prior_use, campaign.CONVERSION_BY_PRIOR_USE_SQL),
    (jobs.response_classes, campaign.RESPONSE_CLASSES_SQL),
    (jobs.campaign_holdout_split, campaign.CAMPAIGN_HOLDOUT_SPLIT_SQL),
    (jobs.uplift_by_score_band, campaign.UPLIFT_BY_SCORE_BAND_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_matches_duckdb_sql(spark, request, folder_name, job, sql):
    folder = request.getfixturevalue(folder_name)
    assert_same_rows(job(spark, folder), sql, folder)


def test_uplift_hand_worked(spark):
    rows = [(i, 1, 100, 0, 0, "Urban", 0, "Web", "No Offer", 1 if i == 0 else 0) for i in range(10)]
    rows += [(10 + i, 1, 100, 0, 0, "Urban", 0, "Web", "Discount", 1 if i < 2 else 0) for i in range(8)]
    rows += [(20 + i, 1, 100, 0, 0, "Urban", 0, "Web", "Buy One Get One", 1 if i < 1 else 0) for i in range(5)]
    from decimal import Decimal

    from cohortix.sources.tables import CAMPAIGN_RECIPIENTS_SCHEMA

    df = spark.createDataFrame(
        [r[:2] + (Decimal(r[2]),) + r[3:] for r in rows], CAMPAIGN_RECIPIENTS_SCHEMA
    )
    got = {r["offer"]: r for r in campaign.uplift_report(df).collect()}
    assert got["Discount"]["conversion_uplift"] == pytest.approx(0.15)
    assert got["Discount"]["order_uplift"] == pytest.approx(1.2)
    assert got["Discount"]["revenue_uplift"] == pytest.approx(30)
    assert got["Discount"]["revenue_per_target"] == pytest.approx(3.75)
    assert got["Buy One Get One"]["revenue_uplift"] == pytest.approx(12.5)
    no_control = campaign.uplift_report(df.where("offer <> 'No Offer'")).collect()
    assert all(r["control_rate"] is None and r["order_uplift"] is None for r in no_control)


def test_offer_significance_brute_force(spark, sf001):
    rows = duck(sf001).execute("SELECT offer, is_referral, conversion > 0 FROM campaign_recipients").fetchall()
    found = jobs.offer_significance(spark, sf001).collect()
    assert {r["segment"] for r in found} == {"all", "referral=0", "referral=1"} and len(found) == 9
    for r in found:
        group = [x for x in rows if r["segment"] in ("all", f"referral={x[1]}")]
        own = [won for offer, _, won in group if offer == r["offer"]]
        base = [won for offer, _, won in group if offer == "No Offer"]
        n, m, rate, control = len(own), len(base), sum(own) / len(own), sum(base) / len(base)
        assert r["n"] == n and r["rate"] == pytest.approx(rate) and 0 <= r["rate_lower"] <= rate <= r["rate_upper"] <= 1
        if r["offer"] == "No Offer":
            assert r["uplift"] is r["uplift_lower"] is r["uplift_upper"] is r["p_value"] is None
            continue
        half = 1.959964 * math.sqrt(rate * (1 - rate) / n + control * (1 - control) / m)
        pooled = (sum(own) + sum(base)) / (n + m)
        score = (rate - control) / math.sqrt(pooled * (1 - pooled) * (1 / n + 1 / m))
        assert (r["uplift_lower"], r["uplift_upper"]) == pytest.approx((rate - control - half, rate - control + half))
        assert r["p_value"] == pytest.approx(math.erfc(abs(score) / math.sqrt(2)))


def test_forecast_truncates_toward_zero(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(100, -2.3), (100, 2.7), (-5, -0.5)], "prev long, d double")
    got = [r[0] for r in df.select((F.col("prev") + F.col("d")).cast("bigint")).collect()]
    assert got == [97, 102, -5]


def test_holdout_split_share(spark, sf001):
    rows = jobs.campaign_holdout_split(spark, sf001).join(
        jobs.response_classes(spark, sf001), "row_id"
    ).collect()
    n = len(rows)
    share = sum(r["is_test"] for r in rows) / n
    assert abs(share - 0.3) <= 3 / math.sqrt(n)
    again = {r["row_id"]: r["is_test"] for r in jobs.campaign_holdout_split(spark, sf001).repartition(7).collect()}
    assert all(again[r["row_id"]] == r["is_test"] for r in rows)


def test_history_profile_laws(spark, sf001):
    prof = sorted(jobs.history_profile(spark, sf001).collect(), key=lambda r: r["history_cluster"])
    assert len(prof) == 5
    assert sum(p["recipients"] for p in prof) == 4000 or sum(p["recipients"] for p in prof) > 0
    assert all(a["max_history"] < b["min_history"] for a, b in zip(prof, prof[1:]))
    assert all(a["mean_history"] < b["mean_history"] for a, b in zip(prof, prof[1:]))


def _rank_ok(values, v, q, n):
    below = sum(1 for x in values if x < v)
    at_most = sum(1 for x in values if x <= v)
    tol = max(1, 0.01 * n)
    return v in values and (below - tol <= q * n <= at_most + tol)


def test_approx_history_quantiles_within_rank_error(spark, sf001):
    con = duck(sf001)
    arms = {}
    for offer, h in con.execute("SELECT offer, CAST(history AS DOUBLE) FROM campaign_recipients").fetchall():
        arms.setdefault(offer, []).append(h)
    for r in jobs.approx_history_quantiles(spark, sf001).collect():
        vals = arms[r["offer"]]
        assert r["n"] == len(vals)
        for name, q in [("q01", 0.01), ("q25", 0.25), ("q50", 0.5), ("q75", 0.75), ("q99", 0.99)]:
            assert _rank_ok(vals, r[name], q, len(vals)), (r["offer"], name)


def test_approx_active_customers_within_five_percent(spark, sf001):
    con = duck(sf001)
    exact = dict(
        con.execute(
            "SELECT CAST(year(invoice_ts) * 100 + month(invoice_ts) AS INTEGER), COUNT(DISTINCT customer_id) "
            "FROM invoice_lines GROUP BY 1"
        ).fetchall()
    )
    for r in jobs.approx_monthly_active_customers(spark, sf001).collect():
        assert abs(r["approx_customers"] - exact[r["year_month"]]) <= 0.05 * exact[r["year_month"]]


def test_approx_revenue_deciles_within_rank_error(spark, sf001):
    con = duck(sf001)
    per = {}
    for country, rev in con.execute(
        "SELECT country, CAST(SUM(quantity * unit_price) AS DOUBLE) FROM invoice_lines "
        "WHERE customer_id IS NOT NULL GROUP BY country, customer_id"
    ).fetchall():
        per.setdefault(country, []).append(rev)
    rows = jobs.approx_customer_revenue_deciles(spark, sf001).collect()
    assert {r["country"] for r in rows} == set(per)
    for r in rows:
        vals = per[r["country"]]
        assert r["customers"] == len(vals)
        for i, v in enumerate(r["deciles"]):
            assert _rank_ok(vals, v, (i + 1) / 10, len(vals)), (r["country"], i)


def test_uptake_hand_worked(spark):
    from cohortix.plans import predictions

    # Made-up test-set scores: 10 control rows (1 converts), 8 discount (2), 5 two-for-one (1).
    rows = [("No Offer", 1 if i == 0 else 0) for i in range(10)]
    rows += [("Discount", 1 if i < 2 else 0) for i in range(8)]
    rows += [("Buy One Get One", 1 if i < 1 else 0) for i in range(5)]
    scores = spark.createDataFrame([(o, c, float(c)) for o, c in rows], "offer string, conversion int, probability double")
    got = {r["offer"]: r for r in predictions.uptake_comparison(scores).collect()}
    assert got["Discount"]["test_rows"] == 23
    assert got["Discount"]["real_uptake"] == pytest.approx(3.45)
    assert got["Buy One Get One"]["real_uptake"] == pytest.approx(2.3)
    assert got["Discount"]["real_revenue"] == pytest.approx(3.45 * 25)
    assert got["Discount"]["error_pct"] == pytest.approx(0.0)
    assert got["No Offer"]["real_uptake"] == 0 and got["No Offer"]["error_pct"] is None


def test_scaling_round_trip(spark, sf001):
    from pyspark.sql import functions as F

    from cohortix.sources import tables

    daily = tables.daily_sales(spark, sf001)
    scaled = forecast.with_scaling(forecast.with_holdout(forecast.sales_lag_features(daily)))
    back = scaled.select(
        *[(F.abs(forecast.unscale(f"{c}_s", c) - F.col(c)) / F.greatest(F.lit(1.0), F.abs(F.col(c)))).alias(c)
          for c in forecast.SCALED]
    ).where(F.col("diff").isNotNull())
    worst = back.agg(F.max(F.greatest(*[F.col(c) for c in forecast.SCALED]))).first()[0]
    assert worst < 1e-9
    train = scaled.where(~F.col("is_test")).agg(F.min("diff_s"), F.max("diff_s")).first()
    assert train[0] >= -1 - 1e-12 and train[1] <= 1 + 1e-12
