"""Laws that hold whatever the data: partitioning does not change results,
outcome rows do not leak into features, and plans stay on the JVM."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortix import jobs
from cohortix.plans import growth, ltv, next_purchase, rfm
from cohortix.sources import tables


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize(
    "plan",
    [growth.cohort_retention, growth.monthly_retention, growth.customer_summary_snapshot, rfm.customer_rfm,
     next_purchase.cadence_features],
    ids=lambda f: f.__name__,
)
def test_results_survive_repartitioning(spark, sf001, plan):
    lines = tables.invoice_lines(spark, sf001)
    assert _rows(plan(lines)) == _rows(plan(lines.repartition(13)))


def test_clusters_survive_repartitioning(spark, sf001):
    lines = tables.invoice_lines(spark, sf001)
    assert _rows(rfm.rfm_scores(lines)) == _rows(rfm.rfm_scores(lines.repartition(11, "invoice_no")))


def test_outcome_rows_do_not_change_features(spark, sf001):
    lines = tables.invoice_lines(spark, sf001)
    cut = F.col("invoice_ts") >= F.lit("2011-09-01").cast("timestamp_ntz")
    # Made-up change of outcome-period rows: quantities doubled.
    changed = lines.withColumn("quantity", F.when(cut, F.col("quantity") * 2).otherwise(F.col("quantity")))
    feats = ["customer_id", "recency", "frequency", "revenue", "gap_1", "gap_2", "gap_3", "gap_mean", "gap_std"]
    a = next_purchase.next_purchase_table(lines).select(*feats)
    b = next_purchase.next_purchase_table(changed).select(*feats)
    assert _rows(a) == _rows(b)
    out = F.col("invoice_ts") >= F.lit("2011-06-01").cast("timestamp_ntz")
    changed = lines.withColumn("quantity", F.when(out, F.col("quantity") * 3).otherwise(F.col("quantity")))
    base = ["customer_id", "recency", "frequency", "revenue"]
    assert _rows(ltv.observed_with_future(lines).select(*base)) == _rows(ltv.observed_with_future(changed).select(*base))


@pytest.mark.parametrize(
    "job",
    [jobs.cohort_retention, jobs.rfm_scores, jobs.churn_target_correlations, jobs.forecast_vs_actual,
     jobs.uplift_by_score_band, jobs.customer_type_lines, jobs.approx_customer_revenue_deciles],
    ids=lambda f: f.__name__,
)
def test_plans_have_no_python_udf(spark, sf0001, job):
    plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_line_scan_prunes_columns_and_pushes_filters(spark, sf0001):
    plan = jobs.monthly_active_customers(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(country), EqualTo(country,United Kingdom), IsNotNull(customer_id)]" in plan
    assert "ReadSchema: struct<invoice_ts:timestamp_ntz,customer_id:bigint,country:string>" in plan
