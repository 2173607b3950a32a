"""Growth and retention jobs against independent DuckDB formulations and hand-worked cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from conftest import assert_same_rows

from cohortix import jobs
from cohortix.plans import growth, next_purchase
from cohortix.sources.tables import INVOICE_LINES_SCHEMA

CASES = [
    (jobs.top_customers, growth.TOP_CUSTOMERS_SQL),
    (jobs.repeat_purchase_rate, growth.REPEAT_PURCHASE_RATE_SQL),
    (jobs.product_returns, growth.PRODUCT_RETURNS_SQL),
    (jobs.next_purchase_drivers, next_purchase.NEXT_PURCHASE_DRIVERS_SQL),
    (jobs.monthly_revenue, growth.MONTHLY_REVENUE_SQL),
    (jobs.revenue_growth, growth.REVENUE_GROWTH_SQL),
    (jobs.monthly_units, growth.MONTHLY_UNITS_SQL),
    (jobs.average_line_revenue, growth.AVERAGE_LINE_REVENUE_SQL),
    (jobs.country_monthly_kpis, growth.COUNTRY_MONTHLY_KPIS_SQL),
    (jobs.monthly_active_customers, growth.MONTHLY_ACTIVE_CUSTOMERS_SQL),
    (jobs.first_purchase, growth.FIRST_PURCHASE_SQL),
    (jobs.customer_type_lines, growth.CUSTOMER_TYPE_LINES_SQL),
    (jobs.customer_month_revenue, growth.CUSTOMER_MONTH_REVENUE_SQL),
    (jobs.activity_matrix, growth.ACTIVITY_MATRIX_SQL),
    (jobs.monthly_retention, growth.MONTHLY_RETENTION_SQL),
    (jobs.cohort_retention, growth.COHORT_RETENTION_SQL),
    (jobs.customer_summary_snapshot, growth.CUSTOMER_SUMMARY_SNAPSHOT_SQL),
    (jobs.revenue_by_customer_type, growth.REVENUE_BY_CUSTOMER_TYPE_SQL),
    (jobs.new_customer_ratio, growth.NEW_CUSTOMER_RATIO_SQL),
    (jobs.cohort_revenue_retention, growth.COHORT_REVENUE_RETENTION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_matches_duckdb_sql(spark, request, folder_name, job, sql):
    folder = request.getfixturevalue(folder_name)
    assert_same_rows(job(spark, folder), sql, folder)


def hand_lines(spark):
    """The small worked example: five customers, one anonymous line, one return, one French line."""
    rows = [
        ("1", 1, "2011-01-10 10:00:00", 2, "5", "United Kingdom"),
        ("2", 2, "2011-01-15 09:00:00", 1, "20", "United Kingdom"),
        ("3", 1, "2011-02-05 12:00:00", 1, "10", "United Kingdom"),
        ("3", 1, "2011-02-05 12:00:00", 3, "10", "United Kingdom"),
        ("4", 3, "2011-02-20 08:00:00", 4, "5", "United Kingdom"),
        ("C5", 1, "2011-03-01 23:00:00", -1, "10", "United Kingdom"),
        ("6", 2, "2011-03-12 10:00:00", 2, "20", "United Kingdom"),
        ("7", None, "2011-03-15 10:00:00", 6, "5", "United Kingdom"),
        ("8", 4, "2011-03-20 10:00:00", 3, "10", "France"),
        ("9", 5, "2011-03-25 10:00:00", 3, "10", "United Kingdom"),
        ("10", 3, "2011-04-01 23:00:00", 1, "5", "United Kingdom"),
        ("11", 1, "2011-04-03 01:00:00", 4, "10", "United Kingdom"),
    ]
    data = [
        (inv, "X1", None, q, dt.datetime.fromisoformat(ts), Decimal(p), cust, country, dt.datetime.fromisoformat(ts))
        for inv, cust, ts, q, p, country in rows
    ]
    return spark.createDataFrame(data, INVOICE_LINES_SCHEMA)


def test_hand_worked_monthly_measures(spark):
    lines = hand_lines(spark)
    got = {r["year_month"]: r for r in growth.revenue_growth(lines).collect()}
    assert [float(got[m]["revenue"]) for m in (201101, 201102, 201103, 201104)] == [30, 60, 120, 45]
    assert got[201101]["growth"] is None
    assert got[201102]["growth"] == pytest.approx(1.0)
    assert got[201104]["growth"] == pytest.approx(-0.625)
    units = {r["year_month"]: r["units"] for r in growth.monthly_units(lines).collect()}
    assert units == {201101: 3, 201102: 8, 201103: 13, 201104: 5}
    mean = {r["year_month"]: r["mean_line_revenue"] for r in growth.average_line_revenue(lines).collect()}
    assert mean == {201101: 15, 201102: 20, 201103: 24, 201104: 22.5}
    active = {r["year_month"]: r["active_customers"] for r in growth.monthly_active_customers(lines).collect()}
    assert active == {201101: 2, 201102: 2, 201103: 3, 201104: 2}


def test_hand_worked_retention_and_cohorts(spark):
    lines = hand_lines(spark)
    ratio = {r["year_month"]: r["ratio"] for r in growth.new_customer_ratio(lines).collect()}
    assert ratio == {201102: 1.0, 201103: 0.5}
    ret = {r["year_month"]: r["retention_rate"] for r in growth.monthly_retention(lines).collect()}
    assert ret == {201103: pytest.approx(1 / 3), 201104: pytest.approx(0.5)}
    cells = {(r["cohort_month"], r["year_month"]): (r["cohort_size"], r["rate"]) for r in growth.cohort_retention(lines).collect()}
    assert cells == {
        (201102, 201102): (2, 1.0),
        (201102, 201103): (2, 0.5),
        (201102, 201104): (2, 0.5),
        (201103, 201103): (3, 1.0),
        (201103, 201104): (3, 0.33),
        (201104, 201104): (2, 1.0),
    }


def test_cohort_rates_never_rise(spark, sf001):
    rows = jobs.cohort_retention(spark, sf001).collect()
    by_cohort = {}
    for r in rows:
        by_cohort.setdefault(r["cohort_month"], []).append((r["year_month"], r["retained"]))
    for cells in by_cohort.values():
        retained = [k for _, k in sorted(cells)]
        assert retained == sorted(retained, reverse=True)


def test_activity_matrix_rows_have_activity(spark, sf001):
    df = jobs.activity_matrix(spark, sf001)
    month_cols = [c for c in df.columns if c.startswith("m_")]
    assert month_cols[0] == "m_201012" and month_cols[-1] == "m_201112"
    assert df.where(sum(df[c] for c in month_cols) == 0).count() == 0
