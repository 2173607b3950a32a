"""Subscriber cleaning, churn rates, bands, encodings and rule evaluation."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows, duck

from cohortix import jobs
from cohortix.plans import churn
from cohortix.sources.tables import SUBSCRIBERS_SCHEMA

CASES = [
    (jobs.clean_subscribers, churn.CLEAN_SUBSCRIBERS_SQL),
    (jobs.profile_subscribers, churn.PROFILE_SUBSCRIBERS_SQL),
    (jobs.churn_by_category, churn.CHURN_BY_CATEGORY_SQL),
    (jobs.churn_by_value, churn.CHURN_BY_VALUE_SQL),
    (jobs.subscriber_survival_curve, churn.SUBSCRIBER_SURVIVAL_CURVE_SQL),
    (jobs.tenure_by_churn_summary, churn.TENURE_BY_CHURN_SUMMARY_SQL),
    (jobs.churn_rule_classification_report, churn.CHURN_RULE_CLASSIFICATION_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_matches_duckdb_sql(spark, request, folder_name, job, sql):
    folder = request.getfixturevalue(folder_name)
    assert_same_rows(job(spark, folder), sql, folder)


def test_total_charges_parsing(spark):
    # Made-up subscriber rows covering the text forms of total charges.
    texts = ["1801.74", " ", "", "n/a", "NaN", "1,234.50", "12", None]
    base = ["c", "Female", 0, "Yes", "No", 5, "Yes", "No", "DSL", "No", "No", "No", "No", "No", "No",
            "Month-to-month", "Yes", "Card (auto)", None, None, "Yes"]
    from decimal import Decimal

    rows = []
    for i, t in enumerate(texts):
        r = list(base)
        r[0] = f"c{i}"
        r[18] = Decimal("10.00")
        r[19] = t
        rows.append(tuple(r))
    raw = spark.createDataFrame(rows, SUBSCRIBERS_SCHEMA)
    got = {r["customer_id"]: r["total_charges"] for r in churn.parse_subscribers(raw).collect()}
    assert got["c0"] == Decimal("1801.74") and got["c6"] == Decimal("12.00")
    assert all(got[f"c{i}"] is None for i in (1, 2, 3, 4, 5, 7))
    assert churn.clean_subscribers(raw).count() == 2
    rep = churn.cleaning_report(raw).first()
    assert (rep["rows_read"], rep["rows_kept"], rep["rows_dropped"]) == (8, 2, 6)


def test_target_correlations_brute_force(spark, sf001):
    got = {r["feature"]: r["r"] for r in jobs.churn_target_correlations(spark, sf001).collect()}
    con = duck(sf001)
    clean = con.execute(f"WITH {churn._CLEAN} SELECT * FROM clean").fetchdf()
    y = clean["churn"].astype(float)
    assert "contract_Month-to-month" in got
    for name in ["tenure", "monthly_charges", "contract_Month-to-month", "gender_Female"]:
        if name in churn.NUMERIC_FEATURES:
            x = clean[name].astype(float)
        else:
            col, val = name.split("_", 1) if name.startswith("gender") else ("contract", "Month-to-month")
            x = (clean[col] == val).astype(float)
        assert got[name] == pytest.approx(x.corr(y), rel=1e-9)
    assert len(got) == len(churn.NUMERIC_FEATURES) + sum(
        clean[c].nunique() for c in clean.columns if clean[c].dtype == object and c != "customer_id"
    )


def test_bands_are_ordered_fixed_points(spark, sf001):
    from test_rfm_ltv_next import assert_fixed_point

    rows = jobs.subscriber_bands(spark, sf001).collect()
    for c in ("tenure", "monthly_charges", "total_charges"):
        groups = assert_fixed_point([(r[c], r[f"{c}_cluster"]) for r in rows])
        assert len(groups) == min(3, len({r[c] for r in rows}))
    assert all(r["tenure_band"] == ("Low", "Mid", "High")[r["tenure_cluster"]] for r in rows)


def test_encoding_is_numeric(spark, sf001):
    enc = jobs.subscriber_encoding(spark, sf001)
    types = dict(enc.dtypes)
    assert types["customer_id"] == "string"
    assert all(t != "string" for c, t in types.items() if c != "customer_id")
    assert set(r["gender"] for r in enc.select("gender").distinct().collect()) <= {0, 1}
    assert "contract_Month-to-month" in types
    assert enc.count() == jobs.clean_subscribers(spark, sf001).count()


def test_churn_by_tenure_band(spark, sf001):
    rows = sorted(jobs.churn_by_tenure_band(spark, sf001).collect(), key=lambda r: r["tenure_cluster"])
    assert [r["tenure_band"] for r in rows] == ["Low", "Mid", "High"]
    assert sum(r["subscribers"] for r in rows) == jobs.clean_subscribers(spark, sf001).count()
    assert all(a["max_tenure"] < b["min_tenure"] for a, b in zip(rows, rows[1:]))
    assert all(0 <= r["lower"] <= r["churn_rate"] <= r["upper"] <= 1 for r in rows)
