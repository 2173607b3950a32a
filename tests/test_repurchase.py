"""The purchase expectation against what really followed."""

from __future__ import annotations

import pytest
from conftest import duck

from cohortix import jobs
from cohortix.plans.repurchase import expected_purchases
from cohortix.sources import tables


def test_expected_purchases(spark, sf001):
    rows = jobs.expected_purchases(spark, sf001).collect()
    known = dict(duck(sf001).execute("""
        SELECT customer_id, COUNT(DISTINCT CAST(invoice_ts AS DATE)) FROM invoice_lines
        WHERE country = 'United Kingdom' AND invoice_ts >= '2011-06-01' AND invoice_ts < '2011-09-01' GROUP BY 1""").fetchall())
    actual = [r["actual_purchases"] for r in rows]
    assert len(rows) > 400 and all(0 <= r["p_active"] <= 1 and r["expected_purchases"] >= 0 for r in rows)
    error = sum(abs(r["expected_purchases"] - a) for r, a in zip(rows, actual))
    assert error < sum(abs(known.get(r["customer_id"], 0) - a) for r, a in zip(rows, actual))
    assert 0.75 < sum(r["expected_purchases"] for r in rows) / sum(actual) < 1.25

    def mean(values):
        return sum(values) / len(values)

    assert mean([r["p_active"] for r in rows if r["actual_purchases"]]) > mean([r["p_active"] for r in rows if not r["actual_purchases"]])


def test_future_lines_do_not_change_expectations(spark, sf001):
    lines = tables.invoice_lines(spark, sf001)
    before = {r["customer_id"]: r["expected_purchases"] for r in expected_purchases(lines).collect()}
    after = expected_purchases(lines.where("invoice_ts < '2011-09-01'")).collect()
    assert {r["customer_id"]: r["expected_purchases"] for r in after} == pytest.approx(before)
    assert all(r["actual_purchases"] == 0 for r in after)
    assert expected_purchases(lines.where("false")).count() == 0
