"""Random small inputs checked against brute-force Python versions of the same definitions."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cohortix.plans import growth, next_purchase
from cohortix.sources.tables import INVOICE_LINES_SCHEMA

MONTHS = [(2011, m) for m in range(1, 9)]

line = st.tuples(
    st.integers(min_value=1, max_value=6),  # customer
    st.sampled_from(MONTHS),
    st.integers(min_value=1, max_value=28),  # day
    st.integers(min_value=0, max_value=23),  # hour
    st.integers(min_value=-3, max_value=5),  # quantity
)


def to_lines(spark, rows):
    data = [
        (f"{i}", "X", None, q, dt.datetime(y, m, d, h), Decimal("2.5"), c, "United Kingdom", dt.datetime(y, m, d, h))
        for i, (c, (y, m), d, h, q) in enumerate(rows)
    ]
    return spark.createDataFrame(data, INVOICE_LINES_SCHEMA)


def brute_cohorts(rows):
    active = {}
    for c, (y, m), *_ in rows:
        active.setdefault(100 * y + m, set()).add(c)
    months = sorted(active)
    out = {}
    for i, cm in enumerate(months):
        if i < 1:
            continue
        cohort = active[cm]
        for j in range(i, len(months)):
            kept = {c for c in cohort if all(c in active[months[t]] for t in range(i, j + 1))}
            out[(cm, months[j])] = (len(cohort), len(kept))
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(line, min_size=1, max_size=40))
def test_cohort_retention_matches_brute_force(spark, rows):
    got = {
        (r["cohort_month"], r["year_month"]): (r["cohort_size"], r["retained"])
        for r in growth.cohort_retention(to_lines(spark, rows)).collect()
    }
    assert got == brute_cohorts(rows)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(line, min_size=1, max_size=40))
def test_cadence_matches_brute_force(spark, rows):
    days = {}
    for c, (y, m), d, *_ in rows:
        if dt.date(2011, 3, 1) <= dt.date(y, m, d) < dt.date(2011, 9, 1):
            days.setdefault(c, set()).add(dt.date(y, m, d))
    want = {}
    for c, ds in days.items():
        ds = sorted(ds)
        if len(ds) < 4:
            continue
        gaps = [(b - a).days for a, b in zip(ds, ds[1:])]
        mean = sum(gaps) / len(gaps)
        std = (sum((g - mean) ** 2 for g in gaps) / (len(gaps) - 1)) ** 0.5
        last = ds[-1]
        want[c] = ((last - ds[-2]).days, (last - ds[-3]).days, (last - ds[-4]).days, mean, std)
    got = {
        r["customer_id"]: (r["gap_1"], r["gap_2"], r["gap_3"], r["gap_mean"], r["gap_std"])
        for r in next_purchase.cadence_features(to_lines(spark, rows)).collect()
    }
    assert set(got) == set(want)
    for c in want:
        assert got[c][:3] == want[c][:3]
        assert abs(got[c][3] - want[c][3]) < 1e-9 and abs(got[c][4] - want[c][4]) < 1e-9


def brute_retention(rows):
    active = {}
    for c, (y, m), *_ in rows:
        active.setdefault(100 * y + m, set()).add(c)
    months = sorted(active)
    out = {}
    for i, ym in enumerate(months):
        if i < 2:
            continue
        kept = active[ym] & active[months[i - 1]]
        out[ym] = (len(active[ym]), len(kept))
    return out


def brute_new_ratio(rows):
    first = {}
    for c, (y, m), *_ in rows:
        first[c] = min(first.get(c, 10**6), 100 * y + m)
    per = {}
    for c, (y, m), *_ in rows:
        ym = 100 * y + m
        per.setdefault(ym, set()).add((c, first[c] == ym))
    out = {}
    for ym, s in per.items():
        new = sum(1 for _, is_new in s if is_new)
        old = len(s) - new
        if new and old:
            out[ym] = (new, old)
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(line, min_size=1, max_size=40))
def test_retention_and_new_ratio_match_brute_force(spark, rows):
    lines = to_lines(spark, rows)
    got = {r["year_month"]: (r["active_customers"], r["retained_customers"]) for r in growth.monthly_retention(lines).collect()}
    assert got == brute_retention(rows)
    ratio = {r["year_month"]: (r["new_customers"], r["existing_customers"]) for r in growth.new_customer_ratio(lines).collect()}
    assert ratio == brute_new_ratio(rows)
