"""RFM, lifetime-value and next-purchase jobs.

Deterministic jobs are compared with DuckDB formulations; clustering jobs are
checked for the k-means fixed-point laws, since a partition that satisfies
them need not be unique.
"""

from __future__ import annotations

import pytest
from conftest import assert_same_rows

from cohortix import jobs
from cohortix.plans import ltv, next_purchase, rfm
from cohortix.sources import tables

CASES = [
    (jobs.customer_rfm, rfm.CUSTOMER_RFM_SQL),
    (jobs.future_revenue, ltv.FUTURE_REVENUE_SQL),
    (jobs.ltv_feature_correlations, ltv.LTV_FEATURE_CORRELATIONS_SQL),
    (jobs.future_revenue_histogram, ltv.FUTURE_REVENUE_HISTOGRAM_SQL),
    (jobs.days_to_next_purchase, next_purchase.DAYS_TO_NEXT_PURCHASE_SQL),
    (jobs.next_purchase_class, next_purchase.NEXT_PURCHASE_CLASS_SQL),
    (jobs.purchase_days, next_purchase.PURCHASE_DAYS_SQL),
    (jobs.purchase_gaps, next_purchase.PURCHASE_GAPS_SQL),
    (jobs.gap_stats, next_purchase.GAP_STATS_SQL),
    (jobs.cadence_features, next_purchase.CADENCE_FEATURES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_matches_duckdb_sql(spark, request, folder_name, job, sql):
    folder = request.getfixturevalue(folder_name)
    assert_same_rows(job(spark, folder), sql, folder)


def assert_fixed_point(values_and_clusters, descending=False):
    """Every value is at least as near its own group mean as any other group's; groups are intervals."""
    groups = {}
    for v, c in values_and_clusters:
        groups.setdefault(c, []).append(float(v))
    means = {c: sum(vs) / len(vs) for c, vs in groups.items()}
    for c, vs in groups.items():
        for v in set(vs):
            own = abs(v - means[c])
            assert all(own <= abs(v - m) + 1e-6 * max(1.0, abs(v)) for m in means.values()), (v, c, means)
    order = sorted(groups, key=lambda c: means[c], reverse=descending)
    assert order == sorted(groups)
    spans = [(min(groups[c]), max(groups[c])) for c in sorted(groups, key=lambda c: means[c])]
    assert all(a[1] <= b[0] for a, b in zip(spans, spans[1:]))
    return groups


def test_rfm_scores_are_fixed_points(spark, sf001):
    rows = jobs.rfm_scores(spark, sf001).collect()
    assert rows
    for col, desc in (("recency", True), ("frequency", False), ("revenue", False)):
        groups = assert_fixed_point([(r[col], r[f"{col}_cluster"]) for r in rows], desc)
        distinct = len({r[col] for r in rows})
        assert len(groups) == min(4, distinct)
    assert all(r["score"] == r["recency_cluster"] + r["frequency_cluster"] + r["revenue_cluster"] for r in rows)


def test_segments_follow_score(spark, sf001):
    rows = jobs.rfm_segments(spark, sf001).collect()
    want = {s: ("Low-Value" if s <= 2 else "Mid-Value" if s <= 4 else "High-Value") for s in range(10)}
    assert all(r["segment"] == want[r["score"]] for r in rows)


def test_recency_clusters_and_profile(spark, sf001):
    rows = jobs.recency_clusters(spark, sf001).collect()
    groups = assert_fixed_point([(r["recency"], r["recency_cluster"]) for r in rows], descending=True)
    for r in rows:
        vs = groups[r["recency_cluster"]]
        assert r["cluster_mean"] == pytest.approx(sum(vs) / len(vs))
    prof = {r["recency_cluster"]: r for r in jobs.rfm_cluster_profile(spark, sf001).collect()}
    assert sum(p["count"] for p in prof.values()) == len(rows)
    for c in prof:
        if c + 1 in prof:
            assert prof[c + 1]["max"] < prof[c]["min"]


def test_elbow_curve_laws(spark, sf001):
    rows = {r["k"]: r for r in jobs.elbow_curve(spark, sf001).collect()}
    assert sorted(rows) == list(range(1, 10))
    rec = [r["recency"] for r in jobs.customer_rfm(spark, sf001).collect()]
    mean = sum(rec) / len(rec)
    assert rows[1]["sse"] == pytest.approx(sum((x - mean) ** 2 for x in rec))
    assert all(rows[k]["sse"] <= rows[1]["sse"] + 1e-6 for k in rows)
    assert all(rows[k]["groups"] == min(k, len(set(rec))) for k in rows)


def test_score_profile_sums(spark, sf001):
    prof = jobs.score_profile(spark, sf001).collect()
    customers = jobs.customer_rfm(spark, sf001).count()
    assert sum(p["customers"] for p in prof) == customers


def test_ltv_table_values(spark, sf001):
    table = jobs.ltv_table(spark, sf001)
    cols = ["customer_id", "recency", "frequency", "revenue", "future_revenue"]
    assert_same_rows(table.select(*cols), ltv.OBSERVED_WITH_FUTURE_SQL, sf001)


def test_ltv_tiers_trim_and_order(spark, sf001):
    table = jobs.ltv_table(spark, sf001).collect()
    tiers = jobs.ltv_tiers(spark, sf001).collect()
    fut = sorted(float(r["future_revenue"]) for r in table)
    n = len(fut)
    pos = 0.99 * (n - 1)
    lo = int(pos)
    q = fut[lo] + (fut[min(lo + 1, n - 1)] - fut[lo]) * (pos - lo)
    assert len(tiers) == sum(1 for v in fut if v < q)
    assert_fixed_point([(r["future_revenue"], r["ltv_tier"]) for r in tiers])
    prof = jobs.ltv_tier_profile(spark, sf001).collect()
    assert sum(p["count"] for p in prof) == len(tiers)


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_next_purchase_table_features(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    table = jobs.next_purchase_table(spark, folder)
    cols = ["customer_id", "recency", "frequency", "revenue", "gap_1", "gap_2", "gap_3", "gap_mean", "gap_std",
            "days_to_next", "next_class"]
    assert_same_rows(table.select(*cols), next_purchase.NEXT_PURCHASE_FEATURES_SQL, folder)
    assert table.where("next_class = 2 and days_to_next > 20").count() == 0


def test_next_class_boundaries(spark):
    df = spark.createDataFrame([(d,) for d in (20, 21, 50, 51, 999)], "days_to_next int")
    got = [r[0] for r in df.select(next_purchase.next_class("days_to_next")).collect()]
    assert got == [2, 1, 1, 0, 0]


def test_segment_boundaries(spark):
    df = spark.createDataFrame([(s,) for s in (2, 3, 4, 5)], "score int")
    got = [r[0] for r in df.select(rfm.segment("score")).collect()]
    assert got == ["Low-Value", "Mid-Value", "Mid-Value", "High-Value"]


def test_segment_migration_shares(spark, sf001):
    rows = jobs.segment_migration(spark, sf001).collect()
    by_from = {}
    for r in rows:
        by_from.setdefault(r["from_segment"], []).append(r)
    for group in by_from.values():
        assert sum(r["share"] for r in group) == pytest.approx(1.0)
    first = rfm.period_segments(tables.invoice_lines(spark, sf001), "2011-03-01", "2011-06-01").count()
    assert sum(r["customers"] for r in rows) == first
