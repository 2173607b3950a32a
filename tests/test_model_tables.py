"""Encodings without a limit, trees as tables, the uplift curve, profiles and mergeable sketches."""

from __future__ import annotations

import math
import random

import pytest
from conftest import duck
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from cohortix import jobs
from cohortix.operators import models
from cohortix.operators.encoding import feature_vector
from cohortix.operators.stats import correlation_matrix, equal_width_histogram
from cohortix.plans import campaign, predictions


def test_a_column_with_thousands_of_values_trains_a_model(spark):
    rows = [(i, f"v{i % 5000:04}", "yes" if i % 2 else "no", float(i % 7), float(i % 5000 < 40)) for i in range(15_000)]
    df = spark.createDataFrame(rows, "id long, code string, flag string, size double, label double")
    data, names = feature_vector(df, ["size"], ["code", "flag"])
    assert len(names) == 5002 and names[:2] == ["size", "code_v0000"] and names[-1] == "flag"
    first = data.where("id = 1").first()["features"]
    assert {names[i]: first[int(i)] for i in first.indices} == {"size": 1.0, "code_v0001": 1.0, "flag": 1.0}
    model = models.fit_binary(data, "label", models.TreeParams(max_depth=2, n_trees=1, min_child_weight=0, validation_fraction=0.0))
    assert model.model.trees[0].numNodes > 1


def test_missing_values_have_no_indicator(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (3, "b"), (4, "c")], "id int, code string")
    data, names = feature_vector(df, [], ["code"])
    assert names == ["code_a", "code_b", "code_c"]
    assert list(data.where("id = 2").first()["features"].toArray()) == [0, 0, 0]


def test_tree_table_gives_the_models_own_predictions(spark):
    pick = random.Random(2)
    rows = [(i, pick.random(), pick.random()) for i in range(500)]
    df = spark.createDataFrame(rows, "id int, a double, b double").withColumn("label", (F.col("a") * 2 + F.col("b") > 1.4).cast("double"))
    data = models.assemble(df, ["a", "b"])
    model = models.fit_binary(data, "label", models.TreeParams(max_depth=3, n_trees=4, min_child_weight=0, validation_fraction=0.0)).model
    table = models.tree_nodes(model, ["a", "b"])
    nodes = {(r["tree"], r["node"]): r for r in table.collect()}

    def margin(values: dict) -> float:
        total = 0.0
        for tree in range(4):
            node = nodes[tree, 0]
            while node["left"] is not None:
                node = nodes[tree, node["left" if values[node["feature"]] <= node["threshold"] else "right"]]
            total += node["weight"] * node["prediction"]
        return total

    raw = vector_to_array(F.col(model.getRawPredictionCol()))[1]
    for row in model.transform(data).select("a", "b", raw.alias("margin")).limit(100).collect():
        assert margin(row.asDict()) == pytest.approx(row["margin"])
    counts = {r["feature"]: (r["splits"], r["rank"]) for r in predictions.split_counts(table).collect()}
    inner = [r["feature"] for r in nodes.values() if r["left"] is not None]
    assert {f: n for f, (n, _) in counts.items()} == {f: inner.count(f) for f in set(inner)}
    assert sorted(rank for _, rank in counts.values()) == list(range(1, len(counts) + 1))


def test_uplift_curve_equals_a_plain_one(spark):
    pick = random.Random(5)
    offers = ["No Offer", "Discount", "Buy One Get One"]
    rows = [(i, pick.choice(offers), int(pick.random() < 0.3), round(pick.random(), 2)) for i in range(777)]
    got = campaign.uplift_curve(spark.createDataFrame(rows, "row_id long, offer string, conversion int, uplift_score double")).collect()
    ordered = sorted(rows, key=lambda r: (-r[3], r[0]))

    def rate(some):
        return sum(r[2] for r in some) / len(some) if some else None

    def uplift(top, offer):
        arm, control = ([r for r in top if r[1] == o] for o in (offer, "No Offer"))
        return len(arm), len(control), rate(arm) - rate(control) if arm and control else None

    assert len(got) == 200
    for r in got:
        n, control, gain = uplift(ordered[: math.ceil(r["percentile"] * 777 / 100)], r["offer"])
        assert (r["arm_rows"], r["control_rows"]) == (n, control)
        assert r["conversion_uplift"] == (None if gain is None else pytest.approx(gain))
        assert r["extra_orders"] == (None if gain is None else pytest.approx(gain * n))
        assert r["random_orders"] == pytest.approx(n * uplift(ordered, r["offer"])[2])


def test_curve_ends_at_the_uplift_report(spark, sf001):
    ends = {r["offer"]: r for r in jobs.uplift_curve(spark, sf001).where("percentile = 100").collect()}
    for r in jobs.uplift_report(spark, sf001).collect():
        assert ends[r["offer"]]["extra_orders"] == pytest.approx(r["order_uplift"])


def test_spans_are_close_to_exact_counts(spark, sf001):
    exact = duck(sf001).execute("""
        WITH c AS (SELECT DISTINCT customer_id, year(invoice_ts) * 100 + month(invoice_ts) AS m FROM invoice_lines),
        m AS (SELECT DISTINCT m FROM c)
        SELECT a.m, b.m, COUNT(DISTINCT customer_id) FROM m a JOIN m b ON a.m <= b.m JOIN c ON c.m BETWEEN a.m AND b.m GROUP BY 1, 2""").fetchall()
    got = {(r[0], r[1]): r[2] for r in jobs.approx_customers_by_span(spark, sf001).collect()}
    assert len(got) == len(exact)
    assert all(abs(got[a, b] - n) <= 0.05 * n for a, b, n in exact)


def test_histogram_edges(spark):
    def counts(values):
        rows = equal_width_histogram(spark.createDataFrame([(v,) for v in values], "v int"), "v").orderBy("bin").collect()
        return {r["bin"]: r["count"] for r in rows if r["count"]}, len(rows)

    assert counts([0, 1, 10, 20]) == ({1: 2, 6: 1, 10: 1}, 10)
    assert counts([7, 7, None]) == ({6: 2}, 10)
    assert counts([]) == ({}, 0)


def test_correlation_matrix(spark):
    df = spark.createDataFrame([(1, 2, 5), (2, 4, 5), (3, 5, 5)], "a int, b int, c int")
    r = {(x["x"], x["y"]): x["r"] for x in correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert r["a", "a"] == 1 and r["a", "b"] == r["b", "a"] == pytest.approx(0.9819805)
    assert r["c", "c"] is None and r["a", "c"] is None
    assert all(x["r"] is None for x in correlation_matrix(df.limit(1), ["a", "b"]).collect())


@pytest.mark.parametrize("job,group,total", [
    (jobs.value_cluster_profile, "cluster", jobs.customer_rfm), (jobs.subscriber_band_profile, "band", jobs.clean_subscribers)])
def test_profiles_are_ordered_intervals(spark, sf001, job, group, total):
    rows = job(spark, sf001).orderBy("measure", group).collect()
    size = total(spark, sf001).count()
    for measure in {r["measure"] for r in rows}:
        own = [r for r in rows if r["measure"] == measure]
        assert [r[group] for r in own] == list(range(len(own))) and sum(r["count"] for r in own) == size
        assert all(a["max"] < b["min"] for a, b in zip(own, own[1:]))
        assert all(r["min"] <= r["q25"] <= r["q50"] <= r["q75"] <= r["max"] for r in own)


def test_chain_forecast_beats_repeating_the_last_month(spark, sf001):
    rows = jobs.chain_sales_forecast(spark, sf001).orderBy("month").collect()
    tested = [(a["sales"], b["sales"], b["predicted_sales"]) for a, b in zip(rows, rows[1:]) if b["predicted_sales"] is not None]
    assert len(tested) == 6 and all(r["predicted_sales"] is not None for r in rows[-6:])
    assert sum(abs(s - p) for _, s, p in tested) <= sum(abs(s - last) for last, s, _ in tested)
