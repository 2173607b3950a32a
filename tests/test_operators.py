"""Clustering, quantiles, joins, splits and expressions against plain computations."""

from __future__ import annotations

import numpy as np
import pytest
from conftest import sf_dir
from pyspark.sql import functions as F

from cohortix import jobs
from cohortix.functions.expressions import elapsed_days, wilson_bounds
from cohortix.operators import kmeans


def test_kmeans_boundary_case(spark):
    df = spark.createDataFrame([(v,) for v in (1, 2, 10, 11, 100)], "v int")
    asc = kmeans.add_clusters(df, [("v", 3, False)]).orderBy("v").collect()
    assert [r["v_cluster"] for r in asc] == [0, 0, 1, 1, 2]
    desc = kmeans.add_clusters(df, [("v", 3, True)]).orderBy("v").collect()
    assert [r["v_cluster"] for r in desc] == [2, 2, 1, 1, 0]


def test_kmeans_few_distinct_values(spark):
    df = spark.createDataFrame([(7,)] * 5 + [(None,)], "v int")
    centres = kmeans.fit_centres(df, [kmeans.Measure("v", "v", 4)])["v"]
    assert centres == [7.0]


def test_kmeans_error_is_as_low_as_the_best_random_start(spark):
    values = [r[0] for r in jobs.customer_rfm(spark, sf_dir("sf0.1")).select(F.col("revenue").cast("double")).collect()]
    x = np.sort(np.array(values))

    def error(centres):
        c = np.sort(np.array(centres))
        return ((x - c[np.searchsorted((c[1:] + c[:-1]) / 2, x)]) ** 2).sum()

    best, pick = np.inf, np.random.default_rng(0)
    for _ in range(100):
        c = np.sort(pick.choice(np.unique(x), 4, replace=False))
        for _ in range(300):
            group = np.searchsorted((c[1:] + c[:-1]) / 2, x)
            new = np.array([x[group == i].mean() if (group == i).any() else c[i] for i in range(4)])
            if (new == c).all():
                break
            c = new
        best = min(best, error(c))
    df = spark.createDataFrame([(float(v),) for v in x], "v double")
    assert error(kmeans.fit_centres(df, [kmeans.Measure("v", "v", 4)])["v"]) <= best * 1.0001


@pytest.mark.parametrize("accuracy,max_groups", [(10000, 100_000), (50, 0)])
def test_exact_quantiles_match_in_memory_percentile(spark, accuracy, max_groups):
    import random

    from cohortix.operators.quantiles import exact_quantiles

    rng = random.Random(7)
    rows = [(g, float(rng.choice([0, 0, 0, rng.randint(-50, 5000)]))) for g in range(3) for _ in range(rng.randint(1, 4000))]
    rows += [(None, 3.0), (None, 4.0), (9, 5.0), (10, None), (11, 1.0), (11, 1.0), (11, 2.0)]
    df = spark.createDataFrame(rows, "g int, v double")
    probs = [0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0]
    got = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", probs, accuracy, max_groups).collect()}
    ref = df.where("v is not null").groupBy("g").agg(
        F.count("v").alias("n"), F.percentile("v", F.array(*[F.lit(p) for p in probs])).alias("q")
    )
    ref = {r["g"]: r for r in ref.collect()}
    assert set(got) == set(ref)
    for g in ref:
        assert got[g]["n"] == ref[g]["n"]
        assert got[g]["q"] == pytest.approx(ref[g]["q"], rel=1e-9, abs=1e-9)
    whole = exact_quantiles(df, [], "v", [0.5]).first()
    assert whole["n"] == len(rows) - 1


def test_exact_quantiles_fallback_when_brackets_miss(spark, monkeypatch):
    from cohortix.operators import quantiles

    # Zero-width brackets from a coarse sketch miss most target ranks on purpose.
    monkeypatch.setattr(quantiles, "_brackets", lambda probs, accuracy: (list(probs), list(probs)))
    df = spark.createDataFrame([(g, float((i * 7919) % 1000)) for g in range(2) for i in range(3000)], "g int, v double")
    probs = [0.1, 0.5, 0.9]
    got = {
        r["g"]: r["q"]
        for r in quantiles.exact_quantiles(df, ["g"], "v", probs, accuracy=10).collect()
    }
    ref = df.groupBy("g").agg(F.percentile("v", F.array(*[F.lit(p) for p in probs])).alias("q")).collect()
    for r in ref:
        assert got[r["g"]] == pytest.approx(r["q"])
    whole = quantiles.whole_table_quantiles(df, "v", probs, accuracy=10)
    assert whole[1] == pytest.approx(df.agg(F.percentile("v", F.array(*[F.lit(p) for p in probs]))).first()[0])


def test_fixed_bin_histogram(spark):
    from cohortix.operators.stats import freedman_diaconis_histogram

    df = spark.createDataFrame([(float(v),) for v in [0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 10]], "v double")
    rows = freedman_diaconis_histogram(df, "v", bins=10).orderBy("bin").collect()
    assert len(rows) == 10 and sum(r["count"] for r in rows) == 12
    assert rows[-1]["count"] == 3 and rows[-1]["upper"] == 10.0


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_kmeans_laws_on_skewed_values(spark, seed):
    import random

    rng = random.Random(seed)
    # Made-up skewed values: many small, a few very large, and repeats.
    vals = [rng.choice([0, 1, 2, 3, 5, 8]) for _ in range(300)] + [rng.randint(10, 10_000) for _ in range(30)]
    vals += [rng.randint(10**5, 10**6) for _ in range(3)]
    df = spark.createDataFrame([(v,) for v in vals], "v long")
    centres = kmeans.fit_centres(df, [kmeans.Measure("v", "v", 5)])["v"]
    assert len(centres) == min(5, len(set(vals)))
    groups = {}
    for v in vals:
        idx = min(range(len(centres)), key=lambda i: (abs(v - centres[i]), i))
        groups.setdefault(idx, []).append(v)
    assert len(groups) == len(centres)
    for i, members in groups.items():
        assert sum(members) / len(members) == pytest.approx(centres[i], rel=1e-9)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_split_hot_join_equals_plain_join(spark, how):
    from cohortix.operators.skew import split_hot_join

    # Made-up rows: key 1 holds most of the large table, key 9 has no per-key row, some keys are NULL.
    big = spark.createDataFrame(
        [(1, i) for i in range(500)] + [(k, k) for k in range(2, 9)] + [(9, 0), (None, 1), (None, 2)], "k int, v int"
    )
    counts = big.groupBy("k").count().where("k is not null and k < 9").withColumnRenamed("count", "n")
    per_key = counts.withColumn("label", F.concat(F.lit("key"), F.col("k").cast("string")))
    got = sorted(map(tuple, split_hot_join(big, per_key, "k", "n", hot_share=0.1, how=how).select("k", "v", "label").collect()), key=str)
    want = sorted(map(tuple, big.join(per_key, "k", how).select("k", "v", "label").collect()), key=str)
    assert got == want


def test_stratified_folds_split_each_class_evenly(spark):
    from cohortix.operators.split import stratified_folds

    rows = [(i, i % 3 if i % 10 else 0) for i in range(1, 2000)]
    df = spark.createDataFrame(rows, "id long, y int").repartition(7)
    out = stratified_folds(df, "y", "id", seed=44).collect()
    assert len(out) == len(rows)
    per = {}
    for r in out:
        per.setdefault(r["y"], [0, 0])[r["_fold"]] += 1
    assert all(abs(a - b) <= 1 for a, b in per.values())
    again = {r["id"]: r["_fold"] for r in stratified_folds(df.repartition(3), "y", "id", seed=44).collect()}
    assert all(again[r["id"]] == r["_fold"] for r in out)


def test_stratified_folds_keep_every_row_of_a_large_table(spark):
    from cohortix.operators.split import stratified_folds

    df = spark.range(800_000).select("id", F.when(F.col("id") % 10 < 6, 0).otherwise(F.col("id") % 3 + 1).cast("int").alias("y"))
    out = stratified_folds(df, "y", "id", seed=1)
    assert out.agg(F.count("*"), F.count_distinct("id")).first() == (800_000, 800_000)
    sizes = {}
    for r in out.groupBy("y", "_fold").count().collect():
        sizes.setdefault(r["y"], []).append(r["count"])
    assert len(sizes) == 4 and all(max(s) - min(s) <= 1 for s in sizes.values())


def test_describe_by_gives_the_null_group_quartiles(spark):
    from cohortix.operators.stats import describe_by

    df = spark.createDataFrame([(None, 1.0), (None, 3.0), ("a", 5.0)], "k string, v double")
    assert {r["k"]: r["q50"] for r in describe_by(df, "k", "v").collect()} == {None: 2.0, "a": 5.0}


def test_wilson_bounds_hold_at_the_ends(spark):
    df = spark.createDataFrame([(k, n) for n in range(1, 60) for k in (0, n)], "k int, n int")
    low, high = wilson_bounds("k", "n")
    rate = F.col("k") / F.col("n")
    assert df.where((low < 0) | (low > rate) | (high < rate) | (high > 1)).count() == 0


def test_elapsed_days_do_not_depend_on_the_session_zone(spark):
    # London's clocks went forward between these times: 23 hours 45 minutes by the clock on the wall.
    df = spark.sql("SELECT TIMESTAMP_NTZ'2011-03-26 12:00:00' AS a, TIMESTAMP_NTZ'2011-03-27 11:45:00' AS b,"
                   " TIMESTAMP_NTZ'2011-03-27 12:00:00' AS c")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "Europe/London", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", name)
            assert tuple(df.select(elapsed_days("a", "b"), elapsed_days("a", "c")).first()) == (0, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
