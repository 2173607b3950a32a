"""Costing by latest delivery, products bought together and the revenue bridge against plain computations."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal
from itertools import combinations

import pytest
from conftest import assert_same_rows

from cohortix import jobs
from cohortix.operators.asof import with_latest
from cohortix.plans import baskets, bridge, margin

CASES = [
    (jobs.gross_margin_lifetime_value, margin.GROSS_MARGIN_LIFETIME_VALUE_SQL),
    (jobs.frequently_bought_together, baskets.FREQUENTLY_BOUGHT_TOGETHER_SQL),
    (jobs.revenue_bridge, bridge.REVENUE_BRIDGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_matches_duckdb_sql(spark, request, folder_name, job, sql):
    folder = request.getfixturevalue(folder_name)
    assert_same_rows(job(spark, folder), sql, folder)


def test_latest_entry_of_every_row(spark):
    pick = random.Random(4)
    start = dt.datetime(2020, 1, 1)

    def moment():
        return start + dt.timedelta(hours=6 * pick.randrange(60))

    rows = [(i, pick.choice(["a", "a", "a", "b", "c", None]), pick.choice([moment(), moment(), moment(), None])) for i in range(400)]
    entries = [(i, pick.choice(["a", "b", None]), moment(), pick.choice([None, i, i])) for i in range(120)]
    want = {}
    for i, key, at in rows:
        before = [(when, n, value) for n, k, when, value in entries if k == key and value is not None and key and at and when <= at]
        want[i] = max(before)[2] if before else None
    left = spark.createDataFrame(rows, "id int, key string, at timestamp_ntz").repartition(3)
    right = spark.createDataFrame(entries, "n int, code string, day timestamp_ntz, value int")
    found = with_latest(left, right.withColumnRenamed("code", "key"), "key", "at", "day", "value", "n", "latest").collect()
    assert len(found) == len(rows) and {r["id"]: r["latest"] for r in found} == want
    alone = with_latest(left, right.withColumnRenamed("code", "key").where("false"), "key", "at", "day", "value", "n", "latest")
    assert alone.where("latest IS NULL").count() == len(rows)
    assert with_latest(left.where("false"), right.withColumnRenamed("code", "key"), "key", "at", "day", "value", "n", "latest").count() == 0


def test_later_deliveries_change_no_earlier_cost(spark):
    at = dt.datetime(2011, 7, 1, 12)
    sold = spark.createDataFrame([(1, "A", at, 2, Decimal(5)), (1, "A", at, -1, Decimal(5)), (1, "POST", at, 1, Decimal(3))],
                                 "customer_id long, stock_code string, invoice_ts timestamp_ntz, quantity int, unit_price decimal(18,4)")
    lines = sold.selectExpr("*", "'United Kingdom' AS country")
    schema = "receipt_id long, received_at timestamp_ntz, stock_code string, quantity int, unit_cost decimal(18,4)"
    deliveries = [(1, at - dt.timedelta(days=40), "A", 9, Decimal(2)), (2, at, "A", 9, Decimal(3)), (3, at, "A", 9, None)]
    later = (4, at + dt.timedelta(seconds=1), "A", 9, Decimal(9))
    for known in (deliveries, [*deliveries, later]):
        row = margin.gross_margin_lifetime_value(lines, spark.createDataFrame(known, schema)).first()
        assert tuple(row) == (1, 8, 3, 5, 3, 1)


def test_pairs_with_one_huge_basket(spark):
    pick = random.Random(9)
    # a skewed catalogue, so that some pairs are frequent
    content = {str(i): {f"p{int(pick.paretovariate(0.6))}" for _ in range(pick.randint(1, 8))} for i in range(300)}
    content["300"] = {f"p{i}" for i in range(20_000)}
    lines = [(k, p, 1) for k, codes in content.items() for p in codes] + [("C1", "p1", 1), ("5", "free", 0), ("7", next(iter(content["7"])), 3)]
    found = baskets.frequently_bought_together(spark.createDataFrame(lines, "invoice_no string, stock_code string, quantity int"), one_in=50)
    single = Counter(p for codes in content.values() for p in codes)
    frequent = {p for p, n in single.items() if 50 * n >= 301}
    pairs = Counter(pair for codes in content.values() for pair in combinations(sorted(codes & frequent), 2))
    want = {pair: n for pair, n in pairs.items() if 50 * n >= 301}
    rows = found.collect()
    assert want and {(r["product_a"], r["product_b"]): r["baskets"] for r in rows} == want
    for r in rows:
        together = r["baskets"]
        assert r["confidence_ab"] == pytest.approx(together / single[r["product_a"]])
        assert r["lift"] == pytest.approx(together * 301 / single[r["product_a"]] / single[r["product_b"]])
    assert baskets.frequently_bought_together(spark.createDataFrame([], "invoice_no string, stock_code string, quantity int")).count() == 0


def test_bridge_adds_up(spark, sf001):
    rows = jobs.revenue_bridge(spark, sf001).orderBy("year_month").collect()
    for before, now in zip([None, *rows], rows):
        assert now["previous_revenue"] == (before["revenue"] if before else 0)
        assert now["revenue"] == now["previous_revenue"] + sum(now[p] for p in bridge.PARTS)
