"""Best offers, seasonal forecasts and product recommendations: small cases made up here, laws and held-out quality."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from cohortix import jobs
from cohortix.plans.offers import best_offer
from cohortix.plans.recommendations import product_sales, recommend_products
from cohortix.plans.seasons import seasonal_forecast
from cohortix.sources import tables

DAILY = "sale_date date, store int, item int, sales long"


def plain_forecast(history: dict[dt.date, int], day: dt.date) -> float | None:
    """The forecast of ``day`` computed one day after the other."""
    known = sorted(history)
    if not known:
        return None
    first = known[:28]
    level, week, year = max(0.0, sum(history[d] for d in first) / len(first)), [1.0] * 7, [1.0] * 12
    for n, d in enumerate(known):
        w, y = week[d.weekday()], year[d.month - 1]
        error = history[d] - level * w * y
        share = max(-1.0, min(1.0, error / level)) if level else 0.0
        week[d.weekday()] = max(0.0, w + max(0.01, 1 / (n / 7 + 8)) * y * share)
        year[d.month - 1] = max(0.0, y + 0.05 * w * share)
        level = max(0.0, level + 0.01 * w * y * error if level > 0 else 0.01 * history[d])
    return level * week[day.weekday()] * year[day.month - 1]


def test_forecast_equals_a_plain_walk_through_the_days(spark):
    start, days = dt.date(2020, 1, 1), 400
    last = start + dt.timedelta(days=days - 1)
    series = {
        (1, 1): {start + dt.timedelta(days=i): 20 + 10 * (i % 7 == 3) + i // 50 for i in range(days) if i % 31},
        (1, None): {start + dt.timedelta(days=i): 0 if i < 200 else 5 for i in range(days)},
        (2, 1): {last: 7},
        (2, 2): {},
    }
    rows = [(d, *key, n) for key, sold in series.items() for d, n in sold.items()] + [(start, 2, 2, None), (None, 2, 2, 4)]
    got = {(r["store"], r["item"], r["sale_date"]): r for r in seasonal_forecast(spark.createDataFrame(rows, DAILY)).collect()}
    assert len(got) == 4 * 56
    for (store, item, day), row in got.items():
        sold = series[store, item]
        known = sold if day > last else {d: n for d, n in sold.items() if d <= last - dt.timedelta(days=28)}
        want = plain_forecast(known, day)
        assert row["sales"] == sold.get(day)
        assert row["predicted_sales"] is None if want is None else abs(row["predicted_sales"] - want) < 1e-9, (store, item, day)
    assert seasonal_forecast(spark.createDataFrame([], DAILY)).count() == 0


def test_forecast_beats_repeating_the_last_week(spark, sf001):
    daily = tables.daily_sales(spark, sf001)
    last = daily.agg(F.max("sale_date")).first()[0]
    known = daily.where(F.col("sales").isNotNull()).groupBy("store", "item", "sale_date").agg(F.sum("sales").alias("sold"))
    repeated = known.where(F.col("sale_date") <= last - dt.timedelta(days=28)).groupBy(
        "store", "item", F.dayofweek("sale_date").alias("weekday")).agg(F.max_by("sold", "sale_date").alias("repeated"))
    found = jobs.seasonal_sales_forecast(spark, sf001).withColumn("weekday", F.dayofweek("sale_date")).join(
        repeated, ["store", "item", "weekday"]).where("sales IS NOT NULL AND predicted_sales IS NOT NULL")
    own, plain = found.agg(F.avg(F.abs(F.col("predicted_sales") - F.col("sales"))), F.avg(F.abs(F.col("repeated") - F.col("sales")))).first()
    assert own <= 0.95 * plain


RECIPIENT = ("row_id long, recency int, history decimal(18,2), used_discount int, used_bogo int, zip_code string, is_referral int, "
             "channel string, offer string, conversion int")


def test_best_offer_follows_what_recipients_used_before(spark):
    offers = ["No Offer", "Discount", "Buy One Get One"]
    rows = []
    for i in range(3000):
        discount, offer = i // 3 % 2, offers[i % 3]
        liked = offer == offers[1 if discount else 2]
        rows.append((i, 1 + i % 12, Decimal(30 + i % 90), discount, 1 - discount, None if i % 7 == 0 else "Urban", None, "Web", offer,
                     int(i // 6 % 10 < (6 if liked else 2))))
    rows += rows[:5] + [(5000, None, None, None, None, None, None, None, None, None)]
    got = {r["row_id"]: r for r in best_offer(spark.createDataFrame(rows, RECIPIENT)).collect()}
    assert len(got) == 3001
    right = sum(got[i]["best_offer"] == offers[1 if i // 3 % 2 else 2] for i in range(3000))
    assert right > 2900
    for r in got.values():
        best = max(r["p_discount"], r["p_bogo"]) - r["p_none"]
        assert abs(r["uplift"] - best) < 1e-12 and r["expected_revenue"] == (25 * best if best > 0 else 0)
    empty = best_offer(spark.createDataFrame([rows[0]], RECIPIENT)).collect()
    assert [(r["best_offer"], r["p_none"]) for r in empty] == [("No Offer", None)]


def test_recipients_of_their_best_offer_buy_more(spark, sf001):
    rows = jobs.best_offer(spark, sf001).collect()
    rates = defaultdict(list)
    for r in rows:
        rates[r["offer"]].append(r["conversion"])
        if r["offer"] == r["best_offer"] != "No Offer":
            rates["best"].append(r["conversion"])
    mean = {k: sum(v) / len(v) for k, v in rates.items()}
    assert mean["best"] > max(mean["Discount"], mean["Buy One Get One"])


def test_recommended_products_are_new_and_as_good_as_the_most_popular(spark, sf001):
    lines = tables.invoice_lines(spark, sf001)
    got = jobs.product_recommendations(spark, sf001).collect()
    sold = product_sales(lines).select("customer_id", "stock_code", "invoice_ts").collect()
    split, end = dt.datetime(2011, 9, 1), dt.datetime(2011, 12, 1)
    owned, later, buyers = defaultdict(set), defaultdict(set), defaultdict(set)
    for r in sold:
        if r["invoice_ts"] < split:
            owned[r["customer_id"]].add(r["stock_code"])
            buyers[r["stock_code"]].add(r["customer_id"])
        elif r["invoice_ts"] < end:
            later[r["customer_id"]].add(r["stock_code"])
    own = defaultdict(list)
    for r in sorted(got, key=lambda r: (r["customer_id"], r["position"])):
        own[r["customer_id"]].append(r)
        assert r["stock_code"] in buyers and r["stock_code"] not in owned[r["customer_id"]]
        assert r["bought"] == (r["stock_code"] in later[r["customer_id"]])
    assert own.keys() == {c for c in owned if len(owned[c]) < len(buyers)}
    popular = sorted(buyers, key=lambda p: (-len(buyers[p]), p))
    hits = 0
    for customer, rows in own.items():
        assert [r["position"] for r in rows] == list(range(1, min(5, len(buyers) - len(owned[customer])) + 1))
        assert len({r["stock_code"] for r in rows}) == len(rows)
        assert all(a["score"] >= b["score"] for a, b in zip(rows, rows[1:]))
        hits += len(set([p for p in popular if p not in owned[customer]][:5]) & later[customer])
    assert sum(r["bought"] for r in got) >= 0.9 * hits


def test_recommendations_of_tiny_tables(spark, odd):
    lines = tables.invoice_lines(spark, odd)
    assert recommend_products(lines.where("false")).count() == 0
    one = lines.where("customer_id IS NOT NULL AND country = 'United Kingdom' AND quantity > 0 AND stock_code RLIKE '[0-9]'").limit(1)
    assert recommend_products(one).count() == 0
