"""Who is still a customer, and how often they will buy next.

Every customer is taken to buy at their own steady rate until they stop for good,
which nobody sees.  The rates and stopping rates of the population are a mixture of
fixed classes, and expectation-maximisation finds how common each class is.  Days and
purchases have a calendar's range, so the fit needs only a table of bounded size: how
many customers share the same number of purchases, age and last purchase.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortix.functions.expressions import UK
from cohortix.plans.rfm import period_lines
from cohortix.sources.storage import materialize

#: Purchases a day, and the share of customers who stop each day.
RATES = np.geomspace(1 / 1000, 1.0, 16)
STOPS = np.array([1e-6, 1 / 3000, 1 / 1000, 1 / 400, 1 / 150, 1 / 50])
ROUNDS = 200


def _log_likelihood(repeats, last, age, rate, stop):
    """Of ``repeats`` purchases after the first one, the last at day ``last``, seen until day ``age``."""
    total = rate + stop
    return repeats * np.log(rate) - np.log(total) + np.logaddexp(np.log(stop) - total * last, np.log(rate) - total * age)


def class_shares(summary: list[tuple[int, float, float, int]]) -> list[tuple[float, float, float]]:
    """Rate, stopping rate and share of every class, from (repeats, last, age, customers) rows."""
    repeats, last, age, customers = (np.array(c, dtype=float)[:, None] for c in zip(*summary))
    rate, stop = (g.ravel()[None, :] for g in np.meshgrid(RATES, STOPS))
    likelihood = _log_likelihood(repeats, last, age, rate, stop)
    likelihood = np.exp(likelihood - likelihood.max(axis=1, keepdims=True))
    share = np.full(rate.shape[1], 1 / rate.shape[1])
    for _ in range(ROUNDS):
        belongs = likelihood * share
        share = (customers * belongs / belongs.sum(axis=1, keepdims=True)).sum(axis=0) / customers.sum()
    return [(float(r), float(s), float(p)) for r, s, p in zip(rate[0], stop[0], share) if p > 1e-9]


def expected_purchases(lines: DataFrame, cutoff: str = "2011-09-01", end: str = "2011-12-01", country: str = UK) -> DataFrame:
    """Probability of still buying and expected purchase days in ``[cutoff, end)``, from the lines before ``cutoff``.

    A purchase is a day on which the customer has a line.  One row per customer with a
    purchase before the cutoff, beside the purchases that really followed.
    """
    day, start = F.to_date("invoice_ts").alias("day"), F.lit(cutoff).cast("date")
    days = period_lines(lines, end=end, country=country).select("customer_id", day).distinct()
    seen = F.col("day") < start
    customers = materialize(
        days.groupBy("customer_id").agg(
            F.count_if(seen).alias("purchases"), F.min(F.when(seen, F.col("day"))).alias("first_day"),
            F.max(F.when(seen, F.col("day"))).alias("last_day"), F.count_if(~seen).alias("actual_purchases"))
        .where(F.col("purchases") > 0)
        .withColumn("last", F.datediff("last_day", "first_day").cast("double")).withColumn("age", F.datediff(start, "first_day").cast("double"))
    )
    # Days count as the middle of their week, so the calendar bounds the number of rows.
    week = [(F.floor(F.col(c) / 7) * 7 + F.least(F.col(c), F.lit(3.0))).alias(c) for c in ("last", "age")]
    summary = customers.groupBy((F.col("purchases") - 1).alias("repeats"), *week).count().collect()
    if not summary:
        return _result(customers.withColumns({"p_active": F.lit(0.0), "expected_purchases": F.lit(0.0)}))
    horizon = (dt.date.fromisoformat(end) - dt.date.fromisoformat(cutoff)).days

    classes = F.array(*[F.struct(F.lit(r).alias("rate"), F.lit(s).alias("stop"), F.lit(float(np.log(p))).alias("share"),
                                 F.lit(float(r * -np.expm1(-s * horizon) / s)).alias("future")) for r, s, p in class_shares(summary)])

    def fit(c):
        """Logarithms of the class's likelihood for customers who stopped and who still buy."""
        total, common = c["rate"] + c["stop"], c["share"] + (F.col("purchases") - 1) * F.log(c["rate"]) - F.log(c["rate"] + c["stop"])
        return F.struct((common + F.log(c["stop"]) - total * F.col("last")).alias("stopped"),
                        (common + F.log(c["rate"]) - total * F.col("age")).alias("active"), c["future"].alias("future"))

    top = F.array_max(F.transform("fits", lambda f: F.greatest(f["stopped"], f["active"])))
    nothing = F.struct(*[F.lit(0.0).alias(c) for c in ("all", "active", "future")])
    sums = F.aggregate("fits", nothing, lambda a, f: F.struct(
        (a["all"] + F.exp(f["stopped"] - F.col("top")) + F.exp(f["active"] - F.col("top"))).alias("all"),
        (a["active"] + F.exp(f["active"] - F.col("top"))).alias("active"),
        (a["future"] + F.exp(f["active"] - F.col("top")) * f["future"]).alias("future")))
    weighed = customers.withColumn("fits", F.transform(classes, fit)).withColumn("top", top).withColumn("sums", sums)
    return _result(weighed.withColumns({"p_active": F.col("sums.active") / F.col("sums.all"),
                                        "expected_purchases": F.col("sums.future") / F.col("sums.all")}))


def _result(scored: DataFrame) -> DataFrame:
    return scored.select("customer_id", "purchases", "first_day", "last_day", "p_active", "expected_purchases", "actual_purchases")
