"""Cheap approximate answers with stated error bounds.

Distinct customers use HyperLogLog++ (``approx_count_distinct``) and
quantiles use the Greenwald-Khanna sketch behind ``percentile_approx``.
Both merge partial sketches map-side, so memory per group stays bounded no
matter how many lines or customers a month or country holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortix.functions.expressions import line_revenue, year_month


def approx_monthly_active_customers(lines: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct known customers per month (all countries) and the exact line count.

    With a relative standard deviation of 1%, a 5% error is five standard
    deviations away.
    """
    return lines.groupBy(year_month("invoice_ts").alias("year_month")).agg(
        F.approx_count_distinct("customer_id", relative_sd).alias("approx_customers"),
        F.count(F.lit(1)).alias("line_count"),
    )


def approx_customer_revenue_deciles(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate deciles of customer revenue per country, with the exact customer count.

    Customer revenue is summed per (country, customer) first; each returned
    decile is one of those revenues, its rank within customers / accuracy of
    the exact rank.
    """
    per_customer = (
        lines.where(F.col("customer_id").isNotNull())
        .groupBy("country", "customer_id")
        .agg(F.sum(line_revenue()).alias("revenue"))
    )
    probs = F.array(*[F.lit(i / 10) for i in range(1, 10)])
    return per_customer.groupBy("country").agg(
        F.count(F.lit(1)).alias("customers"),
        F.percentile_approx(F.col("revenue").cast("double"), probs, accuracy).alias("deciles"),
    )


def monthly_customer_sketches(lines: DataFrame, log2_buckets: int = 14) -> DataFrame:
    """One HyperLogLog sketch of the known customers of each month (all countries), a few kilobytes each."""
    return lines.groupBy(year_month("invoice_ts").alias("year_month")).agg(
        F.hll_sketch_agg("customer_id", log2_buckets).alias("customers"))


def approx_customers_by_span(sketches: DataFrame) -> DataFrame:
    """Estimated distinct customers over every span of months, from the monthly sketches alone.

    Merged sketches count a customer of several months once.  With 2^14 buckets the relative
    standard deviation is below 1%, so a 5% error is more than five of them away.
    """
    first, last = sketches.select(F.col("year_month").alias("from_month")), sketches.select(F.col("year_month").alias("to_month"))
    # The calendar bounds all three tables.
    spans = first.join(F.broadcast(last), F.col("from_month") <= F.col("to_month"))
    return (
        spans.join(F.broadcast(sketches), F.col("year_month").between(F.col("from_month"), F.col("to_month")))
        .groupBy("from_month", "to_month").agg(F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("approx_customers"))
    )
