"""Recency, frequency and monetary (RFM) segmentation of customers.

recency is the number of whole 24-hour periods from a customer's latest line
to the latest line of anyone in the same data (not today, not a cutoff);
frequency counts lines; revenue is net of returns.  Each measure is cut into
ordered one-dimensional k-means groups, numbered so that higher is better
(recent, frequent, valuable), and the three numbers add up to a score.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortix.functions.expressions import UK, elapsed_days, is_uk_customer_line, line_revenue, year_month
from cohortix.operators import kmeans
from cohortix.operators.stats import describe_by, describe_clusters, equal_width_histogram
from cohortix.sources.storage import materialize

REVENUE = "decimal(38,4)"
SEGMENT_LABELS = ("Low-Value", "Mid-Value", "High-Value")
RFM_CLUSTERS = [("recency", 4, True), ("frequency", 4, False), ("revenue", 4, False)]


def period_lines(
    lines: DataFrame,
    start: str | dt.datetime | None = None,
    end: str | dt.datetime | None = None,
    country: str = UK,
) -> DataFrame:
    """Known-customer lines of one country with invoice_ts in ``[start, end)``.

    When the lines come from the month-partitioned line table (they carry a
    ``year_month`` column), the same bounds are also stated on ``year_month``
    so that Spark reads only the month folders of the period.
    """
    out = lines.where(is_uk_customer_line(country))
    months = "year_month" in lines.columns
    if start is not None:
        lo = F.lit(start).cast("timestamp_ntz")
        out = out.where(F.col("invoice_ts") >= lo)
        if months:
            out = out.where(F.col("year_month") >= year_month(lo))
    if end is not None:
        hi = F.lit(end).cast("timestamp_ntz")
        out = out.where(F.col("invoice_ts") < hi)
        if months:
            out = out.where(F.col("year_month") <= year_month(hi))
    return out


def customer_rfm(
    lines: DataFrame,
    start: str | dt.datetime | None = None,
    end: str | dt.datetime | None = None,
    country: str = UK,
) -> DataFrame:
    """Recency (days), frequency (lines) and net revenue per customer.

    The per-customer aggregate is written to the shared checkpoint folder:
    the anchor (latest line of anyone) and every later pass, such as the
    clustering rounds, then read that table instead of rescanning the lines.
    """
    per = materialize(
        period_lines(lines, start, end, country)
        .groupBy("customer_id")
        .agg(
            F.max("invoice_ts").alias("last_ts"),
            F.count(F.lit(1)).alias("frequency"),
            F.sum(line_revenue()).cast(REVENUE).alias("revenue"),
        )
    )
    return with_recency(per).select("customer_id", "recency", "frequency", "revenue")


def with_recency(per_customer: DataFrame, last: str = "last_ts") -> DataFrame:
    """Adds ``recency``: whole days from each customer's last line to the latest line of anyone.

    The anchor is a scalar subquery over the same (checkpointed) customer table.
    """
    anchor = per_customer.agg(F.max(last)).scalar()
    return per_customer.withColumn("recency", elapsed_days(last, anchor))


def add_rfm_scores(rfm: DataFrame, k: int = 4) -> DataFrame:
    """Adds ordered recency, frequency and revenue clusters and their sum as ``score``."""
    scored = kmeans.add_clusters(rfm, [(c, k, desc) for c, _, desc in RFM_CLUSTERS])
    return scored.withColumn(
        "score", (F.col("recency_cluster") + F.col("frequency_cluster") + F.col("revenue_cluster")).cast("int")
    )


def segment(score: str = "score", cuts: tuple[int, int] = (2, 4), labels: tuple[str, str, str] = SEGMENT_LABELS):
    """Low for scores up to the first cut, mid up to the second, high above."""
    s = F.col(score)
    return F.when(s <= cuts[0], F.lit(labels[0])).when(s <= cuts[1], F.lit(labels[1])).otherwise(F.lit(labels[2]))


def rfm_scores(lines: DataFrame, k: int = 4, country: str = UK) -> DataFrame:
    """RFM values, ordered clusters and summed score per customer."""
    rfm = customer_rfm(lines, country=country)
    return add_rfm_scores(rfm, k).select(
        "customer_id", "recency", "frequency", "revenue",
        "recency_cluster", "frequency_cluster", "revenue_cluster", "score",
    )


def rfm_segmentation(lines: DataFrame, k: int = 4, cuts=(2, 4), labels=SEGMENT_LABELS, country: str = UK) -> DataFrame:
    """RFM values, ordered clusters, score and Low/Mid/High-Value segment per customer."""
    return rfm_scores(lines, k, country).withColumn("segment", segment("score", cuts, labels))


def rfm_segments(lines: DataFrame, k: int = 4, cuts=(2, 4), labels=SEGMENT_LABELS, country: str = UK) -> DataFrame:
    """Score and segment per customer."""
    return rfm_segmentation(lines, k, cuts, labels, country).select("customer_id", "score", "segment")


def score_profile(lines: DataFrame, k: int = 4, country: str = UK) -> DataFrame:
    """Customers and mean recency, frequency and revenue at each score."""
    return (
        rfm_scores(lines, k, country)
        .groupBy("score")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.avg(F.col("recency").cast("double")).alias("mean_recency"),
            F.avg(F.col("frequency").cast("double")).alias("mean_frequency"),
            F.avg(F.col("revenue").cast("double")).alias("mean_revenue"),
        )
    )


def recency_clusters(lines: DataFrame, k: int = 4, country: str = UK) -> DataFrame:
    """Recency groups numbered so that the customers who bought longest ago are 0."""
    rfm = customer_rfm(lines, country=country)
    centres = kmeans.fit_centres(rfm, [kmeans.Measure("recency", "recency", k)])["recency"]
    return rfm.select(
        "customer_id",
        "recency",
        kmeans.cluster_index("recency", centres, descending=True).alias("recency_cluster"),
        kmeans.cluster_centre("recency", centres).alias("cluster_mean"),
    )


def rfm_cluster_profile(lines: DataFrame, k: int = 4, country: str = UK) -> DataFrame:
    """Count, mean, deviation, quartiles and range of recency within each recency cluster."""
    return describe_by(recency_clusters(lines, k, country), "recency_cluster", "recency")


def value_cluster_profile(lines: DataFrame, k: int = 4, country: str = UK) -> DataFrame:
    """Statistics of frequency and of revenue within each of their clusters, numbered from the lowest."""
    clustered = kmeans.add_clusters(customer_rfm(lines, country=country), [("frequency", k, False), ("revenue", k, False)])
    return describe_clusters(clustered, {"frequency": "frequency_cluster", "revenue": "revenue_cluster"}, "cluster")


def recency_histogram(lines: DataFrame, bins: int = 10, country: str = UK) -> DataFrame:
    """Customers by days since their last purchase, in bins of equal width."""
    return equal_width_histogram(customer_rfm(lines, country=country), "recency", bins)


def elbow_curve(lines: DataFrame, ks: tuple[int, ...] = tuple(range(1, 10)), country: str = UK) -> DataFrame:
    """Within-cluster squared error of recency for each number of clusters."""
    rfm = customer_rfm(lines, country=country)
    return kmeans.within_cluster_sse(rfm, "recency", list(ks))


def period_segments(lines: DataFrame, start, end, k: int = 4, cuts=(2, 4), labels=SEGMENT_LABELS,
                    country: str = UK) -> DataFrame:
    """RFM segment of every customer with lines in ``[start, end)``, scored within that period."""
    scored = add_rfm_scores(customer_rfm(lines, start, end, country), k)
    return scored.select("customer_id", segment("score", cuts, labels).alias("segment"))


def segment_migration(
    lines: DataFrame,
    first: tuple[str, str] = ("2011-03-01", "2011-06-01"),
    second: tuple[str, str] = ("2011-06-01", "2011-09-01"),
    k: int = 4,
    lapsed: str = "Lapsed",
    country: str = UK,
) -> DataFrame:
    """How customers move between segments from one period to the next.

    Each period is segmented on its own lines.  One row per (from, to) pair
    present: customers of the first period's segment that land in the second
    period's segment, or in ``lapsed`` when they have no lines there, and
    their share of the first segment.
    """
    a = period_segments(lines, first[0], first[1], k, country=country).withColumnRenamed("segment", "from_segment")
    b = period_segments(lines, second[0], second[1], k, country=country).withColumnRenamed("segment", "to_segment")
    moved = a.join(b, "customer_id", "left").withColumn(
        "to_segment", F.coalesce(F.col("to_segment"), F.lit(lapsed))
    )
    counts = moved.groupBy("from_segment", "to_segment").agg(F.count(F.lit(1)).alias("customers"))
    total = F.sum("customers").over(Window.partitionBy("from_segment"))
    return counts.withColumn("share", F.col("customers") / total)


# ------------------------------------------------------------ DuckDB check SQL
# Independent DuckDB formulation over the raw table, used by the tests.

CUSTOMER_RFM_SQL = """
WITH p AS (
  SELECT customer_id, MAX(invoice_ts) AS last_ts, COUNT(*) AS frequency,
         CAST(SUM(quantity * unit_price) AS DECIMAL(38,4)) AS revenue
  FROM invoice_lines
  WHERE country = 'United Kingdom' AND customer_id IS NOT NULL
  GROUP BY 1
)
SELECT customer_id,
       CAST((epoch_us((SELECT MAX(last_ts) FROM p)) - epoch_us(last_ts)) // 86400000000 AS INTEGER) AS recency,
       frequency, revenue
FROM p
"""
