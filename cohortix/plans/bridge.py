"""Why revenue changed from one month to the next, by what customers did."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortix.functions.expressions import UK
from cohortix.plans.growth import REVENUE, customer_months
from cohortix.sources.storage import materialize

PARTS = ["new_revenue", "returned_revenue", "expansion", "contraction", "lost_revenue"]


def revenue_bridge(lines: DataFrame, country: str = UK) -> DataFrame:
    """Each month's revenue as that of the month before plus five parts, which add up exactly.

    New customers were never active before, returned ones not in the month before.
    Customers active in both months expand or contract, and those of the month before
    who are missing now count as lost.  The month before is the latest earlier one with sales.
    """
    months = materialize(customer_months(lines, country).select("customer_id", "year_month", "revenue"))
    # At most one row per calendar month.
    calendar = months.select("year_month").distinct().withColumn("at", F.row_number().over(Window.orderBy("year_month")))
    history = Window.partitionBy("customer_id").orderBy("at")
    moves = months.join(F.broadcast(calendar), "year_month").select(
        "at", "revenue", F.lag("at").over(history).alias("last_at"), F.lag("revenue").over(history).alias("last_revenue"),
        F.lead("at").over(history).alias("next_at"))
    stayed = F.col("last_at") == F.col("at") - 1
    change = F.col("revenue") - F.col("last_revenue")
    now = F.struct(
        F.col("at"), F.col("revenue"),
        F.when(F.col("last_at").isNull(), F.col("revenue")).alias("new_revenue"),
        F.when(~stayed, F.col("revenue")).alias("returned_revenue"),
        F.when(stayed & (change > 0), change).alias("expansion"),
        F.when(stayed & (change < 0), change).alias("contraction"),
        F.lit(None).cast(REVENUE).alias("lost_revenue"),
    )
    nothing = F.lit(None).cast(REVENUE)
    gone = F.struct((F.col("at") + 1).alias("at"), nothing.alias("revenue"), *[nothing.alias(p) for p in PARTS[:-1]],
                    (-F.col("revenue")).cast(REVENUE).alias("lost_revenue"))
    left = F.col("next_at").isNull() | (F.col("next_at") > F.col("at") + 1)
    totals = (
        moves.select(F.inline(F.when(left, F.array(now, gone)).otherwise(F.array(now)))).groupBy("at")
        .agg(*[F.coalesce(F.sum(c), F.lit(0)).cast(REVENUE).alias(c) for c in ["revenue", *PARTS]])
    )
    before = F.coalesce(F.lag("revenue").over(Window.orderBy("at")), F.lit(0)).cast(REVENUE)
    return totals.withColumn("previous_revenue", before).join(F.broadcast(calendar), "at").select(
        "year_month", "revenue", "previous_revenue", *PARTS)


# ------------------------------------------------------------ DuckDB check SQL

REVENUE_BRIDGE_SQL = """
WITH c AS (
  SELECT customer_id, CAST(year(invoice_ts) * 100 + month(invoice_ts) AS INTEGER) AS year_month, SUM(quantity * unit_price) AS revenue
  FROM invoice_lines WHERE country = 'United Kingdom' AND customer_id IS NOT NULL GROUP BY 1, 2
),
m AS (SELECT year_month, LAG(year_month) OVER (ORDER BY year_month) AS before FROM (SELECT DISTINCT year_month FROM c)),
f AS (SELECT customer_id, MIN(year_month) AS first_month FROM c GROUP BY 1),
now AS (
  SELECT c.year_month, c.revenue, p.revenue AS earlier, first_month
  FROM c JOIN m USING (year_month) JOIN f USING (customer_id) LEFT JOIN c p ON p.customer_id = c.customer_id AND p.year_month = m.before
),
gone AS (
  SELECT m.year_month, SUM(p.revenue) AS lost
  FROM m JOIN c p ON p.year_month = m.before LEFT JOIN c ON c.customer_id = p.customer_id AND c.year_month = m.year_month
  WHERE c.customer_id IS NULL GROUP BY 1
),
t AS (
  SELECT year_month, SUM(revenue) AS revenue,
         SUM(revenue) FILTER (WHERE first_month = year_month) AS new_revenue,
         SUM(revenue) FILTER (WHERE first_month < year_month AND earlier IS NULL) AS returned_revenue,
         SUM(revenue - earlier) FILTER (WHERE revenue > earlier) AS expansion,
         SUM(revenue - earlier) FILTER (WHERE revenue < earlier) AS contraction
  FROM now GROUP BY 1
)
SELECT t.year_month, CAST(t.revenue AS DECIMAL(38,4)) AS revenue, CAST(COALESCE(b.revenue, 0) AS DECIMAL(38,4)) AS previous_revenue,
       CAST(COALESCE(t.new_revenue, 0) AS DECIMAL(38,4)) AS new_revenue,
       CAST(COALESCE(t.returned_revenue, 0) AS DECIMAL(38,4)) AS returned_revenue,
       CAST(COALESCE(t.expansion, 0) AS DECIMAL(38,4)) AS expansion, CAST(COALESCE(t.contraction, 0) AS DECIMAL(38,4)) AS contraction,
       CAST(-COALESCE(lost, 0) AS DECIMAL(38,4)) AS lost_revenue
FROM t JOIN m USING (year_month) LEFT JOIN t b ON b.year_month = m.before LEFT JOIN gone USING (year_month)
"""
