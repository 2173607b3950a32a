"""Lifetime value as gross margin: revenue less the cost of the goods sold.

Every line is costed with the latest delivery of its product that had arrived by
then, so a later delivery never changes the cost of an earlier sale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortix.functions.expressions import UK, line_revenue
from cohortix.operators.asof import with_latest
from cohortix.plans.ltv import OUTCOME
from cohortix.plans.rfm import REVENUE, period_lines


def costed_lines(lines: DataFrame, receipts: DataFrame) -> DataFrame:
    """Lines with ``unit_cost``, that of the latest billed delivery; NULL for charges and products never delivered."""
    return with_latest(lines, receipts, "stock_code", "invoice_ts", "received_at", "unit_cost", "receipt_id", "unit_cost")


def gross_margin_lifetime_value(lines: DataFrame, receipts: DataFrame, start: str = OUTCOME[0], end: str = OUTCOME[1],
                                country: str = UK) -> DataFrame:
    """Revenue, cost of goods and their difference per customer with lines in ``[start, end)``.

    Cancelled goods give back what they would cost at the time of the cancellation.
    Lines without a unit cost, such as postage, add nothing to the cost and are counted.
    """
    sold = period_lines(lines, start, end, country).select("customer_id", "stock_code", "invoice_ts", "quantity", "unit_price")
    cost = F.coalesce(line_revenue("quantity", "unit_cost"), F.lit(0))
    return (
        costed_lines(sold, receipts).groupBy("customer_id")
        .agg(
            F.sum(line_revenue()).cast(REVENUE).alias("revenue"),
            F.sum(cost).cast(REVENUE).alias("cost"),
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("unit_cost").isNull()).alias("uncosted_lines"),
        )
        .select("customer_id", "revenue", "cost", (F.col("revenue") - F.col("cost")).cast(REVENUE).alias("lifetime_value"),
                "lines", "uncosted_lines")
    )


# ------------------------------------------------------------ DuckDB check SQL

GROSS_MARGIN_LIFETIME_VALUE_SQL = """
WITH deliveries AS (
  SELECT stock_code, received_at, arg_max(unit_cost, receipt_id) AS unit_cost
  FROM stock_receipts WHERE unit_cost IS NOT NULL GROUP BY 1, 2
),
sold AS (
  SELECT l.*, d.unit_cost
  FROM (SELECT * FROM invoice_lines WHERE country = 'United Kingdom' AND customer_id IS NOT NULL
          AND invoice_ts >= TIMESTAMP '2011-06-01' AND invoice_ts < TIMESTAMP '2011-12-01') l
  ASOF LEFT JOIN deliveries d ON l.stock_code = d.stock_code AND l.invoice_ts >= d.received_at
)
SELECT customer_id, CAST(SUM(quantity * unit_price) AS DECIMAL(38,4)) AS revenue,
       CAST(COALESCE(SUM(quantity * unit_cost), 0) AS DECIMAL(38,4)) AS cost,
       CAST(SUM(quantity * unit_price) - COALESCE(SUM(quantity * unit_cost), 0) AS DECIMAL(38,4)) AS lifetime_value,
       COUNT(*) AS lines, COUNT(*) - COUNT(unit_cost) AS uncosted_lines
FROM sold GROUP BY 1
"""
