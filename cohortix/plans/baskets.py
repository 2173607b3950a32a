"""Products that are bought together.

A pair can only be frequent if both products are, so rare products are dropped
before any pair is formed.  At most ``one_in`` times the mean basket size can be
frequent, whatever the size of the catalogue, which also bounds the pairs of a
single large basket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortix.sources.storage import materialize


def basket_products(lines: DataFrame) -> DataFrame:
    """The different products of each sales invoice; cancellations and returns are left out."""
    sold = ~F.col("invoice_no").startswith("C") & (F.col("quantity") > 0)
    return lines.where(sold).select("invoice_no", "stock_code").distinct()


def frequently_bought_together(lines: DataFrame, one_in: int = 100) -> DataFrame:
    """Product pairs found in at least one of ``one_in`` baskets, with support, confidence both ways and lift.

    Confidence is the share of one product's baskets that hold the other too, lift how
    much more often that is than among all baskets.  Each pair has one row, its first
    product being the smaller code.
    """
    products = materialize(basket_products(lines))
    total = products.select("invoice_no").distinct().count()
    frequent = materialize(
        products.groupBy("stock_code").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") * one_in >= total))
    baskets = (
        products.join(F.broadcast(frequent), "stock_code")
        .groupBy("invoice_no").agg(F.array_sort(F.collect_list("stock_code")).alias("codes"))
    )
    pairs = (
        baskets.select("codes", F.posexplode("codes").alias("place", "product_a"))
        .select("product_a", F.explode(F.expr("slice(codes, place + 2, size(codes))")).alias("product_b"))
        .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("baskets"))
        .where(F.col("baskets") * one_in >= total)
    )
    a = frequent.select(F.col("stock_code").alias("product_a"), F.col("n").alias("n_a"))
    b = frequent.select(F.col("stock_code").alias("product_b"), F.col("n").alias("n_b"))
    return pairs.join(F.broadcast(a), "product_a").join(F.broadcast(b), "product_b").select(
        "product_a", "product_b", "baskets",
        (F.col("baskets") / F.lit(total)).alias("support"),
        (F.col("baskets") / F.col("n_a")).alias("confidence_ab"),
        (F.col("baskets") / F.col("n_b")).alias("confidence_ba"),
        ((F.col("baskets") / F.col("n_a")) / (F.col("n_b") / F.lit(total))).alias("lift"),
    )


# ------------------------------------------------------------ DuckDB check SQL

FREQUENTLY_BOUGHT_TOGETHER_SQL = """
WITH p AS (SELECT DISTINCT invoice_no, stock_code FROM invoice_lines WHERE invoice_no NOT LIKE 'C%' AND quantity > 0),
t AS (SELECT COUNT(DISTINCT invoice_no) AS total FROM p),
f AS (SELECT stock_code, COUNT(*) AS n FROM p GROUP BY 1),
q AS (
  SELECT a.stock_code AS product_a, b.stock_code AS product_b, COUNT(*) AS baskets
  FROM p a JOIN p b ON a.invoice_no = b.invoice_no AND a.stock_code < b.stock_code GROUP BY 1, 2
)
SELECT product_a, product_b, baskets, baskets / total AS support, baskets / fa.n AS confidence_ab,
       baskets / fb.n AS confidence_ba, (baskets / fa.n) / (fb.n / total) AS lift
FROM q JOIN f fa ON fa.stock_code = product_a JOIN f fb ON fb.stock_code = product_b, t
WHERE baskets * 100 >= total
"""
