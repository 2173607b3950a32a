"""Products that a customer has not bought yet but is likely to.

Customers and products get a few hidden traits each, fitted so that their products
tell who bought what (implicit-feedback matrix factorisation).  The products that a
customer has already bought are among the likeliest, so customers are asked for in
bands by how many they have, each band for that many more than needed.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortix.operators.ranking import with_rank
from cohortix.sources.storage import materialize

COUNTRY = "United Kingdom"
#: More traits follow finer tastes but need more purchases per customer.
TRAITS = 2
PENALTY = 0.1
CONFIDENCE = 1.0


def product_sales(lines: DataFrame, country: str = COUNTRY) -> DataFrame:
    """Sales of products to known customers of a country; codes without a digit are charges."""
    sold = (F.col("country") == country) & F.col("customer_id").isNotNull() & (F.col("quantity") > 0)
    return lines.where(sold & ~F.col("invoice_no").startswith("C") & F.col("stock_code").rlike("[0-9]"))


def _period(start: dt.date | None, end: dt.date) -> Column:
    before = F.col("invoice_ts") < F.lit(end).cast("timestamp_ntz")
    return before if start is None else before & (F.col("invoice_ts") >= F.lit(start).cast("timestamp_ntz"))


def recommend_products(lines: DataFrame, k: int = 5, split: dt.date = dt.date(2011, 9, 1),
                       end: dt.date = dt.date(2011, 12, 1), traits: int = TRAITS) -> DataFrame:
    """The ``k`` likeliest new products of every customer, and whether they were bought from ``split`` to ``end``.

    Only sales before ``split`` teach the model.  A customer who lacks fewer than
    ``k`` products gets only those.
    """
    sales = product_sales(lines)
    bought = materialize(sales.where(_period(None, split)).select("customer_id", "stock_code").distinct())
    products = materialize(with_rank(bought.select("stock_code").distinct(), [F.col("stock_code")], "product")
                           .withColumn("product", F.col("product").cast("int")))
    customers = materialize(with_rank(bought.groupBy("customer_id").agg(F.count("*").alias("owned")), [F.col("customer_id")], "customer")
                            .withColumn("customer", F.col("customer").cast("int")))
    owned = materialize(bought.join(products, "stock_code").join(customers, "customer_id").select(
        "customer", "product", F.lit(1.0).alias("rating")))
    bands = [r["band"] for r in customers.select(F.ceil(F.log2("owned")).cast("int").alias("band")).distinct().collect()]
    if not bands:
        return bought.select("customer_id", F.lit(1).alias("position"), "stock_code", F.lit(0.0).alias("score"), F.lit(True).alias("bought"))
    model = ALS(rank=traits, regParam=PENALTY, alpha=CONFIDENCE, implicitPrefs=True, userCol="customer", itemCol="product",
                ratingCol="rating", seed=7).fit(owned)

    def likeliest(band: int) -> DataFrame:
        asked = customers.where(F.ceil(F.log2("owned")) == band).select("customer")
        return model.recommendForUserSubset(asked, k + 2**band).select("customer", F.inline("recommendations"))

    new = reduce(DataFrame.unionByName, [likeliest(b) for b in sorted(bands)]).join(owned, ["customer", "product"], "left_anti")
    order = Window.partitionBy("customer").orderBy(F.desc("rating"), "product")
    best = new.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k)
    later = sales.where(_period(split, end)).select("customer_id", "stock_code", F.lit(True).alias("bought")).distinct()
    named = best.join(customers, "customer").join(products, "product")
    return named.join(later, ["customer_id", "stock_code"], "left").select(
        "customer_id", "position", "stock_code", F.col("rating").cast("double").alias("score"),
        F.coalesce("bought", F.lit(False)).alias("bought"))
