"""Monthly sales series per store and item, their differences, lags and scaling.

Every operator handles all store-item series at once: windows are
partitioned by the series keys and ordered by month, so each series (about
sixty monthly rows) is one small window partition and the work spreads over
as many tasks as there are series.  Months without rows are skipped, never
filled: "previous month" is the previous month that has data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEYS = ("store", "item")
LAGS = 12
TEST_MONTHS = 6


def _series_window(keys=KEYS):
    return Window.partitionBy(*keys).orderBy("month")


def monthly_sales(daily: DataFrame, keys=KEYS) -> DataFrame:
    """Units per series and calendar month (first day of the month); all-NULL months sum to 0."""
    return daily.groupBy(*keys, F.trunc("sale_date", "month").alias("month")).agg(
        F.coalesce(F.sum("sales"), F.lit(0)).cast("bigint").alias("sales")
    )


def with_difference(monthly: DataFrame, keys=KEYS) -> DataFrame:
    """Adds ``diff``: sales minus the previous present month's sales (NULL on a series' first month)."""
    return monthly.withColumn("diff", F.col("sales") - F.lag("sales").over(_series_window(keys)))


def sales_difference(daily: DataFrame, keys=KEYS) -> DataFrame:
    """Monthly sales and their change on the previous month with data."""
    return with_difference(monthly_sales(daily, keys), keys).where(F.col("diff").isNotNull()).select(
        *keys, "month", "sales", "diff"
    )


def with_lags(monthly: DataFrame, keys=KEYS, lags: int = LAGS) -> DataFrame:
    """Monthly rows with diff, the previous month's sales and ``lag_1..lag_n`` of diff.

    Only rows whose diff and every lag exist are kept, so each series loses
    its first ``lags + 1`` present months.
    """
    w = _series_window(keys)
    diffed = with_difference(monthly, keys).withColumn("prev_sales", F.lag("sales").over(w))
    lagged = diffed.select(
        *keys, "month", "sales", "prev_sales", "diff",
        *[F.lag("diff", i).over(w).alias(f"lag_{i}") for i in range(1, lags + 1)],
    )
    return lagged.dropna(subset=["diff"] + [f"lag_{i}" for i in range(1, lags + 1)])


def sales_lag_features(daily: DataFrame, keys=KEYS, lags: int = LAGS) -> DataFrame:
    """Lags 1 to n of the monthly difference; rows lacking any lag are dropped."""
    return with_lags(monthly_sales(daily, keys), keys, lags).select(
        *keys, "month", "diff", *[f"lag_{i}" for i in range(1, lags + 1)]
    )


def lag_fit_quality(daily: DataFrame, keys=KEYS, lags: int = LAGS) -> DataFrame:
    """Adjusted R-squared of ``diff ~ lag_1`` with intercept, per series."""
    rows = sales_lag_features(daily, keys, lags)
    r = F.try_divide(
        F.covar_samp(F.col("diff").cast("double"), F.col("lag_1").cast("double")),
        F.stddev_samp(F.col("diff").cast("double")) * F.stddev_samp(F.col("lag_1").cast("double")),
    )
    fit = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), r.alias("r"))
    r2 = F.when(F.col("n") >= 3, F.col("r") * F.col("r"))
    return fit.select(
        *keys,
        "n",
        r2.alias("r2"),
        (F.lit(1.0) - (F.lit(1.0) - r2) * (F.col("n") - 1) / (F.col("n") - 2)).alias("adj_r2"),
    )


def with_holdout(features: DataFrame, keys=KEYS, n: int = TEST_MONTHS) -> DataFrame:
    """Adds ``is_test``: true on each series' ``n`` latest feature rows."""
    latest_first = Window.partitionBy(*keys).orderBy(F.col("month").desc())
    return features.withColumn("is_test", F.row_number().over(latest_first) <= n)


def time_holdout(daily: DataFrame, keys=KEYS, n: int = TEST_MONTHS) -> DataFrame:
    """Test flag on each series' n latest lag-feature rows."""
    return with_holdout(sales_lag_features(daily, keys), keys, n).select(*keys, "month", "is_test")


SCALED = ["diff"] + [f"lag_{i}" for i in range(1, LAGS + 1)]


def with_scaling(held_out: DataFrame, keys=KEYS, columns=SCALED) -> DataFrame:
    """Adds ``min_<c>``, ``range_<c>`` from training rows and ``<c>_s`` scaled to [-1, 1].

    The range of a constant column counts as 1; test values are not clipped.
    A series without training rows gets NULL scaling.
    """
    series = Window.partitionBy(*keys)
    bounds = {}
    for c in columns:
        train_v = F.when(~F.col("is_test"), F.col(c).cast("double"))
        bounds |= {f"min_{c}": F.min(train_v).over(series), f"range_{c}": F.max(train_v).over(series) - F.min(train_v).over(series)}
    found = held_out.withColumns(bounds)
    found = found.withColumns({f"range_{c}": F.when(F.col(f"range_{c}") == 0, F.lit(1.0)).otherwise(F.col(f"range_{c}")) for c in columns})
    return found.withColumns({
        f"{c}_s": F.lit(2.0) * (F.col(c).cast("double") - F.col(f"min_{c}")) / F.col(f"range_{c}") - F.lit(1.0) for c in columns
    })


def minmax_scaled_lags(daily: DataFrame, keys=KEYS) -> DataFrame:
    """Difference and lags scaled per series by training-month minima and maxima."""
    scaled = with_scaling(with_holdout(sales_lag_features(daily, keys), keys), keys)
    return scaled.select(*keys, "month", "is_test", *[f"{c}_s" for c in SCALED])


def unscale(scaled: str, column: str = "diff"):
    """Back to units: ``(s + 1) / 2 * range + min`` with the training range and minimum."""
    return (F.col(scaled) + F.lit(1.0)) / F.lit(2.0) * F.col(f"range_{column}") + F.col(f"min_{column}")


def forecast_table(monthly: DataFrame, predictions: DataFrame, keys=KEYS) -> DataFrame:
    """Full monthly history beside ``predicted_sales`` (NULL where no prediction exists)."""
    return monthly.join(predictions, [*keys, "month"], "left").select(
        *keys, "month", "sales", F.col("predicted_sales").cast("bigint")
    )


def forecast_vs_actual(daily: DataFrame, keys=KEYS, n: int = TEST_MONTHS) -> DataFrame:
    """One-step forecasts on test months from a stand-in that repeats last month's change.

    predicted sales = previous present month's actual sales + predicted
    difference, truncated toward zero.  Feature rows are the months after a
    series' first ``LAGS + 1``, so its ``n`` latest feature rows are its ``n``
    latest months among them; one windowed pass over the monthly table marks
    them, with no join back to the history.
    """
    w = _series_window(keys)
    latest_first = Window.partitionBy(*keys).orderBy(F.col("month").desc())
    monthly = monthly_sales(daily, keys)
    diffed = with_difference(monthly, keys)
    lagged = diffed.select(
        *keys, "month", "sales", "diff",
        F.lag("sales").over(w).alias("prev_sales"),
        *[F.lag("diff", i).over(w).alias(f"lag_{i}") for i in range(1, LAGS + 1)],
        F.row_number().over(latest_first).alias("from_last"),
    )
    is_feature = F.col("diff").isNotNull()
    for i in range(1, LAGS + 1):
        is_feature = is_feature & F.col(f"lag_{i}").isNotNull()
    predicted = F.when(
        is_feature & (F.col("from_last") <= n), (F.col("prev_sales") + F.col("lag_1").cast("double")).cast("bigint")
    )
    return lagged.select(*keys, "month", "sales", predicted.alias("predicted_sales"))


# ------------------------------------------------------------ DuckDB check SQL
# Independent DuckDB formulations over the raw table, used by the tests.

_MONTHLY = """
m AS (SELECT store, item, CAST(date_trunc('month', sale_date) AS DATE) AS month,
             CAST(COALESCE(SUM(sales), 0) AS BIGINT) AS sales
      FROM daily_sales GROUP BY 1, 2, 3),
d AS (SELECT *, sales - LAG(sales) OVER w AS diff, LAG(sales) OVER w AS prev_sales,
             ROW_NUMBER() OVER w AS pos
      FROM m WINDOW w AS (PARTITION BY store, item ORDER BY month)),
f AS (SELECT d.*, """ + ", ".join(
    f"LAG(diff, {i}) OVER (PARTITION BY store, item ORDER BY month) AS lag_{i}" for i in range(1, 13)
) + """ FROM d),
feat AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY store, item ORDER BY month DESC) AS from_last
         FROM f WHERE pos > 13)"""

MONTHLY_SALES_SQL = f"""
WITH {_MONTHLY}
SELECT store, item, month, sales FROM m
"""

SALES_DIFFERENCE_SQL = f"""
WITH {_MONTHLY}
SELECT store, item, month, sales, diff FROM d WHERE pos > 1
"""

SALES_LAG_FEATURES_SQL = f"""
WITH {_MONTHLY}
SELECT store, item, month, diff, {", ".join(f"lag_{i}" for i in range(1, 13))} FROM feat
"""

LAG_FIT_QUALITY_SQL = f"""
WITH {_MONTHLY},
fit AS (SELECT store, item, COUNT(*) AS n,
               covar_samp(CAST(diff AS DOUBLE), CAST(lag_1 AS DOUBLE))
                 / NULLIF(stddev_samp(CAST(diff AS DOUBLE)) * stddev_samp(CAST(lag_1 AS DOUBLE)), 0) AS r
        FROM feat GROUP BY 1, 2)
SELECT store, item, n, CASE WHEN n >= 3 THEN r * r END AS r2,
       1 - (1 - CASE WHEN n >= 3 THEN r * r END) * (n - 1) / (n - 2) AS adj_r2
FROM fit
"""

TIME_HOLDOUT_SQL = f"""
WITH {_MONTHLY}
SELECT store, item, month, from_last <= 6 AS is_test FROM feat
"""

MINMAX_SCALED_LAGS_SQL = f"""
WITH {_MONTHLY},
t AS (SELECT *, from_last <= 6 AS is_test FROM feat),
s AS (SELECT store, item, {", ".join(
    f"MIN(CAST({c} AS DOUBLE)) FILTER (WHERE NOT is_test) AS min_{c}, "
    f"MAX(CAST({c} AS DOUBLE)) FILTER (WHERE NOT is_test) AS max_{c}"
    for c in SCALED
)} FROM t GROUP BY 1, 2)
SELECT store, item, month, is_test, {", ".join(
    f"2 * (CAST({c} AS DOUBLE) - min_{c}) / CASE WHEN max_{c} - min_{c} = 0 THEN 1.0 ELSE max_{c} - min_{c} END - 1 AS {c}_s"
    for c in SCALED
)}
FROM t JOIN s USING (store, item)
"""

FORECAST_VS_ACTUAL_SQL = f"""
WITH {_MONTHLY},
p AS (SELECT store, item, month, CAST(trunc(prev_sales + CAST(lag_1 AS DOUBLE)) AS BIGINT) AS predicted_sales
      FROM feat WHERE from_last <= 6)
SELECT store, item, month, sales, predicted_sales FROM m LEFT JOIN p USING (store, item, month)
"""
