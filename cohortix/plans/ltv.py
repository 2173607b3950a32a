"""Lifetime value: revenue in an outcome period beside RFM in an observation period.

Lifetime value here is the revenue a customer brings in the outcome period
(June to November 2011 by default); customers are those seen in the
observation period (March to May 2011), and those who buy nothing later get 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortix.functions.expressions import UK, line_revenue
from cohortix.operators import kmeans
from cohortix.operators.quantiles import exact_quantile_values
from cohortix.operators.stats import correlation_pairs, describe_by, freedman_diaconis_histogram
from cohortix.plans.rfm import REVENUE, SEGMENT_LABELS, add_rfm_scores, period_lines, segment, with_recency
from cohortix.sources.storage import materialize

OBSERVATION = ("2011-03-01", "2011-06-01")
OUTCOME = ("2011-06-01", "2011-12-01")


def future_revenue(lines: DataFrame, start: str = OUTCOME[0], end: str = OUTCOME[1], country: str = UK) -> DataFrame:
    """Revenue and line count per customer with lines in ``[start, end)``."""
    return (
        period_lines(lines, start, end, country)
        .groupBy("customer_id")
        .agg(F.sum(line_revenue()).cast(REVENUE).alias("future_revenue"), F.count(F.lit(1)).alias("lines"))
    )


def observed_with_future(
    lines: DataFrame, observation=OBSERVATION, outcome=OUTCOME, country: str = UK
) -> DataFrame:
    """Observation-period RFM per customer with outcome revenue, 0 when none; newcomers left out.

    Both periods come from one pass over the lines with conditional
    aggregates, so there is no second scan and no join; the customer table is
    checkpointed because the anchor, the clustering and the output all read it.
    """
    ts = F.col("invoice_ts")

    def within(period):
        return (ts >= F.lit(period[0]).cast("timestamp_ntz")) & (ts < F.lit(period[1]).cast("timestamp_ntz"))

    obs, out = within(observation), within(outcome)
    rev = line_revenue()
    per = materialize(
        period_lines(lines, country=country)
        .where(obs | out)
        .groupBy("customer_id")
        .agg(
            F.max(F.when(obs, ts)).alias("last_ts"),
            F.count_if(obs).alias("frequency"),
            F.sum(F.when(obs, rev)).cast(REVENUE).alias("revenue"),
            F.coalesce(F.sum(F.when(out, rev)), F.lit(0)).cast(REVENUE).alias("future_revenue"),
        )
        .where(F.col("last_ts").isNotNull())
    )
    return with_recency(per).select("customer_id", "recency", "frequency", "revenue", "future_revenue")


def ltv_table(
    lines: DataFrame, observation=OBSERVATION, outcome=OUTCOME, k: int = 4, cuts=(2, 4), labels=SEGMENT_LABELS,
    country: str = UK,
) -> DataFrame:
    """Observed RFM values, clusters, score and segment beside outcome revenue."""
    base = observed_with_future(lines, observation, outcome, country)
    return add_rfm_scores(base, k).select(
        "customer_id", "recency", "frequency", "revenue",
        "recency_cluster", "frequency_cluster", "revenue_cluster", "score",
        segment("score", cuts, labels).alias("segment"),
        "future_revenue",
    )


def trim_below_quantile(df: DataFrame, column: str, q: float = 0.99) -> DataFrame:
    """Rows strictly below the linearly interpolated ``q`` quantile of ``column``."""
    cut = F.element_at(exact_quantile_values(df, column, [q]), 1)
    return df.where(F.col(column).cast("double") < cut)


def tiers(base: DataFrame, k: int = 3, trim: float = 0.99) -> DataFrame:
    """Drops the top ``1 - trim`` of outcome revenue, then adds ascending k-means ``ltv_tier``."""
    kept = materialize(trim_below_quantile(base, "future_revenue", trim))
    centres = kmeans.fit_centres(kept, [kmeans.Measure("future_revenue", "future_revenue", k)])["future_revenue"]
    return kept.withColumn("ltv_tier", kmeans.cluster_index("future_revenue", centres))


def ltv_tiers(lines: DataFrame, observation=OBSERVATION, outcome=OUTCOME, k: int = 3, trim: float = 0.99,
              country: str = UK) -> DataFrame:
    """Outcome revenue tiers of observed customers after trimming the top of the distribution."""
    base = observed_with_future(lines, observation, outcome, country).select("customer_id", "future_revenue")
    return tiers(base, k, trim).select("customer_id", "future_revenue", "ltv_tier")


def ltv_tier_profile(lines: DataFrame, observation=OBSERVATION, outcome=OUTCOME, k: int = 3, trim: float = 0.99,
                     country: str = UK) -> DataFrame:
    """Count, mean, deviation, quartiles and range of outcome revenue per tier."""
    return describe_by(ltv_tiers(lines, observation, outcome, k, trim, country), "ltv_tier", "future_revenue")


def ltv_feature_correlations(lines: DataFrame, observation=OBSERVATION, outcome=OUTCOME, country: str = UK) -> DataFrame:
    """Pearson correlations between recency, frequency, revenue and outcome revenue."""
    base = observed_with_future(lines, observation, outcome, country)
    return correlation_pairs(base, ["recency", "frequency", "revenue", "future_revenue"])


def future_revenue_histogram(lines: DataFrame, observation=OBSERVATION, outcome=OUTCOME, below: float = 10000,
                             max_bins: int = 50, country: str = UK) -> DataFrame:
    """Equal-width histogram of outcome revenue under ``below`` (Freedman-Diaconis bins)."""
    base = observed_with_future(lines, observation, outcome, country)
    vals = base.where(F.col("future_revenue") < F.lit(below))
    return freedman_diaconis_histogram(vals, "future_revenue", max_bins)


# ------------------------------------------------------------ DuckDB check SQL
# Independent DuckDB formulations over the raw table, used by the tests.

_OBSERVED_WITH_FUTURE = """
uk AS (SELECT * FROM invoice_lines WHERE country = 'United Kingdom' AND customer_id IS NOT NULL),
obs AS (
  SELECT customer_id, MAX(invoice_ts) AS last_ts, COUNT(*) AS frequency,
         CAST(SUM(quantity * unit_price) AS DECIMAL(38,4)) AS revenue
  FROM uk WHERE invoice_ts >= TIMESTAMP '2011-03-01' AND invoice_ts < TIMESTAMP '2011-06-01'
  GROUP BY 1
),
fut AS (
  SELECT customer_id, CAST(SUM(quantity * unit_price) AS DECIMAL(38,4)) AS future_revenue
  FROM uk WHERE invoice_ts >= TIMESTAMP '2011-06-01' AND invoice_ts < TIMESTAMP '2011-12-01'
  GROUP BY 1
),
base AS (
  SELECT obs.customer_id,
         CAST((epoch_us((SELECT MAX(last_ts) FROM obs)) - epoch_us(last_ts)) // 86400000000 AS INTEGER) AS recency,
         frequency, revenue, CAST(COALESCE(future_revenue, 0) AS DECIMAL(38,4)) AS future_revenue
  FROM obs LEFT JOIN fut USING (customer_id)
)"""

FUTURE_REVENUE_SQL = """
SELECT customer_id, CAST(SUM(quantity * unit_price) AS DECIMAL(38,4)) AS future_revenue, COUNT(*) AS lines
FROM invoice_lines
WHERE country = 'United Kingdom' AND customer_id IS NOT NULL
  AND invoice_ts >= TIMESTAMP '2011-06-01' AND invoice_ts < TIMESTAMP '2011-12-01'
GROUP BY 1
"""

LTV_FEATURE_CORRELATIONS_SQL = f"""
WITH {_OBSERVED_WITH_FUTURE},
d AS (SELECT CAST(recency AS DOUBLE) AS recency, CAST(frequency AS DOUBLE) AS frequency,
             CAST(revenue AS DOUBLE) AS revenue, CAST(future_revenue AS DOUBLE) AS future_revenue FROM base),
ids AS (SELECT ROW_NUMBER() OVER () AS rid, * FROM d),
lx AS (UNPIVOT ids ON recency, frequency, revenue, future_revenue INTO NAME x VALUE xv),
ly AS (UNPIVOT ids ON recency, frequency, revenue, future_revenue INTO NAME y VALUE yv)
SELECT x, y, covar_samp(xv, yv) / NULLIF(stddev_samp(xv) * stddev_samp(yv), 0) AS r
FROM lx JOIN ly USING (rid)
GROUP BY x, y
"""

FUTURE_REVENUE_HISTOGRAM_SQL = f"""
WITH {_OBSERVED_WITH_FUTURE},
v AS (SELECT CAST(future_revenue AS DOUBLE) AS v FROM base WHERE future_revenue < 10000),
s AS (SELECT COUNT(*) AS n, MIN(v) AS lo, MAX(v) AS hi,
             2 * (quantile_cont(v, 0.75) - quantile_cont(v, 0.25)) / pow(CAST(COUNT(*) AS DOUBLE), 1.0 / 3) AS h
      FROM v),
b AS (
  SELECT n, lo, hi,
         CAST(LEAST(GREATEST(CASE WHEN h > 0 THEN ceil((hi - lo) / h) ELSE floor(sqrt(n)) END, 1), 50) AS INTEGER)
           AS bins
  FROM s WHERE n > 0
),
g AS (SELECT unnest(generate_series(1, bins)) AS bin, lo, hi, bins FROM b),
c AS (
  SELECT CASE WHEN hi > lo THEN LEAST(CAST(floor((v - lo) * bins / (hi - lo)) AS INTEGER) + 1, bins)
              ELSE bins END AS bin, COUNT(*) AS cnt
  FROM v, b GROUP BY 1
)
SELECT CAST(g.bin AS INTEGER) AS bin, lo + (g.bin - 1) * ((hi - lo) / bins) AS lower,
       CASE WHEN g.bin = bins THEN hi ELSE lo + g.bin * ((hi - lo) / bins) END AS upper,
       CAST(COALESCE(cnt, 0) AS BIGINT) AS count
FROM g LEFT JOIN c USING (bin)
"""

OBSERVED_WITH_FUTURE_SQL = f"""
WITH {_OBSERVED_WITH_FUTURE}
SELECT customer_id, recency, frequency, revenue, future_revenue FROM base
"""
