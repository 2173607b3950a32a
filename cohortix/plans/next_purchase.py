"""How soon customers buy again, and their purchase cadence.

Observation lines fall in ``[start, cutoff)`` and outcome lines in
``[cutoff, end)``.  The label counts whole 24-hour periods from a customer's
last observed line to their first outcome line; cadence features count
calendar days between distinct purchase days.  Purchase days reduce each
customer to at most one row per day before any window runs, so a customer
with very many lines costs no more than one with a line every day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortix.functions.expressions import UK, calendar_days, elapsed_days, line_revenue, pearson
from cohortix.operators.encoding import indicators
from cohortix.operators.stats import correlation_matrix
from cohortix.plans.rfm import REVENUE, SEGMENT_LABELS, add_rfm_scores, period_lines, segment, with_recency
from cohortix.sources.storage import materialize

START, CUTOFF, END = "2011-03-01", "2011-09-01", "2011-12-01"
NO_PURCHASE = 999
MEASURES = ["recency", "frequency", "revenue", "gap_1", "gap_2", "gap_3", "gap_mean", "gap_std"]


def days_to_next_purchase(
    lines: DataFrame, start: str = START, cutoff: str = CUTOFF, end: str = END, fill: int = NO_PURCHASE,
    country: str = UK,
) -> DataFrame:
    """Last observed purchase, first outcome purchase and the days between (``fill`` if none)."""
    ts = F.col("invoice_ts")
    obs = ts < F.lit(cutoff).cast("timestamp_ntz")
    per = (
        period_lines(lines, start, end, country)
        .groupBy("customer_id")
        .agg(F.max(F.when(obs, ts)).alias("last_ts"), F.min(F.when(~obs, ts)).alias("next_ts"))
        .where(F.col("last_ts").isNotNull())
    )
    return per.withColumn(
        "days_to_next", F.coalesce(elapsed_days("last_ts", "next_ts"), F.lit(fill)).cast("int")
    )


def next_class(days: str = "days_to_next", cuts: tuple[int, int] = (20, 50)):
    """2 up to the first cut, 1 up to the second, else 0."""
    d = F.col(days)
    return F.when(d <= cuts[0], 2).when(d <= cuts[1], 1).otherwise(0).cast("int")


def next_purchase_class(lines: DataFrame, start: str = START, cutoff: str = CUTOFF, end: str = END,
                        cuts=(20, 50), fill: int = NO_PURCHASE, country: str = UK) -> DataFrame:
    """Days to the next purchase with its class from the two cuts."""
    if fill <= cuts[1]:
        raise ValueError("the no-purchase fill value must exceed the top cut")
    return days_to_next_purchase(lines, start, cutoff, end, fill, country).select(
        "customer_id", "days_to_next", next_class("days_to_next", cuts).alias("next_class")
    )


def purchase_days(lines: DataFrame, start: str = START, cutoff: str = CUTOFF, country: str = UK) -> DataFrame:
    """One row per customer and calendar day with a purchase, with that day's first time."""
    return (
        period_lines(lines, start, cutoff, country)
        .groupBy("customer_id", F.to_date("invoice_ts").alias("purchase_day"))
        .agg(F.min("invoice_ts").alias("first_ts"))
    )


def purchase_gaps(lines: DataFrame, start: str = START, cutoff: str = CUTOFF, lags: int = 3,
                  country: str = UK) -> DataFrame:
    """Calendar days from each purchase day back to the 1st, 2nd, ... previous purchase day."""
    return gaps_of(purchase_days(lines, start, cutoff, country), lags)


def gaps_of(days: DataFrame, lags: int = 3) -> DataFrame:
    """Gaps back from each row of a (customer_id, purchase_day) table; one window per customer."""
    w = Window.partitionBy("customer_id").orderBy("purchase_day")
    return days.select(
        "customer_id",
        "purchase_day",
        *[calendar_days(F.lag("purchase_day", i).over(w), "purchase_day").alias(f"gap_{i}") for i in range(1, lags + 1)],
    )


def gap_stats(lines: DataFrame, start: str = START, cutoff: str = CUTOFF, country: str = UK) -> DataFrame:
    """Purchase days and the mean and sample deviation of gaps between consecutive ones."""
    gaps = purchase_gaps(lines, start, cutoff, 1, country)
    return gaps.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("purchase_days"),
        F.avg(F.col("gap_1").cast("double")).alias("gap_mean"),
        F.stddev_samp(F.col("gap_1").cast("double")).alias("gap_std"),
    )


def cadence_features(lines: DataFrame, start: str = START, cutoff: str = CUTOFF, min_days: int = 4,
                     country: str = UK) -> DataFrame:
    """Latest three gaps and gap statistics of customers with at least ``min_days`` purchase days."""
    return cadence_of(purchase_days(lines, start, cutoff, country), min_days)


def cadence_of(days: DataFrame, min_days: int = 4) -> DataFrame:
    """Cadence features from a (customer_id, purchase_day) table."""
    gaps = gaps_of(days, 3)
    latest = F.max_by(F.struct("gap_1", "gap_2", "gap_3"), F.col("purchase_day"))
    return (
        gaps.groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("purchase_days"),
            latest.alias("latest"),
            F.avg(F.col("gap_1").cast("double")).alias("gap_mean"),
            F.stddev_samp(F.col("gap_1").cast("double")).alias("gap_std"),
        )
        .where(F.col("purchase_days") >= min_days)
        .select("customer_id", "latest.gap_1", "latest.gap_2", "latest.gap_3", "gap_mean", "gap_std")
    )


def customer_days(lines: DataFrame, start: str = START, cutoff: str = CUTOFF, end: str = END,
                  country: str = UK) -> DataFrame:
    """One row per customer, calendar day and period side (before or after the cutoff).

    Holds the first and last time, line count and revenue of that day; every
    next-purchase feature and the label derive from this table, so the lines
    are scanned once and the table is checkpointed for its several readers.
    """
    ts = F.col("invoice_ts")
    return materialize(
        period_lines(lines, start, end, country)
        .groupBy(
            "customer_id",
            F.to_date(ts).alias("purchase_day"),
            (ts < F.lit(cutoff).cast("timestamp_ntz")).alias("observed"),
        )
        .agg(
            F.min(ts).alias("first_ts"),
            F.max(ts).alias("last_ts"),
            F.count(F.lit(1)).alias("lines"),
            F.sum(line_revenue()).alias("revenue"),
        )
    )


def rfm_and_timing(days: DataFrame, cuts: tuple[int, int] = (20, 50)) -> tuple[DataFrame, DataFrame]:
    """From customer days: RFM values of every observed customer, and cadence with the label of those with four days."""
    observed = days.where(F.col("observed"))
    per = observed.groupBy("customer_id").agg(
        F.max("last_ts").alias("last_ts"),
        F.sum("lines").cast("bigint").alias("frequency"),
        F.sum("revenue").cast(REVENUE).alias("revenue"),
    )
    rfm = with_recency(per).select("customer_id", "recency", "frequency", "revenue")
    cadence = cadence_of(observed.select("customer_id", "purchase_day"), 4)
    edges = days.groupBy("customer_id").agg(
        F.max(F.when(F.col("observed"), F.col("last_ts"))).alias("last_ts"),
        F.min(F.when(~F.col("observed"), F.col("first_ts"))).alias("next_ts"),
    )
    label = edges.where(F.col("last_ts").isNotNull()).select(
        "customer_id",
        F.coalesce(elapsed_days("last_ts", "next_ts"), F.lit(NO_PURCHASE)).cast("int").alias("days_to_next"),
    ).withColumn("next_class", next_class("days_to_next", cuts))
    return rfm, cadence.join(label, "customer_id")


def next_purchase_table(lines: DataFrame, start: str = START, cutoff: str = CUTOFF, end: str = END,
                        cuts=(20, 50), k: int = 4, labels=SEGMENT_LABELS, country: str = UK) -> DataFrame:
    """Observed RFM with clusters, score and segment, cadence, and the next-purchase label.

    Clusters are fitted over every observed customer; the cadence join then
    keeps customers with at least four purchase days.
    """
    rfm, timing = rfm_and_timing(customer_days(lines, start, cutoff, end, country), cuts)
    scored = add_rfm_scores(rfm, k).withColumn("segment", segment("score", (2, 4), labels))
    return scored.join(timing, "customer_id").select(
        "customer_id", "recency", "frequency", "revenue",
        "recency_cluster", "frequency_cluster", "revenue_cluster", "score", "segment",
        "gap_1", "gap_2", "gap_3", "gap_mean", "gap_std", "days_to_next", "next_class",
    )


def next_purchase_drivers(lines: DataFrame, start: str = START, cutoff: str = CUTOFF, end: str = END,
                          cuts=(20, 50), country: str = UK) -> DataFrame:
    """Correlation of each customer measure with the next-purchase class, and its mean in each class."""
    rfm, timing = rfm_and_timing(customer_days(lines, start, cutoff, end, country), cuts)
    label = F.col("next_class").cast("double")

    def driver(measure: str) -> Column:
        value = F.col(measure).cast("double")
        means = [F.avg(F.when(label == c, value)).alias(f"mean_class{c}") for c in (0, 1, 2)]
        return F.struct(F.lit(measure).alias("measure"), pearson(value, label).alias("r"), *means)

    return rfm.join(timing, "customer_id").agg(F.array(*[driver(m) for m in MEASURES]).alias("drivers")).select(F.inline("drivers"))


def next_purchase_correlations(lines: DataFrame) -> DataFrame:
    """Correlations between all features of the next-purchase model and its outcome."""
    table = materialize(next_purchase_table(lines).select("*", *indicators("segment", list(SEGMENT_LABELS))))
    return correlation_matrix(table, [c for c in table.columns if c not in ("customer_id", "segment")])


# ------------------------------------------------------------ DuckDB check SQL
# Independent DuckDB formulations over the raw table, used by the tests.

_OBS_DAYS = """
uk AS (SELECT * FROM invoice_lines WHERE country = 'United Kingdom' AND customer_id IS NOT NULL),
obs AS (SELECT * FROM uk WHERE invoice_ts >= TIMESTAMP '2011-03-01' AND invoice_ts < TIMESTAMP '2011-09-01'),
days AS (SELECT customer_id, CAST(invoice_ts AS DATE) AS purchase_day, MIN(invoice_ts) AS first_ts
         FROM obs GROUP BY 1, 2),
gaps AS (
  SELECT customer_id, purchase_day,
         CAST(date_diff('day', LAG(purchase_day, 1) OVER w, purchase_day) AS INTEGER) AS gap_1,
         CAST(date_diff('day', LAG(purchase_day, 2) OVER w, purchase_day) AS INTEGER) AS gap_2,
         CAST(date_diff('day', LAG(purchase_day, 3) OVER w, purchase_day) AS INTEGER) AS gap_3,
         ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY purchase_day DESC) AS from_last
  FROM days WINDOW w AS (PARTITION BY customer_id ORDER BY purchase_day)
)"""

DAYS_TO_NEXT_PURCHASE_SQL = """
WITH uk AS (SELECT * FROM invoice_lines WHERE country = 'United Kingdom' AND customer_id IS NOT NULL),
l AS (SELECT customer_id, MAX(invoice_ts) AS last_ts FROM uk
      WHERE invoice_ts >= TIMESTAMP '2011-03-01' AND invoice_ts < TIMESTAMP '2011-09-01' GROUP BY 1),
n AS (SELECT customer_id, MIN(invoice_ts) AS next_ts FROM uk
      WHERE invoice_ts >= TIMESTAMP '2011-09-01' AND invoice_ts < TIMESTAMP '2011-12-01' GROUP BY 1)
SELECT customer_id, last_ts, next_ts,
       CAST(COALESCE((epoch_us(next_ts) - epoch_us(last_ts)) // 86400000000, 999) AS INTEGER) AS days_to_next
FROM l LEFT JOIN n USING (customer_id)
"""

NEXT_PURCHASE_CLASS_SQL = f"""
WITH d AS ({DAYS_TO_NEXT_PURCHASE_SQL})
SELECT customer_id, days_to_next,
       CAST(CASE WHEN days_to_next <= 20 THEN 2 WHEN days_to_next <= 50 THEN 1 ELSE 0 END AS INTEGER) AS next_class
FROM d
"""

PURCHASE_DAYS_SQL = f"""
WITH {_OBS_DAYS}
SELECT customer_id, purchase_day, first_ts FROM days
"""

PURCHASE_GAPS_SQL = f"""
WITH {_OBS_DAYS}
SELECT customer_id, purchase_day, gap_1, gap_2, gap_3 FROM gaps
"""

GAP_STATS_SQL = f"""
WITH {_OBS_DAYS}
SELECT customer_id, COUNT(*) AS purchase_days, AVG(CAST(gap_1 AS DOUBLE)) AS gap_mean,
       stddev_samp(CAST(gap_1 AS DOUBLE)) AS gap_std
FROM gaps GROUP BY 1
"""

CADENCE_FEATURES_SQL = f"""
WITH {_OBS_DAYS},
st AS (SELECT customer_id, COUNT(*) AS n, AVG(CAST(gap_1 AS DOUBLE)) AS gap_mean,
              stddev_samp(CAST(gap_1 AS DOUBLE)) AS gap_std FROM gaps GROUP BY 1)
SELECT customer_id, gap_1, gap_2, gap_3, gap_mean, gap_std
FROM gaps JOIN st USING (customer_id)
WHERE from_last = 1 AND n >= 4
"""

NEXT_PURCHASE_FEATURES_SQL = f"""
WITH {_OBS_DAYS},
st AS (SELECT customer_id, COUNT(*) AS n, AVG(CAST(gap_1 AS DOUBLE)) AS gap_mean,
              stddev_samp(CAST(gap_1 AS DOUBLE)) AS gap_std FROM gaps GROUP BY 1),
cad AS (SELECT customer_id, gap_1, gap_2, gap_3, gap_mean, gap_std FROM gaps JOIN st USING (customer_id)
        WHERE from_last = 1 AND n >= 4),
p AS (SELECT customer_id, MAX(invoice_ts) AS last_ts, COUNT(*) AS frequency,
             CAST(SUM(quantity * unit_price) AS DECIMAL(38,4)) AS revenue FROM obs GROUP BY 1),
r AS (SELECT customer_id,
             CAST((epoch_us((SELECT MAX(last_ts) FROM p)) - epoch_us(last_ts)) // 86400000000 AS INTEGER) AS recency,
             frequency, revenue FROM p),
lab AS ({NEXT_PURCHASE_CLASS_SQL})
SELECT customer_id, recency, frequency, revenue, gap_1, gap_2, gap_3, gap_mean, gap_std, days_to_next, next_class
FROM r JOIN cad USING (customer_id) JOIN lab USING (customer_id)
"""

NEXT_PURCHASE_DRIVERS_SQL = f"""
WITH f AS ({NEXT_PURCHASE_FEATURES_SQL}),
l AS (UNPIVOT (SELECT next_class, CAST(COLUMNS(['{"', '".join(MEASURES)}']) AS DOUBLE) FROM f)
      ON {", ".join(MEASURES)} INTO NAME measure VALUE value)
SELECT measure, corr(value, next_class) AS r, AVG(value) FILTER (WHERE next_class = 0) AS mean_class0,
       AVG(value) FILTER (WHERE next_class = 1) AS mean_class1, AVG(value) FILTER (WHERE next_class = 2) AS mean_class2
FROM l GROUP BY 1
"""
