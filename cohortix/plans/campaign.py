"""Campaign response: conversion rates, offer uplift, response classes and holdout splits.

The control arm is the rows whose offer is exactly 'No Offer'; every other
offer value is a treatment arm.  Uplift compares an arm's conversion rate
with the control's: order uplift multiplies it by the arm's size, revenue
uplift by the value of one order.  Nothing is rounded.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortix.functions.expressions import wilson_bounds
from cohortix.operators import kmeans
from cohortix.operators.quantiles import exact_quantile_values
from cohortix.operators.ranking import with_rank
from cohortix.operators.split import holdout_flag
from cohortix.sources.storage import materialize

CONTROL = "No Offer"
ORDER_VALUE = 25.0
DIMENSIONS = ["recency", "is_referral", "channel", "offer"]


def uplift_table(arms: DataFrame, group_keys: list[str], control: str = CONTROL,
                 order_value: float = ORDER_VALUE) -> DataFrame:
    """From per-(group, offer) ``arm_rows`` and ``conversion_rate``, the uplift of each treatment arm.

    The control rate of a group is taken with a window over the small
    per-arm table; a group without control rows gets NULL uplifts.
    """
    group = Window.partitionBy(*group_keys) if group_keys else Window.partitionBy()
    ctrl = F.max(F.when(F.col("offer") == F.lit(control), F.col("conversion_rate"))).over(group)
    return (
        arms.withColumn("control_rate", ctrl)
        .where(~F.col("offer").eqNullSafe(F.lit(control)))
        .withColumn("conversion_uplift", F.col("conversion_rate") - F.col("control_rate"))
        .withColumn("order_uplift", F.col("conversion_uplift") * F.col("arm_rows"))
        .withColumn("revenue_uplift", F.col("order_uplift") * F.lit(float(order_value)))
        .withColumn("revenue_per_target", F.col("revenue_uplift") / F.col("arm_rows"))
    )


def arm_rates(df: DataFrame, group_keys: list[str]) -> DataFrame:
    """Rows and mean conversion of each offer within each group."""
    return df.groupBy(*group_keys, "offer").agg(
        F.count(F.lit(1)).alias("arm_rows"), F.avg(F.col("conversion").cast("double")).alias("conversion_rate")
    )


def uplift_report(df: DataFrame, control: str = CONTROL, order_value: float = ORDER_VALUE) -> DataFrame:
    """Conversion, order and revenue uplift of each offer over the control."""
    return uplift_table(arm_rates(df, []), [], control, order_value).select(
        "offer", "arm_rows", "conversion_rate", "control_rate", "conversion_uplift",
        "order_uplift", "revenue_uplift", "revenue_per_target",
    )


def uplift_by_channel(df: DataFrame, control: str = CONTROL, order_value: float = ORDER_VALUE) -> DataFrame:
    """The uplift report within every channel (NULL channel is its own group)."""
    return uplift_table(arm_rates(df, ["channel"]), ["channel"], control, order_value).select(
        "channel", "offer", "arm_rows", "conversion_rate", "control_rate", "conversion_uplift",
        "order_uplift", "revenue_uplift", "revenue_per_target",
    )


def conversion_by_dimension(df: DataFrame, dimensions: list[str] = DIMENSIONS) -> DataFrame:
    """Conversion rate per value (as text) of each dimension; NULL is its own value."""
    typed = df.select("conversion", *[F.col(d).cast("string").alias(d) for d in dimensions])
    long = typed.unpivot(["conversion"], dimensions, "dimension", "value")
    return long.groupBy("dimension", "value").agg(
        F.count(F.lit(1)).alias("recipients"), F.avg(F.col("conversion").cast("double")).alias("conversion_rate")
    )


def conversion_rate_intervals(df: DataFrame, by: str = "channel", z: float = 1.959964) -> DataFrame:
    """Conversion rate per group with a Wilson score interval."""
    per = df.groupBy(by).agg(
        F.count(F.lit(1)).alias("n"), F.sum("conversion").cast("bigint").alias("conversions")
    )
    lower, upper = wilson_bounds("conversions", "n", z)
    return per.select(
        by, "n", "conversions", (F.col("conversions") / F.col("n")).alias("rate"),
        lower.alias("lower"), upper.alias("upper"),
    )


def offer_significance(df: DataFrame, control: str = CONTROL, z: float = 1.959964) -> DataFrame:
    """Whether each offer beats no offer, among all recipients and by referral.

    Gives every conversion rate with its Wilson interval, and for offers the
    uplift over the control with its interval and two-sided p-value.
    """
    arms = df.groupBy("is_referral", "offer").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("conversion") > 0).alias("conversions"))
    segments = F.array(F.lit("all"), F.concat(F.lit("referral="), F.col("is_referral").cast("string")))
    arms = arms.select(F.explode(segments).alias("segment"), "offer", "n", "conversions").groupBy("segment", "offer").agg(
        F.sum("n").alias("n"), F.sum("conversions").alias("conversions"))

    def of_control(column: str) -> Column:
        return F.max(F.when(F.col("offer") == control, F.col(column))).over(Window.partitionBy("segment"))

    is_offer = ~F.col("offer").eqNullSafe(F.lit(control))
    arms = arms.withColumns({
        "control_n": F.when(is_offer, of_control("n")), "control_conversions": F.when(is_offer, of_control("conversions"))})
    rate, control_rate = F.col("conversions") / F.col("n"), F.col("control_conversions") / F.col("control_n")
    pooled = (F.col("conversions") + F.col("control_conversions")) / (F.col("n") + F.col("control_n"))
    uplift = rate - control_rate
    half = z * F.sqrt(rate * (1 - rate) / F.col("n") + control_rate * (1 - control_rate) / F.col("control_n"))
    score = F.try_divide(uplift, F.sqrt(pooled * (1 - pooled) * (F.lit(1.0) / F.col("n") + F.lit(1.0) / F.col("control_n"))))
    # Spark has no error function; this runs on one row per segment and offer.
    two_sided = F.udf(lambda s: None if s is None else math.erfc(abs(s) / math.sqrt(2)), "double")
    lower, upper = wilson_bounds("conversions", "n", z)
    return arms.select(
        "segment", "offer", "n", rate.alias("rate"), lower.alias("rate_lower"), upper.alias("rate_upper"),
        uplift.alias("uplift"), (uplift - half).alias("uplift_lower"), (uplift + half).alias("uplift_upper"),
        two_sided(score).alias("p_value"))


def conversion_by_prior_use(df: DataFrame) -> DataFrame:
    """Conversion rate by past discount use, past buy-one-get-one use and offer."""
    return df.groupBy("used_discount", "used_bogo", "offer").agg(
        F.count(F.lit(1)).alias("recipients"), F.avg(F.col("conversion").cast("double")).alias("conversion_rate")
    )


def with_history_cluster(df: DataFrame, k: int = 5) -> DataFrame:
    """Adds ``history_cluster``: ascending one-dimensional k-means groups of past spend."""
    return kmeans.add_clusters(df, [("history", k, False)])


def history_profile(df: DataFrame, k: int = 5) -> DataFrame:
    """Spend range, size and conversion rate of each spend cluster."""
    return (
        with_history_cluster(df, k)
        .groupBy("history_cluster")
        .agg(
            F.count(F.lit(1)).alias("recipients"),
            F.avg(F.col("history").cast("double")).alias("mean_history"),
            F.min("history").alias("min_history"),
            F.max("history").alias("max_history"),
            F.avg(F.col("conversion").cast("double")).alias("conversion_rate"),
        )
    )


def response_classes(df: DataFrame, control: str = CONTROL) -> DataFrame:
    """Control or treatment group, and class 2 * treated + converted (0 CN, 1 CR, 2 TN, 3 TR)."""
    treated = (~F.col("offer").eqNullSafe(F.lit(control))).cast("int")
    return df.withColumns(
        {
            "campaign_group": F.when(treated == 1, F.lit("treatment")).otherwise(F.lit("control")),
            "target_class": (F.lit(2) * treated + F.col("conversion")).cast("int"),
        }
    )


def campaign_holdout_split(df: DataFrame, fraction: float = 0.3, seed: int = 356) -> DataFrame:
    """Reproducible test-set flag per row from a hash of row id and seed."""
    return df.select("row_id", holdout_flag("row_id", seed, fraction).alias("is_test"))


def score_bands(df: DataFrame, score: str, upper: float = 0.75, lower: float = 0.5) -> DataFrame:
    """Adds ``band``: 'high' strictly above the upper quantile, 'low' strictly below the lower one.

    Both quantiles are exact, from the two-pass quantile operator over all rows.
    """
    qs = exact_quantile_values(df, score, [upper, lower])
    s = F.col(score).cast("double")
    return df.withColumn(
        "band", F.when(s > F.element_at(qs, 1), F.lit("high")).when(s < F.element_at(qs, 2), F.lit("low"))
    )


def uplift_by_band(banded: DataFrame, control: str = CONTROL, order_value: float = ORDER_VALUE) -> DataFrame:
    """Uplift of each offer within each band, against the band's own control rows."""
    arms = arm_rates(banded.where(F.col("band").isNotNull()), ["band"])
    return uplift_table(arms, ["band"], control, order_value).select(
        "band", "offer", "arm_rows", "conversion_uplift", "order_uplift", "revenue_uplift", "revenue_per_target"
    )


def uplift_curve(scored: DataFrame, control: str = CONTROL) -> DataFrame:
    """Extra orders of each offer when only the best-scored one to a hundred percent of recipients are targeted.

    ``scored`` has ``row_id``, ``offer``, ``conversion`` and ``uplift_score``; equal scores go by
    smaller id.  ``random_orders`` is what the same number of recipients would bring if
    they were drawn at random.
    """
    ranked = with_rank(scored, [F.desc("uplift_score"), F.asc("row_id")])
    total = ranked.count()
    percent = (F.expr(f"(100 * (rank - 1)) div {max(total, 1)}") + 1).cast("int")
    counted = ranked.groupBy(percent.alias("percentile"), "offer").agg(
        F.count(F.lit(1)).alias("n"), F.sum("conversion").alias("bought"))
    # From here on there are at most a hundred rows per offer.
    grid = scored.sparkSession.range(1, 101).select(F.col("id").cast("int").alias("percentile"))
    arms = materialize(counted).select("offer").distinct()
    best_first = Window.partitionBy("offer").orderBy("percentile")
    reached = grid.crossJoin(F.broadcast(arms)).join(counted, ["percentile", "offer"], "left").select(
        "percentile", "offer", F.coalesce(F.sum("n").over(best_first), F.lit(0)).alias("arm_rows"), F.sum("bought").over(best_first).alias("bought"))
    rate = F.try_divide(F.col("bought").cast("double"), F.col("arm_rows"))
    is_control, everyone = F.col("offer") == control, Window.partitionBy("percentile")
    compared = reached.select(
        "percentile", "offer", "arm_rows", F.coalesce(F.max(F.when(is_control, F.col("arm_rows"))).over(everyone), F.lit(0)).alias("control_rows"),
        (rate - F.max(F.when(is_control, rate)).over(everyone)).alias("conversion_uplift"))
    overall = F.max(F.when(F.col("percentile") == 100, F.col("conversion_uplift"))).over(Window.partitionBy("offer"))
    return compared.where(~is_control).select(
        "*", (F.col("conversion_uplift") * F.col("arm_rows")).alias("extra_orders"), (F.col("arm_rows") * overall).alias("random_orders"))


def uplift_by_score_band(df: DataFrame, upper: float = 0.75, lower: float = 0.5, control: str = CONTROL,
                         order_value: float = ORDER_VALUE) -> DataFrame:
    """Band uplift with past spend standing in for a model's uplift score."""
    scored = df.withColumn("score", F.col("history").cast("double"))
    return uplift_by_band(score_bands(scored, "score", upper, lower), control, order_value)


def approx_history_quantiles(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 1st, 25th, 50th, 75th and 99th percentiles of spend per offer.

    ``percentile_approx`` keeps a bounded sketch per group, and with accuracy
    10,000 each value's rank is within n / 10,000 of the exact one.
    """
    probs = [0.01, 0.25, 0.5, 0.75, 0.99]
    qs = F.percentile_approx(F.col("history").cast("double"), F.array(*[F.lit(p) for p in probs]), accuracy)
    return df.groupBy("offer").agg(F.count(F.lit(1)).alias("n"), qs.alias("q")).select(
        "offer", "n", *[F.col("q")[i].alias(n) for i, n in enumerate(["q01", "q25", "q50", "q75", "q99"])]
    )


# ------------------------------------------------------------ DuckDB check SQL
# Independent DuckDB formulations over the raw table, used by the tests.

_ARMS = """
a AS (SELECT {keys} offer, COUNT(*) AS arm_rows, AVG(CAST(conversion AS DOUBLE)) AS conversion_rate
      FROM {source} GROUP BY ALL),
c AS (SELECT {keys} conversion_rate AS control_rate FROM a WHERE offer = 'No Offer')"""

UPLIFT_REPORT_SQL = "WITH " + _ARMS.format(keys="", source="campaign_recipients") + """
SELECT offer, arm_rows, conversion_rate, (SELECT control_rate FROM c) AS control_rate,
       conversion_rate - (SELECT control_rate FROM c) AS conversion_uplift,
       (conversion_rate - (SELECT control_rate FROM c)) * arm_rows AS order_uplift,
       (conversion_rate - (SELECT control_rate FROM c)) * arm_rows * 25.0 AS revenue_uplift,
       (conversion_rate - (SELECT control_rate FROM c)) * arm_rows * 25.0 / arm_rows AS revenue_per_target
FROM a WHERE offer <> 'No Offer'
"""

UPLIFT_BY_CHANNEL_SQL = "WITH " + _ARMS.format(keys="channel,", source="campaign_recipients") + """
SELECT a.channel, offer, arm_rows, conversion_rate, control_rate,
       conversion_rate - control_rate AS conversion_uplift,
       (conversion_rate - control_rate) * arm_rows AS order_uplift,
       (conversion_rate - control_rate) * arm_rows * 25.0 AS revenue_uplift,
       (conversion_rate - control_rate) * arm_rows * 25.0 / arm_rows AS revenue_per_target
FROM a LEFT JOIN c ON a.channel IS NOT DISTINCT FROM c.channel
WHERE offer <> 'No Offer'
"""

CONVERSION_BY_DIMENSION_SQL = """
WITH l AS (
  SELECT 'recency' AS dimension, CAST(recency AS VARCHAR) AS value, conversion FROM campaign_recipients
  UNION ALL SELECT 'is_referral', CAST(is_referral AS VARCHAR), conversion FROM campaign_recipients
  UNION ALL SELECT 'channel', channel, conversion FROM campaign_recipients
  UNION ALL SELECT 'offer', offer, conversion FROM campaign_recipients
)
SELECT dimension, value, COUNT(*) AS recipients, AVG(CAST(conversion AS DOUBLE)) AS conversion_rate
FROM l GROUP BY 1, 2
"""

CONVERSION_RATE_INTERVALS_SQL = """
WITH g AS (SELECT channel, COUNT(*) AS n, CAST(SUM(conversion) AS BIGINT) AS conversions
           FROM campaign_recipients GROUP BY 1),
p AS (SELECT *, CAST(conversions AS DOUBLE) / n AS rate, 1.959964 * 1.959964 AS z2 FROM g)
SELECT channel, n, conversions, rate,
       (rate + z2 / (2.0 * n)) / (1.0 + z2 / n)
         - 1.959964 * sqrt(rate * (1.0 - rate) / n + z2 / (4.0 * n * n)) / (1.0 + z2 / n) AS lower,
       (rate + z2 / (2.0 * n)) / (1.0 + z2 / n)
         + 1.959964 * sqrt(rate * (1.0 - rate) / n + z2 / (4.0 * n * n)) / (1.0 + z2 / n) AS upper
FROM p
"""

CONVERSION_BY_PRIOR_USE_SQL = """
SELECT used_discount, used_bogo, offer, COUNT(*) AS recipients, AVG(CAST(conversion AS DOUBLE)) AS conversion_rate
FROM campaign_recipients GROUP BY 1, 2, 3
"""

RESPONSE_CLASSES_SQL = """
SELECT row_id,
       CASE WHEN offer = 'No Offer' THEN 'control' ELSE 'treatment' END AS campaign_group,
       CAST(CASE WHEN offer = 'No Offer' THEN 0 ELSE 2 END + conversion AS INTEGER) AS target_class
FROM campaign_recipients
"""

CAMPAIGN_HOLDOUT_SPLIT_SQL = """
SELECT row_id,
       CAST(('0x' || substr(md5('356:' || CAST(row_id AS VARCHAR)), 1, 8)) AS UBIGINT) / 4294967296.0 < 0.3 AS is_test
FROM campaign_recipients
"""

UPLIFT_BY_SCORE_BAND_SQL = """
WITH q AS (SELECT quantile_cont(CAST(history AS DOUBLE), 0.75) AS hi, quantile_cont(CAST(history AS DOUBLE), 0.5) AS lo
           FROM campaign_recipients),
b AS (SELECT r.*, CASE WHEN CAST(history AS DOUBLE) > hi THEN 'high' WHEN CAST(history AS DOUBLE) < lo THEN 'low' END AS band
      FROM campaign_recipients r, q),
""" + _ARMS.format(keys="band,", source="b WHERE band IS NOT NULL") + """
SELECT a.band, offer, arm_rows, conversion_rate - control_rate AS conversion_uplift,
       (conversion_rate - control_rate) * arm_rows AS order_uplift,
       (conversion_rate - control_rate) * arm_rows * 25.0 AS revenue_uplift,
       (conversion_rate - control_rate) * arm_rows * 25.0 / arm_rows AS revenue_per_target
FROM a LEFT JOIN c ON a.band = c.band
WHERE offer <> 'No Offer'
"""
