"""Supervised models: lifetime-value tiers, next purchase, churn, campaign response, uplift and sales.

Each model job builds its feature table with the relational plans, writes it
once to the shared checkpoint folder (so every fit and every scoring pass
reads the same rows without rescanning the raw lines), splits it with a
hashed key, fits MLlib models and returns one scored row per input row.
Reports (accuracy, per-class precision/recall/F1, importances, fit quality)
are DataFrames of their own.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.ml.linalg import Vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortix.operators import models
from cohortix.operators.encoding import feature_vector, indicators, string_columns
from cohortix.operators.evaluation import accuracy, classification_report
from cohortix.operators.models import TreeParams
from cohortix.operators.split import holdout_flag
from cohortix.plans import campaign, churn, forecast, ltv, next_purchase
from cohortix.plans.rfm import SEGMENT_LABELS
from cohortix.sources.storage import materialize

RFM_FEATURES = ["recency", "frequency", "revenue", "recency_cluster", "frequency_cluster", "revenue_cluster", "score"]
SEGMENT_FEATURES = [f"segment_{s}" for s in SEGMENT_LABELS]


@dataclass
class Scored:
    """Scored rows with the report tables of the fit."""

    predictions: DataFrame
    accuracy: DataFrame
    report: DataFrame


def _segment_indicators(df: DataFrame) -> DataFrame:
    return df.select("*", *indicators("segment", list(SEGMENT_LABELS)))


def _multiclass_report(scored: DataFrame, label: str, predicted: str, classes: list[int]) -> tuple[DataFrame, DataFrame]:
    acc = accuracy(scored, label, predicted, split="is_test")
    rep = classification_report(scored.where(F.col("is_test")), label, predicted, classes)
    return acc, rep


# ------------------------------------------------------------ lifetime value


def ltv_tier_model(lines: DataFrame, test_fraction: float = 0.05, seed: int = 42,
                   params: TreeParams = TreeParams(max_depth=5, learning_rate=0.1, seed=42)) -> Scored:
    """Predicts the outcome-revenue tier from observed RFM features (never the id or future revenue)."""
    table = ltv.ltv_table(lines)
    tiered = ltv.tiers(table, 3, 0.99)
    data = materialize(
        models.assemble(
            _segment_indicators(tiered).withColumn("is_test", holdout_flag("customer_id", seed, test_fraction)),
            RFM_FEATURES + SEGMENT_FEATURES,
        )
    )
    ovr = models.fit_one_vs_rest(data.where(~F.col("is_test")), "ltv_tier", [0, 1, 2], params, key="customer_id")
    scored = ovr.probabilities(data, "p_tier").select(
        "customer_id", "future_revenue", "ltv_tier", F.col("predicted").alias("predicted_tier"),
        "p_tier0", "p_tier1", "p_tier2", "is_test",
    )
    acc, rep = _multiclass_report(scored, "ltv_tier", "predicted_tier", [0, 1, 2])
    return Scored(scored, acc, rep)


# ------------------------------------------------------------- next purchase

NEXT_FEATURES = RFM_FEATURES + SEGMENT_FEATURES + ["gap_1", "gap_2", "gap_3", "gap_mean", "gap_std"]
SEARCH_GRID = [(d, w) for d in (3, 5, 7, 9) for w in (1, 3, 5)]
#: Trees of every fit, in the search and in the final model alike.  Cross-validated accuracy on the
#: training rows is flat from 5 to 40 trees, so no rows are held back to find the best number.
NEXT_PURCHASE_TREES = TreeParams(max_depth=3, min_child_weight=5, n_trees=10, seed=44, validation_fraction=0.0, calibration_folds=5)


def _next_purchase_data(lines: DataFrame, test_fraction: float, seed: int) -> DataFrame:
    table = _segment_indicators(next_purchase.next_purchase_table(lines))
    return materialize(
        models.assemble(table.withColumn("is_test", holdout_flag("customer_id", seed, test_fraction)), NEXT_FEATURES)
    )


def next_purchase_grid(data: DataFrame, grid=SEARCH_GRID, params: TreeParams = NEXT_PURCHASE_TREES, seed: int = 44) -> DataFrame:
    """Two-fold cross-validated accuracy of each (max_depth, min_child_weight) on the training rows."""
    settings = [replace(params, max_depth=d, min_child_weight=w) for d, w in grid]
    scores = models.grid_search_accuracy(
        data.where(~F.col("is_test")), "next_class", [0, 1, 2], "customer_id", settings, seed
    )
    best = max(range(len(grid)), key=lambda i: (scores[i], -grid[i][0], -grid[i][1]))
    rows = [(d, w, float(s), i == best) for i, ((d, w), s) in enumerate(zip(grid, scores))]
    return data.sparkSession.createDataFrame(
        rows, "max_depth int, min_child_weight int, mean_accuracy double, is_best boolean"
    )


def next_purchase_grid_search(lines: DataFrame, test_fraction: float = 0.2, seed: int = 44) -> DataFrame:
    """Grid-search accuracies on the training share of the next-purchase table."""
    return next_purchase_grid(_next_purchase_data(lines, test_fraction, seed), seed=seed)


@dataclass
class NextPurchaseModel(Scored):
    grid: DataFrame | None


def next_purchase_model(lines: DataFrame, test_fraction: float = 0.2, seed: int = 44, search: bool = True,
                        tune: bool = False,
                        params: TreeParams = NEXT_PURCHASE_TREES) -> NextPurchaseModel:
    """Predicts the next-purchase class.

    With ``search`` the depth by child-weight grid is cross-validated on the
    training rows and reported; the final model keeps the fixed setting
    unless ``tune`` asks for the grid winner.
    """
    data = _next_purchase_data(lines, test_fraction, seed)
    grid = next_purchase_grid(data, params=params, seed=seed) if (search or tune) else None
    if tune and grid is not None:
        best = grid.where("is_best").first()
        params = replace(params, max_depth=best["max_depth"], min_child_weight=best["min_child_weight"])
    ovr = models.fit_one_vs_rest(data.where(~F.col("is_test")), "next_class", [0, 1, 2], params, key="customer_id")
    scored = ovr.probabilities(data, "p_class").select(
        "customer_id", "days_to_next", "next_class", F.col("predicted").alias("predicted_class"),
        "p_class0", "p_class1", "p_class2", "is_test",
    )
    acc, rep = _multiclass_report(scored, "next_class", "predicted_class", [0, 1, 2])
    return NextPurchaseModel(scored, acc, rep, grid)


# --------------------------------------------------------------------- churn


@dataclass
class ChurnModel(Scored):
    importance: DataFrame
    cleaning: DataFrame
    nodes: DataFrame


def _churn_features(clean: DataFrame) -> tuple[DataFrame, list[str]]:
    """Numbers as they are, 3-group bands of tenure and charges, text columns encoded by value."""
    banded = churn.add_bands(clean, 3).drop("tenure_band")
    texts = string_columns(banded, exclude=("customer_id",))
    numeric = [f.name for f in banded.schema.fields if f.name not in texts and f.name not in ("customer_id", "churn")]
    encoded, names = feature_vector(banded, numeric, texts)
    return encoded.select("customer_id", "churn", models.FEATURES), names


def churn_model(raw: DataFrame, test_fraction: float = 0.1, seed: int = 56,
                params: TreeParams = TreeParams(max_depth=5, learning_rate=0.08, seed=56)) -> ChurnModel:
    """Cleans, encodes, fits boosted trees and gives every cleaned row a churn probability."""
    clean = churn.clean_subscribers(raw)
    encoded, features = _churn_features(clean)
    data = materialize(encoded.withColumn("is_test", holdout_flag("customer_id", seed, test_fraction)))
    model = models.fit_binary(data.where(~F.col("is_test")), "churn", params, key="customer_id")
    scored = models.binary_probability(model, data, "churn_probability").select(
        "customer_id", "churn", "churn_probability",
        (F.col("churn_probability") >= 0.5).cast("int").alias("predicted_churn"), "is_test",
    )
    acc, rep = _multiclass_report(scored, "churn", "predicted_churn", [0, 1])
    imp: Vector = model.model.featureImportances
    ranked = sorted(zip(features, imp.toArray().tolist()), key=lambda t: -t[1])
    importance = raw.sparkSession.createDataFrame(
        [(f, float(v), i + 1) for i, (f, v) in enumerate(ranked)], "feature string, importance double, rank int"
    )
    return ChurnModel(scored, acc, rep, importance, churn.cleaning_report(raw), models.tree_nodes(model.model, features))


def split_counts(nodes: DataFrame) -> DataFrame:
    """How many nodes of a model's trees split on each feature, most used first."""
    splits = nodes.where(F.col("left").isNotNull()).groupBy("feature").agg(F.count(F.lit(1)).alias("splits"))
    # One row per feature of the model.
    return splits.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("splits"), "feature")))


# ------------------------------------------------------------------ campaign

CAMPAIGN_NUMERIC = ["recency", "history", "history_cluster", "used_discount", "used_bogo", "is_referral"]


def _campaign_features(df: DataFrame, texts: list[str]) -> DataFrame:
    return feature_vector(campaign.with_history_cluster(df, 5), CAMPAIGN_NUMERIC, texts)[0]


def campaign_response_model(df: DataFrame, test_fraction: float = 0.3, seed: int = 356,
                            params: TreeParams = models.MLLIB_DEFAULTS) -> DataFrame:
    """Conversion probability of each held-out recipient; the offer is a feature."""
    feats = _campaign_features(df, ["zip_code", "channel", "offer"])
    data = materialize(feats.withColumn("is_test", holdout_flag("row_id", seed, test_fraction)))
    model = models.fit_binary(data.where(~F.col("is_test")), "conversion", params, key="row_id")
    return models.binary_probability(model, data.where(F.col("is_test")), "probability").select(
        "row_id", "offer", "conversion", "probability"
    )


def uptake_comparison(test_scores: DataFrame, control: str = campaign.CONTROL,
                      order_value: float = campaign.ORDER_VALUE) -> DataFrame:
    """Real against predicted order uptake per offer on the test rows.

    uptake = all test rows x (arm mean - control mean), with conversions for
    the real figure and predicted probabilities for the predicted one.
    """
    arms = test_scores.groupBy("offer").agg(
        F.count(F.lit(1)).alias("arm_rows"),
        F.avg(F.col("conversion").cast("double")).alias("real_mean"),
        F.avg("probability").alias("pred_mean"),
    )
    everyone = Window.partitionBy()
    is_ctrl = F.col("offer") == F.lit(control)
    out = arms.select(
        "offer",
        F.sum("arm_rows").over(everyone).alias("test_rows"),
        "arm_rows",
        (F.col("real_mean") - F.max(F.when(is_ctrl, F.col("real_mean"))).over(everyone)).alias("real_gap"),
        (F.col("pred_mean") - F.max(F.when(is_ctrl, F.col("pred_mean"))).over(everyone)).alias("pred_gap"),
    )
    return out.select(
        "offer",
        F.col("test_rows").cast("bigint").alias("test_rows"),
        "arm_rows",
        (F.col("test_rows") * F.col("real_gap")).alias("real_uptake"),
        (F.col("test_rows") * F.col("pred_gap")).alias("predicted_uptake"),
    ).select(
        "*",
        (F.col("real_uptake") * order_value).alias("real_revenue"),
        (F.col("predicted_uptake") * order_value).alias("predicted_revenue"),
        F.try_divide(F.lit(100.0) * (F.col("real_uptake") - F.col("predicted_uptake")), F.col("real_uptake")).alias(
            "error_pct"
        ),
    )


def uplift_model(df: DataFrame, test_fraction: float = 0.2, seed: int = 56,
                 params: TreeParams = models.MLLIB_DEFAULTS) -> DataFrame:
    """Four-class response probabilities and uplift score for every recipient.

    The offer, group and conversion are not features.  uplift_score =
    P(control non-responder) + P(treated responder) - P(treated
    non-responder) - P(control responder), a ranking score rather than an
    effect size.
    """
    classed = campaign.response_classes(df)
    feats = _campaign_features(classed, ["zip_code", "channel"])
    data = materialize(feats.withColumn("is_test", holdout_flag("row_id", seed, test_fraction)))
    ovr = models.fit_one_vs_rest(data.where(~F.col("is_test")), "target_class", [0, 1, 2, 3], params, key="row_id")
    scored = ovr.probabilities(data, "p")
    return scored.select(
        "row_id", "offer", "conversion", "target_class", "p0", "p1", "p2", "p3",
        (F.col("p0") + F.col("p3") - F.col("p2") - F.col("p1")).alias("uplift_score"), "is_test",
    )


def cross_fitted_uplift(df: DataFrame, seed: int = 56, params: TreeParams = models.MLLIB_DEFAULTS) -> DataFrame:
    """Uplift score of every recipient from a model that was trained on the other half of them."""
    feats = _campaign_features(campaign.response_classes(df), ["zip_code", "channel"])
    data = materialize(feats.withColumn("half", holdout_flag("row_id", seed, 0.5)))

    def scores(half: Column) -> DataFrame:
        model = models.fit_one_vs_rest(data.where(~half), "target_class", [0, 1, 2, 3], params, key="row_id")
        return model.probabilities(data.where(half), "p").select(
            "row_id", "offer", "conversion", (F.col("p0") + F.col("p3") - F.col("p2") - F.col("p1")).alias("uplift_score"))

    return scores(F.col("half")).unionByName(scores(~F.col("half")))


# ------------------------------------------------------------------ forecast


def sales_forecast(daily: DataFrame, keys=forecast.KEYS, n_test: int = forecast.TEST_MONTHS) -> DataFrame:
    """One-step forecasts of each series' test months from a linear model pooled over all series.

    Target and lags are scaled per series by training minima and maxima;
    predictions are unscaled with the target's training range and added to
    the previous month's actual sales, truncated toward zero.
    """
    monthly = forecast.monthly_sales(daily, keys)
    feats = forecast.with_scaling(forecast.with_holdout(forecast.with_lags(monthly, keys), keys, n_test), keys)
    lag_cols = [f"lag_{i}_s" for i in range(1, forecast.LAGS + 1)]
    data = materialize(models.assemble(feats.where(F.col("diff_s").isNotNull()), lag_cols))
    model = models.fit_linear(data.where(~F.col("is_test")), "diff_s")
    preds = model.transform(data.where(F.col("is_test"))).select(
        *keys, "month",
        (F.col("prev_sales") + forecast.unscale("_pred", "diff")).cast("bigint").alias("predicted_sales"),
    )
    # A series too short to have training months cannot be scaled; its test
    # months repeat the previous month's change instead.
    unscaled = feats.where(F.col("is_test") & F.col("diff_s").isNull()).select(
        *keys, "month", (F.col("prev_sales") + F.col("lag_1").cast("double")).cast("bigint").alias("predicted_sales")
    )
    return forecast.forecast_table(monthly, preds.unionByName(unscaled), keys)


def chain_forecast(daily: DataFrame, n_test: int = forecast.TEST_MONTHS) -> DataFrame:
    """One-step forecasts of the last months' total sales, from a linear model of the monthly differences before them.

    There is one row per month, so this is a small table whatever the number of stores.
    """
    monthly = materialize(forecast.monthly_sales(daily, ()))
    feats = forecast.with_holdout(forecast.with_lags(monthly, ()), (), n_test)
    data = materialize(models.assemble(feats, [f"lag_{i}" for i in range(1, forecast.LAGS + 1)]))
    train = data.where(~F.col("is_test"))
    if train.isEmpty():
        return monthly.withColumn("predicted_sales", F.lit(None).cast("bigint"))
    change = models.fit_linear(train, "diff").transform(data.where("is_test"))
    predicted = change.select("month", (F.col("prev_sales") + F.col("_pred")).cast("bigint").alias("predicted_sales"))
    return forecast.forecast_table(monthly, predicted, ())


def forecast_error(forecasts: DataFrame) -> DataFrame:
    """Mean absolute error of the forecasts and of repeating the previous month's sales, on test months."""
    w = Window.partitionBy(*forecast.KEYS).orderBy("month")
    with_prev = forecasts.withColumn("prev_sales", F.lag("sales").over(w)).where(F.col("predicted_sales").isNotNull())
    return with_prev.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg(F.abs(F.col("predicted_sales") - F.col("sales")).cast("double")).alias("model_mae"),
        F.avg(F.abs(F.col("prev_sales") - F.col("sales")).cast("double")).alias("naive_mae"),
    )
