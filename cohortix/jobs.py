"""Runnable jobs: each takes a session and the folder holding the input tables.

A job reads its tables with their declared schemas, applies one plan from
:mod:`cohortix.plans` with the business defaults, and returns the result
DataFrame without collecting it.  Jobs that persist tables write under the
session's shared checkpoint directory and return what they wrote.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from cohortix.plans import (baskets, bridge, campaign, churn, forecast, growth, ltv, margin, next_purchase, offers, predictions,
                            recommendations, reports, repurchase, rfm, seasons, sketches)
from cohortix.sources import ingest, profile
from cohortix.streaming import upsert
from cohortix.sources import tables
from cohortix.sources.storage import new_output_dir

logger = logging.getLogger(__name__)

# ------------------------------------------------------------------ growth


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Net revenue per month, returns and anonymous sales included."""
    return growth.monthly_revenue(tables.invoice_lines(spark, folder))


def revenue_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Month-on-month revenue growth against the previous month that has data."""
    return growth.revenue_growth(tables.invoice_lines(spark, folder))


def monthly_units(spark: SparkSession, folder: str) -> DataFrame:
    """Units per month, net of returns (the measure the business calls orders)."""
    return growth.monthly_units(tables.invoice_lines(spark, folder))


def average_line_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Mean revenue per invoice line per month."""
    return growth.average_line_revenue(tables.invoice_lines(spark, folder))


def country_monthly_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, units, lines, buying customers and anonymous lines per country and month."""
    return growth.country_monthly_kpis(tables.invoice_lines(spark, folder))


def monthly_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct buying customers per month."""
    return growth.monthly_active_customers(tables.invoice_lines(spark, folder))


def first_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's first purchase time and month."""
    return growth.first_purchase(tables.invoice_lines(spark, folder))


def customer_type_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of a known customer tagged New (first month) or Existing."""
    return growth.customer_type_lines(tables.invoice_lines(spark, folder))


def customer_month_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Net revenue and line count of each customer in each active month."""
    return growth.customer_month_revenue(tables.invoice_lines(spark, folder))


def activity_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Customer-by-month 0/1 matrix, one ``m_<yyyymm>`` column per month of the span."""
    return growth.activity_matrix(tables.invoice_lines(spark, folder))


def monthly_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each month's active customers also active in the previous month with data."""
    return growth.monthly_retention(tables.invoice_lines(spark, folder))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """For each month's active customers, the share active in every month since, without a break."""
    return growth.cohort_retention(tables.invoice_lines(spark, folder))


def customer_summary_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """One row per known customer over every country."""
    return growth.customer_summary_snapshot(tables.invoice_lines(spark, folder))


def revenue_by_customer_type(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per month split into New and Existing customers; partial months removed after typing."""
    return growth.revenue_by_customer_type(tables.invoice_lines(spark, folder))


def new_customer_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """New over existing active customers per month; months lacking either are dropped."""
    return growth.new_customer_ratio(tables.invoice_lines(spark, folder))


def cohort_revenue_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue kept by each first-purchase cohort in every later month with activity."""
    return growth.cohort_revenue_retention(tables.invoice_lines(spark, folder))


def repeat_purchase_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each month's first-time UK customers who buy again within 90 days."""
    return growth.repeat_purchase_rate(tables.invoice_lines(spark, folder))


def product_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Units sold and returned per product, and the days until customers return it."""
    return growth.product_returns(tables.invoice_lines(spark, folder))


# --------------------------------------------------------------------- RFM


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The ten UK customers with the highest net revenue of each month."""
    return growth.top_customers(tables.invoice_lines(spark, folder))


def customer_rfm(spark: SparkSession, folder: str) -> DataFrame:
    """Recency (days), frequency (lines) and net revenue per customer."""
    return rfm.customer_rfm(tables.invoice_lines(spark, folder))


def recency_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Recency groups numbered so that the customers who bought longest ago are 0."""
    return rfm.recency_clusters(tables.invoice_lines(spark, folder))


def elbow_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Within-cluster squared error of recency for each number of clusters."""
    return rfm.elbow_curve(tables.invoice_lines(spark, folder))


def rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered recency, frequency and revenue clusters per customer and their sum as a 0-9 score."""
    return rfm.rfm_scores(tables.invoice_lines(spark, folder))


def score_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Customers and mean recency, frequency and revenue at each score."""
    return rfm.score_profile(tables.invoice_lines(spark, folder))


def rfm_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Score and Low/Mid/High-Value segment per customer."""
    return rfm.rfm_segments(tables.invoice_lines(spark, folder))


def rfm_cluster_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, deviation, quartiles and range of recency within each recency cluster."""
    return rfm.rfm_cluster_profile(tables.invoice_lines(spark, folder))


def segment_migration(spark: SparkSession, folder: str) -> DataFrame:
    """How customers move between segments from one period to the next."""
    return rfm.segment_migration(tables.invoice_lines(spark, folder))


# ----------------------------------------------------------- lifetime value


def future_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and line count per customer with lines in ``[start, end)``."""
    return ltv.future_revenue(tables.invoice_lines(spark, folder))


def ltv_table(spark: SparkSession, folder: str) -> DataFrame:
    """Observed RFM values, clusters, score and segment beside outcome revenue."""
    return ltv.ltv_table(tables.invoice_lines(spark, folder))


def ltv_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome revenue tier (0, 1, 2 by ascending k-means) of each observed customer under the 99th percentile."""
    return ltv.ltv_tiers(tables.invoice_lines(spark, folder))


def ltv_tier_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, deviation, quartiles and range of outcome revenue per tier."""
    return ltv.ltv_tier_profile(tables.invoice_lines(spark, folder))


def ltv_feature_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlations between recency, frequency, revenue and outcome revenue."""
    return ltv.ltv_feature_correlations(tables.invoice_lines(spark, folder))


def future_revenue_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Equal-width histogram of outcome revenue under ``below`` (Freedman-Diaconis bins)."""
    return ltv.future_revenue_histogram(tables.invoice_lines(spark, folder))


# ------------------------------------------------------------ next purchase


def days_to_next_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """Last observed purchase, first outcome purchase and the days between (``fill`` if none)."""
    return next_purchase.days_to_next_purchase(tables.invoice_lines(spark, folder))


def next_purchase_class(spark: SparkSession, folder: str) -> DataFrame:
    """Days to the next purchase and the class it falls in: 2 within 20 days, 1 within 50, else 0."""
    return next_purchase.next_purchase_class(tables.invoice_lines(spark, folder))


def purchase_days(spark: SparkSession, folder: str) -> DataFrame:
    """One row per customer and calendar day with a purchase, with that day's first time."""
    return next_purchase.purchase_days(tables.invoice_lines(spark, folder))


def purchase_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar days from each purchase day back to the 1st, 2nd, ... previous purchase day."""
    return next_purchase.purchase_gaps(tables.invoice_lines(spark, folder))


def gap_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase days and the mean and sample deviation of gaps between consecutive ones."""
    return next_purchase.gap_stats(tables.invoice_lines(spark, folder))


def cadence_features(spark: SparkSession, folder: str) -> DataFrame:
    """Latest three gaps and gap statistics of customers with at least ``min_days`` purchase days."""
    return next_purchase.cadence_features(tables.invoice_lines(spark, folder))


def next_purchase_table(spark: SparkSession, folder: str) -> DataFrame:
    """Observed RFM with clusters, score and segment, cadence, and the next-purchase label."""
    return next_purchase.next_purchase_table(tables.invoice_lines(spark, folder))


def next_purchase_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Which customer measures go with buying again soon: correlation with the class and mean in each class."""
    return next_purchase.next_purchase_drivers(tables.invoice_lines(spark, folder))


# -------------------------------------------------------------------- churn


def clean_subscribers(spark: SparkSession, folder: str) -> DataFrame:
    """Typed subscriber rows with no NULL in any column; logs and stores how many rows were dropped."""
    raw = tables.subscribers(spark, folder)
    report = churn.cleaning_report(raw)
    row = report.first()
    logger.info("subscribers: %d rows read, %d kept, %d dropped", row["rows_read"], row["rows_kept"], row["rows_dropped"])
    report.write.parquet(f"{new_output_dir(spark, 'clean_subscribers')}/report")
    return churn.clean_subscribers(raw)


def profile_subscribers(spark: SparkSession, folder: str) -> DataFrame:
    """Each column's position, simple SQL type and non-NULL count, with the table's row count."""
    return profile.profile_table(tables.subscribers(spark, folder))


def churn_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Churn rate per value of each text dimension."""
    return churn.churn_by_category(churn.clean_subscribers(tables.subscribers(spark, folder)))


def churn_by_value(spark: SparkSession, folder: str) -> DataFrame:
    """Churn rate at every exact value of each numeric dimension, as decimal(18,2)."""
    return churn.churn_by_value(churn.clean_subscribers(tables.subscribers(spark, folder)))


def subscriber_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Ascending three-group k-means bands of tenure, monthly and total charges, tenure named Low/Mid/High."""
    return churn.subscriber_bands(churn.clean_subscribers(tables.subscribers(spark, folder)))


def subscriber_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Model-ready subscriber rows: binary text as sorted indexes, other text as indicator columns."""
    return churn.subscriber_encoding(churn.clean_subscribers(tables.subscribers(spark, folder)))


def tenure_by_churn_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Tenure statistics for churned and retained subscribers."""
    return churn.tenure_by_churn_summary(churn.clean_subscribers(tables.subscribers(spark, folder)))


def churn_target_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation with churn of each numeric column and each text value indicator."""
    return churn.churn_target_correlations(churn.clean_subscribers(tables.subscribers(spark, folder)))


def churn_by_tenure_band(spark: SparkSession, folder: str) -> DataFrame:
    """Churn rate with a Wilson interval in each ascending k-means band of tenure."""
    return churn.churn_by_tenure_band(churn.clean_subscribers(tables.subscribers(spark, folder)))


def subscriber_survival_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each contract type's subscribers expected to stay beyond every month of tenure."""
    return churn.subscriber_survival_curve(churn.clean_subscribers(tables.subscribers(spark, folder)))


def churn_rule_classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report of a stand-in rule that predicts churn for one contract type."""
    return churn.churn_rule_classification_report(churn.clean_subscribers(tables.subscribers(spark, folder)))


# --------------------------------------------------------------- forecasting


def monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Units per series and calendar month (first day of the month); all-NULL months sum to 0."""
    return forecast.monthly_sales(tables.daily_sales(spark, folder))


def sales_difference(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sales and the change on the previous month with data, per store and item."""
    return forecast.sales_difference(tables.daily_sales(spark, folder))


def sales_lag_features(spark: SparkSession, folder: str) -> DataFrame:
    """Twelve lags of the monthly sales difference per store and item, as model input rows."""
    return forecast.sales_lag_features(tables.daily_sales(spark, folder))


def lag_fit_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Adjusted R-squared of ``diff ~ lag_1`` with intercept, per series."""
    return forecast.lag_fit_quality(tables.daily_sales(spark, folder))


def time_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Flags the last six lag-feature months of each store-item series as the test set."""
    return forecast.time_holdout(tables.daily_sales(spark, folder))


def minmax_scaled_lags(spark: SparkSession, folder: str) -> DataFrame:
    """Difference and twelve lags per series scaled to [-1, 1] by training-month minima and maxima."""
    return forecast.minmax_scaled_lags(tables.daily_sales(spark, folder))


def forecast_vs_actual(spark: SparkSession, folder: str) -> DataFrame:
    """One-step forecasts on test months from a stand-in that repeats last month's change."""
    return forecast.forecast_vs_actual(tables.daily_sales(spark, folder))


# ----------------------------------------------------------------- campaign


def uplift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Conversion, order and revenue uplift of each offer over the control."""
    return campaign.uplift_report(tables.campaign_recipients(spark, folder))


def uplift_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """The uplift report within every channel (NULL channel is its own group)."""
    return campaign.uplift_by_channel(tables.campaign_recipients(spark, folder))


def conversion_by_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Conversion rate per value (as text) of each dimension; NULL is its own value."""
    return campaign.conversion_by_dimension(tables.campaign_recipients(spark, folder))


def conversion_rate_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Conversion rate per group with a Wilson score interval."""
    return campaign.conversion_rate_intervals(tables.campaign_recipients(spark, folder))


def offer_significance(spark: SparkSession, folder: str) -> DataFrame:
    """Uplift of each offer over no offer with intervals and p-values, overall and by referral."""
    return campaign.offer_significance(tables.campaign_recipients(spark, folder))


def history_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Spend range, size and conversion rate of each spend cluster."""
    return campaign.history_profile(tables.campaign_recipients(spark, folder))


def conversion_by_prior_use(spark: SparkSession, folder: str) -> DataFrame:
    """Conversion rate by past discount use, past buy-one-get-one use and offer."""
    return campaign.conversion_by_prior_use(tables.campaign_recipients(spark, folder))


def response_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Control or treatment group, and class 2 * treated + converted (0 CN, 1 CR, 2 TN, 3 TR)."""
    return campaign.response_classes(tables.campaign_recipients(spark, folder)).select(
        "row_id", "campaign_group", "target_class"
    )


def uplift_by_score_band(spark: SparkSession, folder: str) -> DataFrame:
    """Band uplift with past spend standing in for a model's uplift score."""
    return campaign.uplift_by_score_band(tables.campaign_recipients(spark, folder))


def campaign_holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """Reproducible test-set flag per recipient from a hash of row id and seed (about 30% test)."""
    return campaign.campaign_holdout_split(tables.campaign_recipients(spark, folder))


def approx_history_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 1st, 25th, 50th, 75th and 99th percentiles of spend per offer."""
    return campaign.approx_history_quantiles(tables.campaign_recipients(spark, folder))


# ----------------------------------------------------------------- sketches


def approx_monthly_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct known customers per month (all countries) and the exact line count."""
    return sketches.approx_monthly_active_customers(tables.invoice_lines(spark, folder))


def approx_customer_revenue_deciles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate deciles of customer revenue per country, with the exact customer count."""
    return sketches.approx_customer_revenue_deciles(tables.invoice_lines(spark, folder))


def approx_customers_by_span(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct customers over every span of months; the monthly sketches are written and then read alone."""
    out = write_tables(spark, "approx_customers_by_span", monthly=sketches.monthly_customer_sketches(tables.invoice_lines(spark, folder)))
    return sketches.approx_customers_by_span(spark.read.parquet(f"{out}/monthly"))


# -------------------------------------------- margin, baskets and profiles


def gross_margin_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    """June to November revenue less cost of goods per customer, each line costed by the latest delivery."""
    return margin.gross_margin_lifetime_value(tables.invoice_lines(spark, folder), tables.stock_receipts(spark, folder))


def frequently_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Product pairs in at least one percent of baskets, with support, confidence and lift."""
    return baskets.frequently_bought_together(tables.invoice_lines(spark, folder))


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Five products each customer has not bought yet, and whether they were bought later."""
    return recommendations.recommend_products(tables.invoice_lines(spark, folder))


def revenue_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's change in revenue by new, returned, growing, shrinking and lost customers."""
    return bridge.revenue_bridge(tables.invoice_lines(spark, folder))


def expected_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each customer is still active, and how often they will buy in September to November 2011."""
    return repurchase.expected_purchases(tables.invoice_lines(spark, folder))


def value_cluster_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of frequency and revenue within each of their clusters."""
    return rfm.value_cluster_profile(tables.invoice_lines(spark, folder))


def recency_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Customers by days since their last purchase, in ten bins."""
    return rfm.recency_histogram(tables.invoice_lines(spark, folder))


def subscriber_band_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of tenure and charges within each of their bands."""
    return churn.subscriber_band_profile(churn.clean_subscribers(tables.subscribers(spark, folder)))


def next_purchase_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Correlations between all features of the next-purchase model and its outcome."""
    return next_purchase.next_purchase_correlations(tables.invoice_lines(spark, folder))


# ------------------------------------------------------------------- models


def write_tables(spark: SparkSession, job: str, **named: DataFrame) -> str:
    """Writes each named table as Parquet under a fresh folder of the shared checkpoint directory."""
    out = new_output_dir(spark, job)
    for name, df in named.items():
        df.write.mode("overwrite").parquet(f"{out}/{name}")
    return out


def ltv_tier_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Predicts the outcome-revenue tier from observed RFM features (never the id or future revenue)."""
    fit = predictions.ltv_tier_model(tables.invoice_lines(spark, folder))
    write_tables(spark, "ltv_tier_prediction", accuracy=fit.accuracy, classification_report=fit.report)
    return fit.predictions


def next_purchase_grid_search(spark: SparkSession, folder: str) -> DataFrame:
    """Two-fold cross-validated accuracy of next-purchase models over depth and child weight."""
    return predictions.next_purchase_grid_search(tables.invoice_lines(spark, folder))


def next_purchase_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Predicts the next-purchase class."""
    fit = predictions.next_purchase_model(tables.invoice_lines(spark, folder))
    write_tables(
        spark, "next_purchase_prediction", grid_search=fit.grid, accuracy=fit.accuracy,
        classification_report=fit.report,
    )
    return fit.predictions


def churn_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Cleans, encodes, fits boosted trees and gives every cleaned row a churn probability."""
    fit = predictions.churn_model(tables.subscribers(spark, folder))
    write_tables(
        spark, "churn_prediction", cleaning=fit.cleaning, accuracy=fit.accuracy,
        classification_report=fit.report, feature_importance=fit.importance,
    )
    return fit.predictions


def churn_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Features of the churn model by how much their splits improve its trees."""
    return predictions.churn_model(tables.subscribers(spark, folder)).importance


def churn_split_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many splits of the churn model use each feature; writes the trees as a table of nodes."""
    out = write_tables(spark, "churn_split_counts", nodes=predictions.churn_model(tables.subscribers(spark, folder)).nodes)
    return predictions.split_counts(spark.read.parquet(f"{out}/nodes"))


def campaign_response_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Conversion probability of each held-out recipient; the offer is a feature."""
    return predictions.campaign_response_model(tables.campaign_recipients(spark, folder))


def campaign_response_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Real and predicted extra orders of each offer among held-out recipients."""
    scores = predictions.campaign_response_model(tables.campaign_recipients(spark, folder))
    out = write_tables(spark, "campaign_response_prediction", test_scores=scores)
    return predictions.uptake_comparison(spark.read.parquet(f"{out}/test_scores"))


def uplift_class_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Four-class response probabilities and uplift score for every recipient."""
    return predictions.uplift_model(tables.campaign_recipients(spark, folder)).select(
        "row_id", "target_class", "p0", "p1", "p2", "p3", "uplift_score", "is_test"
    )


def uplift_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Extra orders of each offer when only the best-scored recipients are targeted; writes every recipient's score."""
    out = write_tables(spark, "uplift_curve", scores=predictions.cross_fitted_uplift(tables.campaign_recipients(spark, folder)))
    return campaign.uplift_curve(spark.read.parquet(f"{out}/scores"))


def uplift_targeting(spark: SparkSession, folder: str) -> DataFrame:
    """Uplift of each offer among the recipients with the highest and the lowest scores."""
    recipients = tables.campaign_recipients(spark, folder)
    scored = predictions.uplift_model(recipients)
    out = write_tables(spark, "uplift_targeting", before_modelling=campaign.uplift_report(recipients), scores=scored)
    banded = campaign.score_bands(spark.read.parquet(f"{out}/scores"), "uplift_score")
    return campaign.uplift_by_band(banded)


def best_offer(spark: SparkSession, folder: str) -> DataFrame:
    """The offer, if any, that raises each campaign recipient's chance of buying most."""
    return offers.best_offer(tables.campaign_recipients(spark, folder))


def seasonal_sales_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Daily sales of every store and item, forecast for the last four weeks and the next four."""
    return seasons.seasonal_forecast(tables.daily_sales(spark, folder))


def chain_sales_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sales of the whole chain with one-step forecasts; writes them and how well the first lag fits."""
    daily = tables.daily_sales(spark, folder)
    out = write_tables(spark, "chain_sales_forecast", lag_fit_quality=forecast.lag_fit_quality(daily, ()),
                       forecast_vs_actual=predictions.chain_forecast(daily))
    return spark.read.parquet(f"{out}/forecast_vs_actual")


def monthly_sales_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sales of every store and item with one-step forecasts; writes them and how well the first lag fits."""
    daily = tables.daily_sales(spark, folder)
    out = write_tables(
        spark, "monthly_sales_forecast",
        lag_fit_quality=forecast.lag_fit_quality(daily),
        forecast_vs_actual=predictions.sales_forecast(daily),
    )
    return spark.read.parquet(f"{out}/forecast_vs_actual")


# ------------------------------------------------------- written tables


def ingest_invoice_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Loads, validates and writes the line table; returns it read back from ``out_path``."""
    out = new_output_dir(spark, "ingest_invoice_lines")
    return ingest.ingest_invoice_lines(spark, tables.table_path(folder, "invoice_lines"), f"{out}/invoice_lines")


def monthly_growth_report(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the monthly dashboard, New/Existing revenue and cohort retention under ``out_dir``."""
    out = new_output_dir(spark, "monthly_growth_report")
    paths = reports.write_growth_report(tables.invoice_lines(spark, folder), out)
    return spark.read.parquet(paths["monthly_metrics"])


def rfm_segmentation(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the RFM segment table (values, clusters, score, segment) of every customer."""
    out = new_output_dir(spark, "rfm_segmentation")
    path = reports.write_customer_segments(tables.invoice_lines(spark, folder), f"{out}/customer_segments")
    return spark.read.parquet(path)


def upsert_customer_month_revenue(spark: SparkSession, folder: str, commits: int = 4) -> DataFrame:
    """Merges the daily load batches in date order over a few commits, replaying the last one.

    The replay shows a rerun after a failure is a no-op; the result equals
    one aggregate over all lines of known customers.
    """
    lines = tables.invoice_lines(spark, folder)
    table_dir = new_output_dir(spark, "upsert_customer_month_revenue")
    dates = upsert.batch_dates(lines)
    step = max(1, -(-len(dates) // commits))
    chunks = [dates[i : i + step] for i in range(0, len(dates), step)]
    for chunk in chunks:
        upsert.merge_batches(spark, lines, table_dir, chunk)
    if chunks:
        upsert.merge_batches(spark, lines, table_dir, chunks[-1])
    return upsert.read_table(spark, table_dir)
