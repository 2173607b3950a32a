"""Subscriber churn: cleaning, churn rates, bands, encodings and rule evaluation.

Raw subscriber rows carry churn as 'Yes'/'No' and total charges as text.
Cleaning turns churn into 0/1 and total charges into a decimal (anything that
is not a plain decimal number becomes NULL) and then drops every row with a
NULL anywhere.  Repeated identical rows stay: each is a scored subscriber row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortix.functions.expressions import pearson, to_decimal, wilson_bounds
from cohortix.operators import kmeans
from cohortix.operators.encoding import auto_encode, fit_vocabulary, string_columns
from cohortix.operators.evaluation import classification_report
from cohortix.operators.stats import describe_by, describe_clusters

CATEGORY_DIMENSIONS = ["gender", "internet_service", "contract", "tech_support", "payment_method"]
VALUE_DIMENSIONS = ["tenure", "monthly_charges", "total_charges"]
NUMERIC_FEATURES = ["senior_citizen", "tenure", "monthly_charges", "total_charges"]
BAND_LABELS = ("Low", "Mid", "High")


def parse_subscribers(raw: DataFrame) -> DataFrame:
    """Churn as 0/1 (other text NULL) and total charges as decimal(18,2) (non-numbers NULL)."""
    churn = F.when(F.col("churn") == "Yes", 1).when(F.col("churn") == "No", 0).cast("int")
    return raw.withColumns({"total_charges": to_decimal("total_charges", 18, 2), "churn": churn})


def clean_subscribers(raw: DataFrame) -> DataFrame:
    """Typed subscriber rows with no NULL in any column."""
    return parse_subscribers(raw).dropna(how="any")


def cleaning_report(raw: DataFrame) -> DataFrame:
    """Rows read, kept and dropped by cleaning, from one aggregation."""
    parsed = parse_subscribers(raw)
    complete = F.lit(True)
    for c in parsed.columns:
        complete = complete & F.col(c).isNotNull()
    return parsed.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(complete).alias("rows_kept"),
        F.count_if(~complete).alias("rows_dropped"),
    )


def churn_by_category(clean: DataFrame, dimensions: list[str] = CATEGORY_DIMENSIONS) -> DataFrame:
    """Churn rate per value of each text dimension."""
    long = clean.unpivot(["churn"], dimensions, "dimension", "value")
    return long.groupBy("dimension", "value").agg(
        F.count(F.lit(1)).alias("subscribers"), F.avg(F.col("churn").cast("double")).alias("churn_rate")
    )


def churn_by_value(clean: DataFrame, dimensions: list[str] = VALUE_DIMENSIONS) -> DataFrame:
    """Churn rate at every exact value of each numeric dimension, as decimal(18,2)."""
    typed = clean.select("churn", *[F.col(d).cast("decimal(18,2)").alias(d) for d in dimensions])
    long = typed.unpivot(["churn"], dimensions, "dimension", "value")
    return long.groupBy("dimension", "value").agg(
        F.count(F.lit(1)).alias("subscribers"), F.avg(F.col("churn").cast("double")).alias("churn_rate")
    )


def add_bands(clean: DataFrame, k: int = 3) -> DataFrame:
    """Ascending k-means clusters of tenure, monthly and total charges, and a named tenure band."""
    banded = kmeans.add_clusters(clean, [(c, k, False) for c in VALUE_DIMENSIONS])
    labels = BAND_LABELS if k == 3 else tuple(str(i) for i in range(k))
    band = F.element_at(F.array(*[F.lit(x) for x in labels]), F.col("tenure_cluster") + 1)
    return banded.withColumn("tenure_band", band)


def subscriber_bands(clean: DataFrame, k: int = 3) -> DataFrame:
    """Band numbers of tenure and charges with the named tenure band."""
    return add_bands(clean, k).select(
        "customer_id", "tenure", "monthly_charges", "total_charges",
        "tenure_cluster", "monthly_charges_cluster", "total_charges_cluster", "tenure_band",
    )


def subscriber_band_profile(clean: DataFrame, k: int = 3) -> DataFrame:
    """Statistics of tenure and of both charges within each of their bands, numbered from the lowest."""
    return describe_clusters(add_bands(clean, k), {c: f"{c}_cluster" for c in VALUE_DIMENSIONS}, "band")


def subscriber_encoding(clean: DataFrame) -> DataFrame:
    """Model-ready subscriber rows: binary text as sorted indexes, other text as indicator columns."""
    encoded, _ = auto_encode(clean, exclude=("customer_id",))
    return encoded


def tenure_by_churn_summary(clean: DataFrame) -> DataFrame:
    """Tenure statistics for churned and retained subscribers."""
    return describe_by(clean, "churn", "tenure")


def churn_target_correlations(clean: DataFrame) -> DataFrame:
    """Correlation with churn of each numeric column and each text value indicator."""
    texts = string_columns(clean, exclude=("customer_id",))
    vocab = fit_vocabulary(clean, texts)
    feats = [(c, F.col(c).cast("double")) for c in NUMERIC_FEATURES]
    for c in texts:
        feats += [(f"{c}_{v}", F.when(F.col(c) == F.lit(v), 1.0).otherwise(0.0)) for v in vocab.levels[c]]
    y = F.col("churn").cast("double")
    wide = clean.agg(*[pearson(e, y).alias(f"r{i}") for i, (_, e) in enumerate(feats)])
    items = F.array(*[F.struct(F.lit(n).alias("feature"), F.col(f"r{i}").alias("r")) for i, (n, _) in enumerate(feats)])
    return wide.select(F.explode(items).alias("p")).select("p.feature", "p.r")


def churn_rule_classification_report(clean: DataFrame, churn_contract: str = "Month-to-month") -> DataFrame:
    """Report of a stand-in rule that predicts churn for one contract type."""
    scored = clean.select(
        "churn", F.when(F.col("contract") == F.lit(churn_contract), 1).otherwise(0).alias("predicted")
    )
    return classification_report(scored, "churn", "predicted", classes=[0, 1])


def churn_by_tenure_band(clean: DataFrame, k: int = 3, z: float = 1.959964) -> DataFrame:
    """Churn rate with a Wilson interval in each ascending k-means band of tenure."""
    banded = kmeans.add_clusters(clean, [("tenure", k, False)])
    labels = BAND_LABELS if k == 3 else tuple(str(i) for i in range(k))
    per = banded.groupBy("tenure_cluster").agg(
        F.count(F.lit(1)).alias("subscribers"),
        F.sum("churn").cast("bigint").alias("churned"),
        F.min("tenure").alias("min_tenure"),
        F.max("tenure").alias("max_tenure"),
    )
    lower, upper = wilson_bounds("churned", "subscribers", z)
    return per.select(
        "tenure_cluster",
        F.element_at(F.array(*[F.lit(x) for x in labels]), F.col("tenure_cluster") + 1).alias("tenure_band"),
        "min_tenure",
        "max_tenure",
        "subscribers",
        (F.col("churned") / F.col("subscribers")).alias("churn_rate"),
        lower.alias("lower"),
        upper.alias("upper"),
    )


def subscriber_survival_curve(clean: DataFrame) -> DataFrame:
    """Share of each contract type's subscribers expected to stay beyond every month of tenure.

    The Kaplan-Meier estimate: subscribers who have not churned count as staying
    until their tenure.  The windows run over one row per contract and month.
    """
    months = clean.groupBy("contract", "tenure").agg(
        F.count(F.lit(1)).alias("subscribers"), F.sum("churn").cast("bigint").alias("churned"))
    contract = Window.partitionBy("contract")
    at_risk = months.withColumn("at_risk", F.sum("subscribers").over(contract.orderBy(F.desc("tenure"))))
    stayed = F.lit(1.0) - F.col("churned") / F.col("at_risk")
    return at_risk.select(
        "contract", "tenure", "at_risk", "churned", F.product(stayed).over(contract.orderBy("tenure")).alias("survival"))


# ------------------------------------------------------------ DuckDB check SQL
# Independent DuckDB formulations over the raw table, used by the tests.

_CLEAN = """
parsed AS (
  SELECT * REPLACE (
           CASE WHEN regexp_full_match(total_charges, '\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)\\s*')
                THEN TRY_CAST(trim(total_charges) AS DECIMAL(18,2)) END AS total_charges,
           CAST(CASE churn WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS INTEGER) AS churn)
  FROM subscribers
),
clean AS (SELECT * FROM parsed WHERE COLUMNS(*) IS NOT NULL)"""

CLEAN_SUBSCRIBERS_SQL = f"""
WITH {_CLEAN}
SELECT * FROM clean
"""

PROFILE_SUBSCRIBERS_SQL = """
WITH l AS (
  UNPIVOT (SELECT COUNT(COLUMNS(*)) FROM subscribers) ON COLUMNS(*) INTO NAME column_name VALUE non_null_count
),
t AS (SELECT column_name, column_index AS position,
             lower(regexp_replace(data_type, 'VARCHAR', 'string')) AS data_type
      FROM duckdb_columns() WHERE table_name = 'subscribers')
SELECT column_name, CAST(position AS INTEGER) AS position,
       CASE data_type WHEN 'integer' THEN 'int' ELSE data_type END AS data_type,
       CAST(non_null_count AS BIGINT) AS non_null_count,
       (SELECT COUNT(*) FROM subscribers) AS row_count
FROM l JOIN t USING (column_name)
"""

CHURN_BY_CATEGORY_SQL = f"""
WITH {_CLEAN},
l AS (UNPIVOT (SELECT gender, internet_service, contract, tech_support, payment_method, churn FROM clean)
      ON gender, internet_service, contract, tech_support, payment_method INTO NAME dimension VALUE value)
SELECT dimension, value, COUNT(*) AS subscribers, AVG(CAST(churn AS DOUBLE)) AS churn_rate
FROM l GROUP BY 1, 2
"""

CHURN_BY_VALUE_SQL = f"""
WITH {_CLEAN},
l AS (UNPIVOT (SELECT CAST(tenure AS DECIMAL(18,2)) AS tenure, monthly_charges, total_charges, churn FROM clean)
      ON tenure, monthly_charges, total_charges INTO NAME dimension VALUE value)
SELECT dimension, value, COUNT(*) AS subscribers, AVG(CAST(churn AS DOUBLE)) AS churn_rate
FROM l GROUP BY 1, 2
"""

TENURE_BY_CHURN_SUMMARY_SQL = f"""
WITH {_CLEAN}
SELECT churn, COUNT(*) AS count, AVG(CAST(tenure AS DOUBLE)) AS mean, stddev_samp(CAST(tenure AS DOUBLE)) AS std,
       CAST(MIN(tenure) AS DOUBLE) AS min,
       quantile_cont(CAST(tenure AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(tenure AS DOUBLE), 0.5) AS q50,
       quantile_cont(CAST(tenure AS DOUBLE), 0.75) AS q75, CAST(MAX(tenure) AS DOUBLE) AS max
FROM clean GROUP BY churn
"""

SUBSCRIBER_SURVIVAL_CURVE_SQL = f"""
WITH {_CLEAN},
m AS (SELECT contract, tenure, COUNT(*) AS n, CAST(SUM(churn) AS BIGINT) AS churned FROM clean GROUP BY 1, 2),
r AS (SELECT a.contract, a.tenure, CAST(SUM(b.n) AS BIGINT) AS at_risk, a.churned
      FROM m a JOIN m b ON b.contract = a.contract AND b.tenure >= a.tenure GROUP BY ALL)
SELECT a.contract, a.tenure, a.at_risk, a.churned, product(1 - CAST(b.churned AS DOUBLE) / b.at_risk) AS survival
FROM r a JOIN r b ON b.contract = a.contract AND b.tenure <= a.tenure GROUP BY ALL
"""

CHURN_RULE_CLASSIFICATION_REPORT_SQL = f"""
WITH {_CLEAN},
s AS (SELECT churn AS y, CASE WHEN contract = 'Month-to-month' THEN 1 ELSE 0 END AS p FROM clean),
c AS (
  SELECT k.cls,
         CAST(COUNT(*) FILTER (WHERE y = k.cls AND p = k.cls) AS DOUBLE) AS tp,
         COUNT(*) FILTER (WHERE y = k.cls) AS support,
         CAST(COUNT(*) FILTER (WHERE p = k.cls) AS DOUBLE) AS predicted
  FROM s, (VALUES (0), (1)) k(cls) GROUP BY k.cls
),
m AS (
  SELECT cls, support,
         COALESCE(tp / NULLIF(predicted, 0), 0) AS precision,
         COALESCE(tp / NULLIF(support, 0), 0) AS recall
  FROM c
),
f AS (SELECT *, COALESCE(2 * precision * recall / NULLIF(precision + recall, 0), 0) AS f1 FROM m),
n AS (SELECT COUNT(*) AS total, CAST(COUNT(*) FILTER (WHERE y = p) AS DOUBLE) AS correct FROM s)
SELECT CAST(cls AS VARCHAR) AS label, precision, recall, f1, support FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, correct / total, total FROM n
UNION ALL SELECT 'macro avg', AVG(precision), AVG(recall), AVG(f1), (SELECT total FROM n) FROM f
UNION ALL SELECT 'weighted avg', SUM(precision * support) / (SELECT total FROM n),
                 SUM(recall * support) / (SELECT total FROM n), SUM(f1 * support) / (SELECT total FROM n),
                 (SELECT total FROM n) FROM f
"""
