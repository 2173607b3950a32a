"""Classifier evaluation from one confusion-count aggregation.

Only the confusion table (classes x classes rows) is built from the scored
rows; every metric is then computed on that small table inside Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def classification_report(
    scored: DataFrame, label: str, prediction: str, classes: list[int] | None = None
) -> DataFrame:
    """Precision, recall, F1 and support per class, plus accuracy, macro and weighted averages.

    A metric whose divisor is 0 is 0.  ``label`` holds the class as text
    ('0', '1', ...), then 'accuracy', 'macro avg' and 'weighted avg'.
    """
    confusion = scored.groupBy(F.col(label).alias("y"), F.col(prediction).alias("p")).agg(
        F.count(F.lit(1)).alias("n")
    )
    if classes is None:
        row = confusion.agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list(F.array("y", "p")))))).first()
        classes = [c for c in row[0] if c is not None]
    per_class = confusion.agg(
        *[F.sum(F.when((F.col("y") == c) & (F.col("p") == c), F.col("n")).otherwise(0)).alias(f"tp{i}") for i, c in enumerate(classes)],
        *[F.sum(F.when(F.col("y") == c, F.col("n")).otherwise(0)).alias(f"sup{i}") for i, c in enumerate(classes)],
        *[F.sum(F.when(F.col("p") == c, F.col("n")).otherwise(0)).alias(f"pred{i}") for i, c in enumerate(classes)],
        F.sum("n").alias("total"),
    )

    def ratio(a, b):
        return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))

    rows = []
    precisions, recalls, f1s, supports = [], [], [], []
    for i, c in enumerate(classes):
        p = ratio(F.col(f"tp{i}"), F.col(f"pred{i}"))
        r = ratio(F.col(f"tp{i}"), F.col(f"sup{i}"))
        f1 = ratio(F.lit(2.0) * p * r, p + r)
        precisions.append(p)
        recalls.append(r)
        f1s.append(f1)
        supports.append(F.col(f"sup{i}"))
        rows.append(F.struct(F.lit(str(c)).alias("label"), p.alias("precision"), r.alias("recall"), f1.alias("f1"), F.col(f"sup{i}").cast("bigint").alias("support")))
    k = float(len(classes))
    correct = sum((F.col(f"tp{i}") for i in range(len(classes))), F.lit(0))
    total = F.col("total")
    rows.append(
        F.struct(
            F.lit("accuracy").alias("label"),
            F.lit(None).cast("double").alias("precision"),
            F.lit(None).cast("double").alias("recall"),
            ratio(correct, total).alias("f1"),
            total.cast("bigint").alias("support"),
        )
    )
    rows.append(
        F.struct(
            F.lit("macro avg").alias("label"),
            (sum(precisions, F.lit(0.0)) / k).alias("precision"),
            (sum(recalls, F.lit(0.0)) / k).alias("recall"),
            (sum(f1s, F.lit(0.0)) / k).alias("f1"),
            total.cast("bigint").alias("support"),
        )
    )

    def weighted(ms):
        return ratio(sum((m * s for m, s in zip(ms, supports)), F.lit(0.0)), total)

    rows.append(
        F.struct(
            F.lit("weighted avg").alias("label"),
            weighted(precisions).alias("precision"),
            weighted(recalls).alias("recall"),
            weighted(f1s).alias("f1"),
            total.cast("bigint").alias("support"),
        )
    )
    return per_class.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def accuracy(scored: DataFrame, label: str, prediction: str, split: str | None = None) -> DataFrame:
    """Share of rows predicted correctly, per value of ``split`` when given."""
    hit = F.avg((F.col(label) == F.col(prediction)).cast("double")).alias("accuracy")
    n = F.count(F.lit(1)).alias("rows")
    return scored.groupBy(split).agg(n, hit) if split else scored.agg(n, hit)


def roc_auc(scored: DataFrame, label: str, score: str) -> float | None:
    """Area under the ROC curve, from MLlib's distributed evaluator."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    df = scored.select(F.col(score).cast("double").alias("s"), F.col(label).cast("double").alias("y"))
    if df.select("y").distinct().count() < 2:
        return None
    ev = BinaryClassificationEvaluator(rawPredictionCol="s", labelCol="y", metricName="areaUnderROC")
    return ev.evaluate(df)
