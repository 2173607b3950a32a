"""The offer that raises each recipient's chance of buying most.

One logistic model holds every attribute three times: on its own, and again for
recipients of each of the two offers.  Asking it about the same recipient with another
offer gives the chance under that offer.  The recipients are split in two halves, and
each half is judged by the model of the other.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortix.operators.encoding import fit_vocabulary, indicators
from cohortix.operators.split import holdout_flag
from cohortix.plans.campaign import CONTROL, ORDER_VALUE
from cohortix.sources.storage import materialize

OFFERS = {"discount": "Discount", "bogo": "Buy One Get One"}
NUMBERS = ["recency", "used_discount", "used_bogo", "is_referral"]
TEXTS = ["zip_code", "channel"]
PENALTY = 0.001


def _attributes(recipients: DataFrame) -> tuple[DataFrame, list[str]]:
    """Recipients with their attributes as numbers, and the names of those; a missing value has an indicator of its own."""
    known = recipients.withColumn("past_spend", F.log1p(F.greatest(F.col("history").cast("double"), F.lit(0.0))))
    numbers = [*NUMBERS, "past_spend"]
    known = known.withColumns({t: F.coalesce(t, F.lit("(missing)")) for t in TEXTS})
    levels = fit_vocabulary(known, TEXTS).levels
    columns = {f"x_{n}": F.coalesce(F.col(n).cast("double"), F.lit(0.0)) for n in numbers}
    columns |= {f"x_{n}_missing": F.col(n).isNull().cast("double") for n in numbers}
    columns["x_used_both"] = F.coalesce((F.col("used_discount") * F.col("used_bogo")).cast("double"), F.lit(0.0))
    for text in TEXTS:
        columns |= {f"x_{text}_{i}": c.cast("double") for i, c in enumerate(indicators(text, levels[text]))}
    return known.select("row_id", "offer", "conversion", *[c.alias(n) for n, c in columns.items()]), list(columns)


def _under_offer(rows: DataFrame, attributes: list[str], offer: Column) -> DataFrame:
    """Rows with the features they would have if they had received ``offer``."""
    assembled = rows.withColumn("x_any", F.lit(1.0))
    parts = list(attributes)
    for short, name in OFFERS.items():
        given = F.coalesce((offer == name).cast("double"), F.lit(0.0))
        crossed = {f"{short}_{a}": F.col(a) * given for a in ["x_any", *attributes]}
        assembled = assembled.withColumns(crossed)
        parts += crossed
    out = VectorAssembler(inputCols=parts, outputCol="features").transform(assembled)
    return out.drop("x_any", *[p for p in parts if p not in attributes])


def best_offer(recipients: DataFrame, seed: int = 56, order_value: float = ORDER_VALUE) -> DataFrame:
    """For each recipient the chance of buying under every offer, the best offer and what it is expected to earn.

    Repeated rows of one recipient count once.  Recipients with an unknown
    outcome teach the model nothing but get an offer too.  Where a half has no
    known outcome to learn from, chances are null and the answer is no offer.
    """
    attributes, names = _attributes(recipients.dropDuplicates(["row_id"]))
    rows = materialize(attributes.withColumn("half", F.coalesce(holdout_flag("row_id", seed, 0.5), F.lit(False))))
    chances = {"p_none": CONTROL} | {f"p_{short}": name for short, name in OFFERS.items()}

    def judged(half: Column) -> DataFrame:
        train = rows.where(~half & F.col("conversion").isNotNull())
        scored = rows.where(half)
        if train.isEmpty():
            return scored.select("row_id", "offer", "conversion", *[F.lit(None).cast("double").alias(p) for p in chances])
        model = LogisticRegression(labelCol="conversion", regParam=PENALTY).fit(_under_offer(train, names, F.col("offer")))
        for column, offer in chances.items():
            model.setProbabilityCol(f"{column}_all")
            asked = model.transform(_under_offer(scored, names, F.lit(offer)))
            scored = asked.withColumn(column, vector_to_array(f"{column}_all")[1]).drop(
                "features", "rawPrediction", "prediction", f"{column}_all")
        return scored.select("row_id", "offer", "conversion", *chances)

    both = judged(F.col("half")).unionByName(judged(~F.col("half")))
    uplift = F.greatest("p_discount", "p_bogo") - F.col("p_none")
    better = F.when(F.col("p_discount") >= F.col("p_bogo"), OFFERS["discount"]).otherwise(OFFERS["bogo"])
    return both.withColumn("uplift", uplift).select(
        "*", F.when(F.col("uplift") > 0, better).otherwise(CONTROL).alias("best_offer"),
        F.when(F.col("uplift") > 0, F.col("uplift") * order_value).otherwise(0.0).alias("expected_revenue"))
