"""Boosted-tree classifiers and a pooled linear regressor on MLlib.

MLlib's gradient-boosted trees are binary, so a K-class model is K binary
one-vs-rest models whose positive-class probabilities are normalised to sum
to 1.  Training data is materialised once before fitting, and independent
fits (classes, folds, grid settings) run as concurrent Spark jobs from a
small thread pool, so a grid search keeps every core busy.

Parameter names follow common gradient-boosting usage: ``max_depth`` maps to
``maxDepth``, ``learning_rate`` to ``stepSize`` and ``n_trees`` to
``maxIter``.  ``min_child_weight`` is a minimum sum of loss hessians per
leaf; the logistic-loss hessian of one row is at most 1/4, so it becomes a
minimum of ``4 * min_child_weight`` rows per leaf (``minInstancesPerNode``).
With ``validation_fraction`` set, a hashed share of the training rows is
held back for early stopping, so ``n_trees`` is an upper bound and the fit
stops once the validation loss no longer improves.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier, LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortix.operators.split import stratified_folds
from cohortix.sources.storage import materialize, new_output_dir

FEATURES = "features"
#: Training rows that one task of a grid search takes on.
ROWS_PER_PARTITION = 50_000


@dataclass(frozen=True)
class TreeParams:
    max_depth: int = 5
    learning_rate: float = 0.1
    n_trees: int = 100
    min_child_weight: int = 1
    seed: int = 42
    validation_fraction: float = 0.2
    calibration_folds: int = 0


# MLlib's own defaults for boosted trees: 20 trees of depth 5, step 0.1, one row per leaf at least.
MLLIB_DEFAULTS = TreeParams(max_depth=5, learning_rate=0.1, n_trees=20, min_child_weight=0, validation_fraction=0.0)


def assemble(df: DataFrame, features: list[str], out: str = FEATURES) -> DataFrame:
    """Adds the feature vector column built from numeric ``features``."""
    cast = df.withColumns({f: F.col(f"`{f}`").cast("double") for f in features})
    return VectorAssembler(inputCols=features, outputCol=out, handleInvalid="keep").transform(cast)


def _classifier(label: str, params: TreeParams, suffix: str) -> GBTClassifier:
    est = GBTClassifier(
        featuresCol=FEATURES,
        labelCol=label,
        maxDepth=params.max_depth,
        stepSize=params.learning_rate,
        maxIter=params.n_trees,
        minInstancesPerNode=max(1, int(round(4 * params.min_child_weight))),
        seed=params.seed,
        predictionCol=f"_pred{suffix}",
    ).setProbabilityCol(f"_prob{suffix}").setRawPredictionCol(f"_raw{suffix}")
    if params.validation_fraction > 0:
        est = est.setValidationIndicatorCol("_validation")
    return est


def run_parallel(tasks: list[Callable[[], object]], threads: int = 4) -> list:
    """Runs independent Spark fits concurrently; results keep the order of ``tasks``."""
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(threads, len(tasks))) as pool:
        return list(pool.map(lambda t: t(), tasks))


@dataclass
class CalibratedTrees:
    """A boosted-tree model whose margin is mapped to a probability by Platt scaling.

    MLlib's boosted trees start from a tree fitted to the raw labels, so
    after a few rounds their probabilities are pulled toward 1/2 and rare
    classes look far likelier than they are.  A one-feature logistic
    regression of the label on the margin, fitted on rows the trees did not
    learn from (the early-stopping share, or each fold by the trees of the
    others when ``calibration_folds`` is set), restores calibrated
    probabilities; only its two coefficients reach the driver.
    """

    model: GBTClassificationModel
    slope: float
    intercept: float
    suffix: str

    def margin(self, scored: DataFrame) -> Column:
        return vector_to_array(F.col(f"_raw{self.suffix}"))[1]

    def positive(self, df: DataFrame, out: str) -> DataFrame:
        scored = self.model.transform(df)
        z = F.lit(self.slope) * self.margin(scored) + F.lit(self.intercept)
        return scored.withColumn(out, F.lit(1.0) / (F.lit(1.0) + F.exp(-z))).drop(
            f"_prob{self.suffix}", f"_raw{self.suffix}", f"_pred{self.suffix}"
        )


def fit_calibrated(
    data: DataFrame, label: str, params: TreeParams, suffix: str = "", calibrate: bool = True
) -> CalibratedTrees:
    """Fits boosted trees on ``data`` and a Platt scaling of their margin.

    Without ``calibrate`` the model keeps MLlib's own link, ``1 / (1 + exp(-2 m))``.
    """
    trees = _classifier(label, params, suffix).fit(data)
    if not calibrate:
        return CalibratedTrees(trees, 2.0, 0.0, suffix)

    def margins_of(model: GBTClassificationModel, rows: DataFrame) -> DataFrame:
        return model.transform(rows).select(F.col(label).cast("double").alias("_y"), vector_to_array(F.col(f"_raw{suffix}"))[1].alias("_m"))

    if params.calibration_folds:
        fold = F.pmod(F.xxhash64(F.lit(params.seed), vector_to_array(FEATURES)), F.lit(params.calibration_folds))
        folds = range(params.calibration_folds)
        fitted = run_parallel([lambda i=i: _classifier(label, params, suffix).fit(data.where(fold != i)) for i in folds])
        margins = reduce(DataFrame.unionByName, [margins_of(model, data.where(fold == i)) for i, model in zip(folds, fitted)])
    else:
        margins = margins_of(trees, data.where(F.col("_validation")) if "_validation" in data.columns else data)
    lr = LogisticRegression(featuresCol="_mv", labelCol="_y", regParam=0.0, standardization=False, maxIter=50)
    scaling = lr.fit(VectorAssembler(inputCols=["_m"], outputCol="_mv").transform(margins))
    return CalibratedTrees(trees, float(scaling.coefficients[0]), float(scaling.intercept), suffix)


@dataclass
class OneVsRestTrees:
    """K binary boosted-tree models, one per class, scored as normalised probabilities."""

    classes: list[int]
    models: list[CalibratedTrees]

    def probabilities(self, assembled: DataFrame, prefix: str = "p_class") -> DataFrame:
        """Adds ``<prefix><c>`` for each class (summing to 1) and ``predicted`` (most probable class)."""
        out = assembled
        raw = []
        for c, m in zip(self.classes, self.models):
            col = f"_pos{c}"
            out = m.positive(out, col)
            raw.append(F.col(col))
        total = sum(raw[1:], raw[0])
        k = float(len(self.classes))
        named = {
            f"{prefix}{c}": F.coalesce(F.try_divide(F.col(f"_pos{c}"), total), F.lit(1.0 / k))
            for c in self.classes
        }
        out = out.withColumns(named)
        best = F.greatest(
            *[F.struct(F.col(f"{prefix}{c}").alias("p"), F.lit(-c).alias("neg_class")) for c in self.classes]
        )
        return out.withColumn("predicted", (-best.getField("neg_class")).cast("int")).drop(
            *[f"_pos{c}" for c in self.classes]
        )


def tree_nodes(model: GBTClassificationModel, features: list[str]) -> DataFrame:
    """The trees of a boosted model as a table with one row per node.

    Rows whose feature value is at most ``threshold`` go to node ``left``, the others to
    ``right``; leaves have neither.  The model's margin is the sum over trees of
    ``weight`` times the ``prediction`` of the leaf reached.
    """
    spark = SparkSession.active()
    path = new_output_dir(spark, "tree_model")
    model.write().save(path)
    names = spark.createDataFrame(list(enumerate(features)), "index int, feature string")
    weights = spark.createDataFrame(list(enumerate(map(float, model.treeWeights))), "tree int, weight double")
    inner = F.col("nodeData.leftChild") >= 0
    nodes = spark.read.parquet(f"{path}/data").select(
        F.col("treeID").alias("tree"), F.col("nodeData.id").alias("node"), F.col("nodeData.split.featureIndex").alias("index"),
        F.when(inner, F.col("nodeData.split.leftCategoriesOrThreshold")[0]).alias("threshold"),
        F.when(inner, F.col("nodeData.leftChild")).alias("left"), F.when(inner, F.col("nodeData.rightChild")).alias("right"),
        F.col("nodeData.prediction").alias("prediction"), F.col("nodeData.rawCount").alias("rows"))
    return nodes.join(F.broadcast(names), "index", "left").join(F.broadcast(weights), "tree").select(
        "tree", "weight", "node", "feature", "threshold", "left", "right", "prediction", "rows")


def with_validation(train: DataFrame, params: TreeParams, key: str | None) -> DataFrame:
    """Marks a hashed share of training rows for early stopping when ``validation_fraction`` is set."""
    if params.validation_fraction <= 0:
        return train
    k = F.col(key) if key else F.monotonically_increasing_id()
    bucket = F.pmod(F.xxhash64(F.lit(params.seed + 1), k), F.lit(10000)) / F.lit(10000.0)
    return train.withColumn("_validation", bucket < F.lit(params.validation_fraction))


def fit_binary(train: DataFrame, label: str, params: TreeParams, key: str | None = None) -> CalibratedTrees:
    """One calibrated boosted-tree model of a 0/1 ``label`` on the assembled ``features`` column."""
    data = with_validation(train.withColumn(label, F.col(label).cast("double")), params, key)
    return fit_calibrated(data, label, params)


def binary_probability(model: CalibratedTrees, assembled: DataFrame, out: str) -> DataFrame:
    return model.positive(assembled, out)


def fit_one_vs_rest(
    train: DataFrame, label: str, classes: list[int], params: TreeParams, threads: int = 4, key: str | None = None
) -> OneVsRestTrees:
    """One binary model per class, fitted concurrently."""
    train = with_validation(train, params, key)

    def task(c: int):
        def run():
            data = train.withColumn(f"_is{c}", (F.col(label) == c).cast("double"))
            return fit_calibrated(data, f"_is{c}", params, str(c))

        return run

    return OneVsRestTrees(classes, run_parallel([task(c) for c in classes], threads))


def grid_search_accuracy(
    train: DataFrame,
    label: str,
    classes: list[int],
    key: str,
    grid: list[TreeParams],
    seed: int = 0,
    threads: int = 8,
) -> list[float]:
    """Mean held-out-fold accuracy of each setting over two class-stratified folds.

    All (setting, fold, class) fits run concurrently; only the small
    per-fold accuracy rows come back to the driver.  The search compares
    settings by accuracy alone, so its fits skip probability calibration.
    """
    # Exactly stratified folds, written once since every fit reads them.  Small
    # training tables get few partitions, as many short fits run side by side.
    parts = 1 + train.count() // ROWS_PER_PARTITION
    folded = materialize(stratified_folds(train, label, key, seed, 2).coalesce(parts))
    jobs = []
    for gi, params in enumerate(grid):
        for fold in (0, 1):
            for c in classes:
                jobs.append((gi, fold, c, params))

    def task(gi, fold, c, params):
        def run():
            data = folded.where(F.col("_fold") != fold).withColumn(f"_is{c}", (F.col(label) == c).cast("double"))
            return fit_calibrated(data, f"_is{c}", params, str(c), calibrate=False)

        return run

    models = run_parallel([task(*j) for j in jobs], threads)
    by_key = {(gi, fold, c): m for (gi, fold, c, _), m in zip(jobs, models)}

    def evaluate(gi, fold):
        def run():
            held = folded.where(F.col("_fold") == fold)
            ovr = OneVsRestTrees(classes, [by_key[(gi, fold, c)] for c in classes])
            acc = ovr.probabilities(held).agg(F.avg((F.col("predicted") == F.col(label)).cast("double"))).first()[0]
            return 0.0 if acc is None else acc

        return run

    accs = run_parallel([evaluate(gi, fold) for gi in range(len(grid)) for fold in (0, 1)], threads)
    return [(accs[2 * gi] + accs[2 * gi + 1]) / 2 for gi in range(len(grid))]


def fit_linear(train: DataFrame, label: str) -> LinearRegressionModel:
    """Least-squares linear regression with intercept on the assembled ``features`` column."""
    return LinearRegression(featuresCol=FEATURES, labelCol=label, predictionCol="_pred", solver="normal").fit(train)
