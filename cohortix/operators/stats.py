"""Descriptive statistics as single aggregations."""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortix.functions.expressions import pearson
from cohortix.operators.quantiles import exact_quantiles, join_groups, whole_table_quantiles
from cohortix.sources.storage import materialize


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def describe_by(df: DataFrame, key: str | list[str], value: str | Column, exact: bool = True) -> DataFrame:
    """Count, mean, sample std, min, quartiles (linear interpolation) and max of ``value`` per group.

    Exact quartiles come from the two-pass operator in
    :mod:`cohortix.operators.quantiles`, which never holds a whole group in
    one task; ``exact=False`` uses the quantile sketch alone.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if exact:
        # The moments and the two quantile passes all read this one projection.
        df = materialize(df.select(*keys, _col(value).cast("double").alias("_value")))
        value = "_value"
    v = _col(value).cast("double")
    moments = df.groupBy(*keys).agg(
        F.count(v).alias("count"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
        *([] if exact else [F.percentile_approx(v, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), 10000).alias("q")]),
    )
    if exact:
        qs = exact_quantiles(df, keys, value, [0.25, 0.5, 0.75]).select(*keys, "q")
        moments = join_groups(moments, qs, keys, "left")
    return moments.select(
        *keys,
        "count",
        "mean",
        "std",
        "min",
        F.col("q")[0].cast("double").alias("q25"),
        F.col("q")[1].cast("double").alias("q50"),
        F.col("q")[2].cast("double").alias("q75"),
        "max",
    )


def correlation_pairs(df: DataFrame, columns: list[str]) -> DataFrame:
    """``(x, y, r)`` for every ordered pair of ``columns``, from one aggregation."""
    pairs = [(a, b) for a in columns for b in columns]
    wide = df.agg(*[pearson(F.col(a).cast("double"), F.col(b).cast("double")).alias(f"{a}|{b}") for a, b in pairs])
    items = F.array(
        *[F.struct(F.lit(a).alias("x"), F.lit(b).alias("y"), F.col(f"`{a}|{b}`").alias("r")) for a, b in pairs]
    )
    return wide.select(F.explode(items).alias("p")).select("p.x", "p.y", "p.r")


def target_correlations(df: DataFrame, features: list[str], target: str) -> DataFrame:
    """``(feature, r)``: Pearson correlation of each feature with ``target``, from one aggregation."""
    y = F.col(target).cast("double")
    wide = df.agg(*[pearson(F.col(f"`{c}`").cast("double"), y).alias(f"r{i}") for i, c in enumerate(features)])
    items = F.array(
        *[F.struct(F.lit(c).alias("feature"), F.col(f"r{i}").alias("r")) for i, c in enumerate(features)]
    )
    return wide.select(F.explode(items).alias("p")).select("p.feature", "p.r")


def freedman_diaconis_histogram(
    df: DataFrame, value: str | Column, max_bins: int = 50, bins: int | None = None
) -> DataFrame:
    """Equal-width histogram whose bin count follows the Freedman-Diaconis rule, or is fixed.

    ``h = 2 * IQR / n^(1/3)``; bins = ceil((max - min) / h), or floor(sqrt(n))
    when h is 0, clamped to [1, max_bins].  A given ``bins`` (10 is the usual
    default of plotting tools) replaces the rule.  Bins are closed below and
    open above except the last, which holds the maximum.  Empty bins are
    emitted.  The bin grid is generated inside Spark from the one-row
    statistics.
    """
    v = _col(value).cast("double")
    vals = df.select(v.alias("v")).where(F.col("v").isNotNull())
    spark = df.sparkSession
    # One row of statistics (count, range, quartiles) comes to the driver; the
    # bin count follows from it and the counting pass uses it as literals.
    row = vals.agg(F.count("v").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    n, lo, hi = row["n"], row["lo"], row["hi"]
    if not n:
        return spark.createDataFrame([], "bin int, lower double, upper double, count bigint")
    if bins is None:
        q1, q3 = whole_table_quantiles(vals, "v", [0.25, 0.75])[1]
        h = 2.0 * (q3 - q1) / float(n) ** (1.0 / 3.0)
        raw = math.ceil((hi - lo) / h) if h > 0 else math.floor(math.sqrt(n))
    else:
        raw = int(bins)
    nbins = int(min(max(raw, 1), max_bins))
    width = (hi - lo) / nbins
    bin_of = (
        F.least(F.floor((F.col("v") - F.lit(lo)) * F.lit(nbins) / F.lit(hi - lo)).cast("int") + 1, F.lit(nbins))
        if hi > lo
        else F.lit(nbins)
    )
    counts = vals.select(bin_of.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    grid = spark.range(1, nbins + 1).select(
        F.col("id").cast("int").alias("bin"),
        (F.lit(lo) + (F.col("id") - 1) * F.lit(width)).alias("lower"),
        F.when(F.col("id") == nbins, F.lit(hi)).otherwise(F.lit(lo) + F.col("id") * F.lit(width)).alias("upper"),
    )
    return grid.join(counts, "bin", "left").select(
        F.col("bin").cast("int"),
        F.col("lower").cast("double"),
        F.col("upper").cast("double"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )


def equal_width_histogram(df: DataFrame, value: str, bins: int = 10) -> DataFrame:
    """``bins`` equal bins from the smallest to the largest value; a value on an edge belongs to the upper bin.

    When all values are equal, the range is one unit around them.
    """
    v = F.col(value).cast("double")
    low, high = df.agg(F.min(v), F.max(v)).first()
    if low is None:
        return df.sparkSession.createDataFrame([], "bin int, lower double, upper double, count bigint")
    if low == high:
        low, high = low - 0.5, high + 0.5
    place = F.least(F.floor((v - low) * bins / (high - low)) + 1, F.lit(bins)).cast("int")
    counts = df.where(v.isNotNull()).groupBy(place.alias("bin")).count()
    edges = [low + i * (high - low) / bins for i in range(bins)] + [high]
    grid = df.sparkSession.createDataFrame([(i + 1, edges[i], edges[i + 1]) for i in range(bins)], "bin int, lower double, upper double")
    return grid.join(counts, "bin", "left").select("bin", "lower", "upper", F.coalesce("count", F.lit(0).cast("bigint")).alias("count"))


def describe_clusters(df: DataFrame, clusters: dict[str, str], group: str) -> DataFrame:
    """Statistics of several measures within their own clusters; ``clusters`` maps each measure to its cluster column."""
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(c).alias(group), F.col(m).cast("double").alias("value")) for m, c in clusters.items()])))
    return describe_by(long, ["measure", group], "value")


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """``(x, y, r)`` for every ordered pair of many ``columns`` without NULLs, from one pass over their vectors.

    ``r`` is NULL when either column is constant or there are fewer than two rows.
    """
    values = df.select(*[F.col(f"`{c}`").cast("double").alias(c) for c in columns])
    ranges = values.agg(F.count(F.lit(1)), *[F.min(f"`{c}`") < F.max(f"`{c}`") for c in columns]).first()
    varies = [bool(v) for v in ranges[1:]]
    if ranges[0] < 2:
        matrix = np.full((len(columns), len(columns)), np.nan)
    else:
        matrix = Correlation.corr(VectorAssembler(inputCols=columns, outputCol="v").transform(values), "v").first()[0].toArray()
    rows = [(x, y, float(np.clip(matrix[i, j], -1, 1)) if varies[i] and varies[j] else None)
            for i, x in enumerate(columns) for j, y in enumerate(columns)]
    return df.sparkSession.createDataFrame(rows, "x string, y string, r double")
