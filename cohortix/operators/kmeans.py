"""One-dimensional k-means as a sequence of small Spark aggregations.

The analytics cluster single measures (recency, frequency, revenue, spend,
tenure, charges).  In one dimension the rows reduce to their distinct values
with a weight, so each Lloyd round is one aggregation over that reduced,
cached table, and only the k centres of each measure reach the driver.
Several measures (or several k for one measure) are clustered together in one
long table, so each round is a single Spark job for all of them.

The result is deterministic:

* seeds are the best possible centres of a summary of at most 1,024 buckets per
  measure, found by dynamic programming, so an outlier does not take a group of
  its own unless that lowers the squared error;
* values are assigned by the midpoints between sorted centres;
* centres are exact decimal means, so repeated runs give identical centres;
* an emptied cluster is re-seeded with the value farthest from its centre, so
  a measure with at least k distinct values ends with k non-empty groups;
* iteration stops at a fixed point: every value is nearest its own group's
  mean (values exactly between two means may sit on either side).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EXACT = "decimal(38,6)"


@dataclass(frozen=True)
class Measure:
    """One clustering problem: a name, the value column and the number of clusters."""

    name: str
    column: str | Column
    k: int


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def weighted_values(df: DataFrame, measures: list[Measure]) -> DataFrame:
    """``(measure, value, weight)``: distinct non-NULL values of each measure with their row counts."""
    items = F.array(
        *[F.struct(F.lit(m.name).alias("measure"), _col(m.column).cast(EXACT).alias("value")) for m in measures]
    )
    return (
        df.select(F.explode(items).alias("item"))
        .select("item.measure", "item.value")
        .where(F.col("value").isNotNull())
        .groupBy("measure", "value")
        .agg(F.count(F.lit(1)).alias("weight"))
    )


def _per_measure(measure_names: list[str], exprs: dict[str, Column]) -> Column:
    out = None
    for name in measure_names:
        cond = F.col("measure") == F.lit(name)
        out = F.when(cond, exprs[name]) if out is None else out.when(cond, exprs[name])
    return out


def assign(value: str | Column, centres: list[float]) -> Column:
    """Zero-based index of the nearest of the sorted ``centres``, by midpoints (ties go lower)."""
    v = _col(value).cast("double")
    mids = [(a + b) / 2.0 for a, b in zip(centres, centres[1:])]
    if not mids:
        return F.lit(0)
    return sum((v > F.lit(m)).cast("int") for m in mids)


BUCKETS = 1024


def _summaries(values: DataFrame, names: list[str]) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Ascending mean and total weight of each filled bucket, at most BUCKETS + 1 per measure.

    Bucket borders are even on an inverse hyperbolic sine scale around the
    median: fine where values are dense, wider towards the tails.
    """
    v = F.col("value").cast("double")
    shape = {
        r["measure"]: r
        for r in values.groupBy("measure").agg(
            F.min(v).alias("lo"), F.max(v).alias("hi"), F.percentile_approx(v, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), 1000).alias("q")
        ).collect()
    }
    present = [n for n in names if n in shape]
    if not present:
        return {}
    bucket = {}
    for n in present:
        lo, hi, (q1, middle, q3) = shape[n]["lo"], shape[n]["hi"], shape[n]["q"]
        unit = (q3 - q1) or (hi - lo) or 1.0
        first, last = np.arcsinh((lo - middle) / unit), np.arcsinh((hi - middle) / unit)
        place = (F.asinh((v - F.lit(middle)) / F.lit(unit)) - F.lit(float(first))) / F.lit(float(last - first) or 1.0)
        bucket[n] = F.floor(place * BUCKETS).cast("int")
    rows = (
        values.groupBy("measure", _per_measure(present, bucket).alias("bucket"))
        .agg(F.sum(v * F.col("weight")).alias("s"), F.sum("weight").alias("w"))
        .collect()
    )
    out = {}
    for n in present:
        pairs = sorted((r["s"] / r["w"], r["w"]) for r in rows if r["measure"] == n)
        out[n] = np.array([p[0] for p in pairs]), np.array([p[1] for p in pairs], dtype=float)
    return out


def best_centres(values: np.ndarray, weights: np.ndarray, k: int) -> list[float]:
    """Means of the at most ``k`` runs of the ascending ``values`` with the least squared error."""
    n, k = len(values), min(k, len(values))
    shifted = values - np.average(values, weights=weights)
    w, s, q = (np.concatenate([[0.0], np.cumsum(x)]) for x in (weights, weights * shifted, weights * shifted**2))
    start, end = np.arange(n)[:, None], np.arange(1, n + 1)[None, :]
    mass = np.where(end > start, w[end] - w[start], 1.0)
    error = np.where(end > start, q[end] - q[start] - (s[end] - s[start]) ** 2 / mass, np.inf)  # of the run start..end-1
    least, cuts = error[0], []
    for _ in range(k - 1):
        total = np.concatenate([[np.inf], least[:-1]])[:, None] + error
        cuts.append(total.argmin(axis=0))
        least = total.min(axis=0)
    bounds = [n]
    for cut in reversed(cuts):
        bounds.append(int(cut[bounds[-1] - 1]))
    bounds = [*bounds, 0][::-1]
    return [float(np.average(values[a:b], weights=weights[a:b])) for a, b in zip(bounds, bounds[1:])]


def _lloyd_step(values: DataFrame, centres: dict[str, list[float]], names: list[str]):
    idx = _per_measure(names, {n: assign(F.col("value"), centres[n]) for n in names})
    rows = (
        values.where(F.col("measure").isin(names))
        .withColumn("cluster", idx)
        .groupBy("measure", "cluster")
        .agg(F.sum(F.col("value") * F.col("weight")).alias("s"), F.sum("weight").alias("w"))
        .collect()
    )
    stats: dict[str, dict[int, tuple]] = {n: {} for n in names}
    for r in rows:
        stats[r["measure"]][r["cluster"]] = (r["s"], r["w"])
    return stats


def _farthest_from_centre(values: DataFrame, name: str, centres: list[float], taken: list[float]) -> float | None:
    v = F.col("value").cast("double")
    idx = assign(F.col("value"), centres)
    centre = F.element_at(F.array(*[F.lit(c) for c in centres]), idx + 1)
    cand = values.where(F.col("measure") == name)
    if taken:
        cand = cand.where(~v.isin(taken))
    row = cand.agg(F.max_by(v, F.struct(F.abs(v - centre), -v)).alias("far")).first()
    return None if row is None else row["far"]


def fit_centres(df: DataFrame, measures: list[Measure]) -> dict[str, list[float]]:
    """Sorted cluster centres of each measure at a k-means fixed point.

    At most ``k`` centres are returned, fewer only when the measure has fewer
    distinct values.  A measure without values gets an empty list.  Each round is
    one aggregation over the distinct values, until no centre moves; it starts
    from the best centres of a summary of fixed size, so few rounds are needed.
    """
    values = weighted_values(df, measures).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        summaries = _summaries(values, [m.name for m in measures])
        centres: dict[str, list[float]] = {m.name: [] for m in measures}
        for m in measures:
            if m.name in summaries:
                found = best_centres(*summaries[m.name], m.k)
                while len(found) < m.k and (far := _farthest_from_centre(values, m.name, found, found)) is not None:
                    found = sorted([*found, far])
                centres[m.name] = found
        active = [n for n in centres if centres[n]]
        while active:
            stats = _lloyd_step(values, centres, active)
            moved = []
            for n in active:
                new = sorted(float(s / w) for s, w in stats[n].values())
                while len(new) < len(centres[n]) and (far := _farthest_from_centre(values, n, new, new)) is not None:
                    new = sorted([*new, far])
                if new != centres[n]:
                    moved.append(n)
                centres[n] = new
            active = moved
        return centres
    finally:
        values.unpersist()


def cluster_index(value: str | Column, centres: list[float], descending: bool = False) -> Column:
    """Cluster number of ``value``: 0 for the lowest centre, or for the highest when ``descending``."""
    if not centres:
        return F.lit(None).cast("int")
    idx = assign(value, centres)
    if descending:
        return (F.lit(len(centres) - 1) - idx).cast("int")
    return idx.cast("int")


def cluster_centre(value: str | Column, centres: list[float]) -> Column:
    """Mean of the cluster ``value`` belongs to (NULL when there are no centres)."""
    if not centres:
        return F.lit(None).cast("double")
    return F.element_at(F.array(*[F.lit(float(c)) for c in centres]), assign(value, centres) + 1)


def add_clusters(
    df: DataFrame, specs: list[tuple[str, int, bool]], suffix: str = "_cluster"
) -> DataFrame:
    """Adds ``<column><suffix>`` for each ``(column, k, descending)``: ordered 1-D k-means groups."""
    centres = fit_centres(df, [Measure(c, c, k) for c, k, _ in specs])
    return df.withColumns(
        {f"{c}{suffix}": cluster_index(c, centres[c], desc) for c, _, desc in specs}
    )


def within_cluster_sse(df: DataFrame, column: str, ks: list[int]) -> DataFrame:
    """``(k, groups, sse)``: squared error around group means for each k, all k fitted together."""
    centres = fit_centres(df, [Measure(f"k{k}", column, k) for k in ks])
    fitted = [k for k in ks if centres[f"k{k}"]]
    if not fitted:
        return df.sparkSession.createDataFrame([], "k int, groups int, sse double")
    v = F.col(column).cast("double")
    sums = df.where(F.col(column).isNotNull()).agg(
        *[F.sum(F.pow(v - cluster_centre(column, centres[f"k{k}"]), 2)).alias(f"sse_{k}") for k in fitted]
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(k).cast("int").alias("k"),
                F.lit(len(centres[f"k{k}"])).cast("int").alias("groups"),
                F.col(f"sse_{k}").cast("double").alias("sse"),
            )
            for k in fitted
        ]
    )
    return sums.select(F.explode(rows).alias("r")).select("r.k", "r.groups", "r.sse")
