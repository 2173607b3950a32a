"""Exact quantiles without holding a whole group in one task.

Spark's exact ``percentile`` keeps every distinct value of a group in one
hash map, so a group with hundreds of millions of customers lands in one
task's memory.  This operator gives the same answer (linear interpolation
between the order statistics at ``(n - 1) * p``) in two distributed passes:

1. per group, the row count and a quantile sketch (``percentile_approx``,
   rank error at most n / accuracy) bracket each target rank between two
   values ``lo <= hi`` a few sketch errors apart;
2. one pass counts the values below each ``lo`` and reduces the values inside
   each bracket to (value, count) pairs; a running count over those pairs,
   partitioned by group and bracket, finds the exact order statistics.

A bracket holds about ``2 * margin * n`` rows however large the group, and
equal values collapse to one pair, so no task sees a whole group.  Should a
bracket ever miss its target rank, that group falls back to the in-memory
exact aggregate, so the answer is exact in every case.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortix.sources.storage import materialize


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _brackets(probs: list[float], accuracy: int) -> tuple[list[float], list[float]]:
    margin = 4.0 / accuracy
    return [max(0.0, p - margin) for p in probs], [min(1.0, p + margin) for p in probs]


def join_groups(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Joins on ``keys`` with NULL equal to NULL, keeping the keys once."""
    other = right.withColumnsRenamed({k: f"_right_{k}" for k in keys})
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_right_{k}")) for k in keys])
    return left.join(other, same, how).drop(*[f"_right_{k}" for k in keys])


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str | Column,
    probs: Sequence[float],
    accuracy: int = 10000,
    max_broadcast_groups: int = 100_000,
) -> DataFrame:
    """``keys..., n, q``: the count and the exact quantiles (array, in ``probs`` order) per group.

    The per-group bounds are written to the shared checkpoint folder and
    counted; up to ``max_broadcast_groups`` groups they are broadcast to the
    rows, so rows are never shuffled by a (possibly hot) group key.  With no
    keys the whole table is one group: see :func:`whole_table_quantiles`.
    A NULL key is a group like any other.
    """
    keys = list(keys)
    if not keys:
        qs = whole_table_quantiles(df, value, probs, accuracy)
        schema = "n bigint, q array<double>"
        rows = [] if qs is None else [(qs[0], qs[1])]
        return df.sparkSession.createDataFrame(rows, schema)
    probs = [float(p) for p in probs]
    m = len(probs)
    data = df.select(*keys, _col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    lo_p, hi_p = _brackets(probs, accuracy)
    stats = materialize(
        data.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("_n"),
            F.percentile_approx("_v", F.array(*map(F.lit, lo_p)), accuracy).alias("_lo"),
            F.percentile_approx("_v", F.array(*map(F.lit, hi_p)), accuracy).alias("_hi"),
        )
    )
    few = stats.count() <= max_broadcast_groups

    def small(d: DataFrame) -> DataFrame:
        return F.broadcast(d) if few else d

    joined = join_groups(data, small(stats), keys)
    below = joined.groupBy(*keys).agg(*[F.count_if(F.col("_v") < F.col("_lo")[j]).alias(f"_b{j}") for j in range(m)])
    brackets = F.array(
        *[F.struct(F.lit(j).alias("j"), F.col("_lo")[j].alias("lo"), F.col("_hi")[j].alias("hi")) for j in range(m)]
    )
    inside = (
        joined.select(*keys, "_v", F.explode(brackets).alias("_br"))
        .where((F.col("_v") >= F.col("_br.lo")) & (F.col("_v") <= F.col("_br.hi")))
        .groupBy(*keys, F.col("_br.j").alias("_j"), "_v")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    running = Window.partitionBy(*keys, "_j").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    cum = inside.withColumn("_upto", F.sum("_c").over(running)).withColumn("_from", F.col("_upto") - F.col("_c"))

    pos = [(F.col("_n") - 1).cast("double") * F.lit(p) for p in probs]
    targets = join_groups(stats, below, keys).select(
        *keys,
        "_n",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(j).alias("_j"),
                        (F.floor(pos[j]) - F.col(f"_b{j}")).alias("_r0"),
                        (F.ceil(pos[j]) - F.col(f"_b{j}")).alias("_r1"),
                        (pos[j] - F.floor(pos[j])).alias("_frac"),
                    )
                    for j in range(m)
                ]
            )
        ).alias("_t"),
    ).select(*keys, "_n", "_t.*")
    # The order statistic of bracket rank r is the value whose run of equal values covers r.
    covers0 = (F.col("_from") <= F.col("_r0")) & (F.col("_r0") < F.col("_upto"))
    covers1 = (F.col("_from") <= F.col("_r1")) & (F.col("_r1") < F.col("_upto"))
    picked = (
        join_groups(cum, targets, [*keys, "_j"])
        .groupBy(*keys, "_j", "_n", "_r0", "_r1", "_frac")
        .agg(F.min(F.when(covers0, F.col("_v"))).alias("_v0"), F.min(F.when(covers1, F.col("_v"))).alias("_v1"))
        .withColumn(
            "_q",
            F.when(F.col("_r0") == F.col("_r1"), F.col("_v0")).otherwise(
                F.col("_v0") + F.col("_frac") * (F.col("_v1") - F.col("_v0"))
            ),
        )
    )
    per_group = picked.groupBy(*keys, "_n").agg(
        F.sort_array(F.collect_list(F.struct("_j", "_q"))).alias("_qs"),
        F.count_if(F.col("_q").isNull()).alias("_missing"),
        F.count(F.lit(1)).alias("_found"),
    )
    ok = materialize(
        per_group.where((F.col("_missing") == 0) & (F.col("_found") == m)).select(
            *keys, F.col("_n").alias("n"), F.transform("_qs", lambda s: s["_q"]).alias("q")
        )
    )
    # Safety net: a group whose brackets missed (never expected) uses the in-memory exact aggregate.
    # Both sides are one row per group, so the check is cheap, and the rows are only rescanned if needed.
    missed = join_groups(stats.select(*keys), ok.select(*keys), keys, "left_anti")
    if missed.limit(1).count() == 0:
        return ok
    fallback = (
        join_groups(data, small(missed), keys, "left_semi")
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"), F.percentile("_v", F.array(*[F.lit(p) for p in probs])).alias("q"))
    )
    return ok.unionByName(fallback)


def whole_table_quantiles(
    df: DataFrame, value: str | Column, probs: Sequence[float], accuracy: int = 10000
) -> tuple[int, list[float]] | None:
    """``(n, [q...])`` over the whole table, or None when it has no values.

    The same two passes as :func:`exact_quantiles`, with the single group's
    bounds and counts carried as literals: three aggregations and one small
    bracket window, each returning a handful of numbers to the driver.
    """
    probs = [float(p) for p in probs]
    data = df.select(_col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    lo_p, hi_p = _brackets(probs, accuracy)
    first = data.agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("_v", F.array(*map(F.lit, lo_p)), accuracy).alias("lo"),
        F.percentile_approx("_v", F.array(*map(F.lit, hi_p)), accuracy).alias("hi"),
    ).first()
    n = first["n"]
    if not n:
        return None
    lo, hi = first["lo"], first["hi"]
    below = data.agg(*[F.count_if(F.col("_v") < F.lit(lo[j])).alias(f"b{j}") for j in range(len(probs))]).first()
    ranks = []
    for j, p in enumerate(probs):
        pos = (n - 1) * p
        r0, r1 = math.floor(pos), math.ceil(pos)
        ranks.append((j, r0 - below[f"b{j}"], r1 - below[f"b{j}"], pos - r0))
    inside = (
        data.select(
            "_v",
            F.explode(F.array(*[F.struct(F.lit(j).alias("j"), F.lit(lo[j]).alias("lo"), F.lit(hi[j]).alias("hi"))
                                for j in range(len(probs))])).alias("_br"),
        )
        .where((F.col("_v") >= F.col("_br.lo")) & (F.col("_v") <= F.col("_br.hi")))
        .groupBy(F.col("_br.j").alias("_j"), "_v")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    running = Window.partitionBy("_j").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    cum = inside.withColumn("_upto", F.sum("_c").over(running)).withColumn("_from", F.col("_upto") - F.col("_c"))
    wanted = None
    for j, r0, r1, _ in ranks:
        for r in (r0, r1):
            cond = (F.col("_j") == j) & (F.col("_from") <= r) & (F.lit(r) < F.col("_upto"))
            wanted = cond if wanted is None else wanted | cond
    hits = cum.where(wanted).select("_j", "_v", "_from", "_upto").collect()

    def at(j: int, r: int) -> float | None:
        for h in hits:
            if h["_j"] == j and h["_from"] <= r < h["_upto"]:
                return h["_v"]
        return None

    out = []
    for j, r0, r1, frac in ranks:
        v0, v1 = at(j, r0), at(j, r1)
        if v0 is None or v1 is None:
            # Safety net (never expected): the in-memory exact aggregate.
            row = data.agg(F.percentile("_v", F.array(*[F.lit(p) for p in probs])).alias("q")).first()
            return n, list(row["q"])
        out.append(v0 if r0 == r1 else v0 + frac * (v1 - v0))
    return n, out


def exact_quantile_values(df: DataFrame, value: str | Column, probs: Sequence[float]) -> Column:
    """The exact whole-table quantiles as an array literal (NULLs when the table has no values)."""
    res = whole_table_quantiles(df, value, probs)
    if res is None:
        return F.array(*[F.lit(None).cast("double") for _ in probs])
    return F.array(*[F.lit(float(q)) for q in res[1]])
