"""Reproducible random splits that depend on a key and a seed only."""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from cohortix.sources.storage import materialize


def holdout_flag(key: str | Column, seed: int, fraction: float) -> Column:
    """True for rows in the test set.

    The first 32 bits of md5("<seed>:<key>") as a fraction of 2^32 fall below
    ``fraction`` for test rows, so membership does not change with row order,
    partitioning or reruns, and repeated rows with one key stay together.
    """
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    bucket = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(float(2**32))
    return bucket < F.lit(float(fraction))


def stratified_folds(df, label: str, key: str, seed: int, k: int = 2):
    """Adds ``_fold`` (0..k-1): each class's rows are dealt round-robin in a seeded hash order.

    Every class then splits across the folds as evenly as possible (counts
    differ by at most one).  The rank of a row within its class is found
    without gathering a class in one task: rows are range-partitioned by
    (class, hash), ranked inside each partition, and offset by the counts of
    the same class in earlier partitions (one small row per partition and
    class comes back to the driver for that).
    """
    spark = df.sparkSession
    h = F.xxhash64(F.lit(seed), F.col(key))
    ordered = df.withColumn("_h", h).repartitionByRange(F.col(label), F.col("_h"), F.col(key))
    local = ordered.withColumn("_pid", F.spark_partition_id())
    within = Window.partitionBy("_pid", label).orderBy("_h", key)
    # Written once: a second run could draw other range bounds, and the counts below would not fit its partitions.
    ranked = materialize(local.withColumn("_r", F.row_number().over(within) - 1))
    counts = sorted(
        ((r["_pid"], r[label], r["_c"]) for r in ranked.groupBy("_pid", label).agg(F.count(F.lit(1)).alias("_c")).collect()),
        key=lambda r: r[0],
    )
    seen: dict = {}
    offsets = []
    for pid, cls, c in counts:
        offsets.append((pid, cls, seen.get(cls, 0)))
        seen[cls] = seen.get(cls, 0) + c
    label_type = df.schema[label].dataType.simpleString()
    table = spark.createDataFrame(offsets, f"_pid int, {label} {label_type}, _off bigint")
    table = table.withColumnsRenamed({"_pid": "_of_pid", label: "_of_label"})
    same = (F.col("_pid") == F.col("_of_pid")) & F.col(label).eqNullSafe(F.col("_of_label"))
    return (
        ranked.join(F.broadcast(table), same)
        .withColumn("_fold", F.pmod(F.col("_off") + F.col("_r"), F.lit(k)).cast("int"))
        .drop("_h", "_pid", "_r", "_off", "_of_pid", "_of_label")
    )
