"""Ranks over a whole table without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortix.sources.storage import materialize


def with_rank(df: DataFrame, order: list[Column], out: str = "rank") -> DataFrame:
    """Adds each row's place from 1 in the given order, which should leave no ties.

    Rows are range-partitioned and ranked inside each partition; the sizes of the
    partitions before it, one number each, complete the rank.
    """
    # Written once: a second run could draw other range bounds, and the sizes would not fit its partitions.
    placed = materialize(df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()))
    before, offsets = 0, []
    for part, size in sorted(placed.groupBy("_part").count().collect()):
        offsets.append((part, before))
        before += size
    table = df.sparkSession.createDataFrame(offsets, "_part int, _before bigint")
    inside = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    return placed.withColumn("_inside", inside).join(F.broadcast(table), "_part").withColumn(
        out, F.col("_before") + F.col("_inside")).drop("_part", "_before", "_inside")
