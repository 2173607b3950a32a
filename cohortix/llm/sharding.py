"""Deals documents into shards of nearly equal bytes.

Sampled splitters: a sample in which a row's chance grows with its size gives
quantiles of the bytes by key, and these cut the key space into ranges.  A range
that turns out overfull, as when one text holds a third of all rows, is divided
again: texts too common to stay together by document, all others by text.  Running
totals inside the ranges then place every row.
"""

from __future__ import annotations

import math
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortix.sources.storage import materialize

ROW_OVERHEAD = 16
RANGES_PER_SHARD = 4
ROWS_PER_RANGE = 1_000_000
SAMPLES_PER_RANGE = 16
#: Copies of a text stay in one shard while they fill no more than this share of it.
GROUP_SHARE = 0.05


def choose_splitters(keys: np.ndarray, weights: np.ndarray, ranges: int) -> np.ndarray:
    """At most ``ranges - 1`` ascending keys that cut the weighted sample into equal parts."""
    if not len(keys):
        return np.zeros(0, np.int64)
    order = np.argsort(keys, kind="stable")
    reached = np.cumsum(weights[order])
    cuts = np.searchsorted(reached, reached[-1] * np.arange(1, ranges) / ranges)
    return np.unique(keys[order][cuts])


def shard_by_bytes(docs: DataFrame, shards: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document with its shard and its place there.

    Columns: the id, ``size`` (UTF-8 bytes and a fixed row overhead; a null text
    has none), ``text_crc32``, ``shard`` from 0 and ``slot``, gapless from 0 in
    each shard.  Copies of a text lie next to each other, in one shard unless
    they would unbalance it.  Other columns are ignored; repeated rows are placed
    each; an empty table gives no rows.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = materialize(docs.select(
        F.col(id_column).alias("id"), (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("key"),
        F.xxhash64(F.lit("spread"), F.col(id_column)).alias("spread")))
    count, total = rows.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    ranges = max(RANGES_PER_SHARD * shards, math.ceil(count / ROWS_PER_RANGE))

    least = max(total / (ranges * SAMPLES_PER_RANGE), 1)  # bytes that one sampled row stands for
    chance = F.pmod("spread", F.lit(1 << 32)) / float(1 << 32)
    sample = rows.where(chance < F.col("size") / least).select("key", F.greatest("size", F.lit(least)).alias("w")).toPandas()
    splitters = choose_splitters(sample["key"].to_numpy(np.int64), sample["w"].to_numpy(float), ranges)

    @F.pandas_udf("int")
    def range_of(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(splitters, keys.to_numpy(), side="left").astype("int32"))

    spark = docs.sparkSession
    ranged = rows.withColumn("range", range_of("key"))
    limit = max(2 * total / ranges, 1)
    measured = ranged.groupBy("range").agg(F.sum("size").alias("bytes")).collect()  # a row per range
    parts = spark.createDataFrame([(r["range"], math.ceil(r["bytes"] / limit)) for r in measured], "range int, parts int")
    parted = ranged.join(F.broadcast(parts), "range")
    shard_bytes = max(total / shards, 1)
    common = [r["key"] for r in parted.where("parts > 1").groupBy("key").agg(F.sum("size").alias("bytes"))
              .where(F.col("bytes") > GROUP_SHARE * shard_bytes).collect()]  # fewer than shards / GROUP_SHARE
    divider = F.when(F.col("key").isin(common), F.shiftright("spread", 32)).otherwise(F.xxhash64("key"))
    cells = parted.withColumn("part", F.pmod(divider, F.col("parts")))

    sizes = sorted(cells.groupBy("range", "part").agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).collect())
    before = zip(accumulate([r["bytes"] for r in sizes], initial=0), accumulate([r["n"] for r in sizes], initial=0))
    offsets = spark.createDataFrame([(r["range"], r["part"], b, n) for r, (b, n) in zip(sizes, before)],
                                    "range int, part long, bytes_before long, rows_before long")

    cell = Window.partitionBy("range", "part").orderBy("key", "id")
    copies = Window.partitionBy("range", "part", "key")
    start = F.col("bytes_before") + F.sum("size").over(cell.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    placed = (
        cells.join(F.broadcast(offsets), ["range", "part"])
        .withColumns({"start": start, "row": F.col("rows_before") + F.row_number().over(cell)})
        .withColumns({"group_start": F.min("start").over(copies), "group_bytes": F.sum("size").over(copies)})
        .withColumn("at", F.when(F.col("group_bytes") <= GROUP_SHARE * shard_bytes, F.col("group_start")).otherwise(F.col("start")))
        .withColumn("shard", F.least(F.floor(F.col("at") / shard_bytes), F.lit(shards - 1)).cast("int"))
    )
    first = placed.groupBy("shard").agg(F.min("row").alias("first_row"))
    return placed.join(F.broadcast(first), "shard").select(
        F.col("id").alias(id_column), "size", "text_crc32", "shard", (F.col("row") - F.col("first_row")).alias("slot"))
