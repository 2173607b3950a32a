"""As-of joins: each row with the latest earlier entry of another table.

The time line is cut into days, and rows and entries of one key and day meet in
one window, where a running ``last`` carries the latest entry forward.  Each day
starts with the latest entry of the days before, so no window needs to see more
than its day.  The work is linear in rows and entries, and a key that holds a
large share of all rows is spread over as many windows as it has days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_CARRIED, _ENTRY, _ROW = 0, 1, 2


def with_latest(rows: DataFrame, entries: DataFrame, key: str, row_time: str, entry_time: str, value: str | Column,
                order: str, out: str) -> DataFrame:
    """``rows`` with ``out``: the value of the latest entry of the same key at or before the row's time.

    Of entries at the same time, the one with the largest ``order`` counts.  Every
    row comes back exactly once, with NULL where no entry is early enough or its key
    or time is NULL.  Entries without a key, time or value are ignored.
    """
    value = F.col(value) if isinstance(value, str) else value
    last_day = rows.agg(F.max(F.to_date(row_time))).first()[0]
    if last_day is None:  # no row has a time
        return rows.withColumn(out, F.lit(None).cast(entries.select(value).schema[0].dataType))
    placed = entries.select(F.col(key).alias("key"), F.to_date(entry_time).alias("day"), F.col(entry_time).alias("at"),
                            F.col(order).alias("order"), value.alias("value")).dropna(subset=["key", "at", "value"])

    # The last entry of a day opens every later day up to the next one with entries: at most one row per key and day.
    closing = placed.groupBy("key", "day").agg(F.max_by("value", F.struct("at", "order")).alias("value"))
    next_day = F.lead("day").over(Window.partitionBy("key").orderBy("day"))
    until = F.coalesce(next_day, F.lit(last_day))
    carried = closing.select("key", "value", "day", until.alias("until")).where(F.col("day") < F.col("until")).select(
        "key", F.explode(F.sequence(F.date_add("day", 1), F.col("until"))).alias("day"), "value")

    nothing = F.lit(None)
    order_type, time_type = placed.schema["order"].dataType, placed.schema["at"].dataType
    row = F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row")
    complete = F.col(key).isNotNull() & F.col(row_time).isNotNull()
    timeline = (
        rows.where(complete).select(F.col(key).alias("key"), F.to_date(row_time).alias("day"), F.col(row_time).cast(time_type).alias("at"),
                                    nothing.cast(order_type).alias("order"), nothing.cast(placed.schema["value"].dataType).alias("value"),
                                    row, F.lit(_ROW).alias("kind"))
        .unionByName(placed.withColumn("kind", F.lit(_ENTRY)), allowMissingColumns=True)
        .unionByName(carried.withColumn("kind", F.lit(_CARRIED)).withColumn("at", F.col("day").cast(time_type)), allowMissingColumns=True)
    )
    so_far = Window.partitionBy("key", "day").orderBy("at", "kind", "order").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = timeline.withColumn("value", F.last("value", ignorenulls=True).over(so_far)).where(F.col("kind") == _ROW)
    unplaced = rows.where(~complete).withColumn(out, nothing.cast(placed.schema["value"].dataType))
    return found.select("row.*", F.col("value").alias(out)).unionByName(unplaced)
