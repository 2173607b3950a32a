"""Selects rows by a list of ids without shuffling the whole table.

The list becomes a bitmap of fixed size, broadcast as 64-bit words.  Rows that the
bitmap rules out are settled on the spot; only the others, few unless the list is
long, are joined with it.  All of it is Spark SQL: a filter in Python would hold a
second process for every task that runs Python anyway.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 1 << 25
WORD_BITS = 64


def _place(column: str) -> tuple[Column, Column]:
    """The word of the bitmap in which an id has its bit, and the bit in that word."""
    bit = F.pmod(F.xxhash64(column), F.lit(FILTER_BITS))
    return F.floor(bit / WORD_BITS), (bit % WORD_BITS).cast("int")


def _marked(rows: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """The rows with ``_held``: true for every id in ``ids``, and for few others."""
    word, bit = _place(column)
    words = ids.select(word.alias("_word"), F.call_function("shiftleft", F.lit(1).cast("bigint"), bit).alias("_bit")).groupBy("_word").agg(
        F.bit_or("_bit").alias("_bits"))
    found = rows.withColumn("_word", word).join(F.broadcast(words), "_word", "left")
    return found.select(*rows.columns, F.coalesce(F.getbit("_bits", bit) == 1, F.lit(False)).alias("_held"))


def may_hold(rows: DataFrame, ids: DataFrame, column: str = "id") -> DataFrame:
    """All rows whose id is in ``ids``, and few others."""
    return _marked(rows, ids, column).where("_held").drop("_held")


def only_ids(rows: DataFrame, ids: DataFrame, column: str = "id") -> DataFrame:
    """The rows whose id is in ``ids``, a table of that one column."""
    return may_hold(rows, ids, column).join(ids, column, "left_semi")


def without_ids(rows: DataFrame, ids: DataFrame, column: str = "id") -> DataFrame:
    """The rows whose id is not in ``ids``; a null id is in no list."""
    marked = _marked(rows, ids, column)
    return marked.where("NOT _held").drop("_held").union(
        marked.where("_held").join(ids, column, "left_anti").select(rows.columns))
