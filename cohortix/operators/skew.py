"""Joining a large table to a one-row-per-key table when a few keys are hot.

A hash join sends every row of a key to one task, so a key holding a large
share of the rows (a wholesale customer with a tenth or a third of all
lines) makes one task as slow as the whole job.  Here the keys whose row
count exceeds ``hot_share`` of all rows are found from the per-key table's
counts; there can be at most ``1 / hot_share`` of them, so their per-key
rows are broadcast and their large-table rows are joined where they lie,
while all other keys take the ordinary shuffled join.  Nothing is dropped
or sampled: the two joins together cover every row exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_hot_join(
    big: DataFrame,
    per_key: DataFrame,
    key: str,
    count_col: str,
    hot_share: float = 0.001,
    how: str = "inner",
) -> DataFrame:
    """``big`` joined to ``per_key`` on ``key``; ``per_key[count_col]`` is each key's row count in ``big``.

    ``per_key`` should be materialized by the caller, since its counts are
    read here and its rows are joined afterwards.
    """
    total = per_key.agg(F.sum(count_col)).first()[0] or 0
    # At most 1 / hot_share keys can pass this bound, so the list stays small.
    hot = [r[0] for r in per_key.where(F.col(count_col) > F.lit(hot_share * total)).select(key).collect()]
    if not hot:
        return big.join(per_key, key, how)
    is_hot = F.col(key).isin(hot)
    hot_part = big.where(is_hot).join(F.broadcast(per_key.where(is_hot)), key, how)
    cold_part = big.where(~is_hot | F.col(key).isNull()).join(per_key.where(~is_hot), key, how)
    return hot_part.unionByName(cold_part)
