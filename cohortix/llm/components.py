"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortix.sources.storage import materialize


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Ties every node's larger (or smaller) neighbours to the smallest node around it."""
    both = links.union(links.select("b", "a")).toDF("a", "b") if larger else links.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    joined = both.join(least, "a")
    if larger:
        return joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    kept = joined.select("b", "least").union(joined.select("a", "least")).toDF("a", "b")
    return kept.where(F.col("a") != F.col("b")).distinct()


def _settled(links: DataFrame) -> bool:
    """Whether every node has one link at most, straight to a node that has none to a smaller one."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("tied"), F.lit(0).alias("root")).union(links.select("b", F.lit(0), F.lit(1)))
    nodes = ends.groupBy("node").agg(F.sum("tied").alias("tied"), F.max("root").alias("root"))
    return nodes.agg(F.count_if((F.col("tied") > 1) | (F.col("tied") == 1) & (F.col("root") == 1))).first()[0] == 0


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in ``links`` (columns ``a`` and ``b``); the component is its smallest node.

    Large and small stars alternate until every node is tied straight to the
    smallest one, which takes a number of rounds that grows with the logarithm
    of the longest path.  Each round is written to the shared checkpoint folder.
    """
    links = links.toDF("a", "b").where(F.col("a") != F.col("b"))
    links = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while not _settled(links):
        links = materialize(_star(_star(links, True), False))
    roots = links.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("component"))
    return links.toDF("node", "component").union(roots)
