"""Nearest neighbours by inner product, searched in learned partitions.

A bounded sample of the vectors is linked to its own nearest neighbours, and that
graph is halved again and again into parts of equal size that cut few links.  A
small linear classifier learns the part from the vector.  It places every vector
in one part and sends every query to its most probable parts, where all vectors
are scored exactly.  How many parts a query needs is measured on the sample.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortix.sources.storage import materialize

SAMPLE_VECTORS = 4096
GRAPH_NEIGHBOURS = 16
TARGET_RECALL = 0.97
VECTORS_PER_PART = 2_000
MAX_PARTS = 64
BLOCK_VECTORS = 20_000
BLOCK_QUERIES = 5_000


def nearest(vectors: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` other rows with the largest inner product, for every row."""
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    return np.argpartition(-scores, count - 1, axis=1)[:, :count]


def partition_graph(links: np.ndarray, depth: int, seed: int = 7) -> np.ndarray:
    """A part from 0 to ``2**depth - 1`` per node, all of nearly equal size, with few links between them.

    Every half is cut at the median of a vector that varies slowly along the
    links: the second eigenvector of the neighbour averages, by power iteration.
    """
    part = np.zeros(len(links), np.int64)
    random = np.random.default_rng(seed)
    for _ in range(depth):
        value = random.standard_normal(len(links))
        inside = part[links] == part[:, None]
        degree = np.maximum(inside.sum(axis=1), 1)
        sizes = np.bincount(part)
        for _ in range(60):
            value -= (np.bincount(part, value) / sizes)[part]
            around = np.where(inside, value[links], 0).sum(axis=1) / degree
            back = np.bincount(links.ravel(), np.where(inside, (value / degree)[:, None], 0).ravel(), len(links))
            value = value + around + back
            value /= np.linalg.norm(value) + 1e-30
        order = np.lexsort((value, part))
        rank = np.empty(len(links), np.int64)
        rank[order] = np.arange(len(links)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        part = 2 * part + (rank >= (sizes // 2)[part])
    return part


def train_router(vectors: np.ndarray, part: np.ndarray, parts: int, steps: int = 300) -> np.ndarray:
    """Weights (one row more than a vector has components) of a softmax classifier from vector to part."""
    x = np.hstack([vectors / (np.linalg.norm(vectors, axis=1, keepdims=True) + 1e-30), np.ones((len(vectors), 1))])
    wanted = np.eye(parts)[part]
    weights, speed = np.zeros((x.shape[1], parts)), 0.0
    for _ in range(steps):
        logits = x @ weights
        chance = np.exp(logits - logits.max(axis=1, keepdims=True))
        chance /= chance.sum(axis=1, keepdims=True)
        speed = 0.9 * speed + x.T @ (wanted - chance) / len(x) - 1e-5 * weights
        weights += 4.0 * speed
    return weights


def route(vectors: np.ndarray, weights: np.ndarray, count: int) -> np.ndarray:
    """The most probable parts of every vector, best first."""
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.argsort(-(vectors / length @ weights[:-1] + weights[-1]), axis=1, kind="stable")[:, :count]


def fit(sample: np.ndarray, rows: int, count: int) -> tuple[np.ndarray, int]:
    """Router weights for ``rows`` vectors, and the parts to search for the target recall."""
    parts = min(MAX_PARTS, 1 << max(0, round(math.log2(max(rows, 1) / VECTORS_PER_PART))))
    if parts == 1 or len(sample) <= max(parts * 4, GRAPH_NEIGHBOURS, count) * 2:
        return np.zeros((sample.shape[1] + 1, 1)), 1
    weights = train_router(sample, partition_graph(nearest(sample, GRAPH_NEIGHBOURS), int(math.log2(parts))), parts)
    order = route(sample, weights, parts)
    rank = np.argsort(order, axis=1)  # of every part, for every vector
    needed = np.take_along_axis(rank, order[:, 0][nearest(sample, count)], axis=1)
    found = np.cumsum(np.bincount(needed.ravel(), minlength=parts)) / needed.size
    return weights, int(np.searchsorted(found, TARGET_RECALL)) + 1


def reachable_scores(queries: np.ndarray, sample: np.ndarray, weights: np.ndarray, probes: int, count: int) -> np.ndarray:
    """A score that at least ``count`` vectors reach in the parts each query is sent to, going by the sample there."""
    if len(sample) <= count:
        return np.full(len(queries), -np.inf)
    home, found = route(sample, weights, 1)[:, 0], []
    for at in range(0, len(queries), 256):
        some = queries[at : at + 256]
        searched = np.zeros((len(some), weights.shape[1]), bool)
        np.put_along_axis(searched, route(some, weights, probes), True, axis=1)
        scores = np.where(searched[:, home], some @ sample.T, -np.inf)
        found.append(-np.partition(-scores, count, axis=1)[:, count])  # one more than asked: the query may be in the sample
    return np.concatenate(found)


def top_matches(queries: np.ndarray, query_ids: np.ndarray, least: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                count: int) -> pd.DataFrame:
    """Each query's best ``count`` of ``vectors`` but itself, by exact score and then smaller id; none below ``least``."""
    found = []
    for at in range(0, len(queries), 256):
        scores = queries[at : at + 256] @ vectors.T
        scores[query_ids[at : at + 256, None] == ids] = -np.inf
        keep = min(count, len(ids))
        limit = np.maximum(-np.partition(-scores, keep - 1, axis=1)[:, keep - 1], least[at : at + 256])
        for i, row in enumerate(scores):
            # rounding depends on a vector's place in the product, so near ties are scored again one by one
            near = np.flatnonzero((row >= (limit[i] - 1e-9 * (1 + abs(limit[i])) if np.isfinite(limit[i]) else -np.inf)) & np.isfinite(row))
            exact = (vectors[near] * queries[at + i]).sum(axis=1)
            best = np.lexsort((ids[near], -exact))[:count]
            found.append(pd.DataFrame({"query_id": query_ids[at + i], "vec_id": ids[near][best], "score": exact[best]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def usable(vector: str) -> str:
    """SQL that is true for vectors with finite components that are not all zero."""
    return (f"{vector} IS NOT NULL AND forall({vector}, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity')) "
            f"AND exists({vector}, x -> x <> 0)")


def nearest_neighbours(table: DataFrame, is_query: str, count: int = 20, id_column: str = "vec_id",
                       vector_column: str = "embedding") -> DataFrame:
    """For every row that ``is_query`` selects, its ``count`` nearest other rows by inner product in double precision.

    Columns: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to
    the smaller id, and a query with fewer partners gets those.  Vectors that are
    null, all zero or hold a null or non-finite component take no part, nor do
    those whose length differs from the most common one.  Rows of one id count
    as one vector to leave out for its own query.
    """
    clean = table.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("v"),
                         F.expr(is_query).alias("asks")).where(usable("v"))
    lengths = clean.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    dimension, rows = lengths[0] if lengths else (0, 0)
    clean = clean.where(F.size("v") == dimension)
    drawn = clean.orderBy(F.xxhash64("id"), "id").select("v").limit(SAMPLE_VECTORS).toPandas()["v"]
    sample = np.stack(drawn.to_list()) if len(drawn) else np.zeros((0, dimension))
    weights, probes = fit(sample, rows, count)

    @F.pandas_udf("array<int>")
    def parts_of(vectors: pd.Series) -> pd.Series:
        return pd.Series(list(route(np.stack(vectors.to_list()), weights, probes).astype("int32")))

    @F.pandas_udf("double")
    def least_of(vectors: pd.Series) -> pd.Series:
        return pd.Series(reachable_scores(np.stack(vectors.to_list()), sample, weights, probes, count))

    routed = materialize(clean.withColumn("parts", parts_of("v")))
    held = routed.select("id", "v", F.col("parts")[0].alias("part"))
    asked = routed.where("asks").select("id", "v", least_of("v").alias("least"), "parts").select(
        "id", "v", "least", F.explode("parts").alias("part")).toDF("id", "v", "least", "part")
    spark = table.sparkSession
    sizes = [(r["part"], math.ceil(r["held"] / BLOCK_VECTORS), math.ceil(r["asked"] / BLOCK_QUERIES)) for r in
             held.groupBy("part").agg(F.count("*").alias("held")).join(
                 asked.groupBy("part").agg(F.count("*").alias("asked")), "part").collect()]
    blocks = F.broadcast(spark.createDataFrame(sizes, "part int, held_blocks int, asked_blocks int"))  # at most MAX_PARTS rows

    def block(column: str) -> Column:
        return F.pmod(F.xxhash64("id"), F.col(column)).cast("int")

    def every(column: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(column) - 1))

    keys = ["part", "h", "q"]
    left = held.join(blocks, "part").select("id", "v", "part", block("held_blocks").alias("h"), every("asked_blocks").alias("q"))
    right = asked.join(blocks, "part").select("id", "v", "least", "part", every("held_blocks").alias("h"), block("asked_blocks").alias("q")).toDF("asked_id", "asked_v", "least", *keys)

    def search(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if vectors.empty or queries.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return top_matches(np.stack(queries["asked_v"].to_list()), queries["asked_id"].to_numpy(), queries["least"].to_numpy(),
                           np.stack(vectors["v"].to_list()), vectors["id"].to_numpy(), count)

    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
