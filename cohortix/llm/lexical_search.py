"""Ranks documents for short query texts by the words they share (BM25 in integers).

A document is a vector of word impacts, a query one of word weights, and the
score their inner product.  Each task sorts its documents by vector length and
reads them in buckets.  A bucket is skipped for a query when query length times
bucket length cannot reach the score already needed (Cauchy-Schwarz).  Inside a
bucket, documents must have one of the query's heaviest words, and what those
words give plus the most that the rest can give must reach that score.  Only the
survivors are scored, in 64-bit integers.

The longest hundredth of all vectors is searched first, and the scores found
there are the ones that every other task has to reach.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortix.llm.words import NON_ALPHANUMERIC, word_blocks
from cohortix.sources.storage import materialize

#: Query words held at once; more queries are answered in blocks of about this size.
BLOCK_WORDS = 1 << 20
#: Vectors from this quantile of lengths on are searched first.
LONGEST = 0.99
#: Bounds are computed in doubles; this margin covers their rounding.
SLACK = 1 + 1e-9


def _query_words(queries: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Distinct words of each query, as hashes; queries without words are left out."""
    id_type = queries.schema[id_column].dataType.simpleString()

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            for block in word_blocks(part.column(1), NON_ALPHANUMERIC):
                words = [np.unique(block.hashes[a:b]).view(np.int64) for a, b in zip(block.bounds[:-1], block.bounds[1:])]
                yield pa.RecordBatch.from_arrays([part.column(0).slice(block.first, block.rows), pa.array(words, pa.list_(pa.int64()))],
                                                 names=["id", "words"])

    rows = queries.select(F.col(id_column), F.col(text_column)).distinct()
    return rows.mapInArrow(distinct, f"id {id_type}, words array<long>").where(F.size("words") > 0)


def _document_vectors(docs: DataFrame, id_column: str, text_column: str, vocabulary: np.ndarray) -> DataFrame:
    """Number of words of each document, and how often it has each word of the sorted vocabulary."""
    id_type = docs.schema[id_column].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            for block in word_blocks(part.column(1), NON_ALPHANUMERIC):
                at = np.minimum(np.searchsorted(vocabulary, block.hashes), len(vocabulary) - 1)
                known = vocabulary[at] == block.hashes
                pairs, times = np.unique(block.row_of_word()[known] * len(vocabulary) + at[known], return_counts=True)
                ends = pa.array(np.searchsorted(pairs, np.arange(block.rows + 1) * len(vocabulary)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).slice(block.first, block.rows), pa.array(np.diff(block.bounds), pa.int64()),
                     pa.ListArray.from_arrays(ends, pa.array(pairs % len(vocabulary), pa.int32())),
                     pa.ListArray.from_arrays(ends, pa.array(times, pa.int64()))], names=["id", "n", "words", "times"])

    return docs.select(F.col(id_column), F.col(text_column)).mapInArrow(
        count, f"id {id_type}, n long, words array<int>, times array<long>")


@dataclass
class Query:
    """Words by falling weight; ``rest[k]`` is the length of the vector without its first k words."""

    words: np.ndarray
    weights: np.ndarray
    rest: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        order = np.argsort(-self.weights, kind="stable")
        self.words, self.weights = self.words[order], self.weights[order]
        squares = np.cumsum(self.weights[::-1].astype(float) ** 2)[::-1]
        self.rest = np.sqrt(np.append(squares, 0.0)) * SLACK


def _positions(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All positions of several ranges, one after another."""
    sizes = ends - starts
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class Bucket:
    """Documents of similar vector length, by row and by word."""

    def __init__(self, part: pa.RecordBatch) -> None:
        words, times = part.column("words"), part.column("times")
        self.bounds = words.offsets.to_numpy().astype(np.int64) - words.offsets[0].as_py()
        self.words, times = words.flatten().to_numpy(), times.flatten().to_numpy()
        row = np.repeat(np.arange(len(words)), np.diff(self.bounds))
        self.impacts = 1_000_000_000 * times // (1000 * times + 20 * part.column("m").to_numpy()[row])
        self.lengths = part.column("length").to_numpy()
        order = np.argsort(self.words, kind="stable")
        self.by_word, self.row_by_word, self.impact_by_word = self.words[order], row[order], self.impacts[order].astype(float)

    def reaching(self, query: Query, least: int) -> np.ndarray:
        """Rows that may score ``least`` or more: a superset, found from the query's heaviest words."""
        heavy = int(np.argmax(query.rest * self.lengths.max() < least))  # a match has one of the words before this one
        words = query.words[:heavy]
        starts, ends = np.searchsorted(self.by_word, words), np.searchsorted(self.by_word, words, side="right")
        at = _positions(starts, ends)
        row, impact = self.row_by_word[at], self.impact_by_word[at]
        given = np.bincount(row, impact * np.repeat(query.weights[:heavy], ends - starts), len(self.lengths))
        used = np.bincount(row, impact * impact, len(self.lengths))
        left = np.sqrt(np.maximum(self.lengths**2 * SLACK - used, 0))
        return np.flatnonzero((used > 0) & ((given + query.rest[heavy] * left) * SLACK >= least))

    def scores(self, rows: np.ndarray, weight_of: np.ndarray) -> np.ndarray:
        """Exact scores of some rows."""
        starts, ends = self.bounds[rows], self.bounds[rows + 1]
        at = _positions(starts, ends)
        return np.add.reduceat(weight_of[self.words[at]] * self.impacts[at], np.cumsum(ends - starts) - (ends - starts))


def _search(vectors: DataFrame, queries: list[Query], needed: np.ndarray, vocabulary_size: int, count: int) -> DataFrame:
    """The best ``count`` documents of each task for each query, if they score what is needed."""
    id_type = vectors.schema["id"].dataType.simpleString()

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least, weight_of = needed.copy(), np.zeros(vocabulary_size, np.int64)
        lengths = np.array([q.rest[0] for q in queries])
        found = None
        for part in batches:
            if not part.num_rows:
                continue
            bucket, new = None, []
            for number in np.flatnonzero(lengths * part.column("length")[0].as_py() * SLACK >= least):
                bucket, query = bucket or Bucket(part), queries[number]
                rows = bucket.reaching(query, least[number])
                if not len(rows):
                    continue
                weight_of[query.words] = query.weights
                scores = bucket.scores(rows, weight_of)
                weight_of[query.words] = 0
                cut = max(least[number], np.partition(scores, -count)[-count] if len(scores) > count else 0)
                rows, scores = rows[scores >= cut], scores[scores >= cut]
                new.append(pa.table({"query": pa.array(np.full(len(rows), number), pa.int32()), "score": pa.array(scores, pa.int64()),
                                     "id": part.column("id").take(pa.array(rows))}))
            if new:
                found = pa.concat_tables(([found] if found else []) + new).sort_by(
                    [("query", "ascending"), ("score", "descending"), ("id", "ascending")])
                query = found["query"].to_numpy()
                place = np.arange(len(query)) - np.searchsorted(query, query)
                found = found.filter(pa.array(place < count))
                last = found.filter(pa.array(place[place < count] == count - 1))
                least[last["query"].to_numpy()] = last["score"].to_numpy()
        yield from found.combine_chunks().to_batches() if found else []

    return vectors.sortWithinPartitions(F.desc("length")).mapInArrow(best, f"query int, score long, id {id_type}")


def _ranked(found: DataFrame, count: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def search(docs: DataFrame, queries: DataFrame, count: int = 50, id_column: str = "doc_id", text_column: str = "text",
           query_id_column: str = "item_id", query_text_column: str = "text") -> DataFrame:
    """The ``count`` highest-scoring documents of each query, with a score above 0.

    Words are runs of ASCII letters and digits and of non-ASCII characters, A-Z
    read as a-z.  Columns: the query's id, ``rank`` from 1, the document's id and
    ``score``; equal scores go by ascending id, missing ids last.  Null and empty
    texts have no words and match nothing.  Repeated documents are ranked each
    for itself, a query repeated with the same text counts once.  Other columns are ignored.
    """
    asked = materialize(_query_words(queries, query_id_column, query_text_column))
    total = asked.agg(F.sum(F.size("words"))).first()[0] or 0
    blocks = -(-total // BLOCK_WORDS)
    results = [_answer(docs, asked.where(F.pmod(F.xxhash64("id", "words"), F.lit(blocks)) == block), count, id_column, text_column)
               for block in range(blocks)]
    if not blocks:
        types = docs.schema[id_column].dataType.simpleString(), asked.schema["id"].dataType.simpleString()
        results = [docs.sparkSession.createDataFrame([], f"query_id {types[1]}, rank int, id {types[0]}, score long")]
    out = results[0]
    for more in results[1:]:
        out = out.unionByName(more)
    return out.select(F.col("query_id").alias(query_id_column), "rank", F.col("id").alias(id_column), "score")


def _answer(docs: DataFrame, asked: DataFrame, count: int, id_column: str, text_column: str) -> DataFrame:
    """Results of one block of queries, whose words fit in memory."""
    spark = docs.sparkSession
    block = asked.collect()
    words = [np.array(row["words"], np.int64).view(np.uint64) for row in block]
    vocabulary = np.unique(np.concatenate(words)) if words else np.zeros(1, np.uint64)
    counted = materialize(_document_vectors(docs, id_column, text_column, vocabulary))
    having, held = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    document_counts = np.zeros(len(vocabulary), np.int64)
    for word, n in counted.select(F.explode("words").alias("word")).groupBy("word").count().collect():  # one row per query word
        document_counts[word] = n
    weights = np.array([math.floor(1000 * math.log((2 * having + 2) / (2 * n + 1))) for n in document_counts.tolist()])
    asked_for = [Query(at, weights[at]) for at in (np.searchsorted(vocabulary, w) for w in words)]

    # 50 * n * N may pass 64 bits, hence decimals
    m = F.expr(f"50 + (CAST(n AS DECIMAL(19, 0)) * CAST({50 * having} AS DECIMAL(19, 0))) div {max(held, 1)}").cast("long")
    length = F.expr("sqrt(aggregate(times, 0D, (sum, t) -> sum + power((1000000000 * t) div (1000 * t + 20 * m), 2)))")
    vectors = counted.where(F.size("words") > 0).withColumn("m", m).withColumn("length", length).drop("n")
    cut = vectors.agg(F.percentile_approx("length", LONGEST)).first()[0] or 0.0
    needed = np.ones(len(block), np.int64)
    first = materialize(_ranked(_search(vectors.where(F.col("length") >= cut), asked_for, needed, len(vocabulary), count), count))
    for query, score in first.where(F.col("rank") == count).select("query", "score").collect():  # at most one row per query
        needed[query] = score
    rest = _search(vectors.where(F.col("length") < cut), asked_for, needed, len(vocabulary), count)
    ids = spark.createDataFrame([(i, row["id"]) for i, row in enumerate(block)], f"query int, query_id {asked.schema['id'].dataType.simpleString()}")
    return _ranked(first.drop("rank").unionByName(rest), count).join(F.broadcast(ids), "query")
