"""Finds passages of evaluation texts in training documents.

Winnowing: of every six neighbouring 5-word hashes the smallest is kept, on both
sides.  Two texts that share ten words in a row share all six hashes there, so
they keep the same one, and no shared window is missed.  Kept hashes that the
benchmark has too are extended to the 10-word windows around them, and these
are joined with the benchmark's windows by their words.  Items of fewer than ten
words are one window; for their lengths every hash is kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortix.llm.words import NON_ALPHANUMERIC, WordBlock, word_blocks
from cohortix.sources.storage import materialize

WINDOW_WORDS = 10
GRAM_WORDS = 5
#: Bits of the filter that drops hashes unknown to the benchmark; a full filter only costs time.
FILTER_BITS = 1 << 24


def kept_grams(block: WordBlock, window_words: int, gram_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes kept by winnowing and their first words: the smallest in each window, the leftmost of equals."""
    span = window_words - gram_words + 1
    hashes, at = block.grams(gram_words)
    if len(hashes) < span:
        return hashes[:0], at[:0]
    windows = np.lib.stride_tricks.sliding_window_view(hashes, span)
    whole = at[span - 1 :] - at[: len(windows)] == span - 1  # runs that stay inside one row
    kept = np.unique((np.arange(len(windows)) + windows.argmin(axis=1))[whole])
    return hashes[kept], at[kept]


def _keys(block: WordBlock, starts: np.ndarray, length: np.ndarray | int) -> list[bytes]:
    """The windows' words in lower case, joined by blanks."""
    length = np.broadcast_to(length, starts.shape)
    return [b" ".join([block.data[block.starts[w] : block.ends[w]].tobytes().lower() for w in range(s, s + n)])
            for s, n in zip(starts.tolist(), length.tolist())]


def _read_benchmark(benchmark: DataFrame, id_column: str, text_column: str,
                    window_words: int, gram_words: int) -> tuple[DataFrame, np.ndarray, list[int]]:
    """The benchmark's windows with their items, the filter of its hashes, and the lengths of its short items."""
    id_type = benchmark.select(id_column).schema[0].dataType.simpleString()

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            for block in word_blocks(part.column(1), NON_ALPHANUMERIC):
                counts = np.diff(block.bounds)
                last = np.repeat(block.bounds[1:] - window_words, counts)
                starts = np.flatnonzero(np.arange(len(last)) <= last)
                short = np.flatnonzero((counts > 0) & (counts < window_words))
                at = np.concatenate([starts, block.bounds[short]])
                length = np.concatenate([np.full(len(starts), window_words), counts[short]])
                rows = block.first + np.concatenate([block.row_of_word()[starts], short])
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(rows)), pa.array(_keys(block, at, length), pa.binary())],
                                                 names=["item", "key"])

    def summary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, lengths = np.zeros(FILTER_BITS, dtype=bool), set()
        for part in batches:
            for block in word_blocks(part.column(1), NON_ALPHANUMERIC):
                bits[kept_grams(block, window_words, gram_words)[0] % np.uint64(FILTER_BITS)] = True
                counts = np.diff(block.bounds)
                for size in set(counts[(counts > 0) & (counts < window_words)].tolist()):
                    lengths.add(size)
                    hashes, at = block.grams(size)
                    whole = np.isin(at, block.bounds[:-1][counts == size])
                    bits[hashes[whole] % np.uint64(FILTER_BITS)] = True
        yield pa.RecordBatch.from_arrays([pa.array([np.packbits(bits).tobytes()], pa.binary()),
                                          pa.array([sorted(lengths)], pa.list_(pa.int32()))], names=["bits", "lengths"])

    items = benchmark.select(F.col(id_column), F.col(text_column))
    known, short = np.zeros(FILTER_BITS // 8, np.uint8), set()
    for row in items.mapInArrow(summary, "bits binary, lengths array<int>").toLocalIterator():  # one fixed-size row per partition
        known |= np.frombuffer(row["bits"], np.uint8)
        short |= set(row["lengths"])
    found = items.mapInArrow(windows, f"item {id_type}, key binary").groupBy("key").agg(F.collect_set("item").alias("items"))
    return found, known, sorted(short)


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       item_column: str = "item_id", window_words: int = WINDOW_WORDS,
                       gram_words: int = GRAM_WORDS) -> DataFrame:
    """One row per document with what it shares with the benchmark.

    Words are runs of ASCII letters and digits and of non-ASCII characters, A-Z
    read as a-z.  Columns: the id, ``n_words``, ``n_hit`` (words inside any
    benchmark window), ``longest`` (words of the longest such window), ``items``
    (ids of the items found, as sorted strings) and ``contaminated``.  Null and
    empty texts have no words; other columns are ignored; repeated rows and items count each for themselves; an item without
    an id still marks words.
    """
    windows, known, short = _read_benchmark(benchmark, item_column, "text", window_words, gram_words)
    id_type = docs.select(id_column).schema[0].dataType.simpleString()
    before = window_words - gram_words
    packed = known.tobytes()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(packed, np.uint8)
        row_id = TaskContext.get().partitionId() << 33

        def is_known(hashes: np.ndarray) -> np.ndarray:
            bit = (hashes % np.uint64(FILTER_BITS)).astype(np.int64)
            return (bits[bit >> 3] >> (7 - (bit & 7)).astype(np.uint8)) & 1 == 1

        for part in batches:
            for block in word_blocks(part.column(1), NON_ALPHANUMERIC):
                hashes, at = kept_grams(block, window_words, gram_words)
                at = at[is_known(hashes)]
                around = np.unique((at[:, None] - np.arange(before + 1)).ravel())
                row = np.searchsorted(block.bounds, around, side="right") - 1
                inside = (around >= 0) & (around + window_words <= block.bounds[np.clip(row + 1, 0, block.rows)])
                starts, length = [around[inside]], [np.full(int(inside.sum()), window_words)]
                for size in short:
                    hashes, at = block.grams(size)
                    starts.append(at[is_known(hashes)])
                    length.append(np.full(len(starts[-1]), size))
                start, size = np.concatenate(starts), np.concatenate(length)
                row = np.searchsorted(block.bounds, start, side="right") - 1
                order = np.argsort(row, kind="stable")
                start, size, row = start[order], size[order], row[order]
                ends = np.searchsorted(row, np.arange(block.rows + 1))
                spots = pa.StructArray.from_arrays(
                    [pa.array(_keys(block, start, size), pa.binary()), pa.array(start - block.bounds[row], pa.int32()),
                     pa.array(size, pa.int32())], names=["key", "start", "size"])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row_id + np.arange(block.rows)), part.column(0).slice(block.first, block.rows),
                     pa.array(np.diff(block.bounds), pa.int64()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), spots)],
                    names=["row_id", "id", "n_words", "spots"])
                row_id += block.rows

    scanned = materialize(docs.select(F.col(id_column), F.col(text_column)).mapInArrow(
        scan, f"row_id long, id {id_type}, n_words long, spots array<struct<key: binary, start: int, size: int>>"))
    hits = (
        scanned.select("row_id", F.inline("spots")).join(windows, "key")
        .groupBy("row_id")
        .agg(F.sort_array(F.collect_set(F.struct("start", "size"))).alias("spans"),
             F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))
        .select("row_id", "items", F.array_max("spans.size").alias("longest"), F.expr("""
            aggregate(spans, struct(0 AS reached, 0L AS n), (a, s) -> struct(
                greatest(a.reached, s.start + s.size) AS reached,
                a.n + greatest(0, s.start + s.size - greatest(a.reached, s.start)) AS n)).n""").alias("n_hit"))
    )
    none = F.array().cast("array<string>")
    return scanned.drop("spots").join(hits, "row_id", "left").select(
        F.col("id").alias(id_column), "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("longest", F.lit(0)).alias("longest"),
        F.coalesce(F.sort_array(F.col("items").cast("array<string>")), none).alias("items"),
        F.col("n_hit").isNotNull().alias("contaminated"))
