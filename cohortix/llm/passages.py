"""Finds passages that repeat, nearly word for word, in other documents.

A stretch of 50 words has 46 five-word shingles.  Where another document has at least
37 of them, they lie in at most three runs, since every break costs four or more.  So
one run holds 13 shingles, which are 17 words in a row.  Of every nine neighbouring
9-word sequences the one with the smallest hash is a seed.  Both documents pick the
same one inside those 17 words, hence each passage is met by an equal seed.

Documents with a seed in common are compared pair by pair while few have it.  Where
many do, each is compared with one leader.  A stretch that the leader does not confirm
holds shingles that the leader lacks, and any document that confirms it has one of
them.  Documents meet by these in the next round, until nothing is left to compare.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortix.llm.id_filters import may_hold, only_ids, without_ids
from cohortix.llm.words import WHITESPACE, mix, word_blocks
from cohortix.sources.storage import materialize, new_output_dir, session_setting

SHINGLE_WORDS = 5
PASSAGE_WORDS = 50
SIMILARITY = 0.8
WORD = r"[^\x20\x09-\x0D]+"
PASSAGE_SHINGLES = PASSAGE_WORDS - SHINGLE_WORDS + 1
NEEDED = math.ceil(SIMILARITY * PASSAGE_SHINGLES)
SEED_WORDS = 9
SEED_RUN = 9  # neighbouring sequences of which one is a seed
REACH = 2 * PASSAGE_WORDS  # words around a common seed that are compared
#: Documents with a common seed meet pair by pair up to this number, which grows fourfold with every round.
PAIRED_HOLDERS = 16
TEXTS_PER_BATCH = 500  # that a Python worker holds at once; a leader's text comes with each of its pairs


def compact_windows(values: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first, centre, last) of every window of at least ``length`` values around a smallest one.

    Zeros separate documents.  A window reaches from its centre, on either side,
    up to the next smaller value; of equal values the leftmost is the smallest.
    """
    n = len(values)
    least = [values]  # least[k][i]: smallest of 2**k values from i on
    while (1 << len(least)) <= n:
        half = 1 << (len(least) - 1)
        least.append(np.minimum(least[-1][:-half], least[-1][half:]))
    if n < length:
        return (np.zeros(0, np.int64),) * 3
    k = length.bit_length() - 1
    lowest = np.minimum(least[k][: n - length + 1], least[k][length - (1 << k) :][: n - length + 1])
    centre = np.flatnonzero(values)
    # a centre is the smallest of at least one run of ``length`` around it
    padded = np.concatenate([np.zeros(length - 1, values.dtype), lowest, np.zeros(length - 1, values.dtype)])
    highest, width = padded, 1
    while width < length:
        step = min(width, length - width)
        highest = np.maximum(highest[:-step], highest[step:])
        width += step
    centre = centre[highest[centre] == values[centre]]
    first, last, value = centre.copy(), centre.copy(), values[centre]
    for k in range(len(least) - 1, -1, -1):
        size, table = 1 << k, least[k]
        at = last + 1
        fits = at + size <= n
        last = np.where(fits & (table[np.where(fits, at, 0)] >= value), last + size, last)
        at = first - size
        fits = at >= 0
        first = np.where(fits & (table[np.where(fits, at, 0)] > value), at, first)
    long = last - first + 1 >= length
    return first[long], centre[long], last[long]


def _seeds(docs: DataFrame) -> DataFrame:
    """(id, key, at): the seeds of every document and the word each begins with."""
    id_type = docs.schema[0].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            for block in word_blocks(part.column(1), WHITESPACE):
                hashes, at = block.grams(SEED_WORDS)
                values = np.zeros(len(block.hashes) + 1, np.uint64)  # the last words of a document stay 0
                values[at] = mix(hashes) | np.uint64(1)
                seeds = compact_windows(values, SEED_RUN)[1]
                row = np.searchsorted(block.bounds, seeds, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(block.first + row)), pa.array(values[seeds].view(np.int64)),
                     pa.array(seeds - block.bounds[row], pa.int32())], names=["id", "key", "at"])

    return docs.mapInArrow(scan, f"id {id_type}, key long, at int")


def near_ranges(places: np.ndarray, shingles: int) -> np.ndarray:
    """(first, end) of the shingles within REACH of any of the places in a text of so many shingles."""
    places = np.sort(places)
    first, end = np.maximum(places - REACH, 0), np.minimum(places + REACH, shingles)
    apart = np.flatnonzero(first[1:] > end[:-1])
    return np.stack([first[np.append(0, apart + 1)], end[np.append(apart, len(end) - 1)]], axis=1)


def _text_shingles(texts: pd.Series) -> Iterator[np.ndarray]:
    """The 32-bit hashes of every text's shingles, in order."""
    for block in word_blocks(pa.array(texts, pa.large_string()), WHITESPACE):
        hashes, at = block.grams(SHINGLE_WORDS)
        yield from np.split(hashes.astype(np.uint32), np.searchsorted(at, block.bounds[1:-1]))


def _inside(ranges: np.ndarray, values: np.ndarray) -> np.ndarray:
    return np.concatenate([values[a:b] for a, b in ranges])


def _among(hashes: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Whether each hash is in an ordered array."""
    return ordered[np.minimum(np.searchsorted(ordered, hashes), len(ordered) - 1)] == hashes


def _stretches(ranges: np.ndarray, found: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Per range, its first word and how many shingles are found in the PASSAGE_WORDS words from each of its words on."""
    done = 0
    for first, end in ranges:
        shared = np.concatenate([[0], np.cumsum(found[done : done + end - first])])
        done += end - first
        yield first, shared[PASSAGE_SHINGLES:] - shared[:-PASSAGE_SHINGLES]


def shared_spans(ranges: np.ndarray, found: np.ndarray) -> list[dict[str, int]]:
    """First and end word of each run of one text that another has too.

    A run is a union of stretches of PASSAGE_WORDS words, of whose shingles a
    share of at least SIMILARITY is found there.
    """
    spans: list[dict[str, int]] = []
    for first, shared in _stretches(ranges, found):
        starts = np.flatnonzero(shared >= NEEDED) + first
        for run in np.split(starts, np.flatnonzero(np.diff(starts) > PASSAGE_WORDS) + 1) if len(starts) else []:
            start, stop = int(run[0]), int(run[-1]) + PASSAGE_WORDS
            if spans and start <= spans[-1]["end"]:
                spans[-1]["end"] = max(stop, spans[-1]["end"])
            else:
                spans.append({"first": start, "end": stop})
    return spans


def _written(rows: DataFrame, name: str) -> DataFrame:
    """Rows kept as Parquet in the shared folder, so that later steps read them instead of finding them again."""
    path = new_output_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def lacking_for_passage(ranges: np.ndarray, found: np.ndarray) -> int | None:
    """How many more shingles the best stretch without enough of them needs; None if all have enough."""
    most = [shared[shared < NEEDED].max(initial=-1) for _, shared in _stretches(ranges, found)]
    return NEEDED - int(max(most)) if max(most) >= 0 else None


def _near_part(text: pd.Series, places: pd.Series) -> pd.DataFrame:
    rows = []
    for own, at in zip(_text_shingles(text), places):
        ranges = near_ranges(np.asarray(at), len(own))
        rows.append((ranges.ravel(), _inside(ranges, own).tobytes(), len(own)))
    return pd.DataFrame(rows, columns=["ranges", "hashes", "shingles"])


def _compare(ranges: pd.Series, hashes: pd.Series, leads: pd.Series, holder_text: pd.Series, places: pd.Series) -> pd.DataFrame:
    """What a part of one text and the holder's text share; if the holder leads, also the shingles that it lacks."""
    rows = []
    for own, packed, lead, held, at in zip(ranges, hashes, leads, _text_shingles(holder_text), places):
        own, mine = np.asarray(own).reshape(-1, 2), np.frombuffer(packed, np.uint32)
        near = np.array([[0, len(held)]]) if lead else near_ranges(np.asarray(at), len(held))  # a leader may hold a seed at more places
        found = _among(mine, np.sort(held))
        lacking = np.flatnonzero(~found) if lead else np.zeros(0, np.int64)
        rows.append((shared_spans(own, found), shared_spans(near, _among(_inside(near, held), np.sort(mine))), mine[lacking].view(np.int32),
                     np.concatenate([np.arange(a, b, dtype=np.int32) for a, b in own])[lacking],
                     lacking_for_passage(own, found) if lead else None))
    return pd.DataFrame(rows, columns=["own", "others", "lacking", "at", "asked"])


def _pairs(entries: DataFrame, paired_holders: int) -> DataFrame:
    """Documents ``a`` < ``b`` to compare, with the places of what they have in common.

    ``asked`` says how many entries a document must share with another to find a passage there, null if it looks for none.
    Up to ``paired_holders`` entries of one key meet pair by pair.  More meet only the smallest document, which ``leads``.
    """
    shared = materialize(
        entries.groupBy("key").agg(F.min(F.struct("id", "at")).alias("leader"), F.max("id").alias("last"),
                                   F.count("*").alias("holders"), F.max("asked").alias("asked"))
        .where("leader.id < last AND asked IS NOT NULL").select("key", "leader", "holders"))
    held = materialize(may_hold(entries, shared, "key").join(shared, "key"))
    crowded = held.where(F.col("holders") > paired_holders)
    few = held.where(F.col("holders") <= paired_holders).join(crowded.groupBy("id").agg(F.count("*").alias("more")), "id", "left").select(
        "key", "id", "at", (F.col("asked") - F.coalesce("more", F.lit(0))).alias("asked"))  # it may share the crowded ones too
    x, y = few.alias("x"), few.alias("y")
    paired = x.join(y, (F.col("x.key") == F.col("y.key")) & (F.col("x.id") < F.col("y.id")) & F.coalesce("x.asked", "y.asked").isNotNull()).select(
        F.col("x.id").alias("a"), F.col("y.id").alias("b"), F.col("x.at").alias("at_a"), F.col("y.at").alias("at_b"),
        F.col("x.asked").alias("asked_a"), F.col("y.asked").alias("asked_b"), F.lit(False).alias("leads"))
    led = crowded.where(F.col("id") != F.col("leader.id")).select("leader.id", "id", "leader.at", "at", F.lit(0), F.lit(0), F.lit(True))
    return materialize(
        paired.union(led).groupBy("a", "b").agg(F.collect_set("at_a").alias("in_a"), F.collect_set("at_b").alias("in_b"),
                                                F.min("asked_a").alias("asked_a"), F.min("asked_b").alias("asked_b"), F.max("leads").alias("leads"))
        .where((F.size("in_a") >= F.col("asked_a")) | (F.size("in_b") >= F.col("asked_b"))).select("a", "b", "in_a", "in_b", "leads"))


def _compared(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Every pair with the passages of both and, where ``a`` leads, the shingles of ``b`` that it lacks."""
    near_part = F.pandas_udf(_near_part, "ranges array<int>, hashes binary, shingles int")
    compare = F.pandas_udf(_compare, "own array<struct<first: int, end: int>>, others array<struct<first: int, end: int>>, "
                                     "lacking array<int>, at array<int>, asked int")
    # only the stretches around common places travel on to the holder's text
    parts = may_hold(docs, pairs.select(F.col("b").alias("id"))).toDF("b", "text").join(pairs, "b").select(
        "a", "b", "in_a", "leads", near_part("text", "in_b").alias("part"))
    holder_texts = may_hold(docs, pairs.select(F.col("a").alias("id"))).toDF("a", "holder_text")
    found = parts.join(holder_texts, "a").select(
        "a", "b", "leads", "part.shingles", compare("part.ranges", "part.hashes", "leads", "holder_text", "in_a").alias("found"))
    with session_setting(docs.sparkSession, "spark.sql.execution.arrow.maxRecordsPerBatch", str(TEXTS_PER_BATCH), default="10000"):
        return materialize(found)


def _left_open(compared: DataFrame, spans: DataFrame) -> DataFrame:
    """What documents have near a common seed and their leader lacks; it asks for others where a passage may hold it that is not in ``spans``."""
    known = spans.groupBy("id").agg(F.collect_set(F.struct("first", "end")).alias("known"))
    rows = compared.where("leads").withColumnRenamed("b", "id").join(known, "id", "left").select(
        "a", "id", "shingles", "known", "found.asked", F.inline(F.arrays_zip("found.lacking", "found.at")))
    first = F.greatest(F.col("at") - PASSAGE_SHINGLES + 1, F.lit(0))
    end = F.least(F.col("at") + PASSAGE_SHINGLES, F.col("shingles")) + SHINGLE_WORDS - 1
    covered = F.exists("known", lambda span: (span["first"] <= first) & (span["end"] >= end))
    return rows.select("id", F.xxhash64("a", "lacking").alias("key"), "at", F.when(~F.coalesce(covered, F.lit(False)), F.col("asked")).alias("asked"))


def _passages(docs: DataFrame) -> DataFrame:
    """(id, first, end, holder_id) of the passages that documents with different texts share."""
    entries = _written(_seeds(docs), "passage_seeds").withColumn("asked", F.lit(1))  # once, as finding them costs most
    spans, paired_holders = None, PAIRED_HOLDERS
    while True:
        pairs = _pairs(entries, paired_holders)
        if spans is not None and pairs.isEmpty():
            return spans
        compared = _compared(pairs, docs)
        found = compared.select(F.col("b").alias("id"), F.col("a").alias("holder_id"), F.inline("found.own")).union(
            compared.select(F.col("a").alias("id"), F.col("a").alias("holder_id"), F.inline("found.others")))
        spans = found if spans is None else spans.union(found)
        entries, paired_holders = _left_open(compared, spans), 4 * paired_holders


def repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per passage of at least 50 words that another document has too, up to a fifth of its shingles.

    Columns: the id, ``first_word`` and ``end_word`` (exclusive), ``words`` and
    ``first_id``, the smallest id known to hold the passage.  Documents without
    such a passage, null and short texts have no row.  Every word of a repeated
    stretch is in one of the rows.  Equal texts are compared with others once, and
    each of them gets the rows.  Ids should be unique; other columns are ignored.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("text IS NOT NULL")
    hashed = docs.select("id", F.md5(F.col("text").cast("binary")).alias("digest"))
    first = hashed.groupBy("digest").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id")).where("first_id < last_id")
    copies = materialize(hashed.join(first, "digest").select("id", "first_id"))
    later = copies.where("id <> first_id")

    spans = _passages(without_ids(docs, later.select("id"))).groupBy("id", "first", "end").agg(F.min("holder_id").alias("first_id"))
    of_copies = later.select(F.col("id").alias("copy"), F.col("first_id").alias("id")).join(spans, "id").select("copy", "first", "end", "first_id")
    lengths = only_ids(docs, copies.select(F.col("first_id").alias("id")).distinct()).select(
        F.col("id").alias("first_id"), F.regexp_count("text", F.lit(WORD)).alias("end"))
    whole = copies.join(lengths.where(F.col("end") >= PASSAGE_WORDS), "first_id").select("id", F.lit(0).alias("first"), "end", "first_id")
    return spans.union(of_copies).union(whole).groupBy("id", "first", "end").agg(F.min("first_id").alias("first_id")).select(
        F.col("id").alias(id_column), F.col("first").alias("first_word"), F.col("end").alias("end_word"),
        (F.col("end") - F.col("first")).alias("words"), "first_id")
