"""Finds word sequences that occur together far more often than apart.

1. Words are counted; a phrase can only be common if all of its words are.
2. Every position where two common words meet is a pointer to a suffix of at most
   four words.  Pointers travel to the group of their leading two words, equal ones
   of a batch as one with a count.
3. Each group is sorted by multikey three-way quicksort, word by word to the full
   depth.  The size of an equal partition is the count of its phrase; partitions
   under the minimum are abandoned at once.
4. Spark joins the counts of every phrase with those of its parts, and ranks.

Where many suffixes start with the same two words, all four words choose the group.
Such a group holds only part of the shorter phrases, so it abandons nothing, and the
partial counts are added up in step 4.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortix.llm.words import WordBlock, combine, separator_table, word_blocks
from cohortix.sources.storage import materialize

DEPTH = 4
#: Suffixes that one group should hold at most; about 40 bytes each while it is sorted.
GROUP_SUFFIXES = 1 << 20
#: Suffixes collected before a task deals them out.
BATCH_SUFFIXES = 1 << 20
#: Counters for the suffixes behind leading word pairs; several pairs share one.
SLOTS = 1 << 20

_BREAKS = separator_table(b".,;:!?\n\v\f\r")
_SEPARATORS = _BREAKS | separator_table(b" \t")
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _by_group(part: pa.RecordBatch) -> Iterator[tuple[str, pa.Array]]:
    """The texts of each group in a batch of (group, text)."""
    for group in part.column(0).unique():
        yield group.as_py(), part.column(1).filter(pc.equal(part.column(0), group))


def _continues(block: WordBlock) -> np.ndarray:
    """Whether the next word belongs to the same piece of the same text."""
    breaks = np.append(0, np.cumsum(_BREAKS[block.data]))
    joined = np.zeros(len(block.hashes), dtype=bool)
    joined[:-1] = breaks[block.ends[:-1]] == breaks[block.starts[1:]]
    joined[block.bounds[1:][np.diff(block.bounds) > 0] - 1] = False
    return joined


def _texts(block: WordBlock, words: np.ndarray) -> pa.Array:
    """Some of a block's words in lower case."""
    sizes = block.ends[words] - block.starts[words]
    offsets = np.append(0, np.cumsum(sizes))
    at = np.repeat(block.starts[words] - offsets[:-1], sizes) + np.arange(offsets[-1])
    return pa.Array.from_buffers(pa.large_string(), len(words), [None, pa.py_buffer(offsets), pa.py_buffer(_LOWER[block.data[at]])])


def _word_counts(texts: DataFrame) -> DataFrame:
    """Counts by group and word; the row without a word has the group's total, rows without a group have slots."""
    schema = pa.schema([("grp", pa.string()), ("word", pa.string()), ("hash", pa.int64()), ("n", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = np.zeros(SLOTS, np.int64)
        for part in batches:
            for group, column in _by_group(part):
                hashes, counts, words, total = [], [], [], 0
                for block in word_blocks(column, _SEPARATORS):
                    found, first, times = np.unique(block.hashes, return_index=True, return_counts=True)
                    hashes.append(found), counts.append(times), words.append(_texts(block, first))
                    total += len(block.hashes)
                    lead = np.flatnonzero(_continues(block))
                    slots += np.bincount(_slot(combine([block.hashes[lead], block.hashes[lead + 1]])), minlength=SLOTS)
                if not total:
                    continue
                found, first, which = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
                times = np.bincount(which, np.concatenate(counts)).astype(np.int64)
                text = pa.chunked_array(words).take(pa.array(first)).combine_chunks()
                yield from pa.table([pa.array([group] * (len(found) + 1)), pa.concat_arrays([text.cast(pa.string()), pa.nulls(1, pa.string())]),
                                     pa.array(np.append(found.view(np.int64), 0)), pa.array(np.append(times, total))], schema=schema).to_batches()
        # A slot that no task reports holds a share below one in SLOTS.
        used = np.flatnonzero(slots > slots.sum() / SLOTS)
        yield pa.record_batch([pa.nulls(len(used), pa.string()), pa.nulls(len(used), pa.string()), pa.array(used, pa.int64()),
                               pa.array(slots[used])], schema=schema)

    return texts.mapInArrow(count, "grp string, word string, hash long, n long").groupBy("grp", "word", "hash").agg(F.sum("n").alias("n"))


def _slot(pairs: np.ndarray) -> np.ndarray:
    return (pairs >> np.uint64(44)).astype(np.int64)  # the top 20 bits, for SLOTS; groups use the low ones


def _common_bits(common: DataFrame) -> np.ndarray:
    """A bitmap of word hashes with 16 bits or more for each common word; unknown words rarely pass."""
    bits = 1 << max(20, (16 * common.count()).bit_length())
    bit = F.col("hash").bitwiseAND(F.lit(bits - 1)) + 1  # Spark's bitmaps count bits from 1 and hold 32768 each
    maps = common.select(bit.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("map"))
    out = np.zeros(bits // 8, np.uint8)
    for row in maps.toLocalIterator():
        at = (row["bucket"] - 1) * 4096
        out[at : at + 4096] = np.frombuffer(row["map"], np.uint8)
    return out


def _suffixes(block: WordBlock, common: np.ndarray) -> np.ndarray:
    """Up to four common words in a row from every position that has two, one column each; 0 stands for none."""
    bit = (block.hashes & np.uint64(8 * len(common) - 1)).astype(np.int64)
    known = common[bit >> 3] >> (bit & 7).astype(np.uint8) & 1 == 1
    goes_on = _continues(block)
    goes_on[:-1] &= known[1:]
    at = np.flatnonzero(known & goes_on)
    words = np.zeros((DEPTH, len(at)), np.uint64)
    words[0], words[1] = block.hashes[at], block.hashes[at + 1]
    alive = np.ones(len(at), dtype=bool)
    for depth in range(2, DEPTH):
        alive &= goes_on[np.minimum(at + depth - 1, len(goes_on) - 1)]
        words[depth, alive] = block.hashes[at[alive] + depth]
    return words


def _deal(words: np.ndarray, groups: int, crowded: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """Suffixes with their counts, packed by the group that sorts them."""
    pairs = combine([words[0], words[1]])
    tail = combine([words[2], words[3]])
    group = np.where(crowded[_slot(pairs)], combine([pairs, tail]), pairs) % np.uint64(groups)
    # Equal suffixes become neighbours, and so do those with equal leading words, which compresses well.
    bits = (64 - int(groups).bit_length()) // 3
    key = group
    for part in (words[0], words[1], tail):
        key = (key << np.uint64(bits)) | (part >> np.uint64(64 - bits))
    order = np.argsort(key)
    words, group = words[:, order], group[order]
    new = np.append(True, (words[:, 1:] != words[:, :-1]).any(axis=0))
    first = np.flatnonzero(new)
    times = np.diff(np.append(first, len(order))).astype(np.uint64)
    table, group = np.vstack([words[:, first], times]), group[first]
    starts = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    for a, b in zip(starts.tolist(), np.append(starts[1:], len(group)).tolist()):
        yield int(group[a]), table[:, a:b].tobytes()


def count_prefixes(words: np.ndarray, times: np.ndarray, pointers: np.ndarray, least: int) -> Iterator[tuple[list[int], int]]:
    """Multikey three-way quicksort of suffix pointers; yields every prefix of two words or more that occurs often enough.

    ``words`` has a row for each depth, ``times`` the count of each suffix.
    """
    waiting = [(pointers, 0)]
    while waiting:
        at, depth = waiting.pop()
        keys = words[depth][at]
        pivot = keys[len(keys) // 2]
        same = at[keys == pivot]
        if len(same) < len(at):
            for side in (at[keys < pivot], at[keys > pivot]):
                if len(side) and (len(side) >= least or times[side].sum() >= least):
                    waiting.append((side, depth))
        size = int(times[same].sum())
        if pivot and size >= least:
            if depth:
                yield words[: depth + 1, same[0]].view(np.int64).tolist(), size
            if depth + 1 < DEPTH:
                waiting.append((same, depth + 1))


def count_phrases(texts: DataFrame, least: int, group_suffixes: int = GROUP_SUFFIXES) -> tuple[DataFrame, DataFrame]:
    """Counts of all phrases of up to four words that occur ``least`` times, and of words with their texts.

    ``texts`` has the columns ``grp`` and ``text``.  The first result has ``grp``,
    ``words`` (hashes) and ``n``; the second ``grp``, ``word``, ``hash`` and ``n``, where
    the row without a word has the number of all words.
    """
    counts = materialize(_word_counts(texts).where((F.col("n") >= least) | F.col("word").isNull()))
    common = counts.where("word IS NOT NULL")
    bits = _common_bits(common)
    total = counts.where("grp IS NOT NULL AND word IS NULL").agg(F.sum("n")).first()[0] or 0
    groups = max(64, -(-total // group_suffixes))
    crowded = np.zeros(SLOTS, dtype=bool)
    for row in counts.where(F.col("grp").isNull() & (F.col("n") > group_suffixes)).select("hash").toLocalIterator():  # at most SLOTS
        crowded[row["hash"]] = True

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(name: str, parts: list[np.ndarray]) -> pa.RecordBatch:
            dealt = list(_deal(np.hstack(parts), groups, crowded))
            return pa.record_batch([pa.array([name] * len(dealt)), pa.array([g for g, _ in dealt], pa.int32()),
                                    pa.array([s for _, s in dealt], pa.binary())], names=["grp", "part", "suffixes"])

        for batch in batches:
            for name, column in _by_group(batch):
                held, size = [], 0
                for block in word_blocks(column, _SEPARATORS):
                    found = _suffixes(block, bits)
                    if found.shape[1]:
                        held.append(found)
                        size += found.shape[1]
                    if size >= BATCH_SUFFIXES:
                        yield packed(name, held)
                        held, size = [], 0
                if held:
                    yield packed(name, held)

    def sort(key: tuple, table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(s.as_buffer(), np.uint64).reshape(DEPTH + 1, -1) for s in table["suffixes"]]
        table = np.hstack(parts)
        words, times = np.ascontiguousarray(table[:DEPTH]), table[DEPTH].astype(np.int64)
        open_ended = crowded[_slot(combine([words[0], words[1]]))]
        found = []
        for pointers, enough in ((np.flatnonzero(~open_ended), least), (np.flatnonzero(open_ended), 1)):
            if len(pointers):
                found += count_prefixes(words, times, pointers, enough)
        return pa.table({"grp": pa.array([key[0].as_py()] * len(found), pa.string()), "words": pa.array([w for w, _ in found], pa.list_(pa.int64())),
                         "n": pa.array([n for _, n in found], pa.int64())})

    phrases = (
        texts.mapInArrow(deal, "grp string, part int, suffixes binary")
        .repartition(groups, "grp", "part")  # so that a task's share does not grow with the corpus
        .groupBy("grp", "part").applyInArrow(sort, "grp string, words array<long>, n long")
        .groupBy("grp", "words").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    )
    single = common.select("grp", F.array("hash").alias("words"), "n")
    return materialize(phrases.unionByName(single)), counts


def _scored(phrases: DataFrame, covered_percent: int) -> DataFrame:
    """Phrases of two words or more with the score of their weakest cut, without those that live inside longer ones."""
    longer = phrases.where(F.size("words") > 1)
    cuts = longer.select("grp", "words", "n", F.expr("explode(sequence(1, size(words) - 1)) AS k"))
    left = phrases.select("grp", F.col("words").alias("head"), F.col("n").alias("l"))
    right = phrases.select("grp", F.col("words").alias("tail"), F.col("n").alias("r"))
    cut = (
        cuts.withColumn("head", F.expr("slice(words, 1, k)")).withColumn("tail", F.expr("slice(words, k + 1, size(words) - k)"))
        .join(left, ["grp", "head"]).join(right, ["grp", "tail"])
        .select("grp", "words", "n", F.expr("struct((CAST(n AS DECIMAL(30, 0)) * 2000000) div (l + r) AS score, k, l, r) AS cut"),
                F.lit(None).cast("long").alias("longer"))
    )
    inside = F.expr("""explode(flatten(transform(sequence(2, size(words) - 1), size_inside ->
        transform(sequence(1, size(words) - size_inside + 1), start -> slice(words, start, size_inside)))))""")
    cover = longer.where(F.size("words") > 2).select("grp", inside.alias("words"), F.lit(None).cast("long").alias("n"),
                                                     F.lit(None).cast(cut.schema["cut"].dataType).alias("cut"), F.col("n").alias("longer"))
    return (
        cut.unionByName(cover).groupBy("grp", "words")
        .agg(F.max("n").alias("a"), F.min("cut").alias("cut"), F.max("longer").alias("longer"))
        .where(F.col("longer").isNull() | (100 * F.col("longer") < covered_percent * F.col("a")))
        .select("grp", "words", "a", "cut.l", "cut.r", "cut.score")
    )


def collocations(docs: DataFrame, group_column: str = "lang", text_column: str = "text", least: int = 30, top: int = 2000,
                 covered_percent: int = 80, group_suffixes: int = GROUP_SUFFIXES) -> DataFrame:
    """The ``top`` phrases of two to four words in each group of documents.

    Texts are cut at punctuation and line ends, and there into words at blanks and
    tabs; A-Z counts as a-z.  Every cut of a phrase into two parts gives 2,000,000
    times its count over the sum of the parts' counts; the lowest is its score.
    Phrases that occur mostly (``covered_percent``) inside one longer phrase are left out.

    Columns: the group, ``rank``, ``phrase``, ``a`` (its count), ``l`` and ``r`` (those
    of its parts), ``n`` (all words of the group) and ``score``.  Documents without a
    group form the group ``und``; null and empty texts have no words; repeated rows
    count each time; other columns are ignored.
    """
    texts = docs.select(F.coalesce(F.col(group_column).cast("string"), F.lit("und")).alias("grp"), F.col(text_column).alias("text"))
    phrases, counts = count_phrases(texts, least, group_suffixes)
    best = Window.partitionBy("grp").orderBy(F.desc("score"), F.desc("a"))
    chosen = materialize(_scored(phrases, covered_percent).withColumn("place", F.rank().over(best)).where(F.col("place") <= top))
    known = counts.where("grp IS NOT NULL")
    spelled = (
        chosen.select("grp", "words", F.posexplode("words").alias("at", "hash"))
        .join(known.where("word IS NOT NULL").select("grp", "hash", "word"), ["grp", "hash"])
        .groupBy("grp", "words").agg(F.sort_array(F.collect_list(F.struct("at", "word"))).alias("spelled"))
        .select("grp", "words", F.concat_ws(" ", "spelled.word").alias("phrase"))
    )
    order = Window.partitionBy("grp").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        chosen.join(spelled, ["grp", "words"])
        .withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
        .join(known.where("word IS NULL").select("grp", F.col("n")), "grp")
        .select(F.col("grp").alias(group_column), "rank", "phrase", "a", "l", "r", "n", "score")
    )
