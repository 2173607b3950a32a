"""Finds documents whose word shingles overlap, exactly, without comparing all pairs.

Documents with equal shingle sets are one node.  A node's shingles are ordered
from rare to frequent.  Two sets as similar as asked must share one shingle in
their first few, or ``m`` shingles if both look at ``m - 1`` more.  Each document
picks its own ``m``: the frequencies in its prefix bound how many others can share
``m`` of them, and the cheapest ``m`` wins.

Only components are wanted, so most pairs inside a large group of near copies
need no look.  First every node is compared with one leader per prefix shingle,
the node that has it earliest and so has fewest oddities of its own.  After that
every pair that no chain of links joins yet is counted, and verified if it shares
enough.

Where many nodes hold a shingle, even the pairs left over would grow with the
square of their number.  There each node is described by its difference from the
leader, the shingles that only one of the two has.  Two similar nodes that are not
both linked with the leader have differences that overlap, so nodes meet by the
rarest shingles of their differences instead.  What only one node's difference
holds cannot overlap, which rules out most pairs before they meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortix.llm.components import connected_components
from cohortix.llm.id_filters import only_ids, without_ids
from cohortix.llm.words import WHITESPACE, WordBlock, combine, mix, word_blocks
from cohortix.sources.storage import materialize

#: Cells of the frequency table, which only orders shingles: collisions cost time, never results.
CELLS = 1 << 20
CELLS_PER_ROW = 1 << 12
MAX_MATCHES = 16
#: Nodes that hold a shingle meet pair by pair up to this number, by their differences from a leader beyond it.
PAIRED_HOLDERS = 64
#: Reading one shingle's list entry costs 1; comparing two documents costs this.
COMPARE_COST = 20.0
WORD = r"[^\x20\x09-\x0D]+"


def shingles(block: WordBlock, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of every shingle; a row with fewer words has all of them as its only one."""
    hashes, at = block.grams(size)
    rows = np.searchsorted(block.bounds, at, side="right") - 1
    counts = np.diff(block.bounds)
    for n in range(1, size):
        short = np.flatnonzero(counts == n)
        first = block.bounds[short]
        hashes = np.concatenate([hashes, combine([block.hashes[first + j] for j in range(n)])])
        rows = np.concatenate([rows, short])
    return hashes, rows


def shingle_levels(docs: DataFrame, text_column: str, size: int) -> np.ndarray:
    """How frequent the shingles in each cell are, over all documents, as steps of a quarter power of two."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(CELLS, np.int64)
        for part in batches:
            for block in word_blocks(part.column(0), WHITESPACE):
                cells += np.bincount((shingles(block, size)[0] & np.uint64(CELLS - 1)).astype(np.int64), minlength=CELLS)
        yield _cell_rows({i: cells[i * CELLS_PER_ROW : (i + 1) * CELLS_PER_ROW] for i in range(CELLS // CELLS_PER_ROW)})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for part in batches:
            for i, n in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                total[i] = total.get(i, 0) + np.frombuffer(n, np.int64)
        yield _cell_rows(total)

    ddl = "part int, n binary"
    summed = docs.select(text_column).mapInArrow(count, ddl).repartition(F.col("part")).mapInArrow(add, ddl).collect()
    cells = np.zeros(CELLS)
    for row in summed:  # the table's fixed number of cells, whatever the number of documents
        cells[row["part"] * CELLS_PER_ROW :][:CELLS_PER_ROW] = np.frombuffer(row["n"], np.int64)
    return np.round(4 * np.log2(np.maximum(cells - cells.mean(), 1))).astype(np.uint8)


def _cell_rows(cells: dict[int, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(list(cells), pa.int32()), pa.array([c.tobytes() for c in cells.values()], pa.binary())],
                                      names=["part", "n"])


def choose_prefixes(sizes: np.ndarray, starts: np.ndarray, frequency: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Per document: the matches to ask for, and the length of the prefix that guarantees them.

    ``frequency`` holds the documents' shingle frequencies, ordered inside each
    document; ``sizes`` and ``starts`` say where each document's lie.
    """
    needed = -(-percent * sizes // 100)  # fewest shingles shared with any partner
    reached = np.concatenate([[0.0], np.cumsum(frequency)])
    best, matches = np.full(len(sizes), np.inf), np.ones(len(sizes), np.int64)
    for m in range(1, MAX_MATCHES + 1):
        allowed = m <= needed
        length = np.where(allowed, sizes - needed + m, 0)
        entries = reached[starts + length] - reached[starts]
        cost = np.where(allowed, entries + COMPARE_COST * entries / m, np.inf)
        matches = np.where(cost < best, m, matches)
        best = np.minimum(best, cost)
    return matches, sizes - needed + matches


def _prefix_table(docs: DataFrame, id_column: str, text_column: str, size: int, percent: int, levels: np.ndarray) -> DataFrame:
    """Per document: number of shingles, a 128-bit digest of the set, its prefix and the matches to ask for."""
    id_type = docs.select(id_column).schema[0].dataType.simpleString()
    packed = levels.tobytes()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        level_of = np.frombuffer(packed, np.uint8)
        for part in batches:
            for block in word_blocks(part.column(1), WHITESPACE):
                hashes, rows = shingles(block, size)
                level = level_of[(hashes & np.uint64(CELLS - 1)).astype(np.int64)]
                order = np.lexsort((hashes, level, rows))
                hashes, rows, level = hashes[order], rows[order], level[order]
                new = np.ones(len(hashes), bool)
                new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
                hashes, rows, level = hashes[new], rows[new], level[new]
                ends = np.searchsorted(rows, np.arange(block.rows + 1))
                sizes, starts = np.diff(ends), ends[:-1]
                matches, length = choose_prefixes(sizes, starts, 2.0 ** (level / 4), percent)
                length = np.where(sizes > 0, length, 0)
                sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes + np.uint64(salt)))]) for salt in (1, 2)]
                digest = np.stack([s[ends[1:]] - s[starts] for s in sums], axis=1)
                offsets = np.concatenate([[0], np.cumsum(length)])
                at = np.arange(offsets[-1]) - np.repeat(offsets[:-1] - starts, length)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).slice(block.first, block.rows), pa.array(sizes, pa.int64()),
                     pa.array([d.tobytes() for d in digest], pa.binary()), pa.array(matches, pa.int32()),
                     pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(hashes[at].view(np.int64)))],
                    names=["id", "n", "digest", "matches", "prefix"])

    return docs.select(id_column, text_column).mapInArrow(
        scan, f"id {id_type}, n long, digest binary, matches int, prefix array<long>")


@lru_cache(maxsize=64)
def _shingle_set(text: str, size: int) -> frozenset:
    words = text.encode().lower().split()
    return frozenset(zip(*[words[i:] for i in range(size)])) if len(words) >= size else frozenset([tuple(words)])


def _similar(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose texts in ``docs`` are as similar as asked."""

    @F.arrow_udf("boolean")
    def verify(left: pa.Array, right: pa.Array) -> pa.Array:
        def linked(a: str, b: str) -> bool:
            x, y = _shingle_set(a, size), _shingle_set(b, size)
            shared = len(x & y)
            return 100 * shared >= percent * (len(x) + len(y) - shared)

        found = pa.array([linked(a.as_py(), b.as_py()) for a, b in zip(left, right)], pa.bool_())
        _shingle_set.cache_clear()  # the worker lives on
        return found

    pairs = materialize(pairs)
    texts = only_ids(docs, pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct())
    with_b = pairs.join(texts.toDF("b", "text_b"), "b")  # leaders first: while rows are short, many may have the same one
    return materialize(with_b.join(texts.toDF("a", "text_a"), "a").where(verify("text_a", "text_b")).select("a", "b"))


def _shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted, distinct shingle hashes of every text."""
    for block in word_blocks(texts, WHITESPACE):
        hashes, rows = shingles(block, size)
        order = np.argsort(rows, kind="stable")
        yield from map(np.unique, np.split(hashes[order], np.searchsorted(rows[order], np.arange(1, block.rows))))


def _differences(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """For pairs of a ``node`` and a ``leader``: set size, the shingles that only one of them has, and if the two link."""
    id_type = docs.schema["id"].dataType.simpleString()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            found = []
            for own, leader in zip(_shingle_sets(part.column(2), size), _shingle_sets(part.column(3), size)):
                difference = np.setxor1d(own, leader, True)
                linked = (100 + percent) * len(difference) <= (100 - percent) * (len(own) + len(leader))
                found.append((len(own), len(difference), linked, difference.view(np.int64)))
            columns = [pa.array([row[i] for row in found], kind) for i, kind in
                       enumerate([pa.int64(), pa.int64(), pa.bool_(), pa.list_(pa.int64())])]
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), *columns],
                                             names=["node", "leader", "n", "apart", "linked", "difference"])

    pairs = materialize(pairs)
    texts = only_ids(docs, pairs.select(F.col("node").alias("id")).union(pairs.select("leader")).distinct())
    read = pairs.join(texts.toDF("leader", "leader_text"), "leader").join(texts.toDF("node", "text"), "node")
    return materialize(read.select("node", "leader", "text", "leader_text").mapInArrow(
        compare, f"node {id_type}, leader {id_type}, n long, apart long, linked boolean, difference array<long>"))


def shared_differences(differences: DataFrame) -> DataFrame:
    """Every node with the part of its ``difference`` that others from the same leader have too, from rare to frequent."""
    entries = differences.select("leader", "node", F.explode("difference").alias("shingle"))
    holders = entries.groupBy("leader", "shingle").agg(F.count("*").alias("holders")).where("holders > 1")
    shared = entries.join(holders, ["leader", "shingle"]).groupBy("leader", "node").agg(
        F.array_sort(F.collect_list(F.struct("holders", "shingle")))["shingle"].alias("shared"))
    return differences.drop("difference").join(shared, ["leader", "node"])


def meeting_by_differences(nodes: DataFrame, percent: int) -> DataFrame:
    """Pairs of different components whose shared differences can overlap as much as similarity demands.

    Nodes meet by the rarest shingle in both lists, and only where enough follows it in either.
    """
    placed = nodes.select("leader", "node", "component", "n", "apart", "linked", F.size("shared").alias("size"),
                          F.posexplode("shared").alias("place", "shingle")).withColumn("left", F.col("size") - F.col("place"))
    # no partner has more than n * 100 / percent shingles, so this many of the difference must be shared at least
    placed = placed.where(percent * (F.col("apart") - F.col("left")) <= (100 - percent) * F.col("n"))
    x, y = placed.alias("x"), placed.alias("y")
    least_apart = F.col("x.apart") + F.col("y.apart") - 2 * F.least("x.left", "y.left")
    return x.join(y, (F.col("x.leader") == F.col("y.leader")) & (F.col("x.shingle") == F.col("y.shingle"))
                  & (F.col("x.node") < F.col("y.node")) & (F.col("x.component") != F.col("y.component"))
                  & ~(F.col("x.linked") & F.col("y.linked"))
                  & (100 * F.least("x.n", "y.n") >= percent * F.greatest("x.n", "y.n"))
                  & ((100 + percent) * least_apart <= (100 - percent) * (F.col("x.n") + F.col("y.n")))
                  ).select("x.leader", F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct()


def _linked_by_differences(differences: DataFrame, percent: int) -> DataFrame:
    """The pairs of different components that are as similar as asked, told by their differences from one leader."""
    nodes = materialize(shared_differences(differences))
    lists = nodes.select("leader", "node", "n", "apart", "shared")
    both = (meeting_by_differences(nodes, percent).join(lists.toDF("leader", "a", "na", "apart_a", "shared_a"), ["leader", "a"])
            .join(lists.toDF("leader", "b", "nb", "apart_b", "shared_b"), ["leader", "b"]))
    apart = F.col("apart_a") + F.col("apart_b") - 2 * F.size(F.array_intersect("shared_a", "shared_b"))
    return both.where((100 + percent) * apart <= (100 - percent) * (F.col("na") + F.col("nb"))).select("a", "b").distinct()


def _may_count(x: str, y: str, percent: int) -> Column:
    """Whether an entry can be one of the first shared shingles of two documents that are similar enough.

    The sizes must allow the similarity, and the places must leave room for the
    shingles that the two would still have to share after this one.
    """
    nx, ny = F.col(f"{x}.n"), F.col(f"{y}.n")
    spare = F.least(f"{x}.matches", f"{y}.matches") - 1 - F.ceil(F.lit(percent) * (nx + ny) / (100 + percent))
    return ((100 * F.least(nx, ny) >= percent * F.greatest(nx, ny))
            & (F.col(f"{x}.place") <= nx + spare) & (F.col(f"{y}.place") <= ny + spare))


def _candidates(joined: DataFrame, percent: int) -> DataFrame:
    """Pairs that share enough of their prefixes, from rows with the entries ``x`` and ``y`` of a shared shingle.

    The place of the first shared shingle bounds how many the two can share at all.
    ``elsewhere`` says how many of a node's prefix shingles are not among the entries.
    """
    overlap = F.ceil(F.lit(percent) * (F.col("nx") + F.col("ny")) / (100 + percent))  # fewest shared shingles
    return (
        joined.where(_may_count("x", "y", percent))
        .groupBy(F.col("x.node").alias("a"), F.col("y.node").alias("b"))
        .agg(F.count("*").alias("hits"), F.min("x.place").alias("px"), F.min("y.place").alias("py"), F.first("x.n").alias("nx"),
             F.first("y.n").alias("ny"), F.first(F.least(F.col("x.matches") - F.col("x.elsewhere"), F.col("y.matches") - F.col("y.elsewhere"))).alias("asked"))
        .where((F.col("hits") >= F.col("asked")) & (F.col("nx") - F.col("px") >= overlap) & (F.col("ny") - F.col("py") >= overlap))
        .select("a", "b")
    )


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """One row per document with the group of near copies it belongs to.

    Words are separated by ASCII white space, A-Z read as a-z.  Two documents
    link when their sets of ``size``-word shingles share at least ``percent`` of
    their union; a text with fewer words is one shingle, and one without words
    links with nothing.  Columns: the id, ``n_shingles`` and ``component_id``,
    the smallest id that links lead to, the document's own included.  Ids should
    be unique and not null; other columns are ignored.
    """
    docs = docs.select(id_column, text_column)
    levels = shingle_levels(docs, text_column, size)
    scanned = materialize(_prefix_table(docs, id_column, text_column, size, percent, levels).withColumn("row", F.monotonically_increasing_id()))
    filled = scanned.where("n > 0 AND id IS NOT NULL")
    first = filled.groupBy("digest").agg(F.min(F.struct("id", "row")).alias("first"), F.count("*").alias("copies"))
    nodes = first.select("digest", F.col("first.id").alias("node"))
    copies = filled.select("digest", "row").join(first.where("copies > 1"), "digest").where(F.col("row") != F.col("first.row")).select("row")
    sets = without_ids(filled.select("id", "n", "matches", "prefix", "row"), materialize(copies), "row")  # prefixes stay where they are
    entries = sets.select(F.col("id").alias("node"), "n", "matches", F.posexplode("prefix").alias("place", "shingle"))
    repeated = materialize(entries.groupBy("shingle").count().where("count > 1").select("shingle"))
    held = materialize(only_ids(entries, repeated, "shingle"))

    docs = docs.toDF("id", "text")

    entry = F.struct("place", "node", "n", "matches", F.lit(0).alias("elsewhere"))
    leaders = held.groupBy("shingle").agg(F.min(entry).alias("y"))
    to_leader = held.select("shingle", entry.alias("x")).join(leaders, "shingle").where(F.col("x.node") != F.col("y.node"))
    links = _similar(_candidates(to_leader, percent), docs, size, percent)
    joined = connected_components(links)

    placed = held.join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    split = placed.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("holders"),
                                          F.min(F.struct("place", "node"))["node"].alias("leader")).where("low < high")
    open_entries = materialize(placed.join(split.select("shingle", "holders", "leader"), "shingle"))
    crowded = open_entries.where(F.col("holders") > PAIRED_HOLDERS)
    elsewhere = crowded.groupBy("node").agg(F.count("*").alias("elsewhere"))
    paired = open_entries.where(F.col("holders") <= PAIRED_HOLDERS).join(elsewhere, "node", "left").fillna(0, ["elsewhere"])
    x, y = paired.alias("x"), paired.alias("y")
    apart = x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.node") < F.col("y.node"))
                   & (F.col("x.component") != F.col("y.component")) & _may_count("x", "y", percent))

    first_shared = crowded.where(100 * F.col("place") <= (100 - percent) * F.col("n"))  # where similar nodes must meet
    differences = _differences(first_shared.select("node", "leader").distinct(), docs, size, percent)
    to_leaders = differences.where("linked AND node <> leader").select(F.col("node").alias("a"), F.col("leader").alias("b"))
    described = differences.join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    by_differences = _linked_by_differences(described, percent)
    component = connected_components(links.union(to_leaders).union(by_differences).union(_similar(_candidates(apart, percent), docs, size, percent)))
    named = nodes.join(component, "node", "left").select("digest", F.coalesce("component", "node").alias("component_id"))
    result = scanned.select("id", "n", F.when(F.col("n") > 0, F.col("digest")).alias("digest")).join(named, "digest", "left")
    return result.select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))
