"""Scores texts with a two-word model learned from the corpus itself.

Single words and word pairs are counted over all training documents.  Pairs live in
tries that are spread over the cluster: a level of contexts, monotone pointers to
each context's successors (both Elias-Fano coded), the successors, and quantised
probabilities.  The levels are memory-mapped, so a trie may outgrow a worker's
memory.

No trie travels.  Documents are read in chunks; a chunk asks each trie once
for its distinct pairs and gets their probabilities back, so a frequent word costs
a chunk no more than a rare one.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortix.llm.words import WHITESPACE, WordBlock, word_blocks

#: Added to every word's count, so that unknown words have a probability.
WORD_PRIOR = 0.1
#: Observations that the single-word probability counts for beside those after a context.
CONTEXT_PRIOR = 1000.0
CHUNK_TOKENS = 1_500_000
TOKENS_PER_TRIE = 4_000_000
STEPS_PER_DECADE = 2048
BEGIN, END = np.uint64(0x0B5E55ED0B5E55ED), np.uint64(0xE4D0F7EC7E4D0F7E)
WORDS, PAIRS, CHUNK = 0, 1, 2


def pack(values: np.ndarray) -> bytes:
    """Compresses numbers byte by byte: all lowest bytes first, then the next ones, down to the mostly empty highest."""
    planes = values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def unpack(packed: bytes, kind: type) -> np.ndarray:
    planes = pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), "zstd")
    return np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def pack_ascending(values: np.ndarray) -> bytes:
    return pack(np.diff(values, prepend=np.uint64(0)))


def unpack_ascending(packed: bytes) -> np.ndarray:
    return np.cumsum(unpack(packed, np.uint64), dtype=np.uint64)


class EliasFano:
    """Ascending numbers as low bits in whole bytes and high bits in unary: about two bits and the low part each."""

    def __init__(self, values: np.ndarray):
        spread = int(values[-1]) // len(values) if len(values) else 0
        self.low_type = next(t for t in (np.uint8, np.uint16, np.uint32, np.uint64) if spread < 1 << 8 * np.dtype(t).itemsize)
        self.shift = min(8 * np.dtype(self.low_type).itemsize, 63)
        high = (values >> np.uint64(self.shift)).astype(np.int64)
        bits = np.zeros(int(high[-1]) + len(values) if len(values) else 0, bool)
        bits[high + np.arange(len(values))] = True
        self.size = len(values)
        self.low, self.high = _mapped(values.astype(self.low_type)), _mapped(np.packbits(bits))

    def decode(self) -> np.ndarray:
        high = np.flatnonzero(np.unpackbits(self.high))[: self.size] - np.arange(self.size)
        low = self.low.astype(np.uint64) & np.uint64((1 << self.shift) - 1)
        return high.astype(np.uint64) << np.uint64(self.shift) | low


def _mapped(values: np.ndarray) -> np.ndarray:
    """The same values in a nameless temporary file, which the system pages in as needed and removes by itself."""
    if not len(values):
        return values
    with tempfile.TemporaryFile() as file:
        level = np.memmap(file, values.dtype, "w+", shape=values.shape)
    level[:] = values
    return level


class PairTrie:
    """Contexts, their successors and the successors' quantised shares of all tokens."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, tokens: int):
        context, successor = _split(keys)
        first = np.flatnonzero(np.diff(context.astype(np.int64), prepend=-1))
        self.contexts = EliasFano(context[first])
        self.pointers = EliasFano(np.append(first, len(keys)).astype(np.uint64))
        self.successors = _mapped(successor)
        self.codes = _mapped(quantise(counts / tokens))

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """The code of every pair, 0 for unknown ones: finds the context, then searches among its successors only."""
        out = np.zeros(len(keys), np.uint16)
        contexts, pointers = self.contexts.decode(), self.pointers.decode().astype(np.int64)
        if not len(contexts):
            return out
        context, wanted = _split(keys)
        at = np.minimum(np.searchsorted(contexts, context), len(contexts) - 1)
        known = np.flatnonzero(contexts[at] == context)
        low, high, wanted = pointers[at[known]], pointers[at[known] + 1], wanted[known]
        end = high.copy()
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) >> 1
            less = self.successors[middle] < wanted[open_]
            low[open_] = np.where(less, middle + 1, low[open_])
            high[open_] = np.where(less, high[open_], middle)
        hit = low < end
        hit[hit] = self.successors[low[hit]] == wanted[hit]
        out[known[hit]] = self.codes[low[hit]]
        return out


def quantise(shares: np.ndarray) -> np.ndarray:
    """Codes from 1 for shares of at most 1, in equal steps of their logarithm."""
    return (1 + np.round(-STEPS_PER_DECADE * np.log10(shares))).astype(np.uint16)


def restore(codes: np.ndarray) -> np.ndarray:
    return np.where(codes > 0, 10.0 ** ((1.0 - codes) / STEPS_PER_DECADE), 0.0)


def pair_keys(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """4 bits of the word, 32 of the context, 28 more of the word: one context's successors fall into 16 ranges."""
    return word >> np.uint64(60) << np.uint64(60) | context >> np.uint64(32) << np.uint64(28) | word >> np.uint64(32) & np.uint64((1 << 28) - 1)


def _split(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return keys >> np.uint64(28), (keys & np.uint64((1 << 28) - 1)).astype(np.uint32)


def with_ends(block: WordBlock) -> tuple[np.ndarray, np.ndarray]:
    """The block's words with an end after each row, and the rows' new bounds."""
    bounds = block.bounds + np.arange(len(block.bounds))
    tokens = np.full(bounds[-1], END)
    tokens[np.arange(len(block.hashes)) + block.row_of_word()] = block.hashes
    return tokens, bounds


def contexts_of(tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    context = np.concatenate([[BEGIN], tokens[:-1]])
    context[bounds[:-1]] = BEGIN
    return context


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """(ids, learn, tokens, bounds) for runs of documents with about CHUNK_TOKENS tokens."""
    parts: list[tuple] = []

    def joined() -> tuple:
        ids, learn, tokens, bounds = zip(*parts)
        offsets = np.cumsum([0] + [len(t) for t in tokens])
        return (pa.concat_arrays(ids), np.concatenate(learn), np.concatenate(tokens),
                np.concatenate([[0], *[b[1:] + o for b, o in zip(bounds, offsets)]]))

    for part in batches:
        learn = part.column(2).to_numpy(zero_copy_only=False).astype(bool)
        for block in word_blocks(part.column(1), WHITESPACE):
            rows = slice(block.first, block.first + block.rows)
            parts.append((part.column(0).slice(block.first, block.rows), learn[rows], *with_ends(block)))
            if sum(len(p[2]) for p in parts) >= CHUNK_TOKENS:
                yield joined()
                parts = []
    if parts:
        yield joined()


def _counted(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order with their summed counts, without those never counted."""
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    total = np.add.reduceat(counts, first) if len(first) else counts
    return keys[first][total > 0], total[total > 0]


def count_tokens(docs: DataFrame) -> tuple[int, int, int]:
    """Tokens of all documents, and tokens and distinct tokens of the training ones (``id``, ``text``, ``learn``)."""

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, learn, tokens, bounds in _chunks(batches):
            trained = tokens[np.repeat(learn, np.diff(bounds))]
            words = np.unique(trained)
            sizes = np.zeros((2, len(words) + 1), np.int64)  # the last row holds the chunk's totals
            sizes[:, -1] = len(tokens), len(trained)
            yield pa.RecordBatch.from_arrays([pa.array(np.append(words.view(np.int64), 0)), pa.array(np.append(np.ones(len(words), bool), False)),
                                              pa.array(sizes[0]), pa.array(sizes[1])], names=["word", "is_word", "tokens", "trained"])

    words = docs.mapInArrow(distinct, "word long, is_word boolean, tokens long, trained long").groupBy("is_word", "word").agg(
        F.sum("tokens").alias("tokens"), F.sum("trained").alias("trained"))
    row = words.agg(F.sum("tokens"), F.sum("trained"), F.count_if("is_word")).first()
    return row[0] or 0, row[1] or 0, row[2]


def score_texts(docs: DataFrame, learn: str, id_column: str = "doc_id", text_column: str = "text",
                context_prior: float = CONTEXT_PRIOR) -> DataFrame:
    """One row per document with its log10 probability under the model; the SQL condition ``learn`` marks training rows.

    Tokens are the words between ASCII white space, A-Z read as a-z, and one end
    per document, so a null or empty text has one token.  Columns: the id,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (single words only) and ``score``.  Other
    columns are ignored; repeated rows count and are scored each.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.coalesce(F.expr(learn), F.lit(False)).alias("learn"))
    every, trained, distinct = count_tokens(docs)
    tries = max(8, -(-every // TOKENS_PER_TRIE))
    id_type = docs.schema[0].dataType
    edges = (np.arange(1, tries, dtype=object) * (1 << 64) // tries).astype(np.uint64)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 33
        for ids, learns, tokens, bounds in _chunks(batches):
            learned = np.repeat(learns, np.diff(bounds))
            words, place = np.unique(tokens, return_inverse=True)
            pairs, pair_place = np.unique(pair_keys(contexts_of(tokens, bounds), tokens), return_inverse=True)
            rows = []
            for kind, keys, at in ((WORDS, words, place), (PAIRS, pairs, pair_place)):
                counts = np.bincount(at, learned, len(keys)).astype(np.uint32)
                cuts = [0, *np.searchsorted(keys, edges).tolist(), len(keys)]
                rows += [(2 * i + kind, chunk, kind, pack_ascending(keys[a:b]), pack(counts[a:b]))
                         for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
            sink = pa.BufferOutputStream()
            table = pa.record_batch([ids, pa.array(~learns), pa.array(np.diff(bounds))], names=["id", "held_out", "n"])
            with pa.ipc.new_stream(sink, table.schema) as writer:
                writer.write_batch(table)
            rows.append((-1 - chunk, chunk, CHUNK, pack(place.astype(np.uint32)), sink.getvalue().to_pybytes()))
            rows.append((-1 - chunk, chunk, CHUNK + 1, pack_ascending(words), b""))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.binary()))],
                                             names=["target", "chunk", "kind", "a", "b"])
            chunk += 1

    def answer(asked: pd.DataFrame) -> pd.DataFrame:
        kind = asked["kind"].iloc[0]
        if kind >= CHUNK:
            return asked
        keys = [unpack_ascending(k) for k in asked["a"]]
        known, counts = _counted(np.concatenate(keys), np.concatenate([unpack(c, np.uint32) for c in asked["b"]]).astype(np.int64))
        if kind == PAIRS:
            trie = PairTrie(known, counts, max(trained, 1))
            found = [trie.look_up(k) for k in keys]
        else:
            place = [np.searchsorted(known, k) for k in keys]
            known, counts = np.append(known, np.uint64(0)), np.append(counts, 0)
            found = [np.where(known[p] == k, counts[p], 0) for p, k in zip(place, keys)]
        return asked.assign(a=[pack(f) for f in found], b=b"")

    def score(answers: pd.DataFrame) -> pd.DataFrame:
        answers = answers.sort_values("target")
        of = {kind: part for kind, part in answers.groupby("kind")}
        counts = np.concatenate([unpack(a, np.int64) for a in of[WORDS]["a"]])
        codes = np.concatenate([unpack(a, np.uint16) for a in of[PAIRS]["a"]])
        words = unpack_ascending(of[CHUNK + 1]["a"].iloc[0])
        place = unpack(of[CHUNK]["a"].iloc[0], np.uint32)
        rows = pa.ipc.open_stream(of[CHUNK]["b"].iloc[0]).read_pandas()
        bounds = np.concatenate([[0], np.cumsum(rows["n"].to_numpy())])
        tokens, count = words[place], counts[place]
        _, pair_place = np.unique(pair_keys(contexts_of(tokens, bounds), tokens), return_inverse=True)
        single = (count + WORD_PRIOR) / (trained + WORD_PRIOR * (distinct + 1))
        before = np.concatenate([[0], count[:-1]])
        before[bounds[:-1]] = count[bounds[1:] - 1]  # as many beginnings as ends
        joint = restore(codes)[pair_place] * trained
        both = (joint + context_prior * single) / (np.maximum(before, joint) + context_prior)
        total = lambda x: np.add.reduceat(x, bounds[:-1])
        return pd.DataFrame({
            "id": rows["id"], "held_out": rows["held_out"], "n_tokens": rows["n"], "n_known": total((count > 0).astype(np.int64)),
            "train_tokens": trained, "base_score": total(np.log10(single)), "score": total(np.log10(both))})

    message = "target long, chunk long, kind int, a binary, b binary"
    answered = docs.mapInArrow(ask, message).groupBy("target").applyInPandas(answer, message)
    scored = answered.groupBy("chunk").applyInPandas(
        score, f"id {id_type.simpleString()}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    return scored.withColumnRenamed("id", id_column)
