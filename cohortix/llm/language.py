"""Tells the language of texts, and of the spans of mixed texts.

Every word gets a score per language from its character triples, counted over
labelled documents.  The script of its first letter rules out languages that are
not written in it.  Viterbi then finds the best language for each word of a text,
where changing the language between two words costs a fixed penalty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRIPLES = 1 << 16
SWITCH_PENALTY = 12.0
#: A language is written in the scripts that hold at least this share of its letters.
SCRIPT_SHARE = 0.01
BLOCK_CHARS = 2_000_000
UNDETERMINED = "und"

#: First code point of each script's ranges, by Unicode block.
SCRIPT_STARTS = [
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0700, "other"), (0x0900, "devanagari"), (0x0980, "bengali"), (0x0A00, "gurmukhi"),
    (0x0A80, "gujarati"), (0x0B00, "oriya"), (0x0B80, "tamil"), (0x0C00, "telugu"), (0x0C80, "kannada"),
    (0x0D00, "malayalam"), (0x0D80, "sinhala"), (0x0E00, "thai"), (0x0E80, "lao"), (0x0F00, "tibetan"),
    (0x1000, "myanmar"), (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "ethiopic"), (0x13A0, "other"),
    (0x1780, "khmer"), (0x1800, "mongolian"), (0x18B0, "other"), (0x1D00, "latin"), (0x1F00, "greek"),
    (0x2000, "latin"), (0x2DE0, "cyrillic"), (0x2E00, "han"), (0x3040, "kana"), (0x3100, "han"),
    (0x3130, "hangul"), (0x3190, "han"), (0xA000, "other"), (0xA640, "cyrillic"), (0xA6A0, "latin"),
    (0xA800, "other"), (0xAC00, "hangul"), (0xF900, "han"), (0xFB00, "latin"), (0xFB1D, "hebrew"),
    (0xFB50, "arabic"), (0xFF00, "latin"), (0xFF66, "kana"), (0xFFA0, "hangul"), (0x10000, "other"), (0x20000, "han"),
]
SCRIPTS = sorted({name for _, name in SCRIPT_STARTS})


@lru_cache(maxsize=1)
def _characters() -> tuple[np.ndarray, np.ndarray]:
    """By code point: the lower-case letter (0: no letter), and its script's number."""
    lower = np.zeros(0x110000, np.uint32)
    for c in range(0x110000):
        if (char := chr(c)).isalpha():
            small = char.lower()
            lower[c] = ord(small) if len(small) == 1 else c
    starts = np.array([s for s, _ in SCRIPT_STARTS])
    numbers = np.array([SCRIPTS.index(name) for _, name in SCRIPT_STARTS], np.uint8)
    return lower, numbers[np.searchsorted(starts, np.arange(0x110000), side="right") - 1]


@dataclass
class Letters:
    """The words of some texts: runs of letters, with their character triples."""

    triples: np.ndarray  # of every letter, with its neighbours in the text
    starts: np.ndarray  # of every word among the letters
    sizes: np.ndarray  # letters in every word
    scripts: np.ndarray  # of every word's first letter
    positions: np.ndarray  # of every word's first letter in its text
    bounds: np.ndarray  # words before every text

    @staticmethod
    def of(texts: list[str | None]) -> Letters:
        lower, script = _characters()
        lengths = np.array([len(t or "") + 1 for t in texts])
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        codes = np.frombuffer("\n".join([t or "" for t in texts] + [""]).encode("utf-32-le"), np.uint32)
        chars = lower[codes].astype(np.uint64)
        around = np.concatenate([np.zeros(1, np.uint64), chars, np.zeros(1, np.uint64)])
        at = np.flatnonzero(chars)
        hashed = (around[at] * np.uint64(0x9E3779B97F4A7C15) + chars[at]) * np.uint64(0xC4CEB9FE1A85EC53) + around[at + 2]
        triples = ((hashed * np.uint64(0xFF51AFD7ED558CCD)) >> np.uint64(48)).astype(np.int32)
        first = np.flatnonzero(around[at] == 0)
        where = at[first]
        bounds = np.searchsorted(where, offsets)
        return Letters(triples, first, np.diff(np.append(first, len(at))), script[codes[where]],
                       where - np.repeat(offsets[:-1], np.diff(bounds)), bounds)


@dataclass
class LanguageModel:
    languages: list[str]
    log_shares: np.ndarray  # language x triple
    written_in: np.ndarray  # script x language


def _blocks(column: pa.Array) -> Iterator[tuple[int, list[str | None]]]:
    """Runs of texts with about BLOCK_CHARS characters together, and the row each run starts at."""
    texts: list[str | None] = []
    first = size = 0
    for row, text in enumerate(column):
        texts.append(text.as_py())
        size += len(texts[-1] or "")
        if size >= BLOCK_CHARS:
            yield first, texts
            texts, first, size = [], row + 1, 0
    if texts:
        yield first, texts


def train(docs: DataFrame, text_column: str = "text", lang_column: str = "lang") -> LanguageModel:
    """Counts the character triples and scripts of every labelled text; rows without a text or label add nothing.

    The model holds 65,536 numbers per language, whatever the size of ``docs``.
    """
    script_buckets = TRIPLES + np.arange(len(SCRIPTS))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for part in batches:
            langs = np.array(part.column(1).to_pylist(), dtype=object)
            for first, texts in _blocks(part.column(0)):
                own = langs[first : first + len(texts)]
                for lang in set(own):
                    words = Letters.of([t for t, x in zip(texts, own) if x == lang])
                    total = counts.setdefault(lang, np.zeros(TRIPLES + len(SCRIPTS), np.int64))
                    total[:TRIPLES] += np.bincount(words.triples, minlength=TRIPLES)
                    total[TRIPLES:] += np.bincount(words.scripts, words.sizes, len(SCRIPTS)).astype(np.int64)
        for lang, total in counts.items():
            buckets = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(buckets), pa.string()), pa.array(buckets, pa.int64()),
                                              pa.array(total[buckets])], names=["lang", "bucket", "n"])

    known = docs.select(F.col(text_column), F.col(lang_column)).where(F.col(text_column).isNotNull() & F.col(lang_column).isNotNull())
    counted = known.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(set(counted["lang"]))
    table = np.zeros((len(languages), TRIPLES + len(SCRIPTS)))
    table[counted["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy(int), counted["bucket"].to_numpy(int)] = counted["n"]
    triples, scripts = table[:, :TRIPLES] + 0.1, table[:, script_buckets]
    shares = scripts / np.maximum(scripts.sum(axis=1, keepdims=True), 1)
    return LanguageModel(languages, np.log(triples / triples.sum(axis=1, keepdims=True)).astype(np.float32), shares.T >= SCRIPT_SHARE)


def best_path(scores: np.ndarray, bounds: np.ndarray, penalty: float) -> np.ndarray:
    """The best label for every word: the highest sum of scores less ``penalty`` per change inside a text.

    ``scores`` has a row per word and a column per label.  All texts advance by
    one word at a time together, the longest first, so that those still running
    stay in front.
    """
    labels = np.zeros(len(scores), np.int16)
    counts = np.diff(bounds)
    order = np.argsort(-counts, kind="stable")
    first = bounds[:-1][order]
    running = np.searchsorted(-counts[order], -np.arange(1, counts.max(initial=0) + 1), side="right")
    if not len(running):
        return labels
    came_from = np.empty(scores.shape, np.int16)
    own = np.arange(scores.shape[1], dtype=np.int16)
    total = np.zeros((running[0], scores.shape[1]))
    ends = np.zeros(len(counts), np.int16)
    for step, n in enumerate(running):
        if step:
            if n < len(total):
                ends[n : len(total)] = total[n:].argmax(axis=1)
                total = total[:n]
            best = total.argmax(axis=1)
            switched = total[np.arange(n), best] - penalty
            change = total < switched[:, None]
            came_from[first[:n] + step] = np.where(change, best[:, None], own)
            total = np.where(change, switched[:, None], total)
        total = total + scores[first[:n] + step]
    ends[: len(total)] = total.argmax(axis=1)
    for step in range(len(running) - 1, -1, -1):
        n = running[step]
        at = first[:n] + step
        labels[at] = ends[:n]
        if step:
            ends[:n] = came_from[at, ends[:n]]
    return labels


def labelled(text: Column, model: LanguageModel, penalty: float = SWITCH_PENALTY) -> Column:
    """The language of a text as a struct.

    Fields: ``lang_pred`` (the language with most letters; ``und`` for a text that is
    null or has no letter, or without any learned language), ``score`` (its share of
    the letters, 0 to 1), ``spans`` (language, start and end of each run of words, in
    characters) and ``fit`` (the share of the letters in words that some learned
    language makes likelier than letters drawn at random).
    """
    languages = pa.array([*model.languages, UNDETERMINED])

    def label(texts: list[str | None]) -> pa.Array:
        words = Letters.of(texts)
        rows, n, size = np.repeat(np.arange(len(texts)), np.diff(words.bounds)), len(words.starts), len(model.languages)
        best, share, fit = np.full(len(texts), size), np.zeros(len(texts)), np.zeros(len(texts))
        labels = np.full(n, size)
        if n and size:
            scores = np.stack([np.add.reduceat(shares[words.triples], words.starts) for shares in model.log_shares], axis=1)
            possible = model.written_in[words.scripts]
            scores[~possible & possible.any(axis=1, keepdims=True)] -= 1e6
            fitting = scores.max(axis=1) > -np.log(TRIPLES) * words.sizes
            labels = best_path(scores, words.bounds, penalty)
            letters = np.bincount(rows * size + labels, words.sizes, len(texts) * size).reshape(-1, size)
            total = letters.sum(axis=1)
            best = np.where(total > 0, letters.argmax(axis=1), size)
            share = letters.max(axis=1) / np.maximum(total, 1)
            fit = np.bincount(rows, words.sizes * fitting, len(texts)) / np.maximum(total, 1)
        change = np.flatnonzero(np.diff(rows, prepend=-1) | np.diff(labels, prepend=-1))
        last = np.append(change[1:], n)[: len(change)] - 1
        spans = pa.StructArray.from_arrays(
            [languages.take(pa.array(labels[change])), pa.array(words.positions[change], pa.int32()),
             pa.array(words.positions[last] + words.sizes[last], pa.int32())], names=["lang", "start", "end"])
        ends = np.searchsorted(rows[change], np.arange(len(texts) + 1))
        return pa.StructArray.from_arrays(
            [languages.take(pa.array(best)), pa.array(share), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), spans), pa.array(fit)],
            names=["lang_pred", "score", "spans", "fit"])

    @F.arrow_udf("lang_pred string, score double, spans array<struct<lang: string, start: int, end: int>>, fit double")
    def found(column: pa.Array) -> pa.Array:
        return pa.concat_arrays([label(texts) for _, texts in _blocks(column)] or [label([])])

    return found(text)


def identify(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text",
             penalty: float = SWITCH_PENALTY, keep: dict[str, Column] | None = None) -> DataFrame:
    """One row per document: the id, the columns of ``keep``, and ``lang_pred``, ``score`` and ``spans`` of :func:`labelled`."""
    kept = [c.alias(name) for name, c in (keep or {}).items()]
    return docs.select(F.col(id_column), *kept, labelled(F.col(text_column), model, penalty).alias("found")).select(
        id_column, *(keep or {}), "found.lang_pred", "found.score", "found.spans")
