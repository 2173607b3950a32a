"""Rates documents with few or no hand-made labels.

Several rough labellers vote on every document.  Expectation-maximisation over
the counts of their vote patterns estimates how often each is right, and so how
likely a document of each pattern is bad.  These likelihoods are the labels on
which a linear scorer over hashed parts of the text learns, and the scorer rates
all documents.  One such model finds worthless text by its letter triples, another
one abuse by how its words begin.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 12
SAMPLE_DOCUMENTS = 4_000
#: The largest share of good documents that a labeller may flag; it tells the two kinds apart.
FALSE_ALARMS = 0.0005
SIGNS = b"*#%&$!|<>{}[]\\^~=_@"
CAPITALS = bytes(range(65, 91))
WORD_END = re.compile(r"[^\W\d_]+[.,;:?!]?")
ABUSE = [  # overlapping word lists, one labeller each
    {"idiot", "moron", "loser", "clown", "scum"},
    {"stupid", "pathetic", "worthless", "disgusting", "trash"},
    {"idiot", "stupid", "trash", "scum", "pathetic"},
    {"moron", "disgusting", "loser", "worthless", "clown"},
]


def worthless_votes(text: str) -> list[bool]:
    """Signs, capitals, repeated words, repeated lines, odd words and odd word lengths."""
    raw, words = text.encode(), text.split()
    lines = [line for line in text.split("\n") if line]
    size, n = max(len(raw), 1), max(len(words), 1)
    odd = sum(1 for w in words if WORD_END.fullmatch(w) is None)
    return [
        len(raw) - len(raw.translate(None, SIGNS)) > 0.02 * size,
        len(raw) - len(raw.translate(None, CAPITALS)) > 0.3 * size,
        n >= 20 and len(set(words)) < 0.4 * n,
        len(lines) >= 4 and len(set(lines)) < 0.7 * len(lines),
        odd > 0.15 * n,
        not 2.5 <= sum(map(len, words)) / n <= 12,
    ]


def abuse_votes(text: str) -> list[bool]:
    words = set(re.findall(r"[a-z]+", text.lower()))
    return [not words.isdisjoint(group) for group in ABUSE]


def estimate_posteriors(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """The chance that a document of each vote pattern is bad.

    Two kinds of documents are assumed, in which labellers vote independently.
    The start counts any vote as a sign of the bad kind.
    """
    if not len(patterns):
        return np.zeros(0)
    bad = np.where(patterns.any(axis=1), 0.9, 0.02)
    for _ in range(rounds):
        logs = []
        for share, most in ((1 - bad, FALSE_ALARMS), (bad, 1 - 1e-6)):
            weight = share * counts
            total = weight.sum() + 1e-9
            rate = np.clip((weight @ patterns + 0.01) / (total + 0.02), 1e-6, most)
            logs.append(np.log(total / counts.sum()) + patterns @ np.log(rate) + (1 - patterns) @ np.log(1 - rate))
        bad = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -50, 50)))
    return bad


def letter_triples(text: str) -> np.ndarray:
    """Buckets of all byte triples of a text."""
    raw = np.frombuffer(f"  {text} ".encode(), np.uint8).astype(np.uint32)
    return ((raw[:-2] << 16 | raw[1:-1] << 8 | raw[2:]) * np.uint32(0x9E3779B1)) >> np.uint32(20)


def word_starts(text: str) -> np.ndarray:
    """Buckets of the first five bytes of all longer words, so that forms of one word count together."""
    raw = np.frombuffer(f" {text.lower()}     ".encode(), np.uint8)
    inside = (raw >= 128) | (raw >= 97) & (raw <= 122)
    first = np.flatnonzero(inside[1:-5] & ~inside[:-6]) + 1
    letters = first[:, None] + np.arange(5)
    start = raw[letters[inside[letters].all(axis=1)]].astype(np.uint64) @ (np.uint64(1) << np.arange(0, 40, 8, dtype=np.uint64))
    return (start * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(52)


def features(hashed: np.ndarray, votes: list[bool]) -> np.ndarray:
    """Shares of the buckets in a whole text; the last buckets hold the votes on it."""
    out = np.sqrt(np.bincount(hashed.astype(np.int64), minlength=BUCKETS) / max(len(hashed), 1))
    out[-len(votes) :] = votes
    return out


def train_scorer(x: np.ndarray, wanted: np.ndarray, steps: int = 500) -> np.ndarray:
    """Logistic regression on soft labels; the last weight is the constant.

    Columns are centred, in place, so that steps can be as large as their widest
    direction allows; otherwise rare word parts would hardly be learned.
    """
    mean = x.mean(axis=0)
    x -= mean
    widest = np.ones(x.shape[1], x.dtype)
    for _ in range(15):
        widest = (x @ widest) @ x
        widest /= np.linalg.norm(widest) + x.dtype.type(1e-9)
    step = x.dtype.type(4 / (np.mean((x @ widest) ** 2) + 1e-3))
    weights, constant, speed, drift = np.zeros(x.shape[1], x.dtype), 0.0, 0.0, 0.0
    wanted = wanted.astype(x.dtype)
    for _ in range(steps):
        miss = wanted - 1 / (1 + np.exp(-(x @ weights + x.dtype.type(constant))))
        speed = 0.97 * speed + miss @ x / len(x) - 1e-6 * weights
        drift = 0.97 * drift + miss.mean()
        weights += step * speed
        constant += 2.0 * drift
    return np.append(weights, constant - mean @ weights)


def fit(docs: DataFrame, vote: Callable[[str], list[bool]], parts: Callable[[str], np.ndarray], known: DataFrame | None, id_column: str, text_column: str) -> np.ndarray:
    """Scorer weights: votes are counted over all documents, the scorer sees SAMPLE_DOCUMENTS of them.

    As many again come from ``known`` (``id``, ``bad``), with the labels that are given there.
    These then show what good documents look like, and a sampled document on which no
    labeller votes is left out: silence, as in a language they do not know, is no judgement.
    """

    @F.pandas_udf("string")
    def pattern(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in texts:
            yield part.map(lambda t: "".join("01"[v] for v in vote(t or "")))

    counted = docs.groupBy(pattern(F.col(text_column)).alias("votes")).count().collect()  # a row per pattern, 64 at most
    patterns = np.array([[c == "1" for c in r["votes"]] for r in counted], dtype=float)
    posterior = dict(zip([r["votes"] for r in counted], estimate_posteriors(patterns, np.array([r["count"] for r in counted], float))))

    labelled = known is not None

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            rows = [(t or "", vote(t or ""), b) for t, b in zip(part.column(0).to_pylist(), part.column(1).to_pylist())]
            rows = [(t, v, b) for t, v, b in rows if b is not None or any(v) or not labelled]
            bad = [posterior["".join("01"[x] for x in v)] if b is None else b for _, v, b in rows]
            yield pa.RecordBatch.from_arrays(
                [pa.array([features(parts(t), v).astype(np.float32).tobytes() for t, v, _ in rows], pa.binary()),
                 pa.array(bad, pa.float64())], names=["x", "bad"])

    def drawn(ids: DataFrame) -> DataFrame:
        return F.broadcast(ids.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_DOCUMENTS))

    own = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    sample = own.join(drawn(own.select("id", F.lit(None).cast("double").alias("bad"))), "id").select("text", "bad")
    if known is not None:
        sample = sample.union(own.join(drawn(known), "id").select("text", "bad"))
    rows = sample.mapInArrow(describe, "x binary, bad double").collect()
    if not rows:
        return np.zeros(BUCKETS + 1, np.float32)
    return train_scorer(np.stack([np.frombuffer(r["x"], np.float32) for r in rows]), np.array([r["bad"] for r in rows]))


def rate_documents(docs: DataFrame, labels: DataFrame | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``quality`` and ``toxicity`` from 0 to 1, and ``keep`` for good documents without abuse.

    ``labels`` may hold judgements of some documents (the id, ``quality`` and
    ``toxic``, 0 or 1), which then teach the scorer beside the votes.  A null text counts as empty.  Other columns are ignored; repeated rows are
    rated each.
    """

    def known(bad: str) -> DataFrame | None:
        return labels and labels.select(F.col(id_column).alias("id"), F.expr(bad).cast("double").alias("bad")).dropna()

    worthless = fit(docs, worthless_votes, letter_triples, known("1 - quality"), id_column, text_column)
    abusive = fit(docs, abuse_votes, word_starts, known("toxic"), id_column, text_column)

    @F.pandas_udf("quality double, toxicity double")
    def rate(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        def chance(hashed: np.ndarray, votes: list[bool], weights: np.ndarray) -> float:
            return 1 / (1 + np.exp(-(features(hashed, votes) @ weights[:-1] + weights[-1])))

        for part in texts:
            part = part.fillna("")
            yield pd.DataFrame({"quality": [1 - chance(letter_triples(t), worthless_votes(t), worthless) for t in part],
                                "toxicity": [chance(word_starts(t), abuse_votes(t), abusive) for t in part]})

    rated = docs.select(F.col(id_column), rate(F.col(text_column)).alias("rated")).select(id_column, "rated.*")
    return rated.withColumn("keep", (F.col("quality") >= 0.5) & (F.col("toxicity") < 0.5))
