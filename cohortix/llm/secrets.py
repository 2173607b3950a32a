"""Finds secrets in texts: known shapes, and strings that a tokenizer finds unusually hard.

Three patterns catch assignments such as ``api_key = ...``, cloud access keys
and long hexadecimal strings.  Everything else is found by token efficiency: a
byte-pair vocabulary built on ordinary text needs many tokens for random
strings, so few characters per token give them away.  Digests, UUIDs and
numbers are excluded first, since they are long but not secret.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEXADECIMAL = re.compile(r"[0-9a-f]{16,}")
MIN_ASSIGNED, MIN_ACCESS_KEY = 12, 18

CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
#: Long strings that identify rather than protect: digests by their usual lengths, UUIDs and numbers.
IDENTIFIER = re.compile(
    r"(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128})"
    r"|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
    r"|[0-9/_=+-]+")
#: What may be a word or is a UUID, between separators.
PART = re.compile(
    r"(?<![A-Za-z0-9])(?:([0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12})|[A-Za-z]{4,})(?![A-Za-z0-9])")
KINDS = ("assign", "access", "hex", "random")
#: The split pattern that belongs to the byte-pair rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"
MAX_CHARS_PER_TOKEN = 2.0


def read_vocabulary(tokenizer_dir: str | None = None) -> bytes:
    """The rank file, read once where the job starts and sent along with it."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as f:
        return f.read()


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=PATTERN, special_tokens={},
                             mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs})


def blank_out(text: str, spans: list[tuple[int, int, str]]) -> str:
    """The text with blanks in place of the spans, so that all positions stay."""
    out, done = [], 0
    for start, end, _ in sorted(spans):
        if end > done:
            start = max(start, done)
            out += [text[done:start], " " * (end - start)]
            done = end
    return "".join([*out, text[done:]])


def random_spans(run: str, encoding: tiktoken.Encoding, max_chars_per_token: float) -> list[tuple[int, int]]:
    """(start, end) of what is random in a run: all of it, or else the long stretches between its words and UUIDs."""

    def is_hard(part: str) -> bool:
        return len(part) < max_chars_per_token * len(encoding.encode_ordinary(part))

    if IDENTIFIER.fullmatch(run):
        return []
    if is_hard(run):
        return [(0, len(run))]
    words = [(m.start(), m.end(), "") for m in PART.finditer(run) if m[1] or not is_hard(m[0])]
    return [m.span() for m in CANDIDATE.finditer(blank_out(run, words))
            if not IDENTIFIER.fullmatch(m[0].strip("/_=+-")) and is_hard(m[0])]


def find_spans(text: str, encoding: tiktoken.Encoding, max_chars_per_token: float) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every secret, by start and then kind; random strings are sought in what the patterns leave."""
    found = [(m.start(), m.end(), "assign") for m in ASSIGNMENT.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
    found += [(m.start(), m.end(), "access") for m in ACCESS_KEY.finditer(text) if m.end() - m.start() >= MIN_ACCESS_KEY]
    found += [(m.start(), m.end(), "hex") for m in HEXADECIMAL.finditer(text)]
    for m in CANDIDATE.finditer(blank_out(text, found)):
        found += [(m.start() + a, m.start() + b, "random") for a, b in random_spans(m[0], encoding, max_chars_per_token)]
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[2])))


def redact(text: str, spans: list[tuple[int, int, str]], mask: str) -> str:
    """The text with every span, or run of overlapping spans, replaced by ``mask``."""
    out, done = [], 0
    for start, end, _ in spans:
        if start >= done:
            out += [text[done:start], mask]
        done = max(done, end)
    return "".join([*out, text[done:]])


def _listed(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def scan_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 tokenizer_dir: str | None = None, max_chars_per_token: float = MAX_CHARS_PER_TOKEN) -> DataFrame:
    """One row per document with its secrets.

    Columns: the id, the counts ``n_assign``, ``n_access``, ``n_hex`` and
    ``n_random``, ``base_sha256`` (digest of the pattern spans) and ``spans``
    (``kind:start:end`` in code points, end exclusive).  A null or empty text
    has no spans.  Other columns of ``docs`` are ignored; repeated rows are
    scanned each.
    """
    ranks = read_vocabulary(tokenizer_dir)

    @F.pandas_udf("n_assign long, n_access long, n_hex long, n_random long, base_sha256 string, spans string")
    def scan(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoding = _encoding(ranks)
        for texts in parts:
            rows = []
            for text in texts:
                spans = find_spans(text or "", encoding, max_chars_per_token)
                kinds = [s[2] for s in spans]
                base = _listed([s for s in spans if s[2] != "random"])
                rows.append((*map(kinds.count, KINDS), hashlib.sha256(base.encode()).hexdigest(), _listed(spans)))
            yield pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "n_random", "base_sha256", "spans"])

    found = docs.select(F.col(id_column), scan(F.col(text_column)).alias("found"))
    return found.select(id_column, "found.*")


def redact_secrets(docs: DataFrame, text_column: str = "text", tokenizer_dir: str | None = None,
                   max_chars_per_token: float = MAX_CHARS_PER_TOKEN, mask: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in the text replaced by ``mask``; clean texts and nulls stay as they are."""
    ranks = read_vocabulary(tokenizer_dir)

    @F.arrow_udf("string")
    def clean(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = _encoding(ranks)

        def masked(text: str | None) -> str | None:
            return text and redact(text, find_spans(text, encoding, max_chars_per_token), mask)

        for texts in parts:  # a few hundred Python strings at a time
            blocks = [pa.array([masked(t.as_py()) for t in texts[i : i + 500]], pa.string()) for i in range(0, len(texts), 500)]
            yield pa.concat_arrays(blocks or [pa.array([], pa.string())])

    return docs.withColumn(text_column, clean(F.col(text_column)))
