"""Exact copies, common phrases and lexical search against plain computations on small, odd tables."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from cohortix.llm import exact_dedup, lexical_search, phrases

SCHEMA = "doc_id long, text string, lang string, id string, n int, words int, row long"  # some names the operations use inside
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def prose(pick: random.Random, size: int) -> str:
    """Made-up text with a few very common words and punctuation."""
    vocabulary = ["the", "of", "new", "york", "city", "É", "ß-x", "a1"] + [f"w{i}" for i in range(30)]
    words = pick.choices(vocabulary, weights=[9, 8, 5, 5, 4, 3, 2, 2] + [1] * 30, k=size)
    return "".join(w + pick.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", " New York City "]) for w in words)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    pick = random.Random(3)
    texts = [None, "", " \t", "...", "the", prose(pick, 20_000)] + [prose(pick, pick.randint(1, 200)) for _ in range(150)]
    texts += [texts[7]] * 40 + ["THE the"] * 3 + [texts[8].upper()]
    return [(i, t, [None, "en", "de", "und"][i % 4], "x", 1, 2, 3) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates(docs, empty, rows):
    same = defaultdict(list)
    for row in rows:
        same[row[1] or ""].append(row[0])
    want = {(i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in same.items() for i in ids}
    assert {tuple(r) for r in exact_dedup.exact_duplicates(docs).collect()} == want
    assert exact_dedup.exact_duplicates(empty).collect() == []


def test_very_common_text_is_settled_by_broadcast(spark):
    rows = [(i, "spam" if i % 3 == 0 else str(i)) for i in range(30_000)]
    found = exact_dedup.exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found.where("group_size = 10000 AND keep_id = 29997").count() == 10_000
    assert found.where("kept").count() == 20_001


def test_repeated_ids_and_missing_ids_keep_one_row(spark):
    rows = [(5, "a"), (5, "a"), (None, "a"), (None, "b"), (None, "b")]
    found = exact_dedup.exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["keep_id"] or 0, r["group_size"]) for r in found if r["kept"]) == [(0, 2), (5, 3)]


def plain_search(rows: list[tuple], items: dict, count: int) -> list[tuple]:
    terms = {row[0]: Counter(TERM.findall(lower(row[1]))) for row in rows}
    having, held = sum(bool(t) for t in terms.values()), sum(sum(t.values()) for t in terms.values())
    df = Counter(word for t in terms.values() for word in t)
    out = []
    for item, text in items.items():
        scores = []
        for doc, t in terms.items():
            m = 50 + 50 * sum(t.values()) * having // held
            score = sum(math.floor(1000 * math.log((2 * having + 2) / (2 * df[w] + 1))) * (10**9 * t[w] // (1000 * t[w] + 20 * m))
                        for w in set(TERM.findall(lower(text))) if t[w])
            scores.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(s for s in scores if s[0])[:count], 1)]
    return out


@pytest.mark.parametrize("block_words", [1 << 20, 5])
def test_search_finds_the_best(spark, docs, empty, rows, monkeypatch, block_words):
    monkeypatch.setattr(lexical_search, "BLOCK_WORDS", block_words)
    items = {1: "New York", 2: "w1 w2 W3 unknown the the", 3: None, 4: "", 5: "nowhere", 6: "a1, É of city", 7: prose(random.Random(5), 50)}
    queries = spark.createDataFrame([(k, v, 1.5) for k, v in [*items.items(), (1, "New York")]], "item_id long, text string, score double")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 16)  # many buckets
    try:
        got = lexical_search.search(docs, queries, count=12).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(tuple(r) for r in got) == sorted(plain_search(rows, items, 12))
    assert lexical_search.search(empty, queries).collect() == []
    assert lexical_search.search(docs, queries.where("false")).collect() == []


def plain_collocations(rows: list[tuple], least: int, top: int) -> set[tuple]:
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = set()
    for lang, f in counts.items():
        common = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        longer = Counter()
        for p, a in common.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    longer[p[i : i + k]] = max(longer[p[i : i + k]], a)
        scored = []
        for p, a in common.items():
            if 100 * longer[p] < 80 * a:
                score, _, left, right = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        out |= {(lang, rank, p.decode(), -a, left, right, totals[lang], -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)}
    return out


@pytest.mark.parametrize("group_suffixes", [1 << 20, 40])
def test_collocations(docs, empty, rows, group_suffixes):
    want = plain_collocations(rows, 5, 60)
    assert len(want) > 100
    got = phrases.collocations(docs, least=5, top=60, group_suffixes=group_suffixes)
    assert {tuple(r) for r in got.collect()} == want
    assert phrases.collocations(empty).collect() == []


def test_quicksort_counts_prefixes():
    pick = np.random.default_rng(1)
    words = pick.integers(1, 5, (4, 2000)).astype(np.uint64)
    words[3, ::3] = 0
    times = pick.integers(1, 4, 2000)
    want = Counter()
    for column, n in zip(words.T.tolist(), times.tolist()):
        for depth in (2, 3, 4):
            if column[depth - 1]:
                want[tuple(column[:depth])] += n
    got = {tuple(p): n for p, n in phrases.count_prefixes(words, times, np.arange(2000), 30)}
    assert got == {p: n for p, n in want.items() if n >= 30}
