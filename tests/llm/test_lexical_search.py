"""Ranking against a plain count of every term, with ties and odd rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from caseflow.llm import lexical_search
from caseflow.llm.lexical_search import EXACT, FULL_IMPACT, search, tile_items

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs: list[tuple], items: list[tuple]) -> list[tuple]:
    counted = [(d, Counter(terms(t))) for d, t in docs if terms(t)]
    n_docs, length = len(counted), sum(sum(c.values()) for _, c in counted)
    df = Counter(term for _, c in counted for term in c)
    rows = []
    for item_id, text in items:
        scores = []
        for d, c in counted:
            m = 25 + 75 * sum(c.values()) * n_docs // length
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text) if t in c)
            if score > 0:
                scores.append((-score, math.inf if d is None else d))
        rows += [(item_id, k + 1, None if d == math.inf else d, -s) for k, (s, d) in enumerate(sorted(scores)[:10])]
    return rows


@pytest.mark.parametrize("sizes", [{}, {"TILE_ITEMS": 3, "TILE_DOCS": 7, "TILE_TERMS": 2, "BLOCK_TERMS": 100}])
def test_ranks_match_a_plain_count(spark, monkeypatch, sizes):
    for name, size in sizes.items():
        monkeypatch.setattr(lexical_search, name, size)
    rng = random.Random(13)
    words = ["the", "The", "of", "café", "CafÉ", "x1", "1", "\U0001F600", "a-b", "rare", "K", "so"]

    def text(n: int) -> str:
        return rng.choice([" ", ", ", "\n"]).join(rng.choices(words, k=n))

    docs = [(k, text(rng.randrange(1, 12))) for k in range(150)] + [(200 + k, "the same words") for k in range(30)]
    docs += [(300, None), (301, ""), (302, "..."), (303, "the " * 100_000), (None, "rare café"), (400, "rare"), (400, "rare")]
    items = [(k, text(rng.randrange(1, 9))) for k in range(12)] + [(50, "same"), (51, "unknown"), (52, ""), (None, "rare rare")]
    frame = spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id long, text string, n long, score long").repartition(6)
    queries = spark.createDataFrame([*items, (53, None), items[0]], "item_id long, text string")
    got = sorted((tuple(r) for r in search(frame, queries).select("item_id", "rank", "doc_id", "score").collect()), key=str)
    assert got == sorted(expected(docs, items), key=str)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = docs.withColumnRenamed("doc_id", "item_id")
    assert search(docs.limit(0), items).count() == search(docs, items.limit(0)).count() == 0


def test_no_partial_score_reaches_the_limit_of_exact_doubles():
    weight = np.full(500, 10**8)
    tile = tile_items([np.arange(500), np.repeat(np.arange(5), 9)], weight)[0]
    assert tile.edges[0] == 0 and tile.edges[-1] == 500 and len(tile.edges) > 5
    for low, high in zip(tile.edges, tile.edges[1:], strict=False):
        assert high - low == 1 or (tile.weights[:, low:high].sum(axis=1) * FULL_IMPACT < EXACT).all()
