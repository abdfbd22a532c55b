"""Exact repeat removal against brute force over every window."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from caseflow.llm import passage_dedup, substring_dedup
from caseflow.llm.suffixes import sort_suffixes

SCHEMA = "doc_id long, text string, runs string"


def brute_force(docs: list[tuple[int, str | None]], split, join, window: int) -> dict:
    """Go through all windows in corpus order and remember which came before."""
    seen, out = set(), {}
    for doc_id, text in sorted(docs):
        items = split(text or "")
        removed = [False] * len(items)
        for at in range(len(items) - window + 1):
            key = tuple(items[at : at + window])
            if key in seen:
                removed[at : at + window] = [True] * window
            seen.add(key)
        kept = join([x for x, gone in zip(items, removed, strict=True) if not gone])
        spans = sum(a and not b for a, b in zip(removed, [False, *removed], strict=False))
        out[doc_id] = (len(items), sum(removed), spans, hashlib.sha256(kept).hexdigest())
    return out


def corpus() -> list[tuple[int, str | None]]:
    """Made-up texts: copies, edited copies, shared passages, runs of one letter, odd rows."""
    rng = random.Random(5)
    words = ["ab", "ba", "aab", "é", "x1", "zz", "long-word"]
    say = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage = say(40)
    docs = [(k, say(rng.randrange(5, 120))) for k in range(40)]
    docs += [(100 + k, f"{say(k % 7)} {passage}\t{say(k % 5)}") for k in range(20)]
    docs += [(200 + k, docs[k][1]) for k in range(10)]
    docs += [(300 + k, docs[k][1][:30] + "!" + docs[k][1][30:]) for k in range(20)]
    docs += [(400, None), (401, ""), (402, " \n\t "), (403, "a" * 500), (404, "a" * 300 + "b" * 90), (405, say(6000)), (-3, docs[3][1])]
    rng.shuffle(docs)
    return docs


@pytest.mark.parametrize("window", [20, 37])
def test_substrings_match_brute_force(spark, window):
    docs = corpus()
    df = spark.createDataFrame([(i, t, "x") for i, t in docs], SCHEMA).repartition(5)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in substring_dedup.remove_repeated_substrings(df, window, gram=8).collect()}
    assert got == brute_force(docs, lambda t: [bytes([b]) for b in t.encode()], b"".join, window)


@pytest.mark.parametrize("window", [8, 20])
def test_passages_match_brute_force(spark, window):
    docs = corpus()
    df = spark.createDataFrame([(i, t, "x") for i, t in docs], SCHEMA).repartition(5)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in passage_dedup.remove_repeated_passages(df, window, gram=4).collect()}
    expected = brute_force(docs, lambda t: t.encode().split(), b" ".join, window)
    assert got == {k: (n, gone, sha) for k, (n, gone, _, sha) in expected.items()}


def test_repeated_rows_null_ids_and_empty_tables(spark):
    text = "one two three four five six seven eight nine ten eleven twelve " * 2
    other = "x " + text
    df = spark.createDataFrame([(1, text, ""), (1, text, ""), (None, text, ""), (2, other, "")], SCHEMA)
    for rows in (substring_dedup.remove_repeated_substrings(df, 30, 8).collect(), passage_dedup.remove_repeated_passages(df, 8, 4).collect()):
        removed = sorted((str(r.doc_id), r.n_removed) for r in rows)
        assert len(removed) == 4
        assert removed[0] == removed[1], "both rows of one document get one result"
        assert removed[3] == ("None", 0)
        assert removed[2][1] > removed[0][1] > 0
    empty = df.limit(0)
    assert substring_dedup.remove_repeated_substrings(empty).count() == 0
    assert passage_dedup.remove_repeated_passages(empty).count() == 0


def test_suffix_order_matches_plain_sort():
    rng = np.random.default_rng(3)
    text = np.concatenate([rng.integers(97, 99, 3000), np.full(300, 97), np.tile([97, 98, 99], 200)]).astype(np.uint8)
    raw = text.tobytes()
    for depth in (16, 21, 40, 100):
        starts = rng.permutation(len(text) - depth)
        order, new = sort_suffixes(text, starts, depth)
        got = [raw[s : s + depth] for s in starts[order]]
        assert got == sorted(got)
        assert new.tolist() == [k == 0 or got[k] != got[k - 1] for k in range(len(got))]
        same = [(a, b) for a, b, n in zip(order, order[1:], new[1:], strict=False) if not n]
        assert all(a < b for a, b in same), "equal suffixes keep the order given"
