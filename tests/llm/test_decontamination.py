"""Benchmark leaks: alignment against a plain one, and planted copies among clean texts."""

from __future__ import annotations

import random
from dataclasses import replace

import numpy as np
import pyarrow as pa

from caseflow.llm.decontamination import align, drop_leaks, find_leaks, lay_out, mark_leaks


def plain_alignment(a: list[int], b: list[int]) -> int:
    rows, best = [[0] * (len(b) + 1)], 0
    for x in a:
        row = [0]
        for j, y in enumerate(b, 1):
            row.append(max(0, rows[-1][j - 1] + (1 if x == y else -1), rows[-1][j] - 1, row[-1] - 1))
        rows.append(row)
        best = max(best, *row)
    return best


def test_alignment_matches_the_plain_algorithm():
    rng = np.random.default_rng(2)
    a = rng.integers(1, 5, (300, 14)).astype(np.uint64)
    b = rng.integers(1, 5, (300, 30)).astype(np.uint64)
    a[:50, 9:] = 0
    b[20:90, 17:] = 0
    expected = [plain_alignment([v for v in x if v], [v for v in y if v]) for x, y in zip(a.tolist(), b.tolist(), strict=True)]
    assert align(a, b).tolist() == expected


def test_strings_that_only_resemble_a_seed_hit_nothing():
    items = lay_out(pa.array(["one two three four", "five six seven"]))
    assert sum(len(place) for place, _ in items.hits(items.words, items.bounds)) == 3
    assert list(replace(items, seeds=np.sort(items.seeds ^ np.uint64(1))).hits(items.words, items.bounds)) == []


def test_no_alignment_exceeds_its_ceiling():
    rng = np.random.default_rng(4)
    items = lay_out(pa.array([" ".join(f"w{k}" for k in rng.integers(0, 40, n)) for n in rng.integers(3, 30, 60)]))
    item = rng.integers(0, 60, 500)
    texts = rng.choice(np.append(np.unique(items.words), np.arange(1, 60, dtype=np.uint64)), (500, 50))
    texts[:100, 20:] = 0
    rows = np.zeros((500, 30), np.uint64)
    for row, k in zip(rows, item, strict=True):
        own = items.words[items.bounds[k] : items.bounds[k + 1]]
        row[: len(own)] = own
    assert (items.ceiling(item, texts) >= align(rows, texts)).all()
    assert items.ceiling(item, np.full((500, 9), 7, np.uint64)).mean() < 2, "strange words rarely count"


def test_a_heavily_edited_copy_is_found_in_any_number_of_documents(spark):
    # made-up words: every fifth word of the item is replaced, the same way in all copies
    rng = random.Random(8)
    item = [f"w{k}" for k in range(38)]
    copy = [w if j % 5 != 4 else f"edited{j}" for j, w in enumerate(item)]
    say = lambda n: [f"x{rng.randrange(500)}" for _ in range(n)]
    docs = [(k, " ".join(say(rng.randrange(40)) + (copy if k < 1000 else item[:3]) + say(rng.randrange(40)))) for k in range(1500)]
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    bench = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    found = {r.doc_id: r.similarity for r in find_leaks(df, bench).collect()}
    assert found == dict.fromkeys(range(1000), 24 / 38)


def test_copies_and_edited_copies_are_found(spark):
    rng = random.Random(5)
    words = [f"w{k}" for k in range(300)]
    say = lambda n: [rng.choice(words) for _ in range(n)]
    items = [say(rng.randrange(12, 60)) for _ in range(30)]
    docs, expected = [], {}
    for k in range(300):
        text = say(rng.randrange(0, 400))
        if k % 3 == 0:
            item = k % 30
            copy = [w if j % 8 != k % 8 else "edited" for j, w in enumerate(items[item])]
            del copy[len(copy) // 2]
            at = rng.randrange(len(text) + 1)
            text[at:at] = [w.upper() for w in copy]
            expected[k] = item
        docs.append((k, " ".join(text), 0.0))
    docs += [(900, None, 0.0), (901, "", 0.0), (902, "w1 w2", 0.0), (0, docs[0][1], 0.0)]
    df = spark.createDataFrame(docs, "doc_id long, text string, similarity double").repartition(4)
    bench = spark.createDataFrame([*((k, " ".join(x)) for k, x in enumerate(items)), (77, None), (78, ""), (79, "w1 w2")], "item_id long, text string")
    rows = mark_leaks(df, bench).collect()
    assert len(rows) == len(docs)
    assert {r.doc_id: r.item_id for r in rows if r.leaked} == expected
    assert find_leaks(df, bench.limit(0)).count() == 0
    assert mark_leaks(df.limit(0), bench).count() == 0


def test_short_items_are_found_whole_and_common_phrases_are_no_leak(spark):
    items = ["What is the capital of France", "the capital of France is Paris they say and it has been so for long", "one two three"]
    bench = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    docs = [
        (1, "what is the weather like"), (2, "so, what is the capital of france then"), (None, "we say the capital of France is Paris they say and it has been"),
        (None, "what is the capital letter"), (4, "one two"), (5, "zero one two three four"), (5, "one two and three"), (6, None),
    ]
    df = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, key int")
    assert {(r.doc_id, r.item_id) for r in find_leaks(df, bench).collect()} == {(2, 0), (None, 1), (5, 2)}
    kept = drop_leaks(df, bench)
    assert kept.columns == df.columns
    assert sorted((tuple(r)[:2] for r in kept.collect()), key=str) == sorted((docs[k] for k in (0, 3, 4, 6, 7)), key=str)
