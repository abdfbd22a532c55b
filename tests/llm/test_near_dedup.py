"""Near-duplicate grouping against all pairs, and the graph helper on odd graphs."""

from __future__ import annotations

import random
import re

import numpy as np

from caseflow.llm import near_dedup
from caseflow.llm.components import connected_components
from caseflow.llm.near_dedup import near_duplicate_groups, shingle_sets, signatures


def plain_set(text: str | None, width: int) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if 0 < len(words) < width:
        return {tuple(words)}
    return {tuple(words[k : k + width]) for k in range(len(words) - width + 1)}


def all_pairs(docs: list[tuple[int, str | None]], width: int, percent: int) -> dict:
    sets = {i: plain_set(t, width) for i, t in docs}
    label = {i: i for i in sets}
    pairs = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0]
    for _ in sets:
        for a, b in pairs:
            label[a] = label[b] = min(label[a], label[b])
    return {i: (len(sets[i]), label[i], label[i] == i) for i in sets}


def test_groups_match_all_pairs(spark):
    rng = random.Random(8)
    say = lambda n: [rng.choice("Alpha beta gamma delta É eps zeta eta theta iota".split()) + str(rng.randrange(9)) for _ in range(n)]
    docs: list[tuple[int, str | None]] = []
    for _ in range(12):
        words = say(rng.randrange(20, 200))
        for _ in range(14):  # made-up chains of ever more edited copies
            docs.append((len(docs), " ".join(words)))
            words = list(words)
            for _ in range(rng.randrange(0, 1 + len(words) // 40)):
                words[rng.randrange(len(words))] = "edit"
    docs += [(900 + k, t) for k, t in enumerate([None, "", " \n", "one", "ONE", "one two", "Two one", "a b c", "a b c d", "é É", "É É"])]
    rng.shuffle(docs)
    df = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, bands int").repartition(4)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicate_groups(df, 3, 85).collect()}
    assert got == all_pairs(docs, 3, 85)


def test_long_chains_are_compared_bucket_by_bucket(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "TILE_ROWS", 4)
    compared = []
    tiles = near_dedup.links_between

    def watch(placed, buckets, texts, width, percent):
        compared.append((placed.groupBy("hood").count().agg({"count": "max"}).first()[0], placed.count()))
        return tiles(placed, buckets, texts, width, percent)

    monkeypatch.setattr(near_dedup, "links_between", watch)
    rng = random.Random(4)
    words = [f"w{rng.randrange(10**6)}" for _ in range(4000)]
    # made-up texts that each share about two thirds with the next, and some close copies of them
    docs = [(k, " ".join(words[20 * k : 20 * k + 100])) for k in range(190)]
    docs += [(1000 + k, " ".join(words[20 * k + n : 20 * k + 100 + n])) for k in range(0, 190, 5) for n in [rng.randrange(1, 12)]]
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicate_groups(df, 3, 85).collect()}
    assert got == all_pairs(docs, 3, 85)
    assert compared[0][0] > 40, "the chain makes one long neighbourhood"


def test_repeated_rows_null_ids_and_empty_table(spark):
    df = spark.createDataFrame([(7, "a b c d"), (7, "a b c d"), (None, "a b c d"), (3, "A b c d")], "doc_id long, text string")
    rows = sorted(near_duplicate_groups(df, 3, 85).collect(), key=str)
    assert [(r.doc_id, r.component_id, r.kept) for r in rows if r.doc_id] == [(3, 3, True), (7, 3, False), (7, 3, False)]
    assert [r.kept for r in rows if r.doc_id is None] == [True]
    assert near_duplicate_groups(df.limit(0)).count() == 0


def test_signatures_estimate_overlap():
    rng = np.random.default_rng(1)
    pool = rng.integers(0, 2**63, 900).astype(np.uint64)
    for n, shift in ((800, 80), (40, 8), (3, 0)):
        a, b = np.sort(pool[:n]), np.sort(pool[shift : n + shift])
        sig = signatures(np.repeat([0, 1], n), np.concatenate([a, b]), 2, 512)
        expected = (n - shift) / (n + shift)
        assert abs(np.mean(sig[0] == sig[1]) - expected) < 0.1
        assert sig.max() < np.uint64(512) << np.uint64(32), "every slot has a value"


def test_components_of_long_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(1, 200)] + [(1000, 1000 + k) for k in range(300)] + [(5, 5), (7000, 6999), (6999, 7000), (None, 3)]
    random.Random(2).shuffle(links)
    df = spark.createDataFrame(links, "a long, b long").repartition(7)
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == {k: 1 for k in range(1, 201)} | {1000 + k: 1000 for k in range(300)} | {6999: 6999, 7000: 6999}
    assert connected_components(df.limit(0)).count() == 0
