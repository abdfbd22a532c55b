"""Embedding links against all pairs in double precision."""

from __future__ import annotations

import numpy as np
import pytest

from caseflow.llm import embedding_dedup
from caseflow.llm.embedding_dedup import hash_sizes, near_duplicate_vectors


def test_hash_sizes_keep_buckets_small_and_misses_rare():
    assert hash_sizes(50_000, 0.95) == hash_sizes(0, 0.95) == (64, 16)
    for vectors in (10**6, 10**7, 10**9):
        tables, bits = hash_sizes(vectors, 0.95)
        assert vectors / 2**bits <= embedding_dedup.BUCKET_LOAD
        assert (1 - (1 - np.arccos(0.95) / np.pi) ** bits) ** tables < 4e-6
    assert hash_sizes(10, 1.0)[0] == 1


@pytest.mark.parametrize("load", [16, 0.001])
def test_links_match_all_pairs(spark, monkeypatch, load):
    monkeypatch.setattr(embedding_dedup, "BUCKET_LOAD", load)
    rng = np.random.default_rng(6)
    rows: list[tuple] = []
    for _ in range(60):
        centre = rng.standard_normal(32)
        rows += [(len(rows) + k, (centre + s * rng.standard_normal(32)).astype(np.float32).tolist(), 1) for k, s in enumerate([0, 0.1, 0.2, 0.25, 0.3, 0.5])]
    rows += [(1000 + k, rows[6][1], 2) for k in range(40)]
    odd = [None, [], [0.0] * 32, [1.0, None] * 16, [float("nan")] * 32, [float("inf")] * 32, rows[0][1][:31]]
    df = spark.createDataFrame(rows + [(2000 + k, v, 3) for k, v in enumerate(odd)] + [(None, rows[0][1], 4)], "vec_id long, embedding array<float>, bucket int").repartition(5)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_duplicate_vectors(df).collect()}

    ids = np.array([r[0] for r in rows])
    m = np.array([r[1] for r in rows])
    m /= np.linalg.norm(m, axis=1, keepdims=True)
    near = m @ m.T >= 0.95
    np.fill_diagonal(near, True)
    label = ids.copy()
    for _ in rows:
        label = np.array([label[x].min() for x in near])
    expected = {int(i): (int(x.sum()) - 1, int(c), bool(i == c)) for i, x, c in zip(ids, near, label, strict=True)}
    expected |= {2000 + k: (0, 2000 + k, True) for k in range(len(odd))} | {None: (0, None, True)}
    assert got == expected
    assert near_duplicate_vectors(df.limit(0)).count() == 0
