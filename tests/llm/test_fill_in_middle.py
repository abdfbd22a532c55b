"""Cuts against Python's regular expressions, and exact round trips."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from caseflow.llm.fill_in_middle import WaveletMatrix, fill_in_middle, restore_text

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def expected(doc_id: int | None, text: str | None) -> tuple:
    text = text or ""
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    units = TOKEN.findall(text)
    low, high = sorted(x % (len(units) + 1) for x in h[:2])
    p, m, s = ("".join(x) for x in (units[:low], units[low:high], units[high:]))
    if not text or any(x in text for x in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 80:
        return len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_ranks_match_counts():
    rng = np.random.default_rng(1)
    for size in (0, 1, 63, 64, 65, 1000):
        numbers = rng.integers(0, 8, size).astype(np.uint8)
        matrix = WaveletMatrix(numbers, 3)
        ends = np.arange(size + 1)
        for value in range(8):
            assert (matrix.rank(value, ends) == np.concatenate([[0], np.cumsum(numbers == value)])).all()


def test_outputs_match_regular_expressions_and_go_back(spark):
    rng = random.Random(12)
    pieces = ["a", "word", " ", "\n", "\t ", "é", "\U0001F600", " ", "\x1f", "<", "<P", "P>", "S>", "<M", ">", "x" * 70]
    texts = [None, "", " ", "  \n", "a", " a ", "a<P>b", "<M>", *("".join(rng.choices(pieces, k=rng.randrange(1, 60))) for _ in range(600)), "ab é " * 300_000, " " * 2_000_000]
    rows = [(k, t, "x", "y") for k, t in enumerate(texts)] + [(None, "no id here", "x", "y"), (5, " a ", "x", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, cuts string").repartition(5)
    made = fill_in_middle(docs).withColumn("restored", restore_text(F.col("output"), F.col("form"))).collect()
    assert len(made) == len(rows)
    texts = {r[0]: r[1] for r in rows}
    for r in made:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == expected(r.doc_id, texts[r.doc_id]), r.doc_id
        assert r.restored == (texts[r.doc_id] or "")
    assert {r.form for r in made} == {"plain", "psm", "spm"}
    assert fill_in_middle(docs.limit(0)).count() == 0
