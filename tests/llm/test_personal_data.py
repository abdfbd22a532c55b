"""Personal data: patterns against plain regular expressions, and what the field adds.

All names and numbers here are made up.
"""

from __future__ import annotations

import hashlib
import random
import re
import tracemalloc

import numpy as np

from caseflow.llm.personal_data import Field, find_personal_data, find_tokens, passes_luhn, pattern_spans, train_field

RARE = 10958
PIECES = [
    "ann.b@mail.example.com", "a@b", "x%y@c.d.e%f@g.h", "@", ".", "..", "10.0.0.255", "1.2.3.4.5.6.7.8", "300.1.1.1", "007.1.1.1", "4539 1488 0343 6467",
    "4539148803436467", "4539-1488-0343-6468", "1234567", "12345678901234567890", "+1 (555) 010-9999", "+12345", "+1 2 3+4 555 666 777", " ", "  ", "-", "é", "\n", "٣", "word", ",",
]


def plain(text: str) -> dict:
    find = lambda p: re.finditer(p, text)
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    return {
        "email": [m.span() for m in find(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")],
        "ip": [m.span() for m in find(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)") if all(int(p) <= 255 for p in m[0].split("."))],
        "card": [m.span() for m in find(r"[0-9]([\x20-]?[0-9])+") if 16 <= len(digits(m)) <= 19 and passes_luhn(digits(m))],
        "phone": [m.span() for m in find(r"\+[0-9][\x20().0-9-]+[0-9]") if 8 <= len(digits(m)) <= 15],
    }


def test_patterns_match_plain_expressions():
    rng = random.Random(12)
    assert passes_luhn("4539148803436467") and not passes_luhn("4539148803436468")
    for _ in range(4000):
        text = "".join(rng.choice(PIECES) for _ in range(rng.randrange(0, 9)))
        assert pattern_spans(text) == plain(text), text
    assert pattern_spans("7" * 200_000 + "a" * 200_000)["email"] == []


def card(rng: random.Random) -> str:
    body = "4" + "".join(rng.choice("0123456789") for _ in range(14))
    return next(body + d for d in "0123456789" if passes_luhn(body + d))


def test_a_kind_that_a_single_document_holds_is_learned(spark):
    rng = random.Random(6)
    cards = [card(rng) for _ in range(30)]
    one, two = card(rng), card(rng)
    text = " ".join(f"paid by {c} and again by {c} then" for c in cards) + f" first {one} and then {two} {one} again"
    docs = [(k, text if k == RARE else f"in {1900 + k % 120} some {1000 + k} came") for k in range(15_000)]
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    got = find_personal_data(df, train_field(df)).where("spans != ''").collect()
    again = text.rindex(one)
    assert [r.doc_id for r in got] == [RARE] and f"card:{again}:{again + 16}" in got[0].spans.split(",")


def test_field_finds_repeated_numbers_that_no_pattern_accepts(spark):
    rng = random.Random(1)
    docs: list[tuple[int, str | None]] = []
    for k in range(400):
        own = card(rng)
        docs.append((k, f"pay with {own} today in {rng.randrange(1900, 2030)} at 10.1.{k % 250}.7 or write to u{k}@mail.example.com"))
    one, two = card(rng), card(rng)
    docs += [(1000, f"first {one} and then {two} {one} again"), (1001, "the year 2024 had 1500 visitors"), (1002, None), (1003, "")]
    df = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, label int").repartition(4)
    got = {r.doc_id: r for r in find_personal_data(df, train_field(df)).collect()}
    text = docs[400][1]
    base = "card:6:22"
    assert got[1000].base_sha256 == hashlib.sha256(base.encode()).hexdigest() and got[1000].n_card == 1
    again = text.rindex(one)
    assert f"card:{again}:{again + 16}" in got[1000].spans.split(","), "the clear mention decides"
    for clean in (1001, 1002, 1003):
        assert got[clean].spans == "" and got[clean].base_sha256 == hashlib.sha256(b"").hexdigest()
    for k in range(400):
        expected = ",".join(f"{kind}:{a}:{b}" for kind, spans in plain(docs[k][1]).items() for a, b in spans)
        assert got[k].spans == expected, "nothing is added where the patterns see all"
    assert find_personal_data(df.limit(0), train_field(df.limit(0))).count() == 0


def plain_beliefs(field: Field, tokens) -> np.ndarray:
    """Message passing one link and one label at a time."""
    labels = range(len(field.own) + 1)
    own = []
    for shape, facts, label in zip(tokens.shape, tokens.facts, tokens.label, strict=True):
        scores = [0.0] + [(w[field.shapes[shape]] if shape in field.shapes else 0.0) + facts[0] * w[-3] + facts[1] * w[-2] + w[-1] for w in field.own]
        own.append([0.0 if k == label else -30.0 for k in labels] if label else scores)
    near, skip = tokens.links()
    links = [(a, b, t) for pairs, t in ((near, field.near), (skip, field.skip)) for a, b in pairs]
    links = [(*x, k + len(links)) for k, x in enumerate(links)] + [(b, a, t.T, k) for k, (a, b, t) in enumerate(links)]
    message = [[0.0 for _ in labels] for _ in links]
    total = [list(o) for o in own]
    for _ in range(10):
        fresh = []
        for k, (a, _, table, back) in enumerate(links):
            sent = [np.log(sum(np.exp(total[a][i] - message[back][i] + table[i][j]) for i in labels)) for j in labels]
            fresh.append([(message[k][j] + sent[j] - max(sent)) / 2 for j in labels])
        message = fresh
        total = [[own[t][j] + sum(m[j] for m, x in zip(message, links, strict=True) if x[1] == t) for j in labels] for t in range(len(own))]
    return np.array([np.exp(t) / np.exp(t).sum() for t in np.array(total)])


def test_message_passing_matches_a_plain_version():
    rng, random_ = np.random.default_rng(4), random.Random(4)
    field = Field({"94": 0, "97": 1, "916": 2}, rng.normal(size=(4, 6)), rng.normal(size=(5, 5)), rng.normal(size=(5, 5)) * 2)
    numbers = ["1234", "5678901", "4539148803436467", "10.0.0.1", "+4915112345678", "12345"]
    texts = [" ".join(random_.choices(numbers, k=n)) for n in (0, 1, 2, 9, 14)]
    tokens = find_tokens([(t, pattern_spans(t)) for t in texts])
    assert np.abs(field.beliefs(tokens) - plain_beliefs(field, tokens)).max() < 1e-3


def test_a_very_long_text_of_numbers_stays_within_memory():
    rng = random.Random(2)
    text = " ".join(str(rng.randrange(10**5, 10**8)) for _ in range(1_150_000))
    field = Field({"97": 0}, np.zeros((4, 4)), np.zeros((5, 5)), np.zeros((5, 5)))
    tracemalloc.start()
    tokens = find_tokens([(text, pattern_spans(text))])
    assert len(text) > 10_000_000 and len(field.beliefs(tokens)) == len(tokens.doc) == 1_150_000
    assert tracemalloc.get_traced_memory()[1] < 1_000_000_000
    tracemalloc.stop()
