"""Licence notices against a plain search of every place."""

from __future__ import annotations

import random
import re

from caseflow.llm.licence_scan import NOTICES, Notice, find_licences, licence_labels

PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
PIECES = [
    "Released under the MIT License.", "under-the mit\nLICENSE", "under the mit licence", "Under the MİT license", "under the mit",
    "Licensed under the Apache License, Version 2.0", "apache license version 20", "CC BY-NC 4.0", "cc by nc cc by nc", "ccby nc", "cc-by_nc", "worK",
    "mit", "license", "licensed", "é été", "\U0001F600", "2", "...", "\n\n", "GNU General Public License, version 3.",
]


def expected(text: str | None) -> tuple:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [(k, label) for phrase, label in PHRASES.items() for k in range(len(words)) if words[k : k + len(phrase.split())] == phrase.split()]
    starts = [k for k, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places}))


def test_places_match_a_plain_search(spark):
    rng = random.Random(11)
    texts = [None, "", " ", "cc by nc", *(rng.choice(["", " ", " x "]).join(rng.choices(PIECES, k=rng.randrange(1, 14))) for _ in range(400)), "word " * 200_000 + "under the mit license"]
    rows = [(k, t, "x", "y") for k, t in enumerate(texts + texts[:9])] + [(None, "cc by nc", "x", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, words string, places string").repartition(5)
    got = {r.doc_id: r for r in licence_labels(docs).collect()}
    assert len(got) == len(rows)
    for doc_id, text, *_ in rows:
        r = got[doc_id]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == expected(text), text
        assert set(r.base_labels.split(",")) <= {*r.labels.split(","), ""} and 0 <= r.score <= 1
        assert (r.score > 0) == (r.labels != "")
        assert ("gpl-3" in r.labels.split(",")) == (" gnu general public license version 3 " in f" {' '.join(WORD.findall((text or '').lower()))} ")
    assert licence_labels(docs.limit(0)).count() == 0


def test_every_notice_is_found_whole_and_common_words_do_no_harm(spark):
    rows = [(k, n.text.upper()) for k, n in enumerate(NOTICES)] + [(1000 + k, "mit license gnu cc by nc-free") for k in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in licence_labels(docs).collect()}
    for k, notice in enumerate(NOTICES):
        assert notice.label in got[k].labels.split(",") and got[k].score > 0.999
    assert got[1000].labels == "cc-by-nc" and 0 < got[1000].score < 0.999


def test_notices_of_ones_own(spark):
    own = (Notice("house", "house rules", "subject to house rules"),)
    docs = spark.createDataFrame([(1, "Subject to: House, rules!"), (2, "house house rules"), (3, "rules house")], "doc_id long, text string")
    found = {r.doc_id: [(p.start, p.label, p.basic) for p in r.found] for r in find_licences(docs, own).collect()}
    assert found == {1: [(2, "house", False)], 2: [(1, "house", False)], 3: []}
