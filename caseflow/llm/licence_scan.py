"""Find licence notices in texts by their rarest words.

Each notice has a key phrase that must stand in the text word for word, and
wording around it that usually does too.  The index files every key phrase
under its two words that the fewest documents hold.  A text looks up where it
has such words; places where both stand at the right distance are the only
candidates, and there the whole phrase is verified.  Everything is built-in
column expressions within a row, so texts are never shuffled and no word, however
common, gathers rows in one task.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm.storage import read_corpus

# Words are runs of ASCII letters, digits and anything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Notice:
    """Wording that grants a licence, in lower-case words.

    ``phrase`` is the part of ``text`` that must stand word for word.  ``basic``
    notices are counted and placed in the results, the others only name their
    licence.
    """

    label: str
    phrase: str
    text: str
    basic: bool = False


NOTICES = (
    Notice("mit", "under the mit license", "released under the mit license", basic=True),
    Notice("apache-2", "apache license version 2", "licensed under the apache license version 2 0", basic=True),
    Notice("cc-by-nc", "cc by nc", "licensed under cc by nc 4 0", basic=True),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    Notice("gpl-2", "gnu general public license version 2", "licensed under the gnu general public license version 2"),
    Notice("gpl-3", "gnu general public license version 3", "licensed under the gnu general public license version 3"),
    Notice("lgpl", "gnu lesser general public license", "under the terms of the gnu lesser general public license"),
    Notice("agpl-3", "gnu affero general public license", "under the terms of the gnu affero general public license version 3"),
    Notice("bsd", "redistribution and use in source and binary forms", "redistribution and use in source and binary forms with or without modification are permitted"),
    Notice("isc", "permission to use copy modify and or distribute this software", "permission to use copy modify and or distribute this software for any purpose"),
    Notice("mpl-2", "mozilla public license v 2", "subject to the terms of the mozilla public license v 2 0"),
    Notice("cc-by-sa", "cc by sa", "licensed under cc by sa 4 0"),
    Notice("cc0", "cc0 1 0 universal", "under the cc0 1 0 universal public domain dedication"),
)
_PLACE = "struct<start: int, basic: boolean, label: string, share: double>"


def _folded(word: Column) -> Column:
    return F.translate(word, string.ascii_uppercase, string.ascii_lowercase)


def _words(text: str = "text") -> Column:
    return F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(WORD), F.lit(0))


def word_weights(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES) -> dict[str, float]:
    """How rare each word of the notices is: the logarithm of documents over those that hold it.

    Counts all documents.  The result is as large as the notices' vocabulary.
    """
    listed = sorted({w for n in notices for w in n.text.split()})
    # letters beyond ASCII may fold to ASCII ones here, but no longer do once the word itself is folded
    held = F.array_distinct(F.transform(F.filter(_words(), lambda w: F.lower(w).isin(listed)), _folded))
    counts = {r.word: r["count"] for r in docs.select(F.explode(held).alias("word")).groupBy("word").count().collect()}
    total = docs.count()
    return {w: math.log((total + 1) / (counts.get(w, 0) + 0.5)) for w in listed}


def _find(notice: Notice, weights: dict[str, float]) -> Column:
    """All places of one notice, from the row's ``words`` and ``places`` of rare words."""
    phrase, text = notice.phrase.split(), notice.text.split()
    lead = next(k for k in range(len(text)) if text[k : k + len(phrase)] == phrase)
    starts = [_starts(w, phrase.index(w)) for w in _rarest(notice, weights)]
    both = starts[0] if len(starts) == 1 else F.array_intersect(*starts)
    total = sum(weights[w] for w in text) or 1.0

    def stands(start: Column) -> Column:
        here = F.slice("words", F.greatest(start, F.lit(0)) + 1, len(phrase))
        return (start >= 0) & (_folded(F.array_join(here, " ")) == notice.phrase)

    def place(start: Column) -> Column:
        agree = [F.when(_folded(F.get("words", start + k - lead)) == w, weights[w] / total).otherwise(0.0) for k, w in enumerate(text)]
        share = F.least(F.lit(1.0), sum(agree[1:], agree[0]))
        return F.struct(start.alias("start"), F.lit(notice.basic).alias("basic"), F.lit(notice.label).alias("label"), share.alias("share"))

    return F.transform(F.filter(both, stands), place).cast(f"array<{_PLACE}>")


def _starts(word: str, offset: int) -> Column:
    """Where a phrase would start that has ``word`` after ``offset`` others."""
    return F.transform(F.filter("places", lambda p: p.word == word), lambda p: p.at - offset)


def _rarest(notice: Notice, weights: dict[str, float]) -> list[str]:
    return sorted(set(notice.phrase.split()), key=lambda w: (-weights[w], w))[:2]


def find_licences(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """Licence notices of every document.

    Takes doc_id and text; other columns are ignored.  Returns doc_id, n_words,
    ``found`` (start word, basic, label and share of each place, where share is
    how much of the notice's wording stands around its phrase, rare words
    counting more).  A NULL or empty text has no words.  Repeated rows and NULL
    ids are each returned.  A text of any length is one row's array of words,
    some ten times the text in memory.
    """
    weights = word_weights(docs, notices)
    rare = sorted({w for n in notices for w in _rarest(n, weights)})
    words = docs.select("doc_id", _words().alias("words"))
    at = F.filter(F.transform("words", lambda w, k: F.when(F.lower(w).isin(rare), k)), lambda k: k.isNotNull())
    places = F.transform(at, lambda k: F.struct(k.alias("at"), _folded(F.get("words", k)).alias("word")))
    return words.withColumn("places", places).select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.concat(*(_find(n, weights) for n in notices)).alias("found"),
    )


def licence_labels(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """One row per document: how many basic notices it holds and where, and all its licences.

    ``score`` is the largest share of a notice's wording found, 0 without any.
    """
    basic = F.filter("found", lambda p: p.basic)
    starts = F.transform("basic", lambda p: p.start)

    def names(places: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p.label))), ",")

    return find_licences(docs, notices).withColumn("basic", basic).select(
        "doc_id",
        "n_words",
        F.size("basic").cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"),
        F.array_max(starts).cast("long").alias("last_word"),
        names("basic").alias("base_labels"),
        names("found").alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda p: p.share)), F.lit(0.0)).alias("score"),
    )


def licence_labels_job(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents carry licence notices, and which licences."""
    return licence_labels(read_corpus(spark, folder, "documents"))
