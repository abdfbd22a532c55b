"""Remove long word passages that occur earlier in the corpus (relative parsing).

Relative Lempel-Ziv parsing writes a text as a chain of factors, each copied
from a reference.  Here the reference of a passage is what the corpus holds at
earlier places with the same anchor (see ``repeats``).  A factor of at least
``window`` words is a repeat, and so is any window across the boundary between
two factors that the reference holds as a whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from caseflow.llm.anchors import PIECE
from caseflow.llm.repeats import covered, repeated_runs
from caseflow.llm.storage import read_corpus
from caseflow.llm.symbols import segments, word_bounds, word_hashes

WINDOW_WORDS = 20


def _words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, first = word_bounds(data, bounds)
    return word_hashes(data, starts, ends), first


def _byte_range(text: np.ndarray, ranges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, _ = word_bounds(text, np.array([0, len(text)]))
    return starts[ranges[0]], ends[ranges[1] - 1]


def factorise(words: list[bytes], index: dict[tuple[bytes, ...], tuple[list[bytes], int]], window: int) -> list[tuple[int, int]]:
    """Factors of ``words`` copied from the indexed passages, as (start, end).

    Greedy: from each position take the indexed window found there and extend
    it as far as its passage goes on alike.  The next factor may start inside
    the last ``window - 1`` words of this one, which is how windows across the
    boundary are checked.
    """
    factors, at = [], 0
    while at + window <= len(words):
        source = index.get(tuple(words[at : at + window]))
        if source is None:
            at += 1
            continue
        passage, place = source
        end, other = at + window, place + window
        while end < len(words) and other < len(passage) and words[end] == passage[other]:
            end, other = end + 1, other + 1
        factors.append((at, end))
        at = end - window + 1
    return factors


def repeated_factors(places: np.ndarray, contents: list[bytes], window: int) -> np.ndarray:
    """Parse each piece against the earlier pieces of its anchor group."""
    out: list[tuple[int, int, int]] = []
    anchor, index = None, {}
    order = np.lexsort((places["first"], places["doc"], places["anchor"]))
    for group, doc, first, k in zip(places["anchor"][order].tolist(), places["doc"][order].tolist(), places["first"][order].tolist(), order.tolist(), strict=True):
        if group != anchor:
            anchor, index = group, {}
        words = contents[k].split()
        out += [(doc, first + at, end - window + 1 - at) for at, end in factorise(words, index, window)]
        for at in range(len(words) - window + 1):
            index.setdefault(tuple(words[at : at + window]), (words, at))
    found = np.zeros(len(out), PIECE)
    if out:
        found["doc"], found["first"], found["count"] = np.array(out, np.int64).T
    return found


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS, gram: int = 6) -> DataFrame:
    """Cut every word covered by ``window`` consecutive words that also start earlier.

    Takes doc_id (whole numbers, naming one text each) and text; other columns
    are ignored.  Words are separated by ASCII white space and compared as they
    are.  Windows are judged on the input, never across documents.  Returns
    doc_id, n_words, n_removed, kept (the remaining words joined by single
    spaces) and kept_sha256.

    A NULL or blank text has no words.  Rows with a NULL id keep everything and
    are compared with nothing.  Repeated rows count as one document: each row
    is returned, with the same result.
    """
    docs = docs.selectExpr("cast(doc_id as long) as doc_id", "text")

    def resolve(places: np.ndarray, contents: list[bytes]) -> np.ndarray:
        return repeated_factors(places, contents, window)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, rows = batch.column("runs"), []
            for text, found in zip(batch.column("text"), runs, strict=True):
                words = (text.as_py() or "").encode().split()
                kept = words
                if found.is_valid:
                    removed = covered(np.array(found.values, np.int64), window, len(words))
                    kept = [words[k] for k in np.flatnonzero(~removed)]
                joined = b" ".join(kept)
                rows.append((len(words), len(words) - len(kept), joined.decode(), hashlib.sha256(joined).hexdigest()))
            columns = list(zip(*rows, strict=True)) or [()] * 4
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, kinds, strict=True))], names=["doc_id", "n_words", "n_removed", "kept", "kept_sha256"])

    found = repeated_runs(docs, _words, _byte_range, resolve, window, gram)
    return docs.join(found, "doc_id", "left").mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string, kept_sha256 string")


def repeated_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated 20-word passages leaves of each document."""
    return remove_repeated_passages(read_corpus(spark, folder, "documents")).drop("kept")
