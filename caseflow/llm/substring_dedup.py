"""Remove long byte strings that occur earlier in the corpus (suffix arrays).

Every string of ``window`` bytes that also starts at an earlier place loses its
bytes; the first occurrence stays.  Candidates meet by content (see
``repeats``) and are ordered as suffixes by deep-shallow sorting, after which
equal strings are neighbours.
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
from caseflow.llm.suffixes import sort_suffixes
from caseflow.llm.symbols import BYTE_HASHES, segments

WINDOW_BYTES = 100


def _bytes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return BYTE_HASHES[data], bounds


def _same_range(text: np.ndarray, ranges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return ranges[0], ranges[1]


def repeated_suffixes(places: np.ndarray, contents: list[bytes], window: int) -> np.ndarray:
    """Sort all windows of the given pieces and return those that start earlier elsewhere."""
    text = np.frombuffer(b"".join(contents), np.uint8)
    count = places["count"].astype(np.int64)
    base = np.cumsum([0, *map(len, contents)])[:-1]
    piece = np.repeat(np.arange(len(places)), count)
    step = np.arange(len(piece)) - np.repeat(np.cumsum(count) - count, count)
    doc, first = places["doc"][piece], places["first"][piece].astype(np.int64) + step
    # in corpus order, so that the first of equal suffixes is the one to keep
    ranked = np.lexsort((first, doc))
    order, new = sort_suffixes(text, (base[piece] + step)[ranked], window)
    order = ranked[order]
    head = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
    repeated = np.zeros(len(piece), bool)
    repeated[order] = (doc[order] != doc[head]) | (first[order] != first[head])
    at = np.flatnonzero(repeated)
    edge = np.flatnonzero(np.concatenate(([True], (at[1:] != at[:-1] + 1) | (piece[at][1:] != piece[at][:-1])))) if len(at) else at
    out = np.zeros(len(edge), PIECE)
    out["doc"], out["first"] = doc[at[edge]], first[at[edge]]
    out["count"] = np.diff(np.append(edge, len(at)))
    return out


def remove_repeated_substrings(docs: DataFrame, window: int = WINDOW_BYTES, gram: int = 32) -> DataFrame:
    """Cut every byte covered by a ``window``-byte string that also starts earlier.

    Takes doc_id (whole numbers, naming one text each) and text; other columns
    are ignored.  Strings are judged on the input, never across documents.
    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs),
    kept (the remaining bytes) and kept_sha256.

    A NULL or empty text has no bytes.  Rows with a NULL id keep everything and
    are compared with nothing.  Repeated rows count as one document: each row
    is returned, with the same result.
    """
    docs = docs.selectExpr("cast(doc_id as long) as doc_id", "text")

    def resolve(places: np.ndarray, contents: list[bytes]) -> np.ndarray:
        return repeated_suffixes(places, contents, window)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, rows = batch.column("runs"), []
            for at, data, bounds in segments(batch.column("text")):
                for k in range(len(bounds) - 1):
                    text = data[bounds[k] : bounds[k + 1]]
                    removed = covered(np.array(runs[at + k].values or [], np.int64), window, len(text)) if runs[at + k].is_valid else np.zeros(len(text), bool)
                    kept = text[~removed].tobytes()
                    spans = np.count_nonzero(removed[1:] & ~removed[:-1]) + bool(len(removed) and removed[0])
                    rows.append((len(text), len(text) - len(kept), int(spans), kept, hashlib.sha256(kept).hexdigest()))
            columns = list(zip(*rows, strict=True)) or [()] * 5
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, kinds, strict=True))], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])

    found = repeated_runs(docs, _bytes, _same_range, resolve, window, gram)
    return docs.join(found, "doc_id", "left").mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")


def repeated_substrings_job(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated 100-byte strings leaves of each document."""
    return remove_repeated_substrings(read_corpus(spark, folder, "documents")).drop("kept")
