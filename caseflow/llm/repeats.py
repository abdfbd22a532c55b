"""Find every fixed-length window of a corpus that also starts earlier.

The Spark side of the two exact repeat removers, which differ in their
symbols (bytes or words) and in how they resolve texts that share an anchor.

1. Each task cuts its documents into pieces (see ``anchors``).  A piece whose
   content the task has seen at an earlier place is repeated as a whole; only
   the first place of each content is sent on, so that a group of copies
   costs one small record per task, however large it is.
2. Pieces meet by anchor.  Again all but the first place of each content are
   repeated.  Anchors with a single content are done.
3. First places whose anchor has several contents are cut from their text and
   meet once more by anchor, where the caller's ``resolve`` compares them
   window by window.

What step 2 finds is stored, so a lost executor never restarts the scan.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.llm.anchors import PIECE, by_first_occurrence, pieces
from caseflow.llm.storage import shuffle_partitions, stored
from caseflow.llm.symbols import segments
from caseflow.session import ship_package

BUCKETS_PER_PARTITION = 4
RUN_BITS = 16

Symbols = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
Cut = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
Resolve = Callable[[np.ndarray, list[bytes]], np.ndarray]

_FOUND = "doc_id long, run long, anchor long, anchor_offset int"
_CUT = "bucket int, place binary, content binary"


def pack_runs(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """A run of window starts as one integer: its first start and its length."""
    return first.astype(np.int64) << RUN_BITS | count.astype(np.int64)


def unpack_runs(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return runs >> RUN_BITS, runs & ((1 << RUN_BITS) - 1)


def covered(runs: np.ndarray, window: int, length: int) -> np.ndarray:
    """Which of ``length`` symbols lie in a window that starts in one of the runs."""
    edge = np.zeros(length + 1, np.int64)
    if len(runs):
        first, count = unpack_runs(runs)
        np.add.at(edge, np.minimum(first, length), 1)
        np.add.at(edge, np.minimum(first + count - 1 + window, length), -1)
    return np.cumsum(edge[:length]) > 0


def _runs_table(found: np.ndarray, anchored: bool) -> pa.RecordBatch:
    n = len(found)
    none = pa.nulls(n, pa.int64())
    return pa.RecordBatch.from_arrays(
        [
            pa.array(found["doc"]),
            pa.array(pack_runs(found["first"], found["count"])),
            pa.array(found["anchor"].view(np.int64) if n else np.zeros(0, np.int64)) if anchored else none,
            pa.array(found["offset"].astype(np.int32)) if anchored else pa.nulls(n, pa.int32()),
        ],
        names=["doc_id", "run", "anchor", "anchor_offset"],
    )


def repeated_runs(docs: DataFrame, symbols: Symbols, cut: Cut, resolve: Resolve, window: int, gram: int) -> DataFrame:
    """Runs of window starts whose window also starts at an earlier place.

    ``docs`` has doc_id (long) and text; rows with a NULL id are left out.
    Earlier means a smaller doc_id, or the same document and an earlier start.
    ``symbols`` turns laid-out texts into (symbols, bounds); ``cut`` gives the
    byte range of each symbol range; ``resolve`` gets the pieces of whole
    anchor groups with their bytes and returns the runs to remove.
    Returns doc_id and ``runs``, an array of packed runs.
    """
    spark = docs.sparkSession
    ship_package(spark)
    partitions = shuffle_partitions(spark)
    buckets = np.uint64(partitions * BUCKETS_PER_PARTITION)

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            parts = []
            for at, data, bounds in segments(batch.column("text")):
                part = pieces(*symbols(data, bounds), window, gram)
                part["doc"] = ids[at + part["doc"]]
                parts.append(part)
            found, earliest, _ = by_first_occurrence(np.concatenate([np.empty(0, PIECE), *parts]))
            repeated, found = found[~earliest], found[earliest]
            bucket = (found["anchor"] >> np.uint64(17)) % buckets
            order = np.argsort(bucket, kind="stable")
            found, bucket = found[order], bucket[order].astype(np.int32)
            edges = np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1]))) if len(bucket) else []
            blobs = [x.tobytes() for x in np.split(found, edges[1:])] if len(bucket) else []
            spare = pack_runs(repeated["first"], repeated["count"])
            if len(repeated) and not blobs:
                edges, blobs, bucket = [0], [b""], np.zeros(1, np.int32)
            share = np.array_split(np.arange(len(repeated)), max(1, len(blobs)))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(bucket[edges] if len(blobs) else [], pa.int32()),
                    pa.array(blobs, pa.binary()),
                    pa.array([repeated["doc"][k].tobytes() + spare[k].tobytes() for k in share[: len(blobs)]], pa.binary()),
                ],
                names=["bucket", "pieces", "repeated"],
            )

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blobs: list[bytes] = []
        for batch in batches:
            blobs += batch.column("pieces").to_pylist()
            known = [np.frombuffer(x, np.int64).reshape(2, -1) for x in batch.column("repeated").to_pylist()]
            known = np.concatenate([np.zeros((2, 0), np.int64), *known], axis=1)
            n = known.shape[1]
            yield pa.RecordBatch.from_arrays([pa.array(known[0]), pa.array(known[1]), pa.nulls(n, pa.int64()), pa.nulls(n, pa.int32())], names=["doc_id", "run", "anchor", "anchor_offset"])
        found, earliest, contested = by_first_occurrence(np.frombuffer(b"".join(blobs), PIECE))
        yield _runs_table(found[~earliest], False)
        yield _runs_table(found[earliest & contested], True)

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            wanted = batch.column("wanted")
            rows: list[tuple[int, bytes, bytes]] = []
            for at, data, bounds in segments(batch.column("text")):
                for k in range(len(bounds) - 1):
                    if not wanted[at + k].is_valid:
                        continue
                    piece = np.frombuffer(np.array([list(x.values()) for x in wanted[at + k].as_py()], np.int64), np.int64).reshape(-1, 3)
                    text = data[bounds[k] : bounds[k + 1]]
                    place = np.zeros(len(piece), PIECE)
                    place["first"], place["count"] = unpack_runs(piece[:, 0])
                    place["anchor"], place["offset"], place["doc"] = piece[:, 1].view(np.uint64), piece[:, 2], ids[at + k]
                    lo, hi = cut(text, np.stack([place["first"].astype(np.int64), place["first"].astype(np.int64) + place["count"] - 1 + window]))
                    whole = text.tobytes()
                    bucket = ((place["anchor"] >> np.uint64(17)) % buckets).astype(np.int32)
                    rows += [(b, p.tobytes(), whole[x:y]) for b, p, x, y in zip(bucket.tolist(), place, lo.tolist(), hi.tolist(), strict=True)]
            columns = list(zip(*rows, strict=True)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), pa.array(columns[1], pa.binary()), pa.array(columns[2], pa.binary())], names=["bucket", "place", "content"])

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, contents = [], []
        for batch in batches:
            places += batch.column("place").to_pylist()
            contents += batch.column("content").to_pylist()
        found = np.frombuffer(b"".join(places), PIECE)
        order = np.lexsort((found["first"], found["doc"], found["anchor"]))
        found = found[order]
        # a repeated row brings the same places again
        again = np.zeros(len(found), bool)
        again[1:] = (found["anchor"][1:] == found["anchor"][:-1]) & (found["doc"][1:] == found["doc"][:-1]) & (found["first"][1:] == found["first"][:-1])
        found, order = found[~again], order[~again]
        # whole anchor groups, some at a time, so memory stays even
        group = np.flatnonzero(np.concatenate(([True], found["anchor"][1:] != found["anchor"][:-1]))) if len(found) else np.zeros(0, np.int64)
        ends = np.append(group[1:], len(found))
        at = 0
        while at < len(found):
            end = int(ends[min(len(ends) - 1, np.searchsorted(ends, at + 10_000))])
            out = resolve(found[at:end], [contents[k] for k in order[at:end]])
            yield pa.RecordBatch.from_arrays([pa.array(out["doc"]), pa.array(pack_runs(out["first"], out["count"]))], names=["doc_id", "run"])
            at = end

    texts = docs.select("doc_id", "text")
    met = (
        texts.where("doc_id is not null")
        .mapInArrow(local, "bucket int, pieces binary, repeated binary")
        .repartition(partitions, "bucket")
        .mapInArrow(meet, _FOUND)
    )
    found = stored(met, "repeated-runs")
    wanted = found.where("anchor is not null").groupBy("doc_id").agg(F.collect_list(F.struct("run", "anchor", F.col("anchor_offset").cast("long"))).alias("wanted"))
    settled = (
        texts.join(wanted, "doc_id", "left")
        .mapInArrow(cut_out, _CUT)
        .repartition(partitions, "bucket")
        .mapInArrow(settle, "doc_id long, run long")
    )
    return found.where("anchor is null").select("doc_id", "run").unionAll(settled).groupBy("doc_id").agg(F.collect_list("run").alias("runs"))
