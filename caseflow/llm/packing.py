"""Pack tokenised documents into as few training sequences as possible.

Sequences have a fixed capacity, so all that packing needs to know is how many
pieces there are of each length, at most as many numbers as the capacity.
On these counts the driver first applies Martello and Toth's dominance
reduction, which fixes groups of pieces that no other choice can beat, then
packs the rest best-fit, longest first.  The outcome is a short list of layouts
with the number of sequences of each.  Every piece then looks up its place by
its rank among the pieces of its length, and documents never leave the
executors.
"""

from __future__ import annotations

import json
import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm.storage import read_corpus, shuffle_partitions, stored
from caseflow.session import ship_package

CAPACITY = 1024
END_OF_DOCUMENT = 2
# The split pattern of byte-level BPE: contractions, words, numbers, other signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

Layout = tuple[int, tuple[tuple[int, int], ...]]


@lru_cache(maxsize=2)
def load_encoder(path: str):
    """A byte-level BPE encoder from a tokenizers JSON file.

    The file's added tokens stand for themselves wherever a text spells them
    out, so encode with ``allowed_special="all"`` to get the file's ids.
    """
    import tiktoken

    with open(path, encoding="utf-8") as f:
        file = json.load(f)
    vocabulary, added = file["model"]["vocab"], {t["content"]: t["id"] for t in file["added_tokens"]}
    if any(t[rule] for t in file["added_tokens"] for rule in ("single_word", "lstrip", "rstrip")):
        raise ValueError(f"{path}: added tokens that depend on the text around them are not supported")
    # the file writes bytes as printable characters: those that are printable stand for themselves
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in plain)}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in vocabulary.items() if all(c in byte_of for c in token) and token not in added}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)


@lru_cache(maxsize=2)
def _load_tokenizer(path: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def encode_text(text: str, path: str) -> list[int]:
    """A text's ids by the tokenizers JSON file at ``path``."""
    try:
        return load_encoder(path).encode(text, allowed_special="all")
    except ValueError:
        # the fast encoder's pattern gives up on about a million blanks in a row
        return _load_tokenizer(path).encode(text, add_special_tokens=False).ids


def reduce_by_dominance(counts: dict[int, int], capacity: int) -> list[Layout]:
    """Fix sequences that dominate every alternative; lowers ``counts`` in place.

    With a piece of length w goes the longest piece s that still fits.  Filling
    the sequence with {w, s} can't be beaten if they fill it exactly, or if no
    two pieces would fit beside w; and {w} alone can't if nothing fits.
    """
    fixed: list[Layout] = []
    lengths = sorted(k for k, n in counts.items() if n)
    changed = True
    while changed:
        changed = False
        for w in reversed(list(lengths)):
            while counts[w]:
                counts[w] -= 1
                room = capacity - w
                present = [k for k in lengths if counts[k]]
                at = bisect_left(present, room + 1)
                s = present[at - 1] if at else 0
                two = present[0] * 2 if present and counts[present[0]] > 1 else sum(present[:2]) if len(present) > 1 else capacity + 1
                counts[w] += 1
                if s and s != room and two <= room:
                    break
                times = counts[w] if not s else counts[w] // 2 if s == w else min(counts[w], counts[s])
                fixed.append((times, ((w, 1), (s, 1)) if s and s != w else ((w, 2 if s else 1),)))
                counts[w] -= times * (2 if s == w else 1)
                if s and s != w:
                    counts[s] -= times
                changed = True
        lengths = [k for k in lengths if counts[k]]
    return fixed


def pack_counts(counts: dict[int, int], capacity: int) -> list[Layout]:
    """Layouts for ``counts`` pieces of each length: (sequences, ((length, pieces), ...))."""
    counts = dict(counts)
    layouts = reduce_by_dominance(counts, capacity)
    rooms: list[int] = []
    partly: dict[int, list[Layout]] = {}

    def put(room: int, layout: Layout) -> None:
        if room not in partly:
            partly[room] = []
            insort(rooms, room)
        partly[room].append(layout)

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                times, held = partly[room].pop()
                if not partly[room]:
                    del partly[room], rooms[at]
            else:
                room, held = capacity, ()
                times = -(-left // (capacity // length))
            # the fullest sequence that fits stays the fullest, so it takes all it can
            each = min(room // length, left)
            used = min(times, left // each)
            if used < times and held:
                put(room, (times - used, held))
            put(room - each * length, (used, (*held, (length, each))))
            left -= used * each
    return layouts + [x for same in partly.values() for x in same]


def _encode(docs: DataFrame, tokenizer: str, capacity: int, keep_ids: bool) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = []
                for doc_id, text in zip(batch.column("doc_id").slice(at, 256).to_pylist(), batch.column("text").slice(at, 256), strict=True):
                    ids = np.array([*encode_text(text.as_py() or "", tokenizer), END_OF_DOCUMENT], "<u4")
                    # a long document starts with what doesn't fill a whole piece
                    edges = [0, *range(len(ids) % capacity or min(capacity, len(ids)), len(ids) + 1, capacity)]
                    for k, (lo, hi) in enumerate(zip(edges, edges[1:], strict=False)):
                        part = ids[lo:hi].tobytes()
                        rows.append((doc_id, k, lo, hi - lo, zlib.crc32(part), part if keep_ids else None))
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)

    return docs.mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, keep_ids: bool = True) -> DataFrame:
    """Place every document's tokens in sequences of at most ``capacity``.

    Takes doc_id (long) and text; other columns are ignored.  ``tokenizer`` is
    the path of a byte-level BPE file on every machine; an end id follows each
    document.  Only documents longer than a sequence are cut.  Returns a row
    per piece: doc_id, piece, start (tokens before it), length, ids_crc32, ids
    (little-endian 32-bit numbers; NULL unless ``keep_ids``), sequence_id and
    offset, where sequences are filled from 0 without gaps.

    A NULL or empty text is one end id.  Repeated rows and NULL ids are packed
    like any others.  A text of any length is encoded at once, in some 40 bytes of
    memory for each of its tokens.
    """
    spark = docs.sparkSession
    ship_package(spark)
    buckets = shuffle_partitions(spark)
    bucket = F.pmod(F.xxhash64("doc_id", "row"), F.lit(buckets))
    pieces = _encode(docs.selectExpr("cast(doc_id as long) as doc_id", "text"), tokenizer, capacity, keep_ids)
    pieces = stored(pieces.withColumn("row", F.monotonically_increasing_id()).withColumn("bucket", bucket), "token-pieces")

    by_bucket = pieces.groupBy("length", "bucket").count()
    counts = {r.length: r["n"] for r in by_bucket.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    slots, sequence = [], 0
    given = dict.fromkeys(counts, 0)
    for times, held in pack_counts(counts, capacity):
        offset = 0
        for length, each in held:
            slots.append((length, given[length], given[length] + times * each, each, sequence, offset))
            given[length] += times * each
            offset += length * each
        sequence += times
    slots = spark.createDataFrame(slots, "length long, low long, high long, each long, sequence long, at long")

    before = by_bucket.withColumn("before", F.expr("sum(count) over (partition by length order by bucket) - count")).drop("count")
    ranked = pieces.withColumn("rank", F.expr("row_number() over (partition by length, bucket order by row) - 1"))
    ranked = ranked.join(before, ["length", "bucket"]).withColumn("rank", F.col("rank") + F.col("before"))
    # the slots are bounded by the capacity, whatever the number of documents
    placed = ranked.join(F.broadcast(slots), "length").where("rank >= low and rank < high")
    return placed.select(
        "doc_id", "piece", "start", "length", "ids_crc32", "ids",
        F.expr("sequence + (rank - low) div each").alias("sequence_id"),
        F.expr("at + (rank - low) % each * length").alias("offset"),
    )


def packed_sequences_job(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Where each document's tokens lie in sequences of 1024; the file defaults to TOKENIZER_DIR's."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(read_corpus(spark, folder, "documents"), tokenizer, keep_ids=False).drop("ids")
