"""Group near-duplicate texts with SuperMinHash signatures.

A text is the set of its word shingles.  Its signature has one value per slot,
the smallest that any shingle gives there.  SuperMinHash lets each shingle visit
the slots in an order of its own, with values that grow from step to step, so a
text is finished as soon as no later step can lower a slot; the correlated
values also vary less than independent hashes would.  Texts whose signatures
agree in a whole band become candidates, and exact set sizes decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm.components import connected_components
from caseflow.llm.storage import read_corpus, stored
from caseflow.llm.symbols import gram_hashes, mix, segments, word_bounds, word_hashes
from caseflow.session import ship_package

BANDS, ROWS = 24, 6
PAIRS_AT_ONCE = 500
TILE_ROWS = 1_000
SHARED_AT_ONCE = 250_000
# Bytes of text sketched together; arrays for each step of each shingle take some 50 times as much.
SKETCH_BYTES = 1 << 19
_UNSET = np.uint64(0xFFFFFFFFFFFFFFFF)


def shingle_sets(data: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of laid-out documents as (document index, hash), sorted.

    A document with fewer than ``width`` words has its whole word sequence as
    its one shingle, and none if it has no words.
    """
    starts, ends, first = word_bounds(data, bounds)
    words = word_hashes(data, starts, ends, fold_case=True)
    counts = np.diff(first)
    doc = np.repeat(np.arange(len(counts)), counts)
    n = max(0, len(words) - width + 1)
    whole = doc[:n] == doc[width - 1 :] if n else np.zeros(0, bool)
    hashes = gram_hashes(words, width)[whole] if n else np.zeros(0, np.uint64)
    docs = doc[:n][whole]
    short = [k for k in np.flatnonzero((counts > 0) & (counts < width))]
    if short:
        own = [mix(gram_hashes(words[first[k] : first[k + 1]], int(counts[k])) + np.uint64(counts[k]))[0] for k in short]
        docs, hashes = np.concatenate([docs, short]), np.concatenate([hashes, np.array(own, np.uint64)])
    order = np.lexsort((hashes, docs))
    docs, hashes = docs[order], hashes[order]
    new = np.ones(len(docs), bool)
    new[1:] = (docs[1:] != docs[:-1]) | (hashes[1:] != hashes[:-1])
    return docs[new], hashes[new]


def signatures(docs: np.ndarray, hashes: np.ndarray, n_docs: int, slots: int) -> np.ndarray:
    """SuperMinHash signatures of documents given as sorted (document, hash) pairs.

    At step j a shingle visits the j-th slot of its own random order with a
    value between j and j + 1.  A document leaves when all its slots are below
    the next step.
    """
    out = np.full((n_docs, slots), _UNSET)
    visited: list[np.ndarray] = []
    active = np.arange(len(docs))
    for step in range(slots):
        if not len(active):
            break
        draw = mix(hashes + np.uint64((step + 1) * 0x9E3779B97F4A7C15 % 2**64))
        # short texts stay for many steps, so what each step picks is kept small
        pick = (step + (draw >> np.uint64(32)) % np.uint64(slots - step)).astype(np.int16)
        # what a shuffle with these picks has moved to the picked place
        slot = pick
        for earlier in range(step - 1, -1, -1):
            slot = np.where(visited[earlier] == slot, earlier, slot)
        visited.append(pick)
        np.minimum.at(out.reshape(-1), docs * slots + slot, np.uint64(step) << np.uint64(32) | (draw & np.uint64(0xFFFFFFFF)))
        left = out.max(axis=1) >= np.uint64(step + 1) << np.uint64(32)
        keep = left[docs]
        if not keep.all():
            docs, hashes, active = docs[keep], hashes[keep], active[keep]
            visited = [v[keep] for v in visited]
    return out


def _by_document(docs: np.ndarray, values: np.ndarray, n_docs: int) -> np.ndarray:
    """Order-free digest of each document's values: their wrapped sum."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=total[1:])
    edge = np.searchsorted(docs, np.arange(n_docs + 1))
    return total[edge[1:]] - total[edge[:-1]]


def sketch(docs: DataFrame, width: int, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """doc_id, n_shingles, a 128-bit key of the shingle set and a key per band."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, bounds in segments(batch.column("text"), SKETCH_BYTES):
                n = len(bounds) - 1
                doc, hashes = shingle_sets(data, bounds, width)
                sig = mix(signatures(doc, hashes, n, bands * rows)).reshape(n, bands, rows)
                keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), (n, bands))
                for k in range(rows):
                    keys = mix(keys + sig[:, :, k])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(at, n),
                        pa.array(np.bincount(doc, minlength=n).astype(np.int64)),
                        pa.array(_by_document(doc, hashes, n).view(np.int64)),
                        pa.array(_by_document(doc, mix(hashes), n).view(np.int64)),
                        pa.ListArray.from_arrays(pa.array(np.arange(0, n * bands + 1, bands), pa.int32()), pa.array(np.ascontiguousarray(keys).reshape(-1).view(np.int64))),
                    ],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "bands"],
                )

    return docs.mapInArrow(run, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>")


def _all_sets(texts: pa.Array | pa.ChunkedArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingle sets of a whole column as (row, hash), sorted."""
    parts = [(at, *shingle_sets(data, bounds, width)) for at, data, bounds in segments(texts, SKETCH_BYTES)]
    return np.concatenate([np.zeros(0, np.int64), *(d + at for at, d, _ in parts)]), np.concatenate([np.zeros(0, np.uint64), *(h for _, _, h in parts)])


def confirm(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Keep the pairs whose full shingle sets share ``percent`` of their union."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, PAIRS_AT_ONCE):
                batch = whole.slice(at, PAIRS_AT_ONCE)
                n = batch.num_rows
                doc, hashes = (np.concatenate(x) for x in zip(_all_sets(batch.column("text_a"), width), _all_sets(batch.column("text_b"), width), strict=True))
                order = np.lexsort((hashes, doc))
                doc, hashes = doc[order], hashes[order]
                twice = (doc[1:] == doc[:-1]) & (hashes[1:] == hashes[:-1])
                common = np.bincount(doc[1:][twice], minlength=n)
                union = np.bincount(doc, minlength=n) - common
                yield batch.select(["a", "b"]).filter(pa.array((100 * common >= percent * union) & (union > 0)))

    a = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    b = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(a, "a").join(b, "b").select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def links_in_tile(table: pa.Table, width: int, percent: int) -> pa.Table:
    """Links between the strangers and the members of a tile that lie in different components."""
    doc, hashes = _all_sets(table["text"], width)
    size = np.bincount(doc, minlength=len(table))
    ids, component = (table[c].to_numpy() for c in ("doc_id", "component"))
    stranger = table["stranger"].to_numpy().astype(bool)
    order = np.argsort(hashes, kind="stable")
    order = order[~stranger[doc[order]]]
    known, holder = hashes[order], doc[order]
    asked = np.flatnonzero(stranger[doc])
    low, high = np.searchsorted(known, hashes[asked], "left"), np.searchsorted(known, hashes[asked], "right")
    edge = np.cumsum(high - low)
    found = [np.zeros((0, 2), np.int64)]
    at = 0
    while at < len(asked):
        # whole strangers at a time, about as many shared shingles as fit in memory
        end = max(at + 1, int(np.searchsorted(edge, (edge[at - 1] if at else 0) + SHARED_AT_ONCE)))
        end = int(np.searchsorted(doc[asked], doc[asked[min(end, len(asked)) - 1]], "right"))
        count = high[at:end] - low[at:end]
        place = np.repeat(low[at:end], count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        pair, common = np.unique(np.repeat(doc[asked[at:end]], count) * len(table) + holder[place], return_counts=True)
        x, y = pair // len(table), pair % len(table)
        linked = (100 * common >= percent * (size[x] + size[y] - common)) & (component[x] != component[y])
        found.append(np.column_stack([ids[x[linked]], ids[y[linked]]]))
        at = end
    a, b = np.concatenate(found).T
    return pa.table({"a": pa.array(a), "b": pa.array(b)})


def between_components(pairs: DataFrame, parts: DataFrame) -> DataFrame:
    """Pairs of documents as pairs of their components; those inside one component go.

    ``parts`` has doc_id and component; a document that it lacks is its own.
    """
    ends = pairs.join(parts.toDF("a", "part_a"), "a", "left").join(parts.toDF("b", "part_b"), "b", "left")
    return ends.select(F.coalesce("part_a", "a").alias("a"), F.coalesce("part_b", "b").alias("b")).where("a <> b").distinct()


def links_between(placed: DataFrame, buckets: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Find the links between components whose members share a bucket.

    ``placed`` has doc_id, hood (no link leaves it) and component; ``buckets``
    has doc_id and bucket for documents not yet compared with others there.
    Most groups are one component and cost nothing.  In the others, those
    outside the largest component are strangers and meet all members.  A
    neighbourhood is compared as a whole or bucket by bucket, whichever moves
    fewer texts: copies of one text share most buckets, while long chains of
    half-similar texts have small buckets and would need the square of their
    length as a whole.

    A tile holds a block of strangers and a block of members, so no task depends
    on the size of a group, and only links leave a tile, never its pairs.
    """
    whole = placed.select("doc_id", "hood", F.lit(None).cast("long").alias("bucket"), "component")
    grouped = whole.unionByName(buckets.join(placed, "doc_id").select(whole.columns))
    parts = grouped.groupBy("hood", "bucket", "component").count()
    mixed = (
        parts.groupBy("hood", "bucket")
        .agg(F.max(F.struct("count", "component")).alias("largest"), F.sum("count").alias("all"))
        .select("hood", "bucket", "largest.component", "all", F.expr("`all` - largest.count").alias("outside"))
        .where("outside > 0")
        .withColumn("wide", F.expr(f"int(ceil(`all` / {TILE_ROWS}))"))
        .withColumn("high", F.expr(f"int(ceil(outside / {TILE_ROWS}))"))
        .withColumn("moved", F.expr("outside * wide + `all` * high"))
    )
    ways = mixed.groupBy("hood").agg(F.expr("coalesce(sum(moved) filter (where bucket is not null), 0) < sum(moved) filter (where bucket is null)").alias("apart"))
    chosen = mixed.join(ways, "hood").where("(bucket is not null) = apart").select("hood", "bucket", F.col("component").alias("largest"), "wide", "high")
    inside = grouped.alias("g").join(chosen.alias("c"), F.expr("g.hood = c.hood and g.bucket <=> c.bucket")).select("doc_id", "g.hood", "g.bucket", "component", F.expr("component <> largest").alias("outside"), "wide", "high")
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    own = lambda n: F.pmod(F.xxhash64("doc_id"), F.col(n)).cast("int")
    group = ["doc_id", "hood", "bucket", "component"]
    strangers = inside.where("outside").select(*group, F.lit(True).alias("stranger"), own("high").alias("i"), spread("wide").alias("j"))
    members = inside.select(*group, F.lit(False).alias("stranger"), own("wide").alias("j"), spread("high").alias("i"))
    rows = strangers.unionByName(members).join(texts, "doc_id")
    return rows.groupBy("hood", "bucket", "i", "j").applyInArrow(lambda t: links_in_tile(t, width, percent), "a long, b long")


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents connected by shingle sets that overlap by ``percent`` or more.

    Takes doc_id (whole numbers, naming one text each) and text; other columns
    are ignored.  Returns doc_id, n_shingles, component_id (the smallest doc_id
    reachable by links, the document's own included) and kept, true for the one
    that stands for its group.

    Texts with equal sets are one node of the graph.  In each band bucket all
    are first compared with the member that shares most buckets with others,
    usually the original of a group of copies.  Components that could still be
    linked are then compared with each other (see ``links_between``), so no
    link is missed.

    A NULL or blank text has no shingles and no links.  A row with a NULL id is
    returned with a NULL component and kept.  Repeated rows are all returned.
    """
    ship_package(docs.sparkSession)
    docs = docs.selectExpr("cast(doc_id as long) as doc_id", "text")
    sketched = stored(sketch(docs, width), "sketches")
    key = ["n_shingles", "set_a", "set_b"]
    first = sketched.where("n_shingles > 0 and doc_id is not null").groupBy(key).agg(F.min("doc_id").alias("same_as"))
    member = sketched.select("doc_id", *key).join(first, key, "left").select("doc_id", "n_shingles", "same_as")
    nodes = sketched.join(first.select(F.col("same_as").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    placed = nodes.select("doc_id", "n_shingles", F.explode("bands").alias("bucket"))
    crowd = placed.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    shared = stored(placed.join(crowd, "bucket"), "shared-buckets")
    texts = stored(docs.join(shared.select("doc_id").distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"]), "candidate-texts")

    weight = shared.groupBy("doc_id").agg(F.sum("members").alias("weight"))
    centre = shared.join(weight, "doc_id").groupBy("bucket").agg(F.max(F.struct("weight", "doc_id")).doc_id.alias("centre"))
    others = stored(shared.join(centre, "bucket").where("doc_id <> centre").select("doc_id", "bucket", "centre"), "bucket-members")
    pairs = stored(others.select(F.greatest("doc_id", "centre").alias("a"), F.least("doc_id", "centre").alias("b")).distinct(), "candidate-pairs")
    links = stored(confirm(pairs, texts, width, percent), "links")

    parts = connected_components(links).toDF("doc_id", "component")
    # components that share a bucket, by way of the bucket's centre, are in one neighbourhood
    hoods = connected_components(between_components(pairs, parts)).toDF("component", "hood")
    labelled = texts.select("doc_id").join(parts, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    placed = stored(labelled.join(hoods, "component").select("doc_id", "hood", "component"), "placed")
    # stored, so that comparing and joining up don't run side by side in each task
    more = stored(links_between(placed, others.select("doc_id", "bucket"), texts, width, percent), "more-links")
    merged = connected_components(between_components(more, parts)).toDF("part", "component")
    return (
        member.join(parts.toDF("same_as", "part"), "same_as", "left")
        .withColumn("part", F.coalesce("part", "same_as"))
        .join(merged, "part", "left")
        .withColumn("component_id", F.coalesce("component", "part", "doc_id"))
        .select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))
    )


def keep_one_of_each(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Drop all but one document of each near-duplicate group, and repeated rows."""
    extra = near_duplicate_groups(docs, width, percent).where("not kept").select("doc_id").distinct()
    return docs.join(extra, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups by three-word shingles that overlap by 85 % or more."""
    return near_duplicate_groups(read_corpus(spark, folder, "documents"), width=3, percent=85)
