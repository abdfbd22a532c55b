"""Rank a whole corpus for each of many queries by exact whole-number scores.

A document's score is a sum over the query's terms, so scores of many queries
and documents are one matrix product: term weights times term impacts.  Queries
are taken in tiles, each with only the vocabulary it needs, and documents in tiles
of a fixed number of rows.  BLAS multiplies them in float64.  Weights and impacts
are whole numbers, and no product has so many terms that its sum could reach 2^53,
so every partial sum is exact; they are added up as 64-bit integers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm.storage import read_corpus, stored
from caseflow.llm.symbols import segments
from caseflow.session import ship_package

TOP = 10
# Terms of the queries that one pass over the corpus looks for.
BLOCK_TERMS = 1_000_000
TILE_ITEMS = 256
TILE_DOCS = 2048
TILE_TERMS = 4096
# No document gives a term more than this, however often it holds it.
FULL_IMPACT = 1_000_000
EXACT = 1 << 53
NO_ID = (1 << 63) - 1
# Groups of tasks whose best documents are compared before those of all tasks.
TASK_GROUPS = 64

# What each byte of a term reads: A-Z in lower case, 0 for bytes that separate terms.
_TERM_BYTES = np.arange(256, dtype=np.uint8)
_TERM_BYTES[65:91] += 32
_TERM_BYTES[[*range(48), *range(58, 65), *range(91, 97), *range(123, 128)]] = 0


def split_terms(data: np.ndarray, bounds: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """All terms of texts laid end to end, and where each text's terms start."""
    folded = _TERM_BYTES[data]
    inside = folded > 0
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    edges = bounds[bounds < len(data)]
    opens[edges] = inside[edges]
    starts = np.flatnonzero(opens)
    letters = folded[inside]
    offsets = np.append(np.cumsum(inside)[starts] - 1, len(letters)).astype(np.int64)
    terms = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
    return terms, np.searchsorted(starts, bounds)


def count_terms(docs: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """doc_id, n (all terms of the text), and which terms of ``vocabulary`` it holds how often.

    Texts without a term are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed = shared.value
        size = max(1, len(listed))
        for batch in batches:
            for at, data, bounds in segments(batch.column("text")):
                terms, first = split_terms(data, bounds)
                n = np.diff(first)
                term = pc.index_in(terms, value_set=listed).fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
                doc = np.repeat(np.arange(len(n)), n)
                cells, tf = np.unique((doc * size + term)[term >= 0], return_counts=True)
                doc, term = np.divmod(cells, size)
                full = np.flatnonzero(n)
                lists = np.append(np.searchsorted(doc, full), len(doc)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(pa.array(at + full)),
                        pa.array(n[full]),
                        pa.ListArray.from_arrays(pa.array(lists), pa.array(term.astype(np.int32))),
                        pa.ListArray.from_arrays(pa.array(lists), pa.array(tf.astype(np.int64))),
                    ],
                    names=["doc_id", "n", "terms", "tf"],
                )

    return docs.mapInArrow(run, "doc_id long, n long, terms array<int>, tf array<long>")


@dataclass(frozen=True)
class ItemTile:
    """Some items' term weights: ``weights[item, k]`` belongs to vocabulary entry ``terms[k]``.

    ``edges`` cut the terms so that no partial score can reach 2^53.
    """

    weights: np.ndarray
    terms: np.ndarray
    edges: list[int]


def tile_items(items: list[np.ndarray], weight: np.ndarray) -> list[ItemTile]:
    """Items (the vocabulary entries of their terms, repeats included) in tiles with a vocabulary of their own."""
    tiles = []
    for at in range(0, len(items), TILE_ITEMS):
        own = items[at : at + TILE_ITEMS]
        terms, column = np.unique(np.concatenate(own), return_inverse=True)
        row = np.repeat(np.arange(len(own)), [len(x) for x in own])
        weights = np.zeros((len(own), len(terms)))
        np.add.at(weights, (row, column), weight[terms[column]].astype(np.float64))
        # a column may add its largest weight times a full impact to a score
        reach = np.cumsum(weights.max(axis=0, initial=0)) * FULL_IMPACT
        edges = [0]
        while edges[-1] < len(terms):
            low = edges[-1]
            fits = int(np.searchsorted(reach, (reach[low - 1] if low else 0) + EXACT - 1, "right"))
            edges.append(min(max(fits, low + 1), low + TILE_TERMS, len(terms)))
        tiles.append(ItemTile(weights, terms, edges))
    return tiles


def score_tile(tile: ItemTile, doc: np.ndarray, term: np.ndarray, impact: np.ndarray, n_docs: int) -> np.ndarray:
    """Scores of each item (rows) and document (columns)."""
    place = np.minimum(np.searchsorted(tile.terms, term), max(0, len(tile.terms) - 1))
    known = tile.terms[place] == term if len(tile.terms) else np.zeros(len(term), bool)
    doc, place, impact = doc[known], place[known], impact[known]
    scores = np.zeros((len(tile.weights), n_docs), np.int64)
    for low, high in zip(tile.edges, tile.edges[1:], strict=False):
        own = (place >= low) & (place < high)
        dense = np.zeros((n_docs, high - low))
        dense[doc[own], place[own] - low] = impact[own]
        scores += (tile.weights[:, low:high] @ dense.T).astype(np.int64)
    return scores


def keep_best(best: np.ndarray, scores: np.ndarray, ids: np.ndarray, top: int) -> np.ndarray:
    """The ``top`` rows (item, score, doc_id) of each item among ``best`` and new scores, smaller ids first among equals."""
    cut = np.partition(scores, -top, axis=1)[:, -top] if scores.shape[1] > top else np.zeros(len(scores), np.int64)
    # all that equal the last of the best stay in until ids decide
    item, doc = np.nonzero(scores >= np.maximum(cut, 1)[:, None])
    rows = np.concatenate([best, np.column_stack([item, scores[item, doc], ids[doc]])])
    rows = rows[np.lexsort((rows[:, 2], -rows[:, 1], rows[:, 0]))]
    first = np.searchsorted(rows[:, 0], rows[:, 0], "left")
    return rows[np.arange(len(rows)) - first < top]


def _best_of_task(shared, documents: int, length: int, top: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles = shared.value
        best = [np.zeros((0, 3), np.int64) for _ in tiles]
        for batch in batches:
            for at in range(0, batch.num_rows, TILE_DOCS):
                part = batch.slice(at, TILE_DOCS)
                n = part.column("n").to_numpy()
                ids = part.column("doc_id").fill_null(NO_ID).to_numpy()
                tf = part.column("tf").flatten().to_numpy()
                term = part.column("terms").flatten().to_numpy()
                doc = np.repeat(np.arange(len(n)), pc.list_value_length(part.column("terms")).to_numpy())
                norm = 25 + 75 * n * documents // length
                impact = 1_000_000_000 * tf // (1000 * tf + 8 * norm[doc])
                for k, tile in enumerate(tiles):
                    best[k] = keep_best(best[k], score_tile(tile, doc, term, impact, len(n)), ids, top)
        for k, rows in enumerate(best):
            item, score, doc_id = rows.T
            yield pa.RecordBatch.from_arrays(
                [pa.array(item + k * TILE_ITEMS), pa.array(score), pa.array(doc_id, mask=doc_id == NO_ID)], names=["item", "score", "doc_id"]
            )

    return run


def search(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` best documents for each item: item_id, rank, doc_id, score.

    ``docs`` has doc_id and text, ``items`` item_id and text; other columns are
    ignored.  Only documents that share a term with the item are ranked; equal
    scores go by ascending doc_id, a NULL id last.  Repeated documents each
    count.  Items equal in id and text are one; others with the same id (or
    none) are ranked separately.  A NULL or empty text holds no term.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.selectExpr("cast(doc_id as long) as doc_id", "text")
    items = stored(items.selectExpr("cast(item_id as long) as item_id", "text").where("text is not null").distinct(), "search-items")
    characters = items.agg(F.sum(F.length("text"))).first()[0] or 0
    # a term and what separates it take two characters at least
    blocks = items.withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(1 + characters // (2 * BLOCK_TERMS))))
    found = None
    for block in [r.block for r in blocks.select("block").distinct().orderBy("block").collect()] or [0]:
        best = _search_block(docs, blocks.where(F.col("block") == block).orderBy("item_id", "text").toArrow(), top)
        found = best if found is None else found.unionAll(best)
    return found


def _search_block(docs: DataFrame, items: pa.Table, top: int) -> DataFrame:
    spark = docs.sparkSession
    split = [split_terms(data, bounds) for _, data, bounds in segments(items["text"])]
    vocabulary = pa.chunked_array([terms for terms, _ in split], pa.large_binary()).unique()
    held = [pc.index_in(terms[a:b], value_set=vocabulary).to_numpy() for terms, first in split for a, b in zip(first, first[1:], strict=False)]
    counted = stored(count_terms(docs, vocabulary), "search-terms")
    total = counted.agg(F.count("*").alias("documents"), F.coalesce(F.sum("n"), F.lit(1)).alias("length")).first()
    # as many rows as the vocabulary of one block of items
    holders = counted.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    df = np.zeros(len(vocabulary), np.int64)
    df[holders["term"].to_numpy()] = holders["count"].to_numpy()
    weight = np.array([math.floor(1000 * math.log((2 * total.documents + 2) / (2 * int(k) + 1))) for k in df], np.int64)
    tiles = spark.sparkContext.broadcast(tile_items(held, weight))
    best = counted.mapInArrow(_best_of_task(tiles, total.documents, total.length, top), "item long, score long, doc_id long").withColumn("tasks", F.pmod(F.spark_partition_id(), F.lit(TASK_GROUPS)))
    order = "order by score desc, doc_id asc nulls last"
    for group in ("item, tasks", "item"):
        best = best.withColumn("rank", F.expr(f"row_number() over (partition by {group} {order})")).where(F.col("rank") <= top)
    ids = spark.createDataFrame(list(enumerate(items["item_id"].to_pylist())), "item long, item_id long")
    return best.join(F.broadcast(ids), "item").select("item_id", "rank", "doc_id", "score")


def search_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    return search(read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "benchmark"))
