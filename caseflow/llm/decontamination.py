"""Find benchmark items that have leaked into training texts, even edited ones.

Every short word string of an item serves as a seed, however common it is.
Where a document has one, the item is laid against the words around it and
Smith-Waterman alignment scores the best local match, in which words may be
replaced, added or left out.  Places that share only a phrase are passed over
when even their words in any order couldn't reach the similarity asked for.
Any text shares phrases like "what is the" with an item, so a partial match must
also agree in a least number of words; items shorter than that must be there whole.
Items are worked on in blocks of a fixed size, so what is sent to the executors
doesn't grow with the benchmark.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm.storage import read_corpus, stored
from caseflow.llm.symbols import gram_hashes, segments, word_bounds, word_hashes
from caseflow.session import ship_package

SEED_WORDS = 3
SIMILARITY = 0.4
# Words by which a partial copy must agree more than it differs.
EVIDENCE = 6
BLOCK_WORDS = 1_000_000
CELLS = 4_000_000
HITS = 500_000
SLOTS = 16
_FILTER_BITS = np.uint64(44)


@dataclass(frozen=True)
class Items:
    """Word hashes of some benchmark items laid end to end, and their seeds.

    ``seeds`` is sorted; ``item`` and ``at`` say where each seed lies.
    ``listed`` has SLOTS places for each word of an item and marks those that
    its words hash to.
    """

    words: np.ndarray
    bounds: np.ndarray
    seeds: np.ndarray
    item: np.ndarray
    at: np.ndarray
    listed: np.ndarray

    def hits(self, words: np.ndarray, first: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(position in ``words``, index into ``seeds``) of every seed found, about HITS at a time."""
        if len(words) < SEED_WORDS or not len(self.seeds):
            return
        grams = gram_hashes(words, SEED_WORDS)
        known = np.zeros(1 << 20, bool)
        known[self.seeds >> _FILTER_BITS] = True
        whole = np.ones(len(grams), bool)
        for k in range(1, SEED_WORDS):
            edge = first[1:-1] - k
            whole[edge[(edge >= 0) & (edge < len(grams))]] = False
        place = np.flatnonzero(known[grams >> _FILTER_BITS] & whole)
        low, high = np.searchsorted(self.seeds, grams[place], "left"), np.searchsorted(self.seeds, grams[place], "right")
        # the filter also lets through strings that only resemble a seed
        place, low, high = (x[high > low] for x in (place, low, high))
        total = np.cumsum(high - low)
        start = 0
        while start < len(place):
            end = max(start + 1, int(np.searchsorted(total, (total[start - 1] if start else 0) + HITS, "right")))
            count = (high - low)[start:end]
            seed = np.repeat(low[start:end] - np.cumsum(count) + count, count) + np.arange(count.sum())
            yield np.repeat(place[start:end], count), seed
            start = end

    def ceiling(self, item: np.ndarray, texts: np.ndarray) -> np.ndarray:
        """A score that no alignment of each item with its row of ``texts`` exceeds.

        A word of the text gives at most 1 if the item has it anywhere, and
        costs 1 otherwise; the best stretch of the row counts.
        """
        slot = _slots(self.bounds, item[:, None], texts)
        level = np.cumsum(np.where(self.listed[slot] & (texts != 0), 1, -1), axis=1, dtype=np.int32)
        return (level - np.minimum(np.minimum.accumulate(level, axis=1), 0)).max(axis=1, initial=0)


def _slots(bounds: np.ndarray, item: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Where ``listed`` marks each word for its item."""
    size = SLOTS * (bounds[item + 1] - bounds[item])
    return SLOTS * bounds[item] + (words % size.astype(np.uint64)).astype(np.int64)


def lay_out(texts: pa.Array) -> Items:
    """The items of a block with all their seeds."""
    words, bounds = [np.zeros(0, np.uint64)], [np.zeros(1, int)]
    for _, data, edges in segments(texts):
        starts, ends, first = word_bounds(data, edges)
        words.append(word_hashes(data, starts, ends, fold_case=True))
        bounds.append(first[1:] + bounds[-1][-1])
    words, bounds = np.concatenate(words), np.concatenate(bounds)
    item = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    n = max(0, len(words) - SEED_WORDS + 1)
    inside = np.flatnonzero(item[:n] == item[SEED_WORDS - 1 :]) if n else np.zeros(0, int)
    seeds = gram_hashes(words, SEED_WORDS)[inside] if n else np.zeros(0, np.uint64)
    order = np.argsort(seeds, kind="stable")
    listed = np.zeros(SLOTS * len(words), bool)
    listed[_slots(bounds, item, words)] = True
    return Items(words, bounds, seeds[order], item[inside][order], (inside - bounds[item[inside]])[order], listed)


def align(items: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Smith-Waterman scores of many pairs at once: rows of word hashes, 0 where padded.

    An equal word gives 1; a replaced, added or missing one costs 1.
    """
    steps = np.arange(texts.shape[1] + 1, dtype=np.int32)
    row, best = np.zeros((len(items), texts.shape[1] + 1), np.int32), np.zeros(len(items), np.int32)
    for k in range(items.shape[1]):
        word = items[:, k : k + 1]
        reached = np.maximum(row - 1, 0)
        reached[:, 1:] = np.maximum(reached[:, 1:], row[:, :-1] + np.where((texts == word) & (word != 0), 1, -1))
        # words added to the text: the best cell to the left, less the distance
        row = np.maximum.accumulate(reached + steps, axis=1) - steps
        best = np.maximum(best, row.max(axis=1))
    return best


def _match(items: Items, words: np.ndarray, first: np.ndarray, similarity: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(document, item, similarity) of items laid against the places their seeds point to, where similar enough."""
    length = np.diff(items.bounds)
    for place, seed in items.hits(words, first):
        item = items.item[seed]
        doc = np.searchsorted(first, place, side="right") - 1
        # where the item would start; nearby starts share one window, which reaches half an item further on both sides
        part = (place - items.at[seed] - first[doc] + length[item]) // length[item]
        parts = int(part.max()) + 1
        pair, part = np.divmod(np.unique((doc * len(length) + item) * parts + part), parts)
        doc, item = np.divmod(pair, len(length))
        low = np.maximum(0, (part - 1) * length[item] - length[item] // 2)
        high = np.minimum(first[doc + 1] - first[doc], (part + 1) * length[item] + length[item] // 2 + 1)
        order = np.argsort(length[item], kind="stable")
        at = 0
        while at < len(order):
            wide = length[item[order[at:]]]
            end = at + max(1, int(np.searchsorted(3 * wide * np.arange(1, len(wide) + 1), CELLS)))
            own = order[at:end]
            texts = _rows(words, first[doc[own]] + low[own], (high - low)[own])
            needed = np.maximum(similarity * length[item[own]], np.minimum(EVIDENCE, length[item[own]]))
            able = items.ceiling(item[own], texts) >= needed
            own, texts, needed = own[able], texts[able], needed[able]
            score = align(_rows(items.words, items.bounds[item[own]], length[item[own]]), texts)
            good = score >= needed
            yield doc[own[good]], item[own[good]], score[good] / length[item[own[good]]]
            at = end


def _rows(words: np.ndarray, start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """``count`` words from each start on, a row each, 0 where padded."""
    step = np.arange(count.max(initial=0))
    return np.where(step < count[:, None], words[np.minimum(start[:, None] + step, len(words) - 1)], np.uint64(0))


def find_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Pairs of a document and a benchmark item it holds: doc_id, item_id, similarity.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text; other columns
    are ignored.  Similarity is the alignment score for each word of the item,
    1 for a full copy.  Words are compared without regard to the case of A-Z.
    NULL texts and items of fewer than three words match nothing.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.selectExpr("cast(doc_id as long) as doc_id", "text")
    benchmark = stored(benchmark.selectExpr("cast(item_id as long) as item_id", "text").where("text is not null"), "benchmark-items")
    words = F.size(F.split("text", r"\s+"))
    blocks = benchmark.withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(1 + (benchmark.agg(F.sum(words)).first()[0] or 0) // BLOCK_WORDS)))
    found = None
    for block in [r.block for r in blocks.select("block").distinct().orderBy("block").collect()] or [0]:
        rows = blocks.where(F.col("block") == block).orderBy("item_id", "text").toArrow()
        items = spark.sparkContext.broadcast(lay_out(rows["text"].combine_chunks()))
        leaks = docs.mapInArrow(_align_documents(items, rows["item_id"].to_pylist(), similarity), "doc_id long, item_id long, similarity double")
        found = leaks if found is None else found.unionAll(leaks)
    return found.groupBy("doc_id", "item_id").agg(F.max("similarity").alias("similarity"))


def _align_documents(shared, item_ids: list[int | None], similarity: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shared.value
        for batch in batches:
            for at, data, bounds in segments(batch.column("text")):
                starts, ends, first = word_bounds(data, bounds)
                for doc, item, score in _match(items, word_hashes(data, starts, ends, fold_case=True), first, similarity):
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").take(pa.array(at + doc, pa.int64())), pa.array([item_ids[k] for k in item], pa.int64()), pa.array(score)],
                        names=["doc_id", "item_id", "similarity"],
                    )

    return run


def mark_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """For every document: doc_id, n_items it holds, the closest item_id, similarity, leaked.

    Documents without a leak have no item and similarity 0.  Repeated rows are
    all returned; a row with a NULL id is judged together with others like it.
    """
    found = find_leaks(docs, benchmark, similarity).groupBy("doc_id").agg(F.count("*").alias("n_items"), F.max(F.struct("similarity", "item_id")).alias("best"))
    ids = docs.selectExpr("cast(doc_id as long) as id")
    return ids.join(found, F.expr("id <=> doc_id"), "left").select(
        F.col("id").alias("doc_id"),
        F.coalesce("n_items", F.lit(0)).cast("long").alias("n_items"),
        F.col("best.item_id").alias("item_id"),
        F.coalesce("best.similarity", F.lit(0.0)).alias("similarity"),
        F.col("n_items").isNotNull().alias("leaked"),
    )


def drop_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns.

    Each row is judged by its own id and text, so of rows without an id, or with
    the same one, only those that leak go.
    """
    rows = docs.select(F.xxhash64("doc_id", "text").alias("doc_id"), "text")
    leaking = find_leaks(rows, benchmark, similarity).select("doc_id").distinct()
    return docs.join(leaking, F.xxhash64(docs["doc_id"], docs["text"]) == leaking["doc_id"], "left_anti")


def benchmark_leaks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold benchmark items, copied or edited."""
    return mark_leaks(read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "benchmark"))
