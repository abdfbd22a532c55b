"""Judge document quality by co-training two classifiers.

One classifier sees only the text, the other only what is known about the page
(source, language, length).  In each round either one labels all unlabelled
documents that it is sure about, and the other learns from them too.  What it
learns are sums that Spark takes over the documents' few features, so the whole
corpus takes part and only one text pass is needed.  In the end both are
calibrated on labelled documents that neither was trained on, and their evidence
is added up for every document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm.learning import decide, fit_logistic, sigmoid
from caseflow.llm.storage import read_corpus, stored
from caseflow.llm.symbols import segments, word_bounds, word_hashes
from caseflow.session import ship_package

LABELLED_ROWS = 10_000
ROUNDS = 6
SURE = 0.98
META_SLOTS = 32
PENALTY = 1.0
# Decimals of what is fitted, so that the order in which sums are taken doesn't show.
DECIMALS = 8

_CLASSES = [
    (bytes(range(65, 91)), "capitals"),
    (bytes(range(97, 123)), "small letters"),
    (b"0123456789", "digits"),
    (b".,;:'\"?()-", "common punctuation"),
    (b"!", "exclamation marks"),
    (b"|", "bars"),
    (b"#$%&*+/<=>@[]\\^_`{}~", "other signs"),
    (b"\n", "line ends"),
]


def text_features(texts: pa.Array) -> np.ndarray:
    """Shares of character classes and of odd or repeated words, a row per text."""
    parts = []
    for _, data, bounds in segments(texts):
        n, size = len(bounds) - 1, np.maximum(1, np.diff(bounds))
        columns = []
        for members, _ in _CLASSES:
            table = np.zeros(256, bool)
            table[list(members)] = True
            total = np.concatenate([[0], np.cumsum(table[data], dtype=np.int64)])
            columns.append((total[bounds[1:]] - total[bounds[:-1]]) / size)
        starts, ends, first = word_bounds(data, bounds)
        words, count = word_hashes(data, starts, ends, fold_case=True), np.maximum(1, np.diff(first))
        doc = np.repeat(np.arange(n), np.diff(first))
        share = lambda flag, doc=doc, n=n, count=count: np.bincount(doc[flag], minlength=n) / count
        last, length = data[ends - 1], ends - starts
        sign = (last < 128) & ~np.isin(last, np.frombuffer(b".,;:?)'\"", np.uint8)) & ~((last | 32) - 97 < 26) & ~((last - 48) < 10)
        order = np.lexsort((words, doc))
        again = np.zeros(len(words), bool)
        again[1:] = (words[order][1:] == words[order][:-1]) & (doc[order][1:] == doc[order][:-1])
        twice = np.zeros(len(words), bool)
        twice[1:] = (words[1:] == words[:-1]) & (doc[1:] == doc[:-1])
        columns += [share(sign), share(sign & (length == 1)), share(twice), np.bincount(doc[order][again], minlength=n) / count, share(length > 20)]
        columns += [np.bincount(doc, weights=length, minlength=n) / count / 10, np.log1p(np.diff(first)) / 10]
        parts.append(np.column_stack(columns))
    return np.concatenate(parts) if parts else np.zeros((0, len(_CLASSES) + 7))


def page_features(source: pa.Array, lang: pa.Array, n_chars: pa.Array) -> np.ndarray:
    """Source and language as hashed slots, and the length; NULL is a value of its own."""
    out = np.zeros((len(source), META_SLOTS + 2))
    for k, (s, g, n) in enumerate(zip(source.to_pylist(), lang.to_pylist(), n_chars.to_pylist(), strict=True)):
        for kind, value in (("source", s), ("lang", g)):
            slot = sum((j + 1) * b for j, b in enumerate(f"{kind}={value}".encode()))
            out[k, slot % META_SLOTS] += 1
        out[k, -2:] = (0, 1) if n is None else (np.log1p(max(0, n)) / 10, 0)
    return out


@dataclass(frozen=True)
class Judge:
    """Two trained views: standardisation, weights and calibration of each, and the prior."""

    views: tuple[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray], ...]
    prior: float

    def score(self, views: tuple[np.ndarray, np.ndarray]) -> list[np.ndarray]:
        """The probability of good quality by each view and by both together."""
        evidence = [(decide((x - mean) / scale, w)[:, None] @ tune[:1] + tune[1]) for x, (mean, scale, w, tune) in zip(views, self.views, strict=True)]
        return [sigmoid(e) for e in evidence] + [sigmoid(sum(e - self.prior for e in evidence) + self.prior)]


def undecided() -> Judge:
    """A judge that knows nothing: every document gets quality 0.5, which counts as good."""
    sizes = (len(_CLASSES) + 7, META_SLOTS + 2)
    return Judge(tuple((np.zeros(n), np.ones(n), np.zeros(n + 1), np.zeros(2)) for n in sizes), 0.0)


# A vector of sums over some documents, from their text and page features.
Measure = Callable[[np.ndarray, np.ndarray], np.ndarray]


def _moments(text: np.ndarray, page: np.ndarray) -> np.ndarray:
    return np.concatenate([[len(text)], *(v for x in (text, page) for v in (x.sum(axis=0), (x * x).sum(axis=0)))])


def _lessons(scales: list, weights: list[np.ndarray], sure: float) -> Measure:
    """For each view: how many documents the other one is sure about, and the slope and curvature of its fit to them."""

    def measure(text: np.ndarray, page: np.ndarray) -> np.ndarray:
        views = [np.column_stack([(x - m) / s, np.ones(len(x))]) for x, (m, s) in zip((text, page), scales, strict=True)]
        p = [sigmoid(x @ w) for x, w in zip(views, weights, strict=True)]
        sums = []
        for own, other in ((0, 1), (1, 0)):
            taught = np.maximum(p[other], 1 - p[other]) >= sure
            x, q, y = views[own][taught], p[own][taught], p[other][taught] > 0.5
            sums += [[len(x)], x.T @ (q - y), ((x * (q * (1 - q))[:, None]).T @ x).ravel()]
        return np.concatenate(sums)

    return measure


def co_train(views: tuple[np.ndarray, np.ndarray], label: np.ndarray, sum_unlabelled: Callable[[Measure], np.ndarray], rounds: int = ROUNDS, sure: float = SURE) -> Judge:
    """Train both views on labelled rows and on all documents that ``sum_unlabelled`` sums over.

    Each round is one Newton step with the other view's labels of the moment.
    Together these labels weigh no more than the given ones, however many
    documents there are.  Every fourth labelled row is kept for calibration.
    """
    held = np.arange(len(label)) % 4 == 0 if len(label) > 1 else np.ones(len(label), bool)
    base = ~held if len(label) > 1 else held
    prior = float(np.log((label.sum() + 1) / ((1 - label).sum() + 1)))
    sums = _moments(*views) + sum_unlabelled(_moments)
    scales, at = [], 1
    for x in views:
        mean, square = sums[at : at + 2 * x.shape[1]].reshape(2, -1) / sums[0]
        scales.append((mean.round(DECIMALS), np.sqrt(np.maximum(square - mean * mean, 0)).round(DECIMALS) + 1e-3))
        at += 2 * x.shape[1]
    views = tuple((x - m) / s for x, (m, s) in zip(views, scales, strict=True))
    weights = [fit_logistic(x[base], label[base], PENALTY).round(DECIMALS) for x in views]
    for _ in range(rounds):
        sums, at = sum_unlabelled(_lessons(scales, weights, sure)), 0
        for k, x in enumerate(views):
            x, w = np.column_stack([x[base], np.ones(base.sum())]), weights[k]
            ridge = np.append(np.full(len(w) - 1, PENALTY), 1e-6)
            count, slope, bend = sums[at], sums[at + 1 : at + 1 + len(w)], sums[at + 1 + len(w) : at + 1 + len(w) + len(w) ** 2]
            at += 1 + len(w) + len(w) ** 2
            share = min(1.0, base.sum() / max(count, 1.0))
            p = sigmoid(x @ w)
            slope = share * slope + x.T @ (p - label[base]) + ridge * w
            bend = share * bend.reshape(len(w), -1) + (x * (p * (1 - p) + 1e-9)[:, None]).T @ x + np.diag(ridge)
            move = np.linalg.solve(bend, slope)
            weights[k] = (w - move * min(1.0, 10 / (1e-9 + np.abs(move).max()))).round(DECIMALS)
    tuned = []
    for x, (m, s), w in zip(views, scales, weights, strict=True):
        tuned.append((m, s, w, fit_logistic(decide(x[held], w)[:, None], label[held], penalty=1e-2)))
    return Judge(tuple(tuned), prior)


def _features(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return text_features(batch.column("text")), page_features(batch.column("source"), batch.column("lang"), batch.column("n_chars"))


def _featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = [pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), x.shape[1]).cast(pa.list_(pa.float64())) for x in _features(batch)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=["doc_id", "text", "page"])


def _views(rows: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray]:
    sizes = (len(_CLASSES) + 7, META_SLOTS + 2)
    lists = (rows.column(c) for c in ("text", "page"))
    lists = (c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in lists)
    return tuple(c.flatten().to_numpy().reshape(-1, n) if len(c) else np.zeros((0, n)) for c, n in zip(lists, sizes, strict=True))


def _sum_over(features: DataFrame, measure: Measure) -> np.ndarray:
    """The measure of all rows; each task sends on one number for each place of the vector."""
    nothing = measure(*_views(pa.table({"text": pa.array([], pa.list_(pa.float64())), "page": pa.array([], pa.list_(pa.float64()))})))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = nothing
        for batch in batches:
            total = total + measure(*_views(batch))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], names=["at", "value"])

    sums = features.select("text", "page").mapInArrow(run, "at int, value double").groupBy("at").agg(F.sum("value").alias("value")).orderBy("at").toArrow()
    return sums["value"].to_numpy() if len(sums) else nothing


def train_judge(docs: DataFrame, labels: DataFrame, labelled_rows: int = LABELLED_ROWS) -> Judge:
    """Co-train on at most ``labelled_rows`` labelled documents and all that ``labels`` doesn't list.

    Of several labels for one document the largest counts.  Rows with a NULL id are
    unlabelled.  Without any labelled document (an empty corpus, say) the judge is
    undecided.
    """
    ship_package(docs.sparkSession)
    docs = docs.selectExpr("cast(doc_id as long) as doc_id", "text", "source", "lang", "cast(n_chars as long) as n_chars")
    listed = labels.where("doc_id is not null").groupBy("doc_id").agg(F.max("quality").cast("int").alias("label"), F.lit(True).alias("listed"))
    features = docs.mapInArrow(_featured, "doc_id long, text array<double>, page array<double>")
    features = stored(features.join(listed.hint("merge"), "doc_id", "left"), "quality-features")
    known = features.where("label is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled_rows).toArrow()
    if not len(known):
        return undecided()
    pool = features.where("listed is null")
    return co_train(_views(known), known["label"].to_numpy(), lambda measure: _sum_over(pool, measure))


def judge_quality(docs: DataFrame, judge: Judge) -> DataFrame:
    """Score every document: doc_id, by_text, by_page, quality (0 to 1) and good.

    Takes doc_id, text, source, lang and n_chars, any of which may be NULL;
    other columns are ignored.  A NULL or empty text has neutral features and
    is judged like any other, as are repeated rows and NULL ids.  A very long text
    takes some 40 times its size in memory.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = judge.score(_features(batch))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, scores), pa.array(scores[2] >= 0.5)], names=["doc_id", "by_text", "by_page", "quality", "good"])

    docs = docs.selectExpr("cast(doc_id as long) as doc_id", "text", "source", "lang", "cast(n_chars as long) as n_chars")
    return docs.mapInArrow(run, "doc_id long, by_text double, by_page double, quality double, good boolean")


def keep_good(docs: DataFrame, judge: Judge) -> DataFrame:
    """The rows judged good, with all their columns, in one pass without a shuffle."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(judge.score(_features(batch))[2] >= 0.5))

    return docs.mapInArrow(run, docs.schema)


def quality_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from the labelled ones."""
    docs = read_corpus(spark, folder, "documents")
    return judge_quality(docs, train_judge(docs, read_corpus(spark, folder, "labels")))
