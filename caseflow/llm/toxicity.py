"""Grade the toxicity of texts by cumulative-link ordinal regression.

Severity is an ordered grade.  One weight per word feature, shared by all
grades, moves a text along a line, and ordered thresholds cut that line into
grades: P(grade > k) = sigmoid(weights . features - threshold k).  Features are
whole words and word beginnings, so inflected forms of a rude stem count too.
Only those that a labelled sample ties to toxic texts are kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm.learning import labelled_sample, sigmoid
from caseflow.llm.storage import read_corpus, stored
from caseflow.llm.symbols import mix, segments, word_bounds, word_hashes
from caseflow.session import ship_package

LABELLED_ROWS = 20_000
FEATURES = 4_000
PREFIX_BYTES = (4, 5, 6, 7, 8, 10)
GRADES = 3
_EDGE = np.zeros(256, bool)
_EDGE[list(b".,;:!?\"'()[]*&%$#|")] = True


def word_features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(document, feature) for each word and word beginning, signs around it ignored."""
    starts, ends, first = word_bounds(data, bounds)
    doc = np.repeat(np.arange(len(bounds) - 1), np.diff(first))
    for _ in range(3):
        ends = ends - (_EDGE[data[ends - 1]] & (ends - starts > 1))
        starts = starts + (_EDGE[data[starts]] & (ends - starts > 1))
    docs, features = [doc], [word_hashes(data, starts, ends, fold_case=True)]
    for size in PREFIX_BYTES:
        longer = ends - starts > size
        docs.append(doc[longer])
        features.append(mix(word_hashes(data, starts[longer], starts[longer] + size, fold_case=True)))
    return np.concatenate(docs), np.concatenate(features)


def _present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and other documents of the batch have each feature."""
    for batch in batches:
        toxic = batch.column("label").to_numpy(zero_copy_only=False) > 0
        for at, data, bounds in segments(batch.column("text")):
            doc, feature = word_features(data, bounds)
            order = np.lexsort((doc, feature))
            doc, feature = doc[order], feature[order]
            new = np.ones(len(doc), bool)
            new[1:] = (doc[1:] != doc[:-1]) | (feature[1:] != feature[:-1])
            doc, feature = doc[new], feature[new]
            head = np.flatnonzero(np.concatenate(([True], feature[1:] != feature[:-1]))) if len(feature) else np.zeros(0, int)
            bad = np.add.reduceat(toxic[at + doc].astype(np.int64), head) if len(head) else head
            yield pa.RecordBatch.from_arrays([pa.array(feature[head].view(np.int64)), pa.array(bad), pa.array(np.diff(np.append(head, len(feature))) - bad)], names=["feature", "bad", "fine"])


@dataclass(frozen=True)
class Scale:
    """Sorted feature hashes, their shared weights and the ordered thresholds."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """P(grade > k) for each document (row) and threshold (column)."""
        doc, feature = known_features(data, bounds, self.features)
        place = np.bincount(doc, weights=self.weights[feature], minlength=len(bounds) - 1)
        return sigmoid(place[:, None] - self.thresholds)


def known_features(data: np.ndarray, bounds: np.ndarray, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (document, index into ``features``) pairs."""
    doc, feature = word_features(data, bounds)
    if not len(features):
        return doc[:0], doc[:0]
    at = np.minimum(np.searchsorted(features, feature), len(features) - 1)
    hit = features[at] == feature
    pairs = np.unique(doc[hit] * len(features) + at[hit])
    return pairs // len(features), pairs % len(features)


def fit_ordinal(doc: np.ndarray, feature: np.ndarray, grade: np.ndarray, n_features: int, grades: int, penalty: float = 5e-5, steps: int = 600) -> tuple[np.ndarray, np.ndarray]:
    """Maximum-likelihood weights and thresholds for grades 0 to ``grades``.

    Thresholds are a first one and positive gaps, which keeps them in order.
    """
    params = np.concatenate([np.zeros(n_features), [1.0], np.zeros(grades - 1)])
    moment, spread = np.zeros_like(params), np.zeros_like(params)
    rows = np.arange(len(grade))
    for step in range(1, steps + 1):
        w, gaps = params[:n_features], np.exp(params[n_features + 1 :])
        cuts = params[n_features] + np.concatenate([[0], np.cumsum(gaps)])
        place = np.bincount(doc, weights=w[feature], minlength=len(grade))
        above = np.column_stack([np.ones(len(grade)), sigmoid(place[:, None] - cuts), np.zeros(len(grade))])
        steep = above * (1 - above)
        chance = np.maximum(above[rows, grade] - above[rows, grade + 1], 1e-9)
        pull = (steep[rows, grade] - steep[rows, grade + 1]) / chance / len(grade)
        by_cut = np.zeros((len(grade), grades + 2))
        by_cut[rows, grade] -= steep[rows, grade] / chance / len(grade)
        by_cut[rows, grade + 1] += steep[rows, grade + 1] / chance / len(grade)
        at_cut = by_cut[:, 1:-1].sum(axis=0)
        slope = np.concatenate([
            -np.bincount(feature, weights=pull[doc], minlength=n_features) + penalty * w,
            [-at_cut.sum()],
            [-at_cut[k + 1 :].sum() * gaps[k] for k in range(grades - 1)],
        ])
        moment, spread = 0.9 * moment + 0.1 * slope, 0.999 * spread + 0.001 * slope**2
        params = params - 0.05 * (moment / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
    return params[:n_features], params[n_features] + np.concatenate([[0], np.cumsum(np.exp(params[n_features + 1 :]))])


def train_scale(docs: DataFrame, labels: DataFrame, labelled_rows: int = LABELLED_ROWS, n_features: int = FEATURES) -> Scale:
    """Learn severity from at most ``labelled_rows`` documents labelled toxic (1) or not (0).

    The labels know no grades, so toxic documents are graded by how many of
    the selected features they have: grade 1 up to a third of them, then 2 and
    3, and every other document is 0.

    Unless both kinds of label are there, nothing tells toxic texts from
    others, and the scale gives every text severity 0.
    """
    ship_package(docs.sparkSession)
    sample = labelled_sample(docs.select("doc_id", "text"), labels, "toxic", labelled_rows).select("label", "text")
    sample = stored(sample.withColumn("label", F.col("label").cast("int")), "toxic-sample")
    totals = sample.agg(F.sum("label").alias("bad"), F.count("*").alias("n")).first()
    bad, fine = totals.bad or 0, totals.n - (totals.bad or 0)
    if not bad or not fine:
        return Scale(np.zeros(0, np.uint64), np.zeros(0), np.full(GRADES, np.inf))
    # far more frequent among toxic documents than among others
    lift = F.log((F.col("bad") + 0.5) / (bad + 1)) - F.log((F.col("fine") + 0.5) / (fine + 1))
    counted = sample.mapInArrow(_present, "feature long, bad long, fine long").groupBy("feature").agg(F.sum("bad").alias("bad"), F.sum("fine").alias("fine"))
    chosen = counted.where("bad >= 4").withColumn("lift", lift).where("lift > 1.5").orderBy(F.desc(F.col("lift") * F.sqrt("bad")), "feature").limit(n_features)
    features = np.sort(np.array([r.feature for r in chosen.select("feature").collect()], np.int64).view(np.uint64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, bounds in segments(batch.column("text")):
                doc, feature = known_features(data, bounds, features)
                edge = np.searchsorted(doc, np.arange(len(bounds)))
                yield pa.RecordBatch.from_arrays([batch.column("label").slice(at, len(bounds) - 1), pa.ListArray.from_arrays(pa.array(edge, pa.int32()), pa.array(feature.astype(np.int32)))], names=["label", "features"])

    rows = sample.mapInArrow(run, "label int, features array<int>").toArrow()
    label, held = np.array(rows["label"].to_pylist(), int), rows["features"].to_pylist()
    count = np.array([len(x) for x in held])
    thirds = np.quantile(count[label > 0], [1 / 3, 2 / 3])
    grade = np.where(label > 0, 1 + np.searchsorted(thirds, count), 0)
    doc = np.repeat(np.arange(len(held)), count)
    weights, thresholds = fit_ordinal(doc, np.array([f for x in held for f in x], int), grade, len(features), GRADES)
    return Scale(features, weights, thresholds)


def grade_toxicity(docs: DataFrame, scale: Scale) -> DataFrame:
    """Grade every document: doc_id, severity (expected grade), p_toxic and toxic.

    Takes doc_id and text; other columns are ignored.  A NULL or blank text
    has no features and gets the scale's lowest severity.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, bounds in segments(batch.column("text")):
                above = scale.above(data, bounds)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(at, len(above)), pa.array(above.sum(axis=1)), pa.array(above[:, 0].copy()), pa.array(above[:, 0] >= 0.5)], names=["doc_id", "severity", "p_toxic", "toxic"])

    return docs.selectExpr("cast(doc_id as long) as doc_id", "text").mapInArrow(run, "doc_id long, severity double, p_toxic double, toxic boolean")


def toxicity_grades_job(spark: SparkSession, folder: str) -> DataFrame:
    """The severity of every document, learned from the labelled ones."""
    docs = read_corpus(spark, folder, "documents")
    return grade_toxicity(docs, train_scale(docs, read_corpus(spark, folder, "labels")))
