"""Quality and toxicity: held-out accuracy, and what happens without labels or rows.

The texts written here are made up for the test.
"""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from caseflow.llm import quality, toxicity
from caseflow.llm.storage import read_corpus

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
LABELS = "doc_id long, quality int, toxic int"


@pytest.fixture(scope="module")
def split(spark):
    """Documents, three quarters of the labels to learn from, and the rest to test on.

    The smaller tables hold out about ten toxic documents, too few for a rate.
    """
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = read_corpus(spark, folder, "labels")
    fold = F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(4))
    return read_corpus(spark, folder, "documents"), labels.where(fold > 0), labels.where(fold == 0)


def test_quality_of_documents_with_held_out_labels(split):
    docs, known, held = split
    held = held.where("quality is not null").select("doc_id", F.col("quality").alias("label"))
    scored = quality.judge_quality(docs, quality.train_judge(docs, known)).join(held, "doc_id")
    total, right = scored.agg(F.count("*"), F.sum((F.col("good") == (F.col("label") == 1)).cast("int"))).first()
    assert total > 50 and right >= 0.9 * total


def test_co_training_learns_from_unlabelled_rows():
    """Each view is told apart by one column; 40 labels leave its weight uncertain."""
    rng = np.random.default_rng(3)
    label = rng.integers(0, 2, 4000)
    text = np.column_stack([label * 4.0 + rng.normal(size=4000), rng.normal(size=(4000, 2))])
    page = np.column_stack([rng.normal(size=4000), label * 3.0 + rng.normal(size=4000)])
    text, page = (np.pad(x, ((0, 0), (0, n - x.shape[1]))) for x, n in ((text, 15), (page, 34)))
    few = slice(0, 40)
    right = {}
    for rounds in (0, 6):
        judge = quality.co_train((text[few], page[few]), label[few], lambda measure: measure(text[40:], page[40:]), rounds, sure=0.9)
        right[rounds] = np.mean((judge.score((text, page))[2] > 0.5) == label)
    assert right[6] > 0.97 and right[6] > right[0] + 0.01


def test_sums_over_the_corpus_are_those_of_all_its_rows(spark, split):
    """The judge that Spark's sums give is the one that a single array of all unlabelled rows gives."""
    docs, known, _ = split
    docs, known = docs.where("doc_id % 10 = 3").cache(), known.where("doc_id % 10 = 3")
    judge = quality.train_judge(docs, known)
    listed = {r.doc_id: r.quality for r in known.collect()}
    order = {r.doc_id: r.h for r in docs.select("doc_id", F.xxhash64("doc_id").alias("h")).collect()}
    rows = docs.toArrow()
    ids = rows["doc_id"].to_pylist()
    batch = rows.combine_chunks().to_batches()[0]
    text, page = quality._features(batch)
    labelled = sorted((k for k, i in enumerate(ids) if listed.get(i) is not None), key=lambda k: order[ids[k]])
    free = [k for k, i in enumerate(ids) if i not in listed]
    label = np.array([listed[ids[k]] for k in labelled])
    plain = quality.co_train((text[labelled], page[labelled]), label, lambda measure: measure(text[free], page[free]))
    assert np.abs(np.array(judge.score((text, page))) - np.array(plain.score((text, page)))).max() < 1e-5


def test_toxicity_of_documents_with_held_out_labels(split):
    docs, known, held = split
    scale = toxicity.train_scale(docs, known)
    assert (scale.thresholds[1:] > scale.thresholds[:-1]).all()
    held = held.where("toxic is not null").select("doc_id", F.col("toxic").alias("label"))
    right = (F.col("toxic") == (F.col("label") == 1)).cast("int")
    scored = toxicity.grade_toxicity(docs, scale).join(held, "doc_id").groupBy("label")
    got = {r.label: r for r in scored.agg(F.avg("severity").alias("severity"), F.avg(right).alias("right")).collect()}
    assert got[1].severity > got[0].severity + 0.5
    assert got[0].right >= 0.95 and got[1].right >= 0.7


@pytest.mark.parametrize("with_rows", [True, False])
def test_without_labels_every_document_stays_and_none_is_toxic(spark, with_rows):
    rows = [(1, "some words here", "en", "a", 15), (1, "some words here", "en", "a", 15), (None, None, None, None, None), (2, "", "en", None, 0)]
    docs = spark.createDataFrame(rows if with_rows else [], DOCUMENTS)
    labels = spark.createDataFrame([(1, None, None), (None, 1, 1)], LABELS)
    judge = quality.train_judge(docs, labels)
    assert [r.quality for r in quality.judge_quality(docs, judge).collect()] == [0.5] * docs.count()
    assert quality.keep_good(docs, judge).count() == docs.count()
    graded = toxicity.grade_toxicity(docs, toxicity.train_scale(docs, labels)).collect()
    assert [(r.severity, r.toxic) for r in graded] == [(0.0, False)] * docs.count()


def test_columns_named_like_the_classifiers_own_do_no_harm(spark, split):
    docs, known, _ = split
    extra = docs.withColumn("label", F.lit("x")).withColumn("quality", F.lit(3)).withColumn("toxic", F.lit("y")).withColumn("page", F.lit(0))
    plain = quality.judge_quality(docs, quality.train_judge(docs, known))
    other = quality.judge_quality(extra, quality.train_judge(extra, known))
    assert plain.exceptAll(other).count() == 0
    assert quality.keep_good(extra, quality.train_judge(extra, known)).columns == extra.columns
    assert toxicity.grade_toxicity(extra, toxicity.train_scale(extra, known)).count() == docs.count()
