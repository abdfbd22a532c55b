"""Every corpus operator on an empty table, and on columns that clash with its own names."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from caseflow.llm import decontamination, embedding_dedup, fill_in_middle, lexical_search, licence_scan, near_dedup, packing, passage_dedup, personal_data, secret_scan, substring_dedup
from caseflow.llm.storage import read_corpus

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
CLASHES = ("blob", "found", "same_as", "component", "row", "bucket", "length", "rank", "kind", "hood", "id", "best", "findings", "anchor", "bands", "label", "ids")

OPERATORS = {
    "substrings": lambda docs, items: substring_dedup.remove_repeated_substrings(docs),
    "passages": lambda docs, items: passage_dedup.remove_repeated_passages(docs),
    "near copies": lambda docs, items: near_dedup.near_duplicate_groups(docs),
    "one of near copies": lambda docs, items: near_dedup.keep_one_of_each(docs),
    "secrets": lambda docs, items: secret_scan.find_secrets(docs),
    "redaction": lambda docs, items: secret_scan.redact_secrets(docs),
    "personal data": lambda docs, items: personal_data.find_personal_data(docs, personal_data.train_field(docs)),
    "leaks": lambda docs, items: decontamination.mark_leaks(docs, items),
    "without leaks": lambda docs, items: decontamination.drop_leaks(docs, items),
    "licences": lambda docs, items: licence_scan.licence_labels(docs),
    "fill in the middle": lambda docs, items: fill_in_middle.fill_in_middle(docs),
    "packing": lambda docs, items: packing.pack_documents(docs, TOKENIZER),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_tables_and_clashing_columns(spark, sf0001, name):
    docs, items = read_corpus(spark, sf0001, "documents"), read_corpus(spark, sf0001, "benchmark")
    few = docs.orderBy("doc_id").limit(40)
    assert OPERATORS[name](docs.limit(0), items).count() == 0
    clashing = few.select("*", *(F.lit("x").alias(c) for c in CLASHES))
    plain = OPERATORS[name](few, items.limit(0))
    got = OPERATORS[name](clashing, items.limit(0))
    # columns that an operator passes through come after its results
    assert got.select(*plain.columns).count() == plain.count() >= 30


def test_no_vectors(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, same string, node string")
    assert embedding_dedup.near_duplicate_vectors(empty).count() == 0


def test_pipeline_without_documents(spark, sf0001):
    docs = read_corpus(spark, sf0001, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf0001).count() == 0
