"""The whole pipeline on odd rows, and redaction on its own."""

from __future__ import annotations

import corpus_pipeline
from caseflow.llm.secret_scan import redact_secrets
from caseflow.llm.storage import read_corpus


def test_stages_keep_columns_and_only_remove(spark, odd):
    docs = read_corpus(spark, odd, "documents")
    columns, before = docs.dtypes, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        path_free = corpus_pipeline.stored(stage(spark, docs, odd), f"test-{name}")
        assert path_free.dtypes == columns, name
        after = path_free.count()
        assert 0.7 * before < after <= before, name
        assert path_free.join(docs, "doc_id", "left_anti").where("doc_id is not null").count() == 0
        docs, before = path_free, after
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, odd)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_redaction_writes_over_overlapping_secrets(spark):
    # made-up keys
    key = "0123456789abcdef" * 2
    texts = [f'é token = "{key}" and {key}', "clean", None, "", f"{key}"]
    df = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, blob string")
    got = {r.doc_id: (r.text, r.blob) for r in redact_secrets(df).collect()}
    assert got == {0: ('é [secret]" and [secret]', "x"), 1: ("clean", "x"), 2: (None, "x"), 3: ("", "x"), 4: ("[secret]", "x")}
