"""Nested documents; their content is made up for the test."""

from __future__ import annotations

import json
import os
import tempfile

from caseflow.sources.documents import read_tracker_document


def test_lists_go_on_over_several_documents(spark):
    folder = tempfile.mkdtemp(prefix="tracker-test-")
    pages = [{"confirmed": ["AA", "BB"], "deaths": ["AA"]}, {"confirmed": ["CC"]}, {"deaths": ["BB", "CC"], "confirmed": []}]
    for n, page in enumerate(pages):
        body = {metric: {"locations": [{"country_code": c, "history": {"1/22/20": 1}} for c in codes]} for metric, codes in page.items()}
        with open(os.path.join(folder, f"page-{n}.json"), "w") as out:
            json.dump(body, out)
    got = {(r.metric, r.pos, r.country_code) for r in read_tracker_document(spark, folder).collect()}
    assert got == {(metric, k, c) for metric in ("confirmed", "deaths") for k, c in enumerate(["AA", "BB", "CC"])}
