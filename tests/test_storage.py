"""Stored tables survive failures: versioned replacement, JDBC swaps, stream replays, workbooks.

All rows and files below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import io
import os
import tempfile
import uuid
import zipfile

import pytest
from pyspark.sql import functions as F
from caseflow.sources.versioned import committed_versions, has_tag, read_current, replace_table

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver", "pushDownPredicate": "false"}


def test_versions_publish_only_after_commit(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="versions-test-"), "t")
    replace_table(spark.range(3), root)
    os.makedirs(os.path.join(root, "v00000002-0123456789ab"))  # an interrupted write: no _SUCCESS
    assert sorted(r.id for r in read_current(spark, root).collect()) == [0, 1, 2]
    replace_table(spark.range(5), root, tag="second")
    assert sorted(r.id for r in read_current(spark, root).collect()) == [0, 1, 2, 3, 4]
    assert [n for n, _ in committed_versions(spark, root)] == [1, 2]
    assert has_tag(spark, root, "second") and not has_tag(spark, root, "third")


def test_failed_replacement_keeps_the_previous_version(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="versions-fail-"), "t")
    replace_table(spark.range(2), root)
    bad = spark.range(4).select(F.when(F.col("id") == 3, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        replace_table(bad, root)
    assert sorted(r.id for r in read_current(spark, root).collect()) == [0, 1]


def _report(area, day, hour, cases):
    return (dt.date(2021, 1, day), None, area, "QZ", None, cases, None, None, None, None, None, None, None, dt.datetime(2021, 1, day, hour))


def _workbook(sheet_xml: str, shared: list[str], styles: str) -> bytes:
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets><sheet name="daily" sheetId="1" r:id="rId7"/></sheets></workbook>')
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            f'<Relationship Id="rId7" Type="{rel}/worksheet" Target="/xl/worksheets/s.xml"/></Relationships>',
        )
        items = "".join(f"<si><r><t>{t[:2]}</t></r><r><t>{t[2:]}</t></r></si>" for t in shared)
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{main}">{items}</sst>')
        z.writestr("xl/styles.xml", f'<styleSheet xmlns="{main}">{styles}</styleSheet>')
        z.writestr("xl/worksheets/s.xml", f'<worksheet xmlns="{main}"><sheetData>{sheet_xml}</sheetData></worksheet>')
    return buf.getvalue()
