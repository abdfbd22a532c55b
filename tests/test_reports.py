"""Alerts, filled hospital load, source comparison, excess mortality and current exports."""

from __future__ import annotations

import datetime as dt

import pytest

from caseflow.plans import comparison, hospitals, mortality, regional
from caseflow.sources.tables import REGIONAL_DAILY
from tests.conftest import scale_folder
from tests.oracle import assert_matches_sql

CASES = [
    (regional.incidence_alerts_job, regional.INCIDENCE_ALERTS_SQL),
    (hospitals.country_hospital_load_filled_job, hospitals.COUNTRY_HOSPITAL_LOAD_FILLED_SQL),
    (comparison.country_source_comparison_job, comparison.COUNTRY_SOURCE_COMPARISON_SQL),
    (mortality.annual_excess_mortality_job, mortality.ANNUAL_EXCESS_MORTALITY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, scale, job, sql):
    folder = scale_folder(scale)
    assert_matches_sql(job(spark, folder), folder, sql)


def test_filled_load_by_hand(spark):
    """B-1 misses days 2 and 3 and ends on day 4; B-2 starts on day 2."""
    def report(area, day, hosp):
        row = dict.fromkeys(f.name for f in REGIONAL_DAILY.fields)
        return row | {"area_code": area, "country_code": "B", "date": dt.date(2021, 1, day), "ingested_at": dt.datetime(2021, 1, day), "current_hosp": hosp}

    rows = [report("B-1", 1, 10.0), report("B-2", 2, 5.0), report("B-2", 3, None), report("B-1", 4, 40.0), report("B-2", 9, 7.0)]
    got = hospitals.country_hospital_load_filled(spark.createDataFrame(rows, REGIONAL_DAILY)).orderBy("date").collect()
    # five dates at positions 1, 2, 3, 4 and 5
    b2 = [0, 5, 5 + 2 / 3, 5 + 4 / 3, 7]
    assert [r.current_hosp for r in got] == pytest.approx([a + b for a, b in zip([10, 20, 30, 40, 40], b2, strict=True)])
    assert {r.current_icu for r in got} == {None}


def test_current_exports_by_hand(spark):
    pages = spark.createDataFrame(
        [
            (1, "https://a.example/start", '<div class="notice notice--latest"><a href="/new">x</a></div>'),
            (2, "https://a.example/new", '<a class="link link--file js-download" href="https://f.example/2">x</a>'),
            (3, "https://a.example/old", '<a class="link link--file js-download" href="https://f.example/1">x</a>'),
        ],
        "page_id long, url string, html string",
    )
    head = "week;year;week_end;age_band;area_code;deaths;expected\n"
    exports = spark.createDataFrame(
        [("https://f.example/1", head + "1;2020;5.1.2020;65+;A;9;9\n"), ("https://f.example/2", head + "1;2021;3.1.2021;65+;A;  12;11.5\n2;2021;10.1.2021;;A;           .;\n")],
        "url string, content string",
    )
    got = mortality.current_exports(pages, exports).orderBy("line_no").collect()
    link = "https://f.example/2"
    assert [tuple(r) for r in got] == [
        (1, link, 2, 2021, 1, dt.date(2021, 1, 3), "65+", "A", 12.0, 11.5),
        (1, link, 3, 2021, 2, dt.date(2021, 1, 10), None, "A", None, None),
    ]


def test_whole_exports_are_not_carried_along_their_lines(spark):
    """Else each line costs as much as its whole file."""
    pages = spark.createDataFrame([(1, "https://a.example/start", "")], "page_id long, url string, html string")
    exports = spark.createDataFrame([("https://f.example/1", "year;week\n")], "url string, content string")
    plan = mortality.current_exports(pages, exports)._jdf.queryExecution().optimizedPlan().toString()
    assert "content#" not in plan[: plan.index("Generate posexplode")]
