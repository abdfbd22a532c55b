"""Tracker, knowledge-base and code-list jobs against reference SQL."""

from __future__ import annotations

import pytest

from caseflow.plans import countries as C
from tests.conftest import scale_folder
from tests.oracle import assert_matches_sql

CASES = [
    (C.dedupe_keep_last_job, C.DEDUPE_KEEP_LAST_SQL),
    (C.explode_history_job, C.EXPLODE_HISTORY_SQL),
    (C.align_series_job, C.ALIGN_SERIES_SQL),
    (C.tracker_alignment_check_job, C.TRACKER_ALIGNMENT_CHECK_SQL),
    (C.distinct_keys_job, C.DISTINCT_KEYS_SQL),
    (C.triple_pattern_join_job, C.TRIPLE_PATTERN_JOIN_SQL),
    (C.population_dimension_job, C.POPULATION_DIMENSION_SQL),
    (C.to_numeric_job, C.TO_NUMERIC_SQL),
    (C.code_translate_job, C.CODE_TRANSLATE_SQL),
    (C.sort_by_time_job, C.SORT_BY_TIME_SQL),
    (C.take_while_valid_job, C.TAKE_WHILE_VALID_SQL),
    (C.overlay_series_job, C.OVERLAY_SERIES_SQL),
    (C.clone_series_job, C.CLONE_SERIES_SQL),
    (C.tracker_revision_drops_job, C.TRACKER_REVISION_DROPS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, scale, job, sql):
    folder = scale_folder(scale)
    assert_matches_sql(job(spark, folder), folder, sql)


@pytest.mark.parametrize("wanted", [["xx"], ["CH", " zz "]])
def test_unknown_wanted_code_stops_the_job(spark, wanted):
    folder = scale_folder("sf0.01")
    with pytest.raises(Exception, match="unknown country code"):
        C.country_info_job(spark, folder, wanted).collect()


def test_wanted_codes_ignore_case_and_spaces(spark):
    folder = scale_folder("sf0.01")
    from caseflow.operators.dimensions import wanted_alpha3
    from caseflow.sources.tables import read_table

    got = wanted_alpha3(spark, [" qz", "QZ ", "qZ"], read_table(spark, folder, "country_codes")).collect()
    assert [(r["alpha2"], r["alpha3"]) for r in got] == [("QZ", "QZR")]


def test_alignment_check_counts_empty_histories(spark):
    """A location whose deaths history is empty still has both metrics and is not aligned."""
    from caseflow.sources.tables import TRACKER_LOCATIONS

    rows = [
        (0, "confirmed", "AA", "Aland", "", None, None, [("1/22/20", 1), ("1/23/20", 2)]),
        (1, "deaths", "AA", "Aland", "", None, None, []),
        (2, "confirmed", "BB", "Bland", "", None, None, [("1/22/20", 1)]),
        (3, "deaths", "BB", "Bland", "", None, None, [("1/22/20", 0)]),
        (4, "confirmed", "CC", "Cland", "", None, None, [("1/22/20", 1)]),
    ]
    tracker = spark.createDataFrame(rows, TRACKER_LOCATIONS)
    got = sorted(tuple(r) for r in C.tracker_alignment_check(tracker).collect())
    assert got == [("AA", "", 2, 0, 0, False), ("BB", "", 1, 1, 1, True)]


def test_translate_codes_fails_on_unknown_and_keeps_null(spark):
    from caseflow.operators.dimensions import translate_codes
    from caseflow.sources.tables import read_table

    codes = read_table(spark, scale_folder("sf0.01"), "country_codes")
    ok = spark.createDataFrame([("a1", " qz"), ("a2", None)], "area_code string, country_code string")
    assert sorted(tuple(r) for r in translate_codes(ok, "country_code", codes).collect()) == [("a1", " qz", "QZR"), ("a2", None, None)]
    bad = spark.createDataFrame([("a3", "ZZ")], "area_code string, country_code string")
    with pytest.raises(Exception, match="unknown country code"):
        translate_codes(bad, "country_code", codes).collect()


def test_histories_are_shortened_to_the_days_around_a_fall(spark):
    """Made-up totals: day 12 falls, day 20 has no total, day 25 is repeated, and the entries are out of order."""
    totals = {d: 100 + d for d in range(1, 31)} | {12: 5, 20: None}
    history = [(f"3/{d}/20", t) for d, t in totals.items()]
    history = [*history[15:], ("3/25/20", 50), *history[:15]]
    tracker = spark.createDataFrame(
        [(1, "deaths", "AA", "", history), (2, "deaths", "BB", "", []), (3, "deaths", "CC", "", None)],
        "doc_pos long, metric string, country_code string, province string, history array<struct<day:string,total:long>>",
    )
    falls = {(r.date.day, r.previous_total, r.total) for r in C.tracker_revision_drops(tracker).collect()}
    assert falls == {(12, 111, 5), (25, 124, 50)}
    kept = C.keep_around_falls(tracker).orderBy("doc_pos").collect()
    assert len(kept[0].history) < 20 and kept[1].history == [] and kept[2].history is None
