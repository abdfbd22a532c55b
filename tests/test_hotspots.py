"""Hotspots against SQL that compares every pair of places, and a case worked by hand."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from caseflow.plans.hotspots import CASE_HOTSPOTS_SQL, case_hotspots, case_hotspots_job
from tests.conftest import scale_folder
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_matches_reference_sql(spark, scale):
    folder = scale_folder(scale)
    assert_matches_sql(case_hotspots_job(spark, folder), folder, CASE_HOTSPOTS_SQL, rel=1e-7)


def test_circle_crosses_the_date_line(spark):
    """Made-up provinces: two share a point, one lies 111 km off across the date line, one far away, one nowhere."""
    last = dt.date(2021, 3, 1)

    def history(a_day: int, today: int) -> list:
        days = [last - dt.timedelta(n) for n in range(60, -1, -1)]
        totals = [a_day * i for i in range(60)]
        return [(f"{d.month}/{d.day}/{d:%y}", t) for d, t in zip(days, [*totals, totals[-1] + today], strict=True)]

    rows = [
        (1, "confirmed", "X", "A", ("0.0", "179.5"), history(1, 10)),
        (2, "confirmed", "X", "B", ("0.0", "179.5"), history(1, 10)),
        (3, "confirmed", "X", "C", (" 0.0", "-179.5"), history(1, 30)),
        (4, "confirmed", "Y", "D", ("60", "0"), history(5, 5)),
        (5, "confirmed", "Y", "E", ("", None), history(5, 50)),
        (6, "confirmed", "Y", "F", None, history(5, 50)),
        (7, "deaths", "X", "A", ("0.0", "179.5"), history(1, 100)),
    ]
    schema = "doc_pos long, metric string, country_code string, province string, coordinates struct<latitude string, longitude string>, history array<struct<day string, total long>>"
    tracker = spark.createDataFrame(rows, schema)
    got = {r.doc_pos: r for r in case_hotspots(tracker, last).collect()}
    assert set(got) == {1, 2, 3}
    both = got[1]
    assert (both.locations, both.days, both.cases, both.expected) == (3, 1, 50, 3.0)
    assert both.radius_km == pytest.approx(math.radians(1) * 6371) and both.score == pytest.approx(50 * math.log(50 / 3) + 3 - 50)
    assert got[3].locations == 3
    assert case_hotspots(tracker.limit(0), last).count() == 0
