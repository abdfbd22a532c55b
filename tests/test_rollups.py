"""Name matching against all pairs, and periods answered from stored sketches against exact ranks."""

from __future__ import annotations

import math

import pytest

from caseflow.plans import names, regional, rollups
from tests.conftest import scale_folder
from tests.oracle import assert_matches_sql, duckdb_over


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_names_match_all_pairs(spark, scale):
    folder = scale_folder(scale)
    assert_matches_sql(names.country_name_match_job(spark, folder), folder, names.COUNTRY_NAME_MATCH_SQL)


def test_misspelt_and_foreign_names(spark):
    rows = [
        (1, "E1", "instance_of", "country"), (2, "E1", "label", "Switzerland"), (3, "E1", "label", "Schweiz"), (4, "E1", "alpha3_code", "CHE"),
        (5, "E2", "instance_of", "country"), (6, "E2", "label", "Swaziland"), (7, "E3", "label", "Switzerlant"), (8, "E2", "label", "Schweiz"),
    ]
    claims = spark.createDataFrame(rows, "claim_id long, s string, p string, o string")
    asked = spark.createDataFrame([(" SWITZERLAND ",), ("Switserland",), ("schweiz",), ("Atlantis",), ("",), (None,), ("schweiz",)], "name string")
    got = {r.name: (r.country, r.label, r.countrycode) for r in names.match_country_names(asked, claims).collect()}
    assert got == {
        " SWITZERLAND ": ("E1", "Switzerland", "CHE"), "Switserland": ("E1", "Switzerland", "CHE"), "schweiz": ("E1", "Schweiz", "CHE"),
        "Atlantis": (None,) * 3, "": (None,) * 3,
    }


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_periods_are_within_their_bounds(spark, scale):
    folder = scale_folder(scale)
    reports = duckdb_over(folder).sql(f"SELECT area_code, date, new_confper100kfilt7d FROM ({regional.REGIONAL_INCIDENCE_7D_SQL})").fetchall()
    got = {(r.first_date, r.last_date): r for r in rollups.period_rollups_job(spark, folder).collect()}
    years = [d.year for _, d, _ in reports]
    periods = {p: [r for r in reports if p[0] <= r[1] <= p[1]] for y in range(min(years), max(years) + 1) for p in rollups.quarters_and_years(*[min(r[1] for r in reports if r[1].year == y)] * 2)}
    assert set(got) == {p for p, own in periods.items() if own}
    for period, r in got.items():
        own = periods[period]
        areas, values = len({a for a, _, _ in own}), sorted(v for _, _, v in own if v is not None)
        assert abs(r.areas - areas) <= 0.05 * areas and r.n == len(values)
        for rank, value in ((0.5, r.p50), (0.9, r.p90)):
            near = [k for k, v in enumerate(values, 1) if v == pytest.approx(value, rel=1e-12)]
            assert min(abs(k - math.ceil(rank * len(values))) for k in near) <= max(1, 0.01 * len(values)) if values else value is None
