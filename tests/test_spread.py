"""Reproduction numbers, lead times, trends and nowcasts against SQL and plain versions."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from caseflow.plans import mortality, nowcast, spread
from caseflow.sources.tables import read_table
from tests.conftest import scale_folder
from tests.oracle import assert_matches_sql

CASES = [
    (spread.reproduction_number_job, spread.REPRODUCTION_NUMBER_SQL),
    (spread.hospital_lead_time_job, spread.HOSPITAL_LEAD_TIME_SQL),
    (nowcast.case_nowcast_job, nowcast.CASE_NOWCAST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, scale, job, sql):
    folder = scale_folder(scale)
    assert_matches_sql(job(spark, folder), folder, sql, rel=1e-8)


def test_nowcast_by_hand(spark):
    """Half of a day's cases are reported a day late, so the newest day is expected to double."""
    day = lambda d: dt.date(2021, 1, d)
    rows = []
    for d in range(1, 11):
        rows.append(("X", "X-1", day(d), dt.datetime(2021, 1, d, 9), 10.0 * d))
        if d < 10:
            rows.append(("X", "X-2", day(d), dt.datetime(2021, 1, d + 1, 9), 10.0 * d))
    daily = spark.createDataFrame(rows, "country_code string, area_code string, date date, ingested_at timestamp_ntz, ncumul_conf double")
    got = {r.date: r for r in nowcast.case_nowcast(daily, day(10)).collect()}
    assert (got[day(9)].reported, got[day(9)].factor, got[day(9)].expected) == (20, 1, 20)
    assert (got[day(10)].reported, got[day(10)].factor, got[day(10)].expected) == (10, 2, 20)
    earlier = {r.date: r for r in nowcast.case_nowcast(daily, day(9)).collect()}
    assert len(earlier) == 9 and earlier[day(9)].reported == 10


def test_lead_time_of_areas_with_constant_numbers(spark):
    """Areas whose occupancy or cases never change have no lead time, and don't stop the others."""
    rows = []
    for d in range(100):
        date, wave = dt.date(2021, 1, 1) + dt.timedelta(d), (d % 20) ** 2
        at = dt.datetime.combine(date, dt.time(9))
        rows += [("full", date, at, float(d * d), 7.0), ("still", date, at, 5.0, float(wave)), ("moving", date, at, float(d * d), 3.0 * d)]
    daily = spark.createDataFrame(rows, "area_code string, date date, ingested_at timestamp_ntz, ncumul_conf double, current_hosp double")
    (found,) = spread.hospital_lead_time(daily).collect()
    assert found.area_code == "moving" and found.correlation == pytest.approx(1)


def plain_cost(y: np.ndarray, least: int, cost: float) -> float:
    """The least cost over all cuts, each phase fitted on its own."""
    total = [0.0] + [np.inf] * len(y)
    for end in range(least, len(y) + 1):
        for start in range(end - least + 1):
            t = np.arange(start, end)
            errors = y[start:end] - np.polyval(np.polyfit(t, y[start:end], 1), t)
            total[end] = min(total[end], total[start] + cost + (errors**2).sum())
    return total[-1]


def test_no_cut_is_cheaper():
    rng = np.random.default_rng(5)
    for n, least, cost in [(14, 14, 10.0), (27, 14, 0.1), (60, 5, 0.5), (70, 7, 3.0), (45, 3, 0.01)]:
        y = np.cumsum(rng.normal(size=n)) * rng.choice([0.1, 1.0])
        phases = spread.cut_phases(y, least, cost)
        assert [p[0] for p in phases] == [0, *(p[1] + 1 for p in phases[:-1])] and phases[-1][1] == n - 1
        own = 0.0
        for first, last, slope in phases:
            t = np.arange(first, last + 1)
            line = np.polyfit(t, y[t], 1)
            assert len(t) >= least and slope == pytest.approx(line[0])
            own += cost + ((y[t] - np.polyval(line, t)) ** 2).sum()
        assert own == pytest.approx(plain_cost(y, least, cost))


def test_phases_cover_every_day_of_an_area(spark):
    folder = scale_folder("sf0.01")
    daily = read_table(spark, folder, "regional_daily")
    days = {r.area_code: (r.first, r.last) for r in spread.weekly_cases(daily).groupBy("area_code").agg({"date": "min"}).withColumnRenamed("min(date)", "first").join(
        spread.weekly_cases(daily).groupBy("area_code").agg({"date": "max"}).withColumnRenamed("max(date)", "last"), "area_code").collect()}
    phases: dict = {}
    for r in spread.trend_breaks(daily).orderBy("area_code", "start_date").collect():
        phases.setdefault(r.area_code, []).append(r)
    assert set(phases) == {a for a, (first, last) in days.items() if (last - first).days + 1 >= 14}
    for area, own in phases.items():
        assert (own[0].start_date, own[-1].end_date) == days[area]
        assert all(b.start_date - a.end_date == dt.timedelta(1) for a, b in zip(own, own[1:]))
        assert all(r.growth > 0 for r in own)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_baseline_matches_a_fit_of_each_year(spark, scale):
    weekly = read_table(spark, scale_folder(scale), "weekly_deaths")
    lines: dict = {}
    for r in sorted(weekly.collect(), key=lambda r: r.line_no):
        lines.setdefault((r.area_code, r.age_band, dt.datetime.strptime(r.week_end.strip(), "%d.%m.%Y").date()), r)
    series: dict = {}
    for (area, band, end), r in lines.items():
        count = None if r.deaths.strip() in ("", ".") else float(r.deaths)
        series.setdefault((area, band), []).append((end, r.year, count))
    got = {(r.area_code, r.age_band, r.week_end): r for r in mortality.mortality_baseline(weekly).collect()}
    assert set(got) == set(lines)

    def terms(ends: list) -> np.ndarray:
        t = np.array([(e - dt.date(2015, 1, 1)).days for e in ends]) / 365.25
        return np.column_stack([np.ones(len(t)), t, np.cos(2 * np.pi * t), np.sin(2 * np.pi * t)])

    for key, weeks in list(series.items())[:12]:
        for year in {w[1] for w in weeks}:
            own = [w[0] for w in weeks if w[1] == year]
            fit = [w for w in weeks if year - 5 <= w[1] < year and w[2] is not None]
            if len(fit) < 104:
                assert all(got[*key, e].baseline is None and got[*key, e].upper is None for e in own)
                continue
            x, y = terms([w[0] for w in fit]), np.array([w[2] for w in fit])
            best = np.linalg.lstsq(x, y, rcond=None)[0]
            spread_ = np.sqrt(((y - x @ best) ** 2).sum() / (len(y) - 4))
            # the yearly wave keeps its shape whatever day years are counted from
            for e, value in zip(own, terms(own) @ best, strict=True):
                assert got[*key, e].baseline == pytest.approx(value, rel=1e-6) and got[*key, e].upper == pytest.approx(value + 2 * spread_, rel=1e-6)


def test_phases_compare_many_ends_at_once(monkeypatch):
    passes = []
    find = np.flatnonzero
    monkeypatch.setattr(np, "flatnonzero", lambda v: (passes.append(1), find(v))[1])
    y = np.abs(np.arange(700) % 200 - 100.0)
    assert len(spread.cut_phases(y)) == 7
    assert len(passes) <= 700 / spread.LEAST_PHASE_DAYS
