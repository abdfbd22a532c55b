"""Regional feed jobs against reference SQL, on the landed and the odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from caseflow.operators import series
from caseflow.plans import regional as R
from caseflow.plans.rollups import date_summaries
from caseflow.sources.tables import read_table
from tests.conftest import scale_folder
from tests.oracle import assert_matches_sql

CASES = [
    (R.regional_incidence_7d_job, R.REGIONAL_INCIDENCE_7D_SQL),
    (R.series_diff_job, R.SERIES_DIFF_SQL),
    (R.rolling_mean_job, R.ROLLING_MEAN_SQL),
    (R.interpolate_linear_job, R.INTERPOLATE_LINEAR_SQL),
    (R.running_total_job, R.RUNNING_TOTAL_SQL),
    (R.per_capita_rate_job, R.PER_CAPITA_RATE_SQL),
    (R.lookup_join_job, R.LOOKUP_JOIN_SQL),
    (R.semi_join_job, R.SEMI_JOIN_SQL),
    (R.row_index_job, R.ROW_INDEX_SQL),
    (R.truncate_to_second_job, R.TRUNCATE_TO_SECOND_SQL),
    (R.latest_regional_revision_job, R.LATEST_REGIONAL_REVISION_SQL),
    (R.regional_population_misses_job, R.REGIONAL_POPULATION_MISSES_SQL),
    (R.regional_feed_quality_job, R.REGIONAL_FEED_QUALITY_SQL),
    (R.regional_indicators_job, R.REGIONAL_INDICATORS_SQL),
    (R.regional_weekly_incidence_job, R.REGIONAL_WEEKLY_INCIDENCE_SQL),
    (R.country_hospital_load_job, R.COUNTRY_HOSPITAL_LOAD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, scale, job, sql):
    from tests.conftest import scale_folder

    folder = scale_folder(scale)
    assert_matches_sql(job(spark, folder), folder, sql)


@pytest.mark.parametrize("block_rows", [8, 37])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_indicators_in_blocks_match_reference_sql(spark, scale, block_rows):
    """Long series cut into blocks give the same table as one task per area."""
    from tests.conftest import scale_folder

    from caseflow.sources.tables import read_table

    folder = scale_folder(scale)
    df = R.regional_indicators(read_table(spark, folder, "regional_daily"), read_table(spark, folder, "area_population"), block_rows=block_rows)
    assert_matches_sql(df, folder, R.REGIONAL_INDICATORS_SQL)


BLOCKED = [
    (R.series_diff_job, R.SERIES_DIFF_SQL),
    (R.rolling_mean_job, R.ROLLING_MEAN_SQL),
    (R.interpolate_linear_job, R.INTERPOLATE_LINEAR_SQL),
    (R.running_total_job, R.RUNNING_TOTAL_SQL),
]


@pytest.mark.parametrize("job,sql", BLOCKED, ids=[c[0].__name__ for c in BLOCKED])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_series_jobs_in_blocks_match_reference_sql(spark, scale, job, sql):
    from tests.conftest import scale_folder

    folder = scale_folder(scale)
    assert_matches_sql(job(spark, folder, block_rows=23), folder, sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_incidence_in_blocks_matches_reference_sql(spark, scale):
    from tests.conftest import scale_folder

    from caseflow.sources.tables import read_table

    folder = scale_folder(scale)
    df = R.regional_incidence_7d(read_table(spark, folder, "regional_daily"), read_table(spark, folder, "area_population"), block_rows=11)
    assert_matches_sql(df, folder, R.REGIONAL_INCIDENCE_7D_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_quantiles_have_ranks_within_tolerance(spark, scale):
    """Each approximate quantile is a value whose rank lies within 1% of n of the exact rank."""
    import math

    from tests.conftest import scale_folder
    from tests.oracle import duckdb_over

    folder = scale_folder(scale)
    values = duckdb_over(folder).sql(
        f"SELECT date, new_confper100kfilt7d AS v FROM ({R.REGIONAL_INCIDENCE_7D_SQL}) WHERE new_confper100kfilt7d IS NOT NULL"
    ).fetchall()
    by_date: dict = {}
    for d, v in values:
        by_date.setdefault(d, []).append(v)
    got = {r["date"]: r for r in R.approx_incidence_quantiles_job(spark, folder).collect()}
    assert set(got) == set(by_date)
    for d, vals in by_date.items():
        vals.sort()
        n = len(vals)
        assert got[d]["n"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90")):
            target, slack = math.ceil(q * n), 0.01 * n
            ranks = [i + 1 for i, v in enumerate(vals) if v == pytest.approx(got[d][name], rel=1e-12)]
            assert any(abs(r - target) <= slack for r in ranks), (d, name, got[d][name])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_reporting_areas_within_five_percent(spark, scale):
    from tests.conftest import scale_folder
    from tests.oracle import duckdb_over

    folder = scale_folder(scale)
    exact = dict(duckdb_over(folder).sql("SELECT date, count(DISTINCT area_code) FROM regional_daily GROUP BY date").fetchall())
    got = {r["date"]: r["areas"] for r in R.approx_reporting_areas_job(spark, folder).collect()}
    assert set(got) == set(exact)
    for d, n in exact.items():
        assert abs(got[d] - n) <= 0.05 * n, (d, got[d], n)


@pytest.mark.parametrize("input_parts,shuffle_parts", [(13, 3), (1, 17)])
def test_indicators_do_not_depend_on_input_order_or_partitions(spark, input_parts, shuffle_parts):
    from tests.conftest import scale_folder

    from caseflow.sources.tables import read_table

    folder = scale_folder("odd")
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(shuffle_parts))
    try:
        daily = read_table(spark, folder, "regional_daily").repartition(input_parts)
        df = R.regional_indicators(daily, read_table(spark, folder, "area_population"))
        assert_matches_sql(df, folder, R.REGIONAL_INDICATORS_SQL)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_area_reporting_lag_against_exact_delays(spark, scale):
    """Counts and maxima are exact; the quantiles have ranks within 1% of the exact ones."""
    import math

    from tests.conftest import scale_folder
    from tests.oracle import duckdb_over

    folder = scale_folder(scale)
    rows = duckdb_over(folder).sql(
        "SELECT area_code, epoch_us(ingested_at - CAST(date AS TIMESTAMP)) / 3.6e9 FROM regional_daily WHERE area_code IS NOT NULL"
    ).fetchall()
    by_area: dict = {}
    for a, h in rows:
        by_area.setdefault(a, []).append(h)
    got = {r["area_code"]: r for r in R.area_reporting_lag_job(spark, folder).collect()}
    assert set(got) == set(by_area)
    for area, hours in by_area.items():
        hours.sort()
        n, r = len(hours), got[area]
        assert r["rows"] == n and r["max_delay_hours"] == pytest.approx(hours[-1])
        assert r["late_rows"] == sum(h >= 48 for h in hours)
        for q, name in ((0.5, "p50_delay_hours"), (0.9, "p90_delay_hours")):
            ranks = [i + 1 for i, h in enumerate(hours) if h == pytest.approx(r[name], rel=1e-9)]
            assert any(abs(k - math.ceil(q * n)) <= max(1, 0.01 * n) for k in ranks), (area, name)


def test_weekly_incidence_over_gaps_missing_totals_and_corrections(spark):
    """Expected figures are worked out by hand; the area has 100,000 inhabitants."""
    import datetime as dt

    day = lambda d: dt.date(2021, 3, 1) + dt.timedelta(d)
    totals = {0: 10.0, 3: None, 7: 17.0, 8: 20.0, 10: None, 14: 31.0, 31: 201.0, 35: 195.0}
    rows = [("AA", day(d), dt.datetime(2021, 5, 1), v) for d, v in totals.items()] + [("AA", day(8), dt.datetime(2021, 4, 1), 999.0)]
    daily = spark.createDataFrame(rows, "area_code string, date date, ingested_at timestamp_ntz, ncumul_conf double")
    people = spark.createDataFrame([("AA", 100.0)], "area_code string, population_thousands double")
    got = {r.date: r.new_conf_7days for r in R.regional_weekly_incidence(daily, people).collect()}
    # day 8 looks back to day 1, a seventh of the way from 10 to 17; day 31 to day 24, 10 of 17 days from 31 to 201
    expected = {0: None, 3: None, 7: 7.0, 8: 9.0, 10: None, 14: 14.0, 31: 70.0, 35: 195.0 - (31 + 170 * 14 / 17)}
    assert {d: got[day(d)] for d in expected} == pytest.approx(expected)


IN_SHORT_TASKS = [
    (R.interpolate_linear_job, R.INTERPOLATE_LINEAR_SQL),
    (R.incidence_alerts_job, R.INCIDENCE_ALERTS_SQL),
    (R.regional_incidence_7d_job, R.REGIONAL_INCIDENCE_7D_SQL),
    (R.rolling_mean_job, R.ROLLING_MEAN_SQL),
    (R.running_total_job, R.RUNNING_TOTAL_SQL),
    (R.series_diff_job, R.SERIES_DIFF_SQL),
]


@pytest.mark.parametrize("job,sql", IN_SHORT_TASKS, ids=[c[0].__name__ for c in IN_SHORT_TASKS])
def test_tasks_hold_no_fixed_share_of_the_feed(spark, monkeypatch, job, sql):
    """More rows make more tasks, not longer ones."""
    monkeypatch.setattr(series, "TASK_ROWS", 500)
    folder = scale_folder("sf0.01")
    got = job(spark, folder)
    assert_matches_sql(got, folder, sql)
    rows = got.groupBy(F.spark_partition_id().alias("task")).count()
    most, total = rows.agg(F.max("count"), F.sum("count")).first()
    assert most < total / 5


@pytest.mark.parametrize("summarise", [R.approx_incidence_quantiles, date_summaries])
def test_summaries_by_date_deal_series_out_by_rows(spark, monkeypatch, summarise):
    monkeypatch.setattr(series, "TASK_ROWS", 500)
    folder = scale_folder("sf0.01")
    plan = summarise(*(read_table(spark, folder, t) for t in ("regional_daily", "area_population")))._jdf.queryExecution().toString()
    assert "REPARTITION_BY_NUM" in plan


def test_feed_quality_tasks_hold_no_fixed_share_of_the_feed(spark, monkeypatch):
    monkeypatch.setattr(series, "TASK_ROWS", 500)
    folder = scale_folder("sf0.01")
    got = R.regional_feed_quality_job(spark, folder)
    assert "REPARTITION_BY_NUM" in got._jdf.queryExecution().toString()
    assert_matches_sql(got, folder, R.REGIONAL_FEED_QUALITY_SQL)


def test_latest_revision_shuffles_reports_once(spark):
    """Made-up reports: two versions, one of them copied, and one without a time."""
    import datetime as dt

    day, at = dt.date(2021, 3, 1), dt.datetime(2021, 3, 2)
    rows = [("AA", day, at, 1.0), ("AA", day, at, 1.0), ("AA", day, at + dt.timedelta(1), 2.0), ("AA", day, None, 3.0), ("BB", day, at, 4.0)]
    daily = spark.createDataFrame(rows, "area_code string, date date, ingested_at timestamp_ntz, ncumul_conf double")
    got = R.latest_regional_revision(daily)
    assert got._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert {(r.area_code, r.ncumul_conf, r.revisions) for r in got.collect()} == {("AA", 2.0, 3), ("BB", 4.0, 1)}
