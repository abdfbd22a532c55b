"""Statistics and lab-test jobs against reference SQL."""

from __future__ import annotations

import pytest

from caseflow.plans import statistics as S
from tests.conftest import scale_folder
from tests.oracle import assert_matches_sql

CASES = [
    (S.weekly_mortality_job, S.WEEKLY_MORTALITY_SQL),
    (S.dedupe_keep_first_job, S.DEDUPE_KEEP_FIRST_SQL),
    (S.head_rows_job, S.HEAD_ROWS_SQL),
    (S.annual_mortality_rate_job, S.ANNUAL_MORTALITY_RATE_SQL),
    (S.annual_population_series_job, S.ANNUAL_POPULATION_SERIES_SQL),
    (S.union_append_job, S.UNION_APPEND_SQL),
    (S.parse_dates_job, S.PARSE_DATES_SQL),
    (S.pivot_mean_job, S.PIVOT_MEAN_SQL),
    (S.test_outcomes_job, S.TEST_OUTCOMES_SQL),
    (S.rolling_mean_global_job, S.ROLLING_MEAN_GLOBAL_SQL),
    (S.rename_columns_job, S.RENAME_COLUMNS_SQL),
    (S.drop_columns_job, S.DROP_COLUMNS_SQL),
    (S.derive_columns_job, S.DERIVE_COLUMNS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, scale, job, sql):
    folder = scale_folder(scale)
    assert_matches_sql(job(spark, folder), folder, sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_weekly_mortality_in_blocks(spark, scale):
    from caseflow.sources.tables import read_table

    folder = scale_folder(scale)
    df = S.weekly_mortality(read_table(spark, folder, "weekly_deaths"), block_rows=17)
    assert_matches_sql(df, folder, S.WEEKLY_MORTALITY_SQL)


def test_weekly_mortality_fetches_the_newest_linked_export(spark):
    from caseflow.sources.tables import read_table

    folder = scale_folder("sf0.01")
    seen = []

    def fetch(link):
        seen.append(link)
        return read_table(spark, folder, "weekly_deaths")

    df = S.weekly_mortality_job(spark, folder, fetch=fetch)
    assert seen == [S.newest_weekly_export_link(spark, folder)]
    assert seen[0].startswith("https://")
    assert df.count() == read_table(spark, folder, "weekly_deaths").count()
