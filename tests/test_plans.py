"""Physical-plan checks: shuffles of the feed, pushdown and where Python runs."""

from __future__ import annotations

import contextlib
import io

import pytest

from caseflow.plans import countries, regional, statistics
from caseflow.sources.tables import read_table
from tests.conftest import scale_folder


def plan_lines(df) -> list[str]:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue().splitlines()


def operators(df) -> list[str]:
    return [line for line in plan_lines(df) if line.startswith("(")]


def shuffles(df) -> int:
    return sum("Exchange" in op and "Broadcast" not in op for op in operators(df))


def test_series_of_common_length_are_shuffled_once(spark):
    """One exchange deals out the feed by area; every window layer reuses it."""
    folder = scale_folder("sf0.01")
    jobs = [regional.series_diff_job(spark, folder), regional.interpolate_linear_job(spark, folder), regional.regional_incidence_7d_job(spark, folder)]
    jobs.append(regional.regional_indicators(read_table(spark, folder, "regional_daily"), read_table(spark, folder, "area_population")))
    for df in jobs:
        assert shuffles(df) == 1
        assert not any("Python" in op or "ArrowEval" in op for op in operators(df))


def test_latest_entries_read_only_what_they_need(spark):
    text = "\n".join(plan_lines(countries.dedupe_keep_last_job(spark, scale_folder("sf0.01"))))
    assert "history" not in text


def test_filters_reach_the_scan(spark):
    latest = regional.latest_regional_revision_job(spark, scale_folder("sf0.01"))
    assert "PushedFilters: [IsNotNull(area_code)]" in "\n".join(plan_lines(latest))


def test_dedupes_aggregate_partially_before_the_shuffle(spark):
    df = statistics.dedupe_keep_first_job(spark, scale_folder("sf0.01"))
    ops = operators(df)
    assert sum("HashAggregate" in op or "ObjectHashAggregate" in op or "SortAggregate" in op for op in ops) == 2
    assert shuffles(df) == 1


@pytest.mark.parametrize(
    "job",
    [regional.regional_incidence_7d_job, countries.population_dimension_job, statistics.test_outcomes_job, regional.regional_feed_quality_job],
)
def test_jobs_without_python_workers(spark, job):
    ops = operators(job(spark, scale_folder("sf0.01")))
    assert not any("Python" in op or "ArrowEval" in op or "MapInPandas" in op for op in ops)


@pytest.mark.parametrize("block_rows", [50, 100_000])
def test_indicator_layouts_have_no_unpartitioned_window(spark, block_rows):
    """Whatever the block size, no window gathers all rows into one task.

    An unpartitioned window needs a single-partition exchange, so its absence
    from the plan shows every window is partitioned (by key and block, or by
    key over the one-row-per-block summaries).
    """
    folder = scale_folder("sf0.01")
    df = regional.regional_indicators(
        read_table(spark, folder, "regional_daily"), read_table(spark, folder, "area_population"), block_rows=block_rows
    )
    text = "\n".join(plan_lines(df))
    assert sum(" Window" in op for op in operators(df)) > 0
    assert "SinglePartition" not in text
