"""The incremental indicator refresh touches only the buckets of areas with new rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from caseflow.plans import regional
from caseflow.session import scratch_path
from caseflow.sources import bucketed
from caseflow.sources.tables import read_table
from tests.conftest import scale_folder
from tests.oracle import assert_same_rows


def test_refresh_of_one_area_writes_one_bucket_and_can_be_rerun(spark, monkeypatch):
    folder = scale_folder("sf0.001")
    daily, population = (read_table(spark, folder, t) for t in ("regional_daily", "area_population"))
    area = daily.where("area_code is not null").agg(F.min("area_code")).first()[0]
    cut = daily.where(F.col("area_code") == area).agg(F.percentile_approx("ingested_at", 0.5)).first()[0]
    late = (F.col("area_code") == area) & (F.col("ingested_at") > cut)
    root = scratch_path(spark, "indicators")
    regional.refresh_regional_indicators(spark, root, daily.where(~F.coalesce(late, F.lit(False))), population)
    before = bucketed.bucket_folders(spark, root)
    rows = regional.read_regional_indicators(spark, root).count()

    def stop(*args, **kwargs):
        raise InterruptedError

    with monkeypatch.context() as broken, pytest.raises(InterruptedError):
        broken.setattr(bucketed, "replace_table", stop)
        regional.refresh_regional_indicators(spark, root, daily.where(late), population, refresh_id="late")
    assert bucketed.bucket_folders(spark, root) == before
    assert regional.read_regional_indicators(spark, root).count() == rows

    got = regional.refresh_regional_indicators(spark, root, daily.where(late), population, refresh_id="late")
    after = bucketed.bucket_folders(spark, root)
    assert len(before) > 1 and sum(after[b] != before.get(b) for b in after) == 1
    assert_same_rows(got, regional.regional_indicators(daily, population).toPandas())
    regional.refresh_regional_indicators(spark, root, daily.where(late), population, refresh_id="late")
    assert bucketed.bucket_folders(spark, root) == after


def test_refresh_without_rows(spark):
    folder = scale_folder("sf0.001")
    daily, population = (read_table(spark, folder, t) for t in ("regional_daily", "area_population"))
    root = scratch_path(spark, "indicators")
    got = regional.refresh_regional_indicators(spark, root, daily.limit(0), population)
    assert got.count() == 0 and got.columns == regional.FEED_COLUMNS + regional.INDICATOR_COLUMNS


def test_areas_laid_out_by_bucket_need_no_further_shuffle(spark):
    folder = scale_folder("sf0.001")
    daily, population = (read_table(spark, folder, t) for t in ("regional_daily", "area_population"))
    rows = regional.regional_indicators(daily, population, groups=(bucketed.bucket_of("area_code"), bucketed.BUCKETS))
    assert rows._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    root = scratch_path(spark, "indicators")
    bucketed.replace_buckets(rows, root, "area_code", set())
    stored = regional.read_regional_indicators(spark, root)
    assert len(stored.inputFiles()) <= 2 * bucketed.BUCKETS
    assert_same_rows(stored, regional.regional_indicators(daily, population).toPandas())
