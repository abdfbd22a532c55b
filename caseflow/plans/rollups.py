"""Incidence of any period, answered from one small stored summary per date.

Quantiles and distinct counts can't be added up from daily figures, but sketches
of them can be merged: the stored table holds one of each per date, and a
period's answer merges those of its dates without reading reports again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.plans.regional import regional_incidence_7d
from caseflow.session import scratch_path
from caseflow.sources.tables import read_table
from caseflow.sources.versioned import read_current, replace_table

# Size of the sketches: ranks are within about 0.3 % of the rows, area counts within about 2 %.
QUANTILE_SIZE = 1000
AREA_BITS = 14

Period = tuple[dt.date, dt.date]


def date_summaries(daily: DataFrame, population: DataFrame) -> DataFrame:
    """Per date: sketches of the reporting areas and of their headline incidence, and how many have one."""
    reports = regional_incidence_7d(daily, population).select("area_code", "date", F.col("new_confper100kfilt7d").alias("value"))
    return reports.groupBy("date").agg(
        F.hll_sketch_agg("area_code", AREA_BITS).alias("areas"),
        F.count("value").alias("n"),
        F.kll_sketch_agg_double("value", QUANTILE_SIZE).alias("incidence"),
    )


def quarters_and_years(first: dt.date, last: dt.date) -> list[Period]:
    """Every calendar quarter and year from the year of ``first`` to that of ``last``."""
    years = range(first.year, last.year + 1)
    day = dt.timedelta(1)
    quarters = [(dt.date(y, m, 1), dt.date(y + m // 10, (m + 3) % 12, 1) - day) for y in years for m in (1, 4, 7, 10)]
    return quarters + [(dt.date(y, 1, 1), dt.date(y, 12, 31)) for y in years]


def period_rollups(summaries: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Reporting areas, values, median and 90th percentile of incidence per period with any report.

    ``periods`` are pairs of first and last date, both included.
    """
    asked = summaries.sparkSession.createDataFrame(list(periods), "first_date date, last_date date").distinct()
    dates = asked.withColumn("date", F.explode(F.sequence("first_date", "last_date")))
    merged = dates.join(summaries, "date").groupBy("first_date", "last_date").agg(
        F.hll_sketch_estimate(F.hll_union_agg("areas")).alias("areas"),
        F.sum("n").alias("n"),
        F.kll_merge_agg_double(F.when(F.col("n") > 0, F.col("incidence"))).alias("incidence"),
    )
    at = {name: F.when(F.col("n") > 0, F.kll_sketch_get_quantile_double("incidence", F.lit(rank))).alias(name) for name, rank in (("p50", 0.5), ("p90", 0.9))}
    return merged.select("first_date", "last_date", "areas", "n", *at.values())


def period_rollups_job(spark: SparkSession, folder: str, periods: Sequence[Period] | None = None, table_root: str | None = None) -> DataFrame:
    """Store the summaries and answer ``periods`` from them, by default each quarter and year with reports."""
    root = table_root or scratch_path(spark, "date_summaries")
    replace_table(date_summaries(read_table(spark, folder, "regional_daily"), read_table(spark, folder, "area_population")), root)
    stored = read_current(spark, root)
    first, last = stored.agg(F.min("date"), F.max("date")).first()
    return period_rollups(stored, periods or quarters_and_years(first or dt.date.today(), last or dt.date.today()))
