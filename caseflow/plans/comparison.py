"""Compare the case tracker with the wide country dataset."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caseflow.functions.dates import ISO_DATE, MONTH_DAY_SHORT_YEAR, parse_date
from caseflow.operators.reshape import explode_history
from caseflow.plans.countries import whole_country_entries
from caseflow.sources.tables import read_table


def daily_changes(entries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """(keys, date, new): each listed day's total less that of the listed day before, 0 on the first."""
    listed = explode_history(entries, keys).where("total is not null")
    days = listed.groupBy(*keys, parse_date("day", MONTH_DAY_SHORT_YEAR).alias("date")).agg(F.max_by("total", "pos").alias("total"))
    earlier = F.lag("total").over(Window.partitionBy(*keys).orderBy("date"))
    return days.where("date is not null").select(*keys, "date", F.coalesce(F.col("total") - earlier, F.lit(0)).alias("new"))


def country_source_comparison(tracker: DataFrame, wide: DataFrame, codes: DataFrame) -> DataFrame:
    """Monthly new cases and deaths per country in both sources, with the gaps between them.

    The tracker's cumulative totals become changes from one listed day to the
    next (0 on the first; corrections stay negative).  The wide dataset's daily
    figures are added up over all locations with the country's code.  A sum
    without values is NULL, and so is a gap beside it.
    """
    metrics = {"confirmed": "tracker_cases", "deaths": "tracker_deaths"}
    entries = whole_country_entries(tracker.where(F.col("metric").isin(*metrics)), "history")
    entries = entries.join(codes.select(F.col("alpha2").alias("country_code"), F.col("alpha3").alias("countrycode")), "country_code")
    days = daily_changes(entries, ["countrycode", "metric"])
    ours = days.groupBy("countrycode", F.trunc("date", "month").alias("month")).agg(
        *(F.sum(F.when(F.col("metric") == m, F.col("new"))).alias(name) for m, name in metrics.items())
    )
    theirs = (
        wide.groupBy(F.col("iso_code").alias("countrycode"), F.trunc(parse_date("date", ISO_DATE), "month").alias("month"))
        .agg(F.sum("new_cases").alias("wide_cases"), F.sum("new_deaths").alias("wide_deaths"))
        .where("month is not null and (wide_cases is not null or wide_deaths is not null)")
        .join(codes.select(F.col("alpha3").alias("countrycode")), "countrycode", "left_semi")
    )
    both = ours.join(theirs, ["countrycode", "month"], "full")
    return both.select(
        "countrycode", "month",
        "tracker_cases", "wide_cases", (F.col("tracker_cases") - F.col("wide_cases")).alias("case_gap"),
        "tracker_deaths", "wide_deaths", (F.col("tracker_deaths") - F.col("wide_deaths")).alias("death_gap"),
    )


def country_source_comparison_job(spark: SparkSession, folder: str) -> DataFrame:
    return country_source_comparison(*(read_table(spark, folder, t) for t in ("tracker_locations", "country_wide", "country_codes")))


# Reference SQL (DuckDB dialect) over tables registered under their own names.
COUNTRY_SOURCE_COMPARISON_SQL = """
WITH entries AS (
  SELECT * FROM tracker_locations WHERE province = '' AND metric IN ('confirmed', 'deaths')
  QUALIFY row_number() OVER (PARTITION BY metric, country_code ORDER BY doc_pos DESC) = 1
), listed AS (
  SELECT c.alpha3, e.metric, e.history[u.i].day AS day, e.history[u.i].total AS total, u.i AS pos
  FROM entries e JOIN country_codes c ON c.alpha2 = e.country_code, LATERAL (SELECT unnest(range(1, len(e.history) + 1)) AS i) u
), days AS (
  SELECT alpha3, metric,
    make_date(2000 + CAST(split_part(day, '/', 3) AS INT), CAST(split_part(day, '/', 1) AS INT), CAST(split_part(day, '/', 2) AS INT)) AS date,
    arg_max(total, pos) AS total
  FROM listed WHERE total IS NOT NULL GROUP BY alpha3, metric, day
), changes AS (
  SELECT alpha3, metric, date_trunc('month', date)::DATE AS month,
    coalesce(total - lag(total) OVER (PARTITION BY alpha3, metric ORDER BY date), 0) AS new FROM days
), ours AS (
  SELECT alpha3, month, sum(new) FILTER (metric = 'confirmed')::BIGINT AS cases, sum(new) FILTER (metric = 'deaths')::BIGINT AS deaths
  FROM changes GROUP BY alpha3, month
), theirs AS (
  SELECT iso_code AS alpha3, date_trunc('month', CAST(date AS DATE))::DATE AS month, sum(new_cases) AS cases, sum(new_deaths) AS deaths
  FROM country_wide WHERE iso_code IN (SELECT alpha3 FROM country_codes) GROUP BY ALL HAVING cases IS NOT NULL OR deaths IS NOT NULL
)
SELECT coalesce(o.alpha3, t.alpha3) AS countrycode, coalesce(o.month, t.month) AS month,
  o.cases AS tracker_cases, t.cases AS wide_cases, o.cases - t.cases AS case_gap,
  o.deaths AS tracker_deaths, t.deaths AS wide_deaths, o.deaths - t.deaths AS death_gap
FROM ours o FULL JOIN theirs t ON o.alpha3 = t.alpha3 AND o.month = t.month
"""
