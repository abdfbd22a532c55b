"""Estimate the cases of recent days that are still to be reported."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caseflow.sources.tables import read_table

AREA = ["country_code", "area_code"]


def case_nowcast(daily: DataFrame, as_of: dt.date) -> DataFrame:
    """Reported and expected new cases per country and date, as known at the end of ``as_of``.

    Each area's new cases of a date are filed under how many days its first
    report took (the reporting triangle).  From it follows by which factor a
    country's count grows when one more day of delay has passed, and the
    factors still ahead of a date multiply.  Reports without a country, an area or
    a total are ignored; a total that falls counts as no new cases.
    """
    until = F.lit(as_of)
    known = daily.where(" and ".join(f"{c} is not null" for c in (*AREA, "ncumul_conf")))
    known = known.where((F.col("date") <= until) & (F.to_date("ingested_at") <= until))
    # from here on at most one row for each calendar day of an area, then of a country
    dates = known.groupBy(*AREA, "date").agg(F.max_by("ncumul_conf", "ingested_at").alias("total"), F.min("ingested_at").alias("first"))
    before = F.lag("total").over(Window.partitionBy(*AREA).orderBy("date"))
    delay = F.greatest(F.datediff(F.to_date("first"), "date"), F.lit(0))
    cases = F.greatest(F.coalesce(F.col("total") - before, F.lit(0.0)), F.lit(0.0))
    dates = dates.select("country_code", "date", F.datediff(until, "date").alias("age"), delay.alias("delay"), cases.alias("cases"))
    triangle = dates.groupBy("country_code", "date", "age", "delay").agg(F.sum("cases").alias("cases"))

    # no count grows after the longest delay
    longest = F.max("delay").over(Window.partitionBy("country_code"))
    steps = triangle.withColumn("longest", longest).where("longest > 0").select("country_code", "age", "delay", "cases", F.explode(F.sequence(F.lit(1), "longest")).alias("k"))
    old_enough = F.col("age") >= F.col("k")
    growth = steps.groupBy("country_code", "k").agg(
        F.sum(F.when(old_enough & (F.col("delay") <= F.col("k")), F.col("cases"))).alias("after"),
        F.sum(F.when(old_enough & (F.col("delay") < F.col("k")), F.col("cases"))).alias("before"),
    )
    growth = growth.withColumn("f", F.coalesce(F.try_divide("after", "before"), F.lit(1.0)))
    ahead = growth.select("country_code", (F.col("k") - 1).alias("age"), F.product("f").over(Window.partitionBy("country_code").orderBy(F.desc("k"))).alias("factor"))

    reported = triangle.groupBy("country_code", "date", "age").agg(F.sum("cases").alias("reported"))
    found = reported.join(ahead, ["country_code", "age"], "left").withColumn("factor", F.coalesce("factor", F.lit(1.0)))
    return found.select("country_code", "date", "reported", "factor", F.greatest(F.col("reported") * F.col("factor"), "reported").alias("expected"))


def case_nowcast_job(spark: SparkSession, folder: str, as_of: dt.date | None = None) -> DataFrame:
    """Nowcast from the landed feed, by default as of its latest report date."""
    daily = read_table(spark, folder, "regional_daily")
    return case_nowcast(daily, as_of or daily.agg(F.max("date")).first()[0] or dt.date.today())


# Reference SQL (DuckDB dialect) over the feed, as of its latest report date.
CASE_NOWCAST_SQL = """
WITH t AS (SELECT max(date) AS t FROM regional_daily), dates AS (
  SELECT country_code, area_code, date, arg_max(ncumul_conf, ingested_at) AS total, CAST(min(ingested_at) AS DATE) - date AS delay
  FROM regional_daily, t
  WHERE country_code IS NOT NULL AND area_code IS NOT NULL AND ncumul_conf IS NOT NULL AND CAST(ingested_at AS DATE) <= t
  GROUP BY country_code, area_code, date
), cases AS (
  SELECT country_code, date, t - date AS age, greatest(delay, 0) AS delay,
    greatest(coalesce(total - lag(total) OVER (PARTITION BY country_code, area_code ORDER BY date), 0), 0) AS n
  FROM dates, t
), steps AS (
  SELECT country_code, k, coalesce(sum(n) FILTER (delay <= k) / nullif(sum(n) FILTER (delay < k), 0), 1) AS step
  FROM cases, range(1, (SELECT max(delay) + 2 FROM cases)) ks(k) WHERE age >= k GROUP BY country_code, k
), reported AS (SELECT country_code, date, age, sum(n) AS reported FROM cases GROUP BY country_code, date, age
), ahead AS (
  SELECT r.country_code, date, reported, coalesce(product(step), 1) AS factor
  FROM reported r LEFT JOIN steps s ON s.country_code = r.country_code AND k > age GROUP BY r.country_code, date, reported
)
SELECT *, reported * factor AS expected FROM ahead
"""
