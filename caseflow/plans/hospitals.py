"""Country occupancy from gap-filled area series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caseflow.operators.keys import latest_revision
from caseflow.sources.tables import read_table

MEASURES = ("current_hosp", "current_icu", "current_vent")


def country_hospital_load_filled(daily: DataFrame) -> DataFrame:
    """Daily hospital, ICU and ventilator occupancy per country, gaps in areas' series filled.

    Summing reports as they are makes a missing report look like an empty
    hospital.  Here an area's series has a position for every date on which its
    country has a report, is linear between known values and keeps its last one.
    Before its first value an area adds nothing.

    Each known value is spread over the positions up to the area's next one and
    added up per country right away, so the filled series are never shuffled.
    """
    reported = daily.where("area_code is not null and country_code is not null").select("country_code", "area_code", "date", "ingested_at", *MEASURES)
    # at most one row for each calendar day in these windows
    by_country = Window.partitionBy("country_code")
    days = reported.select("country_code", "date").distinct()
    days = days.withColumns({"at": F.row_number().over(by_country.orderBy("date")), "last": F.count("date").over(by_country).cast("int")})
    current = latest_revision(reported, ["country_code", "area_code", "date"], "ingested_at").join(days, ["country_code", "date"])
    values = F.explode(F.array(*(F.struct(F.lit(m).alias("measure"), F.col(m).alias("v")) for m in MEASURES)))
    known = current.select("country_code", "area_code", "at", "last", values.alias("m")).select("country_code", "area_code", "at", "last", "m.*").where("v is not null")
    following = F.lead(F.struct("at", "v")).over(Window.partitionBy("country_code", "area_code", "measure").orderBy("at"))
    known = known.withColumn("next", following)
    filled = known.withColumn("day", F.explode(F.expr("sequence(at, coalesce(next.at - 1, last))")))
    value = F.expr("if(next is null or day = at, v, (next.v - v) / (next.at - at) * (day - at) + v)")
    sums = filled.groupBy("country_code", F.col("day").alias("at")).agg(*(F.sum(F.when(F.col("measure") == m, value)).alias(m) for m in MEASURES))
    return days.join(sums, ["country_code", "at"], "left").select("country_code", "date", *MEASURES)


def country_hospital_load_filled_job(spark: SparkSession, folder: str) -> DataFrame:
    return country_hospital_load_filled(read_table(spark, folder, "regional_daily"))


def _filled_sql() -> str:
    before = "PARTITION BY country_code, area_code ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    after = "PARTITION BY country_code, area_code ORDER BY p ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING"
    around = ", ".join(
        f"last_value(CASE WHEN {m} IS NOT NULL THEN {{'p': p, 'v': {m}}} END IGNORE NULLS) OVER ({before}) AS {m}_a, "
        f"first_value(CASE WHEN {m} IS NOT NULL THEN {{'p': p, 'v': {m}}} END IGNORE NULLS) OVER ({after}) AS {m}_b"
        for m in MEASURES
    )
    sums = ", ".join(
        f"sum(CASE WHEN {m} IS NOT NULL THEN {m} WHEN {m}_b IS NULL THEN {m}_a.v "
        f"ELSE ({m}_b.v - {m}_a.v) / ({m}_b.p - {m}_a.p) * (p - {m}_a.p) + {m}_a.v END) AS {m}"
        for m in MEASURES
    )
    return f"""
WITH current AS (
  SELECT * FROM regional_daily WHERE area_code IS NOT NULL AND country_code IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY country_code, area_code, date ORDER BY ingested_at DESC) = 1
), days AS (
  SELECT country_code, date, row_number() OVER (PARTITION BY country_code ORDER BY date) AS p
  FROM (SELECT DISTINCT country_code, date FROM current)
), grid AS (
  SELECT d.country_code, d.date, d.p, a.area_code, {", ".join(f"c.{m}" for m in MEASURES)}
  FROM days d JOIN (SELECT DISTINCT country_code, area_code FROM current) a ON a.country_code = d.country_code
  LEFT JOIN current c ON c.country_code = d.country_code AND c.area_code = a.area_code AND c.date = d.date
), around AS (SELECT *, {around} FROM grid)
SELECT country_code, date, {sums} FROM around GROUP BY country_code, date
"""


# Reference SQL (DuckDB dialect) over tables registered under their own names.
COUNTRY_HOSPITAL_LOAD_FILLED_SQL = _filled_sql()
