"""Expected and excess mortality, and the weekly exports that the portal currently offers."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caseflow.functions.dates import DAY_MONTH_YEAR, parse_date
from caseflow.functions.numbers import strict_number
from caseflow.operators.keys import keep_first
from caseflow.plans.portal import newest_download_links
from caseflow.session import scratch_path, ship_package
from caseflow.sources.tables import read_table
from caseflow.sources.versioned import read_current, replace_table

# The exports mark a missing count with a lone dot after padding spaces.
MISSING = "."
# Years before a week's own that its baseline is fitted to, and the weeks they must have.
BASELINE_YEARS = 5
BASELINE_WEEKS = 104


def annual_excess_mortality(weekly: DataFrame) -> DataFrame:
    """Observed against expected deaths per area, age band and year.

    A line repeated in the export counts once, the first in file order.  Weeks
    without a count or without an expectation are left out of both sums.
    ``weeks_above`` counts weeks over the upper end of the expected range.
    """
    lines = weekly.select("area_code", "age_band", "week_end", "line_no", "year", "deaths", "expected", "upper_bound")
    first = keep_first(lines, ["area_code", "age_band", "week_end"], "line_no")
    weeks = first.withColumn("deaths", strict_number("deaths", "double", markers=(MISSING,))).where("deaths is not null and expected is not null")
    yearly = weeks.groupBy("area_code", "age_band", "year").agg(
        F.count(F.lit(1)).alias("weeks"),
        F.sum("deaths").alias("deaths"),
        F.sum("expected").alias("expected"),
        F.count_if(F.col("deaths") > F.col("upper_bound")).alias("weeks_above"),
    )
    return yearly.select(
        "area_code", "age_band", "year", "weeks", "deaths", "expected",
        F.round(F.col("deaths") - F.col("expected"), 2).alias("excess"),
        F.try_divide("deaths", "expected").alias("ratio"),
        "weeks_above",
    )


def annual_excess_mortality_job(spark: SparkSession, folder: str) -> DataFrame:
    return annual_excess_mortality(read_table(spark, folder, "weekly_deaths"))


def _curve() -> list[Column]:
    """The terms of a baseline at ``Date``: a constant, a trend and one wave a year."""
    years = F.datediff("Date", F.lit("2000-01-01").cast("date")) / 365.25
    return [F.lit(1.0), years, F.cos(2 * math.pi * years), F.sin(2 * math.pi * years)]


def _solve(sums: pa.Array) -> pa.Array:
    """Coefficients and spread of each least-squares fit, from the sums of products of its terms and values.

    A row lists all products of two of the curve's terms and the value, last the
    value with itself.
    """
    size = 5
    products = sums.flatten().to_numpy(zero_copy_only=False).reshape(len(sums), size, size)
    terms, values = products[:, :-1, :-1], products[:, :-1, -1:]
    fit = np.linalg.solve(terms, values)
    errors = np.maximum(products[:, -1, -1] - (fit * values).sum(axis=(1, 2)), 0.0)
    spread = np.sqrt(errors / (terms[:, 0, 0] - fit.shape[1]))
    return pa.array(list(np.column_stack([fit[:, :, 0], spread])), pa.list_(pa.float64()))


def mortality_baseline(weekly: DataFrame, years: int = BASELINE_YEARS, least_weeks: int = BASELINE_WEEKS) -> DataFrame:
    """Expected weekly deaths per area and age band, and the limit above which a week counts as excess.

    A trend and a yearly wave are fitted to the ``years`` before each year, so
    deaths never raise their own baseline.  The fit needs only sums of products:
    they are taken once per year and added up for every span of years.  ``upper``
    is two standard deviations above; both are NULL where fewer than
    ``least_weeks`` earlier weeks have a count.  A line repeated in the export
    counts once, the first in file order.
    """
    ship_package(weekly.sparkSession)
    series = ["area_code", "age_band"]
    first = keep_first(weekly.select(*series, "week_end", "line_no", "year", "deaths"), [*series, "week_end"], "line_no")
    weeks = first.select(
        *series, parse_date(F.trim("week_end"), DAY_MONTH_YEAR).alias("Date"), "year",
        strict_number("deaths", "double", markers=(MISSING,)).alias("deaths"),
    )
    factors = [*_curve(), F.col("deaths")]
    products = {f"p{i}{k}": factors[i] * factors[k] for i in range(5) for k in range(i, 5)}
    known = F.col("deaths").isNotNull()
    yearly = weeks.groupBy(*series, "year").agg(*(F.sum(F.when(known, p)).alias(name) for name, p in products.items()))
    earlier = Window.partitionBy(*series).orderBy("year").rangeBetween(-years, -1)
    spans = yearly.select(*series, "year", *(F.sum(name).over(earlier).alias(name) for name in products)).where(F.col("p00") >= least_weeks)
    matrix = F.array(*(F.col(f"p{min(i, k)}{max(i, k)}") for i in range(5) for k in range(5)))
    fits = spans.select(*series, "year", F.arrow_udf(_solve, "array<double>")(matrix).alias("fit"))
    baseline = sum(F.get("fit", F.lit(k)) * term for k, term in enumerate(_curve()))
    fitted = weeks.join(fits, [*series, "year"], "left").withColumn("baseline", baseline)
    return fitted.select(*series, F.col("Date").alias("week_end"), "year", "deaths", "baseline", (F.col("baseline") + 2 * F.get("fit", F.lit(4))).alias("upper"))


def mortality_baseline_job(spark: SparkSession, folder: str) -> DataFrame:
    return mortality_baseline(read_table(spark, folder, "weekly_deaths"))


def current_exports(pages: DataFrame, exports: DataFrame) -> DataFrame:
    """The lines of every export that a landing page links to now.

    ``exports`` holds each landed file's url and whole content: ';'-separated
    lines under a header that names the fields, in any order.  Exports that no
    page links to any more aren't parsed.  ``line_no`` counts from the header,
    which is line 1.
    """
    links = newest_download_links(pages).select("page_id", "download_link").where("download_link is not null")
    linked = exports.select(F.col("url").alias("download_link"), "content").join(links, "download_link", "left_semi")
    # the texts compress to few bytes, so they are dealt out by number; each is cut up once, however many pages link to it
    tasks = int(exports.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lines = F.split(F.regexp_replace("content", r"\n\z", ""), "\n")
    texts = linked.repartition(tasks, "download_link").select("download_link", lines.alias("lines"))
    headed = texts.select("download_link", F.split(F.get("lines", F.lit(0)), ";").alias("names"), "lines")
    rows = headed.select("download_link", "names", F.posexplode("lines").alias("at", "line"))
    rows = rows.where("at > 0").withColumn("fields", F.split("line", ";"))

    def field(name: str):
        return F.nullif(F.element_at("fields", F.array_position("names", name).cast("int")), F.lit(""))

    parsed = rows.select(
        "download_link",
        (F.col("at") + 1).cast("long").alias("line_no"),
        strict_number(field("year"), "int").alias("KJ"),
        strict_number(field("week"), "int").alias("week"),
        parse_date(field("week_end"), DAY_MONTH_YEAR).alias("Date"),
        field("age_band").alias("Age"),
        field("area_code").alias("area_code"),
        strict_number(field("deaths"), "double", markers=(MISSING,)).alias("deaths"),
        strict_number(field("expected"), "double", markers=(MISSING,)).alias("expected"),
    )
    return links.join(parsed, "download_link").select("page_id", *parsed.columns)


def newest_export_load_job(spark: SparkSession, folder: str, table_root: str | None = None) -> DataFrame:
    """Replace the stored table of current export lines."""
    root = table_root or scratch_path(spark, "newest_exports")
    replace_table(current_exports(read_table(spark, folder, "portal_pages"), read_table(spark, folder, "landed_exports")), root)
    return read_current(spark, root)


# Reference SQL (DuckDB dialect) over tables registered under their own names.

ANNUAL_EXCESS_MORTALITY_SQL = """
WITH first AS (
  SELECT * FROM weekly_deaths QUALIFY row_number() OVER (PARTITION BY area_code, age_band, week_end ORDER BY line_no) = 1
), weeks AS (
  SELECT * REPLACE (CASE WHEN trim(deaths) NOT IN ('', '.') THEN CAST(trim(deaths) AS DOUBLE) END AS deaths) FROM first
)
SELECT area_code, age_band, year, count(*)::BIGINT AS weeks, sum(deaths) AS deaths, sum(expected) AS expected,
  round(sum(deaths) - sum(expected), 2) AS excess, CASE WHEN sum(expected) <> 0 THEN sum(deaths) / sum(expected) END AS ratio,
  count(*) FILTER (deaths > upper_bound)::BIGINT AS weeks_above
FROM weeks WHERE deaths IS NOT NULL AND expected IS NOT NULL GROUP BY area_code, age_band, year
"""
