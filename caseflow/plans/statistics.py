"""Statistics-office and lab-test jobs: weekly and yearly series, test outcomes.

The statistics office publishes text exports: weekly deaths per area and age
band (``d.M.yyyy`` week ends, counts as text with a marker for missing
values) and yearly series whose numbers are text with ``...`` for gaps.  The
lab-test feed is a long table of counts per area, date and outcome, loaded
repeatedly, so every load and repeat counts and duplicates are averaged.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caseflow.functions.dates import DAY_MONTH_YEAR, MONTH_DAY_SHORT_YEAR, YEAR_ONLY, parse_date
from caseflow.functions.numbers import strict_number
from caseflow.operators.keys import keep_first
from caseflow.operators.reshape import explode_history, pivot_mean, union_append
from caseflow.operators.series import BLOCK_ROWS, POS, Layout, over_series, rolling_mean_expr
from caseflow.session import scratch_path
from caseflow.sources.tables import read_table
from caseflow.sources.versioned import read_current, replace_table
from caseflow.sources.workbooks import read_headed_workbooks

# The weekly export marks a missing count with a lone dot after padding spaces.
WEEKLY_MISSING = "           ."
# The yearly exports mark a missing value with three dots.
YEARLY_MISSING = "..."
OUTCOMES = ["Negative", "Positive"]
# Number of export lines the weekly job historically kept; head_rows uses it by default.
DEFAULT_ROW_CAP = 1460


def _replace(spark: SparkSession, df: DataFrame, label: str, table_root: str | None) -> DataFrame:
    root = table_root or scratch_path(spark, label)
    replace_table(df, root)
    return read_current(spark, root)


# -- weekly deaths -----------------------------------------------------------


def weekly_mortality(weekly: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Weekly deaths per area and age band with a 12-week trailing mean.

    A series is one (area, age band) ordered by week end, then source line.
    Repeated lines stay and can make a series hot, so series are laid out in
    blocks of ``block_rows`` rows.
    """
    rows = weekly.select(
        "line_no",
        F.col("year").alias("KJ"),
        "week",
        parse_date("week_end", DAY_MONTH_YEAR).alias("Date"),
        F.col("age_band").alias("Age"),
        "area_code",
        strict_number("deaths", "double", markers=(WEEKLY_MISSING,)).alias("deaths"),
        "expected",
        "lower_bound",
        "upper_bound",
    )
    keys, order = ["area_code", "Age"], ["Date", "line_no"]

    def layers(df: DataFrame, series: Layout) -> DataFrame:
        return df.withColumn("deathsfilt", rolling_mean_expr(keys, order, "deaths", 12, window=series.window))

    return over_series(rows, keys, order, 11, layers, block_rows).drop(POS)


def newest_weekly_export_link(spark: SparkSession, folder: str, landing_url: str | None = None) -> str:
    """The download link of the newest export, found from the export's landing page.

    ``landing_url`` names that page.  Without it, the landing page fetched last
    that leads to a download is followed.
    """
    from caseflow.plans.portal import newest_download_links

    pages = read_table(spark, folder, "portal_pages")
    links = newest_download_links(pages).where(F.col("download_link").isNotNull())
    if landing_url is not None:
        links = links.where(F.col("url") == landing_url)
    fetched = links.join(pages.select("page_id", "fetched_at"), "page_id")
    first = fetched.orderBy(F.desc("fetched_at"), "page_id").select("download_link").first()
    if first is None:
        raise FileNotFoundError(f"no link to a weekly deaths export on {landing_url or 'any landing page'}")
    return first["download_link"]


def weekly_export(spark: SparkSession, folder: str, landing_url: str | None = None, fetch: Callable[[str], DataFrame] | None = None) -> DataFrame:
    """The newest weekly export: ``fetch`` maps its link to a table.

    Files are landed before jobs run, so by default the link leads to the
    landed ``weekly_deaths`` table.
    """
    link = newest_weekly_export_link(spark, folder, landing_url)
    return fetch(link) if fetch is not None else read_table(spark, folder, "weekly_deaths")


def weekly_mortality_job(
    spark: SparkSession,
    folder: str,
    table_root: str | None = None,
    fetch: Callable[[str], DataFrame] | None = None,
    landing_url: str | None = None,
) -> DataFrame:
    """Rebuild the weekly mortality table from the newest export (see ``weekly_export``)."""
    export = weekly_export(spark, folder, landing_url, fetch)
    return _replace(spark, weekly_mortality(export), "weekly_mortality", table_root)


def dedupe_keep_first_job(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated lines of the weekly export removed, the first in file order kept."""
    weekly = read_table(spark, folder, "weekly_deaths")
    return keep_first(weekly, ["area_code", "age_band", "week_end"], "line_no")


def head_rows(df: DataFrame, n: int, order: str = "line_no") -> DataFrame:
    """The n first rows in source order (a top-n, planned as a partial sort per task)."""
    return df.orderBy(F.col(order).asc()).limit(n)


def head_rows_job(spark: SparkSession, folder: str, n: int = DEFAULT_ROW_CAP) -> DataFrame:
    return head_rows(read_table(spark, folder, "weekly_deaths"), n)


# -- yearly series -----------------------------------------------------------


def annual_mortality_rate(yearly: DataFrame) -> DataFrame:
    """Yearly deaths and deaths per 1,000 per area, text read as numbers."""
    return yearly.select(
        parse_date(F.trim("year"), YEAR_ONLY).alias("Date"),
        "area_code",
        strict_number("deaths_total", "bigint", markers=(YEARLY_MISSING,)).alias("Deaths"),
        strict_number("deaths_per_1k", "double", markers=(YEARLY_MISSING,)).alias("DeathsPer1k"),
        strict_number("live_births", "bigint", markers=(YEARLY_MISSING,)).alias("live_births"),
    )


def annual_mortality_rate_job(spark: SparkSession, folder: str, table_root: str | None = None) -> DataFrame:
    return _replace(spark, annual_mortality_rate(read_table(spark, folder, "yearly_deaths")), "annual_mortality_rate", table_root)


def annual_population_series(yearly: DataFrame) -> DataFrame:
    """Yearly resident population per area."""
    return yearly.select(
        parse_date(F.trim("year"), YEAR_ONLY).alias("Date"),
        "area_code",
        F.col("population_total").alias("Population"),
        "population_male",
        "population_female",
    )


def annual_population_series_job(spark: SparkSession, folder: str, table_root: str | None = None) -> DataFrame:
    return _replace(spark, annual_population_series(read_table(spark, folder, "yearly_population")), "annual_population", table_root)


def union_append_job(spark: SparkSession, folder: str) -> DataFrame:
    return union_append(read_table(spark, folder, "yearly_deaths"), read_table(spark, folder, "yearly_population"))


def parse_dates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct date text of the feeds with its format and parsed day."""
    weekly = read_table(spark, folder, "weekly_deaths").select(F.col("week_end").alias("text"), F.lit(DAY_MONTH_YEAR).alias("format"))
    yearly = read_table(spark, folder, "yearly_deaths").select(F.col("year").alias("text"), F.lit(YEAR_ONLY).alias("format"))
    days = explode_history(read_table(spark, folder, "tracker_locations"), []).select(
        F.col("day").alias("text"), F.lit(MONTH_DAY_SHORT_YEAR).alias("format")
    )
    texts = weekly.union(yearly).union(days).distinct()
    parsed = (
        F.when(F.col("format") == DAY_MONTH_YEAR, parse_date("text", DAY_MONTH_YEAR))
        .when(F.col("format") == YEAR_ONLY, parse_date("text", YEAR_ONLY))
        .otherwise(parse_date("text", MONTH_DAY_SHORT_YEAR))
    )
    return texts.select("text", "format", parsed.alias("date"))


# -- lab tests ---------------------------------------------------------------


def test_counts_by_outcome(tests: DataFrame) -> DataFrame:
    """(area_code, date, Negative, Positive): mean count per outcome, dates without any dropped."""
    wide = pivot_mean(tests, ["area_code", "test_date"], "outcome", OUTCOMES, "number_of_tests")
    return wide.withColumnRenamed("test_date", "date").select("area_code", "date", *OUTCOMES)


def test_outcomes(tests: DataFrame) -> DataFrame:
    """Daily negative, positive and total tests per area with 7-row means."""
    wide = test_counts_by_outcome(tests.drop("replication_ts"))
    df = wide.select(
        "area_code",
        "date",
        F.col("Negative").alias("newtestednegative"),
        F.col("Positive").alias("newtestedpositive"),
        (F.col("Negative") + F.col("Positive")).alias("newtested"),
    )
    keys, order = ["area_code"], ["date"]
    return df.withColumns(
        {
            "newtestedfilt7d": rolling_mean_expr(keys, order, "newtested", 7),
            "newtestednegativefilt7d": rolling_mean_expr(keys, order, "newtestednegative", 7),
            "newtestedpositivefilt7d": rolling_mean_expr(keys, order, "newtestedpositive", 7),
        }
    )


def test_outcomes_job(spark: SparkSession, folder: str, table_root: str | None = None) -> DataFrame:
    return _replace(spark, test_outcomes(read_table(spark, folder, "lab_tests")), "test_outcomes", table_root)


# The lab's workbooks; the load time is read as a day and not kept.
LAB_COLUMNS = {"replication_ts": "date", "test_date": "date", "area_code": "string", "outcome": "string", "number_of_tests": "bigint"}


def lab_workbook_load(spark: SparkSession, path: str) -> DataFrame:
    """Test counts from every lab workbook under ``path``, as one typed table."""
    return read_headed_workbooks(spark, path, LAB_COLUMNS).drop("replication_ts")


def pivot_mean_job(spark: SparkSession, folder: str) -> DataFrame:
    return test_counts_by_outcome(read_table(spark, folder, "lab_tests"))


def rolling_mean_global(tests: DataFrame) -> DataFrame:
    """All tests per day across areas, with a 7-row mean over the one unkeyed series.

    The series is aggregated to one row per date first (partial aggregation),
    so the unpartitioned window sees one row per calendar day.
    """
    daily = tests.groupBy(F.col("test_date").alias("date")).agg(F.sum("number_of_tests").cast("long").alias("tests"))
    frame = Window.orderBy("date").rowsBetween(-6, Window.currentRow)
    mean = F.when(F.count("tests").over(frame) == 7, F.avg(F.col("tests").cast("double")).over(frame))
    return daily.withColumn("testsfilt7d", mean)


def rolling_mean_global_job(spark: SparkSession, folder: str) -> DataFrame:
    return rolling_mean_global(read_table(spark, folder, "lab_tests"))


def rename_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    """Source names mapped to output names; absent names (``Datum``) are ignored."""
    tests = read_table(spark, folder, "lab_tests")
    return tests.withColumnsRenamed({"test_date": "date", "number_of_tests": "tests", "Datum": "day"})


def drop_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "lab_tests").drop("replication_ts")


def derive_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    areas = read_table(spark, folder, "area_population").select("area_code", "population_thousands")
    areas = areas.withColumn("population", F.col("population_thousands") * 1000.0)
    return areas.withColumn("population_doubled", F.col("population") + F.col("population"))


# Reference SQL (DuckDB dialect) over tables registered under their own names.

WEEKLY_MORTALITY_SQL = """
WITH rows AS (
  SELECT line_no, year AS KJ, week, strptime(week_end, '%d.%m.%Y')::DATE AS Date, age_band AS Age, area_code,
    CASE WHEN trim(deaths) IN ('', '.') THEN NULL ELSE CAST(trim(deaths) AS DOUBLE) END AS deaths,
    expected, lower_bound, upper_bound
  FROM weekly_deaths
)
SELECT *, CASE WHEN count(deaths) OVER w = 12 THEN avg(deaths) OVER w END AS deathsfilt
FROM rows WINDOW w AS (PARTITION BY area_code, Age ORDER BY Date, line_no ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
"""

DEDUPE_KEEP_FIRST_SQL = """
SELECT * FROM weekly_deaths
QUALIFY row_number() OVER (PARTITION BY area_code, age_band, week_end ORDER BY line_no) = 1
"""

HEAD_ROWS_SQL = """
SELECT * FROM weekly_deaths ORDER BY line_no LIMIT 1460
"""

ANNUAL_MORTALITY_RATE_SQL = """
SELECT make_date(CAST(trim(year) AS INT), 1, 1) AS Date, area_code,
  CASE WHEN trim(deaths_total) IN ('', '...') THEN NULL ELSE CAST(trim(deaths_total) AS BIGINT) END AS Deaths,
  CASE WHEN trim(deaths_per_1k) IN ('', '...') THEN NULL ELSE CAST(trim(deaths_per_1k) AS DOUBLE) END AS DeathsPer1k,
  CASE WHEN trim(live_births) IN ('', '...') THEN NULL ELSE CAST(trim(live_births) AS BIGINT) END AS live_births
FROM yearly_deaths
"""

ANNUAL_POPULATION_SERIES_SQL = """
SELECT make_date(CAST(trim(year) AS INT), 1, 1) AS Date, area_code, population_total AS Population,
  population_male, population_female
FROM yearly_population
"""

UNION_APPEND_SQL = """
SELECT year, area_code, deaths_total, deaths_per_1k, live_births,
  NULL::BIGINT AS population_total, NULL::BIGINT AS population_male, NULL::BIGINT AS population_female
FROM yearly_deaths
UNION ALL
SELECT year, area_code, NULL, NULL, NULL, population_total, population_male, population_female FROM yearly_population
"""

PARSE_DATES_SQL = """
WITH texts AS (
  SELECT DISTINCT week_end AS text, 'd.M.yyyy' AS format FROM weekly_deaths
  UNION SELECT DISTINCT year, 'yyyy' FROM yearly_deaths
  UNION SELECT DISTINCT unnest(history).day, 'M/d/yy' FROM tracker_locations
)
SELECT text, format,
  CASE format
    WHEN 'd.M.yyyy' THEN try_strptime(text, '%d.%m.%Y')::DATE
    WHEN 'yyyy' THEN CASE WHEN regexp_full_match(text, '[0-9]{4}') THEN make_date(CAST(text AS INT), 1, 1) END
    ELSE CASE WHEN regexp_full_match(text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}')
      THEN try_strptime(split_part(text, '/', 1) || '/' || split_part(text, '/', 2) || '/20' || split_part(text, '/', 3), '%m/%d/%Y')::DATE END
  END AS date
FROM texts
"""

PIVOT_MEAN_SQL = """
SELECT area_code, test_date AS date,
  avg(CASE WHEN outcome = 'Negative' THEN number_of_tests END) AS Negative,
  avg(CASE WHEN outcome = 'Positive' THEN number_of_tests END) AS Positive
FROM lab_tests GROUP BY area_code, test_date
HAVING Negative IS NOT NULL OR Positive IS NOT NULL
"""

TEST_OUTCOMES_SQL = f"""
WITH wide AS ({PIVOT_MEAN_SQL}),
totals AS (
  SELECT area_code, date, Negative AS newtestednegative, Positive AS newtestedpositive, Negative + Positive AS newtested
  FROM wide
)
SELECT *,
  CASE WHEN count(newtested) OVER w = 7 THEN avg(newtested) OVER w END AS newtestedfilt7d,
  CASE WHEN count(newtestednegative) OVER w = 7 THEN avg(newtestednegative) OVER w END AS newtestednegativefilt7d,
  CASE WHEN count(newtestedpositive) OVER w = 7 THEN avg(newtestedpositive) OVER w END AS newtestedpositivefilt7d
FROM totals WINDOW w AS (PARTITION BY area_code ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""

ROLLING_MEAN_GLOBAL_SQL = """
WITH daily AS (SELECT test_date AS date, sum(number_of_tests)::BIGINT AS tests FROM lab_tests GROUP BY test_date)
SELECT *, CASE WHEN count(tests) OVER w = 7 THEN avg(tests) OVER w END AS testsfilt7d
FROM daily WINDOW w AS (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""

RENAME_COLUMNS_SQL = """
SELECT replication_ts, test_date AS date, area_code, outcome, number_of_tests AS tests FROM lab_tests
"""

DROP_COLUMNS_SQL = """
SELECT test_date, area_code, outcome, number_of_tests FROM lab_tests
"""

DERIVE_COLUMNS_SQL = """
SELECT area_code, population_thousands, population_thousands * 1000.0 AS population,
  population_thousands * 1000.0 + population_thousands * 1000.0 AS population_doubled
FROM area_population
"""
