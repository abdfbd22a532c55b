"""Regional daily indicators and the building blocks they are made of.

The regional feed holds one report row per area and date as published:
cumulative case counts plus hospital, ICU and ventilator occupancy, with
gaps, revisions, late arrivals and repeats.  A *series* is one area's rows
ordered by date and then ingestion time; rows equal in both are identical
copies, so the order is fully defined.  Repeats and revisions stay as rows.

The full indicator job computes, per series and over one layout
of the feed:

* gap-filled occupancy (linear in row position, last value carried forward),
* daily changes of the cumulative and gap-filled columns,
* per-100,000 rates using the area's population,
* full-window 7-row means.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseflow.functions.dates import truncate_to_second
from caseflow.functions.numbers import per_capita
from caseflow.operators.dimensions import code_list, lookup_join, semi_join
from caseflow.operators.keys import latest_revision
from caseflow.operators.series import (
    BLOCK_ROWS,
    POS,
    Layout,
    diff_expr,
    over_series,
    rolling_mean_expr,
    row_index,
    short_tasks,
)
from caseflow.session import scratch_path
from caseflow.sources.bucketed import BUCKETS, bucket_of, by_bucket, read_buckets, replace_buckets, touched_buckets
from caseflow.sources.tables import REGIONAL_DAILY, read_table
from caseflow.sources.versioned import has_tag, read_current, replace_table

KEYS = ["area_code"]
ORDER = ["date", "ingested_at"]
FEED_COLUMNS = [f.name for f in REGIONAL_DAILY.fields]
PER_100K = 100000.0
POP = "__population"
# Daily new cases per 100,000 from which an area is on alert, some 233 a week.
ALERT_INCIDENCE = 33.3

INTERPOLATED = {
    "current_hospInterp": "current_hosp",
    "current_icuInterp": "current_icu",
    "current_ventInterp": "current_vent",
}
CHANGES = {
    "new_conf": "ncumul_conf",
    "new_hosp2": "current_hospInterp",
    "new_icu2": "current_icuInterp",
    "new_vent2": "current_ventInterp",
}
RATES = {
    "new_confper100k": "new_conf",
    "current_hospper100k": "current_hosp",
    "current_icuper100k": "current_icu",
    "current_ventper100k": "current_vent",
    "current_hospInterpper100k": "current_hospInterp",
}
MEANS_7 = [
    "new_conf",
    "new_confper100k",
    "new_hosp",
    "new_hosp2",
    "new_icu2",
    "new_vent2",
    "current_hosp",
    "current_hospInterp",
    "current_icu",
    "current_vent",
]
INDICATOR_COLUMNS = (
    list(INTERPOLATED) + list(CHANGES) + list(RATES) + [f"{c}filt7d" for c in MEANS_7]
)


INDICATOR_TABLE = T.StructType([*REGIONAL_DAILY.fields, *(T.StructField(c, T.DoubleType()) for c in INDICATOR_COLUMNS)])


# So many areas fit every executor's memory, which saves shuffling the feed or the stored table to look them up.
BROADCAST_AREAS = 500_000


def area_populations(population: DataFrame) -> DataFrame:
    """(area_code, inhabitants): the area's population in persons."""
    areas = population.select("area_code", (F.col("population_thousands") * 1000.0).alias(POP))
    return F.broadcast(areas) if population.count() <= BROADCAST_AREAS else areas

# How many rows back a 7-row mean of a change looks.
HALO_ROWS = 7


def regional_indicators(daily: DataFrame, population: DataFrame, block_rows: int = BLOCK_ROWS, groups: tuple[Column, int] | None = None) -> DataFrame:
    """The 22 indicator columns appended to every feed row.

    Series of more than ``block_rows`` rows are cut into blocks, so no area, however
    hot, lands in one task.  Layers are computed in dependency order: fill,
    then changes, then rates, then means.  ``groups`` of areas are laid out
    together (see ``over_series``).
    """

    def layers(df: DataFrame, series: Layout) -> DataFrame:
        df = series.interpolate(df, INTERPOLATED)
        df = df.withColumns({out: diff_expr(KEYS, [], src, window=series.window) for out, src in CHANGES.items()})
        df = df.withColumns({out: per_capita(PER_100K, POP, src) for out, src in RATES.items()})
        return df.withColumns({f"{c}filt7d": rolling_mean_expr(KEYS, [], c, 7, window=series.window) for c in MEANS_7})

    df = lookup_join(daily, area_populations(population), "area_code", [POP])
    df = over_series(df, KEYS, ORDER, HALO_ROWS, layers, block_rows, groups)
    return df.select(*FEED_COLUMNS, *[F.col(c).cast("double") for c in INDICATOR_COLUMNS])


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "regional_daily")


def _population(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "area_population")


def regional_indicators_job(spark: SparkSession, folder: str, table_root: str | None = None) -> DataFrame:
    """Rebuild the stored regional indicator table from the landed feed.

    The table is replaced as a whole (a new committed version), so a rerun
    after an interrupted run produces the same table.  Returns the stored
    table as read back.
    """
    root = table_root or scratch_path(spark, "regional_indicators")
    replace_table(regional_indicators(_feed(spark, folder), _population(spark, folder)), root)
    return read_current(spark, root)


def read_regional_indicators(spark: SparkSession, table_root: str) -> DataFrame:
    """The indicator table that ``refresh_regional_indicators`` keeps."""
    return read_buckets(spark, table_root, INDICATOR_TABLE)


def refresh_regional_indicators(
    spark: SparkSession,
    table_root: str,
    new_rows: DataFrame,
    population: DataFrame,
    refresh_id: str | None = None,
) -> DataFrame:
    """Bring the stored indicator table up to date with newly arrived feed rows.

    The table is stored in buckets of areas, and only buckets with an area that
    received rows are read and written; the first refresh creates it.  In these
    buckets, areas with new rows are recomputed from their stored feed columns
    plus the new rows, and the others are carried over unchanged.  Indicators of
    an area depend only on that area's rows, so the result equals a full rebuild.

    An interrupted refresh leaves the old table in place and can simply be
    rerun.  Rerunning one that did commit under ``refresh_id`` changes nothing.
    """
    if refresh_id is not None and has_tag(spark, table_root, refresh_id):
        return read_regional_indicators(spark, table_root)
    new_rows = new_rows.select(*FEED_COLUMNS)
    touched = touched_buckets(new_rows, "area_code")
    stored = read_buckets(spark, table_root, INDICATOR_TABLE, only=touched)
    areas = new_rows.select(F.col("area_code").alias("__area")).distinct()
    if areas.count() <= BROADCAST_AREAS:
        areas = F.broadcast(areas)
    same_area = stored["area_code"].eqNullSafe(areas["__area"])
    affected = stored.join(areas, same_area, "left_semi").select(*FEED_COLUMNS)
    unaffected = stored.join(areas, same_area, "left_anti")
    # laid out by bucket before they grow by the indicators, these rows need no further shuffle
    recomputed = regional_indicators(affected.unionByName(new_rows), population, groups=(bucket_of("area_code"), BUCKETS))
    replace_buckets(by_bucket(unaffected, "area_code").unionByName(recomputed), table_root, "area_code", touched, tag=refresh_id)
    return read_regional_indicators(spark, table_root)


def _incidence(daily: DataFrame, population: DataFrame, block_rows: int) -> DataFrame:
    """Every report's new cases, their rate and its 7-row mean, with the report's position in its series."""
    reported = daily.where(F.col("area_code").isNotNull()).select("area_code", "date", "ingested_at", "ncumul_conf")

    def layers(df: DataFrame, series: Layout) -> DataFrame:
        df = df.withColumn("new_conf", diff_expr(KEYS, ORDER, "ncumul_conf", window=series.window))
        df = df.withColumn("new_confper100k", per_capita(PER_100K, POP, "new_conf"))
        return df.withColumn("new_confper100kfilt7d", rolling_mean_expr(KEYS, ORDER, "new_confper100k", 7, window=series.window))

    df = lookup_join(reported, area_populations(population), "area_code", [POP])
    return over_series(df, KEYS, ORDER, HALO_ROWS, layers, block_rows)


def regional_incidence_7d(daily: DataFrame, population: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The headline figure: 7-row mean of new cases per 100,000 per area and report."""
    df = _incidence(daily, population, block_rows)
    return df.select("area_code", "date", "ingested_at", "new_conf", "new_confper100k", "new_confper100kfilt7d")


def regional_incidence_7d_job(spark: SparkSession, folder: str) -> DataFrame:
    return regional_incidence_7d(_feed(spark, folder), _population(spark, folder))


def incidence_alerts(daily: DataFrame, population: DataFrame, limit: float = ALERT_INCIDENCE, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Stretches of reports in which an area's headline incidence stays at or above ``limit``.

    Per area and date the report ingested last counts (of copies, the last in
    the series).  A lower or unknown value ends a stretch, a day without a
    report doesn't.  ``ongoing`` is true if the area's last report belongs to it.
    """
    headline = _incidence(daily, population, block_rows)
    daily_value = headline.groupBy("area_code", "date").agg(F.max_by("new_confper100kfilt7d", POS).alias("value"))
    # one row for each calendar day of an area
    area = Window.partitionBy("area_code")
    high = F.coalesce(F.col("value") >= limit, F.lit(False))
    marked = daily_value.withColumns({
        "high": high,
        "stretch": F.count_if(~high).over(area.orderBy("date")),
        "last_date": F.max("date").over(area),
    })
    return marked.where("high").groupBy("area_code", "stretch").agg(
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        F.count(F.lit(1)).alias("reports"),
        F.max("value").alias("peak"),
        (F.max("date") == F.max("last_date")).alias("ongoing"),
    ).drop("stretch")


def incidence_alerts_job(spark: SparkSession, folder: str, limit: float = ALERT_INCIDENCE) -> DataFrame:
    return incidence_alerts(_feed(spark, folder), _population(spark, folder), limit)


def _with_series(spark: SparkSession, folder: str, column: str, halo: int, layers: Callable[[DataFrame, Layout], DataFrame], block_rows: int) -> DataFrame:
    """The feed's (area, date, ingestion) rows with ``column`` and what ``layers`` adds."""
    df = _feed(spark, folder).select("area_code", "date", "ingested_at", column)
    return over_series(df, KEYS, ORDER, halo, layers, block_rows).drop(POS)


def series_diff_job(spark: SparkSession, folder: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Daily new cases per area from the cumulative case count."""

    def layers(df: DataFrame, series: Layout) -> DataFrame:
        return df.withColumn("new_conf", diff_expr(KEYS, ORDER, "ncumul_conf", window=series.window))

    return _with_series(spark, folder, "ncumul_conf", 1, layers, block_rows)


def rolling_mean_job(spark: SparkSession, folder: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Trailing 3, 7 and 14-row means of hospital occupancy per area."""

    def layers(df: DataFrame, series: Layout) -> DataFrame:
        return df.withColumns({f"current_hospfilt{n}d": rolling_mean_expr(KEYS, ORDER, "current_hosp", n, window=series.window) for n in (3, 7, 14)})

    return _with_series(spark, folder, "current_hosp", 13, layers, block_rows)


def interpolate_linear_job(spark: SparkSession, folder: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Gap-filled hospital occupancy per area."""

    def layers(df: DataFrame, series: Layout) -> DataFrame:
        return series.interpolate(df, {"current_hospInterp": "current_hosp"})

    return _with_series(spark, folder, "current_hosp", 0, layers, block_rows)


def running_total_job(spark: SparkSession, folder: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Cumulative new hospitalisations per area."""

    def layers(df: DataFrame, series: Layout) -> DataFrame:
        return series.running_total(df, "new_hosp", "cumul_new_hosp")

    df = _with_series(spark, folder, "new_hosp", 0, layers, block_rows)
    return df.withColumn("cumul_new_hosp", F.col("cumul_new_hosp").cast("double"))


def per_capita_rate_job(spark: SparkSession, folder: str) -> DataFrame:
    """Hospital occupancy per 100,000 inhabitants of the area."""
    df = _feed(spark, folder).select("area_code", "date", "ingested_at", "current_hosp")
    df = lookup_join(df, area_populations(_population(spark, folder)), "area_code", [POP])
    return df.select(
        "area_code", "date", "ingested_at", "current_hosp",
        per_capita(PER_100K, POP, "current_hosp").alias("current_hospper100k"),
    )


def lookup_join_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every feed row with its area's population and name."""
    df = lookup_join(_feed(spark, folder), _population(spark, folder), "area_code", ["population_thousands", "area_name"])
    return df.select(*FEED_COLUMNS, "population_thousands", "area_name")


def filter_in_list(daily: DataFrame, wanted: DataFrame) -> DataFrame:
    """Feed rows whose country code is in the wanted list (exact match after normalising the list)."""
    codes = wanted.select(F.col("alpha2").alias("country_code"))
    return semi_join(daily, codes, "country_code")


def filter_in_list_job(spark: SparkSession, folder: str, wanted) -> DataFrame:
    return filter_in_list(_feed(spark, folder), code_list(spark, wanted))


def semi_join_job(spark: SparkSession, folder: str) -> DataFrame:
    """Areas of the population table that actually report in the feed."""
    return semi_join(_population(spark, folder), _feed(spark, folder).select("area_code"), "area_code")


def row_index_job(spark: SparkSession, folder: str) -> DataFrame:
    """The feed numbered from 0 by date, area (missing last) and ingestion time."""
    order = [F.col("date").asc_nulls_last(), F.col("area_code").asc_nulls_last(), F.col("ingested_at").asc_nulls_last()]
    return row_index(_feed(spark, folder), order).select(*FEED_COLUMNS, "index")


def truncate_to_second_job(spark: SparkSession, folder: str) -> DataFrame:
    df = _feed(spark, folder).select("area_code", "date", "ingested_at")
    return df.withColumn("ingested_second", truncate_to_second("ingested_at"))


def latest_regional_revision(daily: DataFrame) -> DataFrame:
    """Current state of the feed: the latest ingested report per area and date."""
    reported = daily.where(F.col("area_code").isNotNull())
    return latest_revision(reported, ["area_code", "date"], "ingested_at", count_as="revisions")


def latest_regional_revision_job(spark: SparkSession, folder: str) -> DataFrame:
    return latest_regional_revision(_feed(spark, folder))


def regional_population_misses(daily: DataFrame, population: DataFrame) -> DataFrame:
    """Reporting areas whose per-capita rates are NULL, with the reason and row count."""
    reports = daily.where(F.col("area_code").isNotNull()).groupBy("area_code").agg(F.count(F.lit(1)).alias("report_rows"))
    pops = population.select("area_code", "population_thousands", F.lit(True).alias("__listed"))
    joined = reports.join(pops, "area_code", "left")
    reason = (
        F.when(F.col("__listed").isNull(), "missing")
        .when(F.col("population_thousands").isNull(), "null")
        .when(F.col("population_thousands") == 0, "zero")
    )
    return joined.select("area_code", reason.alias("reason"), F.col("report_rows").cast("long")).where(F.col("reason").isNotNull())


def regional_population_misses_job(spark: SparkSession, folder: str) -> DataFrame:
    return regional_population_misses(_feed(spark, folder), _population(spark, folder))


def regional_feed_quality(daily: DataFrame) -> DataFrame:
    """Per-area feed health, as aggregations that shrink at every step.

    Copies collapse first (reports equal in area, date and ingestion time), then
    reports per area and date, then areas.  The first two work on one layout by area
    and date, so a hot area is spread over many tasks.
    """
    daily = short_tasks(daily.select("area_code", "date", "ingested_at", "current_hosp"), ["area_code", "date"])
    late = F.col("ingested_at") >= (F.col("date").cast("timestamp_ntz") + F.expr("INTERVAL 2 DAYS"))
    distinct_rows = daily.groupBy("area_code", "date", "ingested_at").agg(F.count(F.lit(1)).alias("n"), F.any_value("current_hosp").alias("current_hosp"))
    per_report = distinct_rows.groupBy("area_code", "date").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count("ingested_at").alias("versions"),
        F.sum(F.when(late, F.col("n")).otherwise(0)).alias("late_rows"),
        F.sum(F.when(F.col("current_hosp").isNull(), F.col("n")).otherwise(0)).alias("null_hosp_rows"),
    )
    per_area = per_report.groupBy("area_code").agg(
        F.sum("rows").alias("rows"),
        F.count("date").alias("dates"),
        (F.sum("rows") - F.sum("distinct_rows")).alias("repeated_rows"),
        F.sum(F.when(F.col("versions") > 1, 1).otherwise(0)).alias("revised_dates"),
        F.sum("late_rows").alias("late_rows"),
        F.sum("null_hosp_rows").alias("null_hosp_rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    counts = ["rows", "dates", "repeated_rows", "revised_dates", "late_rows", "null_hosp_rows"]
    return per_area.select("area_code", *[F.col(c).cast("long") for c in counts], "first_date", "last_date")


def regional_feed_quality_job(spark: SparkSession, folder: str) -> DataFrame:
    return regional_feed_quality(_feed(spark, folder))


def approx_incidence_quantiles(daily: DataFrame, population: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per date: how many areas have a 7-row incidence, and its approximate median and 90th percentile.

    ``percentile_approx`` keeps a mergeable quantile sketch per date, so the
    spread is computed with partial aggregation; rank error is at most
    ``n / accuracy``.
    """
    values = regional_incidence_7d(daily, population).where(F.col("new_confper100kfilt7d").isNotNull())
    v = F.col("new_confper100kfilt7d")
    return values.groupBy("date").agg(
        F.count(v).alias("n"),
        F.percentile_approx(v, 0.5, accuracy).alias("p50"),
        F.percentile_approx(v, 0.9, accuracy).alias("p90"),
    )


def approx_incidence_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_incidence_quantiles(_feed(spark, folder), _population(spark, folder))


def approx_reporting_areas(daily: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct reporting areas per date (HyperLogLog++ sketch)."""
    return daily.groupBy("date").agg(F.approx_count_distinct("area_code", rsd).cast("long").alias("areas"))


def approx_reporting_areas_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_reporting_areas(_feed(spark, folder))


def regional_weekly_incidence(daily: DataFrame, population: DataFrame) -> DataFrame:
    """New cases over the last 7 calendar days per 100,000, per area and report date.

    Works on the current state of the feed (latest revision per area and
    date).  The figure is the day's total less the total 7 days earlier.  If
    that day has no total, it is interpolated by date between the nearest
    known ones.  NULL when the day itself or everything that early is unknown.
    """
    reported = daily.where(F.col("area_code").isNotNull()).select("area_code", "date", "ingested_at", "ncumul_conf")
    current = latest_revision(reported, ["area_code", "date"], "ingested_at").drop("ingested_at")
    df = lookup_join(current, area_populations(population), "area_code", [POP])
    day = F.unix_date("date")
    by_day = Window.partitionBy("area_code").orderBy(day)
    known = F.when(F.col("ncumul_conf").isNotNull(), F.struct(day.alias("d"), F.col("ncumul_conf").alias("v")))
    df = df.withColumns({
        "before": F.last(known, ignorenulls=True).over(by_day.rangeBetween(Window.unboundedPreceding, -7)),
        "after": F.first(known, ignorenulls=True).over(by_day.rangeBetween(-7, Window.currentRow)),
    })
    share = (day - 7 - F.col("before.d")) / (F.col("after.d") - F.col("before.d"))
    earlier = F.when(F.col("before.d") == day - 7, F.col("before.v")).otherwise(F.col("before.v") + (F.col("after.v") - F.col("before.v")) * share)
    df = df.withColumn("new_conf_7days", F.col("ncumul_conf") - earlier)
    return df.select("area_code", "date", "new_conf_7days", per_capita(PER_100K, POP, "new_conf_7days").alias("incidence_7days_per100k"))


def regional_weekly_incidence_job(spark: SparkSession, folder: str) -> DataFrame:
    return regional_weekly_incidence(_feed(spark, folder), _population(spark, folder))


def country_hospital_load(daily: DataFrame) -> DataFrame:
    """Daily hospital, ICU and ventilator occupancy summed over each country's areas.

    Uses the latest revision of each area's report; an area counts towards
    a measure only where it reported a value.
    """
    reported = daily.where(F.col("area_code").isNotNull()).select("area_code", "country_code", "date", "ingested_at", "current_hosp", "current_icu", "current_vent")
    current = latest_revision(reported, ["area_code", "date"], "ingested_at").where(F.col("country_code").isNotNull())
    return current.groupBy("country_code", "date").agg(
        F.count(F.lit(1)).alias("reporting_areas"),
        F.sum("current_hosp").alias("current_hosp"),
        F.count("current_hosp").alias("hosp_areas"),
        F.sum("current_icu").alias("current_icu"),
        F.count("current_icu").alias("icu_areas"),
        F.sum("current_vent").alias("current_vent"),
        F.count("current_vent").alias("vent_areas"),
    )


def country_hospital_load_job(spark: SparkSession, folder: str) -> DataFrame:
    return country_hospital_load(_feed(spark, folder))


def area_reporting_lag(daily: DataFrame, accuracy: int = 10000) -> DataFrame:
    """How late each area's reports arrive: delay from the start of the report date to ingestion.

    Per area: rows, approximate median and 90th percentile of the delay in
    hours (rank error at most rows / ``accuracy``), the largest delay, and
    how many rows arrived 2 days or more after the start of their date.
    Quantile sketches merge across tasks, so a hot area is aggregated
    partially before the shuffle.
    """
    reported = daily.where(F.col("area_code").isNotNull())
    hours = F.expr("timestampdiff(MICROSECOND, CAST(date AS TIMESTAMP_NTZ), ingested_at)") / 3.6e9
    delays = reported.select("area_code", hours.alias("delay_hours"))
    return delays.groupBy("area_code").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("delay_hours", 0.5, accuracy).alias("p50_delay_hours"),
        F.percentile_approx("delay_hours", 0.9, accuracy).alias("p90_delay_hours"),
        F.max("delay_hours").alias("max_delay_hours"),
        F.sum(F.when(F.col("delay_hours") >= 48, 1).otherwise(0)).cast("long").alias("late_rows"),
    )


def area_reporting_lag_job(spark: SparkSession, folder: str) -> DataFrame:
    return area_reporting_lag(_feed(spark, folder))


# Reference SQL (DuckDB dialect) stating what the jobs above return, over
# tables registered under their own names.

REGIONAL_INCIDENCE_7D_SQL = """
WITH base AS (
  SELECT d.area_code, d.date, d.ingested_at, d.ncumul_conf, p.population_thousands * 1000.0 AS pop
  FROM regional_daily d LEFT JOIN area_population p ON d.area_code = p.area_code
  WHERE d.area_code IS NOT NULL
), diffs AS (
  SELECT *, coalesce(ncumul_conf - lag(ncumul_conf) OVER w, 0.0) AS new_conf
  FROM base WINDOW w AS (PARTITION BY area_code ORDER BY date, ingested_at)
), rates AS (
  SELECT *, CASE WHEN pop IS NULL OR pop = 0 THEN NULL ELSE (100000.0 / pop) * new_conf END AS new_confper100k
  FROM diffs
)
SELECT area_code, date, ingested_at, new_conf, new_confper100k,
  CASE WHEN count(new_confper100k) OVER f = 7 THEN avg(new_confper100k) OVER f END AS new_confper100kfilt7d
FROM rates
WINDOW f AS (PARTITION BY area_code ORDER BY date, ingested_at ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""

INCIDENCE_ALERTS_SQL = f"""
WITH base AS (
  SELECT d.area_code, d.date, d.ncumul_conf, p.population_thousands * 1000.0 AS pop,
    row_number() OVER (PARTITION BY d.area_code ORDER BY d.date, d.ingested_at) AS position
  FROM regional_daily d LEFT JOIN area_population p ON d.area_code = p.area_code WHERE d.area_code IS NOT NULL
), rates AS (
  SELECT *, CASE WHEN pop <> 0 THEN (100000.0 / pop) * coalesce(ncumul_conf - lag(ncumul_conf) OVER w, 0.0) END AS rate
  FROM base WINDOW w AS (PARTITION BY area_code ORDER BY position)
), headline AS (
  SELECT *, CASE WHEN count(rate) OVER f = 7 THEN avg(rate) OVER f END AS mean
  FROM rates WINDOW f AS (PARTITION BY area_code ORDER BY position ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
), counted AS (
  SELECT area_code, date, arg_max({{'v': mean}}, position).v AS value FROM headline GROUP BY area_code, date
), marked AS (
  SELECT *, coalesce(value >= {ALERT_INCIDENCE}, false) AS high, max(date) OVER (PARTITION BY area_code) AS last_date,
    count(*) FILTER (NOT coalesce(value >= {ALERT_INCIDENCE}, false)) OVER (PARTITION BY area_code ORDER BY date) AS stretch
  FROM counted
)
SELECT area_code, min(date) AS start_date, max(date) AS end_date, count(*)::BIGINT AS reports, max(value) AS peak,
  max(date) = max(last_date) AS ongoing
FROM marked WHERE high GROUP BY area_code, stretch
"""

SERIES_DIFF_SQL = """
SELECT area_code, date, ingested_at, ncumul_conf,
  CASE WHEN area_code IS NOT NULL THEN coalesce(ncumul_conf - lag(ncumul_conf) OVER w, 0.0) END AS new_conf
FROM regional_daily WINDOW w AS (PARTITION BY area_code ORDER BY date, ingested_at)
"""

ROLLING_MEAN_SQL = """
SELECT area_code, date, ingested_at, current_hosp,
  CASE WHEN area_code IS NOT NULL AND count(current_hosp) OVER w3 = 3 THEN avg(current_hosp) OVER w3 END AS current_hospfilt3d,
  CASE WHEN area_code IS NOT NULL AND count(current_hosp) OVER w7 = 7 THEN avg(current_hosp) OVER w7 END AS current_hospfilt7d,
  CASE WHEN area_code IS NOT NULL AND count(current_hosp) OVER w14 = 14 THEN avg(current_hosp) OVER w14 END AS current_hospfilt14d
FROM regional_daily
WINDOW w3 AS (PARTITION BY area_code ORDER BY date, ingested_at ROWS BETWEEN 2 PRECEDING AND CURRENT ROW),
       w7 AS (PARTITION BY area_code ORDER BY date, ingested_at ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
       w14 AS (PARTITION BY area_code ORDER BY date, ingested_at ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
"""

INTERPOLATE_LINEAR_SQL = """
WITH pos AS (
  SELECT area_code, date, ingested_at, current_hosp,
    row_number() OVER (PARTITION BY area_code ORDER BY date, ingested_at) AS p
  FROM regional_daily
), around AS (
  SELECT *,
    last_value(CASE WHEN current_hosp IS NOT NULL THEN p END IGNORE NULLS) OVER wa AS p0,
    last_value(current_hosp IGNORE NULLS) OVER wa AS v0,
    last_value(CASE WHEN current_hosp IS NOT NULL THEN p END IGNORE NULLS) OVER wd AS p1,
    last_value(current_hosp IGNORE NULLS) OVER wd AS v1
  FROM pos
  WINDOW wa AS (PARTITION BY area_code ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         wd AS (PARTITION BY area_code ORDER BY p DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT area_code, date, ingested_at, current_hosp,
  CASE WHEN area_code IS NULL THEN NULL
       WHEN current_hosp IS NOT NULL THEN current_hosp
       WHEN p0 IS NOT NULL AND p1 IS NOT NULL THEN v0 + (v1 - v0) * (p - p0) / (p1 - p0)
       WHEN p0 IS NOT NULL THEN v0 END AS current_hospInterp
FROM around
"""

RUNNING_TOTAL_SQL = """
SELECT area_code, date, ingested_at, new_hosp,
  CASE WHEN area_code IS NOT NULL THEN sum(coalesce(new_hosp, 0.0)) OVER w END AS cumul_new_hosp
FROM regional_daily
WINDOW w AS (PARTITION BY area_code ORDER BY date, ingested_at ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

PER_CAPITA_RATE_SQL = """
SELECT d.area_code, d.date, d.ingested_at, d.current_hosp,
  CASE WHEN p.population_thousands IS NULL OR p.population_thousands = 0 THEN NULL
       ELSE (100000.0 / (p.population_thousands * 1000.0)) * d.current_hosp END AS current_hospper100k
FROM regional_daily d LEFT JOIN area_population p ON d.area_code = p.area_code
"""

LOOKUP_JOIN_SQL = """
SELECT d.*, p.population_thousands, p.area_name
FROM regional_daily d LEFT JOIN area_population p ON d.area_code = p.area_code
"""

SEMI_JOIN_SQL = """
SELECT * FROM area_population p
WHERE EXISTS (SELECT 1 FROM regional_daily d WHERE d.area_code = p.area_code)
"""

ROW_INDEX_SQL = """
SELECT *, (row_number() OVER (ORDER BY date, area_code NULLS LAST, ingested_at) - 1) AS index
FROM regional_daily
"""

TRUNCATE_TO_SECOND_SQL = """
SELECT area_code, date, ingested_at, date_trunc('second', ingested_at) AS ingested_second FROM regional_daily
"""

LATEST_REGIONAL_REVISION_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY area_code, date ORDER BY ingested_at DESC) AS rn,
    count(DISTINCT ingested_at) OVER (PARTITION BY area_code, date) AS revisions
  FROM regional_daily WHERE area_code IS NOT NULL
)
SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1
"""

REGIONAL_POPULATION_MISSES_SQL = """
SELECT d.area_code,
  CASE WHEN NOT EXISTS (SELECT 1 FROM area_population p WHERE p.area_code = d.area_code) THEN 'missing'
       WHEN any_value(p.population_thousands) IS NULL THEN 'null' ELSE 'zero' END AS reason,
  count(*)::BIGINT AS report_rows
FROM regional_daily d LEFT JOIN area_population p ON d.area_code = p.area_code
WHERE d.area_code IS NOT NULL AND (p.area_code IS NULL OR p.population_thousands IS NULL OR p.population_thousands = 0)
GROUP BY d.area_code
"""

REGIONAL_FEED_QUALITY_SQL = """
WITH per_date AS (
  SELECT area_code, date, count(DISTINCT ingested_at) AS versions FROM regional_daily GROUP BY ALL
), distinct_rows AS (
  SELECT area_code, count(*) AS n FROM (SELECT DISTINCT * FROM regional_daily) GROUP BY area_code
)
SELECT r.area_code,
  count(*)::BIGINT AS rows,
  count(DISTINCT r.date)::BIGINT AS dates,
  (count(*) - any_value(dr.n))::BIGINT AS repeated_rows,
  (SELECT count(*) FROM per_date p WHERE p.area_code IS NOT DISTINCT FROM r.area_code AND p.versions > 1)::BIGINT AS revised_dates,
  sum(CASE WHEN r.ingested_at >= CAST(r.date AS TIMESTAMP) + INTERVAL 2 DAY THEN 1 ELSE 0 END)::BIGINT AS late_rows,
  sum(CASE WHEN r.current_hosp IS NULL THEN 1 ELSE 0 END)::BIGINT AS null_hosp_rows,
  min(r.date) AS first_date, max(r.date) AS last_date
FROM regional_daily r JOIN distinct_rows dr ON dr.area_code IS NOT DISTINCT FROM r.area_code
GROUP BY r.area_code
"""

FILTER_IN_LIST_TEMPLATE_SQL = """
SELECT * FROM regional_daily WHERE country_code IN ({codes})
"""


def _indicators_sql() -> str:
    ordered = "PARTITION BY area_code ORDER BY pos"
    around = ",\n    ".join(
        f"last_value(CASE WHEN {s} IS NOT NULL THEN pos END IGNORE NULLS) OVER wa AS {t}_p0, "
        f"last_value({s} IGNORE NULLS) OVER wa AS {t}_v0, "
        f"last_value(CASE WHEN {s} IS NOT NULL THEN pos END IGNORE NULLS) OVER wd AS {t}_p1, "
        f"last_value({s} IGNORE NULLS) OVER wd AS {t}_v1"
        for t, s in INTERPOLATED.items()
    )
    filled = ",\n    ".join(
        f"CASE WHEN area_code IS NULL THEN NULL WHEN {s} IS NOT NULL THEN {s} "
        f"WHEN {t}_p0 IS NOT NULL AND {t}_p1 IS NOT NULL THEN {t}_v0 + ({t}_v1 - {t}_v0) * (pos - {t}_p0) / ({t}_p1 - {t}_p0) "
        f"WHEN {t}_p0 IS NOT NULL THEN {t}_v0 END AS {t}"
        for t, s in INTERPOLATED.items()
    )
    changes = ",\n    ".join(
        f"CASE WHEN area_code IS NOT NULL THEN coalesce({s} - lag({s}) OVER w, 0.0) END AS {t}"
        for t, s in CHANGES.items()
    )
    rates = ",\n    ".join(
        f"CASE WHEN pop IS NULL OR pop = 0 THEN NULL ELSE (100000.0 / pop) * {s} END AS {t}" for t, s in RATES.items()
    )
    means = ",\n  ".join(
        f"CASE WHEN area_code IS NOT NULL AND count({c}) OVER f = 7 THEN avg({c}) OVER f END AS {c}filt7d"
        for c in MEANS_7
    )
    feed = ", ".join(FEED_COLUMNS)
    derived = ", ".join(list(INTERPOLATED) + list(CHANGES) + list(RATES))
    return f"""
WITH base AS (
  SELECT d.*, pp.population_thousands * 1000.0 AS pop,
    row_number() OVER (PARTITION BY d.area_code ORDER BY d.date, d.ingested_at) AS pos
  FROM regional_daily d LEFT JOIN area_population pp ON d.area_code = pp.area_code
), around AS (
  SELECT *,
    {around}
  FROM base
  WINDOW wa AS (PARTITION BY area_code ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         wd AS (PARTITION BY area_code ORDER BY pos DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), filled AS (
  SELECT {feed}, pop, pos,
    {filled}
  FROM around
), changes AS (
  SELECT *,
    {changes}
  FROM filled WINDOW w AS ({ordered})
), rates AS (
  SELECT *,
    {rates}
  FROM changes
)
SELECT {feed}, {derived},
  {means}
FROM rates
WINDOW f AS ({ordered} ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""


REGIONAL_INDICATORS_SQL = _indicators_sql()

REGIONAL_WEEKLY_INCIDENCE_SQL = """
WITH current AS (
  SELECT area_code, date, ncumul_conf FROM regional_daily WHERE area_code IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY area_code, date ORDER BY ingested_at DESC) = 1
), known AS (
  SELECT * FROM current WHERE ncumul_conf IS NOT NULL
), ends AS (
  SELECT c.*, c.date - 7 AS d,
    (SELECT max(k.date) FROM known k WHERE k.area_code = c.area_code AND k.date <= c.date - 7) AS d0,
    (SELECT min(k.date) FROM known k WHERE k.area_code = c.area_code AND k.date >= c.date - 7) AS d1
  FROM current c
), weeks AS (
  SELECT e.area_code, e.date, e.ncumul_conf - CASE WHEN e.d0 = e.d THEN a.ncumul_conf
    ELSE a.ncumul_conf + (b.ncumul_conf - a.ncumul_conf) * ((e.d - e.d0) / (e.d1 - e.d0)) END AS new_conf_7days
  FROM ends e LEFT JOIN known a ON a.area_code = e.area_code AND a.date = e.d0
    LEFT JOIN known b ON b.area_code = e.area_code AND b.date = e.d1
)
SELECT w.area_code, date, new_conf_7days,
  CASE WHEN population_thousands = 0 THEN NULL ELSE (100000.0 / (population_thousands * 1000.0)) * new_conf_7days END AS incidence_7days_per100k
FROM weeks w LEFT JOIN area_population p ON w.area_code = p.area_code
"""

COUNTRY_HOSPITAL_LOAD_SQL = """
WITH current AS (
  SELECT * FROM regional_daily WHERE area_code IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY area_code, date ORDER BY ingested_at DESC) = 1
)
SELECT country_code, date, count(*)::BIGINT AS reporting_areas,
  sum(current_hosp) AS current_hosp, count(current_hosp)::BIGINT AS hosp_areas,
  sum(current_icu) AS current_icu, count(current_icu)::BIGINT AS icu_areas,
  sum(current_vent) AS current_vent, count(current_vent)::BIGINT AS vent_areas
FROM current WHERE country_code IS NOT NULL GROUP BY country_code, date
"""
