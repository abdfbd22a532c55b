"""Country-level jobs over the case tracker, the knowledge base and the code list.

The case tracker publishes, per metric (``confirmed``, ``deaths``), a list of
locations with a cumulative history keyed by ``M/D/YY`` day.  Whole-country
entries have an empty province; when a country appears twice, the later
entry in the document wins.  Country series are the paired confirmed and
deaths totals of those entries, with derived per-million rates, changes and
3, 7 and 14-row means.

A national daily-deaths workbook can correct a country's deaths: its running
total replaces the tracker's deaths in a *clone* series stored under the code
``<alpha2>2``, which keeps the original country's population for rates.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caseflow.functions.dates import ISO_DATE, parse_date
from caseflow.functions.numbers import per_capita, strict_number
from caseflow.operators.dimensions import code_list, lookup_join, translate_codes, wanted_alpha3
from caseflow.operators.graph import countries_with_city, population_dimension, triple_pattern_join
from caseflow.operators.keys import keep_last
from caseflow.operators.reshape import (
    align_series,
    clone_series,
    explode_history,
    history_by_day,
    keep_around_falls,
    overlaid_value,
    overlay_facts,
    overlay_series,
    sheet_running_total,
)
from caseflow.operators.series import diff_expr, rolling_mean_expr
from caseflow.operators.sheets import daily_sheet_rows
from caseflow.session import scratch_path
from caseflow.sources.tables import read_table
from caseflow.sources.versioned import read_current, replace_table

DAILY_DEATHS_SHEET = "daily_deaths"
PER_MILLION = 1000000.0
MEAN_SIZES = (3, 7, 14)
LOCATION = ["country_code", "province"]


def _tracker(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "tracker_locations")


def _codes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "country_codes")


def _claims(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "kb_claims")


def _sheets(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "overlay_sheets")


# -- tracker entries ---------------------------------------------------------


def whole_country_entries(tracker: DataFrame, *columns: str) -> DataFrame:
    """One whole-country entry per (metric, country_code): the last in the document, with ``columns``."""
    top = tracker.where(F.col("province") == "").select("metric", "country_code", *columns, "doc_pos")
    return keep_last(top, ["metric", "country_code"], "doc_pos")


def latest_entries(tracker: DataFrame) -> DataFrame:
    """One entry per (metric, country_code, province): the last in the document, with its history."""
    return keep_last(tracker.select("metric", *LOCATION, "doc_pos", "history"), ["metric", *LOCATION], "doc_pos")


def filter_top_level(tracker: DataFrame, wanted: DataFrame) -> DataFrame:
    """Whole-country entries of wanted countries (exact code match after normalising the list)."""
    codes = wanted.select(F.col("alpha2").alias("country_code"))
    top = tracker.where(F.col("province") == "")
    return top.join(codes, "country_code", "left_semi").select("doc_pos", "metric", "country_code", "country", "province")


def base_series(tracker: DataFrame, wanted: DataFrame) -> DataFrame:
    """Paired daily totals per wanted country: (country_code, alpha3, date, confirmed, deaths).

    ``wanted`` holds (alpha2, alpha3) of the wanted countries.
    """
    codes = wanted.select(F.col("alpha2").alias("country_code"), "alpha3")
    # unwanted histories go before the rest is compared and shuffled
    tracker = tracker.join(codes.select("country_code").distinct(), "country_code", "left_semi")
    entries = whole_country_entries(tracker, "history").join(codes, "country_code")
    paired = align_series(entries.select("metric", "country_code", "alpha3", "history"), ["country_code", "alpha3"])
    return paired.select("country_code", "alpha3", "date", "confirmed", "deaths")


# -- workbook overlay --------------------------------------------------------


def book_country(book_col: str = "book"):
    """The three-letter code naming a workbook's folder."""
    return F.regexp_extract(F.col(book_col), r"([^/]+)/[^/]*$", 1)


def overlay_totals(sheets: DataFrame) -> DataFrame:
    """Running death totals per workbook: (alpha3, row_no, date, total)."""
    totals = sheet_running_total(daily_sheet_rows(sheets, DAILY_DEATHS_SHEET), "book", "row_no", "deaths")
    return totals.select(book_country().alias("alpha3"), "book", "row_no", "date", "total")


def corrected_death_series(base: DataFrame, sheets: DataFrame) -> DataFrame:
    """Clone rows of base countries that have a workbook, deaths replaced by its running total.

    Columns: countrycode (alpha2 + '2'), country_code_for_pop (original
    alpha3), date, confirmed, deaths.
    """
    overlay = overlay_totals(sheets).select("alpha3", "row_no", "date", "total")
    books = sheets.select(book_country().alias("alpha3")).distinct()
    with_book = base.join(books, "alpha3", "left_semi")
    corrected = overlay_series(with_book, overlay, ["alpha3"], "date", "deaths", "__overlaid")
    return corrected.select(
        F.concat(F.upper(F.col("country_code")), F.lit("2")).alias("countrycode"),
        F.col("alpha3").alias("country_code_for_pop"),
        "date",
        "confirmed",
        F.col("__overlaid").alias("deaths"),
    )


def overlay_countries(codes: DataFrame, sheets: DataFrame) -> DataFrame:
    """(alpha2, alpha3) of countries whose code names a workbook folder."""
    books = sheets.select(book_country().alias("alpha3")).distinct()
    return codes.select("alpha2", "alpha3").join(books, "alpha3", "inner")


def overlay_series_table(tracker: DataFrame, codes: DataFrame, sheets: DataFrame) -> DataFrame:
    """Tracker deaths of overlay countries beside the workbook's carried-forward total."""
    countries = overlay_countries(codes, sheets)
    deaths = whole_country_entries(tracker.where(F.col("metric") == "deaths"), "history")
    deaths = deaths.join(countries.select(F.col("alpha2").alias("country_code"), "alpha3"), "country_code", "inner")
    days = history_by_day(deaths.select("country_code", "alpha3", "history"), ["country_code", "alpha3"])
    overlay = overlay_totals(sheets).select("alpha3", "row_no", "date", "total")
    out = overlay_series(days.withColumnRenamed("total", "base_deaths"), overlay, ["alpha3"], "date", "base_deaths", "overlaid")
    return out.select("country_code", "date", F.col("base_deaths").cast("long"), "overlaid")


def clone_series_table(tracker: DataFrame, codes: DataFrame, sheets: DataFrame) -> DataFrame:
    """All tracker entries plus a '<alpha2>2' copy of each overlay country's whole-country entries."""
    cols = ["doc_pos", "metric", "country_code", "pop_code", "province", "history"]
    originals = tracker.withColumn("pop_code", F.col("country_code")).select(*cols)
    countries = overlay_countries(codes, sheets).select(F.col("alpha2").alias("country_code"))
    chosen = whole_country_entries(tracker.join(countries, "country_code", "left_semi"), "province", "history")
    selected = chosen.select(
        "doc_pos",
        "metric",
        F.col("country_code").alias("pop_code"),
        "province",
        "history",
        F.concat(F.col("country_code"), F.lit("2")).alias("__clone_code"),
    )
    return clone_series(originals, "country_code", selected, "__clone_code")


# -- indicators --------------------------------------------------------------


def country_indicators(series: DataFrame, population: DataFrame) -> DataFrame:
    """Per-million rates, changes and 3/7/14-row means per country series.

    ``series`` holds (countrycode, country_code_for_pop, date, confirmed,
    deaths); ``population`` is the population dimension.
    """
    pops = population.select(F.col("countrycode").alias("country_code_for_pop"), F.col("population").alias("__pop"))
    df = lookup_join(series, pops, "country_code_for_pop", ["__pop"])
    keys, order = ["countrycode"], ["date"]
    out = {}
    for m in ("confirmed", "deaths"):
        out[f"{m}perpop"] = per_capita(PER_MILLION, "__pop", m)
        out[f"new{m}"] = diff_expr(keys, order, m)
    df = df.withColumns(out)
    df = df.withColumns({f"new{m}perpop": per_capita(PER_MILLION, "__pop", f"new{m}") for m in ("confirmed", "deaths")})
    means = {}
    for m in ("confirmed", "deaths"):
        for n in MEAN_SIZES:
            means[f"new{m}filt{n}d"] = rolling_mean_expr(keys, order, f"new{m}", n)
        for n in MEAN_SIZES:
            means[f"new{m}perpopfilt{n}d"] = rolling_mean_expr(keys, order, f"new{m}perpop", n)
    df = df.withColumns(means)
    columns = ["date", "countrycode", F.col("confirmed").cast("long"), F.col("deaths").cast("long")]
    for m in ("confirmed", "deaths"):
        names = [f"{m}perpop", f"new{m}", f"new{m}perpop"]
        names += [f"new{m}filt{n}d" for n in MEAN_SIZES] + [f"new{m}perpopfilt{n}d" for n in MEAN_SIZES]
        columns += [F.col(c).cast("double") for c in names]
    return df.select(*columns)


def country_series(tracker: DataFrame, codes: DataFrame, sheets: DataFrame, wanted: DataFrame) -> DataFrame:
    """Base series of the wanted countries plus their corrected clones, in one pass over the base.

    Each base row meets its workbook's overlay facts once and is expanded
    into the original row and, where the country has a workbook, its clone,
    so the tracker histories are exploded and paired only once.
    """
    base = base_series(tracker, wanted)
    on_date, ends = overlay_facts(overlay_totals(sheets).select("alpha3", "row_no", "date", "total"), ["alpha3"], "date")
    books = sheets.select(book_country().alias("alpha3")).distinct().withColumn("__has_book", F.lit(True))
    joined = base.join(books, "alpha3", "left").join(on_date, ["alpha3", "date"], "left").join(ends, "alpha3", "left")
    overlaid = overlaid_value("date")
    original = F.struct(
        F.col("alpha3").alias("countrycode"), F.col("alpha3").alias("country_code_for_pop"), "date", "confirmed", "deaths"
    )
    clone = F.when(
        F.col("__has_book"),
        F.struct(
            F.concat(F.upper(F.col("country_code")), F.lit("2")).alias("countrycode"),
            F.col("alpha3").alias("country_code_for_pop"),
            "date",
            "confirmed",
            overlaid.cast("long").alias("deaths"),
        ),
    )
    rows = joined.select(F.explode(F.filter(F.array(original, clone), lambda r: r.isNotNull())).alias("r"))
    return rows.select("r.*")


def country_indicators_job(spark: SparkSession, folder: str, wanted: Iterable[str] | DataFrame, table_root: str | None = None) -> DataFrame:
    """Rebuild the stored country indicator table; unknown wanted codes fail the job."""
    codes = _codes(spark, folder)
    chosen = wanted_alpha3(spark, wanted, codes)
    series = country_series(_tracker(spark, folder), codes, _sheets(spark, folder), chosen)
    result = country_indicators(series, population_dimension(_claims(spark, folder)))
    root = table_root or scratch_path(spark, "country_indicators")
    replace_table(result, root)
    return read_current(spark, root)


def corrected_death_series_job(spark: SparkSession, folder: str, wanted: Iterable[str] | DataFrame) -> DataFrame:
    codes = _codes(spark, folder)
    base = base_series(_tracker(spark, folder), wanted_alpha3(spark, wanted, codes))
    return corrected_death_series(base, _sheets(spark, folder))


def overlay_series_job(spark: SparkSession, folder: str) -> DataFrame:
    return overlay_series_table(_tracker(spark, folder), _codes(spark, folder), _sheets(spark, folder))


def clone_series_job(spark: SparkSession, folder: str) -> DataFrame:
    return clone_series_table(_tracker(spark, folder), _codes(spark, folder), _sheets(spark, folder))


def filter_top_level_job(spark: SparkSession, folder: str, wanted: Iterable[str] | DataFrame) -> DataFrame:
    return filter_top_level(_tracker(spark, folder), code_list(spark, wanted))


def dedupe_keep_last_job(spark: SparkSession, folder: str) -> DataFrame:
    return whole_country_entries(_tracker(spark, folder), "country").select("metric", "country_code", "doc_pos", "country")


def explode_history_job(spark: SparkSession, folder: str) -> DataFrame:
    rows = explode_history(_tracker(spark, folder), ["doc_pos", "metric", "country_code", "province"])
    return rows.select("doc_pos", "metric", "country_code", "province", F.col("pos").cast("int"), "day", "total")


def align_series_job(spark: SparkSession, folder: str) -> DataFrame:
    entries = latest_entries(_tracker(spark, folder)).select("metric", *LOCATION, "history")
    return align_series(entries, LOCATION).select(*LOCATION, "date", "confirmed", "deaths")


def tracker_alignment_check(tracker: DataFrame) -> DataFrame:
    """Locations whose confirmed and deaths histories cover different days.

    The latest entries are exploded once, keeping entries with an empty
    history as one row without a day, so the same aggregation tells which
    locations have both metrics and how many days each history covers.
    """
    entries = latest_entries(tracker).where(F.col("metric").isin("confirmed", "deaths"))
    days = entries.select("metric", *LOCATION, F.explode_outer("history.day").alias("day"))
    confirmed = (F.col("metric") == "confirmed").cast("int")
    deaths = (F.col("metric") == "deaths").cast("int")
    per_day = days.groupBy(*LOCATION, "day").agg(F.max(confirmed).alias("c"), F.max(deaths).alias("d"))
    dated = F.col("day").isNotNull()
    counts = per_day.groupBy(*LOCATION).agg(
        F.max("c").alias("__has_c"),
        F.max("d").alias("__has_d"),
        F.sum(F.when(dated, F.col("c")).otherwise(0)).cast("long").alias("confirmed_days"),
        F.sum(F.when(dated, F.col("d")).otherwise(0)).cast("long").alias("deaths_days"),
        F.sum(F.when(dated, F.col("c") * F.col("d")).otherwise(0)).cast("long").alias("common_days"),
    )
    both = counts.where((F.col("__has_c") == 1) & (F.col("__has_d") == 1))
    aligned = (F.col("confirmed_days") == F.col("deaths_days")) & (F.col("deaths_days") == F.col("common_days"))
    return both.select(*LOCATION, "confirmed_days", "deaths_days", "common_days", aligned.alias("aligned"))


def tracker_alignment_check_job(spark: SparkSession, folder: str) -> DataFrame:
    return tracker_alignment_check(_tracker(spark, folder))


def tracker_revision_drops(tracker: DataFrame) -> DataFrame:
    """Days on which a tracker location's cumulative total falls below the previous day's.

    Per (metric, country_code, province) the latest entry counts; a
    repeated day keeps its last entry.  Cumulative totals should never
    fall, so each row is a correction the source made (or an error).
    Histories are shortened first, so that few days are shuffled and sorted.
    """
    days = history_by_day(latest_entries(keep_around_falls(tracker)).select("metric", *LOCATION, "history"), ["metric", *LOCATION])
    by_date = Window.partitionBy("metric", *LOCATION).orderBy("date")
    days = days.withColumn("previous_total", F.lag("total").over(by_date))
    drops = days.where(F.col("total") < F.col("previous_total"))
    return drops.select(
        "metric", *LOCATION, "date", "previous_total", "total", (F.col("previous_total") - F.col("total")).alias("drop")
    )


def tracker_revision_drops_job(spark: SparkSession, folder: str) -> DataFrame:
    return tracker_revision_drops(_tracker(spark, folder))


# -- knowledge base and code list --------------------------------------------


def population_dimension_job(spark: SparkSession, folder: str) -> DataFrame:
    return population_dimension(_claims(spark, folder))


def triple_pattern_join_job(spark: SparkSession, folder: str) -> DataFrame:
    return triple_pattern_join(_claims(spark, folder))


def distinct_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    return countries_with_city(_claims(spark, folder))


def to_numeric_job(spark: SparkSession, folder: str) -> DataFrame:
    """Population claims read as whole numbers; junk text fails the job."""
    pops = _claims(spark, folder).where(F.col("p") == "population")
    return pops.select("claim_id", "o", strict_number("o", "bigint", blank_is_missing=False).alias("value"))


def country_info(population: DataFrame, wanted: DataFrame) -> DataFrame:
    """The population dimension cut to the wanted countries, numbered by code.

    The result has at most one row per ISO country, so numbering it with
    one ordered window is bounded by the size of the code list.
    """
    chosen = population.join(wanted.select(F.col("alpha3").alias("countrycode")), "countrycode", "left_semi")
    index = (F.row_number().over(Window.orderBy("countrycode")) - 1).cast("long")
    return chosen.select(index.alias("index"), "countrycode", "countrylabel", "population")


def country_info_job(spark: SparkSession, folder: str, wanted: Iterable[str] | DataFrame, table_root: str | None = None) -> DataFrame:
    chosen = wanted_alpha3(spark, wanted, _codes(spark, folder))
    result = country_info(population_dimension(_claims(spark, folder)), chosen)
    root = table_root or scratch_path(spark, "country_info")
    replace_table(result, root)
    return read_current(spark, root)


def country_extract(wide: DataFrame, wanted: DataFrame) -> DataFrame:
    """Rows of the wide country dataset for the wanted countries, unchanged."""
    return wide.join(wanted.select(F.col("alpha3").alias("iso_code")), "iso_code", "left_semi")


def country_extract_job(spark: SparkSession, folder: str, wanted: Iterable[str] | DataFrame, table_root: str | None = None) -> DataFrame:
    wide = read_table(spark, folder, "country_wide")
    chosen = wanted_alpha3(spark, wanted, _codes(spark, folder))
    result = country_extract(wide, chosen).select(*wide.columns)
    root = table_root or scratch_path(spark, "country_extract")
    replace_table(result, root)
    return read_current(spark, root)


def code_translate_job(spark: SparkSession, folder: str) -> DataFrame:
    """Areas with the three-letter code of their country; an unknown code fails the job."""
    areas = read_table(spark, folder, "area_population").select("area_code", "country_code")
    return translate_codes(areas, "country_code", _codes(spark, folder)).select("area_code", "country_code", "alpha3")


def sort_by_time_job(spark: SparkSession, folder: str) -> DataFrame:
    """The wide dataset ordered by date (missing last), then code and location."""
    wide = read_table(spark, folder, "country_wide")
    rows = wide.select("iso_code", "location", parse_date("date", ISO_DATE).alias("date"), "new_cases")
    return rows.orderBy(F.col("date").asc_nulls_last(), F.col("iso_code").asc_nulls_last(), F.col("location").asc_nulls_last())


def take_while_valid_job(spark: SparkSession, folder: str) -> DataFrame:
    return daily_sheet_rows(_sheets(spark, folder), DAILY_DEATHS_SHEET)


# Reference SQL (DuckDB dialect) over tables registered under their own names.

DEDUPE_KEEP_LAST_SQL = """
SELECT metric, country_code, max(doc_pos) AS doc_pos, arg_max(country, doc_pos) AS country
FROM tracker_locations WHERE province = '' GROUP BY metric, country_code
"""

EXPLODE_HISTORY_SQL = """
SELECT doc_pos, metric, country_code, province, (u.i - 1)::INT AS pos, history[u.i].day AS day, history[u.i].total AS total
FROM tracker_locations, LATERAL (SELECT unnest(range(1, len(history) + 1)) AS i) u
"""

ALIGN_SERIES_SQL = """
WITH latest AS (
  SELECT * FROM tracker_locations QUALIFY row_number() OVER (PARTITION BY metric, country_code, province ORDER BY doc_pos DESC) = 1
), days AS (
  SELECT l.metric, l.country_code, l.province, l.history[u.i].day AS day, l.history[u.i].total AS total, u.i AS pos
  FROM latest l, LATERAL (SELECT unnest(range(1, len(l.history) + 1)) AS i) u
), last_per_day AS (
  SELECT metric, country_code, province, day, arg_max(total, pos) AS total FROM days GROUP BY ALL
)
SELECT c.country_code, c.province,
  make_date(2000 + CAST(split_part(c.day, '/', 3) AS INT), CAST(split_part(c.day, '/', 1) AS INT), CAST(split_part(c.day, '/', 2) AS INT)) AS date,
  c.total AS confirmed, d.total AS deaths
FROM last_per_day c JOIN last_per_day d
  ON c.country_code = d.country_code AND c.province = d.province AND c.day = d.day
WHERE c.metric = 'confirmed' AND d.metric = 'deaths'
"""

TRACKER_ALIGNMENT_CHECK_SQL = """
WITH latest AS (
  SELECT * FROM tracker_locations QUALIFY row_number() OVER (PARTITION BY metric, country_code, province ORDER BY doc_pos DESC) = 1
), days AS (
  SELECT DISTINCT l.metric, l.country_code, l.province, l.history[u.i].day AS day
  FROM latest l, LATERAL (SELECT unnest(range(1, len(l.history) + 1)) AS i) u
), locs AS (
  SELECT country_code, province FROM latest WHERE metric IN ('confirmed', 'deaths')
  GROUP BY ALL HAVING count(DISTINCT metric) = 2
), c AS (
  SELECT l.country_code, l.province,
    (SELECT count(*) FROM days d WHERE d.metric = 'confirmed' AND d.country_code = l.country_code AND d.province = l.province) AS confirmed_days,
    (SELECT count(*) FROM days d WHERE d.metric = 'deaths' AND d.country_code = l.country_code AND d.province = l.province) AS deaths_days,
    (SELECT count(*) FROM days a JOIN days b ON a.day = b.day AND a.country_code = b.country_code AND a.province = b.province
      WHERE a.metric = 'confirmed' AND b.metric = 'deaths' AND a.country_code = l.country_code AND a.province = l.province) AS common_days
  FROM locs l
)
SELECT country_code, province, confirmed_days::BIGINT AS confirmed_days, deaths_days::BIGINT AS deaths_days,
  common_days::BIGINT AS common_days, (confirmed_days = deaths_days AND deaths_days = common_days) AS aligned
FROM c
"""

DISTINCT_KEYS_SQL = """
SELECT DISTINCT c.o AS country FROM kb_claims c
WHERE c.p = 'country' AND EXISTS (SELECT 1 FROM kb_claims i WHERE i.s = c.s AND i.p = 'instance_of' AND i.o = 'city')
"""

_WITH_CITY_SQL = """
with_city AS (
  SELECT DISTINCT c.o AS e FROM kb_claims c
  WHERE c.p = 'country' AND EXISTS (SELECT 1 FROM kb_claims i WHERE i.s = c.s AND i.p = 'instance_of' AND i.o = 'city')
), labels AS (
  SELECT s AS e, arg_min(o, claim_id) AS label FROM kb_claims WHERE p = 'label' AND lang = 'en' GROUP BY s
)
"""

TRIPLE_PATTERN_JOIN_SQL = f"""
WITH {_WITH_CITY_SQL}
SELECT w.e AS country, coalesce(l.label, w.e) AS countrylabel, v.o AS population, c.o AS countrycode
FROM with_city w
JOIN kb_claims c ON c.s = w.e AND c.p = 'alpha3_code'
JOIN kb_claims v ON v.s = w.e AND v.p = 'population'
LEFT JOIN labels l ON l.e = w.e
"""

POPULATION_DIMENSION_SQL = f"""
WITH {_WITH_CITY_SQL}, candidates AS (
  SELECT w.e, c.o AS countrycode, c.claim_id AS cid, v.o AS pop, v.claim_id AS vid
  FROM with_city w
  JOIN kb_claims c ON c.s = w.e AND c.p = 'alpha3_code'
  JOIN kb_claims v ON v.s = w.e AND v.p = 'population'
), best AS (
  SELECT * FROM candidates QUALIFY row_number() OVER (PARTITION BY countrycode ORDER BY vid, cid) = 1
)
SELECT b.countrycode, coalesce(l.label, b.e) AS countrylabel, CAST(trim(b.pop) AS BIGINT) AS population
FROM best b LEFT JOIN labels l ON l.e = b.e
"""

TO_NUMERIC_SQL = """
SELECT claim_id, o, CAST(trim(o) AS BIGINT) AS value FROM kb_claims WHERE p = 'population'
"""

CODE_TRANSLATE_SQL = """
SELECT a.area_code, a.country_code, c.alpha3
FROM area_population a LEFT JOIN country_codes c ON upper(trim(a.country_code)) = c.alpha2
"""

SORT_BY_TIME_SQL = """
SELECT iso_code, location, try_strptime(date, '%Y-%m-%d')::DATE AS date, new_cases
FROM country_wide ORDER BY date NULLS LAST, iso_code NULLS LAST, location
"""

TAKE_WHILE_VALID_SQL = """
WITH rows AS (SELECT * FROM overlay_sheets WHERE sheet = 'daily_deaths' AND row_no >= 2),
first_bad AS (SELECT book, min(CASE WHEN cell_a_date IS NULL THEN row_no END) AS bad FROM rows GROUP BY book)
SELECT r.book, r.row_no, r.cell_a_date AS date, r.cell_b AS deaths
FROM rows r JOIN first_bad f ON r.book = f.book
WHERE f.bad IS NULL OR r.row_no < f.bad
"""

_OVERLAY_SQL = """
rows AS (SELECT * FROM overlay_sheets WHERE sheet = 'daily_deaths' AND row_no >= 2),
first_bad AS (SELECT book, min(CASE WHEN cell_a_date IS NULL THEN row_no END) AS bad FROM rows GROUP BY book),
kept AS (
  SELECT r.book, regexp_extract(r.book, '([^/]+)/[^/]*$', 1) AS alpha3, r.row_no, r.cell_a_date AS date,
    sum(coalesce(r.cell_b, 0)) OVER (PARTITION BY r.book ORDER BY r.row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total
  FROM rows r JOIN first_bad f ON r.book = f.book WHERE f.bad IS NULL OR r.row_no < f.bad
),
on_date AS (SELECT alpha3, date, arg_max(total, row_no) AS total FROM kept GROUP BY ALL),
ends AS (SELECT alpha3, max(date) AS last_date, arg_max(total, row_no) AS last_total FROM kept GROUP BY ALL)
"""

OVERLAY_SERIES_SQL = f"""
WITH {_OVERLAY_SQL},
countries AS (
  SELECT c.alpha2, c.alpha3 FROM country_codes c
  WHERE c.alpha3 IN (SELECT regexp_extract(book, '([^/]+)/[^/]*$', 1) FROM overlay_sheets)
),
entry AS (
  SELECT t.*, c.alpha3 FROM tracker_locations t JOIN countries c ON t.country_code = c.alpha2
  WHERE t.metric = 'deaths' AND t.province = ''
  QUALIFY row_number() OVER (PARTITION BY t.country_code ORDER BY t.doc_pos DESC) = 1
), days AS (
  SELECT country_code, alpha3, history[u.i].day AS day, history[u.i].total AS total, u.i AS pos
  FROM entry, LATERAL (SELECT unnest(range(1, len(history) + 1)) AS i) u
), per_day AS (
  SELECT country_code, alpha3,
    make_date(2000 + CAST(split_part(day, '/', 3) AS INT), CAST(split_part(day, '/', 1) AS INT), CAST(split_part(day, '/', 2) AS INT)) AS date,
    arg_max(total, pos) AS base_deaths
  FROM days GROUP BY country_code, alpha3, day
)
SELECT p.country_code, p.date, p.base_deaths,
  coalesce(o.total, CASE WHEN p.date > e.last_date THEN e.last_total END, 0)::BIGINT AS overlaid
FROM per_day p LEFT JOIN on_date o ON o.alpha3 = p.alpha3 AND o.date = p.date LEFT JOIN ends e ON e.alpha3 = p.alpha3
"""

CLONE_SERIES_SQL = f"""
WITH books AS (SELECT DISTINCT regexp_extract(book, '([^/]+)/[^/]*$', 1) AS alpha3 FROM overlay_sheets),
countries AS (SELECT alpha2 FROM country_codes WHERE alpha3 IN (SELECT alpha3 FROM books)),
chosen AS (
  SELECT * FROM tracker_locations WHERE province = '' AND country_code IN (SELECT alpha2 FROM countries)
  QUALIFY row_number() OVER (PARTITION BY metric, country_code ORDER BY doc_pos DESC) = 1
)
SELECT doc_pos, metric, country_code, country_code AS pop_code, province, history FROM tracker_locations
UNION ALL
SELECT doc_pos, metric, country_code || '2', country_code, province, history FROM chosen
"""

TRACKER_REVISION_DROPS_SQL = """
WITH latest AS (
  SELECT * FROM tracker_locations QUALIFY row_number() OVER (PARTITION BY metric, country_code, province ORDER BY doc_pos DESC) = 1
), days AS (
  SELECT l.metric, l.country_code, l.province, l.history[u.i].day AS day, l.history[u.i].total AS total, u.i AS pos
  FROM latest l, LATERAL (SELECT unnest(range(1, len(l.history) + 1)) AS i) u
), per_day AS (
  SELECT metric, country_code, province,
    make_date(2000 + CAST(split_part(day, '/', 3) AS INT), CAST(split_part(day, '/', 1) AS INT), CAST(split_part(day, '/', 2) AS INT)) AS date,
    arg_max(total, pos) AS total
  FROM days GROUP BY metric, country_code, province, day
), ordered AS (
  SELECT *, lag(total) OVER (PARTITION BY metric, country_code, province ORDER BY date) AS previous_total FROM per_day
)
SELECT metric, country_code, province, date, previous_total, total, previous_total - total AS drop
FROM ordered WHERE total < previous_total
"""
