"""Find regions with unusually many recent cases."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caseflow.functions.dates import MONTH_DAY_SHORT_YEAR, parse_date
from caseflow.functions.numbers import DECIMAL_NUMBER
from caseflow.operators.reshape import explode_history
from caseflow.sources.tables import read_table

EARTH_RADIUS_KM = 6371.0
LARGEST_RADIUS_KM = 1500.0
LONGEST_SPAN = 14
# The days that tell what is usual: the four weeks before the longest span.
USUAL_DAYS = 28
LEAST_SCORE = 0.1
AXES = ("x", "y", "z")


def recent_cases(tracker: DataFrame, as_of: dt.date) -> DataFrame:
    """Provinces with coordinates: their new cases of the last 1, 2, ... days (``recent``) and of the usual days before (``usual``).

    A day's new cases are its total less the day before's, 0 if that is
    negative or either is missing.
    """
    latitude, longitude = (F.trim(F.col(f"coordinates.{c}")) for c in ("latitude", "longitude"))
    places = tracker.where((F.col("metric") == "confirmed") & (F.col("province") != "") & latitude.rlike(DECIMAL_NUMBER) & longitude.rlike(DECIMAL_NUMBER))
    places = places.select("doc_pos", "country_code", "province", latitude.cast("double").alias("latitude"), longitude.cast("double").alias("longitude"), "history")
    listed = explode_history(places, ["doc_pos"]).withColumn("age", F.datediff(F.lit(as_of), parse_date("day", MONTH_DAY_SHORT_YEAR)))
    listed = listed.where(F.col("age").between(0, LONGEST_SPAN + USUAL_DAYS))
    totals = listed.groupBy("doc_pos", "age").agg(F.max_by("total", "pos").alias("total"))
    before = F.max("total").over(Window.partitionBy("doc_pos").orderBy("age").rangeBetween(1, 1))
    new = totals.withColumn("new", F.greatest(F.coalesce(F.col("total") - before, F.lit(0)), F.lit(0)))
    cases = new.groupBy("doc_pos").agg(
        F.array(*[F.sum(F.when(F.col("age") < n, F.col("new")).otherwise(0)) for n in range(1, LONGEST_SPAN + 1)]).alias("recent"),
        F.sum(F.when(F.col("age").between(LONGEST_SPAN, LONGEST_SPAN + USUAL_DAYS - 1), F.col("new")).otherwise(0)).alias("usual"),
    )
    none = F.array_repeat(F.lit(0).cast("long"), LONGEST_SPAN)
    return places.drop("history").join(cases, "doc_pos", "left").withColumns({"recent": F.coalesce("recent", none), "usual": F.coalesce("usual", F.lit(0))})


def _on_sphere(latitude: Column, longitude: Column) -> dict[str, Column]:
    """A place as a point of the unit sphere, where neither the poles nor the date line need care."""
    lat, lon = F.radians(latitude), F.radians(longitude)
    return {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}


def _score(cases: Column, expected: Column) -> Column:
    more = (expected > 0) & (cases > expected)
    return F.when(more, cases * F.ln(cases / expected) + expected - cases).otherwise(0.0)


def case_hotspots(tracker: DataFrame, as_of: dt.date, least_score: float = LEAST_SCORE) -> DataFrame:
    """For each province, the circle around it and the last days whose cases stand out most.

    Circles reach to any province within 1,500 km, and spans last 1 to 14 days
    up to ``as_of``.  Their cases are compared with what four earlier weeks
    let expect, by a Poisson likelihood ratio.  Ties go to the smaller circle, then the
    shorter span.

    Provinces at one point are added up first.  Points meet through a grid of
    cubes as wide as the largest circle, so each looks into 27 cubes only; sums over
    growing circles are one window for each point.
    """
    provinces = recent_cases(tracker, as_of)
    spans = range(1, LONGEST_SPAN + 1)
    at = ["latitude", "longitude"]
    points = provinces.groupBy(*at).agg(
        F.count(F.lit(1)).alias("locations"), F.sum("usual").alias("usual"), *[F.sum(F.col("recent")[n - 1]).alias(f"cases{n}") for n in spans]
    )
    points = points.withColumns(_on_sphere(F.col("latitude"), F.col("longitude")))
    reach = 2 * math.sin(LARGEST_RADIUS_KM / EARTH_RADIUS_KM / 2)
    # a little wider, so that rounding puts no neighbour two cubes away
    cube = {a: F.floor(F.col(a) / (reach * 1.000001)) for a in AXES}
    near = points.select(*[F.col(a).alias(f"{a}2") for a in AXES], "locations", "usual", *[f"cases{n}" for n in spans], *[c.alias(f"cube_{a}") for a, c in cube.items()])
    centres = points.select(*at, *AXES, *[c.alias(f"cube_{a}") for a, c in cube.items()])
    for a in AXES:
        centres = centres.withColumn(f"cube_{a}", F.explode(F.sequence(F.col(f"cube_{a}") - 1, F.col(f"cube_{a}") + 1)))
    chord = F.sqrt(sum((F.col(a) - F.col(f"{a}2")) ** 2 for a in AXES))
    pairs = centres.join(near, [f"cube_{a}" for a in AXES]).withColumn("radius_km", 2 * EARTH_RADIUS_KM * F.asin(F.least(chord / 2, F.lit(1.0))))
    pairs = pairs.where(F.col("radius_km") <= LARGEST_RADIUS_KM).select(*at, "radius_km", "locations", "usual", *[f"cases{n}" for n in spans])

    within = Window.partitionBy(*at).orderBy("radius_km").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    circles = pairs.select(*at, "radius_km", *[F.sum(c).over(within).alias(c) for c in ("locations", "usual", *[f"cases{n}" for n in spans])])
    zones = []
    for n in spans:
        cases, expected = F.col(f"cases{n}"), n * F.col("usual") / USUAL_DAYS
        rank = [_score(cases, expected).alias("score"), (-F.col("radius_km")).alias("nearer"), F.lit(-n).alias("shorter")]
        zones.append(F.struct(*rank, "locations", cases.alias("cases"), expected.alias("expected")))
    best = circles.groupBy(*at).agg(F.max(F.greatest(*zones)).alias("zone")).where(F.col("zone.score") >= least_score)
    return provinces.join(best, at).select(
        "doc_pos", "country_code", "province", F.abs("zone.nearer").alias("radius_km"), "zone.locations",
        (-F.col("zone.shorter")).alias("days"), "zone.cases", "zone.expected", "zone.score",
    )


def case_hotspots_job(spark: SparkSession, folder: str, as_of: dt.date | None = None) -> DataFrame:
    """Hotspots in the landed tracker document, by default as of the latest day that any history lists."""
    tracker = read_table(spark, folder, "tracker_locations")
    if as_of is None:
        days = tracker.where("metric = 'confirmed'").select(F.explode("history.day").alias("day")).distinct()
        as_of = days.agg(F.max(parse_date("day", MONTH_DAY_SHORT_YEAR))).first()[0] or dt.date.today()
    return case_hotspots(tracker, as_of)


# Reference SQL (DuckDB dialect) over the tracker, as of the latest listed day.
CASE_HOTSPOTS_SQL = f"""
WITH places AS (
  SELECT doc_pos, country_code, province, TRY_CAST(coordinates.latitude AS DOUBLE) AS lat, TRY_CAST(coordinates.longitude AS DOUBLE) AS lon, history
  FROM tracker_locations WHERE metric = 'confirmed' AND province <> '' AND lat IS NOT NULL AND lon IS NOT NULL
), entries AS (
  SELECT doc_pos, history[i].total AS total, i, strptime(history[i].day, '%m/%d/%y')::DATE AS day
  FROM (SELECT doc_pos, history, unnest(range(1, len(history) + 1)) AS i FROM tracker_locations WHERE metric = 'confirmed')
), t AS (SELECT max(day) AS t FROM entries
), totals AS (SELECT doc_pos, day, arg_max(total, i) AS total FROM entries GROUP BY ALL
), changes AS (
  SELECT a.doc_pos, t - a.day AS age, greatest(coalesce(a.total - b.total, 0), 0) AS new
  FROM totals a CROSS JOIN t LEFT JOIN totals b ON b.doc_pos = a.doc_pos AND b.day = a.day - 1
), usual AS (SELECT doc_pos, sum(new) / 28 AS usual FROM changes WHERE age BETWEEN 14 AND 41 GROUP BY doc_pos
), spans AS (SELECT doc_pos, n, sum(new) AS cases FROM changes JOIN range(1, 15) r(n) ON age < n GROUP BY ALL
), far AS (
  SELECT a.doc_pos AS centre, b.doc_pos AS other, 2 * {EARTH_RADIUS_KM} * asin(least(1, sqrt(
    sin(radians(b.lat - a.lat) / 2) ** 2 + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2))) AS km
  FROM places a, places b
), zones AS (
  SELECT centre, km, r.n, count(*) OVER w AS locations, sum(coalesce(cases, 0)) OVER w AS c, r.n * sum(coalesce(usual, 0)) OVER w AS b
  FROM far CROSS JOIN range(1, 15) r(n) LEFT JOIN spans s ON s.doc_pos = other AND s.n = r.n LEFT JOIN usual u ON u.doc_pos = other
  WHERE km <= {LARGEST_RADIUS_KM} WINDOW w AS (PARTITION BY centre, r.n ORDER BY km RANGE UNBOUNDED PRECEDING)
), scored AS (SELECT *, CASE WHEN c > b AND b > 0 THEN c * ln(c / b) + b - c ELSE 0 END AS score FROM zones)
SELECT doc_pos, country_code, province, km AS radius_km, locations, n::INT AS days, c::BIGINT AS cases, b AS expected, score
FROM scored JOIN places ON doc_pos = centre WHERE score >= {LEAST_SCORE}
QUALIFY row_number() OVER (PARTITION BY centre ORDER BY score DESC, km, n) = 1
"""
