"""Nested JSON documents: the case tracker and query-result bindings.

Both are single documents rather than JSON lines, so each file is read whole
(one task per document) and parsed with a declared schema by ``from_json``;
everything after that (exploding lists with their positions, flattening
histories) is ordinary Spark columns.  A folder may hold several documents,
for instance one per metric or one per page of results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

TRACKER_LOCATION = T.StructType(
    [
        T.StructField("country_code", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("province", T.StringType()),
        T.StructField(
            "coordinates",
            T.StructType([T.StructField("latitude", T.StringType()), T.StructField("longitude", T.StringType())]),
        ),
        T.StructField("history", T.MapType(T.StringType(), T.LongType())),
    ]
)
# {metric: {locations: [location, ...]}}
TRACKER_DOCUMENT = T.MapType(
    T.StringType(), T.StructType([T.StructField("locations", T.ArrayType(TRACKER_LOCATION))])
)

# the same with nothing but the country codes, to count locations
TRACKER_LISTS = T.MapType(
    T.StringType(), T.StructType([T.StructField("locations", T.ArrayType(T.StructType([TRACKER_LOCATION["country_code"]])))])
)


def bindings_document(variables: list[str]) -> T.StructType:
    """Schema of a query-results document binding ``variables``."""
    binding = T.StructType(
        [T.StructField(v, T.StructType([T.StructField("value", T.StringType())])) for v in variables]
    )
    return T.StructType(
        [T.StructField("results", T.StructType([T.StructField("bindings", T.ArrayType(binding))]))]
    )


def _documents(spark: SparkSession, path: str, *more: Column) -> DataFrame:
    return spark.read.option("wholetext", "true").text(path).select(F.col("value").alias("doc"), *more)


def read_tracker_document(spark: SparkSession, path: str) -> DataFrame:
    """Locations of every metric: metric, pos, country_code, country, province, coordinates, history.

    ``pos`` is the 0-based index in the metric's list; ``history`` is an
    array of (day, total) in document order.  A list may go on over several
    documents, in the order of their paths.
    """
    documents = _documents(spark, path, F.col("_metadata.file_path").alias("file"))
    parsed = documents.select("file", F.from_json("doc", TRACKER_DOCUMENT).alias("doc"))
    metrics = parsed.select("file", F.explode("doc").alias("metric", "body"))
    located = metrics.select("file", "metric", F.posexplode("body.locations").alias("pos", "loc"))
    # one row for each document and metric
    listed = documents.select("file", F.explode(F.from_json("doc", TRACKER_LISTS)).alias("metric", "body"))
    earlier = Window.partitionBy("metric").orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    starts = listed.select("file", "metric", F.coalesce(F.sum(F.size("body.locations")).over(earlier), F.lit(0)).alias("start"))
    return located.join(starts, ["file", "metric"]).select(
        "metric",
        (F.col("start") + F.col("pos")).cast("long").alias("pos"),
        "loc.country_code",
        "loc.country",
        "loc.province",
        "loc.coordinates",
        F.map_entries("loc.history").cast("array<struct<day:string,total:bigint>>").alias("history"),
    )


def read_bindings(spark: SparkSession, path: str, variables: list[str]) -> DataFrame:
    """One row per binding: pos and each variable's value (NULL where a binding lacks it)."""
    schema = bindings_document(variables)
    parsed = _documents(spark, path).select(F.from_json("doc", schema).alias("doc"))
    rows = parsed.select(F.posexplode("doc.results.bindings").alias("pos", "b"))
    return rows.select(F.col("pos").cast("long").alias("pos"), *[F.col(f"b.{v}.value").alias(v) for v in variables])
