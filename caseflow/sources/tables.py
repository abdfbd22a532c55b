"""Landed Parquet tables and their declared schemas.

Jobs read their inputs with a declared schema rather than trusting whatever
the files carry, so an upstream type change fails loudly at the scan instead
of silently changing results.  Projection and filters still push down to the
Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

REGIONAL_DAILY = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("time", T.StringType()),
        T.StructField("area_code", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("ncumul_tested", T.DoubleType()),
        T.StructField("ncumul_conf", T.DoubleType()),
        T.StructField("new_hosp", T.DoubleType()),
        T.StructField("current_hosp", T.DoubleType()),
        T.StructField("current_icu", T.DoubleType()),
        T.StructField("current_vent", T.DoubleType()),
        T.StructField("ncumul_released", T.DoubleType()),
        T.StructField("ncumul_deceased", T.DoubleType()),
        T.StructField("source", T.StringType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

AREA_POPULATION = T.StructType(
    [
        T.StructField("area_code", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("area_name", T.StringType()),
        T.StructField("population_thousands", T.DoubleType()),
        T.StructField("census_year", T.IntegerType()),
    ]
)

WEEKLY_DEATHS = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("week", T.IntegerType()),
        T.StructField("week_end", T.StringType()),
        T.StructField("age_band", T.StringType()),
        T.StructField("area_code", T.StringType()),
        T.StructField("deaths", T.StringType()),
        T.StructField("expected", T.DoubleType()),
        T.StructField("lower_bound", T.DoubleType()),
        T.StructField("upper_bound", T.DoubleType()),
    ]
)

HISTORY = T.ArrayType(T.StructType([T.StructField("day", T.StringType()), T.StructField("total", T.LongType())]))

TRACKER_LOCATIONS = T.StructType(
    [
        T.StructField("doc_pos", T.LongType()),
        T.StructField("metric", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("province", T.StringType()),
        T.StructField(
            "coordinates",
            T.StructType([T.StructField("latitude", T.StringType()), T.StructField("longitude", T.StringType())]),
        ),
        T.StructField("last_updated", T.TimestampNTZType()),
        T.StructField("history", HISTORY),
    ]
)

COUNTRY_WIDE = T.StructType(
    [
        T.StructField("iso_code", T.StringType()),
        T.StructField("continent", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("date", T.StringType()),
    ]
    + [
        T.StructField(c, T.DoubleType())
        for c in (
            "total_cases",
            "new_cases",
            "total_deaths",
            "new_deaths",
            "total_tests",
            "new_tests",
            "positive_rate",
            "stringency_index",
            "hosp_patients",
            "icu_patients",
            "population",
            "median_age",
        )
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "regional_daily": REGIONAL_DAILY,
    "area_population": AREA_POPULATION,
    "weekly_deaths": WEEKLY_DEATHS,
    "tracker_locations": TRACKER_LOCATIONS,
    "country_wide": COUNTRY_WIDE,
}


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed table, with its declared schema when it has one."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))
