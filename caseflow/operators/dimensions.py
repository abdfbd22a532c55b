"""Dimension lookups: many-to-one joins, code translation and key filters.

Dimension tables (populations per area, the ISO code list, wanted
countries) are joined with an ordinary equi-join.  Catalyst broadcasts a side
only when its measured size is under ``spark.sql.autoBroadcastJoinThreshold``
(and AQE re-checks with runtime sizes), so a dimension that grows past the
limit falls back to a shuffle join instead of overwhelming executors.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def lookup_join(df: DataFrame, dim: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Attach ``columns`` of ``dim`` to each row of ``df`` by ``key``; no match gives NULL.

    ``dim`` must hold each key at most once (many-to-one).
    """
    return df.join(dim.select(key, *columns), on=key, how="left")


def semi_join(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` occurs in ``other`` (exact match, NULL never matches)."""
    return df.join(other.select(key).distinct(), on=key, how="left_semi").select(*df.columns)


def normalise_code(code: Column | str) -> Column:
    col = F.col(code) if isinstance(code, str) else code
    return F.upper(F.regexp_replace(col, r"(?U)^\s+|\s+$", ""))


def code_list(spark: SparkSession, codes: Iterable[str] | DataFrame, name: str = "alpha2") -> DataFrame:
    """A configured list of country codes as a one-column table.

    Codes are trimmed and upper-cased and each appears once; they need not
    exist in the code table.  A DataFrame is taken as is (first column).
    """
    if isinstance(codes, DataFrame):
        raw = codes.select(F.col(codes.columns[0]).alias(name))
    else:
        schema = T.StructType([T.StructField(name, T.StringType())])
        raw = spark.createDataFrame([(c,) for c in codes], schema)
    return raw.select(normalise_code(name).alias(name)).where(F.col(name).isNotNull()).distinct()


def translate_codes(
    df: DataFrame,
    code_col: str,
    codes: DataFrame,
    out_col: str = "alpha3",
    source: str = "alpha2",
    target: str = "alpha3",
) -> DataFrame:
    """Add ``out_col``: the ``target`` code of ``code_col``, matched ignoring case and spaces.

    A non-NULL code that is not in the code table stops the job with an
    error; a NULL code gives NULL.
    """
    table = codes.select(normalise_code(source).alias("__code_key"), F.col(target).alias("__code_value"))
    joined = df.join(table, normalise_code(code_col) == F.col("__code_key"), "left")
    missing = F.col(code_col).isNotNull() & F.col("__code_value").isNull()
    checked = F.when(
        missing, F.raise_error(F.concat(F.lit("unknown country code: '"), F.col(code_col), F.lit("'")))
    ).otherwise(F.col("__code_value"))
    return joined.withColumn(out_col, checked.cast("string")).drop("__code_key", "__code_value")


def wanted_alpha3(spark: SparkSession, wanted: Iterable[str] | DataFrame, codes: DataFrame) -> DataFrame:
    """Three-letter codes of the wanted countries (column ``alpha3``); unknown codes fail."""
    listed = code_list(spark, wanted)
    return translate_codes(listed, "alpha2", codes).select("alpha2", "alpha3")
