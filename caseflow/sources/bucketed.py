"""Stored tables in buckets of keys, of which an update rewrites only some.

Each update writes the buckets that it changes to a new data folder.  A small
versioned table (see ``versioned``) lists the folder that holds each bucket
now, and publishing its next version is what commits the update.  So untouched
buckets are neither read nor written, and an update that stops midway changes
nothing.  Superseded folders stay until an operator removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseflow.sources.versioned import current_version, list_folders, read_current, replace_table

BUCKETS = 64
CONTENTS = "bucket int, folder string"
_BUCKET = "key_bucket"


def bucket_of(key: str) -> Column:
    """The bucket of a key; NULL keys share one."""
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")


def bucket_folders(spark: SparkSession, root: str) -> dict[int, str]:
    """The folder of every bucket that holds rows; at most ``BUCKETS`` entries."""
    if current_version(spark, root) is None:
        return {}
    return {r.bucket: r.folder for r in read_current(spark, root).collect()}


def touched_buckets(rows: DataFrame, key: str) -> set[int]:
    """The buckets that the keys of ``rows`` belong to."""
    return {r.bucket for r in rows.select(bucket_of(key).alias("bucket")).distinct().collect()}


def read_buckets(spark: SparkSession, root: str, schema: T.StructType, only: Collection[int] | None = None) -> DataFrame:
    """The stored table, or just the buckets in ``only``; a table never written is empty."""
    folders = [folder for bucket, folder in bucket_folders(spark, root).items() if only is None or bucket in only]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def by_bucket(df: DataFrame, key: str) -> DataFrame:
    """Deal rows out for ``replace_buckets``: even-sized files for each bucket, also where one key fills most of it."""
    return df.withColumn(_BUCKET, bucket_of(key)).hint("rebalance", _BUCKET).drop(_BUCKET)


def replace_buckets(df: DataFrame, root: str, key: str, touched: Collection[int], tag: str | None = None) -> str:
    """Make ``df`` the content of the ``touched`` buckets and return its data folder.

    ``df`` holds all rows of these buckets and no others.  Each of its tasks writes a
    file for every bucket that it has rows of (see ``by_bucket``).  ``tag`` names the
    change (see ``versioned.has_tag``).
    """
    spark = df.sparkSession
    data = f"{root.rstrip('/')}/data-{uuid.uuid4().hex[:12]}"
    df.withColumn(_BUCKET, bucket_of(key)).write.partitionBy(_BUCKET).parquet(data)
    written = {int(path.rpartition("=")[2]): path for path in list_folders(spark, data)}
    kept = {bucket: folder for bucket, folder in bucket_folders(spark, root).items() if bucket not in touched}
    replace_table(spark.createDataFrame(sorted((kept | written).items()), CONTENTS).coalesce(1), root, tag=tag)
    return data
