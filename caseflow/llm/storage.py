"""Reading corpus tables and cutting long jobs into recoverable steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caseflow.session import scratch_path


def read_corpus(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of the corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write an intermediate result to the shared checkpoint folder and read it back.

    Later steps start from the written table, so a lost executor costs only
    the step it was working on, and the table is compressed, unlike a
    checkpoint.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
