"""Replace-whole tables stored as versioned Parquet folders.

A stored table lives under one root folder.  Each replacement writes a new,
uniquely named version folder next to the old ones; Spark's job commit
writes ``_SUCCESS`` into it only after every task's output is in place.
Readers take the committed version with the highest number, so:

* a failed or interrupted write leaves no partial table visible (its folder
  has no ``_SUCCESS`` and is ignored), and a rerun simply writes again;
* a job may read the current version and write the next one in the same
  plan, which an in-place overwrite cannot do safely.

Nothing is deleted: superseded versions stay until an operator vacuums them.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^v(\d{8})-(?:([A-Za-z0-9_]+)-)?[0-9a-f]+$")
_TAG = re.compile(r"^[A-Za-z0-9_]+$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """The folders directly under ``path``."""
    fs, jpath = _fs(spark, path)
    return [status.getPath().toString() for status in fs.listStatus(jpath) if status.isDirectory()]


def committed_versions(spark: SparkSession, root: str, with_tags: bool = False) -> list:
    """(number, path) of every committed version under ``root``, ascending.

    With ``with_tags``, (number, path, tag) where tag may be None.
    """
    fs, jroot = _fs(spark, root)
    if not fs.exists(jroot):
        return []
    jvm = spark.sparkContext._jvm
    found = []
    for status in fs.listStatus(jroot):
        name = status.getPath().getName()
        match = _VERSION.match(name)
        if status.isDirectory() and match:
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found.append((int(match.group(1)), status.getPath().toString(), match.group(2)))
    found.sort()
    return found if with_tags else [(n, p) for n, p, _ in found]


def has_tag(spark: SparkSession, root: str, tag: str) -> bool:
    """Whether a committed version was written with ``tag``."""
    return any(t == tag for _, _, t in committed_versions(spark, root, with_tags=True))


def current_version(spark: SparkSession, root: str) -> str | None:
    versions = committed_versions(spark, root)
    return versions[-1][1] if versions else None


def read_current(spark: SparkSession, root: str) -> DataFrame:
    """The stored table as of its latest committed replacement."""
    path = current_version(spark, root)
    if path is None:
        raise FileNotFoundError(f"no committed version of the table at {root}")
    return spark.read.parquet(path)


def replace_table(df: DataFrame, root: str, partition_by: list[str] | None = None, tag: str | None = None) -> str:
    """Write ``df`` as the new content of the table at ``root``; returns its version path.

    ``tag`` (letters, digits, underscore) names the change the version
    carries, so a caller can tell whether that change was already committed.
    """
    spark = df.sparkSession
    versions = committed_versions(spark, root)
    number = versions[-1][0] + 1 if versions else 1
    if tag is not None and not _TAG.match(tag):
        raise ValueError(f"version tag must be letters, digits or underscores: {tag!r}")
    label = f"{tag}-" if tag else ""
    path = f"{root.rstrip('/')}/v{number:08d}-{label}{uuid.uuid4().hex[:12]}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path
