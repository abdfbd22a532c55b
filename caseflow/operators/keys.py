"""One row per key: keep-first, keep-last and latest-revision selection.

All of these are aggregations with ``min_by``/``max_by`` over the whole row,
not windows: Spark combines partial results before the shuffle, so a key
holding a large share of the rows (one hot area, many repeated copies) is
reduced map-side instead of landing in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _choose(df: DataFrame, keys: Sequence[str], by: str, chooser, extra: Sequence = ()) -> DataFrame:
    """One row per key; the keys stay grouping columns, so filters on them reach the scan."""
    rest = [c for c in df.columns if c not in keys]
    row = F.struct(*[F.col(c) for c in rest])
    picked = df.groupBy(*keys).agg(chooser(row, F.col(by)).alias("__row"), *extra)
    return picked.select(*[F.col(c) if c in keys else F.col(f"__row.{c}").alias(c) for c in df.columns], *[c for c in picked.columns if c not in (*keys, "__row")])


def keep_first(df: DataFrame, keys: Sequence[str], by: str) -> DataFrame:
    """The row with the smallest ``by`` (e.g. source line) per key.

    Select the columns you need first: whole rows are compared and shuffled.
    """
    return _choose(df, keys, by, F.min_by)


def keep_last(df: DataFrame, keys: Sequence[str], by: str) -> DataFrame:
    """The row with the greatest ``by`` (e.g. document position) per key; see ``keep_first``."""
    return _choose(df, keys, by, F.max_by)


def latest_revision(df: DataFrame, keys: Sequence[str], version: str, count_as: str | None = None) -> DataFrame:
    """The most recent version of each key, optionally counting distinct versions.

    Rows equal in the keys and ``version`` are copies of one report.  Versions are
    counted in the aggregation that picks the latest, so whole rows are shuffled once.
    """
    if not count_as:
        return _choose(df, keys, version, F.max_by)
    unversioned = F.max(F.col(version).isNull().cast("int"))
    versions = F.size(F.collect_set(version)) + unversioned
    return _choose(df, keys, version, F.max_by, [versions.cast("long").alias(count_as)])
