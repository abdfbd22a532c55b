"""Reshaping operators: pivot, history explosion, series pairing, clones, overlays."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.functions.dates import MONTH_DAY_SHORT_YEAR, parse_date
from caseflow.operators.series import running_total_expr


def pivot_mean(
    df: DataFrame, index: Sequence[str], pivot_col: str, values: Sequence[str], value_col: str
) -> DataFrame:
    """Long to wide: one row per index, one column per pivot value, cells are means.

    Absent cells are NULL and index rows whose cells are all NULL are left
    out.  The pivot values are given, so Spark plans one partial aggregation
    instead of first scanning for the distinct values.
    """
    wide = df.groupBy(*index).pivot(pivot_col, list(values)).agg(F.avg(F.col(value_col).cast("double")))
    any_value = F.lit(False)
    for v in values:
        any_value = any_value | F.col(v).isNotNull()
    return wide.where(any_value)


def explode_history(df: DataFrame, keep: Sequence[str], history: str = "history") -> DataFrame:
    """One row per entry of an array-of-struct history, with its 0-based position."""
    return df.select(
        *keep, F.posexplode(history).alias("pos", "__entry")
    ).select(*keep, "pos", F.col("__entry.day").alias("day"), F.col("__entry.total").alias("total"))


def history_by_day(locations: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode histories to (keys, day, date, total); a repeated day keeps its last entry."""
    rows = explode_history(locations, list(keys))
    last = rows.groupBy(*keys, "day").agg(F.max_by("total", "pos").alias("total"))
    return last.withColumn("date", parse_date("day", MONTH_DAY_SHORT_YEAR))


def keep_around_falls(df: DataFrame, history: str = "history") -> DataFrame:
    """Shorten histories to the days around a fall of the total, in order of date.

    Between the days that stay, totals only rise, so comparing each day with the one
    before it finds the same falls.  Days without a date or a total, several
    entries for a date, and a history's ends stay too.
    """
    entry = lambda e, i: F.struct(parse_date(e["day"], MONTH_DAY_SHORT_YEAR).alias("date"), e["day"].alias("day"), i.alias("pos"), e["total"].alias("total"))
    df = df.withColumn("__days", F.array_sort(F.transform(history, entry)))

    def rises(at: Column, i: Column) -> Column:
        before = F.get("__days", i - 1)
        return F.coalesce((at["date"] > before["date"]) & (at["total"] >= before["total"]), F.lit(False))

    df = df.withColumn("__rises", F.transform("__days", rises))
    # the day before a repeated date is two entries before the first repeat
    steady = lambda i: F.get("__rises", i - 1) & F.get("__rises", i) & F.get("__rises", i + 1) & F.get("__rises", i + 2)
    near = F.filter("__days", lambda _, i: ~F.coalesce(steady(i), F.lit(False)))
    return df.withColumn(history, F.transform(near, lambda e: F.struct(e["day"].alias("day"), e["total"].alias("total")))).drop("__days", "__rises")


def align_series(entries: DataFrame, keys: Sequence[str], first: str = "confirmed", second: str = "deaths") -> DataFrame:
    """Pair two metrics' totals by location and day; days missing from either are dropped.

    ``entries`` holds one entry per (metric, keys) with its history.  Both
    metrics' histories are exploded in one pass and paired by one
    aggregation per (keys, day), with no join between the two histories; a
    day repeated within a history keeps its last entry.  Output columns:
    keys, day, date, ``first``, ``second``.
    """
    rows = explode_history(entries.where(F.col("metric").isin(first, second)), [*keys, "metric"])
    aggs = []
    for metric in (first, second):
        mine = F.col("metric") == metric
        aggs += [
            F.max_by(F.when(mine, F.col("total")), F.when(mine, F.col("pos"))).alias(metric),
            F.max(mine.cast("int")).alias(f"__has_{metric}"),
        ]
    paired = rows.groupBy(*keys, "day").agg(*aggs).where((F.col(f"__has_{first}") == 1) & (F.col(f"__has_{second}") == 1))
    return paired.select(*keys, "day", parse_date("day", MONTH_DAY_SHORT_YEAR).alias("date"), first, second)


def clone_series(df: DataFrame, key: str, selected: DataFrame, new_key: str) -> DataFrame:
    """Append copies of the ``selected`` rows with ``key`` replaced by ``new_key``.

    ``selected`` holds the rows to copy plus a ``new_key`` column; the copy's
    other columns are unchanged.
    """
    copies = selected.withColumn(key, F.col(new_key)).drop(new_key)
    return df.unionByName(copies.select(*df.columns))


def overlay_facts(overlay: DataFrame, keys: Sequence[str], date: str) -> tuple[DataFrame, DataFrame]:
    """What an overlay says per date and at its end.

    ``overlay`` holds (keys, date, total, row_no): a second source's running
    total in its own row order.  Returns (keys, date, __total), the total of
    each date's last row, and (keys, __last_date, __last_total), the last
    date and the last row's total.  The ends derive from the per-date rows,
    so the overlay is read once.
    """
    on_date = overlay.groupBy(*keys, date).agg(F.max_by("total", "row_no").alias("__total"), F.max("row_no").alias("__row"))
    ends = on_date.groupBy(*keys).agg(F.max(date).alias("__last_date"), F.max_by("__total", "__row").alias("__last_total"))
    return on_date.drop("__row"), ends


def overlaid_value(date: str) -> Column:
    """The overlay's value on a base date, after joining ``overlay_facts``: that date's
    total, else the last total if the date is after the overlay's end, else 0."""
    return F.coalesce(F.col("__total"), F.when(F.col(date) > F.col("__last_date"), F.col("__last_total")), F.lit(0)).cast("long")


def overlay_series(
    base: DataFrame, overlay: DataFrame, keys: Sequence[str], date: str, value: str, out: str
) -> DataFrame:
    """Replace ``value`` with an overlay source's running total, carried forward.

    On a base date that the overlay has, the overlaid value is that date's
    total (its last row if several); after the overlay's last date, its last
    total; on any other date, 0.
    """
    on_date, ends = overlay_facts(overlay, keys, date)
    joined = base.join(on_date, on=[*keys, date], how="left").join(ends, on=list(keys), how="left")
    return joined.withColumn(out, overlaid_value(date)).drop("__total", "__last_date", "__last_total")


def sheet_running_total(rows: DataFrame, book: str, order: str, cell: str, out: str = "total") -> DataFrame:
    """Running total of a worksheet column per book, in row order, blanks as 0."""
    return rows.withColumn(out, running_total_expr([book], [order], cell).cast("long"))


def union_append(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Append tables by column name, keeping duplicates; missing columns become NULL."""
    out = first
    for other in others:
        out = out.unionByName(other, allowMissingColumns=True)
    return out
