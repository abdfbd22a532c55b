"""Keyed time-series operators.

A *series* is the rows of one key (area, country, age band, ...) taken in a
stated order, usually date and then a tiebreak column.  Every frame counts
rows, not days, because that is how the published indicators are defined.

All operators are plain window expressions, so several of them over the same
series share one shuffle: Spark hash-partitions the rows by key once and
sorts each partition, then evaluates every window layer on the sorted data.
``over_series`` lays out raw feeds, in which a series can hold any share of the
rows: only series too long for one task are cut into blocks.

Rows whose key is NULL do not form a series and their outputs are NULL.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

# How many window partitions rows with a NULL key are spread over.
NULL_KEY_SPREAD = 1024
# Tiebreak column and seed for range partitioning rows equal in their order.
TIE = "__tiebreak"
RANDOM_SEED = 20200225


def _key_is_null(keys: Sequence[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])


def series_window(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    """Window over each key's rows in ``order`` (missing values last)."""
    order_exprs = [F.col(c).asc_nulls_last() for c in order]
    if keys:
        return Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*order_exprs)
    return Window.orderBy(*order_exprs)


def _mask(keys: Sequence[str], value: Column) -> Column:
    if not keys:
        return value
    return F.when(~_key_is_null(keys), value)


def diff_expr(keys: Sequence[str], order: Sequence[str], col: str, window: WindowSpec | None = None) -> Column:
    """Change from the previous row; 0 on the first row or when either is NULL.

    ``window`` replaces the series window (for rows laid out by ``over_series``).
    """
    w = window if window is not None else series_window(keys, order)
    change = F.col(col).cast("double") - F.lag(F.col(col).cast("double")).over(w)
    return _mask(keys, F.coalesce(change, F.lit(0.0)))


def rolling_mean_expr(
    keys: Sequence[str],
    order: Sequence[str],
    col: str,
    n: int,
    window: WindowSpec | None = None,
) -> Column:
    """Mean of the row and the n-1 rows before it; NULL unless all n are non-NULL."""
    base = window if window is not None else series_window(keys, order)
    frame = base.rowsBetween(1 - n, Window.currentRow)
    value = F.col(col).cast("double")
    return _mask(keys, F.when(F.count(value).over(frame) == n, F.avg(value).over(frame)))


def running_total_expr(keys: Sequence[str], order: Sequence[str], col: str) -> Column:
    """Sum of the column up to and including this row, NULL counted as 0."""
    frame = series_window(keys, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return _mask(keys, F.sum(F.coalesce(F.col(col), F.lit(0))).over(frame))


def row_index(df: DataFrame, order: Sequence[Column], name: str = "index") -> DataFrame:
    """Number all rows from 0 in ``order``, consecutively, without a global window.

    The rows are range-partitioned and sorted on the order columns, then
    checkpointed so the partitioning is fixed.  Each partition's row count
    (one number per partition) gives its starting offset, and
    ``monotonically_increasing_id`` numbers the rows inside it.  No single
    task ever sees more than its own range.
    """
    from caseflow.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    spark = df.sparkSession
    n_parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    # Rows equal in every order column are interchangeable; a seeded random
    # tiebreak lets the range partitioner split even a mass of them.
    ordered = [*order, F.col(TIE)]
    ranged = df.withColumn(TIE, F.rand(RANDOM_SEED)).repartitionByRange(n_parts, *ordered).sortWithinPartitions(*ordered)
    ranged = ranged.withColumns(
        {"__part": F.spark_partition_id(), "__mono": F.monotonically_increasing_id()}
    ).drop(TIE).checkpoint(eager=True)
    sizes = ranged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.withColumn(
        "__offset",
        F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)),
    ).select("__part", F.coalesce("__offset", F.lit(0)).alias("__offset"))
    # One row per partition: small by construction, so a broadcast is safe.
    numbered = ranged.join(F.broadcast(offsets), "__part")
    local = F.col("__mono") - F.shiftleft(F.col("__part").cast("long"), 33)
    return numbered.withColumn(name, (F.col("__offset") + local).cast("long")).drop("__part", "__mono", "__offset")


# -- series of any length ----------------------------------------------------
#
# A feed's series can hold any share of its rows.  Those of more than a block's
# rows are cut into blocks of consecutive rows; all others stay whole, so their
# rows are shuffled once.  Windows partition by (keys, block) and order by position.
#
# For the long ones, exact positions come from a range partition on (keys,
# order), which splits even a single hot key over many tasks, plus
# per-partition row offsets.  Each block also receives a copy of the last ``halo``
# rows of the block before it, enough for frames that look back that far.

POS = "__series_position"
BLOCK = "__series_block"
HALO = "__series_halo"
# Rows of a series that one task sorts at a time.
BLOCK_ROWS = 100_000
# Rows that one task holds on average. Left alone, Spark deals any input out over as many tasks as there are cores.
TASK_ROWS = 250_000
# Parts of groups that a task holds on average, where series are laid out by group.
PARTS_PER_TASK = 4


def short_tasks(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deal a large ``df`` out by ``keys`` so that a task holds some ``TASK_ROWS`` rows; a small one stays as it is."""
    tasks = math.ceil(df.count() / TASK_ROWS)
    return df.repartition(tasks, *keys) if tasks > df.sparkSession.sparkContext.defaultParallelism else df


@dataclass(frozen=True)
class Layout:
    """How the rows that a layer of windows works on lie: whole series, or blocks of them."""

    keys: tuple[str, ...]
    halo: int
    block_rows: int | None = None

    @property
    def window(self) -> WindowSpec:
        """A series' rows in order, for frames that look back at most ``halo`` rows."""
        return self._window()

    def _window(self, descending: bool = False) -> WindowSpec:
        order = F.col(POS).desc() if descending else F.col(POS).asc()
        return Window.partitionBy(*[F.col(k) for k in self.keys], F.col(BLOCK)).orderBy(order)

    def interpolate(self, df: DataFrame, outputs: Mapping[str, str]) -> DataFrame:
        """Fill NULLs linearly in row position, ``outputs`` mapping new column -> source.

        A NULL between values v0 (position p0) and v1 (position p1) becomes
        ``v0 + (v1 - v0) * (p - p0) / (p1 - p0)``; NULLs after the last value take
        that value; NULLs before the first value stay NULL.

        The next value comes from a running frame in descending order, since a
        frame ending at ``unboundedFollowing`` would be re-evaluated for every row.
        """
        known = {t: _known(src) for t, src in outputs.items()}
        if self.block_rows is None:
            carried = {}
        else:
            df = self._join_blocks(df, self._nearest_outside(df, known))
            carried = {f"__{side}_{t}": F.col(f"__c{side}_{t}") for t in outputs for side in ("prev", "next")}
        for side, descending in (("prev", False), ("next", True)):
            frame = self._window(descending).rowsBetween(Window.unboundedPreceding, Window.currentRow)
            nearest = {f"__{side}_{t}": F.last(value, ignorenulls=True).over(frame) for t, value in known.items()}
            df = df.withColumns({name: F.coalesce(value, carried[name]) if carried else value for name, value in nearest.items()})
        filled = {}
        for target, src in outputs.items():
            value = F.col(src).cast("double")
            prev, nxt = F.col(f"__prev_{target}"), F.col(f"__next_{target}")
            p0, v0, p1, v1 = prev["p"], prev["v"], nxt["p"], nxt["v"]
            between = v0 + (v1 - v0) * (F.col(POS) - p0) / (p1 - p0)
            filled[target] = _mask(
                self.keys,
                F.when(value.isNotNull(), value).when(prev.isNotNull() & nxt.isNotNull(), between).when(prev.isNotNull(), v0),
            )
        helpers = [f"__{kind}_{t}" for t in outputs for kind in ("prev", "next", "cprev", "cnext")]
        return df.withColumns(filled).drop(*helpers)

    def _nearest_outside(self, df: DataFrame, known: Mapping[str, Column]) -> DataFrame:
        """The nearest known values before each block's first row and after its last, a row per block."""
        in_body = F.pmod(F.col(POS) - 1, F.lit(self.block_rows)) < self.block_rows - self.halo
        aggs = []
        for target, value in known.items():
            aggs += [
                F.max(value).alias(f"__last_{target}"),
                F.max(F.when(in_body, value)).alias(f"__lastbody_{target}"),
                F.min(value).alias(f"__first_{target}"),
            ]
        per_block = df.where(~F.col(HALO)).groupBy(*self.keys, BLOCK).agg(*aggs)
        by_block = Window.partitionBy(*self.keys).orderBy(BLOCK)
        later_first = Window.partitionBy(*self.keys).orderBy(F.col(BLOCK).desc()).rowsBetween(Window.unboundedPreceding, -1)
        carries = []
        for target in known:
            earlier = F.last(f"__last_{target}", ignorenulls=True).over(by_block.rowsBetween(Window.unboundedPreceding, -2))
            carries.append(F.coalesce(F.lag(f"__lastbody_{target}", 1).over(by_block), earlier).alias(f"__cprev_{target}"))
            carries.append(F.last(f"__first_{target}", ignorenulls=True).over(later_first).alias(f"__cnext_{target}"))
        return per_block.select(*self.keys, BLOCK, *carries)

    def running_total(self, df: DataFrame, col: str, out: str) -> DataFrame:
        """Add the sum of ``col`` up to and including each row, NULL counted as 0."""
        value = F.coalesce(F.col(col), F.lit(0))
        df = df.where(~F.col(HALO))
        total = F.sum(value).over(self.window.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        if self.block_rows is None:
            return df.withColumn(out, _mask(self.keys, total))
        # each block adds the totals of all earlier ones, taken from one row per block
        per_block = df.groupBy(*self.keys, BLOCK).agg(F.sum(value).alias("__total"))
        earlier = Window.partitionBy(*self.keys).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
        carry = F.coalesce(F.sum("__total").over(earlier), F.lit(0)).alias("__carry")
        df = self._join_blocks(df, per_block.select(*self.keys, BLOCK, carry))
        return df.withColumn(out, _mask(self.keys, total + F.col("__carry"))).drop("__carry")

    def _join_blocks(self, df: DataFrame, per_block: DataFrame) -> DataFrame:
        return df.join(F.broadcast(per_block), [*self.keys, BLOCK], "left")


def _known(src: str) -> Column:
    return F.when(F.col(src).isNotNull(), F.struct(F.col(POS).alias("p"), F.col(src).cast("double").alias("v")))


def over_series(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    halo: int,
    layers: Callable[[DataFrame, Layout], DataFrame],
    block_rows: int = BLOCK_ROWS,
    groups: tuple[Column, int] | None = None,
) -> DataFrame:
    """Apply ``layers`` of window expressions to every series of ``df``.

    ``layers`` gets rows and their layout, and adds columns with the layout's
    ``window``, ``interpolate`` and ``running_total``.  Frames may look back at most
    ``halo`` rows.  Rows with a NULL key are spread over many windows, so whatever
    is computed for them must be masked (the expressions of this module are).
    Positions within a series stay in column ``POS``.

    ``groups`` is a function of the keys and how many values it has.  Series of one
    group then lie in as few tasks as their rows need, for a table stored by group.
    """
    if block_rows <= halo:
        raise ValueError(f"blocks of {block_rows} rows cannot carry a halo of {halo} rows")
    from caseflow.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    sizes = df.groupBy(*keys).count().checkpoint()
    is_long = (F.col("count") > block_rows) & ~_key_is_null(keys)
    rows, keyless, long_rows = (n or 0 for n in sizes.agg(*[F.sum(F.when(c, F.col("count"))) for c in (~is_long, _key_is_null(keys), is_long)]).first())
    # at most one key in ``block_rows`` rows, so looking them up moves no rows of the feed
    long = F.broadcast(sizes.where(is_long).select(*keys))
    whole = df.join(long, list(keys), "left_anti").select(df.columns) if long_rows else df
    spread = F.pmod(F.xxhash64(*order), F.lit(NULL_KEY_SPREAD))
    tasks = math.ceil(rows / TASK_ROWS)
    block = F.lit(0).cast("long")
    if groups:
        # these tasks also sort their rows for storing; with several parts each, they get even numbers of rows
        tasks *= 2
        parts = math.ceil(PARTS_PER_TASK * tasks / groups[1])
        block = groups[0] * F.lit(parts).cast("long") + F.pmod(F.hash(*keys), F.lit(parts))
    whole = whole.withColumns({BLOCK: F.when(_key_is_null(keys), spread).otherwise(block), HALO: F.lit(False)})
    if groups:
        whole = whole.repartition(max(tasks, df.sparkSession.sparkContext.defaultParallelism), BLOCK)
    elif tasks > df.sparkSession.sparkContext.defaultParallelism:
        # by the keys alone, if few rows lack one, so that later steps by key find their rows together
        whole = whole.repartition(tasks, *keys, *([BLOCK] if keyless > TASK_ROWS else []))
    whole = whole.withColumn(POS, F.row_number().over(series_window([*keys, BLOCK], order)).cast("long"))
    done = layers(whole, Layout(tuple(keys), halo))
    if long_rows:
        blocks = _block_series(df.join(long, list(keys), "left_semi").select(df.columns), long_rows, keys, order, block_rows, halo)
        done = done.unionByName(layers(blocks, Layout(tuple(keys), halo, block_rows)))
    return done.where(~F.col(HALO)).drop(HALO, BLOCK)


def _block_series(df: DataFrame, rows: int, keys: Sequence[str], order: Sequence[str], block_rows: int, halo: int) -> DataFrame:
    """Add 1-based series positions, block numbers and halo copies to the ``rows`` rows of ``df``.

    Returns every row once with ``HALO`` false, plus, for each block, copies
    of the previous block's last ``halo`` rows with ``HALO`` true.
    """
    tasks = math.ceil(rows / TASK_ROWS)
    n_parts = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), tasks)
    sort_cols = [F.col(k).asc_nulls_first() for k in keys] + [F.col(c).asc_nulls_last() for c in order] + [F.col(TIE)]
    ranged = (
        df.withColumn(TIE, F.rand(RANDOM_SEED))
        .repartitionByRange(n_parts, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumns({"__part": F.spark_partition_id(), "__mono": F.monotonically_increasing_id()})
        .drop(TIE)
        .checkpoint(eager=True)
    )
    parts = ranged.groupBy(*keys, "__part").agg(F.count(F.lit(1)).alias("__n"), F.min("__mono").alias("__first"))
    before = Window.partitionBy(*keys).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("__offset", F.coalesce(F.sum("__n").over(before), F.lit(0))).drop("__n")
    # a row per partition, and one more for each series
    placed = ranged.join(F.broadcast(parts), [*keys, "__part"])
    placed = placed.withColumn(POS, (F.col("__offset") + F.col("__mono") - F.col("__first") + 1).cast("long"))
    placed = placed.withColumn(BLOCK, F.floor((F.col(POS) - 1) / block_rows).cast("long"))
    placed = placed.drop("__part", "__mono", "__offset", "__first")
    # the last rows of a block are written twice: as they are, and for the next block
    tail = F.pmod(F.col(POS) - 1, F.lit(block_rows)) >= block_rows - halo
    copies = F.when(tail, F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
    spread = placed.withColumn(HALO, F.explode(copies))
    spread = spread.withColumn(BLOCK, F.col(BLOCK) + F.col(HALO).cast("long"))
    return spread.repartition(tasks, *keys, BLOCK) if tasks > df.sparkSession.sparkContext.defaultParallelism else spread
