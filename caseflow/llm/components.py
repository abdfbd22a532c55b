"""Connected components of a graph of links, without gathering it anywhere.

Each round first joins up the links within every partition by union-find, which
leaves at most one link per node there.  Two passes over the remaining links
then hang every node below the smallest neighbour it knows (the alternating
large-star and small-star steps).  The graph shrinks to stars around the
smallest id of each component after a few rounds.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.llm.storage import stored
from caseflow.session import ship_package


def forest(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Union-find over some links: (node, smallest connected node) for all but the smallest."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        top = x
        while (up := parent.get(top, top)) != top:
            top = up
        while x != top:
            parent[x], x = top, parent.get(x, x)
        return top

    for a, b in pairs:
        a, b = root(a), root(b)
        if a != b:
            parent[max(a, b)] = min(a, b)
    return [(x, root(x)) for x in list(parent) if root(x) != x]


def _join_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        links = forest(list(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)))
        a, b = zip(*links, strict=True) if links else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["high", "low"])


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Label the nodes of ``links`` (two long columns) with their component's smallest id.

    Returns node and component for every node that has a link to another one.
    Direction, repetition and links of a node to itself don't matter; links
    with a NULL end are ignored.
    """
    ship_package(links.sparkSession)
    a, b = links.columns[:2]
    now = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where(f"{a} <> {b}")
    now = stored(now.mapInArrow(_join_up, "high long, low long").distinct(), "links")
    before, state = None, _state(now)
    while state[0] and state != before:
        both = now.unionAll(now.select(F.col("low").alias("high"), F.col("high").alias("low")))
        lowest = both.groupBy("high").agg(F.min("low").alias("m")).select(F.col("high").alias("at"), F.least("high", "m").alias("m"))
        # large star: every larger neighbour moves below the smallest one
        large = both.join(lowest, both.high == lowest.at).where("low > high").select(F.col("low").alias("high"), F.col("m").alias("low")).distinct()
        # small star: smaller neighbours and the node itself do
        lower = large.groupBy("high").agg(F.min("low").alias("m")).withColumnRenamed("high", "at")
        small = large.join(lower, large.high == lower.at).select(F.explode(F.array(F.struct(F.col("high").alias("x"), "m"), F.struct(F.col("low").alias("x"), "m"))).alias("e"))
        small = small.select(F.col("e.x").alias("high"), F.col("e.m").alias("low")).where("high <> low").distinct()
        now = stored(small, "links")
        before, state = state, _state(now)
    return now.select(F.col("high").alias("node"), F.col("low").alias("component")).unionAll(now.select("low", "low").distinct())
