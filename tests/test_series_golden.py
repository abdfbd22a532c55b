"""Hand-derived cases and properties of the keyed series operators.

Each golden series is one key in date order; None is a missing value.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from caseflow.functions.dates import DAY_MONTH_YEAR, MONTH_DAY_SHORT_YEAR, YEAR_ONLY, parse_date
from caseflow.functions.numbers import per_capita, strict_number
from caseflow.operators.keys import keep_first, keep_last
from caseflow.operators.reshape import pivot_mean
from caseflow.operators.series import (
    diff_expr,
    over_series,
    rolling_mean_expr,
    row_index,
    running_total_expr,
)

G1 = [None, 10.0, None, None, 16.0, 13.0, None, None]
G2 = [None, 10.0, 12.0, 14.0, 16.0, 13.0, 13.0, 13.0]
UNEVEN_DAYS = [0, 1, 5, 6, 9, 20, 21, 40]


def series(spark, values, key="k", days=None):
    days = days or list(range(len(values)))
    rows = [(key, dt.date(2020, 1, 1) + dt.timedelta(days=d), v) for d, v in zip(days, values)]
    return spark.createDataFrame(rows, "key string, date date, v double")


def interpolate(df, out, src, block_rows=100):
    return over_series(df, ["key"], ["date"], 0, lambda rows, layout: layout.interpolate(rows, {out: src}), block_rows)


def column(df, name):
    return [r[name] for r in df.orderBy("key", "date").collect()]


def approx(values):
    return [None if v is None else pytest.approx(v) for v in values]


def test_g1_difference(spark):
    df = series(spark, G1).withColumn("d", diff_expr(["key"], ["date"], "v"))
    assert column(df, "d") == [0, 0, 0, 0, 0, -3, 0, 0]


@pytest.mark.parametrize("block_rows", [2, 3, 100])
def test_g2_g3_interpolate_then_difference(spark, block_rows):
    df = interpolate(series(spark, G1, days=UNEVEN_DAYS), "i", "v", block_rows)
    assert column(df, "i") == approx(G2)
    df = df.withColumn("d", diff_expr(["key"], ["date"], "i"))
    assert column(df, "d") == approx([0, 0, 2, 2, 2, -3, 0, 0])


def test_g4_g5_full_window_means(spark):
    df = series(spark, G1).withColumn("m", rolling_mean_expr(["key"], ["date"], "v", 2))
    assert column(df, "m") == approx([None, None, None, None, None, 14.5, None, None])
    df = series(spark, G2).withColumn("m", rolling_mean_expr(["key"], ["date"], "v", 3))
    assert column(df, "m") == approx([None, None, None, 12, 14, 43 / 3, 14, 13])


def test_g6_rates_with_unknown_and_zero_population(spark):
    df = spark.createDataFrame([(5.0, 200000.0), (5.0, None), (5.0, 0.0)], "v double, pop double")
    got = [r[0] for r in df.select(per_capita(100000, "pop", "v")).collect()]
    assert got == [2.5, None, None]


def test_g7_pivot_means_and_drops_empty_dates(spark):
    rows = [("d1", "Negative", 10), ("d1", "Negative", 20), ("d1", "Positive", 3), ("d2", "Negative", 7), ("d3", "Positive", None)]
    df = spark.createDataFrame(rows, "d string, outcome string, n long")
    wide = pivot_mean(df, ["d"], "outcome", ["Negative", "Positive"], "n")
    got = sorted((r["d"], r["Negative"], r["Positive"]) for r in wide.collect())
    assert got == [("d1", 15.0, 3.0), ("d2", 7.0, None)]


def day(n):
    return dt.date(2020, 3, n)


def sheet(spark):
    rows = [("b", 1, None, 0), ("b", 2, day(2), 1), ("b", 3, day(3), 2), ("b", 4, day(5), 4), ("b", 5, None, 9), ("b", 6, day(6), 8)]
    return spark.createDataFrame(rows, "book string, row_no long, date date, n long")


def test_g11_keep_first_and_last(spark):
    df = spark.createDataFrame([(0, "AAA", 10), (1, "BBB", 5), (2, "AAA", 12)], "pos long, code string, v long")
    assert sorted((r["code"], r["v"]) for r in keep_first(df, ["code"], "pos").collect()) == [("AAA", 10), ("BBB", 5)]
    assert sorted((r["code"], r["v"]) for r in keep_last(df, ["code"], "pos").collect()) == [("AAA", 12), ("BBB", 5)]


def test_g13_date_texts(spark):
    df = spark.createDataFrame([("3.1.2010", "1803", "1/22/20")], "a string, b string, c string")
    row = df.select(parse_date("a", DAY_MONTH_YEAR), parse_date("b", YEAR_ONLY), parse_date("c", MONTH_DAY_SHORT_YEAR)).first()
    assert tuple(row) == (dt.date(2010, 1, 3), dt.date(1803, 1, 1), dt.date(2020, 1, 22))


def test_strict_numbers_fail_on_junk(spark):
    ok = spark.createDataFrame([(" +12 ",), ("-3",), ("...",), (None,)], "t string")
    assert [r[0] for r in ok.select(strict_number("t", "bigint", markers=("...",))).collect()] == [12, -3, None, None]
    bad = spark.createDataFrame([("12x",)], "t string")
    with pytest.raises(Exception):
        bad.select(strict_number("t", "bigint")).collect()


def test_edge_series_empty_single_all_null_null_key_and_ties(spark):
    empty = spark.createDataFrame([], "key string, date date, v double")
    assert interpolate(empty, "i", "v").count() == 0
    one = series(spark, [4.0]).withColumn("d", diff_expr(["key"], ["date"], "v")).withColumn("m", rolling_mean_expr(["key"], ["date"], "v", 1))
    assert [(r["d"], r["m"]) for r in one.collect()] == [(0.0, 4.0)]
    nulls = interpolate(series(spark, [None, None]), "i", "v")
    assert column(nulls, "i") == [None, None]
    keyless = series(spark, [1.0, None, 2.0], key=None)
    assert column(keyless.withColumn("d", diff_expr(["key"], ["date"], "v")), "d") == [None] * 3
    assert column(interpolate(keyless, "i", "v", block_rows=1), "i") == [None] * 3
    tied = spark.createDataFrame([("k", dt.date(2020, 1, 1), 1.0), ("k", dt.date(2020, 1, 1), 1.0), ("k", dt.date(2020, 1, 2), 4.0)], "key string, date date, v double")
    assert sorted(column(tied.withColumn("d", diff_expr(["key"], ["date"], "v")), "d")) == [0.0, 0.0, 3.0]


values = st.lists(st.one_of(st.none(), st.integers(-50, 50).map(float)), min_size=1, max_size=25)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(values)
def test_difference_undoes_running_total(spark, vals):
    df = series(spark, vals).withColumn("t", running_total_expr(["key"], ["date"], "v")).withColumn("d", diff_expr(["key"], ["date"], "t"))
    expected = [0.0] + [0.0 if v is None else v for v in vals[1:]]
    assert column(df, "d") == approx(expected)


@SETTINGS
@given(values)
def test_interpolation_keeps_known_values_and_is_idempotent(spark, vals):
    once = interpolate(series(spark, vals), "i", "v")
    twice = interpolate(once, "j", "i")
    got = twice.orderBy("date").collect()
    for original, row in zip(vals, got):
        if original is not None:
            assert row["i"] == original
    assert [r["i"] for r in got] == approx([r["j"] for r in got])


@SETTINGS
@given(values)
def test_one_row_mean_is_identity(spark, vals):
    df = series(spark, vals).withColumn("m", rolling_mean_expr(["key"], ["date"], "v", 1))
    assert column(df, "m") == vals


@SETTINGS
@given(st.lists(st.integers(0, 40), min_size=0, max_size=60), st.integers(1, 7))
def test_row_index_is_consecutive_in_order(spark, keys, parts):
    df = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "k long, i long").repartition(parts)
    got = row_index(df, [F.col("k").asc(), F.col("i").asc()]).collect()
    ordered = sorted(got, key=lambda r: r["index"])
    assert [r["index"] for r in ordered] == list(range(len(keys)))
    assert [(r["k"], r["i"]) for r in ordered] == sorted((k, i) for i, k in enumerate(keys))


def test_tasks_hold_no_fixed_share_of_long_series(spark, monkeypatch):
    """Two long series and a short one, over two shuffle partitions and without automatic broadcasts."""
    monkeypatch.setattr("caseflow.operators.series.TASK_ROWS", 200)
    conf = {"spark.sql.shuffle.partitions": "2", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in conf}
    lengths = {"a": 2000, "b": 1500, "c": 50}
    df = spark.createDataFrame([(k, i, float(i * i)) for k, n in lengths.items() for i in range(n)], "key string, n int, v double")

    def layers(rows, layout):
        return layout.running_total(rows.withColumn("d", diff_expr(["key"], [], "v", window=layout.window)), "v", "t")

    try:
        for name, value in conf.items():
            spark.conf.set(name, value)
        got = over_series(df, ["key"], ["n"], 1, layers, block_rows=100)
        assert "SortMergeJoin" not in got._jdf.queryExecution().executedPlan().toString()
        rows = got.withColumn("task", F.spark_partition_id()).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    expected = {(k, i): (float(max(2 * i - 1, 0)), i * (i + 1) * (2 * i + 1) / 6) for k, n in lengths.items() for i in range(n)}
    assert len(rows) == len(expected)
    assert {(r.key, r.n): (r.d, r.t) for r in rows} == expected
    assert max(Counter(r.task for r in rows).values()) < len(rows) / 4
