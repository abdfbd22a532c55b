"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _canonical(value):
    if value is None:
        return None
    if isinstance(value, dict):
        return tuple(_canonical(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(_canonical(v) for v in value)
    if isinstance(value, (list, tuple)) or type(value).__name__ == "ndarray":
        return tuple(_canonical(v) for v in value)
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return value
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime().replace(tzinfo=None)
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        try:
            return _canonical(value.item())
        except (ValueError, AttributeError):
            return value
    return value


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((1, ""))
        elif isinstance(v, float):
            out.append((0, f"{v:.6e}"))
        else:
            out.append((0, str(v)))
    return out


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    records = pdf.astype(object).where(pdf.notna(), None).itertuples(index=False, name=None)
    return sorted((tuple(_canonical(v) for v in r) for r in records), key=_sort_key)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return False
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=1e-9)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a)[:19] == str(b)[:19] if len(str(a)) != len(str(b)) else a == b
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, rel: float = 1e-9) -> None:
    """Same multiset of rows, columns by position; floats compared with tolerance."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    got_rows, exp_rows = rows_of(got), rows_of(expected)
    assert len(got_rows) == len(exp_rows), (len(got_rows), len(exp_rows))
    for i, (g, e) in enumerate(zip(got_rows, exp_rows)):
        assert all(_close(a, b, rel) for a, b in zip(g, e)), f"row {i}: got {g}, expected {e}"


def assert_matches_sql(spark_df, folder: str, sql: str, rel: float = 1e-9) -> None:
    con = duckdb_over(folder)
    expected = con.sql(sql).to_arrow_table().to_pandas(date_as_object=True)
    assert_same_rows(spark_df, expected, rel)
