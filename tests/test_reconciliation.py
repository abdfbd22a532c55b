"""Reconciled counts against scaling rows and columns in turn, country by country."""

from __future__ import annotations

import numpy as np
import pytest

from caseflow.plans.reconciliation import counts_to_reconcile, fit_months, reconciled_counts
from caseflow.sources.tables import read_table
from tests.conftest import scale_folder


def scaled_in_turn(reported: np.ndarray, shares: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Scale areas to their shares and months to their counts until both hold; areas without cases get none."""
    some = shares > 0
    cells = (reported[some] + 0.5) * (counts > 0)
    for _ in range(5000):
        held = cells.sum(axis=0)
        cells = cells * np.divide(counts, held, out=np.zeros_like(held), where=held > 0)
        cells = cells * (shares[some] / cells.sum(axis=1))[:, None]
    result = np.zeros_like(reported)
    result[some] = cells
    return result


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_scaling_in_turn(spark, scale):
    tables = [read_table(spark, scale_folder(scale), t) for t in ("regional_daily", "tracker_locations")]
    areas = counts_to_reconcile(*tables).toPandas()
    got = {(r.country_code, r.area_code, r.month): r for r in reconciled_counts(*tables).collect()}
    assert len(got) == areas["months"].map(len).sum() > 0
    for country, own in areas.groupby("country_code"):
        counts, shares = np.array(own["counts"].iloc[0]), own["share"].to_numpy()
        assert shares.sum() == pytest.approx(counts.sum())
        expected = scaled_in_turn(np.stack(own["reported"]), shares, counts)
        for area, months, reported, cells in zip(own["area_code"], own["months"], own["reported"], expected, strict=True):
            for month, n, cell in zip(months, reported, cells, strict=True):
                row = got[country, area, month]
                assert row.reported == n and row.reconciled == pytest.approx(cell, rel=1e-6, abs=1e-9)


def test_tasks_without_a_country_left(spark):
    """A country that fits at once leaves its tasks nothing to do while another one still takes steps."""
    rows = [("A", "A-1", 5.0, [2.0, 3.0], [2.0, 3.0]), ("B", "B-1", 30.0, [1.0, 9.0], [20.0, 20.0]), ("B", "B-2", 10.0, [8.0, 1.0], [20.0, 20.0])]
    areas = spark.createDataFrame(rows, "country_code string, area_code string, share double, reported array<double>, counts array<double>")
    weights = {r.country_code: np.array(r.weights) for r in fit_months(areas.repartition(16, "area_code")).collect()}
    assert set(weights) == {"A", "B"}
    sizes = (np.array([[1.0, 9.0], [8.0, 1.0]]) + 0.5) * weights["B"]
    assert (sizes / sizes.sum(axis=1)[:, None] * [[30.0], [10.0]]).sum(axis=0) == pytest.approx([20, 20])


def test_nothing_to_reconcile(spark):
    daily, tracker = (read_table(spark, scale_folder("sf0.01"), t) for t in ("regional_daily", "tracker_locations"))
    assert reconciled_counts(daily.limit(0), tracker).count() == 0
