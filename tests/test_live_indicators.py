"""The stream's rows against a plain look at all earlier reports, whatever the batches."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from caseflow.sources.tables import read_table
from caseflow.streaming.live_indicators import read_live_indicators, start_live_indicators
from tests.conftest import scale_folder


def expected(reports: list, people: dict) -> dict:
    """Each report against the latest earlier one of every date."""
    rows = {}
    for r in reports:
        known = {}
        for x in sorted((x for x in reports if x.ingested_at < r.ingested_at), key=lambda x: x.ingested_at):
            known[x.date] = x
        confirmed = max((d for d, x in known.items() if d < r.date and x.ncumul_conf is not None), default=None)
        occupied = max((d for d, x in known.items() if d < r.date and x.current_hosp is not None), default=None)
        new = 0.0 if confirmed is None or r.ncumul_conf is None else r.ncumul_conf - known[confirmed].ncumul_conf
        hosp = r.current_hosp if r.current_hosp is not None else None if occupied is None else known[occupied].current_hosp
        rate = 100000 / (people[r.area_code] * 1000) * new if people.get(r.area_code) else None
        rows[r.area_code, r.date, r.ingested_at] = (r.date in known, any(d > r.date for d in known), confirmed, new, rate, hosp)
    return rows


@pytest.mark.parametrize("cuts", [0, 3])
def test_rows_match_a_plain_look_back(spark, tmp_path, cuts):
    folder = scale_folder("odd")
    daily, population = read_table(spark, folder, "regional_daily"), read_table(spark, folder, "area_population")
    rng = random.Random(cuts)
    areas = sorted(r.area_code for r in daily.where("area_code is not null").select("area_code").distinct().collect())
    chosen = rng.sample(areas, 4)
    # whole minutes, so that reports share an instant, and batches end anywhere, also within one
    few = daily.where(F.col("area_code").isin(chosen) & (F.col("date") < "2020-09-01")).withColumn("ingested_at", F.date_trunc("hour", "ingested_at").cast("timestamp_ntz"))
    few = few.dropDuplicates(["area_code", "date", "ingested_at"]).unionByName(daily.where("area_code is null").limit(3))
    rows = sorted(few.collect(), key=lambda r: r.ingested_at)
    edges = sorted(rng.sample(range(1, len(rows)), cuts))
    landing, table, checkpoint = (str(tmp_path / n) for n in ("landing", "table", "checkpoint"))
    for low, high in zip([0, *edges], [*edges, len(rows)], strict=True):
        # the report before is sent again where it has the same instant as the next
        again = rows[low - 1 : low] if low and rows[low - 1].ingested_at == rows[low].ingested_at else []
        spark.createDataFrame(again + rows[low:high], few.schema).write.mode("append").parquet(landing)
        start_live_indicators(spark, landing, table, checkpoint).awaitTermination()
    people = {r.area_code: r.population_thousands for r in population.collect()}
    by_area: dict = {}
    for r in rows:
        by_area.setdefault(r.area_code, []).append(r)
    want = {k: v for area, reports in by_area.items() if area is not None for k, v in expected(reports, people).items()}
    found = read_live_indicators(spark, table, population).collect()
    got = {tuple(r)[:3]: tuple(r)[3:] for r in found}
    assert len(found) == len(got) == len(want)
    for key, row in want.items():
        assert got[key] == tuple(v if not isinstance(v, float) else pytest.approx(v) for v in row), key
