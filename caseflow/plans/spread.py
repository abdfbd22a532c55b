"""How an epidemic moves: new cases by calendar day, and what follows from them.

Areas report cumulative totals on some days only.  ``daily_new_cases`` spreads the
rise between two reports evenly over the days between them, which gives
series without gaps.  They hold at most one row for each calendar day of an area,
so windows and groups by area stay small however often areas report.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caseflow.operators.keys import latest_revision
from caseflow.session import ship_package
from caseflow.sources.tables import read_table

WEEK = 7
# Share of the infections that someone causes 1, 2, ... days after falling ill.
SERIAL_INTERVAL = (0.05, 0.15, 0.2, 0.2, 0.15, 0.1, 0.08, 0.04, 0.03)
LEAST_PHASE_DAYS = 14
PHASE_COST = 10.0
LONGEST_LAG = 28
LEAST_LAG_DATES = 60


def daily_new_cases(daily: DataFrame, keys: Sequence[str] = ("area_code",)) -> DataFrame:
    """(keys, date, new_cases) for each day after an area's first counted date up to its last.

    Reports without a key or a total are ignored, and of each date's reports
    the one ingested last counts.  A total that falls gives 0 new cases.
    """
    reported = daily.where(" and ".join(f"{c} is not null" for c in (*keys, "ncumul_conf"))).select(*keys, "date", "ingested_at", "ncumul_conf")
    counted = latest_revision(reported, [*keys, "date"], "ingested_at")
    before = F.lag(F.struct("date", "ncumul_conf")).over(Window.partitionBy(*keys).orderBy("date"))
    rises = counted.withColumn("before", before).where("before is not null")
    a_day = F.greatest(F.col("ncumul_conf") - F.col("before.ncumul_conf"), F.lit(0.0)) / F.datediff("date", "before.date")
    return rises.select(*keys, F.explode(F.sequence(F.date_add("before.date", 1), "date")).alias("date"), a_day.alias("new_cases"))


def weekly_cases(daily: DataFrame) -> DataFrame:
    """(area_code, date, new_cases7): new cases of each day and the 6 before, where all 7 exist."""
    by_day = Window.partitionBy("area_code").orderBy("date")
    sums = {"new_cases7": F.sum("new_cases").over(by_day.rowsBetween(1 - WEEK, 0)), "day": F.row_number().over(by_day)}
    return daily_new_cases(daily).withColumns(sums).where(F.col("day") >= WEEK).select("area_code", "date", "new_cases7")


def reproduction_number(daily: DataFrame, weights: Sequence[float] = SERIAL_INTERVAL) -> DataFrame:
    """Per area and day, a week's new cases against those that earlier cases would cause at a steady level.

    ``weights`` says how infections spread over the days after the infecting
    case.  ``r`` is NULL where no earlier cases could have caused any.
    """
    by_day = Window.partitionBy("area_code").orderBy("date")
    pressure = sum(F.lit(w) * F.lag("new_cases7", s).over(by_day) for s, w in enumerate(weights, start=1))
    weeks = weekly_cases(daily).withColumns({"pressure": pressure, "day": F.row_number().over(by_day)}).where(F.col("day") > len(weights))
    return weeks.select("area_code", "date", "new_cases7", F.try_divide("new_cases7", "pressure").alias("r"))


def reproduction_number_job(spark: SparkSession, folder: str) -> DataFrame:
    return reproduction_number(read_table(spark, folder, "regional_daily"))


def cut_phases(y: np.ndarray, least: int = LEAST_PHASE_DAYS, cost: float = PHASE_COST) -> list[tuple[int, int, float]]:
    """The cheapest cut of ``y`` into straight phases: (first, last, slope) of each.

    A phase has ``least`` values or more and costs ``cost`` plus the squared
    errors of its line.  ``total[e]`` is the least cost of the first e values,
    found from the best start of the last phase.  A start that is already no better than
    a new phase at e can't win once that phase would be long enough, and is
    passed over from there on.  No phase starts less than ``least`` values before its
    end, so that many ends are compared with all starts at once.
    """
    n = len(y)
    y = y - y.mean()
    sums = [np.concatenate([[0.0], np.cumsum(v)]) for v in (y, np.arange(n) * y, y * y)]

    def line(start: np.ndarray, end: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        size = end - start
        s, st, ss = (v[end] - v[start] for v in sums)
        spread = size * (size * size - 1.0) / 12
        slope = (st - (start + (size - 1) / 2) * s) / spread
        return slope, np.maximum(ss - s * s / size - slope * slope * spread, 0.0)

    total, begin = np.full(n + 1, np.inf), np.zeros(n + 1, int)
    total[0] = 0.0
    useful = np.full(n + 1, n + 1)
    for first in range(least, n + 1, least):
        end = np.arange(first, min(first + least, n + 1))[:, None]
        starts = np.flatnonzero((useful[:first] > first) & np.isfinite(total[:first]))
        fits = (starts <= end - least) & (useful[starts] > end)
        with np.errstate(divide="ignore", invalid="ignore"):  # phases too short for a line don't fit
            reached = np.where(fits, total[starts] + line(starts, end)[1], np.inf)
        best = reached.argmin(axis=1)[:, None]
        total[end], begin[end] = np.take_along_axis(reached, best, axis=1) + cost, starts[best]
        passed = np.where(fits & (reached >= total[end]), end + least, n + 1).min(axis=0)
        useful[starts] = np.minimum(useful[starts], passed)
    phases, end = [], n
    while end:
        start = int(begin[end])
        phases.append((start, end - 1, float(line(np.array([start]), end)[0][0])))
        end = start
    return phases[::-1]


def trend_breaks(daily: DataFrame, least_days: int = LEAST_PHASE_DAYS, cost: float = PHASE_COST) -> DataFrame:
    """Phases of steady growth or decline per area: start_date, end_date and growth, the daily factor.

    The logarithm of weekly cases is cut so that straight lines fit it best;
    each further phase must save ``cost`` in squared errors.  Areas with
    fewer than ``least_days`` days are left out.
    """
    ship_package(daily.sparkSession)
    weeks = weekly_cases(daily).select("area_code", "date", F.log1p("new_cases7").alias("y"))

    def cut(area: pd.DataFrame) -> pd.DataFrame:
        area = area.sort_values("date", ignore_index=True)
        phases = cut_phases(area["y"].to_numpy(), least_days, cost) if len(area) >= least_days else []
        first, last, slope = (list(v) for v in zip(*phases, strict=True)) if phases else ([], [], [])
        return pd.DataFrame({
            "area_code": area["area_code"].iloc[first].to_numpy(), "start_date": area["date"].iloc[first].to_numpy(),
            "end_date": area["date"].iloc[last].to_numpy(), "growth": np.exp(np.array(slope, float)),
        })

    return weeks.groupBy("area_code").applyInPandas(cut, "area_code string, start_date date, end_date date, growth double")


def trend_breaks_job(spark: SparkSession, folder: str) -> DataFrame:
    return trend_breaks(read_table(spark, folder, "regional_daily"))


def hospital_lead_time(daily: DataFrame, longest_lag: int = LONGEST_LAG, least_dates: int = LEAST_LAG_DATES) -> DataFrame:
    """How many days hospital occupancy trails new cases, per area.

    For each lag the occupancy of a date is correlated with the weekly cases
    that many days earlier.  The lag with the greatest correlation wins, the
    smallest if tied; lags with fewer than ``least_dates`` dates or a constant
    side don't count.
    """
    reported = daily.where("area_code is not null").select("area_code", "date", "ingested_at", "current_hosp")
    occupancy = latest_revision(reported, ["area_code", "date"], "ingested_at").select("area_code", "date", "current_hosp")
    days = occupancy.join(weekly_cases(daily), ["area_code", "date"], "full")
    by_day = Window.partitionBy("area_code").orderBy(F.unix_date("date"))
    lags = [F.struct(F.lit(k).alias("lag"), F.max("new_cases7").over(by_day.rangeBetween(-k, -k)).alias("cases")) for k in range(longest_lag + 1)]
    pairs = days.withColumn("lags", F.array(*lags)).where("current_hosp is not null").select("area_code", "current_hosp", F.explode("lags").alias("l"))
    pairs = pairs.where("l.cases is not null").select("area_code", "current_hosp", "l.lag", "l.cases")
    # corr() fails on a constant side, which has a spread of 0
    spread = F.stddev_pop("current_hosp") * F.stddev_pop("cases")
    # still dealt out by area, so this aggregation needs no shuffle
    fits = pairs.groupBy("area_code", "lag").agg(
        F.try_divide(F.covar_pop("current_hosp", "cases"), spread).alias("correlation"),
        F.count(F.lit(1)).alias("dates"),
        ((F.min("current_hosp") < F.max("current_hosp")) & (F.min("cases") < F.max("cases"))).alias("varies"),
    )
    best = fits.where(F.col("varies") & (F.col("dates") >= least_dates)).groupBy("area_code").agg(F.max(F.struct("correlation", -F.col("lag"), "dates")).alias("b"))
    return best.select("area_code", (-F.col("b.col2")).alias("lag_days"), "b.correlation", "b.dates")


def hospital_lead_time_job(spark: SparkSession, folder: str) -> DataFrame:
    return hospital_lead_time(read_table(spark, folder, "regional_daily"))


# Reference SQL (DuckDB dialect) over tables registered under their own names.

_WEEKLY_CASES = """
WITH counted AS (
  SELECT area_code, date, ncumul_conf FROM regional_daily WHERE area_code IS NOT NULL AND ncumul_conf IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY area_code, date ORDER BY ingested_at DESC) = 1
), rises AS (
  SELECT *, lag(date) OVER w AS d0, lag(ncumul_conf) OVER w AS c0 FROM counted WINDOW w AS (PARTITION BY area_code ORDER BY date)
), days AS (
  SELECT area_code, CAST(unnest(generate_series(CAST(d0 + 1 AS TIMESTAMP), CAST(date AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS date,
    greatest(ncumul_conf - c0, 0) / (date - d0) AS n
  FROM rises WHERE d0 IS NOT NULL
), weeks AS (
  SELECT area_code, date, list_sum(list(n) OVER w7) AS new_cases7, row_number() OVER w AS day FROM days
  WINDOW w AS (PARTITION BY area_code ORDER BY date), w7 AS (PARTITION BY area_code ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
  QUALIFY day >= 7
)"""

REPRODUCTION_NUMBER_SQL = f"""{_WEEKLY_CASES}, pressed AS (
  SELECT area_code, date, new_cases7, row_number() OVER w AS day,
    {" + ".join(f"{w} * lag(new_cases7, {s}) OVER w" for s, w in enumerate(SERIAL_INTERVAL, start=1))} AS pressure
  FROM weeks WINDOW w AS (PARTITION BY area_code ORDER BY date)
)
SELECT area_code, date, new_cases7, CASE WHEN pressure > 0 THEN new_cases7 / pressure END AS r FROM pressed WHERE day > {len(SERIAL_INTERVAL)}
"""

HOSPITAL_LEAD_TIME_SQL = f"""{_WEEKLY_CASES}, occupied AS (
  SELECT area_code, date, current_hosp FROM regional_daily WHERE area_code IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY area_code, date ORDER BY ingested_at DESC) = 1
), fits AS (
  SELECT o.area_code, k, corr(current_hosp, new_cases7) AS c, count(*) AS n
  FROM occupied o CROSS JOIN range({LONGEST_LAG + 1}) lags(k) JOIN weeks w ON w.area_code = o.area_code AND w.date = o.date - CAST(k AS INTEGER)
  WHERE current_hosp IS NOT NULL GROUP BY ALL
  HAVING count(*) >= {LEAST_LAG_DATES} AND min(current_hosp) < max(current_hosp) AND min(new_cases7) < max(new_cases7)
)
SELECT area_code, CAST(k AS INTEGER) AS lag_days, c AS correlation, n AS dates FROM fits
QUALIFY row_number() OVER (PARTITION BY area_code ORDER BY c DESC, k) = 1
"""
