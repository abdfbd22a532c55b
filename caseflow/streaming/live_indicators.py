"""Indicators for each report at the moment it arrives.

The regional feed is read as a stream in the order of ingestion.  Spark keeps,
for each area, what earlier reports said about every date, and each new report is
set against that.  Rows are never changed afterwards: a revision gets a row
of its own.

Reports ingested at the same instant don't know of each other.  They wait in the
state until a later one comes, so it makes no difference where batches end.
Spark's checkpoint holds state and progress together and its file sink counts only
finished batches, so a stream that was stopped goes on without losing or repeating
reports.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from caseflow.functions.numbers import per_capita
from caseflow.operators.dimensions import lookup_join
from caseflow.session import ship_package
from caseflow.sources.tables import REGIONAL_DAILY

REPORT = "area_code string, date date, ingested_at timestamp_ntz, revises boolean, late boolean, previous_date date, new_conf double, current_hospFilled double"
# Days are counted from 1970.  Totals and occupancy are listed only for dates that have them.
KNOWN = "days array<int>, conf_days array<int>, conf array<double>, hosp_days array<int>, hosp array<double>, at long, wait_days array<int>, wait_conf array<double>, wait_hosp array<double>"


def _put(days: list[int], values: list[float], day: int, value: float) -> None:
    """Set, replace or (without a value) remove a day in two lists sorted by day."""
    k = bisect_left(days, day)
    there = k < len(days) and days[k] == day
    if there:
        del days[k], values[k]
    if not math.isnan(value):
        days.insert(k, day)
        values.insert(k, value)


class AreaReports:
    """What an area's reports have said so far, per date only the latest of them."""

    def __init__(self, state: tuple | None = None):
        lists = [[], [], [], [], [], -(1 << 63), [], [], []] if state is None else [list(v) if isinstance(v, (list, tuple)) else v for v in state]
        self.days, self.conf_days, self.conf, self.hosp_days, self.hosp, self.at, self.wait_days, self.wait_conf, self.wait_hosp = lists

    def state(self) -> tuple:
        return self.days, self.conf_days, self.conf, self.hosp_days, self.hosp, self.at, self.wait_days, self.wait_conf, self.wait_hosp

    def add(self, at: int, day: int, conf: float, hosp: float) -> tuple | None:
        """(revises, late, previous day, new cases, filled occupancy) of a report; None for a copy."""
        if at != self.at:
            for waiting in zip(self.wait_days, self.wait_conf, self.wait_hosp, strict=True):
                self._learn(*waiting)
            self.at, self.wait_days, self.wait_conf, self.wait_hosp = at, [], [], []
        elif day in self.wait_days:
            return None
        self.wait_days.append(day)
        self.wait_conf.append(conf)
        self.wait_hosp.append(hosp)
        k = bisect_left(self.days, day)
        c, h = bisect_left(self.conf_days, day), bisect_left(self.hosp_days, day)
        new = conf - self.conf[c - 1] if c and not math.isnan(conf) else 0.0
        filled = hosp if not math.isnan(hosp) else self.hosp[h - 1] if h else None
        return k < len(self.days) and self.days[k] == day, bool(self.days) and self.days[-1] > day, self.conf_days[c - 1] if c else None, new, filled

    def _learn(self, day: int, conf: float, hosp: float) -> None:
        k = bisect_left(self.days, day)
        if k == len(self.days) or self.days[k] != day:
            self.days.insert(k, day)
        _put(self.conf_days, self.conf, day, conf)
        _put(self.hosp_days, self.hosp, day, hosp)


def _judge(key: tuple[str], parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    area = AreaReports(state.get if state.exists else None)
    # a batch's reports of an area come in no order
    rows = pd.concat(list(parts)).sort_values(["at", "day"])
    found = []
    for at, day, conf, hosp in zip(rows["at"], rows["day"], rows["ncumul_conf"], rows["current_hosp"], strict=True):
        report = area.add(int(at), int(day), conf, hosp)
        if report is not None:
            found.append((key[0], day, at, *report))
    state.update(area.state())
    out = pd.DataFrame(found, columns=["area_code", "date", "ingested_at", "revises", "late", "previous_date", "new_conf", "current_hospFilled"])
    for column in ("date", "previous_date"):
        days = pd.to_datetime(out[column].astype("float"), unit="D")
        out[column] = days.dt.date.where(days.notna(), None)
    yield out.assign(ingested_at=pd.to_datetime(out["ingested_at"], unit="us"), current_hospFilled=out["current_hospFilled"].astype("float"))


def live_reports(feed: DataFrame) -> DataFrame:
    """What each report of a streamed feed says against the area's earlier ones.

    Reports must come in the order of ``ingested_at``; a batch may hold any span of
    time, in any order.  Copies count once and reports without an area don't.
    """
    ship_package(feed.sparkSession)
    micros = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', ingested_at)")
    rows = feed.where("area_code is not null").select("area_code", micros.alias("at"), F.unix_date("date").alias("day"), "ncumul_conf", "current_hosp")
    return rows.groupBy("area_code").applyInPandasWithState(_judge, REPORT, KNOWN, "append", GroupStateTimeout.NoTimeout)


def start_live_indicators(spark: SparkSession, landing: str, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start judging the Parquet feed files that land in ``landing``; results are appended to ``table``.

    With ``available_now`` the query takes in everything present as one batch and
    stops; otherwise it keeps running and picks up new files as they land.
    """
    reports = live_reports(spark.readStream.schema(REGIONAL_DAILY).parquet(landing))
    writer = reports.writeStream.format("parquet").outputMode("append").option("path", table).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def read_live_indicators(spark: SparkSession, table: str, population: DataFrame) -> DataFrame:
    """The reports judged so far, with new cases per 100,000 inhabitants as populations are now."""
    from caseflow.plans.regional import PER_100K, POP, area_populations

    judged = lookup_join(spark.read.schema(REPORT).parquet(table), area_populations(population), "area_code", [POP])
    rate = per_capita(PER_100K, POP, "new_conf").alias("new_confper100k")
    return judged.select("area_code", "date", "ingested_at", "revises", "late", "previous_date", "new_conf", rate, "current_hospFilled")
