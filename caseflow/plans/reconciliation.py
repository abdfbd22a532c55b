"""Make the areas' case counts add up to the country totals of the case tracker."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.plans.comparison import daily_changes
from caseflow.plans.countries import whole_country_entries
from caseflow.plans.spread import daily_new_cases
from caseflow.session import checkpoint_root, ship_package
from caseflow.sources.tables import read_table

AREA = ["country_code", "area_code"]
# Added to every reported count.
SMALLEST = 0.5
# The fit ends one step after no month is further off than this share of its country's cases.
CLOSE_ENOUGH = 1e-9
LONGEST_STEP = 5.0
MOST_PASSES = 100
# Countries whose sums a task holds before it sends them on.
COUNTRIES_HELD = 1000


class Fit(NamedTuple):
    """How far the fit of a country's months has come: the weights' logarithms and the step that led there."""

    country_code: str
    counts: np.ndarray
    logs: np.ndarray
    value: float
    gap: float
    start: np.ndarray
    step: np.ndarray
    done: bool


FIT = "country_code string, counts array<double>, logs array<double>, value double, gap double, start array<double>, step array<double>, done boolean"


def counts_to_reconcile(daily: DataFrame, tracker: DataFrame) -> DataFrame:
    """One row per area: its new cases by month, the country's counts for the same months, and the area's share of them.

    Arrays hold one entry for each month that both sources cover.  Countries
    without any cases in one of the sources are left out.
    """
    reported = daily_new_cases(daily, AREA).groupBy(*AREA, F.trunc("date", "month").alias("month")).agg(F.sum("new_cases").alias("cases"))
    entries = whole_country_entries(tracker.where("metric = 'confirmed'"), "history")
    counted = daily_changes(entries, ["country_code"]).groupBy("country_code", F.trunc("date", "month").alias("month"))
    counted = counted.agg(F.greatest(F.sum("new"), F.lit(0)).cast("double").alias("count"))
    covered = counted.join(reported.select("country_code", "month").distinct(), ["country_code", "month"])
    countries = covered.groupBy("country_code").agg(F.sort_array(F.collect_list(F.struct("month", "count"))).alias("m"))

    by_month = reported.groupBy(*AREA).agg(F.map_from_entries(F.collect_list(F.struct("month", "cases"))).alias("cases"))
    areas = daily.select(*AREA).where("country_code is not null and area_code is not null").distinct()
    areas = areas.join(by_month, AREA, "left").join(countries, "country_code").select(
        *AREA,
        F.col("m.month").alias("months"),
        F.col("m.count").alias("counts"),
        F.transform("m", lambda m: F.coalesce(F.try_element_at("cases", m["month"]), F.lit(0.0))).alias("reported"),
    )
    areas = areas.withColumns({"cases": _total("reported"), "count": _total("counts")})
    totals = areas.groupBy("country_code").agg(F.sum("cases").alias("country_cases"))
    areas = areas.join(totals, "country_code").where("country_cases > 0 and count > 0")
    return areas.select(*AREA, "months", "counts", "reported", (F.col("cases") / F.col("country_cases") * F.col("count")).alias("share"))


def _total(values: str) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, v: total + v)


def month_sums(areas: DataFrame) -> DataFrame:
    """What the areas' shares add up to if months weigh exp(``logs``): (country_code, sums), some rows a country.

    ``sums`` holds the sum of log sizes, the months' sums and how each month's sum
    moves with each weight.  Tasks send on sums only, at most a calendar's months squared a country.
    """

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for country, own in batch.groupby("country_code"):
                share = own["share"].to_numpy()
                sizes = (np.stack(own["reported"]) + SMALLEST) * np.exp(own["logs"].iloc[0])
                total = sizes.sum(axis=1)
                parts = sizes / total[:, None]
                held = share @ parts
                moves = np.diag(held) - (parts * share[:, None]).T @ parts
                found = np.concatenate([[share @ np.log(total)], held, moves.ravel()])
                sums[country] = sums[country] + found if country in sums else found
                if len(sums) >= COUNTRIES_HELD:
                    yield pd.DataFrame({"country_code": list(sums), "sums": list(sums.values())})
                    sums = {}
        if sums:
            yield pd.DataFrame({"country_code": list(sums), "sums": list(sums.values())})

    return areas.select("country_code", "share", "reported", "logs").mapInPandas(add, "country_code string, sums array<double>")


def next_weights(at: Fit, sums: np.ndarray) -> Fit:
    """One step of Newton's method for a country; a step that doesn't lower the function is halved."""
    k, n = at.counts, len(at.counts)
    size, held, moves = sums[0], sums[1 : n + 1], sums[n + 1 :].reshape(n, n)
    some = k > 0
    value, gap = size - k[some] @ at.logs[some], np.abs(held - k).max() / k.sum()
    if value > at.value and gap > at.gap:
        return at._replace(logs=at.start + at.step / 2, step=at.step / 2)
    scale = np.sqrt(held[some])
    # weights matter only in proportion, so the direction that scales all alike is held fixed
    matrix = moves[np.ix_(some, some)] / np.outer(scale, scale) + np.outer(scale, scale) / k.sum()
    step = np.zeros(n)
    step[some] = np.clip(np.linalg.solve(matrix, (k - held)[some] / scale) / scale, -LONGEST_STEP, LONGEST_STEP)
    return Fit(at.country_code, k, at.logs + step, value, gap, at.logs, step, bool(gap < CLOSE_ENOUGH))


def fit_months(areas: DataFrame) -> DataFrame:
    """(country_code, weights): weights of each country's months with which its areas' shares add up to its counts.

    They minimise a convex function, which Newton's method does in a few passes
    over the areas, where scaling rows and columns in turn can take hundreds.  All
    countries take their steps at once, in tasks; the driver only learns whether any is left.
    """

    def start(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            first = ((c, k, np.where(k > 0, 0.0, -np.inf)) for c, k in zip(batch["country_code"], batch["counts"], strict=True))
            yield pd.DataFrame([Fit(c, k, logs, np.inf, np.inf, logs, np.zeros(len(k)), False) for c, k, logs in first], columns=Fit._fields)

    def step(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sums = (np.sum(np.stack(parts), axis=0) for parts in batch.pop("parts"))
            yield pd.DataFrame([next_weights(Fit(*row), s) for row, s in zip(batch.itertuples(index=False), sums, strict=True)], columns=Fit._fields)

    countries = areas.groupBy("country_code").agg(F.any_value("counts").alias("counts"))
    fits = countries.mapInPandas(start, FIT).checkpoint()
    for _ in range(MOST_PASSES):
        left = fits.where("not done")
        if left.isEmpty():
            return fits.select("country_code", F.transform("logs", F.exp).alias("weights"))
        sums = month_sums(areas.join(left.select("country_code", "logs"), "country_code"))
        parts = sums.groupBy("country_code").agg(F.collect_list("sums").alias("parts"))
        moved = left.join(parts, "country_code").select(*Fit._fields, "parts").mapInPandas(step, FIT)
        fits = fits.where("done").unionByName(moved).checkpoint()
    raise RuntimeError(f"no months' weights found for {[r.country_code for r in fits.where('not done').limit(10).collect()]} or more")


def reconciled_counts(daily: DataFrame, tracker: DataFrame) -> DataFrame:
    """Monthly new cases per area, as reported and such that they add up to the tracker's country counts.

    Each area keeps its share of its country's cases over all months, and each month's areas
    add up to the tracker's count.  Between these the counts stay in
    proportion to what was reported plus a half, so that a month without
    reports can take cases.
    """
    ship_package(daily.sparkSession)
    checkpoint_root(daily.sparkSession)
    areas = counts_to_reconcile(daily, tracker).checkpoint()
    sized = areas.join(fit_months(areas), "country_code").withColumn("sizes", F.zip_with("reported", "weights", lambda n, w: (n + SMALLEST) * w))
    sized = sized.withColumn("scale", F.col("share") / _total("sizes"))
    months = sized.select(*AREA, "scale", F.explode(F.arrays_zip("months", "reported", "sizes")).alias("m"))
    return months.select(*AREA, "m.months", "m.reported", (F.col("scale") * F.col("m.sizes")).alias("reconciled")).withColumnRenamed("months", "month")


def reconciled_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return reconciled_counts(read_table(spark, folder, "regional_daily"), read_table(spark, folder, "tracker_locations"))
