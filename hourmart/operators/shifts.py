"""Lasting level shifts in a location's readings, as after a sensor was changed.

A series of daily means is cut into segments so that the squared deviations
from each segment's mean, plus a penalty for every cut, are least.  The best
cuts up to a day follow from those up to earlier days, so the exact optimum
takes one pass over the days of a location.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourmart.functions.measures import P_PRESSURE, utc_day, valid

#: Days of a segment and observations of a day at least, and what a cut costs.
LEAST_DAYS = 7
LEAST_OBSERVATIONS = 12
PENALTY = 100.0
#: Totals closer than this (relative to their size) are equal.
TIE = 1e-9


def best_cuts(values: np.ndarray, least: int = LEAST_DAYS, penalty: float = PENALTY) -> list[int]:
    """The positions at which new segments begin.  Ties go to fewer cuts, then to earlier ones."""
    n = len(values)
    if n < 2 * least:
        return []
    values = values - values.mean()
    sums, squares = np.r_[0.0, np.cumsum(values)], np.r_[0.0, np.cumsum(values**2)]
    total = np.full(n + 1, np.inf)
    cuts: list[tuple[int, ...]] = [()] * (n + 1)
    for end in range(least, n + 1):
        begins = np.r_[0, np.arange(least, end - least + 1)]
        inside = squares[end] - squares[begins] - (sums[end] - sums[begins]) ** 2 / (end - begins)
        costs = inside + np.where(begins > 0, total[begins] + penalty, 0.0)
        tied = begins[costs <= costs.min() + TIE * max(1.0, squares[end])].tolist()
        found = [(*cuts[b], b) if b else () for b in tied]
        cuts[end] = min(found, key=lambda c: (len(c), c))
        total[end] = costs.min()
    return list(cuts[n])


def daily_means(observations: DataFrame, column: str) -> DataFrame:
    """Mean reading of each coordinate pair and UTC day with enough valid observations."""
    daily = observations.groupBy("lat", "lon", utc_day("validdate").alias("day"))
    means = daily.agg(F.avg(valid(column)).alias("mean"), F.count(valid(column)).alias("n"))
    return means.where(F.col("n") >= LEAST_OBSERVATIONS).drop("n")


def _shifts(series: pd.DataFrame) -> pd.DataFrame:
    series = series.sort_values("day", ignore_index=True)
    values = series["mean"].to_numpy()
    begins = best_cuts(values)
    levels = [part.mean() for part in np.split(values, begins)]
    found = series.loc[begins, ["lat", "lon", "day"]].rename(columns={"day": "shift_day"})
    return found.assign(change=np.diff(levels))


def level_shifts(observations: DataFrame, column: str = P_PRESSURE) -> DataFrame:
    """The days on which a location's readings jump to a new level, and by how much.

    Observations are reduced to daily means before they are grouped, so a task
    holds one row for each day of a location.
    """
    means = daily_means(observations, column)
    return means.groupBy("lat", "lon").applyInPandas(_shifts, "lat double, lon double, shift_day date, change double")
