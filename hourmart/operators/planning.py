"""Load planning: high-water marks, load windows, request grids and gaps.

A window is computed as columns, so one plan covers one global window or one
window per location.  ``now`` is the clock floored to the hour and both ends
of a window are included (24 hours of look-back are 25 points).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourmart.functions.measures import epoch_hours, floor_hour, hours_to_ts
from hourmart.operators.config import active

LOAD = "load"
UP_TO_DATE = "up_to_date"
FUTURE = "future"
INVALID = "invalid"


def _clock(clock: dt.datetime | str) -> Column:
    text = clock if isinstance(clock, str) else clock.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(text).cast("timestamp_ntz")


def _hours(n: Column | int) -> Column:
    return F.make_dt_interval(F.lit(0), n if isinstance(n, Column) else F.lit(n))


def _points(start: Column, end: Column) -> Column:
    return (F.timestamp_diff("HOUR", start, end) + 1).cast("int")


def high_water_mark(spark: SparkSession, d_date: DataFrame | None, date_column: str = "date") -> DataFrame:
    """Latest loaded hour across all locations; NULL when nothing is stored.

    A missing date table (``None``) and an empty one both mean "no watermark".
    """
    if d_date is None:
        return spark.createDataFrame([(None,)], "high_water_mark timestamp_ntz")
    return d_date.agg(F.max(date_column).cast("timestamp_ntz").alias("high_water_mark"))


def load_window(settings: DataFrame, watermark: DataFrame, clock: dt.datetime | str) -> DataFrame:
    """The next global load window, or why nothing loads.

    ``settings`` is the one-row output of ``settings_pivot`` and ``watermark``
    the one-row output of :func:`high_water_mark`.  With both explicit bounds
    the watermark is ignored: start > end is ``invalid`` and an end after now
    is ``future``.  Otherwise the window runs from the hour after the mark
    (or ``now`` minus the look-back) to ``now``; a start at or after ``now``
    is ``up_to_date``.
    """
    now = floor_hour(_clock(clock))
    wm = watermark.select(F.max("high_water_mark")).scalar()
    s, e = floor_hour("start_datetime_utc"), floor_hour("end_datetime_utc")
    explicit = F.col("start_datetime_utc").isNotNull() & F.col("end_datetime_utc").isNotNull()
    lookback_start = now - _hours(F.col("default_time_interval_hours"))
    start = F.when(explicit, s).otherwise(F.coalesce(wm + _hours(1), lookback_start))
    end = F.when(explicit, e).otherwise(now)
    status = (
        F.when(explicit & (s > e), INVALID)
        .when(explicit & (e > now), FUTURE)
        .when(start.isNull(), INVALID)
        .when(start >= now, UP_TO_DATE)
        .otherwise(LOAD)
    )
    planned = settings.select(status.alias("status"), start.alias("__s"), end.alias("__e"))
    is_load = F.col("status") == LOAD
    return planned.select(
        "status",
        F.when(is_load, F.col("__s")).cast("timestamp_ntz").alias("window_start"),
        F.when(is_load, F.col("__e")).cast("timestamp_ntz").alias("window_end"),
        F.when(is_load, _points(F.col("__s"), F.col("__e"))).otherwise(F.lit(0)).cast("int").alias("points"),
    )


def location_watermarks(
    location_parameters: DataFrame, provider_rows: DataFrame, clock: dt.datetime | str
) -> DataFrame:
    """Per active location id, the latest hour landed at its coordinates by ``clock``.

    Landed rows are aggregated per coordinate pair first (partial aggregation
    before the shuffle), then joined to the locations: ids sharing
    coordinates get the same mark.
    """
    marks = (
        provider_rows.where(F.col("received_at") <= _clock(clock))
        .groupBy("lat", "lon")
        .agg(F.max("validdate").alias("high_water_mark"))
    )
    locs = active(location_parameters).select(F.col("id").cast("bigint").alias("id"), "latitude", "longitude")
    cond = (locs["latitude"] == marks["lat"]) & (locs["longitude"] == marks["lon"])
    return locs.join(marks, cond, "left").select("id", "latitude", "longitude", "high_water_mark")


def location_load_windows(
    settings: DataFrame, marks: DataFrame, clock: dt.datetime | str, keys: list[str] | tuple[str, ...] = ("id",)
) -> DataFrame:
    """One window per row of ``marks`` from its own high-water mark.

    Explicit bounds are not used here; a row without a mark gets the default
    look-back, so newly activated locations receive their history.
    """
    now = floor_hour(_clock(clock))
    lookback = settings.select(F.max("default_time_interval_hours")).scalar()
    start = F.coalesce(F.col("high_water_mark") + _hours(1), now - _hours(lookback))
    status = F.when(start.isNull(), INVALID).when(start >= now, UP_TO_DATE).otherwise(LOAD)
    is_load = status == LOAD
    return marks.select(
        *keys,
        status.alias("status"),
        F.when(is_load, start).cast("timestamp_ntz").alias("window_start"),
        F.when(is_load, now).cast("timestamp_ntz").alias("window_end"),
        F.when(is_load, _points(start, now)).otherwise(F.lit(0)).cast("int").alias("points"),
    )


def hourly_points(start: Column, end: Column) -> Column:
    """Every whole hour from ``start`` to ``end`` inclusive, as an array."""
    return F.sequence(start, end, F.expr("INTERVAL 1 HOUR"))


def request_grid(location_parameters: DataFrame, window_start: dt.datetime, window_end: dt.datetime) -> DataFrame:
    """Active location ids x hourly points of a window (both ends included)."""
    locs = active(location_parameters).select(F.col("id").cast("bigint").alias("id"), "latitude", "longitude")
    hours = hourly_points(_clock(window_start), _clock(window_end))
    return locs.select("id", "latitude", "longitude", F.explode(hours).alias("validdate"))


def window_bounds(window: DataFrame) -> tuple[str, dt.datetime | None, dt.datetime | None]:
    """Bring the one-row window decision to the driver (status and bounds)."""
    row = window.collect()[0]
    return row["status"], row["window_start"], row["window_end"]


def delivered_hours(provider_rows: DataFrame) -> DataFrame:
    """Distinct (lat, lon, validdate) delivered, any received_at."""
    return provider_rows.select("lat", "lon", "validdate").distinct()


def gap_runs(provider_rows: DataFrame) -> DataFrame:
    """Contiguous runs of missing hours inside each coordinate pair's observed stretch.

    Each gap between two consecutive delivered hours is one run; the window
    runs over the distinct delivered hours of one location, which the span of
    the data bounds (8,784 hours a year) however many copies were landed.
    """
    hours = delivered_hours(provider_rows).withColumn("__h", epoch_hours("validdate"))
    w = Window.partitionBy("lat", "lon").orderBy("__h")
    gaps = hours.withColumn("__prev", F.lag("__h").over(w)).where(F.col("__h") - F.col("__prev") > 1)
    return gaps.select(
        "lat",
        "lon",
        hours_to_ts(F.col("__prev") + 1).alias("gap_start"),
        hours_to_ts(F.col("__h") - 1).alias("gap_end"),
        (F.col("__h") - F.col("__prev") - 1).cast("int").alias("hours"),
    )


def missing_hours(location_parameters: DataFrame, provider_rows: DataFrame) -> DataFrame:
    """Undelivered hours between the first and last delivered hour of each active coordinate pair."""
    coords = (
        active(location_parameters)
        .where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .select("latitude", "longitude")
        .distinct()
    )
    runs = gap_runs(provider_rows)
    cond = (runs["lat"] == coords["latitude"]) & (runs["lon"] == coords["longitude"])
    located = runs.join(coords, cond, "inner")
    return located.select(
        "latitude", "longitude", F.explode(hourly_points(F.col("gap_start"), F.col("gap_end"))).alias("validdate")
    )
