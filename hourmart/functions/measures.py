"""Measure names, validity and time helpers shared by every operator.

Three naming layers describe the same seven measures and the condition code:

* provider headers  ``<name>__<unit>`` as delivered (``t_2m__c``),
* staging columns   ``<name>`` plus ``<name>_unit`` (``t_2m``, ``t_2m_unit``),
* business columns  used by the history and the marts (``temperature``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The provider's missing-value marker.
MISSING_MARKER = -999.0

# Staging column -> business column, in model order (seven measures).
MEASURES: list[tuple[str, str]] = [
    ("t_2m", "temperature"),
    ("precip_1h", "precipitation"),
    ("relative_humidity_2m", "humidity"),
    ("msl_pressure", "pressure"),
    ("dew_point_2m", "dew_point"),
    ("wind_speed_2m", "wind_speed"),
    ("total_cloud_cover", "cloud_cover"),
]
SYMBOL_STAGE = "weather_symbol_1h"
SYMBOL_BUSINESS = "weather_condition_id"

# Provider headers of the landed data for the measures analytics read.
P_TEMP = "t_2m__c"
P_PRECIP = "precip_1h__mm"
P_HUMIDITY = "relative_humidity_2m__p"
P_PRESSURE = "msl_pressure__hpa"
P_DEW = "dew_point_2m__c"
P_WIND = "wind_speed_2m__kmh"
P_CLOUD = "total_cloud_cover__p"
P_SYMBOL = "weather_symbol_1h__idx"
P_GUST = "wind_gust_10m__kmh"

PROVIDER_KEYS = ["lat", "lon", "validdate"]
PROVIDER_MEASURES = [P_TEMP, P_PRECIP, P_HUMIDITY, P_PRESSURE, P_DEW, P_WIND, P_CLOUD, P_SYMBOL]


def valid(c: Column | str) -> Column:
    """The value when it is a real reading, else NULL (NULL and -999 do not count)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c != F.lit(MISSING_MARKER), c)


def utc_day(ts: Column | str = "validdate") -> Column:
    """Calendar date of a UTC wall-clock TIMESTAMP_NTZ (independent of the session zone)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return ts.cast("date")


def utc_month(ts: Column | str = "validdate") -> Column:
    """First day of the month of a UTC wall-clock timestamp."""
    return F.trunc(utc_day(ts), "month")


def epoch_hours(ts: Column | str = "validdate") -> Column:
    """Whole hours since 1970-01-01 00:00 of a TIMESTAMP_NTZ, as a bigint.

    Used as an ordering key for hour-based range windows and gap arithmetic;
    computed from the date and hour so the session zone never enters.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    days = F.datediff(ts.cast("date"), F.lit("1970-01-01").cast("date")).cast("bigint")
    return days * 24 + F.hour(ts).cast("bigint")


def hours_to_ts(h: Column | str) -> Column:
    """Inverse of :func:`epoch_hours`: a TIMESTAMP_NTZ on the hour."""
    h = F.col(h) if isinstance(h, str) else h
    return F.timestamp_add("HOUR", h, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def floor_hour(ts: Column | str) -> Column:
    """Zero the minutes and below of a TIMESTAMP_NTZ without consulting the session zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return hours_to_ts(epoch_hours(ts))


def hours_between(later: Column | str, earlier: Column | str) -> Column:
    """Fractional hours from ``earlier`` to ``later`` (TIMESTAMP_NTZ values)."""
    later = F.col(later) if isinstance(later, str) else later
    earlier = F.col(earlier) if isinstance(earlier, str) else earlier
    return F.timestamp_diff("MICROSECOND", earlier, later).cast("double") / F.lit(3_600_000_000.0)


def ntz(text: str) -> Column:
    """A TIMESTAMP_NTZ literal from 'yyyy-MM-dd HH:mm:ss' text."""
    return F.lit(text).cast("timestamp_ntz")
