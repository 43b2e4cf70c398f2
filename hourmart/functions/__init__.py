"""Column expressions: hash keys, measure validity, time and geodesy helpers."""

from hourmart.functions.geo import haversine_km
from hourmart.functions.keys import (
    NULL_MARKER,
    code_key,
    date_key,
    key_text,
    location_key,
    row_key,
    surrogate_key,
    text_key,
)
from hourmart.functions.measures import (
    MEASURES,
    MISSING_MARKER,
    epoch_hours,
    floor_hour,
    hours_between,
    hours_to_ts,
    utc_day,
    utc_month,
    valid,
)

__all__ = [
    "NULL_MARKER",
    "MEASURES",
    "MISSING_MARKER",
    "code_key",
    "date_key",
    "epoch_hours",
    "floor_hour",
    "haversine_km",
    "hours_between",
    "hours_to_ts",
    "key_text",
    "location_key",
    "row_key",
    "surrogate_key",
    "text_key",
    "utc_day",
    "utc_month",
    "valid",
]
