"""Declared schemas of every table the engine reads or writes.

Schemas are never inferred: configuration tables are read with these types and
every stored table is written in exactly this shape.
"""

from __future__ import annotations

from pyspark.sql import types as T

from hourmart.functions.measures import MEASURES, SYMBOL_BUSINESS, SYMBOL_STAGE


def _struct(spec: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in spec])


S, D, L, TS = T.StringType(), T.DoubleType(), T.LongType(), T.TimestampNTZType()

CONFIGURATION_PARAMETERS = _struct(
    [("id", L), ("parameter_name", S), ("parameter_value", S), ("active", S)]
)
DATA_PARAMETERS = _struct(
    [
        ("id", L),
        ("dataitem_name", S),
        ("dataitem_frequency", S),
        ("dataitem_unit", S),
        ("unit_name", S),
        ("active", S),
    ]
)
WEATHER_CONDITIONS = _struct([("id", L), ("condition_description", S), ("time_of_day", S)])
LOCATION_PARAMETERS = _struct(
    [("id", L), ("city", S), ("country", S), ("latitude", D), ("longitude", D), ("active", S)]
)

PROVIDER_ROWS = _struct(
    [
        ("lat", D),
        ("lon", D),
        ("validdate", TS),
        ("t_2m__c", D),
        ("precip_1h__mm", D),
        ("relative_humidity_2m__p", D),
        ("msl_pressure__hpa", D),
        ("dew_point_2m__c", D),
        ("wind_speed_2m__kmh", D),
        ("total_cloud_cover__p", D),
        ("weather_symbol_1h__idx", D),
        ("wind_gust_10m__kmh", D),
        ("received_at", TS),
    ]
)

# Staging column and business column of each measure.
Measures = list[tuple[str, str]]


def staging_schema(measures: Measures) -> T.StructType:
    """Staging: values, then units, then the load time."""
    return _struct(
        [("lat", D), ("lon", D), ("validdate", TS)]
        + [(s, D) for s, _ in measures]
        + [(SYMBOL_STAGE, L)]
        + [(f"{s}_unit", S) for s, _ in measures]
        + [("load_timestamp", TS)]
    )


def history_schema(measures: Measures) -> T.StructType:
    """History: one row per location-hour with business names."""
    return _struct(
        [("weather_data_id", S), ("latitude", D), ("longitude", D), ("validdate", TS), (SYMBOL_BUSINESS, L)]
        + [item for _, b in measures for item in ((b, D), (f"{b}_unit", S))]
        + [("load_timestamp", TS)]
    )


def fact_schema(measures: Measures) -> T.StructType:
    """Fact: foreign keys, and each measure with the key of its unit."""
    return _struct(
        [("weather_data_id", S), ("date_id", S), ("location_id", S), ("weather_condition_id", S)]
        + [item for _, b in measures for item in ((b, D), (f"{b}_unit_id", S))]
        + [("load_timestamp", TS)]
    )


WEATHER_RAW = staging_schema(MEASURES)
# Staging shape before the load time is stamped.
STAGED_ROWS = T.StructType([f for f in WEATHER_RAW.fields if f.name != "load_timestamp"])

HISTORY = history_schema(MEASURES)

D_DATE = _struct(
    [
        ("date_id", S),
        ("date", TS),
        ("year", T.IntegerType()),
        ("month", T.IntegerType()),
        ("day", T.IntegerType()),
        ("day_of_week", S),
    ]
)
D_LOCATION = _struct(
    [("location_id", S), ("latitude", D), ("longitude", D), ("city", S), ("country", S)]
)
D_UNIT = _struct([("unit_id", S), ("unit", S), ("unit_description", S)])
D_WEATHER_CONDITION = _struct(
    [("weather_condition_id", S), ("condition_description", S), ("time_of_day", S)]
)
F_WEATHER_DATA = fact_schema(MEASURES)
# Variables switched on after the tables were made, and staged readings in other units than configured.
ADDED_MEASURES = _struct([("position", L), ("stage", S), ("business", S)])
UNIT_AUDIT = _struct(
    [("lat", D), ("lon", D), ("validdate", TS), ("load_timestamp", TS), ("column_name", S), ("value", D)]
    + [("unit", S), ("configured_unit", S), ("converted_value", D), ("status", S)]
)

# Load times that were undone, from the first on and before the second.
UNDONE_LOADS = _struct([("first_load", TS), ("before_load", TS)])

# The latest stored hour of each coordinate pair, and which of its deliveries were dealt with.
LOCATION_MARKS = _struct([("latitude", D), ("longitude", D), ("high_water_mark", TS)])
CURSORS = _struct([("latitude", D), ("longitude", D), ("taken", TS), ("up_to", TS)])

LOCATION_EDITS = _struct(
    [("edit_id", L), ("location_id", L), ("edited_at", TS), ("city", S), ("country", S), ("latitude", D), ("longitude", D)]
)

CONFIG_TABLES = {
    "configuration_parameters": CONFIGURATION_PARAMETERS,
    "data_parameters": DATA_PARAMETERS,
    "weather_conditions": WEATHER_CONDITIONS,
    "location_parameters": LOCATION_PARAMETERS,
}
SOURCE_TABLES = {
    **CONFIG_TABLES,
    "provider_rows": PROVIDER_ROWS,
    "weather_raw": WEATHER_RAW,
    "location_edits": LOCATION_EDITS,
}
