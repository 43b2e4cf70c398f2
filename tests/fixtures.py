"""Small made-up configuration and provider tables for job scenarios.

Everything here is invented for the tests: four locations (one switched
off), the eight requested variables and two and a half days of hourly
deliveries, some of them delivered twice.
"""

from __future__ import annotations

import datetime as dt

from hourmart.plans.jobs import Sources
from hourmart.sources.schemas import (
    CONFIGURATION_PARAMETERS,
    DATA_PARAMETERS,
    LOCATION_PARAMETERS,
    PROVIDER_ROWS,
    WEATHER_CONDITIONS,
)

LOCATIONS = [
    (1, "Alpha", "Northland", 52.52, 13.4050, "Yes"),
    (2, "Beta", "Northland", 48.1, 11.5, "Yes"),
    (3, "Gamma", "Southland", -33.9, 18.4, "Yes"),
    (4, "Delta", "Southland", 10.0, 10.0, "No"),
]
VARIABLES = [
    (1, "t", "2m", "C", "degrees Celsius", "Yes"),
    (2, "precip", "1h", "mm", "millimetres", "Yes"),
    (3, "relative_humidity", "2m", "p", "percentage", "Yes"),
    (4, "msl_pressure", None, "hPa", "hectopascals", "Yes"),
    (5, "dew_point", "2m", "C", "degrees Celsius", "Yes"),
    (6, "wind_speed", "2m", "kmh", "kilometres per hour", "Yes"),
    (7, "total_cloud_cover", None, "p", "percentage", "Yes"),
    (8, "weather_symbol", "1h", "idx", "symbol index", "Yes"),
]
CONDITIONS = [(0, "undetermined", None)] + [(c, f"condition {c}", "Day") for c in range(1, 4)] + [
    (100 + c, f"condition {c}", "Night") for c in range(1, 4)
]
FIRST_HOUR = dt.datetime(2024, 6, 10, 0)
LAST_HOUR = dt.datetime(2024, 6, 12, 10)


def settings(spark, start_active: str = "No", end_active: str = "No", start="2024-06-12 04:00:00", end="2024-06-12 06:00:00"):
    rows = [
        (1, "default_time_interval_hours", "24", "Yes"),
        (2, "start_datetime_UTC", start, start_active),
        (3, "end_datetime_UTC", end, end_active),
    ]
    return spark.createDataFrame(rows, CONFIGURATION_PARAMETERS)


def provider_rows(spark, redelivery_value: float = 99.0):
    rows = []
    hour = FIRST_HOUR
    while hour <= LAST_HOUR:
        for i, (_, _, _, lat, lon, _) in enumerate(LOCATIONS):
            base = i * 10 + hour.hour / 10
            rows.append(
                (lat, lon, hour, base, 0.1 * (hour.hour % 3), 60.0 + i, 1010.0, base - 5, 3.0, 50.0, float(1 + hour.hour % 3), 9.0,
                 hour + dt.timedelta(minutes=20))
            )
        hour += dt.timedelta(hours=1)
    # A correction of one key, landing much later, and an exact copy of another row.
    rows.append((52.52, 13.405, dt.datetime(2024, 6, 12, 5), redelivery_value, 0.0, 61.0, 1011.0, 1.0, 2.0, 40.0, None, 8.0,
                 dt.datetime(2024, 6, 12, 9, 30)))
    rows.append(rows[0])
    return spark.createDataFrame(rows, PROVIDER_ROWS)


_WRITTEN: dict[str, str] = {}


def _parquet(spark, name: str, make) -> object:
    """Write a made-up table to Parquet once per session and read it back (JVM-only scans)."""
    import os
    import tempfile

    if name not in _WRITTEN:
        path = os.path.join(tempfile.mkdtemp(prefix="hourmart-fixture-"), name)
        make().write.parquet(path)
        _WRITTEN[name] = path
    return spark.read.parquet(_WRITTEN[name])


def sources(spark, **setting_flags) -> Sources:
    flags = "-".join(f"{k}={v}" for k, v in sorted(setting_flags.items()))
    return Sources(
        provider_rows=_parquet(spark, "provider_rows", lambda: provider_rows(spark)),
        configuration_parameters=_parquet(spark, f"settings{flags}", lambda: settings(spark, **setting_flags)),
        location_parameters=_parquet(spark, "locations", lambda: spark.createDataFrame(LOCATIONS, LOCATION_PARAMETERS)),
        data_parameters=_parquet(spark, "variables", lambda: spark.createDataFrame(VARIABLES, DATA_PARAMETERS)),
        weather_conditions=_parquet(spark, "conditions", lambda: spark.createDataFrame(CONDITIONS, WEATHER_CONDITIONS)),
    )
