"""The history table and the star schema.

* history (``weather_raw_p``): staged rows renamed to business names, one row
  per (latitude, longitude, validdate), keyed by ``weather_data_id``;
* ``d_date``: one row per observed hour with its calendar parts;
* ``d_location``, ``d_unit``, ``d_weather_condition``: rebuilt from the seeds;
* ``f_weather_data``: one row per history row with every foreign key re-hashed
  from history values - never looked up, so no join is needed to build it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourmart.functions.keys import code_key, date_key, location_key, row_key, text_key
from hourmart.functions.measures import MEASURES, SYMBOL_BUSINESS, SYMBOL_STAGE, utc_day
from hourmart.operators.latest import latest_by_time, latest_per_key, row_hash
from hourmart.sources.schemas import Measures

# Day names are formatted from the date (not the timestamp) so the session
# zone cannot shift them.
WEEKDAY_PATTERN = "EEEE"


def history_rows(
    staged: DataFrame, deduplicate: bool = True, measures: Measures = MEASURES, extra: Sequence[str] = ()
) -> DataFrame:
    """Staged rows -> history rows, one per (lat, lon, validdate).

    The row with the newest load_timestamp wins; a hash of the whole row
    breaks the tie between different rows of one load.  Values pass unchanged
    (NULLs, -999 markers and unknown units included).  Input already holding
    one row per key can skip the deduplication (and its shuffle).  ``extra``
    columns are carried along.
    """
    deduped = (
        latest_by_time(staged, "load_timestamp", tiebreak=[row_hash(staged)])
        if deduplicate
        else staged
    )
    cols = [
        row_key("lat", "lon", "validdate").alias("weather_data_id"),
        F.col("lat").alias("latitude"),
        F.col("lon").alias("longitude"),
        F.col("validdate"),
        F.col(SYMBOL_STAGE).cast("bigint").alias(SYMBOL_BUSINESS),
    ]
    for stage, business in measures:
        cols.append(F.col(stage).cast("double").alias(business))
        cols.append(F.col(f"{stage}_unit").alias(f"{business}_unit"))
    cols.append(F.col("load_timestamp"))
    return deduped.select(*cols, *extra)


def dim_date_rows(history: DataFrame) -> DataFrame:
    """One row per distinct hour of the history, with its calendar parts."""
    hours = history.select(F.col("validdate").alias("date")).distinct()
    day = utc_day("date")
    return hours.select(
        date_key("date").alias("date_id"),
        F.col("date"),
        F.year(day).alias("year"),
        F.month(day).alias("month"),
        F.dayofmonth(day).alias("day"),
        F.date_format(day, WEEKDAY_PATTERN).alias("day_of_week"),
    )


def dim_location(location_parameters: DataFrame) -> DataFrame:
    """Every configured location, active or not, keyed on its coordinates.

    Re-entered locations keep their own rows and share one key.
    """
    return location_parameters.select(
        location_key("latitude", "longitude").alias("location_id"), "latitude", "longitude", "city", "country"
    )


def dim_unit(data_parameters: DataFrame) -> DataFrame:
    """Distinct (unit, description) pairs of all variables, keyed on the unit alone."""
    pairs = data_parameters.select(
        F.col("dataitem_unit").alias("unit"), F.col("unit_name").alias("unit_description")
    ).distinct()
    return pairs.select(text_key("unit").alias("unit_id"), "unit", "unit_description")


def dim_condition(weather_conditions: DataFrame) -> DataFrame:
    """Condition description and time of day keyed on the hashed symbol code."""
    return weather_conditions.select(
        code_key("id").alias("weather_condition_id"), "condition_description", "time_of_day"
    )


def fact_rows(history: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Observation fact: re-hashed keys, the history's measures and the load time.

    ``extra`` history columns (such as a partition column) are carried along.
    """
    cols = [
        F.col("weather_data_id"),
        date_key("validdate").alias("date_id"),
        location_key("latitude", "longitude").alias("location_id"),
        code_key(SYMBOL_BUSINESS).alias("weather_condition_id"),
    ]
    for business in [c for c in history.columns if f"{c}_unit" in history.columns]:
        cols.append(F.col(business))
        cols.append(text_key(f"{business}_unit").alias(f"{business}_unit_id"))
    cols.append(F.col("load_timestamp"))
    cols += [F.col(c) for c in extra or []]
    return history.select(*cols)


def star_join(
    fact: DataFrame,
    d_date: DataFrame,
    location_parameters: DataFrame,
    d_unit: DataFrame,
    d_weather_condition: DataFrame,
) -> DataFrame:
    """Resolve the ten foreign keys of every fact row into one wide row.

    Each dimension is first reduced to one row per key so the left joins can
    never multiply fact rows: a location key takes the row of the highest
    configured id, a unit key its smallest description.  All joins are left to
    the planner's size check, which broadcasts a dimension while it is small
    and falls back to a sort-merge join when it is not.
    """
    dates = latest_per_key(d_date.select("date_id", "date"), ["date_id"], "date")
    locations = latest_per_key(
        location_parameters.select(
            location_key("latitude", "longitude").alias("location_id"), "id", "city", "country"
        ),
        ["location_id"],
        "id",
    ).drop("id")
    units = d_unit.groupBy("unit_id").agg(F.min("unit_description").alias("unit_description"))
    conditions = latest_per_key(
        d_weather_condition, ["weather_condition_id"], "condition_description"
    )

    out = fact.join(dates, "date_id", "left").join(locations, "location_id", "left")
    out = out.join(conditions, "weather_condition_id", "left")
    for _, business in MEASURES:
        role = units.select(
            F.col("unit_id").alias(f"{business}_unit_id"),
            F.col("unit_description").alias(f"{business}_unit_description"),
        )
        out = out.join(role, f"{business}_unit_id", "left")
    cols = ["weather_data_id", "date", "city", "country", "condition_description", "time_of_day"]
    for _, business in MEASURES:
        cols += [business, f"{business}_unit_description"]
    return out.select(*cols)
