"""Configuration as data: active rows, typed settings, coordinates and request specs.

Configuration tables are small and switched row by row with ``active``; only
the exact text ``Yes`` switches a row on (``yes``, `` Yes`` and NULL are off).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourmart.operators.latest import latest_per_key

ACTIVE = "Yes"
INACTIVE = "No"

SETTING_LOOKBACK = "default_time_interval_hours"
SETTING_START = "start_datetime_UTC"
SETTING_END = "end_datetime_UTC"
DATETIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def is_active(col: str = "active") -> Column:
    return F.col(col).eqNullSafe(F.lit(ACTIVE))


def active(df: DataFrame) -> DataFrame:
    """Rows switched on (flag exactly 'Yes')."""
    return df.where(is_active())


def active_filter(
    configuration_parameters: DataFrame, location_parameters: DataFrame, data_parameters: DataFrame
) -> DataFrame:
    """(table_name, id) of every active row of the three configuration tables."""
    parts = [
        active(df).select(F.lit(name).alias("table_name"), F.col("id").cast("bigint").alias("id"))
        for name, df in (
            ("configuration_parameters", configuration_parameters),
            ("location_parameters", location_parameters),
            ("data_parameters", data_parameters),
        )
    ]
    return reduce(DataFrame.unionByName, parts)


def _parsed_or_fail(text: Column, parsed: Column, what: str) -> Column:
    return F.when(
        text.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"{what} does not parse: "), text)),
    ).otherwise(parsed)


def settings_pivot(configuration_parameters: DataFrame) -> DataFrame:
    """One typed settings row from the active name/value rows.

    For each name the active row with the highest id wins and its value is
    trimmed.  Unknown names are ignored; a value that does not parse raises.
    """
    winners = latest_per_key(active(configuration_parameters), ["parameter_name"], "id")
    value = F.trim(F.col("parameter_value"))

    def pick(name: str) -> Column:
        return F.max(F.when(F.col("parameter_name") == name, value))

    raw = winners.agg(
        pick(SETTING_LOOKBACK).alias("lookback"),
        pick(SETTING_START).alias("start"),
        pick(SETTING_END).alias("end"),
    )
    fmt = F.lit(DATETIME_FORMAT)
    return raw.select(
        _parsed_or_fail(F.col("lookback"), F.col("lookback").try_cast("int"), SETTING_LOOKBACK).alias(
            "default_time_interval_hours"
        ),
        _parsed_or_fail(F.col("start"), F.to_timestamp_ntz(F.col("start"), fmt), SETTING_START)
        .cast("timestamp_ntz")
        .alias("start_datetime_utc"),
        _parsed_or_fail(F.col("end"), F.to_timestamp_ntz(F.col("end"), fmt), SETTING_END)
        .cast("timestamp_ntz")
        .alias("end_datetime_utc"),
    )


def setting(configuration_parameters: DataFrame, name: str, kind: str) -> object:
    """One further setting, read by the rules of :func:`settings_pivot`; None when it is NULL or not active."""
    winner = active(configuration_parameters).where(F.col("parameter_name") == name).orderBy(F.desc("id")).limit(1)
    text = F.trim("parameter_value")
    row = winner.select(_parsed_or_fail(text, text.try_cast(kind), name)).first()
    return row[0] if row else None


def location_coordinates(location_parameters: DataFrame) -> DataFrame:
    """City, country and coordinates of every active location, exactly as stored."""
    return active(location_parameters).select(
        F.col("id").cast("bigint").alias("id"), "city", "country", "latitude", "longitude"
    )


def active_coordinates(location_parameters: DataFrame) -> DataFrame:
    """Distinct (latitude, longitude) of active locations, NULL coordinates dropped."""
    return (
        active(location_parameters)
        .where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .select("latitude", "longitude")
        .distinct()
    )


def parameter_specs(data_parameters: DataFrame) -> DataFrame:
    """Provider request spec of each active variable, ranked by id.

    ``name[_frequency]:unit``; a NULL name or unit raises instead of producing
    a spec.  The variables list is a handful of configuration rows, so the
    global ``row_number`` runs on one small partition.
    """
    rows = active(data_parameters)
    name, freq, unit = F.col("dataitem_name"), F.col("dataitem_frequency"), F.col("dataitem_unit")
    spec = F.concat(name, F.when(freq.isNotNull(), F.concat(F.lit("_"), freq)).otherwise(F.lit("")), F.lit(":"), unit)
    checked = F.when(
        name.isNull() | unit.isNull(),
        F.raise_error(F.concat(F.lit("data parameter without name or unit, id "), F.col("id").cast("string"))),
    ).otherwise(spec)
    return rows.select(
        F.col("id").cast("bigint").alias("id"),
        F.row_number().over(Window.orderBy("id")).cast("int").alias("position"),
        checked.alias("spec"),
    )


def collect_specs(data_parameters: DataFrame) -> list[str]:
    """The ordered spec list; configuration-sized, needed on the driver to build projections."""
    return [r["spec"] for r in parameter_specs(data_parameters).orderBy("position").collect()]


def config_validation(
    configuration_parameters: DataFrame, location_parameters: DataFrame, data_parameters: DataFrame
) -> DataFrame:
    """Problems in the configuration that change or endanger what a run loads.

    One row per (table_name, id, problem); a row may have several problems.
    """

    def flagged(df: DataFrame, table: str) -> DataFrame:
        return df.where(~F.coalesce(F.col("active").isin(ACTIVE, INACTIVE), F.lit(False))).select(
            F.lit(table).alias("table_name"), F.col("id").cast("bigint").alias("id"), F.lit("bad_flag").alias("problem")
        )

    cfg = configuration_parameters
    by_name = Window.partitionBy("parameter_name")
    top_active = F.max(F.when(is_active(), F.col("id"))).over(by_name)
    shadowed = (
        cfg.withColumn("__top", top_active)
        .where(is_active() & (F.col("id") < F.col("__top")))
        .select(F.lit("configuration_parameters").alias("table_name"), F.col("id").cast("bigint"), F.lit("shadowed_setting").alias("problem"))
    )
    null_value = cfg.where(F.col("parameter_value").isNull()).select(
        F.lit("configuration_parameters").alias("table_name"), F.col("id").cast("bigint"), F.lit("null_value").alias("problem")
    )
    # Minutes and seconds read from the text, so no time zone can shift them.
    minutes_seconds = F.regexp_extract(F.trim(F.col("parameter_value")), r"^\d{4}-\d{2}-\d{2} \d{2}:(\d{2}:\d{2})$", 1)
    not_on_hour = (
        cfg.where(F.col("parameter_name").isin(SETTING_START, SETTING_END))
        .withColumn("__ms", minutes_seconds)
        .where((F.col("__ms") != "") & (F.col("__ms") != "00:00"))
        .select(F.lit("configuration_parameters").alias("table_name"), F.col("id").cast("bigint"), F.lit("not_on_hour").alias("problem"))
    )

    loc = location_parameters.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    shared = (
        loc.withColumn("__n", F.count("id").over(Window.partitionBy("latitude", "longitude")))
        .where(F.col("__n") > 1)
        .select(F.lit("location_parameters").alias("table_name"), F.col("id").cast("bigint"), F.lit("shared_coordinates").alias("problem"))
    )

    dp = data_parameters.where(F.col("dataitem_unit").isNotNull())
    names_per_unit = F.size(F.collect_set(F.struct("unit_name")).over(Window.partitionBy("dataitem_unit")))
    conflict = (
        dp.withColumn("__names", names_per_unit)
        .where(F.col("__names") > 1)
        .select(F.lit("data_parameters").alias("table_name"), F.col("id").cast("bigint"), F.lit("unit_conflict").alias("problem"))
    )

    parts = [
        flagged(cfg, "configuration_parameters"),
        flagged(location_parameters, "location_parameters"),
        flagged(data_parameters, "data_parameters"),
        shadowed,
        null_value,
        not_on_hour,
        shared,
        conflict,
    ]
    return reduce(DataFrame.unionByName, parts).distinct()
