"""Configuration parsing, header classification and data-quality checks on made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException

from hourmart.operators import config as cfg
from hourmart.operators import headers, models, quality
from hourmart.sources.schemas import CONFIGURATION_PARAMETERS, DATA_PARAMETERS, LOCATION_PARAMETERS

from . import fixtures


def _settings(spark, rows):
    return spark.createDataFrame(rows, CONFIGURATION_PARAMETERS)


def test_settings_pivot_takes_highest_active_id_and_trims(spark):
    rows = [
        (1, "default_time_interval_hours", "24", "Yes"),
        (2, "default_time_interval_hours", " 36 ", "Yes"),
        (3, "default_time_interval_hours", "48", "yes"),
        (4, "start_datetime_UTC", "2024-12-29 22:45:00", "Yes"),
        (5, "retention_days", None, "Yes"),
    ]
    row = cfg.settings_pivot(_settings(spark, rows)).first()
    assert tuple(row) == (36, dt.datetime(2024, 12, 29, 22, 45), None)


def test_settings_pivot_rejects_unparseable_values(spark):
    with pytest.raises(PySparkException):
        cfg.settings_pivot(_settings(spark, [(1, "start_datetime_UTC", "yesterday", "Yes")])).collect()


def test_parameter_specs_and_their_errors(spark):
    specs = cfg.collect_specs(spark.createDataFrame(fixtures.VARIABLES, DATA_PARAMETERS))
    assert specs[:4] == ["t_2m:C", "precip_1h:mm", "relative_humidity_2m:p", "msl_pressure:hPa"]
    broken = spark.createDataFrame([(1, "t", "2m", None, "x", "Yes")], DATA_PARAMETERS)
    with pytest.raises(PySparkException):
        cfg.collect_specs(broken)
    with pytest.raises(ValueError):
        headers.Spec("a:b:c")


def test_header_classification():
    columns = ["lat", "lon", "validdate", "t_2m__c", "wind_gust_10m__kmh", "odd__x__y", "comment", "received_at"]
    got = {c: (st, name, unit, ok) for c, st, name, unit, ok in headers.classify_headers(columns, ["t_2m:C", "precip_1h:mm"])}
    assert got["t_2m__c"][:3] == ("requested", "t_2m", "c")
    assert got["wind_gust_10m__kmh"][0] == "not_requested"
    assert got["odd__x__y"][0] == "invalid"
    assert got["comment"] == ("unknown", "comment", None, False)
    assert got["precip_1h__mm"][0] == "missing"
    assert got["received_at"][0] == "landing"
    with pytest.raises(ValueError):
        headers.assert_headers(columns, ["t_2m:C"])
    headers.assert_headers(["lat", "lon", "validdate", "t_2m__c", "received_at"], ["t_2m:C"])


def test_disabled_variable_stages_as_null(spark):
    provider = fixtures.provider_rows(spark)
    staged = headers.header_normalize(provider, ["t_2m:C", "precip_1h:mm"])
    row = staged.first()
    assert row["total_cloud_cover"] is None and row["total_cloud_cover_unit"] is None
    assert row["t_2m_unit"] == "C" and row["precip_1h_unit"] == "mm"


def test_config_validation_flags_each_problem(spark):
    settings = _settings(
        spark,
        [
            (1, "default_time_interval_hours", "24", "Yes"),
            (2, "default_time_interval_hours", "36", "Yes"),
            (3, "start_datetime_UTC", "2024-12-29 22:45:00", " Yes"),
            (4, "retention_days", None, "No"),
        ],
    )
    locations = spark.createDataFrame(
        [(1, "A", "X", 1.0, 2.0, "Yes"), (2, "A", "X", 1.0, 2.0, None), (3, "B", "Y", 5.0, 6.0, "No")], LOCATION_PARAMETERS
    )
    variables = spark.createDataFrame(
        [(1, "rh", "2m", "p", "percent", "Yes"), (2, "cc", None, "p", "percent of sky", "No"), (3, "t", "2m", "C", "Celsius", "Yes")],
        DATA_PARAMETERS,
    )
    got = {tuple(r) for r in cfg.config_validation(settings, locations, variables).collect()}
    assert got == {
        ("configuration_parameters", 1, "shadowed_setting"),
        ("configuration_parameters", 3, "bad_flag"),
        ("configuration_parameters", 3, "not_on_hour"),
        ("configuration_parameters", 4, "null_value"),
        ("location_parameters", 1, "shared_coordinates"),
        ("location_parameters", 2, "shared_coordinates"),
        ("location_parameters", 2, "bad_flag"),
        ("data_parameters", 1, "unit_conflict"),
        ("data_parameters", 2, "unit_conflict"),
    }


def test_check_suite_passes_clean_tables_and_catches_planted_faults(spark):
    src = fixtures.sources(spark)
    staged = headers.stage_rows(fixtures.provider_rows(spark), cfg.collect_specs(src.data_parameters), dt_lit())
    history = models.history_rows(staged)
    tables = {
        "weather_raw_p": history,
        "d_date": models.dim_date_rows(history),
        "d_location": models.dim_location(src.location_parameters),
        "d_unit": models.dim_unit(src.data_parameters),
        "d_weather_condition": models.dim_condition(src.weather_conditions),
        "f_weather_data": models.fact_rows(history),
    }
    clean = {(r["table_name"], r["column_name"], r["check_name"]): r["failures"] for r in quality.check_suite(tables).collect()}
    assert len(clean) == 27
    # Every made-up unit has one description, so every check passes.
    assert all(v == 0 for v in clean.values())
    broken = dict(tables)
    broken["weather_raw_p"] = history.unionByName(history.limit(2)).unionByName(
        history.limit(1).withColumn("latitude", history["latitude"] * None)
    )
    faults = {(r["table_name"], r["column_name"], r["check_name"]): r["failures"] for r in quality.check_suite(broken).collect()}
    assert faults[("weather_raw_p", "weather_data_id", "unique")] == 2
    assert faults[("weather_raw_p", "latitude", "not_null")] == 1


def dt_lit():
    from pyspark.sql import functions as F

    return F.lit("2024-06-12 10:30:00").cast("timestamp_ntz")


def test_settings_parse_the_same_in_any_session_zone(spark):
    rows = [(1, "start_datetime_UTC", "2024-03-31 02:30:00", "Yes"), (2, "end_datetime_UTC", "2024-03-31 03:00:00", "Yes")]
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
        berlin = tuple(cfg.settings_pivot(_settings(spark, rows)).first())
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert berlin == (None, dt.datetime(2024, 3, 31, 2, 30), dt.datetime(2024, 3, 31, 3, 0))
    assert tuple(cfg.settings_pivot(_settings(spark, rows)).first()) == berlin
