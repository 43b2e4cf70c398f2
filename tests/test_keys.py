"""Hash keys: fixed vectors, coordinate spelling and session time zone independence."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from hourmart.functions import keys
from hourmart.operators import models


def test_key_vectors(spark):
    df = spark.createDataFrame(
        [(52.52, 13.405, dt.datetime(2024, 6, 12, 4), "C", 101)],
        "lat double, lon double, ts timestamp_ntz, unit string, code bigint",
    )
    row = df.select(
        keys.row_key("lat", "lon", "ts").alias("row"),
        keys.location_key("lat", "lon").alias("loc"),
        keys.date_key("ts").alias("date"),
        keys.text_key("unit").alias("unit"),
        keys.code_key("code").alias("code"),
        keys.text_key(F.lit(None).cast("string")).alias("null"),
    ).first()
    assert row["row"] == "d3ff86fccf90eee92171acc37b2449bb"
    assert row["loc"] == "1785cd1118e3e825b1ce62f8a723f25f"
    assert row["date"] == "0856a3db0a27d59b6ad47bdf4f6db39a"
    assert row["unit"] == "0d61f8370cad1d412f80b84d143e1257"
    assert row["code"] == "38b3eff8baf56627478ec76a704e9b52"
    assert row["null"] == "f14cc5cdce0420f4a5a6b6d9d7b85f39"


def test_coordinate_spelling_does_not_change_keys(spark):
    df = spark.createDataFrame([(13.4050, 0.0, 1e-4), (13.405, -0.0, 0.0001)], "a double, b double, c double")
    texts = df.select(keys.key_text([("a", "coordinate"), ("b", "coordinate"), ("c", "coordinate")]).alias("t")).collect()
    assert {r["t"] for r in texts} == {"13.405000-0.000000-0.000100"}


def test_keys_and_calendar_ignore_session_zone(spark):
    hour = dt.datetime(2024, 3, 31, 2, 0)
    df = spark.createDataFrame([(hour,)], "validdate timestamp_ntz")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
        berlin = models.dim_date_rows(df).first()
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        pacific = models.dim_date_rows(df).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    utc = models.dim_date_rows(df).first()
    assert berlin == pacific == utc
    assert utc["date_id"] == keys_md5("2024-03-31 02:00:00")
    assert (utc["year"], utc["month"], utc["day"], utc["day_of_week"]) == (2024, 3, 31, "Sunday")


def keys_md5(text: str) -> str:
    import hashlib

    return hashlib.md5(text.encode()).hexdigest()
