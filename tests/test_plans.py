"""Physical plans keep the properties the engine relies on at scale."""

from __future__ import annotations

from hourmart.plans import catalog


def _formatted(df) -> str:
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_extract_pushes_window_and_clock_into_the_scan(spark, small_folder):
    text = _formatted(catalog.timeseries_extract(spark, small_folder))
    assert "GreaterThanOrEqual(validdate" in text and "LessThanOrEqual(received_at" in text
    assert "wind_gust_10m__kmh" not in text.split("ReadSchema")[1].split("\n")[0]


def test_newest_per_key_is_limited_before_the_shuffle(spark, small_folder):
    text = _formatted(catalog.latest_per_key(spark, small_folder))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_flagship_prunes_columns_and_aggregates_partially(spark, small_folder):
    text = _formatted(catalog.daily_summary(spark, small_folder))
    read = [line for line in text.splitlines() if "ReadSchema" in line and "validdate" in line][0]
    assert "dew_point" not in read and "wind_gust" not in read
    assert text.count("HashAggregate") >= 2
