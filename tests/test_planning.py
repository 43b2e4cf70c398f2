"""Load windows: the decision table for explicit bounds, watermarks and the clock."""

from __future__ import annotations

import datetime as dt

import pytest

from hourmart.operators import planning

D = dt.datetime
CLOCK = "2024-06-12 10:30:00"

# (start, end, watermark) -> (status, window start, window end, points); look-back 24 h.
CASES = [
    (None, None, None, ("load", D(2024, 6, 11, 10), D(2024, 6, 12, 10), 25)),
    (None, None, D(2024, 6, 12, 6), ("load", D(2024, 6, 12, 7), D(2024, 6, 12, 10), 4)),
    (None, None, D(2024, 6, 12, 9), ("up_to_date", None, None, 0)),
    (None, None, D(2024, 6, 12, 10), ("up_to_date", None, None, 0)),
    (D(2024, 6, 12, 4), D(2024, 6, 12, 6), D(2024, 6, 12, 9), ("load", D(2024, 6, 12, 4), D(2024, 6, 12, 6), 3)),
    (D(2024, 6, 12, 6), D(2024, 6, 12, 4), None, ("invalid", None, None, 0)),
    (D(2024, 6, 12, 4), D(2024, 6, 13, 22), None, ("future", None, None, 0)),
    (D(2024, 6, 12, 4), None, D(2024, 6, 12, 6), ("load", D(2024, 6, 12, 7), D(2024, 6, 12, 10), 4)),
    (D(2024, 6, 12, 4, 50), D(2024, 6, 12, 4, 10), None, ("load", D(2024, 6, 12, 4), D(2024, 6, 12, 4), 1)),
    (D(2024, 6, 12, 10), D(2024, 6, 12, 10), None, ("up_to_date", None, None, 0)),
    (D(2024, 6, 12, 9), D(2024, 6, 12, 10), None, ("load", D(2024, 6, 12, 9), D(2024, 6, 12, 10), 2)),
    (None, None, D(2024, 6, 9, 10), ("load", D(2024, 6, 9, 11), D(2024, 6, 12, 10), 72)),
]


@pytest.mark.parametrize("start,end,mark,expected", CASES)
def test_load_window(spark, start, end, mark, expected):
    settings = spark.createDataFrame(
        [(24, start, end)],
        "default_time_interval_hours int, start_datetime_utc timestamp_ntz, end_datetime_utc timestamp_ntz",
    )
    watermark = spark.createDataFrame([(mark,)], "high_water_mark timestamp_ntz")
    row = planning.load_window(settings, watermark, CLOCK).first()
    assert tuple(row) == expected


def test_missing_date_table_means_no_watermark(spark):
    row = planning.high_water_mark(spark, None).first()
    assert row["high_water_mark"] is None
    empty = spark.createDataFrame([], "date timestamp_ntz")
    assert planning.high_water_mark(spark, empty).first()["high_water_mark"] is None


def test_request_grid_covers_both_ends(spark):
    locations = spark.createDataFrame(
        [(1, "A", "X", 1.0, 2.0, "Yes"), (2, "B", "X", 1.0, 2.0, "Yes"), (3, "C", "Y", 5.0, 6.0, "yes")],
        "id bigint, city string, country string, latitude double, longitude double, active string",
    )
    grid = planning.request_grid(locations, D(2024, 1, 1, 0), D(2024, 1, 1, 2)).collect()
    assert sorted((r["id"], r["validdate"].hour) for r in grid) == [(i, h) for i in (1, 2) for h in (0, 1, 2)]


def test_gap_runs_and_missing_hours(spark):
    hours = [0, 1, 4, 5, 9]
    rows = [(1.0, 2.0, D(2024, 1, 1, h), D(2024, 1, 2)) for h in hours] + [(1.0, 2.0, D(2024, 1, 1, 4), D(2024, 1, 3))]
    provider = spark.createDataFrame(rows, "lat double, lon double, validdate timestamp_ntz, received_at timestamp_ntz")
    runs = sorted((r["gap_start"].hour, r["gap_end"].hour, r["hours"]) for r in planning.gap_runs(provider).collect())
    assert runs == [(2, 3, 2), (6, 8, 3)]
    locations = spark.createDataFrame(
        [(1, "A", "X", 1.0, 2.0, "Yes")], "id bigint, city string, country string, latitude double, longitude double, active string"
    )
    missing = sorted(r["validdate"].hour for r in planning.missing_hours(locations, provider).collect())
    assert missing == [2, 3, 6, 7, 8]
