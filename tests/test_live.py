"""Live extraction calls the fetch function for every request and feeds staging."""

from __future__ import annotations

import datetime as dt

import pandas as pd

from hourmart.operators import headers, planning
from hourmart.sources.live import fetch_requests

SPECS = ["t_2m:C", "precip_1h:mm", "weather_symbol_1h:idx"]


def made_up_provider(batch: pd.DataFrame, specs: list[str]) -> pd.DataFrame:
    """A made-up provider for the test: temperature is latitude + hour, symbol 1, other measures 0."""
    out = pd.DataFrame({"lat": batch["latitude"], "lon": batch["longitude"], "validdate": batch["validdate"]})
    for spec in specs:
        column = spec.lower().replace(":", "__")
        out[column] = 0.0
    out["t_2m__c"] = batch["latitude"] + pd.to_datetime(batch["validdate"]).dt.hour
    out["weather_symbol_1h__idx"] = 1.0
    return out


def test_every_request_is_answered_and_staged(spark):
    locations = spark.createDataFrame(
        [(1, "A", "X", 10.0, 20.0, "Yes"), (2, "B", "X", 30.0, 40.0, "Yes"), (3, "C", "Y", 50.0, 60.0, "No")],
        "id bigint, city string, country string, latitude double, longitude double, active string",
    )
    grid = planning.request_grid(locations, dt.datetime(2024, 1, 1, 0), dt.datetime(2024, 1, 1, 5))
    rows = fetch_requests(grid, made_up_provider, SPECS, partitions=2)
    got = sorted((r["lat"], r["validdate"].hour, r["t_2m__c"]) for r in rows.collect())
    assert got == sorted((lat, h, lat + h) for lat in (10.0, 30.0) for h in range(6))
    staged = headers.header_normalize(rows, SPECS).collect()
    assert rows.columns == ["lat", "lon", "validdate", "t_2m__c", "precip_1h__mm", "weather_symbol_1h__idx"]
    assert len(staged) == 12 and all(r["t_2m_unit"] == "C" and r["weather_symbol_1h"] == 1 for r in staged)


def test_a_run_can_load_from_a_live_provider(spark, scratch):
    from hourmart.plans import jobs
    from hourmart.sources.store import Store

    from . import fixtures

    store = Store(spark, scratch)
    src = fixtures.sources(spark)
    assert jobs.run_incremental(spark, store, src, "2024-06-12 10:30:00", fetch=made_up_provider) == "load"
    history = store.strip(store.read(*jobs.HISTORY))
    assert history.count() == 75  # 3 active locations x 25 hours, every request answered
    assert history.where("temperature_unit = 'C' and cloud_cover = 0 and weather_condition_id = 1").count() == 75
