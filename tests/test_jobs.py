"""Load runs end to end: first load, replay, skipped windows, crash recovery and backfill."""

from __future__ import annotations

import datetime as dt

import pytest

from hourmart.plans import jobs
from hourmart.sources.store import PARTITION_COLUMN, Store

from . import fixtures

CLOCK = "2024-06-12 10:30:00"


def _history(store):
    return sorted(tuple(r) for r in store.read(*jobs.HISTORY).drop(PARTITION_COLUMN).collect())


def _table(store, table):
    df = store.read(*table)
    return sorted(tuple(r) for r in df.drop(PARTITION_COLUMN).collect()) if df is not None else []


def test_first_load_builds_every_table(spark, scratch):
    store = Store(spark, scratch)
    status = jobs.run_incremental(spark, store, fixtures.sources(spark), CLOCK)
    assert status == "load"
    history = store.read(*jobs.HISTORY)
    assert history.count() == 75  # 3 active locations x 25 hours
    assert history.select("load_timestamp").distinct().count() == 1
    assert store.read(*jobs.FACT).count() == 75
    assert store.read(*jobs.D_DATE).count() == 25
    assert store.read(*jobs.D_LOCATION).count() == 4
    assert store.read(*jobs.D_UNIT).count() == 6
    assert store.row_count(*jobs.STAGING) == 0
    # The correction received before the clock wins over the first delivery.
    corrected = history.where("latitude = 52.52 and validdate = timestamp_ntz'2024-06-12 05:00:00'").first()
    assert corrected["temperature"] == 99.0 and corrected["weather_condition_id"] is None


def test_second_run_with_same_clock_changes_nothing(spark, scratch):
    store = Store(spark, scratch)
    src = fixtures.sources(spark)
    jobs.etl_run(spark, store, src, CLOCK)
    before = (_history(store), _table(store, jobs.FACT), _table(store, jobs.D_DATE))
    assert jobs.etl_run(spark, store, src, CLOCK) == "up_to_date"
    assert (_history(store), _table(store, jobs.FACT), _table(store, jobs.D_DATE)) == before


def test_future_window_loads_nothing(spark, scratch):
    store = Store(spark, scratch)
    src = fixtures.sources(spark, start_active="Yes", end_active="Yes", end="2024-06-13 22:00:00")
    assert jobs.run_incremental(spark, store, src, CLOCK) == "future"
    assert store.read(*jobs.HISTORY) is None
    assert store.row_count(*jobs.STAGING) == 0


def test_invalid_window_fails_before_any_write(spark, scratch):
    store = Store(spark, scratch)
    src = fixtures.sources(spark, start_active="Yes", end_active="Yes", start="2024-06-12 06:00:00", end="2024-06-12 04:00:00")
    with pytest.raises(ValueError):
        jobs.run_incremental(spark, store, src, CLOCK)
    assert not store.exists(*jobs.STAGING)


def test_crash_after_staging_recovers_to_the_same_tables(spark, scratch):
    clean = Store(spark, scratch + "/clean")
    jobs.run_incremental(spark, clean, fixtures.sources(spark), CLOCK)

    crashed = Store(spark, scratch + "/crashed")
    src = fixtures.sources(spark)
    jobs.provider_stage(spark, crashed, src, CLOCK)  # the run stops right after loading staging
    assert crashed.has_rows(*jobs.STAGING)
    jobs.etl_run(spark, crashed, src, CLOCK)
    assert crashed.row_count(*jobs.STAGING) == 0
    assert _history(crashed) == _history(clean)
    assert _table(crashed, jobs.FACT) == _table(clean, jobs.FACT)
    assert _table(crashed, jobs.D_DATE) == _table(clean, jobs.D_DATE)


def test_backfill_rewrites_only_its_window(spark, scratch):
    store = Store(spark, scratch)
    jobs.run_incremental(spark, store, fixtures.sources(spark), CLOCK)
    before = {r[0]: r for r in _history(store)}
    later = "2024-06-12 11:15:00"
    jobs.run_backfill(spark, store, fixtures.sources(spark, start_active="Yes", end_active="Yes"), later)
    after = {r[0]: r for r in _history(store)}
    assert after.keys() == before.keys()
    changed = {k for k in after if after[k] != before[k]}
    window = {k for k, r in after.items() if dt.datetime(2024, 6, 12, 4) <= r[3] <= dt.datetime(2024, 6, 12, 6)}
    assert changed == window and len(window) == 9
    assert all(after[k][-1] == dt.datetime(2024, 6, 12, 11, 15) for k in window)
    assert store.row_count(*jobs.STAGING) == 0
