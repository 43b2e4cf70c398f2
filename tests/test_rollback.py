"""Undone loads leave the tables as if they had never run."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hourmart.operators import config as cfg
from hourmart.plans import jobs, rollback
from hourmart.sources import schemas
from hourmart.sources.store import Store
from tests import fixtures

# Made-up loads: load time -> {hour of the observation: temperature}.
LOADS = {
    "2024-06-01 10:00:00": {"2024-06-01 08:00:00": 1.0, "2024-06-01 09:00:00": 1.0},
    "2024-06-02 10:00:00": {"2024-06-01 09:00:00": 2.0, "2024-06-02 09:00:00": 2.0},
    "2024-06-03 10:00:00": {"2024-06-01 08:00:00": 3.0, "2024-06-01 09:00:00": 3.0, "2024-06-03 09:00:00": 3.0},
    "2024-06-04 10:00:00": {"2024-06-01 08:00:00": 4.0},
}


def load(store, at: str) -> None:
    rows = [(k, 1.0, 2.0, dt.datetime.fromisoformat(k), v, dt.datetime.fromisoformat(at)) for k, v in LOADS[at].items()]
    named = "weather_data_id string, latitude double, longitude double, validdate timestamp_ntz, temperature double, load_timestamp timestamp_ntz"
    given = store.spark.createDataFrame(rows, named)
    absent = {f.name: F.lit(None).cast(f.dataType) for f in schemas.HISTORY if f.name not in given.columns}
    jobs.apply_history_batch(store, given.withColumns(absent).select(*schemas.HISTORY.names))


@pytest.fixture()
def loaded(spark, scratch):
    """A store with four loads, the first of them older than the record, and hourly partitions."""
    store = Store(spark, scratch, hourly_partitions=True)
    first, *others = LOADS
    load(store, first)
    rollback.record_loads(store)
    for at in others:
        load(store, at)
    return store, fixtures.sources(spark)


def content(store) -> dict[str, float]:
    """Temperature by hour; history, fact and dates must agree."""
    found = {r["weather_data_id"]: r["temperature"] for r in jobs.stored_table(store, jobs.HISTORY).collect()}
    facts = {r["weather_data_id"]: r["temperature"] for r in jobs.stored_table(store, jobs.FACT).collect()}
    assert facts == found
    assert sorted(str(r["date"]) for r in jobs.stored_table(store, jobs.D_DATE).collect()) == sorted(found)
    return found


def test_rows_go_back_to_what_other_loads_wrote(loaded):
    store, src = loaded
    rollback.undo_loads(store, src, "2024-06-03", "2024-06-04")
    # 8:00 was replaced later and stays; 9:00 goes back to the second load; the hour that only the third load had goes.
    left = {"2024-06-01 08:00:00": 4.0, "2024-06-01 09:00:00": 2.0, "2024-06-02 09:00:00": 2.0}
    assert content(store) == left
    assert sorted(r["temperature"] for r in rollback.undone_rows(store).collect()) == [3.0, 3.0, 3.0]
    rollback.undo_loads(store, src, "2024-06-03", "2024-06-04")
    assert content(store) == left
    rollback.undo_loads(store, src, "2024-06-02", "2024-06-03")  # must not bring the third load back
    assert content(store) == {"2024-06-01 08:00:00": 4.0, "2024-06-01 09:00:00": 1.0}
    rollback.undo_loads(store, src, "2024-06-01", "2024-07-01")
    assert content(store) == {}


@pytest.mark.parametrize("stop", [jobs.HISTORY, jobs.FACT, jobs.D_DATE])
def test_an_interrupted_undo_is_finished_by_repeating_it(loaded, monkeypatch, stop):
    store, src = loaded
    rewrite, replace = Store.rewrite_partitions, Store.replace

    def stopping(method):
        def write(self, layer, name, *rest):
            if (layer, name) == stop:
                raise OSError("stopped for the test")
            return method(self, layer, name, *rest)

        return write

    with monkeypatch.context() as patched:
        patched.setattr(Store, "rewrite_partitions", stopping(rewrite))
        patched.setattr(Store, "replace", stopping(replace))
        with pytest.raises(OSError, match="stopped"):
            rollback.undo_loads(store, src, "2024-06-02", "2024-06-04")
    rollback.undo_loads(store, src, "2024-06-02", "2024-06-04")
    assert content(store) == {"2024-06-01 08:00:00": 4.0, "2024-06-01 09:00:00": 1.0}


def test_undoing_needs_a_record_and_a_range(spark, scratch):
    store, src = Store(spark, scratch), fixtures.sources(spark)
    with pytest.raises(ValueError, match="on record"):
        rollback.undo_loads(store, src, "2024-06-02", "2024-06-04")
    rollback.record_loads(store)
    with pytest.raises(ValueError, match="given start"):
        rollback.undo_loads(store, src, "2024-06-04", "2024-06-04")
    rollback.undo_loads(store, src, "2024-06-02", "2024-06-04")
    assert rollback.undone_rows(store).isEmpty() and content(store) == {}


def test_a_rebuild_records_what_each_load_wrote_in_the_same_shuffle(spark, scratch):
    store, src = Store(spark, scratch), fixtures.sources(spark)
    day = F.to_date("received_at")
    specs = cfg.collect_specs(src.data_parameters)
    plan = jobs.landed_loads(src.provider_rows, specs, day)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1

    key = ["latitude", "longitude", "validdate"]
    landed = src.provider_rows.withColumnsRenamed({"lat": "latitude", "lon": "longitude"}).withColumn("day", day)
    newest = lambda *by: sorted((*r[:3], r["at"]) for r in landed.groupBy(*key, *by).agg(F.max("received_at").alias("at")).collect())
    for _ in range(2):  # into an empty store, and again into a full one
        jobs.history_rebuild(spark, store, src, loads=day)
        stored = {t: sorted(map(tuple, store.read(*t).select(*key, "load_timestamp").collect())) for t in (jobs.HISTORY, jobs.RECORDED_LOADS)}
        assert stored == {jobs.HISTORY: newest(), jobs.RECORDED_LOADS: newest("day")}
        assert jobs.stored_table(store, jobs.FACT).count() == len(newest())
