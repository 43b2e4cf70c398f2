"""Interrupted writes, drifting files, wrong windows and empty inputs leave the stored tables right."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F
from hourmart.plans import catalog, jobs
from hourmart.sources import schemas
from hourmart.sources.schemas import WEATHER_RAW
from hourmart.sources.store import Store
from hourmart.sources.tables import Tables

T = ("pstaging", "t")


def batch(spark, rows):
    frame = spark.createDataFrame(rows, "k string, v int, at string")
    return frame.select("k", "v", F.col("at").cast("timestamp_ntz").alias("at"))


def content(store):
    return {r["k"]: r["v"] for r in store.read(*T).collect()}


class Stopped(Exception):
    """A run that dies."""


def interrupt(monkeypatch, damage=None):
    """The next publishing of a merge dies, after ``damage`` was done to the table."""
    publish = Store._commit_partitions

    def dies(self, folder, target, *args, **kwargs):
        monkeypatch.setattr(Store, "_commit_partitions", publish)
        if damage:
            shutil.rmtree(os.path.join(target, damage))
        raise Stopped

    monkeypatch.setattr(Store, "_commit_partitions", dies)


@pytest.mark.parametrize("damage", [None, "obs_date=2024-05-01"])
def test_interrupted_merge_is_finished_before_the_next_write(spark, scratch, monkeypatch, damage):
    store = Store(spark, scratch)
    day = "2024-05-01 03:00:00"
    store.upsert(*T, batch(spark, [("a", 1, day), ("b", 1, day), ("z", 1, "2024-05-02 00:00:00")]), ["k"], "at")
    interrupt(monkeypatch, damage)
    with pytest.raises(Stopped):
        store.upsert(*T, batch(spark, [("a", 2, day)]), ["k"], "at")
    store.upsert(*T, batch(spark, [("a", 9, day), ("c", 3, day)]), ["k"], "at")
    assert content(store) == {"a": 9, "b": 1, "c": 3, "z": 1}
    store.finish_pending(*T)
    assert content(store) == {"a": 9, "b": 1, "c": 3, "z": 1}


def test_interrupted_bucket_merge_is_finished_and_keeps_its_buckets(spark, scratch, monkeypatch):
    store = Store(spark, scratch)
    rows = lambda *pairs: spark.createDataFrame(pairs, "k string, v int")
    store.merge_buckets(*T, rows(("a", 1), ("b", 1)), ["k"], "1", buckets=1)
    interrupt(monkeypatch, "key_bucket=0")
    with pytest.raises(Stopped):
        store.merge_buckets(*T, rows(("a", 2)), ["k"], "2")
    store.merge_buckets(*T, rows(("c", 3)), ["k"], "3", buckets=7)
    assert content(store) == {"a": 2, "b": 1, "c": 3}
    assert store.read(*T).select("key_bucket").distinct().count() == 1


def test_new_rows_are_appended_and_stored_files_stay(spark, scratch):
    store, day = Store(spark, scratch), "2024-05-01 03:00:00"
    files = lambda: {f for _, _, names in os.walk(store.path(*T)) for f in names if f.endswith(".parquet")}
    store.append_new(*T, batch(spark, [("a", 1, day)]), ["k"], "at")
    before = files()
    for _ in range(2):  # a replay adds nothing
        store.append_new(*T, batch(spark, [("a", 5, day), ("b", 2, day)]), ["k"], "at")
        assert content(store) == {"a": 1, "b": 2} and store.read(*T).count() == 2 and before <= files()
    store.append_new(*T, batch(spark, []), ["k"], "at")
    assert content(store) == {"a": 1, "b": 2}


@pytest.fixture()
def folder(small_folder, tmp_path):
    """A copy of the small tables that a test may change."""
    copy = tmp_path / "tables"
    copy.mkdir()  # not by copytree, which would make a copy of a read-only folder read-only too
    for name in os.listdir(small_folder):
        shutil.copyfile(os.path.join(small_folder, name), copy / name)
    return copy


def replaced(spark, folder, name, change):
    """Write a changed table in place of one of the copies."""
    path = folder / f"{name}.parquet"
    path.rename(folder / f"old_{name}")
    table = spark.read.schema(getattr(schemas, name.upper())).parquet(str(folder / f"old_{name}"))
    change(table).write.parquet(str(path))


def test_renamed_landed_column_stops_the_load(spark, folder, scratch):
    replaced(spark, folder, "provider_rows", lambda t: t.limit(50).withColumnRenamed("t_2m__c", "t_2m__f").withColumn("stray", F.lit(1)))
    found = {r["column_name"]: r for r in catalog.header_validate(spark, str(folder)).collect()}
    assert found["t_2m__c"]["status"] == "missing" and not found["t_2m__c"]["ok"] and "stray" in found
    store = Store(spark, f"{scratch}/store")
    with pytest.raises(ValueError, match="t_2m__c"):
        jobs.provider_stage(spark, store, jobs.Sources.from_folder(spark, str(folder)), "2024-12-31 12:30:00")
    assert not store.exists(*jobs.STAGING)


def test_wrong_window_stops_before_leftover_rows_are_drained(spark, small_folder, scratch):
    store, src = Store(spark, scratch), jobs.Sources.from_folder(spark, small_folder)
    store.append(*jobs.STAGING, Tables(spark, small_folder).weather_raw, WEATHER_RAW)
    before = store.row_count(*jobs.STAGING)
    bounds = [(1, "start_datetime_UTC", "2024-12-30 00:00:00", "Yes"), (2, "end_datetime_UTC", "2024-12-29 00:00:00", "Yes")]
    src.configuration_parameters = spark.createDataFrame(bounds, src.configuration_parameters.schema)
    with pytest.raises(ValueError, match="start is after"):
        jobs.etl_run(spark, store, src, "2025-01-01 00:30:00")
    assert store.row_count(*jobs.STAGING) == before and not store.exists(*jobs.HISTORY)


def test_empty_staging_gives_empty_models(spark, folder):
    replaced(spark, folder, "weather_raw", lambda t: t.limit(0))
    for query, column in ((catalog.observation_history, "temperature"), (catalog.fact_observation, "date_id"), (catalog.dim_date, "year")):
        found = query(spark, str(folder))
        assert found.isEmpty() and column in found.columns


def test_runs_read_the_configuration_loaded_from_csv(spark, small_folder, scratch):
    tables, seeds = Tables(spark, small_folder), f"{scratch}/seeds"
    os.makedirs(seeds)
    for name in jobs.SEED_TABLES:
        getattr(tables, name).toPandas().to_csv(f"{seeds}/{name}.csv", index=False)
    store = Store(spark, f"{scratch}/store")
    jobs.seed_load(store, jobs.read_seeds(spark, seeds))
    assert store.read("config", "location_parameters").where("city = '' or country = ''").isEmpty()
    jobs.run_incremental(spark, store, jobs.Sources.from_store(spark, store, small_folder), "2024-12-31 12:30:00")
    direct = catalog.first_load(spark, small_folder)
    assert jobs.stored_table(store, jobs.HISTORY).exceptAll(direct).isEmpty() and store.row_count(*jobs.HISTORY) == direct.count() > 0
