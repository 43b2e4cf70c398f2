"""Keyed upserts on the Parquet store: replace, insert, keep, replay and newest-wins."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from hourmart.sources.store import PARTITION_COLUMN, Store, fine_shares, write_partitions

D = dt.datetime
SCHEMA = "lat double, lon double, validdate timestamp_ntz, value double, received_at timestamp_ntz"
KEYS = ["lat", "lon", "validdate"]


def _table(store, name="t"):
    df = store.read("pstaging", name).drop(PARTITION_COLUMN)
    return sorted(tuple(r) for r in df.collect())


def test_upsert_replaces_inserts_and_keeps(spark, scratch):
    store = Store(spark, scratch)
    stored = [
        (1.0, 2.0, D(2024, 1, 1, 0), 10.0, D(2024, 1, 1, 1)),
        (1.0, 2.0, D(2024, 1, 2, 0), 20.0, D(2024, 1, 2, 1)),
        (3.0, 4.0, D(2024, 1, 1, 0), 30.0, D(2024, 1, 1, 1)),
    ]
    incoming = [
        (1.0, 2.0, D(2024, 1, 1, 0), None, D(2024, 1, 5, 1)),
        (5.0, 6.0, D(2024, 1, 3, 0), 50.0, D(2024, 1, 3, 1)),
    ]
    store.upsert("pstaging", "t", spark.createDataFrame(stored, SCHEMA), KEYS, "validdate")
    store.upsert("pstaging", "t", spark.createDataFrame(incoming, SCHEMA), KEYS, "validdate")
    expected = sorted([incoming[0], stored[1], stored[2], incoming[1]])
    assert _table(store) == expected
    # Replaying the same batch changes nothing.
    store.upsert("pstaging", "t", spark.createDataFrame(incoming, SCHEMA), KEYS, "validdate")
    assert _table(store) == expected


def test_sequenced_upsert_keeps_the_newest_row(spark, scratch):
    store = Store(spark, scratch)
    newer = [(1.0, 2.0, D(2024, 1, 1, 0), 2.0, D(2024, 1, 3))]
    older = [(1.0, 2.0, D(2024, 1, 1, 0), 1.0, D(2024, 1, 2))]
    store.upsert("pstaging", "t", spark.createDataFrame(newer, SCHEMA), KEYS, "validdate", sequence_by="received_at")
    store.upsert("pstaging", "t", spark.createDataFrame(older, SCHEMA), KEYS, "validdate", sequence_by="received_at")
    assert _table(store) == newer


def test_untouched_days_are_not_rewritten(spark, scratch):
    store = Store(spark, scratch)
    rows = [(1.0, 2.0, D(2024, 1, d, 0), float(d), D(2024, 1, d, 1)) for d in (1, 2, 3)]
    store.upsert("pstaging", "t", spark.createDataFrame(rows, SCHEMA), KEYS, "validdate")
    import glob
    import os

    day1 = glob.glob(os.path.join(store.path("pstaging", "t"), "obs_date=2024-01-01", "*.parquet"))
    before = {p: os.path.getmtime(p) for p in day1}
    store.upsert("pstaging", "t", spark.createDataFrame([(1.0, 2.0, D(2024, 1, 3, 0), 9.0, D(2024, 1, 9))], SCHEMA), KEYS, "validdate")
    after = {p: os.path.getmtime(p) for p in glob.glob(os.path.join(store.path("pstaging", "t"), "obs_date=2024-01-01", "*.parquet"))}
    assert before == after
    assert [r[3] for r in _table(store)] == [1.0, 2.0, 9.0]


def test_finish_pending_redoes_an_interrupted_commit(spark, scratch):
    store = Store(spark, scratch)
    rows = [(1.0, 2.0, D(2024, 1, 1, 0), 1.0, D(2024, 1, 1, 1))]
    store.upsert("pstaging", "t", spark.createDataFrame(rows, SCHEMA), KEYS, "validdate")
    # A merge that was written completely but never committed to the table.
    merged = spark.createDataFrame([(1.0, 2.0, D(2024, 1, 1, 0), 7.0, D(2024, 1, 2, 1))], SCHEMA)
    side = f"{store.root}/_side/pstaging.t/merged-interrupted"
    from hourmart.functions.measures import utc_day

    merged.withColumn(PARTITION_COLUMN, utc_day("validdate")).write.partitionBy(PARTITION_COLUMN).parquet(side)
    assert store.finish_pending("pstaging", "t") == 1
    assert [r[3] for r in _table(store)] == [7.0]
    # A published merge is never applied again, even after newer writes.
    newer = spark.createDataFrame([(1.0, 2.0, D(2024, 1, 1, 0), 8.0, D(2024, 1, 3, 1))], SCHEMA)
    store.upsert("pstaging", "t", newer, KEYS, "validdate")
    assert store.finish_pending("pstaging", "t") == 0
    assert [r[3] for r in _table(store)] == [8.0]


def test_truncate_keeps_schema_and_create_keeps_rows(spark, scratch):
    from hourmart.sources.schemas import WEATHER_RAW

    store = Store(spark, scratch)
    store.create_if_absent("staging", "weather_raw", WEATHER_RAW)
    row = spark.createDataFrame([(1.0, 2.0, D(2024, 1, 1))], "lat double, lon double, validdate timestamp_ntz")
    store.append("staging", "weather_raw", row, WEATHER_RAW)
    store.create_if_absent("staging", "weather_raw", WEATHER_RAW)
    assert store.row_count("staging", "weather_raw") == 1
    store.truncate("staging", "weather_raw", WEATHER_RAW)
    assert store.row_count("staging", "weather_raw") == 0
    assert store.read("staging", "weather_raw").schema == WEATHER_RAW


def test_hourly_layout_rewrites_only_touched_hours(spark, scratch):
    import glob
    import os

    store = Store(spark, scratch, hourly_partitions=True)
    rows = [(1.0, 2.0, D(2024, 1, 1, h), float(h), D(2024, 1, 1, h, 30)) for h in (0, 1, 2)]
    store.upsert("pstaging", "t", spark.createDataFrame(rows, SCHEMA), KEYS, "validdate")
    hour0 = os.path.join(store.path("pstaging", "t"), "obs_date=2024-01-01", "obs_hour=0")
    before = {p: os.path.getmtime(p) for p in glob.glob(os.path.join(hour0, "*.parquet"))}
    change = [(1.0, 2.0, D(2024, 1, 1, 2), 9.0, D(2024, 1, 2)), (3.0, 4.0, D(2024, 1, 1, 1), 5.0, D(2024, 1, 2))]
    store.upsert("pstaging", "t", spark.createDataFrame(change, SCHEMA), KEYS, "validdate")
    after = {p: os.path.getmtime(p) for p in glob.glob(os.path.join(hour0, "*.parquet"))}
    assert before == after and before
    got = sorted(tuple(r) for r in store.strip(store.read("pstaging", "t")).collect())
    assert got == sorted([rows[0], rows[1], change[0], change[1]])


def test_new_keys_are_added_without_rewriting_their_day(spark, scratch):
    import glob
    import os

    def files():
        return {p: os.path.getmtime(p) for p in glob.glob(os.path.join(store.path("pstaging", "t"), "obs_date=2024-01-01", "*.parquet"))}

    store = Store(spark, scratch)
    first = (1.0, 2.0, D(2024, 1, 1, 0), 1.0, D(2024, 1, 1, 1))
    store.upsert("pstaging", "t", spark.createDataFrame([first], SCHEMA), KEYS, "validdate")
    before = files()
    second = (3.0, 4.0, D(2024, 1, 1, 0), 2.0, D(2024, 1, 1, 1))
    assert not store.upsert("pstaging", "t", spark.createDataFrame([second], SCHEMA), KEYS, "validdate")
    assert before.items() < files().items()
    assert _table(store) == [first, second]
    # The next correction rewrites the day, and both rows stay single.
    corrected = (1.0, 2.0, D(2024, 1, 1, 0), 5.0, D(2024, 1, 2))
    assert store.upsert("pstaging", "t", spark.createDataFrame([corrected], SCHEMA), KEYS, "validdate")
    assert not before.items() & files().items()
    assert _table(store) == [corrected, second]


def test_rows_without_a_key_are_kept_by_a_merge(spark, scratch):
    store = Store(spark, scratch)
    hour, landed = D(2024, 1, 1, 0), D(2024, 1, 1, 1)
    stored = [(None, 2.0, hour, 1.0, landed), (1.0, 2.0, hour, 2.0, landed)]
    incoming = [(None, 2.0, hour, 3.0, landed), (1.0, 2.0, hour, 4.0, landed)]
    store.upsert("pstaging", "t", spark.createDataFrame(stored, SCHEMA), KEYS, "validdate")
    store.upsert("pstaging", "t", spark.createDataFrame(incoming, SCHEMA), KEYS, "validdate")
    assert sorted(r["value"] for r in store.read("pstaging", "t").collect()) == [1.0, 3.0, 4.0]


def test_a_day_of_many_files_is_rewritten(spark, scratch, monkeypatch):
    import glob
    import os

    from hourmart.sources import store as module

    monkeypatch.setattr(module, "MOST_FILES", 2)
    store = Store(spark, scratch)
    rows = [(float(k), 2.0, D(2024, 1, 1, 0), float(k), D(2024, 1, 1, 1)) for k in range(4)]
    for row in rows:
        store.upsert("pstaging", "t", spark.createDataFrame([row], SCHEMA), KEYS, "validdate")
    assert len(glob.glob(os.path.join(store.path("pstaging", "t"), "obs_date=2024-01-01", "*.parquet"))) <= 2
    assert _table(store) == rows


def test_one_shuffle_serves_the_newest_rows_and_their_write_by_day(spark):
    from hourmart.operators.latest import latest_by_time

    rows = [(1.0, 2.0, D(2024, 1, 1, 0), float(d), D(2024, 1, d)) for d in (1, 3, 2)] + [(-0.0, 2.0, D(2024, 1, 1, 0), 1.0, D(2024, 1, 1)), (0.0, 2.0, D(2024, 1, 1, 0), 9.0, D(2024, 1, 2))]
    found = latest_by_time(spark.createDataFrame(rows, SCHEMA), "received_at")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert sorted(r["value"] for r in found.collect()) == [3.0, 9.0]


def test_a_day_that_a_batch_replaces_as_a_whole_is_not_merged_row_by_row(spark, scratch, monkeypatch):
    store = Store(spark, scratch)
    row = lambda lat, hour, temp: (lat, 2.0, D(2024, 1, 3, hour), temp, D(2024, 1, 9))
    rows = lambda *found: spark.createDataFrame(found, SCHEMA)
    content = lambda: sorted((r[0] or 0.0, r["validdate"].hour, r[3]) for r in store.read("pstaging", "t").collect())
    store.upsert("pstaging", "t", rows(row(1.0, 0, 5.0), row(1.0, 1, 6.0)), KEYS, "validdate")
    with monkeypatch.context() as patched:
        patched.setattr(Store, "_merged", None)
        assert store.upsert("pstaging", "t", rows(row(1.0, 0, 7.0), row(1.0, 1, 8.0), row(3.0, 1, 9.0)), KEYS, "validdate") == ["2024-01-03"]
    assert content() == [(1.0, 0, 7.0), (1.0, 1, 8.0), (3.0, 1, 9.0)]
    # A stored key with a NULL equals none of the batch and stays.
    store.upsert("pstaging", "t", rows(row(None, 2, 1.0)), KEYS, "validdate")
    store.upsert("pstaging", "t", rows(row(1.0, 0, 0.0), row(1.0, 1, 0.0), row(3.0, 1, 0.0), row(None, 2, 2.0)), KEYS, "validdate")
    assert content() == [(0.0, 2, 1.0), (0.0, 2, 2.0), (1.0, 0, 0.0), (1.0, 1, 0.0), (3.0, 1, 0.0)]


def test_a_write_sorts_small_shares_however_few_partitions_the_session_has(spark, scratch):
    names = ["spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.adaptive.coalescePartitions.minPartitionSize"]
    before = {n: spark.conf.get(n) for n in names}
    for n in names:
        spark.conf.set(n, "1k")
    try:
        rows = spark.range(50_000).repartitionByRange("id").select("id", F.spark_partition_id().alias("task"), F.lit(1).alias("day"))
        write_partitions(rows, ["day"], f"{scratch}/rows")
    finally:
        for n in names:
            spark.conf.set(n, before[n])
    written = spark.read.parquet(f"{scratch}/rows")
    assert written.count() == 50_000
    assert written.select("task").distinct().count() > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert spark.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum", None) is None


def test_side_folders_are_written_from_small_shares_too(spark, scratch):
    names = ["spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.adaptive.coalescePartitions.minPartitionSize"]
    before = {n: spark.conf.get(n) for n in names}
    for n in names:
        spark.conf.set(n, "1k")
    try:
        grouped = spark.range(50_000).groupBy((F.col("id") * 7).alias("key")).count().withColumn("task", F.spark_partition_id())
        kept, _ = Store(spark, scratch).materialize(grouped, "rows")
    finally:
        for n in names:
            spark.conf.set(n, before[n])
    assert kept.count() == 50_000
    assert kept.select("task").distinct().count() > int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_a_write_deals_its_rows_out_without_gathering_them(spark):
    read = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(read)
    with fine_shares(spark):
        # With more shares than this, Spark gathers all rows of a task in memory before it writes them.
        assert int(spark.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum")) <= 200
        assert int(spark.conf.get(read)) == 32 << 20
    spark.conf.set(read, "1m")
    try:
        with fine_shares(spark):
            assert int(spark.conf.get(read)) == 1 << 20
        assert spark.conf.get(read) == "1m"
    finally:
        spark.conf.set(read, before)
