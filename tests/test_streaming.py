"""Streams over landed files equal their batch counterparts, across restarts and replays."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from hourmart.operators import analytics, headers, models
from hourmart.operators import config as cfg
from hourmart.operators.latest import latest_provider_rows
from hourmart.plans import jobs
from hourmart.sources.store import PARTITION_COLUMN, Store
from hourmart.sources.tables import Tables, provider_landing_pattern
from hourmart.streaming import ingest

from .compare import assert_same_rows


def _land(spark, folder, landing, parts: range, pieces: int = 4):
    """Split the landed provider rows into ``pieces`` files and land those in ``parts``."""
    rows = Tables(spark, folder).provider_rows.withColumn("__piece", F.abs(F.xxhash64("lat", "lon", "received_at")) % pieces)
    for i in parts:
        rows.where(F.col("__piece") == i).drop("__piece").coalesce(1).write.parquet(os.path.join(landing, f"piece-{i}"))
        for f in os.listdir(os.path.join(landing, f"piece-{i}")):
            if f.endswith(".parquet"):
                os.replace(os.path.join(landing, f"piece-{i}", f), os.path.join(landing, f"provider_rows-{i}.parquet"))


def test_stream_ingest_equals_batch_history_across_a_restart(spark, small_folder, scratch):
    landing, store, ckpt = os.path.join(scratch, "landing"), Store(spark, os.path.join(scratch, "store")), os.path.join(scratch, "ck")
    os.makedirs(landing)
    t = Tables(spark, small_folder)
    _land(spark, small_folder, landing, range(0, 1), pieces=2)
    ingest.stream_ingest(spark, provider_landing_pattern(landing), store, ckpt, t.data_parameters, max_files_per_trigger=1)
    _land(spark, small_folder, landing, range(1, 2), pieces=2)
    ingest.stream_ingest(spark, provider_landing_pattern(landing), store, ckpt, t.data_parameters, max_files_per_trigger=1)
    specs = cfg.collect_specs(t.data_parameters)
    expected = models.history_rows(headers.stage_rows(latest_provider_rows(t.provider_rows), specs, F.col("received_at")))
    got = store.read("pstaging", "weather_raw_p").drop(PARTITION_COLUMN)
    assert_same_rows(got.collect(), expected.select(*got.columns).collect())
    facts = store.read("marts", "f_weather_data").drop(PARTITION_COLUMN)
    assert_same_rows(facts.collect(), models.fact_rows(expected).select(*facts.columns).collect())


def test_stream_dedupe_and_summary_equal_batch(spark, small_folder, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    _land(spark, small_folder, landing, range(0, 2), pieces=2)
    t = Tables(spark, small_folder)
    pattern = provider_landing_pattern(landing)

    store = Store(spark, os.path.join(scratch, "dedupe"))
    ingest.stream_dedupe(spark, pattern, store, os.path.join(scratch, "ck1"), max_files_per_trigger=1)
    got = store.read(*ingest.DEDUPED).drop(PARTITION_COLUMN)
    assert_same_rows(got.collect(), t.provider_rows.distinct().select(*got.columns).collect())

    store = Store(spark, os.path.join(scratch, "summary"))
    ingest.stream_daily_summary(spark, pattern, store, os.path.join(scratch, "ck2"), t.location_parameters, max_files_per_trigger=1)
    got = store.read(*ingest.DAILY_SUMMARY).drop(PARTITION_COLUMN)
    expected = analytics.daily_summary(t.provider_rows, t.location_parameters)
    assert_same_rows(got.select(*expected.columns).collect(), expected.collect())

    store = Store(spark, os.path.join(scratch, "marks"))
    ingest.stream_location_watermarks(spark, pattern, store, os.path.join(scratch, "ck3"), max_files_per_trigger=1)
    got = store.strip(store.read(*ingest.LOCATION_MARKS))
    expected = t.provider_rows.groupBy("lat", "lon").agg(
        F.max("validdate").alias("latest_hour"), F.max("received_at").alias("last_received"), F.count(F.lit(1)).alias("rows")
    )
    assert_same_rows(got.collect(), expected.select(*got.columns).collect())


def test_restart_without_new_files_changes_nothing(spark, small_folder, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    _land(spark, small_folder, landing, range(0, 1), pieces=1)
    t = Tables(spark, small_folder)
    store, ckpt = Store(spark, os.path.join(scratch, "staging")), os.path.join(scratch, "ck")
    pattern = provider_landing_pattern(landing)
    ingest.stream_staging_append(spark, pattern, store, ckpt, t.data_parameters)
    first = store.read(*jobs.STAGING).collect()
    ingest.stream_staging_append(spark, pattern, store, ckpt, t.data_parameters)
    again = store.read(*jobs.STAGING).collect()
    assert_same_rows(again, first)
    assert len(first) == t.provider_rows.distinct().count()
    # The next model build takes the streamed rows from staging.
    jobs.model_build(store, jobs.Sources.from_folder(spark, small_folder))
    expected = jobs.landed_history(t.provider_rows, cfg.collect_specs(t.data_parameters))
    assert_same_rows(jobs.stored_table(store, jobs.HISTORY).collect(), expected.collect())
