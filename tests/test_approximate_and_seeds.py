"""Approximate reports stay within their error bounds; seeds round-trip; orphan keys are found."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from hourmart.functions.measures import valid
from hourmart.operators import analytics, models, quality
from hourmart.plans import catalog, jobs
from hourmart.sources.store import Store
from hourmart.sources.tables import Tables


def test_reporting_locations_within_five_percent(spark, small_folder):
    t = Tables(spark, small_folder)
    approx = {r["day"]: r["locations"] for r in analytics.approx_reporting_locations(t.provider_rows).collect()}
    exact = {
        r["day"]: r["n"]
        for r in t.provider_rows.select(F.col("validdate").cast("date").alias("day"), (F.col("lat") + 0.0).alias("a"), (F.col("lon") + 0.0).alias("b"))
        .distinct()
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("n"))
        .collect()
    }
    assert approx.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(approx[day] - n) <= (1 if n < 20 else 0.05 * n)


def test_quantiles_within_rank_tolerance(spark, small_folder):
    t = Tables(spark, small_folder)
    got = {r["country"]: r for r in analytics.temperature_quantiles(t.provider_rows, t.location_parameters).collect()}
    obs = analytics.locate(analytics.observations(t.provider_rows), t.location_parameters)
    values = obs.select("country", valid("t_2m__c").alias("v")).where("v IS NOT NULL").groupBy("country").agg(
        F.sort_array(F.collect_list("v")).alias("vs")
    )
    for r in values.collect():
        vs, n = r["vs"], len(r["vs"])
        assert got[r["country"]]["n"] == n
        for q, col in ((0.05, "p05"), (0.5, "p50"), (0.95, "p95")):
            exact_rank = math.ceil(q * n)
            value = got[r["country"]][col]
            ranks = [i + 1 for i, v in enumerate(vs) if v == value]
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= 0.01 * n + 1e-9


def test_seed_load_round_trips_every_table(spark, small_folder, scratch):
    t = Tables(spark, small_folder)
    store = Store(spark, scratch)
    counts = {r["table_name"]: r for r in jobs.seed_load(store, {n: getattr(t, n) for n in jobs.SEED_TABLES}).collect()}
    for name in jobs.SEED_TABLES:
        original = sorted(map(tuple, getattr(t, name).collect()))
        assert sorted(map(tuple, store.read("config", name).collect())) == original
        assert counts[name]["rows"] == len(original)
    assert counts["weather_conditions"]["active_rows"] is None
    assert counts["data_parameters"]["active_rows"] == t.data_parameters.where("active = 'Yes'").count()


def test_reference_check_separates_null_sources_from_orphans(spark, small_folder):
    t = Tables(spark, small_folder)
    history = models.history_rows(t.weather_raw)
    tables = {
        "d_date": models.dim_date_rows(history),
        "d_location": models.dim_location(t.location_parameters),
        "d_unit": models.dim_unit(t.data_parameters),
        "d_weather_condition": models.dim_condition(t.weather_conditions),
    }
    fact = models.fact_rows(history)
    got = {r["fk_column"]: (r["null_source_rows"], r["orphan_rows"]) for r in quality.check_references(fact, tables).collect()}
    nulls = history.where("cloud_cover_unit IS NULL").count()
    orphans = history.where("wind_speed_unit = 'ms'").count()
    assert got["cloud_cover_unit_id"][0] == nulls and got["wind_speed_unit_id"][1] == orphans
    assert got["date_id"] == (0, 0)
    assert set(got) == {fk for fk, _, _ in quality.foreign_keys()}


def test_catalog_reference_check_runs(spark, small_folder):
    assert catalog.check_references(spark, small_folder).count() == 10
