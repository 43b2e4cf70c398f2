"""Jobs that keep a store complete and current, on small made-up tables with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from hourmart.operators import models, units, versions
from hourmart.operators.latest import latest_provider_rows
from hourmart.plans import cursors, jobs, upkeep
from hourmart.sources.schemas import CONFIGURATION_PARAMETERS, DATA_PARAMETERS, WEATHER_RAW
from hourmart.sources.store import Store

from . import fixtures
from .test_live import made_up_provider

CLOCK = "2024-06-12 10:30:00"


@pytest.fixture()
def loaded(spark, scratch):
    """A store after one normal run: the last 24 hours of three active locations."""
    store, src = Store(spark, scratch), fixtures.sources(spark)
    jobs.run_incremental(spark, store, src, CLOCK)
    return store, src


def content(store: Store, table: tuple[str, str]) -> list[tuple]:
    return sorted(map(tuple, jobs.stored_table(store, table).collect()), key=str)


def days(store: Store) -> list[set]:
    """The hours in history, fact and date dimension."""
    history, dates = jobs.stored_table(store, jobs.HISTORY), jobs.stored_table(store, jobs.D_DATE)
    fact = jobs.stored_table(store, jobs.FACT).join(dates, "date_id", "left")
    return [{r[0] for r in t.collect()} for t in (history.select("validdate"), fact.select("date"), dates.select("date"))]


# -- units -------------------------------------------------------------------------
def test_units_convert_by_definition(spark):
    cases = [(212.0, "F", "C", 100.0), (0.0, "K", "C", -273.15), (20.0, "C", "F", 68.0), (2.0, "in", "mm", 50.8), (1.5, "cm", "in", 15 / 25.4)]
    cases += [(101_325.0, "Pa", "hPa", 1013.25), (10.0, "ms", "kmh", 36.0), (10.0, "kn", "ms", 18.52 / 3.6), (1.0, "mph", "kmh", 1.609344)]
    cases += [(1.0, "mm", "C", None), (1.0, None, "C", None), (1.0, "c", "C", None), (1.0, "p", "p%", None)]
    for value, unit, target, expected in cases:
        row = spark.range(1).select(units.converted(F.lit(value), F.lit(unit).cast("string"), target)).first()
        assert row[0] == (None if expected is None else pytest.approx(expected, rel=1e-12)), (value, unit, target)


def staged_row(hour: int, **values) -> tuple:
    row = {f.name: None for f in WEATHER_RAW.fields} | {"lat": 1.0, "lon": 2.0, "validdate": dt.datetime(2024, 6, 1, hour), "load_timestamp": dt.datetime(2024, 6, 2)}
    return tuple((row | values).values())


def test_models_hold_configured_units_and_the_rest_is_on_record(spark, scratch):
    rows = [
        staged_row(0, wind_speed_2m=10.0, wind_speed_2m_unit="ms", t_2m=20.0, t_2m_unit="C"),
        staged_row(0, wind_speed_2m=10.0, wind_speed_2m_unit="ms", t_2m=20.0, t_2m_unit="C"),
        staged_row(1, wind_speed_2m=7.0, wind_speed_2m_unit="furlongs", t_2m=-999.0, t_2m_unit="F"),
        staged_row(2, wind_speed_2m=5.0, wind_speed_2m_unit="kmh", t_2m=68.0, t_2m_unit="F"),
    ]
    store, src = Store(spark, scratch), fixtures.sources(spark)
    src.convert_units = True
    store.append(*jobs.STAGING, spark.createDataFrame(rows, WEATHER_RAW), WEATHER_RAW)
    for _ in range(2):  # building again from the same staging adds nothing
        jobs.model_build(store, src)
        history = jobs.stored_table(store, jobs.HISTORY).orderBy("validdate").collect()
        assert [(r["wind_speed"], r["temperature"]) for r in history] == [(36.0, 20.0), (None, -999.0), (5.0, 20.0)]
        assert {(r["wind_speed_unit"], r["temperature_unit"]) for r in history} == {("kmh", "C")}
        audit = jobs.stored_table(store, jobs.UNIT_AUDIT).orderBy("validdate").collect()
        assert [(r["column_name"], r["value"], r["unit"], r["converted_value"], r["status"]) for r in audit] == [
            ("wind_speed_2m", 10.0, "ms", 36.0, "converted"),
            ("wind_speed_2m", 7.0, "furlongs", None, "not_convertible"),
            ("t_2m", 68.0, "F", 20.0, "converted"),
        ]


# -- versions ------------------------------------------------------------------------
def test_versions_repeat_every_past_state(spark, scratch):
    def delivery(minute: int, temperature: float | None, hour: int = 0) -> tuple:
        return (1.0, 2.0, dt.datetime(2024, 6, 1, hour), temperature, *[0.0] * 8, dt.datetime(2024, 6, 1, 5, minute))

    rows = [delivery(0, 1.0), delivery(1, 1.0), delivery(2, None), delivery(3, None), delivery(4, 1.0), delivery(4, 1.0), delivery(9, -0.0, 1), delivery(10, 0.0, 1)]
    table = spark.createDataFrame(rows, fixtures.PROVIDER_ROWS)
    found = versions.observation_versions(table).where("hour(validdate) = 0").orderBy("version").collect()
    assert [(r["version"], r["known_from"].minute, r["known_to"] and r["known_to"].minute, r["t_2m__c"]) for r in found] == [(1, 0, 2, 1.0), (2, 2, 4, None), (3, 4, None, 1.0)]

    store = Store(spark, scratch)
    for upto in (1, 3, 3, 20):  # recorded as they land, one batch twice
        upkeep.record_versions(store, table.where(F.minute("received_at") <= upto))
    stored = store.strip(store.read(*upkeep.VERSIONS))
    whole = versions.observation_versions(table)
    assert sorted(map(tuple, stored.select(whole.columns).collect()), key=str) == sorted(map(tuple, whole.collect()), key=str)
    for minute in range(11):
        moment = f"2024-06-01 05:{minute:02}:00"
        known = versions.versions_at(stored, moment)
        landed = latest_provider_rows(table.where(F.col("received_at") <= F.lit(moment).cast("timestamp_ntz"))).select(known.columns)
        assert sorted(map(tuple, known.collect()), key=str) == sorted(map(tuple, landed.collect()), key=str)


# -- missing hours -----------------------------------------------------------------------
def answering(batch: pd.DataFrame, specs: list[str]) -> pd.DataFrame:
    """A made-up provider: every hour asked for, and one that nobody asked for."""
    answer = batch.rename(columns={"latitude": "lat", "longitude": "lon"}).reset_index(drop=True)
    answer = pd.concat([answer, answer.head(1).assign(validdate=pd.Timestamp("2020-01-01"))], ignore_index=True)
    return answer.assign(**{s.lower().replace(":", "__"): 7.0 for s in specs})


def failing(batch: pd.DataFrame, specs: list[str]) -> pd.DataFrame:
    raise ConnectionError("the provider is down")


def test_only_missing_hours_are_asked_for_and_added(spark, loaded):
    store, src = loaded
    history = store.read(*jobs.HISTORY)
    hole = (F.col("latitude") == 48.1) & F.hour("validdate").isin(3, 4)
    store.overwrite_partitions(*jobs.HISTORY, history.where(~hole), "hole")
    before = {name: content(store, name) for name in (jobs.HISTORY, jobs.FACT, jobs.D_DATE, jobs.STAGING)}
    with pytest.raises(Exception, match="provider is down"):
        upkeep.gap_backfill(store, src, "2024-06-12 11:59:00", upkeep.live_provider(failing))
    assert before == {name: content(store, name) for name in before}

    assert upkeep.gap_backfill(store, src, "2024-06-12 11:59:00", upkeep.live_provider(answering)) == 2 + 3  # and the new hour of each
    after = content(store, jobs.HISTORY)
    new = [r for r in after if r not in before[jobs.HISTORY]]
    assert set(before[jobs.HISTORY]) < set(after)
    assert sorted((r[1], r[3].hour) for r in new) == [(-33.9, 11), (48.1, 3), (48.1, 4), (48.1, 11), (52.52, 11)]
    assert {(r[5], r[-1]) for r in new} == {(7.0, dt.datetime(2024, 6, 12, 11, 59))}
    assert len({frozenset(d) for d in days(store)}) == 1 and not store.has_rows(*jobs.STAGING)
    assert upkeep.gap_backfill(store, src, "2024-06-12 11:59:00", upkeep.live_provider(failing)) == 0  # nothing is asked


def test_answers_are_compared_with_the_requests_before_they_are_kept(spark, loaded, monkeypatch):
    store, src = loaded
    kept, materialize = {}, Store.materialize

    def watched(self, df, label):
        found = materialize(self, df, label)
        kept[label] = sorted(map(str, (r["validdate"] for r in found[0].collect())))
        return found

    monkeypatch.setattr(Store, "materialize", watched)
    assert upkeep.gap_backfill(store, src, "2024-06-12 11:59:00", upkeep.live_provider(answering)) == len(kept["gap-requests"])
    assert kept["gap-answers"] == kept["gap-requests"]


def test_locations_without_history_want_the_look_back(spark):
    src = fixtures.sources(spark)
    history = spark.createDataFrame([(52.52, 13.405, dt.datetime(2024, 6, 12, 8)), (48.1, 11.5, dt.datetime(2024, 6, 12, 14))], "latitude double, longitude double, validdate timestamp_ntz")
    now = F.lit("2024-06-12 10:00:00").cast("timestamp_ntz")
    found = upkeep.lacking_hours(history, src.location_parameters, now, F.lit(24)).collect()
    assert {r["validdate"].hour for r in found if r["latitude"] == 52.52} == {9, 10}
    assert len([r for r in found if r["latitude"] == -33.9]) == 25 and len(found) == 27


# -- landings ------------------------------------------------------------------------------
def test_catch_up_takes_each_landing_once(spark, scratch):
    store, src = Store(spark, scratch), fixtures.sources(spark)
    upkeep.landing_catch_up(store, src, "2024-06-12 08:00:00")
    first = content(store, jobs.HISTORY)
    assert len(first) == 3 * 56 and {r[-1] for r in first} == {dt.datetime(2024, 6, 12, 8)}
    upkeep.landing_catch_up(store, src, "2024-06-12 10:00:00")
    second = content(store, jobs.HISTORY)
    changed = [r for r in second if r not in first]
    # Hours 8 and 9 of three locations, and a correction of hour 5 that landed at 9:30.
    assert sorted(r[3].hour for r in changed) == [5, 8, 8, 8, 9, 9, 9] and {r[-1] for r in changed} == {dt.datetime(2024, 6, 12, 10)}
    assert [r[5] for r in changed if r[3].hour == 5] == [99.0]
    upkeep.landing_catch_up(store, src, "2024-06-12 10:00:00")
    assert content(store, jobs.HISTORY) == second and not store.has_rows(*jobs.STAGING)


def marks(store: Store) -> set[tuple]:
    return set(map(tuple, cursors.location_marks(store, jobs.HISTORY).collect()))


def latest_hours(store: Store) -> set[tuple]:
    return set(map(tuple, jobs.stored_table(store, jobs.HISTORY).groupBy("latitude", "longitude").agg(F.max("validdate")).collect()))


def test_marks_follow_the_history_without_reading_it(spark, loaded):
    store, src = loaded
    assert marks(store) == latest_hours(store) and len(marks(store)) == 3
    src.location_parameters = src.location_parameters.withColumn("active", F.lit("Yes"))
    assert jobs.per_location_incremental(spark, store, src, "2024-06-12 10:50:00") == 1  # the one switched on
    files = cursors.location_marks(store, jobs.HISTORY).inputFiles()
    assert files and all(cursors.LOCATION_MARKS[1] in f for f in files)
    assert marks(store) == latest_hours(store) and len(marks(store)) == 4
    jobs.start_retention(store, dt.date(2024, 6, 13), "all")
    jobs.finish_retention(store)
    assert marks(store) == set()
    jobs.history_rebuild(spark, store, src)
    assert marks(store) == latest_hours(store) and len(marks(store)) == 4


def test_each_location_asks_a_live_provider_for_its_own_hours(spark, loaded):
    store, src = loaded
    src.location_parameters = src.location_parameters.withColumn("active", F.lit("Yes"))
    assert jobs.per_location_incremental(spark, store, src, "2024-06-12 12:10:00", fetch=made_up_provider) == 4
    loads = jobs.stored_table(store, jobs.HISTORY).where(F.col("load_timestamp") == jobs.timestamp("2024-06-12 12:10:00"))
    found = {(r["latitude"], r["count"]) for r in loads.groupBy("latitude").count().collect()}
    assert found == {(52.52, 2), (48.1, 2), (-33.9, 2), (10.0, 25)}


def test_later_corrections_are_found_among_new_landings_only(spark, scratch):
    store, src = Store(spark, scratch), fixtures.sources(spark)
    jobs.late_correction_backfill(spark, store, src, "2024-06-12 08:30:00")  # nothing stored, nothing to correct
    jobs.run_incremental(spark, store, src, "2024-06-12 08:30:00")
    jobs.late_correction_backfill(spark, store, src, "2024-06-12 09:00:00")
    first = content(store, jobs.HISTORY)
    assert len(first) == 3 * 57 and not [r for r in first if r[5] == 99.0]  # older hours were missing
    jobs.late_correction_backfill(spark, store, src, "2024-06-12 10:30:00")
    second = content(store, jobs.HISTORY)
    changed = [r for r in second if r not in first]
    assert [(r[3].hour, r[5]) for r in changed] == [(5, 99.0)] and len(second) == len(first)
    jobs.run_incremental(spark, store, src, "2024-06-12 10:40:00")  # new hours of deliveries that landed before
    third = content(store, jobs.HISTORY)
    for full in (False, True):
        jobs.late_correction_backfill(spark, store, src, "2024-06-12 10:50:00", full=full)
        assert content(store, jobs.HISTORY) == third
    jobs.start_retention(store, dt.date(2024, 6, 11), "first-day")
    jobs.finish_retention(store)
    jobs.late_correction_backfill(spark, store, src, "2024-06-12 11:00:00")
    assert len(content(store, jobs.HISTORY)) == len(third) - 3 * 24
    jobs.late_correction_backfill(spark, store, src, "2024-06-12 11:00:00", full=True)
    assert len(content(store, jobs.HISTORY)) == len(third)


def test_corrections_are_read_from_the_first_newest_delivery_on(spark):
    at = lambda hour: dt.datetime(2024, 6, 2, hour)
    rows = [(1.0, 2.0, at(0), at(k)) for k in (1, 3, 5)] + [(3.0, 4.0, at(0), at(k)) for k in (2, 4)]
    landed = spark.createDataFrame(rows, "lat double, lon double, validdate timestamp_ntz, received_at timestamp_ntz")
    drift = landed.groupBy("lat", "lon", "validdate").agg(F.max("received_at").alias("newest_received"))
    hours = lambda clock, drift: sorted(r["received_at"].hour for r in jobs.corrections_by(clock, landed, drift).collect())
    assert hours("2024-06-02 06:00:00", drift) == [4, 5]
    assert hours("2024-06-02 04:30:00", drift) == [1, 2, 3, 4]  # one key's newest is still to come
    assert hours("2024-06-02 06:00:00", drift.where("lat = 1")) == [5]
    assert hours("2024-06-02 06:00:00", drift.where("false")) == []


def test_outdated_keys_are_found_with_one_shuffle(spark):
    at = lambda hour: dt.datetime(2024, 6, 2, hour)
    rows = [(float(k), 2.0, at(0), at(hour)) for k in range(4) for hour in (1, 3)]
    landed = spark.createDataFrame(rows, "lat double, lon double, validdate timestamp_ntz, received_at timestamp_ntz")
    stored = [(0.0, 2.0, at(0), at(3)), (1.0, 2.0, at(0), at(1)), (2.0, 2.0, at(0), at(4)), (9.0, 2.0, at(0), at(1))]
    history = spark.createDataFrame(stored, "latitude double, longitude double, validdate timestamp_ntz, load_timestamp timestamp_ntz")
    found = jobs.outdated(landed, history)
    assert sorted((r["lat"], r["status"], r["stored_received"], r["newest_received"]) for r in found.collect()) == [
        (1.0, "stale", at(1), at(3)), (3.0, "missing", None, at(3)),
    ]
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert "Join" not in plan


def test_only_history_at_unknown_locations_is_joined_with_drifted_facts(spark, loaded):
    store, src = loaded
    moved = src.location_parameters.withColumn("latitude", F.when(F.col("latitude") == 52.52, 52.53).otherwise(F.col("latitude")))
    store.replace(*jobs.D_LOCATION, models.dim_location(moved))
    found = upkeep.fact_location_drift(store, moved)
    stored = jobs.stored_table(store, jobs.HISTORY).where("latitude = 52.52")
    assert {r["weather_data_id"] for r in found.collect()} == {r["weather_data_id"] for r in stored.collect()} != set()
    assert {r["latitude"] for r in found.collect()} == {52.52}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join LeftAnti") >= 2 * plan.count("Join Inner, (weather_data_id") > 0


# -- variables -----------------------------------------------------------------------------
def test_a_new_variable_is_filled_and_then_carried(spark, loaded):
    store, src = loaded
    before = {r[0]: r for r in content(store, jobs.HISTORY)}
    src.data_parameters = src.data_parameters.unionByName(
        spark.createDataFrame([(9, "wind_gust", "10m", "kmh", "kilometres per hour", "Yes")], DATA_PARAMETERS)
    )
    with pytest.raises(ValueError, match="wind_gust_10m"):  # loads stop until the tables have the columns
        jobs.run_incremental(spark, store, src, "2024-06-12 12:30:00")
    assert upkeep.variable_backfill(store, src) == ["wind_gust"]
    history = jobs.stored_table(store, jobs.HISTORY)
    assert history.columns[-3:] == ["wind_gust", "wind_gust_unit", "load_timestamp"]
    assert {r["weather_data_id"]: tuple(r) for r in history.drop("wind_gust", "wind_gust_unit").collect()} == before
    values = {(r["validdate"].hour, r["latitude"]): r["wind_gust"] for r in history.where("day(validdate) = 12").collect()}
    assert values.pop((5, 52.52)) == 8.0 and set(values.values()) == {9.0}  # hour 5 came from its correction
    fact = jobs.stored_table(store, jobs.FACT)
    assert fact.count() == history.count() and fact.where("wind_gust is null or wind_gust_unit_id is null").isEmpty()
    whole = content(store, jobs.HISTORY)
    assert upkeep.variable_backfill(store, src) == [] and content(store, jobs.HISTORY) == whole

    later = fixtures.provider_rows(spark).where("validdate = '2024-06-12 10:00:00'").withColumn("wind_gust_10m__kmh", F.lit(3.0))
    src.provider_rows = later.withColumns({"validdate": F.expr("validdate + interval 1 hour"), "received_at": F.expr("received_at + interval 1 hour")})
    jobs.run_incremental(spark, store, src, "2024-06-12 12:30:00")
    new = jobs.stored_table(store, jobs.HISTORY).where("hour(validdate) = 11 and day(validdate) = 12").collect()
    assert len(new) == 3 and {(r["wind_gust"], r["wind_gust_unit"]) for r in new} == {(3.0, "kmh")}


# -- retention -----------------------------------------------------------------------------
def kept_days(spark, src: jobs.Sources, value: str | None, active: str = "Yes") -> None:
    rows = [(90, "retention_days", "400", "Yes"), (91, "retention_days", value, active), (92, "retention_days", "0", "yes")]
    src.configuration_parameters = fixtures.settings(spark).unionByName(spark.createDataFrame(rows, CONFIGURATION_PARAMETERS))


def test_old_days_leave_all_three_tables(spark, scratch, monkeypatch):
    store, src = Store(spark, scratch), fixtures.sources(spark)
    jobs.history_rebuild(spark, store, src)
    before = content(store, jobs.FACT)
    kept_days(spark, src, None)
    assert upkeep.history_retention(store, src, CLOCK) is None and content(store, jobs.FACT) == before
    kept_days(spark, src, "many")
    with pytest.raises(Exception, match="retention_days"):
        upkeep.history_retention(store, src, CLOCK)

    kept_days(spark, src, " 1 ")
    moved = Store.set_aside_before
    for stop in (jobs.FACT, jobs.HISTORY):  # the run stops before each table in turn

        def stopping(self, layer, name, *rest, stop=stop):
            if (layer, name) == stop:
                raise OSError("stopped for the test")
            return moved(self, layer, name, *rest)

        monkeypatch.setattr(Store, "set_aside_before", stopping)
        with pytest.raises(OSError, match="stopped"):
            upkeep.history_retention(store, src, CLOCK)
    monkeypatch.setattr(Store, "set_aside_before", moved)
    jobs.finish_retention(store)  # as every later job does first
    history, fact, dates = days(store)
    assert history == fact == dates and min(history) == dt.datetime(2024, 6, 11) and len(history) == 35
    after = content(store, jobs.FACT)
    assert set(after) < set(before)
    upkeep.history_retention(store, src, CLOCK)
    assert content(store, jobs.FACT) == after


# -- full refresh ------------------------------------------------------------------------------
def test_a_rebuild_is_not_undone_by_an_older_interrupted_merge(spark, scratch, monkeypatch):
    store, table = Store(spark, scratch), ("pstaging", "things")

    def batch(values: dict[str, int], day: int = 1):
        return spark.createDataFrame([(k, v, dt.datetime(2024, 6, day)) for k, v in values.items()], "k string, v int, at timestamp_ntz")

    store.upsert(*table, batch({"a": 1}), ["k"], "at")
    publish = Store._commit_partitions

    def stopped(self, *rest, **named):
        raise OSError("stopped for the test")

    monkeypatch.setattr(Store, "_commit_partitions", stopped)
    with pytest.raises(OSError):
        store.upsert(*table, batch({"a": 2, "b": 1}), ["k"], "at")
    monkeypatch.setattr(Store, "_commit_partitions", publish)
    rebuilt = {"a": 100, "b": 100, "c": 100}
    store.replace(*table, store.with_partitions(batch(rebuilt), "at"), store.partition_columns)
    store.upsert(*table, batch({"d": 5}, day=2), ["k"], "at")
    assert {r["k"]: r["v"] for r in store.read(*table).collect()} == rebuilt | {"d": 5}


def test_a_variable_is_found_with_one_shuffle(spark):
    from hourmart.operators.headers import Spec

    hour, early, late = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 3)
    history = spark.createDataFrame([(1.0, 2.0, hour, early), (None, 2.0, hour, late)], "latitude double, longitude double, validdate timestamp_ntz, load_timestamp timestamp_ntz")
    landed = [(1.0, 2.0, hour, early, 5.0), (1.0, 2.0, hour, late, 9.0), (None, 2.0, hour, early, 7.0)]
    provider = spark.createDataFrame(landed, "lat double, lon double, validdate timestamp_ntz, received_at timestamp_ntz, wind_gust_10m__kmh double")
    found = upkeep.with_delivered(history, provider, [(Spec("wind_gust_10m:kmh"), "wind_gust")])
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert {r["latitude"]: r["wind_gust"] for r in found.collect()} == {1.0: 5.0, None: None}
