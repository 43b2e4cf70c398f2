"""Stored summaries within their error, level shifts by brute force, and alerts however the stream is split."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from hourmart.operators import profiles, shifts
from hourmart.operators.latest import latest_provider_rows
from hourmart.plans import catalog, upkeep
from hourmart.sources.schemas import LOCATION_PARAMETERS, PROVIDER_ROWS
from hourmart.sources.store import Store
from hourmart.sources.tables import Tables
from hourmart.streaming import alerts

from .compare import duckdb_over


def test_profiles_stay_within_their_error(spark, odd_folder):
    con = duckdb_over(odd_folder)
    con.sql("""CREATE TABLE o AS SELECT l.country, p.lat, p.lon, CAST(p.validdate AS DATE) AS day, CASE WHEN t_2m__c <> -999 THEN t_2m__c END AS t
        FROM (SELECT * FROM provider_rows QUALIFY row_number() OVER (PARTITION BY lat, lon, validdate ORDER BY received_at DESC) = 1) p
        JOIN (SELECT * FROM location_parameters QUALIFY row_number() OVER (PARTITION BY latitude, longitude ORDER BY id DESC) = 1) l
        ON l.latitude = p.lat AND l.longitude = p.lon""")
    exact = con.sql("""SELECT d.country, d.day, list(o.t ORDER BY o.t) FILTER (o.t IS NOT NULL), count(DISTINCT (o.lat, o.lon))
        FROM (SELECT DISTINCT country, day FROM o) d JOIN o ON o.country IS NOT DISTINCT FROM d.country AND o.day BETWEEN d.day - 29 AND d.day GROUP BY ALL""").fetchall()
    found = {(r["country"], r["day"]): r for r in catalog.rolling_country_profile(spark, odd_folder).collect()}
    assert len(found) == len(exact) > 1000
    for country, day, values, sites in exact:
        r, values = found[country, day], values or []
        assert r["n"] == len(values) and abs(r["locations"] - sites) <= (1 if sites < 20 else 0.05 * sites)
        for name, q in profiles.QUANTILES.items():
            if values:
                low, high = np.searchsorted(values, r[name], "left") + 1, np.searchsorted(values, r[name], "right")
                assert high >= low, "a percentile is one of the values"
                wanted, allowed = np.ceil(q * len(values)), max(1, 0.01 * len(values))
                assert low - allowed <= wanted <= high + allowed


def test_corrected_days_replace_only_their_own_summaries(spark, small_folder, scratch):
    store, t = Store(spark, scratch), Tables(spark, small_folder)
    observed = latest_provider_rows(t.provider_rows)
    upkeep.summarise_country_days(store, observed, t.location_parameters)

    def counts() -> dict:
        return {(r["country"], r["day"]): r["n"] for r in store.read(*upkeep.COUNTRY_DAYS).collect()}

    before, day = counts(), dt.date(2024, 8, 21)
    corrected = observed.where(F.col("validdate").cast("date") == F.lit(day)).withColumn("t_2m__c", F.lit(None).cast("double"))
    upkeep.summarise_country_days(store, corrected, t.location_parameters)
    assert counts() == {k: 0 if k[1] == day else n for k, n in before.items()}


def least_total(values: np.ndarray, least: int, penalty: float) -> tuple[float, int, tuple[int, ...]]:
    """The best cuts by trying all of them."""
    every = [c for k in range(len(values) // least) for c in combinations(range(1, len(values)), k)]
    found = []
    for cuts in every:
        parts = np.split(values, cuts)
        if min(map(len, parts)) >= least:
            found.append((round(sum(((p - p.mean()) ** 2).sum() for p in parts) + penalty * len(cuts), 6), len(cuts), cuts))
    return min(found)


def test_cuts_are_the_cheapest_of_all():
    random = np.random.default_rng(2)
    for k in range(40):
        values = np.repeat(random.integers(0, 4, 7), 2)[: 14 - k % 3] + random.normal(size=14 - k % 3) * (k % 2) * 0.3
        assert tuple(shifts.best_cuts(values, 3, 1.5)) == least_total(values, 3, 1.5)[2]
    assert shifts.best_cuts(np.full(60, 1013.2)) == [] and shifts.best_cuts(np.arange(13.0) * 100) == []


def test_planted_shifts_are_found(spark):
    """Made-up hourly pressure: one sensor jumps by 9 on 20 March, one stays, one has days that are too thin."""
    rows = []
    for k in range(60 * 24):
        at = dt.datetime(2024, 3, 1) + dt.timedelta(hours=k)
        noise = (k % 24) / 24
        for lat, value in ((1.0, 1010 + noise + (9 if at >= dt.datetime(2024, 3, 20) else 0)), (2.0, 1010 + noise), (3.0, 1010.0 + k if k % 24 < 11 else -999.0)):
            rows.append((lat, 5.0, at, value))
    table = spark.createDataFrame(rows, "lat double, lon double, validdate timestamp_ntz, msl_pressure__hpa double")
    assert [tuple(r) for r in shifts.level_shifts(table).collect()] == [(1.0, 5.0, dt.date(2024, 3, 20), pytest.approx(9.0))]


def delivery(lat: float, hour: int, minute: int) -> tuple:
    return (lat, 1.0, dt.datetime(2024, 6, 1) + dt.timedelta(hours=hour), *[0.0] * 9, dt.datetime(2024, 6, 1) + dt.timedelta(minutes=minute))


@pytest.mark.parametrize("files", [1, 4, 11])
def test_one_alert_for_each_silence(spark, scratch, files):
    """Made-up deliveries in order of arrival; location 3 never reports and location 4 is switched off."""
    rows = [delivery(1.0, 0, 10), delivery(2.0, 0, 20), delivery(4.0, 0, 30), delivery(1.0, 1, 70), delivery(2.0, 0, 90)]
    rows += [delivery(2.0, 2, 200), delivery(1.0, 1, 240), delivery(2.0, 1, 250), delivery(1.0, 5, 251), delivery(2.0, 3, 300), delivery(1.0, 6, 500)]
    places = [(k, "x", "y", float(k), 1.0, "Yes" if k < 4 else "No") for k in (1, 2, 3, 4)]
    locations = spark.createDataFrame(places, LOCATION_PARAMETERS)
    store = Store(spark, f"{scratch}/store")
    for part, own in enumerate(np.array_split(np.arange(len(rows)), files)):  # one run for each file: a restart in between
        frame = spark.createDataFrame([rows[k] for k in own], PROVIDER_ROWS)
        frame.coalesce(1).write.parquet(f"{scratch}/landing/part={part}")
        alerts.silent_location_alerts(spark, f"{scratch}/landing/*", store, f"{scratch}/checkpoint", locations)

    def minutes(at: dt.datetime | None) -> int | None:
        return None if at is None else int((at - dt.datetime(2024, 6, 1)).total_seconds() // 60)

    found = sorted((r["lat"], minutes(r["silent_since"]), minutes(r["alert_at"]), minutes(r["resumed_at"])) for r in store.read(*alerts.ALERTS).collect())
    assert found == [(1.0, 70, 250, 251), (1.0, 251, 431, 500), (2.0, 300, 480, None), (3.0, 10, 190, None)]
