"""Jobs that keep an existing store complete, current and in bounds.

They change what is stored beside the regular loads: fill gaps, catch up with
late deliveries, add a variable, drop old days, keep every version.  All of
them can be repeated after a crash: a step is redone from what is stored, and
the mark that says "done" is written last.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourmart.functions.keys import location_key
from hourmart.functions.measures import PROVIDER_KEYS, epoch_hours, hours_to_ts
from hourmart.operators import config as cfg
from hourmart.operators import headers, models, places, profiles, spatial, versions
from hourmart.operators.latest import by_time, latest_provider_rows
from hourmart.plans import cursors, jobs
from hourmart.sources import schemas
from hourmart.sources.live import Fetch, fetch_requests
from hourmart.sources.store import PARTITION_COLUMN, Store

CURSORS = ("pstaging", "landing_cursors")
VERSIONS = ("pstaging", "observation_versions")
D_LOCATION_VERSIONS = ("marts", "d_location_versions")
COUNTRY_DAYS = ("marts", "country_day_summaries")

# A provider: location-hours (latitude, longitude, validdate) and specs -> provider rows.
Provider = Callable[[DataFrame, list[str]], DataFrame]


def drain_staging(store: Store, src: jobs.Sources) -> None:
    """Finish what an interrupted run left: a retention, and rows in staging that are not modelled yet."""
    jobs.finish_retention(store)
    if store.has_rows(*jobs.STAGING):
        jobs.model_build(store, src)
        jobs.empty_staging(store)


# -- missing hours -----------------------------------------------------------------
def live_provider(fetch: Fetch) -> Provider:
    """A provider that calls ``fetch`` for shares of the request list in parallel."""
    return lambda requests, specs: fetch_requests(requests, fetch, specs)


def lacking_hours(history: DataFrame, location_parameters: DataFrame, now: F.Column, lookback: F.Column | int) -> DataFrame:
    """The hours up to ``now`` that each active coordinate pair lacks in the history.

    A pair wants every hour from its first stored one; a pair without history
    wants the look-back.  Only the ends of each gap are compared, so hours
    that are stored are never unfolded.
    """
    coords = cfg.active_coordinates(location_parameters)
    held = history.select("latitude", "longitude", epoch_hours("validdate").alias("hour"))
    end = coords.withColumn("hour", epoch_hours(now) + 1)
    hours = held.join(coords, ["latitude", "longitude"], "left_semi").unionByName(end)
    by_pair = Window.partitionBy("latitude", "longitude").orderBy("hour")
    before, after = F.lag("hour").over(by_pair), F.lead("hour").over(by_pair)
    unknown = before.isNull() & after.isNull()
    start = F.when(unknown, F.col("hour") - 1 - lookback).otherwise(before + 1)
    gaps = hours.withColumn("first", start).withColumn("last", F.least(F.col("hour") - 1, epoch_hours(now)))
    each = gaps.where("first <= last").select("latitude", "longitude", F.explode(F.sequence("first", "last")).alias("hour"))
    return each.select("latitude", "longitude", hours_to_ts("hour").alias("validdate"))


def gap_backfill(store: Store, src: jobs.Sources, clock: dt.datetime | str, provider: Provider) -> int:
    """Ask a provider for exactly the hours that active locations lack, and add them.

    All answers are complete in a side folder before any table changes, so a
    failed call leaves every table as it was.  Stored rows keep their values;
    answers to hours that were not asked for are left out.  Returns the number
    of location-hours added.
    """
    specs = cfg.collect_specs(src.data_parameters)
    now = F.lit(jobs.parse_clock(clock).replace(minute=0, second=0, microsecond=0).isoformat(" ")).cast("timestamp_ntz")
    lookback = cfg.settings_pivot(src.configuration_parameters).first()["default_time_interval_hours"]
    lacking = partial(lacking_hours, location_parameters=src.location_parameters, now=now, lookback=F.lit(lookback))
    drain_staging(store, src)
    requests, asked = store.materialize(lacking(jobs.stored_table(store, jobs.HISTORY)), "gap-requests")
    wanted = requests.select(F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), "validdate")
    answers = provider(requests, specs).join(wanted, PROVIDER_KEYS, "left_semi").dropDuplicates(PROVIDER_KEYS)
    added, answered = store.materialize(answers, "gap-answers")
    n = added.count()
    if n:
        jobs.append_staging(store, added, specs, clock)
        jobs.model_build(store, src)
        jobs.empty_staging(store)
    store.release(asked)
    store.release(answered)
    return n


# -- landings since the last run -----------------------------------------------------
def landing_catch_up(store: Store, src: jobs.Sources, clock: dt.datetime | str) -> None:
    """Bring the models up to date from what landed since each location's cursor.

    A cursor is the ``received_at`` up to which a coordinate pair's deliveries
    were taken.  Deliveries after the oldest cursor are a pushed-down filter
    on the landed files; only pairs without a cursor (newly switched on) read
    the whole archive.  Cursors move last, so a failed run is repeated whole,
    and late corrections count by when they landed, whatever hour they are for.
    """
    jobs.validate_headers(src)
    drain_staging(store, src)
    specs, until = cfg.collect_specs(src.data_parameters), jobs.timestamp(clock)
    taken, side = store.materialize(cursors.active_cursors(store, CURSORS, src.location_parameters), "cursors")
    landed = cursors.landed_since(src.provider_rows.where(F.col("received_at") <= until), taken)
    requested = [headers.Spec(s).provider_column for s in specs]
    jobs.append_staging(store, latest_provider_rows(landed).select(*PROVIDER_KEYS, *requested), specs, clock)
    jobs.model_build(store, src)
    jobs.empty_staging(store)
    cursors.move_cursors(store, CURSORS, taken, until)
    store.release(side)


# -- a further variable ----------------------------------------------------------------
def new_variables(store: Store, data_parameters: DataFrame) -> list[tuple[headers.Spec, str]]:
    """Active variables that the stored tables have no columns for, with their business names."""
    known = {stage for stage, _ in jobs.stored_measures(store)}
    names = {r["id"]: r["dataitem_name"].lower() for r in cfg.active(data_parameters).select("id", "dataitem_name").collect()}
    rows = cfg.parameter_specs(data_parameters).orderBy("position").collect()
    found = {headers.Spec(r["spec"]).staging_column: (headers.Spec(r["spec"]), names[r["id"]]) for r in rows}
    return [(spec, name) for stage, (spec, name) in found.items() if not spec.is_symbol and stage not in known]


def with_delivered(history: DataFrame, provider_rows: DataFrame, variables: list[tuple[headers.Spec, str]]) -> DataFrame:
    """History with further variables, each value from the delivery that its row came from.

    That is the newest delivery of the location-hour by the time the row was
    loaded; later corrections do not count.  Rows without a landed delivery
    get NULL.  The rows stay grouped by time.
    """
    values = [F.col(spec.provider_column).cast("double").alias(name) for spec, name in variables]
    keys = {"lat": "latitude", "lon": "longitude"}
    landed = provider_rows.select(*PROVIDER_KEYS, "received_at", F.struct(*values).alias("__values")).withColumnsRenamed(keys)
    stored = history.drop(*[c for _, name in variables for c in (name, f"{name}_unit")]).withColumn("__stored", F.lit(True))
    both = by_time(stored.unionByName(landed.dropna(subset=["latitude", "longitude", "validdate"]), allowMissingColumns=True), "latitude", "longitude")
    same_hour = Window.partitionBy("validdate", "__share", "latitude", "longitude")
    loaded = both.withColumn("__loaded", F.max("load_timestamp").over(same_hour))
    in_time = F.when(F.col("received_at") <= F.col("__loaded"), F.col("received_at"))
    newest = loaded.withColumn("__values", F.max_by("__values", in_time).over(same_hour))
    filled = newest.where("__stored").drop("__stored", "__share", "__loaded", "received_at")
    units = {f"{name}_unit": F.lit(spec.unit) for spec, name in variables}
    return filled.withColumns({name: F.col(f"__values.{name}") for _, name in variables} | units).drop("__values")


def variable_backfill(store: Store, src: jobs.Sources) -> list[str]:
    """Give the stored tables the variables that are switched on but have no columns yet.

    History and fact are rewritten once, by partition, with a value for every
    stored row; keys, load times and all other values stay.  The variable is
    registered last: later loads then carry it, and running again changes
    nothing.  Returns the business names of the variables added.
    """
    jobs.validate_headers(src)
    variables = new_variables(store, src.data_parameters)
    taken = {business for _, business in jobs.stored_measures(store)}
    names = [name for _, name in variables]
    if len({*names, *taken}) < len(names) + len(taken):
        raise ValueError(f"a variable's name is in use already: {names}")
    if not variables:
        return []
    drain_staging(store, src)
    measures = jobs.stored_measures(store) + [(spec.staging_column, name) for spec, name in variables]
    store.finish_pending(*jobs.HISTORY)
    history = store.read(*jobs.HISTORY)
    if history is not None:
        filled = with_delivered(history, src.provider_rows, variables)
        ordered = [f.name for f in schemas.history_schema(measures).fields]
        store.overwrite_partitions(*jobs.HISTORY, filled.select(*ordered, *store.partition_columns), "variable", store.partition_columns, grouped=True)
        facts = models.fact_rows(store.read(*jobs.HISTORY), extra=store.partition_columns)
        store.overwrite_partitions(*jobs.FACT, facts, "variable", store.partition_columns, grouped=True)
    rows = [(k, *m) for k, m in enumerate(measures) if m not in jobs.MEASURES]
    store.replace(*jobs.ADDED_MEASURES, store.spark.createDataFrame(rows, schemas.ADDED_MEASURES))
    jobs.empty_staging(store)
    jobs.build_dimensions(store, src)
    return names


# -- retention ---------------------------------------------------------------------------
def retention_cut_off(configuration_parameters: DataFrame, clock: dt.datetime | str) -> dt.date | None:
    """The first day to keep, or None when the settings name no number of days."""
    days = cfg.setting(configuration_parameters, "retention_days", "int")
    if days is None:
        return None
    if days < 0:
        raise ValueError(f"retention_days is negative: {days}")
    return jobs.parse_clock(clock).date() - dt.timedelta(days=days)


def history_retention(store: Store, src: jobs.Sources, clock: dt.datetime | str) -> dt.date | None:
    """Drop the days before the cut-off from fact, history and date dimension.

    The cut-off is stored before anything is dropped, and every later job first
    finishes a retention that stopped halfway (``jobs.finish_retention``).
    Returns the cut-off.
    """
    drain_staging(store, src)
    cut_off = retention_cut_off(src.configuration_parameters, clock)
    if cut_off is not None:
        jobs.start_retention(store, cut_off, uuid.uuid4().hex[:12])
        jobs.finish_retention(store)
    return cut_off


# -- versions ------------------------------------------------------------------------------
def record_versions(store: Store, deliveries: DataFrame) -> None:
    """Add deliveries to the stored versions of their location-hours.

    Deliveries arrive in order of ``received_at``; a batch that is recorded
    again changes nothing.  Only the partitions that a batch touches are
    rewritten.
    """
    batch, side = store.materialize_partitioned(deliveries, "validdate", "deliveries")
    parts = store.partitions_of(batch)
    if parts:
        rows, stored = store.strip(batch), store.read(*VERSIONS)
        if stored is not None:
            known = versions.as_deliveries(store.strip(stored.where(store.in_partitions(parts))))
            rows = rows.unionByName(known)
        found = store.with_partitions(versions.observation_versions(rows), "validdate")
        store.overwrite_partitions(*VERSIONS, found, "versions", store.partition_columns)
    store.release(side)


# -- summaries and moved locations ---------------------------------------------------------------
def summarise_country_days(store: Store, observations: DataFrame, location_parameters: DataFrame) -> None:
    """Store the summaries of the days in ``observations``; those of other days stay.

    ``observations`` holds the newest delivery of every location-hour of its days.
    """
    found = profiles.country_day_summaries(observations, location_parameters).withColumn(PARTITION_COLUMN, F.col("day"))
    store.overwrite_partitions(*COUNTRY_DAYS, found, "country-days")


def store_location_versions(store: Store, location_parameters: DataFrame, location_edits: DataFrame) -> None:
    """Write the location dimension with one row per version, keyed for facts to refer to."""
    found = places.location_versions(location_parameters, location_edits)
    store.replace(*D_LOCATION_VERSIONS, places.dim_location_versions(found))


def fact_location_drift(store: Store, location_parameters: DataFrame) -> DataFrame:
    """Facts whose location key no row of the location dimension has, with the nearest configured location.

    The search runs once for each pair of coordinates, not for each fact.  A
    fact's location key is that of its history row's coordinates, so only
    history at such coordinates is joined with the facts.
    """
    known = store.read(*jobs.D_LOCATION).select("location_id").distinct()
    drifted = jobs.stored_table(store, jobs.FACT).select("weather_data_id", "location_id").join(known, "location_id", "left_anti")
    history = jobs.stored_table(store, jobs.HISTORY).select("weather_data_id", "latitude", "longitude", "validdate")
    elsewhere = history.join(known, location_key("latitude", "longitude") == known["location_id"], "left_anti")
    listed = drifted.join(elsewhere, "weather_data_id")
    pairs = listed.select(F.col("latitude").alias("lat"), F.col("longitude").alias("lon")).distinct()
    near = spatial.nearest_location(pairs, location_parameters)
    nearest = near.select(F.col("lat").alias("latitude"), F.col("lon").alias("longitude"), F.col("id").alias("nearest_id"), "distance_km")
    return listed.join(nearest, ["latitude", "longitude"], "left").select(
        "weather_data_id", "location_id", "latitude", "longitude", "validdate", "nearest_id", "distance_km"
    )
