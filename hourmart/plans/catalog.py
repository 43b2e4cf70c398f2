"""Named queries over a folder of source tables.

Each function takes ``(spark, folder)``, reads the tables it needs from
``folder`` (one ``<table>.parquet`` per table) and returns the query's result
as a lazy DataFrame.  Jobs that write tables create a fresh store under the
session's shared checkpoint folder and return the table they produced, read
back from the store.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from hourmart.functions import keys
from hourmart.operators import analytics, headers, learn, models, places, planning, profiles, quality, series, spatial, versions
from hourmart.operators import config as cfg
from hourmart.operators.latest import latest_provider_rows
from hourmart.plans import jobs, upkeep
from hourmart.session import scratch_folder
from hourmart.sources.schemas import WEATHER_RAW
from hourmart.sources.store import PARTITION_COLUMN, Store
from hourmart.sources.tables import Tables, landed_columns, provider_landing_pattern, table_path
from hourmart.streaming import alerts
from hourmart.streaming import ingest as streams


# -- analytics -----------------------------------------------------------------
def daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Daily temperature and rainfall per country."""
    t = Tables(spark, folder)
    return analytics.daily_summary(t.provider_rows, t.location_parameters)


def location_daily_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Daily statistics per delivered coordinate pair."""
    return analytics.location_daily_stats(Tables(spark, folder).provider_rows)


def monthly_climate(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly climate per country."""
    t = Tables(spark, folder)
    return analytics.monthly_climate(t.provider_rows, t.location_parameters)


def condition_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Condition counts and shares per country and month."""
    t = Tables(spark, folder)
    return analytics.condition_frequency(t.provider_rows, t.location_parameters, t.weather_conditions)


def precip_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Rain per country and month with subtotals and a grand total."""
    t = Tables(spark, folder)
    return analytics.precip_rollup(t.provider_rows, t.location_parameters)


def temperature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate temperature percentiles per country."""
    t = Tables(spark, folder)
    return analytics.temperature_quantiles(t.provider_rows, t.location_parameters)


def approx_reporting_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct reporting locations per day."""
    return analytics.approx_reporting_locations(Tables(spark, folder).provider_rows)


def diurnal_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Mean daily cycle per country by UTC hour."""
    t = Tables(spark, folder)
    return analytics.diurnal_profile(t.provider_rows, t.location_parameters)


def degree_days(spark: SparkSession, folder: str) -> DataFrame:
    """Heating and cooling degree days per location and day."""
    return analytics.degree_days(Tables(spark, folder).provider_rows)


def daily_extremes_topk(spark: SparkSession, folder: str) -> DataFrame:
    """The five hottest locations of each day."""
    return analytics.daily_extremes_topk(Tables(spark, folder).provider_rows)


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery delay profile per observed day."""
    return analytics.late_arrivals(Tables(spark, folder).provider_rows)


def delivery_skew(spark: SparkSession, folder: str) -> DataFrame:
    """The coordinate pairs that dominate the landed data."""
    return analytics.delivery_skew(Tables(spark, folder).provider_rows)


def coverage_by_location_day(spark: SparkSession, folder: str) -> DataFrame:
    """Share of delivered hours per active location and day."""
    t = Tables(spark, folder)
    return analytics.coverage_by_location_day(t.provider_rows, t.location_parameters)


def orphan_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered coordinates without a configured location."""
    t = Tables(spark, folder)
    return analytics.orphan_observations(t.provider_rows, t.location_parameters)


def temperature_anomaly(spark: SparkSession, folder: str) -> DataFrame:
    """Temperature deviation from the location's month x hour mean."""
    return analytics.temperature_anomaly(Tables(spark, folder).provider_rows)


def measure_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Readings far from their location's usual values."""
    return analytics.measure_outliers(Tables(spark, folder).provider_rows)


# -- configuration -------------------------------------------------------------
def active_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Configuration rows switched on across settings, locations and variables."""
    t = Tables(spark, folder)
    return cfg.active_filter(t.configuration_parameters, t.location_parameters, t.data_parameters)


def settings_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """The active settings as one typed row."""
    return cfg.settings_pivot(Tables(spark, folder).configuration_parameters)


def location_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Coordinates of the active locations, as the provider is asked for them."""
    return cfg.location_coordinates(Tables(spark, folder).location_parameters)


def parameter_specs(spark: SparkSession, folder: str) -> DataFrame:
    """Provider request spec of each active variable."""
    return cfg.parameter_specs(Tables(spark, folder).data_parameters)


def config_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Problems in the configuration tables."""
    t = Tables(spark, folder)
    return cfg.config_validation(t.configuration_parameters, t.location_parameters, t.data_parameters)


def seed_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the four configuration tables into the config layer of a fresh store."""
    t = Tables(spark, folder)
    store = Store(spark, scratch_folder(spark, "seed-load"))
    return jobs.seed_load(store, {name: getattr(t, name) for name in jobs.SEED_TABLES})


# -- provider headers ------------------------------------------------------------
def header_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Classification of every landed provider column."""
    t = Tables(spark, folder)
    return headers.header_validate(spark, landed_columns(spark, table_path(folder, "provider_rows")), cfg.collect_specs(t.data_parameters))


def header_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Landed provider rows in staging shape."""
    t = Tables(spark, folder)
    return headers.header_normalize(t.provider_rows, cfg.collect_specs(t.data_parameters))


def latest_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Newest delivery of every location-hour."""
    return latest_provider_rows(Tables(spark, folder).provider_rows)


def timeseries_extract(
    spark: SparkSession,
    folder: str,
    window_start: str = "2024-12-30 00:00:00",
    window_end: str = "2024-12-31 23:00:00",
    clock: str = "2025-01-01 00:30:00",
) -> DataFrame:
    """Requested variables of every active location and hour of a window, as landed by the clock."""
    t = Tables(spark, folder)
    specs = cfg.collect_specs(t.data_parameters)
    return jobs.timeseries_extract(
        t.provider_rows, t.location_parameters, specs, jobs.parse_clock(window_start), jobs.parse_clock(window_end), clock
    )


# -- models built in memory from staging ------------------------------------------
def _staged_model(t: Tables) -> dict[str, DataFrame]:
    history = models.history_rows(t.weather_raw)
    return {
        "weather_raw_p": history,
        "d_date": models.dim_date_rows(history),
        "d_location": models.dim_location(t.location_parameters),
        "d_unit": models.dim_unit(t.data_parameters),
        "d_weather_condition": models.dim_condition(t.weather_conditions),
        "f_weather_data": models.fact_rows(history),
    }


def surrogate_key(spark: SparkSession, folder: str) -> DataFrame:
    """Row, location and date keys of every staged location-hour."""
    staged = Tables(spark, folder).weather_raw.select("lat", "lon", "validdate").distinct()
    return staged.select(
        "lat",
        "lon",
        "validdate",
        keys.row_key("lat", "lon", "validdate").alias("weather_data_id"),
        keys.location_key("lat", "lon").alias("location_id"),
        keys.date_key("validdate").alias("date_id"),
    )


def star_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every fact row with its ten foreign keys resolved."""
    t = Tables(spark, folder)
    m = _staged_model(t)
    return models.star_join(m["f_weather_data"], m["d_date"], t.location_parameters, m["d_unit"], m["d_weather_condition"])


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """NULL counts of every history column."""
    history = models.history_rows(Tables(spark, folder).weather_raw)
    return quality.null_counts(history)


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Duplicated keys of the location and unit dimensions."""
    t = Tables(spark, folder)
    return quality.check_unique(
        {
            "d_location": (models.dim_location(t.location_parameters), "location_id"),
            "d_unit": (models.dim_unit(t.data_parameters), "unit_id"),
        }
    )


def check_references(spark: SparkSession, folder: str) -> DataFrame:
    """Fact foreign keys without a dimension row, NULL sources counted apart."""
    m = _staged_model(Tables(spark, folder))
    return quality.check_references(m["f_weather_data"], m)


def check_suite(spark: SparkSession, folder: str) -> DataFrame:
    """All declared not-null and unique checks on the history and the marts."""
    return quality.check_suite(_staged_model(Tables(spark, folder)))


def measure_range_check(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined staged readings with the reason for each."""
    store = Store(spark, scratch_folder(spark, "range-check"))
    jobs.quality_gate(store, Tables(spark, folder).weather_raw)
    return store.read(*jobs.QUARANTINE)


def unit_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Staged units per measure against the configured units."""
    t = Tables(spark, folder)
    return quality.unit_consistency(t.weather_raw, t.data_parameters)


def unit_conversion_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Staged readings in other units than configured, on record when the models are built from converted values."""
    store, src = _staging_store(spark, folder, "unit-audit")
    src.convert_units = True
    jobs.model_build(store, src)
    return jobs.stored_table(store, jobs.UNIT_AUDIT)


def staging_replay_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Staged measures that changed from one load of an hour to the next."""
    return quality.staging_replay_audit(Tables(spark, folder).weather_raw)


def batch_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Staged location-hours occurring more than once."""
    return quality.batch_duplicates(Tables(spark, folder).weather_raw)


def staging_pending(spark: SparkSession, folder: str) -> DataFrame:
    """Whether staging still holds rows from an interrupted run."""
    return quality.staging_pending(Tables(spark, folder).weather_raw)


# -- planning ------------------------------------------------------------------------
def high_water_mark(spark: SparkSession, folder: str) -> DataFrame:
    """Latest loaded hour of the history built from staging, which is the latest staged hour."""
    return planning.high_water_mark(spark, Tables(spark, folder).weather_raw, "validdate")


def load_window(spark: SparkSession, folder: str, clock: str = "2025-01-01 00:30:00") -> DataFrame:
    """The next load window from settings, high-water mark and clock."""
    t = Tables(spark, folder)
    return planning.load_window(cfg.settings_pivot(t.configuration_parameters), high_water_mark(spark, folder), clock)


def request_grid(spark: SparkSession, folder: str, clock: str = "2025-01-01 00:30:00") -> DataFrame:
    """Active locations x hourly points of the next load window."""
    t = Tables(spark, folder)
    status, start, end = planning.window_bounds(load_window(spark, folder, clock))
    if status != planning.LOAD:
        return planning.request_grid(t.location_parameters, dt.datetime(1970, 1, 1), dt.datetime(1970, 1, 1)).limit(0)
    return planning.request_grid(t.location_parameters, start, end)


def location_watermarks(spark: SparkSession, folder: str, clock: str = "2024-12-20 00:00:00") -> DataFrame:
    """Latest landed hour per active location."""
    t = Tables(spark, folder)
    return planning.location_watermarks(t.location_parameters, t.provider_rows, clock)


def location_load_windows(spark: SparkSession, folder: str, clock: str = "2024-12-20 00:00:00") -> DataFrame:
    """A load window per active location from its own mark."""
    t = Tables(spark, folder)
    marks = planning.location_watermarks(t.location_parameters, t.provider_rows, clock)
    return planning.location_load_windows(cfg.settings_pivot(t.configuration_parameters), marks, clock)


def missing_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Undelivered hours inside each active location's observed stretch."""
    t = Tables(spark, folder)
    return planning.missing_hours(t.location_parameters, t.provider_rows)


def observation_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered state of each location-hour, with the time it was the current one."""
    return versions.observation_versions(Tables(spark, folder).provider_rows)


def gap_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Contiguous outages per delivered coordinate pair."""
    return planning.gap_runs(Tables(spark, folder).provider_rows)


# -- time series and spatial -------------------------------------------------------
def rolling_precipitation_24h(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing 24-hour rain total at every observation."""
    return series.rolling_precipitation_24h(Tables(spark, folder).provider_rows)


def temperature_moving_average(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing 24-hour mean temperature at every observation."""
    return series.temperature_moving_average(Tables(spark, folder).provider_rows)


def dry_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Longest dry spell per location."""
    return series.dry_spells(Tables(spark, folder).provider_rows)


def rain_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Rain episodes per location."""
    return series.rain_episodes(Tables(spark, folder).provider_rows)


def gap_fill_interpolation(spark: SparkSession, folder: str) -> DataFrame:
    """Interpolated temperature for short holes."""
    return series.gap_fill_interpolation(Tables(spark, folder).provider_rows)


def asof_observation(spark: SparkSession, folder: str, clock: str = "2025-01-01 00:30:00") -> DataFrame:
    """Latest observation within three hours at or before each requested location-hour."""
    t = Tables(spark, folder)
    status, start, end = planning.window_bounds(load_window(spark, folder, clock))
    if status != planning.LOAD:
        start = end = dt.datetime(1970, 1, 1)
    requests = planning.request_grid(t.location_parameters, start, end)
    if status != planning.LOAD:
        requests = requests.limit(0)
    return series.asof_observation(requests, t.provider_rows, clock, first_request=start, last_request=end)


def nearest_location(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest configured location of every unconfigured delivered coordinate pair."""
    t = Tables(spark, folder)
    return spatial.nearest_location(t.provider_rows, t.location_parameters)


def location_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of configured locations within one kilometre."""
    return spatial.location_near_duplicates(Tables(spark, folder).location_parameters)


# -- jobs over a fresh store -----------------------------------------------------
def _read_history(store: Store) -> DataFrame:
    return jobs.stored_table(store, jobs.HISTORY)


def _staging_store(spark: SparkSession, folder: str, purpose: str) -> tuple[Store, jobs.Sources]:
    """A fresh store whose staging holds the tables' leftover staged rows."""
    store = Store(spark, scratch_folder(spark, purpose))
    src = jobs.Sources.from_folder(spark, folder)
    store.append(*jobs.STAGING, Tables(spark, folder).weather_raw, WEATHER_RAW)
    return store, src


def provider_stage(spark: SparkSession, folder: str, clock: str = "2024-12-31 12:30:00") -> DataFrame:
    """The load task on an empty store: the staged batch."""
    store = Store(spark, scratch_folder(spark, "provider-stage"))
    jobs.provider_stage(spark, store, jobs.Sources.from_folder(spark, folder), clock)
    return store.read(*jobs.STAGING)


def first_load(spark: SparkSession, folder: str, clock: str = "2024-12-31 12:30:00") -> DataFrame:
    """First run on an empty store: the history it builds."""
    store = Store(spark, scratch_folder(spark, "first-load"))
    jobs.run_incremental(spark, store, jobs.Sources.from_folder(spark, folder), clock)
    return _read_history(store)


def run_recovery(spark: SparkSession, folder: str, clock: str = "2025-01-01 00:30:00") -> DataFrame:
    """Recovery from leftover staging, then a normal load: the final history."""
    store, src = _staging_store(spark, folder, "recovery")
    jobs.run_recovery(spark, store, src, clock)
    return _read_history(store)


def etl_run(spark: SparkSession, folder: str, clock: str = "2025-01-01 00:30:00") -> DataFrame:
    """One load run on a store whose staging holds the leftover staged rows."""
    store, src = _staging_store(spark, folder, "etl-run")
    jobs.etl_run(spark, store, src, clock)
    return _read_history(store)


def model_build(spark: SparkSession, folder: str) -> DataFrame:
    """History and star schema from staging: the fact table."""
    store, src = _staging_store(spark, folder, "model-build")
    jobs.model_build(store, src)
    return jobs.stored_table(store, jobs.FACT)


def observation_history(spark: SparkSession, folder: str) -> DataFrame:
    """History upserted from staging."""
    store, src = _staging_store(spark, folder, "history")
    jobs.model_build(store, src)
    return _read_history(store)


def fact_observation(spark: SparkSession, folder: str) -> DataFrame:
    """The observation fact upserted from the history of staging."""
    return model_build(spark, folder)


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """The date dimension of the history built from staging."""
    store, src = _staging_store(spark, folder, "dim-date")
    jobs.model_build(store, src)
    return jobs.stored_table(store, jobs.D_DATE)


def fact_location_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Facts at coordinates that no configured location has any more, with the nearest one."""
    store, src = Store(spark, scratch_folder(spark, "location-drift")), jobs.Sources.from_folder(spark, folder)
    jobs.history_rebuild(spark, store, src)
    return upkeep.fact_location_drift(store, src.location_parameters)


def location_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each observed location-hour with its place as it was then."""
    store, t = Store(spark, scratch_folder(spark, "places")), Tables(spark, folder)
    upkeep.store_location_versions(store, t.location_parameters, t.location_edits)
    found = places.observed_places(latest_provider_rows(t.provider_rows), store.read(*upkeep.D_LOCATION_VERSIONS))
    return found.select("lat", "lon", "validdate", "id", "city", "country", "valid_from", "valid_to")


def rolling_country_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Temperature percentiles and reporting locations of trailing 30 days, from stored daily summaries."""
    store, t = Store(spark, scratch_folder(spark, "country-days")), Tables(spark, folder)
    upkeep.summarise_country_days(store, latest_provider_rows(t.provider_rows), t.location_parameters)
    return profiles.trailing_profiles(store.strip(store.read(*upkeep.COUNTRY_DAYS)))


def _dimension(spark: SparkSession, folder: str, table: tuple[str, str]) -> DataFrame:
    store = Store(spark, scratch_folder(spark, table[1].replace("_", "-")))
    jobs.build_dimensions(store, jobs.Sources.from_folder(spark, folder))
    return store.read(*table)


def dim_location(spark: SparkSession, folder: str) -> DataFrame:
    """The location dimension, replaced from the configuration."""
    return _dimension(spark, folder, jobs.D_LOCATION)


def dim_unit(spark: SparkSession, folder: str) -> DataFrame:
    """The unit dimension, replaced from the configuration."""
    return _dimension(spark, folder, jobs.D_UNIT)


def dim_condition(spark: SparkSession, folder: str) -> DataFrame:
    """The weather condition dimension, replaced from the code table."""
    return _dimension(spark, folder, jobs.D_CONDITION)


def history_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Full reprocessing of the landing archive: the rebuilt fact."""
    store = Store(spark, scratch_folder(spark, "rebuild"))
    jobs.history_rebuild(spark, store, jobs.Sources.from_folder(spark, folder))
    return jobs.stored_table(store, jobs.FACT)


# -- streaming over the landed files of the folder ---------------------------------
def _stream_store(spark: SparkSession, purpose: str) -> tuple[Store, str]:
    root = scratch_folder(spark, purpose)
    return Store(spark, f"{root}/store"), f"{root}/checkpoint"


def stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Landed provider files streamed into the keyed history (newest delivery wins)."""
    store, checkpoint = _stream_store(spark, "stream-ingest")
    t = Tables(spark, folder)
    streams.stream_ingest(spark, provider_landing_pattern(folder), store, checkpoint, t.data_parameters)
    return _read_history(store)


def stream_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """Landed provider rows with exact repeat deliveries dropped."""
    store, checkpoint = _stream_store(spark, "stream-dedupe")
    streams.stream_dedupe(spark, provider_landing_pattern(folder), store, checkpoint)
    return store.read(*streams.DEDUPED).drop(PARTITION_COLUMN, "obs_hour")


def stream_staging_append(spark: SparkSession, folder: str) -> DataFrame:
    """Landed provider rows appended to staging as they arrive."""
    store, checkpoint = _stream_store(spark, "stream-staging")
    t = Tables(spark, folder)
    streams.stream_staging_append(spark, provider_landing_pattern(folder), store, checkpoint, t.data_parameters)
    return store.read(*jobs.STAGING)


def stream_location_watermarks(spark: SparkSession, folder: str) -> DataFrame:
    """Latest hour and delivery per delivered coordinate pair, tracked while files land."""
    store, checkpoint = _stream_store(spark, "stream-marks")
    streams.stream_location_watermarks(spark, provider_landing_pattern(folder), store, checkpoint)
    return store.strip(store.read(*streams.LOCATION_MARKS))


def silent_location_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """One alert for each time that an active location stopped reporting for three hours."""
    store, checkpoint = _stream_store(spark, "silent-locations")
    alerts.silent_location_alerts(spark, provider_landing_pattern(folder), store, checkpoint, Tables(spark, folder).location_parameters)
    return store.strip(store.read(*alerts.ALERTS))


def stream_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The per-country daily summary kept current while files land."""
    store, checkpoint = _stream_store(spark, "stream-summary")
    t = Tables(spark, folder)
    streams.stream_daily_summary(spark, provider_landing_pattern(folder), store, checkpoint, t.location_parameters)
    return store.read(*streams.DAILY_SUMMARY).drop(PARTITION_COLUMN, "obs_hour")


# -- learning -------------------------------------------------------------------------
def condition_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted condition of every hour delivered without a symbol."""
    t = Tables(spark, folder)
    return learn.condition_classifier(t.provider_rows, t.weather_conditions).predictions


def temperature_nowcast(spark: SparkSession, folder: str) -> DataFrame:
    """Next-hour temperature forecasts over the held-out later months."""
    return learn.temperature_nowcast(Tables(spark, folder).provider_rows).predictions


def climate_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Climate type of every delivered coordinate pair."""
    t = Tables(spark, folder)
    return learn.climate_clusters(t.provider_rows, t.location_parameters)


def precipitation_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """Filled precipitation of every hour delivered without a valid reading."""
    return learn.precipitation_imputation(Tables(spark, folder).provider_rows).predictions
