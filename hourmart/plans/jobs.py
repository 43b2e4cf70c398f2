"""End-to-end load jobs over a :class:`~hourmart.sources.store.Store`.

A run plans its window from the settings and the stored high-water mark,
extracts the requested variables for the active locations from the landed
provider data, stages them with one load time, builds the history and the
star schema, and empties staging as its very last step.  Staging therefore
doubles as a crash marker: rows left there mean the previous run stopped, and
the next run first builds the models from them (recovery) before loading.
The keyed upserts make replaying a batch harmless.

The clock is always an argument; ``now`` is the clock floored to the hour and
``load_timestamp`` is the clock itself, the same for every row of a batch.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourmart.functions.measures import MEASURES, PROVIDER_KEYS
from hourmart.operators import config as cfg
from hourmart.operators import headers, models, planning, units
from hourmart.operators.latest import by_time, latest_by_time, latest_per_key, latest_provider_rows
from hourmart.plans import cursors
from hourmart.sources import schemas
from hourmart.sources.schemas import WEATHER_RAW
from hourmart.sources.live import Fetch, fetch_requests
from hourmart.sources.store import COMMITTED, Store, list_children, mark_committed, path_exists
from hourmart.sources.tables import Tables, landed_columns, read_seed_csv, table_path

STAGING = ("staging", "weather_raw")
HISTORY = ("pstaging", "weather_raw_p")
D_DATE = ("marts", "d_date")
D_LOCATION = ("marts", "d_location")
D_UNIT = ("marts", "d_unit")
D_CONDITION = ("marts", "d_weather_condition")
FACT = ("marts", "f_weather_data")
#: Every row that a load wrote to the history, and the load times that were undone (see ``hourmart.plans.rollback``).
RECORDED_LOADS = ("pstaging", "recorded_loads")
UNDONE_LOADS = ("pstaging", "undone_loads")
#: Which deliveries of each location were compared with the history.
CHECKED_LANDINGS = ("pstaging", "checked_landings")
ADDED_MEASURES = ("config", "added_measures")
UNIT_AUDIT = ("staging", "unit_audit")
SCHEMAS = {
    STAGING: WEATHER_RAW,
    HISTORY: schemas.HISTORY,
    D_DATE: schemas.D_DATE,
    FACT: schemas.F_WEATHER_DATA,
    UNIT_AUDIT: schemas.UNIT_AUDIT,
}
SEED_TABLES = ("configuration_parameters", "data_parameters", "weather_conditions", "location_parameters")


def stored_table(store: Store, table: tuple[str, str]) -> DataFrame:
    """A stored table without its partition columns; empty with its declared columns if it was never written."""
    found = store.read(*table)
    return store.spark.createDataFrame([], SCHEMAS[table]) if found is None else store.strip(found)


def stored_measures(store: Store) -> schemas.Measures:
    """Staging and business column of every measure the store keeps, those switched on later included."""
    added = store.read(*ADDED_MEASURES)
    return MEASURES + ([] if added is None else [(r["stage"], r["business"]) for r in added.orderBy("position").collect()])


@dataclass
class Sources:
    """What a run reads: landed provider deliveries and the configuration tables.

    With ``convert_units`` the models are built from values in the configured
    units; readings that can't be converted stay out of them (see
    :func:`converted_staging`).
    """

    provider_rows: DataFrame
    configuration_parameters: DataFrame
    location_parameters: DataFrame
    data_parameters: DataFrame
    weather_conditions: DataFrame
    landed_columns: list[str] | None = None  # of the landed files; those of provider_rows if not given
    convert_units: bool = False

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Sources:
        """Landed deliveries and configuration tables of one folder."""
        t = Tables(spark, folder)
        return cls(
            t.provider_rows,
            t.configuration_parameters,
            t.location_parameters,
            t.data_parameters,
            t.weather_conditions,
            landed_columns(spark, table_path(folder, "provider_rows")),
        )

    @classmethod
    def from_store(cls, spark: SparkSession, store: Store, folder: str) -> Sources:
        """Landed deliveries of a folder, with the configuration that ``seed_load`` stored."""
        config = {name: store.read("config", name) for name in SEED_TABLES}
        absent = [name for name, table in config.items() if table is None]
        if absent:
            raise ValueError(f"the configuration is not loaded yet: {', '.join(absent)}")
        columns = landed_columns(spark, table_path(folder, "provider_rows"))
        return cls(Tables(spark, folder).provider_rows, landed_columns=columns, **config)


def timestamp(value: dt.datetime | str) -> F.Column:
    """A moment as a TIMESTAMP_NTZ literal."""
    return F.lit(value if isinstance(value, str) else value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def parse_clock(clock: dt.datetime | str) -> dt.datetime:
    return clock if isinstance(clock, dt.datetime) else dt.datetime.fromisoformat(clock)


# -- extraction -------------------------------------------------------------------
def timeseries_extract(
    provider_rows: DataFrame,
    location_parameters: DataFrame,
    specs: list[str],
    window_start: dt.datetime,
    window_end: dt.datetime,
    clock: dt.datetime | str,
) -> DataFrame:
    """Requested variables for every active coordinate pair and hour of a window.

    Only rows received by ``clock`` count and the newest of them wins.  The
    window bounds and the clock are literals, so they reach the Parquet scan
    as pushed filters; the active coordinates are a semi-join.
    """
    landed = provider_rows.where(
        (F.col("received_at") <= timestamp(clock))
        & (F.col("validdate") >= timestamp(window_start))
        & (F.col("validdate") <= timestamp(window_end))
    )
    coords = cfg.active_coordinates(location_parameters)
    cond = (landed["lat"] == coords["latitude"]) & (landed["lon"] == coords["longitude"])
    hits = landed.join(coords, cond, "left_semi")
    requested = [headers.Spec(s).provider_column for s in specs]
    return latest_provider_rows(hits).select(*PROVIDER_KEYS, *requested)


def extract_per_location(
    provider_rows: DataFrame,
    windows: DataFrame,
    specs: list[str],
    clock: dt.datetime | str,
) -> DataFrame:
    """Like :func:`timeseries_extract` with one window per coordinate pair.

    ``windows`` holds (latitude, longitude, window_start, window_end) of the
    pairs that load.  The overall bounds are added as literal filters so the
    scan still skips row groups outside every window.
    """
    bounds = windows.agg(F.min("window_start").alias("lo"), F.max("window_end").alias("hi")).collect()[0]
    if bounds["lo"] is None:
        return provider_rows.limit(0).select(*PROVIDER_KEYS, *[headers.Spec(s).provider_column for s in specs])
    landed = provider_rows.where(
        (F.col("received_at") <= timestamp(clock))
        & (F.col("validdate") >= timestamp(bounds["lo"]))
        & (F.col("validdate") <= timestamp(bounds["hi"]))
    )
    cond = (
        (landed["lat"] == windows["latitude"])
        & (landed["lon"] == windows["longitude"])
        & (landed["validdate"] >= windows["window_start"])
        & (landed["validdate"] <= windows["window_end"])
    )
    hits = landed.join(windows, cond, "left_semi")
    requested = [headers.Spec(s).provider_column for s in specs]
    return latest_provider_rows(hits).select(*PROVIDER_KEYS, *requested)


def validate_headers(src: Sources) -> None:
    """Fail before any write when the landed columns do not fit the active specs."""
    headers.assert_headers(src.landed_columns or src.provider_rows.columns, cfg.collect_specs(src.data_parameters))


def validate_run(src: Sources, fetch: Fetch | None) -> None:
    """Fail before any write when the landed columns or the explicit window are wrong."""
    if fetch is None:
        validate_headers(src)
    settings = cfg.settings_pivot(src.configuration_parameters).first()
    start, end = settings["start_datetime_utc"], settings["end_datetime_utc"]
    if start and end and start.replace(minute=0, second=0, microsecond=0) > end.replace(minute=0, second=0, microsecond=0):
        raise ValueError("invalid load window: the explicit start is after the explicit end")


def append_staging(store: Store, extracted: DataFrame, specs: list[str], clock: dt.datetime | str) -> None:
    """Split unit headers, stamp one load time and append the rows to staging."""
    measures = stored_measures(store)
    store.create_if_absent(*STAGING, schemas.staging_schema(measures))
    store.append(*STAGING, headers.stage_rows(extracted, specs, timestamp(clock), measures), schemas.staging_schema(measures))


def provider_stage(
    spark: SparkSession,
    store: Store,
    src: Sources,
    clock: dt.datetime | str,
    watermark: DataFrame | None = None,
    fetch: Fetch | None = None,
) -> str:
    """The load task: plan, validate, extract, split, stamp and append to staging.

    Rows come from the landed provider data, or from ``fetch`` (a live
    provider called for the request grid, see :mod:`hourmart.sources.live`).
    Returns the window status; nothing is written unless it is ``load``.
    """
    if fetch is None:
        validate_headers(src)
    settings = cfg.settings_pivot(src.configuration_parameters)
    mark = watermark if watermark is not None else planning.high_water_mark(spark, None)
    status, start, end = planning.window_bounds(planning.load_window(settings, mark, clock))
    if status == planning.INVALID:
        raise ValueError("invalid load window: the explicit start is after the explicit end")
    store.create_if_absent(*STAGING, schemas.staging_schema(stored_measures(store)))
    if status != planning.LOAD:
        return status
    specs = cfg.collect_specs(src.data_parameters)
    if fetch is None:
        extracted = timeseries_extract(src.provider_rows, src.location_parameters, specs, start, end, clock)
    else:
        extracted = fetch_requests(planning.request_grid(src.location_parameters, start, end), fetch, specs)
    append_staging(store, extracted, specs, clock)
    return status


# -- modelling --------------------------------------------------------------------
def build_dimensions(store: Store, src: Sources) -> None:
    """Rebuild the location, unit and condition dimensions from the configuration."""
    store.replace(*D_LOCATION, models.dim_location(src.location_parameters))
    store.replace(*D_UNIT, models.dim_unit(src.data_parameters))
    store.replace(*D_CONDITION, models.dim_condition(src.weather_conditions))


def apply_history_batch(
    store: Store, batch: DataFrame, sequence_by: str | None = None, staged_dir: str | None = None
) -> None:
    """Upsert history rows, add their new hours to d_date and upsert their facts.

    ``batch`` holds one history row per key.  The fact holds the history's rows
    under hashed keys, so partitions of the history that were merged are
    derived from it again, and only new rows are added to the others - the
    result is the same as rebuilding the fact from the whole history.  After a
    crash, the batch meets its own keys and its partitions are derived again.
    ``staged_dir`` names a
    folder where ``batch`` is already written by day, so it is not copied again.
    Where loads are on record, the batch goes there first.
    """
    if store.exists(*RECORDED_LOADS):
        store.append_new(*RECORDED_LOADS, store.strip(batch), ["weather_data_id", "load_timestamp"], "validdate")
    if staged_dir is None:
        merged = store.upsert(*HISTORY, batch, ["weather_data_id"], "validdate", sequence_by=sequence_by)
    else:
        first = store.read(*HISTORY) is None
        merged = store.upsert(*HISTORY, batch, ["weather_data_id"], None, sequence_by=sequence_by, staged_dir=staged_dir)
        # The folder of the first batch is the history now.
        batch = stored_table(store, HISTORY) if first else store.strip(batch)
    added = store.with_partitions(batch, "validdate").where(~store.in_partitions(merged))
    if sequence_by is not None and merged:
        # Older incoming rows may have lost to stored ones: take the stored winners.
        parts = store.partitions_of(store.with_partitions(batch, "validdate"))
        stored = store.read(*HISTORY).where(store.in_partitions(parts))
        batch = store.strip(stored.join(batch.select("weather_data_id"), "weather_data_id", "left_semi"))
    cursors.raise_marks(store, batch)
    store.insert_new(*D_DATE, models.dim_date_rows(batch), ["date_id"])
    if merged:
        rewritten = store.read(*HISTORY).where(store.in_partitions(merged))
        store.derive_partitions(*FACT, models.fact_rows(rewritten, extra=store.partition_columns))
    facts = models.fact_rows(added, extra=store.partition_columns)
    store.upsert(*FACT, facts, ["weather_data_id"], None, lasting=staged_dir is not None)


def model_build(store: Store, src: Sources) -> None:
    """Build the history and the star schema from whatever staging holds.

    History, d_date and the fact are upserted from the staged rows (the newest
    load of each key wins); the location, unit and condition dimensions are
    rebuilt.  Building again from the same staging changes nothing.
    """
    staged = store.read(*STAGING)
    if staged is not None and not staged.isEmpty():
        if src.convert_units:
            staged = converted_staging(store, src, staged)
        rows = models.history_rows(staged, measures=stored_measures(store))
        batch, side = store.materialize_partitioned(rows, "validdate", "history-batch", grouped=True)
        apply_history_batch(store, batch, staged_dir=side)
        store.release(side)
    build_dimensions(store, src)


def converted_staging(store: Store, src: Sources, staged: DataFrame) -> DataFrame:
    """Staged rows in the configured units, once every reading in another unit is on record.

    The record keeps what was staged, also for readings that can't be
    converted and are therefore missing in the result.  A replayed batch adds
    nothing to it.
    """
    found = units.configured_units(cfg.collect_specs(src.data_parameters), stored_measures(store))
    store.append_new(*UNIT_AUDIT, units.unit_audit(staged, found), [*units.STAGED_KEY, "column_name"], "validdate")
    return units.in_configured_units(staged, found)


def empty_staging(store: Store) -> None:
    store.truncate(*STAGING, schemas.staging_schema(stored_measures(store)))


def start_retention(store: Store, cut_off: dt.date, label: str) -> None:
    """Store the decision to drop all days before ``cut_off``; :func:`finish_retention` carries it out."""
    store.spark.createDataFrame([(cut_off,)], "cut_off date").write.parquet(f"{store.root}/_retention/{label}")


def finish_retention(store: Store) -> None:
    """Carry out stored retention decisions that are not done yet.

    Old partitions leave the fact and then the history; the date dimension is
    rebuilt from the hours that are left.  Every step can be repeated, so the
    three tables hold the same days after the next run, wherever one stopped.
    """
    for folder in list_children(store.spark, f"{store.root}/_retention"):
        if not path_exists(store.spark, f"{folder}/_SUCCESS") or path_exists(store.spark, f"{folder}/{COMMITTED}"):
            continue
        cut_off, label = store.spark.read.parquet(folder).first()[0], folder.rstrip("/").rsplit("/", 1)[-1]
        cursors.forget_marks(store)
        store.set_aside_before(*FACT, cut_off, label)
        store.set_aside_before(*HISTORY, cut_off, label)
        store.set_aside_before(*RECORDED_LOADS, cut_off, label)
        store.replace(*D_DATE, models.dim_date_rows(stored_table(store, HISTORY)))
        mark_committed(store.spark, folder)


def stored_watermark(spark: SparkSession, store: Store) -> DataFrame:
    """High-water mark from the date dimension (missing or empty: none)."""
    return planning.high_water_mark(spark, store.read(*D_DATE))


def run_incremental(
    spark: SparkSession, store: Store, src: Sources, clock: dt.datetime | str, fetch: Fetch | None = None
) -> str:
    """A normal run: load after the high-water mark (or the explicit window), model, empty staging.

    The model build and the final truncate run even when nothing loads.
    """
    finish_retention(store)
    status = provider_stage(spark, store, src, clock, stored_watermark(spark, store), fetch)
    model_build(store, src)
    empty_staging(store)
    return status


def run_recovery(
    spark: SparkSession, store: Store, src: Sources, clock: dt.datetime | str, fetch: Fetch | None = None
) -> str:
    """Drain leftover staging into the models first, then run normally.

    Headers and the explicit window are checked before anything is written.
    """
    validate_run(src, fetch)
    finish_retention(store)
    store.finish_pending(*HISTORY)
    store.finish_pending(*FACT)
    model_build(store, src)
    empty_staging(store)
    return run_incremental(spark, store, src, clock, fetch)


def etl_run(
    spark: SparkSession, store: Store, src: Sources, clock: dt.datetime | str, fetch: Fetch | None = None
) -> str:
    """Entry point of one run: recovery when staging holds rows, else a normal run."""
    if store.has_rows(*STAGING):
        return run_recovery(spark, store, src, clock, fetch)
    return run_incremental(spark, store, src, clock, fetch)


def run_backfill(
    spark: SparkSession, store: Store, src: Sources, clock: dt.datetime | str, fetch: Fetch | None = None
) -> str:
    """Reload the explicit UTC window of the settings; other rows stay untouched.

    The settings must carry both bounds; the watermark is then ignored.  A
    start after the end raises before any write and an end after ``now``
    loads nothing.
    """
    settings = cfg.settings_pivot(src.configuration_parameters).collect()[0]
    if settings["start_datetime_utc"] is None or settings["end_datetime_utc"] is None:
        raise ValueError("a backfill needs both start_datetime_UTC and end_datetime_UTC to be active")
    return run_incremental(spark, store, src, clock, fetch)


def per_location_incremental(
    spark: SparkSession, store: Store, src: Sources, clock: dt.datetime | str, fetch: Fetch | None = None
) -> int:
    """Incremental run with one high-water mark per location.

    Lagging or newly activated locations catch up from their own mark (or the
    default look-back) instead of being skipped by a global mark.  The marks
    are stored, so the history is not read for them.  Rows come from the landed
    deliveries or from ``fetch``, which is asked for each location's own hours.
    Returns the number of coordinate pairs that had something to load.
    """
    if fetch is None:
        validate_headers(src)
    settings = cfg.settings_pivot(src.configuration_parameters)
    pairs = cfg.active_coordinates(src.location_parameters)
    marks = pairs.join(cursors.location_marks(store, HISTORY), ["latitude", "longitude"], "left")
    windows = planning.location_load_windows(settings, marks, clock, keys=["latitude", "longitude"])
    loading, side = store.materialize(
        windows.where(F.col("status") == planning.LOAD).drop("status", "points"), "windows"
    )
    specs = cfg.collect_specs(src.data_parameters)
    n = loading.count()
    if fetch is None:
        extracted = extract_per_location(src.provider_rows, loading, specs, clock)
    else:
        hours = F.explode(planning.hourly_points(F.col("window_start"), F.col("window_end")))
        extracted = fetch_requests(loading.select("latitude", "longitude", hours.alias("validdate")), fetch, specs)
    append_staging(store, extracted, specs, clock)
    store.release(side)
    model_build(store, src)
    empty_staging(store)
    return n


# -- drift and corrections --------------------------------------------------------
def outdated(landed: DataFrame, history: DataFrame) -> DataFrame:
    """Keys whose newest delivery in ``landed`` (``newest_received``) the history does not reflect.

    Deliveries and stored rows are grouped together, so both are shuffled once.
    """
    delivered = landed.select(*PROVIDER_KEYS, F.col("received_at").alias("newest_received"))
    stored = history.select(
        F.col("latitude").alias("lat"),
        F.col("longitude").alias("lon"),
        "validdate",
        F.col("load_timestamp").alias("stored_received"),
    )
    latest = [F.max(c).alias(c) for c in ("newest_received", "stored_received")]
    known = delivered.unionByName(stored, allowMissingColumns=True).groupBy(*PROVIDER_KEYS).agg(*latest)
    status = F.when(F.col("stored_received").isNull(), "missing").when(
        F.col("newest_received") > F.col("stored_received"), "stale"
    )
    return known.where("newest_received is not null").withColumn("status", status).where(F.col("status").isNotNull()).select(
        "lat", "lon", "validdate", "status", "stored_received", "newest_received"
    )


def history_drift(history: DataFrame, provider_rows: DataFrame, location_parameters: DataFrame) -> DataFrame:
    """Keys at active coordinates, up to the stored mark, whose stored version is outdated or missing.

    ``stale``: a newer delivery landed after the stored load time;
    ``missing``: deliveries exist but the history has no row.
    """
    coords = cfg.active_coordinates(location_parameters)
    mark = history.select(F.max("validdate")).scalar()
    landed = provider_rows.where(F.col("validdate") <= mark)
    cond = (landed["lat"] == coords["latitude"]) & (landed["lon"] == coords["longitude"])
    return outdated(landed.join(coords, cond, "left_semi"), history)


def corrections_by(clock: dt.datetime | str, landed: DataFrame, drift: DataFrame) -> DataFrame:
    """The deliveries by ``clock`` from which the newest of each key in ``drift`` can be taken.

    A key's newest delivery landed at its ``newest_received``, so where all of
    these are known by ``clock``, what landed before the first of them is not
    read.  That is a pushed-down filter on the landed files.
    """
    newest, until = F.col("newest_received"), timestamp(clock)
    first, later = drift.agg(F.min(newest), F.count_if(newest > until)).first()
    if first is None:
        return landed.limit(0)
    found = landed.where(F.col("received_at") <= until)
    if not later:
        found = found.where(F.col("received_at") >= timestamp(first))
    return found.join(drift, PROVIDER_KEYS, "left_semi")


def late_correction_backfill(
    spark: SparkSession, store: Store, src: Sources, clock: dt.datetime | str, full: bool = False
) -> None:
    """Re-load only drifted keys (stale or missing) with their newest delivery by ``clock``.

    Every other history row keeps all its values.  Running it again with the
    same clock finds no drift and changes nothing.

    The first run compares the whole archive with the history.  Later ones
    compare what landed since, and hours that the history has reached since,
    with the partitions they fall into.  What left the history on purpose
    (retention, undone loads) thus stays out; ``full`` compares everything again.
    """
    validate_headers(src)
    mark = stored_watermark(spark, store).first()["high_water_mark"]
    if mark is None:
        return
    checked = cursors.active_cursors(store, CHECKED_LANDINGS, src.location_parameters)
    if full:
        checked = checked.withColumns({c: F.lit(None).cast("timestamp_ntz") for c in ("taken", "up_to")})
    checked, kept = store.materialize(checked, "checked")
    fresh = cursors.landed_since(src.provider_rows.where(F.col("validdate") <= timestamp(mark)), checked)
    history = store.read(*HISTORY).where(store.in_partitions(store.partitions_of(store.with_partitions(fresh, "validdate"))))
    drift, side = store.materialize(outdated(fresh, history).select(*PROVIDER_KEYS, "newest_received"), "drift")
    specs = cfg.collect_specs(src.data_parameters)
    corrections = corrections_by(clock, fresh, drift)
    requested = [headers.Spec(s).provider_column for s in specs]
    append_staging(store, latest_provider_rows(corrections).select(*PROVIDER_KEYS, *requested), specs, clock)
    model_build(store, src)
    empty_staging(store)
    cursors.move_cursors(store, CHECKED_LANDINGS, checked, timestamp(clock), timestamp(mark))
    for folder in (kept, side):
        store.release(folder)


# -- full reprocessing ------------------------------------------------------------
def landed_history(provider_rows: DataFrame, specs: list[str]) -> DataFrame:
    """History rows from the whole landing archive: newest delivery per key, stamped with its arrival."""
    newest = latest_by_time(provider_rows, "received_at")
    return models.history_rows(headers.stage_rows(newest, specs, F.col("received_at")), deduplicate=False)


def landed_loads(provider_rows: DataFrame, specs: list[str], loads: Column) -> DataFrame:
    """What loads of the landing archive wrote, once for each table (``stored_in``) that keeps the row.

    ``loads`` tells which load a delivery came with.  Each load wrote its newest
    delivery per key, which the record keeps; the newest of all is in the history.
    """
    key = ["validdate", "__share", "lat", "lon"]
    written = latest_per_key(by_time(provider_rows.withColumn("__load", loads)), [*key, "__load"], "received_at")
    rank = F.row_number().over(Window.partitionBy(*key).orderBy(F.col("received_at").desc()))
    history, record = (F.lit(".".join(table)) for table in (HISTORY, RECORDED_LOADS))
    tables = F.when(F.col("__rank") == 1, F.array(history, record)).otherwise(F.array(record))
    rows = written.withColumn("__rank", rank).withColumn("stored_in", F.explode(tables))
    staged = headers.stage_rows(rows, specs, F.col("received_at"), extra=["stored_in"])
    return models.history_rows(staged, deduplicate=False, extra=["stored_in"])


def history_rebuild(spark: SparkSession, store: Store, src: Sources, loads: Column | None = None) -> None:
    """Rebuild history, every dimension and the fact from the whole landing archive.

    Loads on record belong to the history that is replaced; the record starts
    again with the new one.  With ``loads``, which tells the load that a
    delivery came with, it holds what each of these loads wrote.
    """
    validate_headers(src)
    specs = cfg.collect_specs(src.data_parameters)
    cursors.forget_marks(store)
    if loads is None:
        history = store.with_partitions(landed_history(src.provider_rows, specs), "validdate")
        store.replace(*HISTORY, history, store.partition_columns, grouped=True)
    else:
        written = store.with_partitions(landed_loads(src.provider_rows, specs, loads), "validdate")
        store.replace_together([HISTORY, RECORDED_LOADS], written, "stored_in")
    stored = store.read(*HISTORY)
    store.replace(*D_DATE, models.dim_date_rows(stored))
    build_dimensions(store, src)
    facts = models.fact_rows(stored, extra=store.partition_columns)
    store.replace(*FACT, facts, store.partition_columns, grouped=True)
    if store.exists(*RECORDED_LOADS):
        if loads is None:
            store.replace(*RECORDED_LOADS, stored, store.partition_columns, grouped=True)
        store.truncate(*UNDONE_LOADS, schemas.UNDONE_LOADS)


# -- seeds and quality gate ---------------------------------------------------------
CLEAN = ("staging", "weather_raw_clean")
QUARANTINE = ("staging", "weather_raw_quarantine")


def seed_load(store: Store, tables: dict[str, DataFrame]) -> DataFrame:
    """Write each configuration table to the config layer with its declared types.

    Earlier contents are replaced, and an empty text is stored as NULL.  Returns (table_name, rows, active_rows)
    read back from the store; tables without a flag report NULL active rows.
    """
    from functools import reduce

    from hourmart.sources.schemas import CONFIG_TABLES
    from hourmart.sources.store import conform

    parts = []
    for name, df in tables.items():
        typed = conform(df, CONFIG_TABLES[name], name)
        texts = [c for c, kind in typed.dtypes if kind == "string"]
        store.replace("config", name, typed.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in texts}))
        stored = store.read("config", name)
        flag = (
            F.count(F.when(cfg.is_active(), F.lit(1)))
            if "active" in stored.columns
            else F.lit(None).cast("bigint")
        )
        parts.append(
            stored.agg(F.count(F.lit(1)).alias("rows"), flag.alias("active_rows")).select(
                F.lit(name).alias("table_name"), "rows", F.col("active_rows").cast("bigint")
            )
        )
    return reduce(DataFrame.unionByName, parts)


def read_seeds(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The configuration tables from ``<table>.csv`` files with a header, ready for ``seed_load``."""
    return {name: read_seed_csv(spark, f"{folder}/{name}.csv", schemas.CONFIG_TABLES[name]) for name in SEED_TABLES}


def quality_gate(store: Store, staged: DataFrame) -> None:
    """Write clean staged rows onward and failing readings to quarantine with their reasons."""
    from hourmart.operators import quality

    failures, side = store.materialize(quality.range_failures(staged), "range-failures")
    store.replace(*QUARANTINE, failures)
    store.replace(*CLEAN, quality.clean_rows(staged, failures))
    store.release(side)
