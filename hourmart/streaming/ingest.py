"""Structured Streaming jobs over landed provider files.

Every job reads landed Parquet files with the fixed provider schema, records
its progress in a checkpoint folder and writes through ``foreachBatch`` into
the layered store with keyed, idempotent merges:

* a micro-batch that is replayed after a crash merges to the same table,
* a file is read once across restarts (the checkpoint remembers it),
* late rows and corrections land in the days they belong to, and only those
  days are rewritten.

No event-time watermark is used: late corrections are the point of these
jobs, and a watermark would drop them.  The only streaming state is the
per-location aggregate of :func:`stream_location_watermarks`, bounded by the
number of coordinate pairs and stored in hash buckets of the pair.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourmart.functions.measures import PROVIDER_KEYS
from hourmart.operators import analytics, headers, models
from hourmart.operators import config as cfg
from hourmart.operators.latest import by_time, latest_by_time, latest_provider_rows
from hourmart.plans import jobs
from hourmart.sources.schemas import PROVIDER_ROWS, staging_schema
from hourmart.sources.store import PARTITION_COLUMN, Store
from hourmart.sources.tables import landed_columns

DEDUPED = ("staging", "provider_rows_deduped")
LATEST = ("pstaging", "provider_rows_latest")
LOCATION_MARKS = ("pstaging", "location_watermarks")
DAILY_SUMMARY = ("marts", "daily_summary")
DELIVERY_KEY = ["lat", "lon", "validdate", "received_at"]


def landed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed provider files as a stream, read with the declared schema."""
    reader = spark.readStream.schema(PROVIDER_ROWS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def run_available(
    stream: DataFrame,
    checkpoint: str,
    each_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Process everything available now through ``each_batch``, then stop."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _validated_specs(spark: SparkSession, source: str, data_parameters: DataFrame) -> list[str]:
    """The active specs, once the columns of all landed files fit them."""
    specs = cfg.collect_specs(data_parameters)
    headers.assert_headers(landed_columns(spark, source), specs)
    return specs


def stream_ingest(
    spark: SparkSession,
    source: str,
    store: Store,
    checkpoint: str,
    data_parameters: DataFrame,
    max_files_per_trigger: int | None = None,
) -> None:
    """Upsert every micro-batch into the keyed history; the newest delivery wins.

    Each batch is reduced to its newest row per key, mapped to staging shape
    with ``load_timestamp = received_at`` and merged with ``sequence_by`` so
    an older delivery arriving late never overwrites a newer stored one.
    The d_date and fact tables follow the merged history rows.
    """
    stream = landed_stream(spark, source, max_files_per_trigger)
    specs, measures = _validated_specs(spark, source, data_parameters), jobs.stored_measures(store)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        newest = latest_by_time(batch, "received_at")
        staged = headers.stage_rows(newest, specs, F.col("received_at"), measures)
        history, side = store.materialize_partitioned(
            models.history_rows(staged, deduplicate=False, measures=measures), "validdate", f"stream-batch-{batch_id}", grouped=True
        )
        if not history.isEmpty():
            jobs.apply_history_batch(store, history, sequence_by="load_timestamp", staged_dir=side)
        store.release(side)

    run_available(stream, checkpoint, each_batch)


def stream_dedupe(
    spark: SparkSession, source: str, store: Store, checkpoint: str, max_files_per_trigger: int | None = None
) -> None:
    """Write every distinct landed row exactly once, all columns unchanged.

    Rows equal in (lat, lon, validdate, received_at) are copies; only rows with
    new keys are appended, so a copy in a later batch and a replayed batch both
    leave the table as it was.
    """
    stream = landed_stream(spark, source, max_files_per_trigger)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        unique = by_time(batch).dropDuplicates([*DELIVERY_KEY, "__share"]).drop("__share")
        store.append_new(*DEDUPED, unique, DELIVERY_KEY, "validdate", grouped=True)

    run_available(stream, checkpoint, each_batch)


def stream_staging_append(
    spark: SparkSession,
    source: str,
    store: Store,
    checkpoint: str,
    data_parameters: DataFrame,
    max_files_per_trigger: int | None = None,
) -> None:
    """Append landed rows to the staging table, stamped with their landing time.

    The next model build takes them from there.  Headers are validated before
    the first write.  Rows are keyed on (lat, lon, validdate, load_timestamp),
    so exact copies are kept once and a restart neither loses nor repeats
    rows; staging holds no more than what landed since the last build.
    """
    stream = landed_stream(spark, source, max_files_per_trigger)
    specs, measures = _validated_specs(spark, source, data_parameters), jobs.stored_measures(store)
    store.create_if_absent(*jobs.STAGING, staging_schema(measures))
    key = ["lat", "lon", "validdate", "load_timestamp"]

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        staged = headers.stage_rows(batch.dropDuplicates(DELIVERY_KEY), specs, F.col("received_at"), measures)
        store.insert_new(*jobs.STAGING, staged, key)

    run_available(stream, checkpoint, each_batch)


def stream_location_watermarks(
    spark: SparkSession, source: str, store: Store, checkpoint: str, max_files_per_trigger: int | None = None
) -> None:
    """Latest hour, latest delivery and row count per delivered coordinate pair.

    A streaming aggregation keeps one state row per coordinate pair in the
    checkpoint; each micro-batch emits the pairs it changed (update mode) and
    they replace the stored rows, rewriting only the hash buckets of those
    pairs.  Maxima never decrease, so late rows never lower a mark.
    """
    stream = landed_stream(spark, source, max_files_per_trigger)
    marks = stream.groupBy("lat", "lon").agg(
        F.max("validdate").alias("latest_hour"),
        F.max("received_at").alias("last_received"),
        F.count(F.lit(1)).alias("rows"),
    )

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        store.merge_buckets(*LOCATION_MARKS, batch, ["lat", "lon"], f"marks-{batch_id}")

    run_available(marks, checkpoint, each_batch, output_mode="update")


def stream_daily_summary(
    spark: SparkSession,
    source: str,
    store: Store,
    checkpoint: str,
    location_parameters: DataFrame,
    max_files_per_trigger: int | None = None,
) -> None:
    """Keep the per-country daily summary current as deliveries and corrections land.

    Each micro-batch merges its newest deliveries into a newest-per-key table
    (a late correction replaces the earlier delivery, a copy changes nothing)
    and then recomputes the summary of exactly the days it touched from that
    table, replacing those day partitions of the summary.
    """
    stream = landed_stream(spark, source, max_files_per_trigger)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        newest = latest_provider_rows(batch)
        store.upsert(*LATEST, newest, PROVIDER_KEYS, "validdate", sequence_by="received_at")
        parts = store.partitions_of(store.with_partitions(newest, "validdate"))
        if not parts:
            return
        touched = store.strip(store.read(*LATEST).where(store.in_partitions(parts)))
        summary = analytics.daily_summary(touched, location_parameters)
        store.overwrite_partitions(*DAILY_SUMMARY, summary.withColumn(PARTITION_COLUMN, F.col("day")), f"summary-{batch_id}")

    run_available(stream, checkpoint, each_batch)
