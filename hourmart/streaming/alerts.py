"""Alerts for active locations that stop reporting new hours.

Deliveries are read as a stream in order of their arrival.  A location reports
when a delivery brings a later hour than all its earlier ones; corrections and
repeats are no reports.  A silence begins with the first delivery of the stream
and anew at each report, and raises one alert when it has lasted long enough.

Three small tables hold what the stream knows: a row for each watched
location, one row with the span of arrivals seen, and the alerts.  A
micro-batch writes alerts first and the locations last; it can be replayed at
any point, because the same batch then finds the same silences again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourmart.operators import config as cfg
from hourmart.plans.jobs import timestamp
from hourmart.sources.store import Store
from hourmart.streaming.ingest import landed_stream, run_available

REPORTS = ("pstaging", "location_reports")
ARRIVALS = ("pstaging", "arrival_span")
ALERTS = ("marts", "silent_location_alerts")
PAIR = ["lat", "lon"]
ALERT_KEY = [*PAIR, "silent_since"]


def _arrival_span(store: Store, batch: DataFrame) -> tuple[dt.datetime | None, dt.datetime | None, dt.datetime | None]:
    """First arrival of the stream, latest before the batch, and latest with it."""
    low, high = batch.agg(F.min("received_at"), F.max("received_at")).first()
    stored = store.read(*ARRIVALS)
    if stored is None:
        return low, None, high
    first, last = stored.agg(F.min("first"), F.max("last")).first()
    return min(first, low or first), last, max(last, high or last)


def silences(reports: DataFrame, known: DataFrame, first: dt.datetime) -> DataFrame:
    """Every silence that a batch continues, ends or begins.

    ``reports`` holds each delivered hour of a pair with its first arrival and
    ``known`` the stored state of every watched pair.  Returns the pair,
    ``silent_since``, ``resumed_at`` (NULL while it lasts) and ``latest_hour``.
    """
    began = F.coalesce("silent_since", timestamp(first))
    before = known.select(*PAIR, F.col("latest_hour").alias("validdate"), began.alias("received_at"), F.lit(0).alias("new"))
    # Deliveries of one moment report once, with their latest hour.
    moments = reports.groupBy(*PAIR, "received_at").agg(F.max("validdate").alias("validdate")).withColumn("new", F.lit(1))
    in_order = Window.partitionBy(*PAIR).orderBy("new", "received_at")
    earlier = F.max("validdate").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = before.unionByName(moments.join(known.select(*PAIR), PAIR, "left_semi")).withColumn("earlier", earlier)
    starts = starts.where((F.col("new") == 0) | F.col("earlier").isNull() | (F.col("validdate") > F.col("earlier")))
    return starts.select(
        *PAIR, F.col("received_at").alias("silent_since"), F.lead("received_at").over(in_order).alias("resumed_at"), F.col("validdate").alias("latest_hour")
    )


def silent_location_alerts(
    spark: SparkSession,
    source: str,
    store: Store,
    checkpoint: str,
    location_parameters: DataFrame,
    hours: int = 3,
    max_files_per_trigger: int | None = None,
) -> None:
    """Keep the table of alerts current while provider files land.

    An alert is stored once a silence of more than ``hours`` hours is certain,
    that is when anything arrives later than that, and gets its
    ``resumed_at`` when the location reports again.
    """
    watched = cfg.active_coordinates(location_parameters).withColumnsRenamed({"latitude": "lat", "longitude": "lon"})

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        first, before, last = _arrival_span(store, batch)
        if last is None:
            return
        state, known = store.read(*REPORTS), watched.withColumns({c: F.lit(None).cast("timestamp_ntz") for c in ("silent_since", "latest_hour")})
        if state is not None:
            known = watched.join(store.strip(state), PAIR, "left")
        # Only the first delivery of an hour can be a report, so repeats shrink before the shuffle.
        reports = batch.groupBy(*PAIR, "validdate").agg(F.min("received_at").alias("received_at"))
        found, side = store.materialize(silences(reports, known, first), f"silences-{batch_id}")
        alert_at = F.col("silent_since") + F.make_dt_interval(F.lit(0), F.lit(hours))
        due = found.withColumn("alert_at", alert_at).where((F.coalesce("resumed_at", timestamp(last)) > F.col("alert_at")) & (timestamp(last) > F.col("alert_at")))
        if before is not None:  # a silence that goes on was reported when it became due
            due = due.where(F.col("resumed_at").isNotNull() | (F.col("alert_at") >= timestamp(before)))
        store.merge_buckets(*ALERTS, due.select(*PAIR, "silent_since", "alert_at", "resumed_at"), ALERT_KEY, f"alerts-{batch_id}")
        span = spark.createDataFrame([(0, first, last)], "id int, first timestamp_ntz, last timestamp_ntz")
        store.merge_buckets(*ARRIVALS, span, ["id"], f"span-{batch_id}", buckets=1)
        current = found.where("resumed_at is null").select(*PAIR, "silent_since", "latest_hour")
        store.merge_buckets(*REPORTS, current, PAIR, f"reports-{batch_id}")
        store.release(side)

    run_available(landed_stream(spark, source, max_files_per_trigger), checkpoint, each_batch)
