"""Per-location time-series operators over the newest delivery of every hour.

All of these run windows partitioned by coordinate pair and ordered by the
hour number (``epoch_hours``), so hour-based frames (``rangeBetween``) count
real hours and missing hours simply add nothing.  After deduplication a
location holds at most one row per hour of the span, so a window partition
stays bounded (8,784 rows per year) even for a site re-polled by every feed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourmart.functions.measures import P_PRECIP, P_TEMP, epoch_hours, hours_to_ts, valid
from hourmart.operators.latest import latest_provider_rows

# Rain episodes: wet hours at most this many hours apart belong to one episode.
EPISODE_MAX_STEP_HOURS = 2
# Interpolation fills holes whose valid neighbours are 2 to 4 hours apart.
INTERPOLATION_MIN_STEP, INTERPOLATION_MAX_STEP = 2, 4
# As-of lookup tolerance: the observation may be up to this many hours old.
ASOF_TOLERANCE_HOURS = 3


def _by_location():
    return Window.partitionBy("lat", "lon").orderBy("__h")


def _observations(provider_rows: DataFrame) -> DataFrame:
    return latest_provider_rows(provider_rows).withColumn("__h", epoch_hours("validdate"))


def rolling_precipitation_24h(provider_rows: DataFrame) -> DataFrame:
    """Trailing 24-hour rain total (validdate - 23 h to validdate) at every observation."""
    obs = _observations(provider_rows)
    w = _by_location().rangeBetween(-23, 0)
    p = valid(P_PRECIP)
    return obs.select(
        "lat",
        "lon",
        "validdate",
        F.sum(p).over(w).alias("precip_24h"),
        F.count(p).over(w).cast("int").alias("hours_present"),
    )


def temperature_moving_average(provider_rows: DataFrame) -> DataFrame:
    """Trailing 24-hour mean temperature at every observation; missing hours are skipped."""
    obs = _observations(provider_rows)
    w = _by_location().rangeBetween(-23, 0)
    t = valid(P_TEMP)
    return obs.select(
        "lat",
        "lon",
        "validdate",
        F.avg(t).over(w).alias("avg_temp_24h"),
        F.count(t).over(w).cast("int").alias("hours_present"),
    )


def dry_spells(provider_rows: DataFrame) -> DataFrame:
    """Longest run of consecutive dry hours (precipitation exactly 0) per location.

    Gaps-and-islands: among dry hours, ``hour - row_number`` is constant along
    a run of consecutive hours, so it names the run.
    """
    dry = _observations(provider_rows).where(valid(P_PRECIP) == 0)
    island = F.col("__h") - F.row_number().over(_by_location())
    spells = (
        dry.withColumn("__island", island)
        .groupBy("lat", "lon", "__island")
        .agg(F.min("__h").alias("__s"), F.max("__h").alias("__e"), F.count(F.lit(1)).alias("hours"))
    )
    pick = Window.partitionBy("lat", "lon").orderBy(F.col("hours").desc(), F.col("__s").asc())
    best = spells.withColumn("__r", F.row_number().over(pick)).where(F.col("__r") == 1)
    return best.select(
        "lat",
        "lon",
        hours_to_ts("__s").alias("spell_start"),
        hours_to_ts("__e").alias("spell_end"),
        F.col("hours").cast("int"),
    )


def rain_episodes(provider_rows: DataFrame, max_step: int = EPISODE_MAX_STEP_HOURS) -> DataFrame:
    """Rain episodes per location: wet hours at most ``max_step`` hours apart."""
    wet = _observations(provider_rows).withColumn("__p", valid(P_PRECIP)).where(F.col("__p") > 0)
    w = _by_location()
    new_episode = F.coalesce((F.col("__h") - F.lag("__h").over(w)) > max_step, F.lit(True)).cast("int")
    tagged = wet.withColumn("__new", new_episode).withColumn(
        "__ep", F.sum("__new").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    episodes = tagged.groupBy("lat", "lon", "__ep").agg(
        F.min("__h").alias("__s"),
        F.max("__h").alias("__e"),
        F.count(F.lit(1)).cast("int").alias("wet_hours"),
        F.sum("__p").alias("total_precip"),
    )
    return episodes.select(
        "lat",
        "lon",
        hours_to_ts("__s").alias("episode_start"),
        hours_to_ts("__e").alias("episode_end"),
        "wet_hours",
        "total_precip",
    )


def gap_fill_interpolation(
    provider_rows: DataFrame, min_step: int = INTERPOLATION_MIN_STEP, max_step: int = INTERPOLATION_MAX_STEP
) -> DataFrame:
    """Straight-line temperature for the hours inside short holes of each series.

    Between consecutive valid readings ``t1 < t2`` that are ``min_step`` to
    ``max_step`` hours apart, every whole hour in between gets
    ``v1 + (v2 - v1) * (h - t1) / (t2 - t1)``.
    """
    obs = _observations(provider_rows).withColumn("__v", valid(P_TEMP)).where(F.col("__v").isNotNull())
    w = _by_location()
    pairs = (
        obs.withColumn("__h2", F.lead("__h").over(w))
        .withColumn("__v2", F.lead("__v").over(w))
        .withColumn("__step", F.col("__h2") - F.col("__h"))
        .where((F.col("__step") >= min_step) & (F.col("__step") <= max_step))
    )
    filled = pairs.select(
        "lat", "lon", "__h", "__v", "__v2", "__step", F.explode(F.sequence(F.lit(1), F.col("__step") - 1)).alias("__k")
    )
    return filled.select(
        "lat",
        "lon",
        hours_to_ts(F.col("__h") + F.col("__k")).alias("validdate"),
        (F.col("__v") + (F.col("__v2") - F.col("__v")) * F.col("__k") / F.col("__step")).alias("temperature"),
    )


def asof_observation(
    requests: DataFrame,
    provider_rows: DataFrame,
    clock: dt.datetime | str,
    tolerance_hours: int = ASOF_TOLERANCE_HOURS,
    first_request: dt.datetime | None = None,
    last_request: dt.datetime | None = None,
) -> DataFrame:
    """For each (id, latitude, longitude, validdate) request, the latest observation at or before it.

    Candidates are the newest deliveries received by ``clock`` at the same
    coordinates, at most ``tolerance_hours`` older than the request.  The
    as-of join is an equi-join: every request is expanded to its
    ``tolerance_hours + 1`` candidate hours, joined on (lat, lon, hour), and
    the latest match is kept - no range join, no pairs beyond the tolerance.
    Known request bounds become literal filters that reach the Parquet scan.
    """
    clock_ts = F.lit(clock if isinstance(clock, str) else str(clock)).cast("timestamp_ntz")
    landed = provider_rows.where(F.col("received_at") <= clock_ts)
    if first_request is not None:
        earliest = first_request - dt.timedelta(hours=tolerance_hours)
        landed = landed.where(F.col("validdate") >= F.lit(str(earliest)).cast("timestamp_ntz"))
    if last_request is not None:
        landed = landed.where(F.col("validdate") <= F.lit(str(last_request)).cast("timestamp_ntz"))
    obs = latest_provider_rows(landed).select(
        F.col("lat").alias("__lat"), F.col("lon").alias("__lon"), F.col("validdate").alias("observed_hour"), P_TEMP
    )
    probes = requests.select(
        "id",
        "latitude",
        "longitude",
        F.col("validdate").alias("requested_hour"),
        F.explode(F.sequence(F.lit(0), F.lit(tolerance_hours))).alias("__back"),
    ).withColumn("__probe", F.timestamp_add("HOUR", -F.col("__back"), F.col("requested_hour")))
    cond = (
        (probes["latitude"] == obs["__lat"])
        & (probes["longitude"] == obs["__lon"])
        & (probes["__probe"] == obs["observed_hour"])
    )
    hits = probes.join(obs, cond, "left")
    w = Window.partitionBy("id", "requested_hour").orderBy(F.col("observed_hour").desc_nulls_last())
    best = hits.withColumn("__r", F.row_number().over(w)).where(F.col("__r") == 1)
    return best.select(
        F.col("id").cast("bigint").alias("id"),
        "requested_hour",
        F.col("observed_hour").cast("timestamp_ntz").alias("observed_hour"),
        F.col(P_TEMP).alias("temperature"),
        F.timestamp_diff("HOUR", F.col("observed_hour"), F.col("requested_hour")).cast("int").alias("age_hours"),
    )
