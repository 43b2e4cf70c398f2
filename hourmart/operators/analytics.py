"""Analytical reports over the landed observations.

Most reports start from *observations*: the landed provider rows reduced to
the newest delivery of every (lat, lon, validdate).  Readings count only when
they are real (not NULL, not the -999 marker).  Country-level reports attach
the configured location with equal coordinates (the highest id when several
share them); observations at unconfigured coordinates are dropped there.

Every aggregate here is a built-in, partially aggregated Spark function, so
hot keys (a site re-polled by every feed) are reduced map-side before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourmart.functions.measures import (
    P_HUMIDITY,
    P_PRECIP,
    P_PRESSURE,
    P_SYMBOL,
    P_TEMP,
    P_WIND,
    hours_between,
    utc_day,
    utc_month,
    valid,
)
from hourmart.operators.config import active_coordinates
from hourmart.operators.latest import latest_per_key, latest_provider_rows

# Deviation threshold of measure_outliers, in population standard deviations.
OUTLIER_SIGMAS = 4.0
# Measures screened for outliers: report name -> provider column.
OUTLIER_MEASURES = [
    ("temperature", P_TEMP),
    ("humidity", P_HUMIDITY),
    ("pressure", P_PRESSURE),
    ("wind_speed", P_WIND),
]
# A delivery is late when it lands more than this many hours after its hour.
LATE_AFTER_HOURS = 24.0
# Degree-day base temperature and the hours a day needs to be scored.
DEGREE_DAY_BASE_C = 18.0
DEGREE_DAY_MIN_HOURS = 20


def observations(provider_rows: DataFrame) -> DataFrame:
    """Newest delivery per (lat, lon, validdate)."""
    return latest_provider_rows(provider_rows)


def location_lookup(location_parameters: DataFrame) -> DataFrame:
    """One configured location per coordinate pair: the row with the highest id."""
    located = location_parameters.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return latest_per_key(located, ["latitude", "longitude"], "id").select(
        "latitude", "longitude", F.col("id").alias("location_id"), "city", "country"
    )


def locate(obs: DataFrame, location_parameters: DataFrame) -> DataFrame:
    """Attach city and country of the configured location at the same coordinates.

    Coordinates compare numerically (the join normalises -0.0 to 0.0).  The
    lookup has one row per coordinate pair, so rows are never multiplied;
    the planner broadcasts it while it is under the broadcast threshold.
    """
    lk = location_lookup(location_parameters)
    joined = obs.join(lk, (obs["lat"] == lk["latitude"]) & (obs["lon"] == lk["longitude"]), "inner")
    return joined.drop("latitude", "longitude")


def daily_summary(provider_rows: DataFrame, location_parameters: DataFrame) -> DataFrame:
    """Per country and UTC day: observations, min/max/mean temperature, total rain."""
    obs = locate(observations(provider_rows), location_parameters)
    t, p = valid(P_TEMP), valid(P_PRECIP)
    return obs.groupBy("country", utc_day("validdate").alias("day")).agg(
        F.count(F.lit(1)).alias("observations"),
        F.min(t).alias("min_temp"),
        F.max(t).alias("max_temp"),
        F.avg(t).alias("avg_temp"),
        F.sum(p).alias("total_precip"),
    )


def location_daily_stats(provider_rows: DataFrame) -> DataFrame:
    """Per coordinate pair and UTC day, configured or not."""
    obs = observations(provider_rows)
    t = valid(P_TEMP)
    symbol = F.col(P_SYMBOL).cast("bigint")
    return obs.groupBy("lat", "lon", utc_day("validdate").alias("day")).agg(
        F.count(F.lit(1)).alias("hours"),
        F.min(t).alias("min_temp"),
        F.max(t).alias("max_temp"),
        F.avg(t).alias("avg_temp"),
        F.sum(valid(P_PRECIP)).alias("total_precip"),
        F.avg(valid(P_HUMIDITY)).alias("avg_humidity"),
        F.max(valid(P_WIND)).alias("max_wind"),
        F.mode(symbol, deterministic=True).alias("main_condition"),
    )


def monthly_climate(provider_rows: DataFrame, location_parameters: DataFrame) -> DataFrame:
    """Per country and month: mean temperature, rain total and hours, mean humidity and pressure."""
    obs = locate(observations(provider_rows), location_parameters)
    p = valid(P_PRECIP)
    return obs.groupBy("country", utc_month("validdate").alias("month")).agg(
        F.count(F.lit(1)).alias("observations"),
        F.avg(valid(P_TEMP)).alias("avg_temp"),
        F.sum(p).alias("total_precip"),
        F.count(F.when(p > 0, F.lit(1))).alias("rain_hours"),
        F.avg(valid(P_HUMIDITY)).alias("avg_humidity"),
        F.avg(valid(P_PRESSURE)).alias("avg_pressure"),
    )


def condition_frequency(
    provider_rows: DataFrame, location_parameters: DataFrame, weather_conditions: DataFrame
) -> DataFrame:
    """How often each condition occurs per country and month, with its share."""
    obs = locate(observations(provider_rows), location_parameters)
    codes = weather_conditions.select(F.col("id").alias("__code"), F.col("condition_description").alias("condition"))
    # The code table is bounded by the symbol catalogue (well under 200 rows).
    named = obs.join(codes, obs[P_SYMBOL] == codes["__code"].cast("double"), "left")
    counts = named.groupBy("country", utc_month("validdate").alias("month"), "condition").agg(
        F.count(F.lit(1)).alias("observations")
    )
    per_month = Window.partitionBy("country", "month")
    return counts.withColumn("share", F.col("observations") / F.sum("observations").over(per_month))


def precip_rollup(provider_rows: DataFrame, location_parameters: DataFrame) -> DataFrame:
    """Rain per (country, month), per country and in total, in one grouping-sets result."""
    obs = locate(observations(provider_rows), location_parameters).withColumn("month", utc_month("validdate"))
    rolled = obs.rollup("country", "month").agg(
        F.grouping_id().alias("__gid"),
        F.sum(valid(P_PRECIP)).alias("total_precip"),
        F.count(F.lit(1)).alias("observations"),
    )
    level = F.when(F.col("__gid") == 0, "month").when(F.col("__gid") == 1, "country").otherwise("total")
    return rolled.select(level.alias("level"), "country", "month", "total_precip", "observations")


def temperature_quantiles(
    provider_rows: DataFrame, location_parameters: DataFrame, accuracy: int = 10000
) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile of valid temperature per country.

    ``percentile_approx`` merges mergeable sketches, so a country holding most
    rows is still aggregated map-side; its rank error is at most n / accuracy.
    """
    obs = locate(observations(provider_rows), location_parameters)
    t = valid(P_TEMP)
    q = F.percentile_approx(t, [0.05, 0.5, 0.95], accuracy)
    agg = obs.where(t.isNotNull()).groupBy("country").agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
    return agg.select(
        "country", "n", F.col("__q")[0].alias("p05"), F.col("__q")[1].alias("p50"), F.col("__q")[2].alias("p95")
    )


def approx_reporting_locations(provider_rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct coordinate pairs delivering data per UTC day (HyperLogLog++)."""
    # Adding 0.0 turns -0.0 into 0.0 so both spellings hash alike.
    pair = F.struct((F.col("lat") + F.lit(0.0)).alias("lat"), (F.col("lon") + F.lit(0.0)).alias("lon"))
    return provider_rows.groupBy(utc_day("validdate").alias("day")).agg(
        F.approx_count_distinct(pair, rsd).cast("bigint").alias("locations")
    )


def diurnal_profile(provider_rows: DataFrame, location_parameters: DataFrame) -> DataFrame:
    """Mean temperature and humidity per country and UTC hour of day."""
    obs = locate(observations(provider_rows), location_parameters)
    return obs.groupBy("country", F.hour("validdate").alias("hour")).agg(
        F.avg(valid(P_TEMP)).alias("avg_temp"),
        F.avg(valid(P_HUMIDITY)).alias("avg_humidity"),
        F.count(F.lit(1)).alias("observations"),
    )


def degree_days(provider_rows: DataFrame) -> DataFrame:
    """Heating and cooling degree days (base 18 C) per location and day with enough hours."""
    obs = observations(provider_rows)
    t = valid(P_TEMP)
    daily = obs.groupBy("lat", "lon", utc_day("validdate").alias("day")).agg(
        F.count(t).cast("int").alias("hours"), F.avg(t).alias("mean_temp")
    )
    base = F.lit(DEGREE_DAY_BASE_C)
    return daily.where(F.col("hours") >= DEGREE_DAY_MIN_HOURS).select(
        "lat",
        "lon",
        "day",
        "hours",
        "mean_temp",
        F.greatest(F.lit(0.0), base - F.col("mean_temp")).alias("heating"),
        F.greatest(F.lit(0.0), F.col("mean_temp") - base).alias("cooling"),
    )


def daily_extremes_topk(provider_rows: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` hottest coordinate pairs of each day by their highest hourly temperature."""
    obs = observations(provider_rows)
    peaks = (
        obs.groupBy("lat", "lon", utc_day("validdate").alias("day"))
        .agg(F.max(valid(P_TEMP)).alias("max_temp"))
        .where(F.col("max_temp").isNotNull())
    )
    w = Window.partitionBy("day").orderBy(F.col("max_temp").desc(), F.col("lat").asc(), F.col("lon").asc())
    ranked = peaks.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("day", "rank", "lat", "lon", "max_temp")


def late_arrivals(provider_rows: DataFrame) -> DataFrame:
    """Per UTC day of validdate: rows, late rows (over 24 h), their share and the worst delay."""
    delay = hours_between("received_at", "validdate")
    agg = provider_rows.groupBy(utc_day("validdate").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(delay > LATE_AFTER_HOURS, F.lit(1))).alias("late_rows"),
        F.max(delay).alias("max_delay_hours"),
    )
    return agg.select("day", "rows", "late_rows", (F.col("late_rows") / F.col("rows")).alias("late_share"), "max_delay_hours")


def delivery_skew(provider_rows: DataFrame, top: int = 10) -> DataFrame:
    """The coordinate pairs with most landed rows (copies included) and their share."""
    per_pair = provider_rows.groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("rows"))
    order = [F.col("rows").desc(), F.col("lat").asc(), F.col("lon").asc()]
    # orderBy + limit plans as a per-partition top-k merged once.
    leaders = per_pair.orderBy(*order).limit(top)
    total = provider_rows.select(F.count(F.lit(1))).scalar()
    return leaders.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "lat",
        "lon",
        "rows",
        (F.col("rows") / total).alias("share"),
    )


def coverage_by_location_day(provider_rows: DataFrame, location_parameters: DataFrame) -> DataFrame:
    """Share of the 24 hours of each day delivered, per active coordinate pair."""
    coords = active_coordinates(location_parameters)
    hours = provider_rows.select("lat", "lon", "validdate").distinct()
    joined = hours.join(coords, (hours["lat"] == coords["latitude"]) & (hours["lon"] == coords["longitude"]), "inner")
    daily = joined.groupBy("latitude", "longitude", utc_day("validdate").alias("day")).agg(
        F.count(F.lit(1)).cast("int").alias("hours")
    )
    return daily.withColumn("coverage", F.col("hours") / F.lit(24.0))


def orphan_observations(provider_rows: DataFrame, location_parameters: DataFrame) -> DataFrame:
    """Delivered coordinate pairs no configured location has, with rows and first/last hour."""
    per_pair = provider_rows.groupBy("lat", "lon").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("validdate").alias("first_hour"),
        F.max("validdate").alias("last_hour"),
    )
    coords = location_parameters.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "latitude", "longitude"
    )
    cond = (per_pair["lat"] == coords["latitude"]) & (per_pair["lon"] == coords["longitude"])
    return per_pair.join(coords, cond, "left_anti")


def temperature_anomaly(provider_rows: DataFrame) -> DataFrame:
    """Deviation of each valid temperature from its location's month x hour-of-day mean."""
    obs = observations(provider_rows).withColumn("temperature", valid(P_TEMP)).where(F.col("temperature").isNotNull())
    obs = obs.withColumn("__month", F.month(utc_day("validdate"))).withColumn("__hour", F.hour("validdate"))
    keys = ["lat", "lon", "__month", "__hour"]
    clim = obs.groupBy(*keys).agg(F.avg("temperature").alias("__mean"), F.count(F.lit(1)).alias("peers"))
    joined = obs.join(clim, keys, "inner")
    return joined.select(
        "lat", "lon", "validdate", "temperature", (F.col("temperature") - F.col("__mean")).alias("anomaly"), "peers"
    )


def measure_outliers(provider_rows: DataFrame, sigmas: float = OUTLIER_SIGMAS) -> DataFrame:
    """Readings more than ``sigmas`` population standard deviations from their location's mean."""
    obs = observations(provider_rows)
    stack = ", ".join(f"'{name}', `{col}`" for name, col in OUTLIER_MEASURES)
    long = obs.select(
        "lat", "lon", "validdate", F.expr(f"stack({len(OUTLIER_MEASURES)}, {stack}) as (measure, value)")
    ).where(valid("value").isNotNull())
    stats = long.groupBy("lat", "lon", "measure").agg(
        F.avg("value").alias("__mean"), F.stddev_pop("value").alias("__sd")
    ).where(F.col("__sd") > 0)
    joined = long.join(stats, ["lat", "lon", "measure"], "inner")
    z = (F.col("value") - F.col("__mean")) / F.col("__sd")
    return joined.where(F.abs(F.col("value") - F.col("__mean")) > F.lit(sigmas) * F.col("__sd")).select(
        "lat", "lon", "validdate", "measure", "value", z.alias("z")
    )
