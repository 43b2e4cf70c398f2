"""Country profiles of any period from small summaries stored per country and day.

A day's summary holds an exact count and two mergeable sketches: one of the
temperatures (KLL, for percentiles) and one of the reporting locations (HLL,
for their number).  A longer period merges the summaries of its days, so the
observations are read once however many periods are asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourmart.functions.measures import P_TEMP, utc_day, valid
from hourmart.operators.analytics import locate

#: A percentile's rank is off by about 0.4% of all values at this size.
RANK_ITEMS = 800
#: Registers of the location sketch, as a power of two: about 0.8% error.
REGISTER_BITS = 14
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def country_day_summaries(observations: DataFrame, location_parameters: DataFrame) -> DataFrame:
    """One summary per country and UTC day of the newest observations.

    Observations at coordinates that no configured location has are left out;
    locations without a country form one group.
    """
    located = locate(observations, location_parameters).select(
        "country", utc_day("validdate").alias("day"), valid(P_TEMP).alias("temperature"), F.xxhash64("lat", "lon").alias("site")
    )
    return located.groupBy("country", "day").agg(
        F.count("temperature").alias("n"),
        F.kll_sketch_agg_double("temperature", RANK_ITEMS).alias("temperatures"),
        F.hll_sketch_agg("site", REGISTER_BITS).alias("sites"),
    )


def trailing_profiles(summaries: DataFrame, days: int = 30) -> DataFrame:
    """Temperature percentiles and reporting locations of the ``days`` days that end with each summarised day."""
    own_day = F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    spread = summaries.select("*", own_day.alias("later")).withColumn("period_end", F.date_add("day", F.col("later")))
    merged = spread.groupBy("country", "period_end").agg(
        F.min("later").alias("nearest"),
        F.sum("n").alias("n"),
        F.hll_sketch_estimate(F.hll_union_agg("sites")).alias("locations"),
        F.kll_merge_agg_double(F.when(F.col("n") > 0, F.col("temperatures")), RANK_ITEMS).alias("temperatures"),
    )
    ranks = [
        F.when(F.col("n") > 0, F.kll_sketch_get_quantile_double("temperatures", F.lit(q))).alias(name)
        for name, q in QUANTILES.items()
    ]
    # A period counts only where the country has observations on its last day.
    return merged.where("nearest = 0").select("country", F.col("period_end").alias("day"), "n", "locations", *ranks)
