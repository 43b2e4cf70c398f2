"""Every version of a location-hour, with the time during which it was the current one.

A delivery that changes nothing opens no version, so the versions of a key
tell all that was ever known about it, and a past report can be repeated from
them (:func:`versions_at`).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourmart.functions.measures import PROVIDER_KEYS, ntz

VERSION_COLUMNS = ["version", "known_from", "known_to"]


def observation_versions(deliveries: DataFrame, moment: str = "received_at") -> DataFrame:
    """The distinct successive states of each (lat, lon, validdate) among its deliveries.

    A delivery opens a version when any measure differs from the delivery just
    before it, in order of ``moment`` (NULL equals NULL).  Exact copies follow
    their original and open nothing.  ``known_to`` is NULL for the last
    version.  All windows share one partitioning and order, so the deliveries
    are shuffled once; a partition is one key's deliveries.
    """
    measures = [c for c in deliveries.columns if c not in (*PROVIDER_KEYS, moment)]
    by_key = Window.partitionBy(*PROVIDER_KEYS).orderBy(moment)
    before = F.lag(F.struct(*measures)).over(by_key)
    changed = reduce(Column.__or__, [~F.col(c).eqNullSafe(F.col(f"__before.{c}")) for c in measures])
    opened = deliveries.withColumn("__before", before).where(F.col("__before").isNull() | changed)
    return opened.select(
        *PROVIDER_KEYS,
        F.row_number().over(by_key).cast("int").alias("version"),
        F.col(moment).alias("known_from"),
        F.lead(moment).over(by_key).alias("known_to"),
        *measures,
    )


def versions_at(versions: DataFrame, moment: str) -> DataFrame:
    """What was known at ``moment`` ('yyyy-MM-dd HH:mm:ss'): one row per key that had been delivered."""
    current = (F.col("known_from") <= ntz(moment)) & (F.col("known_to").isNull() | (F.col("known_to") > ntz(moment)))
    return versions.where(current).drop(*VERSION_COLUMNS)


def as_deliveries(versions: DataFrame) -> DataFrame:
    """Versions in the shape of deliveries, so that later ones can be compared with them."""
    return versions.withColumnRenamed("known_from", "received_at").drop("version", "known_to")
