"""Newest row per key.

``row_number() == 1`` over a window partitioned by the key lets Spark plan a
*partial* WindowGroupLimit before the shuffle: every map task keeps only its
newest row per key, so a key delivered dozens of times (or a group of copies
holding a large share of all rows) shrinks to one row per map task before it
crosses the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourmart.functions.measures import PROVIDER_KEYS


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str | Column | Sequence[str | Column],
    tiebreak: Sequence[str | Column] = (),
) -> DataFrame:
    """Keep, for every key, the row with the greatest ``order_by`` value(s).

    ``tiebreak`` columns (descending) make the choice deterministic when two
    different rows share the greatest ordering value.
    """
    if isinstance(order_by, (str, Column)):
        order_by = [order_by]
    order = [F.col(c).desc() if isinstance(c, str) else c.desc() for c in order_by]
    order += [F.col(c).desc() if isinstance(c, str) else c.desc() for c in tiebreak]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") == 1).drop("__rank")


def latest_provider_rows(provider_rows: DataFrame) -> DataFrame:
    """One row per (lat, lon, validdate): the delivery with the greatest received_at."""
    return latest_per_key(provider_rows, PROVIDER_KEYS, "received_at")


def by_time(df: DataFrame, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """The rows in ranges of ``validdate``, with a column ``__share`` that splits each hour by location.

    Grouping by both and further columns then needs no second shuffle, nor
    does a write by day.
    """
    return df.withColumn("__share", F.pmod(F.xxhash64(lat, lon), F.lit(64))).repartitionByRange("validdate", "__share")


def latest_by_time(
    df: DataFrame,
    order_by: str | Column | Sequence[str | Column],
    tiebreak: Sequence[str | Column] = (),
) -> DataFrame:
    """One row per (lat, lon, validdate), left in ranges of ``validdate``.

    A table partitioned by time can be written from it as it is: one shuffle
    serves both the choice and the write.
    """
    return latest_per_key(by_time(df), ["validdate", "__share", "lat", "lon"], order_by, tiebreak).drop("__share")


def row_hash(df: DataFrame) -> Column:
    """A stable hash of every column, used to break ties between different rows."""
    return F.xxhash64(*[F.col(c) for c in df.columns])
