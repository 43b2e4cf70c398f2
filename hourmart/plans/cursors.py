"""What a store remembers about its locations, so that a run reads only what is new.

A mark is the latest stored hour of a coordinate pair.  A cursor says which
deliveries of a pair were dealt with.  Both hold one row per pair and are read
instead of the history and the landing archive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourmart.operators import config as cfg
from hourmart.sources import schemas
from hourmart.sources.store import Store, path_exists

LOCATION_MARKS = ("pstaging", "location_marks")
PAIR = ["latitude", "longitude"]


# -- marks --------------------------------------------------------------------------
def _latest(rows: DataFrame, hour: str) -> DataFrame:
    return rows.groupBy(*PAIR).agg(F.max(hour).alias("high_water_mark"))


def _kept(store: Store) -> bool:
    """Whether marks are stored; a write that stopped halfway leaves no ``_SUCCESS``."""
    return path_exists(store.spark, f"{store.path(*LOCATION_MARKS)}/_SUCCESS") and store.has_rows(*LOCATION_MARKS)


def location_marks(store: Store, history: tuple[str, str]) -> DataFrame:
    """The latest stored hour of every coordinate pair in the history table.

    The first call reads the history and stores the marks; from then on every
    load raises them (:func:`raise_marks`) and no call reads the history.
    """
    if not _kept(store):
        rows = store.read(*history)
        if rows is None:
            return store.spark.createDataFrame([], schemas.LOCATION_MARKS)
        store.replace(*LOCATION_MARKS, _latest(rows, "validdate"))
    return store.spark.read.schema(schemas.LOCATION_MARKS).parquet(store.path(*LOCATION_MARKS))


def raise_marks(store: Store, batch: DataFrame) -> None:
    """Raise the marks to the hours of a batch that the history has taken in, where marks are stored."""
    if _kept(store):
        loaded = _latest(batch, "validdate").unionByName(store.read(*LOCATION_MARKS))
        marks, side = store.materialize(_latest(loaded, "high_water_mark"), "location-marks")
        store.replace(*LOCATION_MARKS, marks)
        store.release(side)


def forget_marks(store: Store) -> None:
    """Call it before hours leave the history: the marks are then taken from the history again."""
    if store.exists(*LOCATION_MARKS):
        store.truncate(*LOCATION_MARKS, schemas.LOCATION_MARKS)


# -- cursors ------------------------------------------------------------------------
def active_cursors(store: Store, table: tuple[str, str], location_parameters: DataFrame) -> DataFrame:
    """``lat``, ``lon``, ``taken`` and ``up_to`` of each active coordinate pair.

    Deliveries received by ``taken`` for hours until ``up_to`` were dealt with.
    A NULL ``up_to`` stands for all hours; both are NULL for a new pair.
    """
    pairs, stored = cfg.active_coordinates(location_parameters), store.read(*table)
    if stored is None:
        stored = store.spark.createDataFrame([], schemas.CURSORS)
    return pairs.join(store.strip(stored), PAIR, "left").select(F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), "taken", "up_to")


def landed_since(landed: DataFrame, cursors: DataFrame) -> DataFrame:
    """The deliveries at the pairs of ``cursors`` that are not dealt with yet.

    The oldest cursor is a pushed-down filter on the landed files; only pairs
    without a cursor read the whole archive.
    """
    oldest, first_hour, without = cursors.agg(F.min("taken"), F.min("up_to"), F.count_if(F.col("taken").isNull())).first()
    found = landed.limit(0)
    if oldest is not None:
        recent = F.col("received_at") > F.lit(str(oldest)).cast("timestamp_ntz")
        if first_hour is not None:
            recent |= F.col("validdate") > F.lit(str(first_hour)).cast("timestamp_ntz")
        met = landed.where(recent).join(cursors, ["lat", "lon"])
        found = met.where("received_at > taken or validdate > up_to").select(*landed.columns)
    if without:
        new = landed.join(cursors.where("taken is null").select("lat", "lon"), ["lat", "lon"], "left_semi")
        found = new if oldest is None else found.unionByName(new)
    return found


def move_cursors(store: Store, table: tuple[str, str], cursors: DataFrame, taken: Column, up_to: Column | None = None) -> None:
    """Move cursors on; they never go back.  The last step of a run, so that a failed run is repeated whole."""
    hour = F.col("up_to") if up_to is None else F.greatest("up_to", up_to)
    moved = cursors.select(F.col("lat").alias("latitude"), F.col("lon").alias("longitude"), F.greatest("taken", taken).alias("taken"), hour.alias("up_to"))
    store.merge_buckets(*table, moved, PAIR, "cursors")
