"""Former states of configured locations, and the state that each observation belongs to.

An edit keeps the values that a location had until then.  Together with the
current configuration, the edits give every version of a location with the
time during which it held, so that observations of a place that was moved or
renamed later keep the place as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourmart.functions.keys import CODE, COORDINATE, TIMESTAMP, surrogate_key

#: What an edit can change.
PLACE = ["city", "country", "latitude", "longitude"]


def location_versions(location_parameters: DataFrame, location_edits: DataFrame) -> DataFrame:
    """One row per version of a location: its values, ``version`` and validity (NULL where open).

    A location that the configuration no longer has ends with its last edit.
    """
    edits = location_edits.select(F.col("location_id").alias("id"), *PLACE, F.col("edited_at").alias("valid_to"), "edit_id")
    current = location_parameters.select("id", *PLACE, F.lit(None).cast("timestamp_ntz").alias("valid_to"), F.lit(None).cast("bigint").alias("edit_id"))
    in_order = Window.partitionBy("id").orderBy(F.col("valid_to").asc_nulls_last(), F.col("edit_id").asc_nulls_last())
    found = edits.unionByName(current)
    return found.select(
        "id", F.row_number().over(in_order).cast("int").alias("version"), *PLACE, F.lag("valid_to").over(in_order).alias("valid_from"), "valid_to"
    )


def dim_location_versions(versions: DataFrame) -> DataFrame:
    """The location dimension with a row, and a key of its own, for each version."""
    key = surrogate_key(("id", CODE), ("version", CODE), ("latitude", COORDINATE), ("longitude", COORDINATE), ("valid_from", TIMESTAMP))
    return versions.select(key.alias("location_version_id"), "*")


def observed_places(observations: DataFrame, versions: DataFrame) -> DataFrame:
    """Each location-hour with the version of the place at its coordinates that held at that hour.

    If none held then, the one whose validity is nearest in time counts, since
    old coordinates are delivered for a while after a move.  Ties go to the
    highest location id, then to the latest version.  The columns of the
    version are NULL at coordinates that no version has.

    Versions are first collected per pair of coordinates, which a handful of
    locations share, so every observation meets one row and is never multiplied.
    """
    fields = [c for c in versions.columns if c not in ("latitude", "longitude")]
    placed = versions.where("latitude is not null and longitude is not null").groupBy("latitude", "longitude")
    held = placed.agg(F.collect_list(F.struct(*fields)).alias("held"))
    rows = observations.select("lat", "lon", "validdate")
    met = rows.join(held, (rows["lat"] == held["latitude"]) & (rows["lon"] == held["longitude"]), "left")

    def rank(v: F.Column) -> F.Column:
        """Valid at the hour first, then near in time."""
        hour, start, end = F.col("validdate"), v["valid_from"], v["valid_to"]
        inside = F.coalesce(hour >= start, F.lit(True)) & F.coalesce(hour < end, F.lit(True))
        early = F.when(hour < start, F.timestamp_diff("MICROSECOND", start, hour))
        late = F.when(hour >= end, F.timestamp_diff("MICROSECOND", hour, end))
        return F.struct(inside, F.coalesce(early, late, F.lit(0)), v["id"], v["version"], v.alias("v"))

    return met.withColumn("best", F.array_max(F.transform("held", rank)).getField("v")).select(
        "lat", "lon", "validdate", *[F.col(f"best.{c}").alias(c) for c in fields]
    )
