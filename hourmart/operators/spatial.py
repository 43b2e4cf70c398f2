"""Spatial operators: nearest configured location and near-duplicate clusters.

Neither operator compares every point with every other.  Points are placed on
the unit sphere as 3-D vectors and bucketed into cubic cells of side ``s``.
Two points whose straight-line (chord) distance is at most ``s`` lie in the
same or adjacent cells, so a join on the 27 neighbouring cells finds every
such pair exactly.  Great-circle distance grows with chord distance, so a
radius in kilometres converts to a chord length and back without error, and
the cell grid has no seam at the date line and no pinch at the poles.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourmart.functions.geo import EARTH_RADIUS_KM, haversine_km

# Nearest-location search: chord cell sizes tried in turn (the last covers the sphere).
NEAREST_LEVELS = (0.005, 0.02, 0.08, 0.32, 0.64, 1.28, 2.5)
# Link distance of location_near_duplicates.
NEAR_DUPLICATE_KM = 1.0


def chord_for_km(km: float) -> float:
    """Chord length on the unit sphere of a great-circle distance in km."""
    return 2.0 * math.sin(min(km / EARTH_RADIUS_KM, math.pi) / 2.0)


def _xyz(lat: Column, lon: Column) -> list[Column]:
    phi, lam = F.radians(lat), F.radians(lon)
    return [F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi)]


def with_cells(df: DataFrame, lat: str, lon: str, size: float, prefix: str) -> DataFrame:
    """Add the integer cell coordinates of each point for a cell side of ``size``."""
    x, y, z = _xyz(F.col(lat), F.col(lon))
    return df.select(
        "*",
        F.floor(x / size).alias(f"{prefix}cx"),
        F.floor(y / size).alias(f"{prefix}cy"),
        F.floor(z / size).alias(f"{prefix}cz"),
    )


def neighbour_cells(df: DataFrame, prefix: str) -> DataFrame:
    """Replicate each point to the 27 cells around its own (itself included)."""
    offsets = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    return (
        df.withColumn("__dx", F.explode(offsets))
        .withColumn("__dy", F.explode(offsets))
        .withColumn("__dz", F.explode(offsets))
        .withColumn(f"{prefix}cx", F.col(f"{prefix}cx") + F.col("__dx"))
        .withColumn(f"{prefix}cy", F.col(f"{prefix}cy") + F.col("__dy"))
        .withColumn(f"{prefix}cz", F.col(f"{prefix}cz") + F.col("__dz"))
        .drop("__dx", "__dy", "__dz")
    )


def _chord(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    a, b = _xyz(lat1, lon1), _xyz(lat2, lon2)
    return F.sqrt(sum(((p - q) * (p - q) for p, q in zip(a, b, strict=True)), F.lit(0.0)))


def nearest_location(provider_rows: DataFrame, location_parameters: DataFrame, levels=NEAREST_LEVELS) -> DataFrame:
    """Nearest configured location (any active value) of every unconfigured delivered coordinate pair.

    Ties go to the smallest id.  The search runs level by level: at cell side
    ``s`` a point's 27 neighbouring cells contain every location within chord
    ``s``, so when the best candidate found is within ``s`` it is the exact
    nearest.  Points not settled at a level move on to a coarser one; the
    last level spans the whole sphere.  Each level's results are
    checkpointed into the session's checkpoint folder, which cuts the lineage
    between levels.
    """
    candidates = location_parameters.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        F.col("id").cast("bigint").alias("id"), "latitude", "longitude"
    )
    pairs = provider_rows.select("lat", "lon").distinct()
    orphans = pairs.join(
        candidates, (pairs["lat"] == candidates["latitude"]) & (pairs["lon"] == candidates["longitude"]), "left_anti"
    )
    settled_parts = []
    pending = orphans
    for i, size in enumerate(levels):
        last = i == len(levels) - 1
        probe = neighbour_cells(with_cells(pending, "lat", "lon", size, "o_"), "o_")
        cells = with_cells(candidates, "latitude", "longitude", size, "c_")
        cond = (probe["o_cx"] == cells["c_cx"]) & (probe["o_cy"] == cells["c_cy"]) & (probe["o_cz"] == cells["c_cz"])
        found = probe.join(cells, cond, "inner").select(
            "lat",
            "lon",
            "id",
            _chord(F.col("lat"), F.col("lon"), F.col("latitude"), F.col("longitude")).alias("__chord"),
            haversine_km(F.col("lat"), F.col("lon"), F.col("latitude"), F.col("longitude")).alias("distance_km"),
        )
        best = (
            found.groupBy("lat", "lon")
            .agg(F.min_by(F.struct("distance_km", "id", "__chord"), F.struct("distance_km", "id")).alias("__b"))
            .select("lat", "lon", "__b.id", "__b.distance_km", "__b.__chord")
        )
        settled = best if last else best.where(F.col("__chord") <= F.lit(size) * (1 - 1e-9))
        settled = settled.select("lat", "lon", "id", "distance_km")
        if not last:
            # Checkpoint both sides so later levels do not recompute earlier ones.
            settled = settled.checkpoint()
            pending = pending.join(settled.select("lat", "lon"), ["lat", "lon"], "left_anti").checkpoint()
        settled_parts.append(settled)
        if not last and pending.isEmpty():
            break
    out = settled_parts[0]
    for part in settled_parts[1:]:
        out = out.unionByName(part)
    return out


def _edges(nodes: DataFrame, km: float) -> DataFrame:
    """Undirected links (a < b) between distinct coordinate nodes within ``km``."""
    size = chord_for_km(km) * (1 + 1e-9)
    cells = with_cells(nodes, "latitude", "longitude", size, "")
    probe = neighbour_cells(cells, "").select(
        F.col("node").alias("a"), F.col("latitude").alias("a_lat"), F.col("longitude").alias("a_lon"), "cx", "cy", "cz"
    )
    other = cells.select(F.col("node").alias("b"), F.col("latitude").alias("b_lat"), F.col("longitude").alias("b_lon"), "cx", "cy", "cz")
    joined = probe.join(other, ["cx", "cy", "cz"], "inner").where(F.col("a") < F.col("b"))
    close = haversine_km(F.col("a_lat"), F.col("a_lon"), F.col("b_lat"), F.col("b_lon")) <= F.lit(km)
    return joined.where(close).select("a", "b")


def connected_components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Smallest node id of each node's component (min-label propagation with pointer jumping).

    Every round joins the edges with the current labels, takes the smallest
    neighbouring label and then jumps each label to its own label's label, so
    long chains collapse in a logarithmic number of rounds.  Labels are
    checkpointed each round into the session's checkpoint folder, which cuts
    the lineage and lets a lost executor resume from the last round.
    """
    labels = nodes.select("node", F.col("node").alias("label"))
    edges = edges.checkpoint()
    both = edges.select(F.col("a").alias("src"), F.col("b").alias("dst")).unionByName(
        edges.select(F.col("b").alias("src"), F.col("a").alias("dst"))
    )
    while True:
        offered = both.join(labels.withColumnRenamed("node", "src"), "src").select(
            F.col("dst").alias("node"), F.col("label").alias("offer")
        )
        best = offered.groupBy("node").agg(F.min("offer").alias("offer"))
        stepped = labels.join(best, "node", "left").select(
            "node", F.least("label", F.coalesce("offer", "label")).alias("label")
        )
        parent = stepped.select(F.col("node").alias("label"), F.col("label").alias("grand"))
        jumped = stepped.join(parent, "label", "left").select(
            "node", F.least("label", F.coalesce("grand", "label")).alias("label")
        )
        jumped = jumped.checkpoint()
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "node").where(F.col("label") != F.col("old"))
        labels = jumped
        if changed.isEmpty():
            return labels


def location_near_duplicates(location_parameters: DataFrame, km: float = NEAR_DUPLICATE_KM) -> DataFrame:
    """Clusters of configured locations within ``km`` of each other, transitively.

    Locations at identical coordinates are linked by definition, so they are
    first collapsed to one node (named by their smallest id): a coordinate
    entered many times costs one node, not all pairs of its copies.  Output:
    every location in a cluster of two or more, with the cluster's smallest
    id and its member count.
    """
    located = location_parameters.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        F.col("id").cast("bigint").alias("id"), "latitude", "longitude"
    )
    nodes = located.groupBy("latitude", "longitude").agg(
        F.min("id").alias("node"), F.count(F.lit(1)).alias("members")
    )
    labels = connected_components(_edges(nodes, km), nodes.select("node"))
    tagged = nodes.join(labels, "node")
    sizes = tagged.groupBy("label").agg(F.sum("members").alias("size"))
    sized = tagged.join(sizes, "label")
    members = located.join(sized.select("latitude", "longitude", "label", "size"), ["latitude", "longitude"])
    return members.where(F.col("size") >= 2).select(
        "id", F.col("label").alias("cluster_id"), F.col("size").cast("int").alias("size")
    )
