"""Spatial operators against brute force on made-up coordinates."""

from __future__ import annotations

import datetime as dt
import math

from hourmart.operators import spatial

# Made-up locations: near the date line, near a pole, a chain of sites a bit
# under one kilometre apart, two sites at identical coordinates and a loner.
LOCATIONS = [
    (1, 10.0, 179.999), (2, 10.0, -179.999), (3, 89.99, 0.0), (4, 89.99, 120.0),
    (5, 40.0, 10.0), (6, 40.008, 10.0), (7, 40.016, 10.0), (8, 40.024, 10.0),
    (9, -20.0, 30.0), (10, -20.0, 30.0), (11, 0.0, 0.0), (12, None, 5.0),
]
DELIVERED = [(10.001, 179.9995), (89.995, 60.0), (40.03, 10.001), (-19.5, 30.2), (5.0, 5.0), (-60.0, -100.0)]


def haversine(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dp, dl = p2 - p1, math.radians(b[1] - a[1])
    h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(1.0, h)))


def _frames(spark):
    locs = spark.createDataFrame(
        [(i, "c", "x", la, lo, "Yes") for i, la, lo in LOCATIONS],
        "id bigint, city string, country string, latitude double, longitude double, active string",
    )
    when = dt.datetime(2024, 1, 1)
    provider = spark.createDataFrame([(la, lo, when, when) for la, lo in DELIVERED], "lat double, lon double, validdate timestamp_ntz, received_at timestamp_ntz")
    return locs, provider


def test_nearest_location_matches_brute_force(spark):
    locs, provider = _frames(spark)
    got = {(r["lat"], r["lon"]): (r["id"], r["distance_km"]) for r in spatial.nearest_location(provider, locs).collect()}
    known = [(i, la, lo) for i, la, lo in LOCATIONS if la is not None]
    for point in DELIVERED:
        best = min(known, key=lambda c: (haversine(point, (c[1], c[2])), c[0]))
        gid, gdist = got[point]
        assert gid == best[0], point
        assert math.isclose(gdist, haversine(point, (best[1], best[2])), rel_tol=1e-9, abs_tol=1e-9)
    assert len(got) == len(DELIVERED)


def test_near_duplicate_clusters_match_union_find(spark):
    locs, _ = _frames(spark)
    got = {r["id"]: (r["cluster_id"], r["size"]) for r in spatial.location_near_duplicates(locs).collect()}
    known = [(i, la, lo) for i, la, lo in LOCATIONS if la is not None]
    parent = {i: i for i, _, _ in known}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in known:
        for b in known:
            if a[0] < b[0] and haversine((a[1], a[2]), (b[1], b[2])) <= 1.0:
                parent[find(b[0])] = find(a[0])
    groups: dict[int, list[int]] = {}
    for i, _, _ in known:
        groups.setdefault(find(i), []).append(i)
    expected = {i: (min(g), len(g)) for g in groups.values() if len(g) >= 2 for i in g}
    assert got == expected
    assert got[8] == (5, 4) and got[10] == (9, 2)
