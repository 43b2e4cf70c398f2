"""Near-duplicate vectors against brute force."""

from __future__ import annotations

from itertools import product

import numpy as np

from hourmart.llm import groups, lattice


def test_closest_points_are_the_closest():
    x = np.random.default_rng(0).normal(size=(200, 8)) * 2
    near = lattice.closest_points(x)
    assert ((near % 1 == 0).all(1) | (near % 1 == 0.5).all(1)).all() and (near.sum(1) % 2 == 0).all()
    steps = lattice.neighbours()
    assert len(steps) == 240 and np.allclose((steps**2).sum(1), 2)
    own = ((x - near) ** 2).sum(1)
    assert (own[:, None] <= ((x[:, None] - near[:, None] - steps) ** 2).sum(2) + 1e-9).all()


def test_links_equal_brute_force(spark):
    random = np.random.default_rng(1)
    centres = random.normal(size=(40, 32))
    vectors = [centres[k % 40] + random.normal(size=32) * (0.05 if k % 3 else 3) for k in range(400)]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(1000 + k, vectors[0].tolist()) for k in range(30)]
    odd = [None, [], [0.0] * 32, [float("nan")] + [1.0] * 31, [None] + [1.0] * 31, [float("inf")] * 32, [1.0, 2.0]]
    rows += [(2000 + k, v) for k, v in enumerate(odd)]
    found = {r["id"]: r for r in lattice.near_duplicates(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), 0.9).collect()}
    assert len(found) == len(rows)
    matrix = np.array([v for _, v in rows[:430]])
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    near = matrix @ matrix.T >= 0.9
    links = near.sum(1) - 1
    own = np.array([found[k]["n_links"] for k, _ in rows[:430]])
    assert (own <= links).all() and own.sum() >= 0.97 * links.sum()
    assert all(found[2000 + k]["n_links"] == 0 and found[2000 + k]["component"] == 2000 + k for k in range(len(odd)))


def test_components_of_chains_stars_and_rings(spark):
    links = [(k, k + 1) for k in range(100, 140)] + [(7, 300 + k) for k in range(50)] + [(500, 501), (501, 502), (502, 500), (900, 900)]
    found = {r["node"]: r["root"] for r in groups.components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {k: 100 for k in range(101, 141)} | {300 + k: 7 for k in range(50)} | {501: 500, 502: 500}


def test_large_groups_meet_in_blocks(spark):
    rows = spark.createDataFrame([(1, k) for k in range(50)] + [(2, 99), (3, 7), (3, 8)], "key int, node bigint")
    blocks: dict = {}
    for r in groups.in_blocks(rows, ["key"], "node", 10).collect():
        blocks.setdefault((r["key"], r["left"], r["right"]), set()).add(r["node"])
    met = {pair for (key, _, _), nodes in blocks.items() if key == 1 for pair in product(nodes, nodes)}
    assert met == set(product(range(50), range(50))) and {7, 8} in blocks.values() and {99} not in blocks.values()
