"""Near-duplicate vectors: lattice hashing with E8 cells, verified by cosine."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from hashlib import blake2b
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourmart.llm.groups import components, in_blocks, joined_evenly, numbered, roots, whole_groups
from hourmart.llm.storage import stored

#: Hash tables, E8 lattices that make up a table's key, and neighbouring cells probed in each lattice.
TABLES, LATTICES, PROBES = 10, 2, 2
#: Lattice units per unit of the vectors: larger cells find more and compare more.
SCALE = 0.55
SEED = 8
#: Vectors compared in one block.
BLOCK_ROWS = 2048
UNIT = "unit binary"


def closest_points(x: np.ndarray) -> np.ndarray:
    """The E8 lattice point nearest to each row: the nearer one of D8 and D8 shifted by a half."""

    def even(x: np.ndarray) -> np.ndarray:
        """The nearest integer point with an even sum: the worst coordinate is rounded the other way if need be."""
        near = np.rint(x)
        rest = x - near
        worst, rows = np.abs(rest).argmax(1), np.flatnonzero(near.sum(1) % 2)
        near[rows, worst[rows]] += np.where(rest[rows, worst[rows]] >= 0, 1, -1)
        return near

    whole, half = even(x), even(x - 0.5) + 0.5
    return np.where(((x - whole) ** 2).sum(1, keepdims=True) <= ((x - half) ** 2).sum(1, keepdims=True), whole, half)


def neighbours() -> np.ndarray:
    """The 240 shortest vectors of E8: two entries of +-1, or eight of +-1/2 with an even number of minus signs."""
    rows = []
    for (i, j), (a, b) in product(combinations(range(8), 2), product((1, -1), repeat=2)):
        rows.append([a if k == i else b if k == j else 0 for k in range(8)])
    rows += [signs for signs in product((0.5, -0.5), repeat=8) if sum(s < 0 for s in signs) % 2 == 0]
    return np.array(rows)


def _units(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors at length 1 with a digest as their name; both null where a vector can't be compared."""
    for batch in batches:
        names, units = [], []
        for vector in batch.column(1):
            own = np.array([] if vector.as_py() is None else [np.nan if v is None else v for v in vector.as_py()], np.float64)
            largest = np.abs(own).max(initial=0.0)
            if not np.isfinite(own).all() or largest == 0:
                names.append(None)
                units.append(None)
                continue
            own = own / largest  # no overflow or underflow in the norm
            units.append((own / np.sqrt(own @ own)).tobytes())
            names.append(int.from_bytes(blake2b(units[-1], digest_size=8).digest(), "big", signed=True))
        yield pa.record_batch([batch.column(0), pa.array(names, pa.int64()), pa.array(units, pa.binary())], ["id", "node", "unit"])


def _stack(units: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(units.to_pylist()), np.float64).reshape(len(units), -1) if len(units) else np.zeros((0, 1))


def _cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The cell of each vector in each table, and the cells next to it that lie closest."""
    steps = neighbours()
    for batch in batches:
        nodes, sizes = batch.column("node").to_numpy(), np.array([len(u) for u in batch.column("unit").to_pylist()])
        for size in np.unique(sizes):  # vectors of other lengths never meet
            rows = np.flatnonzero(sizes == size)
            units = _stack(batch.column("unit").take(pa.array(rows)))
            random = np.random.default_rng(SEED)
            for table in range(TABLES):
                homes, others = [], []
                for _ in range(LATTICES):
                    x = units @ (random.normal(size=(units.shape[1], 8)) * SCALE)
                    home = closest_points(x)
                    near = np.argpartition(-((x - home) @ steps.T), PROBES, axis=1)[:, :PROBES]
                    homes.append(home)
                    others.append(home[:, None] + steps[near])
                keys = [np.concatenate(homes, 1)]
                for k in range(LATTICES):
                    keys += [np.concatenate([others[k][:, p] if j == k else homes[j] for j in range(LATTICES)], 1) for p in range(PROBES)]
                for number, key in enumerate(keys):
                    halves = np.ascontiguousarray((2 * key).astype(np.int64))
                    mixed = np.full(len(rows), table + 1000 * int(size), np.uint64)
                    for column in halves.T:
                        mixed = (mixed ^ column.view(np.uint64) if column.flags.c_contiguous else mixed ^ np.ascontiguousarray(column).view(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
                        mixed ^= mixed >> np.uint64(29)
                    yield pa.record_batch([pa.array(mixed.view(np.int64)), pa.array(nodes[rows]), pa.array(np.full(len(rows), number == 0))], ["cell", "node", "home"])


def _links(batches: Iterable[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """For each linked vector of a block, one link to the first of its part of the block."""
    key = ["cell", "left", "right"]
    for table in whole_groups(batches, key):
        group, nodes = numbered(table, key), table["node"].to_numpy()
        a, b = [], []
        begins = np.flatnonzero(np.diff(group, prepend=-1))
        for begin, end in zip(begins.tolist(), [*begins[1:].tolist(), len(group)], strict=True):
            units = _stack(table["unit"].slice(begin, end - begin))
            x, y = np.nonzero(np.triu(units @ units.T >= least, 1))
            a.append(x + begin)
            b.append(y + begin)
        root = roots(np.concatenate(a), np.concatenate(b), len(nodes))
        linked = np.flatnonzero(nodes != nodes[root])
        yield pa.record_batch([pa.array(nodes[linked]), pa.array(nodes[root[linked]])], ["a", "b"])


def _counted(batches: Iterable[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """How many vectors each one is linked to, within blocks of components."""
    key = ["root", "left", "right"]
    for table in whole_groups(batches, key):
        group, copies = numbered(table, key), table["copies"].to_numpy()
        part, left, right = (table[k].to_numpy() for k in ("part", "left", "right"))
        found = np.zeros(len(group), np.int64)
        begins = np.flatnonzero(np.diff(group, prepend=-1))
        for begin, end in zip(begins.tolist(), [*begins[1:].tolist(), len(group)], strict=True):
            units, own = _stack(table["unit"].slice(begin, end - begin)), slice(begin, end)
            near = units @ units.T >= least
            near[np.diag_indices(len(units))] = False
            if left[begin] != right[begin]:  # two parts: only what lies between them
                near &= part[own, None] != part[None, own]
            found[own] = near @ copies[own]
        yield pa.record_batch([table["node"].combine_chunks(), pa.array(found)], ["node", "links"])


def near_duplicates(vectors: DataFrame, least: float, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``id``, ``n_links`` and ``component`` of every vector, linked at a cosine of ``least`` or more.

    Random projections, decoded to the nearest point of the E8 lattice, hash
    each vector into a cell of several tables; it also looks into the cells
    next to its own.  Vectors that share a cell are compared by cosine in double
    precision.  ``component`` is the smallest id reached by links found.  Then
    all vectors of a component are compared, so ``n_links`` (other vectors
    linked directly) is exact within it.  Copies count as one in all comparisons
    and are counted at the end.  A vector that is null, empty, zero or has null
    or non-finite entries links with nothing.
    """
    id_kind = vectors.schema[id_column].dataType.simpleString()
    rows = stored(vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector")).mapInArrow(_units, f"id {id_kind}, node bigint, {UNIT}"), "vectors")
    valid = rows.where("node is not null")
    distinct = stored(valid.groupBy("node").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"), F.first("unit").alias("unit")), "units")
    cells = stored(distinct.select("node", "unit").mapInArrow(_cells, "cell bigint, node bigint, home boolean"), "cells")
    shared = cells.groupBy("cell").agg(F.count(F.lit(1)).alias("held"), F.max("home").alias("used")).where("held > 1 and used").select("cell")
    met = cells.join(shared, "cell").select("cell", "node").join(distinct.select("node", "unit"), "node")
    stars = components(in_blocks(met, ["cell"], "node", BLOCK_ROWS).mapInArrow(partial(_links, least=least), "a bigint, b bigint"))
    member = stored(stars.unionByName(stars.select(F.col("root").alias("node"), "root").distinct()).join(distinct, "node"), "members")
    blocks = in_blocks(member.select("root", "node", "copies", "unit"), ["root"], "node", BLOCK_ROWS)
    links = blocks.mapInArrow(partial(_counted, least=least), "node bigint, links bigint").groupBy("node").agg(F.sum("links").alias("links"))
    smallest = member.groupBy("root").agg(F.min("first").alias("component"), F.count(F.lit(1)).alias("members"))
    linked = joined_evenly(member, smallest, ["root"], "members").join(links, "node").select("node", "links", "component")
    named = distinct.select("node", "first", "copies").join(linked, "node", "left")
    named = named.select("node", "copies", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component"))
    found = joined_evenly(valid.select("id", "node"), stored(named, "named"), ["node"], "copies").select("id", "n_links", "component")
    alone = rows.where("node is null").select("id", F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("component"))
    return found.unionByName(alone)
