"""Whitening embeddings: principal components scaled to unit variance.

Vectors are put on a grid of whole numbers, so that equal ones can be grouped
and counted.  Sums and the covariance's products stay whole numbers as well;
their totals do not depend on how Spark splits the work.  Each distinct vector
is whitened once, weighted by its count, and joined back to its copies.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourmart.llm.storage import stored

#: Steps of the grid for each unit, and what is added so that common values are positive.
STEPS = 1024
SHIFT = 100_000
#: A larger entry is no embedding's; it counts as non-finite.
LARGEST = 1 << 14
#: Vectors that are multiplied at once; their products' sums stay exact in double precision.
BLOCK = 4096
LONG = range(-(2**63), 2**63)
WHITENED = T.StructType(
    [
        T.StructField("high", T.LongType()),
        T.StructField("low", T.LongType()),
        T.StructField("copies", T.LongType()),
        T.StructField("deviation", T.LongType()),
        T.StructField("whitened", T.ArrayType(T.DoubleType())),
    ]
)


def on_grid(vector: str) -> F.Column:
    """The entries as whole numbers; null for a vector that is null or holds a null or non-finite entry."""
    entries = F.col(f"`{vector}`").cast("array<double>")
    odd = F.exists(entries, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) > LARGEST))
    return F.when(~odd, F.transform(entries, lambda c: F.floor(STEPS * c) + SHIFT))


def _vectors(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """The distinct vectors of a batch as matrices of whole numbers, with their counts and first row."""
    lists = batch.column("x")
    dimensions = len(lists[0]) if len(lists) else 0
    matrix = lists.flatten().to_numpy().reshape(len(lists), dimensions)
    for a in range(0, len(matrix), BLOCK):
        yield matrix[a : a + BLOCK], batch.column("copies").to_numpy()[a : a + BLOCK], a


def _entries(totals: np.ndarray | int) -> Iterator[pa.RecordBatch]:
    """A flat array of totals as rows that Spark can add up."""
    if isinstance(totals, np.ndarray):
        yield pa.record_batch([pa.array(np.arange(totals.size)), pa.array(totals.reshape(-1))], ["k", "total"])


def _sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = 0
    for batch in batches:
        for x, copies, _ in _vectors(batch):
            totals = totals + copies @ x
    yield from _entries(totals)


def _products(batches: Iterable[pa.RecordBatch], centre: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Sums of the products of every two dimensions, each counted from ``centre``."""
    totals = 0
    for batch in batches:
        for x, copies, _ in _vectors(batch):
            off = (x - centre).astype(np.float64)
            totals = totals + np.rint((off * copies[:, None]).T @ off).astype(np.int64)
    yield from _entries(totals)


def _totals(rows: DataFrame) -> list[int]:
    """The rows' totals by number: a row for each dimension, or each two."""
    return [r["total"] for r in rows.groupBy("k").agg(F.sum("total").alias("total")).orderBy("k").collect()]


def _whitened(batches: Iterable[pa.RecordBatch], n: int, sums: list[int], axes: np.ndarray, scales: np.ndarray) -> Iterator[pa.RecordBatch]:
    exact = np.array(sums, object)
    whole, rest = np.array([s // n for s in sums], np.int64), np.array([s % n / n for s in sums])
    largest = np.abs(np.array([s % n for s in sums], np.float64)).max(initial=0)
    for batch in batches:
        for x, _, a in _vectors(batch):
            off = (x - whole).astype(np.float64) - rest
            # The sum of squares is exact in 64 bits where it fits them, which doubles tell well enough.
            if (np.square(off * n).sum(1).max(initial=0) < 2**62) and largest < 2**62:
                deviation = np.square(n * (x - whole) - np.array([s % n for s in sums], np.int64)).sum(1).tolist()
            else:
                deviation = [d if (d := int(((n * v.astype(object) - exact) ** 2).sum())) in LONG else None for v in x]
            projected = off @ axes / scales
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * len(scales), pa.int32()), pa.array(projected.reshape(-1)))
            own = [batch.column(c).slice(a, len(x)) for c in ("high", "low", "copies")]
            yield pa.record_batch([*own, pa.array(deviation, pa.int64()), lists], WHITENED.names)


def _components(n: int, sums: list[int], products: list[int], centre: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, float]:
    """Unit eigenvectors (as columns) and eigenvalues of the covariance, largest first, and its trace."""
    off = np.array([s - n * int(c) for s, c in zip(sums, centre, strict=True)], object)
    scaled = n * np.array(products, object).reshape(len(sums), len(sums)) - np.outer(off, off)  # whole numbers: n * n * covariance
    covariance = np.array([[int(v) / (n * n) for v in row] for row in scaled], np.float64).reshape(scaled.shape)
    values, vectors = np.linalg.eigh(covariance)
    trace = float(np.trace(covariance))
    varied = values[::-1][:most] > trace * len(sums) * np.finfo(float).eps
    return vectors[:, ::-1][:, :most][:, varied], values[::-1][:most][varied], trace


def _identity_error(distinct: DataFrame, n: int, components: int) -> float:
    """How far the covariance of the whitened vectors is from the identity, at its worst entry."""
    z = [F.element_at("whitened", k + 1) for k in range(components)]
    pairs = [(i, j) for i in range(components) for j in range(i, components)]
    means = distinct.agg(*[(F.sum(F.col("copies") * c) / n).alias(f"m{k}") for k, c in enumerate(z)]).first()
    off = [c - F.lit(m) for c, m in zip(z, means, strict=True)]
    found = distinct.agg(*[(F.sum(F.col("copies") * off[i] * off[j]) / n).alias(f"c{i}_{j}") for i, j in pairs]).first()
    return max(abs(v - (i == j)) for v, (i, j) in zip(found, pairs, strict=True))


def whitened(vectors: DataFrame, vector_column: str = "embedding", components: int = 8) -> DataFrame:
    """Each vector in its largest principal components, every one scaled to variance 1.

    Returns a row for each vector and component: the input row as the struct
    ``row`` (so that column names can't clash), ``component`` (from 1),
    ``whitened``, ``explained`` (the component's share of all variance), ``n``
    (vectors fitted on), ``deviation`` (the sum of squares of n times the
    vector less the sum of all vectors; null where it exceeds 64 bits) and
    ``identity_error`` (how far the result's covariance is from the identity).

    Vectors that are null, or hold a null or non-finite entry (or one beyond
    ``LARGEST``), are left out, and so are those of another length than most (the longer, in a tie).
    Components without variance are left out too: equal vectors, a single one
    or an empty table give no rows.
    """
    x = on_grid(vector_column)
    row = F.struct(*[F.col(f"`{c}`") for c in vectors.columns]).alias("row")
    keyed = vectors.select(row, x.alias("x")).where("x is not null")
    keys = [F.xxhash64("x").alias("high"), F.xxhash64("x", F.lit(1)).alias("low")]
    counted = stored(keyed.groupBy("x").agg(F.count(F.lit(1)).alias("copies")).select("x", *keys, "copies"), "distinct-vectors")
    lengths = counted.groupBy(F.size("x").alias("length")).agg(F.sum("copies").alias("n")).orderBy(F.desc("n"), F.desc("length")).first()
    n, length = (lengths["n"], lengths["length"]) if lengths else (0, 0)
    fitted = counted.where(F.size("x") == length)

    axes, values, trace = np.zeros((length, 0)), np.zeros(0), 1.0
    sums: list[int] = []
    if length:
        weighted = fitted.select("x", "copies")
        sums = _totals(weighted.mapInArrow(_sums, "k bigint, total bigint"))
        centre = np.array([s // n for s in sums], np.int64)
        products = _totals(weighted.mapInArrow(partial(_products, centre=centre), "k bigint, total bigint"))
        axes, values, trace = _components(n, sums, products, centre, components)
    task = partial(_whitened, n=n, sums=sums, axes=axes, scales=np.sqrt(values))
    if not len(values):
        fitted = fitted.limit(0)
    distinct = stored(fitted.mapInArrow(task, WHITENED), "whitened-vectors")
    error = _identity_error(distinct, n, len(values)) if len(values) else 0.0

    joined = keyed.select("row", *keys).join(distinct.drop("copies"), ["high", "low"])
    shares = F.array(*[F.lit(float(v / trace)) for v in values]).cast("array<double>")
    return joined.select("row", "deviation", F.posexplode("whitened").alias("k", "whitened")).select(
        "row",
        (F.col("k") + 1).alias("component"),
        F.lit(n).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("k")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
