"""Comparing the rows of a group in blocks, and joining links into components."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourmart.llm.storage import stored


#: A key is common if it holds more than this share of all rows; there are thus fewer such keys than its inverse.
COMMON_SHARE = 1 / 1000


def joined_evenly(rows: DataFrame, groups: DataFrame, key: list[str], size: str) -> DataFrame:
    """``rows.join(groups, key)`` without sending all rows of a common key to one task.

    ``groups`` has one row per key, with the number of its rows in ``size``.
    The few common keys are broadcast, so their rows stay where they are; all
    others meet by a shuffle.
    """
    least = groups.agg(F.sum(size) * F.lit(COMMON_SHARE)).scalar()
    common = F.broadcast(groups.where(F.col(size) > least))
    others = rows.join(F.broadcast(common.select(*key)), key, "left_anti").join(groups.where(F.col(size) <= least), key)
    return rows.join(common, key).unionByName(others)


def in_blocks(rows: DataFrame, key: list[str], node: str, size: int) -> DataFrame:
    """The rows whose key others share, dealt out to the blocks they are compared in.

    A group of up to ``size`` rows is one block.  A larger one is split by a
    hash of ``node`` into parts, and every two parts (and each part with
    itself) form a block, so that no task ever holds a whole large group while
    every two rows of it still meet.  Adds ``part`` (the row's own part) and
    ``left`` and ``right`` (the parts of the block), and sorts each partition
    by key and block.
    """
    held = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("held")).where("held > 1")
    parts = F.ceil(F.col("held") / F.lit(size)).cast("int")
    dealt = (
        joined_evenly(rows, held, key, "held")
        .withColumn("parts", parts)
        .withColumn("part", F.pmod(F.xxhash64(node), F.col("parts")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn("left", F.least("part", "other"))
        .withColumn("right", F.greatest("part", "other"))
        .drop("held", "parts", "other")
    )
    block = [*key, "left", "right"]
    return dealt.repartition(*block).sortWithinPartitions(*block)


def numbered(table: pa.Table, key: list[str]) -> np.ndarray:
    """The number of each row's group, in tables whose equal keys lie together."""
    new = np.zeros(len(table), bool)
    for name in key:
        column = table[name].to_numpy()
        new[1:] |= column[1:] != column[:-1]
    return np.cumsum(new)


def whole_groups(batches: Iterable[pa.RecordBatch], key: list[str]) -> Iterator[pa.Table]:
    """The same rows in tables that never end within a group of equal keys."""
    held: list[pa.Table] = []
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if not len(table):
            continue
        group = numbered(table, key)
        last = int(np.searchsorted(group, group[-1]))
        if last:
            yield pa.concat_tables([*held, table.slice(0, last)]).combine_chunks()
            held = []
        held.append(table.slice(last))
    if held:
        yield pa.concat_tables(held).combine_chunks()


def roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest of 0..n-1 that each of them reaches by the links a-b."""
    root = np.arange(n)
    while True:
        x, y = root[a], root[b]
        if np.array_equal(x, y):
            return root
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(root, up := root[root]):
            root = up


def _lowest(links: DataFrame) -> DataFrame:
    """The smallest neighbour of each node, and how many links it has."""
    return links.groupBy("node").agg(F.min("root").alias("low"), F.count(F.lit(1)).alias("degree"))


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it reaches, for all linked nodes but the roots.

    ``links`` has two columns of node ids in any order, repeats allowed.  Every
    round hangs the larger neighbours of each node, then the smaller ones, on
    its smallest neighbour, until only stars are left; chains shorten by a
    constant factor a round.  Each round is written to the shared folder, and
    the links of a node that holds many of them are spread over all tasks.
    """
    a, b = links.columns
    pairs = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
    stars, before = stored(pairs.where("node != root").distinct(), "links"), None
    while True:
        mark = stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root"))).first()
        if mark == before or not mark[0]:
            return stars
        before = mark
        both = stars.unionByName(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        large = (
            joined_evenly(both, _lowest(both), ["node"], "degree")
            .where("root > node")
            .select(F.col("root").alias("node"), F.least("low", "node").alias("root"))
        )
        low = _lowest(large)
        hung = joined_evenly(large, low, ["node"], "degree").where("root != low")
        small, low = hung.select(F.col("root").alias("node"), F.col("low").alias("root")), low.select("node", F.col("low").alias("root"))
        stars = stored(small.unionByName(low).distinct(), "links")
