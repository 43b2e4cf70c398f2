"""Sharding through fixed virtual slots and a stored slot-to-shard map."""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourmart.sources.store import list_children, path_exists

#: Virtual slots.  They stay fixed for the life of a data set; only the map changes.
SLOTS = 8192
SEED = 11
#: Bytes that a record takes besides its text.
OVERHEAD = 16


def slot(key: str, slots: int = SLOTS) -> Column:
    """The virtual slot of a record; null keys share one."""
    return F.pmod(F.xxhash64(F.lit(SEED), F.col(key)), F.lit(slots)).cast("int")


def text_bytes(text: str) -> Column:
    """Bytes that a record takes in a shard; a null text has none itself."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + OVERHEAD).cast("bigint")


def slot_sizes(docs: DataFrame, key: str, text: str, slots: int = SLOTS) -> DataFrame:
    """``slot``, ``bytes`` and ``records`` of each slot in use."""
    rows = docs.select(slot(key, slots).alias("slot"), text_bytes(text).alias("size"))
    return rows.groupBy("slot").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("records"))


def all_sizes(docs: DataFrame, key: str, text: str, slots: int) -> dict[int, int]:
    """The bytes of every slot, 0 for those not in use yet, so that a map also places records of later days."""
    return dict.fromkeys(range(slots), 0) | {r["slot"]: r["bytes"] for r in slot_sizes(docs, key, text, slots).collect()}


def balanced(sizes: dict[int, int], shards: int) -> dict[int, int]:
    """A first slot-to-shard map: the largest slot goes to the emptiest shard, by slots where bytes are equal."""
    filled = [(0, 0, shard) for shard in range(shards)]
    placed = {}
    for own in sorted(sizes, key=lambda s: (-sizes[s], s)):
        total, held, shard = heapq.heappop(filled)
        placed[own] = shard
        heapq.heappush(filled, (total + sizes[own], held + 1, shard))
    return placed


def rebalanced(placed: dict[int, int], sizes: dict[int, int], shards: int) -> dict[int, int]:
    """The map edited for new sizes or another number of shards, with few slots moved.

    Slots of shards that are gone and slots new to the map go to the emptiest
    shard.  Then, while that brings the two closer, the fullest shard gives the
    emptiest the slot nearest to half of their difference.
    """
    kept = {s: shard for s, shard in placed.items() if shard < shards and s in sizes}
    members: list[dict[int, int]] = [{} for _ in range(shards)]
    for own, shard in kept.items():
        members[shard][own] = sizes[own]
    totals = [sum(m.values()) for m in members]
    for own in sorted(sizes.keys() - kept.keys(), key=lambda s: (-sizes[s], s)):
        to = min(range(shards), key=lambda k: (totals[k], len(members[k])))
        members[to][own] = sizes[own]
        totals[to] += sizes[own]
    while True:
        low, high = totals.index(min(totals)), totals.index(max(totals))
        gap = totals[high] - totals[low]
        moved = min((s for s, n in members[high].items() if 0 < n < gap), key=lambda s: (abs(gap - 2 * members[high][s]), s), default=None)
        if moved is None:
            return {s: shard for shard, m in enumerate(members) for s in m}
        size = members[high].pop(moved)
        members[low][moved] = size
        totals[high] -= size
        totals[low] += size


def write_map(spark: SparkSession, path: str, version: int, placed: dict[int, int]) -> None:
    """Store one version of the map; earlier versions stay readable."""
    rows = spark.createDataFrame(sorted(placed.items()), "slot int, shard int")
    rows.coalesce(1).write.parquet(f"{path}/version={version}")


def read_map(spark: SparkSession, path: str, version: int) -> DataFrame:
    """``slot`` and ``shard`` of one stored version, ``SLOTS`` rows at most."""
    return spark.read.schema("slot int, shard int").parquet(f"{path}/version={version}")


def build_map(docs: DataFrame, path: str, shards: int, key: str = "doc_id", text: str = "text", slots: int = SLOTS) -> DataFrame:
    """Balance the slots of ``docs`` by bytes and store the map as version 1."""
    write_map(docs.sparkSession, path, 1, balanced(all_sizes(docs, key, text, slots), shards))
    return read_map(docs.sparkSession, path, 1)


def map_versions(spark: SparkSession, path: str) -> dict[int, bool]:
    """The versions of the map in a folder, and whether each was written to its end."""
    names = [child.rsplit("/", 1)[-1] for child in list_children(spark, path)]
    found = [int(name.removeprefix("version=")) for name in names if name.startswith("version=")]
    return {v: path_exists(spark, f"{path}/version={v}/_SUCCESS") for v in found}


def rebalance_map(docs: DataFrame, path: str, shards: int, key: str = "doc_id", text: str = "text", slots: int = SLOTS) -> DataFrame:
    """Edit the latest stored map for the sizes that ``docs`` has now, and store it as the next version."""
    spark = docs.sparkSession
    versions = map_versions(spark, path)
    latest = max(v for v, complete in versions.items() if complete)
    placed = {r["slot"]: r["shard"] for r in read_map(spark, path, latest).collect()}  # a row per slot
    write_map(spark, path, max(versions) + 1, rebalanced(placed, all_sizes(docs, key, text, slots), shards))
    return read_map(spark, path, max(versions) + 1)


def sharded(docs: DataFrame, placed: DataFrame, key: str = "doc_id", slots: int = SLOTS) -> DataFrame:
    """Each row of ``docs`` as the struct ``row``, with its virtual ``slot`` and its ``shard``."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), slot(key, slots).alias("slot"))
    return rows.join(placed, "slot").select("row", "slot", "shard")


def with_positions(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``position``, each row's place in its shard, gapless from 0.

    Rows are numbered within their virtual slot, and a slot starts where the
    shard's earlier slots end, so no task sorts a whole shard.
    """
    counts = rows.groupBy("shard", "slot").agg(F.count(F.lit(1)).alias("records"))
    before = F.sum("records").over(Window.partitionBy("shard").orderBy("slot")) - F.col("records")
    starts = counts.select("slot", before.alias("before"))
    within = F.row_number().over(Window.partitionBy("slot").orderBy(*order)) - 1
    return rows.withColumn("position", within).join(starts, "slot").withColumn("position", F.col("position") + F.col("before")).drop("before")
