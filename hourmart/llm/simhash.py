"""Near-duplicate texts: SimHash fingerprints compared in bit planes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourmart.llm.groups import components, in_blocks, joined_evenly, numbered, roots, whole_groups
from hourmart.llm.storage import stored

SEED = 42
BITS = 64
#: Bands of a fingerprint beyond the radius.  Two fingerprints within the radius agree on this many bands at least.
SHARED_BANDS = 3
#: Rows of one band combination that are compared in one block.
BLOCK_ROWS = 16_384
#: Shingles whose bits are counted at once.
CHUNK = 1 << 16


def fingerprint(text: bytes | None, shingle: int) -> int:
    """The SimHash of one UTF-8 text.

    Words are runs of anything but ASCII white space, with A-Z lower-cased;
    shingles are ``shingle`` words joined by spaces, repeats included, or the
    whole text where it has fewer.  A bit is set if more than half of the
    shingles' hashes have it.  A text without words gives 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle, len(words))
    joined, digest = b" ".join(words), xxhash.xxh64_digest
    n = len(words) - width + 1
    counts = np.zeros(BITS, np.int64)
    for at in range(0, n, CHUNK):
        spans = zip(starts[at : min(at + CHUNK, n)].tolist(), ends[at + width - 1 : at + width - 1 + CHUNK].tolist(), strict=False)
        hashes = b"".join([digest(joined[a:b], SEED) for a, b in spans])
        counts += np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, BITS).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > n).tobytes(), "big")


def _fingerprints(batches: Iterable[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(1).cast(pa.binary())
        codes = np.array([fingerprint(x.as_py(), shingle) for x in texts], np.uint64)
        yield pa.record_batch([batch.column(0), pa.array(codes.view(np.int64))], ["id", "code"])


def close_pairs(codes: np.ndarray, groups: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of one group whose codes differ in ``radius`` bits at most.

    The codes are stored as 64 bit planes.  Row i is compared with row i + s
    for all i at once: the planes and the planes moved by s rows are XORed, and
    the differing bits go into carry-save counters that start so that their
    overflow means "more than the radius".  A step ends as soon as all its rows
    have overflowed.
    """
    order = np.argsort(-np.bincount(groups)[groups], kind="stable")
    codes, groups = codes[order], groups[order]
    sizes = np.bincount(groups)[groups]
    moved: dict[int, np.ndarray] = {}

    def planes(first: int) -> np.ndarray:
        if first not in moved:
            bits = np.unpackbits(codes[first:].astype(">u8").view(np.uint8)).reshape(-1, BITS)
            packed = np.packbits(bits.T, axis=1)
            moved[first] = np.pad(packed, ((0, 0), (0, 1)))
        return moved[first]

    start, found = (1 << radius.bit_length()) - 1 - radius, []
    for step in range(1, int(sizes.max(initial=0))):
        n = int(np.searchsorted(-sizes, -step)) - step  # larger groups come first
        width = (n + 7) // 8
        still, other = planes(0), planes(step % 8)[:, step // 8 :]
        over = ~np.packbits(groups[:n] == groups[step : n + step])
        counters = [np.full(width, 255 * (start >> k & 1), np.uint8) for k in range(radius.bit_length())]
        for bit in range(BITS):
            carry = still[bit, :width] ^ other[bit, :width]
            for counter in counters:
                full = counter & carry
                counter ^= carry
                carry = full
            over |= carry
            if bit % 8 == 7 and over.min() == 255:
                break
        else:
            found.append(np.flatnonzero(np.unpackbits(~over)[:n]) + [[0], [step]])
    a, b = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
    return order[a], order[b]


def _links(batches: Iterable[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """For each linked code of a block, one link to the first code of its part of the block."""
    key = ["bands", "shared", "left", "right"]
    for table in whole_groups(batches, key):
        codes = table["code"].to_numpy()
        root = roots(*close_pairs(codes.view(np.uint64), numbered(table, key), radius), len(codes))
        linked = np.flatnonzero(root != np.arange(len(codes)))
        yield pa.record_batch([pa.array(codes[linked]), pa.array(codes[root[linked]])], ["a", "b"])


def band_masks(radius: int) -> list[int]:
    """Masks such that two codes within the radius agree under at least one of them."""
    n = radius + SHARED_BANDS
    edges = [BITS * k // n for k in range(n + 1)]
    bands = [(1 << edges[k + 1]) - (1 << edges[k]) for k in range(n)]
    return [sum(x) for x in combinations(bands, SHARED_BANDS)]


def near_duplicates(docs: DataFrame, shingle: int, radius: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id``, ``code`` (the 64-bit fingerprint as a long) and ``component`` of every document.

    Documents are linked if their fingerprints differ in ``radius`` bits at
    most; ``component`` is the smallest id that a document reaches by links.
    Equal fingerprints count as one in all comparisons.  Fingerprints are
    compared where they agree on some bands, which every linked pair does, so
    no link is missed.  Null, empty and blank texts have code 0.  Repeated ids
    give a row each; a null id never is a component's smallest unless it is alone.
    """
    schema = f"id {docs.schema[id_column].dataType.simpleString()}, code bigint"
    coded = stored(
        docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(partial(_fingerprints, shingle=shingle), schema),
        "fingerprints",
    )
    distinct = stored(coded.groupBy("code").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies")), "codes")
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in band_masks(radius)]
    keys = F.array(*[F.struct(F.lit(k).alias("bands"), F.col("code").bitwiseAND(F.lit(m)).alias("shared")) for k, m in enumerate(signed)])
    banded = distinct.select("code", F.inline(keys))
    links = in_blocks(banded, ["bands", "shared"], "code", BLOCK_ROWS).mapInArrow(partial(_links, radius=radius), "a bigint, b bigint")
    stars = components(links)
    named = distinct.join(stars.withColumnRenamed("node", "code"), "code", "left").withColumn("root", F.coalesce("root", "code"))
    smallest = named.groupBy("root").agg(F.min("first").alias("component"), F.count(F.lit(1)).alias("members"))
    placed = stored(joined_evenly(named, smallest, ["root"], "members").select("code", "copies", "component"), "components")
    return joined_evenly(coded, placed, ["code"], "copies").select("id", "code", "component")
