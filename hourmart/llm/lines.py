"""Dropping lines that earlier documents hold, by a sharded minimal perfect hash of the repeated lines.

1. Every document's lines are hashed once; the hashes are stored in slices of
   whole documents (:func:`_sliced`).
2. The distinct lines that several documents hold are dealt to shards.  Each
   shard numbers its lines by a minimal perfect hash and keeps, in that order,
   arrays of fingerprints, document counts and first documents
   (:func:`_shard_arrays`).
3. Every slice asks each shard once about its distinct lines of that shard, so
   a line that all documents hold costs one entry a slice (:func:`_probed`).
   The answers give the lines to drop (:func:`_verdicts`).

Only hashes move between tasks; a text is read again for its own verdict.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourmart.llm.perfect import PerfectHash, build
from hourmart.llm.storage import stored
from hourmart.llm.words import binaries, text_slices

#: Shorter lines are never dropped.
MIN_CHARACTERS = 10
WHITE = " \t\n\x0b\x0c\r"
#: Repeated lines of a shard, about, and shards at least.
SHARD_LINES = 1 << 16
LEAST_SHARDS = 64
#: The id that stands for null: one document after all others.
LAST = 2**63 - 1

SLICES = "slice bigint, ids binary, marks binary, held binary, owner binary, line binary, high binary, low binary"
SEEN = "high bigint, low bigint, first bigint, last bigint, documents bigint"
SHARDS = "shard int, words binary, sizes binary, fingerprints binary, documents binary, firsts binary"
VERDICTS = "id bigint, mark bigint, kept array<boolean>"


def line_keys(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """What the lines of all texts are compared by, and how many lines each text has."""
    lines = pc.split_pattern(texts, "\n")
    return pc.ascii_lower(pc.ascii_trim(lines.flatten(), characters=WHITE)), pc.list_value_length(lines).to_numpy(zero_copy_only=False)


def _one(values: np.ndarray) -> pa.Array:
    """An array as a single binary value."""
    return binaries(values, np.array([len(values)]))


def _array(value: pa.Scalar, kind: type = np.int64) -> np.ndarray:
    return np.frombuffer(value.as_py(), kind)


def _sliced(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slices of documents with the 128-bit hashes of all lines that are long enough."""
    for batch in batches:
        at = 0
        for texts in text_slices(batch.column("text")):
            keys, held = line_keys(texts)
            long = np.flatnonzero(pc.greater_equal(pc.utf8_length(keys), MIN_CHARACTERS).to_numpy(zero_copy_only=False))
            hashes = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, keys.take(pa.array(long)).to_pylist())), np.int64).reshape(-1, 2)
            owner = np.repeat(np.arange(len(texts)), held)
            line = np.arange(len(keys)) - (np.cumsum(held) - held)[owner]
            ids, marks = (batch.column(c).slice(at, len(texts)).to_numpy() for c in ("id", "mark"))
            at += len(texts)
            name = xxhash.xxh3_64_intdigest(ids.tobytes() + marks.tobytes()) >> 1
            yield pa.record_batch(
                [pa.array([name]), *map(_one, (ids, marks, held.astype(np.int64), owner[long], line[long], hashes[:, 0], hashes[:, 1]))],
                ["slice", "ids", "marks", "held", "owner", "line", "high", "low"],
            )


def _seen(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each slice's distinct lines with the least and greatest id that holds them, and in how many documents."""
    for batch in batches:
        for row in range(len(batch)):
            ids, owner, high, low = (_array(batch.column(c)[row]) for c in ("ids", "owner", "high", "low"))
            if not len(high):
                continue
            order = np.lexsort((owner, low, high))
            high, low, owner = high[order], low[order], owner[order]
            new = np.r_[True, (high[1:] != high[:-1]) | (low[1:] != low[:-1])]
            begins = np.flatnonzero(new)
            documents = np.add.reduceat((new | np.r_[True, owner[1:] != owner[:-1]]).astype(np.int64), begins)
            own = ids[owner]
            columns = [high[begins], low[begins], np.minimum.reduceat(own, begins), np.maximum.reduceat(own, begins), documents]
            yield pa.record_batch(list(map(pa.array, columns)), ["high", "low", "first", "last", "documents"])


def _shard_arrays(key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
    """One shard: its function, and what it knows of each line, in the function's order."""
    high, low = (rows[c].to_numpy().astype(np.uint64) for c in ("high", "low"))
    words, sizes = build(high, low)
    order = np.argsort(PerfectHash.joined([(words, sizes)]).numbers(high, low, np.zeros(len(high), np.int64)))
    arrays = [words, sizes, low[order], rows["documents"].to_numpy()[order], rows["first"].to_numpy()[order]]
    return pa.table([pa.array([key[0].as_py()], pa.int32()), *map(_one, arrays)], ["shard", "words", "sizes", "fingerprints", "documents", "firsts"])


def _shard_of(high: np.ndarray, shards: int) -> np.ndarray:
    return ((high.astype(np.uint64) >> np.uint64(1)) % np.uint64(shards)).astype(np.int64)


def _asked(batches: Iterable[pa.RecordBatch], shards: int) -> Iterator[pa.RecordBatch]:
    """Each slice's distinct lines, a row per shard."""
    for batch in batches:
        for row in range(len(batch)):
            lines = np.unique(np.stack([_array(batch.column(c)[row]) for c in ("high", "low")], 1), axis=0)
            shard = _shard_of(lines[:, 0], shards)
            lines, order = lines[np.argsort(shard, kind="stable")], np.sort(shard)
            own, sizes = np.unique(order, return_counts=True)
            names = pa.array(np.full(len(own), batch.column("slice")[row].as_py()), pa.int64())
            yield pa.record_batch(
                [names, pa.array(own, pa.int32()), binaries(np.ascontiguousarray(lines[:, 0]), sizes), binaries(np.ascontiguousarray(lines[:, 1]), sizes)],
                ["slice", "shard", "high", "low"],
            )


def _probed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The repeated ones of the lines asked about, with the first document of each.

    A shard's arrays come first, and then all questions to it.
    """
    shard = None
    for batch in batches:
        for row in range(len(batch)):
            own, slice_name = batch.column("shard")[row].as_py(), batch.column("slice").slice(row, 1)
            if slice_name.null_count:
                shard = own
                function = PerfectHash.joined([(_array(batch.column("words")[row], np.uint64), _array(batch.column("sizes")[row]))])
                fingerprints, documents, firsts = (_array(batch.column(c)[row]) for c in ("fingerprints", "documents", "firsts"))
                continue
            if own != shard:  # no line of this shard is repeated
                continue
            high, low = (_array(batch.column(c)[row]) for c in ("high", "low"))
            number = function.numbers(high.view(np.uint64), low.view(np.uint64), np.zeros(len(high), np.int64))
            known = (number >= 0) & (fingerprints[number] == low) & (documents[number] > 1)
            yield pa.record_batch([slice_name, *map(_one, (high[known], low[known], firsts[number[known]]))], ["slice", "high", "low", "firsts"])


def _verdicts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Which lines stay, for each document that loses some."""
    for batch in batches:
        for row in range(len(batch)):
            ids, marks, held, owner, line, high, low = (_array(batch.column(c)[row]) for c in ("ids", "marks", "held", "owner", "line", "high", "low"))
            answers = [b"".join(x) for x in (batch.column(c)[row].as_py() for c in ("known_high", "known_low", "firsts"))]
            known_high, known_low, firsts = (np.frombuffer(x, np.int64) for x in answers)
            # Number the known lines and the slice's own alike, to match them.
            both = np.stack([np.r_[known_high, high], np.r_[known_low, low]], 1)
            same = np.unique(both, axis=0, return_inverse=True)[1].reshape(-1)
            first = np.full(len(both), LAST)
            first[same[: len(firsts)]] = firsts
            repeated = np.zeros(len(both), bool)
            repeated[same[: len(firsts)]] = True
            own = same[len(firsts) :]
            dropped = repeated[own] & (first[own] != ids[owner])
            kept = np.ones(held.sum(), bool)
            begins = np.cumsum(held) - held
            kept[begins[owner[dropped]] + line[dropped]] = False
            losing = np.unique(owner[dropped])
            lists = pa.ListArray.from_arrays(pa.array(np.r_[begins, len(kept)], pa.int32()), pa.array(kept)).take(pa.array(losing))
            yield pa.record_batch([pa.array(ids[losing]), pa.array(marks[losing]), lists], ["id", "mark", "kept"])


def deduplicated(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every text without the lines that a document of a smaller id also holds.

    Lines are compared without white space at their ends and with A-Z in lower
    case; those of fewer than ``MIN_CHARACTERS`` characters always stay.  In
    the document of the smallest id that holds a line, all its copies stay.

    Returns each input row as the struct ``row``, so that its column names
    can't clash, with ``n_lines`` (before dropping), ``n_dropped`` and
    ``kept_text``.  Ids are whole numbers.  Rows of one id count as one
    document, and so do all rows whose id is null, which come last.  A null
    text is an empty one, with one empty line.  An empty table gives no rows.
    """
    text = F.col(f"`{text_column}`")
    known = [F.coalesce(F.col(f"`{id_column}`").cast("bigint"), F.lit(LAST)).alias("id"), F.xxhash64(text).alias("mark")]
    slices = stored(docs.select(*known, text.alias("text")).mapInArrow(_sliced, SLICES), "line-slices")
    seen = slices.select("ids", "owner", "high", "low").mapInArrow(_seen, SEEN).groupBy("high", "low")
    repeated = stored(
        seen.agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("documents").alias("documents")).where("first < last"), "repeated-lines"
    )
    shards = repeated.count() // SHARD_LINES + LEAST_SHARDS
    own_shard = F.pmod(F.shiftrightunsigned("high", 1), F.lit(shards)).cast("int")
    index = repeated.withColumn("shard", own_shard).groupBy("shard").applyInArrow(_shard_arrays, SHARDS)
    asked = slices.select("slice", "high", "low").mapInArrow(partial(_asked, shards=shards), "slice bigint, shard int, high binary, low binary")
    met = index.unionByName(asked, allowMissingColumns=True).repartition("shard").sortWithinPartitions("shard", F.col("slice").asc_nulls_first())
    answers = met.mapInArrow(_probed, "slice bigint, high binary, low binary, firsts binary").groupBy("slice")
    gathered = answers.agg(*[F.collect_list(F.struct("high", "low", "firsts")).alias("found")]).select(
        "slice", F.col("found.high").alias("known_high"), F.col("found.low").alias("known_low"), F.col("found.firsts").alias("firsts")
    )
    verdicts = slices.join(gathered, "slice").mapInArrow(_verdicts, VERDICTS).dropDuplicates(["id", "mark"])

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), *known, F.coalesce(text, F.lit("")).alias("text"))
    lines = F.split("text", "\n", -1)
    judged = rows.join(verdicts, ["id", "mark"], "left").withColumn("n_lines", F.size(lines).cast("bigint"))
    kept = F.array_join(F.filter(lines, lambda _, k: F.get("kept", k)), "\n")
    return judged.select(
        "row",
        "n_lines",
        F.coalesce(F.col("n_lines") - F.size(F.filter("kept", lambda x: x)), F.lit(0)).cast("bigint").alias("n_dropped"),
        F.when(F.col("kept").isNull(), F.col("text")).otherwise(kept).alias("kept_text"),
    )
