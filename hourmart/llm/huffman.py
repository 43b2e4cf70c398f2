"""Token files: canonical Huffman codes with checkpoints for decoding in parallel."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourmart.llm.storage import stored
from hourmart.llm.words import binaries, joined, slices, text_encoder, text_slices, with_end

#: Longest code in bits; the decoding table has two to that power entries.
LONGEST = 18
#: Ids from one checkpoint to the next.
STRIDE = 256
#: Ids that a task codes at once; a longer document is coded alone.
SLICE_IDS = 1 << 20
FILES = "part int, start bigint, n_tokens bigint, checkpoints binary, bits binary"


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Bits of each symbol's code in the best prefix code of ``longest`` bits at most; 0 where it has no count.

    Package-merge: level by level the cheapest packages are paired and merged
    with the symbols; how often a symbol is chosen from the top down is its length.
    """
    lengths = np.zeros(len(counts), np.int64)
    used = np.flatnonzero(counts)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << longest:
        raise ValueError(f"{len(used)} symbols need codes of more than {longest} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    weights, packages, levels = counts[order].astype(np.float64), np.zeros(0), []
    for _ in range(longest):
        merged = np.concatenate((weights, packages))
        by_weight = np.argsort(merged, kind="stable")
        levels.append(by_weight < len(weights))
        merged = merged[by_weight][: len(merged) // 2 * 2]
        packages = merged[::2] + merged[1::2]
    take = 2 * len(order) - 2
    for is_symbol in reversed(levels):
        symbols = int(is_symbol[:take].sum())
        lengths[order[:symbols]] += 1
        take = 2 * (take - symbols)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of length and symbol, so that the lengths alone define them."""
    codes = np.zeros(len(lengths), np.uint64)
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    if len(order):
        top = int(lengths.max())
        widths = np.left_shift(1, top - lengths[order])
        codes[order] = (np.cumsum(widths) - widths) >> (top - lengths[order])
    return codes


def pack_bits(ids: np.ndarray, tokens: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Code documents, each from a whole byte on.

    Returns the bytes, each document's share of them, the bit offsets of its
    checkpoints, and how many of those each has.
    """
    size = lengths[ids]
    at = np.cumsum(size) - size
    first = np.cumsum(tokens) - tokens
    ends = np.append(at, size.sum())
    taken = -(-(ends[first + tokens] - ends[first]) // 8)
    within = at - np.repeat(ends[first], tokens)
    at = within + 8 * np.repeat(np.cumsum(taken) - taken, tokens)
    words = np.zeros(int(taken.sum()) // 8 + 2, np.uint64)
    if len(ids):
        word, room = at >> 6, 64 - (at & 63) - size
        value = codes[ids]
        high = np.where(room >= 0, value << np.maximum(room, 0).astype(np.uint64), value >> np.maximum(-room, 0).astype(np.uint64))
        begins = np.flatnonzero(np.diff(word, prepend=-1))
        words[word[begins]] = np.add.reduceat(high, begins)
        over = np.flatnonzero(room < 0)
        words[word[over] + 1] += value[over] << (64 + room[over]).astype(np.uint64)
    number = np.arange(len(ids)) - np.repeat(first, tokens)
    return words.byteswap().view(np.uint8)[: taken.sum()], taken, within[number % STRIDE == 0].astype(np.uint64), -(-tokens // STRIDE)


def unpack_bits(data: np.ndarray, taken: np.ndarray, tokens: np.ndarray, checkpoints: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ids of documents coded by ``pack_bits``, all stretches between checkpoints side by side."""
    top = int(lengths.max(initial=1))
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    symbols = np.zeros(1 << top, np.uint32)
    sizes = np.ones(1 << top, np.int64)
    filled = np.repeat(order, np.left_shift(1, top - lengths[order]))
    symbols[: len(filled)], sizes[: len(filled)] = filled, lengths[filled]
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    window = np.ndarray((len(data) + 4,), ">u4", padded, strides=(1,))
    lanes = -(-tokens // STRIDE)
    doc = np.repeat(np.arange(len(tokens)), lanes)
    lane = np.arange(len(doc)) - np.repeat(np.cumsum(lanes) - lanes, lanes)
    left = np.minimum(tokens[doc] - lane * STRIDE, STRIDE)
    longest_first = np.argsort(-left, kind="stable")
    at = (checkpoints.astype(np.int64) + 8 * (np.cumsum(taken) - taken)[doc])[longest_first]
    to = ((np.cumsum(tokens) - tokens)[doc] + lane * STRIDE)[longest_first]
    left, out = left[longest_first], np.zeros(int(tokens.sum()), np.uint32)
    for step in range(int(left.max(initial=0))):
        n = int(np.searchsorted(-left, -step))
        own = at[:n]
        code = window[own >> 3].astype(np.int64) >> (32 - top - (own & 7)) & ((1 << top) - 1)
        out[to[:n] + step] = symbols[code]
        own += sizes[code]
    return out


def _tokenized(batches: Iterable[pa.RecordBatch], definition: str, end: int) -> Iterator[pa.RecordBatch]:
    encoder, narrow = text_encoder(definition), np.uint16 if text_encoder(definition).tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
    for batch in batches:
        at = 0
        for texts in text_slices(batch.column(1)):
            ids, tokens = with_end(*encoder.encode(texts), end)
            yield pa.record_batch([batch.column(0).slice(at, len(texts)), pa.array(tokens), binaries(ids.astype(narrow), tokens)], ["id", "n_tokens", "ids"])
            at += len(texts)


def _ids(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Slices of stored ids: the first row, the ids and how many each document has."""
    tokens = batch.column("n_tokens").to_numpy()
    for a, b in slices(tokens, SLICE_IDS):
        data = batch.column("ids").slice(a, b - a)
        wide = len(data[0].as_py()) // int(tokens[a])
        yield a, joined(data, f"<u{wide}").astype(np.int64), tokens[a:b]


def _counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(1, np.int64)
    for batch in batches:
        for _, ids, _ in _ids(batch):
            found = np.bincount(ids, minlength=len(total))
            found[: len(total)] += total
            total = found
    used = np.flatnonzero(total)
    yield pa.record_batch([pa.array(used), pa.array(total[used])], ["token", "n"])


def _coded(batches: Iterable[pa.RecordBatch], lengths: np.ndarray) -> Iterator[pa.RecordBatch]:
    codes = canonical_codes(lengths)
    for batch in batches:
        for a, ids, tokens in _ids(batch):
            data, taken, marks, lanes = pack_bits(ids, tokens, lengths, codes)
            yield pa.record_batch(
                [batch.column("id").slice(a, len(tokens)), pa.array(tokens), binaries(marks, lanes), binaries(data, taken)],
                ["id", "n_tokens", "checkpoints", "bits"],
            )


def _placed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the ids of one part, whose documents come in order."""
    part, before = TaskContext.get().partitionId(), 0
    for batch in batches:
        tokens = batch.column("n_tokens").to_numpy()
        ends = before + np.cumsum(tokens)
        columns = [batch.column("id"), pa.array(np.full(len(tokens), part, np.int32)), pa.array(ends - tokens), *(batch.column(k) for k in (1, 2, 3))]
        yield pa.record_batch(columns, ["id", "part", "start", "n_tokens", "checkpoints", "bits"])
        before = int(ends[-1]) if len(ends) else before


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end: int, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Write the documents' token ids under ``path``, in ascending order of id.

    ``path/codes`` holds the length of each token's code, ``path/blocks`` a
    block per document: its coded ids from a whole byte on, with the bit offset
    of every ``STRIDE``-th id.  Any block, and any stretch between checkpoints,
    decodes without the others.  Code lengths come from the counts of all
    documents' ids.  ``tokenizer`` is a definition (JSON text) of the tokenizers
    library and ``end`` follows each document's ids.  A null or empty text is
    its end id alone; null ids come first; repeated ids keep a block each.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    ids = stored(
        docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(
            partial(_tokenized, definition=tokenizer, end=end), f"id {kind}, n_tokens bigint, ids binary"
        ),
        "token-ids",
    )
    # One row per token of the vocabulary at most.
    counted = ids.select("n_tokens", "ids").mapInArrow(_counts, "token bigint, n bigint").groupBy("token").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(counted["token"].max()) + 1 if len(counted) else 1, np.int64)
    counts[counted["token"].to_numpy(np.int64)] = counted["n"].to_numpy(np.int64)
    lengths = code_lengths(counts)
    spark = docs.sparkSession
    spark.createDataFrame([(k, int(lengths[k])) for k in np.flatnonzero(lengths).tolist()], "token bigint, length bigint").coalesce(1).write.parquet(f"{path}/codes")
    coded = ids.mapInArrow(partial(_coded, lengths=lengths), f"id {kind}, n_tokens bigint, checkpoints binary, bits binary")
    coded.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(_placed, f"id {kind}, {FILES}").write.parquet(f"{path}/blocks")


def _decoded(batches: Iterable[pa.RecordBatch], lengths: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        every = batch.column("n_tokens").to_numpy()
        for a, b in slices(every, SLICE_IDS):
            own, tokens = batch.slice(a, b - a), every[a:b]
            bits = own.column("bits")
            taken = np.array([len(x) for x in bits.to_pylist()], np.int64)
            ids = unpack_bits(joined(bits, "u1"), taken, tokens, joined(own.column("checkpoints"), "<u8"), lengths)
            yield pa.record_batch([*(own.column(k) for k in ("id", "start", "n_tokens")), binaries(ids, tokens)], ["id", "start", "n_tokens", "ids"])


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """What ``write_tokens`` wrote: ``id``, ``start`` (ids of all documents before), ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit)."""
    blocks, codes = spark.read.parquet(f"{path}/blocks"), spark.read.parquet(f"{path}/codes").toPandas()
    lengths = np.zeros(int(codes["token"].max()) + 1 if len(codes) else 1, np.int64)
    lengths[codes["token"].to_numpy(np.int64)] = codes["length"].to_numpy(np.int64)
    totals = blocks.groupBy("part").agg(F.sum("n_tokens").alias("total"))  # a row per file
    before = totals.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("before"))
    kind = blocks.schema["id"].dataType.simpleString()
    # Joined while still coded: should the join shuffle, it moves the short form.
    placed = blocks.join(before, "part").select("id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "checkpoints", "bits")
    return placed.mapInArrow(partial(_decoded, lengths=lengths), f"id {kind}, start bigint, n_tokens bigint, ids binary")
