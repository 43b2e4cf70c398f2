"""Packing tokenized documents into sequences of one length."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourmart.llm.words import binaries, joined, text_encoder, text_slices, with_end

#: Documents in a group, about.  A group leaves one sequence half empty at most, in effect.
GROUP_DOCUMENTS = 1024
SEED = 17
PIECES = "start bigint, length bigint, ids binary, doc_tokens bigint"


class BinTree:
    """Bins of one capacity; finds the first that still has room for an item.

    A tournament tree: each inner node holds the larger room of its two
    children, so a bin is found and updated in a logarithmic number of steps.
    It doubles when all its bins are in use.
    """

    def __init__(self, capacity: int):
        self.capacity, self.leaves = capacity, 64
        self.room = [capacity] * (2 * self.leaves)

    def place(self, size: int) -> tuple[int, int]:
        """The number of the bin that takes the item, and the room used there before."""
        if self.room[1] < size:
            self._double()
        room, at = self.room, 1
        while at < self.leaves:
            at *= 2
            if room[at] < size:
                at += 1
        used = self.capacity - room[at]
        room[at] -= size
        found = at - self.leaves
        while at > 1:
            at //= 2
            room[at] = max(room[2 * at], room[2 * at + 1])
        return found, used

    def _double(self) -> None:
        bins = self.room[self.leaves :] + [self.capacity] * self.leaves
        self.leaves *= 2
        self.room = [0] * self.leaves + bins
        for at in range(self.leaves - 1, 0, -1):
            self.room[at] = max(self.room[2 * at], self.room[2 * at + 1])


def _pieces(batches: Iterable[pa.RecordBatch], definition: str, end: int, length: int) -> Iterator[pa.RecordBatch]:
    """Tokenize documents and cut their ids every ``length``; ids take 2 bytes if all of them fit."""
    encoder = text_encoder(definition)
    kind = np.uint16 if max(encoder.tokenizer.get_vocab_size(), end + 1) <= 1 << 16 else np.uint32
    for batch in batches:
        at = 0
        for texts in text_slices(batch.column(1)):
            ids, tokens = with_end(*encoder.encode(texts), end)
            count = -(-tokens // length)
            doc = np.repeat(np.arange(len(tokens)), count)
            start = (np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)) * length
            size = np.minimum(tokens[doc] - start, length)
            yield pa.record_batch(
                [batch.column(0).slice(at, len(texts)).take(pa.array(doc)), pa.array(start), pa.array(size), binaries(ids.astype(kind), size), pa.array(tokens[doc])],
                ["id", "start", "length", "ids", "doc_tokens"],
            )
            at += len(texts)


def _packed(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Place the pieces of each group, which come in order of decreasing length."""
    group, bins = None, BinTree(length)
    for batch in batches:
        table = pa.Table.from_batches([batch])
        groups, places = table["group"].to_pylist(), []
        for own, size in zip(groups, table["length"].to_pylist(), strict=True):
            if own != group:
                group, bins = own, BinTree(length)
            number, used = bins.place(size)
            places.append((own << 32 | number, used))
        sequence, offset = np.array(places, np.int64).reshape(-1, 2).T
        sizes, ids = table["length"].to_numpy(), joined(table["ids"], "u1")
        ids = ids.view(f"<u{len(ids) // max(1, sizes.sum()) or 4}").astype("<u4")
        yield pa.record_batch(
            [*(batch.column(k) for k in range(3)), binaries(ids, sizes), batch.column(4), pa.array(np.ascontiguousarray(sequence)), pa.array(np.ascontiguousarray(offset))],
            ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
        )


def packed(docs: DataFrame, tokenizer: str, end: int, length: int = 1024, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents' token ids, cut and packed into sequences of ``length`` tokens.

    ``tokenizer`` is the definition (JSON text) of a tokenizer of the tokenizers
    library; ``end`` follows each document's ids.  A document longer than
    ``length`` is cut; its whole pieces fill sequences of their own.  Documents
    are dealt at random (by a hash of their id, or of their token ids where it is
    null) into groups of about
    ``GROUP_DOCUMENTS``, and each group is packed by first-fit decreasing on its
    own, piece by piece, so a task holds the sequences' free room and no ids.

    Returns a row per piece: ``id``, ``start`` (the document's ids before it),
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` there.  A null or empty text is its end id
    alone.  Repeated ids are packed as often as they occur.
    """
    groups = max(1, round(docs.count() / GROUP_DOCUMENTS))
    kind = docs.schema[id_column].dataType.simpleString()
    pieces = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(
        partial(_pieces, definition=tokenizer, end=end, length=length), f"id {kind}, {PIECES}"
    )
    dealt_by = F.when(F.col("id").isNull(), F.xxhash64("ids", F.lit(SEED))).otherwise(F.xxhash64("id", F.lit(SEED)))
    dealt = pieces.withColumn("group", F.pmod(dealt_by, F.lit(groups)))
    ordered = dealt.repartition("group").sortWithinPartitions("group", F.desc("length"), "id", "start")
    return ordered.mapInArrow(partial(_packed, length=length), f"id {kind}, {PIECES}, sequence_id bigint, offset bigint")
