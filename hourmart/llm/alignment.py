"""Aligning the tokens of two tokenizers, weighted by how often the tokens meet.

Both tokenizers cut a text at the spaces between words, so a text is aligned
word by word, and each distinct word of a slice once.

1. A first pass aligns all documents and counts, for each pair of token ids,
   the documents that hold the two linked.
2. The distinct pairs are dealt to ``SHARDS`` shards.  Each shard numbers its
   pairs by a minimal perfect hash, and dense vectors of counts, indexed by
   that number, are summed as a tree (:func:`pair_counts`).
3. A second pass aligns the documents again and looks the counts up.

There are at most as many pairs as the product of the two vocabularies'
sizes, however many documents there are.  The second pass takes them
``ROUND_PAIRS`` at a time and adds up what each round finds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

from hourmart.llm.perfect import PerfectHash, build, mixed
from hourmart.llm.storage import stored
from hourmart.llm.words import TextEncoder, binaries, spaced_words, text_slices

SHARDS = 256
#: Partial vectors of a shard that are summed first.
BRANCHES = 16
#: Pairs whose counts a task holds at once, at 13 bytes each.
ROUND_PAIRS = 8 << 20
#: Pairs that a task counts before it hands them on.
HELD_PAIRS = 2 << 20
#: How piece vocabularies write a space.
PIECE_SPACE = "▁"


def byte_values() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    found = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}
    if set(found) != set(pre_tokenizers.ByteLevel.alphabet()):
        raise ValueError("the tokenizers library writes bytes in another way")
    return found


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order."""
    values = np.sort(values)
    return values[np.r_[True, values[1:] != values[:-1]]] if len(values) else values


class Aligner:
    """Token ids of both tokenizers, and which of them cover the same bytes."""

    def __init__(self, definition: str, model: bytes):
        self.a = TextEncoder(definition)
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        value = byte_values()
        vocabulary = sorted(self.a.tokenizer.get_vocab().items(), key=lambda x: x[1])
        self.sizes_a = np.array([len(w) if all(c in value for c in w) else len(w.encode()) for w, _ in vocabulary], np.int64)
        pieces = range(self.b.get_piece_size())
        content = [bytes([int(self.b.id_to_piece(k)[3:-1], 16)]) if self.b.is_byte(k) else self.b.id_to_piece(k).replace(PIECE_SPACE, " ").encode() for k in pieces]
        self.content_b = pa.array(content, pa.binary())
        self.sizes_b = np.array(list(map(len, content)), np.int64)

    def align(self, words: list[str]) -> Words:
        """Align distinct words, each with a space before it."""
        a, n_a = self.a.encode_words(words)
        found = self.b.encode(words, num_threads=1)
        n_b = np.fromiter(map(len, found), np.int64, len(found))
        b = np.fromiter((k for ids in found for k in ids), np.int64, int(n_b.sum()))
        sound = self._sound(words, b, n_b)
        if not sound.all():  # these words' texts count as having no tokens
            a, b = a[np.repeat(sound, n_a)], b[np.repeat(sound, n_b)]
            n_a, n_b = n_a * sound, n_b * sound
        ends_a, ends_b = np.cumsum(self.sizes_a[a]), np.cumsum(self.sizes_b[b])
        ends = np.sort(np.r_[ends_a, ends_b])
        cuts = ends[1:][ends[1:] == ends[:-1]]
        # Two tokens overlap in exactly one stretch between neighbouring ends of either kind.
        stretches = distinct(ends)
        word_ends = np.r_[0, ends_a][np.cumsum(n_a)]
        group_a, group_b = np.searchsorted(cuts, ends_a), np.searchsorted(cuts, ends_b)
        return Words(
            sound,
            n_a,
            n_b,
            np.diff(np.searchsorted(cuts, word_ends, side="right"), prepend=0),
            np.diff(np.searchsorted(stretches, word_ends, side="right"), prepend=0),
            a[np.searchsorted(ends_a, stretches)].astype(np.int64) * len(self.sizes_b) + b[np.searchsorted(ends_b, stretches)],
            _joined(_joined_ids(a, group_a, len(cuts)), _joined_ids(b, group_b, len(cuts))),
        )

    def _sound(self, words: list[str], b: np.ndarray, n_b: np.ndarray) -> np.ndarray:
        """Whether the second tokenizer's tokens of each word have the word's own bytes."""
        pieces = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(n_b)], pa.int32()), self.content_b.take(pa.array(b)))
        spaced = pc.binary_join_element_wise("", pa.array(words, pa.string()), " ").cast(pa.binary())
        return pc.equal(pc.binary_join(pieces, b""), spaced).to_numpy(zero_copy_only=False)


@dataclass
class Words:
    """Aligned words: how many tokens, groups and links each has, and all links and groups one after the other."""

    sound: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    n_links: np.ndarray
    pairs: np.ndarray
    groups: pa.Array


def _lists(owner: np.ndarray, n: int, values: pa.Array) -> pa.ListArray:
    """Values whose owners ascend as one list for each owner from 0 to n - 1."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(n + 1)), pa.int32()), values)


def _joined_ids(ids: np.ndarray, group: np.ndarray, n: int) -> pa.Array:
    return pc.binary_join(_lists(group, n, pa.array(ids).cast(pa.string())), ",")


def _joined(a: pa.Array, b: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(a, b, "|")


@lru_cache(maxsize=1)
def aligner(definition: str, model: bytes) -> Aligner:
    """One per worker process."""
    return Aligner(definition, model)


def _aligned(texts: pa.Array, by: Aligner) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct words of a slice aligned, each text's words by number, whose they are, and which texts have tokens."""
    lists = spaced_words(texts)
    coded = lists.flatten().dictionary_encode()
    words = by.align(coded.dictionary.to_pylist()) if len(coded.dictionary) else by.align(["-"])
    owner = np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    number = coded.indices.to_numpy().astype(np.int64)
    sound = pc.greater(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).copy()
    sound[owner[~words.sound[number]]] = False
    kept = sound[owner]
    return words, number[kept], owner[kept], sound


def _expanded(begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of several stretches, one after the other."""
    return np.repeat(begins - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())


def _summed(pairs: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    own, at = np.unique(pairs, return_inverse=True)
    return own, np.bincount(at, n, len(own)).astype(np.int64)


def shard_of(pairs: np.ndarray) -> np.ndarray:
    return (mixed(pairs.astype(np.uint64)) % np.uint64(SHARDS)).astype(np.int64)


def _counted(batches: Iterable[pa.RecordBatch], definition: str, model: bytes) -> Iterator[pa.RecordBatch]:
    """How many of the task's documents hold each pair of ids linked."""

    def handed_on(pairs: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch([pa.array(shard_of(pairs), pa.int32()), pa.array(pairs), pa.array(n)], ["shard", "pair", "n"])

    by = aligner(definition, model)
    pairs, n = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        for texts in text_slices(batch.column("text")):
            words, number, owner, _ = _aligned(texts, by)
            held = distinct(owner * len(words.n_a) + number)  # a document's distinct words
            number, owner = held % len(words.n_a), held // len(words.n_a)
            lengths = words.n_links[number]
            known, own = np.unique(words.pairs, return_inverse=True)
            linked = own[_expanded((np.cumsum(words.n_links) - words.n_links)[number], lengths)]
            linked = distinct(np.repeat(owner, lengths) * max(len(known), 1) + linked) % max(len(known), 1)
            found = np.bincount(linked, minlength=len(known))
            pairs, n = _summed(np.r_[pairs, known[found > 0]], np.r_[n, found[found > 0]])
            if len(pairs) > HELD_PAIRS:
                yield handed_on(pairs, n)
                pairs, n = pairs[:0], n[:0]
    yield handed_on(pairs, n)


def _one(values: np.ndarray) -> pa.Array:
    return binaries(values, np.array([len(values)]))


def _function(key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
    """The perfect hash of one shard, with its pairs in the function's order to verify them."""
    pairs = rows["pair"].to_numpy()
    words, sizes = build(pairs.astype(np.uint64), np.zeros(len(pairs), np.uint64))
    number = _numbers(words, sizes, pairs)
    return pa.table([pa.array([key[0].as_py()], pa.int32()), *map(_one, (words, sizes, pairs[np.argsort(number)]))], ["shard", "words", "sizes", "pairs"])


def _numbers(words: np.ndarray, sizes: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    nothing = np.zeros(len(pairs), np.uint64)
    return PerfectHash.joined([(words, sizes)]).numbers(pairs.astype(np.uint64), nothing, nothing.astype(np.int64))


def _vector(key: tuple[pa.Scalar, ...], counts: pa.Table, functions: pa.Table) -> pa.Table:
    """The dense count vector of one branch of a shard."""
    words, sizes = (np.frombuffer(functions[c][0].as_py(), k) for c, k in (("words", np.uint64), ("sizes", np.int64)))
    number = _numbers(words, sizes, counts["pair"].to_numpy())
    total = np.bincount(number, counts["n"].to_numpy(), len(functions["pairs"][0].as_py()) // 8).astype(np.int64)
    return pa.table([pa.array([key[0].as_py()], pa.int32()), _one(total)], ["shard", "counts"])


def _vector_sum(key: tuple[pa.Scalar, ...], vectors: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(v.as_py(), np.int64) for v in vectors["counts"])
    return pa.table([pa.array([key[0].as_py()], pa.int32()), _one(total)], ["shard", "counts"])


def pair_counts(counted: DataFrame) -> DataFrame:
    """For each shard in use: its perfect hash, its ``pairs`` and their ``counts`` in the hash's order.

    ``counted`` has ``shard``, ``pair`` and ``n``, with repeats.
    """
    functions = stored(counted.select("shard", "pair").distinct().groupBy("shard").applyInArrow(_function, "shard int, words binary, sizes binary, pairs binary"), "pair-functions")
    branch = F.pmod(F.xxhash64("pair"), F.lit(BRANCHES)).cast("int")
    leaves = counted.groupBy("shard", "pair").agg(F.sum("n").alias("n")).withColumn("branch", branch).groupBy("shard", "branch")
    spread = functions.withColumn("branch", F.explode(F.sequence(F.lit(0), F.lit(BRANCHES - 1)))).groupBy("shard", "branch")
    vectors = leaves.cogroup(spread).applyInArrow(_vector, "shard int, counts binary")
    return functions.join(vectors.groupBy("shard").applyInArrow(_vector_sum, "shard int, counts binary"), "shard")


def _largest(batches: Iterable[pa.RecordBatch], sizes_b: int) -> Iterator[pa.RecordBatch]:
    """The largest count of each first tokenizer's id in each shard."""
    for batch in batches:
        for pairs, counts in zip(batch.column("pairs"), batch.column("counts"), strict=True):
            own, at = np.unique(np.frombuffer(pairs.as_py(), np.int64) // sizes_b, return_inverse=True)
            best = np.zeros(len(own), np.int64)
            np.maximum.at(best, at, np.frombuffer(counts.as_py(), np.int64))
            yield pa.record_batch([pa.array(own), pa.array(best)], ["a", "best"])


@dataclass
class Counts:
    """The counts of the pairs of some shards, and the largest count of every first id."""

    function: PerfectHash
    place: np.ndarray  # of each shard in the function, or -1
    pairs: np.ndarray
    counts: np.ndarray
    best: np.ndarray

    @classmethod
    def collected(cls, shards: DataFrame, best: np.ndarray) -> Counts:
        """From rows of :func:`pair_counts` of ``ROUND_PAIRS`` pairs at most."""
        found = shards.orderBy("shard").toArrow()
        own = found["shard"].to_numpy()
        place = np.full(SHARDS, -1)
        place[own] = np.arange(len(own))
        words, sizes, pairs, counts = ([np.frombuffer(v.as_py(), k) for v in found[c]] for c, k in (("words", np.uint64), ("sizes", np.int64), ("pairs", np.int64), ("counts", np.int64)))
        narrow = np.uint32 if max((p.max(initial=0) for p in pairs), default=0) < 2**32 else np.int64
        return cls(PerfectHash.joined(list(zip(words, sizes, strict=True))), place, np.concatenate([np.zeros(0, narrow), *(p.astype(narrow) for p in pairs)]), np.concatenate([np.zeros(0, np.int64), *counts]), best)

    def of(self, pairs: np.ndarray) -> np.ndarray:
        """The count of each pair, 0 for those of other shards."""
        out, place = np.zeros(len(pairs), np.int64), self.place[shard_of(pairs)]
        here = np.flatnonzero(place >= 0)
        number = self.function.numbers(pairs[here].astype(np.uint64), np.zeros(len(here), np.uint64), place[here])
        right = number >= 0
        here, number = here[right], number[right]
        verified = self.pairs[number] == pairs[here]
        out[here[verified]] = self.counts[number[verified]]
        return out


RESULT = "struct<n_a:bigint,n_b:bigint,n_groups:bigint,n_links:bigint,n_best:bigint,count_sum:bigint,groups:string>"
NAMES = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]


def _by_text(values: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """Whole-number sums of ascending owners' values."""
    ends = np.r_[0, np.cumsum(values)]
    at = np.searchsorted(owner, np.arange(n + 1))
    return ends[at[1:]] - ends[at[:-1]]


def _weighed(texts: pa.Array, by: Aligner, counts: Counts) -> pa.StructArray:
    """Each text of a slice aligned, with the counts of its links."""
    words, number, owner, _ = _aligned(texts, by)
    own, at = np.unique(words.pairs, return_inverse=True)
    count = counts.of(own)
    best = (count > 0) & (count == counts.best[own // len(by.sizes_b)])
    link_owner = np.repeat(np.arange(len(words.n_links)), words.n_links)
    of_word = [words.n_a, words.n_b, words.n_groups, words.n_links, *(_by_text(v[at], link_owner, len(words.n_links)) for v in (best.astype(np.int64), count))]
    ends = np.cumsum(words.n_groups)
    by_word = pc.binary_join(pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()), words.groups), ";")
    groups = pc.binary_join(_lists(owner, len(texts), by_word.take(pa.array(number))), ";")
    return pa.StructArray.from_arrays([*(pa.array(_by_text(v[number], owner, len(texts))) for v in of_word), groups], NAMES)


def _weigher(definition: str, model: bytes, counts: Broadcast) -> Callable[[pa.Array], pa.Array]:
    def weigh(texts: pa.Array) -> pa.Array:
        by = aligner(definition, model)
        return pa.concat_arrays([_weighed(own, by, counts.value) for own in text_slices(texts)])

    return weigh


def _rounds(sizes: dict[int, int]) -> list[list[int]]:
    """The shards in groups of ``ROUND_PAIRS`` pairs at most (or of one shard)."""
    out, held = [[]], 0
    for shard, n in sorted(sizes.items()):
        if held + n > ROUND_PAIRS and out[-1]:
            out.append([])
            held = 0
        out[-1].append(shard)
        held += n
    return out


def aligned(docs: DataFrame, definition: str, model: bytes, text_column: str = "text") -> DataFrame:
    """Every text in the tokens of two tokenizers, aligned where both end at the same byte.

    ``definition`` is that of a byte-level tokenizer of the tokenizers library,
    which reads a space and the text; ``model`` is a sentencepiece model that
    adds that space itself.

    Returns each input row as the struct ``row``, so that its column names
    can't clash, with the numbers of tokens (``n_a``, ``n_b``), of ``n_groups``
    between common ends and of ``n_links`` between overlapping tokens.  A pair
    of ids counts the documents that hold it linked: ``count_sum`` adds the
    counts of all links, and ``n_best`` is the number of links whose count is
    the highest of their first id.  ``groups`` reads ``a1,a2|b1;a3|b2,b3``.

    Texts that are null or empty, or that the second tokenizer does not give
    back byte by byte, have no tokens: all numbers are 0 and ``groups`` is
    empty.  Repeated rows count as documents of their own.  An empty table
    gives no rows.
    """
    text = F.col(f"`{text_column}`")
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model).get_piece_size()
    counted = docs.select(text.alias("text")).mapInArrow(partial(_counted, definition=definition, model=model), "shard int, pair bigint, n bigint")
    shards = stored(pair_counts(stored(counted, "pair-counts")), "pair-vectors")
    most = shards.select("pairs", "counts").mapInArrow(partial(_largest, sizes_b=pieces), "a bigint, best bigint").groupBy("a").agg(F.max("best").alias("best")).toArrow()
    best = np.zeros(most["a"].to_numpy().max(initial=0) + 1, np.int64)
    best[most["a"].to_numpy()] = most["best"].to_numpy()
    sizes = {r["shard"]: r["n"] for r in shards.select("shard", (F.octet_length("pairs") / 8).cast("bigint").alias("n")).collect()}

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), text.alias("text"))
    sums = [F.lit(0).cast("bigint"), F.lit(0).cast("bigint")]
    rounds = _rounds(sizes)
    for k, own in enumerate(rounds):
        held = docs.sparkSession.sparkContext.broadcast(Counts.collected(shards.where(F.col("shard").isin(own)), best))

        rows = rows.withColumn("found", F.arrow_udf(_weigher(definition, model, held), RESULT)("text"))
        sums = [sums[0] + F.col("found.n_best"), sums[1] + F.col("found.count_sum")]
        if k < len(rounds) - 1:
            rows = stored(rows.select("row", "text", sums[0].alias("n_best"), sums[1].alias("count_sum")), "pair-round")
            sums = [F.col("n_best"), F.col("count_sum")]
    return rows.select("row", *[f"found.{c}" for c in NAMES[:4]], sums[0].alias("n_best"), sums[1].alias("count_sum"), "found.groups")
