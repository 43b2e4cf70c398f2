"""Byte-level BPE as Spark expressions: ranked merges folded over the bytes of words."""

from __future__ import annotations

import base64
import json
import zlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space as Unicode has it; Java's own class is ASCII only.
SPACE = r"\x09-\x0D\x20\x85\xA0  -     　"
#: Pieces that are merged on their own: contractions, letters, digits, other characters, white space.
PATTERN = rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
#: Lists that the rank map and the remembered words are dealt into by a checksum, to be found without a search.
RANK_LISTS, WORD_LISTS = 1 << 14, 1 << 15
#: Words whose ids are remembered, and the documents they are taken from, about.
REMEMBERED_WORDS = 150_000
SAMPLE_DOCUMENTS = 20_000
#: Above every number of a pair that has a rank.
NO_MERGE = 1 << 62


def _table(values: dict[str, int | str], lists: int, kind: str) -> Column:
    """A literal map, dealt into lists by the checksum of the key."""
    dealt: list[dict[str, int | str]] = [{} for _ in range(lists)]
    for key, value in values.items():
        dealt[zlib.crc32(key.encode()) % lists][key] = value
    return F.from_json(F.lit(json.dumps(dealt, ensure_ascii=False)), f"array<map<string,{kind}>>")


def _found(table: Column, lists: int, key: Column) -> Column:
    """The value of ``key`` in a literal map, null if it has none."""
    return F.element_at(F.get(table, (F.crc32(key.cast("binary")) % lists).cast("int")), key)


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def merged(word: Column, ranks: Column) -> Column:
    """The token ids of one word, whose bytes are the characters U+0000 to U+00FF of ``word``.

    The state of the fold is one number a part, and one for the end of the word:
    the rank of the part and its right neighbour together in the high half, where
    the part begins in the low half.  The smallest number is thus the pair of
    lowest rank, the first of equals.  A step merges it and looks up the two new
    neighbours; when no pair has a rank, the state stays.  A part's rank is its id.
    """
    n = F.length(word)
    rank = lambda a, b: _found(ranks, RANK_LISTS, F.substring(word, a, b - a))
    numbered = lambda a, b: F.coalesce(F.shiftleft(rank(a, b).cast("bigint"), 32), F.lit(NO_MERGE)) + a
    begin = lambda number: number.bitwiseAND(F.lit((1 << 32) - 1)).cast("int")
    bytes_alone = F.transform(F.sequence(F.lit(1), n + 1), lambda a: F.when(a < n, numbered(a, a + 2)).otherwise(F.lit(NO_MERGE) + a))

    def merge(s: Column, i: Column) -> Column:
        """Merge parts i and i + 1 (counted from 0)."""
        at = lambda k: begin(F.get(s, k))
        before, own = numbered(at(i - 1), at(i + 2)), numbered(at(i), at(i + 3))
        left = F.filter(s, lambda _, k: k != i + 1)
        return F.transform(left, lambda x, k: F.when((k < i - 1) | (k > i), x).when(k == i, own).otherwise(before))

    def step(s: Column, _: Column) -> Column:
        lowest = F.array_min(s)
        return F.when(lowest >= NO_MERGE, s).otherwise(_let((F.array_position(s, lowest) - 1).cast("int"), lambda i: merge(s, i)))

    ids = lambda s: F.transform(F.slice(s, F.lit(1), F.size(s) - 1), lambda x, k: rank(begin(x), begin(F.get(s, k + 1))))
    whole = _found(ranks, RANK_LISTS, word)
    return F.when(whole.isNotNull(), F.array(whole)).otherwise(F.aggregate(F.sequence(F.lit(1), n), bytes_alone, step, ids))


def as_bytes(text: Column) -> Column:
    """The UTF-8 bytes of a text as the characters U+0000 to U+00FF."""
    return F.decode(text.cast("binary"), "ISO-8859-1")


def _joined_ids(word: Column, ranks: Column) -> Column:
    return F.array_join(_let(as_bytes(word), lambda w: merged(w, ranks)).cast("array<string>"), ",")


class Merges:
    """Encoding and decoding by the ranks of a vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = _table({k.decode("latin-1"): v for k, v in ranks.items()}, RANK_LISTS, "int")
        pieces = ["" for _ in range(max(ranks.values()) + 1)]
        for piece, rank in ranks.items():
            pieces[rank] = base64.b64encode(piece).decode()
        # Parsing is done once, by the planner; a higher-order function here would run anew for every row.
        self.pieces = F.from_json(F.lit(json.dumps(pieces)), "array<binary>")

    def frequent(self, docs: DataFrame, text: str) -> Column:
        """The ids of frequent words as a literal map.

        It only saves time: what is not in it is merged where it occurs.  Words
        are counted in about ``SAMPLE_DOCUMENTS`` documents.
        """
        share = min(1.0, SAMPLE_DOCUMENTS / max(1, docs.count()))
        sample = docs.select(text).where(F.pmod(F.xxhash64(text), F.lit(1 << 20)) < int(share * (1 << 20)))
        words = sample.select(F.explode(F.regexp_extract_all(text, F.lit(PATTERN), F.lit(0))).alias("word")).groupBy("word").count()
        top = words.where("count > 1").orderBy(F.desc("count"), "word").limit(REMEMBERED_WORDS)
        ids = _let(self.ranks, lambda ranks: _joined_ids(F.col("word"), ranks))
        return _table({r["word"]: r["ids"] for r in top.select("word", ids.alias("ids")).toLocalIterator()}, WORD_LISTS, "string")

    def encoded(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Each row of ``docs`` as the struct ``row``, with ``ids``, its text's token ids in decimal, as an array of strings.

        Null and empty texts have none.
        """
        known = self.frequent(docs, text)
        row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
        words = docs.select(row, F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(PATTERN), F.lit(0)).alias("words"))
        # Each literal stands in the plan once and is handed on by name.
        own = lambda ranks, known: F.transform("words", lambda w: F.coalesce(_found(known, WORD_LISTS, w), _joined_ids(w, ranks)))
        joined = _let(self.ranks, lambda ranks: _let(known, lambda k: F.array_join(own(ranks, k), ",")))
        return words.select("row", F.array_remove(F.split(joined, ","), "").alias("ids"))

    def decoded(self, ids: Column) -> Column:
        """The bytes that an array of ids stands for."""
        return _let(self.pieces, lambda pieces: F.array_join(F.transform(ids, lambda i: F.get(pieces, i.cast("int")).cast("string")), "")).cast("binary")
