"""Columns of whole queries and the language statistics, recomputed plainly."""

from __future__ import annotations

import base64
import hashlib
import math
import struct
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash
from tokenizers import Tokenizer

from hourmart.llm import context, queries, slots
from tests.llm.test_text_operators import ODD


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A documents table of the odd texts, with ids that are not their places."""
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(7 * k + 3, t, "en") for k, t in enumerate(ODD)]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string").write.parquet(f"{path}/documents.parquet")
    return path


def crc(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_shards_equal_a_plain_assignment(spark, folder):
    def virtual(doc_id: int) -> int:
        return xxhash.xxh64_intdigest(struct.pack("<q", doc_id), xxhash.xxh64_intdigest(struct.pack("<i", slots.SEED), 42)) % slots.SLOTS

    docs = {7 * k + 3: (t or "").encode() for k, t in enumerate(ODD)}
    sizes = Counter({s: 0 for s in range(slots.SLOTS)})
    for doc_id, text in docs.items():
        sizes[virtual(doc_id)] += len(text) + 16
    shards, placed = [[0, 0] for _ in range(queries.SHARDS)], {}
    for own in sorted(sizes, key=lambda s: (-sizes[s], s)):
        placed[own] = min(range(queries.SHARDS), key=lambda k: (*shards[k], k))
        shards[placed[own]][0] += sizes[own]
        shards[placed[own]][1] += 1
    expected, held = {}, Counter()
    for doc_id in sorted(docs, key=lambda d: (virtual(d), d)):
        shard = placed[virtual(doc_id)]
        expected[doc_id] = (len(docs[doc_id]) + 16, zlib.crc32(docs[doc_id]), "bytes", shard, held[shard], None)
        held[shard] += 1
    found = queries.shard_assignment(spark, folder).collect()
    assert {r["doc_id"]: tuple(r)[1:7] for r in found} == expected and len(found) == len(docs)


def test_checksums_of_merged_ids_and_decoded_texts(spark, folder):
    with open(queries.vocabulary("byte_bpe_multi_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    found = {r["doc_id"]: tuple(r)[1:] for r in queries.merge_round_trip(spark, folder).collect()}
    for k, text in enumerate(ODD):
        ids = library.encode_ordinary(text or "")
        joined = ",".join(map(str, ids)).encode()
        assert found[7 * k + 3] == (len(ids), hashlib.sha256(joined).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest()), text


def test_checksums_of_token_files_and_packed_pieces(spark, folder):
    def encoded(name: str, end: int) -> dict[int, list[int]]:
        library = Tokenizer.from_file(queries.vocabulary(name))
        library.encode_special_tokens = True
        return {7 * k + 3: [*library.encode(t or "", add_special_tokens=False).ids, end] for k, t in enumerate(ODD)}

    start, expected = 0, {}
    for doc_id, ids in encoded("word_bpe_49k.json", 1).items():
        expected[doc_id] = (start, len(ids), crc(ids))
        start += len(ids)
    assert {r["doc_id"]: tuple(r)[1:4] for r in queries.token_files(spark, folder).collect()} == expected

    whole, pieces = encoded("byte_bpe_50k.json", 0), queries.packed_sequences(spark, folder).collect()
    for r in pieces:
        ids = whole[r["doc_id"]]
        assert r["ids_crc32"] == crc(ids[r["start"] : r["start"] + r["length"]]) and r["doc_tokens"] == len(ids)
    assert sum(r["length"] for r in pieces) == sum(map(len, whole.values()))


def test_code_lengths_equal_plain_partial_matching(spark):
    # Invented texts in two languages; the scored ones hold unknown bytes, unknown contexts and one language's words.
    learned = [("aa", "abra cadabra abra"), ("aa", "Bra abac"), ("bb", "zebra bazaar"), ("bb", ""), ("bb", "zz zz za")]
    scored = ["abra", "zebra zz", "", None, "qqq~ab", "\nab\n\nra", "é cadabra", "ABRA"]
    pad = "\n" * context.ORDER
    seen: dict[str, dict[bytes, Counter]] = {"aa": {}, "bb": {}}
    for language, text in learned:
        data = (pad + text.lower()).encode()
        for k in range(context.ORDER, len(data)):
            for order in range(context.ORDER + 1):
                seen[language].setdefault(data[k - order : k], Counter())[data[k]] += 1

    def chance(language: str, before: bytes, byte: int) -> float:
        shorter = chance(language, before[1:], byte) if before else 1 / context.SYMBOLS
        counts = seen[language].get(before)
        if not counts:
            return shorter
        return (counts[byte] or len(counts) * shorter) / (counts.total() + len(counts))

    rows = [(k, text, language) for k, (language, text) in enumerate(learned)]
    model = context.fit(spark.createDataFrame(rows, "id int, text string, lang string"))
    found = context.code_lengths(pa.array(scored), model)
    for k, text in enumerate(scored):
        data = (pad + (text or "").lower()).encode()
        for column, language in enumerate(model.languages):
            bits = -sum(math.log2(chance(language, data[i - context.ORDER : i], data[i])) for i in range(context.ORDER, len(data)))
            assert found[k, column] == pytest.approx(bits, abs=1e-3), (text, language)
