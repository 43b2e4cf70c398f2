"""The text operators against brute force, exact round trips and held-out accuracy, odd rows included."""

from __future__ import annotations

import base64
import os
import re

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from hourmart.llm import context, grades, huffman, merges, packing, quality, queries, simhash, slots, trie

# Invented texts: null, empty, blank, without words, repeated, very long, unusual white space and scripts.
ODD = [
    None, "", "   \n\t ", "a", "one two", "one two", "One TWO three", "the cat sat on the mat " * 40, "the cat sat on the mat " * 40 + "today",
    "x" * 3000, "日本語 の 文", "a  b   c\n \nd ", " lead and trail ", "café naïve ÉCOLE's we'll", "tab\tand nbsp em",
    "| # * $ <|endoftext|> %%", "123 4567 89!!!", "line\nline\n\nline\nother", "\U0001f600 emoji\U0001f600\U0001f600", "é combining İ", " ".join(f"word{k % 700}" for k in range(20_000)),
]


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts with a repeated row and columns that operators use for themselves."""
    rows = [(k, t, "en", k) for k, t in enumerate(ODD)] + [(3, "a", "en", 3)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, code bigint")


def components(codes: list[int], radius: int) -> list[int]:
    root = list(range(len(codes)))
    for _ in codes:
        for i, a in enumerate(codes):
            for j, b in enumerate(codes):
                if (a ^ b).bit_count() <= radius:
                    root[i] = root[j] = min(root[i], root[j])
    return root


def test_fingerprints_and_components(odd):
    def expected(text):
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", "".join(c.lower() if c < "\x80" else c for c in text or "")) if w]
        shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    found = {r["id"]: r for r in simhash.near_duplicates(odd, shingle=3, radius=2).collect()}
    codes = [expected(t) for t in ODD]
    assert [found[k]["code"] % (1 << 64) for k in range(len(ODD))] == codes
    assert [found[k]["component"] for k in range(len(ODD))] == components(codes, 2)


@pytest.mark.parametrize("radius", [0, 1, 2, 5])
def test_bit_planes_find_all_close_pairs(radius):
    random = np.random.default_rng(radius)
    base = random.integers(0, 1 << 63, 6, np.uint64)
    codes = base[random.integers(0, 6, 300)]
    for _ in range(4):
        codes = codes ^ (random.integers(0, 2, 300).astype(np.uint64) << random.integers(0, 64, 300).astype(np.uint64))
    groups = np.sort(random.integers(0, 5, 300))
    a, b = simhash.close_pairs(codes, groups, radius)
    brute = {(i, j) for i in range(300) for j in range(i) if groups[i] == groups[j] and int(codes[i] ^ codes[j]).bit_count() <= radius}
    assert {(max(x), min(x)) for x in zip(a.tolist(), b.tolist(), strict=True)} == brute


def test_quality_measures(odd):
    def measures(text):
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        seen: dict = {}
        for w in windows:
            seen[w] = seen.get(w, 0) + 1
        covered = {k + i for k, w in enumerate(windows) if seen[w] > 1 for i in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered)

    judged = quality.profiled(odd, quality.references(odd))
    found = {r["row"]["doc_id"]: r for r in judged.collect()}
    for k, text in enumerate(ODD):
        r = found[k]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == measures(text), text
        assert r["base_failed"] == (r["n_words"] < 50 or 2 * r["n_repeat_words"] > r["n_words"])
        assert not (r["kept"] and r["base_failed"])


def test_quality_keeps_prose_and_drops_tables_and_capitals(spark, small_folder):
    docs = spark.read.parquet(f"{small_folder}/documents.parquet")
    texts = docs.where("n_chars > 800 and text not like '%|%' and text not like '%!!%'")
    laden = F.length(F.regexp_replace("text", quality.SYMBOLS, "")) > 0.05 * F.length("text")
    prose = texts.where(~laden)
    reference = quality.references(docs)
    assert quality.profiled(texts.where(laden), reference).where("kept").isEmpty()
    kept = quality.profiled(prose, reference).where("not base_failed").agg(F.avg(F.col("kept").cast("int"))).first()[0]
    assert kept > 0.97
    shouted = prose.withColumn("text", F.upper("text"))
    assert quality.profiled(shouted, reference).where("kept").isEmpty()


def test_quality_judges_the_words_of_short_texts(spark, small_folder):
    folder = os.path.join(os.path.dirname(small_folder), "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("lang = 'en'")
    reference = quality.references(docs)
    prose = docs.where("n_chars > 800 and text not rlike '[#*$%&|<>]|!!'")
    prose = prose.select(F.array_join(F.slice(F.split("text", quality.BLANKS), 1, 60), " ").alias("text"))
    assert quality.profiled(prose, reference).where("not base_failed").agg(F.avg(F.col("kept").cast("int"))).first()[0] > 0.97
    # The cells of the table are made up for the test.
    table = " ".join(f"{a}{b} |" for a in ("entry", "column", "figure", "value", "total") for b in ("and", "ing", "ers", "ion", "ent", "est"))
    found = quality.profiled(spark.createDataFrame([(table,)], "text string"), reference).first()
    assert (found["n_words"], found["base_failed"], found["kept"]) == (60, False, False)


def test_quality_drops_prose_of_a_language_without_reference(spark, small_folder):
    folder = os.path.join(os.path.dirname(small_folder), "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("text", "lang")
    # Made up for the test: a language that has no common words of a few characters.
    signs = [" ".join("".join(chr(0x4E00 + (k * 997 + i * 31 + j * 7) % 20_000) for j in range(8)) for i in range(80)) for k in range(3)]
    long_words = spark.createDataFrame([(text, "long") for text in signs], docs.schema)
    reference = quality.references(docs.where("lang != 'de'").unionByName(long_words))
    prose = docs.where("lang = 'de' and length(text) > 800 and text not rlike '[#*$%&|<>]|!!'")
    judged = quality.profiled(prose, reference).where("not base_failed")
    assert judged.count() > 50 and judged.agg(F.avg(F.col("kept").cast("int"))).first()[0] < 0.03
    assert quality.profiled(long_words, reference).where("kept").count() == len(signs)


def test_shards_are_even_and_numbered(odd, tmp_path):
    docs = odd.sparkSession.range(3000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("é"), (F.col("id") % 90).cast("int")).alias("text"))
    placed = slots.build_map(docs, str(tmp_path), 7)
    rows = slots.with_positions(slots.sharded(docs, placed).select("row.doc_id", slots.text_bytes("row.text").alias("size"), "slot", "shard"), ["doc_id"]).toPandas()
    assert len(rows) == 3000
    totals = rows.groupby("shard")["size"].sum()
    assert totals.max() - totals.min() <= rows["size"].max()
    for _, own in rows.groupby("shard"):
        assert sorted(own["position"]) == list(range(len(own)))


def test_rebalancing_moves_few_slots():
    sizes = {k: 50 + k % 7 for k in range(1000)}
    before = slots.balanced(sizes, 10)
    after = slots.rebalanced(before, sizes, 11)
    totals = [sum(sizes[s] for s, shard in after.items() if shard == k) for k in range(11)]
    assert max(totals) - min(totals) <= 60
    assert sum(before[s] != after[s] for s in sizes) <= 1000 / 11 + 11
    assert set(slots.rebalanced(before, sizes, 9).values()) == set(range(9))


def test_a_rebalanced_map_is_the_next_version(spark, tmp_path):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), (F.col("id") % 90).cast("int")).alias("text"))
    path = str(tmp_path / "map")
    first = {r["slot"]: r["shard"] for r in slots.build_map(docs.where("doc_id < 2000"), path, 7, slots=500).collect()}
    second = {r["slot"]: r["shard"] for r in slots.rebalance_map(docs, path, 8, slots=500).collect()}
    sizes = dict.fromkeys(range(500), 0) | {r["slot"]: r["bytes"] for r in slots.slot_sizes(docs, "doc_id", "text", 500).collect()}
    assert second == slots.rebalanced(first, sizes, 8) and set(second.values()) == set(range(8))
    assert slots.map_versions(spark, path) == {1: True, 2: True}
    assert {r["slot"]: r["shard"] for r in slots.read_map(spark, path, 1).collect()} == first


def test_an_older_map_places_newer_documents(spark, tmp_path):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("text").alias("text"))
    older = slots.build_map(docs.where("doc_id < 100"), str(tmp_path), 7)
    found = slots.sharded(docs, older).groupBy("shard").count().collect()
    assert sum(r["count"] for r in found) == 3000 and len(found) == 7


def test_expected_grades_order_held_out_documents(spark, small_folder):
    folder = os.path.join(os.path.dirname(small_folder), "sf0.1")
    rated = spark.read.parquet(f"{folder}/documents.parquet").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    rated = rated.select(F.col("doc_id").alias("id"), "text", F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).otherwise(2).alias("grade"))
    model = grades.fit(rated.where("id % 4 != 0"))
    assert (np.diff(model.thresholds) > 0).all()
    found = grades.graded(rated.where("id % 4 = 0"), model, "id").join(rated.select("id", "grade"), "id").toPandas()
    means = found.groupby("grade")["expected_grade"].mean()
    assert means[0] + 0.5 < means[2] and means[1] + 0.3 < means[2]
    assert ((found["top_probability"] >= 0.5) == (found["grade"] == 2)).mean() > 0.9


def test_grades_of_odd_texts(odd):
    model = grades.fit(odd.select(F.col("doc_id").alias("id"), "text", (F.col("doc_id") % 3).alias("grade")))
    assert grades.graded(odd, model).where("expected_grade between 0 and 2").count() == len(ODD) + 1


def test_language_of_held_out_documents(spark, small_folder):
    folder = os.path.join(os.path.dirname(small_folder), "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = queries.language_predictions(spark, folder).join(docs.select("doc_id", "lang"), "doc_id").where("held_out")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_language_of_odd_texts(odd):
    labelled = odd.select(F.col("doc_id").alias("id"), "text", F.when(F.col("doc_id") % 2 == 0, "aa").otherwise("bb").alias("lang"))
    found = {r["row"]["doc_id"]: r for r in context.identify(odd, context.fit(labelled)).collect()}
    for k, text in enumerate(ODD):
        assert (found[k]["language"] == "und") == (not any(c.isalpha() for c in text or "")), text
        assert 0 <= found[k]["score"] <= 1


def test_context_statistics_are_a_distribution(odd):
    model = context.fit(odd.select(F.col("doc_id").alias("id"), "text", "lang"))
    total = np.exp2(-model.bits.reshape(-1, context.SYMBOLS, 1).astype(float)).sum(1)
    assert total.max() < 1.001  # escapes give some of it away


def test_merges_equal_tiktoken(odd):
    with open(queries.vocabulary("byte_bpe_multi_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    merger = merges.Merges(ranks)
    coded = merger.encoded(odd)
    found = {r["doc_id"]: r for r in coded.select("row.doc_id", "ids", merger.decoded(F.col("ids")).alias("bytes")).collect()}
    for k, text in enumerate(ODD):
        assert [int(i) for i in found[k]["ids"]] == library.encode_ordinary(text or ""), text
        assert bytes(found[k]["bytes"]) == (text or "").encode()


def expected_ids(name: str, end: int) -> list[list[int]]:
    library = Tokenizer.from_file(queries.vocabulary(name))
    library.encode_special_tokens = True
    return [library.encode(t or "", add_special_tokens=False).ids + [end] for t in ODD]


def test_packed_pieces_hold_every_id_once(odd):
    pieces = packing.packed(odd, queries.tokenizer("byte_bpe_50k.json"), end=0, length=64).toPandas()
    expected = expected_ids("byte_bpe_50k.json", 0)
    for k, ids in enumerate(expected):
        own = pieces[pieces["id"] == k].drop_duplicates(["start"] if k == 3 else None).sort_values("start")
        assert np.frombuffer(b"".join(own["ids"]), "<u4").tolist() == ids, ODD[k]
        assert own["start"].tolist() == list(range(0, len(ids), 64)) and set(own["doc_tokens"]) == {len(ids)}
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum().tolist()[:-1]] and own["length"].sum() <= 64
    assert pieces["sequence_id"].nunique() <= pieces["length"].sum() / 64 + 2


def test_first_fit_equals_a_plain_search():
    sizes = np.random.default_rng(1).integers(1, 100, 2000)
    tree, rooms = packing.BinTree(100), []
    for size in sizes.tolist():
        first = next((k for k, room in enumerate(rooms) if room >= size), len(rooms))
        if first == len(rooms):
            rooms.append(100)
        assert tree.place(size) == (first, 100 - rooms[first])
        rooms[first] -= size


def test_token_files_round_trip(odd, tmp_path):
    huffman.write_tokens(odd, str(tmp_path), queries.tokenizer("word_bpe_49k.json"), end=1)
    found = huffman.read_tokens(odd.sparkSession, str(tmp_path)).orderBy("start").collect()
    assert [r["id"] for r in found] == sorted([*range(len(ODD)), 3])
    expected, start = expected_ids("word_bpe_49k.json", 1), 0
    for r in found:
        assert r["start"] == start and np.frombuffer(r["ids"], "<u4").tolist() == expected[r["id"]], ODD[r["id"]]
        start += r["n_tokens"]


def test_code_lengths_are_complete_and_limited():
    counts = np.random.default_rng(2).zipf(1.3, 3000)
    free, limited = huffman.code_lengths(counts, 40), huffman.code_lengths(counts, 13)
    for lengths in (free, limited):
        assert np.sum(2.0**-lengths) == 1
    assert limited.max() == 13 and (counts * free).sum() <= (counts * limited).sum() <= 1.05 * (counts * free).sum()
    assert huffman.code_lengths(np.array([0, 5])).tolist() == [0, 1]


def test_trie_counts_equal_single_words(odd):
    scores = trie.zipf_scores(["▁", "▁the", "a", "t", "th", "he", "cat", "c", "at", "e", "o", "one", "n", "s", "▁o", "ne", "x", "xx"])

    def alone(word):
        best = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            options = [(best[k][0] + scores[word[k:end]], -best[k][1] - 1) for k in range(end) if word[k:end] in scores]
            options.append((best[end - 1][0] + trie.UNCOVERED, -best[end - 1][1] - len(word[end - 1].encode())))
            top = max(options)
            best.append((top[0], -top[1]))
        return best[-1][1]

    found = {r["id"]: r for r in trie.token_counts(odd, scores).collect()}
    for k, text in enumerate(ODD):
        words = (text or "").split()
        known = {w: alone("▁" + w) for w in set(words)}
        assert (found[k]["n_words"], found[k]["n_tokens"]) == (len(words), sum(known[w] for w in words)), text


def test_operators_take_empty_tables(odd, tmp_path):
    none = odd.where("doc_id < 0")
    tokenizer = queries.tokenizer("byte_bpe_50k.json")
    assert simhash.near_duplicates(none, 3, 2).isEmpty()
    assert quality.profiled(none, quality.references(none)).isEmpty()
    assert packing.packed(none, tokenizer, 0).isEmpty()
    huffman.write_tokens(none, str(tmp_path / "tokens"), tokenizer, 0)
    assert huffman.read_tokens(odd.sparkSession, str(tmp_path / "tokens")).isEmpty()
    assert slots.sharded(none, slots.build_map(none, str(tmp_path / "map"), 4)).isEmpty()
    assert trie.token_counts(none, {}).isEmpty()
    assert context.identify(none, context.fit(none.select(F.col("doc_id").alias("id"), "text", "lang"))).isEmpty()
    assert grades.graded(none, grades.fit(none.select(F.col("doc_id").alias("id"), "text", F.lit(1).alias("grade")))).isEmpty()


def test_pipeline_keeps_clean_documents_once(spark, small_folder):
    docs = spark.read.parquet(f"{small_folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small_folder)
        assert kept.columns == docs.columns
        docs = spark.createDataFrame(kept.toPandas(), kept.schema)
    assert docs.count() > 100 and docs.count() == docs.select("text").distinct().count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, small_folder)
    assert packed.select("doc_id").distinct().count() == docs.count()
    piece = packed.first()
    assert len(piece["ids"]) == 4 * piece["length"] > 0


def test_pipeline_keeps_one_row_of_each_group(spark):
    # Made up for the test: repeated rows, null ids, and two texts under one id.
    a, b, c, d = (" ".join(f"{name}{k}" for k in range(60)) for name in "abcd")
    rows = [(1, a, "en"), (1, a, "en"), (2, b, "en"), (5, b, "en"), (5, c, "en"), (None, c, "en"), (None, d, "en"), (None, d, None), (None, d, "en")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    kept = corpus_pipeline.first_of_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept.collect()) == [(0, d), (1, a), (2, b), (5, c)]
    clashing = corpus_pipeline.first_of_near_duplicates(spark, docs.withColumns({"mark0": F.lit("x"), "document": F.lit(7)}), "")
    assert {(r["mark0"], r["document"]) for r in clashing.collect()} == {("x", 7)} and clashing.columns[-2:] == ["mark0", "document"]
