"""The operators applied to whole tables of a folder, with what identifies their results.

Each function takes ``(spark, folder)`` and returns a DataFrame.  Long results
(texts, token ids) are reduced to lengths and checksums.  Vocabulary files are
read from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import base64
import os

import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourmart.llm import alignment, context, grades, huffman, lattice, lines, merges, packing, quality, simhash, slots, trie, whitening
from hourmart.llm.storage import documents
from hourmart.session import scratch_folder

SHARDS = 40


def vocabulary(name: str) -> str:
    """The path of a vocabulary file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def tokenizer(name: str) -> str:
    """The definition of a tokenizer of the tokenizers library."""
    with open(vocabulary(name), encoding="utf-8") as file:
        return file.read()


def held_out(key: str = "doc_id") -> Column:
    """A third of all documents, which no language statistics may come from."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1


def text_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate texts: fingerprints of three-word shingles that differ in two bits at most."""
    found = simhash.near_duplicates(documents(spark, folder), shingle=3, radius=2)
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id"))


def quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of each text, and whether it is like its language."""
    docs = documents(spark, folder)
    judged = quality.profiled(docs.select("doc_id", "text"), quality.references(docs))
    return judged.select("row.doc_id", *[c for c in judged.columns if c != "row"])


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Documents dealt to shards of nearly equal bytes through virtual slots."""
    docs = documents(spark, folder).select("doc_id", "text")
    placed = slots.build_map(docs, scratch_folder(spark, "slot-map"), SHARDS)
    rows = slots.sharded(docs, placed).select(
        "row.doc_id", slots.text_bytes("row.text").alias("size"), F.coalesce(F.crc32(F.col("row.text").cast("binary")), F.lit(0)).alias("text_crc32"), "slot", "shard"
    )
    return slots.with_positions(rows, ["doc_id", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("position").cast("bigint").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), F.col("slot").alias("virtual_slot"),
    )


def quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected quality grade of each text: 0 toxic, 1 poor, 2 good."""
    docs = documents(spark, folder).select("doc_id", "text")
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when((F.col("quality") == 1) & (F.col("toxic") == 0), 2)
    ratings = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", grade.alias("grade"))
    model = grades.fit(docs.join(ratings, "doc_id").withColumnRenamed("doc_id", "id"))
    found = grades.graded(docs, model)
    return found.select(F.col("id").alias("doc_id"), "expected_grade", "top_probability", (F.col("top_probability") >= 0.5).alias("selected"))


def vector_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate embeddings: a cosine of 0.9 or more."""
    found = lattice.near_duplicates(spark.read.parquet(f"{folder}/embeddings.parquet"), 0.9)
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept"))


def languages(docs: DataFrame) -> context.ContextModel:
    """The language model of a documents table, without the held-out third."""
    return context.fit(docs.where(~held_out()).select(F.col("doc_id").alias("id"), "text", "lang"))


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each text."""
    docs = documents(spark, folder)
    found = context.identify(docs.select("doc_id", "text"), languages(docs))
    return found.select("row.doc_id", held_out("row.doc_id").alias("held_out"), F.col("language").alias("lang_pred"), "score", "bits_per_byte")


def merge_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Each text encoded by ranked byte merges and decoded again."""
    with open(vocabulary("byte_bpe_multi_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, file)}
    merger = merges.Merges(ranks)
    coded = merger.encoded(documents(spark, folder).select("doc_id", "text"))
    return coded.select(
        "row.doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"), F.sha2(merger.decoded(F.col("ids")), 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Documents packed into sequences of 1024 tokens."""
    pieces = packing.packed(documents(spark, folder), tokenizer("byte_bpe_50k.json"), end=0)
    return pieces.select(F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of all documents, written to compressed files and read back."""
    path = scratch_folder(spark, "token-files")
    huffman.write_tokens(documents(spark, folder), path, tokenizer("word_bpe_49k.json"), end=1)
    return huffman.read_tokens(spark, path).select(F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def unigram_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each text under a unigram vocabulary."""
    model = sentencepiece.SentencePieceProcessor(model_file=vocabulary("piece_bpe_32k.model"))
    pieces = [model.id_to_piece(k) for k in range(model.get_piece_size()) if not (model.is_control(k) or model.is_unknown(k) or model.is_byte(k))]
    return trie.token_counts(documents(spark, folder), trie.zipf_scores(pieces)).withColumnRenamed("id", "doc_id")


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Each text's tokens under two tokenizers, aligned, and how often their ids meet."""
    with open(vocabulary("piece_bpe_32k.model"), "rb") as file:
        found = alignment.aligned(documents(spark, folder).select("doc_id", "text"), tokenizer("byte_bpe_50k.json"), file.read())
    checksum = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    return found.select("row.doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", checksum)


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings in their eight largest principal components, each of variance 1."""
    found = whitening.whitened(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return found.select("row.vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error")


def repeated_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Each text without the lines that earlier documents hold."""
    found = lines.deduplicated(documents(spark, folder).select("doc_id", "text"))
    return found.select("row.doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
