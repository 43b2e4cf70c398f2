"""From raw documents to packed training sequences, one written table a stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourmart.llm import context, packing, quality, queries, simhash
from hourmart.llm.storage import documents, stored

#: A text that takes more bits a byte in every known language is in none of them.
MAX_BITS_PER_BYTE = 6.0


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in one of the languages that the table's own labels name.

    Null and empty texts, and those without a letter, are in none.  Repeated rows are judged alike.
    """
    found = context.identify(docs, queries.languages(docs))
    return found.where((F.col("language") != context.UNDETERMINED) & (F.col("bits_per_byte") <= MAX_BITS_PER_BYTE)).select("row.*")


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules.

    Null, empty and other very short texts don't.  Repeated rows are judged alike.
    """
    return quality.profiled(docs, quality.references(docs)).where("kept").select("row.*")


def first_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each group of near-duplicates: that of the smallest id, null last.

    Rows are told apart by two hashes of all their columns, so ids may be null or repeated.
    """
    columns = [F.col(f"`{c}`") for c in docs.columns]
    content = [*columns, *[c.isNull() for c in columns]]  # a hash passes over nulls
    hashes = [F.xxhash64(F.lit(k), *content).alias(f"mark{k}") for k in (0, 1)]
    marked = docs.select(F.struct(*columns).alias("document"), *hashes)  # a struct, so that no column name can clash
    kind = f"struct<unnamed:boolean,doc_id:{docs.schema['doc_id'].dataType.simpleString()},mark0:bigint,mark1:bigint>"
    row = F.struct(F.col("document.doc_id").isNull(), F.col("document.doc_id"), "mark0", "mark1").cast(kind)
    found = simhash.near_duplicates(marked.select(row.alias("row"), "document.text"), shingle=3, radius=2, id_column="row")
    first = found.select("component.mark0", "component.mark1").distinct()
    return marked.join(first, ["mark0", "mark1"], "left_semi").dropDuplicates(["mark0", "mark1"]).select("document.*")


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids packed into sequences of 1024, a row per piece.

    A null or empty text is its end mark alone.  Repeated rows are packed each on their own.
    """
    return packing.packed(docs, queries.tokenizer("byte_bpe_50k.json"), end=0).withColumnRenamed("id", "doc_id")


STAGES = [
    ("language ID", known_language),
    ("quality rules", good_quality),
    ("SimHash near-dedup", first_of_near_duplicates),
    ("packing", training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages on the folder's documents; each is written before the next one reads it."""
    docs = documents(spark, folder)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-").lower())
    return STAGES[-1][1](spark, docs, folder)
