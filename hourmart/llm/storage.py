"""Intermediate tables in the folder that every executor shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourmart.session import scratch_folder


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table of a folder."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once under ``spark.checkpoint.dir`` and read back.

    This cuts the lineage: a lost executor costs a new read, not a new
    computation, and the planner knows the true size of what follows.
    """
    path = scratch_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
