"""Readers for the source tables.

Every table is read with its declared schema, so a drifting file fails loudly
instead of silently changing types.  Reads are lazy: filters and projections
applied later are pushed into the Parquet scan by Catalyst.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from hourmart.sources.schemas import SOURCE_TABLES


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema."""
    schema = SOURCE_TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def landed_columns(spark: SparkSession, path: str) -> list[str]:
    """Every column that the landed Parquet files at ``path`` (a file, folder or pattern) really have.

    Only the files' footers are read.  Data is read with the declared schema,
    which would show a renamed column as one full of NULLs.
    """
    return spark.read.option("mergeSchema", "true").parquet(path).columns


def read_seed_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed CSV seed with declared types; an empty field is NULL."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("nullValue", "")
        .option("emptyValue", None)
        .csv(path)
    )


def provider_landing_pattern(folder: str) -> str:
    """Glob matching landed provider files in ``folder``.

    Deliveries land as ``provider_rows*.parquet`` files; a stream over this
    pattern picks up every new file once.
    """
    return os.path.join(folder, "provider_rows*.parquet")


class Tables:
    """Lazy accessors for the tables of one source folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in SOURCE_TABLES:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)
