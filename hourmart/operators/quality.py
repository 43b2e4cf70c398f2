"""Data-quality checks on staging, the history and the marts.

Checks are DataFrames too: each returns its findings as rows so they can be
stored, joined and compared like any other result.  NULL counts for many
columns come from one aggregation pass; uniqueness and reference checks
aggregate before they join, so a hot key costs one row, not one row per
occurrence.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourmart.functions.keys import date_key, location_key, text_key
from hourmart.functions.measures import MEASURES, MISSING_MARKER, SYMBOL_STAGE

NOT_NULL = "not_null"
UNIQUE = "unique"

# The declared checks: table -> (columns that must not be NULL, unique key).
DECLARED_CHECKS: dict[str, tuple[list[str], str]] = {
    "weather_raw_p": (["weather_data_id", "latitude", "longitude", "validdate", "load_timestamp"], "weather_data_id"),
    "d_date": (["date_id", "date", "year", "month", "day", "day_of_week"], "date_id"),
    "d_location": (["location_id", "latitude", "longitude"], "location_id"),
    "d_unit": (["unit_id", "unit"], "unit_id"),
    "d_weather_condition": (["weather_condition_id", "condition_description"], "weather_condition_id"),
    "f_weather_data": (["weather_data_id", "date_id", "location_id"], "weather_data_id"),
}

# Closed plausibility bounds per staged measure.
MEASURE_BOUNDS: dict[str, tuple[float, float]] = {
    "t_2m": (-90.0, 60.0),
    "precip_1h": (0.0, 500.0),
    "relative_humidity_2m": (0.0, 100.0),
    "msl_pressure": (850.0, 1090.0),
    "dew_point_2m": (-90.0, 60.0),
    "wind_speed_2m": (0.0, 500.0),
    "total_cloud_cover": (0.0, 100.0),
}


def null_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """(column_name, null_rows) for every column, computed in one pass."""
    columns = columns or df.columns
    counts = df.agg(*[F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(c) for c in columns])
    return counts.unpivot([], columns, "column_name", "null_rows")


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """(key_value, occurrences) for non-NULL key values occurring more than once."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(F.col(key).cast("string").alias("key_value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def check_unique(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Duplicated keys of several tables: (table_name, key_value, occurrences)."""
    parts = [duplicate_keys(df, key).select(F.lit(name).alias("table_name"), "*") for name, (df, key) in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def check_suite(tables: dict[str, DataFrame], checks: dict[str, tuple[list[str], str]] = DECLARED_CHECKS) -> DataFrame:
    """Run the declared not-null and unique checks; one row per check with its failures."""
    parts = []
    for name, (not_null, key) in checks.items():
        df = tables[name]
        nulls = null_counts(df, not_null).select(
            F.lit(name).alias("table_name"),
            "column_name",
            F.lit(NOT_NULL).alias("check_name"),
            F.col("null_rows").alias("failures"),
        )
        dup = duplicate_keys(df, key).agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit(name).alias("table_name"), F.lit(key).alias("column_name"), F.lit(UNIQUE).alias("check_name"), "failures"
        )
        parts += [nulls, dup]
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("failures", F.col("failures").cast("bigint")).withColumn("passed", F.col("failures") == 0)


def _null_source_key(fk: str) -> F.Column:
    if fk == "location_id":
        return location_key(F.lit(None).cast("double"), F.lit(None).cast("double"))
    if fk == "date_id":
        return date_key(F.lit(None).cast("timestamp_ntz"))
    return text_key(F.lit(None).cast("string"))


def foreign_keys() -> list[tuple[str, str, str]]:
    """(fact column, dimension name, dimension key) of the ten fact foreign keys."""
    fks = [
        ("date_id", "d_date", "date_id"),
        ("location_id", "d_location", "location_id"),
        ("weather_condition_id", "d_weather_condition", "weather_condition_id"),
    ]
    fks += [(f"{b}_unit_id", "d_unit", "unit_id") for _, b in MEASURES]
    return fks


def check_references(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Per foreign key: rows whose source was NULL, and other rows matching no dimension row.

    The fact is first reduced to (column, key, rows) - one row per distinct
    key - so the dimension joins see a handful of rows even for a huge fact.
    """
    fks = foreign_keys()
    cols = [fk for fk, _, _ in fks]
    long = fact.select(*cols).unpivot([], cols, "fk_column", "key")
    per_key = long.groupBy("fk_column", "key").agg(F.count(F.lit(1)).alias("rows"))
    targets = reduce(
        DataFrame.unionByName,
        [dims[dim].select(F.lit(fk).alias("fk_column"), F.col(pk).alias("key")) for fk, dim, pk in fks],
    ).distinct()
    null_keys = reduce(
        DataFrame.unionByName,
        [fact.sparkSession.range(1).select(F.lit(fk).alias("fk_column"), _null_source_key(fk).alias("null_key")) for fk, _, _ in fks],
    )
    matched = per_key.join(targets.withColumn("__hit", F.lit(True)), ["fk_column", "key"], "left")
    flagged = matched.join(null_keys, "fk_column", "left")
    is_null_source = F.col("key") == F.col("null_key")
    summary = flagged.groupBy("fk_column").agg(
        F.sum(F.when(is_null_source, F.col("rows")).otherwise(F.lit(0))).alias("null_source_rows"),
        F.sum(F.when(~is_null_source & F.col("__hit").isNull(), F.col("rows")).otherwise(F.lit(0))).alias("orphan_rows"),
    )
    all_fks = fact.sparkSession.createDataFrame([(fk,) for fk in cols], "fk_column string")
    return all_fks.join(summary, "fk_column", "left").select(
        "fk_column",
        F.coalesce("null_source_rows", F.lit(0)).cast("bigint").alias("null_source_rows"),
        F.coalesce("orphan_rows", F.lit(0)).cast("bigint").alias("orphan_rows"),
    )


def range_failures(staged: DataFrame, bounds: dict[str, tuple[float, float]] = MEASURE_BOUNDS) -> DataFrame:
    """One row per (distinct staged row, measure) that fails: -999 marker or out of bounds."""
    rows = staged.distinct()
    names = list(bounds)
    stack = ", ".join(f"'{c}', `{c}`" for c in names)
    long = rows.select(
        "lat", "lon", "validdate", "load_timestamp", F.expr(f"stack({len(names)}, {stack}) as (column_name, value)")
    )
    lo = F.coalesce(*[F.when(F.col("column_name") == c, F.lit(b[0])) for c, b in bounds.items()])
    hi = F.coalesce(*[F.when(F.col("column_name") == c, F.lit(b[1])) for c, b in bounds.items()])
    reason = F.when(F.col("value") == MISSING_MARKER, "missing_marker").when(
        (F.col("value") < lo) | (F.col("value") > hi), "out_of_range"
    )
    return long.withColumn("reason", reason).where(F.col("reason").isNotNull())


def clean_rows(staged: DataFrame, failures: DataFrame) -> DataFrame:
    """Distinct staged rows with no failing measure."""
    keys = ["lat", "lon", "validdate", "load_timestamp"]
    return staged.distinct().join(failures.select(*keys).distinct(), keys, "left_anti")


def unit_consistency(staged: DataFrame, data_parameters: DataFrame) -> DataFrame:
    """Per staged unit column and value (NULL included): rows and whether the unit is configured."""
    unit_cols = [f"{s}_unit" for s, _ in MEASURES]
    stack = ", ".join(f"'{c}', `{c}`" for c in unit_cols)
    long = staged.select(F.expr(f"stack({len(unit_cols)}, {stack}) as (unit_column, unit)"))
    counts = long.groupBy("unit_column", "unit").agg(F.count(F.lit(1)).alias("rows"))
    # The configured units are bounded by the variables list.
    known = data_parameters.where(F.col("dataitem_unit").isNotNull()).select(
        F.col("dataitem_unit").alias("unit"), F.lit(True).alias("__known")
    ).distinct()
    joined = counts.join(known, "unit", "left")
    return joined.select("unit_column", "unit", "rows", F.coalesce("__known", F.lit(False)).alias("known"))


def batch_duplicates(staged: DataFrame) -> DataFrame:
    """Staged location-hours occurring more than once, with loads, versions and newest load."""
    every = F.struct(*[F.col(c) for c in staged.columns])
    return (
        staged.groupBy("lat", "lon", "validdate")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("load_timestamp").alias("loads"),
            F.count_distinct(every).alias("versions"),
            F.max("load_timestamp").alias("newest_load"),
        )
        .where(F.col("rows") > 1)
    )


def staging_pending(staged: DataFrame) -> DataFrame:
    """Rows left in staging; any row means the previous run stopped before its last step."""
    return staged.agg(F.count(F.lit(1)).alias("pending_rows")).withColumn("pending", F.col("pending_rows") > 0)



def staging_replay_audit(staged: DataFrame) -> DataFrame:
    """Measures whose value or unit changed between two successive loads of one location-hour.

    A copy of a row equals the row before it and reports nothing, so copies
    need no separate step.
    """
    measures = [(c, F.col(c).cast("double"), F.col(f"{c}_unit")) for c, _ in MEASURES]
    measures.append((SYMBOL_STAGE, F.col(SYMBOL_STAGE).cast("double"), F.lit(None).cast("string")))
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), v.alias("value"), u.alias("unit")) for c, v, u in measures])
    loads = staged.select("lat", "lon", "validdate", "load_timestamp", values.alias("new"))
    by_key = Window.partitionBy("lat", "lon", "validdate").orderBy("load_timestamp")
    before = loads.withColumns({"old": F.lag("new").over(by_key), "old_load": F.lag("load_timestamp").over(by_key)}).where("old is not null")
    each = before.select("lat", "lon", "validdate", "old_load", "load_timestamp", F.explode(F.arrays_zip("old", "new")).alias("pair"))
    same = F.col("pair.old.value").eqNullSafe(F.col("pair.new.value")) & F.col("pair.old.unit").eqNullSafe(F.col("pair.new.unit"))
    return each.where(~same).select(
        "lat", "lon", "validdate", "pair.new.column_name", "old_load", F.col("load_timestamp").alias("new_load"),
        F.col("pair.old.value").alias("old_value"), F.col("pair.new.value").alias("new_value"),
        F.col("pair.old.unit").alias("old_unit"), F.col("pair.new.unit").alias("new_unit"),
    )
