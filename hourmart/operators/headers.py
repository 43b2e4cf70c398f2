"""Provider headers: validation and the split into value and unit columns.

The provider delivers one column per requested variable, named after the
request spec in lower case with ``:`` written as ``__`` (``t_2m:C`` arrives as
``t_2m__c``).  Staging stores the value under the text before the colon and
the unit, as configured, in a ``<name>_unit`` column.  The symbol code has no
unit column and is stored as an integer.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourmart.functions.measures import MEASURES
from hourmart.sources.schemas import STAGED_ROWS, Measures, staging_schema
from hourmart.sources.store import conform

KEY_COLUMNS = ("lat", "lon", "validdate")
LANDING_COLUMNS = ("received_at",)
SYMBOL_MARK = "weather_symbol"


@dataclass(frozen=True)
class Spec:
    """One requested variable: ``t_2m:C`` -> provider ``t_2m__c``, staging ``t_2m`` + ``t_2m_unit``."""

    text: str

    def __post_init__(self):
        if self.text.count(":") != 1:
            raise ValueError(f"a request spec needs exactly one ':' between name and unit: {self.text!r}")

    @property
    def name(self) -> str:
        return self.text.split(":")[0]

    @property
    def unit(self) -> str:
        return self.text.split(":")[1]

    @property
    def provider_column(self) -> str:
        return self.text.lower().replace(":", "__")

    @property
    def staging_column(self) -> str:
        return self.name.lower()

    @property
    def is_symbol(self) -> bool:
        return SYMBOL_MARK in self.text

    @property
    def unit_column(self) -> str | None:
        return None if self.is_symbol else f"{self.staging_column}_unit"


def classify_headers(columns: list[str], specs: list[str]) -> list[tuple[str, str, str, str | None, bool]]:
    """(column_name, status, name, unit, ok) for every landed column and missing spec.

    ``key`` for lat, lon, validdate; ``landing`` for received_at; ``requested``
    for the column form of an active spec; ``invalid`` for a name with two or
    more ``__``; ``not_requested`` for another name with one ``__``;
    ``unknown`` otherwise; plus ``missing`` for each spec whose column form is
    absent.  ``ok`` is the same on every row: no invalid, unknown or missing.
    """
    forms = [s.lower().replace(":", "__") for s in specs]
    rows: list[tuple[str, str]] = []
    for c in columns:
        if c in KEY_COLUMNS:
            status = "key"
        elif c in LANDING_COLUMNS:
            status = "landing"
        elif c in forms:
            status = "requested"
        elif c.count("__") >= 2:
            status = "invalid"
        elif c.count("__") == 1:
            status = "not_requested"
        else:
            status = "unknown"
        rows.append((c, status))
    rows += [(f, "missing") for f in dict.fromkeys(forms) if f not in columns]
    ok = not any(st in ("invalid", "unknown", "missing") for _, st in rows)
    out = []
    for c, st in rows:
        name, sep, unit = c.partition("__")
        out.append((c, st, name, unit if sep else None, ok))
    return out


def header_validate(spark: SparkSession, columns: list[str], specs: list[str]) -> DataFrame:
    """Classify every landed column against the active specs, as a DataFrame.

    Both inputs are metadata - the landed schema and the configured request
    list - so the classification is computed on the driver, before any data
    is read.
    """
    return spark.createDataFrame(
        classify_headers(columns, specs), "column_name string, status string, name string, unit string, ok boolean"
    )


def assert_headers(columns: list[str], specs: list[str]) -> None:
    """Raise before any write when the landed columns do not fit the request."""
    bad = [(c, st) for c, st, _, _, ok in classify_headers(columns, specs) if st in ("invalid", "unknown", "missing")]
    if bad:
        listing = ", ".join(f"{c} ({st})" for c, st in bad)
        raise ValueError(f"landed provider columns do not match the request: {listing}")


def stage_columns(specs: list[str], available: list[str]) -> list[F.Column]:
    """The projection from provider columns to staging value and unit columns."""
    parsed = [Spec(s) for s in specs]
    values, units = [], []
    for s in parsed:
        if s.provider_column not in available:
            raise ValueError(f"requested column {s.provider_column} is not in the landed data")
        src = F.col(s.provider_column)
        typ = T.LongType() if s.is_symbol else T.DoubleType()
        values.append(src.cast(typ).alias(s.staging_column))
        if s.unit_column:
            units.append(F.lit(s.unit).cast("string").alias(s.unit_column))
    return values + units


def stage_rows(
    provider_rows: DataFrame, specs: list[str], load_time: F.Column, measures: Measures = MEASURES, extra: Sequence[str] = ()
) -> DataFrame:
    """Provider rows in staging shape with a load time (a literal clock or a column).

    ``extra`` columns are carried along.
    """
    projected = provider_rows.select(
        *KEY_COLUMNS,
        *stage_columns(specs, provider_rows.columns),
        load_time.cast("timestamp_ntz").alias("load_timestamp"),
        *extra,
    )
    carried = [projected.schema[c] for c in extra]
    return conform(projected, T.StructType([*staging_schema(measures).fields, *carried]), "weather_raw")


def header_normalize(provider_rows: DataFrame, specs: list[str]) -> DataFrame:
    """Provider rows in staging shape: values and unit columns, keys copied.

    Repeats are kept; columns that are not active specs are dropped.  A
    disabled variable leaves its staging columns NULL; a spec whose staging
    column the store does not have is an error before any write.
    """
    projected = provider_rows.select(*KEY_COLUMNS, *stage_columns(specs, provider_rows.columns))
    return conform(projected, STAGED_ROWS, "weather_raw")
