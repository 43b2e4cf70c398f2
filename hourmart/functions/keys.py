"""Deterministic surrogate keys.

A key is the lower-case hex MD5 of its parts joined by ``-``.  Each part is
written in a canonical text form so that the same logical value always gives
the same key, whatever the session time zone or the way a number was typed:

* coordinates with exactly six decimals (``13.4050`` and ``13.405`` agree,
  ``-0.0`` prints as ``0.000000``),
* timestamps as ``yyyy-MM-dd HH:mm:ss``,
* integer codes as plain integers (``101``),
* text as stored,
* NULL as a fixed marker.

All of this is built from JVM-side expressions, so key columns stay inside
whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text written in place of a NULL part; keys of NULL values must match the
# keys the model has always produced, so this marker is fixed.
NULL_MARKER = "_dbt_utils_surrogate_key_null_"

COORDINATE = "coordinate"
TIMESTAMP = "timestamp"
CODE = "code"
TEXT = "text"


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def part_text(c: Column | str, kind: str) -> Column:
    """Canonical text of one key part (NULL stays NULL)."""
    c = _as_column(c)
    if kind == COORDINATE:
        # DECIMAL(9,6) prints six decimals and turns -0.0 into 0.000000.
        return c.cast("decimal(9,6)").cast("string")
    if kind == TIMESTAMP:
        # Casting a TIMESTAMP_NTZ to text does not consult the session zone;
        # the first 19 characters are 'yyyy-MM-dd HH:mm:ss'.
        return F.substring(c.cast("timestamp_ntz").cast("string"), 1, 19)
    if kind == CODE:
        return c.cast("bigint").cast("string")
    if kind == TEXT:
        return c.cast("string")
    raise ValueError(f"unknown key part kind: {kind}")


def key_text(parts: Iterable[tuple[Column | str, str]]) -> Column:
    """Canonical text of a multi-part key, NULL parts replaced by the marker."""
    texts = [F.coalesce(part_text(c, kind), F.lit(NULL_MARKER)) for c, kind in parts]
    if not texts:
        raise ValueError("a key needs at least one part")
    return F.concat_ws("-", *texts)


def surrogate_key(*parts: tuple[Column | str, str]) -> Column:
    """MD5 hex of the canonical key text."""
    return F.md5(key_text(parts))


def location_key(lat: Column | str = "latitude", lon: Column | str = "longitude") -> Column:
    return surrogate_key((lat, COORDINATE), (lon, COORDINATE))


def date_key(ts: Column | str = "validdate") -> Column:
    return surrogate_key((ts, TIMESTAMP))


def row_key(
    lat: Column | str = "latitude",
    lon: Column | str = "longitude",
    ts: Column | str = "validdate",
) -> Column:
    return surrogate_key((lat, COORDINATE), (lon, COORDINATE), (ts, TIMESTAMP))


def code_key(code: Column | str) -> Column:
    return surrogate_key((code, CODE))


def text_key(text: Column | str) -> Column:
    return surrogate_key((text, TEXT))
