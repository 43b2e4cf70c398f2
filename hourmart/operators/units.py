"""Converting staged measures to the configured units.

Two units can be converted into each other when they belong to one group.
Every unit of a group is described by how it relates to the group's first
unit: ``value_in_first = (value - zero) * scale``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourmart.functions.measures import MEASURES, valid
from hourmart.operators.headers import Spec

# Unit groups by physical definition: unit -> (zero, scale) towards the group's first unit.
UNIT_GROUPS: list[dict[str, tuple[float, float]]] = [
    {"C": (0.0, 1.0), "F": (32.0, 5 / 9), "K": (273.15, 1.0)},
    {"mm": (0.0, 1.0), "cm": (0.0, 10.0), "in": (0.0, 25.4)},
    {"hPa": (0.0, 1.0), "Pa": (0.0, 0.01)},
    {"kmh": (0.0, 1.0), "ms": (0.0, 3.6), "kn": (0.0, 1.852), "mph": (0.0, 1.609344)},
]
STAGED_KEY = ["lat", "lon", "validdate", "load_timestamp"]
CONVERTED = "converted"
NOT_CONVERTIBLE = "not_convertible"


def configured_units(specs: list[str], measures: list[tuple[str, str]] = MEASURES) -> dict[str, str]:
    """The configured unit of each staged measure; the last spec counts if several name one measure."""
    units = {Spec(s).staging_column: Spec(s).unit for s in specs}
    return {stage: units[stage] for stage, _ in measures if stage in units}


def converted(value: Column, unit: Column, target: str) -> Column:
    """``value`` given in ``unit``, in the unit ``target``; NULL when the two have no common group."""
    group = next((g for g in UNIT_GROUPS if target in g), {})
    out = F.lit(None).cast("double")
    for source, (zero, scale) in group.items():
        to_zero, to_scale = group[target]
        moved = value if zero == 0 else value - zero
        factor = scale / to_scale
        scaled = moved if factor == 1 else moved * factor
        out = F.when(unit == source, scaled if to_zero == 0 else scaled + to_zero).otherwise(out)
    return out


def _deviates(stage: str, target: str) -> Column:
    """A real reading whose unit is missing or not exactly the configured one."""
    return valid(stage).isNotNull() & ~F.col(f"{stage}_unit").eqNullSafe(F.lit(target))


def unit_audit(staged: DataFrame, units: dict[str, str]) -> DataFrame:
    """One row per staged row and measure whose unit differs from the configured one.

    ``units`` maps staging columns to their configured units; other measures
    are not looked at.  ``converted_value`` is the reading in the configured
    unit, or NULL (``not_convertible``) when the unit is NULL, unknown or of
    another kind.  Only deviating rows are unfolded and compared for copies.
    """
    if not units:
        units = {MEASURES[0][0]: ""}
        staged = staged.limit(0)
    deviating = staged.where(reduce(Column.__or__, [_deviates(s, u) for s, u in units.items()]))
    readings = [
        F.when(
            _deviates(stage, target),
            F.struct(
                F.lit(stage).alias("column_name"),
                F.col(stage).alias("value"),
                F.col(f"{stage}_unit").alias("unit"),
                F.lit(target).alias("configured_unit"),
                converted(F.col(stage), F.col(f"{stage}_unit"), target).alias("converted_value"),
            ),
        )
        for stage, target in units.items()
    ]
    found = deviating.select(*STAGED_KEY, F.explode(F.array_compact(F.array(*readings))).alias("r")).select(*STAGED_KEY, "r.*")
    status = F.when(F.col("converted_value").isNull(), NOT_CONVERTIBLE).otherwise(CONVERTED).alias("status")
    return found.select("*", status).distinct()


def in_configured_units(staged: DataFrame, units: dict[str, str]) -> DataFrame:
    """Staged rows with every measure in its configured unit.

    Readings that can't be converted become NULL (:func:`unit_audit` reports
    them); missing-value markers stay.  Measures without a configured unit
    pass unchanged.
    """
    columns = {}
    for stage, target in units.items():
        other = converted(F.col(stage), F.col(f"{stage}_unit"), target)
        columns[stage] = F.when(_deviates(stage, target), other).otherwise(F.col(stage))
        columns[f"{stage}_unit"] = F.lit(target)
    return staged.withColumns(columns)
