"""Every query that ships a SQL statement returns exactly what the statement returns."""

from __future__ import annotations

import pytest

from hourmart.plans import catalog
from hourmart.plans.sql import statements

from .compare import assert_same_rows, duckdb_over

NAMES = sorted(statements())


@pytest.mark.parametrize("name", NAMES)
def test_matches_statement_on_small_tables(spark, small_folder, name):
    _check(spark, small_folder, name)


@pytest.mark.parametrize("name", NAMES)
def test_matches_statement_on_odd_rows(spark, odd_folder, name):
    _check(spark, odd_folder, name)


def _check(spark, folder, name):
    rel = duckdb_over(folder).sql(statements()[name])
    expected = rel.fetchall()
    df = getattr(catalog, name)(spark, folder)
    assert df.columns == rel.columns
    assert_same_rows(df.collect(), expected)
