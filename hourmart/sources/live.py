"""Extraction from a live provider through a caller-supplied fetch function.

When observations come from an HTTP API instead of landed files, the request
grid (active locations x hours of the window) is split across tasks and each
task calls ``fetch`` with its share as a pandas DataFrame.  Requests are
partitioned by coordinates, so one location's hours travel together and a
provider that answers per location is called once per location and task.
The engine ships no client of its own; ``fetch`` is the integration point.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from hourmart.operators.headers import Spec
from hourmart.sources.schemas import PROVIDER_ROWS

# A provider client: request batch (latitude, longitude, validdate) and specs -> provider rows.
Fetch = Callable[[pd.DataFrame, list[str]], pd.DataFrame]


def provider_schema(specs: list[str]) -> T.StructType:
    """Keys plus one double column per requested spec, named as the provider names them."""
    fields = [f for f in PROVIDER_ROWS.fields if f.name in ("lat", "lon", "validdate")]
    fields += [T.StructField(Spec(s).provider_column, T.DoubleType(), True) for s in specs]
    return T.StructType(fields)


def fetch_requests(
    requests: DataFrame,
    fetch: Fetch,
    specs: list[str],
    partitions: int | None = None,
) -> DataFrame:
    """Call ``fetch`` for every request of the grid, in parallel, and return provider rows.

    ``requests`` holds (latitude, longitude, validdate); ``fetch`` receives a
    batch of them plus the spec list and returns rows with lat, lon, validdate
    and one column per spec (``t_2m__c``, ...).  Its rows are checked against
    the expected schema by Arrow when they come back.
    """
    schema = provider_schema(specs)
    grid = requests.select("latitude", "longitude", "validdate")
    if partitions:
        grid = grid.repartition(partitions, "latitude", "longitude")
    else:
        grid = grid.repartition("latitude", "longitude")

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch) == 0:
                continue
            answer = fetch(batch, specs)
            if answer is None or not len(answer):
                continue
            missing = [f.name for f in schema.fields if f.name not in answer.columns]
            if missing:
                raise ValueError(f"the provider did not answer the requested columns {missing}")
            yield answer[[f.name for f in schema.fields]]

    return grid.mapInPandas(call, schema)
