"""Undoing faulty loads: history and marts as if those loads had never run.

A load is known by the ``load_timestamp`` of the rows it wrote.  Once
:func:`record_loads` was called, every load also appends its rows to a record,
so that a row of a faulty load can go back to what an earlier load wrote.
The record is only read where faulty rows were written.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourmart.operators import models
from hourmart.operators.latest import by_time, latest_per_key
from hourmart.plans import cursors, jobs
from hourmart.plans.upkeep import drain_staging
from hourmart.sources import schemas
from hourmart.sources.store import Store


def record_loads(store: Store) -> None:
    """Keep what every load writes from now on; rows stored before count as the first load.

    Calling it again changes nothing.
    """
    if not store.exists(*jobs.RECORDED_LOADS):
        history = store.with_partitions(jobs.stored_table(store, jobs.HISTORY), "validdate")
        store.replace(*jobs.RECORDED_LOADS, history, store.partition_columns)


def _history(store: Store) -> DataFrame:
    """The history with its partition columns, also when no row is left."""
    found = store.read(*jobs.HISTORY)
    return store.with_partitions(jobs.stored_table(store, jobs.HISTORY), "validdate") if found is None else found


def _recorded(store: Store) -> DataFrame:
    """All rows on record; those from before a variable was switched on hold NULL in its columns."""
    if store.read(*jobs.RECORDED_LOADS) is None:  # no load wrote a row yet
        return _history(store).limit(0)
    return store.spark.read.option("mergeSchema", True).parquet(store.path(*jobs.RECORDED_LOADS))


def _is_undone(store: Store) -> Column:
    """Whether a row's load was undone, by one literal range for each call of :func:`undo_loads`."""
    found = store.read(*jobs.UNDONE_LOADS)
    at = F.col("load_timestamp")
    ranges = [] if found is None else found.distinct().collect()
    return F.coalesce(reduce(or_, [(at >= jobs.timestamp(a)) & (at < jobs.timestamp(b)) for a, b in ranges], F.lit(False)), F.lit(False))


def undone_rows(store: Store) -> DataFrame:
    """What the undone loads had written, for inspection."""
    return store.strip(_recorded(store).where(_is_undone(store)))


def undo_loads(store: Store, src: jobs.Sources, first: dt.datetime | str, before: dt.datetime | str) -> None:
    """Undo the loads with a load time from ``first`` on and before ``before``.

    Each row that one of them wrote goes back to the newest row that any other
    load wrote for its key, or leaves the history if there is none.  A row that
    a later load has replaced stays.  The fact follows the history, and the
    date dimension loses the hours that no row has any more.

    The range is stored first and every step starts from what is stored, so an
    interrupted call is finished by repeating it.  Ranges may overlap and come
    in any order.
    """
    first, before = jobs.parse_clock(first), jobs.parse_clock(before)
    if first >= before:
        raise ValueError("no load can be from the given start on and before the given end")
    if not store.exists(*jobs.RECORDED_LOADS):
        raise ValueError("no loads are on record: call record_loads before the loads that may have to be undone")
    drain_staging(store, src)
    store.create_if_absent(*jobs.UNDONE_LOADS, schemas.UNDONE_LOADS)
    store.append(*jobs.UNDONE_LOADS, store.spark.createDataFrame([(first, before)], schemas.UNDONE_LOADS), schemas.UNDONE_LOADS)

    cursors.forget_marks(store)
    for table in (jobs.HISTORY, jobs.FACT):
        store.finish_pending(*table)
    undone, label = _is_undone(store), f"undone-{uuid.uuid4().hex[:12]}"
    parts = set(store.partitions_of(_history(store).where(undone)))
    fact = store.read(*jobs.FACT)
    if fact is not None:  # it still holds undone rows if an earlier call stopped after the history
        parts |= set(store.partitions_of(fact.where(undone)))
    if parts := sorted(parts):
        stored = _history(store).where(store.in_partitions(parts))
        faulty = stored.where(undone).select("weather_data_id")
        others = _recorded(store).where(store.in_partitions(parts) & ~undone).join(faulty, "weather_data_id", "left_semi")
        earlier = latest_per_key(by_time(others, *cursors.PAIR), ["validdate", "__share", "weather_data_id"], "load_timestamp").drop("__share")
        kept = stored.where(~undone).unionByName(earlier, allowMissingColumns=True).select(*stored.columns)
        store.rewrite_partitions(*jobs.HISTORY, kept, parts, label)
        facts = models.fact_rows(_history(store).where(store.in_partitions(parts)), extra=store.partition_columns)
        store.rewrite_partitions(*jobs.FACT, facts, parts, label)
    store.replace(*jobs.D_DATE, models.dim_date_rows(jobs.stored_table(store, jobs.HISTORY)))
