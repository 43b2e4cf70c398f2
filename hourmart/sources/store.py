"""The layered Parquet store: config, staging, pstaging (history) and marts.

Parquet has no MERGE, so keyed upserts use dynamic partition overwrite.  A
history-like table is partitioned by ``obs_date`` (the UTC date of its
timestamp); a key contains that timestamp, so a key never changes partition.
An upsert therefore only rewrites the days its batch touches:

1. the batch is written to a side folder (cuts lineage, survives a crash),
2. days of which no stored key is in the batch get its rows as further files,
3. the stored rows of the other touched days are merged with it in a second
   side folder (incoming rows replace stored rows of the same key, or the
   newest row wins when a sequence column is given); a day whose stored rows
   are all replaced is taken from the batch as it is,
4. the merged days replace the stored days with a dynamic partition
   overwrite, read from the side folder, never from the table being replaced.

If a run dies inside step 4 the merged side folder is still complete.  Every
keyed write first redoes such an overwrite of its own table
(:meth:`Store.finish_pending`), so at most one is ever pending and it is never
older than what is stored.
Side folders are created by the run and removed by it once the table is
committed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from hourmart.functions.measures import utc_day

PARTITION_COLUMN = "obs_date"
HOUR_COLUMN = "obs_hour"
BUCKET_COLUMN = "key_bucket"
LAYERS = ("config", "staging", "pstaging", "marts")
# Partitions that a task writes at once; only a task with more of them sorts its rows first.
OPEN_PARTITIONS = 100
# Shares into which rows are shuffled for a write, at least; small ones are joined again, too large ones would spill.
# Up to 200 of them, a task writes each row to the file of its share at once; for more it gathers all its rows in memory first.
SHUFFLE_SHARES = 200
# Bytes of files that a task reads for a write, at most, so that what it gathers stays small with more shares too.
READ_BYTES = 32 << 20
# A partition of so many files is rewritten by the next merge instead of getting one more.
MOST_FILES = 32
# Shares into which the rows of one partition can be split for a merge.
SHARES = 64


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a side folder this run created.

    Its success marker goes first, so that a folder half deleted by a crash is
    never taken for a complete one.
    """
    p, fs = _hadoop_path(spark, path)
    marker, _ = _hadoop_path(spark, f"{path}/_SUCCESS")
    if fs.exists(marker):
        fs.delete(marker, False)
    if fs.exists(p):
        fs.delete(p, True)


def move_folder(spark: SparkSession, source: str, target: str) -> bool:
    """Rename a completed folder this run wrote to a target path that does not exist yet."""
    src, fs = _hadoop_path(spark, source)
    dst, _ = _hadoop_path(spark, target)
    if fs.exists(dst):
        return False
    fs.mkdirs(dst.getParent())
    return bool(fs.rename(src, dst))


COMMITTED = "_COMMITTED"


def mark_committed(spark: SparkSession, folder: str) -> None:
    """Leave an empty marker saying the folder's partitions were published."""
    p, fs = _hadoop_path(spark, f"{folder}/{COMMITTED}")
    fs.create(p, True).close()


def _bytes(spark: SparkSession, size: str) -> int:
    """The number of bytes that a setting such as ``128m`` stands for."""
    return spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(size)


@contextmanager
def fine_shares(spark: SparkSession, **settings: str) -> Iterator[None]:
    """Shuffle what is written inside into shares small enough to be sorted in memory.

    What a task sorts then does not grow with the table, however few shuffle
    partitions the session has, and neither does what it holds to deal its rows out.
    """
    conf = spark.conf
    shares = max(SHUFFLE_SHARES, int(conf.get("spark.sql.shuffle.partitions")))
    read = min(READ_BYTES, _bytes(spark, conf.get("spark.sql.files.maxPartitionBytes")))
    settings = {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(shares),
        "spark.sql.files.maxPartitionBytes": str(read),
    } | settings
    before = {name: conf.get(name, None) for name in settings}
    for name, value in settings.items():
        conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                conf.unset(name)
            else:
                conf.set(name, value)


def write_partitions(df: DataFrame, columns: Sequence[str], path: str, mode: str = "errorifexists", overwrite: str = "static") -> None:
    """Write ``df`` as one folder per partition.

    Rows are expected to be grouped already, so that a task has few partitions
    and can keep them all open instead of sorting (and spilling) its rows.
    """
    with fine_shares(df.sparkSession, **{"spark.sql.maxConcurrentOutputFileWriters": str(OPEN_PARTITIONS)}):
        writer = df.write.mode(mode).option("partitionOverwriteMode", overwrite).option("compression", "zstd")
        writer.partitionBy(*columns).parquet(path)


def list_children(spark: SparkSession, path: str) -> list[str]:
    p, fs = _hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().toString() for s in fs.listStatus(p)]


def conform(df: DataFrame, schema: T.StructType, table: str = "table") -> DataFrame:
    """Select ``df`` in the order and types of ``schema``.

    Columns missing from ``df`` become NULL (a disabled variable); a column
    the schema does not know is an error, raised before anything is written.
    """
    known = {f.name for f in schema.fields}
    extra = [c for c in df.columns if c not in known]
    if extra:
        raise ValueError(f"{table}: columns not in the declared schema: {extra}")
    have = set(df.columns)
    return df.select(
        *[
            (F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


class Store:
    """A root folder holding one sub-folder per layer and table.

    Keyed tables are partitioned by ``obs_date``, or by ``obs_date`` and
    ``obs_hour`` with ``hourly_partitions=True``.  Day partitions suit small
    and medium histories; with hourly loads over a large fleet of locations,
    hour partitions make each run rewrite only the hours it loaded instead of
    the whole current day.
    """

    def __init__(self, spark: SparkSession, root: str, hourly_partitions: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.partition_columns = [PARTITION_COLUMN, HOUR_COLUMN] if hourly_partitions else [PARTITION_COLUMN]

    # -- partition layout --------------------------------------------------
    def with_partitions(self, df: DataFrame, time_column: str) -> DataFrame:
        """Add the partition columns derived from a UTC wall-clock timestamp."""
        df = df.withColumn(PARTITION_COLUMN, utc_day(time_column))
        if HOUR_COLUMN in self.partition_columns:
            df = df.withColumn(HOUR_COLUMN, F.hour(time_column))
        return df

    def strip(self, df: DataFrame) -> DataFrame:
        """Drop the partition columns a stored table carries."""
        return df.drop(*[c for c in (PARTITION_COLUMN, HOUR_COLUMN, BUCKET_COLUMN) if c in df.columns])

    def _partition_key(self) -> F.Column:
        return F.concat_ws("|", *[F.col(c).cast("string") for c in self.partition_columns])

    def partitions_of(self, df: DataFrame) -> list[str]:
        """The partitions a DataFrame with partition columns touches (bounded by the span)."""
        return [r[0] for r in df.select(self._partition_key()).distinct().collect()]

    def in_partitions(self, parts: list[str]) -> F.Column:
        """A predicate over partition columns only, so Spark prunes the other partitions."""
        return self._partition_key().isin(parts)

    # -- paths and reads -------------------------------------------------
    def path(self, layer: str, name: str) -> str:
        if layer not in LAYERS:
            raise ValueError(f"unknown layer {layer}")
        return f"{self.root}/{layer}/{name}"

    def _side(self, kind: str, layer: str, name: str) -> str:
        return f"{self.root}/_side/{layer}.{name}/{kind}-{uuid.uuid4().hex[:12]}"

    def exists(self, layer: str, name: str) -> bool:
        return path_exists(self.spark, self.path(layer, name))

    def read(self, layer: str, name: str) -> DataFrame | None:
        """The stored table, or None when it was never written."""
        try:
            return self.spark.read.parquet(self.path(layer, name))
        except AnalysisException as e:
            if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
                return None
            raise

    # -- whole-table writes ---------------------------------------------
    def create_if_absent(self, layer: str, name: str, schema: T.StructType) -> None:
        """Create an empty typed table unless one exists (pending rows are kept)."""
        if not self.exists(layer, name):
            self.spark.createDataFrame([], schema).write.mode("ignore").parquet(self.path(layer, name))

    def replace(
        self, layer: str, name: str, df: DataFrame, partition_by: list[str] | None = None, grouped: bool = False
    ) -> None:
        """Full refresh: the table becomes exactly ``df``.

        ``grouped`` says that the rows of a partition lie together already, as
        in a table read from a store or after ``latest_by_time``; they are then
        written without a shuffle.

        ``df`` must not read the table it replaces.  A merge of this table that
        a crashed run left pending is finished first, so that it can't be
        published over the new content later.
        """
        self.finish_pending(layer, name)
        if partition_by:
            rows = df if grouped else df.hint("rebalance", *partition_by)
            write_partitions(rows, partition_by, self.path(layer, name), "overwrite")
        else:
            writer = df.hint("rebalance").write.mode("overwrite").option("partitionOverwriteMode", "static")
            writer.parquet(self.path(layer, name))

    def replace_together(self, tables: Sequence[tuple[str, str]], df: DataFrame, stored_in: str) -> None:
        """Full refresh of several partitioned tables in one pass over ``df``.

        Each becomes the rows whose column ``stored_in`` holds its layer and
        name, joined by a dot.  The rows of a partition lie together already.
        """
        side = self._side("together", *tables[0])
        write_partitions(df, [stored_in, *self.partition_columns], side)
        for table in tables:
            self.finish_pending(*table)
            folder = f"{side}/{stored_in}={'.'.join(table)}"
            rows = df.drop(stored_in)
            if not path_exists(self.spark, folder):
                self.replace(*table, rows.where(F.lit(False)), self.partition_columns, grouped=True)
            elif not move_folder(self.spark, folder, self.path(*table)):
                self.replace(*table, self.spark.read.schema(rows.schema).parquet(folder), self.partition_columns, grouped=True)
        remove_own_folder(self.spark, side)

    def append(self, layer: str, name: str, df: DataFrame, schema: T.StructType) -> None:
        """Append by column name after checking the columns against the schema."""
        conform(df, schema, name).write.mode("append").parquet(self.path(layer, name))

    def truncate(self, layer: str, name: str, schema: T.StructType) -> None:
        """Empty a table and keep its schema."""
        self.spark.createDataFrame([], schema).write.mode("overwrite").parquet(self.path(layer, name))

    def row_count(self, layer: str, name: str) -> int:
        df = self.read(layer, name)
        return 0 if df is None else df.count()

    def has_rows(self, layer: str, name: str) -> bool:
        df = self.read(layer, name)
        return df is not None and not df.isEmpty()

    # -- keyed writes ----------------------------------------------------
    def upsert(
        self,
        layer: str,
        name: str,
        batch: DataFrame,
        keys: Sequence[str],
        time_column: str | None,
        sequence_by: str | None = None,
        staged_dir: str | None = None,
        lasting: bool = False,
    ) -> list[str]:
        """Merge ``batch`` into a table partitioned by the date (and hour) of ``time_column``.

        With ``time_column=None`` the batch already carries the partition
        columns; ``staged_dir`` says the batch is already written there in the
        store's layout (it is then read from there instead of being copied, and
        becomes the table if there is none yet).  ``lasting`` says that the batch
        only reads files that stay as they are until the call is over, in the
        store's layout; it is then read again where it is needed, not copied.

        Without ``sequence_by`` an incoming row replaces the stored row of its
        key entirely (NULLs included); with it the row with the greatest
        ``sequence_by`` wins, whichever side it comes from.  Stored keys not in
        the batch are never touched, and only days with a stored key of the
        batch are rewritten.  ``batch`` must hold one row per key.  Returns the
        partitions that were rewritten: none when the batch was only added (or
        was empty).
        """
        self.finish_pending(layer, name)
        keys = list(keys)
        target = self.path(layer, name)
        pcols = self.partition_columns
        if time_column is not None:
            batch = self.with_partitions(batch, time_column)

        own_batch = staged_dir is None and not lasting
        batch_dir = self._side("batch", layer, name) if own_batch else staged_dir
        if own_batch:
            write_partitions(batch.hint("rebalance", *pcols), pcols, batch_dir)
        staged = batch if lasting else self.spark.read.schema(batch.schema).parquet(batch_dir)
        days = self.partitions_of(staged)
        if not days:
            if own_batch:
                remove_own_folder(self.spark, batch_dir)
            return []
        stored = self.read(layer, name)
        if stored is None:
            if lasting:
                write_partitions(staged, pcols, target, "append")
            else:  # nothing to merge with: the batch's folder becomes the table
                self._commit_partitions(batch_dir, target)
            return []

        touched = stored.where(self.in_partitions(days))
        met, replaced = self._partitions_to_merge(touched, staged, keys, target, days)
        if met:
            merged_dir = self._side("merged", layer, name)
            whole = replaced if sequence_by is None else []
            mixed = sorted(set(met) - set(whole))
            merged = stored.where(F.lit(False)).unionByName(staged.where(self.in_partitions(whole)))
            if mixed:
                found = self._merged(touched.where(self.in_partitions(mixed)), staged.where(self.in_partitions(mixed)), keys, sequence_by)
                merged = merged.unionByName(found) if whole else found
            write_partitions(merged, pcols, merged_dir)
            self._commit_partitions(merged_dir, target)
        if len(met) < len(days):
            added = stored.where(F.lit(False)).unionByName(staged.where(~self.in_partitions(met)))
            write_partitions(added, pcols, target, "append")
        if own_batch:
            remove_own_folder(self.spark, batch_dir)
        return met

    def _leaf(self, part: str) -> str:
        """The folder of a partition, below that of its table."""
        values = part.split("|") if part else ["__HIVE_DEFAULT_PARTITION__"] * len(self.partition_columns)
        return "/".join(f"{c}={v}" for c, v in zip(self.partition_columns, values, strict=True))

    def _partitions_to_merge(
        self, stored: DataFrame, staged: DataFrame, keys: list[str], target: str, parts: list[str]
    ) -> tuple[list[str], list[str]]:
        """The partitions to rewrite, and those of them whose stored keys are all in the batch.

        To rewrite are partitions with a stored key that is in the batch too, and
        those of many files.  Keys are compared by 128 bits of hashes, as many as
        the MD5 keys of the models have.  A key with a NULL equals no other.
        """
        complete = reduce(and_, [F.col(k).isNotNull() for k in keys])
        marks = [F.when(complete, F.xxhash64(F.lit(n), *keys)).alias(f"mark{n}") for n in (0, 1)]
        held = stored.select(*marks, self._partition_key().alias("part"))
        known = held.join(staged.select(*marks), ["mark0", "mark1"], "left_semi")
        counts = lambda rows: {r["part"]: r["count"] for r in rows.groupBy("part").count().collect()}
        found, held_rows = counts(known), counts(held)
        many = {p for p in parts if len(list_children(self.spark, f"{target}/{self._leaf(p)}")) >= MOST_FILES}
        return sorted(found.keys() | many), sorted(p for p, n in found.items() if n == held_rows[p])

    def _merged(self, stored: DataFrame, staged: DataFrame, keys: list[str], sequence_by: str | None) -> DataFrame:
        """Stored and incoming rows with one row per key, grouped by partition in the same shuffle."""
        from hourmart.operators.latest import latest_per_key

        rows = stored.withColumn("__new", F.lit(False)).unionByName(staged.withColumn("__new", F.lit(True)))
        rows = rows.withColumn("__share", F.pmod(F.xxhash64(*keys), F.lit(SHARES)))
        together = [*self.partition_columns, "__share"]
        rows = rows.repartitionByRange(*together)
        if sequence_by is not None:
            return latest_per_key(rows, [*together, *keys], sequence_by).drop("__new", "__share")
        replaced = F.max("__new").over(Window.partitionBy(*together, *keys))
        no_key = reduce(or_, [F.col(k).isNull() for k in keys])  # equals no other key
        return rows.withColumn("__replaced", replaced).where(F.col("__new") | ~F.col("__replaced") | no_key).drop("__new", "__share", "__replaced")

    def _commit_partitions(
        self, merged_dir: str, target: str, remove: bool = True, columns: list[str] | None = None
    ) -> None:
        """Publish the partitions of a complete side folder into ``target``.

        A table that does not exist yet receives the folder by a rename; an
        existing one gets a dynamic partition overwrite of exactly those
        partitions.  A folder without rows has no partitions and changes nothing.
        """
        if not self._has_partitions(merged_dir):
            if remove:
                remove_own_folder(self.spark, merged_dir)
            return
        if remove and not path_exists(self.spark, target) and move_folder(self.spark, merged_dir, target):
            return
        write_partitions(self.spark.read.parquet(merged_dir), columns or self.partition_columns, target, "overwrite", "dynamic")
        if remove:
            mark_committed(self.spark, merged_dir)
            remove_own_folder(self.spark, merged_dir)

    def _has_partitions(self, folder: str) -> bool:
        return any("=" in child.rstrip("/").rsplit("/", 1)[-1] for child in list_children(self.spark, folder))

    def finish_pending(self, layer: str, name: str) -> int:
        """Redo the partition overwrite of a merge that a crashed run left complete.

        A merged side folder with ``_SUCCESS`` but no ``_COMMITTED`` marker
        was written in full but perhaps not published; its partitions are
        published again by copy and the folder is marked, so it is never
        applied twice.  Folders of earlier runs are left in place.
        """
        done = 0
        for d in list_children(self.spark, f"{self.root}/_side/{layer}.{name}"):
            leaf = d.rstrip("/").rsplit("/", 1)[-1]
            complete = path_exists(self.spark, f"{d}/_SUCCESS") and self._has_partitions(d)
            if leaf.startswith("merged-") and complete and not path_exists(self.spark, f"{d}/{COMMITTED}"):
                present = self.spark.read.parquet(d).columns
                columns = [c for c in (PARTITION_COLUMN, HOUR_COLUMN, BUCKET_COLUMN) if c in present]
                self._commit_partitions(d, self.path(layer, name), remove=False, columns=columns)
                mark_committed(self.spark, d)
                done += 1
        return done

    def materialize(self, df: DataFrame, label: str) -> tuple[DataFrame, str]:
        """Write ``df`` to a side folder of this run and read it back (cuts lineage)."""
        side = f"{self.root}/_side/{label}-{uuid.uuid4().hex[:12]}"
        with fine_shares(self.spark):
            df.write.parquet(side)
        return self.spark.read.schema(df.schema).parquet(side), side

    def materialize_partitioned(
        self, df: DataFrame, time_column: str, label: str, grouped: bool = False
    ) -> tuple[DataFrame, str]:
        """Like :meth:`materialize`, written in the store's layout so an upsert can use it in place."""
        side = f"{self.root}/_side/{label}-{uuid.uuid4().hex[:12]}"
        laid_out = self.with_partitions(df, time_column)
        write_partitions(laid_out if grouped else laid_out.hint("rebalance", *self.partition_columns), self.partition_columns, side)
        return self.spark.read.schema(laid_out.schema).parquet(side), side

    def release(self, side: str) -> None:
        """Remove a side folder made by :meth:`materialize`."""
        remove_own_folder(self.spark, side)

    def overwrite_partitions(
        self, layer: str, name: str, df: DataFrame, label: str, columns: Sequence[str] = (PARTITION_COLUMN,), grouped: bool = False
    ) -> None:
        """Replace exactly the partitions (by ``columns``) present in ``df``; others stay.

        ``df`` may read the table: it is written to a side folder first.
        """
        self.finish_pending(layer, name)
        side = self._side(f"merged-{label}", layer, name)
        write_partitions(df if grouped else df.hint("rebalance", *columns), columns, side)
        self._commit_partitions(side, self.path(layer, name), columns=list(columns))

    def derive_partitions(self, layer: str, name: str, df: DataFrame) -> None:
        """Replace the partitions present in ``df``, which is computed from another stored table.

        Nothing is kept aside: after a crash the rows are derived again.
        """
        self.finish_pending(layer, name)
        write_partitions(df, self.partition_columns, self.path(layer, name), "overwrite", "dynamic")

    def merge_buckets(
        self, layer: str, name: str, batch: DataFrame, keys: Sequence[str], label: str, buckets: int = 64
    ) -> None:
        """Keyed merge into a table split into hash buckets of its key (``key_bucket``).

        Used for current-state tables with one row per key and no time
        column (one row per location).  Incoming rows replace stored rows of
        their key; only the buckets the batch touches are rewritten, through
        a side folder and a dynamic partition overwrite.  ``buckets`` counts
        for a new table; a stored one keeps the number it was made with.
        """
        self.finish_pending(layer, name)
        keys = list(keys)
        buckets = self._bucket_count(layer, name, buckets)
        bucket = F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets))
        batch_dir = self._side(f"batch-{label}", layer, name)
        placed = batch.withColumn(BUCKET_COLUMN, bucket.cast("int"))
        placed.hint("rebalance", BUCKET_COLUMN).write.partitionBy(BUCKET_COLUMN).parquet(batch_dir)
        staged = self.spark.read.schema(placed.schema).parquet(batch_dir)
        touched = [r[0] for r in staged.select(BUCKET_COLUMN).distinct().collect()]
        if not touched:
            remove_own_folder(self.spark, batch_dir)
            return
        stored = self.read(layer, name)
        target = self.path(layer, name)
        if stored is None:
            self._commit_partitions(batch_dir, target, columns=[BUCKET_COLUMN])
            return
        kept = stored.where(F.col(BUCKET_COLUMN).isin(touched)).join(staged.select(*keys), keys, "left_anti")
        merged_dir = self._side(f"merged-{label}", layer, name)
        kept.unionByName(staged).hint("rebalance", BUCKET_COLUMN).write.partitionBy(BUCKET_COLUMN).parquet(merged_dir)
        self._commit_partitions(merged_dir, target, columns=[BUCKET_COLUMN])
        remove_own_folder(self.spark, batch_dir)

    def _bucket_count(self, layer: str, name: str, wanted: int) -> int:
        """The number of hash buckets of a table, stored beside it when it is made."""
        path = f"{self.root}/_buckets/{layer}.{name}"
        if not path_exists(self.spark, f"{path}/_SUCCESS"):
            self.spark.range(wanted, wanted + 1).write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path).first()[0]

    def append_new(
        self, layer: str, name: str, batch: DataFrame, keys: Sequence[str], time_column: str, grouped: bool = False
    ) -> None:
        """Append the rows of ``batch`` whose key is not stored yet, by partition.

        Stored files stay as they are, and only the partitions that the batch
        touches are read.  A replayed batch adds what a crash left out and
        nothing else.  ``batch`` must hold one row per key.
        """
        keys = list(keys)
        placed, side = self.materialize_partitioned(batch, time_column, f"new-{layer}.{name}", grouped)
        parts, stored = self.partitions_of(placed), self.read(layer, name)
        if parts and stored is None:
            self._commit_partitions(side, self.path(layer, name))
        elif parts:
            placed = placed.join(stored.where(self.in_partitions(parts)).select(*keys), keys, "left_anti").select(*placed.columns)
            write_partitions(placed, self.partition_columns, self.path(layer, name), "append")
        self.release(side)

    def set_aside_before(self, layer: str, name: str, day: dt.date, label: str) -> int:
        """Take whole day partitions before ``day`` out of a table, into a folder of their own.

        Each partition folder is renamed, which no reader sees half done; no
        file is read, written or deleted.  What was set aside lies under
        ``_expired/<label>`` for the storage's own clean-up rules or for a
        later look.  Returns the number of partitions moved.
        """
        self.finish_pending(layer, name)
        moved = 0
        for child in list_children(self.spark, self.path(layer, name)):
            leaf = child.rstrip("/").rsplit("/", 1)[-1]
            key, _, value = leaf.partition("=")
            if key == PARTITION_COLUMN and value[:1].isdigit() and dt.date.fromisoformat(value) < day:
                self._set_aside(layer, name, leaf, label)
                moved += 1
        return moved

    def _set_aside(self, layer: str, name: str, leaf: str, label: str) -> None:
        source, target = f"{self.path(layer, name)}/{leaf}", f"{self.root}/_expired/{label}/{layer}.{name}/{leaf}"
        if not move_folder(self.spark, source, target):
            raise OSError(f"could not set {source} aside")

    def rewrite_partitions(self, layer: str, name: str, df: DataFrame, parts: list[str], label: str) -> None:
        """Make ``df`` the whole content of the partitions ``parts`` (as :meth:`partitions_of` names them).

        ``df`` may read the table and holds rows of these partitions only, those
        of a partition together.  A partition that it has no row for is set
        aside, like an expired one.
        """
        self.finish_pending(layer, name)
        side = self._side(f"merged-{label}", layer, name)
        write_partitions(df, self.partition_columns, side)
        filled = set(self.partitions_of(self.spark.read.schema(df.schema).parquet(side)))
        self._commit_partitions(side, self.path(layer, name))
        for part in sorted(set(parts) - filled):
            leaf = self._leaf(part)
            if path_exists(self.spark, f"{self.path(layer, name)}/{leaf}"):
                self._set_aside(layer, name, leaf, label)

    def insert_new(self, layer: str, name: str, batch: DataFrame, keys: Sequence[str]) -> None:
        """Add the rows of ``batch`` whose key is not stored yet; stored rows stay."""
        stored = self.read(layer, name)
        if stored is None:
            self.replace(layer, name, batch.dropDuplicates(list(keys)))
            return
        side = self._side("new", layer, name)
        new = batch.dropDuplicates(list(keys)).join(stored.select(*keys), list(keys), "left_anti")
        new.select(*batch.columns).write.parquet(side)
        self.spark.read.parquet(side).write.mode("append").parquet(self.path(layer, name))
        remove_own_folder(self.spark, side)
