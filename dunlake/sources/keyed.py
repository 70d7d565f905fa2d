"""Incrementally written Parquet tables: a keyed table with upserts and an append-only batch log."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from dunlake.operators.dedup import first_per_key
from dunlake.operators.frames import aggregate_by, create_empty_df
from dunlake.operators.joins import among, prepare_join_side
from dunlake.sources.tables import write_folder_atomically
from dunlake.storage import Storage

_WRITE_NUMBER = "_write_number"
_MAX_CHANGE_SETS = 16
_BUNDLED_BATCHES = 16


class KeyedTable:
    """A merge-on-read table with one row per key, stored as a full snapshot plus subsequent change sets.

    Rows are deduplicated by key, keeping the first by ``order_by``, or the last written if no ordering is given.
    Upserts are idempotent in both cases, so an interrupted job can safely retry a batch.

    An upsert normally writes only its own rows. Once the change sets are as large as the snapshot, it compacts
    everything into a new one, so the amortized cost of upserts is proportional to their size and reads scan a small
    multiple of the table size. Each write is committed by a rename and existing directories are immutable: readers
    always see a complete table, and directories older than the latest snapshot can be left to a retention policy.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        order_by: Sequence[Column] = (),
    ):
        self._spark = spark
        self._path = path
        self._keys = keys
        self._schema = schema.toNullable().add(_WRITE_NUMBER, IntegerType())
        self._order = [*order_by, F.desc(_WRITE_NUMBER)]
        self._storage = Storage(spark, path)

    def read(self) -> DataFrame:
        """Read the current version of the table; later upserts do not affect the returned DataFrame."""
        active_dirs = self._live_folders()
        df = self._scan(active_dirs)
        return (
            first_per_key(df, self._keys, self._order) if len(active_dirs) > 1 else df
        ).drop(_WRITE_NUMBER)

    def rows_of(self, keys: DataFrame) -> DataFrame:
        """Read the current rows for ``keys``, a result of ``prepare_join_side``. Only matching rows are shuffled."""
        active_dirs = self._live_folders()
        df = among(self._scan(active_dirs), keys)
        return (
            first_per_key(df, self._keys, self._order) if len(active_dirs) > 1 else df
        ).drop(_WRITE_NUMBER)

    def search(self, filter_fn: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Return ``filter_fn(self.read())``, deduplicating only the keys with a stored row that passes the filter."""
        active_dirs = self._live_folders()
        if len(active_dirs) <= 1:
            return filter_fn(self.read())
        return filter_fn(
            self.rows_of(
                prepare_join_side(
                    filter_fn(self._scan(active_dirs)).select(*self._keys)
                )
            )
        )

    def version(self) -> int:
        """Return the number of committed upserts."""
        return max(
            (
                int(name.split("-")[0]) + 1
                for name in self._storage.children(self._path)
            ),
            default=0,
        )

    def upsert(self, df: DataFrame) -> None:
        """Insert or replace rows by key; ``df`` must not contain duplicate keys."""
        active_dirs = self._live_folders()
        write_number = self.version()
        df = df.withColumn(_WRITE_NUMBER, F.lit(write_number)).select(
            *self._schema.names
        )
        should_compact = len(active_dirs) > 1 and self._is_due_for_merge(active_dirs)
        if should_compact:
            df = first_per_key(
                self._scan(active_dirs).union(df), self._keys, self._order
            )
        write_type = "full" if should_compact or not active_dirs else "changes"
        write_folder_atomically(df, self._path, f"{write_number:010d}-{write_type}")

    def _live_folders(self) -> list[str]:
        dirs = self._storage.children(self._path)
        return dirs[
            max(
                (index for index, name in enumerate(dirs) if name.endswith("-full")),
                default=0,
            ) :
        ]

    def _is_due_for_merge(self, dirs: Sequence[str]) -> bool:
        snapshot_size, *change_set_sizes = [
            self._storage.size(f"{self._path}/{name}") for name in dirs
        ]
        return (
            len(change_set_sizes) >= _MAX_CHANGE_SETS
            or sum(change_set_sizes) >= snapshot_size
        )

    def _scan(self, dirs: Sequence[str]) -> DataFrame:
        return _read_folders(self._spark, self._path, dirs, self._schema)


class BatchLog:
    """An append-only table with one directory per batch ID. Appends are atomic and idempotent.

    Every 16 batches are also compacted into one hidden bundle, every 16 bundles into a larger one, and so on, so the
    number of directories a reader opens grows only logarithmically with the number of batches.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self._spark = spark
        self._path = path
        self._schema = schema.toNullable()
        self._storage = Storage(spark, path)

    def read(self, before: int | None = None) -> DataFrame:
        """Read all batches, or only those with an ID less than ``before``."""
        bundles = [
            tuple(map(int, name.split("-")))
            for name in self._storage.children(f"{self._path}/_bundles")
        ]
        dirs, next_batch_id = [], 0
        for start, stop in sorted(bundles, key=lambda bundle: (bundle[0], -bundle[1])):
            if start == next_batch_id and (before is None or stop <= before):
                dirs.append(f"_bundles/{start}-{stop}")
                next_batch_id = stop
        dirs += [
            name
            for name in self._storage.children(self._path)
            if name >= self._folder(next_batch_id)
            and (before is None or name < self._folder(before))
        ]
        return _read_folders(self._spark, self._path, dirs, self._schema)

    def read_last(self) -> DataFrame:
        """Read the latest batch."""
        return _read_folders(
            self._spark,
            self._path,
            self._storage.children(self._path)[-1:],
            self._schema,
        )

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch unless a previous attempt already did, and return its stored rows."""
        batch_dir = self._folder(batch_id)
        if not self._storage.exists(f"{self._path}/{batch_dir}"):
            write_folder_atomically(
                df.select(*self._schema.names), self._path, batch_dir
            )
        self._bundle(batch_id + 1)
        return _read_folders(self._spark, self._path, [batch_dir], self._schema)

    def append_unseen(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append the distinct rows not present in any earlier batch, using null-safe equality.

        Earlier batches are filtered to the rows matching this batch, so only those matches are shuffled.
        """
        columns = self._schema.names
        distinct_df = aggregate_by(df, columns, F.count("*").alias("_copies")).select(
            *columns
        )
        if batch_id > 0:
            distinct_df = prepare_join_side(distinct_df)
            distinct_df = distinct_df.exceptAll(
                among(self.read(before=batch_id), distinct_df)
            )
        return self.append(distinct_df, batch_id)

    def _bundle(self, stop: int) -> None:
        size = _BUNDLED_BATCHES
        source_dirs = [self._folder(batch_id) for batch_id in range(stop - size, stop)]
        while stop % size == 0:
            bundle_dir = f"_bundles/{stop - size}-{stop}"
            if not self._storage.exists(f"{self._path}/{bundle_dir}"):
                existing_dirs = [
                    name
                    for name in source_dirs
                    if self._storage.exists(f"{self._path}/{name}")
                ]
                write_folder_atomically(
                    _read_folders(self._spark, self._path, existing_dirs, self._schema),
                    self._path,
                    bundle_dir,
                )
            source_dirs = [
                f"_bundles/{end - size}-{end}"
                for end in range(stop, stop - size * _BUNDLED_BATCHES, -size)
            ]
            size *= _BUNDLED_BATCHES

    @staticmethod
    def _folder(batch_id: int) -> str:
        return f"batch={batch_id:010d}"


def _read_folders(
    spark: SparkSession, path: str, dirs: Sequence[str], schema: StructType
) -> DataFrame:
    if not dirs:
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(*[f"{path}/{name}" for name in dirs])
