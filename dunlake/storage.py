"""Shared storage utilities and materialization of intermediate results that survive executor loss."""

from __future__ import annotations

import atexit
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from functools import cache
from itertools import accumulate, cycle
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from dunlake.operators.frames import with_shuffle_partitions, with_spark_conf

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# By default, Parquet buffers 100 rows before its first size check and reads thousands of rows per batch.
_WIDE_ROW_OPTIONS = {
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 8,
    "parquet.block.size": 8 * 2**20,
}
# Cap the Arrow batch size too, or Python workers would receive thousands of rows per batch.
_WIDE_ROW_SPARK_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2**20)}


class Storage:
    """Wrapper around the Hadoop FileSystem for ``location`` (HDFS, an object store or a local disk)."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def require_unicode_names(self) -> None:
        """Raise if non-ASCII paths are unsupported. On a local disk, support depends on the JVM's locale."""
        if (
            self._files.getUri().getScheme() == "file"
            and self._jvm.System.getProperty("sun.jnu.encoding") != "UTF-8"
        ):
            raise RuntimeError(
                "folder names may hold accents; start Spark in a UTF-8 locale such as LC_ALL=C.UTF-8"
            )

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme, for processes with different defaults."""
        return self._files.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._files.exists(self._path(path))

    def children(self, directory: str) -> list[str]:
        """List entry names in sorted order, excluding those Spark ignores. Return [] if the directory is missing."""
        if not self.exists(directory):
            return []
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._path(directory))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self, path: str) -> int:
        """Return the total size in bytes of all files under ``path``."""
        return self._files.getContentSummary(self._path(path)).getLength()

    def make_folder(self, directory: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._files.mkdirs(self._path(directory))

    def session_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named directory in ``parent`` that is deleted when the application exits."""
        session_dir = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self.make_folder(session_dir)
        self._files.deleteOnExit(self._path(session_dir))
        return session_dir

    @contextmanager
    def staging_folder(self, parent: str) -> Iterator[str]:
        """Yield a staging path in ``parent``, hidden from readers, for files to be published with ``move``.

        Any remaining files are deleted when the ``with`` block exits.
        """
        staging_dir = f"{parent}/_staging-{uuid.uuid4().hex}"
        try:
            yield staging_dir
        finally:
            self._files.delete(self._path(staging_dir), True)

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory to publish it in a single step. Never overwrites an existing target."""
        destination = self._path(target)
        try:
            if self._files.exists(destination):
                raise FileExistsError(target)
            moved = self._files.mkdirs(destination.getParent()) and self._files.rename(
                self._path(source), destination
            )
        except Py4JJavaError as exc:
            raise OSError(
                f"could not move {source} to {target}: {exc.java_exception}"
            ) from exc
        if not moved:
            raise OSError(f"could not move {source} to {target}")

    def swap(self, source: str, target: str, backup: str) -> None:
        """Move ``source`` to ``target``. An existing target is moved to ``backup`` and restored on failure."""
        target_existed = self.exists(target)
        if target_existed:
            self.move(target, backup)
        try:
            self.move(source, target)
        except OSError:
            if target_existed:
                self.move(backup, target)
            raise


def parquet_sizes(rows: DataFrame) -> Iterator[int]:
    """Return the size in bytes of each Parquet input file of ``rows``."""
    paths = [unquote(path) for path in rows.inputFiles() if path.endswith(".parquet")]
    return (Storage(rows.sparkSession, path).size(path) for path in paths)


def parquet_input_exceeds(rows: DataFrame, threshold_bytes: int) -> bool:
    """Return whether the total size of the Parquet input files of ``rows`` exceeds ``threshold_bytes``."""
    return any(total > threshold_bytes for total in accumulate(parquet_sizes(rows)))


@cache
def _local_root() -> str:
    temp_dir = tempfile.TemporaryDirectory(
        prefix="dunlake-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return f"file:{temp_dir.name}"


def shared_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to a temporary directory."""
    root = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    return _local_root()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a uniquely named directory on shared storage that is deleted when the application exits."""
    root = shared_root(spark)
    return Storage(spark, root).session_folder(root, f"dunlake-{label}")


def temporary_folder(spark: SparkSession) -> AbstractContextManager[str]:
    """Provide a directory on shared storage for large temporary files, deleted when the ``with`` block exits."""
    root = shared_root(spark)
    return Storage(spark, root).staging_folder(root)


def _write_and_read(rows: DataFrame, path: str, wide_rows: bool) -> DataFrame:
    writer = (
        with_spark_conf(rows, _WIDE_ROW_SPARK_CONF).write.options(**_WIDE_ROW_OPTIONS)
        if wide_rows
        else rows.write
    )
    writer.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, wide_rows: bool = False) -> DataFrame:
    """Compute ``rows`` once by writing them to a scratch Parquet table and reading it back.

    Unlike a cache, the table survives executor loss. Unlike a checkpoint, it supports column pruning and gives
    the planner accurate size statistics. ``wide_rows`` limits memory use when a row may hold megabytes.
    """
    return _write_and_read(
        rows, f"{create_scratch_folder(rows.sparkSession, 'step')}/rows", wide_rows
    )


@contextmanager
def materialized(rows: DataFrame, wide_rows: bool = False) -> Iterator[DataFrame]:
    """Materialize a large DataFrame and delete its files when the ``with`` block exits."""
    with temporary_folder(rows.sparkSession) as temp_dir:
        yield _write_and_read(rows, f"{temp_dir}/rows", wide_rows)


def materialize_with_counts(
    rows: DataFrame, **conditions: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Materialize ``rows`` and, in the same pass, count the rows that match each named condition."""
    observation = Observation()
    counts = [
        F.count_if(condition).alias(name) for name, condition in conditions.items()
    ]
    return materialize(rows.observe(observation, *counts)), observation.get


def materialize_with_shuffle_partitions(
    rows: DataFrame, num_partitions: int
) -> DataFrame:
    """Materialize ``rows`` with ``num_partitions`` shuffle partitions. Downstream queries use the caller's config."""
    path = f"{create_scratch_folder(rows.sparkSession, 'step')}/rows"
    with_shuffle_partitions(rows, num_partitions).write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class IterativeMaterializer:
    """Materializes each step of an iterative computation, alternating between two paths to bound storage use."""

    def __init__(self, spark: SparkSession):
        scratch_dir = create_scratch_folder(spark, "relay")
        self._paths = cycle([f"{scratch_dir}/even", f"{scratch_dir}/odd"])

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize the next result. The result from two calls earlier is overwritten and can no longer be read."""
        path = next(self._paths)
        rows.write.parquet(path, mode="overwrite")
        return rows.sparkSession.read.schema(rows.schema).parquet(path)
