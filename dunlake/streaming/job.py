"""Base class for streaming jobs that read a growing archive, resume from a checkpoint and can replay history.

No job sets a watermark, because a snapshot may arrive months after its event date and must still be processed.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dunlake.operators.frames import union_by_name
from dunlake.parallel import run_concurrently
from dunlake.sources.archive import archive_path, read_archive, stream_archive
from dunlake.storage import Storage, create_scratch_folder, temporary_folder

REPLAY_WAVES = 3


class SnapshotJob(ABC):
    """A streaming job over raw snapshots. Its checkpoint and tables are stored under ``folder``.

    On restart, Spark retries the interrupted micro-batch with the same rows and batch ID. Each job's ``store``
    is idempotent, which gives exactly-once results.
    """

    output_mode: ClassVar[str] = "append"

    def __init__(
        self, spark: SparkSession, folder: str, inputs: Mapping[str, Sequence[str]]
    ):
        """``inputs`` maps each source table to the business columns that the job requires."""
        self.spark = spark
        self.folder = folder
        self.inputs = inputs

    @abstractmethod
    def prepare(self, streams: Mapping[str, DataFrame]) -> DataFrame:
        """Transform the raw ``inputs`` streams into the single stream that ``store`` receives."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's current output."""

    def start(
        self,
        archive_dir: str,
        batch_bytes: int | None = None,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start the job, or resume it from its checkpoint.

        With a trigger ``interval``, the query keeps polling for new files. Otherwise it stops once it has caught up.
        """
        streams = self._needed(
            lambda table: stream_archive(self.spark, archive_dir, table, batch_bytes)
        )
        return (
            self.prepare(streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.store)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
            .start()
        )

    @classmethod
    def replay(
        cls, spark: SparkSession, data_dir: str, num_waves: int = REPLAY_WAVES
    ) -> DataFrame:
        """Replay the archive in landing order over ``num_waves`` incremental runs and return the final output."""
        job = cls(spark, create_scratch_folder(spark, "stream"))
        history = job._needed(lambda table: read_archive(spark, data_dir, table))
        wave_col = _wave_number(history.values(), num_waves)
        with temporary_folder(spark) as temp_dir:

            def write_waves(table: str) -> None:
                history[table].withColumn("wave", wave_col).write.partitionBy(
                    "wave"
                ).parquet(f"{temp_dir}/{table}")

            run_concurrently(spark, write_waves, history)
            storage = Storage(spark, temp_dir)
            for wave in range(num_waves):
                for table in history:
                    if storage.exists(f"{temp_dir}/{table}/wave={wave}"):
                        storage.move(
                            f"{temp_dir}/{table}/wave={wave}",
                            f"{archive_path(temp_dir, table)}/wave-{wave}",
                        )
                job.start(temp_dir).awaitTermination()
        return job.read()

    def _needed(self, reader: Callable[[str], DataFrame]) -> dict[str, DataFrame]:
        return {
            table: reader(table).select(*cols, "eventdate", "landed_at")
            for table, cols in self.inputs.items()
        }


def _wave_number(history: Iterable[DataFrame], num_waves: int) -> Column:
    """Assign each row to a wave by landing-time quantile, so waves hold roughly equal numbers of snapshots."""
    landing_time = F.unix_micros("landed_at")
    landings = union_by_name(
        raw_df.select("landed_at") for raw_df in history
    ).distinct()
    cutoffs = landings.agg(
        F.percentile_approx(
            landing_time, [i / num_waves for i in range(1, num_waves + 1)]
        )
    ).first()[0]
    return sum(
        [(landing_time > cutoff).cast("int") for cutoff in (cutoffs or [])[:-1]],
        F.lit(0),
    )
