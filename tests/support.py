"""Shared test helpers for building small tables and comparing results."""

from __future__ import annotations

import json
import math
import os
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import UTC, date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema
from pyspark.sql.types import StructType

from dunlake.catalog import COLUMNS, TABLES, get_record_schema
from dunlake.sources.archive import RESPONSE_SCHEMA, bronze_schema


def data_folder(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def make_df(
    spark: SparkSession, records: Iterable[Mapping], schema: StructType
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(schema)), schema
    )


def make_snapshot(
    table: str, event_date: str, *rows: Sequence, landed: str | None = None
) -> list[dict]:
    """Build the raw records for one snapshot. Each row supplies the leading business columns; the rest are null."""
    landed_at = datetime.fromisoformat(landed or f"{event_date}T02:00").replace(
        tzinfo=UTC
    )
    landing_metadata = {
        "eventdate": date.fromisoformat(event_date),
        "landed_at": landed_at,
    }
    return [dict(zip(COLUMNS[table], row)) | landing_metadata for row in rows]


def bronze(spark: SparkSession, table: str, *snapshots: list[dict]) -> DataFrame:
    return make_df(
        spark,
        [record for records in snapshots for record in records],
        bronze_schema(table),
    )


def silver(spark: SparkSession, table: str, *rows: Sequence) -> DataFrame:
    return make_df(
        spark,
        [dict(zip(COLUMNS[table], row)) for row in rows],
        get_record_schema(table),
    )


def write_parquet(path: Path, records: Iterable[Mapping], schema: StructType) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(records), to_arrow_schema(schema)), path)


def write_archive(
    archive_dir: Path,
    tables: Mapping[str, list[dict]],
    responses: Iterable[Mapping] = (),
) -> str:
    """Write a complete archive and return its path. Omitted tables are written empty."""
    for table in TABLES:
        write_parquet(
            archive_dir / f"bronze_{table}.parquet",
            tables.get(table, []),
            bronze_schema(table),
        )
    write_parquet(
        archive_dir / "api_pages.parquet",
        responses,
        StructType.fromDDL(RESPONSE_SCHEMA),
    )
    return str(archive_dir)


def land_text(
    base_dir: Path, table: str, event_date: str, text: str, name: str = "snapshot"
) -> Path:
    """Write a file directly to the landing zone, simulating a producer other than the ingest job."""
    path = base_dir / "incoming" / table / f"eventdate={event_date}" / f"{name}.json"
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, encoding="utf-8")
    return path


def land_rows(
    base_dir: Path,
    table: str,
    event_date: str,
    rows: Iterable[Sequence],
    name: str = "snapshot",
    **json_kwargs,
) -> Path:
    return land_text(
        base_dir,
        table,
        event_date,
        json.dumps([dict(zip(COLUMNS[table], row)) for row in rows], **json_kwargs),
        name,
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.sql("SET TimeZone = 'UTC'")
        for name in ["api_pages", *(f"bronze_{table}" for table in TABLES)]:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(sql).to_arrow_table()


def _sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [value for value in row if isinstance(value, float)]


def rows_of(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted deterministically by value."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sort_rows(
        zip(*[table[name].to_pylist() for name in columns or table.column_names])
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=_sort_key)


def assert_results_equal(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert that columns, types and rows match. Doubles use a tolerance because summation order can vary."""
    assert actual_df.dtypes == [
        (field.name, from_arrow_type(field.type).simpleString())
        for field in expected.schema
    ]
    actual_rows = rows_of(actual_df)
    expected_rows = rows_of(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert row == expected_row or all(
            map(_is_close, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _is_close(value: object, other: object) -> bool:
    if isinstance(value, float) and isinstance(other, float):
        return math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-9)
    return value == other


def collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run `action` and return the metrics of the Spark stages it triggers."""
    jvm_context = spark.sparkContext._jsc.sc()
    first_job_id = jvm_context.dagScheduler().numTotalJobs()
    action()
    jvm_context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    jobs = map(
        tracker.getJobInfo,
        range(first_job_id, jvm_context.dagScheduler().numTotalJobs()),
    )
    # Spark evicts skipped stages from the status store early, so keep only stages that are still tracked.
    stage_ids = {
        stage_id
        for job in jobs
        if job
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    return list(map(jvm_context.statusStore().lastStageAttempt, stage_ids))


def max_task_shuffle_read_rows(spark: SparkSession, stage) -> int:
    """Return the maximum number of shuffle records read by any task in the stage."""
    tasks = (
        spark.sparkContext._jsc.sc()
        .statusStore()
        .taskList(stage.stageId(), stage.attemptId(), stage.numTasks())
    )
    return max(
        tasks.apply(i).taskMetrics().get().shuffleReadMetrics().recordsRead()
        for i in range(tasks.size())
    )


def measure_shuffle_write(
    spark: SparkSession, action: Callable[[], object]
) -> tuple[int, int]:
    """Run `action` and return the total shuffle records and bytes written across its stages."""
    stages = collect_stage_metrics(spark, action)
    return sum(stage.shuffleWriteRecords() for stage in stages), sum(
        stage.shuffleWriteBytes() for stage in stages
    )


def executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
