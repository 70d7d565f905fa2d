"""The landing zone: raw JSON snapshots under ``incoming/<table>/eventdate=<day>``.

A snapshot is either a single file from an external tool, or a ``snapshot=<microseconds>_<unique name>.json``
directory of JSON Lines files written in parallel by Spark. The directory name encodes the landing time, so a day's
snapshots keep their order when copied to other storage; a single file falls back to its modification time. A file
outside any ``eventdate`` partition uses its landing date as the event date.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from dunlake.catalog import COLUMNS, NUMERIC_COLUMNS, TABLES, get_record_schema
from dunlake.functions.dates import utc_date
from dunlake.operators.frames import create_empty_df, union_by_name, with_spark_conf
from dunlake.sources.archive import bronze_schema
from dunlake.sources.fields import OTHER_FIELDS, exact_names, packed, unpacked
from dunlake.sources.tables import MissingTableError
from dunlake.storage import Storage, materialize

logger = logging.getLogger(__name__)

CORRUPT_RECORD_COLUMN = "_corrupt_record"

_ABSENT = "_absent"
_PARALLEL_RENAMES = 16
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_DAY_FOLDER_PATTERN = r"/eventdate=([^/]+)/"
_SNAPSHOT_FOLDER_PATTERN = r"/snapshot=(-?\d{1,18})_"
_SNAPSHOT_FILE_PATTERN = f"{_SNAPSHOT_FOLDER_PATTERN}[^/]*/[^/]+$"
_DATED_SNAPSHOT_PATTERN = f"/eventdate=[^/]+{_SNAPSHOT_FOLDER_PATTERN}[^/]*$"
# Without a concurrent writer per snapshot, each task sorts its entire output before writing.
_UNSORTED_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "64"}


class LandingResult(NamedTuple):
    """The path of a run's table snapshot, relative to the bronze directory, or None if publishing failed."""

    run_id: int
    table_name: str
    snapshot_path: str | None


def table_folder(bronze_dir: str, table: str) -> str:
    """Return the landing directory for a table's snapshots."""
    return f"{bronze_dir}/incoming/{table}"


def _extract_from_path(pattern: str) -> Column:
    return F.try_element_at(
        F.regexp_extract_all("_metadata.file_path", F.lit(pattern)), F.lit(-1)
    )


def _parse_landing_paths(paths: Sequence[str]) -> tuple[Column, Column]:
    """Extract the event date and landing time from each record's file path as strings, or null if absent.

    Spark evaluates these expressions per record, and a regex match on the path costs more than parsing the
    record. When all ``paths`` are known to contain both values, substring extraction is used instead.
    """
    if not all(re.search(_DATED_SNAPSHOT_PATTERN, path, re.ASCII) for path in paths):
        return _extract_from_path(_DAY_FOLDER_PATTERN), _extract_from_path(
            _SNAPSHOT_FOLDER_PATTERN
        )
    suffix = F.substring_index("_metadata.file_path", "/eventdate=", -1)
    return F.substring_index(suffix, "/", 1), F.substring_index(
        F.substring_index(suffix, "/snapshot=", -1), "_", 1
    )


def _escape_glob_paths(paths: Sequence[str]) -> list[str]:
    return [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]


def _find_multiline_files(spark: SparkSession, paths: Sequence[str]) -> set[str]:
    """Find multiline JSON files, detected by an unclosed array on the first non-blank line."""
    external_paths = [
        path for path in paths if not re.search(_SNAPSHOT_FOLDER_PATTERN, path)
    ]
    if not external_paths:
        return set()
    line_expr = r"trim(BOTH ' \t\uFEFF' FROM value)"
    lines_df = spark.read.text(_escape_glob_paths(external_paths)).filter(
        f"_metadata.file_block_start = 0 AND {line_expr} != ''"
    )
    lines_df = lines_df.selectExpr(
        "_metadata.file_path",
        "monotonically_increasing_id() AS place",
        f"startswith({line_expr}, '[') AND NOT endswith({line_expr}, ']') AS is_open",
    )
    multiline_df = (
        lines_df.groupBy("file_path")
        .agg(F.min_by("is_open", "place").alias("is_open"))
        .filter("is_open")
    )
    multiline_paths = {unquote(row.file_path) for row in multiline_df.collect()}
    return {
        path
        for path in external_paths
        if path.replace(":///", ":/", 1) in multiline_paths or path in multiline_paths
    }


def read_files(
    spark: SparkSession, paths: Sequence[str], table: str, infer_schema: bool = True
) -> tuple[DataFrame, list[StructField] | None]:
    """Read landed files; return the raw rows with undeclared fields still packed, and the field types if known."""
    multiline_paths = _find_multiline_files(spark, paths)
    # JSON never contains a raw NUL, so using it as the line separator reads a whole file as one line.
    paths_by_sep = {
        None: [path for path in paths if path not in multiline_paths],
        "\0": sorted(multiline_paths),
    }
    results = [
        _read_lines(spark, files, sep, table, infer_schema)
        for sep, files in paths_by_sep.items()
        if files
    ]
    return (
        results[0]
        if len(results) == 1
        else (union_by_name(raw_df for raw_df, _ in results), None)
    )


def _read_lines(
    spark: SparkSession,
    paths: Sequence[str],
    line_sep: str | None,
    table: str,
    infer_schema: bool,
) -> tuple[DataFrame, list[StructField]]:
    options = {
        "lineSep": line_sep,
        "recursiveFileLookup": True,
        "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
    }
    inferred_schema = (
        exact_names(spark).read.json(_escape_glob_paths(paths), **options).schema
        if infer_schema
        else []
    )
    fields = [
        field for field in inferred_schema if field.name != CORRUPT_RECORD_COLUMN
    ] or get_record_schema(table).fields
    # Read all fields as strings, since one type mismatch would make Spark reject a whole array of records.
    columns = [field.name for field in fields] or [_ABSENT]
    string_schema = StructType(
        [StructField(name, StringType()) for name in [*columns, CORRUPT_RECORD_COLUMN]]
    )

    def read_json(session: SparkSession) -> DataFrame:
        records_df = session.read.json(
            _escape_glob_paths(paths), string_schema, **options
        )
        return _as_raw_rows(records_df, table, fields, *_parse_landing_paths(paths))

    if len({field.name.lower() for field in fields}) == len(fields):
        return read_json(spark), fields
    # Names that differ only by case need a case-sensitive session. The union takes the session of its left input.
    materialized_df = materialize(read_json(exact_names(spark)))
    return create_empty_df(spark, materialized_df.schema).union(materialized_df), fields


def _as_raw_rows(
    df: DataFrame,
    table: str,
    fields: Sequence[StructField],
    path_date: Column,
    path_micros: Column,
) -> DataFrame:
    path_timestamp = F.timestamp_micros(path_micros.try_cast("bigint"))
    landed_at = F.coalesce(path_timestamp, "_metadata.file_modification_time")
    eventdate = F.coalesce(path_date.try_cast("date"), utc_date(landed_at))
    # Spark disallows queries that reference only the corrupt record column.
    corrupt_record = F.coalesce(
        CORRUPT_RECORD_COLUMN, *([] if fields else [_ABSENT])
    ).alias(CORRUPT_RECORD_COLUMN)
    metadata_columns = [
        corrupt_record,
        eventdate.alias("eventdate"),
        landed_at.alias("landed_at"),
    ]
    raw_df = df.select(*packed(fields, COLUMNS.get(table, ())), *metadata_columns)
    numeric_casts = {
        name: F.col(name).try_cast("double")
        for name in raw_df.columns
        if (table, name) in NUMERIC_COLUMNS
    }
    return raw_df.withColumns(numeric_casts)


def read_landed(
    spark: SparkSession,
    bronze_dir: str,
    table: str,
    *,
    infer_schema: bool = True,
    required: bool = True,
    archived: DataFrame | None = None,
) -> DataFrame:
    """Read all landed snapshots of a table, adding ``eventdate`` and ``landed_at`` to each record.

    A file contains either one multiline array, or a record or array of records per line. The raw text of a malformed
    line or multiline file goes to ``CORRUPT_RECORD_COLUMN``, which is null for valid records.
    With ``infer_schema``, a first pass infers fields from all records; otherwise, or if none are found, the declared
    columns are read. Declared columns always keep their type, so an ID stays a string even when sent as a number.
    A table that never landed raises ``MissingTableError``; a declared one that is not ``required`` returns no rows.
    Any ``archived`` rows are unioned in, and the types of undeclared fields are inferred across both sources.
    """
    table_dir = table_folder(bronze_dir, table)
    paths = []
    if Storage(spark, table_dir).exists(table_dir):
        files = map(
            unquote, spark.read.text(table_dir, recursiveFileLookup=True).inputFiles()
        )
        paths = sorted(
            {
                (
                    file.rpartition("/")[0]
                    if re.search(_SNAPSHOT_FILE_PATTERN, file)
                    else file
                )
                for file in files
            }
        )
    elif required:
        raise MissingTableError(f"no snapshots of {table} at {table_dir}")
    if paths:
        raw_df, fields = read_files(
            spark, paths, table, infer_schema or table not in COLUMNS
        )
    else:
        raw_df = create_empty_df(
            spark, bronze_schema(table).add(CORRUPT_RECORD_COLUMN, StringType())
        )
        fields = []
    if archived is not None:
        raw_df = union_by_name([raw_df, archived])
        fields = None if OTHER_FIELDS in archived.columns else fields
    return unpacked(raw_df, fields)


def count_landed_records(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Scan all landing zone files and count ``nb_records`` per ``table_name`` and ``eventdate``."""
    landing_dir = f"{bronze_dir}/incoming"
    if not Storage(spark, landing_dir).exists(landing_dir):
        return create_empty_df(
            spark,
            StructType.fromDDL("table_name string, eventdate date, nb_records bigint"),
        )
    records_df = spark.read.schema(StructType()).json(
        landing_dir, recursiveFileLookup=True
    )
    file_counts_df = records_df.groupBy("_metadata.file_path").count()
    eventdate = (
        F.regexp_extract("file_path", _DAY_FOLDER_PATTERN, 1)
        .try_cast("date")
        .alias("eventdate")
    )
    table_name = F.substring_index(
        F.substring_index("file_path", "/eventdate=", 1), "/", -1
    )
    # Decode twice: the table name was escaped as a directory name, then again when the path became a URI.
    for _ in range(2):
        table_name = F.url_decode(F.replace(table_name, F.lit("+"), F.lit("%2B")))
    return file_counts_df.groupBy(table_name.alias("table_name"), eventdate).agg(
        F.sum("count").alias("nb_records")
    )


def land_snapshots(
    df: DataFrame,
    bronze_dir: str,
    before_publish: Callable[[str], None] | None = None,
    max_records_per_file: int = 0,
    compression: str | None = None,
) -> list[LandingResult]:
    """Write snapshots to the landing zone. Each is published atomically and never overwritten.

    ``df`` has the columns ``table_name``, ``eventdate``, ``landed_at`` and ``run_id``, which together identify
    a snapshot, and ``json``, the text to write. One job writes all files to a hidden staging directory. Each snapshot
    is then published by a single directory rename; a failed rename does not block the others. ``before_publish`` is
    called before each table's snapshots are published, and may raise to abort the run. ``max_records_per_file``
    limits the rows per file; 0 means no limit. ``compression`` is a Spark codec, decompressed automatically on read.
    """
    snapshot_name = F.concat_ws(
        "_", F.unix_micros("landed_at"), "run_id", F.lit(f"{uuid.uuid4().hex}.json")
    )
    df = df.select("table_name", "eventdate", snapshot_name.alias("snapshot"), "json")
    writer = with_spark_conf(df, _UNSORTED_WRITE_CONF).write.option(
        "maxRecordsPerFile", max_records_per_file
    )
    results = []
    storage = Storage(df.sparkSession, bronze_dir)
    with storage.staging_folder(bronze_dir) as staging_dir:
        writer.partitionBy("table_name", "eventdate", "snapshot").text(
            staging_dir, compression
        )
        staged_tables = [
            name.removeprefix("table_name=") for name in storage.children(staging_dir)
        ]
        for table in sorted(
            staged_tables,
            key=lambda name: TABLES.index(name) if name in TABLES else len(TABLES),
        ):
            if before_publish:
                before_publish(table)
            results += _publish(
                storage, f"{staging_dir}/table_name={table}", bronze_dir, table
            )
    return results


def _publish(
    storage: Storage, staging_dir: str, bronze_dir: str, escaped_table: str
) -> list[LandingResult]:
    table = "" if escaped_table == _HIVE_DEFAULT_PARTITION else unquote(escaped_table)
    # Escape a leading dot or underscore, which would hide the directory from readers or allow path traversal.
    target_dir = table_folder(
        bronze_dir,
        re.sub(r"^[._]", lambda match: f"%{ord(match[0]):02X}", escaped_table),
    )

    def publish_snapshot(snapshot: str) -> LandingResult:
        run_id = int(snapshot.rsplit("_", 2)[1])
        try:
            storage.move(f"{staging_dir}/{snapshot}", f"{target_dir}/{snapshot}")
        except OSError as exc:
            logger.error("bronze: %s", exc)
            return LandingResult(run_id, table, None)
        logger.info("bronze: landed %s/%s", target_dir, snapshot)
        return LandingResult(
            run_id, table, f"{target_dir}/{snapshot}".removeprefix(f"{bronze_dir}/")
        )

    snapshots = [
        f"{day}/{name}"
        for day in storage.children(staging_dir)
        for name in storage.children(f"{staging_dir}/{day}")
    ]
    with ThreadPoolExecutor(_PARALLEL_RENAMES) as pool:
        return list(pool.map(publish_snapshot, snapshots))
