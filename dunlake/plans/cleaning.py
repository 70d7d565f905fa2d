"""Cleaning and deduplication rules that reduce raw snapshots to one current row per record.

Raw rows contain a table's business columns plus ``eventdate`` (the snapshot date) and ``landed_at`` (the time the
snapshot was written). Cleaning renames ``eventdate`` to ``snapshot_date``, since in silver it holds the run date.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from dunlake.catalog import COLUMNS, KEYS, TEST_CLIENT_IDS, get_record_schema
from dunlake.functions.casts import as_amount
from dunlake.functions.measures import content_hash
from dunlake.functions.names import quoted, get_string_columns, make_unique_name
from dunlake.functions.text import clean_column
from dunlake.operators.dedup import (
    LatestSnapshots,
    first_per_key,
    deduplicate_by_content,
    min_row_per_key,
)
from dunlake.operators.frames import (
    aggregate_by,
    select_without_pushdown,
    union_by_name,
)
from dunlake.parallel import run_concurrently, estimate_task_count
from dunlake.sources.archive import read_archive
from dunlake.sources.lake import Lake, silver_path
from dunlake.sources.tables import read_table
from dunlake.storage import parquet_input_exceeds

logger = logging.getLogger(__name__)

# Input columns that describe the storage layout, and those that silver's audit columns replace.
LAYOUT_COLUMNS = ("eventdate", "year", "month", "day", "landed_at")
AUDIT_COLUMNS = ("ingested_at", "source", "table_name")

# Parquet size above which pre-scanning a table's keys pays off. Not used for JSON, which would be parsed twice.
LONG_HISTORY_BYTES = 8 * 2**20
# Maximum number of rows of one key to rank in a single task.
HOT_KEY_ROWS = 1_000_000
# Maximum number of keys sorted per task. Spark sizes tasks by compressed bytes, which greatly underestimates the
# memory that a sort needs. A key counts once for each snapshot that is kept in full.
KEYS_PER_TASK = 250_000

_SNAPSHOT_COLUMNS = ("eventdate", "landed_at")
_DECLARED_COLUMNS = {name for columns in COLUMNS.values() for name in columns}


def business_columns(raw_df: DataFrame) -> list[str]:
    """Return the column names of ``raw_df``, excluding layout and audit columns."""
    return [
        name
        for name in raw_df.columns
        if name.lower() not in LAYOUT_COLUMNS + AUDIT_COLUMNS
    ]


def clean_columns(
    df: DataFrame, only: Sequence[str] | None = None, may_nest: Sequence[str] = ()
) -> DataFrame:
    """Clean all top-level string columns, or those listed in ``only``. Numeric and nested values are unchanged.

    JSON objects and arrays in the string columns listed in ``may_nest`` are also left unchanged.
    """
    string_cols = [
        name for name in get_string_columns(df) if only is None or name in only
    ]
    columns = [
        clean_column(name, name in may_nest) if name in string_cols else quoted(name)
        for name in df.columns
    ]
    return select_without_pushdown(df, *columns)


def is_test_client(client_id: Column) -> Column:
    """Check whether a cleaned client ID belongs to a test account in the source. Returns null for a null ID."""
    return client_id.cast("string").isin(*TEST_CLIENT_IDS)


def filter_valid_clients(cleaned: DataFrame) -> DataFrame:
    """Drop cleaned rows whose ``client_id`` is null or belongs to a test account."""
    return cleaned.filter(~is_test_client(F.col("client_id")))


def has_valid_amount(df: DataFrame) -> Column:
    """Check whether ``montant`` is a finite, non-negative number. Always true if the table has no such column."""
    if "montant" not in df.columns:
        return F.lit(True)
    if isinstance(df.schema["montant"].dataType, StringType):
        is_valid = as_amount("montant", "decimal(38,6)") >= 0
    else:
        # Spark sorts NaN above infinity, so the upper bound excludes both.
        is_valid = (F.col("montant") >= 0) & (F.col("montant") < float("inf"))
    return is_valid.eqNullSafe(True)


def _clean_and_hash(
    df: DataFrame, business_cols: Sequence[str], partitioning: Sequence[int | str] = ()
) -> DataFrame:
    cleaned_df = clean_columns(
        df, may_nest=[name for name in business_cols if name not in _DECLARED_COLUMNS]
    )
    if "client_id" in business_cols:
        cleaned_df = filter_valid_clients(cleaned_df)
    if partitioning:
        cleaned_df = cleaned_df.repartition(*partitioning)
    return cleaned_df.withColumn("record_id", content_hash(business_cols))


def clean_versions(
    raw_df: DataFrame,
    day: str = "snapshot_date",
    partitioning: Sequence[int | str] = (),
) -> DataFrame:
    """Clean raw rows, drop null and test clients, and add a content hash as ``record_id``. Supports streaming.

    ``partitioning`` is passed to ``repartition``. The shuffle runs before hashing because hashes do not compress.
    """
    business_cols = business_columns(raw_df)
    snapshot_cols = (
        [f"eventdate AS {day}", "landed_at"] if "landed_at" in raw_df.columns else []
    )
    return _clean_and_hash(
        raw_df.selectExpr(*map(quoted, business_cols), *snapshot_cols),
        business_cols,
        partitioning,
    )


def latest_first_order(
    *tiebreakers: Column, day: str = "snapshot_date"
) -> list[Column]:
    """Return the sort order that ranks a record's latest version first. The hash breaks ties deterministically."""
    return [F.desc(day), F.desc("landed_at"), *tiebreakers, F.asc("record_id")]


def _get_candidate_versions(
    raw_df: DataFrame, observed: DataFrame, key: str, day: str
) -> list[DataFrame]:
    """Apply ``clean_versions`` to the rows from the latest snapshot in which each key had a valid client.

    Returns DataFrames with disjoint keys, each partitioned to be ranked independently.
    """
    keys_df = clean_columns(
        raw_df.select(
            [
                name
                for name in raw_df.columns
                if name in (key, "client_id", *_SNAPSHOT_COLUMNS)
            ]
        )
    )
    latest_snapshots = LatestSnapshots(
        filter_valid_clients(keys_df) if "client_id" in keys_df.columns else keys_df,
        key,
        *_SNAPSHOT_COLUMNS,
    )
    cleaned_key = clean_column(key) if key in get_string_columns(raw_df) else F.col(key)
    # Use `observed` here: the pre-scan runs in a separate session, whose metrics would never reach the caller.
    candidates_df = latest_snapshots.thin_out(observed, cleaned_key)
    nb_tasks = estimate_task_count(
        raw_df.sparkSession, latest_snapshots.nb_recent, KEYS_PER_TASK
    )
    partitioning = [nb_tasks, key] if nb_tasks else [key]
    if latest_snapshots.most_rows <= HOT_KEY_ROWS:
        return [clean_versions(candidates_df, day, partitioning)]
    # Few candidates remain per key, so an extra ranking before the shuffle only pays off for hot keys.
    is_hot_key = latest_snapshots.has_rows_over(cleaned_key, HOT_KEY_ROWS)
    hot_key_df = latest_snapshots.thin_out(raw_df.filter(is_hot_key), cleaned_key)
    return [
        clean_versions(candidates_df.filter(~is_hot_key), day, partitioning),
        clean_versions(hot_key_df, day),
    ]


def get_latest_versions(
    raw_df: DataFrame,
    table: str,
    tiebreakers: Sequence[Column] = (),
    observed: DataFrame | None = None,
) -> DataFrame:
    """Return the latest cleaned version per business key, taking the first by ``tiebreakers`` within a snapshot.

    Full snapshots repeat most records, so they are pruned before cleaning, hashing and ranking. For a long archived
    history, an eager pre-scan finds each key's latest snapshot, and older rows are filtered out at read time. Any
    other input is read only once and deduplicated by content.

    ``observed`` is ``raw_df`` with metrics attached, such as a ``Tally``. It replaces ``raw_df`` in exactly one scan.
    """
    business_cols = business_columns(raw_df)
    declared_cols = [name for name in business_cols if name in COLUMNS[table]]
    if declared_cols != business_cols:
        # Reports read only the declared columns. Break ties on those so that reports and silver select the same rows.
        tiebreakers = [*tiebreakers, content_hash(declared_cols)]
    date_col = make_unique_name("snapshot_date", business_cols)
    observed = raw_df if observed is None else observed
    if parquet_input_exceeds(raw_df, LONG_HISTORY_BYTES):
        candidate_dfs = _get_candidate_versions(raw_df, observed, KEYS[table], date_col)
    else:
        candidate_dfs = [
            clean_versions(
                deduplicate_by_content(observed, business_cols, *_SNAPSHOT_COLUMNS),
                date_col,
            )
        ]
    return union_by_name(
        first_per_key(df, [KEYS[table]], latest_first_order(*tiebreakers, day=date_col))
        for df in candidate_dfs
    )


def deduplicate_by_record_id(raw_df: DataFrame, table: str) -> DataFrame:
    """Deduplicate by ``record_id`` when the business key is missing, counting each row's occurrences in ``nb_rows``."""
    logger.warning(
        "the business key of %s is missing; keeping one row per content hash instead",
        table,
    )
    business_cols = business_columns(raw_df)
    count_col = make_unique_name("nb_rows", business_cols)
    counts_df = aggregate_by(
        raw_df,
        list(map(quoted, business_cols)) or ["true"],
        F.count("*").alias(count_col),
    )
    content_cols = sorted(name for name in business_cols if name.lower() != "record_id")
    return min_row_per_key(
        _clean_and_hash(counts_df, business_cols), "record_id", content_cols, count_col
    )


def get_current_rows(
    raw_df: DataFrame,
    table: str,
    tiebreakers: Sequence[Column] = (),
    observed: DataFrame | None = None,
) -> DataFrame:
    """Return the current, valid rows for a silver table. Takes the same arguments as ``get_latest_versions``.

    Amounts are validated after deduplication: a record whose latest version has an invalid amount is dropped, with
    no fallback to an older version.
    """
    if KEYS.get(table) in raw_df.columns:
        deduplicated_df = get_latest_versions(raw_df, table, tiebreakers, observed)
    else:
        deduplicated_df = deduplicate_by_record_id(
            raw_df if observed is None else observed, table
        )
    return deduplicated_df.filter(has_valid_amount(deduplicated_df))


def build_daily_states(raw_df: DataFrame, table: str) -> DataFrame:
    """Build the silver rows for every ``snapshot_date``, using only that date's snapshots for each."""
    daily_df = first_per_key(
        clean_versions(raw_df), [KEYS[table], "snapshot_date"], latest_first_order()
    )
    return daily_df.filter(has_valid_amount(daily_df))


def load_current(
    spark: SparkSession, data_dir: str, *tables: str
) -> dict[str, DataFrame]:
    """Return the current rows keyed by table name, read from a ``Lake`` or computed on demand from an archive."""

    def load_table(table: str) -> DataFrame:
        if isinstance(data_dir, Lake):
            schema = get_record_schema(table).add("record_id", StringType())
            return read_table(spark, silver_path(data_dir, table), schema=schema)
        return get_current_rows(read_archive(spark, data_dir, table), table)

    return run_concurrently(spark, load_table, tables)
