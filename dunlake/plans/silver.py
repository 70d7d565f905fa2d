"""Bronze to silver: clean and deduplicate each source table, storing the latest version of every record."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Sequence
from contextlib import closing
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlake.catalog import REPORT_DATE, SOURCE_SYSTEM, TABLES, get_record_schema
from dunlake.functions.names import quoted
from dunlake.operators.frames import create_local_df, union_by_name
from dunlake.operators.tally import Tally
from dunlake.parallel import DEFAULT_CONCURRENCY, iter_concurrently, run_concurrently
from dunlake.plans.cleaning import business_columns, get_current_rows
from dunlake.plans.suppression import read_suppression_list, drop_suppressed_clients
from dunlake.sources.archive import read_archive
from dunlake.sources.lake import rejects_path, backup_folder, silver_path
from dunlake.sources.landing import CORRUPT_RECORD_COLUMN, read_landed
from dunlake.sources.tables import read_table, write_table
from dunlake.storage import Storage, materialize, create_scratch_folder

logger = logging.getLogger(__name__)

SILVER_ORDER = tuple(sorted(TABLES))

# Takes a table name and returns its raw rows.
BronzeReader = Callable[[str], DataFrame]


class TableOutcome(NamedTuple):
    """One table's row counts and status for a run: ``written``, ``skipped``, ``failed`` or ``not_run``."""

    table_name: str
    status: str
    rows_in: int = 0
    rows_rejected: int = 0
    rows_out: int = 0


class SilverRunError(RuntimeError):
    """Raised when a silver run fails at ``table``. ``outcomes`` holds the outcome of every table."""

    def __init__(self, table: str, outcomes: Sequence[TableOutcome]):
        super().__init__(f"the silver run stopped at table {table}")
        self.table = table
        self.outcomes = list(outcomes)


def read_silver(spark: SparkSession, lake_dir: str, table: str) -> DataFrame:
    """Read a stored silver table. Raises ``MissingTableError`` if it has never been written."""
    return read_table(spark, silver_path(lake_dir, table), "eventdate")


def with_audit_columns(
    current_df: DataFrame, source_columns: Sequence[str], table: str, run_date: date
) -> DataFrame:
    """Project current rows onto the silver schema: business columns followed by audit columns.

    Missing declared columns are filled with nulls, since the source omits null fields and the marts require them.
    """
    declared_schema = get_record_schema(table)
    return current_df.select(
        *[
            (
                field.name
                if field.name in source_columns
                else F.lit(None).cast(field.dataType).alias(field.name)
            )
            for field in declared_schema
        ],
        *[
            quoted(name)
            for name in sorted(source_columns)
            if name.lower() not in (*declared_schema.names, "record_id")
        ],
        F.current_timestamp().alias("ingested_at"),
        F.lit(SOURCE_SYSTEM).alias("source"),
        F.lit(table).alias("table_name"),
        F.lit(run_date.isoformat()).alias("eventdate"),
        "record_id",
    )


def to_silver(
    raw_df: DataFrame,
    table: str,
    run_date: date,
    tie_breakers: Sequence[Column] = (),
    observed: DataFrame | None = None,
) -> DataFrame:
    """Transform raw snapshots into cleaned, deduplicated silver rows with audit columns."""
    return with_audit_columns(
        get_current_rows(raw_df, table, tie_breakers, observed),
        business_columns(raw_df),
        table,
        run_date,
    )


def drop_malformed_records(raw_df: DataFrame) -> DataFrame:
    """Drop rows read from malformed JSON, including partially parsed ones."""
    return (
        raw_df.filter(F.col(CORRUPT_RECORD_COLUMN).isNull()).drop(CORRUPT_RECORD_COLUMN)
        if CORRUPT_RECORD_COLUMN in raw_df.columns
        else raw_df
    )


def get_malformed_records(raw_df: DataFrame) -> DataFrame:
    """Return the raw text, parsed fields and snapshot metadata of the rows that ``drop_malformed_records`` drops."""
    fields = [quoted(name) for name in raw_df.columns if name != CORRUPT_RECORD_COLUMN]
    return raw_df.filter(F.col(CORRUPT_RECORD_COLUMN).isNotNull()).select(
        F.col(CORRUPT_RECORD_COLUMN).alias("raw_text"),
        F.to_json(F.struct(*fields)).alias("read_as"),
        "landed_at",
        "eventdate",
    )


def write_silver(
    raw_df: DataFrame,
    lake_dir: str,
    table: str,
    run_date: date,
    tie_breakers: Sequence[Column] = (),
) -> TableOutcome:
    """Overwrite one silver table, counting its raw rows in the same pass, and quarantine malformed records."""
    is_malformed = (
        F.col(CORRUPT_RECORD_COLUMN).isNotNull()
        if CORRUPT_RECORD_COLUMN in raw_df.columns
        else F.lit(False)
    )
    landed_at_micros = F.unix_micros("landed_at")
    corrupt_snapshots_metric = F.collect_set(
        F.when(is_malformed, landed_at_micros)
    ).alias("damaged")
    tally = Tally(
        raw_df,
        corrupt_snapshots_metric,
        rows_in=F.lit(True),
        rows_rejected=is_malformed,
    )
    silver_df = to_silver(
        drop_malformed_records(raw_df),
        table,
        run_date,
        tie_breakers,
        observed=drop_malformed_records(tally.rows),
    )
    rows_out = write_table(silver_df, silver_path(lake_dir, table), "eventdate")
    counts = tally.counts()
    if corrupt_snapshot_times := counts.pop("damaged"):
        # landed_at is derived from a file's name or date, so this filter lets Spark skip snapshots with no corrupt rows.
        write_table(
            get_malformed_records(
                raw_df.filter(landed_at_micros.isin(corrupt_snapshot_times))
            ),
            rejects_path(lake_dir, table),
            "eventdate",
        )
    return TableOutcome(table, "written", rows_out=rows_out, **counts)


def _publish(
    storage: Storage, staging_dir: str, lake_dir: str, backup_dir: str, table: str
) -> None:
    """Publish a staged table and its rejects, moving the previous versions to ``backup_dir``."""
    storage.swap(
        *[silver_path(folder, table) for folder in (staging_dir, lake_dir, backup_dir)]
    )
    for source, target in [(lake_dir, backup_dir), (staging_dir, lake_dir)]:
        if storage.exists(rejects_path(source, table)):
            storage.move(rejects_path(source, table), rejects_path(target, table))


def write_silver_by_day(
    raw_df: DataFrame, lake_dir: str, table: str, run_date: date
) -> DataFrame:
    """Write landed JSON like ``write_silver``, returning row counts per snapshot day to identify corrupt snapshots.

    The counts are each day's total, rejected and parsed lines, and the silver rows whose latest version is from that day.
    """
    parsed_df = materialize(raw_df)
    current_df = materialize(get_current_rows(drop_malformed_records(parsed_df), table))
    silver_df = with_audit_columns(
        current_df, business_columns(drop_malformed_records(parsed_df)), table, run_date
    )
    outputs = {
        silver_path(lake_dir, table): silver_df,
        rejects_path(lake_dir, table): get_malformed_records(parsed_df),
    }
    run_concurrently(
        raw_df.sparkSession,
        lambda path: write_table(outputs[path], path, "eventdate"),
        outputs,
    )
    line_status_df = parsed_df.select(
        "eventdate", F.col(CORRUPT_RECORD_COLUMN).isNotNull().alias("rejected")
    )
    return (
        union_by_name(
            [
                line_status_df,
                current_df.selectExpr("snapshot_date AS eventdate", "true AS won"),
            ]
        )
        .groupBy("eventdate")
        .agg(
            F.count("rejected").alias("nb_lines"),
            F.count_if("rejected").alias("nb_rejected"),
            F.count_if(~F.col("rejected")).alias("nb_read"),
            F.count("won").alias("nb_silver"),
        )
    )


def build_silver(
    spark: SparkSession,
    read_bronze: BronzeReader,
    lake_dir: str,
    run_date: date,
    tables: Sequence[str] = SILVER_ORDER,
    *,
    create_empty: bool = False,
    concurrency: int = DEFAULT_CONCURRENCY,
) -> list[TableOutcome]:
    """Write the silver tables from any bronze source.

    Up to ``concurrency`` tables are built at a time in a hidden staging directory, then published in order by
    renaming. The first failure stops the run with a ``SilverRunError``: earlier tables are already updated, while
    the failed table and all later ones keep their existing data. Rerun to recover.

    A table with no raw rows keeps its existing silver data. If none exists, ``create_empty`` creates an empty table.
    Raw rows of clients on this lake's suppression list are neither written nor counted.
    """
    outcomes = {table: TableOutcome(table, "not_run") for table in tables}
    storage = Storage(spark, lake_dir)
    backup_dir = f"{backup_folder(lake_dir)}/{run_date}-{uuid.uuid4().hex}"
    suppressed_df = read_suppression_list(spark, lake_dir)

    def stage_table(table: str) -> TableOutcome:
        raw_df = read_bronze(table)
        if (
            create_empty and not storage.exists(silver_path(lake_dir, table))
        ) or raw_df.select().take(1):
            return write_silver(
                drop_suppressed_clients(raw_df, suppressed_df),
                staging_dir,
                table,
                run_date,
            )
        return TableOutcome(table, "skipped")

    staged_results = iter_concurrently(spark, stage_table, list(outcomes), concurrency)
    with storage.staging_folder(lake_dir) as staging_dir, closing(staged_results):
        for table in outcomes:
            try:
                _, outcomes[table] = next(staged_results)
                if outcomes[table].status == "written":
                    _publish(storage, staging_dir, lake_dir, backup_dir, table)
            except Exception as error:
                outcomes[table] = TableOutcome(table, "failed")
                raise SilverRunError(table, outcomes.values()) from error
            logger.info("silver: %s", outcomes[table])
    return list(outcomes.values())


def silver_report(spark: SparkSession, outcomes: Sequence[TableOutcome]) -> DataFrame:
    """Return a report with one row per table outcome, each including the run's ``total_written``."""
    total_written = sum(outcome.rows_out for outcome in outcomes)
    return create_local_df(
        spark,
        [(*outcome, total_written) for outcome in outcomes],
        "table_name string, status string, rows_in bigint, rows_rejected bigint, rows_out bigint, total_written bigint",
    )


def run_silver(
    spark: SparkSession,
    bronze_dir: str,
    lake_dir: str,
    run_date: date,
    tables: Sequence[str] = SILVER_ORDER,
    *,
    infer_schema: bool = True,
    concurrency: int = DEFAULT_CONCURRENCY,
) -> DataFrame:
    """Run the bronze-to-silver job on the JSON snapshots under ``bronze_dir`` and return its ``silver_report``.

    Schema inference propagates new fields to silver, at the cost of a second pass over the files. Without
    it, only the columns declared in the catalog are read.
    """

    def read_bronze(table: str) -> DataFrame:
        return read_landed(spark, bronze_dir, table, infer_schema=infer_schema)

    return silver_report(
        spark,
        build_silver(
            spark, read_bronze, lake_dir, run_date, tables, concurrency=concurrency
        ),
    )


def silver_from_archive(
    spark: SparkSession,
    data_dir: str,
    table: str,
    lake_dir: str | None = None,
    run_date: date = REPORT_DATE,
) -> DataFrame:
    """Write one silver table from the archive, by default to a scratch folder, and return the stored rows.

    ``ingested_at`` is stored but not returned, to keep the result deterministic.
    """
    path = silver_path(lake_dir or create_scratch_folder(spark, "lake"), table)
    silver_df = to_silver(read_archive(spark, data_dir, table), table, run_date)
    write_table(silver_df, path, "eventdate")
    return read_table(spark, path, schema=silver_df.schema).drop("ingested_at")


def silver_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest cleaned record for each customer account."""
    return silver_from_archive(spark, data_dir, "clients")


def silver_contrats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest cleaned record for each subscription."""
    return silver_from_archive(spark, data_dir, "contrats")


def silver_factures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest cleaned record for each invoice."""
    return silver_from_archive(spark, data_dir, "factures")


def silver_paiements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest cleaned record for each payment."""
    return silver_from_archive(spark, data_dir, "paiements")


def silver_impayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest cleaned record for each unpaid item, including items since removed from the source."""
    return silver_from_archive(spark, data_dir, "impayes")


def silver_relances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest cleaned record for each reminder."""
    return silver_from_archive(spark, data_dir, "relances")


def silver_dossiers_recouvrement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest cleaned record for each collection case."""
    return silver_from_archive(spark, data_dir, "dossiers_recouvrement")


def silver_litiges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest cleaned record for each dispute."""
    return silver_from_archive(spark, data_dir, "litiges")


def silver_suspensions_ligne(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest cleaned record for each line suspension."""
    return silver_from_archive(spark, data_dir, "suspensions_ligne")


def silver_echeanciers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest cleaned record for each instalment plan whose amount is numeric and non-negative."""
    return silver_from_archive(spark, data_dir, "echeanciers")


def silver_mouvements_financiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest cleaned record for each ledger entry whose amount is non-negative."""
    return silver_from_archive(spark, data_dir, "mouvements_financiers")
