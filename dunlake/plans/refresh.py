"""The full refresh: ingest, silver and gold in one call."""

from __future__ import annotations

from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlake.catalog import REPORT_DATE
from dunlake.operators.frames import union_by_name
from dunlake.plans.gold import build_gold, gold_report
from dunlake.plans.ingest import overall_status, run_ingest
from dunlake.plans.silver import (
    BronzeReader,
    SilverRunError,
    build_silver,
    silver_report,
)
from dunlake.sources.archive import read_archive, read_responses
from dunlake.sources.landing import read_landed
from dunlake.sources.tables import read_table, write_table
from dunlake.storage import create_scratch_folder


class RefreshError(RuntimeError):
    """Raised when a refresh fails before gold. ``table`` is the failed silver table, or None if nothing was ingested.

    ``extractions`` is the ingest job's report, and ``status`` is its ``overall_status``.
    """

    def __init__(self, extractions: DataFrame, status: str, table: str | None = None):
        super().__init__(
            f"the refresh stopped at silver table {table}"
            if table
            else "no table was ingested"
        )
        self.extractions = extractions
        self.status = status
        self.table = table


class RefreshResult(NamedTuple):
    """The stored marts by name, the stored report, and the ``overall_status`` of the extractions.

    The report has ``nb_rows`` per ``stage`` and ``table_name``. Its ``nb_failures`` counts failed extractions in the
    bronze stage and malformed records in the silver stage.
    """

    marts: dict[str, DataFrame]
    report: DataFrame
    status: str


def run_refresh(
    responses_df: DataFrame,
    lake_dir: str,
    run_date: date,
    read_history: BronzeReader | None = None,
    *,
    infer_schema: bool = True,
    force: bool = False,
) -> RefreshResult:
    """Ingest the API responses into ``lake_dir``, then rebuild its silver tables and marts.

    Silver is built from all landed snapshots plus the archived rows from ``read_history``. A table with no raw rows
    keeps its existing silver data, so a failed extraction does not stop the refresh. If no extraction succeeds,
    ``RefreshError`` is raised and nothing is rewritten, unless ``force`` is set. It is also raised, leaving the
    marts unchanged, if a silver table cannot be written.
    """
    spark = responses_df.sparkSession

    def read_bronze(table: str) -> DataFrame:
        archived_df = read_history and read_history(table)
        return read_landed(
            spark,
            lake_dir,
            table,
            infer_schema=infer_schema,
            required=False,
            archived=archived_df,
        )

    extractions_df = run_ingest(responses_df, lake_dir, tables=None)
    status = overall_status(extractions_df)
    if status == "ERREUR" and not force:
        raise RefreshError(extractions_df, status)
    try:
        outcomes = build_silver(
            spark, read_bronze, lake_dir, run_date, create_empty=True
        )
    except SilverRunError as error:
        raise RefreshError(extractions_df, status, error.table) from error
    marts = build_gold(spark, lake_dir, f"{lake_dir}/gold", run_date)

    counts_by_stage = {
        "bronze": extractions_df.groupBy("table_name").agg(
            F.sum("lignes"), F.count("erreur")
        ),
        "silver": silver_report(spark, outcomes).select(
            "table_name", "rows_out", "rows_rejected"
        ),
        "gold": gold_report(marts, run_date).select("table_name", "nb_rows", F.lit(0)),
    }
    report_df = union_by_name(
        counts_df.select(F.lit(stage), "*").toDF(
            "stage", "table_name", "nb_rows", "nb_failures"
        )
        for stage, counts_df in counts_by_stage.items()
    ).withColumn("statut_ingest", F.lit(status))
    report_path = f"{lake_dir}/reports/{run_date.isoformat()}"
    write_table(report_df.coalesce(1), report_path)
    return RefreshResult(
        marts, read_table(spark, report_path, schema=report_df.schema), status
    )


def end_to_end_refresh(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Run a full refresh from the archive and the recorded API responses, and return the stored global KPIs."""
    read_history = partial(read_archive, spark, data_dir)
    lake_dir = create_scratch_folder(spark, "lake")
    result = run_refresh(
        read_responses(spark, data_dir),
        lake_dir,
        run_date,
        read_history,
        infer_schema=False,
        force=True,
    )
    return result.marts["gold_kpis_globaux"].drop("date_generation")
