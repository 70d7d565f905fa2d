"""Silver to gold: build and write the seven dashboard marts."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlake.catalog import REPORT_DATE
from dunlake.operators.frames import union_by_name
from dunlake.parallel import DEFAULT_CONCURRENCY, run_concurrently
from dunlake.plans import marts
from dunlake.plans.cleaning import load_current
from dunlake.plans.marts import CLIENT_MART_TABLES
from dunlake.plans.silver import build_silver, read_silver
from dunlake.sources.archive import read_archive
from dunlake.sources.tables import read_table, write_table
from dunlake.storage import Storage, create_scratch_folder

logger = logging.getLogger(__name__)

GOLD_INPUTS = (*CLIENT_MART_TABLES, "relances", "litiges", "contrats")

# Each mart is partitioned by the column that the dashboard filters on.
PARTITION_COLUMNS = {
    "gold_recouvrement": "categorie_client",
    "gold_relances": "efficacite_categorie",
    "gold_litiges": "a_litige_actif",
    "gold_contrats": "statut_global",
    "gold_aging": "bucket_anciennete",
    "gold_agence_performance": None,
    "gold_kpis_globaux": None,
}

# In these marts the dashboard expects the run date before the last column; in the others it comes last.
_MARTS_WITH_DATE_SECOND_LAST = ("gold_relances", "gold_litiges")


def write_mart(df: DataFrame, gold_dir: str, mart: str, run_date: date) -> DataFrame:
    """Add the run date to a mart, overwrite its table and return it as read back from storage."""
    columns = list(df.columns)
    run_date_col = F.lit(run_date.isoformat()).alias("eventdate")
    columns.insert(
        -1 if mart in _MARTS_WITH_DATE_SECOND_LAST else len(columns), run_date_col
    )
    if mart == "gold_kpis_globaux":
        columns.append(F.current_timestamp().alias("date_generation"))
    output_df = df.select(*columns)
    if partition_col := PARTITION_COLUMNS[mart]:
        Storage(df.sparkSession, gold_dir).require_unicode_names()
        # Without rebalancing, every task writes a small file to every partition. Large partitions are still split.
        output_df = output_df.hint("rebalance", partition_col)
    nb_rows = write_table(output_df, f"{gold_dir}/{mart}", partition_col)
    logger.info("gold: wrote %d rows to %s", nb_rows, mart)
    return read_table(df.sparkSession, f"{gold_dir}/{mart}", schema=output_df.schema)


def read_mart(spark: SparkSession, gold_dir: str, mart: str) -> DataFrame:
    """Read a mart from storage the same way the dashboard does."""
    return read_table(spark, f"{gold_dir}/{mart}", PARTITION_COLUMNS[mart])


def build_gold(
    spark: SparkSession,
    lake_dir: str,
    gold_dir: str,
    run_date: date,
    on_mart_start: Callable[[str], None] | None = None,
    concurrency: int = DEFAULT_CONCURRENCY,
) -> dict[str, DataFrame]:
    """Write all marts from the silver tables under ``lake_dir`` and return the written marts keyed by name.

    A missing silver table raises ``MissingTableError`` before any mart is modified. ``on_mart_start`` is called
    before each mart is started, and may raise to abort the run. A rerun overwrites every mart.
    """
    silver = run_concurrently(spark, partial(read_silver, spark, lake_dir), GOLD_INPUTS)

    def write_marts(mart_dfs: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        def iter_marts_with_callback() -> Iterator[str]:
            for mart in mart_dfs:
                if on_mart_start:
                    on_mart_start(mart)
                yield mart

        def write(mart: str) -> DataFrame:
            return write_mart(mart_dfs[mart], gold_dir, mart, run_date)

        return run_concurrently(spark, write, iter_marts_with_callback(), concurrency)

    gold = write_marts(
        {
            "gold_recouvrement": marts.build_client_mart(
                **{table: silver[table] for table in CLIENT_MART_TABLES}
            ),
            "gold_relances": marts.build_reminder_mart(silver["relances"]),
            "gold_litiges": marts.build_dispute_mart(silver["litiges"]),
            "gold_contrats": marts.build_contract_mart(silver["contrats"]),
            "gold_aging": marts.build_aging_mart(silver["impayes"]),
        }
    )
    # The last two marts read a few columns from the marts just written, which avoids recomputation and caching.
    client_mart = gold["gold_recouvrement"]
    return gold | write_marts(
        {
            "gold_agence_performance": marts.build_agency_mart(
                silver["dossiers_recouvrement"], client_mart
            ),
            "gold_kpis_globaux": marts.build_kpi_mart(
                client_mart, gold["gold_litiges"], gold["gold_contrats"]
            ),
        }
    )


def gold_report(mart_dfs: Mapping[str, DataFrame], run_date: date) -> DataFrame:
    """Return one row per written mart with its partition column and the row and partition counts read back."""

    def summarize_mart(mart: str) -> DataFrame:
        partition_col = PARTITION_COLUMNS[mart]
        # Wrap the column in an array so that null counts as a distinct value.
        nb_partitions = (
            F.count_distinct(F.array(partition_col))
            if partition_col
            else F.lit(0).cast("bigint")
        )
        return mart_dfs[mart].select(
            F.lit(mart).alias("table_name"),
            F.lit(partition_col).cast("string").alias("partition_column"),
            F.count("*").alias("nb_rows"),
            nb_partitions.alias("nb_partitions"),
            F.lit(run_date.isoformat()).alias("eventdate"),
        )

    return union_by_name(map(summarize_mart, mart_dfs))


def run_gold(
    spark: SparkSession, lake_dir: str, gold_dir: str, run_date: date
) -> DataFrame:
    """Run the silver-to-gold job: write the seven marts and return their ``gold_report``."""
    return gold_report(build_gold(spark, lake_dir, gold_dir, run_date), run_date)


def gold_run(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Build the eight required silver tables from the archive, then run the silver-to-gold job."""
    lake_dir = create_scratch_folder(spark, "lake")
    build_silver(
        spark,
        partial(read_archive, spark, data_dir),
        lake_dir,
        run_date,
        GOLD_INPUTS,
        create_empty=True,
    )
    return run_gold(spark, lake_dir, f"{lake_dir}/gold", run_date)


def _stored(df: DataFrame, mart: str) -> DataFrame:
    return write_mart(
        df, create_scratch_folder(df.sparkSession, "gold"), mart, REPORT_DATE
    )


def gold_recouvrement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the client mart from the archive, then write and return it."""
    return _stored(
        marts.build_client_mart(**load_current(spark, data_dir, *CLIENT_MART_TABLES)),
        "gold_recouvrement",
    )


def gold_relances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the reminder mart from the archive, then write and return it."""
    return _stored(
        marts.build_reminder_mart(**load_current(spark, data_dir, "relances")),
        "gold_relances",
    )


def gold_litiges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dispute mart from the archive, then write and return it."""
    return _stored(
        marts.build_dispute_mart(**load_current(spark, data_dir, "litiges")),
        "gold_litiges",
    )


def gold_contrats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the contract mart from the archive, then write and return it."""
    return _stored(
        marts.build_contract_mart(**load_current(spark, data_dir, "contrats")),
        "gold_contrats",
    )


def gold_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the aging mart from the archive, then write and return it."""
    return _stored(
        marts.build_aging_mart(**load_current(spark, data_dir, "impayes")), "gold_aging"
    )


def gold_agence_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the agency mart from the archive, then write and return it."""
    silver = load_current(
        spark, data_dir, "dossiers_recouvrement", "clients", "paiements"
    )
    cases_df = silver.pop("dossiers_recouvrement")
    return _stored(
        marts.build_agency_mart(cases_df, marts.build_client_mart(**silver)),
        "gold_agence_performance",
    )


def gold_kpis_globaux(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the KPI mart from the archive, then write and return it. ``date_generation`` is written but not returned."""
    silver = load_current(
        spark,
        data_dir,
        "clients",
        "factures",
        "paiements",
        "impayes",
        "litiges",
        "contrats",
    )
    dispute_mart = marts.build_dispute_mart(silver.pop("litiges"))
    contract_mart = marts.build_contract_mart(silver.pop("contrats"))
    kpi_mart = marts.build_kpi_mart(
        marts.build_client_mart(**silver), dispute_mart, contract_mart
    )
    return _stored(kpi_mart, "gold_kpis_globaux").drop("date_generation")


def gold_partition_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals per client segment, reading the client mart's partition folders as the dashboard does."""
    amount_cols = (
        "montant_du",
        "montant_recouvre",
        "montant_impaye_total",
        "montant_dette_total",
    )
    return (
        gold_recouvrement(spark, data_dir)
        .groupBy("categorie_client")
        .agg(
            F.count("*").alias("nb_clients"),
            *[F.sum(name).alias(name) for name in amount_cols],
        )
    )
