"""Record-level quality checks: row count reconciliation, key conflicts, referential integrity and accepted values."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlake.catalog import (
    AGENCIES,
    AGING_BUCKETS,
    CONTRACT_STATUSES,
    DISPUTE_STATUSES,
    KEYS,
    REMINDER_RESULTS,
    TABLES,
)
from dunlake.functions.casts import AMOUNT_TYPE, as_amount
from dunlake.functions.measures import content_hash
from dunlake.functions.text import clean_column
from dunlake.operators.frames import (
    aggregate_by,
    select_without_pushdown,
    union_by_name,
    union_tables,
)
from dunlake.operators.joins import lookup_join
from dunlake.parallel import run_concurrently
from dunlake.plans.cleaning import (
    business_columns,
    clean_columns,
    has_valid_amount,
    is_test_client,
    load_current,
    filter_valid_clients,
    get_latest_versions,
)
from dunlake.sources.archive import read_archive, read_archives
from dunlake.storage import materialize

# Maps each parent table to the child tables that reference its key.
REFERENCED_BY = {
    "clients": tuple(table for table in TABLES if table != "clients"),
    "factures": ("paiements", "impayes", "relances", "litiges"),
    "contrats": ("factures", "suspensions_ligne"),
    "dossiers_recouvrement": ("echeanciers",),
}

# Per table: the label column used by a mart, its accepted values, and the associated amount column, if any.
LABELLED_COLUMNS = {
    "impayes": ("bucket_anciennete", AGING_BUCKETS, "montant_impaye"),
    "dossiers_recouvrement": ("agence_recouvrement", AGENCIES, "montant_total_dette"),
    "relances": ("resultat", tuple(REMINDER_RESULTS), None),
    "litiges": ("statut_litige", tuple(DISPUTE_STATUSES), None),
    "contrats": ("statut_contrat", tuple(CONTRACT_STATUSES), None),
}


def count_row_outcomes(bronze_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count raw rows by table, snapshot day and bronze-to-silver outcome (``fate``).

    To avoid ranking superseded rows, every row with a valid client is first counted as superseded. Each latest
    version then subtracts one from its day's superseded count and adds one to ``kept`` or ``bad_amount``.
    """
    client_id = F.col("client_id")
    reject_reason = F.when(client_id.isNull(), "null_client").when(
        is_test_client(client_id), "test_client"
    )
    initial_counts_df = clean_columns(
        union_tables(bronze_tables, "eventdate", "client_id"), only=["client_id"]
    ).select(
        "table_name",
        "eventdate",
        reject_reason.otherwise("superseded").alias("fate"),
        F.lit(1).alias("nb_rows"),
    )

    def classify_latest(table: str) -> DataFrame:
        latest_df = get_latest_versions(bronze_tables[table], table)
        return latest_df.withColumn(
            "won", F.when(has_valid_amount(latest_df), "kept").otherwise("bad_amount")
        )

    adjustments_df = union_tables(
        run_concurrently(
            initial_counts_df.sparkSession, classify_latest, bronze_tables
        ),
        "snapshot_date",
        "won",
    ).selectExpr(
        "table_name",
        "snapshot_date AS eventdate",
        "stack(2, won, 1, 'superseded', -1) AS (fate, nb_rows)",
    )
    totals_df = (
        union_by_name([initial_counts_df, adjustments_df])
        .groupBy("table_name", "eventdate", "fate")
        .agg(F.sum("nb_rows").alias("nb_rows"))
    )
    return totals_df.filter("nb_rows > 0")


def find_key_conflicts(raw_df: DataFrame, table: str) -> DataFrame:
    """Return duplicate keys whose cleaned values conflict within a snapshot, along with the columns that differ.

    Duplicates within a snapshot are rare, so they are found from the key column alone and only their rows are cleaned.
    """
    value_columns = sorted(set(business_columns(raw_df)) - {KEYS[table]})
    group_keys = ["business_key", "eventdate", "landed_at"]
    key_exprs = [
        clean_column(KEYS[table]).alias("business_key"),
        "eventdate",
        "landed_at",
    ]
    duplicate_keys_df = aggregate_by(
        select_without_pushdown(raw_df, *key_exprs),
        group_keys,
        F.count("*").alias("copies"),
    ).filter("copies > 1")
    duplicate_keys_df = materialize(duplicate_keys_df.select(*group_keys))
    duplicates_df = lookup_join(
        select_without_pushdown(raw_df, *key_exprs, *value_columns),
        duplicate_keys_df,
        group_keys,
        "semi",
    )
    versions_df = filter_valid_clients(clean_columns(duplicates_df, only=value_columns))
    differing_columns_sql = ", ".join(
        f"IF(min({name}) != max({name}) OR count({name}) NOT IN (0, count(*)), '{name}', NULL)"
        for name in value_columns
    )
    return (
        versions_df.withColumn(KEYS[table], F.col("business_key"))
        .groupBy(F.lit(table).alias("table_name"), *group_keys)
        .agg(
            F.count("*").alias("nb_rows"),
            F.count_distinct(content_hash(business_columns(raw_df))).alias(
                "nb_versions"
            ),
            F.expr(f"concat_ws(',', {differing_columns_sql}) AS differing_columns"),
        )
        .filter("nb_versions > 1")
    )


def find_orphan_keys(silver_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the foreign key values in silver that have no matching row in the parent table."""
    # Read each table once, for both its primary key and its foreign keys.
    key_dfs = []
    for table, df in silver_tables.items():
        key_columns = [
            KEYS[parent]
            for parent, children in REFERENCED_BY.items()
            if table == parent or table in children
        ]
        ids_df = df.unpivot([], key_columns, "column_name", "missing_id").filter(
            "missing_id IS NOT NULL"
        )
        key_dfs.append(ids_df.withColumn("table_name", F.lit(table)))
    # A single aggregation counts each id's rows in every table, including its parent table.
    count_exprs = [
        F.expr(f"count_if(table_name = '{table}') AS {table}")
        for table in silver_tables
    ]
    id_counts_df = aggregate_by(
        union_by_name(key_dfs), ["column_name", "missing_id"], *count_exprs
    )
    is_orphan = " OR ".join(
        f"(column_name = '{KEYS[parent]}' AND {parent} = 0)" for parent in REFERENCED_BY
    )
    return (
        id_counts_df.filter(is_orphan)
        .unpivot(
            ["column_name", "missing_id"], list(silver_tables), "table_name", "nb_rows"
        )
        .filter("nb_rows > 0")
        .select("table_name", "column_name", "missing_id", "nb_rows")
    )


def find_unrecognised_labels(silver_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return labels that are null or outside the marts' accepted values, with row counts, client counts and amounts."""
    unrecognised_df = union_by_name(
        silver_tables[table]
        .filter(
            F.col(label_column).isNull() | ~F.col(label_column).isin(*accepted_values)
        )
        .select(
            F.lit(label_column).alias("column_name"),
            F.col(label_column).alias("label"),
            "client_id",
            (
                as_amount(amount_column)
                if amount_column
                else F.lit(None).cast(AMOUNT_TYPE)
            ).alias("montant"),
        )
        for table, (
            label_column,
            accepted_values,
            amount_column,
        ) in LABELLED_COLUMNS.items()
    )
    return unrecognised_df.groupBy("column_name", "label").agg(
        F.count("*").alias("nb_rows"),
        F.count_distinct("client_id").alias("nb_clients"),
        F.sum("montant").alias("montant"),
    )


def silver_row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the archive with silver by counting raw rows per table, snapshot day and outcome."""
    return count_row_outcomes(read_archives(spark, data_dir, *TABLES))


def conflicting_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invoices and payments with conflicting versions in the same snapshot, which recency cannot resolve."""
    return union_by_name(
        find_key_conflicts(read_archive(spark, data_dir, table), table)
        for table in ("factures", "paiements")
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphaned client, invoice, contract and case foreign keys in silver."""
    return find_orphan_keys(load_current(spark, data_dir, *TABLES))


def unrecognised_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data that the marts silently exclude because its label is not an accepted value."""
    return find_unrecognised_labels(load_current(spark, data_dir, *LABELLED_COLUMNS))
