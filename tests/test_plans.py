"""Tests that check Spark's executed plans for the optimizations that limit cost and skew on large datasets."""

import re
from functools import partial

import pytest

from dunlake.analytics.history import risk_migration
from dunlake.analytics.ledger import ledger_reconciliation
from dunlake.catalog import REPORT_DATE
from dunlake.plans.cleaning import get_current_rows, load_current
from dunlake.plans.gold import write_mart
from dunlake.plans.marts import CLIENT_MART_TABLES, build_aging_mart, build_client_mart
from dunlake.plans.silver import build_silver, silver_impayes
from dunlake.sources.archive import read_archive
from dunlake.sources.lake import Lake
from tests.support import data_folder, executed_plan, rows_of


def test_client_mart_runs_in_jvm_and_scans_each_table_once(spark):
    plan = executed_plan(
        build_client_mart(
            **load_current(spark, data_folder("sf0.001"), *CLIENT_MART_TABLES)
        )
    )
    assert not re.search("Python|Cartesian|NestedLoop", plan)
    assert plan.count("FileScan") == len(CLIENT_MART_TABLES)


def test_aging_mart_pushes_down_filter_and_prunes_columns(spark):
    plan = executed_plan(
        build_aging_mart(silver_impayes(spark, data_folder("sf0.001")))
    )
    assert "PushedFilters: [In(bucket_anciennete" in plan and "record_id" not in plan


def test_lake_report_skips_ranking_and_prunes_columns(spark, odd_archive, tmp_path):
    tables = ["factures", "paiements", "mouvements_financiers"]
    build_silver(
        spark,
        partial(read_archive, spark, odd_archive),
        str(tmp_path),
        REPORT_DATE,
        tables,
    )
    report_df = ledger_reconciliation(spark, Lake(tmp_path))
    assert not re.search("Window|libelle|record_id", executed_plan(report_df))
    assert rows_of(report_df) == rows_of(ledger_reconciliation(spark, odd_archive))


def test_cutoff_date_filter_is_pushed_down(spark):
    assert "LessThanOrEqual(eventdate,2025-03-31)" in executed_plan(
        risk_migration(spark, data_folder("sf0.001"))
    )


def shuffle_row_counts(plan):
    """Return the number of rows written by each shuffle in an executed plan, starting with the last shuffle."""
    name = plan.nodeName()
    if name == "AdaptiveSparkPlan":
        return shuffle_row_counts(plan.executedPlan())
    if name.endswith("QueryStage"):
        return shuffle_row_counts(plan.plan())
    node_counts = (
        [plan.metrics().apply("shuffleRecordsWritten").value()]
        if name == "Exchange"
        else []
    )
    children = [plan.children().apply(i) for i in range(plan.children().size())]
    return node_counts + [
        count for child in children for count in shuffle_row_counts(child)
    ]


@pytest.mark.parametrize("key", ["'F1'", "string(NULL)"], ids=["hot key", "no key"])
@pytest.mark.parametrize("amount", ["'5'", "string(id)"], ids=["copies", "versions"])
def test_hot_key_is_reduced_to_one_row_per_task_before_key_shuffle(
    spark, spread_out, key, amount
):
    raw_df = spark.range(0, 40_000, 1, 8).selectExpr(
        f"IF(id < 0, 'other', {key}) AS facture_id",
        "'1' AS client_id",
        f"{amount} AS montant_total",
        "DATE '2025-01-31' AS eventdate",
        "TIMESTAMP '2025-01-31' AS landed_at",
    )
    current_df = get_current_rows(raw_df, "factures")
    assert len(current_df.collect()) == 1
    key_shuffle_rows, content_shuffle_rows = shuffle_row_counts(
        current_df._jdf.queryExecution().executedPlan()
    )
    assert key_shuffle_rows <= 8 and content_shuffle_rows == (
        8 if amount == "'5'" else 40_000
    )


def test_small_mart_partition_is_written_as_one_file(spark, tmp_path):
    df = spark.range(0, 1000, 1, 8).selectExpr(
        "string(id) AS id_client", "string(id % 3) AS categorie_client"
    )
    write_mart(df, str(tmp_path), "gold_recouvrement", REPORT_DATE)
    assert len(list(tmp_path.glob("gold_recouvrement/*/*.parquet"))) == 3
