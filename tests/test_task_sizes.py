"""Task count scales with archive size while task size stays bounded. All records are synthetic."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from dunlake.analytics.estimates import approx_rolling_active_clients
from dunlake.analytics.ledger import (
    build_account_statements,
    ledger_reconciliation,
    ledger_running_balance,
)
from dunlake.catalog import TABLES
from dunlake.models.anomalies import ledger_anomaly_scores, score_entries
from dunlake.operators import dedup
from dunlake.plans import cleaning
from dunlake.plans.silver import silver_factures, silver_mouvements_financiers
from dunlake.quality.records import (
    orphan_references,
    count_row_outcomes,
    silver_row_accounting,
)
from dunlake.sources import archive
from tests.support import (
    max_task_shuffle_read_rows,
    rows_of,
    make_snapshot,
    collect_stage_metrics,
    write_archive,
    write_parquet,
)

LEDGER = "mouvements_financiers"
KEYS_PER_TASK = 10
LARGE_ACCOUNT_ROWS = 600_000
MOST_SORTED_ROWS = 275_000


@pytest.fixture
def in_small_tasks(spark, tmp_path, monkeypatch):
    """Check that a query scans and ranks a ledger within low per-task limits without changing its result."""
    num_tasks = 3 * spark.sparkContext.defaultParallelism
    entries = [
        [f"M{key}", "1", 5.0, "Débit", "2025-01-01", None, "F1"]
        for key in range(num_tasks * KEYS_PER_TASK)
    ]
    files = [
        tmp_path / f"bronze_{LEDGER}.parquet" / f"{day}.parquet"
        for day in range(num_tasks)
    ]
    for day, file in enumerate(files):
        records = make_snapshot(
            LEDGER, (date(2025, 1, 1) + timedelta(day)).isoformat(), *entries
        )
        write_parquet(file, records, archive.bronze_schema(LEDGER))
    for table in set(TABLES) - {LEDGER}:
        write_parquet(
            tmp_path / f"bronze_{table}.parquet", [], archive.bronze_schema(table)
        )

    def check(query):
        expected = rows_of(query(spark, str(tmp_path)))
        actual = []
        monkeypatch.setattr(cleaning, "LONG_HISTORY_BYTES", 0)
        monkeypatch.setattr(cleaning, "KEYS_PER_TASK", KEYS_PER_TASK)
        monkeypatch.setattr(archive, "SPLIT_BYTES", files[0].stat().st_size)
        stages = collect_stage_metrics(
            spark, lambda: actual.extend(rows_of(query(spark, str(tmp_path))))
        )
        scan_task_counts = [
            stage.numTasks()
            for stage in stages
            if stage.inputRecords() == len(files) * len(entries)
        ]
        ranking_task_counts = [
            stage.numTasks()
            for stage in stages
            if stage.shuffleReadRecords() == len(entries)
        ]
        assert (
            min(scan_task_counts) >= num_tasks and max(ranking_task_counts) >= num_tasks
        )
        assert actual and actual == expected

    return check


@pytest.fixture
def in_unmerged_tasks(spark, tmp_path, monkeypatch):
    """Check that a query respects the per-task key limit, with the same result, on a table needing only two tasks."""
    invoices = [
        [f"F{key}", "1", amount]
        for key in range(2 * KEYS_PER_TASK)
        for amount in ("5", "6", "7")
    ]
    data_dir = write_archive(
        tmp_path, {"factures": make_snapshot("factures", "2025-01-31", *invoices)}
    )

    def check(query):
        expected = rows_of(query(spark, data_dir))
        actual = []
        monkeypatch.setattr(
            cleaning,
            "LONG_HISTORY_BYTES",
            (tmp_path / "bronze_factures.parquet").stat().st_size - 1,
        )
        monkeypatch.setattr(cleaning, "KEYS_PER_TASK", KEYS_PER_TASK)
        stages = collect_stage_metrics(
            spark, lambda: actual.extend(rows_of(query(spark, data_dir)))
        )
        ranking_stages = [
            stage for stage in stages if stage.shuffleReadRecords() == len(invoices)
        ]
        assert max(
            max_task_shuffle_read_rows(spark, stage) for stage in ranking_stages
        ) < len(invoices)
        assert actual and actual == expected

    return check


@pytest.fixture(params=["hot key", "departed keys", "scattered keys"])
def in_even_tasks(request, spark, tmp_path, monkeypatch):
    """Check that a query ranks a bounded number of rows per task, with the same result, when duplicate keys remain."""
    keys_per_task, num_days = 100, 12
    files = [
        tmp_path / "bronze_factures.parquet" / f"{day}.parquet"
        for day in range(num_days)
    ]
    for day, file in enumerate(files, start=1):
        if request.param == "hot key":
            keys = [f"F{day}-{key}" for key in range(keys_per_task)] + [
                None,
                "n/a",
            ] * keys_per_task
        else:
            keys = [f"F{key}" for key in (-day, *range(keys_per_task - num_days))]
        invoices = [[key, "1", str(day + amount)] for amount, key in enumerate(keys)]
        write_parquet(
            file,
            make_snapshot("factures", f"2025-01-{day:02}", *invoices),
            archive.bronze_schema("factures"),
        )
    for table in set(TABLES) - {"factures"}:
        write_parquet(
            tmp_path / f"bronze_{table}.parquet", [], archive.bronze_schema(table)
        )

    def check(query):
        data_dir = str(tmp_path)
        expected = rows_of(query(spark, data_dir))
        actual = []
        monkeypatch.setattr(archive, "SPLIT_BYTES", files[0].stat().st_size)
        monkeypatch.setattr(cleaning, "LONG_HISTORY_BYTES", files[0].stat().st_size)
        monkeypatch.setattr(cleaning, "KEYS_PER_TASK", keys_per_task)
        monkeypatch.setattr(cleaning, "HOT_KEY_ROWS", keys_per_task)
        monkeypatch.setattr(dedup, "LISTED_KEYS", 0)
        monkeypatch.setattr(
            dedup,
            "LISTED_SNAPSHOTS",
            1 if request.param == "scattered keys" else num_days,
        )
        stages = collect_stage_metrics(
            spark, lambda: actual.extend(rows_of(query(spark, data_dir)))
        )
        assert (
            max(
                max_task_shuffle_read_rows(spark, stage)
                for stage in stages
                if stage.shuffleReadRecords()
            )
            < 3 * keys_per_task
        )
        assert actual and actual == expected

    return check


@pytest.fixture
def large_account(spark, configure):
    """Return many debits of 1 for a single client, in a session with too few shuffle partitions for that volume."""
    configure({"spark.sql.shuffle.partitions": "2"})
    return spark.range(1, LARGE_ACCOUNT_ROWS + 1).selectExpr(
        "lpad(string(id), 6, '0') AS mouvement_id",
        "'1' AS client_id",
        "1D AS montant",
        "'débit' AS type_mouvement",
        "'2025-01-01' AS date_mouvement",
        "'F1' AS piece_id",
    )


def test_silver_build_bounds_task_size(in_small_tasks):
    in_small_tasks(silver_mouvements_financiers)


def test_row_accounting_bounds_task_size(in_small_tasks):
    in_small_tasks(silver_row_accounting)


def test_orphan_detection_bounds_task_size(in_small_tasks):
    in_small_tasks(orphan_references)


def test_active_client_estimation_bounds_task_size(in_small_tasks):
    in_small_tasks(approx_rolling_active_clients)


def test_anomaly_scoring_bounds_task_size(in_small_tasks):
    in_small_tasks(ledger_anomaly_scores)


def test_ledger_reconciliation_bounds_task_size(in_small_tasks):
    in_small_tasks(ledger_reconciliation)


def test_running_balance_bounds_task_size(in_small_tasks):
    in_small_tasks(ledger_running_balance)


def test_orphan_detection_bounds_task_size_for_medium_table(in_unmerged_tasks):
    in_unmerged_tasks(orphan_references)


def test_ranking_bounds_partition_size_for_large_ledger(large_account):
    by_partition = (
        score_entries(large_account)
        .withColumn("task", F.spark_partition_id())
        .groupBy("task")
    )
    _, partition_sizes, correct_rank_counts = zip(
        *by_partition.agg(
            F.count("*"), F.expr("count_if(review_rank = int(mouvement_id))")
        ).collect()
    )
    assert (
        max(partition_sizes) < MOST_SORTED_ROWS
        and sum(correct_rank_counts) == LARGE_ACCOUNT_ROWS
    )


def test_running_balance_bounds_partition_size_for_large_account(spark, large_account):
    def check_balances():
        correct_df = build_account_statements(large_account).filter(
            "solde = int(mouvement_id) AND solde_max = solde"
        )
        assert correct_df.count() == LARGE_ACCOUNT_ROWS

    sort_stages = [
        stage
        for stage in collect_stage_metrics(spark, check_balances)
        if stage.shuffleReadRecords() == LARGE_ACCOUNT_ROWS
    ]
    assert (
        LARGE_ACCOUNT_ROWS / min(stage.numTasks() for stage in sort_stages)
        < MOST_SORTED_ROWS
    )


def test_row_accounting_bounds_task_size_for_medium_table(in_unmerged_tasks):
    in_unmerged_tasks(silver_row_accounting)


def test_ledger_reconciliation_bounds_task_size_for_medium_table(in_unmerged_tasks):
    in_unmerged_tasks(ledger_reconciliation)


def test_key_aggregation_matches_scan_parallelism(
    spark, configure, tmp_path, monkeypatch
):
    num_files, keys_per_file = 12, 200
    for file_index in range(num_files):
        entries = [[f"M{file_index}-{key}", "1", 5.0] for key in range(keys_per_file)]
        file = tmp_path / f"bronze_{LEDGER}.parquet" / f"{file_index}.parquet"
        write_parquet(
            file,
            make_snapshot(LEDGER, "2025-01-31", *entries, *entries),
            archive.bronze_schema(LEDGER),
        )
    configure(
        {
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.files.minPartitionNum": str(num_files),
        }
    )
    monkeypatch.setattr(cleaning, "LONG_HISTORY_BYTES", 0)
    bronze = archive.read_archives(spark, str(tmp_path), LEDGER)
    actual = []
    stages = collect_stage_metrics(
        spark,
        lambda: actual.extend(rows_of(count_row_outcomes(bronze), "fate", "nb_rows")),
    )
    aggregation_stages = [
        stage
        for stage in stages
        if stage.shuffleReadRecords() == num_files * keys_per_file
    ]
    assert (
        max(max_task_shuffle_read_rows(spark, stage) for stage in aggregation_stages)
        < 2 * keys_per_file
    )
    assert actual == [
        ("kept", num_files * keys_per_file),
        ("superseded", num_files * keys_per_file),
    ]


def test_ranking_bounds_task_size_for_skewed_table(in_even_tasks):
    in_even_tasks(silver_factures)


def test_document_aggregation_bounds_task_size(spark, configure, tmp_path, monkeypatch):
    num_documents = 2_000
    invoices = [[f"F{key}", "1", "5"] for key in range(num_documents)]
    document_ids = [*range(1, num_documents), *[1] * num_documents]
    entries = [
        [f"M{key}", "1", 5.0, "Débit", "2025-01-01", None, f"F{document_id}"]
        for key, document_id in enumerate(document_ids)
    ]
    tables = {"factures": invoices, LEDGER: entries}
    data_dir = write_archive(
        tmp_path,
        {
            table: make_snapshot(table, "2025-01-31", *rows)
            for table, rows in tables.items()
        },
    )
    configure({"spark.sql.shuffle.partitions": "2"})
    monkeypatch.setattr(
        archive,
        "SPLIT_BYTES",
        (tmp_path / f"bronze_{LEDGER}.parquet").stat().st_size // 12,
    )

    def check_reconciliation():
        breaks_df = ledger_reconciliation(spark, data_dir)
        expected = [
            ("F0", "not_posted", 0),
            ("F1", "posted_repeatedly", num_documents + 1),
        ]
        assert (
            rows_of(breaks_df, "piece_id", "break_type", "nb_postings") == expected
            and breaks_df.sparkSession is spark
        )

    shuffle_stages = [
        stage
        for stage in collect_stage_metrics(spark, check_reconciliation)
        if stage.shuffleReadRecords()
    ]
    assert (
        max_task_shuffle_read_rows(
            spark, max(shuffle_stages, key=lambda stage: stage.stageId())
        )
        < num_documents / 4
    )
