"""Tests for archives large enough to trigger two-pass deduplication, which scans keys first. All data is synthetic."""

import random
from datetime import date

import pytest

from dunlake.analytics.estimates import approx_rolling_active_clients
from dunlake.analytics.ledger import ledger_reconciliation, ledger_running_balance
from dunlake.catalog import REPORT_DATE
from dunlake.models.anomalies import ledger_anomaly_scores
from dunlake.operators import dedup
from dunlake.plans import cleaning
from dunlake.plans.erasure import client_erasure_run
from dunlake.plans.silver import silver_mouvements_financiers, write_silver
from dunlake.quality.records import orphan_references, silver_row_accounting
from dunlake.sources.archive import bronze_schema, read_archive
from tests.support import (
    rows_of,
    measure_shuffle_write,
    make_snapshot,
    write_archive,
    write_parquet,
)

LEDGER = "mouvements_financiers"
ENTRIES = 1_500
DAYS = 16
TEXT_BYTES = 1_000
# Shuffling each task's copy of every entry would far exceed this limit.
MAX_COPIED_BYTES = 3 * ENTRIES * TEXT_BYTES


@pytest.fixture(scope="module")
def long_archive(tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("long")
    rng = random.Random(3)
    texts = [rng.randbytes(TEXT_BYTES // 2).hex() for _ in range(ENTRIES)]
    entries = [
        [f"M{i}", "1", 5.0, "Débit", "2025-01-01", text] for i, text in enumerate(texts)
    ]
    for day in range(1, DAYS + 1):
        records = make_snapshot(LEDGER, date(2025, 1, day).isoformat(), *entries)
        write_parquet(
            archive_dir / f"bronze_{LEDGER}.parquet" / f"{day}.parquet",
            records,
            bronze_schema(LEDGER),
        )
    for table in set(cleaning.KEYS) - {LEDGER}:
        write_parquet(archive_dir / f"bronze_{table}.parquet", [], bronze_schema(table))
    return str(archive_dir)


def test_silver_shuffles_only_latest_snapshot_but_counts_all_rows(
    spark, long_archive, tmp_path
):
    def write_and_check_counts():
        outcome = write_silver(
            read_archive(spark, long_archive, LEDGER),
            str(tmp_path),
            LEDGER,
            REPORT_DATE,
        )
        assert (outcome.rows_in, outcome.rows_out) == (ENTRIES * DAYS, ENTRIES)

    assert measure_shuffle_write(spark, write_and_check_counts)[1] < MAX_COPIED_BYTES


@pytest.mark.parametrize(
    "keys, snapshots, hot_rows", [(100, 100, 100), (1, 100, 1), (0, 1, 100)]
)
def test_two_pass_dedup_matches_single_pass(
    spark, tmp_path, monkeypatch, keys, snapshots, hot_rows
):
    records = [
        *make_snapshot("factures", "2001-01-31", ["F1", "1", "1"], ["F5", "1", "1"]),
        *make_snapshot(
            "factures",
            "2025-01-31",
            ["F1", "1", "2"],
            ["F2", "1", "2"],
            ["F3", "1", "2"],
            landed="2025-09-01",
        ),
        *make_snapshot(
            "factures",
            "2025-02-28",
            [" F1#", "1", "3"],
            ["F2", "999999#", "3"],
            ["F3", "n/a", "3"],
        ),
        *make_snapshot(
            "factures",
            "2025-02-28",
            [None, "1", "3"],
            ["F4", "1", "3"],
            ["F6", "1", "3"],
            ["F6", "2", "3"],
        ),
        *make_snapshot(
            "factures",
            "2025-02-28",
            ["null", "1", "4"],
            ["F4 ", "1", "4"],
            landed="2025-02-28T09:00",
        ),
    ]
    raw_df = read_archive(
        spark, write_archive(tmp_path, {"factures": records * 2}), "factures"
    )
    single_pass_rows = rows_of(cleaning.get_current_rows(raw_df, "factures"))
    monkeypatch.setattr(cleaning, "LONG_HISTORY_BYTES", 0)
    monkeypatch.setattr(cleaning, "HOT_KEY_ROWS", hot_rows)
    monkeypatch.setattr(dedup, "LISTED_KEYS", keys)
    monkeypatch.setattr(dedup, "LISTED_SNAPSHOTS", snapshots)
    two_pass_rows = rows_of(cleaning.get_current_rows(raw_df, "factures"))
    expected_amounts = {
        "F1": "3",
        "F2": "2",
        "F3": "2",
        "F4": "4",
        "F5": "1",
        "F6": "3",
        None: "4",
    }
    assert (
        two_pass_rows == single_pass_rows
        and {row[0]: row[2] for row in two_pass_rows} == expected_amounts
    )


@pytest.mark.parametrize(
    "rows", [[], [["7"], ["7#"]], [["999999"]]], ids=["none", "copies", "test client"]
)
def test_two_pass_dedup_includes_dropped_rows_in_input_count(
    spark, tmp_path, monkeypatch, rows
):
    monkeypatch.setattr(cleaning, "LONG_HISTORY_BYTES", 0)
    raw_df = read_archive(
        spark,
        write_archive(
            tmp_path, {"clients": make_snapshot("clients", "2025-01-31", *rows)}
        ),
        "clients",
    )
    outcome = write_silver(raw_df, str(tmp_path), "clients", REPORT_DATE)
    assert (outcome.rows_in, outcome.rows_out) == (len(rows), int(["7"] in rows))


@pytest.mark.parametrize(
    "query",
    [
        client_erasure_run,
        approx_rolling_active_clients,
        silver_mouvements_financiers,
        silver_row_accounting,
        ledger_anomaly_scores,
        ledger_reconciliation,
        ledger_running_balance,
        orphan_references,
    ],
)
def test_outdated_entries_are_dropped_before_shuffle(spark, long_archive, query):
    assert (
        measure_shuffle_write(spark, lambda: query(spark, long_archive).collect())[1]
        < MAX_COPIED_BYTES
    )


@pytest.mark.parametrize("others", [[], [["8"], ["9"]]], ids=["alone", "among others"])
def test_hot_key_rows_are_counted_once(spark, tmp_path, monkeypatch, others):
    monkeypatch.setattr(cleaning, "LONG_HISTORY_BYTES", 0)
    monkeypatch.setattr(cleaning, "HOT_KEY_ROWS", 2)
    records = make_snapshot("clients", "2025-01-31", ["7"], ["7#"], [" 7"], *others)
    raw_df = read_archive(
        spark, write_archive(tmp_path, {"clients": records}), "clients"
    )
    outcome = write_silver(raw_df, str(tmp_path), "clients", REPORT_DATE)
    assert (outcome.rows_in, outcome.rows_out) == (len(records), 1 + len(others))
