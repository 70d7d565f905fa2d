"""Tests for streaming jobs with out-of-order snapshots and a crash between writing and committing the second batch."""

from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from dunlake.sources.archive import archive_path, bronze_schema
from dunlake.streaming.monitors import LandingMonitor, RiskAlerts
from dunlake.streaming.reminders import ReminderBursts, ReminderPaymentMatches
from dunlake.streaming.silver import LiveAging, SilverUpsert, VersionFeed
from tests.support import (
    sort_rows,
    rows_of,
    measure_shuffle_write,
    make_snapshot,
    write_parquet,
)

MARCH, JUNE = "2025-03-31", "2025-06-30"


@pytest.fixture
def run(spark, tmp_path):
    """Provide a runner that returns a job's output after the first batch and after a crash and replay of the second."""
    archive_dir = tmp_path / "archive"

    def write_batch(name, tables):
        for table, records in tables.items():
            write_parquet(
                Path(archive_path(str(archive_dir), table), f"{name}.parquet"),
                records,
                bronze_schema(table),
            )

    def run_with_replay(job_class, first_batch, second_batch, *columns):
        class CrashingJob(job_class):
            def store(self, batch, batch_id):
                super().store(batch, batch_id)
                raise InterruptedError("killed before the batch was committed")

        def run_to_completion(job_factory):
            job = job_factory(spark, str(tmp_path / "job"))
            job.start(str(archive_dir)).awaitTermination()
            return rows_of(job.read(), *columns)

        write_batch("first", first_batch)
        before = run_to_completion(job_class)
        write_batch("second", second_batch)
        with pytest.raises(StreamingQueryException, match="killed"):
            run_to_completion(CrashingJob)
        return before, run_to_completion(job_class)

    return run_with_replay


def test_silver_upsert(run):
    first = make_snapshot("paiements", JUNE, ["P1", "1", "new"], [None, "1", "new"])
    second = make_snapshot(
        "paiements", MARCH, ["P1", "1", "old"], ["n/a", "1", "old"], ["P2", "1", "old"]
    )
    _, after = run(
        SilverUpsert,
        {"paiements": first},
        {"paiements": second},
        "paiement_id",
        "montant_paye",
    )
    assert after == sort_rows([("P1", "new"), (None, "new"), ("P2", "old")])


def test_aged_item_is_removed_from_previous_bucket(run):
    first = make_snapshot(
        "impayes",
        MARCH,
        ["I1", "1", "5", None, "0-30 jours"],
        ["I2", "2", "7", None, "0-30 jours"],
    )
    second = make_snapshot(
        "impayes",
        JUNE,
        ["I1", "1", "5", None, "91-180 jours"],
        ["I2", "2", "7", None, "???"],
    )
    before, after = run(LiveAging, {"impayes": first}, {"impayes": second})
    assert before == [("0-30 jours", 2, Decimal(12), 2)]
    assert after == [("91-180 jours", 1, Decimal(5), 1)]


def test_each_version_is_emitted_exactly_once(run):
    first = make_snapshot(
        "contrats", JUNE, ["K1", "1", "actif"], ["K1", "1", "ACTIF "], [None, "1"]
    )
    second = make_snapshot(
        "contrats", MARCH, ["K1", "1", "actif"], ["K1", "1", None, "actif"], [None, "1"]
    )
    _, after = run(
        VersionFeed,
        {"contrats": first},
        {"contrats": second},
        "contrat_id",
        "statut_contrat",
    )
    assert after == sort_rows([("K1", "actif"), ("K1", None), (None, None)])


def test_landing_counts_accumulate_within_hourly_window(run):
    first = make_snapshot(
        "factures", JUNE, ["F1", "1"], ["F2", "N/A"], landed="2025-07-01T23:00"
    )
    second = make_snapshot(
        "factures", MARCH, ["F3", " 999999"], landed="2025-07-01T23:59:59.999"
    )
    _, after = run(LandingMonitor, {"factures": first}, {"factures": second})
    assert after == [("factures", datetime(2025, 7, 1, 23, tzinfo=UTC), 3, 1, 1, 1)]


def test_late_snapshot_corrects_alert(run):
    first = make_snapshot(
        "impayes", JUNE, ["I1", "1", None, "361"], ["I2", "2", None, "180"]
    )
    second = make_snapshot(
        "impayes", MARCH, ["I1", "1", None, "270"], [None, "1", None, "200"]
    )
    _, after = run(RiskAlerts, {"impayes": first}, {"impayes": second})
    assert after == [
        ("1", "CRITIQUE", date(2025, 6, 30), 361),
        ("1", "ELEVE", date(2025, 3, 31), 270),
    ]


def make_reminder_row(number, day):
    return [f"R{number}", "1", None, None, day, "F1"]


def test_reminders_and_payments_match_in_either_arrival_order(run):
    first = {
        "relances": make_snapshot("relances", JUNE, make_reminder_row(1, "2025-01-01")),
        "paiements": make_snapshot(
            "paiements", JUNE, ["P1", "2", None, "2025-01-15", None, "F1"]
        ),
    }
    second = {
        "relances": make_snapshot(
            "relances",
            MARCH,
            make_reminder_row(1, "01/01/2025"),
            make_reminder_row(2, "2025-01-15"),
        ),
        "paiements": make_snapshot(
            "paiements",
            MARCH,
            ["P2", "1", None, "2025-01-16", None, "F1"],
            ["P3", "1", None, "2025-01-01", None, "F1"],
        ),
    }
    _, after = run(
        ReminderPaymentMatches,
        first,
        second,
        "relance_id",
        "paiement_id",
        "delai_jours",
    )
    assert after == [
        ("R1", "P1", 14),
        ("R1", "P3", 0),
        ("R2", "P1", 0),
        ("R2", "P2", 1),
    ]


@pytest.mark.parametrize(
    "kind", [LiveAging, VersionFeed, RiskAlerts, ReminderPaymentMatches, ReminderBursts]
)
def test_small_batch_does_not_shuffle_existing_history(
    spark, spread_out, tmp_path, kind
):
    job = kind(spark, str(tmp_path / "job"))
    row_factories = {
        "impayes": lambda n: [f"I{n}", str(n), "5", "200", "0-30 jours"],
        "contrats": lambda n: [f"K{n}", str(n)],
        "relances": lambda n: [f"R{n}", str(n), None, None, "2025-01-01", f"F{n}"],
        "paiements": lambda n: [f"P{n}", str(n), None, "2025-01-02", None, f"F{n}"],
    }

    def measure_shuffled_rows(day, row_ids):
        for table in job.inputs:
            rows = make_snapshot(table, day, *map(row_factories[table], row_ids))
            write_parquet(
                Path(archive_path(str(tmp_path), table), f"{day}.parquet"),
                rows,
                bronze_schema(table),
            )
        return measure_shuffle_write(
            spark, lambda: job.start(str(tmp_path)).awaitTermination()
        )[0]

    assert measure_shuffled_rows(MARCH, range(3000)) >= 3000
    assert measure_shuffled_rows(JUNE, [2999, 3000]) < 50


def test_late_reminder_merges_two_bursts(run):
    first = make_snapshot(
        "relances",
        JUNE,
        make_reminder_row(1, "2025-01-01"),
        make_reminder_row(2, "2025-01-15"),
        make_reminder_row(3, "2025-01-23"),
    )
    second = make_snapshot(
        "relances",
        MARCH,
        make_reminder_row(1, "01/01/2025"),
        make_reminder_row(4, "2025-01-08"),
    )
    before, after = run(ReminderBursts, {"relances": first}, {"relances": second})
    assert len(before) == 3
    assert after == [
        ("1", date(2025, 1, 1), date(2025, 1, 15), 3),
        ("1", date(2025, 1, 23), date(2025, 1, 23), 1),
    ]
