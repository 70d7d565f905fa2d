"""Tests for client erasure on a lake built by the pipeline jobs. All personal data is synthetic."""

import json
import os
from datetime import date

import pyarrow.parquet as pq
import pytest

from dunlake.catalog import TABLES
from dunlake.cli import main
from dunlake.operators.frames import create_local_df
from dunlake.plans.archiving import run_archive
from dunlake.plans.erasure import run_erasure
from dunlake.plans.gold import read_mart
from dunlake.plans.silver import read_silver, run_silver
from dunlake.plans.suppression import add_to_suppression_list
from dunlake.sources.archive import read_archive
from tests.support import (
    sort_rows,
    land_rows,
    land_text,
    rows_of,
    make_snapshot,
    collect_stage_metrics,
    write_archive,
)

RUN_DATE = date(2025, 8, 1)


def test_erasure_removes_client_from_all_files_and_preserves_other_rows(
    spark, tmp_path, capsys
):
    source = tmp_path / "source"
    lake = str(tmp_path / "lake")
    clients = [
        {"client_id": " 7#", "nom": "Secret"},
        {"client_id": "1", "nom": "Kept", "mode_contact": "SMS"},
    ]
    land_text(source, "clients", "2025-01-31", json.dumps(clients))
    old_invoices = [
        ["F1", "1", "10"],
        ["F1", "1", "10"],
        ["F2", None, "3"],
        ["F3", "07", "4"],
    ]
    os.utime(land_rows(source, "factures", "2025-01-31", old_invoices), (1_000, 1_000))
    land_rows(source, "factures", "2025-02-28", [["F1", "7", "Secret"]])
    run_archive(spark, str(source), lake)
    for _ in range(2):
        run_silver(spark, str(source), lake, RUN_DATE, ["clients", "factures"])
    unaffected_files = sorted(
        tmp_path.glob("lake/bronze_factures.parquet/*/landed_on=1970-01-01/*.parquet")
    )

    ids_to_erase = create_local_df(spark, [("7",), ("7",), (None,)], "client_id string")
    report = run_erasure(ids_to_erase, lake, lake, f"{lake}/gold", RUN_DATE)
    expected_deletions = [
        ("bronze_clients", 2, 1, 1),
        ("bronze_factures", 5, 4, 1),
        ("silver_clients", 2, 1, 1),
    ]
    assert rows_of(report.filter("rows_after < rows_before")) == expected_deletions
    assert not any(
        "Secret" in str(pq.ParquetFile(file).read().to_pylist())
        for file in tmp_path.glob("lake/**/part-*")
    )
    assert unaffected_files and all(file.exists() for file in unaffected_files)
    columns = ("facture_id", "client_id", "montant_total")
    assert rows_of(read_archive(spark, lake, "factures"), *columns) == sort_rows(
        map(tuple, old_invoices)
    )
    assert rows_of(read_silver(spark, lake, "clients"), "nom", "mode_contact") == [
        ("Kept", "sms")
    ]
    assert rows_of(
        read_mart(spark, f"{lake}/gold", "gold_recouvrement"), "id_client", "montant_du"
    ) == [("1", 10)]

    land_text(
        source, "clients", "2025-03-31", json.dumps([{"client_id": 7, "nom": "Secret"}])
    )
    run_silver(spark, str(source), lake, RUN_DATE, ["clients", "factures"])
    assert rows_of(read_silver(spark, lake, "clients"), "nom", "mode_contact") == [
        ("Kept", "sms")
    ]
    assert rows_of(read_silver(spark, lake, "factures"), *columns) == [
        ("F1", "1", "10"),
        ("F3", "07", "4"),
    ]

    ids_to_erase.write.parquet(f"{tmp_path}/ids")
    main(
        f"erase --clients {tmp_path}/ids --archive {lake} --lake {lake} --gold {lake}/gold".split(),
        spark,
    )
    rerun_report = [json.loads(line) for line in capsys.readouterr().out.splitlines()]
    assert len(rerun_report) == 2 * len(TABLES) + 7 and all(
        row["rows_before"] == row["rows_after"] for row in rerun_report
    )


def test_redelivered_erased_client_is_not_archived(spark, tmp_path):
    source = tmp_path / "source"
    archive = str(tmp_path / "archive")
    lake = str(tmp_path / "lake")
    land_rows(
        source, "factures", "2025-01-31", [["F1", "7", "Secret"], ["F2", "1", "10"]]
    )
    run_archive(spark, str(source), archive)
    run_erasure(
        create_local_df(spark, [("7",)], "client_id string"),
        archive,
        lake,
        f"{lake}/gold",
        RUN_DATE,
    )

    land_rows(
        source,
        "factures",
        "2025-02-28",
        [["F1", " 7#", "Secret"], ["F3", None, "3"], ["F4", "07", "4"]],
    )
    land_text(
        source,
        "clients",
        "2025-02-28",
        json.dumps([{"client_id": 7, "mode_contact": "Secret"}]),
    )
    run_archive(spark, str(source), archive, ["clients", "factures"])
    assert rows_of(read_archive(spark, archive, "factures"), "facture_id") == [
        ("F2",),
        ("F3",),
        ("F4",),
    ]
    assert read_archive(spark, archive, "clients").isEmpty()
    files = tmp_path.glob("archive/**/part-*")
    assert not any(
        "Secret" in str(pq.ParquetFile(file).read().to_pylist()) for file in files
    )


def test_suppression_preserves_malformed_line_count_and_can_empty_table(
    spark, tmp_path
):
    lake = str(tmp_path)
    # The second line is intentionally truncated.
    land_text(
        tmp_path,
        "clients",
        "2025-01-31",
        '{"client_id": 7, "client_digest": "x"}\n{"client_id": \n',
    )
    add_to_suppression_list(create_local_df(spark, [(7,)], "client_id bigint"), lake)
    report = run_silver(spark, lake, lake, RUN_DATE, ["clients"])
    assert rows_of(report, "status", "rows_in", "rows_rejected", "rows_out") == [
        ("written", 1, 1, 0)
    ]


def test_erasure_rejects_archive_that_cannot_be_rewritten_safely(spark, tmp_path):
    archive = write_archive(
        tmp_path, {"clients": make_snapshot("clients", "2025-01-31", ["7"])}
    )
    with pytest.raises(ValueError, match="bronze_clients"):
        run_erasure(
            create_local_df(spark, [("7",)], "client_id string"),
            archive,
            archive,
            archive,
            RUN_DATE,
        )


def test_archive_is_written_unsorted_with_zstd_and_silver_with_snappy(spark, tmp_path):
    source = tmp_path / "source"
    lake = str(tmp_path / "lake")
    land_rows(
        source,
        "factures",
        "2025-01-31",
        [["F1", "7", "Secret"], *[["F2", "1", "10"]] * 37],
    )
    stages = collect_stage_metrics(spark, lambda: run_archive(spark, str(source), lake))
    for _ in range(2):
        run_silver(spark, str(source), lake, RUN_DATE, ["factures"])
    run_erasure(
        create_local_df(spark, [("7",)], "client_id string"),
        lake,
        lake,
        f"{lake}/gold",
        RUN_DATE,
    )

    def get_codecs(subdir):
        files = tmp_path.glob(f"lake/{subdir}/**/part-*")
        return {
            pq.read_metadata(file).row_group(0).column(0).compression for file in files
        }

    assert get_codecs("bronze_factures.parquet") == {"ZSTD"}
    assert get_codecs("silver/factures") == get_codecs("retired") == {"SNAPPY"}
    assert [
        stage.peakExecutionMemory() for stage in stages if stage.outputRecords() == 38
    ] == [0]
