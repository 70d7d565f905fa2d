"""Tests for the archive job and the delivery calendar. The malformed line is synthetic."""

import os
from datetime import date

import pyarrow.parquet as pq

from dunlake.plans.archiving import run_archive
from dunlake.plans.cleaning import load_current
from dunlake.plans.silver import to_silver, drop_malformed_records
from dunlake.quality.controls import delivery_calendar
from dunlake.sources.archive import read_all_fields, read_archive
from dunlake.sources.landing import read_landed
from tests.support import (
    bronze,
    data_folder,
    land_rows,
    land_text,
    rows_of,
    make_snapshot,
)

JANUARY = date(2025, 1, 31)
FEBRUARY = date(2025, 2, 28)
MARCH = date(2025, 3, 31)


def get_archived_counts(spark, base_dir):
    report = run_archive(
        spark, str(base_dir), f"{base_dir}/archive", ["factures", "litiges"]
    )
    return rows_of(report, "eventdate", "nb_records")


def test_each_file_is_archived_once_regardless_of_modification_time(spark, tmp_path):
    land_rows(tmp_path, "factures", "2025-02-28", [["F1", "1", "new"], ["F2", "1"]])
    assert get_archived_counts(spark, tmp_path) == [(FEBRUARY, 2)]
    os.utime(
        land_rows(tmp_path, "factures", "2025-01-31", [["F1", "1", "old"]]),
        (1_000, 1_000),
    )
    for _ in range(2):
        assert get_archived_counts(spark, tmp_path) == [(JANUARY, 1), (FEBRUARY, 2)]
    current = load_current(spark, f"{tmp_path}/archive", "factures", "litiges")
    assert rows_of(current["factures"], "facture_id", "montant_total") == [
        ("F1", "new"),
        ("F2", None),
    ]
    assert current["litiges"].isEmpty()


def test_malformed_line_is_counted_but_not_partially_parsed(spark, tmp_path):
    land_text(
        tmp_path, "factures", "2025-01-31", '{"facture_id": "F1", "client_id": "2"'
    )
    assert get_archived_counts(spark, tmp_path) == [(JANUARY, 1)]
    assert load_current(spark, f"{tmp_path}/archive", "factures")["factures"].isEmpty()


def test_archive_and_landed_files_produce_same_silver_across_layouts_and_schemas(
    spark, tmp_path
):
    tables = ["clients", "factures", "impayes"]
    files = pq.read_table(f"{data_folder('sf0.01')}/landing_files.parquet").to_pylist()
    for batch in (files[::2], files[1::2]):
        for file in batch:
            land_text(
                tmp_path,
                file["table_name"],
                file["eventdate"],
                file["content"] or "",
                file["file_id"],
            )
        run_archive(spark, str(tmp_path), f"{tmp_path}/archive", tables)
    for table, added_column in zip(tables, ["adresse", "remise", "etiquettes"]):
        landed = drop_malformed_records(read_landed(spark, str(tmp_path), table))
        sources = landed, read_all_fields(spark, f"{tmp_path}/archive", table)
        from_files, from_archive = (
            to_silver(raw, table, MARCH).drop("ingested_at") for raw in sources
        )
        assert (
            added_column in from_archive.columns
            and from_archive.dtypes == from_files.dtypes
        )
        assert rows_of(from_archive) == rows_of(from_files)


def test_archives_multiline_json_and_prunes_old_partitions_on_read(spark, tmp_path):
    os.utime(
        land_rows(tmp_path, "factures", "2025-01-31", [["F1", "1"]]), (1_000, 1_000)
    )
    land_rows(
        tmp_path,
        "factures",
        "2025-02-28",
        [["F2", "1"], ["F3", "1"]],
        "a b%20[c]",
        indent=2,
    )
    assert get_archived_counts(spark, tmp_path) == [(JANUARY, 1), (FEBRUARY, 2)]
    (old_file,) = tmp_path.glob(
        "archive/bronze_factures.parquet/*/landed_on=1970-01-01/*.parquet"
    )
    old_file.write_text("damaged on purpose")
    assert rows_of(
        read_archive(spark, f"{tmp_path}/archive", "factures", MARCH), "facture_id"
    ) == [("F2",), ("F3",)]


def test_delivery_calendar_flags_missing_and_shrunk_snapshots(spark):
    rows = [["1"]] * 10
    factures = bronze(
        spark,
        "factures",
        make_snapshot("factures", "2025-01-31", *rows),
        make_snapshot("factures", "2025-03-31", *rows),
        make_snapshot("factures", "2025-03-31", *rows[:7], landed="2025-03-31T15:00"),
    )
    clients = bronze(spark, "clients", make_snapshot("clients", "2025-02-28", *rows))
    calendar = delivery_calendar({"factures": factures, "clients": clients}).filter(
        "table_name = 'factures'"
    )
    assert rows_of(calendar.drop("table_name")) == [
        (JANUARY, 1, 10, None, "ok"),
        (FEBRUARY, 0, None, 10, "missing"),
        (MARCH, 2, 7, 10, "shrunk"),
    ]
