"""Tests for the silver and gold jobs on a hand-built lake. All personal data and mojibake are synthetic."""

import json
import os
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from dunlake.catalog import COLUMNS
from dunlake.plans.cleaning import get_current_rows
from dunlake.plans.gold import (
    PARTITION_COLUMNS,
    build_gold,
    read_mart,
    run_gold,
    write_mart,
)
from dunlake.plans.marts import (
    build_client_mart,
    build_contract_mart,
    build_dispute_mart,
    build_kpi_mart,
)
from dunlake.plans.silver import (
    SilverRunError,
    build_silver,
    read_silver,
    run_silver,
    write_silver_by_day,
)
from dunlake.sources.lake import rejects_path
from dunlake.sources.landing import read_landed
from dunlake.sources.tables import MissingTableError
from dunlake.storage import Storage
from tests.support import (
    bronze,
    sort_rows,
    land_rows,
    land_text,
    rows_of,
    silver,
    make_snapshot,
)

RUN_DATE = date(2025, 2, 1)
FIRST_DAY = {
    "clients": [
        [
            "1",
            "  DupontÃ© #@! ",
            "Ana   Maria",
            "PARTICULIER",
            "Actif##",
            "N/A",
            "A@X.FR",
        ],
        ["2", "日本 Ã©", "-", "RÃ©sidentiel", "RÃ©siliÃ©", "7", "none"],
        ["3", "abc# #", "undefined", "null", "ACTIF", "1", None],
        ["9999999", "TEST", "T", "x", "x", "0", "t"],
        [None, "ORPHAN", "O", "x", "x", "0", "o"],
    ],
    "factures": [
        ["F1", "1", "100.00", "2024-01-31"],
        ["F2", "1", "50.50", "2024-03-01"],
        ["F3", "2", "0", "2024-02-01"],
        ["F4", "1", "abc", None],
    ],
    "paiements": [["P1", 1, "75.25"], ["P2", 2, "10"]],
    "impayes": [
        ["I1", "1", "75.25", "361", "181-365 jours"],
        ["I2", "2", "5", "31", "31-60 jours"],
        ["I3", "2", "1", "12.7", "bogus"],
    ],
    "dossiers_recouvrement": [
        ["D1", "1", "150.50", "Interne"],
        ["D2", "1", "49.50", "Agence Alpha"],
        ["D3", "1", "100", "Interne#@"],
        ["D4", "9", "10", "interne"],
        ["D5", "9", "10", "RecouvreTout"],
    ],
    "relances": [
        ["R1", "1", "paiement effectue"],
        ["R2", "1", "refus"],
        ["R3", "1", "Refus"],
        ["R4", "2", "n/a"],
    ],
    "litiges": [
        ["L1", "1", "ClÃ´turÃ©"],
        ["L2", "2", "ouvert"],
        ["L3", "2", "En  Cours"],
    ],
    "contrats": [
        ["K1", "1", "RÃ©siliÃ©"],
        ["K2", "2", "suspendu"],
        ["K3", "3", "actif"],
        ["K4", "3", "résilié"],
    ],
    "mouvements_financiers": [
        ["M1", "1", -5],
        ["M2", "1", 0],
        ["M3", "1", None],
        ["M4", "2", 12.5],
    ],
}


def to_decimals(*values):
    return [Decimal(value) for value in values]


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory):
    lake_dir = tmp_path_factory.mktemp("lake")
    for table, rows in FIRST_DAY.items():
        land_rows(lake_dir, table, "2025-01-01", rows)
    land_rows(
        lake_dir,
        "clients",
        "2025-01-02",
        [["1", "Dupont", "Ana Maria", "Particulier", "actif", "3", "a@x.fr"]],
    )
    land_rows(lake_dir, "factures", "2025-01-02", FIRST_DAY["factures"][:1])
    run_silver(spark, str(lake_dir), str(lake_dir), RUN_DATE, list(FIRST_DAY))
    run_gold(spark, str(lake_dir), f"{lake_dir}/gold", RUN_DATE)
    return str(lake_dir)


def test_silver_clients(spark, lake):
    clients_df = read_silver(spark, lake, "clients")
    assert rows_of(clients_df, *COLUMNS["clients"][:7], "record_id") == [
        (
            "1",
            "Dupont",
            "Ana Maria",
            "particulier",
            "actif",
            "3",
            "a@x.fr",
            "59a5ae12f4c232e04111d4f4a42cdad7",
        ),
        (
            "2",
            "日本 Ã©",
            None,
            "résidentiel",
            "résilié",
            "7",
            None,
            "c590425ddb2afeb082fa071bb1e33dff",
        ),
        (
            "3",
            "abc#",
            None,
            None,
            "actif",
            "1",
            None,
            "cc62c209d966e52fd6064cc11b4cac54",
        ),
    ]
    audit_df = clients_df.select(
        "source", "table_name", "eventdate", "ingested_at"
    ).distinct()
    assert rows_of(audit_df, "source", "table_name", "eventdate") == [
        ("api_externe", "clients", "2025-02-01")
    ]


def test_silver_keeps_only_non_negative_amounts(spark, lake):
    assert rows_of(
        read_silver(spark, lake, "mouvements_financiers"), "mouvement_id"
    ) == [("M2",), ("M4",)]


@pytest.mark.parametrize(
    ("mart", "columns", "expected"),
    [
        (
            "gold_recouvrement",
            "id_client nb_factures jours_retard_max montant_du montant_recouvre taux_recouvrement "
            "niveau_risque_calcule",
            [
                ("1", 3, 361, *to_decimals("150.50", "75.25", "50"), "CRITIQUE"),
                ("2", 1, 31, *to_decimals("0", "10", "0"), "FAIBLE"),
                ("3", 0, 0, *to_decimals("0", "0", "0"), "SAIN"),
            ],
        ),
        (
            "gold_relances",
            "id_client nb_relances_total nb_refus taux_efficacite_relance efficacite_categorie",
            [("1", 3, 1, 33.33, "MOYENNE"), ("2", 1, 0, 0.0, "FAIBLE")],
        ),
        (
            "gold_litiges",
            "id_client nb_litiges_clotures a_litige_actif",
            [("1", 1, "NON"), ("2", 0, "OUI")],
        ),
        (
            "gold_contrats",
            "id_client nb_contrats_resilies statut_global",
            [
                ("1", 1, "CLIENT_CHURN"),
                ("2", 0, "CLIENT_SUSPENDU"),
                ("3", 1, "CLIENT_ACTIF"),
            ],
        ),
        (
            "gold_aging",
            "bucket_anciennete montant_total",
            [("181-365 jours", Decimal("75.25")), ("31-60 jours", Decimal("5"))],
        ),
        (
            "gold_agence_performance",
            "agence_recouvrement nb_dossiers montant_recouvre_total taux_recouvrement_agence",
            [
                ("Agence Alpha", 1, *to_decimals("75.25", "152.02")),
                ("Interne", 2, *to_decimals("150.50", "60.08")),
                ("RecouvreTout", 1, *to_decimals("0", "0")),
            ],
        ),
        (
            "gold_kpis_globaux",
            "nb_clients_total nb_clients_critique nb_litiges_ouverts_total nb_clients_churn taux_recouvrement_global",
            [(3, 1, 1, 1, Decimal("56.64"))],
        ),
    ],
)
def test_marts(spark, lake, mart, columns, expected):
    assert rows_of(read_mart(spark, f"{lake}/gold", mart), *columns.split()) == expected


def test_kpi_mart_handles_empty_input(spark):
    clients_df = build_client_mart(
        *[
            silver(spark, table)
            for table in ("clients", "factures", "paiements", "impayes")
        ]
    )
    kpis_df = build_kpi_mart(
        clients_df,
        build_dispute_mart(silver(spark, "litiges")),
        build_contract_mart(silver(spark, "contrats")),
    )
    assert rows_of(kpis_df) == [(0, None, None, None, None, 0, 0, 0)]


def test_snapshot_date_takes_precedence_over_landing_time(spark):
    raw_df = bronze(
        spark,
        "factures",
        make_snapshot(
            "factures", "2025-03-31", ["F1", "1", "old"], landed="2025-07-02T10:00"
        ),
        make_snapshot(
            "factures", "2025-06-30", ["F1", "1", "old"], landed="2025-06-30T02:00"
        ),
        make_snapshot(
            "factures", "2025-06-30", [" F1#", "1", "new"], landed="2025-06-30T15:00"
        ),
    )
    assert rows_of(
        get_current_rows(raw_df, "factures"), "facture_id", "montant_total"
    ) == [("F1", "new")]


def test_filters_test_clients_before_dedup_and_invalid_amounts_after(spark):
    raw_df = bronze(
        spark,
        "echeanciers",
        make_snapshot(
            "echeanciers",
            "2025-01-31",
            ["E1", "1", None, "5"],
            ["E2", "1", None, "3000000000"],
        ),
        make_snapshot(
            "echeanciers",
            "2025-02-28",
            ["E1", "1", None, "-0.5"],
            ["E2", "999999", None, "5"],
        ),
    )
    assert rows_of(
        get_current_rows(raw_df, "echeanciers"), "echeancier_id", "montant"
    ) == [("E2", "3000000000")]


def test_deduplicates_by_content_when_business_key_is_missing(spark, caplog):
    rows = [
        ["R1", "1", "x", None],
        ["R2", "1 ", "x", None],
        ["R3", "1", None, "X"],
        ["R4", "2", "x", None],
    ]
    raw_df = bronze(
        spark, "relances", make_snapshot("relances", "2025-01-31", *rows)
    ).drop("relance_id")
    actual = rows_of(
        get_current_rows(raw_df, "relances"),
        "client_id",
        "resultat",
        "type_relance",
        "nb_rows",
    )
    assert actual == [("1", None, "x", 3), ("2", "x", None, 1)]
    assert "business key of relances is missing" in caplog.text


def test_last_modified_file_takes_precedence_within_a_day(spark, tmp_path):
    for name, mtime in (("a", 2_000), ("b", 1_000)):
        os.utime(
            land_rows(tmp_path, "clients", "2025-01-01", [["1", name]], name, indent=2),
            (mtime, mtime),
        )
    run_silver(spark, str(tmp_path), str(tmp_path), RUN_DATE, ["clients"])
    assert rows_of(read_silver(spark, str(tmp_path), "clients"), "nom") == [("a",)]


def test_accepts_new_fields_and_tables_but_ignores_reserved_fields(spark, tmp_path):
    record = {
        "client_id": 5,
        "Type": " A#",
        "n": {"v": " A#"},
        "year": 1,
        "day": 2,
        "eventdate": "x",
        "source": "y",
    }
    land_text(
        tmp_path,
        "visites",
        "2025-01-01",
        json.dumps([record, record, {"client_id": 999999}]),
    )
    run_silver(spark, str(tmp_path), str(tmp_path), RUN_DATE, ["visites"])
    [row] = (
        read_silver(spark, str(tmp_path), "visites")
        .drop("ingested_at", "record_id", "table_name")
        .collect()
    )
    expected = {
        "client_id": 5,
        "Type": "a",
        "n": {"v": " A#"},
        "source": "api_externe",
        "eventdate": "2025-02-01",
    }
    assert row.asDict(True) == expected


def test_malformed_lines_are_quarantined(spark, tmp_path):
    malformed_line = '{"facture_id": "F1", "client_id": "2"'
    land_text(
        tmp_path, "factures", "2025-01-01", '{"facture_id": "F1", "client_id": "1"}'
    )
    land_text(
        tmp_path,
        "factures",
        "2025-01-02",
        malformed_line + '\n{"facture_id": "F2", "client_id": "1"}',
    )
    report_df = run_silver(spark, str(tmp_path), str(tmp_path), RUN_DATE, ["factures"])
    assert rows_of(report_df) == [("factures", "written", 3, 1, 2, 2)]
    assert rows_of(read_silver(spark, str(tmp_path), "factures"), "client_id") == [
        ("1",),
        ("1",),
    ]
    rejects_df = spark.read.parquet(rejects_path(str(tmp_path), "factures"))
    assert rows_of(rejects_df, "raw_text", "eventdate") == [
        (malformed_line, date(2025, 1, 2))
    ]

    land_text(tmp_path, "factures", "2025-01-02", malformed_line + "}")
    run_silver(spark, str(tmp_path), str(tmp_path), RUN_DATE, ["factures"])
    assert not os.path.exists(rejects_path(str(tmp_path), "factures"))


def test_amount_type_mismatch_does_not_affect_other_records_in_file(spark, tmp_path):
    table = "mouvements_financiers"
    land_rows(
        tmp_path,
        table,
        "2025-01-01",
        [["M1", "1", 1], ["M2", "1", "2.5"], ["M3", "1", "abc"], ["M4", "1", [4]]],
    )
    run_silver(spark, str(tmp_path), str(tmp_path), RUN_DATE, [table])
    assert rows_of(
        read_silver(spark, str(tmp_path), table), "mouvement_id", "montant"
    ) == [("M1", 1.0), ("M2", 2.5)]


def test_empty_records_are_deduplicated_to_one_row(spark, tmp_path):
    land_text(tmp_path, "visites", "2025-01-01", "[{}, {}]")
    run_silver(spark, str(tmp_path), str(tmp_path), RUN_DATE, ["visites"])
    assert rows_of(read_silver(spark, str(tmp_path), "visites"), "record_id") == [
        ("no_data",)
    ]


def test_new_column_does_not_change_tie_breaking(spark):
    versions = [[f"F{i}", "1", amount] for i in range(20) for amount in ("5", "6")]
    raw_df = bronze(
        spark, "factures", make_snapshot("factures", "2025-01-31", *versions)
    )
    expected = rows_of(
        get_current_rows(raw_df, "factures"), "facture_id", "montant_total"
    )
    evolved_df = get_current_rows(raw_df.selectExpr("*", "'x' AS remise"), "factures")
    assert rows_of(evolved_df, "facture_id", "montant_total") == expected


def test_daily_row_counts_identify_malformed_snapshot(spark, tmp_path):
    land_rows(
        tmp_path, "factures", "2025-01-01", [["F1", "1"], ["F2", "1"], ["F2", "1"]]
    )
    land_text(
        tmp_path, "factures", "2025-01-02", '{"facture_id": "F1", "client_id": "2"'
    )
    counts_df = write_silver_by_day(
        read_landed(spark, str(tmp_path), "factures"),
        str(tmp_path),
        "factures",
        RUN_DATE,
    )
    assert rows_of(counts_df) == [
        (date(2025, 1, 1), 3, 0, 3, 2),
        (date(2025, 1, 2), 1, 1, 0, 0),
    ]


def test_file_outside_date_partitions_uses_landing_date(spark, tmp_path):
    path = tmp_path / "incoming" / "clients" / "by_hand.json"
    path.parent.mkdir(parents=True)
    path.write_text('{"client_id": "1"}')
    os.utime(path, (86_400, 86_400))
    assert rows_of(
        read_landed(spark, str(tmp_path), "clients"), "client_id", "eventdate"
    ) == [("1", date(1970, 1, 2))]


def test_empty_input_preserves_silver_but_fully_filtered_input_clears_it(
    spark, tmp_path
):
    tables = ["litiges", "relances"]
    lake_dir = str(tmp_path / "lake")
    for table in tables:
        land_rows(tmp_path / "first", table, "2025-01-01", FIRST_DAY[table])
    land_rows(tmp_path / "second", "litiges", "2025-01-02", [])
    land_rows(
        tmp_path / "second", "relances", "2025-01-02", [["R1", "9999999", "refus"]]
    )
    run_silver(spark, str(tmp_path / "first"), lake_dir, RUN_DATE, tables)
    report_df = run_silver(
        spark, str(tmp_path / "second"), lake_dir, date(2025, 2, 2), tables
    )
    assert rows_of(report_df, "status", "rows_in", "rows_out") == [
        ("skipped", 0, 0),
        ("written", 1, 0),
    ]
    assert (
        rows_of(read_silver(spark, lake_dir, "litiges"), "eventdate")
        == [("2025-02-01",)] * 3
    )
    assert (
        rows_of(read_silver(spark, lake_dir, "relances"), "resultat", "eventdate") == []
    )


def test_silver_stops_at_first_failed_table(spark, tmp_path):
    for table in ("clients", "litiges"):
        land_rows(tmp_path, table, "2025-01-01", FIRST_DAY[table])
    with pytest.raises(SilverRunError, match="impayes") as exc_info:
        run_silver(
            spark,
            str(tmp_path),
            str(tmp_path),
            RUN_DATE,
            ["clients", "impayes", "litiges"],
        )
    assert [outcome.status for outcome in exc_info.value.outcomes] == [
        "written",
        "failed",
        "not_run",
    ]
    assert [path.name for path in (tmp_path / "silver").iterdir()] == ["clients"]


@pytest.mark.parametrize("fault", ["write", "publish"])
def test_failed_and_subsequent_tables_keep_existing_rows(
    spark, tmp_path, monkeypatch, fault
):
    tables = ["clients", "contrats", "factures", "litiges"]
    lake_dir = str(tmp_path)
    original_move = Storage.move
    raw_dfs = {
        table: bronze(spark, table, make_snapshot(table, "2025-01-01", ["1", "1"]))
        for table in tables
    }
    build_silver(spark, raw_dfs.get, lake_dir, date(2025, 1, 1), tables)

    def fail_on_contracts_publish(storage, source, target):
        if "_staging" in source and target.endswith("contrats"):
            raise OSError("the disk is full")
        original_move(storage, source, target)

    if fault == "write":
        raw_dfs["contrats"] = (
            raw_dfs["contrats"]
            .repartition(2)
            .withColumn("date_debut", F.raise_error("full").cast("string"))
        )
    else:
        monkeypatch.setattr(Storage, "move", fail_on_contracts_publish)
    with pytest.raises(SilverRunError, match="contrats") as exc_info:
        build_silver(spark, raw_dfs.get, lake_dir, RUN_DATE, tables)
    assert [outcome.status for outcome in exc_info.value.outcomes] == [
        "written",
        "failed",
        "not_run",
        "not_run",
    ]
    run_dates = [
        rows_of(read_silver(spark, lake_dir, table), "eventdate") for table in tables
    ]
    assert run_dates == [[("2025-02-01",)], *[[("2025-01-01",)]] * 3]
    assert sorted(path.name for path in tmp_path.iterdir()) == ["retired", "silver"]


def test_gold_reports_missing_silver_table_before_writing(spark, tmp_path):
    with pytest.raises(MissingTableError, match="silver/clients"):
        run_gold(spark, str(tmp_path), str(tmp_path / "gold"), RUN_DATE)
    assert not (tmp_path / "gold").exists()


def test_interrupted_gold_run_completes_started_marts(spark, lake, tmp_path):
    def interrupt_at_third_mart(mart):
        if mart == "gold_litiges":
            raise InterruptedError

    with pytest.raises(InterruptedError):
        build_gold(spark, lake, str(tmp_path), RUN_DATE, interrupt_at_third_mart)
    assert (
        sorted(path.parent.name for path in tmp_path.glob("*/_SUCCESS"))
        == list(PARTITION_COLUMNS)[:2]
    )


@pytest.mark.parametrize(
    "segments",
    [["007", "1.50"], ["2025-01-01"], [None], ["à/é", "a\tb ", "%41=*", "..", None]],
)
def test_partition_values_round_trip_and_replace_stale_partitions(
    spark, configure, tmp_path, segments
):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    for partition_values in (["stale"], segments):
        clients_df = silver(
            spark,
            "clients",
            *[["1", None, None, segment] for segment in partition_values],
        )
        write_mart(
            build_client_mart(clients_df), str(tmp_path), "gold_recouvrement", RUN_DATE
        )
    mart_df = read_mart(spark, str(tmp_path), "gold_recouvrement")
    assert rows_of(mart_df, "categorie_client") == sort_rows(
        (segment,) for segment in segments
    )
