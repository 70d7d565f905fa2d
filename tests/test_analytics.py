"""Tests for analytics reports on small inputs with hand-computed results. All contact details are synthetic."""

from datetime import date
from decimal import Decimal

from dunlake.analytics import (
    clients,
    ledger,
    payments,
    recovery,
    reminders,
    subscriptions,
)
from dunlake.analytics.aging import items_with_open_flag
from dunlake.analytics.history import build_change_feed
from dunlake.analytics.trends import KPI_TABLES, compute_kpi_history
from dunlake.operators.frames import create_local_df
from dunlake.plans.marts import build_client_mart
from tests.support import bronze, sort_rows, rows_of, silver, make_snapshot


def test_payments_are_allocated_fifo_and_surplus_is_unallocated(spark):
    factures = silver(
        spark,
        "factures",
        ["F2", "1", "50", None, "2025-01-01"],
        ["F1", "1", "30", None, "01/02/2025"],
    )
    paiements = silver(
        spark,
        "paiements",
        ["P1", "1", "20", "2025-01-11", None, "F1"],
        ["P2", "1", "100", "2025-01-21"],
        ["P3", "1", "5", "2025-03-01"],
    )
    assert rows_of(
        payments.allocate_payments_fifo(factures, paiements).drop("client_id")
    ) == [
        ("P1", "F2", 20, 10),
        ("P2", "F1", 30, -11),
        ("P2", "F2", 30, 20),
    ]


def test_duplicate_payment_gap_is_measured_from_previous_payment(spark):
    payment_dates = {
        "P1": "2025-01-01",
        "P2": "2025-01-04",
        "P3": "2025-01-07",
        "P4": "2025-01-11",
    }
    paiements = silver(
        spark,
        "paiements",
        *[[key, "1", "9.9", day, None, "F1"] for key, day in payment_dates.items()],
    )
    actual = rows_of(
        payments.find_duplicate_payments(paiements),
        "paiement_id",
        "previous_paiement_id",
        "ecart_jours",
    )
    assert actual == [("P2", "P1", 3), ("P3", "P2", 3)]


def test_instalments_preserve_day_of_month_and_sum_to_plan_total(spark):
    plans = silver(spark, "echeanciers", ["E1", "1", None, "100", "3", "2024-01-31"])
    assert rows_of(
        payments.expand_plans(plans), "date_echeance", "montant_echeance", "reste_apres"
    ) == [
        (date(2024, 1, 31), Decimal("33.33"), Decimal("66.67")),
        (date(2024, 2, 29), Decimal("33.33"), Decimal("33.34")),
        (date(2024, 3, 31), Decimal("33.34"), 0),
    ]


def test_statement_orders_same_day_entries_lexicographically_by_id(spark):
    entries = silver(
        spark,
        "mouvements_financiers",
        ["M9", "1", 10.0, "débit", "2025-01-01"],
        ["M10", "1", 4.0, "crédit", "2025-01-01"],
        ["M1", "1", 1.005, "crédit", "2025-01-02"],
    )
    actual = rows_of(
        ledger.build_account_statements(entries), "mouvement_id", "solde", "solde_max"
    )
    assert actual == [("M1", Decimal("4.99"), 6), ("M10", -4, -4), ("M9", 6, 6)]


def test_merges_only_overlapping_or_adjacent_suspensions(spark):
    intervals = [
        ("01-01", "01-10"),
        ("01-02", "01-03"),
        ("01-11", "01-12"),
        ("01-14", "unknown"),
        ("01-13", "01-05"),
    ]
    df = silver(
        spark,
        "suspensions_ligne",
        *[[None, "1", "K1", f"2025-{a}", f"2025-{b}"] for a, b in intervals],
    )
    assert rows_of(subscriptions.merge_suspensions(df, date(2025, 1, 20))) == [
        ("K1", date(2025, 1, 1), date(2025, 1, 12), 12, 3),
        ("K1", date(2025, 1, 14), date(2025, 1, 20), 7, 1),
    ]


def test_client_payments_are_allocated_to_cases_pro_rata_by_debt(spark):
    cases = silver(
        spark,
        "dossiers_recouvrement",
        ["D1", "1", "300", "Interne"],
        ["D2", "1", "100", "interne"],
    )
    mart = build_client_mart(
        silver(spark, "clients", ["1"]),
        paiements=silver(spark, "paiements", ["P1", "1", "80"]),
    )
    actual = rows_of(
        recovery.allocate_recovery(cases, mart), "agence_recouvrement", "montant_alloue"
    )
    assert actual == [("AUTRE", 20), ("Interne", 60)]


def test_neglected_items_exclude_paid_recent_reminded_and_disputed(spark):
    def make_item(item_id, days_late="31"):
        return [item_id, "1", "5", days_late, None, item_id]

    open_items = [
        make_item("forgotten"),
        make_item("never"),
        make_item("recent", "30"),
        make_item("reminded"),
        make_item("disputed"),
    ]
    snapshots = [
        make_snapshot("impayes", "2025-05-31", make_item("paid")),
        make_snapshot("impayes", "2025-06-30", *open_items),
    ]
    sent_dates = {"forgotten": "2025-05-30", "reminded": "2025-05-31"}
    relances = silver(
        spark,
        "relances",
        *[[name, "1", None, None, day, name] for name, day in sent_dates.items()],
    )
    statuses = {"disputed": "en cours", "never": "clôturé"}
    litiges = silver(
        spark,
        "litiges",
        *[[name, "1", status, None, None, name] for name, status in statuses.items()],
    )
    actual = reminders.find_neglected_items(
        items_with_open_flag(bronze(spark, "impayes", *snapshots)), relances, litiges
    )
    assert rows_of(actual, "impaye_id", "derniere_relance") == [
        ("forgotten", date(2025, 5, 30)),
        ("never", None),
    ]


def test_change_feed_emits_insert_when_deleted_record_reappears(spark):
    raw = bronze(
        spark,
        "factures",
        make_snapshot("factures", "2025-01-31", ["F1", "1", "5"]),
        make_snapshot("factures", "2025-02-28", ["F1", "1", " 5#"]),
        make_snapshot("factures", "2025-03-31", ["F1", "999999", "5"]),
        make_snapshot("factures", "2025-04-30", ["F1", "1", "5"]),
        make_snapshot("factures", "2025-05-31", ["F1", "1", "6"]),
    )
    actual = [
        (day.month, change_type)
        for day, change_type in rows_of(
            build_change_feed(raw, "factures", []), "eventdate", "change_type"
        )
    ]
    assert actual == [(1, "insert"), (3, "delete"), (4, "insert"), (5, "update")]


def test_kpi_history_counts_invoice_only_on_dates_its_client_exists(spark):
    tables = {table: bronze(spark, table) for table in KPI_TABLES}
    tables["clients"] = bronze(
        spark, "clients", make_snapshot("clients", "2025-02-28", ["1"])
    )
    tables["factures"] = bronze(
        spark,
        "factures",
        make_snapshot(
            "factures", "2025-01-31", ["F1", "1", "5"], landed="2025-07-01T00:00"
        ),
        make_snapshot("factures", "2025-03-31", ["F1", "2", "5"]),
    )
    actual = rows_of(
        compute_kpi_history(tables),
        "as_of_date",
        "nb_clients_total",
        "montant_du_total",
    )
    assert actual == [
        (date(2025, 1, 31), 0, None),
        (date(2025, 2, 28), 1, 5),
        (date(2025, 3, 31), 1, 0),
    ]


def test_accounts_are_linked_transitively_but_not_on_null_keys(spark):
    accounts = create_local_df(
        spark,
        [
            ("9", "a@box.example", None, 1),
            ("2", "a@box.example", "01", 2),
            ("10", None, "01", 4),
            ("3", None, None, 8),
        ],
        "client_id string, email string, telephone string, unpaid int",
    )
    expected = [(client, "10", 3, 7) for client in ("9", "2", "10")] + [
        ("3", "3", 1, 8)
    ]
    assert rows_of(clients.cluster_linked_accounts(accounts)) == sort_rows(expected)
