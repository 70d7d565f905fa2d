"""Test reports on small archives against hand-computed results. All rows, including malformed ones, are synthetic."""

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from dunlake.analytics import (
    aging,
    clients,
    history,
    ledger,
    payments,
    recovery,
    reminders,
)
from dunlake.quality import controls, records, text
from tests.support import rows_of, make_snapshot, write_archive

JANUARY = date(2025, 1, 31)
MARCH = date(2025, 3, 31)
JUNE = date(2025, 6, 30)
FRESH, OLDER = "0-30 jours", "31-60 jours"


@pytest.fixture
def check(spark, tmp_path):
    """Compare a report with expected rows. Each table is a list of June snapshot rows, or a dict of rows by date."""

    def assert_report_rows(report, expected, where="true", **tables):
        raw_records = {table: [] for table in tables}
        for table, snapshots in tables.items():
            for snapshot_date, rows in (
                snapshots.items()
                if isinstance(snapshots, dict)
                else [(JUNE, snapshots)]
            ):
                raw_records[table] += make_snapshot(table, str(snapshot_date), *rows)
        actual = rows_of(
            report(spark, write_archive(tmp_path, raw_records)).filter(where)
        )
        assert len(actual) == len(expected) and set(actual) == set(expected)

    return assert_report_rows


def test_column_profile(check):
    client_rows = [
        ["1", name] for name in (None, "N/A", "CafÃ©", "Café", " Café#", "Café")
    ]
    check(
        text.column_quality_profile,
        [("clients", "nom", 6, 1, 1, 1, 3, 4, 1)],
        "column_name = 'nom'",
        clients=client_rows,
    )


def test_every_raw_row_has_one_outcome(check):
    payment_plans = {
        MARCH: [["E1", "1", None, "5"], ["E2", "1", None, "5"], ["E2", "1", None, "5"]],
        JUNE: [
            ["E1", "1", None, "-5"],
            ["E2", " 999999", None, "5"],
            ["E3", "null", None, "-5"],
        ],
    }
    outcomes = [(MARCH, "superseded", 2), (MARCH, "kept", 1)]
    outcomes += [
        (JUNE, "bad_amount", 1),
        (JUNE, "test_client", 1),
        (JUNE, "null_client", 1),
    ]
    check(
        records.silver_row_accounting,
        [("echeanciers", *outcome) for outcome in outcomes],
        echeanciers=payment_plans,
    )


def test_keys_conflict_only_when_cleaned_rows_differ_within_snapshot(check):
    conflicting_rows = [["F1", "1", "5"], ["F1", "1", "5"], ["F1", "2", None]]
    non_conflicting_rows = [
        ["F2", "1", "5"],
        ["F2", "1", " 5#"],
        [None, "1", "1"],
        [None, "1", "2"],
    ]
    conflict = (
        "factures",
        "F1",
        JUNE,
        datetime(2025, 6, 30, 2, tzinfo=UTC),
        3,
        2,
        "client_id,montant_total",
    )
    check(
        records.conflicting_keys,
        [conflict],
        factures={
            MARCH: [["F2", "1", "9"]],
            JUNE: conflicting_rows + non_conflicting_rows,
        },
    )


def test_orphan_references(check):
    foreign_keys = [("1", "f1"), ("01", "f1"), ("1", "F1 "), ("1", None)]
    payment_rows = [
        [f"P{n}", client, None, None, None, invoice]
        for n, (client, invoice) in enumerate(foreign_keys)
    ]
    orphans = [
        ("paiements", "facture_id", "f1", 2),
        ("paiements", "client_id", "01", 1),
    ]
    check(
        records.orphan_references,
        orphans,
        clients=[["1"]],
        factures=[["F1", "1"]],
        paiements=payment_rows,
    )


def test_unrecognised_labels(check):
    check(
        records.unrecognised_labels,
        [
            ("bucket_anciennete", None, 2, 1, 5),
            ("agence_recouvrement", "interne", 1, 1, None),
            ("resultat", "Refus", 1, 1, None),
        ],
        impayes=[
            ["I1", "1", "5"],
            ["I2", "1", "abc", None, "-"],
            ["I3", "1", "7", None, FRESH],
        ],
        dossiers_recouvrement=[
            ["D1", "1", "abc", "interne"],
            ["D2", "1", "1", "Interne"],
        ],
        relances=[["R1", "1", "Refus"]],
        contrats=[["K1", "1", "ACTIF"]],
    )


def test_mart_coverage(check):
    invoices = [
        ["F1", "1", "5"],
        ["F2", "1", "5,5"],
        ["F3", "2", "7"],
        ["F4", "2", "abc"],
    ]
    outcomes = [
        ("counted", 1, 5),
        ("unreadable_amount", 1, 0),
        ("unknown_client", 2, 7),
    ]
    check(
        controls.client_mart_coverage,
        [("factures", *outcome) for outcome in outcomes],
        clients=[["1"]],
        factures=invoices,
    )


def test_aging_label_is_stale_from_day_31(check):
    items = [
        ["I1", "1", "1", "30", FRESH],
        ["I2", "1", "2", "31", FRESH],
        ["I3", "2", "4", "30", OLDER],
    ]
    expected = [(FRESH, OLDER, 1, 1, 2), (OLDER, FRESH, 1, 1, 4)]
    check(
        controls.stale_aging_labels,
        expected,
        impayes=[*items, ["I4", "1", "8", "12 j", OLDER]],
    )


def test_client_history_ignores_snapshot_gaps_and_versions_reverted_values(check):
    pro_attrs = [None, None, "Pro"]
    other_attrs = [None, None, "autre"]
    renamed_client = ["2", "new name", None, "PRO"]
    snapshots = {
        JANUARY: [["1", *pro_attrs], ["2", *pro_attrs]],
        MARCH: [["1", *other_attrs]],
        JUNE: [["1", *pro_attrs], renamed_client],
    }
    versions = [
        ("1", 1, "pro", None, None, JANUARY, MARCH, False),
        ("1", 2, "autre", None, None, MARCH, JUNE, False),
        ("1", 3, "pro", None, None, JUNE, None, True),
        ("2", 1, "pro", None, None, JANUARY, None, True),
    ]
    check(history.client_history, versions, clients=snapshots)


def test_client_overview(check):
    check(
        clients.client_overview,
        [
            (
                "1",
                None,
                2,
                Decimal("33.33"),
                "FAIBLE",
                2,
                "EFFICACE",
                1,
                "OUI",
                1,
                "CLIENT_SUSPENDU",
            ),
            ("2", None, 0, 0, "SAIN", 0, None, 0, "NON", 0, None),
        ],
        clients=[["1"], ["2"]],
        factures=[["F1", "1", "3"]],
        paiements=[["P1", "1", "1"]],
        impayes=[["I1", "1", "2", "31"]],
        relances=[
            ["R1", "1", "paiement effectue"],
            ["R2", "1", "refus"],
            ["R3", "3", "refus"],
        ],
        litiges=[["L1", "1", "en cours"]],
        contrats=[["K1", "1", "suspendu"]],
    )


def test_null_segment_is_not_a_subtotal(check):
    null_metrics = (1, 10, 5, 0, 50)
    pro_metrics = (1, 30, 0, 4, 0)
    total_metrics = (2, 40, 5, 4, Decimal("12.5"))
    groups = [
        ("both", None, "SAIN", *null_metrics),
        ("both", "pro", "SAIN", *pro_metrics),
        ("risk", None, "SAIN", *total_metrics),
    ]
    groups += [
        ("segment", None, None, *null_metrics),
        ("segment", "pro", None, *pro_metrics),
        ("total", None, None, *total_metrics),
    ]
    check(
        clients.segment_risk_subtotals,
        groups,
        clients=[["1"], ["2", None, None, "Pro"]],
        factures=[["F1", "1", "10"], ["F2", "2", "30"]],
        paiements=[["P1", "1", "5"]],
        impayes=[["I1", "2", "4", "30"]],
    )


def test_tie_at_rank_20_is_broken_by_lexicographic_client_id(check):
    debts = {str(100 + n): 50 - n for n in range(19)} | {"10": 5, "9": 5}
    ranked = [
        (None, rank, *debt, 0, "SAIN", "NON")
        for rank, debt in enumerate(list(debts.items())[:20], 1)
    ]
    check(
        clients.top_debtors_per_segment,
        [*ranked, ("pro", 1, "1", 1, 91, "MOYEN", "OUI")],
        clients=[
            *([client] for client in debts),
            ["1", None, None, "pro"],
            ["2", None, None, "pro"],
        ],
        impayes=[
            *([f"I{client}", client, str(debt)] for client, debt in debts.items()),
            ["I1", "1", "1", "91"],
        ],
        litiges=[["L1", "1", "ouvert"]],
    )


def test_debt_concentration(check):
    debts = {"9": "2", "10": "2", "3": "6", "4": "-1"}
    curve = [
        ("3", 1, 6, 6, 0.6, 1 / 3),
        ("10", 2, 2, 8, 0.8, 2 / 3),
        ("9", 3, 2, 10, 1, 1),
    ]
    items = [[f"I{client}", client, debt] for client, debt in debts.items()]
    check(
        clients.debt_concentration,
        curve,
        clients=[[client] for client in debts],
        impayes=items,
    )


ITEMS = {
    MARCH: [[f"I{n}", "1", str(2**n), None, FRESH] for n in range(4)],
    JUNE: [
        ["I0", "1", "1", None, FRESH],
        ["I1", "2", "abc", None, OLDER],
        ["I2", "1", "4"],
        [None, "3", "16", None, FRESH],
    ],
}


def test_open_and_vanished_items(check):
    check(
        aging.aging_open_and_vanished,
        [(FRESH, 1, 1, 17, 8, 2), (OLDER, 1, 0, 0, 0, 1)],
        impayes=ITEMS,
    )


def test_roll_rates(check):
    transitions = {FRESH: 1, OLDER: 2, "invalide": 4, "sorti": 8}
    check(
        aging.aging_roll_rates,
        [
            (MARCH, JUNE, FRESH, to_bucket, 1, amount, 0.25)
            for to_bucket, amount in transitions.items()
        ],
        impayes=ITEMS,
    )


def test_risk_migration(check):
    check(
        history.risk_migration,
        [
            ("MOYEN", "ELEVE", 1, 5, 3),
            ("SAIN", "SAIN", 1, 0, 0),
            ("NOUVEAU", "CRITIQUE", 1, 0, 7),
        ],
        clients={MARCH: [["1"], ["2"]], JUNE: [["3"]]},
        impayes={
            MARCH: [["I1", "1", "5", "180"], ["I3", "3", "7", "361"]],
            JUNE: [["I1", "1", "3", "181"]],
        },
    )


def test_agency_handovers(check):
    before = [[f"D{n}", "1", "9", "Interne"] for n in range(4)]
    after = [
        ["D0", "1", "5", "Agence Alpha"],
        ["D1", "1", "5", "Interne"],
        ["D2", "1", "5", "???"],
    ]
    handover = (JUNE, "Interne", "Agence Alpha", 1, 5)
    check(
        recovery.agency_handovers,
        [handover],
        dossiers_recouvrement={MARCH: before, JUNE: after},
    )


def test_recovery_curves_count_calendar_months(check):
    receipts = {
        "2023-12-31": "1",
        "2024-02-01": "2",
        "31/01/2025": "8",
        "2025-02-01": "16",
        "2024-03-01": "-4",
    }
    cumulative_paid = [1, *[3] * 11, 11]
    check(
        recovery.vintage_recovery_curves,
        [
            (date(2024, 1, 1), age, 1, 10, paid, paid / 10)
            for age, paid in enumerate(cumulative_paid)
        ],
        factures=[
            ["F1", "1", "10", None, "2024-01-31"],
            ["F2", "1", "0", None, "2024-01-01"],
        ],
        paiements=[
            [f"P{amount}", "2", amount, day, None, "F1"]
            for day, amount in receipts.items()
        ],
    )


def test_days_sales_outstanding(check):
    check(
        recovery.monthly_receivables_dso,
        [
            (None, date(2024, 2, 1), 8, 2, 6, 21.75),
            (None, date(2024, 4, 1), 0, 7, -1, None),
        ],
        clients=[["1"]],
        factures=[
            ["F1", "1", "10", None, "2024-02-29"],
            [None, "1", "-2", None, "01/02/2024"],
            ["F3", "2", "5", None, "2024-02-01"],
        ],
        paiements=[
            ["P1", "1", "2", "2024-02-01"],
            ["P2", "1", "7", "2024-04-30"],
            ["P3", "1", "7", "2024-04-31"],
        ],
    )


def test_each_settlement_status(check):
    paid_by_invoice = {"F1": "1", "F2": "11", "F3": "10", "F4": "4", "F5": "-1"}
    payment_date = date(2025, 1, 2)
    check(
        payments.invoice_settlement,
        [
            ("F1", "1", None, 1, 1, payment_date, None, "INCONNU", False),
            ("F2", "1", 10, 1, 11, payment_date, -1, "TROP_PERCU", False),
            ("F3", "1", 10, 1, 10, payment_date, 0, "SOLDEE", False),
            ("F4", "1", 10, 2, 4, payment_date, 6, "PARTIELLE", True),
            ("F5", "1", 10, 1, -1, payment_date, 11, "IMPAYEE", False),
            ("F6", "1", 10, 0, 0, None, 10, "IMPAYEE", False),
        ],
        factures=[["F1", "1", "abc"], *([f"F{n}", "1", "10"] for n in range(2, 7))],
        paiements=[
            [None, "1", "x", "x", None, "F4"],
            *(
                [key, "2", paid_by_invoice[key], str(payment_date), None, key]
                for key in paid_by_invoice
            ),
        ],
        litiges=[
            ["L1", "1", "En cours", None, None, "F4"],
            ["L2", "1", "clôturé", None, None, "F5"],
        ],
    )


def test_each_ledger_break_type(check):
    debits = [
        ("F2", 10.0),
        ("F2", 10.0),
        ("F3", 10.0),
        ("F4", 10.005),
        ("F5", 10.004),
        ("P1", 3.0),
    ]
    check(
        ledger.ledger_reconciliation,
        [
            ("paiement", "P1", "not_posted", 0, 3, None),
            ("facture", "P1", "no_document", 1, None, 3),
            ("facture", "F2", "posted_repeatedly", 2, 10, 20),
            ("facture", "F3", "unreadable_amount", 1, None, 10),
            ("facture", "F4", "amount_differs", 1, 10, Decimal("10.01")),
        ],
        factures=[
            ["F2", "1", "10"],
            ["F3", "1", "abc"],
            ["F4", "1", "10"],
            ["F5", "1", "10"],
        ],
        paiements=[["P1", "1", "3"]],
        mouvements_financiers=[
            [f"M{n}", "2", amount, "Débit", None, None, document_id]
            for n, (document_id, amount) in enumerate(debits)
        ],
    )


def test_payment_is_attributed_to_reminder_through_day_30(check):
    payment_dates = [date(2024, 12, 31), date(2025, 1, 1), JANUARY, date(2025, 2, 1)]
    attributions = [
        (None, None, None),
        ("R9", "sms", 0),
        ("R9", "sms", 30),
        (None, None, None),
    ]
    check(
        reminders.payment_reminder_attribution,
        [
            (f"P{day}", "1", day, 5, *attribution)
            for day, attribution in zip(payment_dates, attributions)
        ],
        paiements=[[f"P{day}", "1", "5", str(day)] for day in payment_dates],
        relances=[
            ["R10", "1", None, "mail", "2025-01-01"],
            ["R9", "1", None, "SMS", "01/01/2025"],
            [None, "1", None, "x", "2025-01-30"],
        ],
    )


def test_promise_to_pay_counts_as_kept_through_day_30(check):
    receipts = [
        ("1", "2025-01-01"),
        ("1", "2025-01-31"),
        ("1", "2025-02-01"),
        ("1", "2024-12-31"),
        ("0", "2025-01-02"),
    ]
    promises = [
        [f"R{n}", "1", "promesse de paiement", None, "2025-01-01", f"F{n}"]
        for n in range(5)
    ]
    check(
        reminders.promise_kept_rate,
        [(date(2025, 1, 1), None, 5, 2, 40)],
        relances=[
            *promises,
            ["R9", "1", "Promesse de paiement", None, "2025-01-01", "F0"],
        ],
        paiements=[
            [f"P{n}", "2", *receipt, None, f"F{n}"]
            for n, receipt in enumerate(receipts)
        ],
    )
