"""Generate a small archive made up mostly of edge cases. All data, including the mojibake, is synthetic test data."""

from __future__ import annotations

import json
import random
from datetime import UTC, date, datetime, timedelta

from dunlake.catalog import (
    AGENCIES,
    AGING_BUCKETS,
    COLUMNS,
    KEYS,
    REMINDER_RESULTS,
    TABLES,
)
from tests.support import make_snapshot

SNAPSHOTS = [
    ("2025-01-31", "2025-01-31T02:00"),
    ("2025-03-31", "2025-07-02T10:00"),
    ("2025-04-30", "2025-05-01T00:00"),
    ("2025-05-31", "2025-05-31T23:59:59.999999"),
    ("2025-06-30", "2025-06-30T02:00:00.000001"),
    ("2025-06-30", "2025-06-30T02:00:00.000002"),
]
LABELS = {
    "segment": [
        "Particulier",
        "RÃ©sidentiel",
        "007",
        "à voir/autre",
        "a=b:c*%41",
        "\tPro",
        "..",
        "{x}[1]",
    ],
    "statut_client": ["actif", "RÉSILIÉ"],
    "statut_contrat": ["actif", "Résilié", "résilié", "SUSPENDU", "resilie"],
    "statut_litige": ["ouvert", "En  Cours", "ClÃ´turÃ©", "rejeté"],
    "categorie_litige": ["Facturation", "Réseau", "fraude", "autre"],
    "resultat": [*REMINDER_RESULTS, "promesse de paiement", "Refus"],
    "bucket_anciennete": [*AGING_BUCKETS, "365+ JOURS"],
    "agence_recouvrement": [*AGENCIES, "interne"],
    "type_mouvement": ["Débit", "Crédit", "DÃ©bit", "crédit", "debit"],
}
TEXTS = [
    "Café",
    "CafÃ©",
    "CafÃ\x83Â©",
    "ゼ Ã©",
    'a "b" \\ c',
    "x##\n",
    "abc# #",
    "l1\r\nl2",
    "\x00",
    "😀",
    "a||b",
    " ",
]
AMOUNTS = [
    "-3.50",
    "0",
    "12,50",
    "1.005",
    "2e1",
    ".5",
    "7.",
    "abc",
    "NaN",
    "9" * 17,
    "4\t",
    "+8",
]
WHOLE_NUMBERS = [
    "0",
    "3",
    "7",
    "30",
    "31",
    "120",
    "121",
    "180",
    "181",
    "360",
    "361",
    "12.7",
    "-3",
    "12 j",
    "9" * 11,
]
DATES = [
    "2025-02-30",
    "0000-00-00",
    "à confirmer",
    "2025-1-5",
    "2024-01-31",
    "2025-09-15",
]
DOUBLES = [
    None,
    0.0,
    -0.0,
    -4.5,
    0.0005,
    12500000.0,
    1.005,
    1e18,
    float("nan"),
    float("inf"),
]
BLANKS = [None, None, "", "N/A", " null ", "#@!"]
KEY_SPACE = {
    "clients": 40,
    "factures": 50,
    "paiements": 160,
    "relances": 120,
    "mouvements_financiers": 160,
}


def _id(table: str, index: int) -> str:
    return str(index) if table == "clients" else f"{table[0].upper()}{index}"


def _random_value(rng: random.Random, table: str, column: str) -> str | float | None:
    if (table, column) == ("mouvements_financiers", "montant"):
        return (
            rng.choice(DOUBLES)
            if rng.random() < 0.25
            else rng.choice([10.0, 20.0, 35.25])
        )
    if rng.random() < 0.07:
        return rng.choice(BLANKS)
    is_edge_case = rng.random() < 0.15
    if column.endswith("_id"):
        if column == "client_id" and is_edge_case:
            return rng.choice(["999999", "9999999", "09999999", "9999999.0"])
        parent_tables = [
            name
            for name, key in KEYS.items()
            if key == column.replace("_precedent", "")
        ]
        parent_table = rng.choice(parent_tables or ["factures", "paiements"])
        # Simulate key skew: about a third of the foreign keys reference the same ID in each parent table.
        return _id(
            parent_table,
            (
                1
                if rng.random() < 1 / 3
                else rng.randrange(KEY_SPACE.get(parent_table, 50) + 5)
            ),
        )
    if column.startswith("montant"):
        return rng.choice(AMOUNTS if is_edge_case else ["10.00", "20", "35.25"])
    if column.startswith("date"):
        valid_date = date(2025, 2, 10) + timedelta(days=rng.randrange(70))
        return (
            rng.choice(DATES)
            if is_edge_case
            else valid_date.strftime(rng.choice(["%Y-%m-%d", "%d/%m/%Y"]))
        )
    if column in ("jours_retard", "score_risque", "nb_echeances"):
        return rng.choice(WHOLE_NUMBERS)
    if column in ("email", "telephone"):
        return f"{rng.choice('aA')}{rng.randrange(22)}@box.example"
    return rng.choice(LABELS.get(column, TEXTS))


def _add_noise(rng: random.Random, value: str | float | None) -> str | float | None:
    if isinstance(value, str) and rng.random() < 0.08:
        return rng.choice([" {} ", "{}#@!", "{} !"]).format(value)
    return value


def _random_row(rng: random.Random, table: str, index: int) -> list:
    key = rng.choice(BLANKS) if rng.random() < 0.05 else _id(table, index)
    return [key, *(_random_value(rng, table, column) for column in COLUMNS[table][1:])]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate up to six snapshots per table with updated, duplicate, conflicting, missing and reappearing records."""
    rng = random.Random(seed)
    tables = {table: [] for table in TABLES}
    for table in TABLES:
        records = [
            _random_row(rng, table, index) for index in range(KEY_SPACE.get(table, 50))
        ]
        for event_date, landed_at in SNAPSHOTS[1:] if table == "clients" else SNAPSHOTS:
            records = [
                _random_row(rng, table, index) if rng.random() < 0.2 else row
                for index, row in enumerate(records)
            ]
            rows = [row for row in records if rng.random() < 0.85] + rng.sample(
                records, 4
            )
            rows += [
                _random_row(rng, table, rng.randrange(len(records))) for _ in range(6)
            ]
            noisy_rows = [[_add_noise(rng, value) for value in row] for row in rows]
            tables[table] += make_snapshot(
                table, event_date, *noisy_rows, landed=landed_at
            )
    return tables


def generate_edge_case_responses(seed: int = 7) -> list[dict]:
    """Generate API responses with retries, missing pages, malformed bodies, out-of-range pages and schema drift."""
    rng = random.Random(seed)
    malformed_bodies = [
        None,
        "<html>",
        '{"donnees": [{"a"',
        '{"donnees": null}',
        '{"donnees": {}}',
        "[]",
        '{"donnees": []} x',
    ]
    extra_fields = [
        {},
        {"year": 2025, "remise": 1},
        {"remise": 0.5, "adresse": {"ville": " X#", "zone": 4}},
    ]
    extra_fields += [
        {"mode_contact": " SMS#", "etiquettes": [], "actif": True, "rien": None},
        {"client_id": 12},
    ]
    responses = []
    for run_id in range(1, 7):
        for table in [
            "clients",
            "factures",
            *rng.sample(["paiements", "impayes", "litiges", "contrats"], 3),
        ]:
            last_page = rng.randint(1, 4)
            for page in [page for page in range(0, 6) if rng.random() < 0.96]:
                n_failures = rng.choice([0] * 12 + [1, 1, 2, 3])
                for attempt in range(1, n_failures + rng.choice([2, 3])):
                    rows = [
                        _random_row(rng, table, rng.randrange(60))
                        for _ in range(rng.randrange(4))
                    ]
                    records = [
                        dict(zip(COLUMNS[table], row)) | rng.choice(extra_fields)
                        for row in rows
                    ]
                    records += rng.choice(
                        [[]] * 6
                        + [[None], [3], ['{"client_id": "1"}'], [[]], [list(records)]]
                    )
                    has_next_page = page != last_page or rng.choice(
                        [False, None, "true", 1]
                    )
                    body = json.dumps(
                        {"donnees": records, "a_page_suivante": has_next_page},
                        indent=rng.choice([None, 1]),
                    )
                    responses.append(
                        {
                            "response_id": len(responses),
                            "run_id": run_id,
                            "table_name": table,
                            "page": page,
                            "attempt": attempt,
                            "requested_at": datetime(
                                2025, 7, 1 + run_id // 2, 23, 57, run_id, tzinfo=UTC
                            )
                            + timedelta(minutes=page),
                            "http_status": rng.choice(
                                [None, 404, 503]
                                if attempt <= n_failures
                                else [200, 206]
                            ),
                            "body": (
                                rng.choice(malformed_bodies)
                                if rng.random() < 0.06
                                else body
                            ),
                        }
                    )
    return responses
