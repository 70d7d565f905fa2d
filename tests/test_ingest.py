"""Tests for pagination, retries and landing. All response bodies, including malformed ones, are synthetic."""

import json
import random
import urllib.error
import urllib.parse
import urllib.request
from datetime import UTC, date, datetime
from functools import partial

import pytest

from dunlake.catalog import COLUMNS
from dunlake.operators.frames import create_local_df
from dunlake.plans.gold import build_gold
from dunlake.plans.refresh import RefreshError, run_refresh
from dunlake.plans.silver import build_silver, read_silver
from dunlake.sources.archive import RESPONSE_SCHEMA, read_archive
from tests.support import land_rows, rows_of

DAY = date(2025, 7, 1)
FAILURE_CAUSES = ["storage", "bad_body", "HTTP 404", "Connexion impossible"]


def make_page_body(*records, has_next_page=False, **extra_fields):
    return json.dumps(
        {"donnees": records, "a_page_suivante": has_next_page, **extra_fields}
    )


def make_responses_df(spark, *responses):
    """Build a DataFrame from (table, page, attempt, status, body) tuples for one run at 23:59 UTC on ``DAY``."""
    timestamp = datetime(2025, 7, 1, 23, 59, tzinfo=UTC)
    rows = [
        (i, 1, *response[:3], timestamp, *response[3:])
        for i, response in enumerate(responses)
    ]
    return create_local_df(spark, rows, RESPONSE_SCHEMA)


def test_initial_refresh_handles_empty_failed_and_unrequested_tables(spark, tmp_path):
    client = dict.fromkeys(COLUMNS["clients"], "1")
    responses = make_responses_df(
        spark,
        ("clients", 1, 1, 200, make_page_body(client)),
        ("factures", 1, 1, 200, make_page_body()),
        ("impayes", 1, 1, 503, None),
    )
    marts, report, status = run_refresh(responses, str(tmp_path), DAY)
    assert status == "PARTIEL"
    assert rows_of(marts["gold_recouvrement"], "id_client", "nb_factures") == [("1", 0)]
    assert rows_of(report.filter("nb_failures > 0")) == [
        ("bronze", "impayes", 0, 1, "PARTIEL")
    ]
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "gold",
        "incoming",
        "reports",
        "silver",
    ]


def test_refresh_preserves_tables_with_no_ingested_records(
    spark, odd_archive, tmp_path
):
    def get_mtimes(*subdirs):
        return {
            path: path.stat().st_mtime_ns
            for subdir in subdirs
            for path in (tmp_path / subdir).rglob("*")
        }

    build_silver(
        spark,
        partial(read_archive, spark, odd_archive),
        str(tmp_path),
        date(2025, 6, 30),
    )
    build_gold(spark, str(tmp_path), f"{tmp_path}/gold", date(2025, 6, 30))
    lake_mtimes = get_mtimes("silver", "gold")
    invoice_mtimes = get_mtimes("silver/factures")
    with pytest.raises(RefreshError, match="no table was ingested"):
        run_refresh(
            make_responses_df(
                spark, ("clients", 1, 3, 503, None), ("factures", 1, 3, 503, None)
            ),
            str(tmp_path),
            DAY,
        )
    assert get_mtimes("silver", "gold") == lake_mtimes

    land_rows(tmp_path, "clients", "2025-06-30", [["2"]], indent=2)
    responses = make_responses_df(
        spark,
        ("clients", 1, 1, 200, make_page_body({"client_id": 1})),
        ("factures", 1, 3, 503, None),
    )
    marts = run_refresh(responses, str(tmp_path), DAY).marts
    assert get_mtimes("silver/factures") == invoice_mtimes
    assert rows_of(read_silver(spark, str(tmp_path), "clients"), "client_id") == [
        ("1",),
        ("2",),
    ]
    assert marts["gold_recouvrement"].filter("id_client = '1'").first().nb_factures > 0
