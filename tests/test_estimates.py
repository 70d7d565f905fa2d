"""Tests comparing sketch estimates and Markov chain probabilities with exact results computed in Python."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from dunlake.analytics import estimates
from dunlake.analytics.aging import aging_exit_probability, compute_exit_probabilities
from dunlake.catalog import AGENCIES, AGING_BUCKETS
from dunlake.crosscheck import SqlRegistry
from dunlake.operators.frames import create_local_df
from tests.support import data_folder, rows_of, run_sql, silver


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, odd_archive):
    return odd_archive if request.param == "odd" else data_folder("sf0.01")


def run_exact_query(name, data_dir, *columns):
    return rows_of(run_sql(SqlRegistry().complete(name), data_dir), *columns)


def test_mart_client_counts(spark, data_dir):
    clients_by_group = defaultdict(list)
    for dimension, table, column, valid_labels in [
        ("bucket", "impayes", "bucket_anciennete", AGING_BUCKETS),
        ("agence", "dossiers_recouvrement", "agence_recouvrement", AGENCIES),
    ]:
        for label, client in run_exact_query(
            f"current_{table}", data_dir, column, "client_id"
        ):
            if label in valid_labels:
                clients_by_group[dimension, label].append(client)
                clients_by_group[dimension, "TOTAL"].append(client)
    actual = rows_of(estimates.approx_mart_client_counts(spark, data_dir))
    assert {row[:2]: row[2] for row in actual} == {
        group: len(ids) for group, ids in clients_by_group.items()
    }
    for dimension, label, _, estimate in actual:
        assert estimate == pytest.approx(
            len(set(clients_by_group[dimension, label])), rel=0.05, abs=2
        )


def test_rolling_active_clients(spark, data_dir):
    clients_by_day = defaultdict(list)
    for day, client in run_exact_query(
        "typed_entries", data_dir, "date_mouvement", "client_id"
    ):
        if day:
            clients_by_day[day].append(client)
    actual = rows_of(estimates.approx_rolling_active_clients(spark, data_dir))
    assert {row[0]: row[1] for row in actual} == {
        day: len(ids) for day, ids in clients_by_day.items()
    }
    for day, _, daily_estimate, rolling_estimate in actual:
        window_clients = {
            client
            for other_day, ids in clients_by_day.items()
            if 0 <= (day - other_day).days < 30
            for client in ids
        }
        assert daily_estimate == pytest.approx(
            len(set(clients_by_day[day])), rel=0.06, abs=3
        )
        assert rolling_estimate == pytest.approx(len(window_clients), rel=0.06, abs=3)


def test_arrears_quantiles(spark):
    values = sorted((i * 7919) % 20_011 - 50 for i in range(20_000))
    items = [[f"I{i}", "1", str(value), "abc"] for i, value in enumerate(values)]
    impayes = silver(
        spark, "impayes", *items, ["J1", "2", None, "12.7"], ["J2", "unknown", "5", "5"]
    )
    clients = silver(spark, "clients", ["1", None, None, "pro"], ["2"])
    actual = rows_of(estimates.estimate_arrears_quantiles(impayes, clients))
    assert actual[3:] == [
        (None, "jours_retard", percentile, 1, 12.0) for percentile in (50, 90, 99)
    ]
    for segment, measure, percentile, count, value in actual[:3]:
        assert (segment, measure, count) == ("pro", "montant_impaye", len(values))
        assert bisect_left(values, value) < bisect_right(values, value)
        assert (
            abs(bisect_right(values, value) - count * percentile / 100)
            <= 0.005 * count + 1
        )


def assert_heavy_hitters(actual, exact_counts):
    total = sum(exact_counts.values())
    assert {
        client for client, count in exact_counts.items() if count >= 0.005 * total
    } <= {row[0] for row in actual}
    for client, estimate, nb_rows_total, is_test in actual:
        assert (
            exact_counts[client] >= 0.004 * total
            and abs(estimate - exact_counts[client]) <= 0.001 * total
        )
        assert (nb_rows_total, is_test) == (total, client in ("999999", "9999999"))


def test_heavy_hitter_clients(spark, data_dir):
    exact_counts = Counter(
        client
        for (client,) in run_exact_query(
            "cleaned_mouvements_financiers", data_dir, "client_id"
        )
        if client
    )
    assert_heavy_hitters(
        rows_of(estimates.approx_heavy_clients(spark, data_dir)), exact_counts
    )


def test_heavy_hitter_clients_when_cardinality_exceeds_sketch_size(spark):
    client_id_expr = "CASE WHEN id % 1000 < 5 THEN '999999' WHEN id % 1000 < 8 THEN 'light' ELSE string(id) END AS client_id"
    raw = spark.range(300_000).selectExpr(client_id_expr)
    assert_heavy_hitters(
        rows_of(estimates.find_heavy_hitter_clients(raw)),
        Counter(raw.toArrow()["client_id"].to_pylist()),
    )


def test_exit_probability_matches_fixed_point_iteration(spark, data_dir):
    transitions = defaultdict(Counter)
    for from_bucket, to_bucket, count in run_exact_query(
        "aging_roll_rates", data_dir, "from_bucket", "to_bucket", "nb_impayes"
    ):
        if to_bucket != "invalide":
            transitions[from_bucket][to_bucket] += count
    exit_prob = defaultdict(float, sorti=1.0)
    for _ in range(2000):
        for bucket in AGING_BUCKETS[:-1]:
            outgoing = transitions[bucket]
            exit_prob[bucket] = sum(
                count * exit_prob[target] for target, count in outgoing.items()
            ) / (outgoing.total() or 1)
    expected = [
        (bucket, transitions[bucket].total(), pytest.approx(exit_prob[bucket]))
        for bucket in sorted(AGING_BUCKETS[:-1])
    ]
    assert rows_of(aging_exit_probability(spark, data_dir)) == expected


def test_buckets_in_closed_cycle_have_zero_exit_probability(spark):
    first, second, third = AGING_BUCKETS[:3]
    transitions = [
        (first, "sorti"),
        (first, first),
        (first, second),
        (second, third),
        (third, second),
    ]
    actual = compute_exit_probabilities(
        create_local_df(spark, transitions, "from_bucket string, to_bucket string")
    )
    expected = dict.fromkeys(AGING_BUCKETS[:-1], 0) | {first: 0.5}
    assert dict(rows_of(actual, "bucket_anciennete", "exit_probability")) == expected
