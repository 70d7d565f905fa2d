import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from dunlake.llm.simhash import (
    drop_near_duplicates,
    group_fingerprints,
    find_near_duplicate_groups,
)
from dunlake.llm.vantage import ShardTree, find_spanning_edges, build_tree_metrics
from dunlake.operators.frames import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import sort_rows, rows_of, measure_shuffle_write


def simhash(text):
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def signed(fingerprint):
    return fingerprint - (fingerprint >> 63 << 64)


def find_close_pairs(points, max_distance=3):
    points = np.array(points, np.uint64)
    return np.argwhere(
        np.triu(np.bitwise_count(points[:, None] ^ points) <= max_distance, 1)
    ).tolist()


def expected_components(n_nodes, edges):
    parents = list(range(n_nodes))

    def find_root(node):
        while parents[node] != node:
            parents[node] = node = parents[parents[node]]
        return node

    for edge in edges:
        low_root, high_root = sorted(map(find_root, edge))
        parents[high_root] = low_root
    return [find_root(node) for node in range(n_nodes)]


def clustered_points(n_points):
    """Generate distinct 64-bit points: isolated points, chains with 1-5 bit steps and a dense cluster of about a third."""
    rng = random.Random(1)
    points = [0, 2**64 - 1]
    centre = rng.getrandbits(64)
    while len(points) < n_points:
        origin = rng.choice([rng.getrandbits(64), rng.choice(points), centre])
        points.append(
            origin ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        )
    return list(dict.fromkeys(points))


@pytest.mark.parametrize(("max_distance", "n_trees"), [(3, 1), (3, 2), (0, 2), (5, 2)])
def test_every_close_pair_shares_a_shard(max_distance, n_trees):
    points = np.array(clustered_points(1500), np.uint64)
    point_shards = {point: set() for point in points.tolist()}
    for tree_id, metrics in enumerate(build_tree_metrics(max_distance, n_trees)):
        for routed_points, shards in ShardTree(points[::5], metrics, 32).route(points):
            for point, shard in zip(routed_points.tolist(), shards.tolist()):
                point_shards[point].add((tree_id, shard))
    assert len(set().union(*point_shards.values())) > 10
    assert all(
        point_shards[int(points[a])] & point_shards[int(points[b])]
        for a, b in find_close_pairs(points, max_distance)
    )


@pytest.mark.parametrize(
    "points",
    [clustered_points(3000), list(range(2048)), [7]],
    ids=["mixed", "dense", "single"],
)
def test_shard_edges_form_spanning_forest_of_close_pairs(points):
    index_by_point = {point: i for i, point in enumerate(points)}
    edges = []
    for metrics in build_tree_metrics(3, 2):
        endpoints = find_spanning_edges(np.array(points, np.uint64), metrics, 3)
        assert len(endpoints[0]) < len(points)
        edges += [
            (index_by_point[a], index_by_point[b])
            for a, b in zip(*[nodes.tolist() for nodes in endpoints])
        ]
    assert expected_components(len(points), edges) == expected_components(
        len(points), find_close_pairs(points)
    )


def test_groups_match_brute_force_across_many_shards(spark, spread_out):
    points = clustered_points(3000)
    points += [points[5]] * 1000
    fingerprints_df = create_local_df(
        spark,
        [*enumerate(map(signed, points)), (-1, None)],
        "doc_id bigint, fingerprint bigint",
    )
    expected = [
        *enumerate(expected_components(len(points), find_close_pairs(points))),
        (-1, None),
    ]
    assert rows_of(
        group_fingerprints(fingerprints_df, shard_rows=256), "doc_id", "component_id"
    ) == sort_rows(expected)


def test_edge_case_fingerprints_and_groups_match_brute_force(spark):
    long_text = generate_text(1, 300_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text.upper() + " more",
        generate_text(2, 4),
    ]
    fingerprints = list(map(simhash, texts))
    groups = expected_components(len(texts), find_close_pairs(fingerprints))
    rows = [*zip(range(len(texts)), texts, map(signed, fingerprints), groups)]
    rows += [
        rows[4],
        (None, *rows[3][1:]),
        (None, "nameless", signed(simhash("nameless")), None),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [row[:2] for row in rows]),
        "fingerprint",
        "component_id",
    )
    assert groups[:3] == [0, 0, 0] and groups[-2] == groups[-3]
    assert rows_of(find_near_duplicate_groups(docs_df)) == sort_rows(
        (row[0], *row[2:]) for row in rows
    )


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(3, 5000)
    rows = [
        (4, text),
        (4, text),
        (9, text + " more"),
        (None, text),
        (9, generate_text(4, 50)),
        (2, None),
        (3, ""),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "fingerprint", "component_id"
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert rows_of(deduped_df, "doc_id", "text") == sort_rows(
        [(2, None), (4, text), (9, generate_text(4, 50))]
    )


@pytest.mark.parametrize("doc_id", [1, None])
def test_dedup_keeps_one_deterministic_row_when_near_duplicates_share_an_id(
    spark, doc_id
):
    rows = [(doc_id, generate_text(3, 5000) + suffix) for suffix in ("", " ", " more")]
    actual, actual_reversed = (
        rows_of(drop_near_duplicates(make_documents_df(spark, data)))
        for data in (rows, rows[::-1])
    )
    assert len(actual) == 1 and actual == actual_reversed


def test_dedup_shuffles_rows_once_and_skips_exact_duplicate_fingerprints(
    spark, spread_out
):
    docs_df = spark.range(20_000, numPartitions=4).selectExpr(
        "id AS doc_id", "concat('copy of ', id % 2) AS text"
    )
    actual = []
    n_shuffled, _ = measure_shuffle_write(
        spark, lambda: actual.extend(rows_of(drop_near_duplicates(docs_df), "doc_id"))
    )
    assert actual == [(0,), (1,)] and n_shuffled < 20_100


def test_empty_input_returns_no_groups(spark):
    docs_df = make_documents_df(spark, [])
    assert (
        rows_of(find_near_duplicate_groups(docs_df))
        == rows_of(drop_near_duplicates(docs_df))
        == []
    )
