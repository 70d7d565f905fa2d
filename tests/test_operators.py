"""Tests comparing the skew-resistant operators with brute-force results when a third of the rows share one key."""

import random
from datetime import UTC, date, datetime, timedelta
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from dunlake.operators.dedup import deduplicate_by_content
from dunlake.operators.frames import create_local_df
from dunlake.operators.graphs import find_chain_roots, connected_components
from dunlake.operators.joins import lookup_join, asof_join
from dunlake.operators.running import OrderedSlices, preceding_max, running_sum
from tests.support import executed_plan, sort_rows, rows_of


def skewed_key(rng):
    return "hot" if rng.random() < 1 / 3 else f"k{rng.randrange(40)}"


def test_dedup_keeps_latest_duplicate_across_extreme_dates(spark):
    rng = random.Random(5)
    days = [
        date(1, 1, 1),
        date(1969, 12, 31),
        date(1970, 1, 1),
        date(2025, 3, 31),
        date(2025, 6, 30),
        date(9999, 1, 1),
    ]
    epoch = datetime(1970, 1, 1, tzinfo=UTC)
    timestamps = [
        epoch + timedelta(microseconds=bucket * 2**48 + offset)
        for bucket in (-1, 0, 6, 7)
        for offset in (-2, -1, 0, 1)
    ]
    rows = [
        (skewed_key(rng), rng.choice(days), rng.choice(timestamps)) for _ in range(400)
    ]
    duplicates_df = create_local_df(
        spark, rows, "content string, day date, at timestamp"
    )
    deduplicated_rows = rows_of(
        deduplicate_by_content(duplicates_df, ["content"], "day", "at")
    )
    latest_rows = {
        max(row for row in rows if row[0] == content) for content, _, _ in rows
    }
    assert latest_rows <= set(deduplicated_rows) < set(rows)


def test_dedup_preserves_signed_zero(spark):
    df = spark.sql(
        "SELECT explode(array(0D, double('-0.0'), 0D)) AS value, current_date() AS day, now() AS at"
    )
    assert sorted(
        str(row.value)
        for row in deduplicate_by_content(df, ["value"], "day", "at").collect()
    ) == ["-0.0", "0.0"]


def test_running_aggregates_continue_across_slices(spark, spread_out):
    rng = random.Random(1)
    rows = [
        (skewed_key(rng), position, rng.randint(-50, 50)) for position in range(900)
    ]
    expected = []
    for _, group in groupby(sorted(rows), key=lambda row: row[0]):
        group = list(group)
        totals = list(accumulate(value for _, _, value in group))
        previous = [None] + [position for _, position, _ in group]
        expected += [
            (*row, *aggregates)
            for row, *aggregates in zip(
                group, totals, previous, accumulate(totals, max)
            )
        ]

    slices = OrderedSlices(
        create_local_df(spark, rows, "key string, position int, value int"),
        ["key"],
        ["position"],
    )
    slices.add(
        total=running_sum("value"), previous=preceding_max("position")
    ).add_balance("value", "balance", "peak")
    assert rows_of(
        slices.rows.filter("total <=> balance").drop("balance")
    ) == sort_rows(expected)


def test_single_group_is_split_across_partitions(spark, spread_out):
    ranked_df = (
        OrderedSlices(spark.range(4000), [], [F.desc("id")])
        .add(rank=running_sum(F.lit(1)))
        .rows
    )
    rows = ranked_df.withColumn("task", F.spark_partition_id()).collect()
    assert all(row.rank == 4000 - row.id for row in rows)
    assert len({row.task for row in rows}) > 2


def test_lookup_join_never_matches_null_keys(spark):
    df = create_local_df(spark, [("a",), ("b",), (None,)], "key string")
    lookup_df = create_local_df(spark, [("a", 1), (None, 2)], "key string, detail int")
    assert rows_of(lookup_join(df, lookup_df, "key")) == sort_rows(
        [("a", 1), ("b", None), (None, None)]
    )


def test_lookup_join_uses_skew_join_with_aggregated_lookup(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        }
    )
    df = spark.range(0, 90_000, 1, 8).selectExpr(
        "id", "nullif(IF(id % 3 = 0, 7, id), 5) AS key"
    )
    lookup_df = spark.range(90_000).groupBy(F.col("id").alias("key")).count()
    assert "skew=true" in executed_plan(lookup_join(df, lookup_df, "key"))


@pytest.mark.parametrize("after", [False, True])
def test_asof_join_matches_nearest_event(spark, spread_out, after):
    rng = random.Random(2)

    def generate_rows(count):
        return {
            (skewed_key(rng), date(1969, 11, 1) + timedelta(days=rng.randrange(150)))
            for _ in range(count)
        }

    rows = generate_rows(600)
    events = generate_rows(150)
    step = timedelta(days=1 if after else -1)
    expected = [
        (
            key,
            day,
            next(
                (
                    day + gap * step
                    for gap in range(11)
                    if (key, day + gap * step) in events
                ),
                None,
            ),
        )
        for key, day in rows
    ]
    left_df = create_local_df(spark, rows, "key string, day date")
    right_df = create_local_df(spark, events, "key string, at date")
    assert rows_of(
        asof_join(left_df, right_df, "key", "day", "at", 10, after=after)
    ) == sort_rows(expected)


def test_connected_components_with_long_path_hub_and_random_edges(spark):
    rng = random.Random(3)
    path = rng.sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *[(250, spoke) for spoke in range(200, 300)],
        (7, 7),
        (None, 8),
    ]
    edges += [(rng.randrange(400, 500), rng.randrange(400, 500)) for _ in range(60)]
    components = {node: {node} for edge in edges if None not in edge for node in edge}
    for a, b in (edge for edge in edges if None not in edge):
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert rows_of(
        connected_components(create_local_df(spark, edges, "a int, b int"))
    ) == sort_rows(expected)


def test_connected_components_is_empty_with_only_self_loops(spark):
    assert connected_components(
        create_local_df(spark, [(1, 1)], "a int, b int")
    ).isEmpty()


def test_chain_roots_with_long_chains_cycles_and_missing_parents(spark):
    rng = random.Random(4)
    parents = {node: node - 1 for node in range(1, 140)} | {
        0: None,
        200: 999,
        300: 300,
        301: 302,
        302: 303,
        303: 301,
    }
    parents |= {
        node: rng.choice([5, 5, 200, 303, rng.randrange(400, 500)])
        for node in range(400, 500)
    }

    def find_root(node):
        for steps in range(len(parents)):
            if parents[node] not in parents:
                return f"root {node}", steps
            node = parents[node]
        return None, None

    nodes = [(node, parent, f"root {node}") for node, parent in parents.items()]
    roots_df = find_chain_roots(
        create_local_df(spark, nodes, "node int, parent int, label string")
    )
    assert rows_of(roots_df, "node", "root", "steps") == sort_rows(
        (node, *find_root(node)) for node in parents
    )
