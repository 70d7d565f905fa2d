"""Graph algorithms whose iteration count is logarithmic in the length of the longest path.

Each iteration is materialized to shared storage, which truncates the lineage and limits the cost of a lost executor
to one iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from dunlake.operators.frames import union_by_name
from dunlake.operators.joins import lookup_join, sparse_lookup_join
from dunlake.storage import IterativeMaterializer, materialize, materialize_with_counts


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the undirected ``edges`` (``a``, ``b``) to the minimum node of its ``component``.

    The minimum nodes themselves are omitted from the result. Implements the large-star, small-star algorithm of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), aggregating each neighbourhood instead of
    collecting it.
    """
    current_edges = (
        edges.filter("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
        .distinct()
    )
    materializer = IterativeMaterializer(edges.sparkSession)
    has_changed = F.lit(True)
    while True:
        observation = Observation()
        current_edges = materializer.store(
            current_edges.observe(
                observation, F.count_if(has_changed).alias("unsettled")
            )
        )
        if not observation.get["unsettled"]:
            return current_edges.selectExpr("high AS node", "low AS component")
        current_edges = _small_star(_large_star(current_edges))
        has_changed = F.col("moved")


def _min_neighbours(edges: DataFrame, node_alias: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_alias)).agg(
        F.min("low").alias("least")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    return lookup_join(edges, _min_neighbours(edges, "low"), "low").selectExpr(
        "high", "coalesce(least, low) AS low", "least IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's other smaller neighbours to its minimum neighbour."""
    return (
        lookup_join(edges, _min_neighbours(edges, "high"), "high")
        .selectExpr(
            "IF(low = least, high, low) AS high",
            "least AS low",
            "moved OR low != least AS moved",
        )
        .groupBy("high", "low")
        .agg(F.bool_or("moved").alias("moved"))
    )


def find_chain_roots(nodes: DataFrame) -> DataFrame:
    """Find the root of each ``node`` by following ``parent`` pointers to the last existing node.

    Returns the root's ``label`` as ``root`` and the distance to it as ``steps``. Both are null for a node that is in
    a cycle or leads into one.

    Uses pointer jumping: each iteration doubles the distance covered and rewrites only unresolved nodes. Distances to
    a root are contiguous, so if an iteration resolves no nodes, the remaining ones can never reach a root.
    """
    nodes = materialize(nodes)
    pointers = sparse_lookup_join(
        nodes, nodes.selectExpr("node AS parent", "node AS at"), "parent"
    ).selectExpr(
        "node",
        "at",
        "IF(at IS NULL, 0L, 1L) AS steps",
        "IF(at IS NULL, label, NULL) AS root",
    )
    is_resolved = F.col("at").isNull()
    resolved_dfs = []
    while True:
        pointers, counts = materialize_with_counts(
            pointers, arrived=is_resolved, under_way=~is_resolved
        )
        unresolved_df = pointers.filter(~is_resolved)
        jump_targets = union_by_name([*resolved_dfs, pointers]).selectExpr(
            "node AS at", "struct(at, steps, root) AS onward"
        )
        resolved_dfs.append(pointers.filter(is_resolved))
        if not (counts["arrived"] and counts["under_way"]):
            return union_by_name([*resolved_dfs, unresolved_df.select("node")]).drop(
                "at"
            )
        pointers = lookup_join(unresolved_df, jump_targets, "at").selectExpr(
            "node",
            "onward.at AS at",
            "steps + onward.steps AS steps",
            "onward.root AS root",
        )
