"""Vantage-point trees over 64-bit fingerprints, with overlapping branches so that no close pair is missed.

A node routes points farther than ``radius`` from its vantage point to its outer branch, and points within
``radius + slack`` to its inner branch. By the triangle inequality, two points at most ``slack`` apart share at least
one branch, so no cross-branch comparisons are needed.

Distances between unrelated fingerprints have a standard deviation of only four bits, so a slack of three would
replicate 29% of the points at every level. However, if two fingerprints differ in three bits, one of their halves
differs in at most one. A tree per half therefore needs a slack of only one, which replicates 14%, and the two trees
together still cover every close pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np

_BITS = 64
_LEAF_POINTS = 256
_PAIR_BATCH_SIZE = 2**20
_MAX_SPLIT_ATTEMPTS = 3
# Split a node only if at most this fraction of its pairs remains to be compared. Pairs in both branches count twice.
_MAX_SPLIT_COST_RATIO = 0.9
_LEAF = -1
_NODE_DTYPE = np.dtype(
    [
        ("vantage", "u8"),
        ("mask", "u8"),
        ("radius", "u1"),
        ("slack", "u1"),
        ("inner", "i4"),
    ]
)


class MaskedHammingMetric(NamedTuple):
    """Hamming distance over the bits in ``mask``, used to find pairs at most ``slack`` apart on those bits."""

    mask: int
    slack: int


class _Split(NamedTuple):
    vantage: int
    mask: int
    radius: int
    slack: int

    def sides(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        distances = np.bitwise_count((points ^ self.vantage) & self.mask)
        return distances <= self.radius + self.slack, distances > self.radius


def build_tree_metrics(
    max_distance: int, n_trees: int
) -> list[list[MaskedHammingMetric]]:
    """Return two metrics per tree: its own bit range, then all bits as a fallback for points that range can't split."""
    bit_boundaries = [
        _BITS * tree_index // n_trees for tree_index in range(n_trees + 1)
    ]
    fallback_metric = MaskedHammingMetric(2**_BITS - 1, max_distance)
    return [
        [
            MaskedHammingMetric(2**high - 2**low, max_distance // n_trees),
            fallback_metric,
        ]
        for low, high in pairwise(bit_boundaries)
    ]


def _find_split(
    points: np.ndarray, metrics: list[MaskedHammingMetric], rng: np.random.Generator
) -> _Split | None:
    for mask, slack in metrics:
        for vantage in points[
            rng.integers(len(points), size=_MAX_SPLIT_ATTEMPTS)
        ].tolist():
            distances = np.bitwise_count((points ^ vantage) & mask)
            distance_cdf = np.cumsum(
                np.bincount(distances, minlength=_BITS + 1 + slack)
            ) / len(points)
            cost_ratios = (
                distance_cdf[slack:] ** 2 + (1 - distance_cdf[: _BITS + 1]) ** 2
            )
            if cost_ratios.min() <= _MAX_SPLIT_COST_RATIO:
                return _Split(vantage, mask, int(cost_ratios.argmin()), slack)
    return None


def _build_tree_nodes(
    points: np.ndarray, metrics: list[MaskedHammingMetric], leaf_size: int
) -> Iterator[tuple[int, tuple, np.ndarray]]:
    """Yield each node's id, ``_NODE_DTYPE`` fields and point indices. An outer child's id is the inner child's + 1."""
    rng = np.random.default_rng(0)
    inner_ids = count(1, 2)
    stack = [(0, np.arange(len(points)))]
    while stack:
        node_id, indices = stack.pop()
        split = (
            _find_split(points[indices], metrics, rng)
            if len(indices) > leaf_size
            else None
        )
        if split is None:
            yield node_id, (0, 0, 0, 0, _LEAF), indices
            continue
        inner_id = next(inner_ids)
        stack += [
            (inner_id + offset, indices[in_branch])
            for offset, in_branch in enumerate(split.sides(points[indices]))
        ]
        yield node_id, (*split, inner_id), indices


class ShardTree:
    """The upper levels of a vantage-point tree, built from a sample. Each leaf is a shard for a task to search."""

    def __init__(
        self,
        sample: np.ndarray,
        metrics: list[MaskedHammingMetric],
        sample_per_shard: int,
    ):
        nodes = {
            node_id: fields
            for node_id, fields, _ in _build_tree_nodes(
                sample, metrics, sample_per_shard
            )
        }
        self._nodes = np.array(
            [nodes[node_id] for node_id in range(len(nodes))], _NODE_DTYPE
        )
        self.rulers = metrics

    def route(self, points: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the points that reach a leaf at each level, with their shard ids. Most points go to several shards."""
        node_ids = np.zeros(len(points), np.int32)
        while len(points):
            nodes = self._nodes[node_ids]
            is_leaf = nodes["inner"] == _LEAF
            yield points[is_leaf], node_ids[is_leaf]
            points, nodes = points[~is_leaf], nodes[~is_leaf]
            is_inner, is_outer = _Split(
                *(nodes[name] for name in _Split._fields)
            ).sides(points)
            points = np.concatenate([points[is_inner], points[is_outer]])
            node_ids = np.concatenate(
                [nodes["inner"][is_inner], nodes["inner"][is_outer] + 1]
            )


def _find_close_pairs(
    points: np.ndarray, metrics: list[MaskedHammingMetric], max_distance: int
) -> Iterator[np.ndarray]:
    leaves = (
        indices
        for _, fields, indices in _build_tree_nodes(points, metrics, _LEAF_POINTS)
        if fields[-1] == _LEAF
    )
    for indices in leaves:
        leaf_points = points[indices]
        chunk_size = max(1, _PAIR_BATCH_SIZE // len(indices))
        for start in range(0, len(leaf_points), chunk_size):
            is_close = (
                np.bitwise_count(
                    leaf_points[start : start + chunk_size, None] ^ leaf_points[start:]
                )
                <= max_distance
            )
            pairs = np.array(np.divmod(np.flatnonzero(is_close), is_close.shape[1]))
            yield indices[start + pairs[:, pairs[0] < pairs[1]]]


def _union_components(roots: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    while (pairs := roots[pairs[:, roots[pairs[0]] != roots[pairs[1]]]]).size:
        np.minimum.at(roots, pairs.max(axis=0), pairs.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def find_spanning_edges(
    points: np.ndarray, metrics: list[MaskedHammingMetric], max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find the close pairs in a shard and return edges, at most one per point, with the same connected components."""
    roots = np.arange(len(points))
    pair_buffer = []
    n_buffered = 0
    for pairs in _find_close_pairs(points, metrics, max_distance):
        if n_buffered > _PAIR_BATCH_SIZE:
            roots = _union_components(roots, np.hstack(pair_buffer))
            pair_buffer = []
            n_buffered = 0
        pair_buffer.append(pairs)
        n_buffered += pairs.shape[1]
    roots = _union_components(roots, np.hstack(pair_buffer))
    is_non_root = roots != np.arange(len(points))
    return points[is_non_root], points[roots[is_non_root]]
