"""Exact nearest neighbour search by inner product, implemented as a block join of queries and candidates.

Each pair of blocks is multiplied tile by tile using int8 codes. The quantisation error of each vector bounds the
error of every product, and a pair is pruned if its upper bound is below the query's k-th largest lower bound. The
remaining pairs are rescored in double precision, and a heap per query merges the results across blocks. Pruning
never discards a true neighbour.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlake.llm.arrays import to_list_array, concat_ranges, find_run_starts
from dunlake.llm.batches import ddl_to_arrow_schema, to_record_batch, column, transform

_TILE_CELLS = 2**20
_MERGE_BATCH_SIZE = 2**13
_BLOCK_TOP_K_SCHEMA = "query_id bigint, vec_ids array<bigint>, scores array<double>"


class QuantisedVectors(NamedTuple):
    """Vectors approximated as int8 ``codes`` times ``scales``.

    ``lengths`` and ``errors`` hold the L2 norms of the codes and of the rounding errors, respectively.
    """

    codes: np.ndarray
    scales: np.ndarray
    lengths: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> QuantisedVectors:
        """Quantise each vector by scaling its largest absolute component to 127 and rounding."""
        max_abs = np.abs(vectors).max(axis=1)
        scaled = vectors / max_abs[:, None] * 127
        codes = np.rint(scaled).astype(np.int8)
        norms = np.linalg.norm(codes, axis=1)
        # The second error term accounts for floating-point rounding.
        return cls(
            codes,
            max_abs / 127,
            norms,
            np.linalg.norm(scaled - codes, axis=1) + 1e-9 * norms,
        )

    def widened(self) -> QuantisedVectors:
        """Cast the codes to a float type that keeps inner products exact, as NumPy matmul is only fast for floats."""
        fits_float32 = self.codes.shape[1] * 127**2 < 2**24
        return self._replace(
            codes=self.codes.astype(
                np.float32 if fits_float32 else np.float64, copy=False
            )
        )

    def bounds(self, other: QuantisedVectors) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on all pairwise inner products with ``other``, using Cauchy-Schwarz."""
        products = self.widened().codes @ other.widened().codes.T
        max_error = np.column_stack(
            [self.lengths + self.errors, self.errors]
        ) @ np.vstack([other.errors, other.lengths])
        scales = np.outer(self.scales, other.scales)
        return (products - max_error) * scales, (products + max_error) * scales


def _find_first_n_per_run(keys: np.ndarray, limit: int) -> np.ndarray:
    """Return the indices of the first ``limit`` elements of each run of equal keys."""
    run_starts = find_run_starts(keys)
    return concat_ranges(
        run_starts, np.minimum(np.diff(run_starts, append=len(keys)), limit)
    )


def _deduplicate_block(
    block: pa.Table, max_copies: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's distinct ids and their vectors, keeping the ``max_copies`` smallest ids per distinct vector."""
    ids = block["id"].to_numpy()
    vectors = (
        block["vector"].combine_chunks().flatten().to_numpy().reshape(len(block), -1)
    )
    vector_groups = np.unique(
        vectors.view(f"V{vectors[0].nbytes}").ravel(), return_inverse=True
    )[1]
    indices = np.lexsort([vector_groups, ids])
    indices = indices[find_run_starts(ids[indices])]
    indices = indices[np.argsort(vector_groups[indices], kind="stable")]
    indices = indices[_find_first_n_per_run(vector_groups[indices], max_copies)]
    return ids[indices], vectors[indices].astype(np.float64)


def _compute_exact_inner_products(
    queries: np.ndarray, candidates_t: np.ndarray, rows: np.ndarray, cols: np.ndarray
) -> np.ndarray:
    """Compute the inner products of the given pairs, summing in component order so scores do not depend on tiling."""
    scores = np.zeros(len(rows))
    for query_values, candidate_values in zip(queries.T, candidates_t):
        scores += query_values[rows] * candidate_values[cols]
    return scores


def _search_blocks(
    query_block: pa.Table, candidate_block: pa.Table, k: int
) -> Iterator[Sequence]:
    query_ids, queries = _deduplicate_block(query_block, len(query_block))
    # Ties go to the smaller id and a query excludes only itself, so only k + 1 copies of a vector can reach the top k.
    candidate_ids, candidates = _deduplicate_block(candidate_block, k + 1)
    quantised_candidates = QuantisedVectors.of(candidates).widened()
    candidates_t = np.ascontiguousarray(candidates.T)
    tile_rows = max(1, _TILE_CELLS // len(candidate_ids))
    kth = max(len(candidate_ids) - k, 0)
    for start in range(0, len(queries), tile_rows):
        tile = queries[start : start + tile_rows]
        tile_ids = query_ids[start : start + tile_rows]
        lower_bounds, upper_bounds = QuantisedVectors.of(tile).bounds(
            quantised_candidates
        )
        is_self_match = tile_ids[:, None] == candidate_ids
        lower_bounds[is_self_match] = -np.inf
        lower_bounds.partition(kth, axis=1)
        rows, cols = np.nonzero(
            ~((upper_bounds < lower_bounds[:, [kth]]) | is_self_match)
        )
        scores = _compute_exact_inner_products(tile, candidates_t, rows, cols)
        top_k = np.lexsort([candidate_ids[cols], -scores, rows])[
            _find_first_n_per_run(rows, k)
        ]
        offsets = np.searchsorted(rows[top_k], np.arange(len(tile) + 1))
        yield tile_ids, to_list_array(
            offsets, candidate_ids[cols[top_k]]
        ), to_list_array(offsets, scores[top_k])


def _merge_top_k(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[tuple]:
    """Merge per-block results into a ranked top ``k`` per query using a heap. The input must be sorted by query id."""
    rows = (
        row
        for batch in batches
        for row in zip(*[values.to_pylist() for values in batch.columns])
    )
    for query_id, blocks in groupby(rows, itemgetter(0)):
        candidates = (
            (score, -vec_id)
            for _, vec_ids, scores in blocks
            for vec_id, score in zip(vec_ids, scores)
        )
        for rank, (score, negated_id) in enumerate(heapq.nlargest(k, candidates), 1):
            yield query_id, rank, -negated_id, score


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors = df.select(
        column(id_column).cast("bigint").alias("id"),
        column(vector_column).alias("vector"),
    )
    # NaN sorts above infinity. For an absent value, array_contains returns null if and only if a component is null.
    min_value = F.array_min("vector")
    max_value = F.array_max("vector")
    infinity = float("inf")
    is_finite = (
        (min_value > -infinity)
        & (max_value < infinity)
        & ~F.array_contains("vector", infinity)
    )
    valid_vectors = vectors.filter(
        F.col("id").isNotNull() & is_finite & ((min_value != 0) | (max_value != 0))
    )
    return valid_vectors.withColumn("dimension", F.size("vector"))


def _count_blocks(vectors: DataFrame, block_components: int) -> int:
    return max(
        1,
        math.ceil(
            (vectors.select(F.sum("dimension")).first()[0] or 0) / block_components
        ),
    )


def _replicate_to_block_pairs(
    vectors: DataFrame,
    block_key: str,
    n_blocks: int,
    other_key: str,
    n_other_blocks: int,
) -> DataFrame:
    """Assign each vector to a block by hashing its id, and replicate it for every block on the other join side."""
    block_id = F.pmod(F.xxhash64("id"), F.lit(n_blocks)).cast("int")
    return vectors.withColumn(block_key, block_id).withColumn(
        other_key, F.explode(F.sequence(F.lit(0), F.lit(n_other_blocks - 1)))
    )


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    block_components: int = 2**22,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return up to ``k`` candidates with the largest inner product for each query, excluding the query's own id.

    The output columns are ``query_id``, a 1-based ``rank``, ``vec_id`` and a double-precision ``score``; ties go to
    the smaller id. Rows are skipped if the id or vector is null, or if the vector is empty, all zeros or has a null
    or non-finite component. Only vectors of the same dimension are compared. Duplicate ids are deduplicated
    deterministically. Other columns are ignored, and the result is empty if either input is empty. Each task holds
    two blocks of about ``block_components`` vector components each.
    """
    queries, candidates = (
        _filter_valid_vectors(df, id_column, vector_column)
        for df in (queries, candidates)
    )
    n_query_blocks = _count_blocks(queries, block_components)
    min_candidate_blocks = math.ceil(
        2 * queries.sparkSession.sparkContext.defaultParallelism / n_query_blocks
    )
    n_candidate_blocks = max(
        _count_blocks(candidates, block_components), min_candidate_blocks
    )
    schema = ddl_to_arrow_schema(_BLOCK_TOP_K_SCHEMA)
    group_keys = ["across", "down", "dimension"]

    def search(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        results = (
            _search_blocks(query_block, candidate_block, k)
            if len(query_block) and len(candidate_block)
            else []
        )
        return pa.Table.from_batches(
            [to_record_batch(columns, schema) for columns in results], schema
        )

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        ranked = _merge_top_k(batches, k)
        while rows := list(islice(ranked, _MERGE_BATCH_SIZE)):
            yield list(zip(*rows))

    sides = _replicate_to_block_pairs(
        queries, "across", n_query_blocks, "down", n_candidate_blocks
    ), _replicate_to_block_pairs(
        candidates, "down", n_candidate_blocks, "across", n_query_blocks
    )
    # Blocks are compute-heavy for their size, so set the partition count explicitly instead of relying on AQE.
    left, right = (
        side.repartition(n_query_blocks * n_candidate_blocks, *group_keys).groupBy(
            *group_keys
        )
        for side in sides
    )
    block_top_k = left.cogroup(right).applyInArrow(search, _BLOCK_TOP_K_SCHEMA)
    sorted_by_query = block_top_k.repartition("query_id").sortWithinPartitions(
        "query_id"
    )
    return transform(
        sorted_by_query, merge, "query_id bigint, rank int, vec_id bigint, score double"
    )
