"""Near-duplicate detection using SimHash (Charikar 2002) and exact search with vantage-point trees (Yianilos 1993).

Texts are read once and never shuffled. Fingerprints are deduplicated before the search, the trees route them to
overlapping shards, and each shard returns a spanning forest instead of all matching pairs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from dunlake.llm.arrays import lengths_to_parent_indices, concat_ranges
from dunlake.llm.batches import (
    with_computed_columns,
    column,
    columns_except,
    slice_batches,
    to_utf8_text,
    transform,
)
from dunlake.llm.sampling import sample_by_hash
from dunlake.llm.vantage import ShardTree, find_spanning_edges, build_tree_metrics
from dunlake.llm.words import LOWER_CASE, WordBatch
from dunlake.operators.dedup import first_per_key
from dunlake.operators.frames import union_by_name
from dunlake.operators.graphs import connected_components
from dunlake.operators.joins import lookup_join
from dunlake.storage import materialize, materialize_with_counts

_SEED = 42
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)

_N_TREES = 2
_MIN_SHARD_ROWS, _SHARD_ROWS = 256, 2**20
_SAMPLE_PER_SHARD = 32
_MAX_SAMPLE = 2**22


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = WordBatch(texts, LOWER_CASE)
    n_shingles = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    starts = concat_ranges(words.first[:-1], n_shingles)
    text_indices = lengths_to_parent_indices(n_shingles)
    shingles = words.phrases(
        starts, np.minimum(starts + shingle_words, words.first[text_indices + 1])
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8", len(starts)
    )
    # Building a histogram per byte takes one eighth as many passes as counting each bit separately.
    bit_counts = [
        np.bincount(
            text_indices * 256 + byte_values, minlength=256 * len(texts)
        ).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte_values in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(
            2 * np.hstack(bit_counts) > n_shingles[:, None], axis=1, bitorder="little"
        )
        .view("<i8")
        .ravel()
    )


def with_fingerprints(
    docs: DataFrame, shingle_words: int = 3, text_column: str = "text"
) -> DataFrame:
    """Add a ``fingerprint`` column with each text's 64-bit SimHash, replacing any existing column of that name.

    Text is split on ASCII whitespace, and A-Z is lowercased. A bit is set if it is set in more than half of the
    shingles' XXH64 hashes, including duplicates, so a tie gives 0. A text shorter than a shingle counts as one
    shingle; null texts and texts without words get fingerprint 0. Long texts are never truncated.
    """

    def fingerprint_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        return (
            [_compute_fingerprints(batch["text"], shingle_words)]
            for batch in slice_batches(batches)
        )

    return with_computed_columns(
        docs, fingerprint_batches, "fingerprint bigint", text=to_utf8_text(text_column)
    )


def _fingerprints_to_numpy(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return rows["fingerprint"].to_numpy().view(np.uint64)


def _build_shard_trees(
    distinct_fingerprints: DataFrame, n_rows: int, max_distance: int, shard_rows: int
) -> list[ShardTree]:
    """Build trees whose shards each fit in a task and provide enough parallelism for the cluster.

    The sample only affects shard sizes.
    """
    n_partitions = int(
        distinct_fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    shard_rows = max(_MIN_SHARD_ROWS, min(shard_rows, n_rows // n_partitions))
    sample_size = min(_MAX_SAMPLE, _SAMPLE_PER_SHARD * n_rows // shard_rows)
    sample = _fingerprints_to_numpy(
        sample_by_hash(
            distinct_fingerprints, F.col("fingerprint"), sample_size, n_rows
        ).toArrow()
    )
    return [
        ShardTree(sample, metrics, _SAMPLE_PER_SHARD)
        for metrics in build_tree_metrics(max_distance, _N_TREES)
    ]


def _find_similarity_edges(
    distinct_fingerprints: DataFrame, trees: list[ShardTree], max_distance: int
) -> DataFrame:
    tree_metrics = [tree.rulers for tree in trees]

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in batches:
            for tree_index, tree in enumerate(trees):
                for points, shard_ids in tree.route(_fingerprints_to_numpy(batch)):
                    yield np.full(len(points), tree_index), shard_ids, points.view(
                        np.int64
                    )

    def search_shard(shard: pa.Table) -> pa.Table:
        endpoints = find_spanning_edges(
            np.sort(_fingerprints_to_numpy(shard)),
            tree_metrics[shard["tree"][0].as_py()],
            max_distance,
        )
        return pa.table(
            [points.view(np.int64) for points in endpoints], names=["a", "b"]
        )

    shards = transform(
        distinct_fingerprints,
        route_to_shards,
        "tree int, shard int, fingerprint bigint",
    ).groupBy("tree", "shard")
    return shards.applyInArrow(search_shard, "a bigint, b bigint")


def _with_components(
    distinct_fingerprints: DataFrame, max_distance: int, shard_rows: int
) -> DataFrame:
    """Add ``component``, the smallest fingerprint in each row's connected component. Fingerprints must be unique."""
    distinct_fingerprints, counts = materialize_with_counts(
        distinct_fingerprints, n_rows=F.lit(True)
    )
    trees = _build_shard_trees(
        distinct_fingerprints.select("fingerprint"),
        counts["n_rows"],
        max_distance,
        shard_rows,
    )
    components = connected_components(
        _find_similarity_edges(
            distinct_fingerprints.select("fingerprint"), trees, max_distance
        )
    )
    members = lookup_join(
        distinct_fingerprints,
        components.withColumnRenamed("node", "fingerprint"),
        "fingerprint",
    )
    return members.withColumn("component", F.coalesce("component", "fingerprint"))


def group_fingerprints(
    df: DataFrame,
    max_distance: int = 3,
    id_column: str = "doc_id",
    shard_rows: int = _SHARD_ROWS,
) -> DataFrame:
    """Add ``component_id``, the smallest id in each row's connected component.

    Rows are connected if their ``fingerprint`` values are within a Hamming distance of ``max_distance``. The search
    is exact. ``df`` is materialized, so it should be narrow. All rows are preserved, including duplicates. A row with
    a null id is connected as usual but never supplies the component id; a row with a null fingerprint belongs to no
    component. Each task searches about ``shard_rows`` fingerprints at a time.
    """
    df = materialize(df.select(*columns_except(df, "component_id")))
    distinct_fingerprints = df.groupBy("fingerprint").agg(
        F.min(column(id_column)).alias("least_id")
    )
    members = _with_components(
        distinct_fingerprints.filter("fingerprint IS NOT NULL"),
        max_distance,
        shard_rows,
    )
    component_ids = members.groupBy("component").agg(
        F.min("least_id").alias("component_id")
    )
    component_lookup = lookup_join(members, component_ids, "component").select(
        "fingerprint", "component_id"
    )
    packed_rows = df.select("fingerprint", F.struct("*").alias("row"))
    return lookup_join(packed_rows, component_lookup, "fingerprint").select(
        "row.*", "component_id"
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's id, ``fingerprint`` and ``component_id``. Empty input produces an empty result."""
    fingerprints = with_fingerprints(docs, shingle_words, text_column).select(
        column(id_column), "fingerprint"
    )
    return group_fingerprints(fingerprints, max_distance, id_column)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep only the row with the smallest id in each near-duplicate group, preserving all columns.

    Null ids sort last, and ties between equal ids are broken by a hash of the text. If both id and text are equal, an
    arbitrary row is kept. Null and empty texts form a single group. Empty input produces an empty result.

    Each group is reduced to one row per task before the shuffle, so large groups of duplicates do not cause skew.
    """
    text = to_utf8_text(text_column)
    doc_id = column(id_column)
    row_key = F.concat_ws(" ", F.xxhash64(text), doc_id).alias("row_key")
    fingerprints = with_fingerprints(
        docs.select(doc_id.alias("id"), row_key, text.alias("text")), shingle_words
    )
    order = [F.asc_nulls_last("id"), F.asc("row_key")]
    distinct_fingerprints = first_per_key(
        fingerprints.drop("text"), ["fingerprint"], order
    )
    representatives = first_per_key(
        _with_components(distinct_fingerprints, max_distance, _SHARD_ROWS),
        ["component"],
        order,
    )
    # The join reuses the deduplication shuffle. Avoid broadcasting the right side, which grows with the corpus.
    distinct_docs = first_per_key(
        docs.select(row_key, F.struct("*").alias("row")),
        ["row_key"],
        [F.asc("row_key")],
    )
    return distinct_docs.join(
        representatives.select("row_key").hint("merge"), "row_key"
    ).select("row.*")
