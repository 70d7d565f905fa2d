"""Exact substring deduplication across documents, using super-k-mer partitioning.

This adapts the method of k-mer counters such as KMC 2 (Deorowicz et al. 2015), with words in place of bases. The
minimiser of a window is its n-gram with the smallest hash, so identical windows have the same minimiser. Consecutive
windows usually share a minimiser and are shuffled to its bucket as a single string, a super-k-mer. Each bucket then
sorts its windows by their words to find exact duplicates.

Minimisers are counted before any text is shuffled, and those that occur in only one document are skipped. Skewed
minimisers that are too frequent for one task are salted across several buckets. The first occurrences of each
window are then compared across those buckets by digest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlake.llm.arrays import (
    to_list_array,
    ranges_to_mask,
    concat_ranges,
    find_run_starts,
)
from dunlake.llm.batches import (
    with_computed_columns,
    ddl_to_arrow_schema,
    to_record_batch,
    column,
    columns_except,
    compress_texts,
    slice_batches,
    decompress_and_slice,
    to_utf8_text,
    transform,
)
from dunlake.llm.words import VERBATIM, WordBatch, hash_ngrams, sliding_argmin
from dunlake.operators.joins import lookup_join
from dunlake.storage import materialize, materialize_with_counts

# The document id, plus a hash of the text to distinguish rows that share an id.
_ROW_KEY_COLUMNS = ["id", "variant"]
_RESULT_COLUMNS = ["n_words", "n_removed", "removed_spans", "kept_text"]

_MAX_RUN_WINDOWS = 64
_BUCKET_RUNS = 4096


def _find_minimiser_runs(
    texts: DataFrame, window: int, minimiser_words: int
) -> DataFrame:
    """Return the ``start`` and ``stop`` word offsets of each run of windows that share a ``minimiser``."""

    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in slice_batches(batches):
            words = WordBatch(batch["text"], VERBATIM)
            windows = words.windows(window)
            hashes = hash_ngrams(words.hashes(), minimiser_words)
            minimisers = hashes[
                sliding_argmin(hashes, window - minimiser_words + 1)[windows]
            ].view(np.int64)
            row_indices = words.owners[windows]
            run_starts = find_run_starts(row_indices, minimisers)
            offsets_in_run = concat_ranges(
                np.zeros_like(run_starts), np.diff(run_starts, append=len(windows))
            )
            run_starts = np.flatnonzero(offsets_in_run % _MAX_RUN_WINDOWS == 0)
            starts = windows[run_starts] - words.first[row_indices[run_starts]]
            stops = starts + np.diff(run_starts, append=len(windows)) + window - 1
            yield *batch.select(_ROW_KEY_COLUMNS).take(
                row_indices[run_starts]
            ).columns, starts, stops, minimisers[run_starts]

    return transform(
        texts,
        find_runs,
        "id bigint, variant int, start int, stop int, minimiser bigint",
    )


def _assign_buckets(runs: DataFrame, n_runs: int, part_runs: int) -> DataFrame:
    """Keep runs whose minimiser occurs in multiple documents, adding ``bucket`` and ``is_split`` (true if salted)."""
    n_buckets = max(
        n_runs // _BUCKET_RUNS,
        4 * int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    minimiser_stats = runs.groupBy("minimiser").agg(
        (F.min("id") < F.max("id")).alias("is_shared"),
        F.ceil(F.count("*") / part_runs).alias("n_parts"),
    )
    salt = F.pmod(F.xxhash64("id", "start"), "n_parts")
    return lookup_join(
        runs, minimiser_stats.filter("is_shared"), "minimiser", "inner"
    ).withColumns(
        {
            "bucket": F.pmod(F.xxhash64("minimiser", salt), F.lit(n_buckets)),
            "is_split": F.col("n_parts") > 1,
        }
    )


def _group_spans_by_row(spans: DataFrame, *extra_columns: str) -> DataFrame:
    return spans.groupBy(*_ROW_KEY_COLUMNS).agg(
        F.collect_set(F.struct("start", "stop", *extra_columns)).alias("spans")
    )


def _locate_spans(
    batch: pa.RecordBatch, words: WordBatch
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index and the batch-relative start and stop word offsets of each entry in ``spans``."""
    row_indices = pc.list_parent_indices(batch["spans"]).to_numpy()
    spans = batch["spans"].flatten()
    return row_indices, *(
        words.first[row_indices] + spans.field(bound).to_numpy()
        for bound in ("start", "stop")
    )


def _build_super_kmers(texts: DataFrame, runs: DataFrame) -> DataFrame:
    def extract_super_kmers(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in decompress_and_slice(batches):
            words = WordBatch(batch["text"], VERBATIM)
            row_indices, starts, stops = _locate_spans(batch, words)
            span_fields = map(
                batch["spans"].flatten().field, ["start", "bucket", "is_split"]
            )
            yield *batch.select(_ROW_KEY_COLUMNS).take(
                row_indices
            ).columns, *span_fields, list(words.phrases(starts, stops))

    texts_with_runs = compress_texts(texts).join(
        _group_spans_by_row(runs, "bucket", "is_split"), _ROW_KEY_COLUMNS
    )
    return transform(
        texts_with_runs,
        extract_super_kmers,
        "id bigint, variant int, start int, bucket bigint, is_split boolean, packed binary",
    )


def _dense_rank_windows(
    words: WordBatch, windows: np.ndarray, window: int
) -> np.ndarray:
    """Dense-rank windows by their words, so that only identical windows share a rank."""
    word_ids = words.strings().dictionary_encode().indices.to_numpy()
    window_word_ids = sliding_window_view(word_ids, window)[windows]
    sort_keys = pa.Array.from_buffers(
        pa.binary(window_word_ids[0].nbytes),
        len(windows),
        [None, pa.py_buffer(window_word_ids)],
    )
    return pc.rank(sort_keys, tiebreaker="dense").to_numpy().astype(np.int64)


def _find_repeats_in_buckets(super_kmers: DataFrame, window: int) -> DataFrame:
    """Return confirmed duplicate spans (null ``digest``) and candidate windows that need a cross-bucket check."""
    ddl = "id bigint, variant int, start int, stop int, digest binary"
    schema = ddl_to_arrow_schema(ddl)

    def find_duplicates(bucket: pa.Table) -> pa.Table:
        (runs,) = bucket.combine_chunks().to_batches()
        words = WordBatch(runs["packed"], VERBATIM)
        windows = words.windows(window)
        run_indices = words.owners[windows]
        ranks = _dense_rank_windows(words, windows, window)
        doc_ids = runs["id"].to_numpy()[run_indices]
        min_doc_ids = np.full(ranks.max() + 1, doc_ids.max())
        np.minimum.at(min_doc_ids, ranks, doc_ids)
        is_duplicate = doc_ids > min_doc_ids[ranks]

        def build_span_batch(
            starts: np.ndarray, stops: np.ndarray, digests: Sequence
        ) -> pa.RecordBatch:
            row_indices = words.owners[starts]
            offsets = runs["start"].to_numpy()[row_indices] - words.first[row_indices]
            return to_record_batch(
                [
                    *runs.select(_ROW_KEY_COLUMNS).take(row_indices).columns,
                    starts + offsets,
                    stops + offsets,
                    digests,
                ],
                schema,
            )

        starts, stops = _positions_to_spans(windows[is_duplicate], words)
        candidates = windows[
            ~is_duplicate & runs["is_split"].to_numpy(zero_copy_only=False)[run_indices]
        ]
        digests = [
            hashlib.sha256(phrase).digest()[:16]
            for phrase in words.phrases(candidates, candidates + window)
        ]
        span_batches = [
            build_span_batch(starts, stops + window - 1, [None] * len(starts)),
            build_span_batch(candidates, candidates + window, digests),
        ]
        return pa.Table.from_batches(span_batches)

    return super_kmers.groupBy("bucket").applyInArrow(find_duplicates, ddl)


def _positions_to_spans(
    positions: np.ndarray, words: WordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop of each run of consecutive positions within the same text."""
    run_starts = find_run_starts(
        positions - np.arange(len(positions)), words.owners[positions]
    )
    return positions[run_starts], positions[run_starts] + np.diff(
        run_starts, append=len(positions)
    )


def _find_repeated_spans(
    texts: DataFrame, window: int, minimiser_words: int, part_runs: int
) -> DataFrame:
    runs, counts = materialize_with_counts(
        _find_minimiser_runs(texts, window, minimiser_words), runs=F.lit(True)
    )
    bucket_spans = materialize(
        _find_repeats_in_buckets(
            _build_super_kmers(texts, _assign_buckets(runs, counts["runs"], part_runs)),
            window,
        )
    )
    candidates = bucket_spans.filter("digest IS NOT NULL")
    id_ranges = candidates.groupBy("digest").agg(
        F.min("id").alias("least_id"), F.max("id").alias("greatest_id")
    )
    cross_bucket_duplicates = lookup_join(
        candidates, id_ranges.filter("least_id < greatest_id"), "digest", "inner"
    ).filter("id > least_id")
    return bucket_spans.filter("digest IS NULL").union(
        cross_bucket_duplicates.select(*bucket_spans.columns)
    )


def _build_kept_texts(
    texts: pa.Array, words: WordBatch, keep_mask: np.ndarray, keep_layout: bool
) -> list[bytes]:
    starts, stops = _positions_to_spans(np.flatnonzero(keep_mask), words)
    row_indices = words.owners[starts]
    fragments_by_row = [[] for _ in texts]
    if not keep_layout:
        for row_index, phrase in zip(
            row_indices.tolist(), words.phrases(starts, stops)
        ):
            fragments_by_row[row_index].append(phrase)
        return [b" ".join(phrases) for phrases in fragments_by_row]
    original_texts = texts.cast(pa.binary()).to_pylist()
    for row_index, start, stop in zip(
        row_indices.tolist(), starts.tolist(), stops.tolist()
    ):
        byte_start = (
            words.byte_offsets(start) if start > words.first[row_index] else None
        )
        byte_stop = (
            words.byte_offsets(stop) if stop < words.first[row_index + 1] else None
        )
        fragments_by_row[row_index].append(
            original_texts[row_index][byte_start:byte_stop]
        )
    return [
        b"".join(fragments) if n_words else text
        for fragments, n_words, text in zip(
            fragments_by_row, words.counts, original_texts
        )
    ]


def _remove_spans(batch: pa.RecordBatch, keep_layout: bool) -> Sequence:
    words = WordBatch(batch["text"], VERBATIM)
    remove_mask = ranges_to_mask(len(words), *_locate_spans(batch, words)[1:])
    starts, stops = _positions_to_spans(np.flatnonzero(remove_mask), words)
    row_offsets = words.first[words.owners[starts]]
    spans = pa.StructArray.from_arrays(
        [starts - row_offsets, stops - row_offsets], ["start", "stop"]
    )
    n_removed = np.bincount(words.owners[remove_mask], minlength=len(batch))
    kept_texts = _build_kept_texts(batch["text"], words, ~remove_mask, keep_layout)
    return (
        words.counts,
        n_removed,
        to_list_array(np.searchsorted(starts, words.first), spans),
        kept_texts,
    )


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 50,
    *,
    keep_layout: bool = True,
    minimiser_words: int = 8,
    part_runs: int = 256,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared verbatim, always against the original input. The text column is
    replaced by ``n_words``, ``n_removed``, ``removed_spans`` (word offsets, stop exclusive) and ``kept_text``, which
    overwrite any columns with those names. With ``keep_layout``, only the removed words and their trailing whitespace
    are dropped, so a text without duplicates is unchanged; otherwise the remaining words are joined by single spaces.

    Ids must be integers. Null text is treated as empty, and long texts are never truncated. Duplicates within a text
    or between rows with the same id are ignored. Rows with a null id are excluded from matching. All input rows are
    returned. ``part_runs`` is the target number of super-k-mers per minimiser in each bucket; neither it nor
    ``minimiser_words`` affects the result.
    """
    text = to_utf8_text(text_column)
    passthrough = F.struct(*columns_except(docs, text_column, *_RESULT_COLUMNS)).alias(
        "others"
    )
    key_columns = [
        column(id_column).cast("bigint").alias("id"),
        F.hash(text).alias("variant"),
    ]
    texts = docs.select(*key_columns, text.alias("text"), passthrough)
    spans = _find_repeated_spans(
        texts.drop("others").dropna(subset="id"),
        window,
        min(minimiser_words, window),
        part_runs,
    )

    def remove_batch_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        return (
            _remove_spans(batch, keep_layout) for batch in decompress_and_slice(batches)
        )

    ddl = "n_words bigint, n_removed bigint, removed_spans array<struct<start: int, stop: int>>, kept_text string"
    texts_with_spans = compress_texts(texts).join(
        _group_spans_by_row(spans), _ROW_KEY_COLUMNS, "left"
    )
    return with_computed_columns(
        texts_with_spans,
        remove_batch_spans,
        ddl,
        text=F.col("text"),
        spans=F.col("spans"),
    ).select("others.*", *_RESULT_COLUMNS)
