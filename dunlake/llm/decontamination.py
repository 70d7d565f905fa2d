"""Benchmark contamination detection in training documents by winnowing (Schleimer, Wilkerson and Aiken 2003).

Documents and benchmark items are fingerprinted by the minimum n-gram hash in each window of words. Texts that share
a window share its fingerprint, so joining on fingerprints has no false negatives. Each candidate is then extended
in both directions by comparing the actual words, and counts as a match if it spans a full window.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dunlake.llm.arrays import (
    to_list_array,
    ranges_to_mask,
    concat_ranges,
    find_run_starts,
    slice_by_budget,
)
from dunlake.llm.batches import (
    SLICE_BYTES,
    with_computed_columns,
    columns_except,
    slice_batches,
    to_utf8_text,
    transform,
)
from dunlake.llm.words import ALPHANUMERIC, WordBatch, hash_ngrams, sliding_argmin
from dunlake.operators.joins import lookup_join
from dunlake.storage import materialize

_MATCH_SCHEMA = "n_words bigint, hit_words array<int>, item_ids array<string>"
_HIT_BATCH_SIZE = 2**18


class WinnowingConfig(NamedTuple):
    """Winnowing parameters, in words: the minimum match length ``window`` and the fingerprint n-gram size ``gram``."""

    window: int
    gram: int

    def spans(self, items: WordBatch) -> np.ndarray:
        """Return the minimum match length for each item: ``window``, or its word count if that is smaller."""
        return np.minimum(items.counts, self.window)

    def fingerprints(
        self, words: WordBatch, word_hashes: np.ndarray, span: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and hashes of the n-grams with the minimum hash in some window of ``span`` words."""
        ngram_size = min(self.gram, span)
        hashes = hash_ngrams(word_hashes, ngram_size)
        positions = sliding_argmin(hashes, span - ngram_size + 1)[words.windows(span)]
        positions = positions[find_run_starts(positions)]
        return positions, hashes[positions].view(np.int64)


class BenchmarkIndex:
    """Fingerprint index of benchmark items (``item_id``, ``text``), with one sorted table per match length."""

    def __init__(self, items: pa.Table, winnowing: WinnowingConfig):
        self._winnowing = winnowing
        self._words = WordBatch(items["text"].combine_chunks(), ALPHANUMERIC)
        self._ids = pc.unique(items["item_id"]).drop_null().sort()
        self._id_numbers = (
            pc.index_in(items["item_id"], self._ids).fill_null(-1).to_numpy()
        )
        spans = winnowing.spans(self._words)
        word_hashes = self._words.hashes()
        self._tables = {}
        for span in np.unique(spans[spans > 0]).tolist():
            positions, hashes = winnowing.fingerprints(self._words, word_hashes, span)
            has_span = spans[self._words.owners[positions]] == span
            self._tables[span] = self._table(
                positions[has_span], hashes[has_span], span
            )

    def _table(
        self, positions: np.ndarray, hashes: np.ndarray, span: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sort fingerprints by hash, deduplicating those that repeat within an item in the same context."""
        order = np.argsort(hashes, kind="stable")
        positions = positions[order]
        hashes = hashes[order]
        items = self._words.owners[positions]
        run_starts = find_run_starts(hashes, items)
        repeats = np.delete(np.arange(len(positions)), run_starts)
        starts = np.maximum(
            positions[repeats] - span, self._words.first[items[repeats]]
        )
        stops = np.minimum(
            positions[repeats] + span, self._words.first[items[repeats] + 1]
        )
        contexts = zip(
            items[repeats].tolist(),
            (positions[repeats] - starts).tolist(),
            self._words.phrases(starts, stops),
        )
        unique_indices = np.union1d(
            run_starts, np.fromiter(dict(zip(contexts, repeats)).values(), np.int64)
        )
        return positions[unique_indices], hashes[unique_indices]

    def _hits(self, words: WordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Join on fingerprints, yielding bounded batches of (minimum match length, text positions, item positions)."""
        word_hashes = words.hashes()
        for span, (item_positions, item_hashes) in self._tables.items():
            positions, hashes = self._winnowing.fingerprints(words, word_hashes, span)
            starts = np.searchsorted(item_hashes, hashes)
            found = item_hashes.take(starts, mode="clip") == hashes
            positions = positions[found]
            starts = starts[found]
            counts = np.searchsorted(item_hashes, hashes[found], "right") - starts
            for batch in slice_by_budget(counts, _HIT_BATCH_SIZE):
                yield span, np.repeat(positions[batch], counts[batch]), item_positions[
                    concat_ranges(starts[batch], counts[batch])
                ]

    def _extend(
        self,
        words: WordBatch,
        text_positions: np.ndarray,
        item_positions: np.ndarray,
        offsets: range,
    ) -> np.ndarray:
        """For each hit, count the consecutive ``offsets`` at which the text and the item have the same word."""
        sides = [
            (words, words.strings(), text_positions),
            (self._words, self._words.strings(), item_positions),
        ]
        lengths, active = np.zeros(len(text_positions), np.int64), np.arange(
            len(text_positions)
        )
        for offset in offsets:
            for side, _, anchors in sides:
                row_indices = side.owners[anchors[active]]
                positions = anchors[active] + offset
                active = active[
                    (positions >= side.first[row_indices])
                    & (positions < side.first[row_indices + 1])
                ]
            is_equal = pc.equal(
                *[
                    strings.take(anchors[active] + offset)
                    for _, strings, anchors in sides
                ]
            )
            active = active[is_equal.to_numpy(zero_copy_only=False)]
            lengths[active] += 1
        return lengths

    def match(self, texts: pa.Array) -> Sequence:
        """Return each text's word count, matched word positions and sorted matching item ids."""
        words = WordBatch(texts, ALPHANUMERIC)
        n_ids = max(len(self._ids), 1)
        is_hit = np.zeros(len(words), bool)
        pairs = np.empty(0, np.int64)
        for span, text_positions, item_positions in self._hits(words):
            starts = text_positions - self._extend(
                words, text_positions, item_positions, range(-1, -span, -1)
            )
            stops = text_positions + self._extend(
                words, text_positions, item_positions, range(span)
            )
            is_full_match = stops - starts >= span
            is_hit |= ranges_to_mask(
                len(words), starts[is_full_match], stops[is_full_match]
            )
            id_indices = self._id_numbers[
                self._words.owners[item_positions[is_full_match]]
            ]
            pairs = np.union1d(
                pairs,
                (words.owners[text_positions[is_full_match]] * n_ids + id_indices)[
                    id_indices >= 0
                ],
            )
        hits = np.flatnonzero(is_hit)
        return (
            words.counts,
            to_list_array(
                np.searchsorted(hits, words.first),
                hits - words.first[words.owners[hits]],
            ),
            to_list_array(
                np.searchsorted(pairs, np.arange(len(texts) + 1) * n_ids),
                self._ids.take(pairs % n_ids),
            ),
        )


def _match_by_broadcast(
    docs: DataFrame, text: Column, items: DataFrame, winnowing: WinnowingConfig
) -> DataFrame:
    """Match against a small benchmark by sending its index to every task, avoiding a shuffle."""
    index = BenchmarkIndex(items.toArrow(), winnowing)

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        return (index.match(batch["text"]) for batch in slice_batches(batches))

    return with_computed_columns(docs, match_batches, _MATCH_SCHEMA, text=text)


def _fingerprint_rows(
    texts: DataFrame, key: str, winnowing: WinnowingConfig, spans: Sequence[int] | None
) -> DataFrame:
    """Fingerprint each text for all ``spans``. If ``None``, the texts are benchmark items and use their own span."""

    def fingerprint_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in slice_batches(batches):
            words = WordBatch(batch["text"], ALPHANUMERIC)
            word_hashes = words.hashes()
            item_spans = winnowing.spans(words)
            for span in (
                np.unique(item_spans[item_spans > 0]).tolist()
                if spans is None
                else spans
            ):
                positions, hashes = winnowing.fingerprints(words, word_hashes, span)
                row_indices = words.owners[positions]
                selected = np.lexsort([hashes, row_indices])
                selected = selected[
                    find_run_starts(row_indices[selected], hashes[selected])
                ]
                if spans is None:
                    selected = selected[item_spans[row_indices[selected]] == span]
                yield batch[key].take(row_indices[selected]), np.full(
                    len(selected), span
                ), hashes[selected]

    return transform(
        texts.select(key, "text"),
        fingerprint_batches,
        f"{key} bigint, span int, fingerprint bigint",
    )


def _match_by_shuffle(
    docs: DataFrame,
    text: Column,
    items: DataFrame,
    winnowing: WinnowingConfig,
    lots: int,
) -> DataFrame:
    """Match against a large benchmark with a shuffle join on fingerprints.

    Each text's candidate items are split into ``lots`` buckets to bound their size. The 64-bit keys only select
    candidates, so a hash collision cannot change the result.
    """
    items = items.distinct().withColumn("item_key", F.xxhash64("item_id", "text"))
    item_fingerprints = materialize(
        _fingerprint_rows(items, "item_key", winnowing, None)
    )
    spans = [row.span for row in item_fingerprints.select("span").distinct().collect()]
    texts = (
        docs.select(text.alias("text"))
        .distinct()
        .withColumn("text_key", F.xxhash64("text"))
    )
    hits = _fingerprint_rows(texts, "text_key", winnowing, spans).join(
        item_fingerprints, ["span", "fingerprint"]
    )
    candidates = (
        hits.select("text_key", "item_key")
        .distinct()
        .join(items, "item_key")
        .groupBy("text_key", F.pmod("item_key", F.lit(lots)).alias("lot"))
        .agg(
            F.collect_list(F.struct("item_id", "text")).alias("items"),
            F.sum(F.octet_length("text")).alias("size"),
        )
    )

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in batches:
            for row_slice in slice_by_budget(batch["size"].to_numpy(), SLICE_BYTES):
                candidate_items = pa.Table.from_struct_array(
                    batch["items"][row_slice].flatten()
                )
                distinct_items = candidate_items.group_by(
                    candidate_items.column_names, use_threads=False
                ).aggregate([])
                yield BenchmarkIndex(distinct_items, winnowing).match(
                    batch["text"][row_slice]
                )

    def merge_arrays(name: str) -> Column:
        return F.sort_array(F.array_distinct(F.flatten(F.collect_list(name)))).alias(
            name
        )

    inputs = {
        "text": F.col("text"),
        "items": F.col("items"),
        "size": F.col("size") + F.octet_length("text"),
    }
    matches = with_computed_columns(
        texts.join(candidates, "text_key"), match_batches, _MATCH_SCHEMA, **inputs
    )
    matches = matches.groupBy(F.sha2("text", 256).alias("digest")).agg(
        merge_arrays("hit_words"), merge_arrays("item_ids")
    )
    n_words = (
        F.regexp_count(text, F.lit(r"[\p{Alnum}\P{ASCII}]+"))
        .cast("bigint")
        .alias("n_words")
    )
    passthrough = F.struct(
        *columns_except(docs, "n_words", "hit_words", "item_ids")
    ).alias("others")
    return lookup_join(
        docs.select(passthrough, n_words, F.sha2(text, 256).alias("digest")),
        matches,
        "digest",
    ).select(
        "others.*",
        "n_words",
        *[
            F.coalesce(name, F.array()).alias(name)
            for name in ("hit_words", "item_ids")
        ],
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    *,
    min_percent: float = 5,
    gram: int = 7,
    broadcast_bytes: int = 16 * 2**20,
    text_column: str = "text",
) -> DataFrame:
    """Flag document words that are part of a run of ``window`` consecutive words shared with a benchmark item.

    ``benchmark`` has ``item_id`` and ``text``; a non-empty item shorter than ``window`` must match in full. Words are
    runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. Adds or replaces these columns:
    ``n_words``, ``hit_words`` (zero-based positions), ``item_ids`` (distinct, sorted as strings), ``n_hit``, and
    ``contaminated`` (true if any words match and they make up at least ``min_percent`` of the document).

    Null texts have no words, and texts are never truncated. All rows are preserved, including duplicates. An item
    with a null id still matches but is omitted from ``item_ids``, and an empty benchmark matches nothing. Benchmarks
    larger than ``broadcast_bytes`` use a shuffle join; neither the join strategy nor ``gram`` affects the result.
    """
    winnowing = WinnowingConfig(window, gram)
    text = to_utf8_text(text_column)
    items = benchmark.select(
        F.col("item_id").cast("string").alias("item_id"),
        to_utf8_text("text").alias("text"),
    )
    items = items.filter("text != ''")
    benchmark_bytes = (
        items.select(
            F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
        ).first()[0]
        or 0
    )
    if benchmark_bytes <= broadcast_bytes:
        matches = _match_by_broadcast(docs, text, items, winnowing)
    else:
        matches = _match_by_shuffle(
            docs, text, items, winnowing, lots=-(-benchmark_bytes // broadcast_bytes)
        )
    n_hit = F.size("hit_words").cast("bigint")
    contaminated = (n_hit > 0) & (100 * n_hit >= min_percent * F.col("n_words"))
    return matches.withColumns({"n_hit": n_hit, "contaminated": contaminated})
