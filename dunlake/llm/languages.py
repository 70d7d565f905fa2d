"""Language identification for multilingual documents, based on Lui, Lau and Baldwin (2014).

Each word is modelled as coming from one language, with a likelihood given by its character n-grams.
Expectation-maximisation estimates each language's share of a document's words. Languages are added to the mixture
greedily, as long as the likelihood gain exceeds a penalty.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlake.llm.arrays import to_list_array, lengths_to_offsets, concat_ranges
from dunlake.llm.batches import (
    SLICE_BYTES,
    with_computed_columns,
    column,
    slice_batches,
    to_utf8_text,
    transform,
)

UNDETERMINED = "und"

_HASH_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)
# Each letter appears in one unigram and three trigrams, so a word's n-grams overcount its evidence fourfold.
_OVERLAP = 4
# Weight for smoothing each language towards the average distribution, which limits the impact of unseen n-grams.
_LOANWORD_RATE = 0.01
_EM_STEPS = 10
_MAX_MODEL_CELLS = 2**24
_PART_CHARS = 2**17
_WORD_SEPARATOR_PATTERN = re.compile(r"[\W\d_]")


class LanguageModel(NamedTuple):
    """Sorted ``languages`` and a matrix of hashed n-gram log-likelihoods, with one row per language."""

    languages: list[str]
    log_likelihoods: np.ndarray


class _HashedNgrams(NamedTuple):
    """Unigram and centred trigram hash buckets per letter, plus word start offsets and per-text word counts."""

    singles: np.ndarray
    triples: np.ndarray
    word_starts: np.ndarray
    word_counts: np.ndarray


def _build_letter_table() -> np.ndarray:
    """Build a lookup table that maps letter code points to themselves and all others to 0."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    return code_points * np.strings.isalpha(code_points.view("U1"))


def _extract_ngrams(
    texts: pa.Array, letter_table: np.ndarray, bits: int
) -> Iterator[_HashedNgrams]:
    """Yield hashed n-grams in chunks that end on word boundaries, to limit memory usage on long texts."""
    lowered = [text.lower() for text in texts.to_pylist()]
    joined = " ".join(["", *lowered, ""])
    text_starts = lengths_to_offsets([len(text) + 1 for text in lowered])
    start, last = 0, len(joined) - 1
    while start < last:
        stop = _WORD_SEPARATOR_PATTERN.search(
            joined, min(start + _PART_CHARS, last)
        ).start()
        code_points = letter_table.take(
            np.frombuffer(joined[start : stop + 1].encode("utf-32-le"), "<u4")
        )
        positions = np.flatnonzero(code_points)
        prev_chars, chars, next_chars = (
            code_points.take(positions + offset) for offset in (-1, 0, 1)
        )
        unigrams = chars * _HASH_MULTIPLIERS[0]
        trigrams = (
            (unigrams + prev_chars + 1) * _HASH_MULTIPLIERS[1] + next_chars
        ) * _HASH_MULTIPLIERS[2]
        word_starts = np.flatnonzero(prev_chars == 0)
        word_offsets = np.searchsorted(start + positions[word_starts], text_starts)
        buckets = [
            (hashes >> (32 - bits)).astype(np.intp) for hashes in (unigrams, trigrams)
        ]
        yield _HashedNgrams(*buckets, word_starts, np.diff(word_offsets))
        start = stop


def fit_language_model(
    docs: DataFrame,
    bits: int = 16,
    language_column: str = "lang",
    text_column: str = "text",
) -> LanguageModel:
    """Fit a model from the n-gram counts of all labelled documents, hashed into ``2**bits`` buckets.

    Languages whose texts contain no letters are omitted. The model's size depends only on ``bits`` and the number of
    languages; ``ValueError`` is raised if it would exceed 64 MB, which is 256 languages by default.
    """
    labelled = docs.select(
        column(language_column).cast("string").alias("lang"),
        to_utf8_text(text_column).alias("text"),
    )
    labelled = labelled.dropna(subset="lang")
    n_buckets = 2**bits
    if labelled.select("lang").distinct().count() * n_buckets > _MAX_MODEL_CELLS:
        raise ValueError(
            f"more than {_MAX_MODEL_CELLS // n_buckets} languages; use fewer bits"
        )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        letter_table, totals = _build_letter_table(), {}
        for batch in slice_batches(batches):
            for language in batch["lang"].unique().to_pylist():
                counts = totals.setdefault(language, np.zeros(n_buckets, np.int64))
                for ngrams in _extract_ngrams(
                    batch["text"].filter(pc.equal(batch["lang"], language)),
                    letter_table,
                    bits,
                ):
                    for buckets in (ngrams.singles, ngrams.triples):
                        counts += np.bincount(buckets, minlength=n_buckets)
        for language, counts in totals.items():
            seen_buckets = np.flatnonzero(counts)
            yield [language] * len(seen_buckets), seen_buckets, counts[seen_buckets]

    partial_counts = transform(
        labelled, count_ngrams, "lang string, bucket int, n bigint"
    )
    aggregated = (
        partial_counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    )
    languages = aggregated["lang"].unique().sort()
    counts = np.zeros((len(languages), n_buckets), np.float32)
    counts[
        pc.index_in(aggregated["lang"], languages).to_numpy(),
        aggregated["bucket"].to_numpy(),
    ] = aggregated["n"].to_numpy()
    probs = counts / counts.sum(axis=1, keepdims=True)
    background_probs = (probs.sum(axis=0) + 1 / n_buckets) / (len(languages) + 1)
    return LanguageModel(
        languages.to_pylist(),
        np.log((1 - _LOANWORD_RATE) * probs + _LOANWORD_RATE * background_probs),
    )


def _compute_word_likelihoods(
    model: LanguageModel, ngrams: _HashedNgrams
) -> np.ndarray:
    """Return a language-by-word matrix of likelihoods, relative to each word's most likely language."""
    letter_scores = (
        table.take(ngrams.singles) + table.take(ngrams.triples)
        for table in model.log_likelihoods
    )
    log_likelihoods = (
        np.array(
            [np.add.reduceat(scores, ngrams.word_starts) for scores in letter_scores]
        )
        / _OVERLAP
    )
    return np.exp(np.maximum(log_likelihoods - log_likelihoods.max(axis=0), -60))


def _sum_per_text(values: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, lengths_to_offsets(word_counts)[:-1], axis=-1)


def _fit_mixture_weights(
    likelihoods: np.ndarray, word_counts: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Refine each text's mixture ``weights`` by EM, and return them with each word's likelihood under the mixture."""
    for _ in range(_EM_STEPS):
        weighted = np.repeat(weights, word_counts, axis=1) * likelihoods
        weights = _sum_per_text(
            weighted / weighted.sum(axis=0), word_counts
        ) / word_counts.astype(np.float32)
    return weights, (np.repeat(weights, word_counts, axis=1) * likelihoods).sum(axis=0)


def _select_mixtures(
    likelihoods: np.ndarray, word_counts: np.ndarray, word_penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return greedily selected mixture weights and monolingual log-likelihoods. Every text must contain a word."""
    monolingual_scores = _sum_per_text(np.log(likelihoods), word_counts)
    word_offsets = lengths_to_offsets(word_counts)[:-1]
    active = np.arange(len(word_counts))
    components = monolingual_scores.argmax(axis=0)[None]
    weights = np.zeros_like(monolingual_scores)
    weights[components, active] = 1
    mixture = likelihoods[
        np.repeat(components[0], word_counts), np.arange(word_counts.sum())
    ]
    while len(active) and len(components) < len(likelihoods):
        lengths = word_counts[active]
        word_indices = concat_ranges(word_offsets[active], lengths)
        # Try the language with the largest gain on the words that the current mixture fits poorly.
        gains = _sum_per_text(
            np.log(np.maximum(likelihoods[:, word_indices] / mixture[word_indices], 1)),
            lengths,
        )
        np.put_along_axis(gains, components, -1, axis=0)
        components = np.vstack([components, gains.argmax(axis=0)])
        uniform = np.full(components.shape, 1 / len(components), np.float32)
        new_weights, new_mixture = _fit_mixture_weights(
            likelihoods[np.repeat(components, lengths, axis=1), word_indices],
            lengths,
            uniform,
        )
        accepted = (
            _sum_per_text(np.log(new_mixture / mixture[word_indices]), lengths)
            > 1 + np.log(lengths) + word_penalty * lengths
        )
        mixture[word_indices] = new_mixture
        active = active[accepted]
        components = components[:, accepted]
        weights[components, active] = new_weights[:, accepted]
    return weights, monolingual_scores


def _identify_batch(
    model: LanguageModel, texts: pa.Array, letter_table: np.ndarray, word_penalty: float
) -> Sequence:
    n_texts = len(texts)
    labels = pa.array([*model.languages, UNDETERMINED])
    bits = model.log_likelihoods.shape[1].bit_length() - 1
    word_counts = np.zeros(n_texts, np.int64)
    likelihoods = []
    for ngrams in _extract_ngrams(texts, letter_table, bits) if model.languages else ():
        word_counts += ngrams.word_counts
        likelihoods.append(_compute_word_likelihoods(model, ngrams))
    shares = np.zeros((n_texts, len(model.languages)))
    scores = np.zeros(n_texts)
    predictions = np.full(n_texts, len(model.languages))
    nonempty = np.flatnonzero(word_counts)
    if len(nonempty):
        likelihoods = np.hstack(likelihoods)
        weights, monolingual_scores = _select_mixtures(
            likelihoods, word_counts[nonempty], word_penalty
        )
        shares[nonempty], predictions[nonempty] = weights.T, weights.argmax(axis=0)
        odds = np.exp(monolingual_scores - monolingual_scores.max(axis=0))
        scores[nonempty] = np.minimum(
            weights.max(axis=0) * (odds * (weights > 0)).sum(axis=0) / odds.sum(axis=0),
            1,
        )
    order = np.argsort(-shares, axis=1, kind="stable")
    shares = np.take_along_axis(shares, order, axis=1)
    components = pa.StructArray.from_arrays(
        [labels.take(order[shares > 0]), shares[shares > 0]], ["lang", "share"]
    )
    return (
        labels.take(predictions),
        scores,
        to_list_array(lengths_to_offsets((shares > 0).sum(axis=1)), components),
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    word_penalty: float = 0.03,
    text_column: str = "text",
) -> DataFrame:
    """Add ``languages`` (each with its share of the words), ``lang_pred`` (the dominant language) and ``score``.

    Each additional language must raise the log-likelihood of an n-word text by ``1 + log(n) + word_penalty * n``. The
    score, from 0 to 1, is the dominant language's share times the probability that no unselected language fits better.
    Ties go to the language that sorts first. Null texts and texts without letters get ``und`` with score 0, as do
    all texts if the model has no languages. Each text is classified independently and in full, without a shuffle,
    so all rows are preserved. The new columns replace any of the same name.
    """
    budget = SLICE_BYTES // max(1, len(model.languages) // 8)

    def identify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        letter_table = _build_letter_table()
        for batch in slice_batches(batches, budget):
            yield _identify_batch(model, batch["text"], letter_table, word_penalty)

    ddl = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"
    return with_computed_columns(
        docs, identify_batches, ddl, text=to_utf8_text(text_column)
    )
