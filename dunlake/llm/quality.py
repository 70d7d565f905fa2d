"""Document quality classifier: a factorisation machine over hashed words, text statistics and metadata.

Pairwise interactions capture patterns that no single feature does, such as repetition being normal in a long text but
suspicious in a short one. The model is fitted on a bounded sample of labelled documents and scores in a single pass.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dunlake.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
)
from dunlake.llm.batches import (
    with_computed_columns,
    column,
    slice_batches,
    to_utf8_text,
)
from dunlake.llm.factorisation import (
    FactorisationMachine,
    SparseRows,
    fit_factorisation_machine,
)
from dunlake.llm.sampling import sample_by_hash
from dunlake.llm.words import ALPHANUMERIC, WordBatch, hash_ngrams
from dunlake.storage import materialized

_BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".,",
    "!?",
    "|",
    " ",
    "\n",
)
_SYMBOL = len(_BYTE_CLASSES)
_NOT_ASCII = len(_BYTE_CLASSES) + 1
_N_BYTE_CLASSES = len(_BYTE_CLASSES) + 2
_BYTE_TO_CLASS = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_BYTE_CLASSES)
            if chr(byte) in chars
        ),
        _SYMBOL + (byte > 127),
    )
    for byte in range(256)
)
_N_STATISTICS = _N_BYTE_CLASSES + 7
_METADATA_BUCKETS = 1024
_CLIP_DEVIATIONS = 6
_WORD_PENALTY, _OTHER_PENALTY = 3e-3, 1e-3
_FEATURE_SCHEMA = "words array<int>, weights array<float>, statistics array<float>"


class QualityModel(NamedTuple):
    """A fitted classifier and the preprocessing parameters needed to reproduce its training features."""

    word_bits: int
    metadata: tuple[str, ...]
    means: np.ndarray
    deviations: np.ndarray
    machine: FactorisationMachine | None

    def describe(
        self, words: SparseRows, statistics: np.ndarray, metadata: pa.ListArray
    ) -> SparseRows:
        """Assemble one feature vector per document from its words, standardised statistics and metadata."""
        n_docs = len(statistics)
        n_fields = len(self.metadata)
        scaled = np.clip(
            (statistics - self.means) / self.deviations,
            -_CLIP_DEVIATIONS,
            _CLIP_DEVIATIONS,
        )
        buckets = metadata.flatten().to_numpy().reshape(
            n_docs, n_fields
        ) + _METADATA_BUCKETS * np.arange(n_fields)
        extra_features = np.hstack(
            [
                np.broadcast_to(np.arange(_N_STATISTICS), scaled.shape),
                _N_STATISTICS + buckets,
            ]
        )
        insert_positions = np.repeat(words.offsets[1:], extra_features.shape[1])
        return SparseRows(
            words.offsets + extra_features.shape[1] * np.arange(n_docs + 1),
            np.insert(
                words.features,
                insert_positions,
                2**self.word_bits + extra_features.ravel(),
            ),
            np.insert(
                words.values,
                insert_positions,
                np.hstack([scaled, np.ones(buckets.shape)]).ravel(),
            ),
        )


def _count_hash_buckets(
    text_indices: np.ndarray, hashes: np.ndarray, bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket hashes by their top ``bits`` bits, and return each distinct (text index, bucket) pair with its count."""
    packed_keys, counts = np.unique(
        (text_indices << bits) | (hashes >> (64 - bits)).view(np.int64),
        return_counts=True,
    )
    return packed_keys >> bits, packed_keys & (2**bits - 1), counts


def _extract_features(texts: pa.Array, word_bits: int) -> tuple[SparseRows, np.ndarray]:
    """Return an L2-normalised hashed bag-of-words vector and the text statistics for each text."""
    n_texts = len(texts)
    n_bytes = pc.binary_length(texts).to_numpy()
    byte_classes = np.frombuffer(
        b"".join(texts.cast(pa.binary()).to_pylist()).translate(_BYTE_TO_CLASS),
        np.uint8,
    )
    byte_counts = np.bincount(
        lengths_to_parent_indices(n_bytes) * _N_BYTE_CLASSES + byte_classes,
        minlength=n_texts * _N_BYTE_CLASSES,
    ).reshape(n_texts, -1)

    words = WordBatch(texts, ALPHANUMERIC)
    hashes = words.hashes()
    lengths = words.lengths()
    n_words = np.maximum(words.counts, 1)
    text_indices, buckets, counts = _count_hash_buckets(words.owners, hashes, word_bits)
    bigram_starts = words.windows(2)
    ngram_starts = words.windows(5)
    ngram_text_indices, _, ngram_counts = _count_hash_buckets(
        words.owners[ngram_starts], hash_ngrams(hashes, 5)[ngram_starts], 40
    )

    def average_per_word(
        parent_indices: np.ndarray, values: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(parent_indices, values, minlength=n_texts) / n_words

    ratios = [
        *(byte_counts.T / np.maximum(n_bytes, 1)),
        average_per_word(words.owners, lengths <= 3),
        average_per_word(text_indices),
        average_per_word(text_indices, counts * (counts - 1)) / n_words,
        average_per_word(
            words.owners[bigram_starts],
            hashes[bigram_starts] == hashes[bigram_starts + 1],
        ),
        average_per_word(ngram_text_indices, ngram_counts - 1),
    ]
    statistics = np.column_stack(
        [
            *np.sqrt(ratios),
            np.log1p(words.counts),
            np.log1p(average_per_word(words.owners, lengths)),
        ]
    )
    offsets = np.searchsorted(text_indices, np.arange(n_texts + 1))
    weights = np.sqrt(counts / n_words[text_indices]).astype(np.float32)
    return SparseRows(offsets, buckets, weights), statistics.astype(np.float32)


def _hash_metadata(column_names: Sequence[str]) -> Column:
    buckets = [
        F.pmod(F.hash(column(name).cast("string")), F.lit(_METADATA_BUCKETS))
        for name in column_names
    ]
    return F.array(*buckets).cast("array<int>")


def _collect_training_set(
    examples: DataFrame, word_bits: int, max_rows: int, max_words: int
) -> pa.RecordBatch:
    def featurise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in slice_batches(batches):
            words, statistics = _extract_features(batch["text"], word_bits)
            yield to_list_array(words.offsets, words.features), to_list_array(
                words.offsets, words.values
            ), list(statistics)

    examples = examples.withColumn(
        "ticket", F.xxhash64("id", "text", "label", "metadata")
    )
    features = with_computed_columns(
        examples, featurise_batches, _FEATURE_SCHEMA, text=F.col("text")
    ).drop("id", "text")
    with materialized(features.dropDuplicates(["ticket"])) as deduplicated:
        sizes = (
            deduplicated.select("ticket", F.size("words").alias("size"))
            .orderBy("ticket")
            .limit(max_rows)
            .toArrow()
        )
        row_hashes = sizes["ticket"].to_numpy()[
            np.cumsum(sizes["size"].to_numpy()) <= max_words
        ]
        sample = deduplicated.filter(
            F.col("ticket") <= int(row_hashes[-1]) if len(row_hashes) else F.lit(False)
        ).toArrow()
    return pa.record_batch(
        [values.combine_chunks() for values in sample.sort_by("ticket").columns],
        sample.column_names,
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    *,
    max_rows: int = 20_000,
    max_words: int = 4_000_000,
    word_bits: int = 16,
    rank: int = 4,
    steps: int = 400,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> QualityModel:
    """Fit the classifier on documents labelled 0 or 1 in ``labels``; other labels and null ids are ignored.

    The training set is sampled by hash and capped at ``max_rows`` documents and ``max_words`` non-zero word features
    in total. ``metadata`` lists columns to use as categorical features, with null as a category; ids are never
    features. Duplicate rows count once. If there are no labelled documents, the model scores every text 0.5.
    """
    training_labels = labels.select(
        column(id_column).alias("id"),
        column(label_column).try_cast("double").alias("label"),
    )
    training_labels = sample_by_hash(
        training_labels.filter("id IS NOT NULL AND label IN (0, 1)"),
        F.col("id"),
        max_rows,
    )
    metadata_buckets = _hash_metadata(metadata).alias("metadata")
    texts = docs.select(
        column(id_column).alias("id"),
        to_utf8_text(text_column).alias("text"),
        metadata_buckets,
    )
    sample = _collect_training_set(
        texts.join(F.broadcast(training_labels), "id"), word_bits, max_rows, max_words
    )

    words, weights, statistics = (
        sample[name].flatten().to_numpy() for name in ("words", "weights", "statistics")
    )
    statistics = statistics.reshape(-1, _N_STATISTICS)
    scaling_sample = (
        statistics if len(sample) else np.zeros((1, _N_STATISTICS), np.float32)
    )
    model = QualityModel(
        word_bits,
        tuple(metadata),
        scaling_sample.mean(axis=0),
        scaling_sample.std(axis=0) + 0.01,
        None,
    )
    offsets = lengths_to_offsets(pc.list_value_length(sample["words"]).to_numpy())
    features = model.describe(
        SparseRows(offsets, words, weights), statistics, sample["metadata"]
    )
    n_extra_features = _N_STATISTICS + _METADATA_BUCKETS * len(metadata)
    penalties = np.repeat(
        [_WORD_PENALTY, _OTHER_PENALTY], [2**word_bits, n_extra_features]
    )
    return model._replace(
        machine=fit_factorisation_machine(
            features, sample["label"].to_numpy(), penalties, rank, steps
        )
    )


def score_quality(
    docs: DataFrame, model: QualityModel, text_column: str = "text"
) -> DataFrame:
    """Add a ``score`` column with the probability of label 1, replacing any existing column of that name.

    The score depends only on the full text and the model's metadata columns, so identical rows get the same score.
    Null text is treated as an empty string. All rows are preserved, and no shuffle is required.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in slice_batches(batches):
            features = model.describe(
                *_extract_features(batch["text"], model.word_bits), batch["metadata"]
            )
            yield [model.machine.probabilities(features)]

    return with_computed_columns(
        docs,
        score_batches,
        "score double",
        text=to_utf8_text(text_column),
        metadata=_hash_metadata(model.metadata),
    )
