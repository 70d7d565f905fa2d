import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dunlake.llm.arrays import slice_by_budget
from dunlake.llm.sampling import sample_by_hash
from dunlake.llm.words import (
    ALPHANUMERIC,
    VERBATIM,
    WordBatch,
    hash_ngrams,
    sliding_argmin,
)
from tests.support import rows_of

TEXTS = st.lists(st.text("abZ9é_-. \t\n\x00\u00a0", max_size=30), max_size=6)


@given(TEXTS)
def test_word_splitting_matches_regex(texts):
    cases = [
        (VERBATIM, r"[^ \t-\r]+", bytes),
        (ALPHANUMERIC, r"[a-z0-9\x80-\xff]+", bytes.lower),
    ]
    for normalization, pattern, convert_case in cases:
        words = WordBatch(pa.array(texts, pa.string()), normalization)
        expected = [
            b" ".join(re.findall(pattern.encode(), convert_case(text.encode())))
            for text in texts
        ]
        assert list(words.phrases(words.first[:-1], words.first[1:])) == expected


@given(TEXTS, st.integers(1, 3))
def test_ngram_hash_depends_on_content_not_position(texts, ngram_size):
    words = WordBatch(pa.array(texts * 2, pa.string()), VERBATIM)
    starts = words.windows(ngram_size)
    ngrams = list(words.phrases(starts, starts + ngram_size))
    hashes = hash_ngrams(words.hashes(), ngram_size)[starts]
    assert len(set(zip(ngrams, hashes))) == len(set(ngrams)) == len(set(hashes))


@given(st.lists(st.integers(0, 5), max_size=40), st.integers(1, 12))
def test_sliding_argmin_returns_leftmost_minimum(values, window_size):
    expected = [
        i + np.argmin(values[i : i + window_size])
        for i in range(len(values) - window_size + 1)
    ]
    assert (
        sliding_argmin(np.array(values, np.uint64) << 32, window_size).tolist()
        == expected
    )


@given(st.lists(st.integers(0, 30), max_size=20))
def test_slices_cover_all_items_and_split_at_budget(sizes):
    batches = [
        sizes[batch_slice]
        for batch_slice in slice_by_budget(np.array(sizes, np.int64), 10)
    ]
    assert sum(batches, []) == sizes and all(
        batch and sum(batch[:-1]) < 10 for batch in batches
    )


def test_hash_sample_is_bounded_and_independent_of_partitioning(spark):
    sample_a, sample_b = (
        rows_of(sample_by_hash(spark.range(0, 5000, 1, n_partitions), F.col("id"), 50))
        for n_partitions in (1, 7)
    )
    assert sample_a == sample_b and len(sample_a) == 50
