"""Vectorised word tokenisation, n-gram hashing and sliding-window minimum hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dunlake.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    slice_by_budget,
)

_SPACE = ord(" ")
_HASH_BASE = 0x9E3779B97F4A7C15
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)
_HASH_BATCH_SIZE = 2**16

# Translation tables for normalising UTF-8 bytes. Each maps its word separators to spaces.
VERBATIM = bytes(_SPACE if byte in b"\t\n\v\f\r" else byte for byte in range(256))
LOWER_CASE = VERBATIM.lower()
ALPHANUMERIC = bytes(
    byte if byte > 127 or chr(byte).isalnum() else _SPACE for byte in LOWER_CASE
)


class WordBatch:
    """A batch of tokenised texts, with words indexed consecutively across the batch.

    Text ``t`` has ``counts[t]`` words starting at index ``first[t]``, and word ``w`` belongs to text ``owners[w]``.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes):
        joined = b" ".join([*texts.cast(pa.binary()).to_pylist(), b""])
        normalised = np.frombuffer(joined.translate(translation_table), np.uint8)
        keep_mask = normalised != _SPACE
        boundaries = np.flatnonzero(np.diff(keep_mask, prepend=False))
        self._begins = boundaries[0::2]
        ends = boundaries[1::2]
        self._text_begins = lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)
        keep_mask[ends] = True
        self._packed = normalised[keep_mask].tobytes()
        self._starts = lengths_to_offsets(ends - self._begins + 1)

        self.first = np.searchsorted(self._begins, self._text_begins)
        self.counts = np.diff(self.first)
        self.owners = lengths_to_parent_indices(self.counts)

    def __len__(self) -> int:
        return len(self.owners)

    def lengths(self) -> np.ndarray:
        """Return the length of each word in bytes."""
        return np.diff(self._starts) - 1

    def strings(self) -> pa.Array:
        """Return the words as an Arrow binary array, each with a trailing space."""
        buffers = [None, pa.py_buffer(self._starts), pa.py_buffer(self._packed)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def phrases(self, starts: np.ndarray, stops: np.ndarray) -> Iterator[bytes]:
        """Yield the words in each ``[start, stop)`` range, joined by single spaces."""
        begins = self._starts[starts]
        packed = self._packed
        ends = np.maximum(self._starts[stops] - 1, begins)
        return (packed[begin:end] for begin, end in zip(begins.tolist(), ends.tolist()))

    def byte_offsets(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the byte offset of each given word within its source text."""
        return self._begins[word_indices] - self._text_begins[self.owners[word_indices]]

    def windows(self, length: int) -> np.ndarray:
        """Return the start index of every window of ``length`` words that does not cross a text boundary."""
        return concat_ranges(self.first[:-1], np.maximum(self.counts - length + 1, 0))

    def hashes(self) -> np.ndarray:
        """Return each word's 64-bit polynomial hash, mixed with SplitMix64. Runs in chunks to limit memory use."""
        chunks = slice_by_budget(np.diff(self._starts), _HASH_BATCH_SIZE)
        max_bytes = max(
            (self._starts[chunk.stop] - self._starts[chunk.start] for chunk in chunks),
            default=0,
        )
        powers = _compute_powers(_HASH_BASE, max_bytes)
        inverses = _compute_powers(pow(_HASH_BASE, -1, 2**64), max_bytes)
        packed = np.frombuffer(self._packed, np.uint8)
        hashes = np.empty(len(self), np.uint64)
        for chunk in chunks:
            begin = self._starts[chunk.start]
            end = self._starts[chunk.stop]
            starts = self._starts[chunk] - begin
            terms = powers[: end - begin] * packed[begin:end]
            hashes[chunk] = _splitmix64_finalise(
                np.add.reduceat(terms, starts) * inverses[starts]
            )
        return hashes


def _compute_powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    return np.cumprod(powers, out=powers)


def _splitmix64_finalise(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser to each value."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash the n-gram starting at each word. Only hashes at the indices from ``WordBatch.windows`` are valid."""
    hashes = word_hashes.copy()
    for offset in range(1, ngram_size):
        hashes *= np.uint64(_HASH_BASE)
        hashes[:-offset] += word_hashes[offset:]
    return _splitmix64_finalise(hashes)


def sliding_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of each sliding window's minimum hash, comparing the upper 32 bits. Ties go to the first."""
    minima = (hashes & ~_LOW_32_BITS_MASK) | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span += step
    return (minima & _LOW_32_BITS_MASK).astype(np.int64)
