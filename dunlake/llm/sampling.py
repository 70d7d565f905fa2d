"""Bounded samples for fitting models and dictionaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HASH_RANGE = 2**48


def sample_by_hash(
    df: DataFrame, key: Column, limit: int, n_rows: int | None = None
) -> DataFrame:
    """Return up to ``limit`` rows with the smallest hashes of ``key``, regardless of partitioning.

    The ``n_rows`` input rows are pre-filtered to about twice the limit to keep the final merge small.
    """
    n_rows = df.count() if n_rows is None else n_rows
    key_hash = F.pmod(F.xxhash64(key), F.lit(_HASH_RANGE))
    return (
        df.filter(key_hash < _HASH_RANGE * min(1.0, (2 * limit + 20) / max(n_rows, 1)))
        .orderBy(key_hash)
        .limit(limit)
    )
