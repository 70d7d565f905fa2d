"""Measures shared by marts and reports."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from dunlake.catalog import AGING_BUCKETS, AGING_LIMITS, HEALTHY, RISK_DAYS
from dunlake.functions.names import quoted


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def percentage(numerator: str, denominator: str) -> Column:
    """Return ``100 * numerator / denominator`` rounded to two decimals, or 0 if ``denominator`` is not positive.

    Counts produce a double. Summed amounts produce a ``decimal(35,2)``, via an intermediate quotient with scale 6.
    """
    return zero_if_null(
        F.when(
            F.col(denominator) > 0,
            F.round(F.col(numerator) * 100 / F.col(denominator), 2),
        )
    )


def risk_level(days_late: Column) -> Column:
    """Return the most severe risk level whose threshold ``days_late`` exceeds, defaulting to ``HEALTHY``."""
    return F.coalesce(
        *[F.when(days_late > days, level) for level, days in RISK_DAYS.items()],
        F.lit(HEALTHY),
    )


def aging_bucket(days_late: Column) -> Column:
    """Return the aging bucket for ``days_late``, or null if the input is null."""
    bucket_index = sum((days_late > limit).cast("int") for limit in AGING_LIMITS)
    return F.get(F.lit(list(AGING_BUCKETS)), bucket_index)


def content_hash(columns: Iterable[str]) -> Column:
    """Return the hex MD5 of the columns, sorted by name, cast to string and joined by ``||`` with nulls skipped."""
    cast_exprs = ", ".join(
        f"CAST({quoted(name)} AS STRING)" for name in sorted(columns)
    )
    return (
        F.expr(f"md5(concat_ws('||', {cast_exprs}))")
        if cast_exprs
        else F.lit("no_data")
    )
