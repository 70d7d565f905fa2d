"""Joins that avoid row fan-out and handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from dunlake.functions.dates import period_number
from dunlake.storage import materialize

_BROADCAST_THRESHOLD_BYTES = 32 * 2**20


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to ``lookup_df``, which must have at most one row per join key. Null keys never match.

    Adaptive query execution splits a skewed partition only when both sides come directly from a shuffle. The lookup
    table is usually aggregated on the join key, so a plain join would reuse its partitioning and silently disable
    skew handling. Null-safe equality hashes the keys differently, which forces a shuffle on both sides. Spark's size
    check still decides whether to broadcast the lookup table.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    key_aliases = {key: f"_sought_{key}" for key in keys}
    lookup_df = lookup_df.filter(
        " AND ".join(f"{key} IS NOT NULL" for key in keys)
    ).withColumnsRenamed(key_aliases)
    join_condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return rows.join(lookup_df, join_condition, how).drop(*key_aliases.values())


def sparse_lookup_join(rows: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Run ``lookup_join`` on materialized rows with many null keys. Null-key rows bypass the join to avoid skew."""
    joined_df = lookup_join(rows.filter(F.isnotnull(key)), lookup_df, key)
    return joined_df.unionByName(rows.filter(F.isnull(key)), allowMissingColumns=True)


def prepare_join_side(rows: DataFrame) -> DataFrame:
    """Materialize one side of a join and measure its size. It is broadcast if small enough, and shuffled otherwise."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation, F.sum(F.octet_length(F.to_json(F.struct("*")))).alias("size")
        )
    )
    return (
        F.broadcast(materialized_df)
        if (observation.get["size"] or 0) <= _BROADCAST_THRESHOLD_BYTES
        else materialized_df
    )


def among(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter ``rows`` with a null-safe semi join on all columns of ``keys``, usually from ``prepare_join_side``."""
    key_aliases = {key: f"_sought_{key}" for key in keys.columns}
    join_condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return rows.join(keys.withColumnsRenamed(key_aliases), join_condition, "left_semi")


def asof_join(
    rows: DataFrame,
    events: DataFrame,
    key: str,
    row_date_col: str,
    event_date_col: str,
    tolerance_days: int,
    *,
    after: bool = False,
) -> DataFrame:
    """Join each row to the nearest event for its key 0 to ``tolerance_days`` days earlier, or later if ``after``.

    ``events`` must have at most one row per key and day, so the number of dates bounds the work per key. Each event
    gets the date interval for which it is the nearest match. Intervals are binned into the one or two calendar
    periods they overlap, which makes this an equi-join with at most one match per row. Unmatched rows get nulls.
    """
    event_date = F.col(event_date_col)
    window = Window.partitionBy(key).orderBy(event_date_col)
    if after:
        start = F.greatest(
            F.date_sub(event_date, tolerance_days),
            F.date_add(F.lag(event_date).over(window), 1),
        )
        end = event_date
    else:
        start = event_date
        end = F.least(
            F.date_add(event_date, tolerance_days),
            F.date_sub(F.lead(event_date).over(window), 1),
        )
    period_days = tolerance_days + 1
    periods = F.sequence(
        period_number("_first", period_days), period_number("_last", period_days)
    )
    intervals_df = (
        events.withColumns({"_first": start, "_last": end})
        .withColumn("_period", F.explode(periods))
        .withColumnRenamed(key, "_key")
    )
    join_condition = (
        (F.col(key) == F.col("_key"))
        & (period_number(row_date_col, period_days) == F.col("_period"))
        & F.col(row_date_col).between(F.col("_first"), F.col("_last"))
    )
    return rows.join(intervals_df, join_condition, "left").drop(
        "_key", "_period", "_first", "_last"
    )
