"""Deduplication operators. Each reduces rows map-side, so a hot key shuffles only one row per task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from dunlake.functions.names import quoted, make_unique_name
from dunlake.operators.frames import aggregate_by, with_shuffle_partitions
from dunlake.storage import materialize

_DAY_BITS, _INSTANT_BITS = 15, 48
# Maximum numbers of keys and snapshots that `LatestSnapshots` broadcasts, each as one long.
LISTED_KEYS, LISTED_SNAPSHOTS = 1_000_000, 1_000


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row per key in the given order. Null keys are grouped together."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def min_row_per_key(
    df: DataFrame, key: str, columns: Sequence[str], count_column: str
) -> DataFrame:
    """Return the minimum row per key, ordered by ``columns`` (nulls first), with the key's sum of ``count_column``."""
    min_row = F.min(F.struct(*map(quoted, columns))).alias("_least")
    return (
        df.groupBy(key)
        .agg(min_row, F.sum(count_column).alias(count_column))
        .select(key, "_least.*", count_column)
    )


def deduplicate_by_content(
    df: DataFrame,
    content_columns: Sequence[str],
    day: str,
    timestamp: str,
    **others: Column,
) -> DataFrame:
    """Deduplicate on ``content_columns``, keeping the row with the latest (``day``, ``timestamp``).

    Spark uses hash aggregation, avoiding a sort, only if the pair is compared as a single number. The low bits of
    both are packed into a long, which covers a time bucket (era) of about nine years, so the latest duplicate in each
    bucket is kept. ``others`` are additional aggregates over each group of duplicates.
    """
    days = f"bigint(unix_date({day}))"
    micros = f"unix_micros({timestamp})"
    recency = f"shiftleft(pmod({days}, {2**_DAY_BITS}), {_INSTANT_BITS}) + pmod({micros}, {2**_INSTANT_BITS})"
    keys = [
        f"shiftright({days}, {_DAY_BITS}) AS _day_era",
        f"shiftright({micros}, {_INSTANT_BITS}) AS _instant_era",
    ]
    aggregates = [
        f"max({day}) AS {day}",
        f"max_by({timestamp}, {recency}) AS {timestamp}",
    ]
    for index, name in enumerate(content_columns):
        column = quoted(name)
        if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
            # Grouping normalises -0.0 to 0.0, so group zeros by their string form and take the value from an input row.
            keys += [
                f"{column} AS _float_{index}",
                f"IF({column} = 0, string({column}), NULL) AS _zero_{index}",
            ]
            aggregates.append(f"first({column}) AS {column}")
        else:
            keys.append(column)
    deduplicated = aggregate_by(
        df,
        keys,
        *map(F.expr, aggregates),
        *[value.alias(name) for name, value in others.items()],
    )
    return deduplicated.selectExpr(
        *map(quoted, content_columns), day, timestamp, *others
    )


class LatestSnapshots:
    """Index of the latest (``day``, ``timestamp``) per ``key``, built by shuffling only those columns.

    Null keys are grouped together. ``most_rows`` is the row count of the most frequent key. ``nb_recent`` is an
    approximate upper bound on the rows ``thin_out`` returns, assuming keys are unique within a snapshot.
    """

    def __init__(self, df: DataFrame, key: str, day: str, timestamp: str):
        self._day = day
        self._snapshot = F.xxhash64(day, timestamp)
        latest = deduplicate_by_content(
            df, [key], day, timestamp, _nb_rows=F.count("*")
        )
        observation = Observation()
        # Match the input partition count, so each reduce task holds at most about one input split's worth of keys.
        latest = with_shuffle_partitions(latest, df.rdd.getNumPartitions())
        metric_exprs = [
            "count(*) AS nb_keys",
            "sum(_nb_rows) AS nb_rows",
            "max(_nb_rows) AS most_rows",
        ]
        latest = latest.select(
            F.col(quoted(key)).alias("key"),
            self._snapshot.alias("snapshot"),
            "_nb_rows",
        )
        self._last = materialize(
            latest.observe(observation, *map(F.expr, metric_exprs))
        )
        nb_keys, nb_rows, self.most_rows = (
            observation.get[name] or 0 for name in ("nb_keys", "nb_rows", "most_rows")
        )
        self._whole = self._kept_whole(nb_keys)
        self.nb_recent = (
            min(nb_rows, nb_keys * len(self._whole)) if self._whole else nb_rows
        )

    def _kept_whole(self, nb_keys: int) -> list[int]:
        top_snapshots = (
            self._last.groupBy("snapshot")
            .count()
            .orderBy(F.desc("count"), "snapshot")
            .take(LISTED_SNAPSHOTS)
        )
        cumulative_counts = accumulate(key_count for _, key_count in top_snapshots)
        nb_required = 1 + sum(
            nb_keys - nb_covered > LISTED_KEYS for nb_covered in cumulative_counts
        )
        return (
            [snapshot for snapshot, _ in top_snapshots[:nb_required]]
            if nb_required <= len(top_snapshots)
            else []
        )

    def thin_out(self, df: DataFrame, key: Column) -> DataFrame:
        """Prune rows older than their key's latest snapshot, without a shuffle. Some stale rows may remain.

        Rows in a key's latest snapshot are always kept. The most common latest snapshots are retained in full, until
        the remaining keys fit in a broadcast. If they never fit, nothing is pruned. Keys and snapshots are compared
        by hash, which is safe because a collision only retains extra rows.
        """
        if not self._whole:
            return df
        retained_snapshots = self._whole
        hash_column = make_unique_name("mark", df.columns)
        lookup = self._last.filter(~F.col("snapshot").isin(retained_snapshots)).select(
            F.xxhash64("key", "snapshot").alias(hash_column)
        )
        joined = df.join(
            F.broadcast(lookup.distinct()),
            F.xxhash64(key, self._snapshot) == F.col(hash_column),
            "left",
        )
        return joined.filter(
            self._snapshot.isin(retained_snapshots)
            | F.isnotnull(hash_column)
            | F.isnull(self._day)
        ).drop(hash_column)

    def has_rows_over(self, key: Column, nb_rows: int) -> Column:
        """Return a non-null flag for keys with more than ``nb_rows`` rows. Hash collisions can give false positives."""
        hot_key_hashes = (
            self._last.filter(F.col("_nb_rows") > nb_rows)
            .select(F.xxhash64("key"))
            .collect()
        )
        return F.xxhash64(key).isin([key_hash for (key_hash,) in hot_key_hashes])
