"""Running aggregates that scale to large, skewed groups.

A plain window sorts all rows of a group in one task, and one client may account for a third of the ledger. Here the
rows are first range-partitioned by (keys, order) into evenly sized slices, so a large group spans many slices. The
window is evaluated within each slice and combined with the aggregate carried over from the group's preceding slices.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from dunlake.parallel import estimate_task_count
from dunlake.storage import materialize, materialized

# Approximate maximum number of rows per slice, which bounds the size of each task's sort.
ROWS_PER_SLICE = 250_000

_SLICE = "_slice"


class RunningAggregate(NamedTuple):
    """An aggregate of ``value`` from a group's first row through the row at offset ``until`` from the current row."""

    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    value: Column | str
    until: int = Window.currentRow


def _null_safe_add(carried: Column, own: Column) -> Column:
    return F.coalesce(carried + own, carried, own)


def running_sum(column: Column | str) -> RunningAggregate:
    """Define a cumulative sum that includes the current row."""
    return RunningAggregate(F.sum, _null_safe_add, column)


def running_max(column: Column | str) -> RunningAggregate:
    """Define a cumulative maximum that includes the current row."""
    return RunningAggregate(F.max, F.greatest, column)


def preceding_max(column: Column | str) -> RunningAggregate:
    """Define a maximum over all preceding rows. Acts like ``lag`` for a struct that starts with the sort columns."""
    return RunningAggregate(F.max, F.greatest, column, until=-1)


class OrderedSlices:
    """A DataFrame range-partitioned into ordered slices.

    ``keys`` may be empty, but key values must not be null. ``order_by`` must have no ties within a key.
    """

    def __init__(
        self, df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
    ):
        self._group = [_SLICE, *keys]
        self._order = list(order_by)
        self._earlier = (
            Window.partitionBy(*keys)
            .orderBy(_SLICE)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        with materialized(df) as materialized_df:
            self._nb_slices = estimate_task_count(
                df.sparkSession, materialized_df.count(), ROWS_PER_SLICE
            )
            repartition_args = (
                [self._nb_slices, *keys, *order_by]
                if self._nb_slices
                else [*keys, *order_by]
            )
            # Range boundaries are sampled. Materialize the result so that recomputation cannot change them.
            self._rows = materialize(
                materialized_df.repartitionByRange(*repartition_args).withColumn(
                    _SLICE, F.spark_partition_id()
                )
            )

    def add(self, **aggregates: RunningAggregate) -> OrderedSlices:
        """Add one column per named running aggregate. Later calls may aggregate the added columns."""
        grouped = self._rows.groupBy(*self._group)
        totals_df = grouped.agg(
            *[agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()]
        )
        carried = totals_df.withColumns(
            {
                name: agg.aggregate(name).over(self._earlier)
                for name, agg in aggregates.items()
            }
        )
        columns = list(self._rows.columns)
        for name, running_agg in aggregates.items():
            local_value = running_agg.aggregate(running_agg.value).over(
                self._inside(running_agg.until)
            )
            columns.append(
                running_agg.combine(F.col(f"_carried.{name}"), local_value).alias(name)
            )
        self._rows = self._by_slice(
            self._with_carried(self._rows, carried, list(aggregates))
        ).select(*columns)
        return self

    def add_balance(self, value_col: str, balance: str, peak: str) -> OrderedSlices:
        """Add the running sum of ``value_col`` as ``balance``, and the running maximum of that sum as ``peak``."""
        partial_df = self._by_slice(self._rows).withColumn(
            balance, F.sum(value_col).over(self._inside())
        )
        partial_df = materialize(
            partial_df.withColumn(peak, F.max(balance).over(self._inside()))
        )
        carried = (
            partial_df.groupBy(*self._group)
            .agg(F.sum(value_col).alias(balance), F.max(peak).alias(peak))
            .withColumn(balance, F.sum(balance).over(self._earlier))
            .withColumn(
                peak,
                F.max(_null_safe_add(F.col(balance), F.col(peak))).over(self._earlier),
            )
        )
        opening_balance = F.col(f"_carried.{balance}")
        peak_balance = F.greatest(
            f"_carried.{peak}", _null_safe_add(opening_balance, F.col(peak))
        )
        df = self._with_carried(partial_df, carried, [balance, peak])
        self._rows = df.withColumns(
            {
                balance: _null_safe_add(opening_balance, F.col(balance)),
                peak: peak_balance,
            }
        ).select(*partial_df.columns)
        return self

    def _by_slice(self, df: DataFrame) -> DataFrame:
        # A window's default shuffle has a fixed partition count and may hash many slices to the same partition.
        return df.repartitionById(self._nb_slices, _SLICE) if self._nb_slices else df

    def _inside(self, frame_end: int = Window.currentRow) -> WindowSpec:
        return (
            Window.partitionBy(*self._group)
            .orderBy(*self._order)
            .rowsBetween(Window.unboundedPreceding, frame_end)
        )

    def _with_carried(
        self, df: DataFrame, carried: DataFrame, columns: Sequence[str]
    ) -> DataFrame:
        continued_groups_df = carried.withColumn(
            "_earlier", F.count("*").over(self._earlier)
        ).filter("_earlier > 0")
        # Only a slice's first group can continue from a preceding slice, so at most one row per slice is broadcast.
        carryover_df = F.broadcast(
            continued_groups_df.select(
                *self._group, F.struct(*columns).alias("_carried")
            )
        )
        return df.join(carryover_df, self._group, "left")

    @property
    def rows(self) -> DataFrame:
        """The input DataFrame with all aggregate columns added so far."""
        return self._rows.drop(_SLICE)
