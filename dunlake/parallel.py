"""Parallelism helpers: run concurrent jobs for small tables and choose task counts for large ones."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import takewhile
from math import ceil
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_CONCURRENCY = 8

Item = TypeVar("Item")
Result = TypeVar("Result")


def iter_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    concurrency: int = DEFAULT_CONCURRENCY,
) -> Iterator[tuple[Item, Result]]:
    """Run ``job`` on the items concurrently and yield ``(item, result)`` pairs in input order.

    An exception is raised when iteration reaches the failed item. After a failure, no jobs start for later items.
    Running jobs finish before the exception propagates, so that none leaves a partially written table.
    """
    failed_indices = []

    def run_job(index: int, item: Item) -> Result | None:
        if index > min(failed_indices, default=index):
            return None
        try:
            return job(item)
        except BaseException:
            failed_indices.append(index)
            raise

    indexed_items = enumerate(takewhile(lambda _: not failed_indices, items))
    with ThreadPoolExecutor(concurrency) as pool:
        submitted = [
            (item, pool.submit(inheritable_thread_target(spark)(run_job), i, item))
            for i, item in indexed_items
        ]
        try:
            yield from ((item, future.result()) for item, future in submitted)
        finally:
            pool.shutdown(cancel_futures=True)


def run_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    concurrency: int = DEFAULT_CONCURRENCY,
) -> dict[Item, Result]:
    """Return all results of ``iter_concurrently``, keyed by item."""
    return dict(iter_concurrently(spark, job, items, concurrency))


def estimate_task_count(
    spark: SparkSession, nb_rows: int, rows_per_task: int
) -> int | None:
    """Return a task count that uses every core and respects ``rows_per_task``, or None if one task is enough.

    Without an explicit count, Spark coalesces partitions by compressed size. In a union, this can leave fewer
    partitions than cores.
    """
    nb_tasks = ceil(nb_rows / rows_per_task)
    return (
        max(nb_tasks, spark.sparkContext.defaultParallelism) if nb_tasks > 1 else None
    )
