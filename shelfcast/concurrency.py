"""Helpers for submitting independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 8


def map_jobs(spark: SparkSession, action: Callable, items: Iterable) -> list:
    """Apply ``action`` to every item concurrently and return the results in order.

    Worker threads inherit the caller's job group and tags, so their jobs can be cancelled together.
    """
    items = list(items)
    if len(items) <= 1:
        return [action(item) for item in items]
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def run_jobs(spark: SparkSession, *actions: Callable) -> list:
    """Call every action concurrently and return the results in order."""
    return map_jobs(spark, lambda action: action(), actions)
