"""Run independent Spark actions concurrently."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

_MAX_THREADS = 8


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run actions in a thread pool to use idle executors, and return their results in order.

    Actions inherit the caller's job group and scratch scope. If one fails, the others still run to
    completion, so no writes are in progress when the error reaches the caller.
    """
    with ThreadPoolExecutor(_MAX_THREADS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
