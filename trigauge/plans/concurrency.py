"""Concurrent execution of independent chains of Spark jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

_MAX_WORKERS = 8


def run_concurrently(spark: SparkSession, funcs: Iterable[Callable[[], T]]) -> list[T]:
    """Run ``funcs`` in a thread pool and return their results in input order.

    A chain of short, dependent jobs leaves the cluster idle between them, and another chain can
    use that idle time. The threads inherit the caller's job group and scratch scope.
    """
    with ThreadPoolExecutor(_MAX_WORKERS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(func))
            for func in funcs
        ]
        return [future.result() for future in futures]
