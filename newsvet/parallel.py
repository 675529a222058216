"""Run independent Spark jobs concurrently to improve cluster utilization."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_STEPS = 8

_Result = TypeVar("_Result")


def run_concurrently(*steps: Callable[[], _Result]) -> list[_Result]:
    """Run the steps in threads and return their results in order. Failures are raised after all steps finish.

    The steps inherit the caller's job group and scratch scope, so stopping a stream also cancels them.
    """
    spark = SparkSession.active()
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]
