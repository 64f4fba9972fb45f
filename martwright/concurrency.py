"""Submit independent Spark jobs concurrently, so that small jobs do not leave executors idle."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run each job in its own thread, under the caller's job group, and return their results.

    If a job fails, its exception is raised after all other jobs have finished.
    """
    make_inheritable = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, make_inheritable(job)) for job in jobs
        ]
    return [future.result() for future in futures]
