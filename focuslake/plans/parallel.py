"""Submit independent Spark jobs concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Persists a DataFrame under a table name and returns the stored result.
PersistFn = Callable[[str, DataFrame], DataFrame]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run steps concurrently so straggler tasks don't leave executors idle; return all results."""
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [pool.submit(inherit_job_group(step)) for step in steps]
    return [future.result() for future in futures]


def persist_all(
    spark: SparkSession,
    persist: PersistFn,
    builders: Mapping[str, Callable[[], DataFrame]],
) -> dict[str, DataFrame]:
    """Build and persist independent tables concurrently."""

    def build(name: str) -> DataFrame:
        return persist(name, builders[name]())

    return dict(
        zip(
            builders,
            run_concurrently(spark, *(partial(build, name) for name in builders)),
        )
    )
