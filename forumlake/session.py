"""Create Spark sessions and run independent jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Tuning only: job results don't depend on these settings.
_SETTINGS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session tuned for this library. `master` defaults to the spark-submit setting."""
    builder = SparkSession.builder.appName("forumlake").config(
        map=_SETTINGS | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def create_isolated_session(spark: SparkSession) -> SparkSession:
    """Clone the session so that configuration changes don't affect other jobs."""
    return SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run `job` on each item in a thread pool, so that straggler tasks don't idle the cluster.

    Waits for all jobs to finish before returning or raising.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]


@contextmanager
def meanwhile(
    spark: SparkSession, job: Callable[[], Result]
) -> Iterator[Future[Result]]:
    """Run `job` in a background thread and wait for it on exit, even if the `with` block raises."""
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inheritable_thread_target(spark)(job))
        yield future
    future.result()
