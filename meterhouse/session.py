"""Spark session setup and concurrent execution of independent jobs."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 8

# These only tune performance or disable unused features. No result depends on a session setting.
SETTINGS = {
    "spark.ui.enabled": "false",
    # Avoids several JVM calls for every column expression built in Python.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Lets a task write several month partitions at once without sorting its rows by month first.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # Parallelizes even small inputs across all cores. Large ones are split by size as usual.
    "spark.sql.files.openCostInBytes": "512k",
    # A load runs the same generated code for every month or batch, so compile it only once.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, the spark-submit value applies."""
    builder = SparkSession.builder.appName("meterhouse").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(spark: SparkSession, *jobs: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently to make use of idle cores.

    Waits for all jobs before returning or raising. Each job inherits the caller's job group.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
