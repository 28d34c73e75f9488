"""SparkSession setup and helpers for running independent steps concurrently."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Hundreds of small date partitions would otherwise be written by a single task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32KB",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)
_MAX_CONCURRENT_STEPS = 8


def build_session(
    name: str = "reckonry", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings, which do not affect results."""
    builder = SparkSession.builder.appName(name)
    spark = builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()
    if spark.conf.get(_LISTING_PARALLELISM_SETTING, None) is None:
        # By default, listing hundreds of date partitions launches one task per directory.
        spark.conf.set(
            _LISTING_PARALLELISM_SETTING, spark.sparkContext.defaultParallelism
        )
    return spark


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps as concurrent Spark jobs and return their results in order.

    All steps finish before the first failure is raised, so one failing business unit or table
    does not block the others.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def prefetch(spark: SparkSession, iterator: Iterator[Any]) -> Iterator[Any]:
    """Yield an iterator's items in order while computing the next one in a background thread."""
    fetch_next = inheritable_thread_target(spark)(lambda: next(iterator, None))
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(fetch_next)
        while (result := future.result()) is not None:
            future = pool.submit(fetch_next)
            yield result
