"""Spark session configuration and helpers for running independent Spark actions concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")
R = TypeVar("R")

MAX_CONCURRENT_ACTIONS = 8
STORED_BYTES_PER_PARTITION = 4 * 2**20

_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# Settings that can be changed at runtime and affect only performance.
TUNING = {
    # Without this, Spark skips skew join optimization whenever the next step reuses the join's partitioning.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Avoid a second shuffle when rows already partitioned by order are joined on order and product.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # Use a shuffled hash join, which skips sorting, when every partition's runtime size is within this threshold.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # An order line is about 8 bytes in Parquet and 30 in a shuffle, so the defaults give a task many millions of rows.
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # Window functions and model fits take seconds per MB of daily rows, too long for one task while other cores idle.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Let each task keep one writer open per year partition instead of sorting wide rows by year first.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
}

# By default Spark keeps shuffle files until garbage collection. Use for jobs that write each result and read it back.
EARLY_SHUFFLE_CLEANUP = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

SESSION_DEFAULTS = TUNING | {
    "spark.sql.adaptive.enabled": "true",
    # A single job exceeds the default codegen cache of 100 classes, and every batch or fold reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The codegen cache is per class loader, and isolation would give each streaming session its own loader.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression triples the time it takes to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("ledgerloom").config(
        map=SESSION_DEFAULTS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def set_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> list[str]:
    """Apply defaults for config keys that are not already set on the session, and return those keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


@contextmanager
def unless_set(spark: SparkSession, defaults: Mapping[str, str]) -> Iterator[None]:
    """Apply `set_defaults` within a `with` block and unset the applied keys on exit."""
    applied_keys = set_defaults(spark, defaults)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def task_slots(spark: SparkSession) -> int:
    """Return the target parallelism: the core count or the configured shuffle partition count, whichever is larger."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions", None) or 1),
    )


def get_initial_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalescing."""
    return int(
        spark.conf.get(_INITIAL_PARTITIONS, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )


def scale_shuffle_partitions(spark: SparkSession, stored_bytes: int) -> None:
    """Increase the initial shuffle partition count to suit a table's size on disk. AQE coalesces small partitions."""
    target_partitions = stored_bytes // STORED_BYTES_PER_PARTITION
    if target_partitions > get_initial_shuffle_partitions(spark):
        spark.conf.set(_INITIAL_PARTITIONS, target_partitions)


def map_concurrently(
    spark: SparkSession,
    action: Callable[[T], R],
    items: Iterable[T],
    at_once: int = MAX_CONCURRENT_ACTIONS,
) -> list[R]:
    """Call `action` on each item in a thread pool, so that the resulting Spark jobs share the cluster.

    Results preserve the order of `items`. The first failure is raised after the running actions finish.
    """
    pool = ThreadPoolExecutor(at_once)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *actions: Callable[[], R]) -> list[R]:
    """Run independent Spark actions concurrently and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)
