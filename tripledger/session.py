"""Spark session configuration and a helper for running jobs concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache, wraps
from typing import TypeVar

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Date partitions, calendar columns and business keys are all defined in UTC.
REQUIRED_SETTINGS = {"spark.sql.session.timeZone": "UTC"}

PREFERRED_SETTINGS = {
    # Unlike the INT96 default, this type has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # The JIT skips longer methods, so whole-stage codegen above this size would run interpreted.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Optimize skewed joins even when that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Long jobs materialize each step, so a completed step's shuffle files only waste disk space.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Python workers run outside the JVM heap and hold several copies of a batch while decoding it.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # Streams accept arbitrarily late data, so their state is unbounded and must stay off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# In local mode, even a small write or a single large date partition should use every core. On a
# cluster, these sizes would produce too many small files.
LOCAL_MODE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256b",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
}

# Trip files decompress to several times their size and are slow to parse. With the default split
# sizes, a few tasks get all the large files and become stragglers.
SMALL_SPLIT_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.files.openCostInBytes": "128k",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required settings and any preferred settings that are not already set."""
    task_slots = get_task_slots(spark)
    preferred = dict(PREFERRED_SETTINGS)
    preferred["spark.sql.sources.parallelPartitionDiscovery.parallelism"] = str(
        task_slots
    )
    if is_local(spark):
        # The default of 200 partitions would give every stream 200 state stores to open.
        preferred |= LOCAL_MODE_SETTINGS | {
            "spark.sql.shuffle.partitions": str(2 * task_slots)
        }
    for key, value in preferred.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. The master and resources come from `spark-submit` or `settings`."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.explainMode": "simple",
        # One run generates several hundred classes, and streams reuse them in every micro-batch.
        "spark.sql.codegen.cache.maxEntries": "2000",
        # With one user per application, all its sessions can share those classes.
        "spark.sql.artifact.isolation.enabled": "false",
        # Recording a Python call site for every column expression slows planning down.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName("tripledger")
    return configure(builder.config(map={**defaults, **(settings or {})}).getOrCreate())


@contextmanager
def use_small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply any `SMALL_SPLIT_SETTINGS` that are not already set."""
    unset_keys = [
        key for key in SMALL_SPLIT_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, SMALL_SPLIT_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_task_slots(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_max_shuffle_partitions(spark: SparkSession) -> int:
    """Return the maximum number of partitions for a shuffle with no explicit partition count."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), int(initial or 0))


def cache_per_jvm(build: Callable[..., Result]) -> Callable[..., Result]:
    """Memoize `build` per JVM, since a large column expression takes hundreds of JVM calls."""
    cached_build = cache(lambda _gateway, *args: build(*args))
    return wraps(build)(lambda *args: cached_build(SparkContext._gateway, *args))


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run one independent Spark job per item concurrently, so small jobs can use idle cores."""
    items = list(items)
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(job), item)
            for item in items
        }
        return {item: future.result() for item, future in futures.items()}
