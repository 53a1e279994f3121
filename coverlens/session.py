"""Create and configure Spark sessions, and run Spark jobs concurrently."""

import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state holds one row per contract, which is too large for the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Input size, in compressed bytes, for tasks that must hold nearly all of their rows in memory.
SMALL_TASK_BYTES = 16 << 20


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings. The library does not require them."""
    builder = SparkSession.builder.appName("coverlens")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings for actions run inside the ``with`` block."""
    previous_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            spark.conf.set(name, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _get_small_task_settings(spark: SparkSession) -> dict[str, str]:
    partition_bytes = str(min(SMALL_TASK_BYTES, spark._jconf.filesMaxPartitionBytes()))
    keys = (
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    )
    return dict.fromkeys(keys, partition_bytes)


def count_small_splits(scanned: DataFrame) -> int:
    """Return the input split count of ``scanned`` under the small-task settings (at least 1)."""
    with configured(
        scanned.sparkSession, _get_small_task_settings(scanned.sparkSession)
    ):
        # A DataFrame caches its plan, so create a new one to pick up the new split size.
        return max(scanned.select("*").rdd.getNumPartitions(), 1)


@contextmanager
def in_small_tasks(scanned: DataFrame) -> Iterator[None]:
    """Scale the task count with the input size of ``scanned`` inside the ``with`` block.

    A high-cardinality aggregation needs many times its input's on-disk size in memory, so use
    small input splits and at least one shuffle partition per split.
    """
    spark = scanned.sparkSession
    partitions = max(count_small_splits(scanned), get_shuffle_partitions(spark))
    settings = _get_small_task_settings(spark) | {
        "spark.sql.shuffle.partitions": str(partitions)
    }
    with configured(spark, settings):
        yield


def run_in_parallel[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]], width: int = 8
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    Iterative fits and small writes leave most of a cluster idle when run sequentially.
    """
    with ThreadPoolExecutor(width) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def register_module_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so its functions are serialized with each task.

    Executors then need only NumPy, pandas and Arrow, not an installed copy of this package.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
