"""Materialize intermediate results in shared storage so that they survive executor loss."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from math import ceil
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from coverlens.session import configured, get_shuffle_partitions

STORED_BYTES_PER_BUCKET = 128 << 20

_SETUP_LOCK = threading.Lock()
_RUN_ID = uuid.uuid4().hex[:8]
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_ACTIVE_SCRATCH: ContextVar["Scratch | None"] = ContextVar("transient", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    A local session without that setting gets a temporary folder. A cluster must name one,
    because its executors do not share a disk.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _SETUP_LOCK:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured_dir or _get_local_temp_folder(sc.master))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def _get_local_temp_folder(master: str) -> str:
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="coverlens-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under this application's directory in shared storage."""
    return f"{_get_application_folder(spark)}/{label}-{uuid.uuid4().hex}"


def _get_application_folder(spark: SparkSession) -> str:
    return f"{get_shared_folder(spark)}/coverlens-{spark.sparkContext.applicationId}-{_RUN_ID}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and return a DataFrame that reads it back.

    Downstream reads benefit from column pruning, and the optimizer gets accurate size statistics.
    """
    scratch = _ACTIVE_SCRATCH.get()
    return _stored(
        df,
        (
            scratch.path()
            if scratch
            else new_scratch_path(df.sparkSession, "tables/table")
        ),
    )


@contextmanager
def transient_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that this thread materialized inside the ``with`` block."""
    with Scratch(spark) as scratch:
        token = _ACTIVE_SCRATCH.set(scratch)
        try:
            yield
        finally:
            _ACTIVE_SCRATCH.reset(token)


def delete_materialized_tables(spark: SparkSession) -> None:
    """Delete this application's :func:`materialize` output. Call only once no result depends on it."""
    _delete_path(spark, f"{_get_application_folder(spark)}/tables")


def _delete_path(spark: SparkSession, own_path: str) -> None:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(own_path)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
        hadoop_path, True
    )


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def estimate_bucket_count(df: DataFrame) -> int:
    """Estimate a bucket count for a file-backed DataFrame and the tables derived from it."""
    spark = df.sparkSession
    size_bytes = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    target_buckets = max(
        ceil(size_bytes / STORED_BYTES_PER_BUCKET), get_shuffle_partitions(spark)
    )
    return min(
        target_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )


class Scratch:
    """Context manager for large intermediate tables scoped to a ``with`` block.

    Each instance uses its own directory, which is deleted on exit. Results needed after the
    block must be saved with :func:`materialize`.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = new_scratch_path(spark, "scratch")
        self._catalogued: list[str] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        for table_name in self._catalogued:
            self._spark.sql(f"DROP TABLE IF EXISTS {table_name}")
        _delete_path(self._spark, self._folder)

    def path(self) -> str:
        """Return a unique path in the scratch directory."""
        return f"{self._folder}/{uuid.uuid4().hex}"

    def table(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` and clean up its shuffle files, which are no longer needed."""
        with configured(self._spark, _SHUFFLE_CLEANUP_SETTINGS):
            return _stored(df, self.path())

    def bucketed(self, df: DataFrame, key: str, num_buckets: int) -> DataFrame:
        """Like :meth:`table`, but bucketed so that joins and aggregations on ``key`` avoid a shuffle.

        Each task writes one file per bucket it has rows for. To avoid small files, ``df`` should have
        ``num_buckets`` partitions on ``key``, or come from a table with the same bucketing.
        """
        table_name = f"coverlens_scratch_{uuid.uuid4().hex}"
        self._catalogued.append(table_name)
        with configured(self._spark, _SHUFFLE_CLEANUP_SETTINGS):
            df.write.bucketBy(num_buckets, key).saveAsTable(
                table_name, "parquet", path=self.path()
            )
        return self._spark.table(table_name)


def checkpoint_reliably(df: DataFrame) -> DataFrame:
    """Write ``df`` to a reliable checkpoint, preserving its partitioning and row order.

    Spark runs the plan before writing the checkpoint, so ``df`` is cached to avoid recomputation.
    """
    get_shared_folder(df.sparkSession)
    df.persist()
    try:
        return df.checkpoint()
    finally:
        df.unpersist()
