"""Limit the memory footprint of reused Python workers.

Spark reuses workers across tasks, and their allocators retain freed memory. Each task type has its
own workers, so over several stages idle workers can exhaust an executor's memory.
"""

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa

from coverlens.session import register_module_by_value

register_module_by_value(__name__)

BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# Each batch is copied several times in transit to and from Python, and all copies are off-heap.
SMALL_BATCH_CONF = {BATCH_BYTES_KEY: "4m"}

BatchTransform = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def release_memory() -> None:
    """Release unused Arrow memory to the OS, and NumPy's too if ``malloc_trim`` is available."""
    pa.default_memory_pool().release_unused()
    if malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        malloc_trim(0)


def with_memory_release(transform: BatchTransform) -> BatchTransform:
    """Wrap ``transform`` to release unused memory after its last batch."""

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from transform(batches)
        release_memory()

    return wrapper
