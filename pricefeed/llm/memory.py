"""Limit per-task buffer sizes and release unused memory to the operating system.

Spark reuses Python workers, and the Arrow and NumPy allocators both retain freed memory. Unless it is released,
an idle worker holds on to the peak allocations of earlier stages while the executor JVM grows on the same host.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import SparkSession

Result = TypeVar("Result")
BatchMapper = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

# Spark's defaults suit narrow rows. With full texts, each of these three buffers takes tens of megabytes per task.
SMALL_BUFFER_CONF = {
    "spark.sql.parquet.columnarReaderBatchSize": 64,
    "spark.sql.execution.arrow.maxBytesPerBatch": 2 << 20,
    "parquet.block.size": 4 << 20,
}


@contextmanager
def small_buffers(spark: SparkSession) -> Iterator[None]:
    """Temporarily reduce the Parquet read batch, Arrow batch and Parquet row group sizes."""
    previous_conf = {key: spark.conf.get(key, None) for key in SMALL_BUFFER_CONF}
    try:
        for key, size in SMALL_BUFFER_CONF.items():
            spark.conf.set(key, size)
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def release_memory() -> None:
    """Release unused memory from Arrow's default and system pools. NumPy shares the system pool's allocator."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def release_memory_and_return(result: Result) -> Result:
    """Release unused memory and return `result` unchanged."""
    release_memory()
    return result


def releasing(work: BatchMapper) -> BatchMapper:
    """Wrap a `mapInArrow` function to release unused memory after its last batch."""

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from work(batches)
        release_memory()

    return wrapper
