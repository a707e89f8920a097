"""Utilities for limiting executor memory usage while Python workers process text."""

from __future__ import annotations

import ctypes
import sys

import pyarrow as pa
from pyspark.sql import SparkSession

BATCH_BYTES = 2 * 2**20

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# malloc_trim is only available in glibc.
_trim_heap = (
    getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
)


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to about `BATCH_BYTES`, unless a limit is already configured.

    Each batch is held both in the Python worker and off-heap in the JVM. Spark's default lets text batches reach 64 MB.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, str(BATCH_BYTES))


def release_unused() -> None:
    """Return freed memory to the OS. Workers are reused across tasks and would otherwise stay at peak memory usage."""
    pa.default_memory_pool().release_unused()
    if _trim_heap is not None:
        _trim_heap(ctypes.c_size_t(0))
