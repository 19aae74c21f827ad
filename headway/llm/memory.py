"""Limit the executor memory overhead of Python transformations.

A batch of texts is copied several times between the JVM and Python, and the allocators on both
sides retain their peak allocation. Python workers are reused, so later steps inherit that overhead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from headway.session import SMALL_ARROW_BATCH_CONF, spark_settings

BatchStep = Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]

# Spark's default of 4,096 rows suits narrow tables, but takes tens of MB per task for documents.
_SMALL_BATCH_CONF = {"spark.sql.parquet.columnarReaderBatchSize": "256"}


def small_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that reduces the Parquet reader and Arrow batch sizes."""
    return spark_settings(spark, SMALL_ARROW_BATCH_CONF | _SMALL_BATCH_CONF)


def map_batches(df: DataFrame, func: BatchStep, schema: StructType | str) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, releasing unused memory at the end of each task."""

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        release_memory()

    return df.mapInArrow(map_partition, schema)


def release_memory() -> None:
    """Return freed memory to the OS from both Arrow's pool and ``malloc``, which NumPy uses."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
