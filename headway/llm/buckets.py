"""Partition rows into hash buckets small enough to process in memory, one at a time."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from headway.llm.arrays import find_runs
from headway.llm.memory import BatchStep, map_batches


def compute_bucket_count(
    spark: SparkSession, n_items: int, items_per_bucket: int
) -> int:
    """Return the number of buckets needed, rounded up to a multiple of the shuffle partitions."""
    n_partitions = _shuffle_partitions(spark)
    return n_partitions * max(1, math.ceil(n_items / items_per_bucket / n_partitions))


def map_buckets(
    df: DataFrame, bucket_fn: BatchStep, schema: StructType | str, *sort_cols: str
) -> DataFrame:
    """Call ``bucket_fn`` once per ``bucket``, with an iterator of batches sorted by ``sort_cols``."""

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(start, length)
            for batch in batches
            for start, length in zip(
                *find_runs(batch["bucket"].to_numpy()), strict=True
            )
        )
        for _, bucket_chunks in groupby(
            chunks, lambda chunk: chunk["bucket"][0].as_py()
        ):
            yield from bucket_fn(bucket_chunks)

    # Hash partitioning on bucket id would skew some partitions to several times the load of others.
    n_partitions = _shuffle_partitions(df.sparkSession)
    partitioned_df = df.repartitionById(
        n_partitions, (col("bucket") % n_partitions).cast("int")
    )
    return map_batches(
        partitioned_df.sortWithinPartitions("bucket", *sort_cols),
        process_partition,
        schema,
    )


def _shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
