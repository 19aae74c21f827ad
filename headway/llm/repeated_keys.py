"""Find the fingerprints that occur more than once in a corpus.

Nearly all are unique, and as Spark rows they would be several times the size of the text. They are
therefore packed into arrays for the shuffle, and only duplicates are materialised as rows.

Keys that repeat within a task are resolved map-side: their occurrences are spread over arbitrary
buckets and a single marker is sent to the key's own bucket. This prevents skew from hot keys.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StructType

from headway.llm.arrays import list_array, find_runs, mix64
from headway.llm.buckets import compute_bucket_count, map_buckets
from headway.llm.memory import BatchStep, map_batches

KEYS_PER_BUCKET = 1_500_000
KEYS_PER_STEP = 500_000


def find_repeated_keys(
    df: DataFrame, extract: BatchStep, columns: str, n_keys: int
) -> DataFrame:
    """Return the entries that ``extract`` yields from ``df`` whose key occurs at least twice.

    ``columns`` is their DDL schema: ``key BIGINT`` (a well-mixed hash), ``doc_id BIGINT`` and any
    others, all non-null. ``n_keys`` is the estimated entry count, used only to size the buckets.
    """
    n_buckets = compute_bucket_count(df.sparkSession, n_keys, KEYS_PER_BUCKET)
    packed_schema = StructType.fromDDL("bucket BIGINT, settled BOOLEAN")
    for column in StructType.fromDDL(columns):
        packed_schema.add(column.name, ArrayType(column.dataType))

    def assign_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_rows(extract(batches), KEYS_PER_STEP):
            repeated, unresolved = _split_repeated(batch)
            yield _pack(
                repeated, mix64(_as_uint64(repeated["doc_id"])) % n_buckets, True
            )
            yield _pack(unresolved, _as_uint64(unresolved["key"]) % n_buckets, False)

    return map_buckets(
        map_batches(df, assign_buckets, packed_schema), _reduce_buckets, columns
    )


def _reduce_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield entries with repeated keys, periodically compacting the buffer to one entry per key."""
    buffer, n_new = [], 0
    for batch in batches:
        yield _unpack(batch.filter(batch["settled"]))
        buffer.append(_unpack(batch.filter(pc.invert(batch["settled"]))))
        n_new += buffer[-1].num_rows
        if n_new >= KEYS_PER_BUCKET:
            repeated, unresolved = _split_repeated(pa.concat_batches(buffer))
            buffer, n_new = [unresolved], 0
            yield repeated
    if n_new:
        yield _split_repeated(pa.concat_batches(buffer))[0]


def _split_repeated(entries: pa.RecordBatch) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Split entries into those with repeated keys, and the rest plus one marker per repeated key.

    A marker is an entry in which every column except the key is null.
    """
    keys = np.sort(entries["key"].to_numpy())
    repeated_keys = keys[1:][keys[1:] == keys[:-1]]
    repeated_keys = pa.array(repeated_keys[find_runs(repeated_keys)[0]])
    is_repeated = pc.is_in(entries["key"], repeated_keys)
    null_columns = {
        field.name: pa.nulls(len(repeated_keys), field.type) for field in entries.schema
    }
    markers = pa.record_batch(null_columns | {"key": repeated_keys})
    unique_entries = entries.filter(pc.invert(is_repeated)).cast(markers.schema)
    return entries.filter(is_repeated).drop_null(), pa.concat_batches(
        [unique_entries, markers]
    )


def _rebatch_by_rows(
    batches: Iterable[pa.RecordBatch], n_rows: int
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= n_rows:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def _pack(
    entries: pa.RecordBatch, buckets: np.ndarray, settled: bool
) -> pa.RecordBatch:
    # The stable sort keeps each document's entries contiguous, so doc_id compresses well.
    order = pc.sort_indices(pa.array(buckets)).to_numpy()
    buckets = buckets[order].astype(np.int64)
    starts, _ = find_runs(buckets)
    offsets = np.append(starts, len(order))
    list_columns = {
        name: list_array(entries[name].take(order), offsets)
        for name in entries.schema.names
    }
    bucket_columns = {
        "bucket": buckets[starts],
        "settled": np.full(len(starts), settled),
    }
    return pa.record_batch(bucket_columns | list_columns)


def _unpack(packed: pa.RecordBatch) -> pa.RecordBatch:
    list_columns = packed.drop_columns(["bucket", "settled"])
    return pa.record_batch(
        {name: list_columns[name].flatten() for name in list_columns.schema.names}
    )


def _as_uint64(column: pa.Array) -> np.ndarray:
    return column.to_numpy().view(np.uint64)
