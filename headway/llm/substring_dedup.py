"""Exact substring deduplication: remove passages that already occur in an earlier document.

A *window* is a substring of the minimum match length, starting at any byte offset. Suffix arrays
identify equal windows. Merging all pairs of shards would be quadratic, so windows are first grouped
by their *anchor* (minimizer), the minimum hash of their short substrings, which equal windows share:

1. Skip windows whose anchor is unique in the corpus, since they cannot be duplicates. Merge the
   remaining candidates into passages.
2. Split the passages into shards, co-locating similar documents. Deduplicate each shard with its
   suffix array, so that it forwards at most one document's copy of a window.
3. Bucket the remaining windows by anchor, as overlapping fragments. Within a bucket, sort them in
   shards again and merge each shard into the previous ones by binary search.

Hashes are only used for partitioning. Every removal is verified by a byte comparison.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode_outer, expr

from headway.llm import arrays
from headway.llm.buckets import compute_bucket_count, map_buckets
from headway.llm.corpus import TEXT_KEY, select_keyed_texts
from headway.llm.repeated_keys import find_repeated_keys
from headway.llm.suffix_arrays import MergedWindows, sort_windows, window_start_mask
from headway.operators.joins import null_safe_join
from headway.sources.scratch import stage

SHARD_BYTES = 1 << 18
WINDOWS_PER_BUCKET = 300_000

_SHARDS_PER_BLOCK = 8
# Any anchor outside the most frequent million accounts for under a millionth of the fragments.
_MAX_HOT_ANCHORS = 1_000_000

# A span is ``n`` consecutive windows of a document, beginning at byte offset ``start``.
_SPAN_SCHEMA = "doc_id BIGINT, variant INT, start INT, n INT"
# When not null, the row represents one copy of the span at each of these relative offsets.
_SHIFTS_FIELD = "shifts ARRAY<INT>"
_RESULT_SCHEMA = """
    doc_id BIGINT, n_bytes BIGINT, kept BINARY, removed ARRAY<STRUCT<start: INT, length: INT>>
"""


def remove_repeated_passages(
    docs: DataFrame, min_length: int = 50, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove substrings of at least ``min_length`` bytes found in a document with a smaller id.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the ``kept`` bytes, and the ``removed``
    spans in order. Texts are processed as UTF-8 bytes, so a removal may split a character. Matches
    never cross document boundaries and are evaluated against the original input. Repeats within a
    single document are ignored.

    Null text is treated as empty. Rows with the same id are not deduplicated against each other,
    and rows with a null id are excluded from matching. Very long texts span several shards. Other
    columns are ignored, and empty input returns no rows.
    """
    if not 8 <= min_length <= shard_bytes:
        raise ValueError("min_length must be at least 8, and at most shard_bytes")
    texts = select_keyed_texts(docs).withColumn("text", col("text").cast("binary"))
    eligible_texts = texts.filter(
        f"doc_id IS NOT NULL AND length(text) >= {min_length}"
    )
    repeated_spans = _collect_spans_per_text(
        _find_repeated_windows(eligible_texts, min_length, shard_bytes)
    )
    remove_spans = partial(_remove_spans, length=min_length)
    return null_safe_join(texts, repeated_spans, TEXT_KEY, "left").mapInArrow(
        remove_spans, _RESULT_SCHEMA
    )


def _find_repeated_windows(
    texts: DataFrame, length: int, shard_bytes: int
) -> DataFrame:
    n_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    n_anchors = 2 * n_bytes // (length - _anchor_length(length) + 2)
    extract_spans = partial(_extract_anchored_spans, length=length)
    candidates = stage(
        find_repeated_keys(
            texts, extract_spans, f"{_SPAN_SCHEMA}, key BIGINT", n_anchors
        )
    )

    n_candidates, n_windows = candidates.selectExpr(
        "count(*)", "coalesce(sum(n), 0)"
    ).first()
    n_buckets = compute_bucket_count(texts.sparkSession, n_windows, WINDOWS_PER_BUCKET)
    hot_anchors = _find_hot_anchors(candidates, n_candidates // n_buckets)

    def deduplicate_shards(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in arrays.rebatch_by_bytes(batches, shard_bytes):
            yield from _deduplicate_shard(shard, length, hot_anchors)

    # Cluster by minimum anchor: documents with more candidates in common are likelier to share it.
    fragments = (
        texts.join(
            _collect_spans_per_text(candidates, F.min("key").alias("kin")),
            list(TEXT_KEY),
        )
        .mapInArrow(
            partial(_extract_passages, length=length, max_windows=shard_bytes),
            f"{_SPAN_SCHEMA}, text BINARY, kin BIGINT",
        )
        .hint("rebalance", "kin")
        .sortWithinPartitions("kin")
        .mapInArrow(
            deduplicate_shards,
            f"{_SPAN_SCHEMA}, text BINARY, key BIGINT, {_SHIFTS_FIELD}",
        )
        .withColumn("bucket", col("key") % n_buckets)
    )
    merge_shards = partial(_merge_shards, length=length, shard_bytes=shard_bytes)
    return (
        map_buckets(
            fragments, merge_shards, f"{_SPAN_SCHEMA}, {_SHIFTS_FIELD}", "key", "doc_id"
        )
        .withColumn("shift", explode_outer("shifts"))
        .withColumn("start", expr("start + coalesce(shift, 0)"))
    )


def _collect_spans_per_text(spans: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Collect each text's spans into ``stretches``, packing start and window count in a BIGINT."""
    packed = expr("collect_set(shiftleft(CAST(start AS BIGINT), 32) | n) AS stretches")
    return stage(spans.groupBy(*TEXT_KEY).agg(packed, *extra_aggs))


def _find_hot_anchors(candidates: DataFrame, min_count: int) -> np.ndarray:
    """Return the skewed anchors that would each fill a bucket, such as those in boilerplate."""
    key_counts = candidates.groupBy("key").count().filter(f"count > {min_count}")
    most_frequent = key_counts.orderBy(desc("count")).limit(_MAX_HOT_ANCHORS).collect()
    return np.sort(
        np.array([row.key for row in most_frequent], np.int64).view(np.uint64)
    )


def _anchor_length(length: int) -> int:
    """Return the anchor width. Longer ones match by chance less; shorter ones span more windows."""
    return max(8, length * 2 // 5)


def _compute_anchors(data: np.ndarray, length: int) -> np.ndarray:
    """Compute the window anchor at each byte offset; undefined where no full window starts."""
    width = _anchor_length(length)
    block_hashes = arrays.mix64(
        arrays.sliding_uint64(np.concatenate([data, np.zeros(length, np.uint8)]))
    )
    size = len(data) + length - width
    min_hashes = block_hashes[width - 8 :][:size].copy()
    for shift in range(0, width - 8, 8):
        min_hashes *= 3
        min_hashes += block_hashes[shift:][:size]
    covered = 1
    while step := min(covered, len(min_hashes) - len(data)):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered += step
    return min_hashes


def _find_true_runs(
    mask: np.ndarray, *group_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    starts, lengths = arrays.find_runs(mask, *group_keys)
    return starts[mask[starts]], lengths[mask[starts]]


def _build_span_batch(
    texts: pa.RecordBatch,
    bounds: np.ndarray,
    starts: np.ndarray,
    counts: np.ndarray,
    **extra_columns,
) -> pa.RecordBatch:
    """Build span rows from ``starts``, offsets into the flattened bytes of texts or fragments."""
    rows = np.searchsorted(bounds, starts, "right") - 1
    offsets = starts - bounds[rows]
    if "start" in texts.schema.names:
        offsets += texts["start"].to_numpy()[rows]
    span_columns = {"start": offsets.astype(np.int32), "n": counts.astype(np.int32)}
    return pa.record_batch(
        {name: texts[name].take(rows) for name in TEXT_KEY}
        | span_columns
        | extra_columns
    )


def _extract_anchored_spans(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for texts in arrays.rebatch_by_bytes(batches, SHARD_BYTES):
        data, bounds = arrays.flatten_bytes(texts["text"])
        anchors = _compute_anchors(data, length)
        starts, counts = _find_true_runs(window_start_mask(bounds, length), anchors)
        keys = arrays.mix64(anchors[starts]).view(np.int64)
        yield _build_span_batch(texts, bounds, starts, counts, key=keys)


def _merge_spans(
    texts: pa.RecordBatch, bounds: np.ndarray, extend_by: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Extend each text's spans and merge overlaps; return row indices, flat offsets and sizes."""
    rows = pc.list_parent_indices(texts["stretches"]).to_numpy()
    # Offset each text by its row index so that spans of adjacent texts are not merged.
    packed = np.sort(
        texts["stretches"].flatten().to_numpy() + (bounds[rows] + rows << 32)
    )
    starts = packed >> 32
    ends = np.maximum.accumulate(starts + (packed & 0xFFFFFFFF) + extend_by)
    run_starts, sizes = arrays.find_runs(np.cumsum(starts > np.roll(ends, 1)))
    return (
        rows[run_starts],
        starts[run_starts] - rows[run_starts],
        ends[run_starts + sizes - 1] - starts[run_starts],
    )


def _extract_passages(
    batches: Iterable[pa.RecordBatch], length: int, max_windows: int
) -> Iterator[pa.RecordBatch]:
    """Extract the text of candidate windows, splitting long passages into overlapping chunks."""
    for texts in arrays.rebatch_by_bytes(batches):
        data, bounds = arrays.flatten_bytes(texts["text"])
        rows, starts, counts = _merge_spans(texts, bounds, 0)
        passage_indices, chunk_indices = arrays.explode_indices(
            -(-counts // max_windows)
        )
        starts = starts[passage_indices] + chunk_indices * max_windows
        counts = np.minimum(
            counts[passage_indices] - chunk_indices * max_windows, max_windows
        )
        text = arrays.substrings(data, starts, counts + length - 1)
        cluster_keys = texts["kin"].take(rows[passage_indices])
        yield _build_span_batch(
            texts, bounds, starts, counts, text=text, kin=cluster_keys
        )


def _flag_repeated_windows(
    shard: pa.RecordBatch, length: int, seen_windows: MergedWindows | None
) -> np.ndarray:
    """Flag each byte offset whose window also occurs in a document with a smaller id."""
    data, bounds = arrays.flatten_bytes(shard["text"])
    windows = sort_windows(data, bounds, length)
    doc_ids = np.repeat(shard["doc_id"].to_numpy(), np.diff(bounds))[windows.starts]
    first_doc_ids = np.minimum.reduceat(doc_ids, windows.groups)
    if seen_windows is not None:
        first_doc_ids = seen_windows.merge(
            data, windows.starts[windows.groups], first_doc_ids
        )
    is_repeated = np.zeros(len(data), bool)
    is_repeated[windows.starts] = doc_ids > np.repeat(first_doc_ids, windows.sizes)
    return is_repeated


def _deduplicate_shard(
    shard: pa.RecordBatch, length: int, hot_anchors: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield the shard's duplicate spans with null text, then the rest as keyed fragments."""
    data, bounds = arrays.flatten_bytes(shard["text"])
    is_repeated = _flag_repeated_windows(shard, length, None)

    def build_fragments(
        starts: np.ndarray, counts: np.ndarray, text: pa.Array, hashes: np.ndarray
    ) -> pa.RecordBatch:
        # Keys are only used to co-locate fragments, so 40 bits are enough.
        keys = (arrays.mix64(hashes) >> 24).view(np.int64)
        shifts = pa.nulls(len(starts), pa.list_(pa.int32()))
        return _build_span_batch(
            shard, bounds, starts, counts, text=text, key=keys, shifts=shifts
        )

    anchors = _compute_anchors(data, length)
    starts, counts = _find_true_runs(is_repeated)
    salted_hashes = anchors[starts] + starts.view(np.uint64)
    yield build_fragments(
        starts, counts, pa.nulls(len(starts), pa.binary()), salted_hashes
    )

    starts, counts = _find_true_runs(
        window_start_mask(bounds, length) & ~is_repeated, anchors
    )
    keys = arrays.mix64(anchors[starts])
    is_hot = np.searchsorted(hot_anchors, keys) < np.searchsorted(
        hot_anchors, keys, "right"
    )
    text = arrays.substrings(data, starts[~is_hot], counts[~is_hot] + length - 1)
    yield build_fragments(starts[~is_hot], counts[~is_hot], text, keys[~is_hot])

    # To avoid skew, bucket each distinct window of a hot anchor by its own hash.
    span_indices, window_offsets = arrays.explode_indices(counts[is_hot])
    starts, counts = starts[is_hot][span_indices] + window_offsets, np.ones_like(
        window_offsets
    )
    text = arrays.substrings(data, starts, counts * length)
    yield from _collapse_duplicate_windows(
        build_fragments(starts, counts, text, arrays.hash_strings(text))
    )


def _collapse_duplicate_windows(windows: pa.RecordBatch) -> list[pa.RecordBatch]:
    """Collapse a text's identical windows into one row, with their offsets in ``shifts``."""
    group_columns = [
        name for name in windows.schema.names if name not in ("start", "shifts")
    ]
    grouped = (
        pa.table(windows)
        .group_by(group_columns, use_threads=False)
        .aggregate([("start", "list")])
    )
    grouped = grouped.rename_columns({"start_list": "shifts"})
    grouped = grouped.append_column("start", [np.zeros(len(grouped), np.int32)])
    return grouped.select(windows.schema.names).to_batches()


def _merge_shards(
    batches: Iterable[pa.RecordBatch], length: int, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield the duplicate spans in one bucket. Input must be sorted by ``key`` and ``doc_id``."""
    seen_windows = MergedWindows(length)
    for block in arrays.rebatch_by_bytes(batches, _SHARDS_PER_BLOCK * shard_bytes):
        yield block.filter(block["text"].is_null()).drop_columns(
            ["text", "key", "bucket"]
        )
        # Sorting by document puts most equal windows in different shards, where matching them by
        # binary search is cheaper than extra prefix-doubling rounds in the suffix array.
        fragments = _drop_single_document_keys(
            block.filter(block["text"].is_valid())
        ).sort_by("doc_id")
        for shard in arrays.rebatch_by_bytes([fragments], shard_bytes):
            _, bounds = arrays.flatten_bytes(shard["text"])
            starts, counts = _find_true_runs(
                _flag_repeated_windows(shard, length, seen_windows)
            )
            shifts = shard["shifts"].take(np.searchsorted(bounds, starts, "right") - 1)
            yield _build_span_batch(shard, bounds, starts, counts, shifts=shifts)


def _drop_single_document_keys(fragments: pa.RecordBatch) -> pa.RecordBatch:
    """Drop keys found in only one document, except the first and last, which may span batches."""
    run_starts, sizes = arrays.find_runs(fragments["key"].to_numpy())
    doc_ids = fragments["doc_id"].to_numpy()
    keep_mask = doc_ids[run_starts] < doc_ids[run_starts + sizes - 1]
    keep_mask[:1] = keep_mask[-1:] = True
    return fragments.filter(np.repeat(keep_mask, sizes))


def _remove_spans(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for texts in arrays.rebatch_by_bytes(batches):
        data, bounds = arrays.flatten_bytes(texts["text"])
        rows, starts, sizes = _merge_spans(texts, bounds, length - 1)
        split_points = np.column_stack([starts, starts + sizes]).ravel()
        segment_lengths = np.diff(split_points, prepend=0, append=len(data))
        kept_bytes = data[
            np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        ]
        span_bounds = np.searchsorted(rows, np.arange(len(bounds)))
        spans = pa.StructArray.from_arrays(
            [(starts - bounds[rows]).astype(np.int32), sizes.astype(np.int32)],
            ["start", "length"],
        )
        yield pa.record_batch(
            {
                "doc_id": texts["doc_id"],
                "n_bytes": np.diff(bounds),
                "kept": arrays.binary_array(
                    kept_bytes, bounds - arrays.lengths_to_offsets(sizes)[span_bounds]
                ),
                "removed": arrays.list_array(spans, span_bounds),
            }
        )
