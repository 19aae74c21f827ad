"""Vectorised text operations within a task: batching, word splitting and hashing.

Variable-length lists are stored flat with ``offsets``: list ``i`` is ``offsets[i]:offsets[i + 1]``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays use tens of bytes per byte of text, so tasks process text in small batches.
BATCH_BYTES = 1 << 19

# The multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def explode_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given list lengths, return each element's parent list index and position in that list."""
    parent_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        parent_indices,
        np.arange(len(parent_indices)) - lengths_to_offsets(lengths)[parent_indices],
    )


def sums(values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64) -> np.ndarray:
    """Return the sum of each list, or 0 for an empty list."""
    totals = np.zeros(len(offsets) - 1, dtype)
    non_empty = offsets[1:] > offsets[:-1]
    totals[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return totals


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive rows equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the texts and their offsets. Nulls are treated as empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. The inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def substrings(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = lengths_to_offsets(lengths)
    byte_indices = np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
    return binary_array(data[byte_indices], offsets)


def list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def slice_by_bytes(texts: pa.Array, n_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Return consecutive row slices, each of at most ``n_bytes`` excluding its last text."""
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy() + 1
    starts, _ = find_runs(lengths_to_offsets(lengths)[:-1] // n_bytes)
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(texts)]))


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], n_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split and merge batches to about ``n_bytes`` of ``text`` each, preserving row order."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], n_bytes):
            buffer.append(batch[row_slice])
            buffered_bytes += buffer[-1]["text"].nbytes
            if 2 * buffered_bytes >= n_bytes:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words and per-text offsets."""
    trimmed = pc.ascii_trim_whitespace(texts)
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return words.flatten(), lengths_to_offsets(
        pc.fill_null(pc.list_value_length(words), 0).to_numpy()
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the zero-padded little-endian uint64 at each byte offset, including the end offset."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each input bit affects all output bits."""
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each full string, deterministic across processes."""
    data, offsets = flatten_bytes(strings)
    n_blocks = np.diff(offsets) // 8 + 1
    string_indices, block_indices = explode_indices(n_blocks)
    starts = offsets[string_indices] + 8 * block_indices
    remaining_bytes = offsets[1:][string_indices] - starts
    blocks = (
        sliding_uint64(data)[starts] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    )
    hashes = mix64(mix64(blocks) + (remaining_bytes.view(np.uint64) + 1) * _GOLDEN)
    return sums(hashes, lengths_to_offsets(n_blocks), np.uint64)


def hash_windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash each sliding window of ``length`` consecutive hashes."""
    n_windows = max(len(hashes) - length + 1, 0)
    combined = np.zeros(n_windows, np.uint64)
    for shift in range(length):
        combined *= _GOLDEN
        combined += hashes[shift : shift + n_windows]
    return mix64(combined)
