"""Build suffix arrays for text shards and merge their sorted windows.

Larsson and Sadakane, "Faster suffix sorting", 2007. Kasai et al., "Linear-time
longest-common-prefix computation in suffix arrays and its applications", 2001.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from headway.llm.arrays import sliding_uint64, find_runs

# Two ranks and a position are packed into one 64-bit sort key, which limits the shard size.
_POSITION_BITS = 21
MAX_SHARD_BYTES = (1 << _POSITION_BITS) - 1
_INITIAL_DEPTH = 5


def build_suffix_array(data: np.ndarray, depth: int = MAX_SHARD_BYTES) -> np.ndarray:
    """Return the suffix offsets of ``data``, sorted by at least the first ``depth`` bytes.

    Uses prefix doubling. A suffix's rank is the end index of the group that shares its current
    prefix. Each round sorts only the groups that still have ties, by the rank of the suffix that
    follows that prefix, which doubles the sorted prefix length.
    """
    if len(data) > MAX_SHARD_BYTES:
        raise ValueError(f"a shard holds at most {MAX_SHARD_BYTES} bytes")
    suffix_array = np.arange(len(data))
    ranks = np.zeros(len(data) + 1, np.uint64)
    unsorted = suffixes = np.arange(len(data))
    # Include the length so that a short suffix sorts before one that continues with zero bytes.
    lengths = np.minimum(len(data) - suffixes, _INITIAL_DEPTH).view(np.uint64)
    keys = (
        sliding_uint64(data)[:-1].view(">u8") >> 8 * (8 - _INITIAL_DEPTH) << 3 | lengths
    )
    prefix_length = _INITIAL_DEPTH
    while len(unsorted):
        packed = np.sort(keys << _POSITION_BITS | suffixes.view(np.uint64))
        suffix_array[unsorted] = suffixes = (packed & MAX_SHARD_BYTES).view(np.int64)
        if prefix_length >= depth:
            break
        starts, sizes = find_runs(packed >> _POSITION_BITS)
        group_ends = np.repeat(unsorted[starts] + sizes, sizes).view(np.uint64)
        ranks[suffixes] = group_ends
        tied = np.flatnonzero(np.repeat(sizes > 1, sizes))
        unsorted = unsorted[tied]
        suffixes = suffixes[tied]
        keys = group_ends[tied] << _POSITION_BITS | ranks[suffixes + prefix_length]
        prefix_length *= 2
    return suffix_array


def build_lcp_array(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return each suffix's longest common prefix (LCP) length with its predecessor; 0 if none.

    Uses Kasai's algorithm, in text order: dropping the first byte of two adjacent suffixes reduces
    their LCP by one. If they remain adjacent, that value is exact, so bytes are compared only where
    the predecessor changes, vectorised over all such positions.
    """
    size = len(data)
    predecessors = np.full(size, size)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    is_reducible = np.zeros(size, bool)
    is_reducible[1:] = (np.diff(predecessors) == 1) & (
        data[:-1] == data.take(predecessors[:-1], mode="clip")
    )
    irreducible = np.flatnonzero(~is_reducible)
    match_ends = irreducible + _match_lengths(
        data, irreducible, predecessors[irreducible]
    )
    return (
        np.repeat(match_ends, np.diff(irreducible, append=size))[suffix_array]
        - suffix_array
    )


def _match_lengths(
    data: np.ndarray, left_starts: np.ndarray, right_starts: np.ndarray
) -> np.ndarray:
    """Return each suffix pair's LCP length, comparing 8 bytes per step, or more when few remain."""
    blocks = np.ascontiguousarray(sliding_uint64(data))
    max_lengths = len(data) - np.maximum(left_starts, right_starts)
    lengths = _count_matching_bytes(blocks[left_starts] ^ blocks[right_starts]).astype(
        np.int64
    )
    active = np.flatnonzero(lengths == 8)
    while len(active):
        n_blocks = 1 + 4096 // len(active)
        offsets = lengths[active] + 8 * np.arange(n_blocks)[:, None]
        left, right = (
            blocks.take(starts[active] + offsets, mode="clip")
            for starts in (left_starts, right_starts)
        )
        n_matching = _count_matching_bytes(left ^ right)
        scan_ends = offsets[-1] + 8
        lengths[active] = matched = np.where(
            n_matching < 8, offsets + n_matching, scan_ends
        ).min(axis=0)
        active = active[(matched == scan_ends) & (scan_ends < max_lengths[active])]
    return np.minimum(lengths, max_lengths)


def _count_matching_bytes(xor_bits: np.ndarray) -> np.ndarray:
    return np.bitwise_count((xor_bits - 1) & ~xor_bits) >> 3


def window_start_mask(bounds: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the byte offsets where a window of ``length`` bytes fits within one text."""
    sizes = np.diff(bounds)
    n_windows = np.maximum(sizes - length + 1, 0)
    run_lengths = np.column_stack([n_windows, sizes - n_windows]).ravel()
    return np.repeat(np.tile([True, False], len(sizes)), run_lengths)


class Windows(NamedTuple):
    """A shard's fixed-length windows, sorted and grouped by content."""

    starts: np.ndarray
    groups: np.ndarray
    sizes: np.ndarray


def sort_windows(data: np.ndarray, bounds: np.ndarray, length: int) -> Windows:
    """Sort and group the windows of ``length`` bytes that lie within one text of a shard."""
    suffix_array = build_suffix_array(data, length)
    group_ids = np.cumsum(build_lcp_array(data, suffix_array) < length)
    valid_indices = np.flatnonzero(window_start_mask(bounds, length)[suffix_array])
    return Windows(suffix_array[valid_indices], *find_runs(group_ids[valid_indices]))


class MergedWindows:
    """Sorted index of the distinct windows merged so far and the first document id of each."""

    def __init__(self, length: int) -> None:
        self._windows = np.empty(0, f"S{length}")
        self._owners = np.empty(0, np.int64)

    def merge(
        self, data: np.ndarray, starts: np.ndarray, doc_ids: np.ndarray
    ) -> np.ndarray:
        """Insert sorted, distinct windows by binary search; return their first document ids."""
        dtype = self._windows.dtype
        windows = np.ndarray(len(data) - dtype.itemsize + 1, dtype, data, strides=1)[
            starts
        ]
        positions = np.searchsorted(self._windows, windows)
        exists = positions < len(self._windows)
        exists[exists] = self._windows[positions[exists]] == windows[exists]
        first_doc_ids = doc_ids.copy()
        first_doc_ids[exists] = self._owners[positions[exists]]
        self._windows = np.insert(self._windows, positions[~exists], windows[~exists])
        self._owners = np.insert(self._owners, positions[~exists], doc_ids[~exists])
        return first_doc_ids
