"""Document-level features that distinguish prose from lists, all-caps text, noise and repetition.

All features are language-independent. Ratios get an arcsine square root transform and counts a log
transform, to bring both closer to the normal distributions that discriminant analysis assumes.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from headway.llm import arrays
from headway.llm.memory import release_memory

# ASCII character classes to compute ratios for. Non-ASCII bytes count as lower-case letters.
_BYTE_KINDS = {
    "upper_case": string.ascii_uppercase,
    "digits": string.digits,
    "punctuation": ".,;:?'\"()-",
    "symbols": "!#$%&*+/<=>@[\\]^_`{|}~",
    "line_breaks": "\n",
}

# Smoothing: add these pseudocounts of plain prose to every text. Otherwise a single comma or
# doubled word would make a very short text an outlier.
_PLAIN_WORDS, _PLAIN_BYTES = 20, 120

STATISTICS = (
    *_BYTE_KINDS,
    "repeated_words",
    "commonest_word",
    "repeated_triples",
    "doubled_words",
    "words_ending_in_symbols",
    "n_words",
    "word_length",
)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``STATISTICS`` per text, treating nulls as empty strings."""
    batch_stats = [
        _compute_batch_statistics(texts[batch_slice])
        for batch_slice in arrays.slice_by_bytes(texts)
    ]
    release_memory()
    return np.concatenate([np.empty((0, len(STATISTICS))), *batch_stats])


def _compute_batch_statistics(texts: pa.Array) -> np.ndarray:
    data, byte_bounds = arrays.flatten_bytes(texts)
    n_bytes = np.diff(byte_bounds)
    kind_lookup = np.zeros(256, np.uint8)
    for kind, characters in enumerate(_BYTE_KINDS.values(), 1):
        kind_lookup[list(characters.encode())] = kind
    kinds = kind_lookup.take(data)
    byte_counts = [
        np.diff(np.searchsorted(np.flatnonzero(kinds == kind + 1), byte_bounds))
        for kind in range(len(_BYTE_KINDS))
    ]

    words, bounds = arrays.split_words(texts)
    n_words = np.diff(bounds)
    text_indices = np.repeat(np.arange(len(texts)), n_words)
    hashes = arrays.hash_strings(words)
    is_valid_trigram = text_indices[2:] == text_indices[:-2]
    trigrams = arrays.hash_windows(hashes, 3)[is_valid_trigram]
    repeats_previous = (hashes[1:] == hashes[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )
    word_bytes, word_bounds = arrays.flatten_bytes(words)
    last_bytes = word_bytes[word_bounds[1:] - 1]
    word_counts = [
        *_count_repeats(hashes, text_indices, len(texts)),
        _count_repeats(trigrams, text_indices[2:][is_valid_trigram], len(texts))[0],
        np.bincount(text_indices[1:][repeats_previous], minlength=len(texts)),
        arrays.sums(np.isin(last_bytes, list(_BYTE_KINDS["symbols"].encode())), bounds),
    ]

    n_bytes = n_bytes + _PLAIN_BYTES
    n_words = n_words + _PLAIN_WORDS
    ratios = np.vstack([byte_counts / n_bytes, word_counts / n_words])
    return np.vstack(
        [np.arcsin(np.sqrt(ratios)), np.log([n_words, n_bytes / n_words])]
    ).T


def _count_repeats(
    hashes: np.ndarray, text_indices: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count duplicate occurrences per text, both in total and for its most frequent item."""
    starts, lengths = arrays.find_runs(
        np.sort(text_indices.view(np.uint64) << 44 | hashes >> 20)
    )
    bounds = np.searchsorted(text_indices[starts], np.arange(n_texts + 1))
    max_repeats = np.zeros(n_texts, np.int64)
    np.maximum.at(max_repeats, text_indices[starts], lengths - 1)
    return arrays.sums(lengths - 1, bounds), max_repeats
