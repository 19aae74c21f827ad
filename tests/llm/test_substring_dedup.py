"""Tests for suffix arrays and substring deduplication against brute-force references."""

import hashlib
import os
import re
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from headway.llm.jobs import repeated_passages
from headway.llm.substring_dedup import remove_repeated_passages
from headway.llm.suffix_arrays import build_lcp_array, build_suffix_array
from tests.compare import assert_same_rows
from tests.llm.documents import documents, generate_random_text, read_sample_rows

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 9, b"\0" * 11])
).map(b"".join)


def brute_force_dedup(rows, length):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_id_by_window = {}
    for doc_id, data in sorted(row for row in texts if row[0] is not None):
        for start in range(len(data) - length + 1):
            min_id_by_window.setdefault(data[start : start + length], doc_id)
    for doc_id, data in texts:
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1 if doc_id is not None else 0):
            if min_id_by_window[data[start : start + length]] < doc_id:
                duplicate_mask[start : start + length] = b"x" * length
        deduped = bytes(
            byte
            for byte, is_duplicate in zip(data, duplicate_mask, strict=True)
            if not is_duplicate
        )
        yield doc_id, len(data), deduped, [
            (m.start(), len(m[0])) for m in re.finditer(b"x+", duplicate_mask)
        ]


@given(REPETITIVE_BYTES, st.sampled_from([7, 10_000]))
@settings(database=None, deadline=None, derandomize=True, max_examples=300)
def test_suffix_and_lcp_arrays_match_brute_force(text, depth):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data, depth)
    suffixes = [text[start:] for start in suffix_array]

    assert sorted(suffix_array) == list(range(len(text)))
    assert [s[:depth] for s in suffixes] == sorted(s[:depth] for s in suffixes)
    common_prefixes = map(
        os.path.commonprefix, zip([b"", *suffixes], suffixes, strict=False)
    )
    assert build_lcp_array(data, suffix_array).tolist() == list(
        map(len, common_prefixes)
    )


@pytest.mark.parametrize(("length", "shard_bytes"), [(50, 400), (8, 64), (50, 1 << 18)])
def test_removes_overlapping_passages_across_shards(spark, length, shard_bytes):
    rng = Random(length)
    source = generate_random_text(rng, 400) + "é€😀\0" * 30
    common_line = generate_random_text(rng, 9)

    def generate_overlapping_text():
        starts = (rng.randrange(len(source)) for _ in range(rng.randrange(5)))
        parts = [source[start : start + rng.randrange(140)] for start in starts]
        return generate_random_text(rng, 6).join(
            [*parts, common_line, generate_random_text(rng, 6)]
        )

    rows = [
        (doc_id, generate_overlapping_text())
        for doc_id in rng.sample(range(-100, 900), 150)
    ]
    result = remove_repeated_passages(documents(spark, rows), length, shard_bytes)
    assert_same_rows(result, brute_force_dedup(rows, length))


def test_edge_case_rows(spark):
    passage = generate_random_text(Random(0), 20)[:50]
    other_text = generate_random_text(Random(1), 20)
    long_text = generate_random_text(Random(2), 100_000)
    rows = [
        *[
            (1, passage[:30]),
            (2, passage[30:]),
            (3, f"{passage} {passage}"),
            (4, passage[:49]),
            (5, passage),
        ],
        *[
            (6, None),
            (7, ""),
            (None, passage),
            (None, other_text),
            (8, other_text),
            (8, other_text),
            (8, passage),
        ],
        *[
            (9, long_text),
            (10, f"<{long_text}>"),
            (11, "a" * 9000),
            (12, "b" + "a" * 50),
        ],
    ]
    result = remove_repeated_passages(documents(spark, rows)).collect()

    assert_same_rows(result, brute_force_dedup(rows, 50))
    assert {row.doc_id: row.kept for row in result if row.removed} == {
        5: b"",
        8: b"",
        10: b"<>",
        12: b"b",
    }


def test_finds_duplicate_windows_with_skewed_anchor(spark):
    rng = Random(0)
    prefix = generate_random_text(rng, 9)[:46]
    suffixes = [generate_random_text(rng, 2) for _ in range(150)]
    rows = [(doc_id, prefix + rng.choice(suffixes)) for doc_id in range(300)]
    # Add synthetic spam with only a few distinct windows, each repeated many times.
    rows += [
        (-doc_id, "the " * rng.randrange(12, 40) + ".") for doc_id in range(1, 400)
    ]
    result = remove_repeated_passages(documents(spark, rows), shard_bytes=200)
    assert_same_rows(result, brute_force_dedup(rows, 50))


def test_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, n_bytes, deduped, spans in brute_force_dedup(rows, 50)
    ]
    assert_same_rows(repeated_passages(spark, sample_dir), expected)
