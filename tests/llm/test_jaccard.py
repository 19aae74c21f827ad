"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest

from headway.llm import repeated_keys, sql
from headway.llm.jaccard import JaccardJoin, drop_near_copies
from headway.llm.jobs import near_copies
from tests.compare import assert_same_rows
from tests.llm.documents import (
    documents,
    generate_random_text,
    query_documents,
    tokenize_words,
)


def make_shingles(text, n_words):
    words = tokenize_words(text)
    starts = range(max(len(words) - n_words + 1, 1) if words else 0)
    return frozenset(tuple(words[start : start + n_words]) for start in starts)


def brute_force_similar_pairs(shingle_sets, threshold_percent):
    for (left_id, a), (right_id, b) in combinations(sorted(shingle_sets.items()), 2):
        if a and 100 * len(a & b) >= threshold_percent * len(a | b):
            yield left_id, right_id, len(a & b), len(a | b)


def generate_near_duplicates(rng):
    """Generate near-duplicate clusters by replacing, inserting or deleting words in earlier texts."""
    texts = []
    for n_words in (3, 6, 9, 14, 25, 40, 60, 60, 90, 200):
        cluster = [generate_random_text(rng, n_words).split()]
        for _ in range(24):
            words = list(rng.choice(cluster))
            pos = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
            words[pos : pos + rng.randrange(3)] = generate_random_text(
                rng, rng.randrange(3)
            ).split()
            cluster.append(words)
        texts += map(" ".join, cluster)
    return list(zip(rng.sample(range(1000), len(texts)), texts, strict=True))


@pytest.mark.parametrize(("n_words", "percent"), [(5, 80), (2, 65)])
def test_pairs_and_components_match_brute_force(spark, n_words, percent):
    rows = generate_near_duplicates(Random(percent))
    shingle_sets = {doc_id: make_shingles(text, n_words) for doc_id, text in rows}
    component_ids = {doc_id: doc_id for doc_id in shingle_sets}
    for left_id, right_id, *_ in brute_force_similar_pairs(shingle_sets, percent):
        low, high = sorted((component_ids[left_id], component_ids[right_id]))
        component_ids = {
            key: low if value == high else value for key, value in component_ids.items()
        }
    canonical_ids = {
        shingles: doc_id
        for doc_id, shingles in sorted(shingle_sets.items(), reverse=True)
    }

    join = JaccardJoin(documents(spark, rows), n_words, percent)

    assert_same_rows(
        join.components(),
        [(key, len(shingle_sets[key]), component_ids[key]) for key in shingle_sets],
    )
    assert_same_rows(
        [(*sorted(pair[:2]), *pair[2:]) for pair in join.pairs().collect()],
        brute_force_similar_pairs(
            {doc_id: shingles for shingles, doc_id in canonical_ids.items()}, percent
        ),
    )


def test_edge_case_rows(spark):
    long_text = generate_random_text(Random(0), 60_000)
    nine_words = "a b c d e f g h i"
    rows = [
        *[
            (1, None),
            (2, ""),
            (3, " \n"),
            (4, "Two\tWORDS"),
            (5, " two words "),
            (6, "two"),
        ],
        *[
            (7, "É"),
            (8, "é"),
            (9, nine_words),
            (9, nine_words),
            (10, nine_words[:-2]),
            (11, nine_words[2:-2]),
        ],
        *[(None, nine_words), (12, long_text), (13, f"{long_text} more")],
    ]
    docs = documents(spark, rows)
    assert_same_rows(
        JaccardJoin(docs).components(),
        [
            *[(1, 0, 1), (2, 0, 2), (3, 0, 3), (4, 1, 4), (5, 1, 4), (6, 1, 6)],
            *[
                (7, 1, 7),
                (8, 1, 8),
                (9, 5, 9),
                (9, 5, 9),
                (10, 4, 9),
                (11, 3, 11),
                (None, 5, None),
            ],
            *[(12, 59_996, 12), (13, 59_997, 12)],
        ],
    )
    assert_same_rows(
        drop_near_copies(docs), docs.filter("(doc_id IN (5, 10, 13)) IS NOT TRUE")
    )


def test_large_near_duplicate_cluster_avoids_all_pairs_verification(spark, monkeypatch):
    rng = Random(0)
    candidate_counts = []
    original_verify = JaccardJoin._verified
    base_text = generate_random_text(rng, 100)
    rows = [
        (doc_id, f"{base_text} {generate_random_text(rng, 2)}")
        for doc_id in range(2000)
    ]

    def count_and_verify(join, candidates):
        candidate_counts.append(candidates.count())
        return original_verify(join, candidates)

    monkeypatch.setattr(JaccardJoin, "_verified", count_and_verify)
    components = JaccardJoin(documents(spark, rows)).components()

    assert components.select("component_id").distinct().collect() == [(0,)]
    assert sum(candidate_counts) < 30 * len(rows)


def test_finds_repeated_keys_within_and_across_batches(spark, monkeypatch):
    monkeypatch.setattr(repeated_keys, "KEYS_PER_STEP", 50)
    monkeypatch.setattr(repeated_keys, "KEYS_PER_BUCKET", 20)
    df = spark.range(0, 3000, 1, 5).selectExpr(
        "xxhash64(if(id % 3 = 0, -1, pmod(hash(id), 4000))) AS key", "id AS doc_id"
    )

    def split_batches(batches):
        return (
            batch.slice(start, 25)
            for batch in batches
            for start in range(0, len(batch), 25)
        )

    result = repeated_keys.find_repeated_keys(
        df, split_batches, "key BIGINT, doc_id BIGINT", 400
    )
    counts = Counter(row.key for row in df.collect())
    assert_same_rows(result, [row for row in df.collect() if counts[row.key] > 1])


def test_empty_input(spark):
    assert JaccardJoin(documents(spark, [])).components().collect() == []


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        near_copies(spark, sample_dir),
        query_documents(sample_dir, sql.NEAR_DUPLICATES_SQL),
    )
