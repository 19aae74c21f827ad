"""Tests for language model scoring against reference unigram and context tree models."""

import math
import zlib
from collections import Counter, defaultdict
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql.functions import col, expr, lit

from headway.llm.jobs import language_model_scores
from headway.llm.lm_scoring import MAX_FREQUENT_BYTES, score_texts
from tests.compare import assert_same_rows
from tests.llm.documents import documents, read_sample_rows, tokenize_words


def compute_unigram_scores(rows):
    """Score (doc_id, text, is_training) rows with an add-one smoothed unigram model.

    Yield the ID, token count, in-vocabulary token count, total training token count and
    log10 probability for each row.
    """
    counts = Counter(
        t
        for _, text, is_training in rows
        if is_training
        for t in (*tokenize_words(text), None)
    )
    total_tokens = counts.total()
    for doc_id, text, _ in rows:
        frequencies = [counts[token] for token in (*tokenize_words(text), None)]
        score = sum(
            math.log10((count + 1) / (total_tokens + len(counts) + 1))
            for count in frequencies
        )
        yield doc_id, len(frequencies), sum(map(bool, frequencies)), total_tokens, score


def decisions(text, depth):
    """Yield (prefix, (context, bit)) for each bit of the normalized text.

    The prefix holds the earlier bits of the current byte. The context holds the previous
    ``depth`` bytes, most recent first.
    """
    data = ("\n" * depth + " ".join(tokenize_words(text)) + "\n").encode()
    for offset in range(depth, len(data)):
        bits = f"{data[offset]:08b}"
        for bit_index, bit in enumerate(bits):
            yield bits[:bit_index], (data[offset - depth : offset][::-1], bit)


def weighted_probability(events):
    """Return the exact context tree weighting (CTW) probability of a (context, bit) sequence."""
    kt_estimate = Fraction(1)
    bit_counts = Counter()
    children = defaultdict(list)
    for context, bit in events:
        kt_estimate *= Fraction(2 * bit_counts[bit] + 1, 2 * bit_counts.total() + 2)
        bit_counts[bit] += 1
        if context:
            children[context[0]].append((context[1:], bit))
    if not children:
        return kt_estimate
    return (kt_estimate + math.prod(map(weighted_probability, children.values()))) / 2


def compute_context_tree_score(text, training_texts, depth):
    trees = defaultdict(list)
    for prefix, event in (
        pair
        for training_text in training_texts
        for pair in decisions(training_text, depth)
    ):
        trees[prefix].append(event)
    return sum(
        math.log10(
            weighted_probability([*trees[prefix], event])
            / weighted_probability(trees[prefix])
        )
        for prefix, event in decisions(text, depth)
    )


@pytest.mark.parametrize(("depth", "n_frequent"), [(3, 5), (1, 1000)])
def test_scores_match_reference_on_edge_case_rows(spark, depth, n_frequent):
    rows = [
        *[
            (1, "the cat The\tCAT", True),
            (2, " the hat ", True),
            (2, " the hat ", True),
        ],
        *[
            (3, None, True),
            (None, "é cat", True),
            (4, "É the bat", False),
            (5, "", None),
        ],
        (6, "\0\n", False),
    ]
    training_texts = [text for _, text, is_training in rows if is_training]
    expected = [
        (*unigram, compute_context_tree_score(text, training_texts, depth))
        for unigram, (_, text, _) in zip(
            compute_unigram_scores(rows), rows, strict=True
        )
    ]
    docs = documents(spark, rows, "learn BOOLEAN")
    scored = score_texts(docs, col("learn"), depth, n_frequent)
    assert_same_rows(scored.drop("training", "bits_per_byte"), expected, tolerance=1e-7)


def test_long_text_bits_per_byte_matches_source_entropy(spark):
    # Each "a" is followed by one of two equally likely letters, so entropy is 0.5 bits per byte.
    rng = Random(0)
    rows = [(n, "".join(rng.choices(["ab", "ac"], k=2_500_000 // n))) for n in (1, 100)]
    scored = score_texts(documents(spark, rows), expr("doc_id = 1"), depth=2).collect()
    assert [row.bits_per_byte for row in scored] == pytest.approx([0.5, 0.5], abs=0.002)


def test_long_words_are_scored_untruncated_but_not_broadcast(spark, monkeypatch):
    broadcast_keys = []
    original_broadcast = spark.sparkContext.broadcast

    def record_broadcast(table):
        broadcast_keys.extend(table["key"].to_pylist())
        return original_broadcast(table)

    monkeypatch.setattr(spark.sparkContext, "broadcast", record_broadcast)
    long_word = "é" * MAX_FREQUENT_BYTES
    rows = [
        (1, f"{long_word} a {long_word}", True),
        (2, f"{long_word} {long_word}s", False),
    ]
    scored = score_texts(documents(spark, rows, "learn BOOLEAN"), col("learn"), depth=0)

    assert_same_rows(
        [(row[0], *row[2:6]) for row in scored.collect()], compute_unigram_scores(rows)
    )
    assert "a" in broadcast_keys and long_word not in broadcast_keys


def test_empty_training_set_and_empty_input(spark):
    untrained = score_texts(documents(spark, [(1, "a b")]), lit(False), depth=1).first()
    assert untrained == (
        1,
        False,
        3,
        0,
        0,
        0,
        pytest.approx(-32 * math.log10(2)),
        pytest.approx(8),
    )
    assert score_texts(documents(spark, []), lit(True), depth=0).collect() == []


def test_sample_corpus_scores_and_holdout_split(spark, sample_dir):
    rows = [
        (doc_id, text, zlib.crc32(str(doc_id).encode()) % 7 != 2)
        for doc_id, text in read_sample_rows(sample_dir, "documents", "doc_id", "text")
    ]
    scored = language_model_scores(spark, sample_dir).collect()

    assert_same_rows(
        [(row[0], *row[2:6]) for row in scored], compute_unigram_scores(rows)
    )
    assert {row.doc_id for row in scored if row.held_out} == {
        r[0] for r in rows if not r[2]
    }
    held_out_scores = sorted(row.bits_per_byte for row in scored if row.held_out)
    assert held_out_scores[len(held_out_scores) // 2] < 2.5
