"""Tests for source mixing: target sizes, proportional interleaving and determinism."""

from collections import Counter
from random import Random

import pytest

from headway.llm.jobs import source_mix
from headway.llm.mixing import SourceMixture
from tests.compare import assert_same_rows
from tests.llm.documents import documents, read_sample_rows, tokenize_words


def make_corpus_df(spark, rows):
    return documents(spark, rows, "source STRING")


def test_redistributes_unused_share_of_exhausted_source(spark):
    # With sources in code point order, the weights are 1, 2, 3 and 1. "b" is capped at 3 x 10 words.
    n_documents = {"Z": 30, "a": 40, "b": 1, None: 32}
    sources = [source for source, n in n_documents.items() for _ in range(n)]
    rows = [(doc_id, "word " * 10, source) for doc_id, source in enumerate(sources)]

    allocations = SourceMixture(make_corpus_df(spark, rows), (1, 2, 3)).taken()

    assert_same_rows(
        allocations.groupBy("source", "source_size", "target").sum("taken"),
        [
            ("Z", 300, 250, 250),
            ("a", 400, 500, 500),
            ("b", 10, 30, 30),
            (None, 320, 250, 250),
        ],
    )


def test_every_prefix_matches_source_weights_regardless_of_input_order(spark):
    rng = Random(0)
    rows = [(n, "w " * rng.randint(1, 9), rng.choice("aaabcd")) for n in range(600)]
    weights = {"a": 0.2, "b": 0.5, "c": 0.3}

    mixes = [
        SourceMixture(make_corpus_df(spark, r), weights, share=0.8).documents()
        for r in (rows, rows[::-1])
    ]

    assert_same_rows(*mixes)
    word_counts, pass_counts = Counter(), Counter()
    for row in sorted(mixes[0].collect(), key=lambda row: row.mix_offset):
        assert (
            row.mix_offset == word_counts.total()
            and row.mix_pass == pass_counts[row.doc_id]
        )
        word_counts[row.source] += len(tokenize_words(row.text))
        pass_counts[row.doc_id] += 1
        assert all(
            abs(word_counts[source] - weights[source] * word_counts.total()) <= 9
            for source in weights
        )
    assert (
        0
        <= 0.8 * sum(len(tokenize_words(row[1])) for row in rows) - word_counts.total()
        < 9
    )
    assert "d" not in word_counts and max(pass_counts.values()) == 3


def test_edge_case_rows(spark):
    long_text = "w " * 500_000
    rows = [
        (1, None, "a"),
        (2, " ", "b"),
        (3, "x\ty", "a"),
        (3, "x\ty", "a"),
        (None, "z", "a"),
    ]
    mix = SourceMixture(make_corpus_df(spark, [*rows, (4, long_text, "a")]), (1,))

    expected_sizes = [
        (1, 0, 0),
        (2, 0, 0),
        (3, 2, 2),
        (3, 2, 2),
        (None, 1, 1),
        (4, 500_000, 500_000),
    ]
    assert_same_rows(mix.taken().select("doc_id", "size", "taken"), expected_sizes)
    expected_texts = [(3, "x\ty"), (3, "x\ty"), (None, "z"), (4, long_text)]
    assert_same_rows(mix.documents().select("doc_id", "text"), expected_texts)


def test_empty_input(spark):
    mix = SourceMixture(make_corpus_df(spark, []), (1, 2))
    assert mix.taken().collect() == mix.documents().collect() == []


def test_sample_corpus_meets_source_targets(spark, sample_dir):
    mix = source_mix(spark, sample_dir).toPandas()
    texts = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    source_stats = mix.groupby("source").agg(
        {"target": "max", "taken": "sum", "size": "max"}
    )

    assert mix.set_index("doc_id")["size"].to_dict() == {
        k: len(tokenize_words(t)) for k, t in texts
    }
    assert source_stats.target.sum() == pytest.approx(mix["size"].sum())
    assert (
        (source_stats.taken - source_stats.target).abs() < source_stats["size"]
    ).all()
    assert (mix.taken <= 3 * mix["size"]).all()


def test_splits_words_on_ascii_whitespace_only(spark):
    texts = [
        None,
        "",
        " \t\n",
        "w",
        "\n a\x0bb\x0cc\r\n",
        "a\xa0b\u2028 \x85 \U0001f600",
        "w " * 9999,
    ]
    rows = [(doc_id, text, "a") for doc_id, text in enumerate(texts)]

    sizes = (
        SourceMixture(make_corpus_df(spark, rows), (1,))
        .taken()
        .select("doc_id", "size")
    )

    assert_same_rows(sizes, list(enumerate([0, 0, 0, 1, 3, 3, 9999])))
