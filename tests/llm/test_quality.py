"""Tests for the quality classifier against a dense NumPy reference and held-out labels."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from headway.llm.jobs import quality_scores
from headway.llm.quality import fit_quality
from headway.llm.text_statistics import STATISTICS, text_statistics
from headway.sources.small import create_small_df
from tests.compare import assert_same_rows
from tests.llm.documents import documents, generate_random_text, read_sample_rows


def make_labels_df(spark, rows):
    return create_small_df(spark, rows, "doc_id BIGINT, quality INT")


def generate_examples(n):
    """Yield synthetic (doc_id, text, quality) rows.

    Every third text is low quality, alternating between all caps and a single repeated word.
    """
    rng = Random(0)
    for doc_id in range(n):
        text = generate_random_text(rng, rng.randrange(30, 200))
        low_quality_text = (
            text.upper().replace(" ", "!! ")
            if doc_id % 2
            else f"{text[:5]} " * len(text)
        )
        yield (doc_id, text, 1) if doc_id % 3 else (doc_id, low_quality_text, 0)


def test_text_statistics_match_hand_computed_values():
    empty_stats, stats, null_stats = text_statistics(
        pa.array(["", "a a a a\nB, 1!", None])
    )
    raw_stats = [*np.sin(stats[:-2]) ** 2, *np.exp(stats[-2:])]
    assert dict(zip(STATISTICS, raw_stats, strict=True)) == pytest.approx(
        dict.fromkeys(
            ["upper_case", "digits", "punctuation", "symbols", "line_breaks"], 1 / 133
        )
        | dict.fromkeys(["repeated_words", "commonest_word", "doubled_words"], 3 / 26)
        | dict.fromkeys(["repeated_triples", "words_ending_in_symbols"], 1 / 26)
        | {"n_words": 26, "word_length": 133 / 26}
    )
    assert (empty_stats == null_stats).all() and not empty_stats[:-2].any()


def test_model_matches_dense_reference_fit(spark):
    ids, texts, quality = map(np.array, zip(*generate_examples(60), strict=True))
    labels = list(zip(ids.tolist(), quality.tolist(), strict=True))
    labels += [(0, 0), (1, None), (None, 1), (2, 7)]
    docs = documents(spark, zip(ids.tolist(), texts.tolist(), strict=True))

    model = fit_quality(
        docs, make_labels_df(spark, labels), pooling=0.25, shrinkage=0.5
    )

    features = text_statistics(pa.array(texts))
    class_covs = [np.cov(features[quality == label].T, bias=True) for label in (0, 1)]
    pooled_cov = (class_covs[0] + 2 * class_covs[1]) / 3
    diagonal_cov = np.diag(np.maximum(features.var(axis=0), 0.01))
    for label, gaussian in enumerate((model.poor, model.good)):
        covariance = (
            0.5 * (0.75 * class_covs[label] + 0.25 * pooled_cov) + 0.5 * diagonal_cov
        )
        centered = features - features[quality == label].mean(axis=0)
        mahalanobis_sq = (centered * np.linalg.solve(covariance, centered.T).T).sum(
            axis=1
        )
        expected = -(mahalanobis_sq + np.linalg.slogdet(covariance)[1]) / 2
        np.testing.assert_allclose(gaussian.log_density(features), expected, atol=1e-8)


def test_edge_case_rows_are_scored_and_filtered(spark):
    rows = list(generate_examples(60))
    high_quality = [
        (None, generate_random_text(Random(1), 80)),
        *[(61, generate_random_text(Random(2), 80))] * 2,
    ]
    edge_cases = [(62, None), (63, ""), (64, "spam " * 400_000), *high_quality]
    docs = documents(spark, [*(row[:2] for row in rows), *edge_cases])

    model = fit_quality(docs, make_labels_df(spark, [(row[0], row[2]) for row in rows]))

    scores = dict(docs.select("doc_id", model.score()).collect())
    assert (
        all(0 <= score <= 1 for score in scores.values()) and scores[62] == scores[63]
    )
    filtered_docs = model.keep_good(docs).filter("length(text) > 0")
    assert_same_rows(
        filtered_docs,
        documents(spark, [*(row[:2] for row in rows if row[2]), *high_quality]),
    )


@pytest.mark.parametrize(("known", "score"), [([], 1 / 2), ([(1, 1), (2, 1)], 3 / 4)])
def test_score_falls_back_to_prior_when_a_class_is_missing(spark, known, score):
    docs = documents(spark, [(1, "a"), (2, None)])
    model = fit_quality(docs, make_labels_df(spark, known))
    assert_same_rows(docs.select(model.score()), [(score,)] * 2)
    assert model.keep_good(documents(spark, [])).collect() == []


def test_accuracy_on_held_out_labels(spark, sample_dir):
    labels = dict(read_sample_rows(sample_dir, "labels", "doc_id", "quality"))
    scored = quality_scores(spark, sample_dir).collect()
    is_correct = [
        r.predicted == labels[r.doc_id]
        for r in scored
        if r.held_out and r.doc_id in labels
    ]
    assert len(scored) == len(read_sample_rows(sample_dir, "documents", "doc_id"))
    assert len(is_correct) > 50 and np.mean(is_correct) >= 0.97
