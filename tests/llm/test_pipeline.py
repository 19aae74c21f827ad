"""Tests for the corpus pipeline stages, using synthetic documents with injected defects."""

from random import Random

import corpus_pipeline
from headway.sources.scratch import stage
from headway.sources.small import create_small_df
from tests.compare import assert_same_rows
from tests.llm.documents import documents, generate_random_text


def write_tables(spark, input_dir, docs, labels, items):
    docs.write.parquet(f"{input_dir}/documents.parquet")
    labels_df = create_small_df(spark, labels, "doc_id BIGINT, quality INT")
    labels_df.write.parquet(f"{input_dir}/labels.parquet")
    benchmark_df = create_small_df(spark, items, "item_id BIGINT, text STRING")
    benchmark_df.write.parquet(f"{input_dir}/benchmark.parquet")
    return str(input_dir)


def test_each_stage_removes_only_its_target_rows(spark, tmp_path):
    rng = Random(0)
    question = generate_random_text(rng, 20)
    clean = [
        (n, generate_random_text(rng, rng.randrange(60, 160)), "ab"[n % 2])
        for n in range(40)
    ]
    clean += [
        (40, None, "a"),
        (None, generate_random_text(rng, 90), None),
        (41, generate_random_text(rng, 30_000), "b"),
    ]
    low_quality = [
        (100 + n, generate_random_text(rng, 90).upper().replace(" ", "!! "), "a")
        for n in range(12)
    ]
    exact_duplicates = [
        (200, clean[0][1].replace(" ", "  ", 1), "a"),
        clean[1],
        (201, "", "b"),
    ]
    near_duplicates = [(300, f"{clean[2][1]} and more", "a")]
    contaminated = [
        (
            400,
            f"{generate_random_text(rng, 50)} {question} {generate_random_text(rng, 50)}",
            "b",
        )
    ]
    defects_by_stage = [low_quality, exact_duplicates, near_duplicates, contaminated]
    docs = documents(spark, sum(defects_by_stage, clean), "source STRING")
    labels = [
        *((row[0], 1) for row in clean),
        *((row[0], 0) for row in low_quality),
        (201, 1),
    ]
    input_dir = write_tables(spark, tmp_path, docs, labels, [(1, question)])

    *filter_stages, (_, mix_sources) = corpus_pipeline.STAGES
    for stage_number, (_, apply_filter) in enumerate(filter_stages, 1):
        docs = stage(apply_filter(spark, docs, input_dir))
        assert_same_rows(
            docs,
            documents(
                spark, sum(defects_by_stage[stage_number:], clean), "source STRING"
            ),
        )
    mixed = (
        mix_sources(spark, docs, input_dir).select("doc_id", "text", "source").collect()
    )
    assert mixed and set(mixed) <= set(clean)


def test_empty_inputs_produce_empty_output(spark, tmp_path):
    input_dir = write_tables(
        spark, tmp_path, documents(spark, [], "source STRING"), [], []
    )
    assert corpus_pipeline.run(spark, input_dir).collect() == []
