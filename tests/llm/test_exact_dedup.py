"""Tests for streaming deduplication: incremental runs, failure recovery and hash collisions."""

from pathlib import Path
from random import Random

from pyspark.sql.functions import length

from headway.llm import exact_dedup, sql
from headway.llm.exact_dedup import DuplicateIndex, drop_exact_duplicates
from headway.llm.jobs import exact_copies
from headway.sources.scratch import get_shared_folder
from tests.compare import assert_same_rows
from tests.llm.documents import (
    append_documents_file,
    documents,
    generate_random_text,
    query_documents,
)
from tests.stops import stopped_at_commit

DECISION_COLUMNS = ("doc_id", "keep_id", "group_size", "kept", "first_id")


def test_state_persists_across_runs_and_interruptions(spark, tmp_path, output_dir):
    source_dir = append_documents_file(
        tmp_path / "in", [(5, "a  b"), (7, "a\r\nb"), (6, "c")]
    )
    DuplicateIndex(spark, source_dir, output_dir).update()
    append_documents_file(tmp_path / "in", [(1, "a\tb"), (8, "c"), (9, " c")])
    with stopped_at_commit(1):
        DuplicateIndex(spark, source_dir, output_dir).update()

    index = DuplicateIndex(spark, source_dir, output_dir)
    index.update()

    assert_same_rows(
        index.decisions().select(*DECISION_COLUMNS),
        [
            *[(1, 1, 3, True, 5), (5, 1, 3, False, 5), (7, 1, 3, False, 5)],
            *[(6, 6, 2, True, 6), (8, 6, 2, False, 6), (9, 9, 1, True, 9)],
        ],
    )
    assert list(Path(output_dir).glob("stream/state/0/*/*.changelog"))


def test_hash_collisions_do_not_merge_distinct_texts(spark, tmp_path):
    append_documents_file(tmp_path, [(1, "aa"), (2, "bb"), (3, "aa")])
    index = DuplicateIndex(
        spark, append_documents_file(tmp_path, [(4, "bb"), (5, "cc")]), digest=length
    )
    index.update(files_per_batch=1)
    assert_same_rows(
        index.decisions().select(*DECISION_COLUMNS[:4]),
        [
            (1, 1, 2, True),
            (2, 2, 2, True),
            (3, 1, 2, False),
            (4, 2, 2, False),
            (5, 5, 1, True),
        ],
    )


def test_salting_hot_keys_does_not_split_duplicate_groups(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(exact_dedup, "HOT_KEY_ROWS", 7)
    rows = [(None, "aa"), *((n, "aa" if n % 10 else "bb") for n in range(200))]
    index = DuplicateIndex(spark, append_documents_file(tmp_path, rows), digest=length)
    index.update()
    assert_same_rows(
        index.decisions().select(*DECISION_COLUMNS[:3]),
        [(n, 1, 181) if text == "aa" else (n, 0, 20) for n, text in rows],
    )


def test_micro_batches_clean_up_staged_tables(spark, tmp_path, output_dir):
    shared_dir = Path(get_shared_folder(spark))
    scratch_dirs_before = set(shared_dir.glob("scratch-*"))
    index = DuplicateIndex(
        spark, append_documents_file(tmp_path / "in", [(1, "a"), (2, "a")]), output_dir
    )
    index.update()
    assert set(shared_dir.glob("scratch-*")) == scratch_dirs_before
    assert_same_rows(
        index.decisions().select("doc_id", "kept"), [(1, True), (2, False)]
    )


def test_edge_case_rows(spark):
    long_text = generate_random_text(Random(0), 200_000)
    unique_rows = [
        (1, None),
        (3, " "),
        (5, "x"),
        (6, "X"),
        (None, "y"),
        (7, long_text),
        (9, "a\xa0b"),
    ]
    unique_rows += [(8, long_text + "."), (11, "a b")]
    duplicate_rows = [
        (2, ""),
        (4, "\n\v\f"),
        (5, "x"),
        (None, "x"),
        (None, "y"),
        (10, long_text),
    ]
    result = drop_exact_duplicates(documents(spark, duplicate_rows + unique_rows))
    assert result.columns == documents(spark, []).columns
    assert_same_rows(result, documents(spark, unique_rows))


def test_empty_input(spark):
    assert drop_exact_duplicates(documents(spark, [])).collect() == []


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    expected = query_documents(sample_dir, sql.EXACT_DUPLICATES_SQL)
    assert_same_rows(exact_copies(spark, sample_dir), expected)
