"""Test that stream and change feed results do not depend on batching, arrival order or restarts."""

import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from decimal import Decimal

import pytest
from headway.errors import InputError
from headway.storage.results import read_stored_table
from headway.streaming.correction_matches import stream_correction_matches
from headway.streaming.intake import stream_score_intake
from headway.streaming.progress_rates import stream_progress_rates
from headway.streaming.retest_alerts import stream_retest_alerts
from headway.streaming.testing_counts import stream_testing_counts
from tests.compare import assert_matches_sql, assert_same_rows
from tests.tables import (
    append_table_file,
    band,
    make_student_rows,
    score,
    write_input_tables,
)

# Per job: its incremental input tables, and the commit between two writes of the second batch.
STREAMING_JOBS = {
    "stream_score_intake": (["scores"], 4),
    "stream_progress_rates": (["scores"], 4),
    "stream_testing_counts": (["scores"], 4),
    "stream_retest_alerts": (["scores"], 4),
    "stream_correction_matches": (["scores", "score_corrections"], 4),
    "merge_score_corrections": (["scores", "score_corrections"], 9),
    "program_history": (["program_changes"], 6),
}


def test_retest_removes_empty_school_and_late_prior_score_updates_rate(
    spark, tmp_path, output_dir
):
    folder = write_input_tables(
        tmp_path, students=make_student_rows(1), scores=[score(1, 1, 2021, 100)]
    )
    assert_same_rows(
        stream_progress_rates(spark, folder, output_dir), [(2021, 1, 1, 0, 0, None)]
    )

    append_table_file(folder, "scores", [score(2, 1, 2021, 180, school_id=None)])
    append_table_file(folder, "scores", [score(3, 1, 2020, 105, school_id=2)])
    assert_same_rows(
        stream_progress_rates(spark, folder, output_dir, files_per_batch=1),
        [(2020, 2, 1, 0, 0, None), (2021, None, 1, 1, 1, 10000)],
    )


def test_late_record_between_two_scores_retracts_alert(spark, tmp_path, output_dir):
    folder = write_input_tables(
        tmp_path, scores=[score(1, 1, 2021, 100), score(3, 1, 2021, 140)]
    )
    assert_same_rows(
        stream_retest_alerts(spark, folder, output_dir), [(3, 1, 2021, 140, 1, 100)]
    )

    append_table_file(folder, "scores", [score(2, 1, 2021, 120)])
    assert stream_retest_alerts(spark, folder, output_dir).isEmpty()


def test_correction_matches_record_arriving_next_year(spark, tmp_path, output_dir):
    correction = {
        "correction_id": 9,
        "record_id": 1,
        "issued_at": datetime(2020, 12, 30),
        "score": Decimal(7),
    }
    folder = write_input_tables(tmp_path, score_corrections=[correction])
    matches = stream_correction_matches(spark, folder, output_dir)
    assert_same_rows(matches, [(9, 1, None, False, None, 7)])

    append_table_file(
        folder, "scores", [score(1, 1, 2020, 5, received_at=datetime(2021, 1, 2))]
    )
    matches = stream_correction_matches(spark, folder, output_dir)
    assert_same_rows(matches, [(9, 1, None, True, 5, 7)])


def test_stream_counts_records_exactly_once_after_checkpoint_loss(
    spark, tmp_path, output_dir
):
    folder = write_input_tables(tmp_path, scores=[score(1, 1, 2021, 100)])
    stream_testing_counts(spark, folder, output_dir)
    restored_dir = tmp_path / "restored"
    shutil.copytree(output_dir, restored_dir, ignore=shutil.ignore_patterns("_streams"))

    append_table_file(folder, "scores", [score(2, 1, 2021, 200)])
    counts = stream_testing_counts(spark, folder, str(restored_dir))
    assert_matches_sql(counts, "stream_testing_counts", folder)


def test_streaming_rates_reject_changed_bands(spark, tmp_path, output_dir):
    folder = write_input_tables(tmp_path)
    stream_progress_rates(spark, folder, output_dir)
    append_table_file(folder, "bands", [band(6, 500, 600, 0)])
    with pytest.raises(InputError, match="other bands"):
        stream_progress_rates(spark, folder, output_dir)


def test_polling_stream_ingests_files_until_stopped(spark, tmp_path, output_dir):
    folder = write_input_tables(
        tmp_path, students=make_student_rows(1), scores=[score(1, 1, 2021, 100)]
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_score_intake, spark, folder, output_dir, poll_seconds=1
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            append_table_file(
                folder, "scores", [score(1, 1, 2021, 100), score(2, 9, 2021, 100)]
            )
            query.processAllAvailable()
        finally:
            query.stop()
    outcomes = future.result().select("record_id", "outcome")
    assert_same_rows(outcomes, [(1, "accepted"), (2, "unknown_entity")])


def test_running_stream_rejects_new_file_with_missing_column(
    spark, tmp_path, output_dir
):
    folder = write_input_tables(
        tmp_path, students=make_student_rows(1), scores=[score(1, 1, 2021, 100)]
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_score_intake, spark, folder, output_dir, poll_seconds=1
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            append_table_file(
                folder, "scores", [score(2, 1, 2021, 100)], without=["school_id"]
            )
            assert "lacks the columns: school_id" in str(future.exception(timeout=120))
        finally:
            query.stop()
    assert read_stored_table(spark, f"{output_dir}/accepted_scores").count() == 1
