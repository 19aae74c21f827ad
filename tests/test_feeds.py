"""Tests for uploads, corrections, restatements and the incrementally built progress table."""

from datetime import datetime
from decimal import Decimal

import pytest

from headway.operators.uploads import parse_upload_lines
from headway.plans.feeds.corrections import CorrectedScores, merge_score_corrections
from headway.plans.feeds.programs import ProgramHistory
from headway.plans.feeds.restatement import SchoolRates, restate_progress_rates
from headway.plans.feeds.uploads import LoadedUploads, load_score_uploads
from headway.plans.scores.progress_table import open_progress_table, student_progress
from headway.sources.small import create_small_df
from headway.sources.tables import read_table
from headway.storage import keyed
from headway.storage.partitions import IDS_PER_RANGE
from headway.storage.results import read_stored_table
from tests.compare import assert_matches_sql, assert_same_rows, query_rows
from tests.stops import stopped_at_commit
from tests.tables import (
    append_table_file,
    band,
    make_student_rows,
    score,
    write_input_tables,
)

# Synthetic upload lines, most deliberately corrupted, mapped to their expected parse status.
LINE_STATUSES = {
    None: "skipped",
    "  ": "skipped",
    "record_id;student_id": "skipped",
    "Record_id,,,,,,": "bad_value",
    "\t": "malformed",
    "1,,,,,": "malformed",
    "1,,,,,,,": "malformed",
    '1,,,,,,"cut off': "malformed",
    '1,,,,,, "padded"': "malformed",
    '1,,,,,,5" disk': "malformed",
    '1,,,,,,"a\\"b"': "malformed",
    '1,,,,,,"a"\n': "malformed",
    "NA,,,,,,": "bad_value",
    "+1,,,,,,": "bad_value",
    "1\n,,,,,,": "bad_value",
    "１,,,,,,": "bad_value",
    f"{'9' * 19},,,,,,": "bad_value",
    f"{'9' * 18},,,,,,": "ok",
    "1,1.01E+10,,,,,": "bad_value",
    "1,,,26,,,": "bad_value",
    "1,,,,2026-02-29 08:00:00,,": "bad_value",
    "1,,,,2024-02-29 08:00:00,,": "ok",
    "1,,,,2026-03-08 02:30:00,,": "ok",
    "1,,,,2026-02-01 24:00:00,,": "bad_value",
    "1,,,,2026-02-01 23:59:60,,": "bad_value",
    "1,,,,2026-02-01T08:00:00,,": "bad_value",
    '1,,,,,"1,5",': "bad_value",
    "1,,,,,1.,": "bad_value",
    "1,,,,,.5,": "bad_value",
    "1,,,,,1.555,": "bad_value",
    f"1,,,,,-{'9' * 16}.99,": "ok",
    "1,,,,,na,": "bad_value",
}


def make_upsert(correction_id: int, record: dict) -> dict:
    metadata = {
        "correction_id": correction_id,
        "issued_at": datetime(2026, 1, correction_id),
    }
    return {**record, **metadata, "change_kind": "upsert"}


def parse_lines(spark, *lines):
    return parse_upload_lines(
        create_small_df(spark, [(line,) for line in lines], "line_text STRING")
    )


def test_assigns_expected_parse_status_to_each_line(spark):
    statuses_df = parse_lines(spark, *LINE_STATUSES).select("line_text", "status")
    assert dict(statuses_df.collect()) == LINE_STATUSES


def test_fields_are_unquoted_trimmed_and_cast(spark):
    remark = 'said "no", twice\\' * 20_000
    line = (
        '007," 2 ", NA ,2026,2026-02-01 08:00:05,-0.5," '
        + remark.replace('"', '""')
        + ' "'
    )
    expected = (
        "ok",
        7,
        2,
        None,
        2026,
        datetime(2026, 2, 1, 8, 0, 5),
        Decimal("-0.5"),
        remark,
    )
    assert parse_lines(spark, line).drop("line_text").first() == expected


def test_incremental_load_adds_only_new_lines(spark, awkward, tmp_path, output_dir):
    data_dir = write_input_tables(tmp_path, upload_lines=awkward["upload_lines"][:400])
    load_score_uploads(spark, data_dir, output_dir)
    append_table_file(data_dir, "upload_lines", awkward["upload_lines"][400:])

    assert_matches_sql(
        load_score_uploads(spark, data_dir, output_dir), "load_score_uploads", data_dir
    )
    uploads = LoadedUploads(spark, output_dir)
    invalid_lines_sql = """SELECT file_name, line_no, line_text, status FROM upload_status
        WHERE status IN ('malformed', 'bad_value')"""
    quarantined_df = uploads.quarantine().select(
        "file_name", "line_no", "line_text", "status"
    )
    assert_same_rows(quarantined_df, query_rows(data_dir, invalid_lines_sql))
    valid_line_ids = query_rows(data_dir, "SELECT line_id FROM upload_records")
    assert_same_rows(uploads.records().select("line_id"), valid_line_ids)


def test_merge_handles_out_of_order_and_replayed_corrections(
    spark, awkward_dir, output_dir
):
    table = CorrectedScores(spark, output_dir)
    corrections_df = read_table(spark, awkward_dir, "score_corrections")
    table.add_scores(read_table(spark, awkward_dir, "scores"))
    original_rows = table.records.read().collect()
    with stopped_at_commit(2):
        table.apply(corrections_df, "first")
    assert_same_rows(
        read_stored_table(spark, f"{output_dir}/corrected_scores"), original_rows
    )

    table.apply(corrections_df.filter("correction_id >= 200"), "first")
    table.apply(corrections_df, "second")
    merged_df = read_stored_table(spark, f"{output_dir}/corrected_scores")
    assert_matches_sql(merged_df, "merge_score_corrections", awkward_dir)
    invalid_corrections_sql = """SELECT DISTINCT * FROM score_corrections
        WHERE change_kind IS NULL OR change_kind NOT IN ('upsert', 'delete')"""
    assert_same_rows(
        table.set_aside.read(), query_rows(awkward_dir, invalid_corrections_sql)
    )


def test_merge_handles_backdated_and_replayed_program_changes(
    spark, awkward_dir, output_dir
):
    history = ProgramHistory(spark, output_dir)
    changes_df = read_table(spark, awkward_dir, "program_changes")
    history.apply(
        changes_df.filter("effective_date IS NULL OR year(effective_date) > 2022"),
        "first",
    )
    history.apply(changes_df, "second")

    periods_df = read_stored_table(spark, f"{output_dir}/program_history")
    assert_matches_sql(periods_df, "program_history", awkward_dir)
    null_date_sql = (
        "SELECT DISTINCT * FROM program_changes WHERE effective_date IS NULL"
    )
    assert_same_rows(history.quarantine.read(), query_rows(awkward_dir, null_date_sql))


def test_restatement_rewrites_only_changed_years_and_logs_them_once(
    spark, tmp_path, output_dir
):
    scores = [
        score(year, 1, year, 100 * (year - 2019)) for year in (2019, 2020, 2021, 2022)
    ]
    corrections = [make_upsert(1, score(2020, 1, 2020, 150))]
    data_dir = write_input_tables(
        tmp_path,
        scores=scores,
        students=make_student_rows(1),
        score_corrections=corrections,
    )
    expected_2021_row = (2021, 1, 1, 1, 10000, 1, 0, 0)

    with stopped_at_commit(4):
        restate_progress_rates(spark, data_dir, output_dir)
    rates = SchoolRates(spark, output_dir)
    unaffected_dirs = rates.current.folders([2019, 2020, 2022])
    for _ in range(2):
        assert_same_rows(
            restate_progress_rates(spark, data_dir, output_dir), [expected_2021_row]
        )
    assert_same_rows(rates.log.read(), [(1, *expected_2021_row)])
    assert rates.current.folders([2019, 2020, 2022]) == unaffected_dirs
    assert rates.uncorrected.commit.version == 1

    append_table_file(
        data_dir,
        "score_corrections",
        [{**make_upsert(2, scores[0]), "change_kind": "delete"}],
    )
    append_table_file(data_dir, "scores", [score(2023, 1, 2023, 300)])
    restate_progress_rates(spark, data_dir, output_dir)
    assert_same_rows(
        rates.current.read().select("school_year", "rate_bp"),
        [(2020, None), (2021, 0), (2022, 10000), (2023, 0)],
    )
    log_df = rates.log.read().select("restatement_no", "school_year")
    assert_same_rows(log_df, [(1, 2021), (2, 2020), (2, 2023)])


@pytest.mark.parametrize("years_per_step", [1, 5])
def test_progress_table_resumes_from_uncommitted_years(
    spark, awkward_dir, output_dir, years_per_step
):
    with stopped_at_commit(2):
        student_progress(spark, awkward_dir, output_dir, years_per_step=years_per_step)
    table = open_progress_table(spark, output_dir)
    committed_dirs = table.folders()
    assert len(committed_dirs) == years_per_step

    progress_df = student_progress(
        spark, awkward_dir, output_dir, years_per_step=years_per_step
    )
    assert_matches_sql(progress_df, "student_progress", awkward_dir)
    assert table.folders()[:years_per_step] == committed_dirs


def test_progress_table_rebuilds_only_affected_partitions(spark, tmp_path, output_dir):
    scores = [score(year, 1, year, 100) for year in (2019, 2020, 2021, 2022)]
    data_dir = write_input_tables(
        tmp_path, scores=[*scores, score(1, 2, 2019, 50)], students=make_student_rows(1)
    )
    student_progress(spark, data_dir, output_dir)
    table = open_progress_table(spark, output_dir)
    unaffected_dirs = table.folders([2019, 2022])

    append_table_file(
        data_dir, "scores", [score(3000, 1, 2020, 0), score(3001, 1, 2023, 200)]
    )
    assert_matches_sql(
        student_progress(spark, data_dir, output_dir), "student_progress", data_dir
    )
    assert table.folders([2019, 2022]) == unaffected_dirs

    append_table_file(data_dir, "students", make_student_rows(2))
    assert_matches_sql(
        student_progress(spark, data_dir, output_dir), "student_progress", data_dir
    )
    assert table.folders([2022]) == unaffected_dirs[1:]

    # Remove one student from the students table and the latest year from the scores table.
    remaining_scores = [*scores, score(1, 2, 2019, 50), score(3000, 1, 2020, 0)]
    data_dir = write_input_tables(
        tmp_path / "fewer", scores=remaining_scores, students=make_student_rows(1)
    )
    assert_matches_sql(
        student_progress(spark, data_dir, output_dir), "student_progress", data_dir
    )
    assert table.folders([2022, 2023]) == unaffected_dirs[1:]

    previous_dirs = table.folders()
    student_progress(spark, data_dir, output_dir, rebuild_years=[2021])
    assert set(table.folders()) - set(previous_dirs) == set(table.folders([2021]))

    append_table_file(data_dir, "bands", [band(6, 500, 600, 0)])
    student_progress(spark, data_dir, output_dir)
    assert table.folders([2022]) != unaffected_dirs[1:]


def test_noop_merge_does_not_read_scores_or_commit(
    spark, tmp_path, output_dir, monkeypatch
):
    data_dir = write_input_tables(tmp_path, scores=[score(1, 1, 2020, 1)])
    merge_score_corrections(spark, data_dir, output_dir)
    previous_commit = CorrectedScores(spark, output_dir).records.commit

    monkeypatch.setattr(
        CorrectedScores, "add_scores", lambda *_: pytest.fail("scores were read")
    )
    assert merge_score_corrections(spark, data_dir, output_dir).count() == 1
    assert CorrectedScores(spark, output_dir).records.commit == previous_commit


def test_small_merges_compact_only_affected_id_range(
    spark, tmp_path, output_dir, monkeypatch
):
    monkeypatch.setattr(keyed, "MAX_LAYERS", 2)
    data_dir = write_input_tables(
        tmp_path, scores=[score(n * IDS_PER_RANGE, 1, 2020, 1) for n in range(3)]
    )
    merge_score_corrections(spark, data_dir, output_dir)
    records = CorrectedScores(spark, output_dir).records
    unaffected_dirs = records.folders([1, 2])

    for correction_id in (1, 2):
        append_table_file(
            data_dir,
            "score_corrections",
            [make_upsert(correction_id, score(0, 1, 2020, correction_id))],
        )
    merged_df = merge_score_corrections(spark, data_dir, output_dir, files_per_batch=1)

    assert_matches_sql(merged_df, "merge_score_corrections", data_dir)
    assert len(records.folders([0])) == 1
    assert records.folders([1, 2]) == unaffected_dirs and len(unaffected_dirs) == 2
