"""Tests for the command-line interface."""

from datetime import date

from headway.cli import build_parser, main
from headway.storage.results import read_stored_table
from tests.compare import assert_matches_sql
from tests.tables import band, write_input_tables


def test_job_writes_its_own_output_tables(spark, awkward_dir, output_dir):
    path_args = ["--input", awkward_dir, "--output", output_dir]
    assert main(["progress_report", *path_args, "--min-group-size", "30"]) == 0
    min_group_size = (
        read_stored_table(spark, f"{output_dir}/report")
        .selectExpr("min(n_paired)")
        .first()[0]
    )
    assert min_group_size == 30


def test_analysis_result_is_written_under_job_name(spark, awkward_dir, output_dir):
    assert (
        main(["enrollment_spells", "--input", awkward_dir, "--output", output_dir]) == 0
    )
    stored_df = read_stored_table(spark, f"{output_dir}/enrollment_spells")
    assert_matches_sql(stored_df, "enrollment_spells", awkward_dir)


def test_analysis_writes_both_result_and_side_output(spark, awkward_dir, output_dir):
    assert (
        main(["band_proposal_impact", "--input", awkward_dir, "--output", output_dir])
        == 0
    )
    stored_df = read_stored_table(spark, f"{output_dir}/band_proposal_impact")
    assert_matches_sql(stored_df, "band_proposal_impact", awkward_dir)
    assert dict(
        read_stored_table(spark, f"{output_dir}/rejected_proposals").collect()
    ) == {
        "hollow": "band 2 holds no score",
        "overlapping": "band 1 [0.00, 500.00) overlaps band 2 [100.00, 110.00)",
    }


def test_invalid_input_exits_with_error_message(spark, tmp_path, capsys):
    data_dir = write_input_tables(
        tmp_path, bands=[band(1, 0, 200, 5), band(2, 100, 500, 5)]
    )
    assert main(["yearly_scores", "--input", data_dir]) == 1
    assert "overlaps band 2" in capsys.readouterr().err


def test_options_are_parsed_as_job_parameter_types():
    def parse(command):
        return build_parser().parse_args([*command.split(), "--input", "somewhere"])

    assert parse("enrollment_conflicts --as-of 2025-01-31").as_of == date(2025, 1, 31)
    assert parse("student_progress --rebuild-years 2024 2025").rebuild_years == [
        2024,
        2025,
    ]
    assert parse("stream_score_intake --poll-seconds 60").poll_seconds == 60
    assert "progress_report" in build_parser().format_help()
