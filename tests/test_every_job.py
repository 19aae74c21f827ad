"""Tests common to all jobs: parity with reference SQL and handling of empty or invalid input."""

import pytest

from headway.catalog import JOBS
from headway.errors import OverlappingBandsError
from headway.sql import list_jobs_with_sql
from tests.compare import assert_matches_sql
from tests.parallel import submit_selected_jobs
from tests.tables import band, write_input_tables

JOBS_THAT_USE_BANDS = """
    approx_growth_quantiles band_proposal_impact band_transitions language_group_gaps
    late_score_impact lowest_progress_schools missed_target_risk mix_adjusted_rates
    pooled_progress_rates progress_by_attended_school progress_by_person progress_by_program
    progress_by_subgroups progress_by_successor_school progress_report rate_change_breakdown
    restate_progress_rates retest_impact stream_progress_rates student_progress
    time_to_proficiency yearly_scores
""".split()


@pytest.fixture(scope="module")
def comparisons(request, spark, input_dir):
    def compare_with_sql(name):
        assert_matches_sql(JOBS[name](spark, input_dir), name, input_dir)

    return submit_selected_jobs(request, compare_with_sql)


@pytest.fixture(scope="module")
def rows_from_empty_tables(request, spark, tmp_path_factory):
    data_dir = write_input_tables(tmp_path_factory.mktemp("empty"), bands=[])
    return submit_selected_jobs(
        request, lambda name: JOBS[name](spark, data_dir).collect()
    )


@pytest.mark.parametrize("name", list_jobs_with_sql())
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize("name", JOBS)
def test_empty_input_returns_no_rows(rows_from_empty_tables, name):
    assert rows_from_empty_tables[name].result() == []


@pytest.mark.parametrize("name", JOBS_THAT_USE_BANDS)
def test_rejects_overlapping_bands(spark, tmp_path, name):
    data_dir = write_input_tables(
        tmp_path, bands=[band(1, 0, "100.01", 5), band(2, 100, 500, 5)]
    )
    with pytest.raises(OverlappingBandsError, match="band 1 .* overlaps band 2"):
        JOBS[name](spark, data_dir)
