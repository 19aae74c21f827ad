"""Test that per-task memory does not grow with the number of students."""

import re

import pytest
from pyspark.sql import DataFrame

from headway import inputs
from headway.catalog import JOBS
from tests.compare import assert_matches_sql, assert_same_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain()
        return re.sub(r"#\w+", "", capsys.readouterr().out)

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "progress_by_attended_school",
        "time_to_proficiency",
        "yearly_scores",
        "late_score_impact",
        "retest_impact",
    ],
)
def test_student_partitions_scale_with_score_count(
    spark, awkward, awkward_dir, plan_of, monkeypatch, name
):
    for n_tasks in (11, 22):
        monkeypatch.setattr(
            inputs, "SCORES_PER_TASK", (len(awkward["scores"]) + 1) / n_tasks
        )
        result = JOBS[name](spark, awkward_dir)
        assert (
            f"hashpartitioning(student_id, {n_tasks}), REPARTITION_BY_NUM"
            in plan_of(result)
        )
    assert_matches_sql(result, name, awkward_dir)


def test_students_table_is_broadcast_only_within_row_limit(
    spark, awkward, awkward_dir, plan_of, monkeypatch
):
    monkeypatch.setattr(inputs, "MAX_BROADCAST_ROWS", len(awkward["students"]))
    assert "Broadcast" in plan_of(inputs.InputTables(spark, awkward_dir).yearly())
    monkeypatch.setattr(inputs, "MAX_BROADCAST_ROWS", len(awkward["students"]) - 1)
    assert "Broadcast" not in plan_of(inputs.InputTables(spark, awkward_dir).yearly())


def test_repartitioning_and_shuffle_join_do_not_change_profiles(
    spark, awkward_dir, monkeypatch
):
    baseline = JOBS["skill_profile_clusters"](spark, awkward_dir, max_rounds=2)
    monkeypatch.setattr(inputs, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(inputs, "SCORES_PER_TASK", 1)
    monkeypatch.setattr(inputs, "MAX_TASKS", 11)
    repartitioned = JOBS["skill_profile_clusters"](spark, awkward_dir, max_rounds=2)

    assert repartitioned.rdd.getNumPartitions() == 11
    assert_same_rows(repartitioned, baseline)
