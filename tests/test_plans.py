"""Test physical plans with auto-broadcast disabled to simulate large tables."""

import re
from collections.abc import Iterator
from functools import partial

import pytest
from pyspark.sql import DataFrame

from headway.catalog import JOBS
from headway.inputs import InputTables
from headway.operators import effects, joins
from headway.operators.components import connected_components
from headway.operators.scores import excluded_scores
from headway.plans.identity import resolution
from headway.session import spark_settings
from tests.compare import assert_matches_sql, assert_same_rows
from tests.settings import NO_BROADCAST_CONF


@pytest.fixture(autouse=True)
def no_broadcasts(spark) -> Iterator[None]:
    with spark_settings(
        spark, {**NO_BROADCAST_CONF, "spark.sql.maxMetadataStringLength": "1000"}
    ):
        yield


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def test_progress_shuffles_scores_twice_after_partial_group_limit(
    spark, awkward_dir, plan_of
):
    plan = plan_of(
        InputTables(spark, awkward_dir).progress().select("school_id", "met")
    )
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((.*), \d+\)", re.sub(r"#\w+", "", plan)
    )

    # The last shuffle is for the students table.
    assert shuffle_keys == ["student_id", "student_id, school_year", "student_id"]
    assert re.search(r"Exchange .*school_year.*\n.*WindowGroupLimit .*Partial", plan)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, awkward_dir, plan_of):
    plan = plan_of(JOBS["pooled_progress_rates"](spark, awkward_dir))
    assert re.search(r"PushedFilters: .*LessThan\(score,500.00\)", plan)
    assert not re.search(r"remark|skills|given_name", plan)

    plan = plan_of(JOBS["progress_by_region"](spark, awkward_dir))
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(o_orderdate,1999", plan)


def test_quarantine_shuffles_only_student_ids(spark, awkward_dir, plan_of):
    inputs = InputTables(spark, awkward_dir)
    plan = plan_of(excluded_scores(inputs.table("scores"), inputs.table("students")))
    assert "remark" in plan and "hashpartitioning" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "duplicate_student_candidates",
        "enrollment_conflicts",
        "growth_percentiles",
        "participation_rates",
        "peer_schools",
        "progress_by_attended_school",
        "progress_by_program",
        "score_quality_by_school",
    ],
)
def test_salted_and_shuffle_joins_match_reference_sql(
    spark, awkward_dir, plan_of, monkeypatch, name
):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 1)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    result = JOBS[name](spark, awkward_dir)

    assert not re.search(
        r"Cartesian|NestedLoop|Broadcast|SinglePartition|Python", plan_of(result)
    )
    assert_matches_sql(result, name, awkward_dir)


def test_salting_does_not_change_school_effects(spark, awkward_dir, monkeypatch):
    unsalted = JOBS["school_effects_net_of_students"](spark, awkward_dir, max_sweeps=2)
    monkeypatch.setattr(effects, "find_hot_keys", lambda df, key: [1, 2])
    salted = JOBS["school_effects_net_of_students"](spark, awkward_dir, max_sweeps=2)
    assert_same_rows(salted, unsalted)


def test_shuffle_join_does_not_broadcast_based_on_pre_explode_size(spark, plan_of):
    exploded = spark.range(1).selectExpr("explode(sequence(id, 1000)) AS id")
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        joined = joins.shuffle_join(exploded, spark.range(10), ["id"])
        assert len(joined.collect()) == 10
        assert "Broadcast" not in plan_of(joined)


def test_lookup_table_is_broadcast_only_within_row_limit(spark, plan_of, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 10)
    df = spark.range(99)
    small, large = (
        df.join(joins.prepare_lookup_table(spark.range(n)), "id") for n in (10, 11)
    )
    assert "Broadcast" in plan_of(small)
    assert "Broadcast" not in plan_of(large)


@pytest.mark.parametrize("name", ["resolve_student_ids", "progress_by_person"])
def test_multi_round_graph_contraction_matches_reference_sql(
    spark, awkward_dir, monkeypatch, name
):
    multi_round_components = partial(connected_components, links_per_task=30)
    monkeypatch.setattr(resolution, "connected_components", multi_round_components)
    assert_matches_sql(JOBS[name](spark, awkward_dir), name, awkward_dir)
