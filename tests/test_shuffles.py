"""Test shuffle contents and edge-case rows, with auto-broadcast off to simulate large tables."""

import re
from collections.abc import Iterator
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import DataFrame

from headway.inputs import InputTables
from headway.operators import neighbours
from headway.operators import scores as score_steps
from headway.plans.enrollment import funding
from headway.plans.growth import peers
from headway.session import spark_settings
from headway.sources.small import create_small_df
from headway.streaming import intake
from tests.compare import assert_matches_sql, assert_same_rows
from tests.settings import NO_BROADCAST_CONF
from tests.tables import append_table_file, make_student_rows, score, write_input_tables


@pytest.fixture(autouse=True)
def no_broadcasts(spark) -> Iterator[None]:
    with spark_settings(spark, NO_BROADCAST_CONF):
        yield


@pytest.fixture
def plans_given_to(monkeypatch, capsys):
    """Spy on a module's function and capture the query plan of each input DataFrame."""

    def spy_on(module: object, name: str) -> list[str]:
        plans, original = [], getattr(module, name)

        def wrapper(df: DataFrame, *args: object) -> DataFrame:
            df.explain("formatted")
            plans.append(re.sub(r"#\w+", "", capsys.readouterr().out))
            return original(df, *args)

        monkeypatch.setattr(module, name, wrapper)
        return plans

    return spy_on


def extract_shuffles(plan: str) -> list[tuple[str, list[str]]]:
    """Return the partition keys and input columns of each hash shuffle in the plan."""
    pattern = r"\) Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: hashpartitioning\((.*), \d+\)"
    return [(keys, columns.split(", ")) for columns, keys in re.findall(pattern, plan)]


def test_enrollments_are_shuffled_by_student_once_before_splitting_by_year(
    spark, awkward_dir, plans_given_to
):
    plans = plans_given_to(funding, "apportion")
    funding.apportion_support_funds(spark, awkward_dir)

    (plan,) = plans
    student_shuffles = [
        columns for keys, columns in extract_shuffles(plan) if "student_id" in keys
    ]
    assert [set(columns) for columns in student_shuffles] == [
        {"enrollment_id", "student_id", "start_date", "end_date", "district_id"},
        {"student_id"},
    ]
    assert "Broadcast" not in plan


@pytest.mark.parametrize("n_tasks", [11, 22])
def test_funding_partitions_scale_with_enrollment_count(
    spark, awkward, awkward_dir, plans_given_to, monkeypatch, n_tasks
):
    rows_per_task = (len(awkward["enrollments"]) + 1) / n_tasks
    monkeypatch.setattr(funding, "ENROLLMENTS_PER_TASK", rows_per_task)
    plans = plans_given_to(funding, "apportion")
    result = funding.apportion_support_funds(spark, awkward_dir)

    assert f"hashpartitioning(student_id, {n_tasks}), REPARTITION_BY_NUM" in plans[0]
    assert_matches_sql(result, "apportion_support_funds", awkward_dir)


@pytest.mark.parametrize("n_copies", [2, 30_000])
def test_funding_handles_edge_cases_and_deduplicates_hot_key_before_shuffle(
    spark, tmp_path, plans_given_to, n_copies
):
    enrollment_rows = [
        (1, 1, 1, date(2020, 7, 29), date(2020, 8, 2)),
        (2, 1, 2, date(2020, 7, 31), date(2020, 7, 31)),
        (3, 2, 2, date(2026, 7, 31), None),
        # The remaining enrollments are all excluded.
        (4, None, 1, date(2020, 1, 1), None),
        (5, 9, 1, date(2020, 1, 1), None),
        (6, 2, None, date(2020, 1, 1), None),
        (7, 2, 3, date(2020, 1, 1), None),
        (8, 2, 1, None, date(2020, 1, 1)),
        (9, 2, 1, date(2020, 1, 2), date(2020, 1, 1)),
    ]
    columns = ("enrollment_id", "student_id", "school_id", "start_date", "end_date")
    enrollments = [dict(zip(columns, row, strict=True)) for row in enrollment_rows]
    folder = write_input_tables(
        tmp_path,
        enrollments=enrollments[:2] * n_copies + enrollments[2:] * 2,
        students=make_student_rows(1, 2),
        schools=[
            {"school_id": n, "district_id": d} for n, d in [(1, 10), (2, 20), (3, None)]
        ],
    )
    plans = plans_given_to(funding, "apportion")

    assert_same_rows(
        funding.apportion_support_funds(spark, folder, budget=Decimal(3)),
        [
            (2020, 10, 1, 2, 2),
            (2020, 20, 1, 1, 1),
            (2021, 10, 1, 2, 3),
            (2026, 20, 1, 1, 3),
        ],
    )
    assert ("row_number(), 1, Partial" in plans[0]) == (n_copies > 2)


def test_peer_search_projects_only_school_id_and_growth(
    spark, awkward_dir, plans_given_to
):
    plans = plans_given_to(neighbours, "materialize")
    result = peers.peer_schools(spark, awkward_dir)

    assert (
        "struct(school_id, school_id, mean_growth, mean_growth) AS neighbour"
        in plans[0]
    )
    assert_matches_sql(result, "peer_schools", awkward_dir)


def test_neighbour_search_scans_at_most_two_cells_per_axis(spark):
    search_rows = [
        (x, radius_sq) for x in range(64) for radius_sq in (0, 1, 3, 4, 15, 16, 17, 200)
    ]
    searches = create_small_df(spark, search_rows, "x BIGINT, squared_radius BIGINT")
    cells = neighbours._cells_to_search(searches, ["x"], bits=9)
    cell_counts = cells.groupBy("x", "squared_radius").count()
    assert {row["count"] for row in cell_counts.collect()} == {1, 2}


def test_neighbour_struct_preserves_all_columns_including_nulls(spark):
    a, b, c = points = [(1, 1, 0, None), (1, 2, 511, "far"), (1, 3, 0, "")]
    unmatched = [(2, 1, 5, "alone"), (None, 1, 5, "no kind"), (None, 2, 5, "no kind")]
    df = create_small_df(
        spark, points + unmatched, "kind INT, id BIGINT, x BIGINT, label STRING"
    )

    assert_same_rows(
        neighbours.find_nearest_neighbours(df, "kind", "id", ["x"], bits=9, count=1),
        [(*a, c, 0, 1), (*b, a, 511**2, 1), (*c, a, 0, 1)],
    )


def test_peer_schools_handles_edge_case_and_duplicate_scores(spark, tmp_path):
    # (student, school, prior score, current score). The last four count towards no school.
    pairs = [(1, 1, "0", "499.99"), (2, 2, "499.99", "0"), (3, 2, "499.01", "0.01")]
    pairs += [
        (4, None, "1", "2"),
        (9, 1, "1", "2"),
        (None, 1, "1", "2"),
        (5, 1, None, "2"),
    ]
    scores = [
        score(
            2 * n + year_offset, student, 2020 + year_offset, points, school_id=school
        )
        for n, (student, school, *yearly_scores) in enumerate(pairs)
        for year_offset, points in enumerate(yearly_scores)
    ]
    students = [
        {"student_id": 2, "income_group": "low"},
        *make_student_rows(1, 3, 4, 5),
    ]
    folder = write_input_tables(tmp_path, scores=scores * 2, students=students)

    distance = 50**2 + 500**2
    assert_same_rows(
        peers.peer_schools(spark, folder, min_group_size=1),
        [
            (2021, 1, 1, 2, distance, 499.99, -499.495),
            (2021, 2, 1, 1, distance, -499.495, 499.99),
        ],
    )
