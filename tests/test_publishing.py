"""Test the published outputs: the report, count table, rosters and research extract."""

import csv
import hmac
from collections import Counter
from pathlib import Path
from random import Random

import pytest

from headway.errors import InputError, ReportCheckError
from headway.functions.pseudonyms import SECRET_VARIABLE, pseudonym
from headway.operators.rates import check_roll_up
from headway.operators.suppression import suppress_small_cells
from headway.plans.publishing.count_tables import complementary_masking
from headway.plans.publishing.report import progress_report
from headway.plans.publishing.research import research_extract
from headway.plans.publishing.rosters import export_student_rosters
from headway.sources.small import create_small_df
from headway.sql import load_job_sql
from headway.storage.releases import get_latest_release_folder
from headway.storage.results import read_stored_table
from tests.compare import assert_matches_sql, assert_same_rows, query_rows
from tests.stops import stopped_at_commit
from tests.tables import append_table_file, make_student_rows, score, write_input_tables

# Dummy value for tests only.
SECRET = "not a real secret"


def keyed_hash(secret: str, student_id: int) -> str:
    return hmac.new(secret.encode(), str(student_id).encode(), "sha256").hexdigest()


def assert_safely_masked(cells):
    """Check suppression of cells shaped (*table_key, gid, row, column, count, is_small, masked)."""

    def get_axis_keys(cell):
        *table_key, gid, row, column = cell[:-3]
        return [
            (*table_key, "row", gid >= 2, row),
            (*table_key, "column", gid % 2, column),
        ]

    n_masked = Counter(
        key for cell in cells if cell.masked for key in get_axis_keys(cell)
    )
    assert 1 not in n_masked.values()
    for cell in cells:
        assert cell.is_small == (cell[-3] < 10)
        if cell.is_small:
            assert cell.masked
        elif cell.masked:
            assert 2 in [
                n_masked[key] for key in get_axis_keys(cell)
            ], f"needlessly masked: {cell}"


def test_report_writes_csv_and_quarantines_excluded_scores(
    spark, awkward_dir, output_dir
):
    report = progress_report(spark, awkward_dir, output_dir, file_format="csv")

    assert_matches_sql(report, "progress_report", awkward_dir)
    assert all(
        "/school_year=" in path and path.endswith(".csv")
        for path in report.inputFiles()
    )
    flagged = query_rows(awkward_dir, load_job_sql("score_exclusions"))
    assert_same_rows(
        read_stored_table(spark, f"{output_dir}/excluded_scores").select(
            "record_id", "exclusion"
        ),
        [(record_id, exclusion) for record_id, *_, exclusion in flagged if exclusion],
    )


def test_interrupted_report_keeps_previous_release_current(spark, tmp_path, output_dir):
    def read_totals():
        report = spark.read.parquet(
            get_latest_release_folder(spark, f"{output_dir}/report")
        )
        return report.filter("scope = 'all' AND subgroup = 'all'").select(
            "school_year", "rate_bp"
        )

    scores = [score(1, 1, 2020, 100), score(2, 1, 2021, 175)]
    folder = write_input_tables(tmp_path, scores=scores, students=make_student_rows(1))
    progress_report(spark, folder, output_dir, min_group_size=1)
    append_table_file(folder, "scores", [score(3, 1, 2022, 175)])

    with stopped_at_commit(2):
        progress_report(spark, folder, output_dir, min_group_size=1)
    assert_same_rows(read_totals(), [(2020, None), (2021, 10000)])

    progress_report(spark, folder, output_dir, min_group_size=1)
    assert_same_rows(read_totals(), [(2020, None), (2021, 10000), (2022, 0)])


@pytest.mark.parametrize(
    ("overall", "school"),
    [((5, 4, 3), (5, 4, 2)), ((5, 3, 4), (5, 3, 4)), ((3, 4, 1), (3, 4, 1))],
)
def test_roll_up_check_rejects_inconsistent_counts(spark, overall, school):
    totals = create_small_df(
        spark,
        [(2020, "all", "all", None, *overall), (2020, "school", "all", None, *school)],
        "school_year INT, scope STRING, subgroup STRING, subgroup_value STRING,"
        " n_current BIGINT, n_paired BIGINT, n_met BIGINT",
    )
    with pytest.raises(ReportCheckError):
        check_roll_up(totals)


def test_count_table_is_complete_and_safely_masked(spark, input_dir, output_dir):
    counts_sql = """
        SELECT school_year, district_id, grouping(school_id, income_group), school_id, income_group,
            count(*)
        FROM yearly LEFT JOIN schools USING (school_id)
        GROUP BY school_year, district_id, CUBE (school_id, income_group)"""
    cells = complementary_masking(spark, input_dir, output_dir).collect()

    assert_same_rows([cell[:6] for cell in cells], query_rows(input_dir, counts_sql))
    assert_safely_masked(cells)
    assert_same_rows(
        read_stored_table(spark, f"{output_dir}/public_counts"),
        [
            (*cell[:5], None if cell.masked else cell.n_students, cell.masked)
            for cell in cells
        ],
    )


def test_cell_suppression_handles_random_table_shapes(spark):
    rng = Random(0)
    counts = [
        (
            table,
            row or None,
            column or None,
            rng.choice([1, 6, 9, 10, 10, 11, 40, 40, 40, 90]),
        )
        for table in range(3000)
        for row in range(rng.randrange(1, 5))
        for column in rng.sample(range(4), rng.randrange(1, 5))
    ]
    df = create_small_df(spark, counts, "district INT, school INT, kind INT, n BIGINT")
    assert_safely_masked(
        suppress_small_cells(df, ["district"], "school", "kind", "n", 10).collect()
    )


def test_rosters_replace_previous_release_and_round_trip(
    spark, tmp_path, awkward_dir, output_dir
):
    # Synthetic names built from characters that commonly break CSV parsers.
    tokens = [
        *'", #',
        "\n",
        "\r",
        "\r\n",
        "\t",
        "\\",
        "\ufeff",
        "\0",
        "e\u0301",
        "😀",
        "a",
    ]
    rng = Random(0)
    names = [None, "", '""', "\\N", "null", *tokens]
    names += ["".join(rng.choices(tokens, k=rng.randrange(2, 6))) for _ in range(600)]
    students = [
        {
            "student_id": n,
            "family_name": name,
            "given_name": names[-n],
            "home_language": name,
        }
        for n, name in enumerate(names)
    ]
    scores = [score(n, n, 2020, 1) for n in range(len(names))]
    folder = write_input_tables(tmp_path, students=students, scores=scores)

    export_student_rosters(spark, awkward_dir, output_dir)
    rosters = export_student_rosters(spark, folder, output_dir)

    assert_matches_sql(rosters, "export_student_rosters", folder)
    parsed_names = {}
    for path in Path(get_latest_release_folder(spark, f"{output_dir}/rosters")).rglob(
        "*.csv"
    ):
        assert path.parent.name == "school_year=2020"
        with path.open(encoding="utf-8", newline="") as file:
            for row in csv.DictReader(file):
                parsed_names[int(row["student_id"])] = row["family_name"]
    assert parsed_names == {n: name or "" for n, name in enumerate(names)}


def test_research_extract_pseudonymizes_ids_and_suppresses_rare_attributes(
    spark, input_dir
):
    scores_sql = """
        SELECT student_id, school_year, score, grade, region_name, income_group, disability,
            10 > count(*) OVER (
                PARTITION BY school_year, grade, region_name, income_group, disability
            )
        FROM yearly LEFT JOIN schools USING (school_id)"""
    expected = [
        (
            keyed_hash(SECRET, student_id),
            year,
            points,
            *([None] * 4 if is_rare else attrs),
            is_rare,
        )
        for student_id, year, points, *attrs, is_rare in query_rows(
            input_dir, scores_sql
        )
    ]
    assert_same_rows(research_extract(spark, input_dir, secret=SECRET), expected)


def test_research_extract_reads_secret_from_environment(spark, tmp_path, monkeypatch):
    folder = write_input_tables(
        tmp_path, scores=[score(1, 7, 2020, 1)], students=make_student_rows(7)
    )
    monkeypatch.setenv(SECRET_VARIABLE, SECRET * 10)
    assert research_extract(spark, folder).first().pseudonym == keyed_hash(
        SECRET * 10, 7
    )


def test_release_contains_no_data_from_previous_release(spark, tmp_path, output_dir):
    folder = write_input_tables(
        tmp_path, scores=[score(1, 7, 2020, 1, grade=3)], students=make_student_rows(7)
    )
    for min_group_size in (1, 10):
        research_extract(
            spark, folder, output_dir, SECRET, min_group_size=min_group_size
        )
    release_folder = get_latest_release_folder(spark, f"{output_dir}/research_extract")
    released_df = spark.read.option("recursiveFileLookup", True).parquet(release_folder)
    assert_same_rows(released_df.select("grade", "blanked"), [(None, True)])


def test_writing_research_extract_requires_configured_secret(
    spark, tmp_path, output_dir, monkeypatch
):
    monkeypatch.delenv(SECRET_VARIABLE, raising=False)
    with pytest.raises(InputError, match=SECRET_VARIABLE):
        research_extract(spark, write_input_tables(tmp_path), output_dir)


def test_pseudonym_key_does_not_leak_into_query_plan(spark, capsys):
    df = spark.range(1).select(pseudonym(spark, "id", SECRET).alias("pseudonym"))
    df.collect()
    df.explain(extended=True)
    plan = capsys.readouterr().out.lower()
    for pad in (0x00, 0x36, 0x5C):
        assert bytes(byte ^ pad for byte in SECRET.encode())[:6].hex() not in plan
