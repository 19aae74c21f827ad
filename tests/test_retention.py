"""Test purging the records of people whose retention period has expired."""

import pytest

from headway.errors import ReportCheckError, StorageError
from headway.plans.identity.retention import purge_expired_records
from headway.storage.releases import DraftRelease, get_latest_release_folder
from tests.compare import assert_same_rows, query_rows
from tests.stops import stopped_at_commit
from tests.tables import make_student_rows, score, write_input_tables


@pytest.fixture
def folder(tmp_path):
    scores = [score(1, 1, 2020, 1), *[score(2, 2, 2022, 1, remark="kept")] * 2]
    scores.append(score(3, None, 2019, 1))
    return write_input_tables(
        tmp_path, scores=scores, students=make_student_rows(1, 2, 3)
    )


def test_purge_publishes_atomically_and_removes_only_expired_records(
    spark, folder, output_dir
):
    with stopped_at_commit(1):
        purge_expired_records(spark, folder, output_dir)
    with pytest.raises(StorageError, match="nothing has been released"):
        get_latest_release_folder(spark, f"{output_dir}/retained_tables")

    assert purge_expired_records(spark, folder, output_dir).count() == 2

    release_folder = get_latest_release_folder(spark, f"{output_dir}/retained_tables")
    for table in ("scores", "students"):
        expected = query_rows(
            folder, f"SELECT * FROM {table} WHERE student_id IS DISTINCT FROM 1"
        )
        assert_same_rows(query_rows(release_folder, f"SELECT * FROM {table}"), expected)
    assert purge_expired_records(spark, release_folder).isEmpty()


def test_row_count_mismatch_after_write_blocks_release(
    spark, folder, output_dir, monkeypatch
):
    write = DraftRelease.write
    monkeypatch.setattr(
        DraftRelease, "write", lambda draft, df, name: write(draft, df.limit(1), name)
    )
    with pytest.raises(ReportCheckError, match="students should keep 2 rows"):
        purge_expired_records(spark, folder, output_dir)
