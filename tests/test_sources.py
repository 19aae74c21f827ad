"""Test input readers and stored table guarantees."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.csv as pcsv
import pyarrow.parquet as pq
import pytest
from headway.errors import InputError, StorageError
from headway.sources import columns
from headway.sources.files import Folder
from headway.sources.scratch import resolve_output_folder, get_shared_folder
from headway.sources.small import collect_bounded, create_small_df
from headway.sources.tables import read_table
from headway.storage import keyed
from headway.storage.keyed import KeyedTable
from headway.storage.results import read_stored_table
from headway.storage.stored import StoredTable
from headway.streaming.retest_alerts import stream_retest_alerts
from tests.compare import assert_matches_sql, assert_same_rows
from tests.stops import stopped_at_commit
from tests.tables import append_table_file, score

TABLE_SCHEMA = "year INT, name STRING, n INT"


def make_df(spark, *rows):
    return create_small_df(spark, rows, TABLE_SCHEMA)


def test_error_lists_missing_columns(spark, tmp_path):
    table = pa.table(
        {"RECORD_ID": [1], "skills": [{"listening": 1, "speaking": 1, "reading": 1}]}
    )
    pq.write_table(table, tmp_path / "scores.parquet")
    with pytest.raises(
        InputError, match="columns: student_id, .* test_mode, skills.writing, "
    ):
        read_table(spark, str(tmp_path), "scores")


@pytest.mark.parametrize("files_per_task", [1, 100])
@pytest.mark.parametrize("faulty", [0, 2])
def test_read_table_rejects_any_file_with_missing_column(
    spark, tmp_path, monkeypatch, faulty, files_per_task
):
    monkeypatch.setattr(columns, "FILES_PER_TASK", files_per_task)
    for file_index in range(3):
        omitted_columns = ["school_id"] * (file_index == faulty)
        append_table_file(
            tmp_path, "scores", [score(file_index, 1, 2020, 1)], omitted_columns
        )
    with pytest.raises(
        InputError, match=f"part-00{faulty}.parquet lacks the columns: school_id$"
    ):
        read_table(spark, str(tmp_path), "scores")


def test_input_table_can_be_partitioned_by_year(spark, awkward_dir, tmp_path):
    scores = read_table(spark, awkward_dir, "scores")
    scores.write.partitionBy("school_year").parquet(str(tmp_path / "scores.parquet"))
    alerts = stream_retest_alerts(spark, str(tmp_path))
    assert_matches_sql(alerts, "stream_retest_alerts", awkward_dir)


def test_error_names_missing_table(spark, tmp_path):
    with pytest.raises(InputError, match="no table scores"):
        read_table(spark, str(tmp_path), "scores")


def test_csv_input_is_validated_and_cast_to_schema(spark, tmp_path):
    (tmp_path / "id_links.csv").write_text(
        "student_id,other_student_id,linked_date\n1,two,\n"
    )
    assert_same_rows(read_table(spark, str(tmp_path), "id_links"), [(1, None, None)])

    (tmp_path / "bands.csv").write_text("band,lo,hi\n1,0,100\n")
    with pytest.raises(InputError, match="columns: required_growth"):
        read_table(spark, str(tmp_path), "bands")


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "things")) == 3
    with pytest.raises(InputError, match="at most 3 things"):
        collect_bounded(spark.range(4), 3, "things")


def test_output_defaults_to_unique_path_in_shared_folder(spark):
    assert resolve_output_folder(spark, None).startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    assert resolve_output_folder(spark, None) != resolve_output_folder(spark, None)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(StorageError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_replace_overwrites_only_specified_partitions(spark, output_dir, file_format):
    table = StoredTable(spark, output_dir, TABLE_SCHEMA, "year", file_format)
    table.append(make_df(spark, (1, "a", 1), (2, "b", 1), (None, "c", 1)))
    table.append(make_df(spark, (1, "d", 1)))
    table.replace(make_df(spark, (None, "e", 1)), partitions=[2, None])

    assert_same_rows(
        read_stored_table(spark, output_dir), [(1, "a", 1), (1, "d", 1), (None, "e", 1)]
    )
    assert_same_rows(table.read([None, 5]), [(None, "e", 1)])
    assert len(table.superseded()) == 2

    table.compact([1])
    assert len(table.folders([1])) == 1
    assert_same_rows(
        table.matching(make_df(spark, (0, "d", 0)), ["name"]), [(1, "d", 1)]
    )


def test_uncommitted_write_is_invisible_and_no_files_are_deleted(spark, output_dir):
    table = StoredTable(spark, output_dir, TABLE_SCHEMA)
    table.replace(make_df(spark, (1, "a", 1)))
    snapshot = table.read()
    unrelated_file = Path(output_dir) / "notes.txt"
    unrelated_file.write_text("keep")

    with stopped_at_commit(1):
        table.replace(make_df(spark, (2, "b", 1)))
    assert_same_rows(read_stored_table(spark, output_dir), [(1, "a", 1)])

    table.replace(make_df(spark))
    assert read_stored_table(spark, output_dir).isEmpty()
    assert_same_rows(snapshot, [(1, "a", 1)])
    assert (
        unrelated_file.exists() and not table.folders() and len(table.superseded()) == 3
    )


def test_commit_file_is_never_overwritten(spark, output_dir):
    folder = Folder(spark, output_dir)
    assert folder.create_text("commit", "first") and not folder.create_text(
        "commit", "second"
    )
    assert folder.read_text("commit") == "first"


def test_reading_nonexistent_stored_table_raises(spark, output_dir):
    with pytest.raises(StorageError, match="no table"):
        read_stored_table(spark, output_dir)


def test_keyed_table_is_consistent_across_merges_and_compaction(
    spark, output_dir, monkeypatch
):
    monkeypatch.setattr(keyed, "MAX_LAYERS", 2)
    table = KeyedTable(spark, output_dir, TABLE_SCHEMA, ["year", "name"], "year")
    table.merge(make_df(spark, (1, "a", 1), (1, None, 1), (2, "b", 1)))
    table.merge(
        make_df(spark, (1, "a", 0), (1, None, 2), (3, "c", 2)), remove="n = 0", mark="7"
    )
    assert_same_rows(table.read(), [(1, None, 2), (2, "b", 1), (3, "c", 2)])

    table.revise(table.read([1, 2]), make_df(spark, (1, "a", 3), (1, None, 2)))
    assert_same_rows(
        read_stored_table(spark, output_dir), [(1, "a", 3), (1, None, 2), (3, "c", 2)]
    )
    assert len(table.folders([1])) == 1 and table.commit.mark == "7"


def test_empty_merge_adds_no_layer(spark, output_dir):
    table = KeyedTable(spark, output_dir, TABLE_SCHEMA, ["name"])
    table.merge(make_df(spark, (1, "a", 1)))
    table.merge(make_df(spark), mark="idle")
    assert len(table.folders()) == 1 and table.commit.mark == "idle"


def test_lookup_prunes_partitions_and_pushes_down_key_range(spark, output_dir, capsys):
    table = StoredTable(
        spark, output_dir, TABLE_SCHEMA, "tens", partition_as="n DIV 10", sort_by="n"
    )
    table.append(make_df(spark, *((1, "a", n) for n in (*range(30), None))))

    matches = table.matching(make_df(spark, (0, "b", 12)), ["n"])
    matches.explain("formatted")

    assert_same_rows(matches, [(1, "a", 12)])
    assert (
        len(matches.inputFiles()) == 1
        and "LessThanOrEqual(n,12)" in capsys.readouterr().out
    )
    assert_same_rows(
        table.matching(make_df(spark, (0, "b", None)), ["n"]), [(1, "a", None)]
    )
    with pytest.raises(StorageError, match="partitioned in another way"):
        StoredTable(spark, output_dir, TABLE_SCHEMA, "tens", partition_as="n DIV 100")
