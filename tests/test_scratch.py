"""Test the lifecycle of intermediate tables in the shared folder."""

from pathlib import Path

import pytest

from headway.sources.files import Folder
from headway.sources.scratch import (
    create_scratch_folder,
    scratch_scope,
    stage_result,
    write_scratch,
)


def test_scratch_scope_cleans_up_only_its_own_folders_even_on_error(spark):
    preexisting = Path(create_scratch_folder(spark))
    with scratch_scope(spark):
        outer = Path(create_scratch_folder(spark))
        with pytest.raises(LookupError), scratch_scope(spark):
            inner = Path(write_scratch(spark.range(3)))
            raise LookupError
        assert outer.exists() and not inner.exists()
    assert preexisting.exists() and not outer.exists()


def test_staged_result_is_readable_after_intermediate_cleanup(spark):
    paths = []

    def build_result():
        paths.append(write_scratch(spark.range(5)))
        return spark.read.parquet(*paths).filter("id > 2")

    result = stage_result(spark, build_result)

    assert not Path(*paths).exists()
    assert sorted(row.id for row in result.collect()) == [3, 4]


def test_cleanup_skips_folders_not_created_by_current_run(spark, tmp_path):
    (tmp_path / "scratch-earlier").mkdir()
    Folder(spark, str(tmp_path)).remove_temporary("scratch-earlier")
    assert (tmp_path / "scratch-earlier").exists()
