"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names."""

from __future__ import annotations

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from headway.errors import StorageError
from headway.session import spark_settings
from headway.sources.files import Folder

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scoped_scratch_folders: ContextVar[list[str]] = ContextVar("made_in_scope")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only local mode falls back to a temp folder."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not folder:
        if not sc.master.startswith("local"):
            raise StorageError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="headway-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if not checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, defaulting to a unique path in the shared folder for ad hoc runs."""
    return str(output_dir or f"{get_shared_folder(spark)}/output-{uuid4().hex}")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage. The checkpoint survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a shared scratch folder that is deleted when its ``scratch_scope`` or the run ends."""
    shared_folder = get_shared_folder(spark)
    name = Folder(spark, shared_folder).make_temporary()
    _scoped_scratch_folders.get([]).append(name)
    return f"{shared_folder}/{name}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch folders that this thread created inside the block."""
    created_folders: list[str] = []
    token = _scoped_scratch_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        shared_folder = Folder(spark, get_shared_folder(spark))
        for name in created_folders:
            shared_folder.remove_temporary(name)


def write_scratch(df: DataFrame, folder: str | None = None) -> str:
    """Write ``df`` to a scratch folder as Parquet, clean up shuffle files, and return the path."""
    path = f"{folder or create_scratch_folder(df.sparkSession)}/rows"
    with spark_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path, compression="zstd")
    return path


def stage(df: DataFrame) -> DataFrame:
    """Like ``materialize``, but for large results: Parquet adds compression and column pruning."""
    return df.sparkSession.read.schema(df.schema).parquet(write_scratch(df))


def stage_result(spark: SparkSession, build_df: Callable[[], DataFrame]) -> DataFrame:
    """Stage the result of ``build_df`` and delete any intermediate tables it staged."""
    folder = create_scratch_folder(spark)
    with scratch_scope(spark):
        df = build_df()
        return spark.read.schema(df.schema).parquet(write_scratch(df, folder))
