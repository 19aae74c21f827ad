"""Helpers for writing and reading job output tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from headway.errors import StorageError
from headway.sources.files import Folder
from headway.sources.schemas import as_ddl
from headway.storage.keyed import KeyedTable
from headway.storage.releases import read_release
from headway.storage.stored import CommitLog, StoredTable


def overwrite_table(
    df: DataFrame,
    path: str,
    partition_by: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and read it back."""
    table = StoredTable(
        df.sparkSession, path, as_ddl(df.schema), partition_by, file_format
    )
    table.replace(df)
    return table.read()


def open_stored_table(spark: SparkSession, path: str) -> StoredTable:
    """Open a table using the schema and format recorded in its latest commit."""
    layout = CommitLog(Folder(spark, path)).latest().layout
    if "columns" not in layout:
        raise StorageError(f"no table has been stored at {path}")
    return (KeyedTable if "key" in layout else StoredTable)(spark, path, **layout)


def read_stored_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current snapshot of a stored table or published release."""
    if "release" in CommitLog(Folder(spark, path)).latest().layout:
        return read_release(spark, path)
    return open_stored_table(spark, path).read()
