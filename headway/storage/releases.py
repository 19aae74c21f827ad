"""Versioned releases of results for consumers who do not use this library.

Each release is a self-contained folder holding only that release's data, readable by any tool.
Drafts and the commit log that tracks the current release are stored outside it::

    releases/report-000002-5be07a13/school_year=2026/part-....parquet
    report/_commits/000000002.json

A release moves to its final path only once complete and validated. Earlier releases are immutable.
"""

from __future__ import annotations

import logging
import posixpath
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from headway.errors import StorageError
from headway.sources.files import Folder
from headway.sources.formats import FILE_FORMATS, get_read_options, get_write_options
from headway.sources.schemas import as_ddl
from headway.storage.stored import Commit, CommitLog

log = logging.getLogger(__name__)


class DraftRelease:
    """A draft of the next release of ``path``, which has the form ``<output folder>/<name>``."""

    def __init__(
        self, spark: SparkSession, path: str, file_format: str = "parquet"
    ) -> None:
        if file_format not in FILE_FORMATS:
            raise StorageError(f"the file format must be one of {FILE_FORMATS}")
        self._spark = spark
        self._file_format = file_format
        self._commits = CommitLog(Folder(spark, path))
        self._version = self._commits.latest().version + 1
        self._output_dir, name = posixpath.split(path)
        release_name = f"{name}-{self._version:06d}-{uuid4().hex[:8]}"
        self._draft = f"{name}/_drafts/{release_name}"
        self._final = f"releases/{release_name}"
        self._tables: dict[str, str] = {}

    def write(
        self, df: DataFrame, table: str = "", partition_by: str | None = None
    ) -> DataFrame:
        """Write ``df`` to the draft, in the ``table`` subfolder if given, and read it back."""
        folder = posixpath.join(self._output_dir, self._draft, table)
        options = get_write_options(self._file_format)
        df.write.save(folder, self._file_format, partitionBy=partition_by, **options)
        self._tables[table] = as_ddl(df.schema)
        return _read_release_files(
            self._spark, folder, self._tables[table], self._file_format
        )

    def release(self) -> str:
        """Publish the draft as the current release and return its folder path."""
        layout = {
            "release": self._final,
            "tables": self._tables,
            "file_format": self._file_format,
        }
        if not Folder(self._spark, self._output_dir).move(self._draft, self._final):
            raise StorageError(f"could not move {self._draft} to {self._final}")
        if not self._commits.add(Commit(self._version, layout)):
            raise StorageError(f"another release came before {self._final}")
        folder = posixpath.join(self._output_dir, self._final)
        log.info("the folder to hand over is %s", folder)
        return folder


def publish(
    df: DataFrame,
    path: str,
    partition_by: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Publish ``df`` as the next release of ``path`` and read it back."""
    draft = DraftRelease(df.sparkSession, path, file_format)
    draft.write(df, partition_by=partition_by)
    draft.release()
    return read_release(df.sparkSession, path)


def get_latest_release_folder(spark: SparkSession, path: str) -> str:
    """Return the folder of the latest committed release."""
    return posixpath.join(posixpath.dirname(path), _current(spark, path)["release"])


def read_release(spark: SparkSession, path: str, table: str = "") -> DataFrame:
    layout = _current(spark, path)
    folder = posixpath.join(posixpath.dirname(path), layout["release"], table)
    return _read_release_files(
        spark, folder, layout["tables"][table], layout["file_format"]
    )


def _current(spark: SparkSession, path: str) -> dict:
    layout = CommitLog(Folder(spark, path)).latest().layout
    if "release" not in layout:
        raise StorageError(f"nothing has been released as {path}")
    return layout


def _read_release_files(
    spark: SparkSession, folder: str, ddl: str, file_format: str
) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    df = spark.read.load(folder, file_format, schema, **get_read_options(file_format))
    return df.select(*schema.names)
