"""Directory listing and small-file I/O through Spark's Hadoop FileSystem API."""

from __future__ import annotations

import re
from typing import NamedTuple
from uuid import uuid4

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


class ParquetFooter(NamedTuple):
    """Parquet footer metadata: leaf column paths (such as ``skills.reading``) and row count."""

    columns: list[str]
    n_rows: int


def _get_java_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark.sparkContext._jvm, name)


def _get_hadoop_conf(spark: SparkSession) -> JavaObject:
    return spark._jsparkSession.sessionState().newHadoopConf()


class Folder:
    """A folder on the local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._new_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._file_system = self._path.getFileSystem(_get_hadoop_conf(spark))

    def has(self, name: str) -> bool:
        return self._file_system.exists(self._child(name))

    def has_file(self, name: str) -> bool:
        return self._file_system.isFile(self._child(name))

    def names_in(self, subfolder: str = ".") -> list[str]:
        """Return the sorted names directly under ``subfolder``, or ``[]`` if it does not exist."""
        if not self.has(subfolder):
            return []
        entries = self._file_system.listStatus(self._child(subfolder))
        return sorted(entry.getPath().getName() for entry in entries)

    def uri_of(self, name: str) -> str:
        return self._file_system.makeQualified(self._child(name)).toUri().toString()

    def read_text(self, name: str) -> str:
        stream = self._file_system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Create a text file atomically. Return False if the path already exists."""
        temp_path = self._child(f"{name}.{uuid4().hex}.draft")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return not self.has(name) and self._file_system.rename(
            temp_path, self._child(name)
        )

    def first_text(self, name: str, text: str) -> str:
        """Create the file with ``text`` if it does not exist, then return its contents."""
        if not self.has(name):
            self.create_text(name, text)
        return self.read_text(name)

    def move(self, name: str, new_name: str) -> bool:
        """Rename a subfolder. Return False if the target exists or the rename fails."""
        target = self._child(new_name)
        self._file_system.mkdirs(target.getParent())
        return not self.has(new_name) and self._file_system.rename(
            self._child(name), target
        )

    def make_temporary(self) -> str:
        """Create a subfolder that is deleted on application exit, and return its name."""
        name = f"scratch-{uuid4().hex}"
        self._file_system.mkdirs(self._child(name))
        self._file_system.deleteOnExit(self._child(name))
        return name

    def remove_temporary(self, name: str) -> None:
        """Delete a subfolder immediately, only if ``make_temporary`` created it in this run."""
        if self._file_system.cancelDeleteOnExit(self._child(name)):
            self._file_system.delete(self._child(name), True)

    def _child(self, name: str) -> JavaObject:
        return self._new_path(self._path, name)


def read_parquet_footer(spark: SparkSession, uri: str) -> ParquetFooter:
    """Read a Parquet footer through the Hadoop FileSystem API without launching a Spark job."""
    path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(
        _get_java_class(spark, "java.net.URI")(uri)
    )
    input_file = _get_java_class(
        spark, "org.apache.parquet.hadoop.util.HadoopInputFile"
    ).fromPath(path, _get_hadoop_conf(spark))
    reader = _get_java_class(spark, "org.apache.parquet.hadoop.ParquetFileReader").open(
        input_file
    )
    try:
        # Fetch all column descriptors as one string to avoid a JVM round trip per column.
        descriptors = reader.getFileMetaData().getSchema().getColumns().toString()
        paths = re.findall(r"\[([^][]+)\] (?:optional|required|repeated) ", descriptors)
        return ParquetFooter(
            [path.replace(", ", ".") for path in paths], reader.getRecordCount()
        )
    finally:
        reader.close()
