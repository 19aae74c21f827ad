"""Batch and streaming readers for input tables.

A table is read from ``<input_dir>/<name>.parquet``, falling back to ``<name>.csv``. Either path
can be a single file or a folder of files.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from headway.errors import InputError
from headway.sources.columns import check_parquet_files, require_columns
from headway.sources.files import Folder
from headway.sources.formats import FILE_FORMATS, get_read_options
from headway.sources.schemas import SCHEMAS


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read a table using its declared schema, which every file must conform to."""
    return TableFiles(spark, input_dir, name).read()


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int,
    file_format: str = "parquet",
) -> DataFrame:
    """Create a streaming DataFrame from a single file or from files arriving in a folder."""
    parent, name = posixpath.split(path.rstrip("/"))
    if Folder(spark, parent or ".").has_file(name):
        # The streaming file source rejects a single-file path but accepts a glob matching it.
        path = posixpath.join(parent, "{" + name + "}")
    return (
        spark.readStream.schema(schema)
        .options(maxFilesPerTrigger=files_per_batch, **get_read_options(file_format))
        # By default, Spark skips files more than a week older than the newest file.
        .option("maxFileAge", "36500d")
        .load(path, file_format)
    )


def fingerprint_tables(
    spark: SparkSession, input_dir: str, table_names: Iterable[str]
) -> str:
    """Return a fingerprint that changes when the tables' files are added, removed or replaced."""
    paths = [TableFiles(spark, input_dir, name).path for name in table_names]
    files = spark.read.load(paths, format="binaryFile", recursiveFileLookup=True)
    digest_sql = "concat_ws(':', count(*), hex(bit_xor(xxhash64(path, length, modificationTime))))"
    return files.selectExpr(digest_sql).first()[0]


class TableFiles:
    """Locates, validates and reads the files of one input table."""

    def __init__(self, spark: SparkSession, input_dir: str, name: str) -> None:
        self._spark, self._schema = spark, SCHEMAS[name]
        folder = Folder(spark, str(input_dir))
        available_formats = [
            suffix for suffix in FILE_FORMATS if folder.has(f"{name}.{suffix}")
        ]
        if not available_formats:
            raise InputError(f"{input_dir} has no table {name}")
        self._format = available_formats[0]
        self._checked: set[str] = set()
        self.path = f"{input_dir}/{name}.{self._format}"

    def read(self) -> DataFrame:
        return self._as_declared(self.scan())

    def stream(self, files_per_batch: int) -> DataFrame:
        """Read the table as a stream that processes each file once."""
        schema = self.scan().schema
        df = stream_files(self._spark, self.path, schema, files_per_batch, self._format)
        return self._as_declared(df)

    def scan(self) -> DataFrame:
        """Read the raw rows without casting, validating any files added since the last scan."""
        if self._format == "csv":
            # The CSV reader validates every other file's header against the one checked here.
            df = self._spark.read.options(**get_read_options("csv")).csv(self.path)
            require_columns(self.path, self._schema, df.columns)
        else:
            df = self._spark.read.schema(self._schema).parquet(self.path)
            new_files = set(df.inputFiles()) - self._checked
            check_parquet_files(self._spark, new_files, self._schema)
            self._checked |= new_files
        return df

    def _as_declared(self, df: DataFrame) -> DataFrame:
        return (
            df.selectExpr(*map(_cast_column_sql, self._schema))
            if self._format == "csv"
            else df
        )


def _cast_column_sql(field: StructField, prefix: str = "") -> str:
    """Build SQL that casts a string column to its declared type. Invalid values become null."""
    if isinstance(field.dataType, StructType):
        casts = ", ".join(
            _cast_column_sql(child, f"{prefix}{field.name}.")
            for child in field.dataType
        )
        return f"struct({casts}) AS {field.name}"
    return f"try_cast(`{prefix}{field.name}` AS {field.dataType.simpleString()}) AS {field.name}"
