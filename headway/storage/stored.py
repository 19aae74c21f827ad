"""Result tables with atomic commits, so an interrupted job never leaves a partial write visible.

Spark's overwrite mode deletes the old files before the new ones are fully written. Instead, each
write goes to a new folder and becomes visible only once a small commit file references it::

    report/_commits/000000002.json
    report/write=000000001-9f2c41d0/school_year=2025/part-....parquet
    report/write=000000002-5be07a13/school_year=2026/part-....parquet

Files are never deleted, so readers of an earlier snapshot are unaffected. ``superseded`` lists
the folders that a retention policy may delete. Each table supports one writer at a time.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit
from pyspark.sql.types import StringType, StructField, StructType

from headway.errors import StorageError
from headway.operators.joins import null_safe_join, prepare_lookup_table
from headway.operators.ranking import select_unseen_rows
from headway.sources.files import Folder, read_parquet_footer
from headway.sources.formats import FILE_FORMATS, get_read_options, get_write_options
from headway.sources.small import collect_bounded, create_small_df

log = logging.getLogger(__name__)

# A partition column value: an integer, a simple string or null.
Partition = int | str | None
# Records what a writer has processed, such as a micro-batch ID.
CommitMarker = str | list | None

MAX_PARTITIONS = 10_000

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Commit:
    """A complete table snapshot. Version 0 is the state before the first write."""

    version: int = 0
    # Constructor arguments needed to reopen the table.
    layout: dict = field(default_factory=dict)
    folders: list[str] = field(default_factory=list)
    mark: CommitMarker = None


class CommitLog:
    """A table's commit history, stored as one JSON file per version."""

    def __init__(self, table_folder: Folder) -> None:
        self._folder = table_folder
        names = [
            name for name in table_folder.names_in("_commits") if name.endswith(".json")
        ]
        self._latest = (
            self._load(int(names[-1].removesuffix(".json"))) if names else Commit()
        )

    def latest(self) -> Commit:
        while self._folder.has(self._file(self._latest.version + 1)):
            self._latest = self._load(self._latest.version + 1)
        return self._latest

    def add(self, commit: Commit) -> bool:
        """Append a commit. Return False if another writer already committed that version."""
        return self._folder.create_text(
            self._file(commit.version), json.dumps(asdict(commit))
        )

    def _load(self, version: int) -> Commit:
        return Commit(**json.loads(self._folder.read_text(self._file(version))))

    @staticmethod
    def _file(version: int) -> str:
        return f"_commits/{version:09d}.json"


class StoredTable:
    """A Parquet or CSV table, optionally partitioned by ``partition_by``.

    ``partition_by`` names an existing column or one derived from the SQL expression
    ``partition_as``. Derived partitions are sorted by ``sort_by`` to enable data skipping.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: str,
        partition_by: str | None = None,
        file_format: str = "parquet",
        *,
        partition_as: str | None = None,
        sort_by: str | None = None,
    ) -> None:
        if file_format not in FILE_FORMATS:
            raise StorageError(f"the file format must be one of {FILE_FORMATS}")
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(columns)
        self.partition_by = partition_by
        self.file_format = file_format
        self._partition_as = partition_as
        self._sort_by = sort_by
        self.layout = {
            "columns": columns,
            "partition_by": partition_by,
            "file_format": file_format,
            "partition_as": partition_as,
            "sort_by": sort_by,
        }
        self._folder = Folder(spark, path)
        self._commits = CommitLog(self._folder)
        if (
            self.commit.folders
            and self.commit.layout.get("partition_as") != partition_as
        ):
            raise StorageError(
                f"{path} is partitioned in another way; use a new output folder"
            )

    @property
    def commit(self) -> Commit:
        return self._commits.latest()

    def folders(self, partitions: Collection[Partition] | None = None) -> list[str]:
        """Return the current snapshot's data folders, relative to ``path``, oldest first."""
        if partitions is None:
            return self.commit.folders
        values = {
            _NULL_PARTITION if value is None else str(value) for value in partitions
        }
        return [
            folder
            for folder in self.commit.folders
            if parse_partition_value(folder) in values
        ]

    def superseded(self) -> list[str]:
        """Return folders that were replaced or belong to an interrupted or in-progress write."""
        write_dirs = [
            name for name in self._folder.names_in() if name.startswith("write=")
        ]
        all_folders = {
            folder for name in write_dirs for folder in self._folders_of(name) or [name]
        }
        return sorted(all_folders - set(self.folders()))

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to the given partitions."""
        return self._current(self.folders(partitions))

    def matching(
        self,
        df: DataFrame,
        on: Sequence[str],
        partitions: Collection[Partition] | None = None,
    ) -> DataFrame:
        """Return the stored rows that match ``df`` in a null-safe semi join on the keys ``on``.

        With ``partition_as``, ``partitions`` defaults to those present in ``df``. A key range
        filter is pushed down to the scan, and a small batch does not shuffle the stored rows.
        """
        if partitions is None and self._partition_as and self.folders():
            partitions = collect_partition_values(df, self._partition_as)
        stored_df = self.read(partitions)
        if not self.folders(partitions):
            return stored_df
        keys = prepare_lookup_table(df.select(*on).distinct())
        return null_safe_join(
            stored_df.filter(_build_key_range_filter(keys)), keys, on, "semi"
        )

    def lacking(
        self, df: DataFrame, key: str, partitions: Collection[Partition] | None = None
    ) -> DataFrame:
        """Return the rows of ``df`` whose ``key`` is not stored yet, deduplicated by that key."""
        return select_unseen_rows(df, self.matching(df, [key], partitions), key)

    def append(self, df: DataFrame, mark: CommitMarker = None) -> None:
        """Append ``df`` to the table."""
        self.replace(df, partitions=[], mark=mark)

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[Partition] | None = None,
        mark: CommitMarker = None,
    ) -> None:
        """Atomically overwrite the given partitions, or the whole table, with ``df``."""
        base_commit = self.commit
        replaced = set(self.folders(partitions))
        retained = [folder for folder in base_commit.folders if folder not in replaced]
        version = base_commit.version + 1
        write_dir = f"write={version:09d}-{uuid4().hex[:8]}"
        casts = [
            f"CAST({c.name} AS {c.dataType.simpleString()}) {c.name}"
            for c in self.schema
        ]
        self._arranged(df.selectExpr(*casts)).write.save(
            f"{self.path}/{write_dir}",
            format=self.file_format,
            partitionBy=self.partition_by,
            **get_write_options(self.file_format),
        )
        mark = base_commit.mark if mark is None else mark
        new_commit = Commit(
            version, self.layout, retained + self._folders_of(write_dir), mark
        )
        if not self._commits.add(new_commit):
            raise StorageError(f"another writer changed {self.path} first")
        log.info(
            "stored %s/%s in place of %d folders", self.path, write_dir, len(replaced)
        )

    def compact(self, partitions: Collection[Partition] | None = None) -> None:
        """Compact the folders left by small incremental writes into one per partition."""
        self.replace(self._current(self.folders(partitions)), partitions)

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Add the derived partition column, if any, then rebalance and sort for writing.

        Without the shuffle, every task would write a small file to every partition.
        """
        if self._partition_as is None:
            return df
        partitioned_df = df.withColumn(self.partition_by, F.expr(self._partition_as))
        sort_keys = filter(None, (self.partition_by, self._sort_by))
        return partitioned_df.hint("rebalance", self.partition_by).sortWithinPartitions(
            *sort_keys
        )

    def _current(self, folders: Sequence[str]) -> DataFrame:
        """Read the current rows from ``folders``, which are ordered oldest first."""
        return self._scan(folders).drop("write")

    def _scan(self, folders: Collection[str]) -> DataFrame:
        """Read all rows in ``folders``, with a ``write`` column that sorts in commit order."""
        schema = StructType([*self.schema, StructField("write", StringType())])
        if not folders:
            return create_small_df(self.spark, [], schema)
        return (
            self.spark.read.format(self.file_format)
            .schema(schema)
            .options(basePath=self.path, **get_read_options(self.file_format))
            .load([f"{self.path}/{folder}" for folder in folders])
            .selectExpr(*schema.names)
        )

    def _folders_of(self, write_dir: str) -> list[str]:
        """Return the folders of a single write that contain rows."""
        names = self._folder.names_in(write_dir)
        if self.partition_by is not None:
            return [
                f"{write_dir}/{name}"
                for name in names
                if name.startswith(f"{self.partition_by}=")
            ]
        files = [f"{write_dir}/{name}" for name in names if name.startswith("part-")]
        # Spark writes one file even for an empty DataFrame.
        if len(files) == 1 and self.file_format == "parquet":
            return (
                [write_dir]
                if read_parquet_footer(self.spark, self._folder.uri_of(*files)).n_rows
                else []
            )
        return [write_dir]


def collect_partition_values(df: DataFrame, expr: str) -> set[Partition]:
    """Collect the distinct values of a partition column or SQL expression in ``df``."""
    values = df.selectExpr(expr).distinct()
    return {
        row[0] for row in collect_bounded(values, MAX_PARTITIONS, f"values of {expr}")
    }


def _build_key_range_filter(keys: DataFrame) -> Column:
    """Build a min/max predicate covering all keys, for pushdown against Parquet statistics."""
    ranges = keys.selectExpr(
        *(f"(min({c}), max({c}), any({c} IS NULL))" for c in keys.columns)
    )
    condition = lit(True)
    for name, (low, high, has_null) in zip(keys.columns, ranges.first(), strict=True):
        in_range = col(name).between(low, high)
        condition &= in_range | isnull(name) if has_null else in_range
    return condition


def parse_partition_value(folder: str) -> str:
    """Return the partition value in a folder path, or an empty string if unpartitioned."""
    return folder.partition("/")[2].partition("=")[2]
