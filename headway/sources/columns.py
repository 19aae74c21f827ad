"""Schema validation: check that every file in a table has the declared columns.

Spark fills columns missing from a Parquet file with nulls, which would silently corrupt reports.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable, Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

from headway.errors import InputError
from headway.sources.files import read_parquet_footer
from headway.sources.small import create_small_df

# Reading up to this many footers sequentially on the driver is faster than launching a Spark job.
FILES_PER_TASK = 100


def require_columns(
    source: str, schema: StructType, actual_columns: Iterable[str]
) -> None:
    if missing := _find_missing_columns(schema, actual_columns):
        raise InputError(f"{source} lacks the columns: {', '.join(missing)}")


def check_parquet_files(
    spark: SparkSession, uris: Collection[str], schema: StructType
) -> None:
    """Raise on the first file with a column missing from both its footer and partition path."""
    for uri in (
        _find_suspect_files(spark, uris, schema) if len(uris) > FILES_PER_TASK else uris
    ):
        require_columns(
            uri,
            schema,
            [*read_parquet_footer(spark, uri).columns, *_parse_partition_columns(uri)],
        )


def _find_suspect_files(
    spark: SparkSession, uris: Collection[str], schema: StructType
) -> Iterator[str]:
    """Check files on the executors and return those missing columns or unreadable by Arrow."""

    def has_columns(uri: str) -> bool:
        try:
            columns = [column.path for column in pq.read_metadata(uri).schema]
        except (OSError, pa.ArrowException):
            return False
        return not _find_missing_columns(
            schema, [*columns, *_parse_partition_columns(uri)]
        )

    @arrow_udf("boolean")
    def has_columns_udf(batch: pa.Array) -> pa.Array:
        return pa.array(map(has_columns, batch.to_pylist()), pa.bool_())

    files = create_small_df(spark, zip(uris), "uri STRING").repartition(
        len(uris) // FILES_PER_TASK
    )
    # Mark the UDF nondeterministic so Spark does not push the filter below the repartition.
    return (
        row.uri
        for row in files.filter(~has_columns_udf.asNondeterministic()("uri")).collect()
    )


def _parse_partition_columns(uri: str) -> list[str]:
    return re.findall(r"/(\w+)=", uri)


def _find_missing_columns(
    schema: StructType, actual_columns: Iterable[str]
) -> list[str]:
    normalized_names = {name.lower() for name in actual_columns}
    return [leaf for leaf in _iter_leaf_columns(schema) if leaf not in normalized_names]


def _iter_leaf_columns(schema: StructType, prefix: str = "") -> Iterator[str]:
    """Yield the dotted path of each leaf column, such as ``score`` or ``skills.reading``."""
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from _iter_leaf_columns(field.dataType, f"{prefix}{field.name}.")
        else:
            yield prefix + field.name
