"""Helpers for reading corpus tables and working with document keys."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit, struct

from headway.operators.joins import null_safe_join, prepare_lookup_table

# ``variant`` is a hash that distinguishes different texts with the same id or a null id.
TEXT_KEY = ("doc_id", "variant")


def table_path(input_dir: str, name: str) -> str:
    return f"{input_dir}/{name}.parquet"


def read_corpus(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read a corpus table from a Parquet file or directory.

    ``name`` is one of documents, pages, labels, benchmark or conversations.
    """
    return spark.read.parquet(table_path(input_dir, name))


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col(column), lit(""))


def text_key() -> dict[str, Column]:
    return {"doc_id": col("doc_id").cast("bigint"), "variant": F.hash(text_or_empty())}


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id``, ``variant`` and ``text``, to avoid conflicts with other columns."""
    return docs.select(*_alias_columns(text_key()), text_or_empty().alias("text"))


def pack_rows(df: DataFrame, key_cols: Mapping[str, Column]) -> DataFrame:
    """Select ``key_cols`` and nest the full row in a ``row`` struct to avoid name collisions."""
    return df.select(*_alias_columns(key_cols), struct("*").alias("row"))


def anti_join(
    df: DataFrame, key_cols: Mapping[str, Column], excluded_df: DataFrame
) -> DataFrame:
    """Return the rows of ``df`` that have no match in ``excluded_df``, unchanged.

    The join is null-safe and matches ``key_cols`` to the ``excluded_df`` columns of the same name.
    """
    keys_df = prepare_lookup_table(excluded_df.select(*key_cols).distinct())
    return null_safe_join(
        pack_rows(df, key_cols), keys_df, list(key_cols), "anti"
    ).select("row.*")


def _alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
