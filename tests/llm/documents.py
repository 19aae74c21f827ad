"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Sequence
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from headway.sources.small import create_small_df

# Column names the operators use internally, added to test inputs to expose name collisions.
CLASHING_NAMES = """
    _metadata bucket component count digest doc entry file key mix_offset n place row row_no score
    size start target training variant
""".split()

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def documents(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Build a multi-partition DataFrame of doc_id, text, ``extra_schema`` and clashing columns."""
    df = create_small_df(
        spark, rows, f"doc_id BIGINT, text STRING{extra_schema and ', '}{extra_schema}"
    )
    return df.repartition(3).withColumns(
        {name: lit("other") for name in CLASHING_NAMES}
    )


def generate_random_text(rng: Random, n_words: int) -> str:
    """Generate lowercase words from a vocabulary large enough to avoid chance passage overlaps."""
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstv" for vowel in "aeiou"
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", (text or "").translate(_TO_LOWER))


def read_sample_rows(sample_dir: str, table_name: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        f"{sample_dir}/{table_name}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def query_documents(input_dir: str, sql: str) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{input_dir}/documents.parquet").create_view(
            "documents"
        )
        return connection.sql(sql).fetchall()


def append_documents_file(source_dir: Path, rows: Iterable[Sequence]) -> str:
    """Write (doc_id, text) rows to a new Parquet file in ``source_dir`` and return the directory."""
    source_dir.mkdir(exist_ok=True)
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, r, strict=True)) for r in rows], schema
    )
    pq.write_table(
        table, source_dir / f"part {len(list(source_dir.iterdir()))}.parquet"
    )
    return str(source_dir)
