"""Helpers for writing small input tables. Columns omitted from a row default to null."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from headway.sources.schemas import SCHEMAS


def band(number: int, lo: int | str, hi: int | str, required_growth: int | str) -> dict:
    bounds = {"lo": Decimal(lo), "hi": Decimal(hi)}
    return {"band": number, **bounds, "required_growth": Decimal(required_growth)}


DEFAULT_BANDS = [band(n + 1, 100 * n, 100 * n + 100, 100 - 25 * n) for n in range(5)]


def score(
    record_id: int,
    student_id: int | None,
    year: int,
    points: int | str | None,
    **overrides: object,
) -> dict:
    """Build a score record, by default tested on 1 March at school 1 and received the next day."""
    return {
        "record_id": record_id,
        "student_id": student_id,
        "school_id": 1,
        "school_year": year,
        "tested_at": datetime(year, 3, 1),
        "score": None if points is None else Decimal(points),
        "received_at": datetime(year, 3, 2),
        **overrides,
    }


def write_input_tables(input_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables. Omitted tables are empty, except bands, which uses ``DEFAULT_BANDS``."""
    for table_name, rows in {
        **dict.fromkeys(SCHEMAS, ()),
        "bands": DEFAULT_BANDS,
        **tables,
    }.items():
        append_table_file(input_dir, table_name, rows)
    return str(input_dir)


def append_table_file(
    input_dir: Path | str,
    table_name: str,
    rows: Iterable[dict],
    without: Iterable[str] = (),
) -> None:
    """Append a Parquet file to a table, dropping the columns listed in ``without``."""
    table_dir = Path(input_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    path = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    # Spark ignores files with a leading underscore, so it never reads a partially written file.
    temp_path = path.with_name(f"_{path.name}")
    table = pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table_name]))
    pq.write_table(table.drop_columns(list(without)), temp_path)
    temp_path.rename(path)


def make_student_rows(*student_ids: int) -> list[dict]:
    return [{"student_id": student_id} for student_id in student_ids]
