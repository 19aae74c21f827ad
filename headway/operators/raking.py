"""Raking (iterative proportional fitting): weight participants to match known marginal totals."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType


def rake(
    cells: DataFrame,
    group_cols: Sequence[str],
    margin_cols: Sequence[str],
    n_rounds: int,
) -> DataFrame:
    """Add the ``weight`` per tested student to cells with ``n_due`` and ``n_tested``.

    Each round visits ``margin_cols`` in order and scales each category's weighted tested count to
    its due count. A group is a contingency table with one row per combination of categories, so
    its size does not depend on how many students it has. Each task rakes many groups at once.
    """

    def rake_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_group(batches, group_cols):
            margins = [
                _factorise_columns(table, [*group_cols, column])
                for column in margin_cols
            ]
            yield from table.append_column(
                "weight", _fit_weights(table, margins, n_rounds)
            ).to_batches()

    schema = StructType([*cells.schema, StructField("weight", DoubleType())])
    sorted_cells = cells.repartition(*group_cols).sortWithinPartitions(
        *group_cols, *margin_cols
    )
    return sorted_cells.mapInArrow(rake_partition, schema)


def _fit_weights(
    cells: pa.Table, margins: Sequence[np.ndarray], n_rounds: int
) -> pa.Array:
    """Fit raking weights. In each margin, cells with the same integer code share a target total."""
    n_due = cells["n_due"].to_numpy()
    n_tested = cells["n_tested"].to_numpy()
    targets = [np.bincount(margin, n_due) for margin in margins]
    weights = np.where(n_tested > 0, 1.0, 0.0)
    for _ in range(n_rounds):
        for margin, target in zip(margins, targets, strict=True):
            weighted_totals = np.bincount(margin, weights * n_tested)
            factors = np.divide(
                target,
                weighted_totals,
                out=np.ones_like(target),
                where=weighted_totals > 0,
            )
            weights *= factors[margin]
    return pa.array(weights, mask=n_tested == 0)


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], group_cols: Sequence[str]
) -> Iterator[pa.Table]:
    """Rebatch sorted input so that no group spans two batches."""
    pending_batches = []
    for batch in batches:
        table = pa.Table.from_batches([*pending_batches, batch])
        group_codes = _factorise_columns(table, group_cols)
        last_group_start = int(np.argmax(group_codes == group_codes[-1]))
        if last_group_start:
            yield table.slice(0, last_group_start)
        pending_batches = table.slice(last_group_start).to_batches()
    if pending_batches:
        yield pa.Table.from_batches(pending_batches)


def _factorise_columns(table: pa.Table, columns: Sequence[str]) -> np.ndarray:
    """Return a 0-based code per row. Rows with equal values, including nulls, share a code."""
    codes = np.zeros(len(table), dtype=np.int64)
    for name in columns:
        encoded = pc.dictionary_encode(
            table[name].combine_chunks(), null_encoding="encode"
        )
        combined = codes * len(encoded.dictionary) + encoded.indices.to_numpy()
        codes = np.unique(combined, return_inverse=True)[1]
    return codes
