"""Stored tables that support row-level upserts and deletes by key."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from headway.operators.joins import null_safe_join
from headway.operators.ranking import first_row_per_group
from headway.storage.stored import (
    CommitMarker,
    Partition,
    StoredTable,
    parse_partition_value,
)

MAX_LAYERS = 16


class KeyedTable(StoredTable):
    """A merge-on-read table with one row per key, stored as a base layer plus delta layers.

    Write cost scales with the size of the change, not the table. A partition is compacted into
    one layer once it exceeds ``MAX_LAYERS`` layers. A key must never move between partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: str,
        key: Sequence[str],
        partition_by: str | None = None,
        **layout: str | None,
    ) -> None:
        super().__init__(
            spark, path, f"{columns}, removed BOOLEAN", partition_by, **layout
        )
        self.key = list(key)
        self.layout |= {"columns": columns, "key": self.key}

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        return super().read(partitions).drop("removed")

    def merge(
        self, changes: DataFrame, remove: str = "false", mark: CommitMarker = None
    ) -> None:
        """Upsert one row per key, or delete the key where the SQL predicate ``remove`` is true."""
        self.append(changes.withColumn("removed", expr(remove)), mark)
        layer_counts = Counter(
            parse_partition_value(folder) for folder in self.folders()
        )
        if to_compact := [
            partition for partition, n in layer_counts.items() if n > MAX_LAYERS
        ]:
            self.compact(to_compact)

    def revise(self, stored: DataFrame, wanted: DataFrame) -> None:
        """Replace the ``stored`` subset of rows with ``wanted``, writing only the diff."""
        row_struct = f"struct({', '.join(stored.columns)})"
        old_df = stored.selectExpr(*self.key, f"{row_struct} AS old")
        new_df = wanted.selectExpr(*self.key, f"{row_struct} AS new")
        diff_df = null_safe_join(old_df, new_df, self.key, "full").filter(
            "old IS DISTINCT FROM new"
        )
        changes = diff_df.selectExpr("coalesce(new, old) AS row", "new IS NULL AS gone")
        self.merge(changes.select("row.*", "gone"), remove="gone")

    def _current(self, folders: Sequence[str]) -> DataFrame:
        """Apply the latest change per key to each partition's base (oldest) layer.

        The base layer is large, so only the delta layers are ranked.
        """
        base_layers = set(
            {
                parse_partition_value(folder): folder for folder in reversed(folders)
            }.values()
        )
        df = self._scan(base_layers)
        if delta_layers := set(folders) - base_layers:
            changes = first_row_per_group(
                self._scan(delta_layers), self.key, "write DESC"
            )
            df = null_safe_join(df, changes.select(*self.key), self.key, "anti").union(
                changes
            )
        return df.filter("NOT removed").drop("write")
