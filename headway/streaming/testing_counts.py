"""Sliding-window test counts and mean scores for monitoring the testing season."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from headway.inputs import InputTables
from headway.operators.rates import apply_count_deltas, sums
from headway.operators.scores import on_scale
from headway.sources.scratch import materialize, resolve_output_folder
from headway.storage.keyed import KeyedTable
from headway.storage.partitions import month_partition_sql
from headway.storage.stored import StoredTable
from headway.streaming.batches import FILES_PER_BATCH, run_batches

WINDOW_DAYS = 7

_WINDOW_KEYS = ("window_start", "district_id")
_TOTAL_COLUMNS = ("n_records", "n_scored", "score_total")
_WINDOW_SCHEMA = """
    window_start DATE, district_id BIGINT, n_records BIGINT, n_scored BIGINT, mean_score DOUBLE,
    score_total DECIMAL(38,2)
"""


class WindowCounts:
    """Stores per-window totals and the IDs of the records already counted."""

    def __init__(
        self, spark: SparkSession, output_dir: str, schools: DataFrame
    ) -> None:
        self.counted = StoredTable(
            spark,
            f"{output_dir}/counted_records",
            "record_id BIGINT, test_date DATE",
            "month",
            partition_as=month_partition_sql("test_date"),
            sort_by="record_id",
        )
        self.windows = KeyedTable(
            spark,
            f"{output_dir}/testing_counts",
            _WINDOW_SCHEMA,
            _WINDOW_KEYS,
            "month",
            partition_as=month_partition_sql("window_start"),
            sort_by="window_start",
        )
        self._schools = schools

    def apply(self, batch: DataFrame, batch_id: str) -> None:
        """Add the batch's new records to the window totals.

        Record IDs are committed last so that a replayed batch still sees its records as new.
        """
        if self.counted.commit.mark == batch_id:
            return
        new_records = materialize(self.counted.lacking(batch, "record_id"))
        if self.windows.commit.mark != batch_id:
            deltas = materialize(compute_window_totals(new_records, self._schools))
            totals = apply_count_deltas(
                self.windows.matching(deltas, _WINDOW_KEYS),
                deltas,
                _WINDOW_KEYS,
                _TOTAL_COLUMNS,
            )
            mean_score = expr("try_divide(double(score_total), n_scored)")
            self.windows.merge(
                totals.withColumn("mean_score", mean_score), mark=batch_id
            )
        self.counted.append(new_records, batch_id)


def compute_window_totals(records: DataFrame, schools: DataFrame) -> DataFrame:
    """Compute record counts and score totals per district and sliding window.

    Pre-aggregates by day so that only daily totals are exploded into the overlapping windows.
    """
    daily_totals = (
        records.join(schools, "school_id", "left")
        .groupBy("district_id", "test_date")
        .agg(
            expr("count(*) AS n_records"),
            expr("count(score) AS n_scored"),
            expr("coalesce(sum(score), 0) AS score_total"),
        )
    )
    return (
        daily_totals.withColumn(
            "days_in", expr(f"explode(sequence(0, {WINDOW_DAYS - 1}))")
        )
        .groupBy(expr("date_sub(test_date, days_in) AS window_start"), "district_id")
        .agg(*sums(*_TOTAL_COLUMNS))
    )


def stream_testing_counts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Compute test counts and mean scores per district over seven-day windows that slide daily.

    Results are stored in ``testing_counts``. Each record is counted once, however late it arrives.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    inputs = InputTables(spark, input_dir)
    counts = WindowCounts(spark, output_dir, inputs.table("schools"))
    attempts = (
        inputs.stream("scores", files_per_batch)
        .filter("tested_at IS NOT NULL")
        .selectExpr(
            "record_id",
            "school_id",
            "date(tested_at) AS test_date",
            f"if({on_scale('score')}, score, NULL) AS score",
        )
    )
    checkpoint = f"{output_dir}/_streams/testing_counts"
    run_batches(attempts, inputs.checking(counts.apply), checkpoint, poll_seconds)
    return counts.windows.read().drop("score_total")
