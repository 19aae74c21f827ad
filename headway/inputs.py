"""Common views over the input tables, used by most jobs.

The views include every score and student column; Spark prunes those a job does not use.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from headway.operators.bands import Band, Bands, evaluate_progress
from headway.operators.joins import MAX_BROADCAST_ROWS
from headway.operators.scores import latest_per_year, link_prior_scores, valid_scores
from headway.sources.small import collect_bounded
from headway.sources.tables import TableFiles, read_table

# The bands table is maintained manually, so more rows than this indicates the wrong input.
MAX_BANDS = 10_000

# A job's per-student sorts, joins and aggregations share one task, using up to ~700 bytes a score.
SCORES_PER_TASK = 250_000
# Above this, shuffle blocks get too small. ``spark.sql.shuffle.partitions`` can raise the cap.
MAX_TASKS = 20_000


class InputTables:
    """Reader for the tables in one input directory."""

    def __init__(self, spark: SparkSession, input_dir: str) -> None:
        self._spark = spark
        self._input_dir = input_dir
        self._tables: dict[str, DataFrame] = {}
        self._counts: dict[str, int] = {}
        self._streamed: list[TableFiles] = []

    def table(self, name: str) -> DataFrame:
        """Read a table, listing its files only once so all steps of a job see the same rows."""
        if name not in self._tables:
            self._tables[name] = read_table(self._spark, self._input_dir, name)
        return self._tables[name]

    def stream(self, name: str, files_per_batch: int) -> DataFrame:
        """Read a table as a stream that ingests each file once."""
        self._streamed.append(TableFiles(self._spark, self._input_dir, name))
        return self._streamed[-1].stream(files_per_batch)

    def checking(
        self, handler: Callable[[DataFrame, str], None]
    ) -> Callable[[DataFrame, str], None]:
        """Wrap a micro-batch handler so that it fails if an ingested file is missing a column."""

        def validate_and_process(batch_df: DataFrame, batch_id: str) -> None:
            for table_files in self._streamed:
                table_files.scan()
            handler(batch_df, batch_id)

        return validate_and_process

    def bands(self) -> Bands:
        """Load the current score bands and their growth targets. Raise if any bands overlap."""
        return Bands(
            Band(*row)
            for row in collect_bounded(self.table("bands"), MAX_BANDS, "bands")
        )

    def yearly(self) -> DataFrame:
        """Return the official score for each registered student and year."""
        return self.with_student(self.by_student(self._latest()))

    def linked(self, carry: Sequence[str] = ()) -> DataFrame:
        """Return yearly scores with their prior-year scores, null where there is none."""
        return self.with_student(
            link_prior_scores(self.by_student(self._latest()), carry)
        )

    def pairs(self, carry: Sequence[str] = ()) -> DataFrame:
        """Return the yearly scores that have a prior-year score."""
        return self.linked(carry).filter("prior_score IS NOT NULL")

    def progress(self, carry: Sequence[str] = ()) -> DataFrame:
        """Return yearly scores with their prior-year scores, growth targets and outcomes."""
        return evaluate_progress(self.linked(carry), self.bands())

    def by_student(self, yearly_df: DataFrame) -> DataFrame:
        """Repartition student-year rows by student, scaling the partitions to the score count.

        Spark sizes partitions by compressed input, ignoring downstream sorts and aggregations. Its
        default partitioning is used only when one task per core is enough.
        """
        n_tasks = math.ceil(self._count("scores") / SCORES_PER_TASK)
        shuffle_partitions = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        if n_tasks <= min(
            shuffle_partitions, self._spark.sparkContext.defaultParallelism
        ):
            return yearly_df
        return yearly_df.repartition(
            min(n_tasks, max(MAX_TASKS, shuffle_partitions)), "student_id"
        )

    def with_student(self, df: DataFrame) -> DataFrame:
        """Join the students table, adding its columns and dropping unregistered students.

        The inner join is deliberate. Spark would push a semi join below the retest
        deduplication, and then shuffle all of a student's raw rows to a single task.

        A large students table is never broadcast. Spark would estimate the size of the ids from
        their share of the compressed files, but as a hash table they take about 50 times that.
        """
        students = self.table("students")
        if self._count("students") > MAX_BROADCAST_ROWS:
            students = students.hint("merge")
        return df.join(students, "student_id")

    def with_school(self, df: DataFrame) -> DataFrame:
        """Left join the schools table. Its columns are null for unmatched rows."""
        return df.join(self.table("schools"), "school_id", "left")

    def _count(self, name: str) -> int:
        if name not in self._counts:
            self._counts[name] = self.table(name).count()
        return self._counts[name]

    def _latest(self) -> DataFrame:
        return latest_per_year(valid_scores(self.table("scores")))
