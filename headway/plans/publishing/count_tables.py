"""Public counts of tested students by school and income group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from headway.inputs import InputTables
from headway.operators.rates import SCHOOL_YEAR
from headway.operators.suppression import suppress_small_cells
from headway.rules import MIN_GROUP_SIZE
from headway.sources.scratch import materialize, resolve_output_folder
from headway.storage.releases import publish


def complementary_masking(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    min_group_size: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Suppress small counts, plus complementary cells so none can be derived from its row or column.

    The returned DataFrame retains all counts and is for internal use. The published
    ``public_counts`` table sets suppressed counts to null and omits the ``is_small`` flag.
    """
    inputs = InputTables(spark, input_dir)
    n_students = expr("count(*) AS n_students")
    counts = inputs.yearly().groupBy(*SCHOOL_YEAR, "income_group").agg(n_students)
    cells = materialize(
        suppress_small_cells(
            inputs.with_school(counts),
            tables=["school_year", "district_id"],
            row="school_id",
            column="income_group",
            count="n_students",
            min_count=min_group_size,
        )
    )
    public_counts = cells.withColumn(
        "n_students", expr("if(masked, NULL, n_students)")
    ).drop("is_small")
    publish(public_counts, f"{resolve_output_folder(spark, output_dir)}/public_counts")
    return cells
