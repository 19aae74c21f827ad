"""Historical progress rates restated by current successor school."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr

from headway.inputs import InputTables
from headway.operators.chains import find_chain_ends
from headway.operators.rates import COUNTS, SCHOOL_YEAR, count_progress, sums, with_rate


def progress_by_successor_school(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute rates by final successor school, resolving closures, mergers and id changes.

    ``n_schools`` counts the original schools aggregated into each row.
    """
    inputs = InputTables(spark, input_dir)
    counts = count_progress(inputs.progress(), SCHOOL_YEAR)
    successors = find_chain_ends(inputs.table("schools"), "school_id", "successor_id")
    return with_rate(
        counts.join(successors, "school_id", "left")
        .groupBy(
            "school_year", coalesce("chain_end", "school_id").alias("current_school_id")
        )
        .agg(expr("count(school_id) AS n_schools"), *sums(*COUNTS))
    )
