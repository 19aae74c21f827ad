"""Progress rates for data other than test scores, using customer orders as an example."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from headway.inputs import InputTables
from headway.operators.bands import Band, Bands, evaluate_progress
from headway.operators.rates import COUNTS, count_progress, sums, with_rate
from headway.operators.scores import (
    as_scores,
    latest_per_year,
    link_prior_scores,
    valid_scores,
)

# Example targets for order values, which are valid from 0 up to the limit.
ORDER_VALUE_LIMIT = 500_000
ORDER_BANDS = Bands(
    [
        Band(1, lo=0, hi=100_000, required_growth=100_000),
        Band(2, lo=100_000, hi=200_000, required_growth=75_000),
        Band(3, lo=200_000, hi=300_000, required_growth=50_000),
        Band(4, lo=300_000, hi=400_000, required_growth=25_000),
        Band(5, lo=400_000, hi=500_000, required_growth=0),
    ]
)


def progress_by_region(
    spark: SparkSession, input_dir: str, *, year: int = 2000
) -> DataFrame:
    """Compute each region's share of customers whose last order of the year met its growth target."""
    inputs = InputTables(spark, input_dir)
    # A range filter on the raw column is pushed down to the Parquet scan; a filter on year() is not.
    orders = inputs.table("orders").filter(
        f"o_orderdate >= TIMESTAMP_NTZ '{year - 1}-01-01'"
        f" AND o_orderdate < TIMESTAMP_NTZ '{year + 1}-01-01'"
    )
    scores = as_scores(
        orders,
        record="o_orderkey",
        entity="o_custkey",
        time="o_orderdate",
        period="year(o_orderdate)",
        score="o_totalprice",
    )
    linked_scores = link_prior_scores(
        latest_per_year(valid_scores(scores, ORDER_VALUE_LIMIT))
    )
    progress = evaluate_progress(
        linked_scores.filter(f"school_year = {year}"), ORDER_BANDS
    )
    nation_counts = count_progress(
        progress.join(inputs.table("customer"), expr("student_id = c_custkey")),
        ["c_nationkey"],
    )
    return with_rate(
        nation_counts.join(
            inputs.table("nation"), expr("c_nationkey = n_nationkey"), "left"
        )
        .join(inputs.table("region"), expr("n_regionkey = r_regionkey"), "left")
        .groupBy("r_name")
        .agg(*sums(*COUNTS))
    )
