"""Year-over-year transitions between score bands."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from headway.functions.arithmetic import basis_points
from headway.inputs import InputTables
from headway.operators.scores import link_prior_scores


def band_transitions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count students per year and band transition, with their share of the prior band.

    ``prior_band`` is null for students who entered testing, and ``band`` for those who left it.
    """
    inputs = InputTables(spark, input_dir)
    yearly = inputs.yearly().withColumn("band", inputs.bands().band_of("score"))
    next_year_sql = (
        "lead(school_year) OVER (PARTITION BY student_id ORDER BY school_year)"
    )
    # After this aggregation, the row count is bounded by the number of years and bands.
    transition_counts = (
        link_prior_scores(yearly.filter("band IS NOT NULL"), carry=["band"])
        .withColumn("leaves", expr(f"{next_year_sql} - 1 IS DISTINCT FROM school_year"))
        .groupBy("school_year", "prior_band", "band", "leaves")
        .count()
    )
    transitions_and_exits_sql = """
        stack(2,
            school_year, prior_band, band, count,
            if(leaves, try_add(school_year, 1), NULL), band, NULL, count
        ) AS (school_year, prior_band, band, n_students)
    """
    year_window = Window.partitionBy("school_year")
    prior_band_window = Window.partitionBy("school_year", "prior_band")
    return (
        transition_counts.selectExpr(transitions_and_exits_sql)
        .groupBy("school_year", "prior_band", "band")
        .agg(expr("sum(n_students) AS n_students"))
        .withColumn("year_was_tested", count("band").over(year_window) > 0)
        .filter("year_was_tested")
        .withColumn("n_started", F.sum("n_students").over(prior_band_window))
        .withColumn("share_bp", basis_points("n_students", "n_started"))
        .drop("year_was_tested", "n_started")
    )
