"""Equipercentile concordance between paper and online test scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from headway.inputs import InputTables


def paper_online_concordance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Map each grade's paper scores to the lowest online score at the same or a higher percentile.

    The mapping prevents a change of test mode from being mistaken for growth.
    """
    # One row per grade and score, so the score scale bounds the window partitions below.
    counts = (
        InputTables(spark, input_dir)
        .yearly()
        .filter("grade IS NOT NULL AND test_mode IN ('paper', 'online')")
        .groupBy("grade", "score")
        .agg(
            expr("count_if(test_mode = 'paper') AS n_paper"),
            expr("count_if(test_mode = 'online') AS n_online"),
        )
    )
    scaled_cdfs = counts.selectExpr(
        "*",
        f"{_scaled_cdf_sql('n_paper', 'n_online')} AS paper_standing",
        f"{_scaled_cdf_sql('n_online', 'n_paper')} AS online_standing",
    ).selectExpr(
        "grade",
        "score",
        """stack(2, true, n_paper, paper_standing, false, n_online, online_standing)
            AS (on_paper, n_scores, standing)""",
    )
    cdf_desc_window = "OVER (PARTITION BY grade ORDER BY standing DESC)"
    return (
        scaled_cdfs.filter("n_scores > 0")
        .withColumn(
            "online_score", expr(f"min(if(on_paper, NULL, score)) {cdf_desc_window}")
        )
        .filter("on_paper")
        .selectExpr(
            "grade", "score AS paper_score", "n_scores AS n_paper", "online_score"
        )
    )


def _scaled_cdf_sql(count_col: str, other_count_col: str) -> str:
    """Build SQL for a test mode's CDF, scaled by both modes' totals to keep comparisons exact."""
    cumsum_sql = f"sum({count_col}) OVER (PARTITION BY grade ORDER BY score)"
    return f"CAST({cumsum_sql} AS DECIMAL(18,0)) * sum({other_count_col}) OVER (PARTITION BY grade)"
