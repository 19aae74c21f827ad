"""Audit sampling of official scores for rescoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, expr, lit, sha2

from headway.inputs import InputTables
from headway.operators.joins import null_safe_join
from headway.operators.ranking import top_n_per_group
from headway.operators.rates import SCHOOL_YEAR
from headway.sources.scratch import materialize


def audit_sample(
    spark: SparkSession, input_dir: str, *, seed: str = "audit", per_school: int = 5
) -> DataFrame:
    """Return a reproducible sample of official scores, stratified by school and year.

    Selects the scores with the lowest SHA-256 hash of ``<seed>:<record_id>``, so auditors can
    reproduce the sample. ``weight`` is the number of scores each sampled row represents.
    """
    yearly = InputTables(spark, input_dir).yearly()
    scores = materialize(yearly.select("record_id", *SCHOOL_YEAR, "student_id"))
    sample_hash = sha2(concat(lit(f"{seed}:"), col("record_id").cast("string")), 256)
    hashed_scores = scores.withColumn("ticket", sample_hash)
    sampled_scores = top_n_per_group(
        hashed_scores, SCHOOL_YEAR, "ticket", per_school, "draw_no"
    )
    group_sizes = scores.groupBy(*SCHOOL_YEAR).agg(expr("count(*) AS n_scores"))
    return null_safe_join(sampled_scores, group_sizes, SCHOOL_YEAR).selectExpr(
        *scores.columns,
        "draw_no",
        f"n_scores / least(n_scores, {per_school}) AS weight",
    )
