"""Pseudonymized extract of yearly scores for researchers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from headway.functions.pseudonyms import get_pseudonym_secret, pseudonym
from headway.inputs import InputTables
from headway.operators.joins import null_safe_join, prepare_lookup_table
from headway.rules import MIN_GROUP_SIZE
from headway.sources.scratch import materialize, resolve_output_folder
from headway.storage.releases import publish

_QUASI_IDENTIFIERS = ("grade", "region_name", "income_group", "disability")


def research_extract(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    secret: str | None = None,
    *,
    min_group_size: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Publish pseudonymized yearly scores, with rare quasi-identifier combinations set to null.

    Pseudonyms are keyed on ``secret``, falling back to the HEADWAY_PSEUDONYM_SECRET environment
    variable. If neither is set, only a trial run without ``output_dir`` is allowed, using a random
    secret that is discarded when the process exits. The output is published as ``research_extract``.
    """
    inputs = InputTables(spark, input_dir)
    if secret is None:
        secret = get_pseudonym_secret(required=output_dir is not None)
    group_keys = ("school_year", *_QUASI_IDENTIFIERS)
    scores = materialize(
        inputs.with_school(inputs.yearly())
        .withColumn("pseudonym", pseudonym(spark, "student_id", secret))
        .select("pseudonym", "score", *group_keys)
    )
    extract = null_safe_join(
        scores, prepare_lookup_table(scores.groupBy(*group_keys).count()), group_keys
    ).selectExpr(
        "pseudonym",
        "school_year",
        "score",
        *(
            f"if(count < {min_group_size}, NULL, {column}) AS {column}"
            for column in _QUASI_IDENTIFIERS
        ),
        f"count < {min_group_size} AS blanked",
    )
    # Reorder by pseudonym so that row order does not leak student ids or suppressed values.
    shuffled = extract.repartition("pseudonym").sortWithinPartitions(
        "school_year", "pseudonym"
    )
    return publish(
        shuffled,
        f"{resolve_output_folder(spark, output_dir)}/research_extract",
        "school_year",
    )
