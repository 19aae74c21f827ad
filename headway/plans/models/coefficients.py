"""Store and load linear model coefficients as a small, human-readable table."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from headway.sources.small import collect_bounded, create_small_df
from headway.storage.stored import StoredTable

_COEFFICIENT_SCHEMA = "term STRING, coefficient DOUBLE"
_MAX_TERMS = 1000


def store_coefficients(
    spark: SparkSession, path: str, coefficients: Mapping[str, float]
) -> None:
    StoredTable(spark, path, _COEFFICIENT_SCHEMA).replace(
        create_small_df(spark, coefficients.items(), _COEFFICIENT_SCHEMA)
    )


def load_coefficients(spark: SparkSession, path: str) -> dict[str, float]:
    return dict(
        collect_bounded(
            StoredTable(spark, path, _COEFFICIENT_SCHEMA).read(), _MAX_TERMS, "terms"
        )
    )
