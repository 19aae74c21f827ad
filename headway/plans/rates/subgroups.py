"""Progress rates for every combination of grade, income group and disability."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import grouping_id

from headway.inputs import InputTables
from headway.operators.rates import COUNTS, count_progress, sums, with_rate

_SUBGROUP_COLUMNS = ("grade", "income_group", "disability")


def progress_by_subgroups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute unmasked rates by grade, income group and disability, including all subtotals.

    For internal use. ``gid`` is the grouping id bitmask, adding 4, 2 and 1 respectively when those
    columns are rolled up. It distinguishes a subtotal from a group whose value is null.
    """
    counts = count_progress(
        InputTables(spark, input_dir).progress(), ["school_year", *_SUBGROUP_COLUMNS]
    )
    grouping_sets = [
        ["school_year", *group_keys]
        for size in range(len(_SUBGROUP_COLUMNS) + 1)
        for group_keys in combinations(_SUBGROUP_COLUMNS, size)
    ]
    totals = counts.groupingSets(grouping_sets, "school_year", *_SUBGROUP_COLUMNS).agg(
        grouping_id().alias("gid"), *sums(*COUNTS)
    )
    return with_rate(totals.select("school_year", "gid", *_SUBGROUP_COLUMNS, *COUNTS))
