"""Count students who met their target, then roll up, validate, mask and rank the counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, struct

from headway.errors import ReportCheckError
from headway.functions.arithmetic import basis_points
from headway.operators.bands import Bands, evaluate_progress
from headway.operators.histograms import histogram
from headway.operators.joins import null_safe_join, prepare_lookup_table
from headway.operators.scores import link_prior_scores

COUNTS = ("n_current", "n_paired", "n_met")
SCHOOL_YEAR = ("school_year", "school_id")
SCHOOL_RATE_COLUMNS = """
    school_year INT, school_id BIGINT,
    n_current BIGINT, n_paired BIGINT, n_met BIGINT, rate_bp BIGINT
"""

# A roll-up's key columns other than the unit. Units are ranked within these.
_RANK_PARTITION_COLUMNS = ("school_year", "scope", "subgroup", "subgroup_value")


def count_progress(
    progress: DataFrame, group_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Count the yearly, paired and target-meeting scores per group, then add ``extra_aggs``."""
    return progress.groupBy(*group_cols).agg(
        expr("count(*) AS n_current"),
        expr("count(met) AS n_paired"),
        expr("count_if(met) AS n_met"),
        *extra_aggs,
    )


def sums(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column's name."""
    return [expr(f"sum({name}) AS {name}") for name in columns]


def with_rate(counts: DataFrame) -> DataFrame:
    """Add ``rate_bp``, the share of paired scores that met the target; null without pairs."""
    return counts.withColumn("rate_bp", basis_points("n_met", "n_paired"))


def compute_count_deltas(signed_scores: DataFrame, bands: Bands) -> DataFrame:
    """Compute the count deltas per school and year when some students' yearly scores change.

    ``signed_scores`` holds their old yearly scores with ``sign`` -1 and their new ones with 1,
    covering at least the changed and adjacent years. Groups with no net change are omitted.
    """
    return (
        evaluate_progress(
            link_prior_scores(signed_scores, by=("student_id", "sign")), bands
        )
        .groupBy(*SCHOOL_YEAR)
        .agg(
            expr("sum(sign) AS n_current"),
            expr("sum(if(met IS NULL, 0, sign)) AS n_paired"),
            expr("sum(if(met, sign, 0)) AS n_met"),
        )
        .filter("n_current != 0 OR n_paired != 0 OR n_met != 0")
    )


def apply_count_deltas(
    stored: DataFrame,
    deltas: DataFrame,
    group_cols: Sequence[str],
    count_cols: Sequence[str],
) -> DataFrame:
    """Return updated counts for the groups in ``deltas``. Groups not in ``stored`` start from 0."""
    old_counts = stored.selectExpr(
        *group_cols, f"struct({', '.join(count_cols)}) AS old"
    )
    return null_safe_join(deltas, old_counts, group_cols, "left").selectExpr(
        *group_cols,
        *(f"coalesce(old.{name}, 0) + {name} AS {name}" for name in count_cols),
    )


def roll_up(
    counts: DataFrame, scopes: Mapping[str, str], subgroups: Sequence[str]
) -> DataFrame:
    """Sum the counts per year at every scope, overall and for each subgroup column.

    ``scopes`` maps the name of a scope to the column that holds its units. The totals over all
    units or all students are labelled ``all`` to distinguish them from null groups.
    """
    by_unit = [[], *([column] for column in scopes.values())]
    by_subgroup = [[], *([column] for column in subgroups)]
    grouping_sets = [
        ["school_year", *unit, *subgroup]
        for unit in by_unit
        for subgroup in by_subgroup
    ]

    def get_grouping_label(columns: Mapping[str, str]) -> Column:
        labels = (
            expr(f"if(grouping({c}) = 0, '{name}', NULL)")
            for name, c in columns.items()
        )
        return coalesce(*labels, lit("all"))

    def coalesce_as_string(columns: Sequence[str]) -> Column:
        return coalesce(*(expr(f"string({column})") for column in (*columns, "NULL")))

    totals = counts.groupingSets(
        grouping_sets, "school_year", *scopes.values(), *subgroups
    ).agg(
        get_grouping_label(scopes).alias("scope"),
        get_grouping_label({column: column for column in subgroups}).alias("subgroup"),
        *sums(*COUNTS),
    )
    return totals.select(
        "school_year",
        "scope",
        coalesce_as_string(list(scopes.values())).alias("unit"),
        "subgroup",
        coalesce_as_string(subgroups).alias("subgroup_value"),
        *COUNTS,
    )


def check_roll_up(totals: DataFrame) -> None:
    """Raise unless met <= paired <= current everywhere and each scope adds up to the total."""
    per_scope = totals.groupBy(*_RANK_PARTITION_COLUMNS).agg(
        struct(*sums(*COUNTS)).alias("sums"),
        expr("bool_and(n_met <= n_paired AND n_paired <= n_current) AS nested"),
    )
    violations = (
        per_scope.groupBy("school_year", "subgroup", "subgroup_value")
        .agg(
            expr("bool_and(nested) AS nested"), expr("min(sums) = max(sums) AS adds_up")
        )
        .filter("NOT (nested AND adds_up)")
        .take(5)
    )
    if violations:
        raise ReportCheckError(
            f"the counts contradict each other, for example in {violations}"
        )


def mask_small_groups(rates: DataFrame, min_group_size: int) -> DataFrame:
    """Add ``masked`` and null out the counts and rate of groups with too few paired scores."""
    masked_cols = {
        name: expr(f"if(masked, NULL, {name})") for name in (*COUNTS, "rate_bp")
    }
    return rates.withColumn("masked", col("n_paired") < min_group_size).withColumns(
        masked_cols
    )


def rank_units(rates: DataFrame) -> DataFrame:
    """Add each unit's ``rate_rank``, highest first. Ties share a rank; null rates are unranked."""
    ranks = histogram(
        rates.filter("rate_bp IS NOT NULL"), _RANK_PARTITION_COLUMNS, "rate_bp"
    ).selectExpr(
        *_RANK_PARTITION_COLUMNS, "rate_bp", "1 + n_total - n_up_to AS rate_rank"
    )
    return null_safe_join(
        rates,
        prepare_lookup_table(ranks),
        [*_RANK_PARTITION_COLUMNS, "rate_bp"],
        "left",
    )
