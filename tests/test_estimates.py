"""Test approximate and iterative jobs against exact results and naive reference implementations."""

import math
from collections import defaultdict

import numpy as np
import pytest

from headway.functions.intervals import bootstrap_median_rank
from headway.plans.enrollment.participation import nonresponse_weights
from headway.plans.enrollment.students_tested import (
    approx_students_tested,
    estimate_distinct_by_year_range,
)
from headway.plans.growth.typical_growth import (
    approx_growth_quantiles,
    median_growth_intervals,
)
from headway.session import spark_settings
from headway.storage.results import read_stored_table
from tests.compare import assert_same_rows, query_rows


def redrawn_median_position(n: int, level: float) -> int:
    """Return the lowest rank at which the CDF of the bootstrap median of n values reaches ``level``."""
    draws = np.arange(math.ceil(n / 2), n + 1)
    log_binom = np.array([math.log(math.comb(n, int(k))) for k in draws])
    for rank in range(1, n):
        prob = rank / n
        if (
            np.exp(
                log_binom + draws * np.log(prob) + (n - draws) * np.log1p(-prob)
            ).sum()
            >= level
        ):
            return rank
    return n


def test_growth_quantile_rank_error_is_within_one_percent(spark, input_dir):
    growth_sql = """SELECT prior_band, grade, list(growth)
        FROM progress WHERE growth IS NOT NULL GROUP BY ALL"""
    groups = {
        (band, grade): growths
        for band, grade, growths in query_rows(input_dir, growth_sql)
    }
    rows = approx_growth_quantiles(spark, input_dir).collect()

    assert len({row[:3] for row in rows}) == len(rows) == 7 * len(groups)
    for band, grade, pct, n_pairs, estimate in rows:
        growths = groups[band, grade]
        assert n_pairs == len(growths) and estimate in growths
        assert (
            100 * sum(growth <= estimate for growth in growths) >= (pct - 1) * n_pairs
        )
        assert 100 * sum(growth < estimate for growth in growths) <= (pct + 1) * n_pairs


def test_approx_students_tested_is_close_to_exact_counts(spark, input_dir, output_dir):
    exact_counts_sql = """
        WITH tested AS (
            SELECT DISTINCT district_id, school_year, student_id
            FROM scores LEFT JOIN schools USING (school_id)
            WHERE student_id IS NOT NULL AND school_year IS NOT NULL
        ),
        years AS (SELECT DISTINCT district_id, school_year FROM tested)
        SELECT t.district_id, a.school_year, b.school_year, count(DISTINCT student_id)
        FROM tested t
        JOIN years a ON a.district_id IS NOT DISTINCT FROM t.district_id
            AND a.school_year <= t.school_year
        JOIN years b ON b.district_id IS NOT DISTINCT FROM t.district_id
            AND b.school_year >= t.school_year
        GROUP BY ALL"""
    exact_counts = {row[:3]: row[3] for row in query_rows(input_dir, exact_counts_sql)}
    rows = approx_students_tested(spark, input_dir, output_dir).collect()

    assert len(rows) == len(exact_counts)
    assert {row[:3]: row[3] for row in rows} == pytest.approx(
        exact_counts, rel=0.04, abs=1
    )
    assert_same_rows(
        estimate_distinct_by_year_range(
            read_stored_table(spark, f"{output_dir}/student_sketches")
        ),
        rows,
    )


@pytest.mark.parametrize("level", [0.025, 0.975])
def test_bootstrap_ranks_follow_binomial_distribution(spark, level):
    ranks_df = spark.range(10, 200).select("id", bootstrap_median_rank("id", level))
    for n, rank in ranks_df.collect():
        low, high = (
            redrawn_median_position(n, level + delta) for delta in (-1e-4, 1e-4)
        )
        assert low <= rank <= high


def test_median_intervals_match_exact_bootstrap(spark, input_dir):
    growth_sql = """SELECT school_year, district_id, list(growth ORDER BY growth)
        FROM pairs LEFT JOIN schools USING (school_id) GROUP BY ALL HAVING count(*) >= 10"""
    groups = {
        (year, district): growths
        for year, district, growths in query_rows(input_dir, growth_sql)
    }
    rows = median_growth_intervals(spark, input_dir).collect()

    assert len(rows) == len(groups)
    for year, district, n_pairs, median, low, high in rows:
        growths = groups[year, district]
        bounds = [
            float(growths[redrawn_median_position(n_pairs, level) - 1])
            for level in (0.024, 0.026, 0.974, 0.976)
        ]
        assert (n_pairs, median) == (len(growths), growths[math.ceil(n_pairs / 2) - 1])
        assert bounds[0] <= low <= bounds[1] and bounds[2] <= high <= bounds[3]


def test_nonresponse_weights_match_reference_raking(spark, input_dir):
    cell_counts_sql = """
        SELECT school_year, district_id, income_group, disability, year(birth_date), count(*),
            count(record_id)
        FROM (
            SELECT DISTINCT school_year, district_id, student_id
            FROM (SELECT *, CAST(unnest(range(2019, 2027)) AS INT) AS school_year FROM enrollments)
            JOIN schools USING (school_id)
            WHERE district_id IS NOT NULL AND start_date <= make_date(school_year, 2, 1)
                AND (end_date IS NULL OR end_date >= make_date(school_year, 2, 1))
        )
        JOIN students USING (student_id)
        LEFT JOIN (SELECT student_id, school_year, record_id FROM yearly)
            USING (student_id, school_year)
        GROUP BY ALL"""
    cells_by_district_year = defaultdict(list)
    weights = defaultdict(lambda: 1.0)
    cells = query_rows(input_dir, cell_counts_sql)
    for cell in cells:
        cells_by_district_year[cell[:2]].append(cell)
    for district_cells in cells_by_district_year.values():
        for dimension in [2, 3, 4] * 20:
            for value in {cell[dimension] for cell in district_cells}:
                margin_cells = [
                    cell for cell in district_cells if cell[dimension] == value
                ]
                if weighted_total := sum(
                    weights[cell] * cell[6] for cell in margin_cells
                ):
                    target_total = sum(cell[5] for cell in margin_cells)
                    weights.update(
                        {
                            cell: weights[cell] * target_total / weighted_total
                            for cell in margin_cells
                        }
                    )
    expected = [(*cell, weights[cell] if cell[6] else None) for cell in cells]

    # Use a batch size small enough to split every district across Arrow batches.
    with spark_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "17"}):
        assert_same_rows(nonresponse_weights(spark, input_dir), expected)
