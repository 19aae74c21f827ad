"""Test the modeling jobs against dense linear algebra solutions or on held-out data."""

from datetime import date, datetime
from random import Random

import numpy as np
import pandas as pd
import pytest

from headway.plans.models.forecast import forecast_tested_students
from headway.plans.models.growth_quantiles import (
    growth_quantile_model,
    fit_quartile_model,
)
from headway.plans.models.missing_skills import impute_missing_skills
from headway.plans.models.program_effects import program_effect_estimates
from headway.plans.models.risk import missed_target_risk
from headway.plans.models.school_effects import school_effects_net_of_students
from headway.plans.models.skill_profiles import skill_profile_clusters
from headway.plans.models.value_added import school_value_added
from headway.rules import SKILLS
from headway.storage.results import read_stored_table
from tests.compare import assert_same_rows, query_pandas, query_rows
from tests.tables import make_student_rows, score, write_input_tables

SKILLS_IN_RANGE_SQL = " AND ".join(
    f"skills.{skill} BETWEEN 0 AND 499" for skill in SKILLS
)


def make_skills(*values):
    return dict(zip(SKILLS, values, strict=True))


def make_program_change(student_id, program_name):
    dates = {"effective_date": date(2024, 9, 1), "recorded_at": datetime(2024, 9, 1)}
    return {
        "change_id": student_id,
        "student_id": student_id,
        "program_name": program_name,
        **dates,
    }


@pytest.fixture(scope="module")
def other_2026_dir(awkward, tmp_path_factory):
    """Write a copy of the edge-case tables with valid scores from 2026 onward halved."""
    scores = [dict(row) for row in awkward["scores"]]
    for row in scores:
        if row["score"] and 0 < row["score"] < 500 and (row["school_year"] or 0) > 2025:
            row["score"] //= 2
    return write_input_tables(
        tmp_path_factory.mktemp("other"), **{**awkward, "scores": scores}
    )


def test_value_added_matches_dense_least_squares(spark, input_dir, output_dir):
    pairs = query_pandas(
        input_dir,
        """SELECT school_year, school_id, score, 1 AS one, prior_score / 100 AS prior,
            prior * prior, grade,
            income_group IS NOT DISTINCT FROM 'low', disability IS NOT DISTINCT FROM 'yes'
        FROM pairs WHERE grade IS NOT NULL""",
    )
    for _, year_pairs in pairs.groupby("school_year"):
        features = year_pairs.iloc[:, 3:9].to_numpy(float)
        pairs.loc[year_pairs.index, "expected"] = (
            features @ np.linalg.lstsq(features, year_pairs.score)[0]
        )
    expected = []
    for (year, school_id), group in pairs.groupby(
        ["school_year", "school_id"], dropna=False
    ):
        key = (year, None if pd.isna(school_id) else school_id)
        expected.append((*key, len(group), group.score.mean(), group.expected.mean()))

    schools = school_value_added(spark, input_dir, output_dir).collect()

    assert_same_rows([row[:5] for row in schools], expected)
    for row in schools:
        shrunk_residual = (
            (row.mean_score - row.mean_expected) * row.n_pairs / (row.n_pairs + 10)
        )
        assert row.value_added == round(shrunk_residual, 2)
    coefficients_df = read_stored_table(spark, f"{output_dir}/value_added_coefficients")
    assert coefficients_df.count() == pairs.school_year.nunique()


def test_school_effects_match_penalized_least_squares(spark, input_dir, output_dir):
    pairs = query_pandas(
        input_dir,
        """SELECT student_id, school_id, growth,
            growth - avg(growth) OVER (PARTITION BY floor(prior_score / 25)) AS excess
        FROM pairs WHERE school_id IS NOT NULL""",
    )
    student_idx, _ = pd.factorize(pairs.student_id)
    school_idx, school_ids = pd.factorize(pairs.school_id)
    school_effect = np.zeros(len(school_ids))
    for _ in range(500):
        student_effect = np.bincount(
            student_idx, pairs.excess - school_effect[school_idx]
        ) / (np.bincount(student_idx) + 5)
        school_effect = np.bincount(
            school_idx, pairs.excess - student_effect[student_idx]
        ) / (np.bincount(school_idx) + 10)
    expected = zip(
        school_ids,
        np.bincount(school_idx),
        pairs.growth.mean() + school_effect,
        strict=True,
    )

    assert_same_rows(
        school_effects_net_of_students(spark, input_dir, output_dir), expected
    )
    assert (
        read_stored_table(spark, f"{output_dir}/effects_convergence").first().converged
    )


def test_school_effects_report_non_convergence(spark, awkward_dir, output_dir, caplog):
    school_effects_net_of_students(spark, awkward_dir, output_dir, max_sweeps=1)
    status = read_stored_table(spark, f"{output_dir}/effects_convergence").first()
    assert (status.converged, status.sweeps) == (False, 1)
    assert "converged: False" in caplog.text


def test_imputed_skills_match_dense_least_squares(spark, input_dir):
    valid_records_sql = f"SELECT DISTINCT record_id, skills.* FROM scores WHERE ({SKILLS_IN_RANGE_SQL}) IS NOT FALSE"
    records = (
        query_pandas(input_dir, valid_records_sql)
        .set_index("record_id")
        .astype(float)
        .assign(one=1.0)
    )
    complete = records.dropna()
    partial = records[records.isna().sum(axis=1) == 1]
    expected = []
    for skill in SKILLS:
        coefficients = np.linalg.lstsq(complete.drop(columns=skill), complete[skill])[0]
        for record_id, features in (
            partial[partial[skill].isna()].drop(columns=skill).iterrows()
        ):
            estimate = float(np.clip(features @ coefficients, 0, 499))
            expected.append(
                (record_id, skill, estimate, (features.sum() - 1 + estimate) / 4)
            )

    assert expected
    assert_same_rows(impute_missing_skills(spark, input_dir), expected)


def test_imputed_skills_are_null_only_for_rank_deficient_fits(spark, tmp_path):
    # Speaking and listening are perfectly collinear, so only fits that use both are rank-deficient.
    complete = [make_skills(n, n, n * n, n**3 % 17) for n in range(9)]
    partial = [make_skills(None, 7, 1, 1), make_skills(5, 5, None, 1)]
    scores = [
        score(n, 1, 2020, 1, skills=values)
        for n, values in enumerate(partial + complete)
    ]
    imputed_df = impute_missing_skills(
        spark, write_input_tables(tmp_path, scores=scores)
    )
    assert_same_rows(
        imputed_df, [(0, "listening", 7.0, 4.0), (1, "reading", None, None)]
    )


def test_growth_quartiles_generalize_to_holdout_year(spark, sample_dir):
    predictions = growth_quantile_model(spark, sample_dir).toPandas()
    growth = predictions.growth.astype(float)
    train_growth = query_pandas(
        sample_dir, "SELECT growth FROM pairs WHERE school_year < 2026"
    ).growth

    def pinball_loss(quantile, level):
        return np.maximum(
            level * (growth - quantile), (level - 1) * (growth - quantile)
        ).sum()

    levels = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
    holdout_sql = (
        "SELECT student_id, prior_score, growth FROM pairs WHERE school_year = 2026"
    )
    assert_same_rows(
        predictions.iloc[:, :3].itertuples(index=False),
        query_rows(sample_dir, holdout_sql),
    )
    assert (predictions.q25 <= predictions.q50).all() and (
        predictions.q50 <= predictions.q75
    ).all()
    for name, level in levels.items():
        assert (growth <= predictions[name]).mean() == pytest.approx(level, abs=0.04)
    loss = sum(pinball_loss(predictions[name], level) for name, level in levels.items())
    assert loss <= 0.8 * sum(
        pinball_loss(train_growth.quantile(level), level) for level in levels.values()
    )


def test_growth_quartiles_have_no_leakage_from_holdout_year(
    spark, awkward_dir, other_2026_dir
):
    original, perturbed = (
        {
            row.student_id: row[3:]
            for row in growth_quantile_model(spark, data_dir).collect()
        }
        for data_dir in (awkward_dir, other_2026_dir)
    )
    common_ids = original.keys() & perturbed.keys()
    assert len(common_ids) > 100
    assert all(
        original[key] == perturbed[key] and np.isfinite(original[key]).all()
        for key in common_ids
    )


def test_growth_quartiles_vary_smoothly_with_sample_size(spark):
    def fit_upper_quartile(group_size):
        """Return q75 at prior score 0 (growth of +/-20), fitted alongside 1,000 zero-growth pairs."""
        pairs_df = spark.range(1000 + group_size).selectExpr(
            "if(id < 1000, 100, 0) AS prior_score",
            "if(id < 1000, 0, 40 * (id % 2) - 20) AS growth",
            "1 AS grade",
        )
        return fit_quartile_model(pairs_df).where("start = 0").first().q75

    quartiles = [fit_upper_quartile(n) for n in (100, 198, 200)]
    assert quartiles == pytest.approx([10, 20 * 198 / 298, 20 * 200 / 300])


def test_forecast_outperforms_prior_year_baseline(spark, sample_dir, output_dir):
    forecasts = forecast_tested_students(spark, sample_dir, output_dir).toPandas()
    backtest = forecasts[forecasts.school_year == 2026]
    prior_counts_sql = """
        SELECT district_id, grade, count(*) FROM yearly JOIN schools USING (school_id)
        WHERE school_year = 2025 AND district_id IS NOT NULL AND grade BETWEEN 0 AND 12
        GROUP BY ALL"""
    prior_counts = backtest[backtest.n_before > 0][["district_id", "grade", "n_before"]]
    absolute_error = (backtest.forecast - backtest.n_actual).abs().sum()

    assert_same_rows(
        prior_counts.itertuples(index=False), query_rows(sample_dir, prior_counts_sql)
    )
    assert absolute_error <= 0.75 * (backtest.n_before - backtest.n_actual).abs().sum()
    totals = forecasts.groupby("school_year").forecast.sum().tolist()
    assert totals == pytest.approx([backtest.n_actual.sum()] * 2, rel=0.15)
    metrics = read_stored_table(spark, f"{output_dir}/forecast_backtest").first()
    assert metrics.absolute_error == pytest.approx(absolute_error)


def test_backtest_has_no_leakage_from_holdout_year(
    spark, awkward, awkward_dir, tmp_path
):
    train_scores = [
        row for row in awkward["scores"] if (row["school_year"] or 0) < 2026
    ]
    full_df, train_only_df = (
        forecast_tested_students(spark, data_dir)
        .where("school_year = 2026")
        .drop("n_actual")
        for data_dir in (
            awkward_dir,
            write_input_tables(tmp_path, **awkward | {"scores": train_scores}),
        )
    )
    assert_same_rows(full_df, train_only_df, tolerance=0)


def test_models_handle_empty_training_set(spark, tmp_path):
    scores = [score(1, 1, 2025, 100), score(2, 1, 2026, 120)]
    data_dir = write_input_tables(
        tmp_path, scores=scores, students=make_student_rows(1)
    )
    assert_same_rows(
        growth_quantile_model(spark, data_dir), [(1, 100, 20, None, None, None)]
    )
    assert_same_rows(missed_target_risk(spark, data_dir), [(1, 100, 75, 0.5, True)])


@pytest.mark.parametrize(("second_score", "risk"), [(100, 1), (300, 0)])
def test_risk_model_handles_single_class_training_set(
    spark, tmp_path, second_score, risk
):
    scores = [score(1, 1, 2024, 100), score(2, 1, 2025, second_score)]
    data_dir = write_input_tables(
        tmp_path, scores=scores, students=make_student_rows(1)
    )
    row = missed_target_risk(spark, data_dir).first()
    assert (row.risk, row.missed) == (pytest.approx(risk, abs=0.4), None)


def test_risk_model_generalizes_to_holdout_year(spark, sample_dir, output_dir):
    labeled = (
        missed_target_risk(spark, sample_dir, output_dir)
        .where("missed IS NOT NULL")
        .toPandas()
    )
    missed_risk = labeled.risk[labeled.missed].to_numpy()
    met_risk = labeled.risk[~labeled.missed].to_numpy()
    roc_auc = (np.sign(missed_risk[:, None] - met_risk).mean() + 1) / 2

    assert roc_auc >= 0.62
    assert labeled.risk.mean() == pytest.approx(labeled.missed.mean(), abs=0.04)
    metrics = read_stored_table(spark, f"{output_dir}/risk_model_quality").first()
    assert metrics.n_outcomes == len(labeled)
    assert metrics.roc_area == pytest.approx(roc_auc, abs=1e-3)
    assert metrics.brier_score == pytest.approx(
        ((labeled.risk - labeled.missed) ** 2).mean()
    )


def test_risk_model_has_no_leakage_from_holdout_year(
    spark, awkward_dir, other_2026_dir
):
    original_df, perturbed_df = (
        missed_target_risk(spark, data_dir)
        for data_dir in (awkward_dir, other_2026_dir)
    )
    targets_sql = """
        SELECT y.student_id, y.score, b.required_growth, NOT p.met
        FROM yearly y
        JOIN bands b ON y.score >= lo AND y.score < hi
        LEFT JOIN progress p ON p.student_id = y.student_id AND p.school_year = 2026
        WHERE y.school_year = 2025"""
    assert_same_rows(original_df.drop("risk"), query_rows(awkward_dir, targets_sql))
    assert_same_rows(original_df.drop("missed"), perturbed_df.drop("missed"))


def test_skill_profile_clustering_converges(spark, input_dir, output_dir):
    complete_scores_sql = f"SELECT student_id, school_year, skills.* FROM yearly WHERE {SKILLS_IN_RANGE_SQL}"
    scores = query_pandas(input_dir, complete_scores_sql)
    profiles = skill_profile_clusters(spark, input_dir, output_dir).toPandas()
    joined = scores.merge(profiles, validate="1:1")
    skill_scores = joined[list(SKILLS)].to_numpy(float)
    centered_scores = skill_scores - skill_scores.mean(axis=1, keepdims=True)
    centroids = np.array(
        [
            centered_scores[joined.profile == profile_id].mean(axis=0)
            for profile_id in (1, 2, 3, 4)
        ]
    )
    distances = np.linalg.norm(centered_scores[:, None] - centroids, axis=2)

    assert len(joined) == len(scores) == len(profiles)
    np.testing.assert_allclose(
        joined.distance, distances[np.arange(len(joined)), joined.profile - 1]
    )
    assert (distances.min(axis=1) < joined.distance - 1e-9).mean() <= 0.01
    assert_same_rows(
        read_stored_table(spark, f"{output_dir}/skill_profiles"),
        [(n, (joined.profile == n).sum(), *centroids[n - 1]) for n in (1, 2, 3, 4)],
    )
    assert (
        read_stored_table(spark, f"{output_dir}/profiles_convergence").first().converged
    )


def test_skill_profiles_explain_most_of_the_variance(spark, sample_dir, output_dir):
    within_ss = (
        skill_profile_clusters(spark, sample_dir, output_dir).toPandas().distance ** 2
    ).sum()
    profiles = read_stored_table(spark, f"{output_dir}/skill_profiles").toPandas()
    centroids = profiles[list(SKILLS)].to_numpy()
    grand_mean = np.average(centroids, axis=0, weights=profiles.n_scores)
    between_ss = profiles.n_scores @ ((centroids - grand_mean) ** 2).sum(axis=1)
    assert within_ss <= 0.4 * (within_ss + between_ss)


def test_skill_profiles_do_not_depend_on_row_order(
    spark, awkward, awkward_dir, tmp_path
):
    reordered_dir = write_input_tables(
        tmp_path, students=awkward["students"], scores=awkward["scores"][::-1]
    )
    original_df, reordered_df = (
        skill_profile_clusters(spark, data_dir)
        for data_dir in (awkward_dir, reordered_dir)
    )
    assert_same_rows(original_df, reordered_df, tolerance=0)


@pytest.mark.parametrize("n_rare", [1, 3])
def test_rare_skill_vectors_form_separate_clusters(spark, tmp_path, n_rare):
    ids = range(30_000)
    scores = [
        score(n, n, 2020, 1, skills=make_skills(n + 1 if n < n_rare else 0, 0, 0, 0))
        for n in ids
    ]
    data_dir = write_input_tables(
        tmp_path, scores=scores, students=make_student_rows(*ids)
    )
    clusters_df = skill_profile_clusters(spark, data_dir)
    assert clusters_df.selectExpr(
        "count(DISTINCT profile)", "max(distance)"
    ).first() == (n_rare + 1, 0)


def test_program_effects_adjust_for_selection_bias(spark, tmp_path):
    """Low scorers grow faster and are more often assigned to a program whose true effect is 5 points."""
    rng, scores, changes = Random(0), [], []
    for student_id in range(4000):
        prior_score = rng.randrange(50, 350)
        is_treated = rng.random() < 0.9 - prior_score / 450
        growth = round(110 - prior_score / 4 + 5 * is_treated + rng.gauss(0, 5))
        scores.append(score(2 * student_id, student_id, 2024, prior_score))
        scores.append(score(2 * student_id + 1, student_id, 2025, prior_score + growth))
        changes.append(
            make_program_change(student_id, "newcomer" if is_treated else "pull_out")
        )
    students = make_student_rows(*range(4000))
    data_dir = write_input_tables(
        tmp_path, scores=scores, students=students, program_changes=changes
    )

    newcomer, pull_out = sorted(program_effect_estimates(spark, data_dir).collect())

    assert newcomer.raw_difference > 15
    assert newcomer.effect_low < 5 < newcomer.effect_high < newcomer.effect_low + 1.5
    assert pull_out.effect == pytest.approx(-5, abs=0.7)
    assert newcomer.n_compared + pull_out.n_compared == 4000


def test_program_effects_cover_every_non_null_program(spark, input_dir):
    expected_sql = """
        SELECT program_name, count(*), avg(growth) FROM (
            SELECT growth, program_name FROM pairs p
            JOIN program_changes c ON c.student_id = p.student_id AND effective_date <= tested_at
            QUALIFY row_number() OVER (
                PARTITION BY p.record_id
                ORDER BY effective_date DESC, recorded_at DESC, change_id DESC
            ) = 1
        ) WHERE program_name IS NOT NULL GROUP BY ALL"""
    effects = program_effect_estimates(spark, input_dir).collect()
    totals = [(row.program_name, row.n_pairs, row.mean_growth) for row in effects]
    assert_same_rows(totals, query_rows(input_dir, expected_sql))
    assert all(row.effect_low < row.effect < row.effect_high for row in effects)


def test_program_effects_scale_to_thousands_of_small_programs(spark, tmp_path):
    rng, ids = Random(0), range(2 * 2001)
    scores = [
        score(2 * n + y, n, 2024 + y, rng.randrange(500)) for n in ids for y in (0, 1)
    ]
    changes = [
        make_program_change(student_id, f"program {student_id // 2}")
        for student_id in ids
    ]
    data_dir = write_input_tables(
        tmp_path,
        scores=scores,
        students=make_student_rows(*ids),
        program_changes=changes,
    )

    effects = program_effect_estimates(spark, data_dir).collect()

    assert len(effects) == 2001
    assert all(
        row.n_compared == 2 and row.effect_low < row.effect_high for row in effects
    )
