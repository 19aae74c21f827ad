"""Registry of all jobs, keyed by name."""

from headway.plans.enrollment.exits import exit_candidates
from headway.plans.enrollment.funding import apportion_support_funds
from headway.plans.enrollment.long_term import long_term_learners
from headway.plans.enrollment.participation import (
    nonresponse_weights,
    participation_rates,
)
from headway.plans.enrollment.spells import enrollment_conflicts, enrollment_spells
from headway.plans.enrollment.students_tested import approx_students_tested
from headway.plans.feeds.corrections import merge_score_corrections
from headway.plans.feeds.programs import program_history
from headway.plans.feeds.receipts import upload_receipts
from headway.plans.feeds.restatement import restate_progress_rates
from headway.plans.feeds.uploads import load_score_uploads, reconcile_uploads
from headway.plans.growth.concordance import paper_online_concordance
from headway.plans.growth.peers import peer_schools
from headway.plans.growth.percentiles import growth_percentiles, school_median_growth
from headway.plans.growth.proficiency import on_track_status, time_to_proficiency
from headway.plans.growth.skills import skill_growth
from headway.plans.growth.transitions import band_transitions
from headway.plans.growth.typical_growth import (
    approx_growth_quantiles,
    median_growth_intervals,
)
from headway.plans.growth.unusual_gains import unusual_school_gains
from headway.plans.identity.duplicates import duplicate_student_candidates
from headway.plans.identity.resolution import resolve_student_ids
from headway.plans.identity.retention import purge_expired_records
from headway.plans.models.forecast import forecast_tested_students
from headway.plans.models.growth_quantiles import growth_quantile_model
from headway.plans.models.missing_skills import impute_missing_skills
from headway.plans.models.program_effects import program_effect_estimates
from headway.plans.models.risk import missed_target_risk
from headway.plans.models.school_effects import school_effects_net_of_students
from headway.plans.models.skill_profiles import skill_profile_clusters
from headway.plans.models.value_added import school_value_added
from headway.plans.publishing.count_tables import complementary_masking
from headway.plans.publishing.report import progress_report
from headway.plans.publishing.research import research_extract
from headway.plans.publishing.rosters import export_student_rosters
from headway.plans.rates.attended_school import progress_by_attended_school
from headway.plans.rates.language_gaps import language_group_gaps
from headway.plans.rates.late_scores import late_score_impact
from headway.plans.rates.lowest_schools import lowest_progress_schools
from headway.plans.rates.mix_adjusted import mix_adjusted_rates
from headway.plans.rates.persons import progress_by_person
from headway.plans.rates.pooled import pooled_progress_rates
from headway.plans.rates.programs import progress_by_program
from headway.plans.rates.proposals import band_proposal_impact
from headway.plans.rates.regions import progress_by_region
from headway.plans.rates.retests import retest_impact
from headway.plans.rates.subgroups import progress_by_subgroups
from headway.plans.rates.successors import progress_by_successor_school
from headway.plans.rates.yearly_change import rate_change_breakdown
from headway.plans.scores.audit import audit_sample
from headway.plans.scores.exclusions import score_exclusions
from headway.plans.scores.progress_table import student_progress
from headway.plans.scores.quality import score_quality_by_school
from headway.plans.scores.reliability import score_reliability
from headway.plans.scores.yearly import yearly_scores
from headway.streaming.correction_matches import stream_correction_matches
from headway.streaming.intake import stream_score_intake
from headway.streaming.progress_rates import stream_progress_rates
from headway.streaming.retest_alerts import stream_retest_alerts
from headway.streaming.testing_counts import stream_testing_counts

# Jobs whose result is the returned DataFrame. Some also write a model or a summary.
ANALYSES = (
    apportion_support_funds,
    approx_growth_quantiles,
    approx_students_tested,
    audit_sample,
    band_proposal_impact,
    band_transitions,
    duplicate_student_candidates,
    enrollment_conflicts,
    enrollment_spells,
    exit_candidates,
    forecast_tested_students,
    growth_percentiles,
    growth_quantile_model,
    impute_missing_skills,
    language_group_gaps,
    late_score_impact,
    long_term_learners,
    lowest_progress_schools,
    median_growth_intervals,
    missed_target_risk,
    mix_adjusted_rates,
    nonresponse_weights,
    on_track_status,
    paper_online_concordance,
    participation_rates,
    peer_schools,
    pooled_progress_rates,
    program_effect_estimates,
    progress_by_attended_school,
    progress_by_person,
    progress_by_program,
    progress_by_region,
    progress_by_subgroups,
    progress_by_successor_school,
    purge_expired_records,
    rate_change_breakdown,
    reconcile_uploads,
    retest_impact,
    school_effects_net_of_students,
    school_median_growth,
    school_value_added,
    score_exclusions,
    score_quality_by_school,
    score_reliability,
    skill_growth,
    skill_profile_clusters,
    time_to_proficiency,
    unusual_school_gains,
    upload_receipts,
    yearly_scores,
)

# Jobs that write their own output.
TABLE_JOBS = (
    complementary_masking,
    export_student_rosters,
    load_score_uploads,
    merge_score_corrections,
    program_history,
    progress_report,
    research_extract,
    resolve_student_ids,
    restate_progress_rates,
    stream_correction_matches,
    stream_progress_rates,
    stream_retest_alerts,
    stream_score_intake,
    stream_testing_counts,
    student_progress,
)

JOBS = {job.__name__: job for job in (*ANALYSES, *TABLE_JOBS)}
