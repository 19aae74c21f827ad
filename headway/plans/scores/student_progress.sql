SELECT student_id, school_year, record_id, school_id, score, prior_score, prior_band,
    required_growth, growth, met
FROM progress
