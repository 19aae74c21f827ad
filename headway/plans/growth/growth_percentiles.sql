SELECT student_id, school_year, growth, n_peers, growth_percentile FROM ranked_pairs
