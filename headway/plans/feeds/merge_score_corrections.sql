SELECT * FROM corrected_scores
