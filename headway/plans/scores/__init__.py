"""Plans that derive the official score per student and year from raw score records."""
