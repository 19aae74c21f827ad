SELECT student_id, school_year, tested_at, score, district_id, school_name, family_name,
    given_name, home_language
FROM yearly
LEFT JOIN schools USING (school_id)
