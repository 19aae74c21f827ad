WITH cleaned AS (
    SELECT student_id, birth_date,
        trim(regexp_replace(lower(nfc_normalize(given_name)), ' +', ' ', 'g'), ' ') AS given,
        trim(regexp_replace(lower(nfc_normalize(family_name)), ' +', ' ', 'g'), ' ') AS family
    FROM students
    WHERE birth_date != DATE '1900-01-01' AND given != '' AND family != ''
),
sharing_a_name AS (
    SELECT a.student_id AS student_a, b.student_id AS student_b, birth_date,
        string_split(if(a.given = b.given, a.family, a.given), '') AS one,
        string_split(if(a.given = b.given, b.family, b.given), '') AS other,
        list_distinct(one || other) AS alphabet
    FROM cleaned a
    JOIN cleaned b USING (birth_date)
    WHERE a.student_id < b.student_id AND (a.given = b.given OR a.family = b.family)
)
-- DuckDB's levenshtein counts bytes, so each code point is first given a one-byte stand-in.
SELECT student_a, student_b, birth_date,
    CAST(levenshtein(
        array_to_string([chr(list_position(alphabet, c)) FOR c IN one], ''),
        array_to_string([chr(list_position(alphabet, c)) FOR c IN other], '')
    ) AS INT) AS edits,
    EXISTS (
        SELECT 1 FROM id_links
        WHERE least(student_id, other_student_id) = student_a
            AND greatest(student_id, other_student_id) = student_b
    ) AS already_linked
FROM sharing_a_name
WHERE edits <= 2
