"""Reference implementations of some jobs in DuckDB SQL, over a ``documents`` view.

The queries favour readability over scalability. Tests compare job output against them.
"""

EXACT_DUPLICATES_SQL = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text
    FROM documents
)
SELECT
    doc_id,
    min(doc_id) OVER same_text AS keep_id,
    count(*) OVER same_text AS group_size,
    doc_id = min(doc_id) OVER same_text AS kept,
    sha256(text) AS text_sha256
FROM normalised
WINDOW same_text AS (PARTITION BY text)
"""

_WORDS_SQL = r"""
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
"""

NEAR_DUPLICATES_SQL = f"""
WITH RECURSIVE split AS ({_WORDS_SQL}),
starts AS (
    SELECT doc_id, words, unnest(range(1, greatest(len(words) - 4, 1) + 1)) AS start
    FROM split WHERE len(words) > 0
),
shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[start:start + 4], ' ') AS shingle FROM starts
),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n_shared
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
    GROUP BY a.doc_id, b.doc_id
),
links AS (
    SELECT one, other
    FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * n_shared >= 80 * (a.n + b.n - n_shared)
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT doc_id, coalesce(any_value(n), 0) AS n_shingles, min(other) AS component_id
FROM reached LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id
"""
