"""Independent DuckDB SQL reference implementations of some corpus queries, used in tests.

They favour readability over scalability and assume that ids are unique.
"""

SHINGLE_DUPLICATES_SQL = r"""
WITH RECURSIVE split AS (
    SELECT
        doc_id,
        regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT
        doc_id,
        unnest(list_transform(
            generate_series(1, greatest(len(words) - 4, 1)),
            lambda i: array_to_string(words[i:i + 4], ' ')
        )) AS shingle
    FROM split
    WHERE len(words) > 0
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM sized AS a JOIN sized AS b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT r.doc_id, l.other FROM reached AS r JOIN links AS l ON l.doc_id = r.other
)
SELECT
    doc_id,
    (SELECT count(*) FROM shingles AS s WHERE s.doc_id = d.doc_id) AS n_shingles,
    (SELECT min(other) FROM reached AS r WHERE r.doc_id = d.doc_id) AS component_id,
    (SELECT count(*) FROM links AS l WHERE l.doc_id = d.doc_id) AS n_links
FROM documents AS d
"""

REPEATED_PASSAGES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents
),
placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS size
    FROM split
),
spelled AS (
    SELECT
        *,
        string_agg(word, ' ') OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING
        ) AS passage
    FROM placed
),
counted AS (
    SELECT *, place + 34 <= size AND count(*) OVER (PARTITION BY passage) > 1 AS repeats
    FROM spelled
),
judged AS (
    SELECT
        *,
        bool_or(repeats) OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN 34 PRECEDING AND CURRENT ROW
        ) AS goes
    FROM counted
)
SELECT
    doc_id,
    count(word) AS n_words,
    count(word) FILTER (goes) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""
