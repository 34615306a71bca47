"""Plain DuckDB SQL for the corpus queries whose result SQL can state.

These are second, independent definitions that the tests hold ``plans`` to. They compare words as
text where the operators use hashes, and expect a view ``documents`` with one text per id.
"""

REPEATED_PASSAGES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT DISTINCT * FROM split)
), passages AS (
    SELECT *, count(*) OVER ahead AS size, string_agg(word, ' ') OVER ahead AS passage
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
), judged AS (
    SELECT doc_id, place, word,
        size = 20 AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS repeats
    FROM passages
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS goes
    FROM judged
), cleaned AS (
    SELECT doc_id, count(*) FILTER (goes) AS n_removed,
        string_agg(word, ' ' ORDER BY place) FILTER (NOT goes) AS kept
    FROM covered
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_removed, 0) AS n_removed,
    sha256(coalesce(kept, '')) AS kept_sha256
FROM split LEFT JOIN cleaned USING (doc_id)
"""

NEAR_DUPLICATE_CLUSTERS_SQL = r"""
WITH RECURSIVE lowered AS (
    SELECT DISTINCT doc_id,
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), split AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM lowered
), placed AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
    QUALIFY place <= greatest(n - 3, 1)
), sizes AS (
    SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id
), common AS (
    SELECT a.doc_id AS src, b.doc_id AS dst, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT src, dst
    FROM common JOIN sizes a ON a.doc_id = src JOIN sizes b ON b.doc_id = dst
    WHERE 100 * shared >= 85 * (a.size + b.size - shared)
), reached AS (
    SELECT src, dst FROM links
    UNION
    SELECT reached.src, links.dst FROM reached JOIN links ON links.src = reached.dst
), classes AS (
    SELECT src AS doc_id, min(dst) AS component_id FROM reached GROUP BY src
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, coalesce(component_id, doc_id) AS component_id
FROM documents LEFT JOIN sizes USING (doc_id) LEFT JOIN classes USING (doc_id)
"""
