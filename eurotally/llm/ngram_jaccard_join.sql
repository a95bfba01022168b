-- Each document's distinct five-word shingles, and the smallest id that links of similarity 0.75 lead to.
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
sets AS MATERIALIZED (
    SELECT row_number() OVER () AS n, doc_id, list_distinct(
        [array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2)) IF len(words) > 0]
    ) AS shingles
    FROM words),
held AS (SELECT n, doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT one.doc_id AS a, other.doc_id AS b
    FROM held AS one JOIN held AS other USING (shingle)
    GROUP BY one.n, other.n, one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 75 * (one.size + other.size - count(*))),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT doc_id, b FROM reached JOIN links ON a = other)
SELECT doc_id, len(shingles) AS n_shingles, component_id
FROM sets LEFT JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
