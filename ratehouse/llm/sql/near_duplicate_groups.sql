WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(${lowered_text}, '[^\x20\x09-\x0D]+') AS words FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word,
           generate_subscripts(words, 1) AS place
    FROM split
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id,
           concat_ws(' ', word, lead(word, 1) OVER text, lead(word, 2) OVER text,
                     lead(word, 3) OVER text) AS shingle
    FROM placed
    WINDOW text AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 3, 1)
), sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
), links AS MATERIALIZED (
    SELECT doc, other
    FROM (SELECT a.doc_id AS doc, b.doc_id AS other, count(*) AS shared
          FROM shingles a JOIN shingles b USING (shingle)
          GROUP BY ALL)
    JOIN sizes a ON a.doc_id = doc
    JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 80 * (a.n_shingles + b.n_shingles - shared)
), reached(doc_id, root) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT other, root FROM reached JOIN links ON doc = doc_id
)
SELECT doc_id, n_shingles, min(root) AS component_id, doc_id = min(root) AS kept
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
