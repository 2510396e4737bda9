WITH split AS (
    SELECT doc_id, item_id,
           regexp_extract_all(${lowered_text}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), phrases AS (
    SELECT item_id, unnest(list_transform(range(1, greatest(len(words) - 11, 2)),
                                          lambda start: words[start:start + 12])) AS phrase
    FROM split
    WHERE item_id IS NOT NULL AND len(words) > 0
), stretches AS (
    SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS start,
           unnest(list_transform(range(1, len(words) - width + 2),
                                 lambda first: words[first:first + width - 1])) AS phrase
    FROM split, (SELECT DISTINCT len(phrase) AS width FROM phrases)
    WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit,
           list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM (SELECT doc_id, item_id, unnest(range(start, start + len(phrase))) AS place
          FROM stretches JOIN phrases USING (phrase))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM split LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
