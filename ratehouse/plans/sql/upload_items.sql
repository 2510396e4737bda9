-- The elements of strict array payloads. Numbers are quoted first, to keep their literals.
WITH items AS (
    SELECT * EXCLUDE (payload, json_kind),
           unnest(range(json_array_length(payload)::BIGINT))::INT AS item_index,
           unnest(json_extract(payload, '$[*]')) AS item,
           unnest(json_extract(
               regexp_replace(payload, '"((?:[^"\\]|\\.)*)"|(-?[0-9][0-9.eE+-]*)', '"\1\2"', 'g'),
               '$[*]')) AS quoted
    FROM (SELECT * REPLACE (CASE json_kind WHEN 'ARRAY' THEN payload END AS payload)
          FROM ${parsed_uploads})
), fields AS (
    SELECT *, json_keys(item) AS names, json_extract_string(quoted, '$.*') AS texts FROM items
)
SELECT * EXCLUDE (quoted, texts),
       coalesce(json_type(item) = 'OBJECT', false) AS is_object,
       texts[-list_position(list_reverse(names), 'data')] AS data,
       texts[-list_position(list_reverse(names), 'valor')] AS valor
FROM fields
