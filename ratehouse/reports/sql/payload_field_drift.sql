WITH fields AS (
    SELECT upload_id, series_name, uploaded_at, item_index, unnest(names) AS field_name,
           unnest(json_type(item, '$.*')) AS kind, generate_subscripts(names, 1) AS place
    FROM ${upload_items}
    WHERE is_object
), counting AS (
    SELECT *, CASE WHEN kind = 'VARCHAR' THEN 'string'
                   WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                   ELSE lower(kind) END AS json_type
    FROM fields
    QUALIFY place = max(place) OVER (PARTITION BY upload_id, item_index, field_name)
)
SELECT series_name, field_name, json_type, count(*) AS record_count,
       count(DISTINCT upload_id) AS upload_count,
       min(uploaded_at) AS first_seen, max(uploaded_at) AS last_seen,
       field_name IN ('data', 'valor') AND json_type = 'string' AS expected
FROM counting
GROUP BY series_name, field_name, json_type
