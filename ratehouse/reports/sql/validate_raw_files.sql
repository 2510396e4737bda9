WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY upload_id) AS items,
           concat_ws(',', CASE WHEN NOT list_contains(names, 'data') THEN 'data' END,
                          CASE WHEN NOT list_contains(names, 'valor') THEN 'valor' END) AS absent,
           NOT is_object OR absent != '' AS is_bad
    FROM ${upload_items}
), worst AS (
    SELECT upload_id, items, is_bad, is_object, item_index, absent
    FROM items
    QUALIFY row_number() OVER (PARTITION BY upload_id ORDER BY is_bad DESC, item_index) = 1
)
SELECT upload_id, source_file,
       CASE WHEN payload IS NULL THEN 'missing_file'
            WHEN regexp_full_match(payload, '[ \t\r\n]*') THEN 'empty_file'
            WHEN json_kind IS NULL THEN 'invalid_json'
            WHEN json_kind != 'ARRAY' THEN 'not_a_list'
            WHEN items IS NULL THEN 'empty_list'
            WHEN NOT is_object THEN 'item_not_object'
            WHEN is_bad THEN 'missing_field'
            ELSE 'ok' END AS verdict,
       CASE WHEN json_kind = 'ARRAY' THEN coalesce(items, 0)::INT END AS item_count,
       CASE WHEN is_bad THEN item_index END AS bad_index,
       CASE WHEN is_bad AND is_object THEN absent END AS missing_fields
FROM ${parsed_uploads} LEFT JOIN worst USING (upload_id)
