SELECT upload_id, item_index, series_name, source_file, data, valor
FROM ${upload_items}
WHERE is_object
