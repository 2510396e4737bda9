-- The records of uploads in which every element has both fields and no date comes twice.
SELECT upload_id, series_name, source_file, uploaded_at, data, valor
FROM ${upload_items}
WINDOW upload AS (PARTITION BY upload_id)
QUALIFY count(*) OVER upload = count(valor) OVER upload
    AND count(*) OVER upload = count(DISTINCT data) OVER upload
