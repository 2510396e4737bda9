WITH contents AS (
    SELECT upload_id, series_name, source_file, uploaded_at,
           list([data, valor] ORDER BY data) AS records
    FROM ${sound_records}
    GROUP BY ALL
)
SELECT upload_id, series_name, first(upload_id) OVER alike AS original_upload_id,
       len(records)::INT AS record_count, source_file = first(source_file) OVER alike AS same_path
FROM contents
WINDOW alike AS (PARTITION BY series_name, records ORDER BY uploaded_at, upload_id)
QUALIFY upload_id != original_upload_id
