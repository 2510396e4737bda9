SELECT series_name, data, valor, source_file
FROM ${sound_records}
QUALIFY row_number() OVER (PARTITION BY series_name, data, source_file
                           ORDER BY uploaded_at, upload_id) = 1
