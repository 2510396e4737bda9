SELECT *
FROM ${typed_raw_rows}
WHERE data IS NOT NULL AND valor IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY series_name, data, source_file
                           ORDER BY ingested_at, valor) = 1
