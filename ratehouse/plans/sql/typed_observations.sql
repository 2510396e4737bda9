SELECT series_name, reference_date, value_pct, source_file, ingested_at
FROM ${typed_raw_rows}
WHERE is_valid
